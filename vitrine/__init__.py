"""vitrine: retail sales, customer and pricing marts built as Spark jobs.

Raw lake files (sales, customers, products, competitor quotes) are refined
through bronze, silver and gold layers into three marts, with incremental
loads, type-2 price history, data-quality checks, streaming loads and the
dashboard and report datasets served from the marts.

Layout:
    sources    declared schemas, lake reads, the versioned table store
    functions  column rules (price band, segment, labels) and display formats
    operators  DataFrame -> DataFrame transformations
    plans      named jobs over a lake folder, each returning a DataFrame
    streaming  Structured Streaming loads
"""

__version__ = "0.1.0"
