"""Global row numbers without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no PARTITION BY moves every row into
one task. Here the rows are range-partitioned and sorted by Spark's own sort
(which samples the whole composite key, so heavy ties on the first key are
still split by the later keys), each row gets its partition-local position,
the result is checkpointed so partitions cannot change between passes, and
a running total over the per-partition counts (one row per partition, a
bounded and tiny table) turns local positions into global numbers 1..n.
The numbering is exact for a total order; callers add tie-breakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.checkpoints import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds column ``name`` numbering all rows 1..n in ``order``."""
    positioned = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    # Materialize once in the shared checkpoint folder: the range bounds of the
    # sort come from sampling, so two evaluations could place rows differently.
    positioned = checkpointed(positioned)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    counts = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort: bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        positioned.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_pos", "_part", "_offset")
    )
