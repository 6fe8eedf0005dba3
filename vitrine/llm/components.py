"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import stored


def _to_least(arcs: DataFrame) -> DataFrame:
    """Distinct ``arcs`` with ``m``, the least of ``a`` and all its ``b``. Rows
    move once: equal ones meet where their ``a`` is."""
    arcs = arcs.repartition("a").distinct()
    return arcs.withColumn("m", F.least("a", F.min("b").over(Window.partitionBy("a"))))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id that links reach) of every id in
    ``links`` (``a``, ``b``; long, never null). Each round hangs neighbours on
    their least one, so the rounds grow with the logarithm of the longest path.
    Links that already lead to the least id take a single round.
    """
    links = links.where("a <> b").select("a", "b").distinct()
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"), (F.col("m") < F.col("a")).alias("moved"))
        small = _to_least(large).withColumn("moved", F.expr("moved or m < b"))
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"), "moved")
        links = stored(small.where("a <> b"), "links")
        if links.where("moved").isEmpty():
            break
        links = links.select("a", "b")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(links.select("b", "b").distinct())
