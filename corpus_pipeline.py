"""From raw documents to packed training windows.

Each stage takes the session, the documents that the one before it kept and
the data folder, and returns documents; the last returns the packed pieces.
``run`` applies all stages, each written to the shared folder and read again.

Ids may be missing or repeated, so every row gets a key of its own, and each
stage's verdicts go by that key. A missing text is an empty one: the quality
rules drop it. Repeated rows are near duplicates of one another. An empty table
passes every stage and gives no pieces. Further columns stay until the packing,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import queries, toxicity
from vitrine.llm.common import stored
from vitrine.llm.decontamination import cut_benchmark_passages
from vitrine.llm.near_duplicates import near_duplicate_components
from vitrine.llm.quality_rules import judge_quality


#: Marks, in a column's metadata, the key that an earlier stage gave the rows.
KEY_MARK = "vitrine_row_key"


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key per row, and that column's name.

    The key is stored, so it never changes, and stays with the rows for the
    next stage. Columns that only happen to have its name are left alone.
    """
    for field in docs.schema:
        if KEY_MARK in field.metadata:
            return docs, field.name
    key, taken = "row_key", {c.lower() for c in docs.columns}
    while key in taken:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id().alias(key, metadata={KEY_MARK: True})), "keyed"), key


def _only(docs: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``kept``."""
    return docs.join(kept.select(key), key, "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    docs, key = _keyed(docs)
    return _only(docs, judge_quality(docs, id_col=key).where("kept"), key)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a significant toxic passage."""
    docs, key = _keyed(docs)
    lexicon = toxicity.fit_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet"), learn_from=queries.fold(5) != 0)
    return _only(docs, toxicity.score_toxicity(docs, lexicon, id_col=key).where("score < 0.5"), key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    docs, key = _keyed(docs)
    found = near_duplicate_components(docs, id_col=key).join(docs.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key")))
    return _only(docs, found.groupBy("component_id").agg(first.alias("first")).select(F.col("first.key").alias(key)), key)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the passages of benchmark items cut out."""
    cut = cut_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training windows."""
    return queries.pieces_of(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
