"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column | None, per_class: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """At most ``per_class`` documents of either label (0 and 1), those whose
    ids hash lowest, as ``text`` and ``label``. ``learn_from`` says which rows
    of ``labels`` may be used; null labels never are."""
    rows = labels.where(F.col(label_col).isin(0, 1) & (F.lit(True) if learn_from is None else learn_from))
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
    first = [rows.where(F.col("label") == k).orderBy(F.xxhash64("id")).limit(per_class) for k in (0, 1)]
    # At most 2 * per_class pairs of an id and a label.
    chosen = F.broadcast(first[0].unionAll(first[1]))
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(chosen, "id").select("text", "label")
