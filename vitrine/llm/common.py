"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.checkpoints import checkpoint_folder

#: Words are runs of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def shared_path(spark, label: str) -> str:
    """A new path, never used before, under the session's shared folder."""
    return f"{checkpoint_folder(spark)}/vitrine/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back, so
    that later steps neither repeat its work nor depend on one executor."""
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body, or a lambda within it, refers to it."""
    return F.transform(F.array(value), body)[0]
