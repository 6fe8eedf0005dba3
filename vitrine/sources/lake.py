"""Reading the raw lake files.

Each table lives in ``<root>/<table>.parquet`` (a file or a folder of parts),
on any file system Spark can read (local, HDFS, S3A, ...). Rows are read as
they are: nothing is cleaned, deduplicated or filtered. Only the declared
columns are kept, in declared order and type; a missing declared column fails
the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.schemas import LAKE_TABLES


class MissingColumnError(ValueError):
    """A lake file lacks a declared column."""


def lake_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Projects ``df`` onto a declared schema: declared names, order and types.

    Extra columns are dropped; a missing column raises MissingColumnError.
    Columns already of the declared type pass through untouched, so the
    projection costs nothing and filters still reach the Parquet scan.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing declared columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if present[f.name] != f.dataType:
            c = c.cast(f.dataType).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def read_lake_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Reads one lake table with its declared schema."""
    df = spark.read.parquet(lake_path(root, table))
    return conform(df, LAKE_TABLES[table], table)


def ingest_parquet(spark: SparkSession, root: str, tables=None) -> dict[str, DataFrame]:
    """Reads several lake tables at once: ``{name: DataFrame}``."""
    names = list(tables) if tables is not None else ["vendas", "clientes", "produtos", "preco_competidores"]
    return {t: read_lake_table(spark, root, t) for t in names}
