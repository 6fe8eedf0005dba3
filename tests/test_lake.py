"""Loading lake files with their declared schemas."""

import datetime as dt
import tempfile

import pytest
from vitrine.sources.lake import MissingColumnError, read_lake_table
from vitrine.sources.schemas import CLIENTES, PRECO_COMPETIDORES, PRODUTOS, VENDAS


def _lake(spark, extra_column=True, drop=None):
    lake = tempfile.mkdtemp(prefix="lake-")
    t = dt.datetime(2025, 1, 1)
    rows = {
        "vendas": ([(1, t, 1, 1, " ECOMMERCE", 1, None), (1, t, 1, 1, " ECOMMERCE", 1, None)], VENDAS),
        "clientes": ([(1, "  Ana  ", "sp", "BR", t)], CLIENTES),
        "produtos": ([(1, "P", "C", "M", None, t)], PRODUTOS),
        "preco_competidores": ([(1, "X", None, None)], PRECO_COMPETIDORES),
    }
    for name, (data, schema) in rows.items():
        df = spark.createDataFrame(data, schema)
        if extra_column:
            df = df.withColumn("carga", df[schema.fieldNames()[0]])
        if drop and name == drop[0]:
            df = df.drop(drop[1])
        df.write.parquet(f"{lake}/{name}.parquet")
    return lake


def test_missing_declared_column_fails(spark):
    lake = _lake(spark, drop=("produtos", "marca"))
    with pytest.raises(MissingColumnError):
        read_lake_table(spark, lake, "produtos")
