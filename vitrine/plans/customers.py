"""Customer figures kept in a small stored state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import approx
from vitrine.sources.lake import read_lake_table
from vitrine.sources.tables import TableStore

CUSTOMERS_BY_DAY = "clientes_por_dia"


def add_customers(store: TableStore, vendas: DataFrame) -> DataFrame:
    """Adds sales to the stored customer sketches, one per date. Earlier sales are
    not read again; the same sales may be added again without effect."""
    days = approx.customers_by_day(vendas)
    if store.exists(CUSTOMERS_BY_DAY):
        days = approx.merged_customers(store.read(CUSTOMERS_BY_DAY).unionByName(days), "dia")
    return store.store_and_read(days, CUSTOMERS_BY_DAY)


def unique_customers_between(store: TableStore, first: dt.date, last: dt.date) -> int:
    """Estimated distinct customers from ``first`` to ``last``, both included."""
    days = store.read(CUSTOMERS_BY_DAY).where(F.col("dia").between(first, last))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clientes")), F.lit(0))).first()[0]


def unique_customers_by_period(spark: SparkSession, lake_root: str) -> DataFrame:
    """Estimated distinct customers per day, week and month, with the next sales
    extract added to the state that the stored sales left."""
    store = TableStore(spark, TableStore.for_lake(spark, lake_root).scratch("clientes"))
    for extract in ("vendas", "vendas_lote"):
        days = add_customers(store, read_lake_table(spark, lake_root, extract))
    return approx.customers_by_period(days)
