"""Invariants across layers and loads."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators import layers, marts
from vitrine.plans.history import incremental_load
from vitrine.sources.lake import read_lake_table
from vitrine.sources.tables import TableStore


def test_hourly_mart_keeps_all_revenue_and_units(spark, data_dir):
    sv = layers.silver_vendas(read_lake_table(spark, f"{data_dir}/odd", "vendas"))
    mart = marts.vendas_temporais(sv)
    assert mart.agg(F.sum("receita_total"), F.sum("quantidade_total")).first() == sv.agg(
        F.sum("receita_total"), F.sum("quantidade")).first()


def test_in_order_incremental_loads_equal_a_full_build(spark, data_dir):
    vendas = read_lake_table(spark, f"{data_dir}/sf0.001", "vendas")
    # Sales whose id occurs once and whose time is known: no run can see a
    # correction or a late row, so loading them in time order must equal
    # loading them at once.
    once = vendas.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("id_venda"))).where(
        (F.col("_n") == 1) & F.col("data_venda").isNotNull()).drop("_n")
    times = sorted(r[0] for r in once.select("data_venda").distinct().collect())
    cut = times[len(times) // 2]
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    incremental_load(store, "s", once.where(F.col("data_venda") <= F.lit(cut)))
    stepwise = incremental_load(store, "s", once.where(F.col("data_venda") > F.lit(cut)))
    full = layers.silver_vendas(once)
    assert stepwise.exceptAll(full).count() == 0 and full.exceptAll(stepwise).count() == 0
