"""Approximate aggregates against exact brute-force counts."""

import math

from pyspark.sql import functions as F

from vitrine.operators import approx, layers
from vitrine.sources.lake import read_lake_table


def _within(pairs, tolerance=0.05, share=0.95):
    ok = sum(1 for est, exact in pairs if abs(est - exact) <= tolerance * max(exact, 1))
    return ok >= share * len(pairs)


def test_merged_sketches_keep_the_stated_error():
    assert 1.04 / math.sqrt(2 ** approx.SKETCH_LOG_K) < 0.01


def test_hourly_unique_customers(spark, data_dir):
    sv = layers.silver_vendas(read_lake_table(spark, f"{data_dir}/odd", "vendas"))
    est = approx.approx_hourly_unique_customers(sv)
    exact = sv.groupBy(F.col("data_venda_date").alias("data_venda"), "hora_venda").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id_cliente").alias("d"))
    j = est.join(exact, ["data_venda", "hora_venda"]).collect()
    assert len(j) == exact.where(F.col("data_venda").isNotNull()).count()
    assert all(r.linhas == r.n for r in j)
    assert _within([(r.clientes_aprox, r.d) for r in j])


def test_product_distinct_buyers(spark, data_dir):
    v = read_lake_table(spark, f"{data_dir}/odd", "vendas")
    est = approx.approx_product_distinct_buyers(v)
    exact = v.where(F.col("id_produto").isNotNull()).groupBy("id_produto").agg(F.count_distinct("id_cliente").alias("d"))
    j = est.join(exact, "id_produto").collect()
    assert len(j) == exact.count() and _within([(r.compradores_aprox, r.d) for r in j])


def test_revenue_deciles_rank_error(spark, data_dir):
    v = read_lake_table(spark, f"{data_dir}/odd", "vendas")
    per_customer = v.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.sum(F.col("quantidade") * F.col("preco_unitario")).alias("rev"))
    revenues = sorted(r.rev for r in per_customer.collect() if r.rev is not None)
    n = len(revenues)
    rows = approx.approx_customer_revenue_deciles(v).orderBy("decil").collect()
    assert [r.decil for r in rows] == list(range(1, 10)) and all(r.clientes == n for r in rows)
    for r in rows:
        target = math.ceil(r.decil / 10 * n)
        ranks = [i + 1 for i, x in enumerate(revenues) if x == r.valor]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
