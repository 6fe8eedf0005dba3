"""Runs on top of a built warehouse, on small lakes with known results."""

import datetime as dt
from decimal import Decimal as D

import pytest
from vitrine.operators import approx
from vitrine.operators import history as ops
from vitrine.sources.schemas import CLIENTES, PRECO_COMPETIDORES, PRODUTOS, VENDAS, VENDAS_ENTREGAS

T0 = dt.datetime(2025, 6, 30, 12)
HOUR = dt.timedelta(hours=1)


@pytest.fixture()
def small_lake(spark, tmp_path):
    """One customer at 4,000; the next extract adds 2,000 in time, 500 late."""
    tables = {
        "vendas": (VENDAS, [(1, T0, 1, 1, "ecommerce", 4, D("1000")), (2, None, None, 1, None, 1, D("5"))]),
        "vendas_lote": (VENDAS, [(3, T0 + HOUR, 1, 1, "ecommerce", 2, D("1000")), (4, T0, 1, 1, "ecommerce", 1, D("500"))]),
        "vendas_entregas": (VENDAS_ENTREGAS, [(d.date(), i, d, 1, p, "ecommerce", 1, D("10")) for i, d, p in (
            (5, T0 + 24 * HOUR, 1), (6, T0 + 48 * HOUR, 9), (7, T0 + 48 * HOUR, None))]),
        "clientes": (CLIENTES, [(1, "Ana", None, "Brasil", T0)]),
        "produtos": (PRODUTOS, [(1, "Mesa", "Casa", "Lar", D("1000"), T0)]),
        "preco_competidores": (PRECO_COMPETIDORES, [(1, "Loja", D("900"), T0)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_price_volatility(spark):
    day = lambda n: dt.datetime(2025, 5, n)
    version = lambda key, price, n: (key, "Loja", D(price) if price else None, T0, f"{key}-{n}", day(n), day(n), None)
    rows = [version(1, p, n) for n, p in enumerate(["10", "15", "6", None, "60"], 1)]
    rows += [version(2, "0", 1), version(2, "5", 2), version(3, "7", 1)]
    got = {r.id_produto: (r.mudancas, r.maior_variacao_pct)
           for r in ops.price_volatility(spark.createDataFrame(rows, ops.HISTORY_SCHEMA)).collect()}
    assert got == {1: (4, 60.0), 2: (1, None), 3: (0, None)}


def test_segment_thresholds(spark):
    sales = [(i, T0, i, 1, "ecommerce", 1, D(i)) for i in range(1, 101)] + [(101, T0, 500, 1, "ecommerce", None, D(1))]
    revenue = approx.customer_revenue(spark.createDataFrame(sales, VENDAS))
    assert [tuple(r) for r in approx.segment_thresholds(revenue, 9, 8).collect()] == [
        ("VIP", D("90"), 11), ("TOP_TIER", D("80"), 10), ("REGULAR", None, 80)]
    assert [tuple(r) for r in approx.segment_thresholds(revenue.where("_rev is null"), 9, 8).collect()] == [
        ("VIP", None, 0), ("TOP_TIER", None, 0), ("REGULAR", None, 1)]


def test_version_diff_of_a_version_with_itself_and_swapped(spark):
    before = spark.createDataFrame([(1, "a", None, D("5")), (1, "a", None, D("5")), (2, "b", "c", D("1")), (9000, "x", None, None)],
                                   "id_venda long, x string, y string, receita_total decimal(18,2)")
    after = spark.createDataFrame([(1, "a", None, D("5")), (2, "b", "c", D("1")), (3, "n", "n", None), (9000, None, "x", None)], before.schema)
    got = sorted(map(tuple, ops.version_diff(before, after).collect()))
    assert got == [(1, "alterada", 2, 1, D("10.00"), D("5.00")), (3, "incluida", 0, 1, None, None), (9000, "alterada", 1, 1, None, None)]
    assert ops.version_diff(before, before).count() == 0
    assert {(r.id_venda, r.mudanca) for r in ops.version_diff(after, before).collect()} == {(1, "alterada"), (3, "removida"), (9000, "alterada")}
