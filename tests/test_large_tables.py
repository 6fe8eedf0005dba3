"""Steps that move or hold no more of the sales than they need."""

import datetime as dt
import re
import tempfile
from decimal import Decimal as D

from vitrine.operators import joins, layers, marts
from vitrine.operators.analytics import revenue_by_category_month
from vitrine.operators.history import HISTORY_SCHEMA, latest_quotes, price_volatility, version_diff
from vitrine.operators.joins import without_keys
from vitrine.operators.pricing import prices_in_force
from vitrine.operators.sessions import purchase_sessions
from vitrine.plans.history import PriceHistory, snapshot_run
from vitrine.sources.schemas import CLIENTES, PRECO_COMPETIDORES, PRODUTOS, VENDAS
from vitrine.sources.tables import TableStore


def _sales(spark, months=3):
    rows = [(i, dt.datetime(2025, 1 + i % months, 5, i % 24), i % 4, 1, "x", 1, D("2")) for i in range(30)]
    return layers.silver_vendas(spark.createDataFrame(rows, VENDAS).coalesce(1))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_new_keys_do_not_move_the_stored_rows(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "e")], "id long, v string")
    keys = spark.range(2, 3).union(spark.range(100, 200))
    kept = without_keys(stored, "id", keys, max_rows=10)
    assert sorted(r.v for r in kept.collect()) == ["a", "d", "e"]
    assert "BroadcastHashJoin" in _plan(kept) and "SortMergeJoin" not in _plan(kept)
    every = without_keys(stored, "id", spark.range(1, 50), max_rows=1)  # more shared keys than may be broadcast
    assert [r.v for r in every.collect()] == ["d"]


def test_versions_are_compared_by_moving_digests_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    sales = _sales(spark)
    changed = version_diff(sales, sales.where("id_venda <> 3"))
    assert _plan(changed).count("Exchange hashpartitioning") == 1 and "Join" not in _plan(changed)
    assert [(r.id_venda, r.mudanca) for r in changed.collect()] == [(3, "removida")]


def test_sales_of_a_category_are_told_apart_in_tasks_of_a_set_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    products = spark.createDataFrame([(1, "p", category, None, None, None) for category in "abb"], PRODUTOS)
    found = revenue_by_category_month(_sales(spark, months=1), products)
    assert sorted((r.categoria, r.total_vendas, r.receita_total) for r in found.collect()) == [("a", 30, D("60.00")), ("b", 30, D("120.00"))]
    assert re.search(r"hashpartitioning\([^\n]*id_venda[^\n]*, 3\), REPARTITION_BY_NUM", _plan(found))


def test_sessions_of_a_customer_with_very_many_sales_are_spread_over_days(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    start, minutes = dt.datetime(2025, 1, 1, 20), [0, 0, 25, 200, 230, 245, 270, 1700, 4600, 4625, 9000] + [10000 + 30 * i for i in range(150)]
    rows = [(i // 2, start + dt.timedelta(minutes=m), c, 1, "x", 1, D("2")) for c in (1, 2) for i, m in enumerate(minutes)]
    sales = spark.createDataFrame(rows, VENDAS)
    whole, spread = purchase_sessions(sales), purchase_sessions(sales, hot_rows=100)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, spread.select(*whole.columns).collect()))
    assert sorted(r.quantidade_total for r in whole.where("id_cliente = 1").collect()) == [1, 1, 2, 3, 4, 150]
    assert "dia" in _plan(spread) and re.search(r"hashpartitioning\([^\n]*, 4\), REPARTITION_BY_NUM", _plan(whole))


def test_keys_are_counted_only_where_they_can_be_hot(spark):
    big = spark.createDataFrame([(k if k < 50 else 7, k) for k in range(150)], "k long, v long")
    small = spark.createDataFrame([(k, -k) for k in range(50)], "k long, w long")
    joined = joins.salted_join(big, small, "k", "v", hot_rows=100, salts=4)
    assert sorted(r.v for r in joined.collect()) == list(range(150)) and {r.w for r in joined.where("v >= 50").collect()} == {-7}


def test_prices_in_force_are_found_by_moving_quotes_by_product_only(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    quotes = [(p, c, D(p + day), dt.datetime(2025, 1, day)) for p in (1, 2) for c in "ab" for day in (1, 2)]
    found = prices_in_force(spark.createDataFrame(quotes, PRECO_COMPETIDORES))
    moves = re.findall(r"Exchange hashpartitioning\((.*)", _plan(found))
    assert moves and all("REPARTITION_BY_NUM" in move and move.startswith("id_produto") for move in moves)
    assert sorted((r.id_produto, r.desde.day, r.soma, r.concorrentes) for r in found.collect()) == [
        (1, 1, D(4), 2), (1, 2, D(6), 2), (2, 1, D(6), 2), (2, 2, D(8), 2)]


def test_open_prices_move_once_and_are_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    quotes = lambda day: spark.createDataFrame([(p, "a", D(p * day if p < 3 else p), dt.datetime(2025, 1, day)) for p in range(1, 31)], PRECO_COMPETIDORES)
    for day in (1, 2):
        snapshot_run(store, "h", quotes(day), dt.datetime(2025, 1, day + 1))
    still_open = PriceHistory(store, "h").still_open()
    for found, tasks in ((still_open, 4), (latest_quotes(quotes(2)), 3)):
        moves = re.findall(r"Exchange hashpartitioning\((.*)", _plan(found))
        assert len(moves) == 1 and f", {tasks}), REPARTITION_BY_NUM" in moves[0]
        assert "Join" not in _plan(found) and "SortAggregate" not in _plan(found)
        assert {r.id_produto: r.preco_concorrente for r in found.collect()} == {p: D(p * 2 if p < 3 else p) for p in range(1, 31)}


def test_versions_of_a_price_are_put_in_order_in_tasks_of_a_set_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    day = lambda d: dt.datetime(2025, 1, d)
    rows = [(p, "a", D(price), day(d), f"{p}-{d}", day(d), day(d), None) for p in range(15) for d, price in ((1, 10), (2, 15))]
    found = price_volatility(spark.createDataFrame(rows, HISTORY_SCHEMA))
    moves = re.findall(r"Exchange hashpartitioning\((.*)", _plan(found))
    assert len(moves) == 1 and ", 3), REPARTITION_BY_NUM" in moves[0]
    assert sorted(map(tuple, found.collect())) == [(p, "a", 1, 50.0) for p in range(15)]


def test_sales_move_once_to_their_customer(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    rows = [(i // 2, dt.datetime(2025, 1, 5), c, 1, "x", 1, D("2")) for c, n in ((1, 40), (2, 6), (None, 4)) for i in range(n)]
    sales = layers.silver_vendas(spark.createDataFrame(rows, VENDAS))
    customers = layers.silver_clientes(spark.createDataFrame([], CLIENTES))
    plain, spread = (marts.int_receita_por_cliente(sales, customers, **hot) for hot in ({}, {"hot_rows": 20}))
    moves = re.findall(r"Exchange hashpartitioning\((id_cliente#\d+)L?, (.*)", _plan(plain))
    dealt = [customer for customer, rest in moves if "REPARTITION_BY_NUM" in rest]
    assert len(dealt) == 1 and [rest.split(",")[0] for customer, rest in moves if customer == dealt[0]] == ["5)"]
    assert re.search(r"hashpartitioning\(id_cliente#\d+L?, id_venda", _plan(spread))
    for found in (plain, spread):
        assert {r.id_cliente: (r.total_compras, r.receita_total) for r in found.collect()} == {1: (20, D(80)), 2: (3, D(12)), None: (2, D(8))}
