"""Customer figures: stored sketches, sessions, forecasts and spellings."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vitrine.operators import baskets, forecast, names, pricing, returns
from vitrine.operators.sessions import purchase_sessions
from vitrine.plans import customers
from vitrine.sources.lake import read_lake_table
from vitrine.sources.schemas import PRECO_COMPETIDORES, VENDAS
from vitrine.streaming.sessions import SessionStream

T0 = dt.datetime(2025, 6, 30, 12)
MINUTE = dt.timedelta(minutes=1)


def sale(i, minutes, customer=1, product=1, quantity=1, price="2"):
    return (i, None if minutes is None else T0 + minutes * MINUTE, customer, product, "app", quantity, price and D(price))


def test_customers_by_period_are_close_and_repeatable(spark, store, data_dir):
    sales = read_lake_table(spark, f"{data_dir}/sf0.01", "vendas")
    days = customers.add_customers(store, sales.where("id_venda % 2 = 0"))
    customers.add_customers(store, sales.where("id_venda % 2 = 1"))
    days = customers.add_customers(store, sales.where("id_venda % 3 = 0"))  # again
    got = {(r.periodo, r.inicio): r.clientes_aprox for r in customers.approx.customers_by_period(days).collect()}
    known = sales.where("id_cliente is not null and data_venda is not null").withColumn("dia", F.col("data_venda").cast("date"))
    exact = {}
    for period, start in (("dia", F.col("dia")), ("semana", F.date_trunc("week", "dia").cast("date")), ("mes", F.date_trunc("month", "dia").cast("date"))):
        exact |= {(period, r.inicio): r.n for r in known.groupBy(start.alias("inicio")).agg(F.count_distinct("id_cliente").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert sum(abs(got[k] - n) <= max(1, 0.02 * n) for k, n in exact.items()) >= 0.95 * len(exact)
    between = known.where(F.col("dia").between(dt.date(2025, 1, 5), dt.date(2025, 3, 9))).agg(F.count_distinct("id_cliente")).first()[0]
    assert abs(customers.unique_customers_between(store, dt.date(2025, 1, 5), dt.date(2025, 3, 9)) - between) <= 0.03 * between


def test_a_late_sale_joins_two_sessions_after_a_restart(spark, tmp_path):
    source = f"{tmp_path}/vendas"
    first = [sale(1, 0), sale(2, 30), sale(3, 61), sale(3, 61), sale(4, 0, customer=2), sale(5, None), sale(6, 0, customer=None)]
    late = [sale(7, 45, quantity=None)]
    stream = lambda: spark.readStream.schema(VENDAS).parquet(source)
    for rows in (first, late, []):
        if rows:
            spark.createDataFrame(rows, VENDAS).coalesce(1).write.mode("append").parquet(source)
        state = SessionStream(spark, f"{tmp_path}/estado")
        state.start(stream()).awaitTermination()
        found = sorted((r.id_cliente, (r.inicio - T0) / MINUTE, (r.fim - T0) / MINUTE, r.total_vendas, r.quantidade_total, r.receita_total) for r in state.read().collect())
        if rows is first:
            assert found == [(1, 0, 30, 2, 2, D("4.00")), (1, 61, 61, 1, 2, D("4.00")), (2, 0, 0, 1, 1, D("2.00"))]
    assert found == [(1, 0, 61, 4, 4, D("8.00")), (2, 0, 0, 1, 1, D("2.00"))]
    assert purchase_sessions(spark.createDataFrame([], VENDAS)).count() == 0


def test_prices_in_force_at_the_moment_of_sale(spark):
    quotes = [(1, "A", D("3"), T0), (1, "B", D("1"), T0 + 10 * MINUTE), (1, "A", D("2"), T0 + 20 * MINUTE), (1, "A", D("1"), T0 + 20 * MINUTE),
              (1, None, D("9"), T0), (1, "C", None, T0), (2, "A", D("9"), None)]
    sales = [sale(1, -1), sale(2, 0), sale(3, 10), sale(4, 20), sale(5, 20, price="3"), sale(6, 20000, price="1.5"), sale(7, None), sale(8, 5, product=None), sale(9, 5, price=None)]
    got = pricing.price_position_at_sale(spark.createDataFrame(sales, VENDAS), spark.createDataFrame(quotes, PRECO_COMPETIDORES)).collect()
    # Prices in force: 3 at first, then 3 and 1, then 2 and 1.
    assert {(r.id_produto, r.classificacao_preco): r.linhas for r in got} == {
        (1, None): 2, (1, "MAIS_BARATO_QUE_TODOS"): 1, (1, "NA_MEDIA"): 3, (1, "ACIMA_DA_MEDIA"): 1, (1, "MAIS_CARO_QUE_TODOS"): 1, (None, None): 1}


def test_waits_without_a_return_count_as_long_as_they_lasted(spark):
    day = 24 * 60
    rows = [sale(1, 0), sale(2, 2 * day), sale(3, 7 * day), sale(4, 4 * day, customer=2)]  # returns after 2 and 5 days; one wait of 3
    got = [tuple(r) for r in returns.time_to_next_purchase(spark.createDataFrame(rows, VENDAS)).orderBy("dias").collect()]
    assert got == [(2, 3, 1, pytest.approx(2 / 3)), (5, 1, 1, 0.0)]


def test_pairs_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 2)
    numbers = [[0, 1, 4], [1, 4], [0, 3], [1, 2, 3, 4]]
    got = {(int(a), int(b)): int(n) for part in baskets._pairs_in([baskets.np.array(b) for b in numbers], 5) for a, b, n in zip(*part)}
    assert got == {(a, b): n for a in range(5) for b in range(a + 1, 5) if (n := sum(a in x and b in x for x in numbers))}
    assert baskets.products_bought_together(spark.createDataFrame([], VENDAS)).count() == 0


def test_forecast_sees_nothing_after_the_cut_and_beats_the_week_before(spark, data_dir):
    sales = read_lake_table(spark, f"{data_dir}/sf0.01", "vendas")
    rows = forecast.product_sales_forecast(sales).cache()
    off = rows.agg(*[F.sum(F.abs(F.col(c) - F.col("vendas_reais"))) for c in ("vendas_previstas", "vendas_semana_anterior")]).first()
    assert off[0] <= 0.9 * off[1] and rows.where("vendas_previstas is null or vendas_previstas < 0").count() == 0
    before = forecast.product_sales_forecast(sales.where("data_venda < '2025-06-01'"), dt.date(2025, 6, 1)).select("id_produto", "vendas_previstas")
    assert before.exceptAll(forecast.product_sales_forecast(sales, dt.date(2025, 6, 1)).select(*before.columns)).count() == 0


def test_spellings_find_their_usual_name(spark):
    # Names made up for the test.
    counted = {"Compraki": 5, "compraki": 1, "Compraki ": 1, "Mercafácil": 4, "MERCAFÁCIL": 2, "Mercafacill": 1, "Lojão Norte": 3, "Lojao Norte": 1, "Outra": 1}
    rows = spark.createDataFrame([(n,) for n, k in counted.items() for _ in range(k)] + [(None,)], "nome string")
    got = {r.nome: (r.linhas, r.referencia) for r in names.name_references(rows, "nome").collect()}
    usual = {"c": "Compraki", "m": "Mercafácil", "l": "Lojão Norte", "o": "Outra"}
    assert got == {n: (k, usual[n[0].lower()]) for n, k in counted.items()}


def test_similar_names_equal_all_pairs(spark):
    forms = ["".join(x) for x in (a + b + c for a in ("ana", "anna", "bia") for b in (" ", " de ") for c in ("souza", "sousa", "silva", "s"))]
    pairs = {f: {f" {f} "[i:i + 2] for i in range(len(f) + 1)} for f in forms}
    got = {(r.a, r.b) for r in names.similar_names(spark.createDataFrame([(f,) for f in forms], "forma string"), 60).collect()}
    assert got == {(a, b) for a in forms for b in forms if a != b and 100 * len(pairs[a] & pairs[b]) >= 60 * len(pairs[a] | pairs[b])}
