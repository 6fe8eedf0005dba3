"""Hand-built rows for the rules, marts, dashboard and report datasets."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vitrine.functions import formatting
from vitrine.functions.rules import faixa_preco
from vitrine.operators import dashboard, layers, marts, report
from vitrine.sources.schemas import CLIENTES, PRECO_COMPETIDORES, PRODUTOS, VENDAS


def sale(i, ts, cliente, produto, qty, price, canal="ecommerce"):
    return (i, ts, cliente, produto, canal, qty, D(price) if price is not None else None)


def silver(spark, rows):
    return layers.silver_vendas(spark.createDataFrame(rows, VENDAS))


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_calendar_parts_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        sv = silver(spark, [sale(1, dt.datetime(2024, 1, 7, 23, 59, 59), 1, 1, 3, "10.10")])
        r = sv.first()
        assert (r.receita_total, r.dia_semana, r.hora_venda, r.data_venda_date) == (
            D("30.30"), 0, 23, dt.date(2024, 1, 7))
        assert marts.vendas_temporais(sv).first().dia_semana_nome == "Domingo"
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_price_bands(spark):
    df = spark.createDataFrame([(D("500"),), (D("500.01"),), (D("1000"),), (D("1000.01"),), (None,)], "p decimal(18,2)")
    got = [r[0] for r in df.select(faixa_preco(F.col("p"))).collect()]
    assert got == ["BASICO", "MEDIO", "MEDIO", "PREMIUM", "BASICO"]


def _receita(spark, revenues):
    rows = [(i + 1, f"c{i}", "SP", D(r) if r is not None else None, 1, 1.0, None, None) for i, r in enumerate(revenues)]
    return spark.createDataFrame(
        rows,
        "id_cliente bigint, nome_cliente string, estado string, receita_total decimal(38,2), "
        "total_compras bigint, ticket_medio double, primeira_compra date, ultima_compra date",
    )


def test_segments_and_rank_with_null_first(spark):
    seg = marts.clientes_segmentacao(_receita(spark, ["4999.99", "5000", "9999.99", "10000", None]))
    got = {r.cliente_id: (r.segmento_cliente, r.ranking_receita) for r in seg.collect()}
    assert got == {1: ("REGULAR", 5), 2: ("TOP_TIER", 4), 3: ("TOP_TIER", 3), 4: ("VIP", 2), 5: ("REGULAR", 1)}


def test_vip_threshold_is_a_parameter(spark):
    seg = marts.clientes_segmentacao(_receita(spark, ["12000"]), vip=15000)
    assert seg.first().segmento_cliente == "TOP_TIER"


def test_global_rank_matches_a_plain_window_on_many_ties(spark):
    # 3,000 customers on 7 revenue values: long runs of ties broken by id.
    rows = [(i, f"n{i % 5}", ["SP", "RJ", None][i % 3], D(str((i * 7919) % 7 * 100)), 1, 1.0, None, None)
            for i in range(3000)]
    df = spark.createDataFrame(
        rows,
        "id_cliente bigint, nome_cliente string, estado string, receita_total decimal(38,2), "
        "total_compras bigint, ticket_medio double, primeira_compra date, ultima_compra date",
    ).repartition(13)
    got = {(r.cliente_id, r.estado, r.nome_cliente): r.ranking_receita for r in marts.clientes_segmentacao(df).collect()}
    expected = sorted(rows, key=lambda r: (-r[3], r[0], r[2] or "", r[1]))
    assert sorted(got.values()) == list(range(1, 3001))
    assert all(got[(r[0], r[2], r[1])] == k + 1 for k, r in enumerate(expected))


def test_repeated_customer_rows_repeat_sales(spark):
    sv = silver(spark, [sale(1, dt.datetime(2024, 1, 1, 10), 7, 1, 1, "100.00"),
                        sale(2, dt.datetime(2024, 1, 2, 10), 7, 1, 2, "50.00"),
                        sale(3, dt.datetime(2024, 1, 3, 10), 99, 1, 1, "5.00")])
    clientes = spark.createDataFrame(
        [(7, "Ana", "SP", "Brasil", None), (7, "Ana", "SP", "Brasil", None), (7, "Ana", "sp", "Brasil", None)], CLIENTES)
    got = {(r.id_cliente, r.estado): r for r in marts.int_receita_por_cliente(sv, clientes).collect()}
    assert got[(7, "SP")].receita_total == D("400.00")
    assert got[(7, "SP")].total_compras == 2 and got[(7, "SP")].ticket_medio == 100.0
    assert got[(7, "sp")].receita_total == D("200.00")
    assert got[(99, None)].nome_cliente is None


def _pricing(spark, ours, quotes):
    produtos = spark.createDataFrame(
        [(i + 1, f"p{i}", "Cat", "M", D(p) if p is not None else None, None) for i, p in enumerate(ours)], PRODUTOS)
    rows = [(pid, comp, D(price) if price is not None else None, dt.datetime(2025, 5, 5)) for pid, comp, price in quotes]
    q = layers.silver_preco_competidores(spark.createDataFrame(rows, PRECO_COMPETIDORES))
    vendas = silver(spark, [sale(1, dt.datetime(2025, 1, 1), 1, 1, 2, "10.00")])
    return marts.precos_competitividade(layers.silver_produtos(produtos), q, marts.int_vendas_por_produto(vendas))


def test_price_classes(spark):
    ours = ["111", "110", "100", "90", "89", None]
    quotes = [(i + 1, c, p) for i in range(len(ours)) for c, p in (("A", "90"), ("B", "110"))]
    got = {r.produto_id: r.classificacao_preco for r in _pricing(spark, ours, quotes).collect()}
    assert got == {1: "MAIS_CARO_QUE_TODOS", 2: "ACIMA_DA_MEDIA", 3: "NA_MEDIA", 4: "ABAIXO_DA_MEDIA",
                   5: "MAIS_BARATO_QUE_TODOS", 6: "NA_MEDIA"}


def test_mean_over_all_quotes_and_distinct_competitors(spark):
    r = _pricing(spark, ["250"], [(1, "A", "100"), (1, "A", "200"), (1, "B", "300")]).first()
    assert (r.preco_medio_concorrentes, r.total_concorrentes) == (200.0, 2)
    assert (r.diferenca_percentual_vs_media, r.diferenca_percentual_vs_minimo) == (25.0, 150.0)
    assert r.classificacao_preco == "ACIMA_DA_MEDIA"
    assert (r.receita_total, r.quantidade_total) == (D("20.00"), 2)


def test_zero_quote_and_missing_quotes(spark):
    pc = _pricing(spark, ["10", "10", "10", "10"], [(1, "A", "0"), (2, "A", None), (3, "A", "5")])
    rows = sorted(pc.collect(), key=lambda r: r.produto_id)
    assert [r.produto_id for r in rows] == [1, 3]  # 2 has only a NULL quote, 4 no quote
    assert rows[0].diferenca_percentual_vs_media is None and rows[0].classificacao_preco == "MAIS_CARO_QUE_TODOS"
    assert (rows[0].receita_total, rows[1].receita_total, rows[1].quantidade_total) == (D("20.00"), D("0.00"), 0)


def test_null_gap_sorts_first_in_report_and_last_in_alerts(spark):
    pc = _pricing(spark, ["10", "300"], [(1, "A", "0"), (2, "A", "100")])
    assert report.report_critical_products(pc).first().nome_produto == "p0"
    assert [r.produto_id for r in dashboard.price_alerts(pc).collect()] == [2, 1]


def test_customer_figures_of_dashboard_and_report_differ(spark):
    day = dt.date(2024, 3, 4)
    sv = silver(spark, [sale(1, dt.datetime(2024, 3, 4, 9), 1, 1, 1, "10"),
                        sale(2, dt.datetime(2024, 3, 4, 9, 30), 2, 1, 1, "30"),
                        sale(3, dt.datetime(2024, 3, 4, 10), 1, 1, 1, "50"),
                        sale(4, dt.datetime(2024, 3, 4, 11), 3, 1, 1, "110")])
    vt = marts.vendas_temporais(sv)
    k = dashboard.sales_kpis(vt).first()
    assert (k.clientes, k.ticket, k.vendas, k.receita) == (2, 50.0, 4, D("200.00"))
    r = report.report_recent_sales(vt).first()
    assert (r.data_venda, r.clientes, r.ticket_medio) == (day, 4, 60.0)
    empty = dashboard.sales_kpis(vt, month=7).first()
    assert (empty.receita, empty.vendas, empty.ticket, empty.clientes) == (D("0.00"), 0, 0.0, 0)


def test_weekdays_monday_first_with_mart_spelling(spark):
    sv = silver(spark, [sale(i, dt.datetime(2024, 1, 1 + i, 12), 1, 1, 1, "1") for i in range(7)])
    got = [(r.dia_semana_nome, r.posicao) for r in dashboard.revenue_by_weekday(marts.vendas_temporais(sv)).collect()]
    assert got == [("Segunda", 1), ("Terca", 2), ("Quarta", 3), ("Quinta", 4), ("Sexta", 5), ("Sabado", 6),
                   ("Domingo", 7)]


def test_display_texts(spark):
    df = spark.createDataFrame([(D("1234567.89"), 1234.9, 0.25), (D("-5.50"), 0.0, 0.0), (None, None, -3.26)],
                               "m decimal(38,2), i double, p double")
    got = df.select(formatting.brl(F.col("m")), formatting.intbr(F.col("i")), formatting.pct(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [("R$ 1.234.567,89", "1.234", "+0.2%"), ("R$ -5,50", "0", "0.0%"),
                                       (None, None, "-3.3%")]


def test_display_columns_on_any_frame(spark):
    df = spark.createDataFrame([(D("1000.5"), 12345, 3.25)], "m decimal(18,2), q bigint, p double")
    r = dashboard.display_columns(df, money=["m"], ints=["q"], pcts={"p": "p_txt"}).first()
    assert (r.m_fmt, r.q_fmt, r.p_txt) == ("R$ 1.000,50", "12.345", "+3.2%")
