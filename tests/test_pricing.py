"""The pricing mart against rows worked out by hand."""

from decimal import Decimal

from vitrine.operators.marts import precos_competitividade

PRICES = [(1, "10.00"), (2, "30.00"), (3, "5.00"), (4, "11.00"), (5, "9.00"), (6, "7.00"), (7, "1.00"), (7, "1.00"), (8, None)]
QUOTES = [(k, who, price) for k in (1, 2, 3, 4, 5, 7, 8) for who, price in (("A", "8.00"), ("B", "12.00"))]
QUOTES += [(6, "A", None), (1, "A", None), (9, "A", "1.00"), (4, "A", "10.00")]


def test_prices_by_hand(spark):
    money = lambda v: None if v is None else Decimal(v)
    products = spark.createDataFrame([(k, "n", "c", "m", money(p)) for k, p in PRICES],
                                     "id_produto long, nome_produto string, categoria string, marca string, preco_atual decimal(18,2)")
    quotes = spark.createDataFrame([(k, w, money(p)) for k, w, p in QUOTES], "id_produto long, nome_concorrente string, preco_concorrente decimal(18,2)")
    sales = spark.createDataFrame([(1, Decimal("50.00"), 5), (None, Decimal("1.00"), 1)], "id_produto long, receita_total decimal(38,2), quantidade_total long")
    got = {r.produto_id: (r.preco_medio_concorrentes, r.total_concorrentes, r.diferenca_percentual_vs_media, r.diferenca_percentual_vs_minimo,
                          r.classificacao_preco, r.receita_total, r.quantidade_total)
           for r in precos_competitividade(products, quotes, sales).collect()}
    none = (Decimal("0.00"), 0)
    assert got == {  # product 6 has no price to compare with, 9 is no product
        1: (10.0, 2, 0.0, 25.0, "NA_MEDIA", Decimal("50.00"), 5),
        2: (10.0, 2, 200.0, 275.0, "MAIS_CARO_QUE_TODOS", *none),
        3: (10.0, 2, -50.0, -37.5, "MAIS_BARATO_QUE_TODOS", *none),
        4: (10.0, 2, 10.0, 37.5, "ACIMA_DA_MEDIA", *none),
        5: (10.0, 2, -10.0, 12.5, "ABAIXO_DA_MEDIA", *none),
        7: (10.0, 2, -90.0, -87.5, "MAIS_BARATO_QUE_TODOS", *none),
        8: (10.0, 2, None, None, "NA_MEDIA", *none)}
