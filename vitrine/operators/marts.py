"""Intermediate aggregates and the three gold marts.

Join semantics follow a left join of facts to dimension rows: every
dimension row with the fact's key matches, so an identical repeated
dimension row repeats the facts, and copies that differ form separate groups.
To keep hot keys (one customer or product may hold a large share of all
sales) out of any single task, facts are aggregated per key *before* the
join (partial aggregation runs map-side), and the dimension is reduced to
its distinct versions with their multiplicity ``m``. Sums are then scaled by
``m`` exactly in decimal; counts of distinct ids, minima and maxima are
unaffected by repetition. The join then sees one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.rules import (
    TOP_TIER_DEFAULT,
    VIP_DEFAULT,
    classe_preco,
    dia_semana_nome,
    mean_of,
    percent_gap,
    segmento_cliente,
)
from vitrine.operators.joins import HOT_KEY_ROWS, dealt, hot_keys, null_safe_join
from vitrine.operators.ranking import global_row_number

CLIENTES_SEGMENTACAO_COLUMNS = [
    "cliente_id", "nome_cliente", "estado", "receita_total", "total_compras", "ticket_medio",
    "primeira_compra", "ultima_compra", "segmento_cliente", "ranking_receita",
]

VENDAS_TEMPORAIS_COLUMNS = [
    "data_venda", "ano_venda", "mes_venda", "dia_venda", "dia_semana_nome", "hora_venda",
    "receita_total", "quantidade_total", "total_vendas", "total_clientes_unicos", "ticket_medio",
]

PRECOS_COMPETITIVIDADE_COLUMNS = [
    "produto_id", "nome_produto", "categoria", "marca", "nosso_preco", "preco_medio_concorrentes",
    "preco_minimo_concorrentes", "preco_maximo_concorrentes", "total_concorrentes",
    "diferenca_percentual_vs_media", "diferenca_percentual_vs_minimo", "classificacao_preco",
    "receita_total", "quantidade_total",
]


def dimension_versions(dim: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct versions of dimension rows on ``cols`` with their row count ``_m``."""
    return dim.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))


def int_receita_por_cliente(silver_vendas: DataFrame, silver_clientes: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Revenue, distinct purchases, mean ticket and first and last purchase
    date per (id_cliente, nome_cliente, estado) seen in sales. Sales of
    unknown or NULL customers keep NULL name and state; customers without
    sales are absent."""
    # Nearly every sale has an id of its own, so tasks that read sales would fill
    # their memory with ids and merge hardly any: the rows are dealt by customer
    # first. Only those of customers with very many are dealt by sale as well.
    sales, rows = silver_vendas.select("id_cliente", "id_venda", "receita_total", "data_venda_date"), silver_vendas.count()

    def totals(part: DataFrame, *keys: str) -> DataFrame:
        return dealt(part, rows, *keys).groupBy("id_cliente").agg(
            F.sum("receita_total").alias("_rev"),
            F.count("receita_total").alias("_n"),
            F.count_distinct("id_venda").alias("total_compras"),
            F.min("data_venda_date").alias("primeira_compra"),
            F.max("data_venda_date").alias("ultima_compra"),
        )

    unknown = F.col("id_cliente").isNull()
    hot = hot_keys(sales, "id_cliente", hot_rows)
    if hot.isEmpty() and sales.where(unknown).count() < hot_rows:
        per_customer = totals(sales, "id_cliente")
    else:
        many = sales.join(hot, "id_cliente", "left_semi").unionByName(sales.where(unknown))
        few = sales.where(~unknown).join(hot, "id_cliente", "left_anti")
        per_customer = totals(few, "id_cliente").unionByName(totals(many, "id_cliente", "id_venda"))
    versions = dimension_versions(silver_clientes, ["id_cliente", "nome_cliente", "estado"])
    joined = per_customer.join(versions, "id_cliente", "left")
    m = F.coalesce(F.col("_m"), F.lit(1))
    revenue = (F.col("_rev") * m).cast("decimal(38,2)")
    return joined.select(
        "id_cliente",
        "nome_cliente",
        "estado",
        revenue.alias("receita_total"),
        "total_compras",
        mean_of(revenue, F.col("_n") * m).alias("ticket_medio"),
        "primeira_compra",
        "ultima_compra",
    )


def int_vendas_por_produto(silver_vendas: DataFrame) -> DataFrame:
    """Revenue and units per product id over all sales (NULL id is a group)."""
    return silver_vendas.groupBy("id_produto").agg(
        F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
        F.sum("quantidade").alias("quantidade_total"),
    )


def vendas_temporais(silver_vendas: DataFrame) -> DataFrame:
    """Hourly sales mart: one row per (date, hour) with sales; NULL times form
    one group.

    Two distinct counts in one aggregate make Spark replicate every row once
    per distinct column (Expand). Instead, sums and each distinct count are
    separate aggregates over the same hours (each reads only its columns; ids
    are dealt to tasks before they are told apart), joined on the hour afterwards: one row per
    hour on each side. Calendar parts are derived from the date after
    aggregating, so shuffles carry two grouping keys instead of six."""
    keys = ["data_venda", "hora_venda"]
    hours = silver_vendas.withColumnRenamed("data_venda", "_ts").withColumnRenamed("data_venda_date", "data_venda")
    sums = hours.groupBy(*keys).agg(
        F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
        F.sum("quantidade").alias("quantidade_total"),
        F.count("receita_total").alias("_n"),
    )
    rows = silver_vendas.count()
    ids = lambda name: dealt(hours.select(*keys, name), rows, *keys, name)
    sales = ids("id_venda").groupBy(*keys).agg(F.count_distinct("id_venda").alias("total_vendas"))
    buyers = ids("id_cliente").groupBy(*keys).agg(F.count_distinct("id_cliente").alias("total_clientes_unicos"))
    hourly = null_safe_join(null_safe_join(sums, sales, keys), buyers, keys)
    d = F.col("data_venda")
    return hourly.select(
        "data_venda",
        F.year(d).alias("ano_venda"),
        F.month(d).alias("mes_venda"),
        F.dayofmonth(d).alias("dia_venda"),
        dia_semana_nome(d).alias("dia_semana_nome"),
        "hora_venda",
        "receita_total",
        "quantidade_total",
        "total_vendas",
        "total_clientes_unicos",
        mean_of(F.col("receita_total"), F.col("_n")).alias("ticket_medio"),
    )


def clientes_segmentacao(
    receita_por_cliente: DataFrame, vip=VIP_DEFAULT, top_tier=TOP_TIER_DEFAULT
) -> DataFrame:
    """Customer segment and global revenue rank.

    ``ranking_receita`` numbers all rows 1..n by revenue descending with NULL
    revenue first, ties broken by id, state and name ascending (NULLs first),
    computed without a single-partition window."""
    seg = receita_por_cliente.select(
        F.col("id_cliente").alias("cliente_id"),
        "nome_cliente",
        "estado",
        "receita_total",
        "total_compras",
        "ticket_medio",
        "primeira_compra",
        "ultima_compra",
        segmento_cliente(F.col("receita_total"), vip, top_tier).alias("segmento_cliente"),
    )
    order = [
        F.col("receita_total").desc_nulls_first(),
        F.col("cliente_id").asc_nulls_first(),
        F.col("estado").asc_nulls_first(),
        F.col("nome_cliente").asc_nulls_first(),
    ]
    return global_row_number(seg, order, "ranking_receita").select(*CLIENTES_SEGMENTACAO_COLUMNS)


def quote_stats_per_product(silver_quotes: DataFrame) -> DataFrame:
    """Per product id: exact sum and count of non-NULL quote prices, minimum,
    maximum and distinct competitor names."""
    return silver_quotes.groupBy("id_produto").agg(
        F.sum("preco_concorrente").alias("_sum"),
        F.count("preco_concorrente").alias("_n"),
        F.min("preco_concorrente").alias("preco_minimo_concorrentes"),
        F.max("preco_concorrente").alias("preco_maximo_concorrentes"),
        F.count_distinct("nome_concorrente").alias("total_concorrentes"),
    )


def precos_competitividade(
    silver_produtos: DataFrame, silver_quotes: DataFrame, vendas_por_produto: DataFrame
) -> DataFrame:
    """Our price against all competitor quotes per product version.

    Products with no non-NULL quote are left out (the mean is NULL), so the
    join to quote statistics is an inner join. The class compares our price
    with the mean exactly: ``price * n`` against the decimal sum."""
    versions = dimension_versions(
        silver_produtos, ["id_produto", "nome_produto", "categoria", "marca", "preco_atual"]
    )
    stats = quote_stats_per_product(silver_quotes).where(F.col("_n") > 0)
    pp = versions.join(stats, "id_produto", "inner")
    m = F.col("_m")
    total = (F.col("_sum") * m).cast("decimal(38,2)")
    n = F.col("_n") * m
    ours = F.col("preco_atual")
    mean = mean_of(total, n)
    classe = classe_preco(ours, F.col("preco_maximo_concorrentes"), F.col("preco_minimo_concorrentes"), F.col("_sum"), F.col("_n"))
    priced = pp.select(
        F.col("id_produto").alias("produto_id"),
        "nome_produto",
        "categoria",
        "marca",
        ours.alias("nosso_preco"),
        mean.alias("preco_medio_concorrentes"),
        "preco_minimo_concorrentes",
        "preco_maximo_concorrentes",
        "total_concorrentes",
        percent_gap(ours, mean).alias("diferenca_percentual_vs_media"),
        percent_gap(ours, F.col("preco_minimo_concorrentes")).alias("diferenca_percentual_vs_minimo"),
        classe.alias("classificacao_preco"),
    )
    sales = vendas_por_produto.where(F.col("id_produto").isNotNull()).select(
        F.col("id_produto").alias("produto_id"),
        F.col("receita_total").alias("_rt"),
        F.col("quantidade_total").alias("_qt"),
    )
    return priced.join(sales, "produto_id", "left").select(
        *PRECOS_COMPETITIVIDADE_COLUMNS[:-2],
        F.coalesce(F.col("_rt"), F.lit(0).cast("decimal(38,2)")).alias("receita_total"),
        F.coalesce(F.col("_qt"), F.lit(0).cast("long")).alias("quantidade_total"),
    )
