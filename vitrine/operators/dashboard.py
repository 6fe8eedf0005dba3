"""Dashboard datasets computed over the gold marts.

Each function takes a mart DataFrame and filter parameters and returns the
rows behind one chart or KPI card. Conventions of the dashboard: ``month``
0 (or None) means every month, and a month matches in every year; an empty
``categories`` list means every category. Groupings drop NULL keys and sums
over nothing are 0, as a dashboard shows them.

All are aggregations over small marts (one row per hour, customer version or
product version); none needs a join, and single-row KPIs use plain global
aggregates, which Spark computes with partial aggregation in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import formatting
from vitrine.functions.rules import posicao_dia_semana, rotulo_mes


def _zero_money():
    return F.lit(0).cast("decimal(38,2)")


def filter_month(vendas_temporais: DataFrame, month=0) -> DataFrame:
    """Rows of one month number (in every year), or all rows for 0/None."""
    if month:
        return vendas_temporais.where(F.col("mes_venda") == F.lit(int(month)))
    return vendas_temporais


def filter_categories(precos: DataFrame, categories=None) -> DataFrame:
    """Rows whose category is one of ``categories`` exactly; all for none."""
    if categories:
        return precos.where(F.col("categoria").isin(list(categories)))
    return precos


def sales_months(vendas_temporais: DataFrame) -> DataFrame:
    """Distinct months with sales, with their short Portuguese label."""
    return (
        vendas_temporais.where(F.col("mes_venda").isNotNull())
        .select("mes_venda")
        .distinct()
        .select("mes_venda", rotulo_mes(F.col("mes_venda")).alias("rotulo"))
        .orderBy("mes_venda")
    )


def sales_kpis(vendas_temporais: DataFrame, month=0) -> DataFrame:
    """Revenue, sales, ticket (revenue / sales, 0 without sales) and the
    customer figure: per date the largest hourly distinct-customer count,
    summed over dates. The customer figure is not a distinct count."""
    kept = filter_month(vendas_temporais, month)
    per_day = kept.groupBy("data_venda").agg(
        F.sum("receita_total").alias("_r"),
        F.sum("total_vendas").alias("_v"),
        F.max("total_clientes_unicos").alias("_c"),
    )
    totals = per_day.agg(
        F.coalesce(F.sum("_r"), _zero_money()).cast("decimal(38,2)").alias("receita"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("vendas"),
        F.coalesce(
            F.sum(F.when(F.col("data_venda").isNotNull(), F.col("_c"))), F.lit(0)
        ).cast("long").alias("clientes"),
    )
    ticket = F.coalesce(F.try_divide(F.col("receita").cast("double"), F.col("vendas").cast("double")), F.lit(0.0))
    return totals.select("receita", "vendas", ticket.alias("ticket"), "clientes")


def revenue_by_day(vendas_temporais: DataFrame, month=0) -> DataFrame:
    """Revenue per calendar date, ascending."""
    return (
        filter_month(vendas_temporais, month)
        .where(F.col("data_venda").isNotNull())
        .groupBy("data_venda")
        .agg(F.coalesce(F.sum("receita_total"), _zero_money()).cast("decimal(38,2)").alias("receita_total"))
        .orderBy("data_venda")
    )


def revenue_by_weekday(vendas_temporais: DataFrame, month=0) -> DataFrame:
    """Revenue per weekday, Monday (posicao 1) to Sunday (7)."""
    return (
        filter_month(vendas_temporais, month)
        .where(F.col("dia_semana_nome").isNotNull())
        .groupBy("dia_semana_nome")
        .agg(F.coalesce(F.sum("receita_total"), _zero_money()).cast("decimal(38,2)").alias("receita_total"))
        .select("dia_semana_nome", posicao_dia_semana(F.col("dia_semana_nome")).alias("posicao"), "receita_total")
        .orderBy("posicao")
    )


def sales_by_hour(vendas_temporais: DataFrame, month=0) -> DataFrame:
    """Number of sales per hour of day across dates, ascending hour."""
    return (
        filter_month(vendas_temporais, month)
        .where(F.col("hora_venda").isNotNull())
        .groupBy("hora_venda")
        .agg(F.coalesce(F.sum("total_vendas"), F.lit(0)).cast("long").alias("total_vendas"))
        .orderBy("hora_venda")
    )


def customer_kpis(clientes_segmentacao: DataFrame) -> DataFrame:
    """Customers, VIP count, VIP revenue and the unweighted mean ticket."""
    vip = F.col("segmento_cliente") == F.lit("VIP")
    return clientes_segmentacao.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(vip).alias("n_vip"),
        F.coalesce(F.sum(F.when(vip, F.col("receita_total"))), _zero_money()).cast("decimal(38,2)").alias("rec_vip"),
        F.avg("ticket_medio").alias("ticket_med"),
    )


def customers_by_segment(clientes_segmentacao: DataFrame) -> DataFrame:
    return clientes_segmentacao.groupBy("segmento_cliente").agg(F.count(F.lit(1)).alias("total"))


def revenue_by_segment(clientes_segmentacao: DataFrame) -> DataFrame:
    return clientes_segmentacao.groupBy("segmento_cliente").agg(
        F.coalesce(F.sum("receita_total"), _zero_money()).cast("decimal(38,2)").alias("receita_total")
    )


def top_customers(clientes_segmentacao: DataFrame, n: int = 10) -> DataFrame:
    """The customers ranked 1..n, shown by revenue ascending. The rank is
    stored in the mart, so this is a filter, not a global sort."""
    return clientes_segmentacao.where(F.col("ranking_receita") <= F.lit(int(n))).orderBy(
        F.col("receita_total").asc_nulls_first(), F.col("ranking_receita").desc()
    )


def customers_by_state(clientes_segmentacao: DataFrame) -> DataFrame:
    """Customer count per non-NULL state (exact text), largest first."""
    return (
        clientes_segmentacao.where(F.col("estado").isNotNull())
        .groupBy("estado")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("estado"))
    )


def customer_detail(clientes_segmentacao: DataFrame, segment: str = "Todos") -> DataFrame:
    """Mart rows of one segment, or every row for 'Todos'."""
    if segment and segment != "Todos":
        return clientes_segmentacao.where(F.col("segmento_cliente") == F.lit(segment))
    return clientes_segmentacao


def pricing_categories(precos: DataFrame) -> DataFrame:
    return precos.where(F.col("categoria").isNotNull()).select("categoria").distinct().orderBy("categoria")


def pricing_kpis(precos: DataFrame, categories=None) -> DataFrame:
    """Products compared, dearer than all, cheaper than all, mean gap."""
    kept = filter_categories(precos, categories)
    cls = F.col("classificacao_preco")
    return kept.agg(
        F.count(F.lit(1)).alias("total_prod"),
        F.count_if(cls == F.lit("MAIS_CARO_QUE_TODOS")).alias("n_caros"),
        F.count_if(cls == F.lit("MAIS_BARATO_QUE_TODOS")).alias("n_baratos"),
        F.avg("diferenca_percentual_vs_media").alias("dif_med"),
    )


def products_by_position(precos: DataFrame, categories=None) -> DataFrame:
    return (
        filter_categories(precos, categories)
        .groupBy("classificacao_preco")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def price_gap_by_category(precos: DataFrame, categories=None) -> DataFrame:
    """Mean gap to the competitor mean per category, highest first."""
    return (
        filter_categories(precos, categories)
        .where(F.col("categoria").isNotNull())
        .groupBy("categoria")
        .agg(F.avg("diferenca_percentual_vs_media").alias("dif_media"))
        .orderBy(F.col("dif_media").desc_nulls_last(), "categoria")
    )


def price_gap_vs_volume(precos: DataFrame, categories=None) -> DataFrame:
    """Per product: gap, units, class and a point size = revenue floored at 1."""
    rt = F.col("receita_total")
    return filter_categories(precos, categories).select(
        "produto_id",
        "nome_produto",
        "categoria",
        "nosso_preco",
        "classificacao_preco",
        "diferenca_percentual_vs_media",
        "quantidade_total",
        F.when(rt < F.lit(1), F.lit(1).cast("decimal(38,2)")).otherwise(rt).cast("decimal(38,2)").alias("tamanho"),
    )


def price_alerts(precos: DataFrame, categories=None) -> DataFrame:
    """Products dearer than every competitor, largest gap first (NULL last)."""
    return (
        filter_categories(precos, categories)
        .where(F.col("classificacao_preco") == F.lit("MAIS_CARO_QUE_TODOS"))
        .select(
            "produto_id",
            "nome_produto",
            "categoria",
            "nosso_preco",
            "preco_maximo_concorrentes",
            "diferenca_percentual_vs_media",
        )
        .orderBy(F.col("diferenca_percentual_vs_media").desc_nulls_last(), "produto_id")
    )


def display_columns(df: DataFrame, money=None, ints=None, pcts=None, suffix: str = "_fmt") -> DataFrame:
    """Adds Brazilian display text next to chosen columns of any mart: money
    (``R$ 1.234,50``), whole numbers (``1.234``) and percentages (``+3.2%``).
    ``money``, ``ints`` and ``pcts`` map a column to its text column's name,
    or list columns whose text is named ``<column><suffix>``."""

    def named(spec):
        if not spec:
            return {}
        return dict(spec) if isinstance(spec, dict) else {c: c + suffix for c in spec}

    texts = []
    for fmt, spec in ((formatting.brl, money), (formatting.intbr, ints), (formatting.pct, pcts)):
        texts += [fmt(F.col(c)).alias(out) for c, out in named(spec).items()]
    return df.select("*", *texts)


def display_formatting(precos: DataFrame) -> DataFrame:
    """Adds Brazilian display texts to every pricing mart row."""
    shown = display_columns(
        precos,
        money={"nosso_preco": "preco_fmt", "receita_total": "receita_fmt"},
        ints={"quantidade_total": "quantidade_fmt"},
        pcts={"diferenca_percentual_vs_media": "gap_fmt"},
    )
    return shown.select(
        "produto_id", "nome_produto", "categoria", "marca", "nosso_preco",
        "preco_fmt", "receita_fmt", "quantidade_fmt", "gap_fmt",
    )
