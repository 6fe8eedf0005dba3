"""Analyses over sales, products and quotes.

Facts are aggregated per key before they meet a dimension (partial
aggregation runs in every task, so a hot customer or product is reduced to
one row per task before any shuffle). Dimension rows are reduced to their
distinct versions with a multiplicity, and sums are scaled by it exactly,
which gives the same result as joining every fact row to every matching
dimension row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.history import latest_quotes
from vitrine.operators.joins import dealt, distinct_keys, salted_join
from vitrine.operators.ranking import global_row_number


def _revenue():
    return F.col("quantidade") * F.col("preco_unitario")


def top_products_by_revenue(vendas: DataFrame, produtos: DataFrame, n: int = 20) -> DataFrame:
    """The n best-selling product ids by revenue (NULL revenue last, ties by
    id), with the smallest non-NULL name and category of their rows."""
    per_product = (
        vendas.where(F.col("id_produto").isNotNull())
        .groupBy("id_produto")
        .agg(
            F.sum(_revenue()).cast("decimal(38,2)").alias("receita_total"),
            F.sum("quantidade").alias("quantidade_total"),
        )
    )
    order = [F.col("receita_total").desc_nulls_last(), F.col("id_produto").asc()]
    top = per_product.orderBy(*order).limit(int(n))
    # ``top`` has at most n rows, a bound set by the caller.
    names = (
        produtos.join(F.broadcast(top.select("id_produto")), "id_produto", "left_semi")
        .groupBy("id_produto")
        .agg(F.min("nome_produto").alias("nome_produto"), F.min("categoria").alias("categoria"))
    )
    ranked = top.join(names, "id_produto", "left").withColumn(
        "posicao", F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return ranked.select("posicao", "id_produto", "nome_produto", "categoria", "receita_total", "quantidade_total")


def unsold_products(produtos: DataFrame, vendas: DataFrame) -> DataFrame:
    """Catalogue rows whose id appears in no sale."""
    sold = distinct_keys(vendas, "id_produto")
    return produtos.join(sold, "id_produto", "left_anti")


def customers_without_sales(clientes: DataFrame, vendas: DataFrame) -> DataFrame:
    """Customer rows whose id appears in no sale."""
    buyers = distinct_keys(vendas, "id_cliente")
    return clientes.join(buyers, "id_cliente", "left_anti")


def competitor_gap_by_category(quotes: DataFrame, produtos: DataFrame) -> DataFrame:
    """Mean gap between our current price and each competitor's latest
    positive quote, per category and competitor."""
    latest = latest_quotes(quotes.where(F.col("data_coleta").isNotNull())).where(
        F.col("preco_concorrente") > F.lit(0)
    )
    ours = produtos.where(F.col("preco_atual").isNotNull()).select("id_produto", "categoria", "preco_atual")
    pairs = latest.join(ours, "id_produto", "inner")
    q = F.col("preco_concorrente").cast("double")
    gap = (F.col("preco_atual").cast("double") - q) / q * F.lit(100.0)
    return pairs.groupBy("categoria", "nome_concorrente").agg(
        F.count(F.lit(1)).alias("pares"),
        F.avg(gap).alias("dif_media_pct"),
        F.count_if(F.col("preco_atual") > F.col("preco_concorrente")).alias("mais_caro"),
    )


def quote_coverage_by_competitor(quotes: DataFrame) -> DataFrame:
    """Products quoted, rows and missing prices per competitor and date."""
    return quotes.groupBy(
        "nome_concorrente", F.col("data_coleta").cast("date").alias("data_coleta_date")
    ).agg(
        F.count_distinct("id_produto").alias("produtos_cotados"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("preco_concorrente").isNull()).alias("precos_nulos"),
    )


def customer_first_purchase_cohorts(vendas: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first timed purchase, with
    their lifetime revenue and distinct purchases."""
    known = vendas.where(F.col("id_cliente").isNotNull())
    per_customer = known.groupBy("id_cliente").agg(
        F.min("data_venda").alias("_first"), F.sum(_revenue()).alias("_rev")
    ).where(F.col("_first").isNotNull())
    cohort = per_customer.select(
        "id_cliente",
        F.year("_first").alias("ano_coorte"),
        F.month("_first").alias("mes_coorte"),
        "_rev",
    )
    sizes = cohort.groupBy("ano_coorte", "mes_coorte").agg(
        F.count(F.lit(1)).alias("clientes"), F.sum("_rev").cast("decimal(38,2)").alias("receita_total")
    )
    pairs = known.where(F.col("id_venda").isNotNull()).select("id_cliente", "id_venda").distinct()
    purchases = (
        salted_join(pairs, cohort.select("id_cliente", "ano_coorte", "mes_coorte"), "id_cliente", "id_venda")
        .groupBy("ano_coorte", "mes_coorte")
        .agg(F.count_distinct("id_venda").alias("compras"))
    )
    return sizes.join(purchases, ["ano_coorte", "mes_coorte"], "left").select(
        "ano_coorte", "mes_coorte", "clientes", "receita_total",
        F.coalesce(F.col("compras"), F.lit(0)).cast("long").alias("compras"),
    )


def revenue_by_category_month(silver_vendas: DataFrame, produtos: DataFrame) -> DataFrame:
    """Revenue, units and distinct sales per category and calendar month.

    Each sale counts once per product row with its id (unknown ids fall
    under a NULL category). Products are mapped to categories first; then the
    rows of one sale are added up per month and category, scaled by the product
    row count, and the sales counted."""
    cats = produtos.groupBy("id_produto", "categoria").agg(F.count(F.lit(1)).alias("_m"))
    rows = silver_vendas.select("ano_venda", "mes_venda", "id_produto", "id_venda", "receita_total", "quantidade")
    m = F.coalesce(F.col("_m"), F.lit(1))
    keys = ["ano_venda", "mes_venda", "categoria"]
    mapped = salted_join(rows, cats, "id_produto", "id_venda", "left").select(
        *keys, "id_venda", (F.col("receita_total") * m).alias("_rev"), (F.col("quantidade") * m).alias("_qty")
    )
    per_sale = dealt(mapped, silver_vendas.count(), *keys, "id_venda").groupBy(*keys, "id_venda").agg(
        F.sum("_rev").alias("_rev"), F.sum("_qty").alias("_qty")
    )
    return per_sale.groupBy(*keys).agg(
        F.sum("_rev").cast("decimal(38,2)").alias("receita_total"),
        F.sum("_qty").cast("long").alias("quantidade_total"),
        F.count("id_venda").alias("total_vendas"),
    )


def channel_mix_by_month(silver_vendas: DataFrame) -> DataFrame:
    """Revenue, rows and revenue share per channel (exact text) and month.
    The month total is a window over the aggregated rows (a few channels
    per month), not over sales."""
    per_channel = silver_vendas.groupBy("ano_venda", "mes_venda", "canal_venda").agg(
        F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
        F.count(F.lit(1)).alias("linhas"),
    )
    month_total = F.sum("receita_total").over(Window.partitionBy("ano_venda", "mes_venda"))
    share = F.when(
        month_total != F.lit(0),
        F.col("receita_total").cast("double") / month_total.cast("double"),
    )
    return per_channel.select("ano_venda", "mes_venda", "canal_venda", "receita_total", "linhas", share.alias("participacao"))


def monthly_revenue_growth(silver_vendas: DataFrame) -> DataFrame:
    """Revenue per month, the previous calendar month's revenue and the
    change in percent. The previous month is found with an equi-join on a
    month index, so no window needs a global order."""
    monthly = (
        silver_vendas.where(F.col("data_venda").isNotNull())
        .groupBy("ano_venda", "mes_venda")
        .agg(F.sum("receita_total").cast("decimal(38,2)").alias("receita"))
        .withColumn("_idx", F.col("ano_venda") * F.lit(12) + F.col("mes_venda") - F.lit(1))
    )
    prev = monthly.select((F.col("_idx") + F.lit(1)).alias("_idx"), F.col("receita").alias("receita_anterior"))
    a = F.col("receita_anterior")
    growth = F.when(
        a > F.lit(0), (F.col("receita").cast("double") - a.cast("double")) / a.cast("double") * F.lit(100.0)
    )
    return monthly.join(prev, "_idx", "left").select(
        "ano_venda", "mes_venda", "receita", "receita_anterior", growth.alias("variacao_pct")
    )


def weekday_hour_revenue(silver_vendas: DataFrame) -> DataFrame:
    """Revenue and distinct sales per weekday (0 = Sunday) and hour."""
    return (
        silver_vendas.where(F.col("data_venda").isNotNull())
        .groupBy("dia_semana", "hora_venda")
        .agg(
            F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
            F.count_distinct("id_venda").alias("total_vendas"),
        )
    )


def _quintile(rank: str, n: int) -> Column:
    """5 for the first fifth of ranks 1..n, down to 1 for the last fifth."""
    return (F.lit(5) - F.floor((F.col(rank) - F.lit(1)) * F.lit(5) / n)).cast("int")


def customer_rfm(vendas: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer, with scores 1-5.

    Per non-NULL id_cliente: recencia_dias = days from the last timed
    purchase date to ``as_of`` (default: the day after the newest sale), NULL
    without a timed purchase; frequencia = distinct non-NULL id_venda;
    monetario = sum of quantity x price (NULL when none). Each score is the
    customer's fifth in an exact ranking of all customers (ties by id):
    most recent, most frequent and largest spender score 5. The three
    rankings use the distributed row numbering, never one task."""
    per_customer = (
        vendas.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.max(F.col("data_venda").cast("date")).alias("_last"),
            F.count_distinct("id_venda").alias("frequencia"),
            F.sum(_revenue()).cast("decimal(38,2)").alias("monetario"),
        )
    )
    if as_of is None:
        newest = vendas.agg(F.max(F.col("data_venda").cast("date"))).first()[0]
        ref = F.date_add(F.lit(newest), 1) if newest is not None else F.lit(None).cast("date")
    else:
        ref = F.lit(as_of).cast("date")
    scored = per_customer.select(
        "id_cliente", F.datediff(ref, F.col("_last")).alias("recencia_dias"), "frequencia", "monetario"
    )
    scored = global_row_number(scored, [F.col("recencia_dias").asc_nulls_last(), F.col("id_cliente")], "_r")
    scored = global_row_number(scored, [F.col("frequencia").desc(), F.col("id_cliente")], "_f")
    scored = global_row_number(scored, [F.col("monetario").desc_nulls_last(), F.col("id_cliente")], "_m")
    n = scored.count()
    return scored.select(
        "id_cliente",
        F.col("recencia_dias").cast("int").alias("recencia_dias"),
        "frequencia",
        "monetario",
        _quintile("_r", n).alias("r_score"),
        _quintile("_f", n).alias("f_score"),
        _quintile("_m", n).alias("m_score"),
    ).withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))
