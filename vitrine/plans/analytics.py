"""Analysis jobs over the lake: products, customers, quotes and sales mix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import analytics as ops
from vitrine.operators import approx, baskets, forecast, layers, names, pricing, returns
from vitrine.plans.builds import stored_mart
from vitrine.sources.checkpoints import checkpointed
from vitrine.sources.lake import read_lake_table


def _t(spark, lake_root, name):
    return read_lake_table(spark, lake_root, name)


def _silver_vendas(spark, lake_root):
    return layers.silver_vendas(layers.bronze_vendas(_t(spark, lake_root, "vendas")))


def top_products_by_revenue(spark: SparkSession, lake_root: str, n: int = 20) -> DataFrame:
    """The n best-selling products by revenue, with name and category."""
    return ops.top_products_by_revenue(_t(spark, lake_root, "vendas"), _t(spark, lake_root, "produtos"), n)


def unsold_products(spark: SparkSession, lake_root: str) -> DataFrame:
    """Catalogue rows of products that never appear in sales."""
    return ops.unsold_products(_t(spark, lake_root, "produtos"), _t(spark, lake_root, "vendas"))


def customers_without_sales(spark: SparkSession, lake_root: str) -> DataFrame:
    """Registered customers who never bought."""
    return ops.customers_without_sales(_t(spark, lake_root, "clientes"), _t(spark, lake_root, "vendas"))


def competitor_gap_by_category(spark: SparkSession, lake_root: str) -> DataFrame:
    """Mean gap to each competitor's latest quote per category."""
    return ops.competitor_gap_by_category(_t(spark, lake_root, "preco_competidores"), _t(spark, lake_root, "produtos"))


def quote_coverage_by_competitor(spark: SparkSession, lake_root: str) -> DataFrame:
    """Quote collection coverage per competitor and date."""
    return ops.quote_coverage_by_competitor(_t(spark, lake_root, "preco_competidores"))


def customer_first_purchase_cohorts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Customers by month of first purchase, with lifetime revenue."""
    return ops.customer_first_purchase_cohorts(_t(spark, lake_root, "vendas"))


def revenue_by_category_month(spark: SparkSession, lake_root: str) -> DataFrame:
    """Revenue, units and sales per category and month."""
    return ops.revenue_by_category_month(_silver_vendas(spark, lake_root), _t(spark, lake_root, "produtos"))


def channel_mix_by_month(spark: SparkSession, lake_root: str) -> DataFrame:
    """Revenue, rows and share per channel and month."""
    return ops.channel_mix_by_month(_silver_vendas(spark, lake_root))


def monthly_revenue_growth(spark: SparkSession, lake_root: str) -> DataFrame:
    """Monthly revenue with the previous month and the change in percent."""
    return ops.monthly_revenue_growth(_silver_vendas(spark, lake_root))


def weekday_hour_revenue(spark: SparkSession, lake_root: str) -> DataFrame:
    """Revenue and sales per weekday and hour, for a heat map."""
    return ops.weekday_hour_revenue(_silver_vendas(spark, lake_root))


def customer_rfm(spark: SparkSession, lake_root: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 scores."""
    return ops.customer_rfm(_t(spark, lake_root, "vendas"), as_of)


def approx_hourly_unique_customers(spark: SparkSession, lake_root: str) -> DataFrame:
    """Estimated distinct buyers per date and hour."""
    return approx.approx_hourly_unique_customers(_silver_vendas(spark, lake_root))


def approx_product_distinct_buyers(spark: SparkSession, lake_root: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return approx.approx_product_distinct_buyers(_t(spark, lake_root, "vendas"))


def approx_customer_revenue_deciles(spark: SparkSession, lake_root: str) -> DataFrame:
    """Approximate deciles of revenue per customer."""
    return approx.approx_customer_revenue_deciles(_t(spark, lake_root, "vendas"))


def segment_thresholds_from_deciles(
    spark: SparkSession, lake_root: str, vip_decil: int = 9, top_tier_decil: int = 8
) -> DataFrame:
    """Suggested VIP and TOP_TIER revenue thresholds, with the customers each
    segment would hold."""
    per_customer = checkpointed(approx.customer_revenue(_t(spark, lake_root, "vendas")))
    return approx.segment_thresholds(per_customer, vip_decil, top_tier_decil)


def approx_top_products(spark: SparkSession, lake_root: str, percent: int = 1) -> DataFrame:
    """Products holding at least ``percent`` % of all units sold.

    Sales are read once: the per-product units (one row per product) are
    materialized in the checkpoint folder, and the total is summed from that
    small table."""
    per_product = checkpointed(approx.product_units(_t(spark, lake_root, "vendas")))
    total = per_product.agg(F.sum("quantidade_aprox")).first()[0]
    return approx.heavy_hitters(per_product, total, percent)


def price_position_at_sale(spark: SparkSession, lake_root: str) -> DataFrame:
    """Sales per product by how the price charged stood against the competitors'
    prices in force at the moment of sale."""
    return pricing.price_position_at_sale(_t(spark, lake_root, "vendas"), _t(spark, lake_root, "preco_competidores"))


def products_bought_together(spark: SparkSession, lake_root: str, suporte_minimo: float = 0.01) -> DataFrame:
    """Pairs of products that a share of all buyers both bought, for cross-selling."""
    return baskets.products_bought_together(_t(spark, lake_root, "vendas"), suporte_minimo)


def time_to_next_purchase(spark: SparkSession, lake_root: str) -> DataFrame:
    """How long customers take to buy again, those not yet back counted fairly."""
    return returns.time_to_next_purchase(_t(spark, lake_root, "vendas"))


def vip_customers_at_risk(spark: SparkSession, lake_root: str) -> DataFrame:
    """VIP customers silent for longer than ever between two of their purchases."""
    return returns.customers_at_risk(stored_mart(spark, lake_root, "clientes_segmentacao"), _t(spark, lake_root, "vendas"))


def product_sales_forecast(spark: SparkSession, lake_root: str, corte: dt.date | None = None) -> DataFrame:
    """Forecast of each product's sales in the week from ``corte`` on, beside the actual sales."""
    return forecast.product_sales_forecast(_t(spark, lake_root, "vendas"), corte)


def competitor_name_matches(spark: SparkSession, lake_root: str) -> DataFrame:
    """Spellings of competitors' names in the quotes, each with the usual spelling of that name."""
    return names.name_references(_t(spark, lake_root, "preco_competidores"), "nome_concorrente")
