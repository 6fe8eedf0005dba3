"""Approximate aggregates for very large sales tables.

Distinct counts use HyperLogLog sketches with a relative standard error under 1%,
merged across tasks. They grow with what they have seen up to a fixed size, so
the many groups with few ids stay small. Deciles use the
Greenwald-Khanna summary of ``percentile_approx``. Heavy hitters are found
from exact per-product sums, which a partial aggregate keeps to one row per
product per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a full sketch's buckets: a relative standard error of 0.81% once merged.
SKETCH_LOG_K = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def _distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LOG_K))


def approx_hourly_unique_customers(silver_vendas: DataFrame) -> DataFrame:
    """Rows and estimated distinct buyers per (date, hour); NULL time is one group."""
    return silver_vendas.groupBy(
        F.col("data_venda_date").alias("data_venda"), "hora_venda"
    ).agg(
        F.count(F.lit(1)).alias("linhas"),
        _distinct("id_cliente").alias("clientes_aprox"),
    )


def approx_product_distinct_buyers(vendas: DataFrame) -> DataFrame:
    """Rows and estimated distinct buyers per product id."""
    return (
        vendas.where(F.col("id_produto").isNotNull())
        .groupBy("id_produto")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            _distinct("id_cliente").alias("compradores_aprox"),
        )
    )


def customer_revenue(vendas: DataFrame) -> DataFrame:
    """Revenue ``_rev`` per known customer id; NULL when no sale has a value."""
    return (
        vendas.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(F.sum(F.col("quantidade") * F.col("preco_unitario")).alias("_rev"))
    )


def segment_thresholds(per_customer: DataFrame, vip_decile: int, top_tier_decile: int) -> DataFrame:
    """Revenue limits of the VIP and TOP_TIER segments at the given deciles, and
    the exact number of customers that each segment holds under them. Only the
    two limits pass the driver. Customers without revenue are REGULAR."""
    deciles = [vip_decile / 10, top_tier_decile / 10]
    limits = per_customer.agg(F.percentile_approx("_rev", deciles, PERCENTILE_ACCURACY)).first()[0] or [None, None]
    vip, top_tier = (F.lit(v).cast("decimal(38,2)") for v in limits)
    is_vip = F.coalesce(F.col("_rev") >= vip, F.lit(False))
    is_top_tier = ~is_vip & F.coalesce(F.col("_rev") >= top_tier, F.lit(False))
    segments = [("VIP", vip, is_vip), ("TOP_TIER", top_tier, is_top_tier),
                ("REGULAR", F.lit(None).cast("decimal(38,2)"), ~is_vip & ~is_top_tier)]
    counts = per_customer.agg(*[F.count_if(held).alias(name) for name, _, held in segments])
    rows = [F.struct(F.lit(name).alias("segmento_cliente"), limit.alias("limite"), F.col(name).alias("clientes"))
            for name, limit, _ in segments]
    return counts.select(F.inline(F.array(*rows)))


def approx_customer_revenue_deciles(vendas: DataFrame) -> DataFrame:
    """Approximate deciles 1-9 of revenue per customer, with the exact
    number of customers. Used to set segment thresholds at scale."""
    per_customer = customer_revenue(vendas).where(F.col("_rev").isNotNull())
    probs = [i / 10 for i in range(1, 10)]
    summary = per_customer.agg(
        F.percentile_approx("_rev", probs, PERCENTILE_ACCURACY).alias("_q"),
        F.count(F.lit(1)).alias("clientes"),
    )
    return summary.select(F.posexplode("_q").alias("_i", "_v"), "clientes").select(
        (F.col("_i") + F.lit(1)).cast("int").alias("decil"),
        F.col("_v").cast("decimal(38,2)").alias("valor"),
        "clientes",
    )


def product_units(vendas: DataFrame) -> DataFrame:
    """Units sold per non-NULL product id (NULL quantities ignored)."""
    return (
        vendas.where(F.col("id_produto").isNotNull())
        .groupBy("id_produto")
        .agg(F.sum("quantidade").alias("quantidade_aprox"))
    )


def heavy_hitters(per_product: DataFrame, total, percent: int = 1) -> DataFrame:
    """Products whose units are at least ``percent`` % of ``total``,
    compared exactly in integers (units x 100 >= percent x total)."""
    if total is None:
        return per_product.where(F.lit(False))
    return per_product.where(F.col("quantidade_aprox") * F.lit(100) >= F.lit(int(percent) * int(total)))


# Merged sketches of this size have a relative standard error of 0.57%.
PERIOD_LOG_K = 15


def customers_by_day(vendas: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of each date. Sketches of one date merge,
    and taking the same sales again changes nothing."""
    known = vendas.where("id_cliente is not null and data_venda is not null")
    return known.groupBy(F.col("data_venda").cast("date").alias("dia")).agg(F.hll_sketch_agg("id_cliente", PERIOD_LOG_K).alias("clientes"))


def merged_customers(days: DataFrame, *by) -> DataFrame:
    """Customer sketches of dates, merged by the given columns."""
    return days.groupBy(*by).agg(F.hll_union_agg("clientes").alias("clientes"))


def customers_by_period(days: DataFrame) -> DataFrame:
    """Estimated distinct customers of each date, week (from Monday) and month,
    from the sketches of dates."""
    starts = {"dia": F.col("dia"), "semana": F.trunc("dia", "week"), "mes": F.trunc("dia", "month")}
    periods = days.select("clientes", F.explode(F.array(*[F.struct(F.lit(p).alias("periodo"), d.alias("inicio")) for p, d in starts.items()])).alias("p"))
    return merged_customers(periods, "p.periodo", "p.inicio").select(
        "periodo", "inicio", F.hll_sketch_estimate("clientes").alias("clientes_aprox"))
