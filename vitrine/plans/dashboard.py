"""Dashboard jobs: each serves one chart or card from a stored mart.

The marts come from ``stored_mart``: built once per lake state and reused,
as a dashboard reads precomputed marts instead of raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import formatting
from vitrine.operators import dashboard as ops
from vitrine.operators.joins import union_all
from vitrine.plans.builds import stored_mart


def _vt(spark, lake_root):
    return stored_mart(spark, lake_root, "vendas_temporais")


def _cs(spark, lake_root):
    return stored_mart(spark, lake_root, "clientes_segmentacao")


def _pc(spark, lake_root):
    return stored_mart(spark, lake_root, "precos_competitividade")


def sales_months(spark: SparkSession, lake_root: str) -> DataFrame:
    """Months with sales and their labels, for the month filter."""
    return ops.sales_months(_vt(spark, lake_root))


def sales_kpis(spark: SparkSession, lake_root: str, month: int = 0) -> DataFrame:
    """Revenue, sales, ticket and customer figure for all months or one."""
    return ops.sales_kpis(_vt(spark, lake_root), month)


def revenue_by_day(spark: SparkSession, lake_root: str, month: int = 0) -> DataFrame:
    """Revenue per date for all months or one."""
    return ops.revenue_by_day(_vt(spark, lake_root), month)


def revenue_by_weekday(spark: SparkSession, lake_root: str, month: int = 0) -> DataFrame:
    """Revenue per weekday, Monday first."""
    return ops.revenue_by_weekday(_vt(spark, lake_root), month)


def sales_by_hour(spark: SparkSession, lake_root: str, month: int = 0) -> DataFrame:
    """Sales per hour of day."""
    return ops.sales_by_hour(_vt(spark, lake_root), month)


def customer_kpis(spark: SparkSession, lake_root: str) -> DataFrame:
    """Customers, VIP count and revenue, mean ticket."""
    return ops.customer_kpis(_cs(spark, lake_root))


def customers_by_segment(spark: SparkSession, lake_root: str) -> DataFrame:
    """Customer count per segment."""
    return ops.customers_by_segment(_cs(spark, lake_root))


def revenue_by_segment(spark: SparkSession, lake_root: str) -> DataFrame:
    """Revenue per customer segment."""
    return ops.revenue_by_segment(_cs(spark, lake_root))


def top_customers(spark: SparkSession, lake_root: str, n: int = 10) -> DataFrame:
    """The n highest-ranked customers by revenue."""
    return ops.top_customers(_cs(spark, lake_root), n)


def customers_by_state(spark: SparkSession, lake_root: str) -> DataFrame:
    """Customer count per state, largest first."""
    return ops.customers_by_state(_cs(spark, lake_root))


def customer_detail(spark: SparkSession, lake_root: str, segment: str = "Todos") -> DataFrame:
    """The customer table, for one segment or all ('Todos')."""
    return ops.customer_detail(_cs(spark, lake_root), segment)


def pricing_categories(spark: SparkSession, lake_root: str) -> DataFrame:
    """Categories of the pricing mart, for the category filter."""
    return ops.pricing_categories(_pc(spark, lake_root))


def pricing_kpis(spark: SparkSession, lake_root: str, categories=None) -> DataFrame:
    """Products compared, dearer and cheaper than all, mean gap."""
    return ops.pricing_kpis(_pc(spark, lake_root), categories)


def products_by_position(spark: SparkSession, lake_root: str, categories=None) -> DataFrame:
    """Product count per price class."""
    return ops.products_by_position(_pc(spark, lake_root), categories)


def price_gap_by_category(spark: SparkSession, lake_root: str, categories=None) -> DataFrame:
    """Mean gap to the competitor mean per category, highest first."""
    return ops.price_gap_by_category(_pc(spark, lake_root), categories)


def price_gap_vs_volume(spark: SparkSession, lake_root: str, categories=None) -> DataFrame:
    """Per-product points of gap against units sold."""
    return ops.price_gap_vs_volume(_pc(spark, lake_root), categories)


def price_alerts(spark: SparkSession, lake_root: str, categories=None) -> DataFrame:
    """Products dearer than every competitor, largest gap first."""
    return ops.price_alerts(_pc(spark, lake_root), categories)


def display_formatting(spark: SparkSession, lake_root: str) -> DataFrame:
    """The pricing mart with Brazilian display texts."""
    return ops.display_formatting(_pc(spark, lake_root))


def dashboard_refresh(
    spark: SparkSession, lake_root: str, month: int = 0, segment: str = "Todos", categories=None
) -> DataFrame:
    """Serves the three dashboard pages (sales, customers, pricing) from the
    stored marts under the chosen filters: one row per KPI card, with its
    display text, and one row per row of every chart and table, as JSON
    (pagina, painel, conteudo). The month applies to the sales page, the
    categories to the pricing page and the segment to the customer table
    only. Everything stays a distributed DataFrame; the customer table is
    as large as the mart."""
    vt, cs, pc = _vt(spark, lake_root), _cs(spark, lake_root), _pc(spark, lake_root)

    def cards(df, page, specs):
        return df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(page).alias("pagina"),
                            F.lit("indicadores").alias("painel"),
                            F.to_json(F.struct(F.lit(label).alias("indicador"), fmt.alias("valor"))).alias("conteudo"),
                        )
                        for label, fmt in specs
                    ]
                )
            ).alias("c")
        ).select("c.*")

    def panel(df, page, name):
        return df.select(
            F.lit(page).alias("pagina"), F.lit(name).alias("painel"), F.to_json(F.struct(*df.columns)).alias("conteudo")
        )

    parts = [
        cards(
            ops.sales_kpis(vt, month),
            "vendas",
            [
                ("receita_total", formatting.brl(F.col("receita"))),
                ("total_vendas", formatting.intbr(F.col("vendas"))),
                ("ticket_medio", formatting.brl(F.col("ticket"))),
                ("clientes_unicos", formatting.intbr(F.col("clientes"))),
            ],
        ),
        panel(ops.revenue_by_day(vt, month), "vendas", "receita_por_dia"),
        panel(ops.revenue_by_weekday(vt, month), "vendas", "receita_por_dia_semana"),
        panel(ops.sales_by_hour(vt, month), "vendas", "vendas_por_hora"),
        cards(
            ops.customer_kpis(cs),
            "clientes",
            [
                ("total_clientes", formatting.intbr(F.col("total"))),
                ("clientes_vip", formatting.intbr(F.col("n_vip"))),
                ("receita_vip", formatting.brl(F.col("rec_vip"))),
                ("ticket_medio", formatting.brl(F.col("ticket_med"))),
            ],
        ),
        panel(ops.customers_by_segment(cs), "clientes", "clientes_por_segmento"),
        panel(ops.revenue_by_segment(cs), "clientes", "receita_por_segmento"),
        panel(ops.top_customers(cs), "clientes", "top_clientes"),
        panel(ops.customers_by_state(cs), "clientes", "clientes_por_estado"),
        panel(ops.customer_detail(cs, segment), "clientes", "detalhe_clientes"),
        cards(
            ops.pricing_kpis(pc, categories),
            "precos",
            [
                ("produtos_comparados", formatting.intbr(F.col("total_prod"))),
                ("mais_caros", formatting.intbr(F.col("n_caros"))),
                ("mais_baratos", formatting.intbr(F.col("n_baratos"))),
                ("diferenca_media", formatting.pct(F.col("dif_med"))),
            ],
        ),
        panel(ops.products_by_position(pc, categories), "precos", "produtos_por_posicao"),
        panel(ops.price_gap_by_category(pc, categories), "precos", "diferenca_por_categoria"),
        panel(ops.price_gap_vs_volume(pc, categories), "precos", "diferenca_vs_volume"),
        panel(ops.price_alerts(pc, categories), "precos", "alertas_preco"),
    ]
    return union_all(parts)
