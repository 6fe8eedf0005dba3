"""Datasets of the daily executive report, computed over the gold marts.

These follow SQL rules rather than the dashboard's: a descending sort puts
NULL first, NULL group keys are kept, and sums over nothing stay NULL.
Top-n sections use ``orderBy().limit(n)``, which Spark plans as a per-task
top-n followed by one merge of n rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_recent_sales(vendas_temporais: DataFrame, n: int = 7) -> DataFrame:
    """Revenue, sales, customers (sum of hourly distinct counts, not a
    distinct count) and mean of hourly mean tickets for the latest n dates
    that have sales."""
    return (
        vendas_temporais.groupBy("data_venda", "dia_semana_nome")
        .agg(
            F.sum("receita_total").cast("decimal(38,2)").alias("receita"),
            F.sum("total_vendas").alias("vendas"),
            F.sum("total_clientes_unicos").alias("clientes"),
            F.avg("ticket_medio").alias("ticket_medio"),
        )
        .orderBy(F.col("data_venda").desc_nulls_first(), F.col("dia_semana_nome").asc_nulls_first())
        .limit(int(n))
    )


def report_segments(clientes_segmentacao: DataFrame) -> DataFrame:
    """Customers, revenue, mean ticket and mean purchases per segment."""
    return (
        clientes_segmentacao.groupBy("segmento_cliente")
        .agg(
            F.count(F.lit(1)).alias("total_clientes"),
            F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
            F.avg("ticket_medio").alias("ticket_medio_avg"),
            F.avg(F.col("total_compras").cast("double")).alias("compras_avg"),
        )
        .orderBy(F.col("receita_total").desc_nulls_first())
    )


def report_price_positions(precos: DataFrame) -> DataFrame:
    """Product count, mean gap and revenue per price class."""
    return (
        precos.groupBy("classificacao_preco")
        .agg(
            F.count(F.lit(1)).alias("total_produtos"),
            F.avg("diferenca_percentual_vs_media").alias("dif_media_pct"),
            F.sum("receita_total").cast("decimal(38,2)").alias("receita_impactada"),
        )
        .orderBy(F.col("total_produtos").desc(), "classificacao_preco")
    )


def report_critical_products(precos: DataFrame, n: int = 10) -> DataFrame:
    """The n products dearer than every competitor with the largest gap to
    the competitor mean; a NULL gap sorts first, as SQL databases sort it."""
    return (
        precos.where(F.col("classificacao_preco") == F.lit("MAIS_CARO_QUE_TODOS"))
        .orderBy(
            F.col("diferenca_percentual_vs_media").desc_nulls_first(),
            F.col("produto_id").asc_nulls_first(),
            F.col("nosso_preco").asc_nulls_first(),
            F.col("nome_produto").asc_nulls_first(),
        )
        .limit(int(n))
        .select(
            "nome_produto",
            "categoria",
            "nosso_preco",
            "preco_medio_concorrentes",
            "diferenca_percentual_vs_media",
            "receita_total",
        )
    )
