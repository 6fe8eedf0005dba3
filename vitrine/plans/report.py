"""Daily executive report jobs over the stored marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import report as ops
from vitrine.operators.joins import union_all
from vitrine.plans.builds import stored_mart
from vitrine.sources.tables import TableStore


def report_recent_sales(spark: SparkSession, lake_root: str, n: int = 7) -> DataFrame:
    """Revenue, sales, customers and ticket of the latest n sale dates."""
    return ops.report_recent_sales(stored_mart(spark, lake_root, "vendas_temporais"), n)


def report_segments(spark: SparkSession, lake_root: str) -> DataFrame:
    """Customers, revenue, mean ticket and purchases per segment."""
    return ops.report_segments(stored_mart(spark, lake_root, "clientes_segmentacao"))


def report_price_positions(spark: SparkSession, lake_root: str) -> DataFrame:
    """Products, mean gap and revenue per price class."""
    return ops.report_price_positions(stored_mart(spark, lake_root, "precos_competitividade"))


def report_critical_products(spark: SparkSession, lake_root: str, n: int = 10) -> DataFrame:
    """The n products dearer than every competitor with the largest gap."""
    return ops.report_critical_products(stored_mart(spark, lake_root, "precos_competitividade"), n)


def report_sections(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four datasets of the report, from the three marts by name."""
    return {
        "vendas_recentes": ops.report_recent_sales(marts["vendas_temporais"]),
        "segmentos": ops.report_segments(marts["clientes_segmentacao"]),
        "posicao_precos": ops.report_price_positions(marts["precos_competitividade"]),
        "produtos_criticos": ops.report_critical_products(marts["precos_competitividade"]),
    }


def store_report(store: TableStore, marts: dict[str, DataFrame], day: str) -> DataFrame:
    """Stores the report's sections as one dated table of (data_relatorio,
    secao, ordem, conteudo), each section row as JSON text, in the order the
    report presents them. Sections are bounded (7 dates, 3 segments, 5 classes,
    10 products), so the report stays small whatever the data size."""
    parts = []
    for idx, (name, df) in enumerate(report_sections(marts).items()):
        parts.append(
            df.select(
                F.lit(day).cast("date").alias("data_relatorio"),
                F.lit(name).alias("secao"),
                F.lit(idx).alias("_s"),
                F.to_json(F.struct(*df.columns)).alias("conteudo"),
            ).withColumn("ordem", F.monotonically_increasing_id())
        )
    # One small report: a single partition keeps it one file.
    ranked = union_all(parts).coalesce(1).withColumn(
        "ordem", F.row_number().over(Window.orderBy("_s", "ordem")).cast("int")
    ).drop("_s")
    return store.store_and_read(
        ranked.select("data_relatorio", "secao", "ordem", "conteudo"),
        f"relatorios/relatorio_{day.replace('-', '')}",
        meta={"data_relatorio": day},
    )


def daily_report_run(spark: SparkSession, lake_root: str, report_date=None) -> DataFrame:
    """Runs the four report sections over the stored marts and stores them as
    one dated report, which it returns."""
    marts = {name: stored_mart(spark, lake_root, name) for name in ("vendas_temporais", "clientes_segmentacao", "precos_competitividade")}
    return store_report(TableStore.for_lake(spark, lake_root), marts, report_date or dt.date.today().isoformat())
