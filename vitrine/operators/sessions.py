"""Shopping sessions: a customer's sales with no long pause between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.joins import HOT_KEY_ROWS, dealt, hot_keys


SESSION = ["id_cliente", "inicio"]


def _totals(placed: DataFrame) -> DataFrame:
    """Sessions of sales whose session is known by its first sale, ``inicio``."""
    per_sale = placed.groupBy(*SESSION, "id_venda").agg(
        F.max("data_venda").alias("fim"), F.sum("quantidade").alias("quantidade"), F.sum(F.col("quantidade") * F.col("preco_unitario")).alias("receita"))
    return per_sale.groupBy(*SESSION).agg(
        F.max("fim").alias("fim"), F.count("id_venda").alias("total_vendas"), F.sum("quantidade").cast("long").alias("quantidade_total"),
        F.sum("receita").cast("decimal(38,2)").alias("receita_total"))


def _placed_by_day(rows: DataFrame, intervalo: dt.timedelta, n: int) -> DataFrame:
    """Sales with the first sale of their session, each day put in order by itself.

    What a day takes over from those before it follows from its first and last
    sale and its last start of a session: one row a day and customer."""
    rows = dealt(rows.withColumn("dia", F.to_date("data_venda")), n, "id_cliente", "dia")
    in_day, by_day = Window.partitionBy("id_cliente", "dia").orderBy("data_venda"), Window.partitionBy("id_cliente").orderBy("dia")
    pause = F.lit(intervalo)
    rows = rows.withColumn("novo", F.when(F.col("data_venda") - F.lag("data_venda").over(in_day) > pause, F.col("data_venda")))
    days = rows.groupBy("id_cliente", "dia").agg(
        F.min("data_venda").alias("primeira"), F.max("data_venda").alias("ultima"), F.max("novo").alias("ultimo_novo"))
    goes_on = F.coalesce(F.col("primeira") - F.lag("ultima").over(by_day) <= pause, F.lit(False))
    days = days.withColumn("abre", F.when(~goes_on, F.col("primeira")))
    before = F.last(F.coalesce("ultimo_novo", "abre"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("id_cliente", "dia", F.coalesce("abre", before).alias("aberta"))
    return rows.withColumn("novo", F.last("novo", ignorenulls=True).over(in_day)).join(days, ["id_cliente", "dia"]).withColumn(
        "inicio", F.coalesce("novo", "aberta")).drop("dia", "novo", "aberta")


def purchase_sessions(vendas: DataFrame, intervalo: dt.timedelta = dt.timedelta(minutes=30), hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per customer and session: first and last sale, distinct sales,
    units and revenue. A pause longer than ``intervalo`` starts a new session.

    A customer's sales are put in order and added up in one task. Those of a
    customer with ``hot_rows`` sales or more are spread over days, and counted by
    many tasks. Sales without customer or time are ignored."""
    rows = vendas.where("id_cliente is not null and data_venda is not null").select(
        "id_cliente", "data_venda", "id_venda", "quantidade", "preco_unitario")
    n, hot = rows.count(), hot_keys(rows, "id_cliente", hot_rows)
    some_hot = not hot.isEmpty()
    in_time = Window.partitionBy("id_cliente").orderBy("data_venda")
    paused = F.col("data_venda") - F.lag("data_venda").over(in_time) > F.lit(intervalo)
    others = dealt(rows.join(hot, "id_cliente", "left_anti") if some_hot else rows, n, "id_cliente")
    others = others.withColumn("novo", F.when(F.coalesce(paused, F.lit(True)), F.col("data_venda")))
    sessions = _totals(others.withColumn("inicio", F.last("novo", ignorenulls=True).over(in_time)))
    if some_hot:
        placed = _placed_by_day(rows.join(hot, "id_cliente", "left_semi"), intervalo, n)
        sessions = sessions.unionByName(_totals(dealt(placed, n, *SESSION, "id_venda")))
    return sessions
