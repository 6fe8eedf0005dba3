"""How long customers take to come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_dates(vendas: DataFrame) -> DataFrame:
    """Distinct purchase dates (``dia``) of each known customer, with the next one (``volta``)."""
    days = vendas.where("id_cliente is not null and data_venda is not null").select("id_cliente", F.col("data_venda").cast("date").alias("dia")).distinct()
    return days.withColumn("volta", F.lead("dia").over(Window.partitionBy("id_cliente").orderBy("dia")))


def time_to_next_purchase(vendas: DataFrame) -> DataFrame:
    """Per number of days after which a customer came back: waits that lasted as
    long (``em_risco``), returns, and the share not back by then. A customer who
    has not come back counts as waiting up to the last date of all sales, and not
    beyond (the product-limit estimate)."""
    waits = purchase_dates(vendas)
    last = waits.agg(F.max("dia").alias("fim"))
    waits = waits.join(F.broadcast(last), F.col("dia") <= F.col("fim"))  # one row
    lasted = waits.groupBy(F.datediff(F.coalesce("volta", "fim"), "dia").alias("dias")).agg(
        F.count(F.lit(1)).alias("esperas"), F.count("volta").alias("retornos"))
    # From here on there is one row per number of days at most.
    onward = Window.orderBy(F.desc("dias"))
    lasted = lasted.withColumn("em_risco", F.sum("esperas").over(onward)).where("retornos > 0")
    stay = F.collect_list(F.lit(1.0) - F.col("retornos") / F.col("em_risco")).over(Window.orderBy("dias"))
    return lasted.select("dias", "em_risco", "retornos", F.aggregate(stay, F.lit(1.0), lambda p, q: p * q).alias("sem_retorno"))


def customers_at_risk(segments: DataFrame, vendas: DataFrame, segment: str = "VIP") -> DataFrame:
    """Customers of a segment who have been silent for longer than ever between two
    of their purchase dates. Customers with a single date have no such interval."""
    days = purchase_dates(vendas)
    # The latest date of all sales, those without a customer included.
    today = vendas.agg(F.max("data_venda").cast("date").alias("hoje"))
    habits = days.groupBy("id_cliente").agg(F.max("dia").alias("ultima"), F.max(F.datediff("volta", "dia")).alias("maior_intervalo"))
    habits = habits.join(F.broadcast(today), F.col("ultima") <= F.col("hoje"))  # one row
    habits = habits.withColumn("dias_sem_compra", F.datediff("hoje", "ultima")).where("dias_sem_compra > maior_intervalo")
    rows = segments.where(F.col("segmento_cliente") == segment)
    return rows.join(habits.withColumnRenamed("id_cliente", "cliente_id"), "cliente_id").select(
        "cliente_id", "nome_cliente", "estado", "receita_total", "ultima_compra", "dias_sem_compra", "maior_intervalo")
