"""Next week's sales per product from those of the weeks before."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weeks that a forecast rests on, and how much less each counts than the one after it.
WEEKS = 16
DECAY = 0.92


def product_sales_forecast(vendas: DataFrame, corte: dt.date | None = None) -> DataFrame:
    """Forecast, actual number and the week before's number of each product's
    sales over the seven dates from ``corte`` on (the last seven by default).

    The forecast is a mean of the weeks before, the latest counting most: one
    week alone is mostly chance for all but the best sellers. A sale counts once
    a week, however often its row repeats."""
    rows = vendas.where("id_produto is not null and data_venda is not null").select("id_produto", "id_venda", F.col("data_venda").cast("date").alias("dia"))
    if corte is None:
        last = vendas.agg(F.max("data_venda").cast("date")).first()[0]
        corte = (last or dt.date(1970, 1, 1)) - dt.timedelta(days=6)
    # Weeks before the cut from 0 on; -1 is the week to forecast.
    week = F.floor((F.datediff(F.lit(corte), "dia") - 1) / 7).cast("int")
    sales = rows.withColumn("semana", week).where("semana >= -1").select("id_produto", "id_venda", "semana").distinct()
    in_week = lambda k: F.count_if(F.col("semana") == k)
    weights = [DECAY ** k for k in range(WEEKS)]
    forecast = reduce(add, [in_week(k) * w for k, w in enumerate(weights)]) / sum(weights)
    return sales.groupBy("id_produto").agg(
        forecast.alias("vendas_previstas"), in_week(-1).alias("vendas_reais"), in_week(0).alias("vendas_semana_anterior"),
        F.max("semana").alias("s")).where("s >= 0").drop("s")
