"""Our prices against the competitors' prices in force at the moment of sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.rules import classe_preco
from vitrine.operators.joins import dealt, salted_join


def _week(time: Column) -> Column:
    return F.floor(F.unix_date(time.cast("date")) / 7)


def prices_in_force(quotes: DataFrame) -> DataFrame:
    """Competitors' prices per product from each moment that one changes (``desde``)
    to the next (``ate``, NULL while it lasts): ``maximo``, ``minimo``, exact
    ``soma`` and ``concorrentes``, over each competitor's latest quote.

    Of quotes by one competitor at one time, the highest price counts. Quotes
    without a name, price or time are ignored. The work grows with the changes of
    a product times its competitors, of which there are few."""
    quotes = quotes.dropna(subset=["id_produto", "nome_concorrente", "preco_concorrente", "data_coleta"])
    # All steps go by product. Each quote makes a row for every competitor of its product, often ten.
    quotes = dealt(quotes.select("id_produto", "nome_concorrente", "preco_concorrente", "data_coleta"), 10 * quotes.count(), "id_produto")
    quotes = quotes.groupBy("id_produto", "nome_concorrente", F.col("data_coleta").alias("desde")).agg(F.max("preco_concorrente").alias("preco"))
    # Every competitor of a product at every moment of change, with the price it had by then.
    moments = quotes.select("id_produto", "desde").distinct()
    every = moments.join(quotes.select("id_produto", "nome_concorrente").distinct(), "id_produto")
    asked = quotes.unionByName(every.withColumn("preco", F.lit(None).cast("decimal(18,2)")))
    asked = asked.groupBy("id_produto", "nome_concorrente", "desde").agg(F.max("preco").alias("preco"))
    so_far = Window.partitionBy("id_produto", "nome_concorrente").orderBy("desde")
    known = asked.withColumn("preco", F.last("preco", ignorenulls=True).over(so_far)).where("preco is not null")
    states = known.groupBy("id_produto", "desde").agg(
        F.max("preco").alias("maximo"), F.min("preco").alias("minimo"), F.sum("preco").alias("soma"), F.count("preco").alias("concorrentes"))
    return states.withColumn("ate", F.lead("desde").over(Window.partitionBy("id_produto").orderBy("desde")))


def price_position_at_sale(vendas: DataFrame, quotes: DataFrame) -> DataFrame:
    """Sales rows, units and revenue per product and price class at the moment of
    sale; the class is NULL where no competitor's price was in force.

    Sales and prices meet by product and week, so a sale is compared with the few
    changes of its week only, and a product that sells very much is spread over
    weeks, and over salts where one week is still too much."""
    last = vendas.agg(F.max("data_venda").alias("ultima"))
    states = prices_in_force(quotes).join(F.broadcast(last), F.col("desde") <= F.col("ultima"))  # one row
    until = F.least(F.coalesce("ate", "ultima"), F.col("ultima"))
    states = states.withColumn("semana", F.explode(F.sequence(_week(F.col("desde")), _week(until)))).drop("ultima")
    key = lambda: F.when(F.col("id_produto").isNotNull() & F.col("semana").isNotNull(), F.struct("id_produto", "semana"))
    sales = vendas.withColumn("semana", _week(F.col("data_venda"))).withColumn("chave", key()).drop("semana")
    in_force = (F.col("data_venda") >= F.col("desde")) & (F.col("ate").isNull() | (F.col("data_venda") < F.col("ate")))
    priced = salted_join(sales.select("chave", "id_produto", "id_venda", "data_venda", "quantidade", "preco_unitario"),
                         states.withColumn("chave", key()).drop("id_produto", "semana"), "chave", ["id_venda", "data_venda"], "left", also=in_force)
    classe = F.when(F.col("concorrentes").isNotNull(), classe_preco(
        F.col("preco_unitario"), F.col("maximo"), F.col("minimo"), F.col("soma"), F.col("concorrentes")))
    return priced.groupBy("id_produto", classe.alias("classificacao_preco")).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("quantidade").cast("long").alias("quantidade_total"),
        F.sum(F.col("quantidade") * F.col("preco_unitario")).cast("decimal(38,2)").alias("receita_total"))
