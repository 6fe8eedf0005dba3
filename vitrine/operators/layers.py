"""Bronze and silver layers.

Bronze projects the raw columns unchanged. Silver keeps every row (repeated
rows, repeated ids, nulls and untrimmed text included: nothing is cleaned)
and adds derived columns. Calendar parts come from the stored wall-clock
``TIMESTAMP_NTZ``, so the session time zone never shifts a day or an hour.
All are narrow projections: no shuffle, and Catalyst prunes unused columns
back into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.rules import faixa_preco
from vitrine.sources.schemas import CLIENTES, PRECO_COMPETIDORES, PRODUTOS, VENDAS

SILVER_VENDAS_COLUMNS = [
    "id_venda", "id_cliente", "id_produto", "quantidade", "preco_venda", "data_venda",
    "canal_venda", "receita_total", "data_venda_date", "ano_venda", "mes_venda",
    "dia_venda", "dia_semana", "hora_venda",
]


def bronze_vendas(vendas: DataFrame) -> DataFrame:
    return vendas.select(*VENDAS.fieldNames())


def bronze_clientes(clientes: DataFrame) -> DataFrame:
    return clientes.select(*CLIENTES.fieldNames())


def bronze_produtos(produtos: DataFrame) -> DataFrame:
    return produtos.select(*PRODUTOS.fieldNames())


def bronze_preco_competidores(quotes: DataFrame) -> DataFrame:
    return quotes.select(*PRECO_COMPETIDORES.fieldNames())


def silver_vendas(bronze: DataFrame) -> DataFrame:
    """Each sale with ``preco_venda`` (the unit price), ``receita_total`` =
    quantity x price (exact decimal, NULL if either is NULL) and its date,
    year, month, day, weekday (0 = Sunday) and hour."""
    ts = F.col("data_venda")
    return bronze.select(
        "id_venda",
        "id_cliente",
        "id_produto",
        "quantidade",
        F.col("preco_unitario").alias("preco_venda"),
        "data_venda",
        "canal_venda",
        (F.col("quantidade") * F.col("preco_unitario")).alias("receita_total"),
        ts.cast("date").alias("data_venda_date"),
        F.year(ts).alias("ano_venda"),
        F.month(ts).alias("mes_venda"),
        F.dayofmonth(ts).alias("dia_venda"),
        (F.dayofweek(ts) - F.lit(1)).alias("dia_semana"),
        F.hour(ts).alias("hora_venda"),
    )


def silver_clientes(bronze: DataFrame) -> DataFrame:
    return bronze.select(*CLIENTES.fieldNames())


def silver_produtos(bronze: DataFrame) -> DataFrame:
    """Each product with its price band ``faixa_preco``."""
    return bronze.select(*PRODUTOS.fieldNames(), faixa_preco(F.col("preco_atual")).alias("faixa_preco"))


def silver_preco_competidores(bronze: DataFrame) -> DataFrame:
    """Each quote with its collection date ``data_coleta_date``."""
    return bronze.select(
        *PRECO_COMPETIDORES.fieldNames(), F.col("data_coleta").cast("date").alias("data_coleta_date")
    )
