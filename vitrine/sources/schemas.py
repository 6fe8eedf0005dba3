"""Declared schemas of the four raw lake tables and the next sales extract.

Names are Portuguese, as in the source system: they are the public column
names of every layer and mart. Every field is nullable; keys and values are
checked by the quality jobs, not enforced on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

VENDAS = T.StructType(
    [
        T.StructField("id_venda", T.LongType()),
        T.StructField("data_venda", T.TimestampNTZType()),
        T.StructField("id_cliente", T.LongType()),
        T.StructField("id_produto", T.LongType()),
        T.StructField("canal_venda", T.StringType()),
        T.StructField("quantidade", T.IntegerType()),
        T.StructField("preco_unitario", MONEY),
    ]
)

CLIENTES = T.StructType(
    [
        T.StructField("id_cliente", T.LongType()),
        T.StructField("nome_cliente", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("pais", T.StringType()),
        T.StructField("data_cadastro", T.TimestampNTZType()),
    ]
)

PRODUTOS = T.StructType(
    [
        T.StructField("id_produto", T.LongType()),
        T.StructField("nome_produto", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("marca", T.StringType()),
        T.StructField("preco_atual", MONEY),
        T.StructField("data_criacao", T.TimestampNTZType()),
    ]
)

PRECO_COMPETIDORES = T.StructType(
    [
        T.StructField("id_produto", T.LongType()),
        T.StructField("nome_concorrente", T.StringType()),
        T.StructField("preco_concorrente", MONEY),
        T.StructField("data_coleta", T.TimestampNTZType()),
    ]
)

# The four raw tables loaded from the lake, in load order.
RAW_TABLES: dict[str, T.StructType] = {
    "vendas": VENDAS,
    "clientes": CLIENTES,
    "produtos": PRODUTOS,
    "preco_competidores": PRECO_COMPETIDORES,
}

# The daily sales extracts that follow, told apart by their date.
VENDAS_ENTREGAS = T.StructType([T.StructField("data_entrega", T.DateType()), *VENDAS.fields])

# Every lake file the jobs can read: the raw tables and the next sales extracts.
LAKE_TABLES: dict[str, T.StructType] = {**RAW_TABLES, "vendas_lote": VENDAS, "vendas_entregas": VENDAS_ENTREGAS}

# Column of each raw table that dates its newest row, with the warn and error
# age limits in hours used by the freshness check.
FRESHNESS = {
    "vendas": ("data_venda", 6, 24),
    "clientes": ("data_cadastro", 24, 72),
    "produtos": ("data_criacao", 24, 72),
    "preco_competidores": ("data_coleta", 12, 48),
}

# Declared key of each raw table that has one.
RAW_KEYS = {"vendas": "id_venda", "clientes": "id_cliente", "produtos": "id_produto"}

# Sales channels the source system declares.
CANAIS_VALIDOS = ["ecommerce", "loja_fisica"]
