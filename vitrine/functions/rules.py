"""Business rules and label sets as Column functions (JVM-side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names of the hourly mart, Sunday first, without accents.
DIAS_SEMANA = ["Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado"]

# Dashboard order of the week, Monday first, with the mart's spelling.
DIAS_SEMANA_ORDEM = ["Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado", "Domingo"]

# Portuguese short month labels, January first.
MESES = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# Price bands of a product's list price.
FAIXAS_PRECO = ["PREMIUM", "MEDIO", "BASICO"]

# Customer segments by lifetime revenue.
SEGMENTOS = ["VIP", "TOP_TIER", "REGULAR"]

# Price position of a product against its competitors' quotes.
CLASSES_PRECO = [
    "MAIS_CARO_QUE_TODOS",
    "ACIMA_DA_MEDIA",
    "NA_MEDIA",
    "ABAIXO_DA_MEDIA",
    "MAIS_BARATO_QUE_TODOS",
]

# Default revenue thresholds of the VIP and TOP_TIER segments.
VIP_DEFAULT = 10000
TOP_TIER_DEFAULT = 5000


def faixa_preco(price: Column) -> Column:
    """Price band: above 1000 PREMIUM, above 500 MEDIO, else (and NULL) BASICO."""
    return (
        F.when(price > F.lit(1000), F.lit("PREMIUM"))
        .when(price > F.lit(500), F.lit("MEDIO"))
        .otherwise(F.lit("BASICO"))
    )


def segmento_cliente(revenue: Column, vip=VIP_DEFAULT, top_tier=TOP_TIER_DEFAULT) -> Column:
    """Customer segment: revenue at least ``vip`` is VIP, at least ``top_tier``
    TOP_TIER, else (and NULL revenue) REGULAR."""
    return (
        F.when(revenue >= F.lit(vip), F.lit("VIP"))
        .when(revenue >= F.lit(top_tier), F.lit("TOP_TIER"))
        .otherwise(F.lit("REGULAR"))
    )


def classe_preco(ours: Column, highest: Column, lowest: Column, total: Column, count: Column) -> Column:
    """Price position against competitors' prices, of which the extremes, the
    exact sum and the count are given; a NULL price of ours is NA_MEDIA."""
    return (
        F.when(ours > highest, F.lit("MAIS_CARO_QUE_TODOS"))
        .when(ours < lowest, F.lit("MAIS_BARATO_QUE_TODOS"))
        .when(ours * count > total, F.lit("ACIMA_DA_MEDIA"))
        .when(ours * count < total, F.lit("ABAIXO_DA_MEDIA"))
        .otherwise(F.lit("NA_MEDIA"))
    )


def dia_semana_nome(date: Column) -> Column:
    """Weekday name of a date; NULL stays NULL."""
    return F.try_element_at(F.array(*[F.lit(d) for d in DIAS_SEMANA]), F.dayofweek(date))


def rotulo_mes(month: Column) -> Column:
    """Short Portuguese label of a month number 1-12."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MESES]), month)


def posicao_dia_semana(name: Column) -> Column:
    """Position of a weekday name in the Monday-first week, 1-7."""
    return F.array_position(F.array(*[F.lit(d) for d in DIAS_SEMANA_ORDEM]), name).cast("int")


def percent_gap(ours: Column, base: Column) -> Column:
    """(ours - base) / base * 100 in double precision, NULL unless base > 0."""
    b = base.cast("double")
    return F.when(base > F.lit(0), (ours.cast("double") - b) / b * F.lit(100.0))


def mean_of(total: Column, count: Column) -> Column:
    """A mean as double(exact decimal sum) / count; NULL over no values."""
    return F.try_divide(total.cast("double"), count.cast("double"))
