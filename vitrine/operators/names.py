"""Spellings of one name, found by the letter pairs that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Portuguese letters with accents, and the letters without.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def plain_name(name: Column) -> Column:
    """A name in lower case, without accents and outer or repeated white space."""
    letters = F.regexp_replace(F.translate(F.lower(name), ACCENTED, PLAIN), r"\p{M}+", "")
    return F.trim(F.regexp_replace(letters, r"\s+", " "))


def _letter_pairs(name: Column) -> Column:
    """Distinct pairs of neighbouring letters, the blanks around the name included."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.substring(padded, i, F.lit(2))))


def similar_names(forms: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different names in ``forms`` (``forma``, distinct)
    that share at least ``percent`` of their letter pairs.

    Such names share one of their rarest pairs: with n pairs, one of the first
    n - ceil(n * percent / 100) + 1. Only names that do are compared."""
    pairs = forms.select("forma", F.explode(_letter_pairs(F.col("forma"))).alias("par"))
    counts = pairs.groupBy("par").agg(F.count(F.lit(1)).alias("n"))
    sets = pairs.join(counts, "par").groupBy("forma").agg(F.sort_array(F.collect_list(F.struct("n", "par"))).alias("s"))
    sets = sets.select("forma", F.col("s.par").alias("pares"))
    size = F.size("pares")
    rare = F.slice("pares", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))
    keyed = sets.select("forma", "pares", F.explode(rare).alias("par"))
    side = lambda s: keyed.select("par", F.col("forma").alias(s), F.col("pares").alias(f"pares_{s}"))
    both = side("a").join(side("b"), "par").where("a <> b")
    shared = F.size(F.array_intersect("pares_a", "pares_b"))
    every = F.size("pares_a") + F.size("pares_b") - shared
    return both.where(100 * shared >= percent * every).select("a", "b", (shared / every).alias("semelhanca")).dropDuplicates(["a", "b"])


def name_references(rows: DataFrame, name_col: str, percent: int = 60) -> DataFrame:
    """One row per spelling in ``name_col``: how often it occurs (``linhas``), and the
    commonest spelling among the names like it, its ``referencia``, with their similarity.

    Names are compared without accents, case and outer white space. NULL is no name."""
    spellings = rows.where(F.col(name_col).isNotNull()).groupBy(name_col).agg(F.count(F.lit(1)).alias("linhas"))
    spellings = spellings.withColumn("forma", plain_name(F.col(name_col)))
    forms = spellings.groupBy("forma").agg(F.sum("linhas").alias("total"), F.max(F.struct("linhas", name_col)).alias("melhor"))
    itself = forms.select(F.col("forma").alias("a"), F.col("forma").alias("b"), F.lit(1.0).alias("semelhanca"))
    near = itself.unionByName(similar_names(forms.select("forma"), percent))
    known = near.join(forms.withColumnRenamed("forma", "b"), "b").groupBy("a").agg(
        F.max(F.struct("total", "b", F.col(f"melhor.{name_col}").alias("referencia"), "semelhanca")).alias("r"))
    return spellings.join(known, F.col("forma") == F.col("a")).select(name_col, "linhas", "r.referencia", "r.semelhanca")
