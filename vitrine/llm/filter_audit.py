"""How text filters overlap, in every order of applying them.

A filter applied late finds little left to remove, so its worth depends on the
order. Documents are counted once by the set of filters that they fail; all
orders are then worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from vitrine.llm.term_matrix import term_matrix, word_figures

#: Filters of ``text_filter_failures`` by letter.
FILTERS = {
    "A": "fewer than 100 words", "B": "under 80 percent of words distinct", "C": "over 10 percent capital letters",
    "D": "symbols", "E": "text of a smaller id",
}


def text_filter_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents counted (``n``) by ``part``, the letters of the filters they fail
    (``failed``) and whether they are labelled ``good`` and ``toxic``.

    Null texts count as empty, a null part as an empty one. A null id is neither
    smaller nor larger than another; repeated ids are documents of their own.
    """
    text = F.coalesce(text_col, F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), (100 * capitals > 10 * F.length(text)).alias("c"),
        text.rlike(r"[#$%&*|]").alias("d"), F.sha2(text, 256).alias("digest"), text.alias("text"))
    figures = word_figures(term_matrix(rows))
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = F.concat(*[F.when(cond, letter).otherwise("") for letter, cond in (
        ("A", F.col("n_words") < 100), ("B", 100 * F.col("n_distinct") < 80 * F.col("n_words")), ("C", F.col("c")), ("D", F.col("d")))])
    rows = figures.join(marked, "id", "left").select(
        "id", "digest", "part", failed.alias("failed"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])

    # A common text is counted before its smallest id is looked for.
    kind = ["digest", "part", "failed", "good", "toxic", F.col("id").isNull().alias("unnamed")]
    same = rows.groupBy("id", *kind).count().groupBy("digest", "part", "failed", "good", "toxic", "unnamed").agg(
        F.sum("count").alias("n"), F.min(F.struct("id", "count")).alias("least"))
    first = F.min("least.id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("unnamed"), F.col("n")).when(F.col("least.id") == first, F.col("least.count")).otherwise(0)
    same = same.withColumn("originals", originals)
    split = F.explode(F.array(F.struct("failed", F.col("originals").alias("n")),
                              F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))))
    return same.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.failed", "good", "toxic").agg(F.sum("s.n").alias("n")).where("n > 0")


def filter_interactions(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per ``part``, order of the ``filters`` and step: documents ``kept``
    after it, ``removed`` by it, ``redundant`` (failing it, but removed before),
    ``unique_fails`` (failing it alone), and ``good_lost`` and ``toxic_lost`` of
    the removed. ``shapley`` sums what a filter removes over all orders.

    The orders are the factorial of the number of filters: use seven at most.
    """
    steps = [f"{''.join(order)} {k + 1}" for order in permutations(filters) for k in range(len(filters))]
    rows = failures.withColumn("at", F.explode(F.lit(steps))).withColumns({
        "filter_order": F.split("at", " ")[0], "step": F.split("at", " ")[1].cast("int")})
    rows = rows.withColumns({"own": F.expr("substring(filter_order, step, 1)"), "before": F.expr("substring(filter_order, 1, step - 1)")})
    fails = F.expr("contains(failed, own)")
    gone = F.expr("translate(before, failed, '') <> before")
    count = lambda cond: F.sum(F.when(cond, F.col("n")).otherwise(0))
    found = rows.groupBy("part", "filter_order", "step", "own").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.expr("failed = own")).alias("unique_fails"), count(fails & ~gone & F.col("good")).alias("good_lost"),
        count(fails & ~gone & F.col("toxic")).alias("toxic_lost"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
