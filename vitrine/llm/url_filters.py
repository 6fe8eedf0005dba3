"""URL filters: many pattern rules, few regular expressions per URL.

Rules are a table of ``rule`` and ``verdict``. A rule is either a host and path
(``example.org/en/``), which fits the host, its subdomains and paths that start
so, or a host word without a slash (``casino``), which fits hosts that hold it
between marks. Each rule is filed under the one of its whole words that is
rarest among the URLs at hand. The words of a URL then fetch the rules filed
under them, and only those run their regular expression. Host and path rules
come before word rules, longer ones before shorter.

Everything is a join of Spark tables. Repeated URLs are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.joins import rows_with_keys, salted_join, sized

#: Up to this many rules are sent to every task; more are joined by shuffle.
BROADCAST_RULES = 100_000

#: Words that hosts of spam, gambling and advertising carry.
SPAM_WORDS = ["ads", "adult", "bets", "betting", "casino", "escort", "gambling", "jackpot", "payday", "pills", "poker", "porn",
              "slots", "spam", "tracker", "viagra", "xxx"]


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """A short list of rules and verdicts as a table. Long ones belong in files."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path as it is; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    return ascii_lower(host), F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)


def _words(host: Column, path: Column) -> Column:
    return F.array_distinct(F.split(ascii_lower(F.concat(host, path)), r"[^a-z0-9]+"))


def _quoted(text: Column) -> Column:
    """``text`` as a regular expression that fits just it."""
    return F.regexp_replace(text, "([^A-Za-z0-9])", r"\\$1")


def compiled_rules(rules: DataFrame) -> DataFrame:
    """Each rule once, with its ``pattern`` over host and path, its whole
    ``words`` and whether it is a host and path (``by_path``)."""
    host, path = ascii_lower(F.substring_index("rule", "/", 1)), F.regexp_extract("rule", r"(?s)\A[^/]*(.*)\z", 1)
    by_path = F.contains("rule", F.lit("/"))
    fits_path = F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), _quoted(host), _quoted(path))
    fits_word = F.concat(F.lit(r"(?s)\A(?:[^/]*[^a-z0-9/])?"), _quoted(host), F.lit(r"(?![a-z0-9])[^/]*(?:/|\z)"))
    # The last piece of the path may go on in a URL, so it is no whole word.
    words = F.concat(F.regexp_extract_all(host, F.lit("[a-z0-9]+"), F.lit(0)),
                     F.regexp_extract_all(ascii_lower(path), F.lit("[a-z0-9]+(?=[^a-z0-9])"), F.lit(0)))
    return rules.where("rule IS NOT NULL").select("rule", "verdict").distinct().select(
        "rule", "verdict", F.when(by_path, fits_path).otherwise(fits_word).alias("pattern"), F.array_distinct(words).alias("words"), by_path.alias("by_path"))


def filed_rules(url_words: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that some URL may fit, each under its rarest ``word`` there."""
    wanted = rules.select("rule", "verdict", "pattern", "by_path", F.explode("words").alias("word"))
    counts = rows_with_keys(url_words, "word", wanted.select("word").distinct()).groupBy("word").agg(F.count("*").alias("urls"))
    rarest = F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word")).alias("rarest")
    return (wanted.join(counts, "word", "left").groupBy("rule", "verdict", "pattern", "by_path").agg(rarest)
            .where("rarest.urls > 0").select("rarest.word", "rule", "verdict", "pattern", "by_path"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, ``rule`` (the
    text of the rule that decides, or null) and ``verdict``.

    A null URL, or one without ``://``, has an empty host and path; no rule
    fits it and it gets ``default``. Of equally long rules the first by name
    decides. Null rules are ignored; any other needs a whole word. Repeated
    rows are judged alike and kept. An empty table gives an empty result, and
    without rules every URL gets ``default``.
    """
    rules = compiled_rules(rules)
    if wordless := rules.where(F.size("words") == 0).head(1):
        raise ValueError(f"a rule without a whole word can't be filed: {wordless[0].rule!r}")
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias(id_col), host.alias("host"), path.alias("path"))
    urls = rows.where("host <> ''").select("host", "path").distinct()
    url_words = urls.select("host", "path", F.explode(_words(F.col("host"), F.col("path"))).alias("word"))
    index, few = sized(filed_rules(url_words, rules), BROADCAST_RULES)
    fetched = url_words.join(F.broadcast(index), "word") if few else salted_join(url_words, index, "word", ["host", "path"])
    first = F.struct(~F.col("by_path"), -F.length("rule"), "rule", "verdict")
    found = (fetched.where(F.rlike(F.concat("host", "path"), F.col("pattern")))
             .groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), first).alias("best")))
    return rows.join(found, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
