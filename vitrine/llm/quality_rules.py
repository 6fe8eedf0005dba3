"""Quality rules: how far a document's histograms lie from its language's.

Two histograms describe a text: its characters by class (lower-case and other
letters, upper-case letters, digits, white space, punctuation, symbols) and
its words by membership in short lists of the commonest words of some
languages. The reference of a language is the median of each bin over all its
documents, which junk does not move unless it is the majority. A document is
rejected when even the nearest reference, of its own language or a common one,
is farther than ``max_distance`` (Jensen-Shannon distance, base 2, the mean of
the two histograms). Texts under ``min_words`` words are too short for stable
histograms, and languages with few documents have no stable median; neither
are judged so.

Before that, a base rule rejects texts under ten words and texts where over a
fifth of the words lie in 5-word windows that occur more than once.

Everything is a Spark expression; the texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import WHITE_SPACE, let, stored

#: The commonest words of each language, by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "with", "as", "be", "by"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein"],
    "fr": ["le", "et", "les", "des", "du", "une", "est", "dans", "qui", "par", "pour", "au", "pas", "sur", "ce", "avec"],
    "es": ["el", "y", "los", "se", "las", "por", "un", "con", "no", "una", "su", "para", "es", "al", "lo", "como"],
}

CHAR_BINS = ["other_chars", "upper", "digits", "spaces", "punctuation", "n_symbols"]
WORD_BINS = [f"words_{lang}" for lang in COMMON_WORDS] + ["other_words"]


def _count(text: Column, char_class: str) -> Column:
    """Characters of the class; the complement is cut out run by run."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def _listed(words: Column, own: list[str]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(own))).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words covered by 5-word windows that occur at least twice. Windows are
    compared by 64-bit hashes."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(
            F.transform(s, lambda e, j: F.when(
                (F.get(s, j - 1)["h"] == e["h"]) | (F.get(s, j + 1)["h"] == e["h"]), e["i"])),
            lambda i: i.isNotNull()))
        start = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("end"))
        return F.aggregate(
            F.sort_array(repeated), start,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(5), i + 5 - a["end"])).alias("n"), (i + 5).alias("end")),
            lambda a: a["n"])

    def of_hashes(h: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(h) - 5), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(5)]))
        return F.when(F.size(h) < 5, F.lit(0)).otherwise(let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes).cast("long")


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts per document: the base figures and the bins of both histograms."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        listed = [_listed(w, own).alias(f"words_{lang}") for lang, own in COMMON_WORDS.items()]
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"), *listed)

    rows = docs.select(
        F.col(id_col).alias(id_col), F.col(lang_col).alias("lang"),
        let(words, of_words).alias("w"),
        let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        F.length(text).cast("long").alias("chars"),
        _count(text, r"#*$%&|<>").alias("n_symbols"),
        _count(text, r"\p{Lu}").alias("upper"),
        _count(text, r"0-9").alias("digits"),
        _count(text, r"!-/:-@\[-`{-~").alias("ascii_marks"))
    rows = rows.select(id_col, "lang", "w.*", "n_dup_lines", "chars", "n_symbols", "upper", "digits", "ascii_marks")
    rows = rows.withColumns({
        "spaces": F.col("chars") - F.col("word_chars"),
        "punctuation": F.col("ascii_marks") - F.col("n_symbols"),
        "other_chars": F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("ascii_marks"),
        "other_words": F.greatest(F.lit(0), F.col("n_words") - sum(F.col(f"words_{x}") for x in COMMON_WORDS)),
    })
    return rows.drop("chars", "ascii_marks")


def _shares(bins: list[str]) -> list[Column]:
    total = sum(F.col(b) for b in bins)
    return [F.coalesce(F.try_divide(F.col(b), total), F.lit(0.0)) for b in bins]


def language_references(measures: DataFrame, min_words: int, min_docs: int = 20) -> DataFrame:
    """Median share of each bin over every language with at least ``min_docs``
    documents: ``own_lang``, their number ``n``, ``own_chars`` and ``own_words``."""
    def medians(bins: list[str]) -> Column:
        found = F.array(*[F.percentile_approx(s, 0.5, 1000) for s in _shares(bins)])
        total = F.aggregate(found, F.lit(0.0), lambda a, x: a + x)
        return F.when(total > 0, F.transform(found, lambda x: x / total)).otherwise(found)

    judged = measures.where(F.col("n_words") >= min_words)
    return judged.groupBy(F.col("lang").alias("own_lang")).agg(
        F.count("*").alias("n"), medians(CHAR_BINS).alias("own_chars"), medians(WORD_BINS).alias("own_words")).where(F.col("n") >= min_docs)


def _distance(shares: list[Column], reference: list[Column]) -> Column:
    """Jensen-Shannon distance of a document's shares from those of a reference."""
    parts = []
    for p, q in zip(shares, reference):
        m = (p + q) / 2
        parts += [F.when(x > 0, x * F.log2(x / m)).otherwise(0.0) for x in (p, q)]
    return F.sqrt(F.greatest(F.lit(0.0), sum(parts[1:], parts[0]) / 2))


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    max_distance: float = 0.18, min_words: int = 30,
) -> DataFrame:
    """One row per row of ``docs``: its id, the base figures, ``base_failed``,
    ``distance`` and ``kept``.

    A null or empty text has zero words and fails the base rule. Repeated rows
    are judged each. A null language forms a language of its own. Other
    columns are ignored. An empty table gives an empty result.
    """
    rows = stored(text_measures(docs, id_col, text_col, lang_col), "quality")
    references = stored(language_references(rows, min_words), "references")
    chars, words = _shares(CHAR_BINS), _shares(WORD_BINS)
    near = lambda c, w: (_distance(chars, c) + _distance(words, w)) / 2
    # Languages of at least 1% of the documents, so there are at most 100.
    total = references.agg(F.sum("n")).first()[0] or 0
    common = [near([F.lit(v) for v in r.own_chars], [F.lit(v) for v in r.own_words])
              for r in references.where(F.col("n") >= 0.01 * total).collect()]
    own = near([F.get("own_chars", F.lit(i)) for i in range(len(chars))], [F.get("own_words", F.lit(i)) for i in range(len(words))])
    rows = rows.join(references, F.col("lang").eqNullSafe(F.col("own_lang")), "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumns({
        "base_failed": failed,
        "distance": F.when((F.col("n_words") >= min_words) & F.col("n").isNotNull(), F.least(own, *common) if common else own),
    })
    return rows.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))).alias("kept"))
