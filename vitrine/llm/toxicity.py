"""Toxic passages by maximum-scoring segment search.

From a bounded sample of labelled documents, words and word beginnings get
log-odds of toxic against other documents, with a Dirichlet prior in
proportion to their overall frequency, so that rare ones need evidence. Those
whose log-odds stand out enter a lexicon; every other word counts slightly
negative. One pass over a text's words then yields all maximal segments, the
passages that no longer or shorter one beats. By extreme-value statistics a
passage of score S is expected K n exp(-lambda S) times by chance in n clean
words. Those expected less than once are significant, and a document that has
one scores over one half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.decontamination import plain_words
from vitrine.llm.labelled import labelled_sample

#: Lengths of word beginnings that may enter the lexicon besides whole words.
STEMS = (3, 4, 5, 6)
MAX_WORDS = 500_000


def terms(word: bytes) -> list[str]:
    text = word.decode("utf-8", "replace")
    return [text, *(text[:k] for k in STEMS if len(text) > k)]


@dataclass
class ToxicLexicon:
    scores: dict[str, float]
    decay: float = 0.05  # what a word outside the lexicon takes off
    rate: float = 1.0  # lambda
    k: float = 0.5
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    @classmethod
    def of(
        cls, counts: list[tuple[str, int, int]], toxic_docs: int, other_docs: int, clean_words: int,
        prior: float = 0.1, least_z: float = 3.3, least_odds: float = 2.0,
    ) -> "ToxicLexicon":
        """``counts``: term, toxic and other documents that have it. The prior
        weighs as much as ``prior`` times the sample."""
        if not counts or not toxic_docs or not other_docs:
            return cls({})
        names, y1, y0 = zip(*counts)
        y1, y0 = np.array(y1, float), np.array(y0, float)
        a, whole = prior * (y1 + y0), prior * (toxic_docs + other_docs)
        odds = np.log((y1 + a) / (toxic_docs + whole - y1 - a + 1)) - np.log((y0 + a) / (other_docs + whole - y0 - a + 1))
        keep = (odds / np.sqrt(1 / (y1 + a) + 1 / (y0 + a)) >= least_z) & (odds >= least_odds)
        made = cls({n: float(s) for n, s, k in zip(names, odds, keep) if k})
        # lambda: where clean words, lexicon terms included, average exp(lambda s) = 1.
        chance = (y0[keep] + 0.5) / max(1, clean_words)
        low, high = 0.0, 10.0
        for _ in range(50):
            mid = (low + high) / 2
            mean = (chance * np.exp(mid * odds[keep])).sum() + (1 - min(1.0, chance.sum())) * np.exp(-mid * made.decay)
            low, high = (mid, high) if mean < 1 else (low, mid)
        made.rate = low
        return made

    def word_score(self, word: bytes) -> float:
        if (found := self.known.get(word)) is None:
            if len(self.known) > MAX_WORDS:
                self.known.clear()
            found = self.known[word] = max((self.scores.get(t, 0.0) for t in terms(word)), default=0.0)
        return found

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Word count, and every maximal segment: first word, end, score."""
        words = plain_words((text or "").lower())
        if not self.scores:
            return len(words), []
        scores = np.fromiter(map(self.word_score, words), np.float64, len(words))
        at = np.flatnonzero(scores)
        return len(words), maximal_segments(at.tolist(), scores[at].tolist(), self.decay)

    def score(self, n_words: int, passages: list[tuple[int, int, float]]) -> float:
        """1 / (1 + expected chance finds): of all passages that are significant
        by themselves, or of the best one. Below one half without a passage."""
        if not passages:
            return float(1 / (3 + self.k * n_words))
        chance = float(np.log(max(1.0, self.k * n_words)))
        scores = [s for _, _, s in passages]
        total = sum(s for s in scores if self.rate * s > chance) or max(scores)
        return float(1 / (1 + np.exp(min(chance - self.rate * total, 700.0))))


def maximal_segments(at: list[int], scores: list[float], decay: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence that has the positive
    ``scores`` at places ``at`` and ``-decay`` everywhere else. Each step only
    compares totals before and after kept candidates (Ruzzo and Tompa)."""
    found: list[tuple[int, int, float, float]] = []  # begin, end, total before, total after
    total, last = 0.0, -1
    for place, score in zip(at, scores):
        total -= decay * (place - last - 1)
        begin, end, left, right = place, place + 1, total, total + score
        total, last = right, place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j -= 1
            if j < 0 or found[j][3] >= right:
                found.append((begin, end, left, right))
                break
            begin, left = found[j][0], found[j][2]
            del found[j:]
    return [(b, e, r - l) for b, e, l, r in found]


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, per_class: int = 5000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicLexicon:
    """The lexicon from at most ``per_class`` documents of either label. Terms
    in fewer than three toxic documents stay out, which bounds what is collected."""
    rows = lambda *c: pa.RecordBatch.from_arrays([pa.array(c[0]), pa.array(c[1], pa.int64()), pa.array(c[2], pa.int64())], ["term", "toxic", "other"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sizes = (Counter(), Counter()), [0, 0, 0]
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = plain_words(text.lower())
                seen[label].update({t for w in set(words) for t in terms(w)})
                sizes[label] += 1
                sizes[2] += 0 if label else len(words)
        names = list(seen[0] | seen[1])
        for i in range(0, len(names), 50_000):
            part = names[i:i + 50_000]
            yield rows(part, [seen[1][n] for n in part], [seen[0][n] for n in part])
        yield rows(["<documents>", "<words>"], [sizes[1], 0], [sizes[0], sizes[2]])

    sample = labelled_sample(docs, labels, label_col, learn_from, per_class, id_col, text_col)
    found = (sample.mapInArrow(counted, "term string, toxic long, other long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic >= 3 or term like '<%'").collect())
    totals = {r.term: r for r in found if r.term.startswith("<")}
    if not totals:
        return ToxicLexicon({})
    sizes = totals["<documents>"]
    return ToxicLexicon.of([tuple(r) for r in found if r.term not in totals], sizes.toxic, sizes.other, totals["<words>"].other)


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``score`` (0 to 1, toxic from one
    half), ``n_words`` and ``passages`` (first word, end, score).

    Null and empty texts have no passage and score under one half, as does
    everything if the lexicon is empty. Repeated rows are scored each. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    passage = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.passages(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(*f) for f in found], pa.float64()), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[dict(zip(("begin", "end", "score"), p)) for p in ps] for _, ps in found], pa.list_(passage))],
                ["id", "score", "n_words", "passages"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        scored, f"id {kind}, score double, n_words long, passages array<struct<begin: int, end: int, score: double>>").withColumnRenamed("id", id_col)
