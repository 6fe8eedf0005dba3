"""Benchmark decontamination: finds and cuts passages of test items.

Texts are compared word by word, A-Z in lower case, white space and ASCII
marks aside. Every ``window`` consecutive words of a benchmark item are a
phrase; a shorter item is one phrase. The documents of a task are indexed
shard by shard: words that no item has can't be part of an occurrence, so they
only separate runs, and runs shorter than every phrase are left out. The rest
goes into an FM-index, in which all phrases are searched at once. Overlapping
occurrences merge into removal spans. A large benchmark is searched part by
part, each in a pass of its own, so neither driver nor tasks ever hold it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import stored
from vitrine.llm.fm_index import FMIndex

#: Words of one index, and about how many bytes of benchmark text tasks are sent at a time.
SHARD_WORDS = 1 << 22
PART_BYTES = 4 << 20

#: UTF-8 bytes to what words are compared by: marks become blanks, A-Z a-z.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


@dataclass
class Phrases:
    codes: dict[bytes, int]  # of words, from 1
    rows: np.ndarray  # right-aligned phrases
    sizes: np.ndarray
    items: list[list[str]]  # that hold each phrase

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> "Phrases":
        codes: dict[bytes, int] = {}
        found: dict[tuple[int, ...], list[str]] = {}
        for name, text in items:
            words = [codes.setdefault(w, len(codes) + 1) for w in plain_words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                own = found.setdefault(tuple(words[i:i + window]), [])
                if not own or own[-1] != name:
                    own.append(name)
        rows = np.zeros((len(found), window), np.int64)
        for row, phrase in zip(rows, found):
            row[window - len(phrase):] = phrase
        return cls(codes, rows, np.array([len(p) for p in found], np.int64), list(found.values()))

    def hits(self, texts: list[str | None]) -> tuple[np.ndarray, list[dict]]:
        """Word count of each text; spans and items of those with occurrences."""
        coded = [np.fromiter(map(self.codes.get, w, repeat(0)), np.int64, len(w)) for w in map(plain_words, texts)]
        counts = np.array([len(c) for c in coded], np.int64)
        found: list[dict] = [{} for _ in texts]
        if not len(self.sizes) or not counts.sum():
            return counts, found
        # One row of words with a 0 after each text; runs that are too short go.
        line = np.concatenate([x for c in coded for x in (c, [0])])
        starts = np.concatenate([[0], np.cumsum(counts + 1)])
        ends = np.flatnonzero(line == 0)
        runs = np.diff(ends, prepend=-1)
        keep = np.repeat(runs > self.sizes.min(), runs)
        kept = np.flatnonzero(keep)
        if not len(kept):
            return counts, found
        index = FMIndex(line[kept])
        low, high = index.search(self.rows, self.sizes)
        n = high - low
        phrase = np.repeat(np.arange(len(n)), n)
        at = kept[index.locate(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n))]
        text = np.searchsorted(starts, at, side="right") - 1
        by_place = np.lexsort((at, text))
        for own in np.split(by_place, np.flatnonzero(np.diff(text[by_place])) + 1) if len(at) else []:
            t, spans = int(text[own[0]]), []
            for begin, size in zip((at[own] - starts[text[own[0]]]).tolist(), self.sizes[phrase[own]].tolist()):
                if spans and begin <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], begin + size)
                else:
                    spans.append([begin, begin + size])
            found[t] = {"spans": spans, "items": sorted({i for p in set(phrase[own].tolist()) for i in self.items[p]})}
        return counts, found


def without_spans(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of the spans; each gap becomes a line end."""
    raw = text.encode("utf-8", "surrogatepass")
    marks = np.frombuffer(raw.translate(PLAIN), np.uint8) != 32
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2)
    parts, at = [], 0
    for a, b in spans:
        parts.append(raw[at:edges[a][0]])
        at = edges[b - 1][1]
    return b"\n".join([*parts, raw[at:]]).decode("utf-8", "surrogatepass")


def _parts(benchmark: DataFrame, window: int, item_col: str, text_col: str, part_bytes: int) -> Iterator[tuple[Broadcast, bool]]:
    """The phrases of each part of the benchmark, and whether it is the last."""
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else rows
        items = sorted((r.item or "", r.text or "") for r in own.collect())
        yield benchmark.sparkSession.sparkContext.broadcast(Phrases.of(items, window)), part == parts - 1


def _shards(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """Rows in groups of about ``SHARD_WORDS`` words, by text bytes."""
    for batch in batches:
        sizes = np.array([len(t) if t else 0 for t in batch.column(text_at).to_pylist()], np.int64)
        group = np.cumsum(sizes) // (SHARD_WORDS * 6)
        borders = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(borders, borders[1:]) if b > a)


def _united(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _searched(rows: DataFrame, benchmark: DataFrame, window: int, item_col: str, text_col: str, part_bytes: int, cut: bool) -> DataFrame:
    """``rows`` (``row``, ``text``) with their hits in all parts, or with their texts cut."""
    row, text = (rows.schema[c].dataType.simpleString() for c in ("row", "text"))
    hits = "n_words long, items array<string>, spans array<array<long>>"
    rows = rows.select("row", "text", F.lit(None).cast("array<string>").alias("items"), F.lit(None).cast("array<array<bigint>>").alias("spans"))
    for phrases, last in _parts(benchmark, window, item_col, text_col, part_bytes):
        def search(batches: Iterator[pa.RecordBatch], phrases=phrases, last=last) -> Iterator[pa.RecordBatch]:
            for shard in (s for batch in batches for s in _shards([batch], 1)):
                texts = shard.column(1).to_pylist()
                counts, found = phrases.value.hits(texts)
                items = [sorted({*(old or []), *h.get("items", [])}) for old, h in zip(shard.column(2).to_pylist(), found)]
                spans = [_united([*(old or []), *h.get("spans", [])]) for old, h in zip(shard.column(3).to_pylist(), found)]
                if last and cut:
                    texts = [without_spans(t, s) if s else t for t, s in zip(texts, spans)]
                    yield pa.RecordBatch.from_arrays([shard.column(0), pa.array(texts, shard.schema.field(1).type)], ["row", "text"])
                    continue
                columns = {"n_words": pa.array(counts), "items": pa.array(items, pa.list_(pa.string())), "spans": pa.array(spans, pa.list_(pa.list_(pa.int64())))}
                kept = {"row": shard.column(0)} | ({} if last else {"text": shard.column(1)})
                yield pa.RecordBatch.from_pydict(kept | columns)

        if last:
            return rows.mapInArrow(search, f"row {row}, text {text}" if cut else f"row {row}, {hits}")
        rows = stored(rows.mapInArrow(search, f"row {row}, text {text}, {hits}"), "benchmark-part").drop("n_words")


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", part_bytes: int = PART_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words in
    occurrences), ``items`` (found ones, as sorted strings) and ``spans``
    (merged; first word and the word after the last).

    Null and empty texts have no words; such items occur nowhere. Repeated
    rows are judged each. Other columns are ignored. Empty tables give an
    empty result, or one without hits. Each ``part_bytes`` of benchmark text
    take a pass over ``docs``.
    """
    rows = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    found = _searched(rows, benchmark, window, item_col, item_text_col, part_bytes, cut=False)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(F.col("row").alias(id_col), "n_words", n_hit.alias("n_hit"), "items", "spans")


def cut_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` with all columns, the removal spans cut from its texts. Texts
    without an occurrence, nulls included, stay as they are."""
    others = [F.col(c) for c in docs.columns if c != text_col] or [F.lit(None)]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    cut = _searched(rows, benchmark, window, item_col, item_text_col, part_bytes, cut=True)
    return cut.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
