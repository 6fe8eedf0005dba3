"""Exact removal of passages that repeat anywhere in a corpus.

A byte goes if a string of ``length`` bytes covers it that also starts at any
other place. Comparing all suffixes of a corpus with each other fits no task, so
places that can match are brought together first:

1. Of the short grams in a window of ``length`` bytes, the one with the least
   hash is its anchor. Equal windows have the same anchor, and neighbouring
   windows mostly share theirs, so a text falls into runs of one anchor each.
   A run travels as two hashes and a position.
2. An anchor that occurs once in the corpus has no match. Runs with equal texts
   (by 128 bits of hash) match from end to end.
3. What is left, runs with a common anchor but different texts, meets as text:
   one run of each text, dealt to tasks by anchor. A task indexes them batch by
   batch in ``SuffixLevels``, which finds the windows that match.
4. Anchors that are too common for a task have their windows counted by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import let, stored
from vitrine.llm.suffix_levels import SuffixLevels

GRAM = 32  # bytes of an anchor
CHUNK = 1 << 20  # places hashed at a time
LONGEST_RUN = 512  # windows; longer runs are split
GROUP_BYTES = 2 << 20  # of run texts, for one task at a time
BATCH_RUNS = 2048

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 21) - 1)


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor, over texts that lie in a row in ``data``:
    the text's number, the run's first place in it, its number of windows, the
    anchor's hash, that of the run's text, and whether the anchor occurs in the
    run more than once."""
    up, down = _powers(CHUNK + 4096 + length)
    span = length - GRAM + 1
    for c in range(int(offsets[0]), int(offsets[-1]) - length + 1, CHUNK):
        part = data[c:min(c + CHUNK + length - 1, int(offsets[-1]))]
        n = len(part) - length + 1
        before = np.append(np.uint64(0), np.cumsum(_BYTES[part] * up[:len(part)]))
        grams = _mixed((before[GRAM:] - before[:-GRAM]) * down[:len(part) - GRAM + 1])
        # The least of each window: of the end of one block and the beginning of the next.
        tagged = np.full(-(-len(grams) // span) * span + span, ~np.uint64(0))
        tagged[:len(grams)] = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        blocks = tagged.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, 1).ravel()[span - 1:span - 1 + n]
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:n]
        place = (np.minimum(ahead, behind) & _PLACE).astype(np.int64)
        key = grams[place]
        first, end = np.searchsorted(offsets, [c, c + n - 1], side="right")
        borders = np.clip(offsets[first - 1:end + 1] - c, 0, n)
        rest = np.repeat(offsets[first:end + 1] - c, np.diff(borders)) - np.arange(n)
        whole = rest >= length
        change = np.ones(n, bool)
        change[1:] = (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])
        change[borders[borders < n]] = True
        at = np.flatnonzero(change)
        size = np.diff(np.append(at, n))
        at, size = at[whole[at]], size[whole[at]]
        parts = -(-size // LONGEST_RUN)
        step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST_RUN
        at, size = np.repeat(at, parts) + step, np.minimum(np.repeat(size, parts) - step, LONGEST_RUN)
        text = np.searchsorted(offsets, at + c, side="right") - 1
        digest = _mixed((before[at + size + length - 1] - before[at]) * down[at] + size.astype(np.uint64))
        yield text, at + c - offsets[text], size, key[at].view(np.int64), digest.view(np.int64), place[at] != place[at + size - 1]


def _runs(rows: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = pc.fill_null(batch.column(2), "").cast(pa.large_string())
            offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
            data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
            for text, at, size, key, digest, loop in anchored_runs(data, offsets, length) if len(raw) else ():
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(text), batch.column(1).take(text), pa.array(at), pa.array(size.astype(np.int32)),
                     pa.array(key), pa.array(digest), pa.array(loop)], ["id", "version", "at", "size", "key", "digest", "loop"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(found, f"id {kind}, version int, at long, size int, key long, digest long, loop boolean")


def _indexed(texts: DataFrame, length: int) -> DataFrame:
    """Windows of single runs that another window equals, as ranges of places."""
    def match(group: pa.Table) -> pa.Table:
        index = SuffixLevels(length)
        group = group.combine_chunks()
        sizes = group.column("size").to_numpy().astype(np.int64)
        for k in range(0, len(sizes), BATCH_RUNS):
            own = sizes[k:k + BATCH_RUNS]
            begin = np.cumsum(own + length - 1) - (own + length - 1)
            text = np.frombuffer(b"".join(group.column("run").slice(k, BATCH_RUNS).to_pylist()), np.uint8)
            index.add(text, np.repeat(begin, own) + np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own))
        # A border before each run, so that no range spans two of them.
        edges = np.zeros(index.count + len(sizes) + 1, np.int8)
        edges[np.arange(index.count) + np.repeat(np.arange(len(sizes)), sizes) + 1] = index.matched()
        change = np.diff(edges, append=0)
        low, high = np.flatnonzero(change == 1) + 1, np.flatnonzero(change == -1) + 1
        first = np.cumsum(sizes + 1) - sizes
        run = np.searchsorted(first, low, side="right") - 1
        at = group.column("at").to_numpy()[run] - first[run]
        out = group.select(["id", "version"]).take(pa.array(run))
        out = out.append_column("at", pa.array(at + low)).append_column("upto", pa.array(at + high + length - 1))
        return out.filter(pa.array(group.column("copies").to_numpy()[run] == 1))

    kind = texts.schema["id"].dataType.simpleString()
    size = texts.agg(F.sum(F.octet_length("run"))).first()[0] or 0
    dealt = texts.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(size // GROUP_BYTES + 1)))
    return dealt.groupBy("group").applyInArrow(match, f"id {kind}, version int, at long, upto long")


def _counted(texts: DataFrame, length: int) -> DataFrame:
    """The same as ``_indexed``, for any number of runs with one anchor."""
    window = lambda i: F.struct(F.md5(F.substring("run", i + 1, F.lit(length))).alias("digest"), i.alias("step"))
    windows = texts.select("id", "version", "at", "copies", F.explode(F.transform(F.sequence(F.lit(0), F.col("size") - 1), window)).alias("w"))
    windows = windows.select("id", "version", "copies", "w.digest", (F.col("at") + F.col("w.step")).alias("at"))
    often = windows.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
    return windows.where("copies = 1").join(often, "digest").select("id", "version", "at", (F.col("at") + length).alias("upto"))


def repeated_ranges(rows: DataFrame, length: int, common: int) -> DataFrame:
    """Byte ranges (``at``, ``upto``) of texts that windows found elsewhere cover.
    ``rows`` has ``id``, ``version`` and ``text``; anchors that occur more than
    ``common`` times are too common for a task."""
    runs = stored(_runs(rows, length), "runs")
    keys = runs.groupBy("key").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.max("loop").alias("loop"))
    keys = keys.where("n > 1 or loop").select("key", "n", F.expr("low <> high or n = 1").alias("mixed"))
    runs = stored(runs.drop("loop").join(keys, "key"), "shared-runs")
    ranged = lambda df: df.select("id", "version", "at", (F.col("at") + F.col("size") + length - 1).alias("upto"))
    mixed = runs.where("mixed")
    kinds = mixed.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.first("size").alias("size"), F.first("n").alias("n"), F.min(F.struct("id", "version", "at")).alias("one"))
    kinds = stored(kinds.select("key", "digest", "copies", "size", "n", "one.*"), "run-kinds")
    copied = mixed.join(kinds.where("copies > 1").select("key", "digest"), ["key", "digest"])

    asked = kinds.groupBy("id", "version").agg(F.collect_list(F.struct("key", "copies", "size", "n", "at")).alias("runs"))
    asked = asked.withColumnsRenamed({"id": "of", "version": "of_version"})
    cut = lambda raw: F.transform("runs", lambda r: F.struct(
        *[r[c].alias(c) for c in ("key", "copies", "size", "n", "at")], F.substring(raw, (r["at"] + 1).cast("int"), r["size"] + length - 1).alias("run")))
    texts = rows.join(asked, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")))
    texts = texts.select("id", "version", F.explode(let(F.col("text").cast("binary"), cut)).alias("r")).select("id", "version", "r.*")
    texts = stored(texts, "run-texts")
    usual, hot = texts.where(F.col("n") <= common), texts.where(F.col("n") > common)
    return ranged(runs.where("not mixed")).unionAll(ranged(copied)).unionAll(_indexed(usual, length)).unionAll(_counted(hot, length))


def _merged(ranges: list[dict]) -> list[list[int]]:
    spans: list[list[int]] = []
    for at, upto in sorted((r["at"], r["upto"]) for r in ranges):
        if spans and at <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], upto)
        else:
            spans.append([at, upto])
    return spans


def cut_repeated_passages(docs: DataFrame, length: int = 200, common: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` of its text in UTF-8, the
    removed ``spans`` (first byte and the one after the last) and ``kept``, the
    remaining bytes. All copies of a passage go, the first one included.

    Null texts count as empty. Rows with a null id are judged like others, and
    so are repeated ids, told apart by a hash of their texts. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    ranges = repeated_ranges(rows, length, common).groupBy("id", "version").agg(F.collect_list(F.struct("at", "upto")).alias("ranges"))
    ranges = ranges.withColumnsRenamed({"id": "of", "version": "of_version"})
    found = rows.join(ranges, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
            spans = [_merged(r or []) for r in batch.column(2).to_pylist()]
            kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in s)], [*(b for b, _ in s), len(t)])) if s else t
                    for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    out = found.select("id", "text", "ranges").mapInArrow(cut, f"id {kind}, n_bytes long, spans array<array<long>>, kept binary")
    return out.withColumnRenamed("id", id_col)
