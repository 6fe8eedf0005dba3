"""Packing documents into training windows.

A document is cut into full windows and a remainder. Remainders are combined
by length: shallow combinations that fill a window exactly (two remainders, or
up to three equal ones and one more) are listed, and non-negative least squares
gives how often to use each so that they use up the length histogram of the
whole corpus. The counts are rounded; what they leave over is laid end to end
and cut at window borders. So few documents are cut more than they must be, and
nothing is padded: the last, partial window becomes sequences of powers of two.

Documents are encoded once and their pieces stored. The histogram and the plan
have a few rows per length, whatever the corpus. The plan gives the n-th
remainder of a length its place, so no task needs to see more than its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import stored
from vitrine.llm.token_files import with_end
from vitrine.llm.tokens import encoder, pieces_within

#: Text bytes encoded at a time, and pieces handed to Spark at a time.
ENCODE_BYTES = 4 << 20
BATCH_PIECES = 4096

#: Full windows are numbered apart from combined ones, from here on.
FULL_WINDOWS = 1 << 36

CUT_SCHEMA = "part long, nth long, doc_id long, start long, length long, doc_tokens long, ids binary"
PLAN_SCHEMA = "length long, from_rank long, to_rank long, position long, stride long"


def combinations(window: int) -> np.ndarray:
    """Rows of up to four lengths, 0 for none, that add up to ``window``."""
    rows = [(a, window - a, 0, 0) for a in range(1, window // 2 + 1)]
    rows += [(a, a, window - 2 * a, 0) for a in range(1, (window + 1) // 2) if window != 3 * a]
    rows += [(a, a, a, window - 3 * a) for a in range(1, (window + 2) // 3) if window > 3 * a]
    return np.array(rows, np.int64).reshape(-1, 4)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Least squares with x >= 0: how often to use each combination so that the
    lengths used come closest to the histogram (accelerated projected gradient)."""
    def used(x):
        return np.bincount(combos.ravel(), np.repeat(x, combos.shape[1]), len(histogram)) * inside

    inside = np.arange(len(histogram)) > 0
    target = histogram * inside
    x = y = np.zeros(len(combos))
    rate, momentum = 1 / 40, 1.0  # 40 bounds the largest eigenvalue: up to 10 uses a length, 4 lengths a row
    for _ in range(steps):
        gradient = (used(y) - target)[combos].sum(axis=1)
        new = np.maximum(0, y - rate * gradient)
        after = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        y, x, momentum = new + (momentum - 1) / after * (new - x), new, after
    return x


def plan(histogram: np.ndarray, window: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Where remainders lie in one stream of windows, and the stream's length.

    ``histogram`` has the number of remainders of each length below ``window``.
    A row ``(length, from_rank, to_rank, position, stride)`` says that the
    remainders of that length ranked ``from_rank`` up to but without
    ``to_rank`` begin at ``position`` and every ``stride`` ids after it.
    """
    rows, used, windows = [], np.zeros(len(histogram), np.int64), 0
    combos = combinations(window)
    combos = combos[((histogram[combos] > 0) | (combos == 0)).all(axis=1)]
    wanted = np.rint(repeat_counts(histogram.astype(float), combos)).astype(np.int64)
    for k in np.argsort(-wanted, kind="stable"):
        own = [int(n) for n in combos[k] if n]
        times = min(int(wanted[k]), *(int(histogram[n] - used[n]) // own.count(n) for n in own))
        if times <= 0:
            continue
        position = windows * window
        for n in own:
            rows.append((n, int(used[n]), int(used[n]) + times, position, window))
            used[n] += times
            position += n
        windows += times
    position = windows * window
    for n in np.flatnonzero(histogram > used)[::-1].tolist():
        rows.append((n, int(used[n]), int(histogram[n]), position, n))
        position += n * int(histogram[n] - used[n])
    return rows, position


def _cut(docs: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """The full windows and the remainder of each document; ``nth`` counts the
    pieces of equal length within a ``part``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer.value).encode, TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            for a, b in pieces_within(texts, ENCODE_BYTES):
                ids, counts = with_end(*encode(texts.slice(a, b - a)), end_id)
                pieces = -(-counts // window)
                doc = np.repeat(np.arange(len(counts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, counts[doc] - start)
                order, own = np.argsort(length, kind="stable"), np.bincount(length, minlength=window + 1)
                nth = np.empty_like(length)
                nth[order] = np.arange(len(length)) + (seen - np.cumsum(own) + own)[length[order]]
                seen += own
                ends = np.concatenate([[0], np.cumsum(length)])
                for i in range(0, len(doc), BATCH_PIECES):
                    s = slice(i, i + BATCH_PIECES)
                    offsets = ends[i:i + BATCH_PIECES + 1]
                    raw = pa.py_buffer(ids[offsets[0]:offsets[-1]].tobytes())
                    found = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int32)), raw])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(offsets) - 1, part)), pa.array(nth[s]), names.slice(a, b - a).take(pa.array(doc[s])),
                         pa.array(start[s]), pa.array(length[s]), pa.array(counts[doc[s]]), found],
                        ["part", "nth", "doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.mapInArrow(cut, CUT_SCHEMA)


def _placed(rest: DataFrame, window: int) -> DataFrame:
    """The remainders in their sequences, cut where these end."""
    counts = stored(rest.groupBy("part", "length").count(), "remainders")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # fewer rows than a window has ids
        histogram[length] = n
    rows, total = plan(histogram, window)

    # The rank of a remainder among all of its length: those of earlier parts come first.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    ranked = rest.join(first, ["part", "length"]).withColumn("rank", F.col("first") + F.col("nth"))
    places = F.broadcast(rest.sparkSession.createDataFrame(rows, PLAN_SCHEMA).withColumnRenamed("length", "of_length"))
    placed = ranked.join(places, (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    begin = F.col("position") + (F.col("rank") - F.col("from_rank")) * F.col("stride")

    # Whole windows, then the rest of the stream in powers of two, largest first.
    whole, at, tail = total // window, total // window * window, []
    while at < total:
        size = 1 << ((total - at).bit_length() - 1)
        tail.append((whole + len(tail), at, size))
        at += size
    of = lambda number, at, size: F.struct(*(F.lit(v).cast("long").alias(c) if isinstance(v, int) else v.alias(c)
                                             for v, c in ((number, "number"), (at, "at"), (size, "size"))))
    spans = F.transform(F.filter(F.sequence(F.floor(F.col("begin") / window), F.floor((F.col("end") - 1) / window)), lambda k: k < whole),
                        lambda k: of(k, k * window, window))
    if tail:
        spans = F.concat(spans, F.filter(F.array(*(of(*t) for t in tail)), lambda s: (s["at"] < F.col("end")) & (s["at"] + s["size"] > F.col("begin"))))
    pieces = (placed.withColumn("begin", begin).withColumn("end", F.col("begin") + F.col("length")).withColumn("s", F.explode(spans))
              .withColumns({"a": F.greatest("begin", "s.at"), "b": F.least("end", F.col("s.at") + F.col("s.size"))}))
    skipped, length = F.col("a") - F.col("begin"), F.col("b") - F.col("a")
    return pieces.select(
        F.col("s.number").alias("sequence_id"), "doc_id", (F.col("start") + skipped).alias("start"), (F.col("a") - F.col("s.at")).alias("offset"),
        length.alias("length"), "doc_tokens", F.substring("ids", (skipped * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per sequence: ``sequence_id`` (unique), ``ids`` (little-endian
    32-bit) and ``pieces`` (``doc_id``, ``start`` in its document, ``offset``
    here, ``length``, ``doc_tokens``).

    Sequences have ``window`` ids, or a smaller power of two. A null or empty
    text has only the end id. Repeated rows are packed each; null ids stay
    null. Other columns are ignored. An empty table gives an empty result. The
    id column must be integer.
    """
    cut = stored(_cut(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), tokenizer_path, end_id, window), "pieces")
    piece = F.struct("offset", "doc_id", "start", "length", "doc_tokens")
    full = cut.where(F.col("length") == window).withColumn("offset", F.lit(0).cast("long")).select(
        ((F.col("part") + 1) * FULL_WINDOWS + F.col("nth")).alias("sequence_id"), "ids", F.array(piece).alias("pieces"))
    combined = _placed(cut.where(F.col("length") < window), window).groupBy("sequence_id").agg(
        F.expr("listagg(ids) within group (order by offset)").alias("ids"), F.sort_array(F.collect_list(piece)).alias("pieces"))
    return full.unionByName(combined)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece, with its ``ids``."""
    rows = sequences.select("sequence_id", F.col("ids").alias("all"), F.explode("pieces").alias("p"))
    own = F.substring(F.col("all"), (F.col("p.offset") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int"))
    return rows.select("p.doc_id", "p.start", "p.length", own.alias("ids"), "p.doc_tokens", "sequence_id", "p.offset")
