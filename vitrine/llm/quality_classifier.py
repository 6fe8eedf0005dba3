"""A small convolutional network over bytes that scores text quality.

Learned filters two bytes wide run over the whole UTF-8 text. Their rectified
responses are averaged in chunks of 256 bytes that overlap by half; one more
channel is the share of a chunk's 4-byte strings that it has had before. Every
channel keeps its maximum over all chunks, and a logistic unit combines these
into one probability. A filter has only 65,536 possible inputs, so its
responses are tabulated once and a text is scored by lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.labelled import labelled_sample

HALF = 128  # bytes by which chunks move on; a chunk has two halves
FILTERS = 8
BUCKETS = 512  # that 4-byte strings are told apart by
SLICE = 4096  # halves that are looked up at a time


@dataclass
class ByteNetwork:
    first: np.ndarray  # (256, FILTERS): weights of a pair's first byte
    second: np.ndarray
    bias: np.ndarray
    out: np.ndarray  # (FILTERS + 1,): weights of the pooled channels
    shift: float = 0.0

    def responses(self) -> np.ndarray:
        return np.maximum(0, self.first[:, None] + self.second[None] + self.bias).reshape(65536, -1).astype(np.float32)

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.shift, -30, 30)))


def _halves(size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, size, HALF)
    return starts, np.minimum(HALF, size - starts)


def chunk_channels(raw: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Channels of every chunk of one text (bytes, at least one)."""
    starts, sizes = _halves(len(raw))
    padded = np.concatenate([raw, np.zeros(3, np.uint8)])
    sums, seen = [], []
    for k in range(0, len(starts), SLICE):
        own, part = starts[k:k + SLICE], slice(starts[k], min(len(raw), starts[k] + SLICE * HALF))
        a = padded[part.start:part.stop + 3].astype(np.uint32)
        sums.append(np.add.reduceat(table[a[:-3] * 256 + a[1:-2]], own - part.start, axis=0))
        grams = ((a[:-3] | a[1:-2] << 8 | a[2:-1] << 16 | a[3:] << 24) * np.uint32(2654435761)) >> np.uint32(23)
        had = np.zeros((len(own), BUCKETS), bool)
        had[np.arange(len(grams)) // HALF, grams] = True
        seen.append(had)
    sums, seen = np.concatenate(sums), np.concatenate(seen)
    if len(starts) > 1:
        sums, seen, sizes = sums[:-1] + sums[1:], seen[:-1] | seen[1:], sizes[:-1] + sizes[1:]
    return np.column_stack([sums / sizes[:, None], 1 - seen.sum(axis=1) / sizes])


def train(texts: list[bytes], labels: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Adam on the log loss. Through each maximum only its own chunk learns."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (256, FILTERS)), rng.normal(0, 0.1, (256, FILTERS)), np.full(FILTERS, 0.1), rng.normal(0, 0.5, FILTERS + 1), np.zeros(1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    raws = [np.frombuffer(t or b"\0", np.uint8) for t in texts]
    for step in range(1, steps + 1):
        net = ByteNetwork(*weights[:4], float(weights[4][0]))
        table, grads = net.responses(), [np.zeros_like(w) for w in weights]
        for i in rng.integers(0, len(raws), batch):
            raw, channels = raws[i], chunk_channels(raws[i], table)
            best = channels.argmax(axis=0)
            pooled = channels[best, np.arange(FILTERS + 1)]
            error = float(net.probability(pooled[None])[0] - labels[i]) / batch
            grads[3] += error * pooled
            grads[4] += error
            for f in range(FILTERS):
                own = raw[best[f] * HALF:(best[f] + 2) * HALF].astype(np.int64)
                after = raw[best[f] * HALF + 1:(best[f] + 2) * HALF + 1].astype(np.int64)
                after = after if len(after) == len(own) else np.append(after, 0)
                live = table[own * 256 + after, f] > 0
                pull = error * weights[3][f] / len(own)
                grads[0][:, f] += pull * np.bincount(own[live], minlength=256)
                grads[1][:, f] += pull * np.bincount(after[live], minlength=256)
                grads[2][f] += pull * live.sum()
        for w, g, (m, v) in zip(weights, grads, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(*weights[:4], float(weights[4][0]))


def fit_network(
    docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, per_class: int = 600, max_bytes: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> ByteNetwork | None:
    """A network fitted on at most ``per_class`` documents of either label,
    none longer than ``max_bytes``. None if a label has no document."""
    short = docs.where(F.octet_length(F.coalesce(text_col, F.lit(""))) <= max_bytes)
    rows = labelled_sample(short, labels, label_col, learn_from, per_class, id_col, text_col).orderBy(F.xxhash64("text")).collect()
    y = np.array([r.label for r in rows])
    if len(set(y.tolist())) < 2:
        return None
    return train([r.text.encode("utf-8", "surrogatepass") for r in rows], y)


def score_quality(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability of
    good quality. Null and empty texts are scored as a single zero byte. Without
    a network every score is one half. Repeated rows are scored each; other
    columns are ignored."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if network is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        table = net.responses()
        for batch in batches:
            pooled = [chunk_channels(np.frombuffer(t.as_buffer() if t.is_valid and len(t.as_buffer()) else b"\0", np.uint8), table).max(axis=0)
                      for t in batch.column(1)]
            scores = net.probability(np.array(pooled)) if pooled else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
