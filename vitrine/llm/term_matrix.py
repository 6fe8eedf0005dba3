"""A sparse matrix of documents and words, in shards.

A task counts the words of a few megabytes of text at a time, under numbers of
its own. Each word it meets is then looked up once in a dictionary of all words,
so shards share their columns without shuffling a corpus word by word. A shard
is a row in CSR form: where each document ends, and the columns and counts of
its words, packed with zstandard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import stored

SHARD_BYTES = 4 << 20  # of text; a longer text is a shard of its own
PIECE = 8 << 20  # of a long text, split into words at a time
_WHITE = re.compile(rb"[\x20\x09-\x0D]")


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _pieces(text: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(text):
        gap = _WHITE.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8" if values.itemsize == 8 else "<u4").tobytes(), 1)


def unpacked(raw: bytes, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), kind)


def _shard(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Ends of the documents, word numbers and counts, and the words by number."""
    numbers = _Numbers()
    cells, counts = [], []
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        found = [np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)) for words in map(bytes.split, _pieces(raw))]
        own, n = np.unique(np.concatenate(found) if found else np.empty(0, np.uint32), return_counts=True)
        cells.append(own)
        counts.append(n)
    return np.cumsum([len(c) for c in cells]), np.concatenate(cells), np.concatenate(counts), list(numbers)


def term_matrix(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Shards of the matrix of ``docs``: ``rows`` (the documents' other columns, in
    order), ``ends``, ``columns`` (places in ``terms``), ``counts`` and ``terms``,
    the words' numbers in the dictionary of all words.

    Words lie between ASCII white space and keep their case. Null texts are rows
    without words. Repeated rows are rows of their own. An empty table gives no shards.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column(1).to_pylist()
            group = np.cumsum([len(t) if t else 0 for t in texts]) // SHARD_BYTES
            borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            for a, b in zip(borders, borders[1:]):
                if a == b:
                    continue
                ends, columns, counts, words = _shard(texts[a:b])
                own = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), pa.concat_arrays([batch.column(0).slice(a, b - a)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), own, *[pa.array([packed(x.astype(np.uint32))]) for x in (ends, columns, counts)],
                     pa.array([[w.decode("utf-8", "surrogatepass") for w in words]], pa.list_(pa.string()))],
                    ["shard", "rows", "ends", "columns", "counts", "words"])
                shard += 1

    kind = rows.schema["row"].dataType.simpleString()
    shards = stored(rows.mapInArrow(
        counted, f"shard long, rows array<{kind}>, ends binary, columns binary, counts binary, words array<string>"), "shards")
    words = shards.select("shard", F.posexplode("words").alias("place", "word"))
    dictionary = stored(words.select("word").distinct().withColumn("term", F.monotonically_increasing_id()), "dictionary")
    terms = words.join(dictionary, "word").groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("place", "term"))).alias("terms"))
    return shards.drop("words").join(terms, "shard", "left").withColumn("terms", F.coalesce("terms.term", F.array().cast("array<long>")))


def word_figures(matrix: DataFrame) -> DataFrame:
    """Each document's columns with ``n_words`` (its row's sum) and ``n_distinct`` (its cells)."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ends, counts = (unpacked(batch.column(c)[k].as_py()).astype(np.int64) for c in ("ends", "counts"))
                upto = np.append(0, np.cumsum(counts))[np.append(0, ends)]
                rows = batch.column("rows")[k].values
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(upto)), pa.array(np.diff(ends, prepend=0))], ["row", "n_words", "n_distinct"])

    kind = matrix.schema["rows"].dataType.elementType.simpleString()
    return matrix.select("rows", "ends", "counts").mapInArrow(summed, f"row {kind}, n_words long, n_distinct long").select("row.*", "n_words", "n_distinct")
