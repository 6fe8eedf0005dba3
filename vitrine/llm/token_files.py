"""Token ids as compressed binary files.

All documents, in order of their id, form one long stream of token ids. The
stream is stored in chunks of whole documents. A chunk's ids are cut into
fixed blocks; a block's 32-bit ids are transposed into four byte planes, and
each plane is compressed with zstandard. High bytes hardly vary, so their
planes almost vanish. Chunks are rows of a Parquet table, which any store that
Spark can write holds and whose commit survives lost tasks. A second table,
the chunk index, has the place of every chunk in the stream, so a reader finds
and opens only the chunks that a span of tokens needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tokens import encoder, pieces_within

BLOCK_IDS = 65536
CHUNK_TEXT_BYTES = 2 << 20

CHUNK_SCHEMA = "part int, chunk int, first long, n_ids long, ids_of_documents array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ids, blocks in a row."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i:i + BLOCK_IDS].astype("<u4", copy=False) for i in range(0, len(ids), BLOCK_IDS))
    return [pack(np.ascontiguousarray(b.view(np.uint8).reshape(-1, 4)[:, k]).tobytes()) for b in blocks for k in range(4)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[i:i + 4]], axis=1) for i in range(0, len(planes), 4)]
    return np.concatenate(blocks).reshape(-1).view("<u4") if blocks else np.empty(0, "<u4")


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each closed by ``end_id``."""
    return np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False), counts + 1


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Writes ``path``/chunks and ``path``/index.

    A null text counts as empty and has only the end id. Null ids come first;
    rows with equal ids are ordered by a hash of their text. Other columns are
    ignored. An empty table gives empty files. The id column must be integer.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number, first = encoder(tokenizer.value).encode, TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            for a, b in pieces_within(texts, CHUNK_TEXT_BYTES):
                ids, counts = with_end(*encode(texts.slice(a, b - a)), end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([first]), pa.array([len(ids)]),
                    pa.array([names.slice(a, b - a).to_pylist()], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                    pa.array([to_planes(ids)], pa.list_(pa.binary()))],
                    ["part", "chunk", "first", "n_ids", "ids_of_documents", "lengths", "planes"])
                number, first = number + 1, first + len(ids)

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .sort(F.col("id").asc_nulls_first(), F.xxhash64("text")))
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").parquet(f"{path}/chunks")

    # Parts follow one another: each begins where those before it end.
    rows = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks").select("part", "chunk", "first", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rows.join(F.broadcast(parts), "part").select("part", "chunk", (F.col("start") + F.col("first")).alias("start"), "n_ids").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Documents from the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian 32-bit). With ``start``
    or ``stop``, only those of chunks that reach into that span of the stream."""
    index = spark.read.schema("part int, chunk int, start long, n_ids long").parquet(f"{path}/index")
    if start is not None:
        index = index.where(F.col("start") + F.col("n_ids") > start)
    if stop is not None:
        index = index.where(F.col("start") < stop)
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks").join(index.select("part", "chunk", "start"), ["part", "chunk"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                begin, names, lengths, planes = (batch.column(k)[row] for k in range(4))
                counts = lengths.values.to_numpy()
                ends = np.cumsum(counts)
                raw = pa.py_buffer(from_planes(planes.as_py()).tobytes())
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), raw])
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(begin.as_py() + ends - counts), pa.array(counts), ids.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return chunks.select("start", "ids_of_documents", "lengths", "planes").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")
