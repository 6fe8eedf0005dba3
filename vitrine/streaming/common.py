"""Stream sources over the lake and exactly-once upserts into stored tables.

Lake tables are read as file streams: every file that appears under the
table's path is read once, and the stream's checkpoint remembers which files
were consumed, so a restarted stream neither skips nor repeats a file.

Micro-batch results leave ``foreachBatch`` in one of two ways. Output that
grows with the data goes to a ``BatchLog``: each batch writes only its own
rows to its own folder; a replayed batch writes a new attempt and readers
take one committed attempt per batch, so the cost of a batch follows the
batch and nothing is doubled. Small keyed state
(one row per hour, say) is upserted into a versioned table whose versions
are tagged with the stream and batch id; when Spark replays a batch after a
failure (the table saw it, the checkpoint did not), the tag shows it was
applied and it is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.checkpoints import checkpointed
from vitrine.sources.lake import conform
from vitrine.sources.schemas import LAKE_TABLES
from vitrine.sources.tables import TableStore


def lake_stream(spark: SparkSession, lake_root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of a lake table, with its declared schema.

    The path is given as a one-element glob so the same call works whether
    the table is a single Parquet file or a folder that keeps receiving
    files."""
    reader = spark.readStream.schema(LAKE_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(f"{lake_root.rstrip('/')}/{{{table}.parquet}}")
    return conform(df, LAKE_TABLES[table], table)


def already_applied(store: TableStore, table: str, stream: str, batch_id: int) -> bool:
    """Whether the table's latest version came from this batch (or a later
    one) of this stream."""
    if not store.exists(table):
        return False
    meta = store.meta(table)
    return meta.get("stream") == stream and meta.get("batch_id") is not None and int(meta["batch_id"]) >= int(batch_id)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_batch(store: TableStore, table: str, updates: DataFrame, keys: list[str], stream: str, batch_id: int) -> None:
    """Replaces the rows of ``keys`` present in ``updates`` (NULL-safe) and
    commits the result as a version tagged with the batch; a batch already
    applied is skipped. Meant for keyed state that is small next to the
    facts, such as one row per hour or per product and competitor."""
    if already_applied(store, table, stream, batch_id):
        return
    updates = checkpointed(updates)
    if store.exists(table):
        current = store.read(table)
        u = updates.select(*keys)
        kept = current.join(u, _null_safe_keys(current, u, keys), "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    else:
        merged = updates
    store.write(merged, table, meta={"stream": stream, "batch_id": int(batch_id)})

