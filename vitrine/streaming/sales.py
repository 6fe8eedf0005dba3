"""Streaming loads of sales: silver_vendas and the hourly mart kept current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.times import wall_time
from vitrine.operators import layers, marts
from vitrine.operators.history import high_water_mark
from vitrine.operators.joins import bounded_broadcast, null_safe_join, without_keys
from vitrine.plans.builds import store_silver_vendas
from vitrine.sources.checkpoints import checkpointed
from vitrine.sources.lake import read_lake_table
from vitrine.sources.schemas import VENDAS
from vitrine.sources.tables import BatchLog, TableStore, read_json, write_json
from vitrine.streaming.common import lake_stream, upsert_batch


def _arrivals_log(spark: SparkSession, checkpoint: str) -> BatchLog:
    return BatchLog(spark, f"{checkpoint}_chegadas")


def _late_log(spark: SparkSession, checkpoint: str) -> BatchLog:
    return BatchLog(spark, f"{checkpoint}_atrasadas")


def stream_sales_into_silver(
    spark: SparkSession,
    store: TableStore,
    arrivals: DataFrame,
    checkpoint: str,
    table: str = "silver_vendas",
    trigger_available_now: bool = True,
):
    """Loads a stream of raw sale rows into a stored silver sales table.

    When the stream first starts it fixes its base: the table's current
    version and its high-water mark (the newest data_venda), saved in the
    checkpoint folder so a restarted stream keeps both. Arriving rows at or
    before the mark, or without a time, are dropped as late and counted per
    batch. Every other row is kept in silver form in the stream's batch log;
    it replaces the base rows with its id (all base rows lie at or before the
    mark), and arriving rows never replace each other. A batch writes only
    its own rows, so its cost follows the batch, not the table;
    ``silver_sales_view`` reads the current table and
    ``compact_sales_stream`` commits it as a new version."""
    saved = read_json(spark, f"{checkpoint}/_base.json")
    if saved is None:
        base_version = store.latest_version(table)
        mark = high_water_mark(store.read(table)) if base_version is not None else None
        write_json(
            spark,
            f"{checkpoint}/_base.json",
            {"version": base_version, "mark": mark.isoformat(sep=" ") if mark else None},
        )
    else:
        mark = dt.datetime.fromisoformat(saved["mark"]) if saved["mark"] else None
    arrived, late = _arrivals_log(spark, checkpoint), _late_log(spark, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = checkpointed(batch)
        t = F.col("data_venda")
        late_rows = F.lit(False) if mark is None else t.isNull() | (t <= wall_time(mark))
        late.write(
            batch.where(late_rows).agg(F.count(F.lit(1)).alias("linhas")).select(
                F.lit(int(batch_id)).cast("long").alias("batch_id"), "linhas"
            ),
            batch_id,
        )
        arrived.write(layers.silver_vendas(layers.bronze_vendas(batch.where(~late_rows))), batch_id)

    writer = arrivals.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def silver_sales_view(spark: SparkSession, store: TableStore, checkpoint: str, table: str = "silver_vendas") -> DataFrame:
    """The silver sales table as the stream has made it: base rows whose id
    did not arrive, plus every arrived row."""
    saved = read_json(spark, f"{checkpoint}/_base.json") or {"version": None}
    arrived = _arrivals_log(spark, checkpoint).read(silver_vendas_schema(spark))
    if saved["version"] is None:
        return arrived
    base = store.read(table, saved["version"])
    ids = arrived.where(F.col("id_venda").isNotNull()).select("id_venda").distinct()
    kept = without_keys(base, "id_venda", ids)
    return kept.unionByName(arrived.select(*base.columns))


def late_rows_count(spark: SparkSession, checkpoint: str) -> int:
    """Arriving rows the stream dropped as late, over all batches."""
    late = _late_log(spark, checkpoint).read("batch_id long, linhas long")
    return late.agg(F.coalesce(F.sum("linhas"), F.lit(0))).first()[0]


def compact_sales_stream(spark: SparkSession, store: TableStore, checkpoint: str, table: str = "silver_vendas") -> DataFrame:
    """Commits the stream's current view as a new version of the table."""
    return store_silver_vendas(store, silver_sales_view(spark, store, checkpoint, table), table, meta={"stream": checkpoint})


def silver_vendas_schema(spark: SparkSession):
    return layers.silver_vendas(spark.createDataFrame([], VENDAS)).schema


def sales_stream_to_silver(spark: SparkSession, lake_root: str) -> DataFrame:
    """Builds silver_vendas from every stored sale, then loads the next
    extract into it as a stream; returns the table once the stream has
    consumed every available file. Runs in a fresh folder of the lake's
    warehouse, so each run starts from the full build."""
    store = TableStore(spark, TableStore.for_lake(spark, lake_root).scratch("sales_stream"))
    base = layers.silver_vendas(layers.bronze_vendas(read_lake_table(spark, lake_root, "vendas")))
    store_silver_vendas(store, base, "silver_vendas", meta={"mode": "full"})
    checkpoint = f"{store.root}/_checkpoints/silver_vendas"
    stream_sales_into_silver(spark, store, lake_stream(spark, lake_root, "vendas_lote"), checkpoint).awaitTermination()
    return compact_sales_stream(spark, store, checkpoint)


#: What the hourly mart needs of a sale.
HOURLY_ARRIVAL = ("data_venda_date date, hora_venda int, id_venda long, id_cliente long, quantidade int, receita_total decimal(29,2)")
HOURLY_TABLE = "vendas_temporais_horas"


def start_hourly_sales_streams(spark: SparkSession, store: TableStore, rows: DataFrame, checkpoint: str,
                               trigger_available_now: bool = True):
    """Starts the stream that keeps the hourly mart current.

    Each batch logs its arrivals, narrow, and makes the hours that it touches
    anew from all arrivals so far; they replace the stored ones. Distinct counts
    so stay exact over the whole stream, and nothing is held in the executors'
    memory between batches. A batch that runs again after a stop replaces its
    first attempt."""
    arrivals = BatchLog(spark, f"{checkpoint}/{HOURLY_TABLE}_chegadas")
    keys = ["data_venda_date", "hora_venda"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrivals.write(layers.silver_vendas(layers.bronze_vendas(batch)).select(*[c.split()[0] for c in HOURLY_ARRIVAL.split(", ")]), batch_id)
        hours = checkpointed(arrivals.read(HOURLY_ARRIVAL, ids=[batch_id]).select(*keys).distinct())
        first, last = hours.agg(F.min("data_venda_date"), F.max("data_venda_date")).first()
        day = F.col("data_venda_date")
        # The days let Spark leave out files of other times.
        known = arrivals.read(HOURLY_ARRIVAL, up_to=batch_id).where(day.isNull() | day.between(F.lit(first), F.lit(last)))
        touched = marts.vendas_temporais(null_safe_join(known, bounded_broadcast(hours), keys, "left_semi"))
        upsert_batch(store, HOURLY_TABLE, touched, ["data_venda", "hora_venda"], checkpoint, batch_id)

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", f"{checkpoint}/{HOURLY_TABLE}")
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return [writer.start()]


def hourly_mart_from_state(store: TableStore) -> DataFrame:
    """The hourly mart as the stream has made it."""
    return store.read(HOURLY_TABLE).select(*marts.VENDAS_TEMPORAIS_COLUMNS)


def hourly_sales_stream(spark: SparkSession, lake_root: str) -> DataFrame:
    """Reads the stored sales followed by the next extract as one stream of
    sale rows and keeps the hourly mart current; returns the mart once every
    available file is consumed."""
    lake_store = TableStore.for_lake(spark, lake_root)
    store = TableStore(spark, lake_store.scratch("hourly_stream"))
    rows = lake_stream(spark, lake_root, "vendas").unionByName(lake_stream(spark, lake_root, "vendas_lote"))
    for q in start_hourly_sales_streams(spark, store, rows, f"{store.root}/_checkpoints"):
        q.awaitTermination()
    return store.store_and_read(hourly_mart_from_state(store), "vendas_temporais")
