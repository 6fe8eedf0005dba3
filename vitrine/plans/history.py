"""Incremental load and price-history jobs over stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.times import wall_time
from vitrine.operators import history as ops
from vitrine.operators import layers
from vitrine.plans.builds import silver_sales_build, store_silver_vendas
from vitrine.sources.checkpoints import checkpointed
from vitrine.sources.lake import read_lake_table
from vitrine.sources.schemas import VENDAS
from vitrine.sources.tables import BatchLog, TableStore, next_stamp, read_json, write_json

REPLAY_TABLE = "historico_precos_replay"
SNAPSHOT_TABLE = "snapshot_preco_competidores"


def incremental_delta_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of the next sales extract newer than the newest stored sale."""
    mark = ops.high_water_mark(read_lake_table(spark, lake_root, "vendas"))
    return ops.incremental_delta(read_lake_table(spark, lake_root, "vendas_lote"), mark)


def incremental_skipped_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of the next extract an incremental run leaves out, with reason."""
    mark = ops.high_water_mark(read_lake_table(spark, lake_root, "vendas"))
    return ops.incremental_skipped(read_lake_table(spark, lake_root, "vendas_lote"), mark)


class IncrementalSales:
    """A silver sales table kept as a base version plus one delta folder per
    incremental run (merge on read).

    A run writes only its delta, committed by its own marker, so it costs
    what the extract holds, not what the table holds, and a stopped run
    leaves the old state. All readers of the table see base rows whose id came in
    no delta, plus, per id, the rows of the latest delta that holds it (a
    delta id replaces every earlier row with that id; rows without an id
    are never replaced). Deltas belong to one base version: a new full build
    starts an empty log. The high-water mark comes from metadata, so no run
    scans the base for it. ``compact()`` commits the view as a new base."""

    def __init__(self, store: TableStore, table: str = "silver_vendas"):
        self.store = store
        self.table = table
        self.spark = store.spark

    def _base_version(self) -> str | None:
        return self.store.latest_version(self.table)

    def deltas(self) -> BatchLog:
        return self.store.increments(self.table)

    def _schema(self):
        return layers.silver_vendas(self.spark.createDataFrame([], VENDAS)).schema

    def mark(self):
        """Newest data_venda of the table: the base's recorded mark (taken
        once from the base when a version carries none) and the deltas'."""
        version = self._base_version()
        if version is None:
            return None
        meta = self.store.meta(self.table)
        if "mark" in meta:
            recorded = meta["mark"]
        else:
            sidecar = f"{self.store.version_path(self.table, version)}.mark.json"
            saved = read_json(self.spark, sidecar)
            if saved is None:
                found = ops.high_water_mark(self.store.read(self.table, version))
                saved = {"mark": found.isoformat(sep=" ") if found else None}
                write_json(self.spark, sidecar, saved)
            recorded = saved["mark"]
        marks = [dt.datetime.fromisoformat(recorded)] if recorded else []
        delta_mark = ops.high_water_mark(self.deltas().read(self._schema()))
        if delta_mark is not None:
            marks.append(delta_mark)
        return max(marks) if marks else None

    def append(self, delta: DataFrame) -> None:
        self.deltas().write(delta, next_stamp())

    def view(self) -> DataFrame:
        return self.store.read(self.table)

    def compact(self) -> DataFrame:
        mark = self.mark()
        return store_silver_vendas(
            self.store, self.view(), self.table,
            meta={"mode": "compacted", "mark": mark.isoformat(sep=" ") if mark else None},
        )


def incremental_load(store: TableStore, table: str, extract: DataFrame, full_refresh: bool = False) -> DataFrame:
    """One incremental run of a silver sales table from a raw extract.

    Takes the table's high-water mark on data_venda, keeps extract rows
    strictly past it and commits them as the run's delta; in the resulting
    table a delta id replaces all earlier rows with that id, and repeated
    ids inside the delta are all kept. An empty or missing table loads every
    extract row as a full build. Repeating a run with the same extract
    changes nothing: the mark has moved past its rows. Returns the table."""
    silver_extract = layers.silver_vendas(layers.bronze_vendas(extract))
    sales = IncrementalSales(store, table)
    if full_refresh or not store.exists(table):
        mark = ops.high_water_mark(silver_extract)
        store_silver_vendas(
            store, silver_extract, table, meta={"mode": "full", "mark": mark.isoformat(sep=" ") if mark else None}
        )
        return sales.view()
    delta = checkpointed(ops.incremental_delta(silver_extract, sales.mark()))
    if not delta.isEmpty():
        sales.append(delta)
    return sales.view()


def silver_sales_incremental_load(spark: SparkSession, lake_root: str) -> DataFrame:
    """Full build of silver_vendas from the sales table, then one incremental
    run with the next extract; returns the resulting table."""
    silver_sales_build(spark, lake_root)
    store = TableStore.for_lake(spark, lake_root)
    return incremental_load(store, "silver_vendas", read_lake_table(spark, lake_root, "vendas_lote"))


#: Runs of a price history between two stored sets of its open versions.
OPEN_SET_EVERY = 10


class PriceHistory:
    """A stored type-2 price history, one folder of changes per snapshot run.

    A run writes the versions that it opened and those that it closed, split by
    the flag ``aberta``, so what it writes follows what changed. The history is
    every closed version plus the opened ones that no later run closed. Every
    ``OPEN_SET_EVERY`` runs the open versions are stored whole, so a run reads
    them and the few runs since, however long the history is. A run's
    folder counts only once its ``_SUCCESS`` marker is committed, so the history
    moves from one run to the next atomically."""

    def __init__(self, store: TableStore, name: str):
        self.spark = store.spark
        self.runs = BatchLog(store.spark, f"{store.table_path(name)}/execucoes")
        self.open_sets = BatchLog(store.spark, f"{store.table_path(name)}/abertas")

    @staticmethod
    def _run_id(as_of: dt.datetime) -> int:
        return int(as_of.strftime("%Y%m%d%H%M%S"))

    def _last_run(self) -> int | None:
        ids = self.runs.committed_ids()
        return ids[-1] if ids else None

    def last_as_of(self) -> dt.datetime | None:
        last = self._last_run()
        return None if last is None else dt.datetime.strptime(str(last), "%Y%m%d%H%M%S")

    def _changes(self, opened: bool, ids: list[int] | None = None) -> DataFrame:
        """Versions that the runs (all, or ``ids``) opened or closed."""
        return self.runs.read(_RUN_SCHEMA, ids=ids).where(F.col("aberta") == opened).select(*ops.HISTORY_COLUMNS)

    def _opened(self) -> DataFrame:
        """The newest stored open set and what was opened since."""
        stored = self.open_sets.committed_ids()[-1:]
        since = [run for run in self.runs.committed_ids() if not stored or run > stored[0]]
        return self.open_sets.read(ops.HISTORY_SCHEMA, ids=stored).unionByName(self._changes(True, since))

    def still_open(self) -> DataFrame:
        opened = self._opened()
        return ops.newest_versions(opened, opened.count())

    def read(self) -> DataFrame:
        return self._changes(False).unionByName(self.still_open())

    def apply(self, quotes: DataFrame, as_of) -> DataFrame:
        """Applies one snapshot run; a run whose ``as_of`` is not after the
        last applied one is skipped (same run again: nothing changes; an
        older snapshot is never applied on top of a newer history)."""
        as_of = ops.as_timestamp(as_of)
        last = self.last_as_of()
        if last is None or as_of > last:
            changed = ops.snapshot_changes(self._opened(), quotes, as_of)
            self.runs.write(
                changed.withColumn("aberta", F.col("valid_to").isNull()), self._run_id(as_of), partition_by=["aberta"]
            )
            if len(self.runs.committed_ids()) % OPEN_SET_EVERY == 0:
                self.open_sets.write(self.still_open(), self._run_id(as_of))
        return self.read()


_RUN_SCHEMA = T.StructType(ops.HISTORY_SCHEMA.fields + [T.StructField("aberta", T.BooleanType())])


def snapshot_run(store: TableStore, table: str, quotes: DataFrame, as_of) -> DataFrame:
    """Applies one snapshot run of competitor prices to the stored history
    ``table`` and returns the whole history."""
    return PriceHistory(store, table).apply(quotes, as_of)


def competitor_price_snapshot(
    spark: SparkSession, lake_root: str, as_of: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """One snapshot run of the lake's competitor prices, at ``as_of`` (now, if
    not given), on the history kept in the ``warehouse`` folder (that of the
    lake, if not given: then a changed lake starts a new history)."""
    store = TableStore(spark, warehouse) if warehouse else TableStore.for_lake(spark, lake_root)
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    return snapshot_run(store, SNAPSHOT_TABLE, read_lake_table(spark, lake_root, "preco_competidores"), as_of)


def replay_history(store: TableStore, table: str, quotes: DataFrame) -> DataFrame:
    """Rebuilds a type-2 history by replaying one run per collection date.

    For each distinct date D of data_coleta, oldest first, a run at
    as_of = D + 1 day applies the quotes seen by then. Only keys quoted on D
    can change in that run (older quotes were applied before, and keys
    without a quote on D keep their open version), so the run reads just
    the quotes of day D. Each run commits its version; after a stop, runs
    up to the last committed as_of are skipped, so the job resumes where
    it stopped. The list of dates is bounded by the calendar, not the data.
    """
    dates = [
        r[0]
        for r in quotes.where(F.col("data_coleta").isNotNull())
        .select(F.col("data_coleta").cast("date").alias("d"))
        .distinct()
        .orderBy("d")
        .collect()
    ]
    history = PriceHistory(store, table)
    last = history.last_as_of()
    for d in dates:
        as_of = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        if last is not None and as_of <= last:
            continue
        start = dt.datetime.combine(d, dt.time())
        day = quotes.where(
            (F.col("data_coleta") >= wall_time(start))
            & (F.col("data_coleta") < wall_time(as_of))
        )
        history.apply(day, as_of)
    return history.read()


def quote_history_replay(spark: SparkSession, lake_root: str) -> DataFrame:
    """Type-2 competitor price history rebuilt from the whole quote table,
    one snapshot run per collection date."""
    store = TableStore.for_lake(spark, lake_root)
    return replay_history(store, REPLAY_TABLE, read_lake_table(spark, lake_root, "preco_competidores"))


def price_change_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """How often each competitor changed its price per product, from the
    replayed history."""
    return ops.price_change_counts(quote_history_replay(spark, lake_root))


def competitor_price_volatility(spark: SparkSession, lake_root: str) -> DataFrame:
    """Price changes and the largest relative change per product and
    competitor, from the replayed history."""
    return ops.price_volatility(quote_history_replay(spark, lake_root))
