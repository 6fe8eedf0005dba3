"""Streaming latest competitor price per product and competitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.history import HISTORY_KEYS
from vitrine.sources.tables import BatchLog, TableStore
from vitrine.streaming.common import lake_stream

LATEST_TABLE = "cotacoes_atuais"
QUOTE_COLUMNS = "id_produto bigint, nome_concorrente string, preco_concorrente decimal(18,2), data_coleta timestamp_ntz"


#: After so many batches the latest quotes so far are stored as a summary.
SUMMARY_EVERY = 20


def _latest(quotes: DataFrame) -> DataFrame:
    """The latest quote per key; of equally late ones, the dearest."""
    best = quotes.groupBy(*HISTORY_KEYS).agg(F.max(F.struct("data_coleta", "preco_concorrente")).alias("_l"))
    return best.select(*HISTORY_KEYS, "_l.preco_concorrente", "_l.data_coleta")


class LatestQuotes:
    """What the stream has logged: each batch's changed keys, and a summary of
    all keys after every ``SUMMARY_EVERY`` batches. Readers take the newest
    summary and the batches after it, so a read costs no more as batches pass."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.updates = BatchLog(spark, f"{checkpoint}_atualizacoes")
        self.summaries = BatchLog(spark, f"{checkpoint}_resumos")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        self.updates.write(batch, batch_id)
        if (batch_id + 1) % SUMMARY_EVERY == 0:
            self.summaries.write(self.read(before=batch_id), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """The latest quote per key. Each logged row is a running maximum, so
        the maximum over the log is the current one. ``before`` leaves out
        summaries from that batch on."""
        done = [b for b in self.summaries.committed_ids() if before is None or b < before][-1:]
        since = [b for b in self.updates.committed_ids() if not done or b > done[0]]
        return _latest(self.summaries.read(QUOTE_COLUMNS, ids=done).unionByName(self.updates.read(QUOTE_COLUMNS, ids=since)))


def start_latest_quotes_stream(quotes: DataFrame, checkpoint: str, trigger_available_now: bool = True):
    """Keeps the latest quote per key in the streaming state store (a max
    over (data_coleta, price), so a quote arriving out of time order never
    overwrites a newer one, and identical rows collapse). Each batch logs
    only the keys it changed, with their new latest quote; rows with a NULL
    key or time are ignored."""
    keyed = quotes.where(
        F.col("id_produto").isNotNull() & F.col("nome_concorrente").isNotNull() & F.col("data_coleta").isNotNull()
    )
    log = LatestQuotes(quotes.sparkSession, checkpoint)
    writer = _latest(keyed).writeStream.outputMode("update").foreachBatch(log.add).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_quotes_view(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latest quote per key across all batches so far."""
    return LatestQuotes(spark, checkpoint).read()


def quote_stream_latest(spark: SparkSession, lake_root: str) -> DataFrame:
    """Reads the quote table as a stream and returns the latest price per
    product and competitor once every available file is consumed, committed
    as the table cotacoes_atuais."""
    store = TableStore(spark, TableStore.for_lake(spark, lake_root).scratch("quote_stream"))
    checkpoint = f"{store.root}/_checkpoints/{LATEST_TABLE}"
    start_latest_quotes_stream(lake_stream(spark, lake_root, "preco_competidores"), checkpoint).awaitTermination()
    return store.store_and_read(latest_quotes_view(spark, checkpoint), LATEST_TABLE)
