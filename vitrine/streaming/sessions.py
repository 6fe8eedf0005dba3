"""Shopping sessions kept current while sales arrive, however late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.sessions import purchase_sessions as sessions_of
from vitrine.sources.checkpoints import checkpointed
from vitrine.sources.tables import BatchLog, TableStore
from vitrine.streaming.common import lake_stream

ARRIVAL = "id_cliente long, data_venda timestamp_ntz, id_venda long, quantidade int, preco_unitario decimal(18,2)"
SESSION = ("id_cliente long, inicio timestamp_ntz, fim timestamp_ntz, total_vendas long, quantidade_total long, receita_total decimal(38,2)")


class SessionStream:
    """The stored state of one stream of sales.

    Each batch keeps its arrivals, and the new sessions of the customers that it
    names: a late sale may lengthen a session or join two, so all sessions of such
    a customer are made anew and replace those of earlier batches. Both go to batch
    logs, in which a batch that runs again after a stop replaces its first attempt."""

    def __init__(self, spark: SparkSession, folder: str, intervalo: dt.timedelta = dt.timedelta(minutes=30)):
        self.spark, self.folder, self.intervalo = spark, folder, intervalo
        self.arrivals, self.sessions = BatchLog(spark, f"{folder}/chegadas"), BatchLog(spark, f"{folder}/sessoes")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("id_cliente is not null and data_venda is not null")
        self.arrivals.write(rows.select(*[c.split()[0] for c in ARRIVAL.split(", ")]), batch_id)
        known = self.arrivals.read(ARRIVAL, ids=[batch_id])
        earlier = [b for b in self.arrivals.committed_ids(up_to=batch_id) if b != batch_id]
        if earlier:
            touched = checkpointed(known.select("id_cliente").distinct())
            known = known.unionByName(self.arrivals.read(ARRIVAL, ids=earlier).join(touched, "id_cliente", "left_semi"))
        self.sessions.write(sessions_of(known, self.intervalo), batch_id)

    def start(self, sales: DataFrame):
        """Takes what has arrived so far, and stops. Started again, it goes on where it stopped."""
        writer = sales.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.folder}/_checkpoint")
        return writer.trigger(availableNow=True).start()

    def read(self) -> DataFrame:
        """The current sessions: each customer's from the last batch that named them."""
        if len(self.sessions.committed_ids()) < 2:  # nothing was replaced yet
            return self.sessions.read(SESSION)
        rows = self.sessions.read(SESSION, with_batch=True)
        last = rows.groupBy("id_cliente").agg(F.max("batch").alias("batch"))
        return rows.join(last, ["id_cliente", "batch"], "left_semi").drop("batch")


def purchase_sessions(spark: SparkSession, lake_root: str, intervalo: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Reads the lake's sales as a stream and returns the shopping sessions once
    every available file is consumed."""
    stream = SessionStream(spark, TableStore.for_lake(spark, lake_root).scratch("sessoes"), intervalo)
    stream.start(lake_stream(spark, lake_root, "vendas")).awaitTermination()
    return stream.read()
