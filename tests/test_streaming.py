"""Streams restarted between files lose and double nothing."""

import datetime as dt
import tempfile
from decimal import Decimal as D

from vitrine.operators import history as ops
from vitrine.operators import layers
from vitrine.sources.schemas import PRECO_COMPETIDORES, VENDAS
from vitrine.sources.tables import TableStore
from vitrine.sources.tables import BatchLog
from vitrine.streaming import quotes
from vitrine.streaming.common import lake_stream, upsert_batch
from vitrine.streaming.quotes import latest_quotes_view, start_latest_quotes_stream
from vitrine.streaming.sales import (
    compact_sales_stream,
    hourly_mart_from_state,
    late_rows_count,
    silver_sales_view,
    start_hourly_sales_streams,
    stream_sales_into_silver,
)
from vitrine.operators.marts import vendas_temporais

T0 = dt.datetime(2025, 6, 30, 12)


def _append(spark, lake, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{lake}/{table}.parquet")


def _bag(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_sales_stream_restart_equals_incremental_load(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    base = [(1, T0 - dt.timedelta(days=1), 1, 1, "x", 1, D("1")), (2, T0, 1, 1, "x", 1, D("1"))]
    store.write(layers.silver_vendas(spark.createDataFrame(base, VENDAS)), "silver_vendas")
    part1 = [(3, T0 + dt.timedelta(hours=1), 1, 1, "x", 1, D("1")), (4, T0, 1, 1, "x", 1, D("1"))]
    part2 = [(1, T0 + dt.timedelta(hours=2), 1, 1, "x", 5, D("1")), (3, T0 + dt.timedelta(hours=3), 1, 1, "x", 2, D("1")),
             (9, None, 1, 1, "x", 1, D("1"))]
    ckpt = f"{store.root}/_checkpoints/silver"
    _append(spark, lake, "vendas_lote", part1, VENDAS)
    stream_sales_into_silver(spark, store, lake_stream(spark, lake, "vendas_lote"), ckpt).awaitTermination()
    _append(spark, lake, "vendas_lote", part2, VENDAS)  # arrives while the stream is stopped
    stream_sales_into_silver(spark, store, lake_stream(spark, lake, "vendas_lote"), ckpt).awaitTermination()
    got = _bag(silver_sales_view(spark, store, ckpt), ["id_venda", "quantidade"])
    assert got == [(1, 5), (2, 1), (3, 1), (3, 2)]
    assert late_rows_count(spark, ckpt) == 2
    assert _bag(compact_sales_stream(spark, store, ckpt), ["id_venda", "quantidade"]) == got
    expected = ops.incremental_upsert(
        layers.silver_vendas(spark.createDataFrame(base, VENDAS)),
        layers.silver_vendas(ops.incremental_delta(spark.createDataFrame(part1 + part2, VENDAS), T0)))
    assert got == _bag(expected, ["id_venda", "quantidade"])


def test_replayed_batch_is_not_applied_twice(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    rows = spark.createDataFrame([(1, 5)], "k int, v int")
    upsert_batch(store, "t", rows, ["k"], "s", 0)
    upsert_batch(store, "t", spark.createDataFrame([(1, 6)], "k int, v int"), ["k"], "s", 0)
    assert _bag(store.read("t")) == [(1, 5)]
    upsert_batch(store, "t", spark.createDataFrame([(1, 6), (None, 1)], "k int, v int"), ["k"], "s", 1)
    upsert_batch(store, "t", spark.createDataFrame([(None, 2)], "k int, v int"), ["k"], "s", 2)
    assert _bag(store.read("t"), ["v"]) == [(2,), (6,)]


def test_quote_stream_keeps_newest_across_restarts(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    ckpt = f"{tempfile.mkdtemp(prefix='st-')}/_checkpoints/q"
    _append(spark, lake, "preco_competidores",
            [(1, "A", D("10"), T0), (1, "A", D("10"), T0), (2, "B", D("5"), T0), (3, None, D("1"), T0)],
            PRECO_COMPETIDORES)
    start_latest_quotes_stream(lake_stream(spark, lake, "preco_competidores"), ckpt).awaitTermination()
    # Late file: an older quote for key 1 and a newer one for key 2.
    _append(spark, lake, "preco_competidores",
            [(1, "A", D("99"), T0 - dt.timedelta(days=1)), (2, "B", D("6"), T0 + dt.timedelta(days=1)),
             (2, "B", None, T0 + dt.timedelta(days=1))], PRECO_COMPETIDORES)
    start_latest_quotes_stream(lake_stream(spark, lake, "preco_competidores"), ckpt).awaitTermination()
    got = {(r.id_produto, r.nome_concorrente): r.preco_concorrente for r in latest_quotes_view(spark, ckpt).collect()}
    assert got == {(1, "A"): D("10"), (2, "B"): D("6")}


def test_latest_quotes_are_read_from_the_last_summary_on(spark, monkeypatch):
    monkeypatch.setattr(quotes, "SUMMARY_EVERY", 2)
    log = quotes.LatestQuotes(spark, f"{tempfile.mkdtemp(prefix='st-')}/q")
    expected = {}
    for batch in [0, 1, 1, 2, 3, 4]:  # batch 1 is replayed
        rows = [(k, "A", D(batch), T0 + dt.timedelta(days=batch)) for k in (batch, batch + 1)]
        log.add(spark.createDataFrame(rows, quotes.QUOTE_COLUMNS), batch)
        expected |= {r[0]: r[2] for r in rows}
        assert {r.id_produto: r.preco_concorrente for r in log.read().collect()} == expected
    assert log.summaries.committed_ids() == [1, 3]
    files = [f for f in log.read().inputFiles() if "_atualizacoes" in f]
    assert files and all(log.updates.folder(4) in f for f in files)


def test_hourly_stream_restart_equals_batch_mart(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    a = [(1, T0, 1, 1, "x", 1, D("2")), (1, T0, 1, 1, "x", 1, D("2")), (2, None, 2, 1, "x", None, D("1"))]
    b = [(1, T0, 3, 1, "x", 2, D("3")), (3, T0 + dt.timedelta(minutes=5), 1, 1, "x", 1, None)]
    ckpt = f"{store.root}/_checkpoints"
    for part in (a, b):
        _append(spark, lake, "vendas", part, VENDAS)
        for q in start_hourly_sales_streams(spark, store, lake_stream(spark, lake, "vendas"), ckpt):
            q.awaitTermination()
    got = _bag(hourly_mart_from_state(store))
    expected = _bag(vendas_temporais(layers.silver_vendas(spark.createDataFrame(a + b, VENDAS))))
    assert got == expected


def test_hourly_stream_keeps_nothing_in_memory_between_batches(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    _append(spark, lake, "vendas", [(i, T0, i, 1, "x", 1, D("2")) for i in range(20)], VENDAS)
    for q in start_hourly_sales_streams(spark, store, lake_stream(spark, lake, "vendas"), f"{store.root}/_checkpoints"):
        q.awaitTermination()
        assert not q.lastProgress["stateOperators"]
    assert _bag(hourly_mart_from_state(store), ["total_vendas", "total_clientes_unicos"]) == [(20, 20)]


def test_replayed_batch_is_read_once(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="log-"))
    log.write(spark.createDataFrame([(1,), (2,)], "k int"), 0)
    log.write(spark.createDataFrame([(1,), (2,)], "k int"), 0)
    log.write(spark.createDataFrame([(3,)], "k int"), 1)
    assert _bag(log.read("k int")) == [(1,), (2,), (3,)]
