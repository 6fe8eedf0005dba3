"""Incremental loads and type-2 history: semantics, reruns and resumes."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from vitrine.operators import history as ops
from vitrine.plans import history as history_plans
from vitrine.plans.history import (
    SNAPSHOT_TABLE, IncrementalSales, PriceHistory, competitor_price_snapshot, incremental_load, replay_history, snapshot_run)
from vitrine.sources.lake import read_lake_table
from vitrine.sources.schemas import PRECO_COMPETIDORES, VENDAS

T0 = dt.datetime(2025, 6, 30, 12)


def _v(spark, rows):
    return spark.createDataFrame(rows, VENDAS)


def test_incremental_load_semantics_and_rerun(spark, store):
    stored = [(1, T0 - dt.timedelta(days=1), 1, 1, "ecommerce", 1, D("10")),
              (2, T0, 1, 1, "ecommerce", 1, D("10")),
              (3, None, 1, 1, "ecommerce", 1, D("10"))]
    incremental_load(store, "silver_vendas", _v(spark, stored))
    extract = [(4, T0, 1, 1, "ecommerce", 1, D("10")),                      # at the mark: late
               (5, T0 + dt.timedelta(hours=1), 1, 1, "ecommerce", 1, D("10")),
               (5, T0 + dt.timedelta(hours=1), 1, 1, "ecommerce", 1, D("10")),  # identical copy: kept
               (1, T0 + dt.timedelta(hours=2), 1, 1, "ecommerce", 2, D("10")),  # correction past the mark
               (2, T0 - dt.timedelta(hours=2), 1, 1, "ecommerce", 9, D("10")),  # correction with old time
               (6, None, 1, 1, "ecommerce", 1, D("10"))]                        # no time: not loaded
    first = sorted((r.id_venda, r.quantidade) for r in incremental_load(store, "silver_vendas", _v(spark, extract)).collect())
    assert first == [(1, 2), (2, 1), (3, 1), (5, 1), (5, 1)]
    runs = IncrementalSales(store, "silver_vendas").deltas().committed_ids()
    again = sorted((r.id_venda, r.quantidade) for r in incremental_load(store, "silver_vendas", _v(spark, extract)).collect())
    assert again == first and IncrementalSales(store, "silver_vendas").deltas().committed_ids() == runs
    # A later run replaces a delta row too, and compaction keeps the table.
    later = [(5, T0 + dt.timedelta(hours=3), 1, 1, "ecommerce", 7, D("10"))]
    third = sorted((r.id_venda, r.quantidade) for r in incremental_load(store, "silver_vendas", _v(spark, later)).collect())
    assert third == [(1, 2), (2, 1), (3, 1), (5, 7)]
    assert sorted(map(str, store.read("silver_vendas").collect())) == sorted(map(str, IncrementalSales(store, "silver_vendas").view().collect()))
    compacted = IncrementalSales(store, "silver_vendas").compact()
    assert sorted((r.id_venda, r.quantidade) for r in compacted.collect()) == third
    assert IncrementalSales(store, "silver_vendas").mark() == T0 + dt.timedelta(hours=3)


def test_empty_state_loads_everything(spark, store):
    rows = [(1, None, 1, 1, "x", 1, None), (2, T0, 1, 1, "x", 1, None)]
    assert ops.incremental_delta(_v(spark, rows), None).count() == 2
    assert incremental_load(store, "s", _v(spark, rows)).count() == 2


def _q(spark, price, when=T0):
    return spark.createDataFrame([(1, "Loja", D(price) if price else None, when)], PRECO_COMPETIDORES)


def test_snapshot_versions_only_on_price_change(spark, store):
    for day, price in enumerate(["10", "10", None, "10"]):
        snapshot_run(store, "h", _q(spark, price, T0 + dt.timedelta(days=day)), dt.datetime(2025, 7, 1 + day))
    h = PriceHistory(store, "h").read().orderBy("valid_from").collect()
    assert [(r.preco_concorrente, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in h] == [
        (D("10"), 1, 3), (None, 3, 4), (D("10"), 4, None)]
    assert h[0].data_coleta == T0  # an equal price keeps the stored collection time
    assert len({r.scd_id for r in h}) == 3 and all(r.updated_at == r.valid_from for r in h)
    runs = PriceHistory(store, "h").runs.committed_ids()
    snapshot_run(store, "h", _q(spark, "99"), dt.datetime(2025, 7, 4))  # same as_of: already applied
    snapshot_run(store, "h", _q(spark, "99"), dt.datetime(2025, 7, 2))  # older as_of: never applied
    assert PriceHistory(store, "h").runs.committed_ids() == runs
    assert _rows(PriceHistory(store, "h").read()) == _rows(spark.createDataFrame(h, ops.HISTORY_SCHEMA))


def test_runs_write_only_changed_versions(spark, store, tmp_path):
    quotes = [(k, "Loja", D(10), T0) for k in range(50)]
    spark.createDataFrame(quotes, PRECO_COMPETIDORES).write.parquet(f"{tmp_path}/a/preco_competidores.parquet")
    quotes[7] = (7, "Loja", D(11), T0)
    spark.createDataFrame(quotes, PRECO_COMPETIDORES).write.parquet(f"{tmp_path}/b/preco_competidores.parquet")
    for lake, as_of in (("a", "2025-07-01"), ("b", "2025-07-02"), ("b", "2025-07-03")):
        history = competitor_price_snapshot(spark, f"{tmp_path}/{lake}", as_of, warehouse=store.root)
    assert history.count() == 51 and history.where("valid_to is null").count() == 50
    runs = PriceHistory(store, SNAPSHOT_TABLE).runs
    assert [runs.read(ops.HISTORY_SCHEMA, ids=[i]).count() for i in runs.committed_ids()] == [50, 2, 0]


def test_runs_start_from_the_last_stored_open_set(spark, store, monkeypatch):
    def run(name):
        for day in range(7):  # made-up prices: key k changes every k + 1 days
            quotes = [(k, "Loja", D(day // (k + 1)), T0 + dt.timedelta(days=day)) for k in range(4)]
            snapshot_run(store, name, spark.createDataFrame(quotes, PRECO_COMPETIDORES), dt.datetime(2025, 7, 1 + day))
        return PriceHistory(store, name)

    plain = run("plain")
    monkeypatch.setattr(history_plans, "OPEN_SET_EVERY", 3)
    summed = run("summed")
    assert plain.open_sets.committed_ids() == [] and summed.open_sets.committed_ids() == [summed.runs.committed_ids()[i] for i in (2, 5)]
    assert _rows(summed.read()) == _rows(plain.read()) and summed.still_open().count() == 4
    # The open versions come from the stored set and the one run after it.
    files = [f for f in summed.still_open().inputFiles() if "execucoes" in f]
    assert files and all(summed.runs.folder(summed.runs.committed_ids()[-1]) in f for f in files)


def test_latest_quote_prefers_time_then_price_with_nulls_lowest(spark):
    rows = [(1, "A", D("5"), T0), (1, "A", None, T0), (1, "A", D("7"), T0), (1, "A", D("9"), None),
            (2, "B", None, T0), (None, "B", D("1"), T0)]
    got = {(r.id_produto, r.nome_concorrente): r.preco_concorrente
           for r in ops.latest_quotes(spark.createDataFrame(rows, PRECO_COMPETIDORES)).collect()}
    assert got == {(1, "A"): D("7"), (2, "B"): None}


def _brute_force_replay(spark, store, quotes):
    dates = sorted({r[0] for r in quotes.select(F.col("data_coleta").cast("date")).collect() if r[0]})
    for d in dates:
        as_of = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        snapshot_run(store, "full", quotes.where(F.col("data_coleta") < F.lit(as_of).cast("timestamp_ntz")), as_of)
    return PriceHistory(store, "full").read()


def _rows(df):
    return sorted((tuple(r) for r in df.select(*ops.HISTORY_COLUMNS).collect()), key=repr)


def test_replay_reads_one_day_per_run_and_resumes(spark, store, data_dir):
    quotes = read_lake_table(spark, f"{data_dir}/sf0.001", "preco_competidores").checkpoint(eager=True)
    full = _rows(replay_history(store, "replay", quotes))
    assert full == _rows(_brute_force_replay(spark, store, quotes))
    # A replay stopped after the first collection dates resumes to the same history.
    first_dates = quotes.where(F.col("data_coleta") < F.lit(dt.datetime(2025, 5, 20)).cast("timestamp_ntz"))
    replay_history(store, "resumed", first_dates)
    assert _rows(replay_history(store, "resumed", quotes)) == full
    history = PriceHistory(store, "replay").read()
    assert history.where(F.col("valid_to").isNull()).groupBy(*ops.HISTORY_KEYS).count().where("count > 1").count() == 0


def test_price_change_counts(spark):
    rows = [(1, "A", D("10"), T0, "a", dt.datetime(2025, 5, 6), dt.datetime(2025, 5, 6), dt.datetime(2025, 5, 13)),
            (1, "A", None, T0, "b", dt.datetime(2025, 5, 13), dt.datetime(2025, 5, 13), None)]
    r = ops.price_change_counts(spark.createDataFrame(rows, ops.HISTORY_SCHEMA)).first()
    assert (r.versoes, r.mudancas, r.primeiro_preco, r.preco_atual) == (2, 1, D("10"), None)


def test_half_applied_run_is_invisible(spark, store):
    history = PriceHistory(store, "h")
    history.apply(_q(spark, "10"), dt.datetime(2025, 7, 1))
    # A run whose files landed but whose job never committed (no _SUCCESS
    # marker): readers still see the state after the first run.
    stray = history.read().withColumn("valid_to", F.lit(dt.datetime(2025, 7, 2)).cast("timestamp_ntz"))
    stray.withColumn("aberta", F.lit(False)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("aberta").parquet(
        history.runs.folder(20250702000000) + "/tentativa=0000000000000000000")
    assert [r.valid_to for r in history.read().collect()] == [None]
    history.apply(_q(spark, "11"), dt.datetime(2025, 7, 2))
    assert sorted((str(r.preco_concorrente), r.valid_to is None) for r in history.read().collect()) == [
        ("10.00", False), ("11.00", True)]
