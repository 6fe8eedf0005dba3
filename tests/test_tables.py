"""The versioned table store: commits, metadata and partitioned layout."""

import datetime as dt
import tempfile

from vitrine.sources.tables import TableStore


def test_uncommitted_version_is_invisible(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    store.write(spark.createDataFrame([(1,)], "k int"), "t", meta={"run": 1})
    # A version whose job never committed: files present, no _SUCCESS marker.
    spark.createDataFrame([(2,)], "k int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.version_path("t", "9999999999999-deadbeef"))
    assert [r.k for r in store.read("t").collect()] == [1]
    assert store.meta("t") == {"run": 1}


def test_versions_follow_write_order(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    for i in range(5):
        store.write(spark.createDataFrame([(i,)], "k int"), "t", meta={"i": i})
    assert store.read("t").first().k == 4 and store.meta("t") == {"i": 4}
    assert len(store._versions("t")) == 5


def test_partitioned_table_keeps_column_order_and_types(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    df = spark.createDataFrame(
        [(1, None, dt.date(2024, 1, 1)), (2, 2024, None)], "id long, ano int, d date")
    got = store.store_and_read(df, "p", partition_by=["ano"])
    assert got.columns == ["id", "ano", "d"] and dict(got.dtypes)["ano"] == "int"
    assert sorted((r.id, r.ano) for r in got.collect()) == [(1, None), (2, 2024)]
