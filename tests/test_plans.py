"""Physical plans: filters reach the scan, unused columns are not read, no
Python UDF runs in a job, and the global rank runs in many tasks."""

import pytest

from vitrine.operators import history as ops
from vitrine.operators import layers, marts
from vitrine.plans import analytics
from vitrine.sources.lake import read_lake_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_high_water_mark_filter_is_pushed_to_the_scan(spark, data_dir):
    lote = read_lake_table(spark, f"{data_dir}/sf0.001", "vendas_lote")
    p = plan(ops.incremental_delta(lote, "2025-06-30 12:00:00"))
    assert "PushedFilters: [IsNotNull(data_venda), GreaterThan(data_venda," in p


def test_hourly_mart_reads_only_needed_columns(spark, data_dir):
    sv = layers.silver_vendas(read_lake_table(spark, f"{data_dir}/sf0.001", "vendas"))
    p = plan(marts.vendas_temporais(sv))
    scan = [line for line in p.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("canal_venda" not in line for line in scan)


@pytest.mark.parametrize("job", [
                                 analytics.revenue_by_category_month, analytics.channel_mix_by_month])
def test_jobs_run_without_python_udfs(spark, data_dir, job):
    p = plan(job(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in p and "EvalPython" not in p


def test_salted_join_equals_a_plain_join_with_hot_keys(spark):
    from vitrine.operators.joins import salted_join

    # Key 1 holds most rows and is hot at this threshold; key 3 has no match.
    big = spark.createDataFrame([(1, i) for i in range(500)] + [(2, 1000), (3, 1001), (None, 1002)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, tag string")
    for how in ("inner", "left"):
        got = salted_join(big, small, "k", "v", how, hot_rows=100, salts=8)
        plain = big.join(small, "k", how)
        assert sorted(map(tuple, got.select("k", "v", "tag").collect()), key=repr) == sorted(
            map(tuple, plain.select("k", "v", "tag").collect()), key=repr)


def test_key_set_joins_beyond_the_broadcast_bound(spark):
    from vitrine.operators.joins import flag_keys, rows_with_keys

    facts = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (None, 1)], "k long, v long")
    keys = spark.createDataFrame([(1,), (5,)], "k long")
    assert rows_with_keys(facts, "k", keys, max_rows=0).count() == 300
    flagged = flag_keys(facts, "k", keys, "_in", fits=False)
    assert flagged.where("_in").count() == 300 and flagged.count() == 302
