"""The distributed row numbering against a plain sort, on random rows with
heavy ties, NULLs and random partitioning."""

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.operators.ranking import global_row_number

revenues = st.one_of(st.none(), st.sampled_from([D("0.00"), D("9.99"), D("100.00"), D("5000.00")]))
rows = st.lists(st.tuples(st.integers(0, 40), revenues), min_size=1, max_size=120)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 9))
def test_row_numbers_follow_the_total_order(spark, data, parts):
    # Rows get a unique position so repeated (id, revenue) pairs stay distinct.
    df = spark.createDataFrame([(i, k, r) for i, (k, r) in enumerate(data)], "pos long, k long, rev decimal(18,2)")
    order = [F.col("rev").desc_nulls_first(), F.col("k").asc(), F.col("pos").asc()]
    got = {r.pos: r.n for r in global_row_number(df.repartition(parts), order, "n").collect()}

    def key(t):
        i, (k, r) = t
        return (r is not None, -(r or 0), k, i)

    expected = {i: n + 1 for n, (i, _) in enumerate(sorted(enumerate(data), key=key))}
    assert got == expected
