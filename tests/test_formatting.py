"""Display texts against texts written by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import formatting

MONEY = [("0.00", "R$ 0,00"), ("-0.01", "R$ -0,01"), ("12.34", "R$ 12,34"), ("999.99", "R$ 999,99"), ("1000.00", "R$ 1.000,00"),
         ("-1234.50", "R$ -1.234,50"), ("99999999.99", "R$ 99.999.999,99")]
# 0.15, 0.25 and 0.35 are near ties: as doubles they lie just below, on and just below the middle.
GAPS = [(0.0, "0.0%"), (0.15, "+0.1%"), (0.25, "+0.2%"), (0.35, "+0.3%"), (12.34, "+12.3%"), (-2.25, "-2.2%"), (-100.0, "-100.0%")]
UNITS = [(0, "0"), (999, "999"), (1000, "1.000"), (-1000, "-1.000"), (1234567, "1.234.567"), (10**12, "1.000.000.000.000")]


@pytest.mark.parametrize("make, kind, cases", [
    (formatting.brl, "decimal(18,2)", [(Decimal(v), t) for v, t in MONEY]), (formatting.pct, "double", GAPS), (formatting.intbr, "long", UNITS)])
def test_texts(spark, make, kind, cases):
    rows = spark.createDataFrame([(v, t) for v, t in cases], f"v {kind}, expected string")
    assert [(r[0], r[1]) for r in rows.select(make(F.col("v")), "expected").collect()] == [(t, t) for _, t in cases]
