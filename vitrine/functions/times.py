"""Wall-clock literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: dt.datetime | str) -> Column:
    """``value`` as a TIMESTAMP_NTZ literal, the same in every session time
    zone: a datetime literal would pass through the session's zone, its text
    does not. It is folded to a constant, so filters on it reach the scan."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
