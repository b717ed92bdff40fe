"""Small DataFrame builders for tests."""

from __future__ import annotations

from datetime import datetime, timedelta

LINE_SCHEMA = "line_id bigint, source string, line_no bigint, exported_at timestamp, received_at timestamp, line string"
GAZ_SCHEMA = ("gaz_id bigint, address string, city string, state string, zip string, country string, "
              "lat double, lng double, source string, updated_at timestamp")

T0 = datetime(2026, 1, 5, 2, 0)


def lines_df(spark, texts, source="a.csv", start_id=0, received_delay=timedelta(minutes=10)):
    rows = [(start_id + i, source, i + 1, T0, T0 + received_delay, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def gaz_df(spark, rows):
    full = [(i, *r, "postal", T0) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, GAZ_SCHEMA)
