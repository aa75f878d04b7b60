"""Watermarked weekly counts and CSV quoting, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
from roomrates.sources.tables import  raw_schema
from roomrates.streaming import bookings as streams


def _booking_rows(days):
    return [(f"BK{i:03d}", "RM1", d, "Confirmed", "2025-12-31") for i, d in enumerate(days)]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, raw_schema("bookings")).coalesce(1).write.parquet(folder)


def test_weekly_counts_close_weeks_and_drop_rows_behind_the_watermark(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/weekly", f"{scratch}/ckpt"
    os.makedirs(landing)
    # First batch: weeks starting Monday 2025-01-06, 2025-01-13 and 2025-02-03, plus a bad date.
    _land(spark, _booking_rows(["2025-01-06", "2025-01-08", "2025-01-14", "2025-02-03", "2025/02/03"]),
          f"{landing}/b0")

    def source():
        return streams.read_booking_stream(spark, landing + "/*", max_files_per_trigger=1)

    streams.stream_weekly_bookings(source(), out, ckpt, lateness="7 days").awaitTermination()
    # The watermark is now 2025-01-27: the first two weeks are closed; the first batch's rows stay.
    weeks = {r.week_start: r.bookings for r in spark.read.parquet(out).collect()}
    assert weeks == {dt.date(2025, 1, 6): 2, dt.date(2025, 1, 13): 1}
    # Second batch: a row for a closed week is dropped; a later row closes the week of 2025-02-03.
    _land(spark, _booking_rows(["2025-01-07", "2025-02-04", "2025-03-03"]), f"{landing}/b1")
    streams.stream_weekly_bookings(source(), out, ckpt, lateness="7 days").awaitTermination()
    weeks = {r.week_start: (r.week_end, r.bookings) for r in spark.read.parquet(out).collect()}
    assert weeks == {
        dt.date(2025, 1, 6): (dt.date(2025, 1, 12), 2),
        dt.date(2025, 1, 13): (dt.date(2025, 1, 19), 1),
        dt.date(2025, 2, 3): (dt.date(2025, 2, 9), 2),
    }
