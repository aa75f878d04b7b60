"""Booking merges, streaming loads with restarts, and late-row reports."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from compare import diff, duckdb_rows, spark_rows
from roomrates.operators import bookings, demand, load
from roomrates.operators.ordering import reliable_checkpoint
from roomrates.plans import report_sql, reports
from roomrates.plans.current_bookings import read_current_bookings, update_current_bookings
from roomrates.sources.tables import RAW_COLUMNS, read_raw_parquet
from roomrates.streaming import bookings as streams


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_is_order_and_replay_independent(spark, odd_dir):
    typed = load.type_bookings(read_raw_parquet(spark, odd_dir, "bookings"))
    once = _sorted(bookings.merge_booking_updates(None, typed))
    parts = typed.randomSplit([0.3, 0.3, 0.4], seed=11)
    current = None
    for part in [parts[2], parts[0], parts[0], parts[1], parts[2]]:
        # Each merged table is stored before the next batch, as an upsert job would.
        current = reliable_checkpoint(bookings.merge_booking_updates(current, part))
    assert _sorted(current) == once
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))


def test_stored_bookings_keep_the_best_row_and_ignore_a_replay(spark, scratch):
    day = dt.date(2025, 3, 1)
    first = [("B1", "R1", day, "Pending", day), ("B2", "R1", day, None, day), (None, "R1", day, "Pending", day)]
    second = [("B1", "R1", day, "Cancelled", day), ("B3", "R2", None, "Confirmed", None)]
    columns = "id string, product_id string, creation_date date, confirmation_status string, arrival_date date"
    batches = [spark.createDataFrame(rows, columns) for rows in (first, second)]
    assert read_current_bookings(spark, scratch) is None
    assert _sorted(update_current_bookings(spark, batches[0], scratch)) == first[:2]
    expected = [second[0], first[1], second[1]]
    assert _sorted(update_current_bookings(spark, batches[1], scratch)) == expected
    for replay in (*batches, batches[0].limit(0)):
        update_current_bookings(spark, replay, scratch)
    assert _sorted(read_current_bookings(spark, scratch)) == expected


def test_booking_pace_by_hand(spark):
    day = dt.date(2025, 3, 20)
    rooms = spark.createDataFrame([("R1", day), ("R1", day), ("R2", day), (None, day)], "id string, arrival_date date")
    made = [("R1", 0, "Pending"), ("R1", 6, "Odd"), ("R2", 7, "Confirmed"), ("R2", 30, "Cancelled"),
            ("R2", 30, None), ("R2", -1, "Pending"), ("R9", 8, "Pending"), (None, 8, "Pending")]
    rows = [(room, day - dt.timedelta(days), status, day) for room, days, status in made]
    columns = "product_id string, creation_date date, confirmation_status string, arrival_date date"
    pace = demand.booking_pace(rooms, spark.createDataFrame(rows, columns))
    got = [(r.arrival_month, r.weeks_before, r.new_bookings, r.bookings_so_far, str(r.share_so_far)) for r in pace.collect()]
    assert sorted(got) == [("2025-03", 0, 4, 6, "1.000"), ("2025-03", 1, 1, 2, "0.333"), ("2025-03", 4, 1, 1, "0.167")]


def _split_into_files(spark, base, folder, pieces):
    raw = read_raw_parquet(spark, base, "bookings").withColumn("_n", F.monotonically_increasing_id())
    raw = raw.withColumn("_piece", F.pmod(F.col("_n"), F.lit(pieces)))
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part{i}")
        raw.where(F.col("_piece") == i).drop("_n", "_piece").write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, path, landing, name):
    spark.read.parquet(path).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def test_stream_load_resumes_without_loss_or_repeats(spark, odd_dir, scratch):
    pieces = _split_into_files(spark, odd_dir, f"{scratch}/pieces", 3)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    for i in range(2):
        _land(spark, pieces[i], landing, f"batch{i}")
    def source():
        return streams.read_booking_stream(spark, landing + "/*", max_files_per_trigger=1)

    q = streams.stream_load_bookings(source(), out, ckpt)
    q.awaitTermination()
    _land(spark, pieces[2], landing, "batch2")
    q = streams.stream_load_bookings(source(), out, ckpt)
    q.awaitTermination()
    got = spark.read.parquet(out).drop("processed_at", "load_batch")
    want = load.type_bookings(read_raw_parquet(spark, odd_dir, "bookings").dropDuplicates(list(RAW_COLUMNS["bookings"])))
    assert _sorted(got) == _sorted(want)


def test_stream_metrics_and_daily_counts_match_batch(spark, odd_dir, scratch):
    pieces = _split_into_files(spark, odd_dir, f"{scratch}/pieces", 2)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(spark, pieces[0], landing, "batch0")
    clustered = reports.clustered_products(spark, odd_dir)
    def source():
        return streams.read_booking_stream(spark, landing + "/*")

    streams.stream_cluster_metrics(source(), clustered, f"{scratch}/metrics", f"{scratch}/ck1").awaitTermination()
    streams.stream_daily_bookings(source(), f"{scratch}/daily", f"{scratch}/ck2").awaitTermination()
    _land(spark, pieces[1], landing, "batch1")
    streams.stream_cluster_metrics(source(), clustered, f"{scratch}/metrics", f"{scratch}/ck1").awaitTermination()
    streams.stream_daily_bookings(source(), f"{scratch}/daily", f"{scratch}/ck2").awaitTermination()
    metrics = spark_rows(spark.read.parquet(f"{scratch}/metrics"))
    assert diff(metrics, duckdb_rows(odd_dir, report_sql.CLUSTER_METRICS_SQL)) is None
    daily = spark_rows(spark.read.parquet(f"{scratch}/daily"))
    assert diff(daily, duckdb_rows(odd_dir, report_sql.STREAM_DAILY_BOOKINGS_SQL)) is None


def test_late_booking_report_against_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        day = 1 + i // 20 if rng.random() > 0.1 else max(1, 1 + i // 20 - rng.randint(1, 15))
        created = f"2025-01-{day:02d}" if day <= 28 else f"2025-02-{day - 28:02d}"
        rows.append((i, f"BK{i:04d}", "RM1", created, "Confirmed", "2025-03-01"))
    # Landing order is the seq column; the rows are deliberately spread over shuffled partitions.
    df = spark.createDataFrame(rows, "seq int, id string, product_id string, creation_date string, "
                                     "confirmation_status string, arrival_date string").repartition(7)
    typed = load.type_bookings(df, keep=("seq",))
    got = {r.id: (r.arrival_position, r.days_late)
           for r in bookings.late_booking_report(typed, [F.col("seq")], min_days_late=3, rows_per_block=37).collect()}
    want, latest = {}, None
    for seq, bid, _, created, _, _ in rows:
        d = dt.date.fromisoformat(created)
        if latest is not None and (latest - d).days >= 3:
            want[bid] = (seq + 1, (latest - d).days)
        latest = d if latest is None else max(latest, d)
    assert got == want
