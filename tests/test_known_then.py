"""Status history, bookings known before arrival, overdue bookings and distinct rooms, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roomrates.operators import distinct_rooms, history
from roomrates.plans.status_history import read_status_history, update_status_history
from roomrates.streaming import overdue

MONDAY = dt.date(2025, 1, 6)
STATUSES = ("Cancelled", "Confirmed", "Pending")


def week(number: int) -> dt.date:
    return MONDAY + dt.timedelta(weeks=number)


def landings(spark, rows):
    """Rows of (id, week, status), all for one room-night."""
    full = [(i, "RM1", "2025-01-01", status, "2025-06-30", week(number)) for i, number, status in rows]
    return spark.createDataFrame(full, overdue.LANDING_COLUMNS)


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


LANDED = [
    ("A", 0, "Pending"), ("A", 1, "Pending"), ("A", 3, "Confirmed"), ("A", 3, "Pending"), ("A", 9, "Pending"),
    ("B", 2, None), ("B", 2, "NoShow"), ("B", 2, "Late"), ("B", 4, None), ("C", 1, "Cancelled"),
]
PERIODS = [
    ("A", week(0), week(3), "Pending"), ("A", week(3), week(9), "Confirmed"), ("A", week(9), None, "Pending"),
    ("B", week(2), week(4), "NoShow"), ("B", week(4), None, None), ("C", week(1), None, "Cancelled"),
]


def test_history_has_a_period_for_each_status_in_any_order_of_landings(spark, scratch):
    assert read_status_history(spark, scratch) is None
    rows = list(LANDED)
    random.Random(3).shuffle(rows)
    for part in (rows[:4], rows[4:], rows[2:7]):
        update_status_history(spark, landings(spark, part), scratch)
    stored = read_status_history(spark, scratch)
    assert rows_of(stored) == sorted(PERIODS, key=repr)
    assert rows_of(history.statuses_on(stored, week(3))) == [("A", "Confirmed"), ("B", "NoShow"), ("C", "Cancelled")]
    assert rows_of(history.statuses_on(stored, week(0))) == [("A", "Pending")]


def test_only_rows_landed_by_then_count_before_arrival(spark):
    arrival = dt.date(2025, 6, 30)
    rooms = [("RM1", arrival), ("RM1", arrival), ("RM2", arrival), (None, arrival), ("RM3", None)]
    rooms = spark.createDataFrame(rooms, "id string, arrival_date date")
    landed = [("A", 100, "Pending"), ("A", 90, "Confirmed"), ("A", 59, "Cancelled"), ("B", 60, "Pending"), ("B", 60, "Confirmed"),
              ("C", 61, "Odd"), ("D", 30, None), ("E", 29, "Pending")]
    bookings = spark.createDataFrame(
        [(i, "RM1", status, arrival, arrival - dt.timedelta(days=days)) for i, days, status in landed]
        + [("F", "RM1", "Pending", dt.date(2025, 7, 1), dt.date(2025, 1, 6))],
        "id string, product_id string, confirmation_status string, arrival_date date, landed_on date",
    )
    found = {(r["id"], r["days_before"]): tuple(r)[3:] for r in history.known_before_arrival(rooms, bookings.union(bookings)).collect()}
    assert found == {
        ("RM1", 90): (dt.date(2025, 4, 1), 1, 1, 0, 0),
        ("RM1", 60): (dt.date(2025, 5, 1), 3, 2, 0, 0),
        ("RM1", 30): (dt.date(2025, 5, 31), 4, 1, 0, 1),
        **{("RM2", days): (arrival - dt.timedelta(days=days), 0, 0, 0, 0) for days in (90, 60, 30)},
    }


def expected_overdue(rows, days):
    """The same by plain loops over each booking's landings."""
    by_id, latest, out = {}, max(number for _, number, _ in rows), []
    for i, number, status in rows:
        by_id.setdefault(i, {}).setdefault(number, []).append(status)
    for i, landed in by_id.items():
        since = None
        for number in range(latest + 2):
            over = since is not None and since + days <= week(min(number, latest))
            if number in landed or number > latest:
                best = next((s for s in STATUSES if s in landed.get(number, [])), "other")
                if over and (since + days < week(number) or best == "Pending") and (i, since) not in out:
                    out.append((i, since))
                if best != "Pending":
                    since = None
                elif since is None:
                    since = week(number)
    return sorted((i, since, since + days) for i, since in out)


@pytest.mark.parametrize("stops", [[30], [1, 4, 5, 6, 12, 30]])
def test_overdue_bookings_are_reported_once_also_after_a_restart(spark, scratch, stops):
    rng = random.Random(8)
    rows = [(f"B{rng.randrange(12)}", rng.randrange(16), rng.choice(["Pending"] * 5 + ["Confirmed", "Cancelled", None])) for _ in range(60)]
    # Pending for exactly 28 days, then confirmed: in time. One day more than that can't be: weeks differ by seven.
    rows += [("in time", 0, "Pending"), ("in time", 4, "Confirmed"), ("late", 0, "Pending"), ("late", 5, "Confirmed"), ("last", 11, "Pending")]
    last = max(number for _, number, _ in rows)
    rows.append(("last", last, "Pending"))
    first = 0
    for stop in stops:
        part = [row for row in rows if first <= row[1] < stop]
        if part:
            landings(spark, part).coalesce(1).write.parquet(f"{scratch}/in/landing-{stop:02d}")
        first = stop
        source = overdue.read_landing_stream(spark, f"{scratch}/in/*")
        overdue.stream_overdue_bookings(source, f"{scratch}/out", f"{scratch}/checkpoint", days=28).awaitTermination()
    found = rows_of(spark.read.parquet(f"{scratch}/out"))
    assert found == expected_overdue(rows, dt.timedelta(days=28))
    assert "in time" not in {row[0] for row in found} and "late" in {row[0] for row in found}


def test_overdue_bookings_are_followed_in_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(overdue, "GROUPS", 8)
    landings(spark, [(f"B{n}", n % 3 * 6, "Pending") for n in range(90)]).coalesce(1).write.parquet(f"{scratch}/in")
    query = overdue.stream_overdue_bookings(overdue.read_landing_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert 0 < query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] <= 8
    assert {row["id"] for row in spark.read.parquet(f"{scratch}/out").collect()} == {f"B{n}" for n in range(90) if n % 3 < 2}


def test_any_range_of_days_is_estimated_from_stored_summaries(spark, scratch):
    rng = random.Random(4)
    made = [(f"RM{int(rng.expovariate(1 / 800))}", MONDAY + dt.timedelta(days=rng.randrange(60))) for _ in range(9000)]
    made = [row for row in made if row[1] != week(2)] + [(None, MONDAY), ("RM1", None)]
    rows = spark.createDataFrame(made, "product_id string, creation_date date")
    assert distinct_rooms.read_sketches(spark, f"{scratch}/days") is None
    later = F.coalesce(F.col("creation_date") > F.lit(week(4)), F.lit(True))
    for part in (rows.where(~later), rows.where(later), rows.where(later).limit(500)):
        sketches = distinct_rooms.add_bookings(spark, part, f"{scratch}/days")

    def close(estimate, first, last):
        exact = len({room for room, day in made if room and day and first <= day <= last})
        return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)

    rolling = distinct_rooms.rolling_distinct_rooms(sketches).collect()
    assert len(rolling) == 59
    for row in rolling:
        for length in (7, 28, 365):
            assert close(row[f"rooms_{length}"], row["creation_date"] - dt.timedelta(days=length - 1), row["creation_date"])
    for first, last in ((3, 9), (0, 70), (20, 21)):
        first, last = MONDAY + dt.timedelta(days=first), MONDAY + dt.timedelta(days=last)
        assert close(distinct_rooms.distinct_rooms_between(sketches, first, last), first, last)
