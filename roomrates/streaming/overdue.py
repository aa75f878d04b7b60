"""Bookings left pending too long, reported once each while booking extracts keep landing.

Bookings are followed in groups, as calling Python once per booking would take most of the time. A
group keeps a small state of each booking that is pending, and a timer, set for the day the next of
them is overdue. The stream's clock is the latest landing, so a report is due with the first landing
on or after that day, whether or not it has rows of that booking. State and timers are in the
checkpoint: a restarted stream neither loses nor repeats a report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roomrates.operators.bookings import status_rank
from roomrates.operators.demand import PENDING
from roomrates.streaming.bookings import as_pattern

LANDING_COLUMNS = (
    "id string, product_id string, creation_date string, confirmation_status string, arrival_date string, landed_on date"
)
OVERDUE_COLUMNS = "id string, pending_since date, overdue_on date"
# For each booking of a group: the latest landing day with rows of it and the precedence of its status on
# that day, since when it was pending before that day, and the start of the pending period reported last.
# Days count from 1970-01-01; missing ones are -1.
STATE_COLUMNS = "id array<string>, day array<int>, rank array<int>, since array<int>, reported array<int>"
NONE = -1
UNSEEN = (NONE, NONE, NONE, NONE)
# Groups of bookings: enough to keep each small for hundreds of millions of bookings.
GROUPS = 2048
DAY_MS = 86_400_000
EPOCH = dt.date(1970, 1, 1)


def read_landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Booking rows with the day they landed, from Parquet files in landing order."""
    reader = spark.readStream.schema(LANDING_COLUMNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_pattern(source))


def follow_booking(state: tuple[int, int, int, int], landed: dict[int, int], pending: int, days: int) -> tuple[tuple[int, int, int, int], list[int]]:
    """Take in one booking's landings: its new state and the starts of pending periods found overdue.

    ``landed`` gives for each landing day the highest precedence of its statuses; ``pending`` is that
    of Pending. Parts of a landing may come one after the other.
    """
    day, rank, since, reported = state
    overdue = []
    for new_day in sorted(landed):
        if new_day > day:
            since = pending_since((day, rank, since, reported), pending)
            if since != NONE and since + days < new_day and since != reported:
                overdue.append(since)
                reported = since
            day, rank = new_day, landed[new_day]
        elif new_day == day:
            rank = max(rank, landed[new_day])
    return (day, rank, since, reported), overdue


def pending_since(state: tuple[int, int, int, int], pending: int) -> int:
    """When the pending period began that holds after the latest landing, or -1."""
    day, rank, since, _ = state
    if rank != pending:
        return NONE
    return day if since == NONE else since


def _report(pending: int, days: int):
    def report(key: tuple[int], batches: Iterable[pd.DataFrame], kept: GroupState) -> Iterator[pd.DataFrame]:
        states, landed, overdue = {}, {}, []
        if kept.exists:
            ids, *columns = kept.get
            states = dict(zip(ids, zip(*columns)))
        if not kept.hasTimedOut:
            for rows in batches:
                for booking, day, rank in zip(rows["id"].tolist(), rows["day"].tolist(), rows["rank"].tolist()):
                    of_booking = landed.setdefault(booking, {})
                    of_booking[day] = max(rank, of_booking.get(day, NONE))
        for booking, of_booking in landed.items():
            states[booking], starts = follow_booking(states.get(booking, UNSEEN), of_booking, pending, days)
            overdue += [(booking, since) for since in starts]
        clock, followed, timers = kept.getCurrentWatermarkMs(), [], []
        for booking, state in states.items():
            since = pending_since(state, pending)
            if since not in (NONE, state[3]):
                # A timer goes off once the clock is past it: here when the day itself has landed.
                due = (since + days) * DAY_MS - 1
                if due < clock:
                    overdue.append((booking, since))
                    state = (*state[:3], since)
                else:
                    timers.append(due)
            # Other bookings matter only while more of their latest landing may come.
            if since != NONE or state[0] * DAY_MS >= clock:
                followed.append((booking, *state))
        kept.update(tuple(map(list, zip(*followed))) if followed else ([], [], [], [], []))
        if timers:
            kept.setTimeoutTimestamp(min(timers))
        if overdue:
            starts = [EPOCH + dt.timedelta(days=since) for _, since in overdue]
            ends = [start + dt.timedelta(days=days) for start in starts]
            yield pd.DataFrame({"id": [booking for booking, _ in overdue], "pending_since": starts, "overdue_on": ends})

    return report


def stream_overdue_bookings(
    landings: DataFrame, output: str, checkpoint: str, days: int = 30, trigger_once: bool = True
) -> StreamingQuery:
    """Append to ``output`` each booking that stays pending for ``days`` days.

    Landings must come in order, whole or in parts, any number at a time. A change that lands exactly
    on the last day is in time. Landing as pending again doesn't restart the count; returning to it
    after another status does. Rows without an id are left out.
    """
    moment = F.timestamp_seconds(F.unix_date("landed_on").cast("long") * 86400)
    group = F.pmod(F.xxhash64("id"), F.lit(GROUPS)).cast("int")
    rows = (
        landings.where("id is not null")
        .select(group.alias("group"), "id", F.unix_date("landed_on").alias("day"), status_rank(F.col("confirmation_status")).alias("rank"), moment.alias("landed_at"))
        .withWatermark("landed_at", "0 seconds")
    )
    pending = landings.sparkSession.range(1).select(status_rank(F.lit(PENDING))).first()[0]
    overdue = rows.groupBy("group").applyInPandasWithState(
        _report(pending, days), OVERDUE_COLUMNS, STATE_COLUMNS, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = overdue.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.option("path", output).start()
