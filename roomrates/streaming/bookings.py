"""Structured Streaming jobs over booking extracts landing as Parquet files.

All jobs keep their progress and state in a checkpoint folder, so a stopped job resumes from
the last committed batch without losing or repeating rows. Sinks are either Spark's
exactly-once file sink (append) or ``foreachBatch`` writers that overwrite a table with
absolute values, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomrates.operators import demand, load
from roomrates.sources.tables import RAW_COLUMNS, raw_schema

RAW_BOOKING_COLUMNS = list(RAW_COLUMNS["bookings"])


def read_booking_stream(
    spark: SparkSession, source: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw booking rows (all text) from ``source``: a folder that Parquet files land in, a pattern or one file."""
    reader = spark.readStream.schema(raw_schema("bookings"))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_pattern(source))


def as_pattern(source: str) -> str:
    """``source`` as a pattern that only it matches: a stream reads a single file through a pattern only."""
    source = source.rstrip("/")
    return source if any(sign in source for sign in "*?[{") else f"{source[:-1]}[{source[-1]}]"


def _run(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def stream_load_bookings(
    raw: DataFrame, output: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Append typed bookings to ``output``, dropping exact re-sends however late they arrive.

    Re-sends are recognised on all five raw values. The stream counts rows per distinct raw row
    with a streaming aggregation, which combines copies inside each task before the shuffle, and
    records the first and latest batch time that saw each row. Every batch appends only the rows
    first seen in it, typed, with that batch time as ``processed_at``; rows sharing only an id
    are all kept. Each batch writes its own ``load_batch=<id>`` folder with overwrite, so a
    replayed batch replaces its own output instead of adding a copy.
    """
    # In a stream, current_timestamp() is the time of the batch that reads the row.
    stamped = raw.withColumn("_batch_time", F.current_timestamp())
    seen = stamped.groupBy(*RAW_BOOKING_COLUMNS).agg(
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Every row of this output was updated by the batch, so its latest time is the batch time.
        first = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        typed = load.type_bookings(first.withColumnRenamed("_first_seen", "processed_at"), keep=("processed_at",))
        typed.write.mode("overwrite").parquet(f"{output.rstrip('/')}/load_batch={batch_id}")

    writer = seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, trigger_once)


def stream_daily_bookings(raw: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running booking counts per creation day and status, rewritten to ``output`` each batch.

    Late rows still update their day: the counts live in the state store without a watermark,
    one entry per creation day.
    """
    typed = load.type_bookings(raw)
    status = F.col("confirmation_status")
    known = status.isin(demand.CONFIRMED, demand.PENDING, demand.CANCELLED)
    counts = typed.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(status == demand.CONFIRMED).alias("confirmed"),
        F.count_if(status == demand.PENDING).alias("pending"),
        F.count_if(status == demand.CANCELLED).alias("cancelled"),
        F.count_if(status.isNotNull() & ~known).alias("other_status"),
        F.count_if(status.isNull()).alias("no_status"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, trigger_once)


def stream_cluster_metrics(
    raw: DataFrame, clustered: DataFrame, output: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep ``output`` holding the cluster metrics of every booking seen so far.

    The stream counts bookings per (room-night id, arrival day) in its state store; that
    aggregation combines rows inside each task before the shuffle, so a room-night holding a
    large share of the bookings costs one row per task. Each batch receives the absolute counts
    of every booked key and joins them, one row per key, to the static room-night rows, so the
    join never sees raw bookings. Clusters no booking reached are present, and a replayed batch
    writes the same table again.
    """
    booked = demand.booked_room_nights(load.type_bookings(raw))

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = demand.room_night_demand_from_booked(clustered, batch)
        demand.metrics_from_counts(counts, ["cluster_key"]).write.mode("overwrite").parquet(output)

    writer = booked.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, trigger_once)


def stream_weekly_bookings(
    raw: DataFrame, output: str, checkpoint: str, lateness: str = "14 days", trigger_once: bool = True
) -> StreamingQuery:
    """Weekly booking counts by creation date, closed once the watermark passes the week.

    A week is emitted once, after bookings created ``lateness`` beyond its end have been seen;
    rows older than the watermark are dropped. Weeks start on Monday.
    """
    typed = load.type_bookings(raw).where(F.col("creation_date").isNotNull())
    # Windows are cut in UTC, so days become and leave timestamps there, whatever the session's zone.
    event_time = F.timestamp_seconds(F.unix_date("creation_date").cast("long") * 86400)

    def day(moment: str) -> Column:
        return F.date_from_unix_date((F.unix_seconds(moment) / 86400).cast("int"))

    weekly = (
        typed.select(event_time.alias("created_at"))
        .withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", "7 days", startTime="4 days"))
        .agg(F.count(F.lit(1)).alias("bookings"))
        .select(
            day("window.start").alias("week_start"),
            F.date_sub(day("window.end"), 1).alias("week_end"),
            "bookings",
        )
    )
    writer = weekly.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _run(writer.option("path", output), trigger_once)
