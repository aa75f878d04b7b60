"""Data-quality audits over the raw extracts.

Audits return the violating values or keys; they never filter the main jobs. Audits of values count
with a partial aggregation first, so a value held by a large share of rows collapses inside each
task before any shuffle. Audits of ids, most of which differ, deal them into parts of bounded size,
so that a task's memory doesn't grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrates.functions.parsing import strict_date, strict_int, strict_price
from roomrates.operators.sizing import spread_by_key

# Longest text, in characters, each raw text column may hold.
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("products", "id"): 50,
    ("products", "room_name"): 255,
    ("products", "room_type"): 100,
    ("bookings", "id"): 50,
    ("bookings", "product_id"): 50,
    ("bookings", "confirmation_status"): 50,
    ("buildings", "building"): 255,
    ("buildings", "product_id"): 50,
    ("prices", "product_id"): 50,
    ("prices", "currency"): 10,
}
# Raw columns that must type, and the rule that types them.
TYPE_CHECKS: dict[tuple[str, str], object] = {
    ("products", "arrival_date"): strict_date,
    ("products", "beds"): strict_int,
    ("products", "grade"): strict_int,
    ("bookings", "creation_date"): strict_date,
    ("bookings", "arrival_date"): strict_date,
    ("prices", "price"): strict_price,
}
# The pool flag must be exactly one of these.
POOL_FLAGS = ("Yes", "No")


def _value_checks(table: str) -> list[Column]:
    checks = []
    for (t, column), rule in TYPE_CHECKS.items():
        if t == table:
            raw = F.col(column)
            checks.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    raw.alias("raw_value"),
                    F.lit("type").alias("problem"),
                    (raw.isNotNull() & rule(raw).isNull()).alias("bad"),
                )
            )
    if table == "products":
        raw = F.col("private_pool")
        checks.append(
            F.struct(
                F.lit("private_pool").alias("column_name"),
                raw.alias("raw_value"),
                F.lit("type").alias("problem"),
                (raw.isNotNull() & ~raw.isin(*POOL_FLAGS)).alias("bad"),
            )
        )
    for (t, column), limit in MAX_LENGTHS.items():
        if t == table:
            raw = F.col(column)
            checks.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    raw.alias("raw_value"),
                    F.lit("length").alias("problem"),
                    (raw.isNotNull() & (F.length(raw) > limit)).alias("bad"),
                )
            )
    return checks


def raw_value_audit(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values that do not fit their declared type or length, with the rows holding each."""
    parts = []
    for table, df in raw_tables.items():
        checks = _value_checks(table)
        if not checks:
            continue
        exploded = df.select(F.explode(F.array(*checks)).alias("c")).where(F.col("c.bad"))
        parts.append(
            exploded.select(
                F.lit(table).alias("table_name"),
                F.col("c.column_name").alias("column_name"),
                F.col("c.raw_value").alias("raw_value"),
                F.col("c.problem").alias("problem"),
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "column_name", "raw_value", "problem").agg(
        F.count(F.lit(1)).alias("bad_rows")
    )


def _key_problems(df: DataFrame, table: str, key: str, repeated: bool) -> DataFrame:
    keys = df.select(F.col(key).alias("key_value"))
    if repeated:
        keys = spread_by_key(keys, "key_value")
    else:
        keys = keys.where(F.col("key_value").isNull())
    counts = keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count"))
    problem = F.when(F.col("key_value").isNull(), F.lit("null")).otherwise(F.lit("repeated"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), problem.alias("problem"), "key_value", "row_count"
    )


def key_audit(products: DataFrame, bookings: DataFrame, buildings: DataFrame) -> DataFrame:
    """NULL or repeated room-night and booking ids, and NULL building names."""
    return (
        _key_problems(products, "products", "id", repeated=True)
        .unionByName(_key_problems(bookings, "bookings", "id", repeated=True))
        .unionByName(_key_problems(buildings, "buildings", "building", repeated=False))
    )


def foreign_key_audit(products: DataFrame, bookings: DataFrame, prices: DataFrame) -> DataFrame:
    """Bookings and raw prices naming a non-NULL room-night id absent from products.

    The ids of all three tables are counted together, so that each is held once and no join is needed.
    """
    named = [
        df.where(F.col(key).isNotNull()).select(F.col(key).alias("product_id"), F.lit(table).alias("_table"))
        for table, df, key in (("products", products, "id"), ("bookings", bookings, "product_id"), ("prices", prices, "product_id"))
    ]
    ids = spread_by_key(named[0].unionByName(named[1]).unionByName(named[2]), "product_id")
    counts = ids.groupBy("product_id").agg(*[F.count_if(F.col("_table") == t).alias(t) for t in ("products", "bookings", "prices")])
    per_table = F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(t).alias("row_count")) for t in ("bookings", "prices")])
    orphans = counts.where(F.col("products") == 0).select("product_id", F.inline(per_table))
    return orphans.where(F.col("row_count") > 0).select("table_name", "product_id", "row_count")


def building_link_audit(products: DataFrame, buildings: DataFrame) -> DataFrame:
    """Room-night ids linked to no building or to more than one distinct building."""
    ids = products.where(F.col("id").isNotNull()).select(F.col("id").alias("product_id")).distinct()
    links = buildings.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.countDistinct("building").alias("distinct_buildings"),
    )
    joined = ids.join(links, "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("link_rows"), F.lit(0)).cast("long").alias("link_rows"),
        F.coalesce(F.col("distinct_buildings"), F.lit(0)).cast("long").alias("distinct_buildings"),
    )
    return joined.where(F.col("distinct_buildings") != 1)


def booking_date_audit(bookings: DataFrame) -> DataFrame:
    """Bookings whose dates are missing, reversed or more than a year apart."""
    c, a = F.col("creation_date"), F.col("arrival_date")
    problem = (
        F.when(c.isNull() | a.isNull(), F.lit("missing_date"))
        .when(a < c, F.lit("arrival_before_creation"))
        .when(F.datediff(a, c) > 365, F.lit("lead_over_365"))
    )
    return (
        bookings.select(problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("problem")
        .agg(F.count(F.lit(1)).alias("booking_rows"))
    )


def unmatched_bookings(products: DataFrame, bookings: DataFrame) -> DataFrame:
    """Why each booking row does or does not reach a room-night in the demand join."""
    per_key = bookings.groupBy("product_id", "arrival_date").agg(F.count(F.lit(1)).alias("_rows"))
    ids = products.where(F.col("id").isNotNull()).select(F.col("id").alias("_pid"), F.lit(True).alias("_known")).distinct()
    nights = (
        products.where(F.col("id").isNotNull() & F.col("arrival_date").isNotNull())
        .select(F.col("id").alias("_nid"), F.col("arrival_date").alias("_nday"), F.lit(True).alias("_night"))
        .distinct()
    )
    joined = per_key.join(ids, per_key["product_id"] == ids["_pid"], "left").join(
        nights,
        (per_key["product_id"] == nights["_nid"]) & (per_key["arrival_date"] == nights["_nday"]),
        "left",
    )
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("no_product"))
        .when(F.col("_known").isNull(), F.lit("orphan"))
        .when(F.col("arrival_date").isNull(), F.lit("no_date"))
        .when(F.col("_night").isNull(), F.lit("date_mismatch"))
        .otherwise(F.lit("matched"))
    )
    return joined.groupBy(reason.alias("reason")).agg(F.sum("_rows").cast("long").alias("booking_rows"))


def raw_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per input table, repeated and all-NULL rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_contents(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: the table's rows, those not NULL and the characters of all text values."""
    parts = [spark.createDataFrame([], "table_name string, column_name string, rows_written long, filled_rows long, characters long")]
    for name, df in tables.items():
        columns = []
        for field in df.schema:
            value = df[f"`{field.name}`"]
            is_text = field.dataType.simpleString() == "string"
            characters = F.coalesce(F.sum(F.char_length(value)), F.lit(0)) if is_text else F.lit(None).cast("long")
            columns.append(F.struct(F.lit(field.name).alias("column_name"), F.count(value).alias("filled_rows"), characters.alias("characters")))
        contents = df.agg(F.count(F.lit(1)).alias("rows_written"), F.array(*columns).alias("_columns"))
        parts.append(contents.select(F.lit(name).alias("table_name"), "rows_written", F.inline("_columns")).select(parts[0].columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
