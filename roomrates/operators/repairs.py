"""Raw values whose meaning is certain though loading would lose them or leave them unmatched.

Three kinds are repaired: values in another usual layout, spellings that differ in case or white
space only, and room-night ids that do. Everything else stays as it is, NULL included, and a second
repair finds nothing more to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrates.functions.parsing import strict_date, strict_int, strict_price, trimmed

# Columns of each table that must type, by the kind of value.
DATES = {"products": ("arrival_date",), "bookings": ("creation_date", "arrival_date")}
INTEGERS = {"products": ("beds", "grade")}
AMOUNTS = {"prices": ("price",)}
# Columns whose spellings are made alike.
SPELLINGS = {"products": ("room_type", "private_pool"), "bookings": ("confirmation_status",), "prices": ("currency",)}

# Other layouts of a date, and the same date in the usual one.
DATE_LAYOUTS = (
    (r"^([0-9]{4})/([0-9]{2})/([0-9]{2})$", "$1-$2-$3"),
    (r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$", "$3-$2-$1"),
)
WHOLE_NUMBER = r"^([+-]?[0-9]+)\.0+$"
GROUPED_AMOUNT = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"


def _form(value: Column) -> Column:
    """What spellings of one value have in common."""
    return F.lower(trimmed(value))


def _usual_date(value: Column) -> Column:
    for layout, usual in DATE_LAYOUTS:
        value = F.regexp_replace(value, layout, usual)
    return value


def _usual_amount(value: Column) -> Column:
    return F.when(value.rlike(GROUPED_AMOUNT), F.replace(value, F.lit(","), F.lit(""))).otherwise(value)


def usual_layouts(table: str) -> dict[str, Column]:
    """Repaired text of each column that must type, NULL where the value stays as it is."""
    kinds = (
        (DATES, strict_date, _usual_date),
        (INTEGERS, strict_int, lambda value: F.regexp_replace(value, WHOLE_NUMBER, "$1")),
        (AMOUNTS, strict_price, _usual_amount),
    )
    out = {}
    for columns, typed, usual in kinds:
        for name in columns.get(table, ()):
            repaired = usual(trimmed(name))
            out[name] = F.when(typed(name).isNull() & typed(repaired).isNotNull(), repaired)
    return out


def common_spellings(rows: DataFrame, column: str) -> DataFrame:
    """``raw`` values of a column that are to take the spelling most rows hold, and that ``usual`` spelling."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per distinct value, and few values share a form.
    most = Window.partitionBy(_form(F.col("raw"))).orderBy(F.desc("_rows"), "raw")
    return counts.select("raw", F.first("raw").over(most).alias("usual")).where("raw != usual")


def matching_ids(rows: DataFrame, products: DataFrame) -> DataFrame:
    """``raw`` room-night ids that no product has, and the one product id that differs in case or white space only."""
    ids = products.where("id is not null").select("id").distinct()
    raw = rows.where("product_id is not null").select(F.col("product_id").alias("raw")).distinct()
    unmatched = raw.join(ids, raw["raw"] == ids["id"], "left_anti")
    forms = ids.groupBy(_form(F.col("id")).alias("_form")).agg(F.min("id").alias("usual"), F.count(F.lit(1)).alias("_ids"))
    return unmatched.join(forms.where("_ids = 1"), _form(F.col("raw")) == F.col("_form")).select("raw", "usual")


def repaired_rows(table: str, rows: DataFrame, products: DataFrame) -> DataFrame:
    """All rows with their repaired values, and ``repairs``: the column, old and new text of each change."""
    repaired = usual_layouts(table)
    lookups = {name: common_spellings(rows, name) for name in SPELLINGS.get(table, ())}
    if "product_id" in rows.columns:
        lookups["product_id"] = matching_ids(rows, products)
    out = rows
    for name, changes in lookups.items():
        # Only values that change are looked up; all others find nothing and stay.
        out = out.join(changes.select(F.col("raw").alias(f"_raw_{name}"), F.col("usual").alias(f"_new_{name}")),
                       F.col(name) == F.col(f"_raw_{name}"), "left")
        repaired[name] = F.col(f"_new_{name}")
    text = "struct<column_name: string, raw_value: string, repaired_value: string>"
    changes = [
        F.when(new.isNotNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"), new.alias("repaired_value")))
        for name, new in repaired.items()
    ]
    return out.select(
        *[F.coalesce(repaired[name], name).alias(name) if name in repaired else F.col(name) for name in rows.columns],
        F.array_compact(F.array(*changes)).cast(f"array<{text}>").alias("repairs"),
    )
