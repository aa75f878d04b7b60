"""Similar names, booking chances, refreshed prices and CSV extracts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from roomrates.operators import forecast, names
from roomrates.plans import reports
from roomrates.plans.data import RoomData
from roomrates.plans.ingest import ingest_csv_extracts
from roomrates.plans.price_list import refresh_price_list
from roomrates.sources.sinks import write_csv_extract
from roomrates.sources.tables import raw_schema
from roomrates.sources.versions import read_current


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    made = ["Harbour Wing", "harbour wing ", "Harbor Wing", "Harbour Wings", "Cedar Hall", "Céder Hall", "", " ", "Inn", "inn", "Ian"]
    for _ in range(80):
        name = list(rng.choice(["Harbour Wing", "Old Mill House by the River", "Żółw Palace Hotel"]))
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(name))
            name[at : at + rng.randrange(2)] = rng.choice(["", "x", " ", name[at].swapcase()])
        made.append("".join(name))
    rows = made + rng.choices(made, k=30) + [None]
    links = {name: rows.count(name) for name in set(rows) - {None}}
    form = {name: re.sub(r"\s+", "", name.lower()) for name in links}
    expected = []
    for a in links:
        for b in links:
            changes = edit_distance(form[a], form[b]) if a < b else None
            if changes is not None and 5 * changes <= min(len(form[a]), len(form[b])):
                expected.append((a, b, changes, links[a], links[b]))
    found = names.similar_names(spark.createDataFrame([(row,) for row in rows], "building string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 100


def test_chances_beat_the_plain_share_and_ignore_bookings_of_coming_rooms(spark, small_dir):
    data, first_day = RoomData(spark, small_dir), reports.SEASON_START
    rows = forecast.booking_chances(data.products, data.bookings, first_day).collect()
    earlier = forecast.booked_rooms(data.products, data.bookings).where(F.col("arrival_date") < F.lit(first_day))
    share = earlier.agg(F.avg(F.col("booked").cast("int"))).first()[0]
    assert len(rows) == data.products.where((F.col("arrival_date") >= F.lit(first_day)) & F.col("id").isNotNull()).count()
    assert all(0 <= row["chance"] <= 1 for row in rows)
    assert sum((row["chance"] - row["booked"]) ** 2 for row in rows) < sum((share - row["booked"]) ** 2 for row in rows)
    fewer = data.bookings.where(F.col("arrival_date") < F.lit(first_day))
    again = forecast.booking_chances(data.products, fewer, first_day).collect()

    def chances(found):
        return sorted((row["id"], row["arrival_date"], row["chance"]) for row in found)

    assert chances(again) == chances(rows)


def test_chances_without_anything_to_learn_from(spark):
    room = "id string, arrival_date date, grade int, private_pool string"
    rooms = spark.createDataFrame([("R1", dt.date(2026, 2, 1), None, None), (None, dt.date(2026, 2, 1), 3, "Yes")], room)
    bookings = spark.createDataFrame([("R1", dt.date(2026, 2, 1))], "product_id string, arrival_date date")
    assert [tuple(r) for r in forecast.booking_chances(rooms, bookings, dt.date(2026, 1, 1)).collect()] == [
        ("R1", dt.date(2026, 2, 1), True, 0.5)
    ]


def room_folder(spark, folder, bookings):
    rooms = [(f"R{n}", f"Room {n}", "2026-02-01", "2", "Suite" if n < 3 else "Twin", "4", "Yes") for n in range(5)]
    tables = {
        "products": [*rooms, rooms[0]],
        "bookings": bookings,
        "buildings": [("North", f"R{n}") for n in range(5)],
        "prices": [("R0", "100.00", "USD"), ("R3", "50.00", "EUR")],
    }
    for table, rows in tables.items():
        spark.createDataFrame(rows, raw_schema(table)).write.parquet(f"{folder}/{table}.parquet")
    return RoomData(spark, folder)


def test_changed_prices_count_repeated_rows_and_the_list_is_replaced(spark, scratch):
    # Before 2026 no suite was booked and one of two twin rooms; later every suite is.
    made = [("B1", "R3", "2025-12-01", "Confirmed", "2026-02-01")]
    made += [(f"L{n}", f"R{n}", "2026-01-05" if n else None, "Pending", "2026-02-01") for n in range(3)]
    data = room_folder(spark, f"{scratch}/in", made)
    changed = refresh_price_list(data, f"{scratch}/list", dt.date(2025, 12, 31))
    assert sorted((r["product_id"], str(r["old_price"]), str(r["new_price"])) for r in changed.collect()) == [
        ("R0", "95.0000", "120.0000"), ("R0", "95.0000", "120.0000")
    ]
    stored = read_current(spark, f"{scratch}/list")
    assert rows_of(stored.drop("old_price")) == rows_of(data.priced) and stored.count() == 6
    everything = RoomData(spark, f"{scratch}/in")
    everything.__dict__["bookings"] = data.bookings.where("creation_date is not null")
    assert refresh_price_list(everything, f"{scratch}/list", dt.date(2030, 1, 1)).count() == 0
    assert read_current(spark, f"{scratch}/list").count() == 6


def rows_of(df):
    return sorted((tuple(map(str, row)) for row in df.collect()))


def test_csv_extracts_keep_every_text_and_tell_null_from_empty(spark, scratch):
    texts = [None, "", " ", " a ", "a,b", 'say "hi"', '"', "two\nlines", "two\r\nlines", "\r", "#5", "\\", "é 漢 😀", "N/A", "null"]
    notes = spark.createDataFrame([(str(n), text, text) for n, text in enumerate(texts)], "`Nr.` string, `First Note` string, b string")
    products = spark.createDataFrame([("R1", "Two\nrooms", "2026-02-01", "2 ", "", "4", None)], raw_schema("products"))
    write_csv_extract(notes, "notes", f"{scratch}/in/notes.csv")
    write_csv_extract(products, "products", f"{scratch}/in/products.csv")
    for _ in range(2):
        report = ingest_csv_extracts(spark, f"{scratch}/in", f"{scratch}/out", ("missing", "notes", "products")).collect()
    stored = spark.read.parquet(f"{scratch}/out/notes")
    assert stored.columns == ["Nr.", "First Note", "b", "processed_at"]
    assert {int(row[0]): row[1:3] for row in stored.collect()} == {n: (text, text) for n, text in enumerate(texts)}
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in report}
    assert found["notes", "First Note"] == (15, 14, sum(len(text or "") for text in texts))
    assert found["notes", "processed_at"] == (15, 15, None)
    assert found["products", "room_type"] == (1, 1, 0) and found["products", "private_pool"] == (1, 0, 0)
    assert found["products", "beds"] == (1, 1, None) and len(found) == 4 + 8
