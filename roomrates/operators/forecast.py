"""What to expect of coming room-nights, learned from earlier ones: chances of being booked, and prices.

The models are regressions on the season and the attributes of a room-night. They learn from one
summary per combination of these, so fitting takes the same time however many room-nights there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrates.functions.parsing import trimmed
from roomrates.operators.ordering import reliable_checkpoint
from roomrates.sources.sinks import run_folder

# Keeps weights of rare values small.
REGULARISATION = 0.01
# The currencies that opening prices are suggested in.
CURRENCIES = ("USD", "EUR", "GBP", "AED", "CHF", "JPY")


def _text(value: Column) -> Column:
    """A value as lower-case text without surrounding white space; missing and empty ones are alike."""
    return F.coalesce(F.nullif(F.lower(trimmed(value.cast("string"))), F.lit("")), F.lit("none"))


def _encoder(features: Iterable[str]) -> RFormula:
    """Turns each value of the features into a number of its own; unseen values count as none in particular."""
    return RFormula(formula="label ~ " + " + ".join(features), handleInvalid="keep", featuresCol="_vector", labelCol="_label")


def demand_features() -> dict[str, Column]:
    """What a room-night's chance depends on; never the id, so alike room-nights get the same chance."""
    return {
        "season": _text(F.month("arrival_date")),
        "stars": _text(F.when(F.col("grade").between(1, 5), F.col("grade"))),
        "pool": F.substring(_text(F.col("private_pool")), 1, 1),
    }


def booked_rooms(rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Typed room-nights with an id and an arrival day, and whether any booking names both."""
    keys = bookings.where("product_id is not null and arrival_date is not null").select(
        F.col("product_id").alias("id"), "arrival_date", F.lit(True).alias("_booked")
    )
    named = rooms.where("id is not null and arrival_date is not null")
    return named.join(keys.distinct(), ["id", "arrival_date"], "left").withColumn("booked", F.coalesce("_booked", F.lit(False))).drop("_booked")


def booking_chances(rooms: DataFrame, bookings: DataFrame, first_day: dt.date) -> DataFrame:
    """The ``chance`` that each room-night arriving from ``first_day`` on is booked, beside whether it is.

    Only room-nights that arrive before that day, and bookings of these, teach the model. Repeated
    rows stay. Values never seen before count as none in particular. Where all earlier room-nights
    were booked or none was, every chance is their booked share, pulled slightly towards a half.
    """
    features = demand_features()
    marked = booked_rooms(rooms, bookings).withColumns(features)
    is_coming = F.col("arrival_date") >= F.lit(first_day)
    coming = marked.where(is_coming)
    seen = reliable_checkpoint(
        marked.where(~is_coming).groupBy(*features, F.col("booked").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    booked, unbooked = seen.agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == label, F.col("weight"))), F.lit(0.0)) for label in (1, 0)]
    ).first()
    if booked and unbooked:
        encoder = _encoder(features).fit(seen)
        regression = LogisticRegression(
            featuresCol="_vector", labelCol="_label", weightCol="weight", probabilityCol="_chances", regParam=REGULARISATION
        )
        # A model read back from its files holds the weights only; one just fitted can't be sent to tasks.
        folder = run_folder(rooms.sparkSession, "booking-model")
        regression.fit(encoder.transform(seen)).save(folder)
        coming = LogisticRegressionModel.load(folder).transform(encoder.transform(coming))
        chance = vector_to_array("_chances")[1]
    else:
        chance = F.lit((booked + 1) / (booked + unbooked + 2))
    return coming.select("id", "arrival_date", "booked", chance.alias("chance"))


def opening_prices(rooms: DataFrame, prices: DataFrame, first_day: dt.date) -> DataFrame:
    """A ``suggested_price`` for each room-night arriving from ``first_day`` on, in each currency seen before.

    ``rooms`` are typed and ``prices`` cleaned. The model knows the logarithms of the prices of
    room-nights that arrive earlier, except those whose id arrives later too. Repeated rows stay.
    ``current_price`` is the id's lowest price in the currency, NULL without one.
    """
    features = demand_features()
    named = rooms.where("id is not null and arrival_date is not null").withColumns(features)
    is_coming = F.col("arrival_date") >= F.lit(first_day)
    coming = named.where(is_coming)
    priced = prices.where(F.col("currency").isin(*CURRENCIES)).withColumnRenamed("product_id", "id")
    earlier = named.where(~is_coming).join(coming.select("id").distinct(), "id", "left_anti").join(priced, "id")
    features = [*features, "currency"]
    seen = reliable_checkpoint(
        earlier.groupBy(*features).agg(F.avg(F.log(F.col("price").cast("double"))).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    )
    known = [row["currency"] for row in seen.select("currency").distinct().collect()]
    lowest = priced.groupBy("id", "currency").agg(F.min("price").alias("current_price"))
    asked = coming.withColumn("currency", F.explode(F.array(*map(F.lit, known)).cast("array<string>"))).join(lowest, ["id", "currency"], "left")
    if known:
        encoder = _encoder(features).fit(seen)
        regression = LinearRegression(featuresCol="_vector", labelCol="_label", weightCol="weight", predictionCol="_log", regParam=REGULARISATION / 10)
        folder = run_folder(rooms.sparkSession, "price-model")
        regression.fit(encoder.transform(seen)).save(folder)
        asked = LinearRegressionModel.load(folder).transform(encoder.transform(asked))
    else:
        asked = asked.withColumn("_log", F.lit(0.0))
    suggested = F.least(F.greatest(F.exp("_log"), F.lit(0.01)), F.lit(99_999_999.0)).cast("decimal(10,2)")
    return asked.select("id", "arrival_date", "currency", "current_price", suggested.alias("suggested_price"))
