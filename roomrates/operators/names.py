"""Names that probably mean the same thing: a similarity join on edit distance.

Two names are similar when few single-character changes turn one into the other: at most one for
every five characters of the shorter. Comparing all pairs would grow with the square of the names.
Instead each name is cut into one piece more than it may have changes, so at least one piece must
stand unchanged in any similar name, near its own place. Names meet on such pieces only, and no
similar pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of the shorter name for each change allowed.
CHARACTERS_PER_CHANGE = 5


def compared_form(name: Column) -> Column:
    """The name in lower case without any white space; accents and signs stay."""
    return F.lower(F.regexp_replace(name, r"(?U)\s+", ""))


def _changes(length: Column) -> Column:
    """The changes allowed where the shorter form has ``length`` characters."""
    return F.floor(length / CHARACTERS_PER_CHANGE).cast("int")


def _piece_start(length: Column, piece: Column) -> Column:
    """Where a piece (from 0) of a form of ``length`` characters begins (from 0)."""
    return F.floor(length * piece / (_changes(length) + 1)).cast("int")


def _pieces(forms: DataFrame, length: Column) -> DataFrame:
    """Number, start and size of each piece that a form of ``length`` characters is cut into."""
    piece = F.col("piece")
    return forms.withColumn("piece", F.explode(F.sequence(F.lit(0), _changes(length)))).withColumns(
        {"_start": _piece_start(length, piece), "_size": _piece_start(length, piece + 1) - _piece_start(length, piece)}
    )


def _similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs of different forms that are similar, with the ``changes`` between them."""
    size = F.char_length("form")
    own = _pieces(forms.withColumn("length", size), F.col("length")).select(
        F.col("form").alias("shorter"), "length", "piece", F.substring("form", F.col("_start") + 1, F.col("_size")).alias("text")
    )
    # A longer form looks for the pieces of every length that it could be similar to.
    lengths = F.sequence(F.ceil(size * CHARACTERS_PER_CHANGE / (CHARACTERS_PER_CHANGE + 1)).cast("int"), size)
    sought = _pieces(forms.withColumn("length", F.explode(lengths)), F.col("length"))
    first = F.greatest(F.col("_start") - _changes(F.col("length")), F.lit(0))
    last = F.least(F.col("_start") + _changes(F.col("length")), size - F.col("_size"))
    sought = sought.where(first <= last).withColumn("_at", F.explode(F.sequence(first, last))).select(
        F.col("form").alias("longer"), "length", "piece", F.substring("form", F.col("_at") + 1, F.col("_size")).alias("text")
    )
    # Of two forms of one length, each finds the other; one of the two ways is enough.
    once = (F.char_length("longer") > F.col("length")) | (F.col("shorter") < F.col("longer"))
    met = own.join(sought, ["length", "piece", "text"]).where(once).select("shorter", "longer", "length").distinct()
    changes = F.levenshtein("shorter", "longer")
    return met.withColumn("changes", changes).where(F.col("changes") <= _changes(F.col("length"))).drop("length")


def similar_names(names: DataFrame, column: str = "building") -> DataFrame:
    """Pairs of different values of ``column`` that are similar, with the rows that hold each.

    Values that differ only in case or white space have 0 changes. ``name_a`` comes before
    ``name_b`` in code-point order. Similarity is not passed on from pair to pair. NULL is no name.
    """
    values = (
        names.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("name"))
        .agg(F.count(F.lit(1)).alias("links"))
        .withColumn("form", compared_form(F.col("name")))
    )
    forms = values.select("form").distinct()
    same = forms.select(F.col("form").alias("shorter"), F.col("form").alias("longer"), F.lit(0).alias("changes"))
    pairs = _similar_forms(forms).unionByName(same)
    one = values.select(F.col("form").alias("shorter"), F.col("name").alias("_one"), F.col("links").alias("_one_links"))
    other = values.select(F.col("form").alias("longer"), F.col("name").alias("_other"), F.col("links").alias("_other_links"))
    found = pairs.join(one, "shorter").join(other, "longer")
    # Values of one form meet both ways round.
    found = found.where((F.col("shorter") != F.col("longer")) | (F.col("_one") < F.col("_other")))
    in_order = F.col("_one") < F.col("_other")

    def ordered(first: str, second: str) -> Column:
        return F.when(in_order, F.col(first)).otherwise(F.col(second))

    return found.select(
        ordered("_one", "_other").alias("name_a"),
        ordered("_other", "_one").alias("name_b"),
        "changes",
        ordered("_one_links", "_other_links").alias("links_a"),
        ordered("_other_links", "_one_links").alias("links_b"),
    )
