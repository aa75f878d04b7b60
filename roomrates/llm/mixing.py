"""Mix sources by weight: how often each document is taken so that every source gets its share of words.

Entropy balancing: of all document rates that give a source its words, take those nearest to one
copy each. They are exponential in the document's size, up to the most copies allowed, with one
tilt per source that Newton's method finds on the convex dual. All documents of one size and source
share a rate, so the method works on counts of sizes, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrates.llm.common import WHITE_SPACE_CLASS, stored, whole_text
from roomrates.operators.ordering import with_global_position

WORD = WHITE_SPACE_CLASS.replace("[", "[^") + "+"
# Newton's method stops when every source is this near to its words; the bound on its steps is
# never reached in practice, since each step at least halves the range that holds the tilt.
NEAR_WORDS = 0.5
MAX_STEPS = 100


def _source_key(source: Column) -> Column:
    """A text that is never missing and sorts as the sources do, a missing one last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def source_targets(sources: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Add each source's ``target``: its share, by weight, of the words of all sources.

    ``sources`` has ``source_key`` and ``source_size``. The weights go round the sources in order.
    A target stops at ``most_copies`` times its source; the rest is shared among the other sources
    by weight, until none is above. Only two sums at a time reach the driver.
    """
    place = F.pmod(F.col("_place"), F.lit(len(weights))).cast("int") + 1
    weighted = with_global_position(sources, [F.col("source_key")], position="_place", start=0).withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(weight)) for weight in weights]), place)
    )
    most = F.col("source_size") * float(most_copies)
    words = float(weighted.agg(F.sum("source_size")).first()[0] or 0)
    a_weight, full = 0.0, None
    while True:
        # Sources that the current share of one weight fills stay full, since it only grows.
        is_full = F.col("_weight") * a_weight > most
        sums = weighted.agg(F.count_if(is_full), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("_weight")))).first()
        if sums[0] == full or not sums[2]:
            break
        full, a_weight = sums[0], (words - (sums[1] or 0.0)) / sums[2]
    return weighted.withColumn("target", F.least(most, F.col("_weight") * a_weight)).drop("_place", "_weight")


def _rate(most_copies: int) -> Column:
    return F.least(F.lit(float(most_copies)), F.exp(F.col("tilt") * F.col("size")))


def solve_tilts(sizes: DataFrame, sources: DataFrame, most_copies: int) -> DataFrame:
    """The ``tilt`` of each source for which its documents' rates add up to its target.

    ``sizes`` counts the ``documents`` of each ``source_key`` and ``size``. Each step sums, source by
    source, the words that the current tilts give and their slope, and moves the tilts by Newton's
    rule; a step that leaves the range known to hold the tilt goes to the middle of it instead.
    """
    words, tilt = F.col("size") * F.col("documents"), F.col("tilt")
    widest = F.log(F.col("target") / F.col("source_size"))
    square = sizes.groupBy("source_key").agg(F.sum(words * F.col("size")).alias("_square"))
    state = sources.where("source_size > 0 and target > 0").join(square, "source_key").select(
        "source_key",
        "target",
        F.least(widest, F.lit(0.0)).alias("_low"),
        F.greatest(widest, F.lit(0.0)).alias("_high"),
        F.when(F.col("target") >= F.col("source_size") * float(most_copies), widest)
        .otherwise(widest * F.col("source_size") / F.col("_square"))
        .alias("tilt"),
    )
    for _ in range(MAX_STEPS):
        state = stored(state, "mix-tilts")
        slope = F.when(tilt * F.col("size") < F.log(F.lit(float(most_copies))), words * F.col("size") * _rate(most_copies))
        sums = (
            sizes.join(state.select("source_key", "tilt"), "source_key")
            .groupBy("source_key")
            .agg(F.sum(words * _rate(most_copies)).alias("_words"), F.sum(slope).alias("_slope"))
        )
        measured = stored(state.join(sums, "source_key").withColumn("_over", F.col("_words") - F.col("target")), "mix-words")
        if (measured.agg(F.max(F.abs("_over"))).first()[0] or 0.0) <= NEAR_WORDS:
            break
        low = F.when(F.col("_over") <= 0, tilt).otherwise(F.col("_low"))
        high = F.when(F.col("_over") >= 0, tilt).otherwise(F.col("_high"))
        newton = tilt - F.col("_over") / F.nullif(F.col("_slope"), F.lit(0.0))
        state = measured.select(
            "source_key", "target", low.alias("_low"), high.alias("_high"),
            F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"),
        )
    return state.select("source_key", "tilt")


def round_copies(rated: DataFrame, most_copies: int) -> DataFrame:
    """Whole ``copies`` for each size, so that every source stays as near to its target as its documents allow.

    Rates are summed from the largest size down and cut where the sum passes a half, which misses a
    target by half of the source's largest document at most. What is missing or over then goes to
    the largest documents that fit into it, until none does.
    """
    down = Window.partitionBy("source_key").orderBy(F.desc("size"))
    total = F.sum((F.col("rate").cast("decimal(12,9)") * F.col("documents")).cast("decimal(28,9)")).over(down)
    cut = F.round("_total").cast("long")
    copies = F.least(cut - F.coalesce(F.lag(cut).over(down), F.lit(0)), F.col("documents") * most_copies)
    sizes = stored(rated.withColumn("_total", total).withColumn("copies", copies.cast("long")).drop("_total"), "mix-copies")
    while True:
        missing = sizes.groupBy("source_key").agg(
            F.round(F.first("target") - F.sum(F.col("copies") * F.col("size"))).cast("long").alias("_missing")
        )
        room = F.when(F.col("_missing") > 0, F.col("documents") * most_copies - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("_missing")) & (room > 0)
        change = F.least(room, F.floor(F.abs("_missing") / F.col("size"))).cast("long") * F.signum("_missing").cast("long")
        largest = F.max_by(F.struct("size", change.alias("_change")), "size").alias("_step")
        fitting = sizes.join(missing, "source_key").where(fits).groupBy("source_key").agg(largest)
        steps = stored(fitting.select("source_key", "_step.*"), "mix-steps")
        if steps.isEmpty():
            return sizes
        changed = sizes.join(steps, ["source_key", "size"], "left")
        sizes = stored(
            changed.withColumn("copies", F.col("copies") + F.coalesce(F.col("_change"), F.lit(0))).select(*sizes.columns), "mix-copies"
        )


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """How often to take each document so that the sources' words stand in the ratio of their weights.

    ``weights`` go round the sources in the order of their names, a missing source last. The mix has
    as many words as the documents; see ``source_targets`` for sources that are too small for their
    share. Returns per document ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (the
    words its source is to give), ``copies`` (0 to ``most_copies``), ``taken`` (the words of all
    copies) and ``rate`` (the copies before rounding).

    Documents of one size and source are treated alike but for rounding, which a hash of the id
    decides, so a second run agrees. A missing or empty text has no words and no copies. Repeated
    rows count one by one. Other columns play no part, whatever their names.
    """
    rows = stored(
        documents.select(
            "doc_id", _source_key(F.col("source")).alias("source_key"),
            F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
        ),
        "mix-documents",
    )
    sizes = stored(rows.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("documents")), "mix-sizes")
    sources = sizes.groupBy("source_key").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    sources = stored(source_targets(sources, weights, most_copies), "mix-sources")
    # Sums of doubles vary in their last digits from run to run; rounding keeps that out of the copies.
    tilts = solve_tilts(sizes, sources, most_copies).withColumn("tilt", F.round("tilt", 12))
    rate = F.when((F.col("size") > 0) & F.col("tilt").isNotNull(), F.round(_rate(most_copies), 9)).otherwise(0.0)
    rated = sizes.join(sources, "source_key").join(tilts, "source_key", "left").withColumn("rate", rate).drop("tilt")
    mixed = round_copies(rated, most_copies)

    # Some documents of a size take one copy more than the others: the first ones in hashed order.
    # They are numbered in parts, so that a size that most documents share is numbered by many tasks.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    dealt = rows.withColumn("_hash", F.xxhash64("doc_id")).withColumn("_part", F.pmod("_hash", F.lit(parts)))
    cell = ["source_key", "size", "_part"]
    earlier = Window.partitionBy("source_key", "size").orderBy("_part")
    starts = dealt.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows")).select(
        *cell, (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before")
    )
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(*cell).orderBy("_hash", "doc_id")))
    place = F.col("_before") + F.col("_rank")
    copies = F.floor(F.col("copies") / F.col("documents")) + (place <= F.col("copies") % F.col("documents")).cast("long")
    return (
        ranked.join(starts, cell)
        .join(mixed, ["source_key", "size"])
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")
    )
