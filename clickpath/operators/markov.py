"""Removal effects in a Markov chain of touches, solved on sparse rows.

Journeys move from a start over channels to a conversion or a loss. A channel's
removal effect is the share of conversions lost when every move into it leads to a
loss. A journey that reaches a conversion either avoids the channel or visits it a
first time and goes on from there, so the loss is the chance of ever visiting the
channel times the chance of converting from it.

Both come from the expected numbers of visits between states: the sum of all powers
of the moves between channels. That sum is built by doubling. With the first n powers
added up and the n-th power at hand, one product of sparse matrices gives the first
2n powers, so even long loops need few steps. A product is a join and a grouped sum;
nothing is gathered on the driver, however many channels there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.runtime import materialize

#: Channels always hold a separator, so these names are free.
START, CONVERSION, LOSS = "start", "conversion", "loss"
#: Doubling stops when a journey is still under way with at most this chance.
TOLERANCE = 1e-13
#: Effects below this are noise of the arithmetic.
SMALLEST_EFFECT = 1e-9


def transition_counts(journeys: DataFrame, channels: Column, outcome: Column) -> DataFrame:
    """(state, next, moves) over all journeys: each goes from START over its channels to its outcome."""
    moves = F.arrays_zip(
        F.concat(F.array(F.lit(START)), channels).alias("state"), F.concat(channels, F.array(outcome)).alias("next")
    )
    return journeys.select(F.inline(moves)).groupBy("state", "next").agg(F.count(F.lit(1)).alias("moves"))


def expected_visits(moves: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(state, next, visits): how often a journey in state is going to be in next, itself counted at once.

    moves has rows (state, next, chance) between states that are not final.
    """
    states = moves.select("state").union(moves.select("next")).distinct()
    itself = states.select("state", F.col("state").alias("next"), F.lit(1.0).alias("value"))
    # both matrices in one table: the sum so far, and the latest power
    tables = itself.withColumn("power", F.lit(False)).union(moves.select("state", "next", "chance", F.lit(True)))
    while True:
        tables = materialize(tables)
        power = tables.where("power")
        under_way = power.groupBy("state").agg(F.sum("value").alias("rest")).agg(F.max("rest")).first()[0]
        if under_way is None or under_way <= tolerance:
            return tables.where("not power").select("state", "next", F.col("value").alias("visits"))
        step = power.select(F.col("state").alias("next"), F.col("next").alias("last"), F.col("value").alias("chance"))
        product = tables.join(step, "next").select(
            "state", F.col("last").alias("next"), (F.col("value") * F.col("chance")).alias("value"), "power"
        )
        total = product.union(tables.where("not power"))
        tables = total.groupBy("state", "next", "power").agg(F.sum("value").alias("value")).select(
            "state", "next", "value", "power"
        )


def removal_effects(transitions: DataFrame) -> DataFrame:
    """(channel, removal_effect) of every channel, from transition_counts; no rows if nothing converts."""
    outgoing = transitions.groupBy("state").agg(F.sum("moves").alias("all_moves"))
    moves = materialize(transitions.join(outgoing, "state").select("state", "next", (F.col("moves") / F.col("all_moves")).alias("chance")))
    visits = expected_visits(moves.where(~F.col("next").isin(CONVERSION, LOSS)))
    converts = moves.where(F.col("next") == CONVERSION).select(F.col("state").alias("next"), "chance")
    chances = materialize(
        visits.join(converts, "next").groupBy("state").agg(F.sum(F.col("visits") * F.col("chance")).alias("converts"))
    )
    own = visits.where(F.col("state") == F.col("next")).select(F.col("state").alias("channel"), F.col("visits").alias("own"))
    reached = visits.where((F.col("state") == START) & (F.col("next") != START)).select(
        F.col("next").alias("channel"), F.col("visits").alias("reached")
    )
    whole = chances.where(F.col("state") == START).first()
    lost = F.col("reached") / F.col("own") * F.coalesce("converts", F.lit(0.0)) / F.lit(whole.converts if whole else None)
    effects = reached.join(own, "channel").join(chances.withColumnRenamed("state", "channel"), "channel", "left")
    return effects.where(F.lit(whole is not None)).select(
        "channel", F.when(lost >= SMALLEST_EFFECT, F.least(lost, F.lit(1.0))).otherwise(0.0).alias("removal_effect")
    )
