"""Journeys: the touches that led to a purchase, and how far sessions get.

A journey is the channels a device came through in the 30 days before a
converting session, and that session's own first touch. Sessions, channels and
dates are those of the range report, each session once whatever its vendor
channels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import DIRECT, ReportConfig
from clickpath.operators import markov
from clickpath.operators.credit import FIRST, LAST, START, default_direct, lookback_device
from clickpath.operators.sessions import DEVICE, SESSION_KEY
from clickpath.plans.reports import in_period, keyed_events, period_metrics, session_rows
from clickpath.runtime import materialize

PATH_SEPARATOR = " > "
FUNNEL = {"viewed": "view_item", "added": "add_to_cart", "checked_out": "begin_checkout", "purchased": "purchase"}

DAY_SECONDS = 86_400
# Time-decay credit halves with every week between a touch and the conversion.
HALF_LIFE_SECONDS = 604_800
# Position-based credit of the first and of the last of three or more steps.
END_SHARE = 0.4


def with_path(targets: DataFrame, sessions: DataFrame, lookback_seconds: int) -> DataFrame:
    """Adds path, an array of (second, channel), to the target sessions.

    It holds the last touches of the device's sessions that started 1 to
    lookback_seconds earlier, by (second, channel), then the session's own first
    touch; a session with neither came directly. Sessions meet by device and
    day, so that the history of a busy device is spread over its days.
    """
    start = F.col(START)

    def day(second: Column) -> Column:
        return F.floor(second / DAY_SECONDS)

    touches = sessions.where(F.col(LAST).isNotNull()).select(
        DEVICE, day(start).alias("_day"), F.struct(start.alias("second"), F.col(LAST).alias("channel")).alias("_touch")
    )
    days = F.explode(F.sequence(day(start - lookback_seconds), day(start - 1)))
    earlier = (
        targets.select(*SESSION_KEY, START, days.alias("_day"))
        .join(touches, [DEVICE, "_day"])
        .where(F.col("_touch.second").between(start - lookback_seconds, start - 1))
        .groupBy(*SESSION_KEY)
        .agg(F.array_sort(F.collect_list("_touch")).alias("_earlier"))
    )

    def step(channel: Column) -> Column:
        return F.array(F.struct(start.alias("second"), channel.alias("channel")))

    own = F.when(F.col(FIRST).isNotNull(), step(F.col(FIRST)))
    path = F.when(F.col("_earlier").isNull(), F.coalesce(own, step(F.lit(DIRECT)))).otherwise(
        F.when(own.isNull(), F.col("_earlier")).otherwise(F.concat("_earlier", own))
    )
    return targets.join(earlier, list(SESSION_KEY), "left").withColumn("path", path).drop("_earlier")


def purchase_journeys(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Sessions dated in the period with a purchase: their metrics and path."""
    cfg = cfg.with_(one_row_per_session=True)
    sessions = session_rows(keyed_events(flat, cfg), cfg)
    metrics = period_metrics(flat, cfg).where(F.col("purchases") >= 1).drop(DEVICE)
    return with_path(in_period(sessions, cfg).join(metrics, "session_id"), sessions, cfg.lookback_seconds)


def conversion_paths(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Converting sessions, purchases, revenue and devices per channel sequence."""
    steps = purchase_journeys(flat, cfg).withColumns(
        {"steps": F.size("path").cast("long"), "path": F.array_join("path.channel", PATH_SEPARATOR)}
    )
    return steps.groupBy("path", "steps").agg(
        F.count("*").alias("conversions"),
        F.sum("purchases").alias("purchases"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count_distinct(DEVICE).alias("users"),
    )


def credit_shares(position: Column, steps: Column, age: Column, total_decay: Column) -> dict[str, Column]:
    """Share of a conversion that each model gives to the step at position (from 0)."""
    first, last = position == 0, position == steps - 1
    return {
        "first": first.cast("double"),
        "last": last.cast("double"),
        "linear": 1 / steps,
        "position": F.when(steps <= 2, 1 / steps)
        .when(first | last, F.lit(END_SHARE))
        .otherwise((1 - 2 * END_SHARE) / (steps - 2)),
        "time_decay": decay(age) / total_decay,
    }


def decay(age: Column) -> Column:
    return F.pow(F.lit(2.0), -age / HALF_LIFE_SECONDS)


def multi_touch_credit(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Conversions and revenue per channel under five ways to share credit."""
    start = F.col(START)
    total_decay = F.aggregate("path", F.lit(0.0), lambda total, step: total + decay(start - step["second"]))
    steps = purchase_journeys(flat, cfg).select(
        START, "total_revenue", F.size("path").alias("steps"), total_decay.alias("total_decay"),
        F.posexplode("path").alias("position", "step"),
    )
    shares = credit_shares(F.col("position"), F.col("steps"), start - F.col("step.second"), F.col("total_decay"))
    models = F.array(*(F.struct(F.lit(name).alias("model"), share.alias("share")) for name, share in shares.items()))
    credited = steps.select("total_revenue", F.col("step.channel").alias("channel"), F.inline(models))
    return credited.where(F.col("share") > 0).groupBy("model", "channel").agg(
        F.sum("share").alias("conversions"), F.sum(F.col("share") * F.col("total_revenue")).alias("total_revenue")
    )


def all_journeys(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Converting sessions of the period, and the latest session of each device without one, with their paths.

    purchases is NULL for journeys that ended without a purchase."""
    cfg = cfg.with_(one_row_per_session=True)
    sessions = session_rows(keyed_events(flat, cfg), cfg)
    dated = in_period(sessions, cfg)
    buyers = period_metrics(flat, cfg).where(F.col("purchases") >= 1).select("session_id", "purchases", "total_revenue")
    converting = materialize(dated.join(buyers, "session_id"))
    others = dated.join(converting.select(DEVICE).distinct(), DEVICE, "left_anti")
    latest = F.max(F.struct(START, "session_id", *(c for c in dated.columns if c not in (START, "session_id"))))
    last = others.groupBy(DEVICE).agg(latest.alias("last")).select("last.*")
    return with_path(converting.unionByName(last, allowMissingColumns=True), sessions, cfg.lookback_seconds)


def data_driven_credit(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Conversions and revenue per channel, shared by how many conversions each channel's removal would cost."""
    journeys = materialize(all_journeys(flat, cfg).select("path.channel", "purchases", "total_revenue"))
    converts = F.col("purchases").isNotNull()
    outcome = F.when(converts, markov.CONVERSION).otherwise(markov.LOSS)
    effects = materialize(markov.removal_effects(markov.transition_counts(journeys, F.col("channel"), outcome)))
    total = effects.agg(F.sum("removal_effect")).first()[0]
    sessions, revenue = journeys.where(converts).agg(F.count(F.lit(1)), F.sum("total_revenue")).first()
    weight = F.col("removal_effect") / F.lit(total)
    return effects.select(
        "channel", "removal_effect", (weight * sessions).alias("conversions"),
        (weight * F.lit(revenue).cast("double")).alias("total_revenue"),
    )


def funnel_progress(keyed: DataFrame) -> DataFrame:
    """When each session reached each funnel step; NULL where it did not.

    A step counts from the moment the step before was reached. The funnel's events
    are stored once, as narrow rows, and reduced step by step, so no session's
    events are gathered in one row.
    """
    names = list(FUNNEL.items())
    steps = keyed.where(F.col("event_name").isin(*FUNNEL.values()))
    events = materialize(steps.select(*SESSION_KEY, "event_name", "event_timestamp").distinct())
    moment = F.col("event_timestamp")
    (before, opening), later = names[0], names[1:]
    progress = events.where(F.col("event_name") == opening).groupBy(*SESSION_KEY).agg(F.min(moment).alias(before))
    reached = [before]
    for step, name in later:
        times = events.where(F.col("event_name") == name).select(*SESSION_KEY, moment)
        progress = (
            progress.join(times, list(SESSION_KEY), "left")
            .groupBy(*SESSION_KEY, *reached)
            .agg(F.min(F.when(moment >= F.col(reached[-1]), moment)).alias(step))
        )
        reached.append(step)
    return progress


def purchase_funnel(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Sessions per day and channel, and how many viewed, added, checked out and purchased."""
    cfg = cfg.with_(one_row_per_session=True)
    keyed = keyed_events(flat, cfg)
    sessions = lookback_device(session_rows(keyed, cfg), cfg.lookback_seconds, cfg.hot_key_rows)
    dated = default_direct(in_period(sessions, cfg), "session_attribution")
    return (
        dated.join(funnel_progress(keyed), list(SESSION_KEY), "left")
        .groupBy("event_date", "session_attribution")
        .agg(F.count("*").alias("sessions"), *(F.count(step).alias(step) for step in FUNNEL))
    )
