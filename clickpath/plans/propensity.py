"""Which devices are likely to buy soon: a logistic regression on what they did lately.

The model learns from the last two weeks whose outcome is known: it describes each
device as it stood before them and sees who bought. It then scores the devices as they
stand today. Both times the same rules describe a device, shifted by two weeks, so
nothing later than the day of scoring is ever read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import PURCHASE_EVENT, as_date
from clickpath.operators.sessions import DEVICE
from clickpath.runtime import materialize

#: Days that a prediction covers, and days of history that describe a device.
AHEAD = 14
HISTORY = 60
#: Days of the shorter of the two histories in which activity is counted.
LATELY = 7
REGULARISATION = 0.01

FEATURES = ("events", "late_events", "days", "idle_days", "purchases", "carts", "known_user")


def device_features(flat: DataFrame, until, history: int = HISTORY) -> DataFrame:
    """One row per device with an event in the `history` days up to `until`: its features, counts on a log scale."""
    last = as_date(until)
    day, name = F.col("event_date"), F.col("event_name")
    rows = flat.where(F.col(DEVICE).isNotNull() & day.between(F.lit(last - dt.timedelta(days=history - 1)), F.lit(last)))
    log_count = lambda test: F.log1p(F.count_if(test))
    age = F.datediff(F.lit(last), day)
    return rows.groupBy(DEVICE).agg(
        F.log1p(F.count(F.lit(1))).alias("events"), log_count(age < LATELY).alias("late_events"),
        F.log1p(F.count_distinct(day)).alias("days"), F.log1p(F.min(age)).alias("idle_days"),
        log_count(name == PURCHASE_EVENT).alias("purchases"), log_count(name.isin("add_to_cart", "begin_checkout")).alias("carts"),
        F.max(F.col("user_id").isNotNull().cast("double")).alias("known_user"),
    )


def buyers(flat: DataFrame, after) -> DataFrame:
    """Devices that buy in the AHEAD days after a day."""
    first = as_date(after) + dt.timedelta(days=1)
    day = F.col("event_date").between(F.lit(first), F.lit(first + dt.timedelta(days=AHEAD - 1)))
    return flat.where(day & (F.col("event_name") == PURCHASE_EVENT) & F.col(DEVICE).isNotNull()).select(DEVICE).distinct()


def purchase_propensity(flat: DataFrame, today) -> DataFrame:
    """(device, probability) of a purchase in the AHEAD days after today, for devices seen in the HISTORY days before.

    Reads nothing dated after today. Where nobody or everybody bought in the weeks that
    the model learns from, every device gets that share.
    """
    learned_until = as_date(today) - dt.timedelta(days=AHEAD)
    bought = buyers(flat, learned_until).withColumn("bought", F.lit(1.0))
    known = materialize(device_features(flat, learned_until).join(bought, DEVICE, "left").fillna(0.0, ["bought"]))
    share = known.agg(F.avg("bought")).first()[0] or 0.0
    scored = device_features(flat, today)
    if share in (0.0, 1.0):
        return scored.select(DEVICE, F.lit(share).alias("probability"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(labelCol="bought", regParam=REGULARISATION)
    model = regression.fit(vector.transform(known))
    chance: Column = vector_to_array("probability")[1]
    return model.transform(vector.transform(scored)).select(DEVICE, chance.alias("probability"))


def ranking_quality(scored: DataFrame, bought: DataFrame, score: str = "probability") -> DataFrame:
    """One row: auc, the chance that a buyer scores above a device that doesn't buy (ties count half), and
    mean_ratio, the mean score over the share of buyers (NULL without buyers)."""
    rows = materialize(scored.join(bought.withColumn("_bought", F.lit(1.0)), DEVICE, "left").fillna(0.0, ["_bought"]))
    curve = BinaryClassificationEvaluator(labelCol="_bought", rawPredictionCol=score, numBins=0)
    return rows.agg((F.avg(score) / F.nullif(F.avg("_bought"), F.lit(0.0))).alias("mean_ratio")).select(
        F.lit(curve.evaluate(rows)).alias("auc"), "mean_ratio"
    )
