"""Score how likely each shopper is to buy on a day, learned from earlier days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import equals_stripped, utc_day

KINDS = ("pv", "cart", "fav", "buy")
_COUNTS = ("events", *KINDS)
FEATURES = tuple(f"{when}_{name}" for when in ("ever", "day_before") for name in _COUNTS)


def shopper_histories(behavior: DataFrame, day: int, train_days: int = 14) -> DataFrame:
    """What each shopper had done before ``day``, and before each of the ``train_days`` days ahead of it.

    Days count from the epoch, in UTC. Returns ``user_id, target, bought`` and
    the columns ``FEATURES``, logarithms of counts, for users with a row before
    ``target``. ``bought`` says whether they bought on that day; only rows
    before ``day`` are read, so for ``day`` itself it is always false.
    """
    daily = (behavior.select("user_id", utc_day("ts").alias("day"), F.lit(1).alias("events"),
                             *[F.coalesce(equals_stripped("behavior", k), F.lit(False)).cast("int").alias(k) for k in KINDS])
             .where(F.col("day") < day).groupBy("user_id", "day").agg(*[F.sum(c).alias(c) for c in _COUNTS]))
    targets = F.sequence(F.greatest("day", F.lit(day - train_days)), F.lit(day).cast("long"))
    seen = daily.withColumn("target", F.explode(targets))

    def total(condition: str, name: str) -> Column:
        return F.log1p(F.sum(F.when(F.expr(condition), F.col(name)).otherwise(0)))

    histories = seen.groupBy("user_id", "target").agg(
        F.max(F.expr("day = target AND buy > 0")).alias("bought"),
        *[total("day < target", c).alias(f"ever_{c}") for c in _COUNTS],
        *[total("day = target - 1", c).alias(f"day_before_{c}") for c in _COUNTS])
    return histories.where("ever_events > 0")


def score_buyers(histories: DataFrame, day: int, train_days: int = 14) -> DataFrame:
    """``user_id, score`` for ``day``: the learned chance of a purchase.

    A logistic regression learns from the days before. Each of them has its own
    base rate, as early days know little of every shopper. Where they hold no
    purchase, or nothing else, there is nothing to learn: the score then grows
    with the shopper's number of rows.
    """
    ahead = {f"days_ahead_{i}": (F.col("target") == day - i).cast("int") for i in range(1, train_days + 1)}
    histories = histories.withColumns(ahead)
    vectors = VectorAssembler(inputCols=[*FEATURES, *ahead], outputCol="features")
    past, now = histories.where(F.col("target") < day), histories.where(F.col("target") == day)
    outcomes = past.agg(F.min("bought").alias("least"), F.max("bought").alias("most")).first()
    if outcomes.least == outcomes.most:
        return now.select("user_id", F.col("ever_events").alias("score"))
    learner = LogisticRegression(labelCol="label", regParam=0.001, maxIter=50)
    model = learner.fit(vectors.transform(past.withColumn("label", F.col("bought").cast("double"))))
    return model.transform(vectors.transform(now)).select(
        "user_id", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
