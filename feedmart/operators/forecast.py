"""How likely an open crime is to succeed, learned from the finished ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import checkpointed

FEATURES = ["mean_pass_rate", "lowest_pass_rate", "mean_chance", "difficulty", "slots", "vacant"]


def line_ups(crimes: DataFrame) -> DataFrame:
    """One row per crime of a single status: its outcome and what is known before it starts.

    Rows repeat a slot for each reward item; distinct slots are taken first, so they count once.
    """
    slot = ["slots_position", "slots_user_id", "slots_item_requirement_id", "slots_success_chance", "slots_crime_pass_rate"]
    slots = crimes.groupBy("faction_id", "id", *slot).agg(
        F.min("status").alias("first"), F.max("status").alias("status"), F.max("executed_at").alias("executed_at"),
        F.max("difficulty").alias("difficulty"),
    )
    has_slot = F.col("slots_position").isNotNull()
    return slots.groupBy("faction_id", "id").agg(
        F.min("first").alias("first"), F.max("status").alias("status"), F.max("executed_at").alias("executed_at"),
        F.coalesce(F.avg("slots_crime_pass_rate"), F.lit(0.0)).alias("mean_pass_rate"),
        F.coalesce(F.min("slots_crime_pass_rate"), F.lit(0)).alias("lowest_pass_rate"),
        F.coalesce(F.avg("slots_success_chance"), F.lit(0.0)).alias("mean_chance"),
        F.max("difficulty").alias("difficulty"),
        F.count_if(has_slot).alias("slots"),
        F.count_if(has_slot & F.col("slots_user_id").isNull()).alias("vacant"),
    ).filter("first = status").drop("first")


def predict_crime_success(crimes: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Success probability of open crimes, and of the latest finished ones, which it never learns from.

    A logistic regression over the line-ups of all earlier finished crimes.  With no crimes to learn
    from, or only one outcome among them, every crime gets the smoothed success rate.
    """
    c = F.col
    latest = crimes.agg(F.max("executed_at")).scalar()
    finished = c("status").isin("Successful", "Failure") & c("executed_at").isNotNull()
    recent = c("executed_at") > c("latest") - F.expr(f"INTERVAL {int(holdout_days)} DAYS")
    role = (
        F.when(finished & recent, "holdout").when(finished, "training")
        .when(c("status").isin("Recruiting", "Planning"), "open")
    )
    known = line_ups(crimes).withColumn("latest", latest).withColumn("role", role).filter(c("role").isNotNull())
    known = checkpointed(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known).select(
        "faction_id", "id", "role", (c("status") == "Successful").cast("double").alias("label"), "features"
    ))
    training = known.filter(c("role") == "training")
    count = training.agg(F.count("label").alias("all"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good")).first()
    asked = known.filter(c("role") != "training").withColumn("holdout", c("role") == "holdout")
    least = 1.0 / (count["all"] + 2)
    if 0 < count["good"] < count["all"]:
        model = LogisticRegression(maxIter=100, regParam=1e-3).fit(training)
        asked = model.transform(asked.drop("label"))
        # as sure as the number of examples allows
        chance = F.greatest(F.least(vector_to_array("probability")[1], F.lit(1 - least)), F.lit(least))
    else:
        chance = F.lit((count["good"] + 1) * least)
    return asked.select("faction_id", "id", "holdout", chance.alias("success_probability"))
