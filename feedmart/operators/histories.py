"""What the team histories tell: suspicious jumps, and the treasury of the coming week.

Both first reduce the histories to one row per team and moment or day, so re-sent polls are gone
before anything is sorted, and a team costs as much as its history is long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPREAD_TO_DEVIATION = 1.4826  # median absolute deviation to standard deviation, for normal values


def _with_median(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Add the exact median of `value` within each group, from a sort that can spill to disk."""
    whole = Window.partitionBy(*group)
    place = F.row_number().over(whole.orderBy(value))
    ranked = df.withColumn("_place", place).withColumn("_rows", F.count(value).over(whole))
    middle = F.col("_place").between(F.floor((F.col("_rows") + 1) / 2), F.floor(F.col("_rows") / 2) + 1)
    return ranked.withColumn(name, F.avg(F.when(middle, F.col(value))).over(whole)).drop("_place", "_rows")


def detect_anomalies(funds: DataFrame, profiles: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Changes between consecutive polls whose hourly rate is far from what is typical of the team.

    The score is the distance from the median rate in robust standard deviations.  Where more than half of
    a team's changes have the same rate, every other rate is reported, without a score.
    """
    c = F.col
    moment = ["faction_id", "server_timestamp"]
    money = funds.groupBy(*moment).agg(F.max("money").alias("money"), F.max("points").alias("points"))
    people = profiles.groupBy(c("id").alias("faction_id"), "server_timestamp").agg(
        F.max("respect").alias("respect"), F.max("members").alias("members")
    )
    values = money.unpivot(moment, ["money", "points"], "metric", "value").unionByName(
        people.unpivot(moment, ["respect", "members"], "metric", "value")
    ).filter(c("value").isNotNull())
    series = ["faction_id", "metric"]
    by_time = Window.partitionBy(*series).orderBy("server_timestamp")
    changes = values.select(
        *series, F.lag("server_timestamp").over(by_time).alias("from_at"), c("server_timestamp").alias("to_at"),
        F.lag("value").over(by_time).alias("value_before"), c("value").alias("value_after"),
    ).filter(c("from_at").isNotNull())
    seconds = (F.unix_micros("to_at") - F.unix_micros("from_at")) / F.lit(1e6)
    # multiplied first: equal rates over different times then give equal numbers
    per_hour = (c("value_after") - c("value_before")).cast("double") * 3600 / seconds
    rated = _with_median(changes.withColumn("per_hour", per_hour), series, "per_hour", "typical")
    rated = _with_median(rated.withColumn("distance", F.abs(c("per_hour") - c("typical"))), series, "distance", "spread")
    score = F.when(c("spread") > 0, c("distance") / (SPREAD_TO_DEVIATION * c("spread")))
    return rated.withColumn("score", score).filter(
        F.when(c("spread") > 0, c("score") > threshold).otherwise(c("distance") > 0)
    ).select(*series, "from_at", "to_at", "value_before", "value_after", "per_hour", "typical", "score")


HORIZON = 7  # days ahead
MEMORY = 28  # days that a forecast looks back
METHODS = ["trend", "level", "last"]  # the first wins a tie


def _guess(method: Column, ahead: Column) -> Column:
    """What a method expects `ahead` days after the row's day."""
    c = F.col
    return (
        F.when(method == "trend", c("today") + c("slope") * ahead)
        .when(method == "level", c("level"))
        .otherwise(c("last"))
    )


def forecast_treasury(funds: DataFrame) -> DataFrame:
    """Each team's money on each of the next 7 days, and on the last 7 as if they were still to come.

    Three methods compete: the last known money, the median of the last 28 days, and the line through
    them.  Every past day of a team tests all three up to 7 days ahead.  The team gets the method
    with the smallest mean error, and the range that held 80 % of that method's errors for as many days ahead.
    The last 7 days are forecast from the tests that had ended before them.  A team too new to have been tested gets its
    last money, with the range of the relative errors of all teams.
    """
    c = F.col
    daily = funds.filter(c("money").isNotNull()).groupBy("faction_id", F.to_date("server_timestamp").alias("day")).agg(
        F.max_by("money", F.struct("server_timestamp", "money")).cast("double").alias("last")
    ).withColumn("n", F.unix_date("day"))
    end = funds.filter(c("money").isNotNull()).agg(F.unix_date(F.max(F.to_date("server_timestamp")))).scalar()
    recent = Window.partitionBy("faction_id").orderBy("n").rangeBetween(1 - MEMORY, 0)
    known = daily.select(
        "faction_id", "n", "last", F.percentile("last", F.lit(0.5)).over(recent).alias("level"),
        F.regr_slope("last", "n").over(recent).alias("slope"),
        F.avg("last").over(recent).alias("mean"), F.avg("n").over(recent).alias("middle"),
    ).withColumn("today", c("mean") + c("slope") * (c("n") - c("middle"))).withColumn("end", end)

    methods, days = F.array(*[F.lit(m) for m in METHODS]), F.sequence(F.lit(1), F.lit(HORIZON))
    tests = known.select("*", F.explode(days).alias("ahead")).select("*", F.explode(methods).alias("method")).select(
        "faction_id", "end", "ahead", "method", (c("n") + c("ahead")).alias("n"), _guess(c("method"), c("ahead")).alias("guess"),
    ).filter(c("guess").isNotNull())
    errors = tests.join(daily.select("faction_id", "n", "last"), ["faction_id", "n"]).select(
        "faction_id", "ahead", "method", "guess", (c("last") - c("guess")).alias("error"),
        # a test that ended before the held-out days serves both forecasts
        F.explode(F.when(c("n") <= c("end") - HORIZON, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))).alias("holdout"),
    )
    ranges = errors.groupBy("holdout", "faction_id", "method", "ahead").agg(
        F.percentile("error", F.array(F.lit(0.1), F.lit(0.9))).alias("spread"),
        F.sum(F.abs("error")).alias("off"), F.count("error").alias("tests"),
    )
    rank = F.create_map(*[x for i, m in enumerate(METHODS) for x in (F.lit(m), F.lit(i))])
    best = ranges.groupBy("holdout", "faction_id", "method").agg(
        (F.sum("off") / F.sum("tests")).alias("off"), F.map_from_entries(F.collect_list(F.struct("ahead", "spread"))).alias("spreads"),
    ).groupBy("holdout", "faction_id").agg(F.min_by(F.struct("method", "spreads"), F.struct("off", rank[c("method")])).alias("best"))
    relative = c("error") / F.when(c("guess") > 0, c("guess"))
    everyone = errors.filter(c("method") == "last").groupBy("holdout").agg(
        F.percentile_approx(relative, F.array(F.lit(0.1), F.lit(0.9)), F.lit(1000)).alias("usual")
    )

    cutoffs = F.array(F.struct(F.lit(True).alias("holdout"), (c("end") - HORIZON).alias("cutoff")),
                      F.struct(F.lit(False).alias("holdout"), c("end").alias("cutoff")))
    latest = known.select("*", F.inline(cutoffs)).filter(c("n") <= c("cutoff")).groupBy("faction_id", "holdout", "cutoff").agg(
        F.max_by(F.struct("n", "last", "level", "slope", "today"), "n").alias("state")
    ).select("faction_id", "holdout", "cutoff", "state.*")
    # only teams that were known before the held-out days are forecast
    old = latest.withColumn("since", F.max("holdout").over(Window.partitionBy("faction_id"))).filter("since")
    asked = old.join(best, ["holdout", "faction_id"], "left").join(F.broadcast(everyone), "holdout", "left").select(
        "*", F.explode(days).alias("step")
    ).withColumn("ahead", c("cutoff") + c("step") - c("n"))
    method = F.coalesce("best.method", F.lit("last"))
    expected = F.greatest(F.coalesce(_guess(method, c("ahead")), c("last")), F.lit(0.0))
    spread = F.coalesce(
        # polls may have stopped days ago: the widest horizon tested is the nearest to that
        F.try_element_at("best.spreads", F.least("ahead", F.lit(HORIZON))),
        F.try_element_at("best.spreads", F.array_max(F.map_keys("best.spreads"))),
        F.transform("usual", lambda share: share * c("expected")), F.array(F.lit(0.0), F.lit(0.0)),
    )
    return asked.withColumn("expected", expected).withColumn("spread", spread).select(
        "faction_id", F.date_from_unix_date((c("cutoff") + c("step")).cast("int")).alias("day"), "holdout",
        c("expected").alias("expected_money"),
        F.greatest(F.lit(0.0), c("expected") + F.least(c("spread")[0], F.lit(0.0))).alias("low"),
        (c("expected") + F.greatest(c("spread")[1], F.lit(0.0))).alias("high"),
    )
