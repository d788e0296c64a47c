"""A thinned-out archive of the raw landing: recent days, weeks and months keep one poll each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.text import redact_secrets
from feedmart.sources.landing import response_facts


def polls_to_keep(landing: DataFrame, as_of: dt.datetime | None = None, days: int = 7, weeks: int = 4, months: int = 3) -> DataFrame:
    """Per endpoint, the latest complete poll of each of the last days, weeks and months.

    A poll is complete when all its responses are usable; its time is the latest of theirs.  The
    periods end with the one that holds `as_of`, by default the latest fetch.
    """
    c = F.col
    now = F.lit(as_of) if as_of else landing.agg(F.max("fetched_at")).scalar()
    polls = (
        response_facts(landing, "endpoint", "poll_id", "fetched_at", "outcome")
        .groupBy("endpoint", "poll_id")
        .agg(F.max("fetched_at").alias("at"), F.count("response_id").alias("responses"), F.bool_and(c("outcome") == "ok").alias("complete"))
        .withColumn("now", now)
        .filter(c("complete") & (c("at") <= c("now")))
    )

    def period(unit, trunc, first):
        start = trunc(c("at"))
        return F.when(start > first(trunc(c("now"))), F.struct(F.lit(unit).alias("unit"), start.alias("start")))

    held = F.array_compact(F.array(
        period("day", F.to_date, lambda d: F.date_sub(d, days)),
        period("week", lambda t: F.to_date(F.date_trunc("week", t)), lambda d: F.date_sub(d, 7 * weeks)),
        period("month", lambda t: F.trunc(t, "month"), lambda d: F.add_months(d, -months)),
    ))
    latest = (
        polls.select("endpoint", "poll_id", "at", "responses", F.inline(held))
        .groupBy("endpoint", "unit", "start")
        .agg(F.max(F.struct("at", "poll_id", "responses")).alias("poll"))
    )
    return latest.groupBy("endpoint", "poll.poll_id", c("poll.at").alias("fetched_at"), "poll.responses").agg(
        F.bool_or(c("unit") == "day").alias("daily"),
        F.bool_or(c("unit") == "week").alias("weekly"),
        F.bool_or(c("unit") == "month").alias("monthly"),
    )


def archived_responses(landing: DataFrame, kept: DataFrame) -> DataFrame:
    """The responses of the kept polls, each once, with request keys masked in their urls."""
    chosen = landing.join(kept.select("endpoint", "poll_id"), ["endpoint", "poll_id"], "left_semi")
    return chosen.dropDuplicates(["response_id"]).select(*landing.columns).withColumn("url", redact_secrets("url"))


def missing_responses(archive: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept polls of which the archive holds more or fewer responses than it should."""
    held = archive.groupBy("endpoint", "poll_id").agg(F.count("response_id").alias("held"))
    return kept.join(held, ["endpoint", "poll_id"], "left").filter(F.coalesce("held", F.lit(0)) != F.col("responses"))


def compare_restored(expected: DataFrame, restored: DataFrame) -> DataFrame:
    """Per endpoint: rows of two tables, and rows of each without an equal in the other.

    Both hold an `endpoint` and the same other columns.  Equal rows are matched one to one, so a row that
    one table repeats more often counts as often as it has no partner.
    """
    c = F.col
    side = lambda df, one, other: df.withColumns({"_expected": F.lit(one), "_restored": F.lit(other)})
    both = side(expected, 1, 0).unionByName(side(restored, 0, 1))
    rows = both.groupBy(*[f"`{n}`" for n in expected.columns]).agg(F.sum("_expected").alias("_expected"), F.sum("_restored").alias("_restored"))
    return rows.groupBy("endpoint").agg(
        F.sum("_expected").alias("rows_expected"), F.sum("_restored").alias("rows_restored"),
        F.sum(F.greatest(c("_expected") - c("_restored"), F.lit(0))).alias("rows_missing"),
        F.sum(F.greatest(c("_restored") - c("_expected"), F.lit(0))).alias("rows_extra"),
    )
