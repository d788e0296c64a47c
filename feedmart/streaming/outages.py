"""Outages of the API's endpoints, followed while responses stream in.

The stream reads each body once and keeps a few short facts about its response.  Outages are worked
out from the facts whenever somebody asks, so a response that comes late, even by months, corrects
outages that were reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators import sinks as S
from feedmart.sources import landing as L
from feedmart.streaming.streams import _run, landing_stream

FACTS = "response_id bigint, endpoint string, poll_id bigint, fetched_at timestamp, outcome string, error_code bigint"


def stream_response_facts(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, once: bool = True, interval: str | None = None,
                          file_glob: str | None = None):
    """Keep what became of each response in the table `target`, once for each response id.

    The table is partitioned by date, so a batch looks for known ids only on the dates it holds.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        facts = L.response_facts(df, "endpoint", "poll_id", "fetched_at", "outcome", "error_code")
        S.append_once(facts.withColumn("fetched_on", F.to_date("fetched_at")), target, "response_id", ["fetched_on"])

    return _run(landing_stream(spark, source, max_files_per_trigger, file_glob).writeStream.foreachBatch(batch), checkpoint, once, interval)


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    """The facts kept so far; none before the first response."""
    if not S._exists(spark, target):
        return spark.createDataFrame([], FACTS)
    return spark.read.schema(FACTS).parquet(target)


def outages(facts: DataFrame) -> DataFrame:
    """Each longest run of failed polls of an endpoint; `ended_at` is the next usable poll's time.

    A poll failed when any of its responses is unusable.  Polls are numbered by time within their
    endpoint, and failed polls in a row have as many usable polls before them.
    """
    c = F.col
    bad = c("outcome") != "ok"
    polls = facts.groupBy("endpoint", "poll_id").agg(
        F.max("fetched_at").alias("at"), F.count_if(bad).alias("bad"), F.collect_set(F.when(bad, c("error_code"))).alias("codes"),
    )
    by_time = Window.partitionBy("endpoint").orderBy("at", "poll_id")
    runs = polls.select(
        "*", F.count_if(c("bad") == 0).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.lead("at").over(by_time).alias("next_at"),
    ).filter(c("bad") > 0)
    order = F.struct("at", "poll_id")
    return runs.groupBy("endpoint", "run").agg(
        F.min_by("poll_id", order).alias("first_poll_id"), F.min("at").alias("started_at"), F.max_by("next_at", order).alias("ended_at"),
        F.count("*").alias("polls"), F.sum("bad").alias("bad_responses"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("error_codes"),
    ).drop("run")
