"""Landing jobs: each reads `api_responses` in `folder` and returns one view of the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import archive, crime_times
from feedmart.operators import normalize as N
from feedmart.operators import sinks as S
from feedmart.operators import timelines
from feedmart.session import checkpointed, scratch_dir
from feedmart.sources import landing as L
from feedmart.sources import paging as P
from feedmart.tables import read_table


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def _good(spark: SparkSession, folder: str) -> DataFrame:
    return L.good(_landing(spark, folder))


def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    return L.scan_responses(_landing(spark, folder))


def split_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every response; those that are not usable also go to an error log in the work folder."""
    work = scratch_dir(spark, "split_errors")
    S.write_append(L.response_log(_landing(spark, folder)), f"{work}/responses")
    log = spark.read.parquet(f"{work}/responses")
    S.write_append(log.filter(F.col("outcome") != "ok"), f"{work}/error_log")
    return log.select("response_id", "endpoint", "outcome", "error_code", "error_message")


def unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return L.unwrap_envelope(_landing(spark, folder))


def route_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The route of every endpoint; responses go to one partition for each kind in the work folder.

    Endpoints without a kind are listed in the `unroutable` table beside it.
    """
    work = scratch_dir(spark, "route_by_endpoint")
    landing = _landing(spark, folder)
    L.with_kind(landing).write.partitionBy("kind").parquet(f"{work}/responses")
    S.write_append(L.route_by_endpoint(landing), f"{work}/routes")
    routes = spark.read.parquet(f"{work}/routes")
    S.write_append(routes.filter(F.col("kind").isNull()), f"{work}/unroutable")
    return routes


def poll_times(spark: SparkSession, folder: str) -> DataFrame:
    return L.poll_times(_landing(spark, folder))


def redact_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return L.redact_urls(_landing(spark, folder))


def merge_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.merge_pages(_landing(spark, folder))


def backfill_windows(spark: SparkSession, folder: str) -> DataFrame:
    return P.backfill_windows(_landing(spark, folder))


def dedup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return P.dedup_by_id(_landing(spark, folder))


def flatten_crimes(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_crimes(_good(spark, folder))


def flatten_members(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_members(_good(spark, folder))


def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_items(_good(spark, folder))


def flatten_faction_basic(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_faction_basic(_good(spark, folder))


def flatten_faction_currency(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_faction_currency(_good(spark, folder))


def flatten_market_currency(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_market_currency(_good(spark, folder))


def flatten_user(spark: SparkSession, folder: str) -> DataFrame:
    return N.flatten_user(_good(spark, folder))


def passthrough_fields(spark: SparkSession, folder: str) -> DataFrame:
    return N.passthrough_fields(N.user_profiles(_good(spark, folder)))


def upgrade_legacy_crimes(spark: SparkSession, folder: str) -> DataFrame:
    return N.upgrade_legacy_crimes(_good(spark, folder))


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    return N.quarantine(_good(spark, folder))


def member_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Position and status changes of each member between consecutive landed roster polls."""
    return N.member_status_changes(L.good(_landing(spark, folder)))


def membership_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay of a member in a team, rebuilt from all landed rosters."""
    return timelines.membership_periods(checkpointed(timelines.roster_sightings(_landing(spark, folder))))


def crime_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """When each crime appeared, filled up and finished over all landed polls, and who dropped out."""
    return timelines.crime_lifecycle(_landing(spark, folder))


def repair_crime_times(spark: SparkSession, folder: str) -> DataFrame:
    """Times of every landed crime, also those that came as text or only in an earlier poll."""
    return crime_times.repair_crime_times(timelines.accepted_crimes(_landing(spark, folder)))


def archive_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Write the polls worth keeping to an archive, check that it reads back whole, and list them."""
    work = scratch_dir(spark, "archive_landing")
    landing = _landing(spark, folder)
    S.write_append(archive.polls_to_keep(landing), f"{work}/polls")
    kept = spark.read.parquet(f"{work}/polls")
    S.write_append(archive.archived_responses(landing, kept), f"{work}/responses")
    short = archive.missing_responses(spark.read.schema(landing.schema).parquet(f"{work}/responses"), kept).count()
    if short:
        raise S.CheckFailed(f"the archive at {work} lacks responses of {short} polls")
    return kept
