"""Report jobs: each reads the warehouse tables in `folder` and returns the report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators import analytics as A
from feedmart.operators import finance, forecast, histories, quality, ratings, staffing
from feedmart.operators import reports as R
from feedmart.operators import sinks as S
from feedmart.session import scratch_dir
from feedmart.tables import read_table


def _crimes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crime_slots")


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "faction_members")


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_catalog")


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "faction_profiles")


def _funds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "faction_funds")


def crime_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Money split of paid successful crimes per team and payout date (first 100 per team)."""
    return R.crime_earnings(_crimes(spark, folder))


def crime_earnings_per_crime(spark: SparkSession, folder: str) -> DataFrame:
    """As crime_earnings, with each crime's money counted once instead of once per row."""
    return R.crime_earnings(_crimes(spark, folder), per_crime=True)


def crime_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Crime slot rows with member and required item names resolved."""
    return R.crime_roster(_crimes(spark, folder), _members(spark, folder), _items(spark, folder))


def member_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: recent crimes, inactivity, best pass rates, recommended difficulty."""
    return R.member_readiness(_members(spark, folder), _crimes(spark, folder))


def member_readiness_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Member readiness with ages in whole elapsed days."""
    return R.member_readiness(_members(spark, folder), _crimes(spark, folder), elapsed=True)


def item_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Items each crime position needs, per team."""
    return R.item_requirements(_crimes(spark, folder), _items(spark, folder))


def crime_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and crime name: weighted rewards, planning days and pay per position."""
    return R.crime_overview(_crimes(spark, folder))


def crime_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return A.crime_outcomes(_crimes(spark, folder))


def member_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return A.member_monthly_activity(_crimes(spark, folder), _members(spark, folder))


def item_shortages(spark: SparkSession, folder: str) -> DataFrame:
    return A.item_shortages(_crimes(spark, folder), _items(spark, folder))


def departed_member_slots(spark: SparkSession, folder: str) -> DataFrame:
    return A.departed_member_slots(_crimes(spark, folder), _members(spark, folder))


def payouts_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    return A.payouts_by_payer(_crimes(spark, folder))


def members_on_two_teams(spark: SparkSession, folder: str) -> DataFrame:
    return A.members_on_two_teams(_members(spark, folder))


def team_crime_daily(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_crime_daily(_crimes(spark, folder))


def open_slots(spark: SparkSession, folder: str) -> DataFrame:
    return A.open_slots(_crimes(spark, folder))


def approx_participants_daily(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_participants_daily(_crimes(spark, folder))


def approx_pass_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_pass_rate_quantiles(_crimes(spark, folder))


def approx_crimes_per_item(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_crimes_per_item(_crimes(spark, folder))


def history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned profile history, rewritten by poll date in the work folder and read back in order."""
    root = f"{scratch_dir(spark, 'history_dedup')}/faction_profiles"
    profiles = _profiles(spark, folder)
    dated = profiles.distinct().withColumn("poll_date", F.to_date("server_timestamp"))
    S.write_replace(dated, root, ["poll_date"], refuse_empty=False)
    return A.history_dedup(S.read_current(spark, root, dated.schema).select(*profiles.columns))


def latest_faction_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_faction_profile(_profiles(spark, folder))


def faction_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.faction_daily_summary(_profiles(spark, folder), _funds(spark, folder))


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return A.poll_gaps(_profiles(spark, folder))


def freshness_check(spark: SparkSession, folder: str) -> DataFrame:
    return A.freshness_check(_crimes(spark, folder))


def team_payout_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per team member and month: estimated income from paid crimes they took part in."""
    return A.team_payout_shares(_crimes(spark, folder))


def item_reward_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and month: reward items received by successful crimes and their market value."""
    return A.item_reward_value(_crimes(spark, folder), _items(spark, folder))


def treasury_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Money change between consecutive treasury polls against the crime income paid in between."""
    return finance.treasury_reconciliation(_funds(spark, folder), _crimes(spark, folder))


def crime_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Average income of executed crimes less the items they used up."""
    return finance.crime_profitability(_crimes(spark, folder), _items(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """References between the warehouse tables whose team, member or item is missing."""
    tables = {t for reference in quality.REFERENCES for t in (reference[0], reference[2])}
    return quality.check_relationships({t: read_table(spark, folder, t) for t in tables})


def staff_open_slots(spark: SparkSession, folder: str) -> DataFrame:
    """A free member for each vacant crime slot, as far as they go."""
    return staffing.staff_open_slots(_crimes(spark, folder), _members(spark, folder))


def predict_crime_success(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each open crime, and each of the latest finished ones, is to succeed."""
    return forecast.predict_crime_success(_crimes(spark, folder))


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Jumps in the teams' treasury, points, respect and size that are far from usual."""
    return histories.detect_anomalies(_funds(spark, folder), _profiles(spark, folder))


def forecast_treasury(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's money in the coming week with an 80 % range, and the same for the last week as a check."""
    return histories.forecast_treasury(_funds(spark, folder))


def rate_members(spark: SparkSession, folder: str) -> DataFrame:
    """What each member adds to the odds of success, whatever the crime and the others in it."""
    return ratings.rate_members(_crimes(spark, folder))
