"""Declared schemas of the landing and warehouse tables, and readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedmart.session import configure

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("window_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


_TYPES = {"bigint": T.LongType, "int": T.IntegerType, "string": T.StringType, "boolean": T.BooleanType,
          "double": T.DoubleType, "timestamp": T.TimestampType, "date": T.DateType}


def _struct(spec: str) -> T.StructType:
    """A flat schema from 'name type, ...' text, built without a running session."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name](), True))
    return T.StructType(fields)


CRIMES_DDL = (
    "faction_id bigint, server_timestamp timestamp, id bigint, name string, difficulty bigint, "
    "status string, created_at timestamp, planning_at timestamp, executed_at timestamp, "
    "ready_at timestamp, expired_at timestamp, slots_position string, "
    "slots_item_requirement_id bigint, slots_item_requirement_is_reusable boolean, "
    "slots_item_requirement_is_available boolean, slots_user_id bigint, "
    "slots_user_joined_at timestamp, slots_user_progress double, slots_success_chance bigint, "
    "slots_crime_pass_rate bigint, rewards_money bigint, rewards_items_id bigint, "
    "rewards_items_quantity bigint, rewards_respect bigint, rewards_payout_type string, "
    "rewards_payout_percentage bigint, rewards_payout_paid_by bigint, "
    "rewards_payout_paid_at timestamp"
)
MEMBERS_DDL = (
    "faction_id bigint, server_timestamp timestamp, id bigint, name string, level bigint, "
    "days_in_faction bigint, revive_setting string, position string, is_revivable boolean, "
    "is_on_wall boolean, is_in_oc boolean, has_early_discharge boolean, "
    "last_action_status string, last_action_timestamp timestamp, last_action_relative string, "
    "status_description string, status_details string, status_state string, "
    "status_until string, life_current bigint, life_maximum bigint"
)
ITEMS_DDL = (
    "server_timestamp timestamp, id bigint, name string, description string, effect string, "
    "requirement string, image string, type string, sub_type string, is_masked boolean, "
    "is_tradable boolean, is_found_in_city boolean, value_vendor_country string, "
    "value_vendor_name string, value_buy_price bigint, value_sell_price bigint, "
    "value_market_price bigint, circulation bigint, details_coverage_name string, "
    "details_coverage_value double, details_category string, details_stealth_level double, "
    "details_base_stats_damage bigint, details_base_stats_accuracy bigint, "
    "details_base_stats_armor bigint, details_ammo_id bigint, details_ammo_name string, "
    "details_ammo_magazine_rounds bigint, details_ammo_rate_of_fire_minimum bigint, "
    "details_ammo_rate_of_fire_maximum bigint, details_mods bigint"
)
PROFILES_DDL = (
    "server_timestamp timestamp, id bigint, name string, tag string, tag_image string, "
    "leader_id bigint, co_leader_id bigint, respect bigint, days_old bigint, capacity bigint, "
    "members bigint, is_enlisted boolean, rank_level bigint, rank_name string, "
    "rank_division bigint, rank_position bigint, rank_wins bigint, best_chain bigint"
)
FUNDS_DDL = "server_timestamp timestamp, faction_id bigint, points bigint, money bigint"

WAREHOUSE_SCHEMAS = {
    "crime_slots": CRIMES_DDL,
    "faction_members": MEMBERS_DDL,
    "item_catalog": ITEMS_DDL,
    "faction_profiles": PROFILES_DDL,
    "faction_funds": FUNDS_DDL,
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a landing or warehouse table."""
    if name == "api_responses":
        return LANDING_SCHEMA
    return _struct(WAREHOUSE_SCHEMAS[name])


def column_names(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema (no inference, no extra columns).

    Only the declared columns are selected, so Parquet column pruning and filter pushdown reach
    the scan when callers narrow the frame further.
    """
    configure(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name == "api_responses" or name in WAREHOUSE_SCHEMAS:
        return spark.read.schema(schema_of(name)).parquet(path)
    return spark.read.parquet(path)
