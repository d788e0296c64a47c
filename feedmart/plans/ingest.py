"""Load jobs: read the landing and current tables in `folder`, load them into a work area, return the result.

Every job writes what a scheduled load writes — the target table (versioned replace or
append-once history), an error log of bad responses and a quarantine of rejected records — into a
fresh folder under the session's checkpoint folder, and returns the target as read back.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.text import endpoint_is
from feedmart.operators import contracts as K
from feedmart.operators import deliveries as D
from feedmart.operators import ingest as I
from feedmart.operators import sinks as S
from feedmart.operators import table_changes as C
from feedmart.operators.warehouse import Change, Warehouse
from feedmart.session import checkpoint_root, checkpointed, scratch_dir
from feedmart.sources import landing as L
from feedmart.tables import WAREHOUSE_SCHEMAS, column_names, read_table, schema_of


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def _side_tables(load: I.Load, work: str) -> None:
    S.write_append(load.errors, f"{work}/error_log")
    S.write_append(load.rejected, f"{work}/quarantine")


def _audit(spark: SparkSession, job: str, report: DataFrame) -> DataFrame:
    """Append one row per endpoint to the audit table that all runs share; returns this run's rows.

    Each run owns one partition, so runs at the same time don't disturb each other.
    """
    run = f"{checkpoint_root(spark)}/load_audit/job={job}/run_id={uuid.uuid4().hex}"
    report.withColumn("run_at", F.current_timestamp()).write.parquet(run)
    return spark.read.parquet(run).drop("run_at")


def _replace(spark: SparkSession, load: I.Load, work: str, table: str, partition_by=None) -> DataFrame:
    _side_tables(load, work)
    root = f"{work}/{table}"
    S.write_replace(load.table, root, partition_by, refuse_empty=True)
    return S.read_current(spark, root, schema_of(table)).select(*column_names(table))


def _load_polls(spark: SparkSession, folder: str, job: str, table: str, landing: DataFrame) -> DataFrame:
    """Put the table in place, then replace the rows of the teams that landed a newer complete poll."""
    warehouse = Warehouse(spark, scratch_dir(spark, job))
    D.load(warehouse, landing, {table: read_table(spark, folder, table)}, transforms={})
    _audit(spark, job, _outcomes(D.load_report(warehouse)))
    return warehouse.read(table)


def ingest_crime_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _load_polls(spark, folder, "ingest_crime_snapshot", "crime_slots", _landing(spark, folder).filter(endpoint_is("v2_faction_", "_crimes")))


def ingest_member_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _load_polls(spark, folder, "ingest_member_snapshot", "faction_members", _landing(spark, folder).filter(endpoint_is("v2_faction_", "_members")))


def ingest_item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog; records without id or name are quarantined, malformed lists are reported."""
    work = scratch_dir(spark, "ingest_item_catalog")
    responses = checkpointed(L.responses(_landing(spark, folder).filter(F.col("endpoint") == "v2_world_items")).drop("body", "doc"))
    S.write_append(K.check_modes(L.good(responses)), f"{work}/field_violations")
    return _replace(spark, I.item_catalog(responses, read_table(spark, folder, "item_catalog")), work, "item_catalog")


def _history_job(spark: SparkSession, folder: str, name: str, table: str, loader) -> DataFrame:
    """Seed the history with the current rows, then append each good response exactly once."""
    work = scratch_dir(spark, name)
    current = read_table(spark, folder, table)
    load = loader(_landing(spark, folder), current)
    _side_tables(load, work)
    path = f"{work}/{table}"
    seeded = current.withColumn("response_id", F.lit(None).cast("bigint")).withColumn("poll_date", F.to_date("server_timestamp"))
    S.write_append(seeded, path, ["poll_date"])
    batch = load.added.drop("endpoint").withColumn("poll_date", F.to_date("server_timestamp"))
    batch = batch.select(*column_names(table), "response_id", "poll_date")
    S.append_once(batch, path, "response_id", ["poll_date"])
    S.append_once(batch, path, "response_id", ["poll_date"])  # a re-run adds nothing
    return spark.read.parquet(path).select(*column_names(table))


def ingest_faction_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history_job(spark, folder, "ingest_faction_profile_history", "faction_profiles", I.faction_profile_history)


def ingest_faction_funds_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history_job(spark, folder, "ingest_faction_funds_history", "faction_funds", I.faction_funds_history)


def _append_job(spark: SparkSession, name: str, load: I.Load, cols: list[str]) -> DataFrame:
    work = scratch_dir(spark, name)
    _side_tables(load, work)
    path = f"{work}/{name}"
    table = load.table.select(*cols)
    if S.append_once(table, path, "response_id") == 0 and not S._exists(spark, path):
        S.write_append(table.limit(0), path)
    return spark.read.parquet(path).select(*cols)


MARKET_COLUMNS = ["response_id", "server_timestamp", "currency_id", "name", "buy_price", "sell_price", "circulation", "timestamp"]
USER_COLUMNS = [
    "response_id", "server_timestamp", "user_id", "player_id", "name", "level", "gender", "status", "status_state",
    "last_action", "last_action_status", "energy", "max_energy", "nerve", "max_nerve", "happy", "max_happy", "life",
    "max_life", "chain", "max_chain", "money", "points", "job", "company_id", "company_name", "faction_id",
    "faction_name", "inventory_items",
]
LEGACY_COLUMNS = [
    "response_id", "faction_id", "server_timestamp", "id", "name", "difficulty", "status", "created_at", "executed_at",
    "rewards_money", "rewards_respect", "participant_count", "participant_ids",
]


def ingest_market_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _append_job(spark, "ingest_market_prices", I.market_prices(_landing(spark, folder)), MARKET_COLUMNS)


def ingest_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    from feedmart.operators import normalize as N

    landing = _landing(spark, folder)
    load = I.user_profiles(landing)
    extra = N.passthrough_fields(N.user_profiles(L.good(landing.filter(endpoint_is("v1_user_")))))
    extra = extra.groupBy("response_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("extra_fields"))
    load = replace(load, table=load.table.join(extra, "response_id", "left"))
    return _append_job(spark, "ingest_user_profiles", load, [*USER_COLUMNS, "extra_fields"]).select(*USER_COLUMNS)


def ingest_legacy_crimes(spark: SparkSession, folder: str) -> DataFrame:
    return _append_job(spark, "ingest_legacy_crimes", I.legacy_crimes(_landing(spark, folder)), LEGACY_COLUMNS)


def backfill_crime_history(spark: SparkSession, folder: str) -> DataFrame:
    load, walks = I.backfill_history(_landing(spark, folder), read_table(spark, folder, "crime_slots"))
    work = scratch_dir(spark, "backfill_crime_history")
    S.write_append(walks, f"{work}/backfill_walks")
    return _replace(spark, load, work, "crime_slots", ["faction_id"])


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return I.snapshot_changes(_landing(spark, folder), read_table(spark, folder, "crime_slots"), checkpointed)


def market_price_daily(spark: SparkSession, folder: str) -> DataFrame:
    return I.market_price_daily(_landing(spark, folder))


def _given(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables that the folder holds, with which a warehouse starts."""
    return {name: read_table(spark, folder, name) for name in WAREHOUSE_SCHEMAS}


def _outcomes(report: DataFrame) -> DataFrame:
    """A load's report with its mode and whether each endpoint succeeded."""
    c = F.col
    mode = F.when(c("kind").isin(I.REPLACE_KINDS), "replace").otherwise("append").alias("mode")
    return report.select(
        "endpoint", "kind", mode, "responses", "bad_responses", c("rows_in_table").alias("rows_loaded"), "rows_rejected",
        ((c("bad_responses") == 0) & (c("rows_in_table") > 0)).alias("success"),
    )


def ingest_all_endpoints(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One scheduled run: every kind loaded from the same landing, plus a per-endpoint audit.

    Called again with the same `target`, it loads only what the last complete run did not.
    """
    warehouse = Warehouse(spark, target or scratch_dir(spark, "ingest_all_endpoints"))
    D.load(warehouse, _landing(spark, folder), _given(spark, folder))
    return _audit(spark, "ingest_all_endpoints", _outcomes(D.load_report(warehouse)))


AUDIT = "load_audit"


def catch_up_loads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the scheduled load for each landed month, oldest first; returns the audit table of all runs.

    A month's tables and its audit rows count together or not at all.  Called again with the same
    `target`, the job loads what it has not loaded yet, also responses that landed late for a month that has
    run: they get a run and audit rows of their own.  A table that fails keeps its rows, and the next call tries its responses again.
    """
    warehouse = Warehouse(spark, target or scratch_dir(spark, "catch_up_loads"))
    month = F.trunc("fetched_at", "month")
    landing = _landing(spark, folder)
    waiting = landing.select("response_id", month.alias("run_month"))
    if D.LOADED in warehouse.tables():
        waiting = waiting.join(warehouse.read(D.LOADED), "response_id", "left_anti")
    months = sorted(r.run_month for r in waiting.select("run_month").distinct().collect())
    for run_month in months:
        started, seconds, failures = time.monotonic(), {}, {}

        def written(name: str, started: float = started, seconds: dict = seconds) -> None:
            seconds[name] = time.monotonic() - started

        def audit(change: Change, new: DataFrame, landed: DataFrame, run_month=run_month, started: float = started, seconds: dict = seconds, failures: dict = failures) -> None:
            rows = _month_audit(change, new, landed, seconds, failures, time.monotonic() - started)
            rows = rows.select(F.lit(run_month).alias("run_month"), "*")
            change.create(AUDIT, rows.schema)
            change.append(AUDIT, rows)

        first, after = (F.add_months(F.lit(run_month), n).cast("timestamp") for n in (0, 1))
        responses = landing.filter((F.col("fetched_at") >= first) & (F.col("fetched_at") < after))
        D.load(warehouse, responses, _given(spark, folder), period=month, written=written, failures=failures, finish=audit)
    return warehouse.read(AUDIT)


def _month_audit(change: Change, new: DataFrame, landed: DataFrame, seconds: dict, failures: dict, total: float) -> DataFrame:
    """One row per endpoint of a run: what its new responses added, how long that took, and why it failed."""
    loaded = change.read(D.LOADED)
    report = D.endpoint_report(new, D.chosen_polls(loaded))
    if failures:  # endpoints of tables that could not be loaded
        lost = landed.filter(F.col("table_name").isin(*failures)).withColumns({n: F.lit(0).cast("bigint") for n in ("accepted", "rows", "rejected")})
        lost = lost.withColumns({"faction_id": F.lit(0).cast("bigint"), "period": F.lit(None).cast("date")}).select(new.columns)
        report = report.join(lost.select("endpoint").distinct(), "endpoint", "left_anti").unionByName(D.endpoint_report(lost, D.chosen_polls(lost)).withColumn("rows_in_table", F.lit(0).cast("bigint")))
    table = D.loaded_into()

    def noted(values: dict, type_name: str) -> Column:
        return F.coalesce(*[F.when(table == name, F.lit(v)) for name, v in values.items()], F.lit(None)).cast(type_name)

    reason = F.coalesce(
        noted(failures, "string"),
        F.when(F.col("bad_responses") > 0, F.concat(F.col("bad_responses").cast("string"), F.lit(" responses are not usable"))),
        F.lit("no rows to load"),
    )
    return _outcomes(report).select(
        "*", F.coalesce(noted(seconds, "double"), F.lit(total)).alias("duration_seconds"), F.when(~F.col("success"), reason).alias("error")
    )


def extend_crimes_table(spark: SparkSession, folder: str, changes=C.SCOPE_HINTS) -> DataFrame:
    """The crimes table with a checked set of changes, written as a new version; scope hints fill new columns."""
    crimes = read_table(spark, folder, "crime_slots")
    table = C.change_table(crimes, changes, C.scope_hints(_landing(spark, folder)), ["faction_id", "id"])
    root = f"{scratch_dir(spark, 'extend_crimes_table')}/crime_slots"
    S.write_replace(table, root, refuse_empty=False)
    return S.read_current(spark, root, table.schema)
