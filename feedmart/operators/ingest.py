"""Loading landed polls into the warehouse tables: snapshots, histories, backfills and one full run.

Each loader is a pure function from the landing (and the current table) to a `Load`: the new
table, the rows this run adds (with the endpoint that supplied them), rejected records and bad
responses.  Deciding which poll wins is done per team with aggregates over small per-poll
metadata; records are flattened once, only for the winning polls.  Writing the result safely is
left to `plans.ingest`, which uses the versioned replace in `operators.sinks`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import variant as V
from feedmart.functions.text import endpoint_is, route_kind, team_id
from feedmart.operators import normalize as N
from feedmart.sources import landing as L
from feedmart.sources import paging as P
from feedmart.tables import column_names

REPLACE_KINDS = ["crimes", "members", "items"]


@dataclass
class Load:
    table: DataFrame       # the table after this run
    added: DataFrame       # rows this run adds, with `endpoint`
    rejected: DataFrame    # quarantined records: response_id, kind, record_pos, record_id, reason, endpoint
    errors: DataFrame      # bad responses: response_id, endpoint, outcome, error_code, error_message


def _errors(resp: DataFrame) -> DataFrame:
    return resp.filter(F.col("outcome") != "ok").select("response_id", "endpoint", "outcome", "error_code", "error_message")


def _with_endpoint(rejects: DataFrame, resp: DataFrame) -> DataFrame:
    return rejects.join(resp.select("response_id", "endpoint"), "response_id")


def _latest_qualifying(resp: DataFrame, accepted_per_response: DataFrame) -> DataFrame:
    """Per team, the newest poll whose responses are all good and yield an accepted record.

    Returns (faction_id, poll_id, poll_ts); a poll's time is its earliest fetch time.
    """
    polls = resp.groupBy("poll_id").agg(
        F.min(team_id(F.col("endpoint"))).alias("faction_id"),
        F.min("fetched_at").alias("poll_ts"),
        F.bool_and(F.col("outcome") == "ok").alias("all_good"),
    )
    accepted = accepted_per_response.join(resp.select("response_id", "poll_id"), "response_id").groupBy("poll_id").agg(
        F.sum("accepted").alias("accepted")
    )
    q = polls.join(accepted, "poll_id").filter(F.col("all_good") & (F.col("accepted") > 0))
    best = q.groupBy("faction_id").agg(F.max_by(F.struct("poll_id", "poll_ts"), F.struct("poll_ts", "poll_id")).alias("b"))
    return best.select("faction_id", F.col("b.poll_id").alias("poll_id"), F.col("b.poll_ts").alias("poll_ts"))


def _accepted_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("response_id").agg(F.count_if(F.col("reason").isNull()).alias("accepted"))


def _no_stage(df: DataFrame) -> DataFrame:
    return df


def crime_snapshot(landing: DataFrame, current: DataFrame, stage=_no_stage) -> Load:
    """Each team's newest complete crimes poll replaces that team's rows; other teams keep theirs.

    `stage` may materialise the parsed records (for example `DataFrame.checkpoint`) so that the
    poll choice, the new rows and the quarantine all reuse one parse of the bodies.
    """
    resp = stage(L.responses(landing.filter(endpoint_is("v2_faction_", "_crimes"))).drop("body", "doc"))
    good = resp.filter(F.col("outcome") == "ok")
    records = stage(N.crime_records(good).drop("payload"))
    chosen = _latest_qualifying(resp, _accepted_counts(records))
    picked = records.join(chosen.select("poll_id", "poll_ts"), "poll_id").withColumn("fetched_at", F.col("poll_ts"))
    rows = N.crime_rows(picked)
    added = rows.join(resp.select("response_id", "endpoint"), "response_id")
    cols = column_names("crime_slots")
    keep = current.join(chosen.select("faction_id"), "faction_id", "left_anti").select(*cols)
    table = keep.unionByName(rows.select(*cols))
    rejected = _with_endpoint(N.record_rejects(records, "crimes"), resp)
    return Load(table, added, rejected, _errors(resp))


def member_snapshot(landing: DataFrame, current: DataFrame, stage=_no_stage) -> Load:
    """Each team's newest complete roster poll replaces that team's roster rows."""
    resp = stage(L.responses(landing.filter(endpoint_is("v2_faction_", "_members"))).drop("body", "doc"))
    good = resp.filter(F.col("outcome") == "ok")
    records = stage(N.member_records(good).drop("payload"))
    chosen = _latest_qualifying(resp, _accepted_counts(records))
    picked = records.join(chosen.select("poll_id", "poll_ts"), "poll_id").withColumn("fetched_at", F.col("poll_ts"))
    rows = N.member_rows(picked)
    cols = column_names("faction_members")
    keep = current.join(chosen.select("faction_id"), "faction_id", "left_anti").select(*cols)
    table = keep.unionByName(rows.select(*cols))
    added = picked.filter(F.col("reason").isNull()).select("endpoint", "response_id")
    rejected = _with_endpoint(N.record_rejects(records, "members"), resp)
    return Load(table, added, rejected, _errors(resp))


def catalog_records(good: DataFrame) -> DataFrame:
    """Catalog records with `reason`: why a load rejects them, NULL when it does not."""
    return N.item_records(good).withColumn(
        "reason",
        F.when(~V.is_object(F.col("rec")), F.lit("record is not an object"))
        .when(~V.present(V.vget("rec", "$.id")), F.lit("id is missing or null"))
        .when(~V.present(V.vget("rec", "$.name")), F.lit("name is missing or null")),
    )


def item_catalog(landing: DataFrame, current: DataFrame) -> Load:
    """The newest complete catalog poll replaces the catalog; records without id or name are quarantined."""
    resp = L.responses(landing.filter(F.col("endpoint") == "v2_world_items"))
    records = catalog_records(resp.filter(F.col("outcome") == "ok"))
    rows_per_response = records.groupBy("response_id").agg(F.count_if(V.is_object(F.col("rec"))).alias("accepted"))
    polls = resp.groupBy("poll_id").agg(F.min("fetched_at").alias("poll_ts"), F.bool_and(F.col("outcome") == "ok").alias("all_good"))
    acc = rows_per_response.join(resp.select("response_id", "poll_id"), "response_id").groupBy("poll_id").agg(F.sum("accepted").alias("n"))
    q = polls.join(acc, "poll_id").filter(F.col("all_good") & (F.col("n") > 0))
    best = q.agg(F.max_by(F.struct("poll_id", "poll_ts"), F.struct("poll_ts", "poll_id")).alias("b")).select(
        F.col("b.poll_id").alias("poll_id"), F.col("b.poll_ts").alias("poll_ts")
    ).filter(F.col("poll_id").isNotNull())
    picked = records.join(best, "poll_id").withColumn("fetched_at", F.col("poll_ts"))
    passing = picked.filter(F.col("reason").isNull())
    rows = N.item_rows(passing)
    cols = column_names("item_catalog")
    keep = current.select(*cols).filter(~best.exists())
    table = rows.select(*cols).unionByName(keep)
    added = passing.select("response_id").join(resp.select("response_id", "endpoint"), "response_id")
    rejected = _with_endpoint(
        picked.filter(F.col("reason").isNotNull() & V.is_object(F.col("rec"))).select(
            "response_id", F.lit("items").alias("kind"), F.col("pos").cast("int").alias("record_pos"),
            P.integer_id(V.vget("rec", "$.id")).alias("record_id"), "reason",
        ),
        resp,
    )
    return Load(table, added, rejected, _errors(resp))


def _history(landing: DataFrame, current: DataFrame, pattern: str, flatten, table_name: str, kind: str, reject_fn=None) -> Load:
    resp = L.responses(landing.filter(F.col("endpoint").rlike(pattern)))
    good = resp.filter(F.col("outcome") == "ok")
    rows = flatten(good)
    cols = column_names(table_name)
    added = rows.join(resp.select("response_id", "endpoint"), "response_id")
    table = current.select(*cols).unionByName(rows.select(*cols))
    if reject_fn is not None:
        rejected = _with_endpoint(reject_fn(good), resp)
    else:
        rejected = good.filter(F.lit(False)).select(
            "response_id", F.lit(kind).alias("kind"), F.lit(None).cast("int").alias("record_pos"),
            F.lit(None).cast("bigint").alias("record_id"), F.lit(None).cast("string").alias("reason"), "endpoint",
        )
    return Load(table, added, rejected, _errors(resp))


def faction_profile_history(landing: DataFrame, current: DataFrame) -> Load:
    """Current profile history plus one row per distinct good team profile response."""
    return _history(landing, current, r"^v2_faction_[0-9]+_basic$", N.flatten_faction_basic, "faction_profiles", "basic", N.basic_rejects)


def faction_funds_history(landing: DataFrame, current: DataFrame) -> Load:
    """Current treasury history plus one row per distinct good team treasury response."""
    return _history(landing, current, r"^v2_faction_[0-9]+_currency$", N.flatten_faction_currency, "faction_funds", "currency")


def market_prices(landing: DataFrame) -> Load:
    resp = L.responses(landing.filter(F.col("endpoint") == "v2_world_currency"))
    rows = N.flatten_market_currency(resp.filter(F.col("outcome") == "ok"))
    added = rows.join(resp.select("response_id", "endpoint"), "response_id")
    empty = resp.filter(F.lit(False)).select(
        "response_id", F.lit("currency").alias("kind"), F.lit(None).cast("int").alias("record_pos"),
        F.lit(None).cast("bigint").alias("record_id"), F.lit(None).cast("string").alias("reason"), "endpoint",
    )
    return Load(rows, added, empty, _errors(resp))


def user_profiles(landing: DataFrame) -> Load:
    resp = L.responses(landing.filter(endpoint_is("v1_user_")))
    profiles = N.user_profiles(resp.filter(F.col("outcome") == "ok"))
    rows = N.user_rows(profiles)
    added = rows.join(resp.select("response_id", "endpoint"), "response_id")
    rejected = _with_endpoint(N.user_rejects(profiles), resp)
    return Load(rows, added, rejected, _errors(resp))


def legacy_crimes(landing: DataFrame) -> Load:
    resp = L.responses(landing.filter(endpoint_is("v1_faction_", "_crimes")))
    good = resp.filter(F.col("outcome") == "ok")
    rows = N.upgrade_legacy_crimes(good)
    added = rows.join(resp.select("response_id", "endpoint"), "response_id")
    return Load(rows, added, legacy_rejects(good), _errors(resp))


def legacy_rejects(good: DataFrame) -> DataFrame:
    """Old-format crimes responses without a usable record, in the quarantine layout."""
    return N.legacy_failed_responses(good).select(
        "response_id", F.lit("crimes").alias("kind"), F.lit(None).cast("int").alias("record_pos"),
        F.lit(None).cast("bigint").alias("record_id"), F.lit("no record survived").alias("reason"), "endpoint",
    )


def backfill_history(landing: DataFrame, current: DataFrame) -> tuple[Load, DataFrame]:
    """Teams whose latest backfill walk completed get exactly that walk's crimes; others keep theirs."""
    picked, walks = P.used_window_records(landing)
    landing_walks = L.responses(landing.filter(F.col("window_no").isNotNull() & (route_kind(F.col("endpoint")) == "crimes")))
    walk_ts = landing_walks.groupBy("poll_id").agg(F.min("fetched_at").alias("walk_ts"), F.min("endpoint").alias("w_endpoint"))
    w = walks.join(walk_ts, "poll_id").withColumn("faction_id", team_id(F.col("endpoint")))
    latest = w.groupBy("faction_id").agg(
        F.max_by(F.struct("poll_id", "complete"), F.struct("walk_ts", "poll_id")).alias("b")
    ).select("faction_id", F.col("b.poll_id").alias("poll_id"), F.col("b.complete").alias("complete"))
    replace = latest.filter("complete")
    recs = picked.join(replace.select("poll_id"), "poll_id").join(walk_ts.select("poll_id", "walk_ts"), "poll_id")
    recs = recs.withColumn("faction_id", team_id(F.col("endpoint"))).withColumn("fetched_at", F.col("walk_ts"))
    recs = recs.withColumn("reason", N._crime_reason(F.col("rec")))
    rows = N.crime_rows(recs)
    cols = column_names("crime_slots")
    keep = current.join(replace.select("faction_id"), "faction_id", "left_anti").select(*cols)
    table = keep.unionByName(rows.select(*cols))
    added = rows.join(landing_walks.select("response_id", "endpoint"), "response_id")
    rejected = _with_endpoint(N.record_rejects(recs, "crimes"), landing_walks)
    return Load(table, added, rejected, _errors(landing_walks)), walks


def snapshot_changes(landing: DataFrame, current: DataFrame, stage=_no_stage) -> DataFrame:
    """What loading the newest crimes polls would change: crimes added, removed or changing status.

    `stage` is that of `crime_snapshot`.
    """
    load = crime_snapshot(landing, current, stage)
    new = load.added.select("faction_id", "id", "status").distinct()
    teams = new.select("faction_id").distinct()
    old = current.join(teams, "faction_id", "left_semi").select("faction_id", "id", "status").distinct()
    o = old.groupBy("faction_id", "id").agg(F.array_sort(F.collect_set("status")).alias("o_set"), F.min("status").alias("old_status"))
    n = new.groupBy("faction_id", "id").agg(F.array_sort(F.collect_set("status")).alias("n_set"), F.min("status").alias("new_status"))
    x = o.join(n, ["faction_id", "id"], "full")
    kind = (
        F.when(F.col("o_set").isNull(), "added")
        .when(F.col("n_set").isNull(), "removed")
        .when(F.col("o_set") != F.col("n_set"), "status_changed")
    )
    return x.select("faction_id", "id", kind.alias("change_kind"), "old_status", "new_status").filter(F.col("change_kind").isNotNull())


def market_price_daily(landing: DataFrame) -> DataFrame:
    """Per market entry and UTC day: polls, closing, lowest and highest sell price."""
    rows = N.flatten_market_currency(L.good(landing.filter(F.col("endpoint") == "v2_world_currency")))
    return rows.groupBy("currency_id", "name", F.to_date("server_timestamp").alias("day")).agg(
        F.count_distinct("response_id").alias("polls"),
        F.max_by("sell_price", F.struct("server_timestamp", "sell_price")).alias("close_price"),
        F.min("sell_price").alias("low_price"),
        F.max("sell_price").alias("high_price"),
    )


def run_report(landing: DataFrame, loads: list[Load]) -> DataFrame:
    """One row per landed endpoint: kind, mode, responses, bad responses, rows loaded and rejected."""
    per = L.responses(landing).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("outcome") != "ok").alias("bad_responses")
    )
    added = None
    rejected = None
    for ld in loads:
        a = ld.added.groupBy("endpoint").agg(F.count(F.lit(1)).alias("rows_loaded"))
        r = ld.rejected.groupBy("endpoint").agg(F.count(F.lit(1)).alias("rows_rejected"))
        added = a if added is None else added.unionByName(a)
        rejected = r if rejected is None else rejected.unionByName(r)
    added = added.groupBy("endpoint").agg(F.sum("rows_loaded").alias("rows_loaded"))
    rejected = rejected.groupBy("endpoint").agg(F.sum("rows_rejected").alias("rows_rejected"))
    x = per.join(added, "endpoint", "left").join(rejected, "endpoint", "left")
    kind = route_kind(F.col("endpoint"))
    mode = F.when(kind.isin(REPLACE_KINDS), "replace").otherwise("append")
    loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long")
    return x.select(
        "endpoint",
        kind.alias("kind"),
        mode.alias("mode"),
        F.col("responses").cast("long").alias("responses"),
        F.col("bad_responses").cast("long").alias("bad_responses"),
        loaded.alias("rows_loaded"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
        ((F.col("bad_responses") == 0) & (loaded > 0)).alias("success"),
    )
