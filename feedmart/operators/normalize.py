"""Flatten nested, loosely typed API payloads into the warehouse's flat typed tables.

Every function takes *good* responses (see `sources.landing.good`: one row per response with a
Variant `payload`) and returns typed rows.  A record is exploded with `inline`/`posexplode`, its
fields are read with `try_variant_get` and coerced by `functions.variant`; nested paths become
`_`-joined column names.  Records that a load rejects are not dropped silently: the
`*_rejects` functions return them with a reason, so accepted plus rejected equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import variant as V
from feedmart.functions.text import endpoint_is, round_cents_half_even, team_id
from feedmart.tables import column_names

RESPONSE_COLUMNS = ["response_id", "endpoint", "poll_id", "fetched_at", "page_no", "window_no"]


def explode_records(good: DataFrame, key: str, kind: str = "variant") -> DataFrame:
    """One row per record under `payload.<key>`: response columns, faction_id, pos, key, rec (of type `kind`)."""
    cols = [c for c in RESPONSE_COLUMNS if c in good.columns]
    return good.select(*cols, team_id(F.col("endpoint")).alias("faction_id"), F.inline(V.records("payload", key, kind)))


def _bad_number(v: Column, double: bool = False) -> Column:
    """The key is present but its value is null or not a number."""
    conv = V.as_double(v) if double else V.as_long(v)
    kind = V.vtype(v)
    plain = (kind == "BIGINT") | (kind.startswith("DECIMAL") if double else F.lit(False))  # nearly all values: no need to convert them
    return F.when(v.isNull() | plain, False).otherwise(conv.isNull())


def _text(v: Column, default: str | None) -> Column:
    t = V.as_text(v)
    return F.coalesce(t, F.lit(default)) if default is not None else t


def _flag(v: Column) -> Column:
    return F.coalesce(V.truthy(v), F.lit(False))


# ----------------------------------------------------------------------------------------------
# crimes


# Why a crime record is rejected, in order of precedence.
SLOT_REASONS = [
    "slot success_chance is null or not a number",
    "slot checkpoint_pass_rate is null or not a number",
    "slot user progress is null or not a number",
]


# What the checks read of a crime record.  Anything that is not an object where one is due reads as NULL.
CHECKED_CRIME = (
    "struct<id: variant, difficulty: variant, rewards: struct<items: array<struct<>>>, "
    "slots: array<struct<success_chance: variant, checkpoint_pass_rate: variant, user: struct<progress: variant>>>>"
)


def _slot_problem(s: Column) -> Column:
    """1-based index into SLOT_REASONS of a slot's first problem, 0 when the slot is fine.

    Entries of the slots list that are not objects are skipped, not checked.
    """
    return (
        F.when(s.isNull(), 0)
        .when(_bad_number(s["success_chance"]), 1)
        .when(_bad_number(s["checkpoint_pass_rate"]), 2)
        .when(_bad_number(s["user"]["progress"], double=True), 3)
        .otherwise(0)
    )


def _objects_or_none(arr: Column) -> Column:
    """What to explode for a list of slots or reward items.

    Its objects when it has any; an empty list when it holds only non-objects (so the entry
    yields no rows); a single NULL when the list is absent or empty (one row without it).
    """
    objs = F.filter(arr, lambda x: V.is_object(x))
    return (
        F.when(F.size(objs) > 0, objs)
        .when(F.size(arr) > 0, F.array().cast("array<variant>"))
        .otherwise(F.array(F.lit(None).cast("variant")))
    )


def _checked_reason(crime: Column) -> Column:
    # one pass over the slots: each slot's problem code, then the most important one
    worst = F.array_min(F.filter(F.transform(crime["slots"], _slot_problem), lambda c: c > 0))
    slot_reason = F.element_at(F.array(*[F.lit(r) for r in SLOT_REASONS]), worst)
    return (
        F.when(crime.isNull(), "record is not an object")
        .when(_bad_number(crime["id"]), "id is null or not a number")
        .when(_bad_number(crime["difficulty"]), "difficulty is null or not a number")
        .when(worst.isNotNull(), slot_reason)
    )


def _crime_reason(rec: Column) -> Column:
    return F.get(F.transform(F.array(F.try_variant_get(rec, "$", CHECKED_CRIME)), _checked_reason), F.lit(0))


def checked_crimes(good: DataFrame) -> DataFrame:
    """`crime_records` with `record_id` and `rows`, the number that `crime_rows` makes of a record, in place of the record.

    Only the fields that matter are read, which takes far less time than taking whole records out of a response.
    """
    def entries(objects: Column) -> Column:  # rows for a list: one if it is absent or empty, else one for each object
        return F.when(F.size(objects) > 0, F.size(F.filter(objects, lambda x: x.isNotNull()))).otherwise(1)

    rec = F.col("rec")
    rows = F.when(F.size(rec["slots"]) > 0, entries(rec["slots"]) * entries(rec["rewards"]["items"])).otherwise(1)
    return explode_records(good, "crimes", CHECKED_CRIME).withColumns({
        "reason": _checked_reason(rec), "record_id": rec["id"], "rows": rows,
    }).drop("rec")


def crime_records(good: DataFrame) -> DataFrame:
    """Crime records of good crimes responses, each with `reason` (NULL when accepted)."""
    return explode_records(good, "crimes").withColumn("reason", _crime_reason(F.col("rec")))


def extract(df: DataFrame, keep: list, fields: dict[str, Column]) -> DataFrame:
    """Project raw sub-values into their own columns before converting them.

    Converting reads each value several times (type test, cast); giving every sub-value its own
    column first keeps the generated code of the converting projection small enough for
    whole-stage code generation.
    """
    return df.select(*keep, *[c.alias(n) for n, c in fields.items()])


CRIME_PATHS = {
    "id": "$.id", "name": "$.name", "difficulty": "$.difficulty", "status": "$.status",
    "created_at": "$.created_at", "planning_at": "$.planning_at", "executed_at": "$.executed_at",
    "ready_at": "$.ready_at", "expired_at": "$.expired_at", "money": "$.rewards.money",
    "respect": "$.rewards.respect", "payout_type": "$.rewards.payout.type",
    "percentage": "$.rewards.payout.percentage", "paid_by": "$.rewards.payout.paid_by",
    "paid_at": "$.rewards.payout.paid_at",
}
SLOT_PATHS = {
    "position": "$.position", "item_id": "$.item_requirement.id",
    "reusable": "$.item_requirement.is_reusable", "available": "$.item_requirement.is_available",
    "user_id": "$.user.id", "joined": "$.user.joined_at", "progress": "$.user.progress",
    "chance": "$.success_chance", "rate": "$.checkpoint_pass_rate",
}
# Fields read as text directly; absent keys and JSON nulls both give NULL.
CRIME_TEXTS = ["name", "status", "payout_type", "position"]


def _raw_fields(v: str, paths: dict[str, str], prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}{c}": F.try_variant_get(F.col(v), path, "string") if c in CRIME_TEXTS else V.vget(v, path)
        for c, path in paths.items()
    }


def crime_rows(records: DataFrame) -> DataFrame:
    """Accepted crime records to one row per slot x reward item (see module docs).

    Each value is converted once: the crime's own fields and its short list of reward items before
    the slots are exploded, a slot's fields before the items are.
    """
    c = F.col
    acc = records.filter(c("reason").isNull())
    meta = ["response_id", "faction_id", "fetched_at"]
    slots = _objects_or_none(F.try_variant_get(c("rec"), "$.slots", "array<variant>"))
    items = _objects_or_none(F.try_variant_get(c("rec"), "$.rewards.items", "array<variant>"))
    crimes = extract(acc, meta, {"slots": slots, "items": items} | _raw_fields("rec", CRIME_PATHS, "r_")).select(
        "response_id",
        "faction_id",
        c("fetched_at").alias("server_timestamp"),
        F.coalesce(V.as_long("r_id"), F.lit(0)).alias("id"),
        F.coalesce(c("r_name"), F.lit("Unknown")).alias("name"),
        F.coalesce(V.as_long("r_difficulty"), F.lit(0)).alias("difficulty"),
        F.coalesce(c("r_status"), F.lit("Unknown")).alias("status"),
        F.coalesce(V.as_epoch("r_created_at"), c("fetched_at")).alias("created_at"),
        *[V.as_epoch(f"r_{t}").alias(t) for t in ["planning_at", "executed_at", "ready_at", "expired_at"]],
        V.as_long("r_money").alias("rewards_money"),
        V.as_long("r_respect").alias("rewards_respect"),
        F.coalesce(c("r_payout_type"), F.lit("")).alias("rewards_payout_type"),
        V.as_long("r_percentage").alias("rewards_payout_percentage"),
        V.as_long("r_paid_by").alias("rewards_payout_paid_by"),
        V.as_epoch("r_paid_at").alias("rewards_payout_paid_at"),
        "slots",
        F.transform("items", lambda i: F.struct(
            V.as_long(V.vget(i, "$.id")).alias("rewards_items_id"),
            V.as_long(V.vget(i, "$.quantity")).alias("rewards_items_quantity"),
        )).alias("items"),
    )
    crime_columns = [n for n in crimes.columns if n not in ("slots", "items")]
    per_slot = crimes.select(*crime_columns, "items", F.explode("slots").alias("slot"))
    has_slot = c("has_slot")
    no_item = F.slice("items", 1, 0)  # a crime without slots gives one row, whatever its items
    per_slot = extract(per_slot, [*crime_columns, "items", c("slot").isNotNull().alias("has_slot")], _raw_fields("slot", SLOT_PATHS, "s_")).select(
        *crime_columns,
        F.when(has_slot, c("items")).otherwise(no_item).alias("items"),
        has_slot,
        F.when(has_slot, F.coalesce(c("s_position"), F.lit(""))).alias("slots_position"),
        V.as_long("s_item_id").alias("slots_item_requirement_id"),
        _flag(c("s_reusable")).alias("slots_item_requirement_is_reusable"),
        _flag(c("s_available")).alias("slots_item_requirement_is_available"),
        V.as_long("s_user_id").alias("slots_user_id"),
        V.as_epoch("s_joined").alias("slots_user_joined_at"),
        F.when(has_slot, F.coalesce(V.as_double("s_progress"), F.lit(0.0))).alias("slots_user_progress"),
        F.when(has_slot, F.coalesce(V.as_long("s_chance"), F.lit(0))).alias("slots_success_chance"),
        F.when(has_slot, F.coalesce(V.as_long("s_rate"), F.lit(0))).alias("slots_crime_pass_rate"),
    )
    return per_slot.select("*", F.inline_outer("items")).filter(
        ~has_slot | (F.size("items") > 0)
    ).select("response_id", *column_names("crime_slots"))


def current_crimes(good: DataFrame) -> DataFrame:
    """Good responses of the current crimes endpoints (v2_faction_<team>_crimes)."""
    return good.filter(endpoint_is("v2_faction_", "_crimes"))


def flatten_crimes(good: DataFrame) -> DataFrame:
    """Crimes responses to flat rows, one per slot x reward item, with response_id."""
    return crime_rows(crime_records(current_crimes(good)))


def record_rejects(records: DataFrame, kind: str, id_path: str = "$.id") -> DataFrame:
    """Rejected records in the quarantine layout: response_id, kind, record_pos, record_id, reason."""
    from feedmart.sources.paging import strict_integer_id

    return records.filter(F.col("reason").isNotNull()).select(
        "response_id",
        F.lit(kind).alias("kind"),
        F.col("pos").cast("int").alias("record_pos"),
        strict_integer_id(V.vget("rec", id_path)).alias("record_id"),
        "reason",
    )


# ----------------------------------------------------------------------------------------------
# members


def _member_reason(rec: Column) -> Column:
    life = V.vget(rec, "$.life")
    last_action = V.vget(rec, "$.last_action")
    life_incomplete = F.coalesce(V.truthy(life), F.lit(False)) & (
        V.as_long(V.vget(life, "$.current")).isNull() | V.as_long(V.vget(life, "$.maximum")).isNull()
    )
    return (
        F.when(~V.is_object(rec), "record is not an object")
        .when(_bad_number(V.vget(rec, "$.id")), "id is null or not a number")
        .when(_bad_number(V.vget(rec, "$.level")), "level is null or not a number")
        .when(_bad_number(V.vget(rec, "$.days_in_faction")), "days_in_faction is null or not a number")
        .when(last_action.isNotNull() & ~V.is_object(last_action), "last_action is null or not an object")
        .when(life_incomplete, "life lacks current or maximum")
    )


def member_records(good: DataFrame) -> DataFrame:
    """Member records of good members responses, each with `reason` (NULL when accepted)."""
    members = good.filter(endpoint_is("v2_faction_", "_members"))
    return explode_records(members, "members").withColumn("reason", _member_reason(F.col("rec")))


MEMBER_PATHS = {
    "id": "$.id", "name": "$.name", "level": "$.level", "days_in_faction": "$.days_in_faction",
    "revive_setting": "$.revive_setting", "position": "$.position",
    "is_revivable": "$.is_revivable", "is_on_wall": "$.is_on_wall", "is_in_oc": "$.is_in_oc",
    "has_early_discharge": "$.has_early_discharge",
    "last_action_status": "$.last_action.status", "last_action_timestamp": "$.last_action.timestamp",
    "last_action_relative": "$.last_action.relative",
    "status_description": "$.status.description", "status_details": "$.status.details",
    "status_state": "$.status.state", "status_until": "$.status.until",
    "life_current": "$.life.current", "life_maximum": "$.life.maximum",
}


def member_rows(records: DataFrame, null_as_text: bool = False) -> DataFrame:
    """Accepted member records to one flat row each.

    With `null_as_text`, an explicit null text reads 'None', as in tables of older loads.
    """
    acc = records.filter(F.col("reason").isNull())
    raw = {f"m_{k}": V.vget("rec", p) for k, p in MEMBER_PATHS.items()}
    raw["life_ok"] = F.coalesce(V.truthy(V.vget("rec", "$.life")), F.lit(False))
    x = extract(acc, ["response_id", "faction_id", "fetched_at", "key"], raw)

    def text(name, default):
        v = F.col(f"m_{name}")
        t = _text(v, default)
        return (F.when(V.is_json_null(v), F.lit("None")).otherwise(t) if null_as_text else t).alias(name)

    def num(name):
        return F.coalesce(V.as_long(f"m_{name}"), F.lit(0)).alias(name)

    def flag(name):
        return _flag(F.col(f"m_{name}")).alias(name)

    return x.select(
        "response_id",
        "faction_id",
        F.col("fetched_at").alias("server_timestamp"),
        F.coalesce(V.as_long("m_id"), F.col("key").try_cast("bigint"), F.lit(0)).alias("id"),
        text("name", "Unknown"),
        num("level"),
        num("days_in_faction"),
        text("revive_setting", ""),
        text("position", ""),
        flag("is_revivable"),
        flag("is_on_wall"),
        flag("is_in_oc"),
        flag("has_early_discharge"),
        text("last_action_status", "Unknown"),
        F.coalesce(V.as_epoch("m_last_action_timestamp"), F.col("fetched_at")).alias("last_action_timestamp"),
        text("last_action_relative", ""),
        text("status_description", ""),
        text("status_details", ""),
        text("status_state", ""),
        text("status_until", ""),
        F.when(F.col("life_ok"), V.as_long("m_life_current")).alias("life_current"),
        F.when(F.col("life_ok"), V.as_long("m_life_maximum")).alias("life_maximum"),
    )


def flatten_members(good: DataFrame) -> DataFrame:
    return member_rows(member_records(good)).drop("response_id")


# ----------------------------------------------------------------------------------------------
# items


def item_records(good: DataFrame) -> DataFrame:
    items = good.filter(F.col("endpoint") == "v2_world_items")
    return explode_records(items, "items")


ITEM_TEXTS = ["name", "description", "effect", "requirement", "image", "type", "sub_type",
              "value_vendor_country", "value_vendor_name", "details_coverage_name", "details_category",
              "details_ammo_name"]
ITEM_FLAGS = ["is_masked", "is_tradable", "is_found_in_city"]
ITEM_DOUBLES = ["details_coverage_value", "details_stealth_level"]
ITEM_PATHS = {
    "id": "$.id", "name": "$.name", "description": "$.description", "effect": "$.effect",
    "requirement": "$.requirement", "image": "$.image", "type": "$.type", "sub_type": "$.sub_type",
    "is_masked": "$.is_masked", "is_tradable": "$.is_tradable", "is_found_in_city": "$.is_found_in_city",
    "value_vendor_country": "$.value.vendor_country", "value_vendor_name": "$.value.vendor_name",
    "value_buy_price": "$.value.buy_price", "value_sell_price": "$.value.sell_price",
    "value_market_price": "$.value.market_price", "circulation": "$.circulation",
    "details_coverage_name": "$.details.coverage_name", "details_coverage_value": "$.details.coverage_value",
    "details_category": "$.details.category", "details_stealth_level": "$.details.stealth_level",
    "details_base_stats_damage": "$.details.base_stats.damage",
    "details_base_stats_accuracy": "$.details.base_stats.accuracy",
    "details_base_stats_armor": "$.details.base_stats.armor",
    "details_ammo_id": "$.details.ammo.id", "details_ammo_name": "$.details.ammo.name",
    "details_ammo_magazine_rounds": "$.details.ammo.magazine_rounds",
    "details_ammo_rate_of_fire_minimum": "$.details.ammo.rate_of_fire_minimum",
    "details_ammo_rate_of_fire_maximum": "$.details.ammo.rate_of_fire_maximum",
    "details_mods": "$.details.mods",
}


def item_rows(records: DataFrame) -> DataFrame:
    """Catalog records to one row each; non-object records are skipped."""
    acc = records.filter(V.is_object(F.col("rec")))
    raw = {}
    for k, p in ITEM_PATHS.items():
        v = V.vget("rec", p)
        # a number field holding a list reads its first element
        raw[f"i_{k}"] = v if k in ITEM_TEXTS or k in ITEM_FLAGS else F.coalesce(V.vget(v, "$[0]"), v)
    x = extract(acc, ["response_id", "fetched_at"], raw)
    out = ["response_id", F.col("fetched_at").alias("server_timestamp")]
    for k in ITEM_PATHS:
        v = F.col(f"i_{k}")
        if k == "id":
            e = F.coalesce(V.as_long(v, text="integer"), F.lit(0))
        elif k in ITEM_TEXTS:
            e = _text(v, "")
        elif k in ITEM_FLAGS:
            e = _flag(v)
        elif k in ITEM_DOUBLES:
            # a text counts only if it is a whole number
            e = F.when(V.is_string(v), V.as_long(v, text="integer").cast("double")).otherwise(V.as_double(v))
        else:
            e = V.as_long(v, text="integer")
        out.append(e.alias(k))
    return x.select(*out)


def flatten_items(good: DataFrame) -> DataFrame:
    return item_rows(item_records(good)).drop("response_id")


# ----------------------------------------------------------------------------------------------
# team profile (basic) and team treasury (currency)


def flatten_faction_basic(good: DataFrame) -> DataFrame:
    """One row per team profile response that has a 'basic' object."""
    basic = good.filter(endpoint_is("v2_faction_", "_basic"))
    b = V.vget("payload", "$.basic")
    rows = basic.filter(V.is_object(b)).withColumn("b", b)

    def num(path):
        return F.coalesce(V.as_long(V.vget("b", path)), F.lit(0))

    def text(path):
        return _text(V.vget("b", path), "")

    return rows.select(
        "response_id",
        F.col("fetched_at").alias("server_timestamp"),
        num("$.id").alias("id"),
        text("$.name").alias("name"),
        text("$.tag").alias("tag"),
        text("$.tag_image").alias("tag_image"),
        num("$.leader_id").alias("leader_id"),
        num('$["co-leader_id"]').alias("co_leader_id"),
        num("$.respect").alias("respect"),
        num("$.days_old").alias("days_old"),
        num("$.capacity").alias("capacity"),
        num("$.members").alias("members"),
        _flag(V.vget("b", "$.is_enlisted")).alias("is_enlisted"),
        num("$.rank.level").alias("rank_level"),
        text("$.rank.name").alias("rank_name"),
        num("$.rank.division").alias("rank_division"),
        num("$.rank.position").alias("rank_position"),
        num("$.rank.wins").alias("rank_wins"),
        num("$.best_chain").alias("best_chain"),
    )


def basic_rejects(good: DataFrame) -> DataFrame:
    """Team profile responses without a 'basic' object."""
    basic = good.filter(endpoint_is("v2_faction_", "_basic"))
    return basic.filter(~V.is_object(V.vget("payload", "$.basic"))).select(
        "response_id", F.lit("basic").alias("kind"), F.lit(None).cast("int").alias("record_pos"),
        F.lit(None).cast("bigint").alias("record_id"), F.lit("payload has no basic object").alias("reason"),
    )


def _currency_value(v: Column) -> tuple[Column, Column]:
    """(value, ok) for a treasury number: 0 when absent, integer text or a number, else rejected."""
    val = F.when(v.isNull(), F.lit(0)).otherwise(V.as_long(v, text="integer"))
    return val, val.isNotNull()


def flatten_faction_currency(good: DataFrame) -> DataFrame:
    """One row of points and money per team treasury response; team id from the endpoint."""
    cur = _as_records(good.filter(endpoint_is("v2_faction_", "_currency")))
    points, p_ok = _currency_value(V.vget("payload", "$.points"))
    money, m_ok = _currency_value(V.vget("payload", "$.money"))
    return cur.filter(p_ok & m_ok).select(
        "response_id",
        F.col("fetched_at").alias("server_timestamp"),
        team_id(F.col("endpoint")).alias("faction_id"),
        points.alias("points"),
        money.alias("money"),
    )


# ----------------------------------------------------------------------------------------------
# market currency


def flatten_market_currency(good: DataFrame) -> DataFrame:
    """Price rows of market currency responses: one for points, one per named item."""
    cur = _as_records(good.filter(F.col("endpoint") == "v2_world_currency"))
    pts = V.vget("payload", "$.points")
    its = V.vget("payload", "$.items")
    usable = (pts.isNull() | V.is_object(pts)) & (its.isNull() | V.is_object(its))
    cur = cur.filter(usable)

    def price(v):
        # absent gives 0.0; a present value must convert
        return F.when(v.isNull(), F.lit(0.0)).otherwise(V.as_double(v))

    def stamp(v):
        return F.coalesce(V.as_epoch(v, text=True), F.col("fetched_at"))

    p_buy, p_sell = price(V.vget(pts, "$.buy")), price(V.vget(pts, "$.sell"))
    p_total = F.when(V.vget(pts, "$.total").isNull(), F.lit(0)).otherwise(V.as_long(V.vget(pts, "$.total"), text="integer"))
    points = cur.filter(F.coalesce(V.truthy(pts), F.lit(False))).select(
        "response_id",
        F.col("fetched_at").alias("server_timestamp"),
        F.lit(1).cast("bigint").alias("currency_id"),
        F.lit("Points").alias("name"),
        p_buy.alias("buy_price"),
        p_sell.alias("sell_price"),
        p_total.alias("circulation"),
        stamp(V.vget(pts, "$.timestamp")).alias("timestamp"),
    ).filter(F.col("buy_price").isNotNull() & F.col("sell_price").isNotNull() & F.col("circulation").isNotNull())
    entries = cur.select(
        "response_id", "fetched_at",
        F.explode(F.try_variant_get(its, "$", "map<string,variant>")).alias("k", "e"),
    )
    name = V.as_text(V.vget("e", "$.name"))
    items = entries.filter(F.coalesce(V.truthy(V.vget("e", "$.name")), F.lit(False))).select(
        "response_id",
        F.col("fetched_at").alias("server_timestamp"),
        F.col("k").try_cast("bigint").alias("currency_id"),
        name.alias("name"),
        F.lit(0.0).alias("buy_price"),
        price(V.vget("e", "$.value")).alias("sell_price"),
        F.lit(0).cast("bigint").alias("circulation"),
        stamp(V.vget("e", "$.timestamp")).alias("timestamp"),
    ).filter(F.col("currency_id").isNotNull() & F.col("sell_price").isNotNull())
    out = points.unionByName(items)
    return out.withColumn("buy_price", round_cents_half_even(F.col("buy_price"))).withColumn(
        "sell_price", round_cents_half_even(F.col("sell_price"))
    )


# ----------------------------------------------------------------------------------------------
# member profiles (users)

# Top-level profile keys the user flatten reads or writes; other scalars pass through.
USER_KEYS = [
    "player_id", "name", "level", "gender", "status", "faction", "job", "chain", "last_action",
    "inventory", "energy", "max_energy", "nerve", "max_nerve", "happy", "max_happy", "life",
    "max_life", "money", "points", "user_id", "status_state", "last_action_status", "company_id",
    "company_name", "faction_id", "faction_name", "max_chain", "server_timestamp",
    "inventory_items",
]

def _as_records(responses: DataFrame) -> DataFrame:
    """Each response's payload as the single record of that response.

    Reading the payload back out of a one-element `explode` keeps later filters on the record's
    fields above the explode, so they do not repeat the response classification once per field
    reference (which would overflow generated code).
    """
    cols = [c for c in responses.columns if c != "payload"]
    return responses.select(*cols, F.explode(F.array(F.col("payload"))).alias("payload"))


USER_NUMBERS = ["energy", "max_energy", "nerve", "max_nerve", "happy", "max_happy", "life", "max_life", "money", "points"]

INVENTORY_TYPE = "map<string,struct<name:string,quantity:bigint,equipped:boolean>>"


def _is_integer_type(v: Column) -> Column:
    return V.is_integer(v)


USER_PATHS = {
    "player_id": "$.player_id", "name": "$.name", "level": "$.level", "gender": "$.gender",
    "status": "$.status", "state": "$.status.state", "faction": "$.faction",
    "faction_id": "$.faction.faction_id", "faction_name": "$.faction.faction_name", "job": "$.job",
    "company_id": "$.job.company_id", "company_name": "$.job.company_name", "position": "$.job.position",
    "chain": "$.chain", "chain_current": "$.chain.current", "chain_maximum": "$.chain.maximum",
    "last_action": "$.last_action", "la_timestamp": "$.last_action.timestamp",
    "la_status": "$.last_action.status",
    **{k: f"$.{k}" for k in USER_NUMBERS},
}


def user_profiles(good: DataFrame) -> DataFrame:
    """Good member profile responses with their raw fields and `reason` (NULL when valid)."""
    users = _as_records(good.filter(endpoint_is("v1_user_")))
    raw = {f"u_{k}": V.vget("payload", p) for k, p in USER_PATHS.items()}
    raw["u_is_object"] = V.is_object("payload")
    x = extract(users, ["response_id", "endpoint", "fetched_at", "payload"], raw)
    c = F.col
    nested_bad = F.lit(None).cast("string")
    for k in ["last_action", "chain", "job", "faction", "status"]:
        v = c(f"u_{k}")
        nested_bad = F.when(v.isNotNull() & ~V.is_object(v), F.lit(f"{k} is not an object")).otherwise(nested_bad)
    level = c("u_level")
    ts = c("u_la_timestamp")
    ts_ok = V.is_number(ts) | (V.is_string(ts) & F.trim(V.as_string_only(ts)).rlike(r"^[+-]?[0-9]+$"))
    reason = (
        F.when(~c("u_is_object"), "profile is not an object")
        .when(~_is_integer_type(c("u_player_id")), "player_id is not an integer")
        .when(~V.is_string(c("u_name")), "name is not text")
        .when(level.isNotNull() & ~_is_integer_type(level), "level is not an integer")
        .when(nested_bad.isNotNull(), nested_bad)
        .when(ts.isNotNull() & ~ts_ok, "last_action timestamp is not an epoch")
    )
    return x.withColumn("reason", reason)


def user_rows(profiles: DataFrame) -> DataFrame:
    acc = profiles.filter(F.col("reason").isNull())
    c = F.col

    def num(k):
        return F.coalesce(V.as_long(f"u_{k}"), F.lit(0))

    def text(k):
        return _text(c(f"u_{k}"), "")

    secs = F.coalesce(V.as_double("u_la_timestamp"), F.lit(0.0))
    last_action = F.coalesce(F.when(secs != 0, V.epoch_to_timestamp(secs)), c("fetched_at"))
    inv = F.try_variant_get(c("payload"), "$.inventory.items", "map<string,variant>")
    inv_struct = F.transform_values(
        inv,
        lambda k, e: F.struct(
            _text(V.vget(e, "$.name"), "").alias("name"),
            F.coalesce(V.as_long(V.vget(e, "$.quantity")), F.lit(0)).alias("quantity"),
            _flag(V.vget(e, "$.equipped")).alias("equipped"),
        ),
    )
    inv_items = F.transform_keys(inv_struct, lambda k, e: F.concat(F.lit("item_"), k))
    inventory = F.when(F.size(inv) > 0, inv_items).cast(INVENTORY_TYPE)
    player = V.as_long("u_player_id", text=None)
    out = [
        "response_id",
        c("fetched_at").alias("server_timestamp"),
        player.alias("user_id"),
        player.alias("player_id"),
        text("name").alias("name"),
        num("level").alias("level"),
        text("gender").alias("gender"),
        text("state").alias("status"),
        text("state").alias("status_state"),
        last_action.alias("last_action"),
        text("la_status").alias("last_action_status"),
    ]
    for k in ["energy", "max_energy", "nerve", "max_nerve", "happy", "max_happy", "life", "max_life"]:
        out.append(num(k).alias(k))
    out += [
        num("chain_current").alias("chain"),
        num("chain_maximum").alias("max_chain"),
        num("money").alias("money"),
        num("points").alias("points"),
        text("position").alias("job"),
        num("company_id").alias("company_id"),
        text("company_name").alias("company_name"),
        num("faction_id").alias("faction_id"),
        text("faction_name").alias("faction_name"),
        inventory.alias("inventory_items"),
    ]
    return acc.select(*out)


def flatten_user(good: DataFrame) -> DataFrame:
    return user_rows(user_profiles(good))


def user_rejects(profiles: DataFrame) -> DataFrame:
    from feedmart.sources.paging import strict_integer_id

    return profiles.filter(F.col("reason").isNotNull()).select(
        "response_id", F.lit("user").alias("kind"), F.lit(None).cast("int").alias("record_pos"),
        strict_integer_id(F.col("u_player_id")).alias("record_id"), "reason",
    )


def passthrough_fields(profiles: DataFrame) -> DataFrame:
    """Unknown top-level scalar keys of valid profiles: (response_id, field, value, value_type)."""
    acc = profiles.filter(F.col("reason").isNull())
    entries = acc.select(
        "response_id", F.explode(F.try_variant_get(F.col("payload"), "$", "map<string,variant>")).alias("field", "v")
    )
    kind = V.json_kind(F.col("v"))
    return entries.filter(~F.col("field").isin(USER_KEYS) & kind.isin("number", "string", "boolean", "null")).select(
        "response_id",
        "field",
        F.when(kind == "null", F.lit("null")).otherwise(F.try_variant_get(F.col("v"), "$", "string")).alias("value"),
        kind.alias("value_type"),
    )


# ----------------------------------------------------------------------------------------------
# legacy crimes


def legacy_crime_entries(good: DataFrame) -> DataFrame:
    """Members of id-keyed old-format crimes payloads with `ok` (whether the member survives)."""
    legacy = good.filter(endpoint_is("v1_faction_", "_crimes"))
    crimes = F.try_variant_get(F.col("payload"), "$.crimes", "map<string,variant>")
    entries = legacy.select(
        "response_id", "endpoint", "fetched_at", team_id(F.col("endpoint")).alias("faction_id"),
        F.explode(crimes).alias("key", "rec"),
    )
    money = V.vget("rec", "$.rewards_money")
    money_val = F.when(money.isNull(), F.lit(0)).otherwise(V.as_long(money))
    key_id = F.when(F.trim("key").rlike(r"^[+-]?[0-9]+$"), F.trim("key").try_cast("bigint"))
    return entries.withColumn("money_val", money_val).withColumn("key_id", key_id).withColumn(
        "ok", V.is_object(F.col("rec")) & F.col("key_id").isNotNull() & F.col("money_val").isNotNull()
    )


def upgrade_legacy_crimes(good: DataFrame) -> DataFrame:
    """Old id-keyed crime records in the current crime columns, with participant summaries."""
    e = legacy_crime_entries(good).filter("ok")
    rec = F.col("rec")
    parts = F.try_variant_get(rec, "$.participants", "array<variant>")

    def epoch_or_null(path):
        return V.as_epoch(V.vget(rec, path))

    return e.select(
        "response_id",
        "faction_id",
        F.col("fetched_at").alias("server_timestamp"),
        F.col("key_id").alias("id"),
        _text(V.vget(rec, "$.crime_name"), "").alias("name"),
        F.lit(0).cast("bigint").alias("difficulty"),
        F.when(F.coalesce(V.truthy(V.vget(rec, "$.success")), F.lit(False)), "completed").otherwise("failed").alias("status"),
        epoch_or_null("$.time_started").alias("created_at"),
        epoch_or_null("$.time_completed").alias("executed_at"),
        F.col("money_val").alias("rewards_money"),
        F.lit(0).cast("bigint").alias("rewards_respect"),
        F.coalesce(F.size(parts), F.lit(0)).cast("bigint").alias("participant_count"),
        F.coalesce(F.array_join(F.transform(parts, lambda x: F.coalesce(V.as_text(x), F.lit("None"))), ","), F.lit("")).alias("participant_ids"),
    )


def legacy_failed_responses(good: DataFrame) -> DataFrame:
    """Old-format crimes responses none of whose records survive."""
    legacy = good.filter(endpoint_is("v1_faction_", "_crimes")).select("response_id", "endpoint")
    survivors = legacy_crime_entries(good).filter("ok").select("response_id").distinct()
    return legacy.join(survivors, "response_id", "left_anti")


def quarantine(good: DataFrame) -> DataFrame:
    """Every record the crimes, members and profile flattens reject, with its reason."""
    crimes = record_rejects(crime_records(current_crimes(good)), "crimes")
    members = record_rejects(member_records(good), "members")
    users = user_rejects(user_profiles(good))
    return crimes.unionByName(members).unionByName(users)


def member_status_changes(good: DataFrame) -> DataFrame:
    """Changes of a member's roster position or status state between consecutive roster polls.

    Every accepted roster record of every poll is an observation.  Per team, member and field the
    poll's value (the smallest if a poll lists the member twice) is compared with the value at
    the team's previous poll of that member; a row is emitted where they differ (NULLs equal).
    The window holds one member's polls of one field, a bounded group.
    """
    from pyspark.sql import Window

    rows = member_rows(member_records(good))
    pairs = F.array(
        F.struct(F.lit("position").alias("field"), F.col("position").alias("value")),
        F.struct(F.lit("status_state").alias("field"), F.col("status_state").alias("value")),
    )
    obs = (
        rows.select("faction_id", F.col("id").alias("member_id"), "server_timestamp", F.inline(pairs))
        .groupBy("faction_id", "member_id", "field", "server_timestamp")
        .agg(F.min("value").alias("value"))
    )
    w = Window.partitionBy("faction_id", "member_id", "field").orderBy("server_timestamp")
    prev = obs.withColumn("old_value", F.lag("value").over(w)).withColumn("seen_before", F.lag(F.lit(True)).over(w))
    return prev.filter(F.col("seen_before").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("value"))).select(
        "faction_id", "member_id", F.col("server_timestamp").alias("changed_at"), "field", "old_value",
        F.col("value").alias("new_value"),
    )
