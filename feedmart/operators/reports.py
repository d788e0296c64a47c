"""The team reports over the loaded tables: earnings split, roster, readiness, item needs, overview.

Each report is a function from DataFrames to a DataFrame and is written for scale:

* aggregates are pre-reduced on narrow keys before any join (map-side partial aggregation);
* per-team top-k uses `row_number() <= k`, which Spark plans as a partial `WindowGroupLimit`
  before the shuffle, so a busy team never sends more than k rows per map task;
* lookups against the roster and the item catalog are plain equi-joins: adaptive execution
  broadcasts a side only when its measured size is under the broadcast threshold and falls back
  to a sort-merge join otherwise;
* rows whose join key is NULL (vacant slots, slots with no item) can never match, so they skip
  the join instead of piling into one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.text import plain_digits, round_half_away

# Default start of a member profile link; the member id is appended.
PROFILE_PREFIX = "https://example.test/profiles?id="
DIFFICULTIES = list(range(1, 11))


def left_join_nonnull(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], right_cols: list[str]) -> DataFrame:
    """`left LEFT JOIN right` on pairs of (left key, right key), spreading rows with a NULL key.

    Rows with a NULL key match nothing, yet would all hash into one partition.  They join by a
    number made from the whole row instead, and the second condition keeps that number from
    matching.  `right_cols` are the right-side columns to add (their names must not clash with the
    left side).
    """
    spread = F.xxhash64(*left.columns)
    r = right.select(*[F.col(rk).alias(f"_rk{i}") for i, (_, rk) in enumerate(on)], *right_cols)
    cond = F.lit(True)
    for i, (lk, _) in enumerate(on):
        cond = cond & (F.coalesce(left[lk], spread) == r[f"_rk{i}"]) & left[lk].isNotNull()
    return left.join(r, cond, "left").drop(*[f"_rk{i}" for i in range(len(on))])


# ----------------------------------------------------------------------------------------------
# crime earnings


def _shares(money: Column, ptype: Column, pct: Column) -> tuple[Column, Column]:
    """(team share, participant share) of one row's money, per the 'balance' payout rule."""
    m = money.cast("double")
    p = pct.cast("double") / 100.0
    is_balance = ptype == "balance"
    team = F.when(is_balance, round_half_away(m * (1.0 - p))).otherwise(F.lit(0.0))
    participants = F.when(is_balance, round_half_away(m * p)).otherwise(m)
    return team, participants


def paid_successful(crimes: DataFrame) -> DataFrame:
    return crimes.filter(
        (F.col("status") == "Successful") & F.col("rewards_payout_paid_at").isNotNull() & (F.col("rewards_money") > 0)
    )


def crime_earnings(crimes: DataFrame, per_crime: bool = False, limit: int = 100) -> DataFrame:
    """Per team, payout date and crime: money, team share and participant share, as digit text.

    By default money counts once per flattened (slot x reward item) row;
    `per_crime=True` counts each crime once.  Keeps the first `limit` groups per team by
    payout date, then crime id.
    """
    rows = paid_successful(crimes).select(
        "faction_id",
        F.to_date("rewards_payout_paid_at").alias("payout_date"),
        F.col("id").alias("crime_id"),
        F.col("name").alias("crime_name"),
        "rewards_money",
        "rewards_payout_type",
        "rewards_payout_percentage",
    )
    if per_crime:
        rows = rows.distinct()
    team, participants = _shares(F.col("rewards_money"), F.col("rewards_payout_type"), F.col("rewards_payout_percentage"))
    groups = rows.groupBy("faction_id", "payout_date", "crime_id", "crime_name").agg(
        F.sum("rewards_money").alias("total"),
        F.sum(team).alias("team"),
        F.sum(participants).alias("participants"),
    )
    w = Window.partitionBy("faction_id").orderBy("payout_date", "crime_id", "crime_name")
    top = groups.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit)
    return top.select(
        "faction_id",
        "payout_date",
        "crime_id",
        "crime_name",
        plain_digits(F.col("total")).alias("total_money"),
        plain_digits(F.col("team")).alias("faction_money"),
        plain_digits(F.col("participants")).alias("participant_money"),
    ).orderBy("faction_id", "payout_date", "crime_id", "crime_name")


# ----------------------------------------------------------------------------------------------
# crime roster


def crime_roster(crimes: DataFrame, members: DataFrame, items: DataFrame, prefix: str = PROFILE_PREFIX) -> DataFrame:
    """Every crime slot row with member name, required item name and a member profile link."""
    roster = members.select(F.col("faction_id").alias("m_faction_id"), F.col("id").alias("m_id"), F.col("name").alias("m_name"))
    catalog = items.select(F.col("id").alias("i_id"), F.col("name").alias("i_name"))
    x = left_join_nonnull(
        crimes, roster, [("faction_id", "m_faction_id"), ("slots_user_id", "m_id")], ["m_name"]
    )
    x = left_join_nonnull(x, catalog, [("slots_item_requirement_id", "i_id")], ["i_name"])
    return x.select(
        "faction_id",
        F.col("id").alias("crime_id"),
        F.col("name").alias("crime_name"),
        "difficulty",
        "status",
        F.col("created_at").alias("started_at"),
        F.col("planning_at").alias("planning_started"),
        "ready_at",
        "executed_at",
        F.col("expired_at").alias("expires_at"),
        F.col("slots_position").alias("position"),
        F.coalesce(F.col("m_name"), F.lit("Empty")).alias("member_name"),
        F.col("slots_user_id").alias("member_id"),
        F.col("slots_user_joined_at").alias("member_joined_at"),
        F.col("slots_user_progress").alias("member_progress"),
        F.col("slots_success_chance").alias("success_chance"),
        F.col("slots_crime_pass_rate").alias("pass_rate"),
        F.coalesce(F.col("i_name"), F.lit("None")).alias("required_item"),
        F.col("slots_item_requirement_id").alias("required_item_id"),
        F.col("slots_item_requirement_is_reusable").alias("item_is_reusable"),
        F.col("slots_item_requirement_is_available").alias("item_is_available"),
        F.col("rewards_money").alias("money_reward"),
        F.col("rewards_respect").alias("respect_reward"),
        F.col("rewards_items_id").alias("reward_item_id"),
        F.col("rewards_items_quantity").alias("reward_item_quantity"),
        F.col("rewards_payout_type").alias("payout_type"),
        F.col("rewards_payout_percentage").alias("payout_percentage"),
        F.col("rewards_payout_paid_by").alias("paid_by_id"),
        F.col("rewards_payout_paid_at").alias("paid_at"),
        F.concat(F.lit(prefix), F.col("slots_user_id").cast("string")).alias("member_profile"),
    ).orderBy("crime_id", "position")


# ----------------------------------------------------------------------------------------------
# member readiness


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole elapsed 24-hour days from `earlier` to `later`, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return (micros / F.lit(86_400_000_000)).cast("long")


def elapsed_hours(later: Column, earlier: Column) -> Column:
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return (micros / F.lit(3_600_000_000)).cast("long")


def day_boundaries(later: Column, earlier: Column) -> Column:
    """UTC calendar-day boundaries crossed from `earlier` to `later`."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("long")


def member_readiness(members: DataFrame, crimes: DataFrame, prefix: str = PROFILE_PREFIX, elapsed: bool = False) -> DataFrame:
    """Per roster row: recent successful crimes, inactivity, best pass rates and a recommended difficulty.

    Ages count UTC calendar-day boundaries by default, or whole elapsed days with `elapsed=True`.
    """
    age = elapsed_days if elapsed else day_boundaries
    done = crimes.filter((F.col("status") == "Successful") & F.col("slots_user_id").isNotNull()).select(
        "faction_id",
        F.col("slots_user_id").alias("member_id"),
        "id",
        "difficulty",
        "slots_crime_pass_rate",
        age(F.col("server_timestamp"), F.col("executed_at")).alias("age"),
    )
    recent = (
        done.groupBy("faction_id", "member_id", "id")
        .agg(F.max(F.col("age") <= 30).alias("in30"), F.max(F.col("age") <= 7).alias("in7"))
        .groupBy("faction_id", "member_id")
        .agg(F.count_if(F.col("in30")).alias("ocs_30d"), F.count_if(F.col("in7")).alias("ocs_7d"))
    )
    best = (
        done.groupBy("faction_id", "member_id", "difficulty")
        .agg(F.max("slots_crime_pass_rate").alias("rate"))
        .groupBy("faction_id", "member_id")
        .agg(
            F.max("difficulty").alias("top_difficulty"),
            F.max_by("rate", "difficulty").alias("top_rate"),
            *[F.max(F.when(F.col("difficulty") == k, F.col("rate"))).alias(f"d{k}") for k in DIFFICULTIES],
        )
    )
    stats = recent.join(best, ["faction_id", "member_id"], "full")
    roster = members.distinct().withColumnRenamed("id", "member_id")
    x = roster.join(stats, ["faction_id", "member_id"], "left")
    d = F.col("top_difficulty")
    recommended = F.when(d.isNull(), F.lit(1)).when(F.col("top_rate") >= 80, F.greatest(d, F.lit(1))).otherwise(
        F.greatest(d - 1, F.lit(1))
    )
    out = x.select(
        "faction_id",
        "member_id",
        "name",
        "level",
        "days_in_faction",
        "position",
        age(F.col("server_timestamp"), F.col("last_action_timestamp")).alias("days_inactive"),
        F.col("is_in_oc").alias("in_oc"),
        F.coalesce("ocs_30d", F.lit(0)).cast("long").alias("ocs_30d"),
        F.coalesce("ocs_7d", F.lit(0)).cast("long").alias("ocs_7d"),
        recommended.cast("long").alias("recommended_difficulty"),
        F.concat(F.lit(prefix), F.col("member_id").cast("string")).alias("profile_url"),
        *[F.col(f"d{k}").cast("long").alias(f"d{k}") for k in DIFFICULTIES],
    )
    return out.orderBy(
        F.desc("recommended_difficulty"), "in_oc", "ocs_7d", "ocs_30d", F.desc("level"),
        F.desc("days_in_faction"), "position", F.desc("days_inactive"), "name",
    )


# ----------------------------------------------------------------------------------------------
# item requirements


def item_requirements(crimes: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (team, difficulty, crime, position, item name, reusable) over slots and the catalog."""
    needs = crimes.select(
        "faction_id",
        "difficulty",
        F.col("name").alias("crime_name"),
        F.col("slots_position").alias("position"),
        "slots_item_requirement_id",
        F.col("slots_item_requirement_is_reusable").alias("reusable"),
    ).distinct()
    catalog = items.select(F.col("id").alias("i_id"), F.col("name").alias("item_needed"))
    x = left_join_nonnull(needs, catalog, [("slots_item_requirement_id", "i_id")], ["item_needed"])
    return (
        x.select("faction_id", "difficulty", "crime_name", "position", "item_needed", "reusable")
        .distinct()
        .orderBy("difficulty", "crime_name", "position")
    )


# ----------------------------------------------------------------------------------------------
# crime overview


def crime_overview(crimes: DataFrame) -> DataFrame:
    """Per team and crime name: weighted typical rewards, planning days and pay per position.

    The figures are those of joining each crime's rows to its un-deduplicated reward rows, which weights
    crime i by n_i * max(r_i, 1) (n_i rows, r_i rows with a reward).  The weights reproduce that
    join's figures without materialising it.
    """
    per_crime = crimes.groupBy("faction_id", "name", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("rewards_respect").isNotNull() | F.col("rewards_money").isNotNull(), 1)).alias("reward_rows"),
        F.max("rewards_respect").alias("top_respect"),
        F.max("rewards_money").alias("top_money"),
        F.max(elapsed_hours(F.col("ready_at"), F.col("planning_at"))).alias("h"),
        F.max("difficulty").alias("difficulty"),
    )
    w = (F.col("n") * F.greatest(F.col("reward_rows"), F.lit(1))).cast("double")

    def wmean(x: str) -> Column:
        num = F.sum(F.when(F.col(x).isNotNull(), w * F.col(x)))
        den = F.sum(F.when(F.col(x).isNotNull(), w))
        return num / den

    g = per_crime.groupBy("faction_id", "name").agg(
        F.max_by("difficulty", "id").alias("difficulty"),
        wmean("top_respect").alias("mean_respect"),
        wmean("top_money").alias("mean_reward"),
        wmean("h").alias("mean_hours"),
        F.max("n").alias("positions"),
    )
    avg_reward = round_half_away(F.col("mean_reward"))
    days = round_half_away(F.col("mean_hours") / 24.0)
    positions = F.col("positions").cast("double")
    per_position = F.when(positions != 0, avg_reward / positions)
    return g.select(
        "faction_id",
        "difficulty",
        "name",
        round_half_away(F.col("mean_respect")).alias("avg_respect"),
        days.alias("days"),
        F.col("positions").cast("long").alias("positions"),
        avg_reward.alias("avg_reward"),
        round_half_away(per_position).alias("pay_per_position"),
        F.when(days != 0, round_half_away(per_position / days)).alias("pay_per_position_per_day"),
    ).orderBy("difficulty", "name")
