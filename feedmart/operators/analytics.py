"""Further team analytics over the loaded tables: outcomes, activity, item shortages, payouts.

Every figure that counts crimes first reduces the flattened slot x reward-item rows to the
narrow distinct key it needs, so a crime with many slots and reward items counts once and the
shuffle carries only that key.  Approximate figures use HyperLogLog++ and the Greenwald-Khanna
percentile sketch, both of which merge partial states map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.text import round_half_away
from feedmart.operators.reports import _shares, elapsed_hours, left_join_nonnull, paid_successful

FINISHED = ["Successful", "Failure"]
OPEN = ["Recruiting", "Planning"]


def crime_outcomes(crimes: DataFrame) -> DataFrame:
    """Per team, crime name and difficulty: distinct crimes per status and the success rate."""
    c = crimes.select("faction_id", "name", "difficulty", "id", "status").distinct()

    def n(cond):
        return F.count_distinct(F.when(cond, F.col("id")))

    g = c.groupBy("faction_id", "name", "difficulty").agg(
        F.count_distinct("id").alias("crimes"),
        n(F.col("status") == "Successful").alias("successful"),
        n(F.col("status") == "Failure").alias("failed"),
        n(F.col("status") == "Expired").alias("expired"),
        n(F.col("status").isin(OPEN)).alias("open_crimes"),
    )
    done = F.col("successful") + F.col("failed")
    return g.withColumn("success_rate", F.when(done > 0, F.col("successful") / done))


def member_monthly_activity(crimes: DataFrame, members: DataFrame) -> DataFrame:
    """Per team member and month: finished crimes, successes, mean pass rate, best difficulty won."""
    rows = crimes.filter(
        F.col("slots_user_id").isNotNull() & F.col("executed_at").isNotNull() & F.col("status").isin(FINISHED)
    ).select(
        "faction_id",
        F.col("slots_user_id").alias("member_id"),
        F.trunc(F.to_date("executed_at"), "month").alias("month"),
        "id", "status", "difficulty", "slots_position", "slots_crime_pass_rate",
    )
    crimes_g = rows.select("faction_id", "member_id", "month", "id", "status", "difficulty").distinct().groupBy(
        "faction_id", "member_id", "month"
    ).agg(
        F.count_distinct("id").alias("crimes"),
        F.count_distinct(F.when(F.col("status") == "Successful", F.col("id"))).alias("successes"),
        F.max(F.when(F.col("status") == "Successful", F.col("difficulty"))).alias("best_success_difficulty"),
    )
    rates = rows.select("faction_id", "member_id", "month", "id", "slots_position", "slots_crime_pass_rate").distinct().groupBy(
        "faction_id", "member_id", "month"
    ).agg(F.avg("slots_crime_pass_rate").alias("avg_pass_rate"))
    roster = members.select("faction_id", F.col("id").alias("member_id")).distinct().withColumn("on_roster", F.lit(True))
    x = crimes_g.join(rates, ["faction_id", "member_id", "month"], "left").join(roster, ["faction_id", "member_id"], "left")
    return x.select(
        "faction_id", "member_id", "month", "crimes", "successes", "avg_pass_rate", "best_success_difficulty",
        F.coalesce("on_roster", F.lit(False)).alias("on_roster"),
    )


def item_shortages(crimes: DataFrame, items: DataFrame) -> DataFrame:
    """Per team and required item: open slots still waiting for it, with an estimated cost."""
    slots = crimes.filter(
        F.col("status").isin(OPEN)
        & F.col("slots_item_requirement_id").isNotNull()
        & (F.col("slots_item_requirement_is_available") == F.lit(False))
    ).select("faction_id", "id", "slots_position", "slots_user_id", F.col("slots_item_requirement_id").alias("item_id")).distinct()
    g = slots.groupBy("faction_id", "item_id").agg(
        F.count(F.lit(1)).alias("slots"), F.count_distinct("id").alias("crimes")
    )
    # one catalog row per id: the one with the largest known price (a row with no price still names the item)
    catalog = catalog_prices(items).select(F.col("id").alias("c_id"), F.col("name").alias("item_name"), "market_price")
    x = g.join(catalog, g["item_id"] == catalog["c_id"], "left").drop("c_id")
    return x.select(
        "faction_id", "item_id", "item_name", "slots", "crimes", "market_price",
        (F.col("slots") * F.col("market_price")).alias("est_cost"),
    )


def departed_member_slots(crimes: DataFrame, members: DataFrame) -> DataFrame:
    """Crime participants no longer on their team's roster: crimes joined, last join time."""
    roster = members.select("faction_id", F.col("id").alias("member_id")).distinct()
    part = crimes.filter(F.col("slots_user_id").isNotNull()).select(
        "faction_id", F.col("slots_user_id").alias("member_id"), "id", "status", "slots_user_joined_at"
    )
    gone = part.join(roster, ["faction_id", "member_id"], "left_anti")
    g = gone.groupBy("faction_id", "member_id").agg(
        F.count_distinct("id").alias("crimes"),
        F.count_distinct(F.when(F.col("status") == "Successful", F.col("id"))).alias("successful"),
        F.max("slots_user_joined_at").alias("last_joined_at"),
    )
    listed = roster.select(F.col("member_id").alias("o_member"), F.col("faction_id").alias("o_faction"))
    elsewhere = (
        g.select("faction_id", "member_id")
        .join(listed, (F.col("member_id") == F.col("o_member")) & (F.col("faction_id") != F.col("o_faction")), "left_semi")
        .withColumn("listed_elsewhere", F.lit(True))
    )
    return g.join(elsewhere, ["faction_id", "member_id"], "left").withColumn(
        "listed_elsewhere", F.coalesce("listed_elsewhere", F.lit(False))
    )


def payouts_by_payer(crimes: DataFrame) -> DataFrame:
    """Per team, payer and month: paid successful crimes and their money split, each crime once."""
    paid = crimes.filter(
        (F.col("status") == "Successful")
        & F.col("rewards_payout_paid_at").isNotNull()
        & F.col("rewards_payout_paid_by").isNotNull()
    ).select(
        "faction_id", "id", "rewards_money", "rewards_payout_type", "rewards_payout_percentage",
        "rewards_payout_paid_by", "rewards_payout_paid_at",
    ).distinct()
    team, participants = _shares(F.col("rewards_money"), F.col("rewards_payout_type"), F.col("rewards_payout_percentage"))
    return paid.groupBy(
        "faction_id",
        F.col("rewards_payout_paid_by").alias("paid_by"),
        F.trunc(F.to_date("rewards_payout_paid_at"), "month").alias("month"),
    ).agg(
        F.count_distinct("id").alias("crimes"),
        F.sum("rewards_money").alias("money"),
        F.sum(participants).cast("long").alias("participant_money"),
        F.sum(team).cast("long").alias("faction_money"),
    )


def members_on_two_teams(members: DataFrame) -> DataFrame:
    """Members listed by two or more teams: the teams, the latest team and the names used."""
    m = members.select(F.col("id").alias("member_id"), "faction_id", "server_timestamp", "name")
    g = m.groupBy("member_id").agg(
        F.array_sort(F.collect_set("faction_id")).alias("teams"),
        F.max_by("faction_id", F.struct("server_timestamp", "faction_id")).alias("latest_team"),
        F.array_sort(F.collect_set("name")).alias("names"),
    )
    return g.filter(F.size("teams") >= 2)


def team_crime_daily(crimes: DataFrame) -> DataFrame:
    """Per team and day: crimes started and executed, successes, money and respect, each crime once."""
    c = crimes.select("faction_id", "id", "status", "created_at", "executed_at", "rewards_money", "rewards_respect").distinct()
    started = c.filter(F.col("created_at").isNotNull()).select(
        "faction_id", F.to_date("created_at").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("e"),
        F.lit(0).alias("ok"), F.lit(None).cast("long").alias("m"), F.lit(None).cast("long").alias("r"),
    )
    success = F.col("status") == "Successful"
    executed = c.filter(F.col("executed_at").isNotNull()).select(
        "faction_id", F.to_date("executed_at").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e"),
        F.when(success, 1).otherwise(0).alias("ok"),
        F.when(success, F.col("rewards_money")).alias("m"), F.when(success, F.col("rewards_respect")).alias("r"),
    )
    return started.unionByName(executed).groupBy("faction_id", "day").agg(
        F.sum("s").cast("long").alias("started"),
        F.sum("e").cast("long").alias("executed"),
        F.sum("ok").cast("long").alias("successes"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("money"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("respect"),
    )


def open_slots(crimes: DataFrame) -> DataFrame:
    """Per team, recruiting or planning crimes with vacant slots and the positions to fill."""
    open_c = crimes.filter(F.col("status").isin(OPEN))
    slots = open_c.filter(F.col("slots_position").isNotNull()).select(
        "faction_id", "id", "slots_position", "slots_user_id", "slots_item_requirement_id",
        "slots_success_chance", "slots_crime_pass_rate",
    ).distinct()
    g = slots.groupBy("faction_id", "id").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count(F.when(F.col("slots_user_id").isNull(), 1)).alias("vacant"),
        F.array_sort(F.collect_list(F.when(F.col("slots_user_id").isNull(), F.col("slots_position")))).alias("vacant_positions"),
    ).filter(F.col("vacant") > 0)
    info = open_c.groupBy("faction_id", "id").agg(
        F.min("name").alias("name"), F.max("difficulty").alias("difficulty"), F.min("status").alias("status"),
        F.max("ready_at").alias("ready_at"),
    )
    return g.join(info, ["faction_id", "id"]).select(
        "faction_id", "id", "name", "difficulty", "status", "ready_at",
        F.col("slots").cast("long").alias("slots"), F.col("vacant").cast("long").alias("vacant"), "vacant_positions",
    )


# ----------------------------------------------------------------------------------------------
# approximate figures


def approx_participants_daily(crimes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per team and execution day: an estimate of distinct participants (HyperLogLog++)."""
    rows = crimes.filter(
        (F.col("status") == "Successful") & F.col("executed_at").isNotNull() & F.col("slots_user_id").isNotNull()
    )
    return rows.groupBy("faction_id", F.to_date("executed_at").alias("day")).agg(
        F.approx_count_distinct("slots_user_id", rsd).alias("participants")
    )


def approx_pass_rate_quantiles(crimes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per difficulty: exact count and approximate 10th, 50th and 90th percentile pass rates."""
    rows = crimes.filter(F.col("status").isin(FINISHED) & F.col("slots_crime_pass_rate").isNotNull())
    q = F.percentile_approx("slots_crime_pass_rate", [0.1, 0.5, 0.9], accuracy)
    g = rows.groupBy("difficulty").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "difficulty", "n",
        F.col("q")[0].cast("long").alias("p10"), F.col("q")[1].cast("long").alias("p50"), F.col("q")[2].cast("long").alias("p90"),
    )


def approx_crimes_per_item(crimes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per required item: estimated distinct crimes (team, id) and distinct teams needing it."""
    rows = crimes.filter(F.col("slots_item_requirement_id").isNotNull())
    return rows.groupBy(F.col("slots_item_requirement_id").alias("item_id")).agg(
        F.approx_count_distinct(F.struct("faction_id", "id"), rsd).alias("crimes"),
        F.approx_count_distinct("faction_id", rsd).alias("teams"),
    )


# ----------------------------------------------------------------------------------------------
# team profile and treasury histories


def history_dedup(profiles: DataFrame) -> DataFrame:
    """Distinct full rows of the profile history, ordered by team then poll time."""
    return profiles.distinct().orderBy("id", "server_timestamp")


def latest_faction_profile(profiles: DataFrame) -> DataFrame:
    """Each team's most recent profile row (ties: larger respect, then members, then name)."""
    order = F.struct("server_timestamp", "respect", "members", "name")
    cols = profiles.columns
    g = profiles.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return g.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def faction_daily_summary(profiles: DataFrame, funds: DataFrame) -> DataFrame:
    """Per team and UTC day: closing respect and members, respect gained, closing treasury."""
    p = profiles.select("id", "server_timestamp", "respect", "members").distinct()
    p = p.groupBy(F.col("id").alias("faction_id"), F.to_date("server_timestamp").alias("day")).agg(
        F.count_distinct("server_timestamp").alias("polls"),
        F.max_by(F.struct("respect", "members"), F.struct("server_timestamp", "respect")).alias("close"),
        F.min_by("respect", F.struct("server_timestamp", (-F.col("respect")).alias("neg"))).alias("open_respect"),
    ).select(
        "faction_id", "day", "polls",
        F.col("close.respect").alias("respect_close"),
        (F.col("close.respect") - F.col("open_respect")).alias("respect_gain"),
        F.col("close.members").alias("members_close"),
    )
    f = funds.select("faction_id", "server_timestamp", "money", "points").distinct()
    f = f.groupBy("faction_id", F.to_date("server_timestamp").alias("day")).agg(
        F.max_by(F.struct("money", "points"), F.struct("server_timestamp", "money", "points")).alias("c")
    ).select("faction_id", "day", F.col("c.money").alias("money_close"), F.col("c.points").alias("points_close"))
    x = p.join(f, ["faction_id", "day"], "full")
    return x.select(
        "faction_id", "day", F.coalesce("polls", F.lit(0)).cast("long").alias("polls"),
        "respect_close", "respect_gain", "members_close", "money_close", "points_close",
    )


def poll_gaps(profiles: DataFrame, max_hours: int = 18, cadence_hours: int = 12) -> DataFrame:
    """Consecutive profile polls of a team more than `max_hours` apart, with polls missed."""
    t = profiles.select(F.col("id").alias("faction_id"), "server_timestamp").distinct()
    w = Window.partitionBy("faction_id").orderBy("server_timestamp")
    pairs = t.withColumn("gap_end", F.lead("server_timestamp").over(w)).filter(F.col("gap_end").isNotNull())
    hours = elapsed_hours(F.col("gap_end"), F.col("server_timestamp"))
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("server_timestamp")
    return pairs.filter(gap_micros > F.lit(max_hours * 3_600_000_000)).select(
        "faction_id",
        F.col("server_timestamp").alias("gap_start"),
        "gap_end",
        hours.alias("hours"),
        (round_half_away(hours / F.lit(float(cadence_hours))) - 1).cast("long").alias("missed"),
    )


def freshness_check(crimes: DataFrame, as_of=None, limit: int = 5) -> DataFrame:
    """The newest `limit` crimes rows stamped within the hour up to `as_of` (default: newest stamp).

    The default bound is a scalar subquery over the same table, so no value passes through the
    driver.
    """
    if as_of is None:
        bound = crimes.agg(F.max("server_timestamp")).scalar()
    else:
        bound = F.lit(as_of).cast("timestamp")
    x = crimes.filter(
        (F.col("server_timestamp") > bound - F.expr("INTERVAL 1 HOUR")) & (F.col("server_timestamp") <= bound)
    )
    return x.orderBy(F.desc("server_timestamp")).limit(limit).select("faction_id", "server_timestamp", "id", "name", "status")


def team_payout_shares(crimes: DataFrame) -> DataFrame:
    """Per team, member and payout month: paid crimes joined and the member's estimated income.

    A paid successful crime's participant share (the 'balance' rule of the earnings report, each
    crime counted once) is split evenly over the distinct members who filled its slots.
    """
    paid = paid_successful(crimes)
    per_crime = paid.select(
        "faction_id", "id", "rewards_money", "rewards_payout_type", "rewards_payout_percentage",
        F.trunc(F.to_date("rewards_payout_paid_at"), "month").alias("month"),
    ).distinct()
    _, participants = _shares(F.col("rewards_money"), F.col("rewards_payout_type"), F.col("rewards_payout_percentage"))
    shares = per_crime.groupBy("faction_id", "id", "month").agg(F.sum(participants).alias("share"))
    members = paid.filter(F.col("slots_user_id").isNotNull()).select(
        "faction_id", "id", F.col("slots_user_id").alias("member_id")
    ).distinct()
    crew = members.groupBy("faction_id", "id").agg(F.count(F.lit(1)).alias("crew"))
    per_member = members.join(crew, ["faction_id", "id"]).join(shares, ["faction_id", "id"])
    return per_member.groupBy("faction_id", "member_id", "month").agg(
        F.count_distinct("id").alias("crimes"),
        F.sum(F.col("share") / F.col("crew")).alias("est_income"),
    )


def catalog_prices(items: DataFrame) -> DataFrame:
    """One (id, name, market price) per catalog id: the row with the largest known price."""
    order = F.struct(F.col("value_market_price").isNotNull(), F.col("value_market_price"), F.col("name"))
    best = items.groupBy("id").agg(F.max_by(F.struct("name", "value_market_price"), order).alias("c"))
    return best.select("id", F.col("c.name").alias("name"), F.col("c.value_market_price").alias("market_price"))


def item_reward_value(crimes: DataFrame, items: DataFrame) -> DataFrame:
    """Per team and month of execution: reward items received by successful crimes and their value.

    Reward items repeat on every slot row of a crime, so each crime's (item, quantity) pairs are
    taken once.  Value uses the catalog's market price; items without a price are counted apart.
    """
    rewards = crimes.filter(
        (F.col("status") == "Successful") & F.col("executed_at").isNotNull() & F.col("rewards_items_id").isNotNull()
    ).select(
        "faction_id", "id", F.trunc(F.to_date("executed_at"), "month").alias("month"),
        F.col("rewards_items_id").alias("item_id"), F.col("rewards_items_quantity").alias("quantity"),
    ).distinct()
    prices = catalog_prices(items).select(F.col("id").alias("item_id"), "market_price")
    x = rewards.join(prices, "item_id", "left")
    priced = F.col("market_price").isNotNull()
    return x.groupBy("faction_id", "month").agg(
        F.count_distinct("id").alias("crimes"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("items"),
        F.sum(F.when(priced, F.col("quantity") * F.col("market_price"))).cast("long").alias("value"),
        F.coalesce(F.sum(F.when(~priced, F.col("quantity"))), F.lit(0)).cast("long").alias("unpriced_items"),
    )
