"""Staffing against a plain greedy search, forecasts on held-out crimes, and checked table changes."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedmart.operators import forecast, staffing, table_changes
from feedmart.operators.reports import member_readiness
from feedmart.tables import read_table
from landing_builder import landing


def low_first(value):
    return (value is not None, value if value is not None else 0)


def greedy(crimes, members):
    """Every possible pair of a team in rank order, taken while slot and member are free."""
    slot_columns = ["faction_id", "difficulty", *staffing.SLOT_ORDER]
    slots = crimes.filter("status IN ('Recruiting', 'Planning') AND slots_position IS NOT NULL AND slots_user_id IS NULL")
    slots = [tuple(r) for r in slots.select(*slot_columns).distinct().collect()]
    busy = {(r.faction_id, r.id) for r in members.filter("is_in_oc").collect()}
    level = {(r.faction_id, r.member_id): r.recommended_difficulty for r in member_readiness(members, crimes).collect()}
    rates = defaultdict(lambda: None)
    for r in crimes.filter("status = 'Successful' AND slots_crime_pass_rate IS NOT NULL").collect():
        key = (r.faction_id, r.slots_user_id, r.difficulty)
        rates[key] = max(rates[key] or 0, r.slots_crime_pass_rate)
    pairs = []
    for slot in slots:
        for (team, member), best in level.items():
            if team == slot[0] and (team, member) not in busy and slot[1] <= best:
                rate = rates[team, member, slot[1]]
                order = (-slot[1], rate is None, -(rate or 0), *[low_first(v) for v in slot[2:]], member)
                pairs.append((order, slot, (team, member), rate))
    used, out = set(), set()
    for _, slot, member, rate in sorted(pairs, key=lambda p: p[0]):
        if slot not in used and member not in used:
            used |= {slot, member}
            out.add((*member, slot[2], slot[1], slot[3], slot[4], rate))
    return out


def test_slots_are_filled_as_a_greedy_search_fills_them(spark, sf001, odd):
    for folder in (sf001, odd):
        crimes, members = read_table(spark, folder, "crime_slots"), read_table(spark, folder, "faction_members")
        got = [tuple(r) for r in staffing.staff_open_slots(crimes, members).collect()]
        assert got and len(got) == len(set(got)) and set(got) == greedy(crimes, members)


def outcomes(crimes, predicted):
    real = crimes.groupBy("faction_id", "id").agg((F.max("status") == "Successful").alias("won"))
    return [(r.won, r.success_probability) for r in predicted.filter("holdout").join(real, ["faction_id", "id"]).collect()]


def test_forecast_is_no_worse_than_the_success_rate_and_learns_a_rule(spark, sf001):
    crimes = read_table(spark, sf001, "crime_slots")
    held = outcomes(crimes, forecast.predict_crime_success(crimes))
    rate = crimes.filter("status IN ('Successful', 'Failure')").select("faction_id", "id", "status").distinct().agg(
        F.avg((F.col("status") == "Successful").cast("double"))
    ).first()[0]
    loss = lambda ps: sum(-math.log(p if won else 1 - p) for won, p in ps) / len(ps)
    assert loss(held) <= 1.05 * loss([(won, rate) for won, _ in held])
    # outcomes rewritten for the test: a crime succeeds exactly when its mean pass rate is 70 or more
    slot = ["slots_position", "slots_user_id", "slots_item_requirement_id", "slots_success_chance", "slots_crime_pass_rate"]
    means = crimes.select("faction_id", "id", *slot).distinct().groupBy("faction_id", "id").agg(F.avg("slots_crime_pass_rate").alias("mean"))
    ruled = crimes.join(means, ["faction_id", "id"]).withColumn("status", F.when(
        F.col("status").isin("Successful", "Failure"), F.when(F.col("mean") >= 70, "Successful").otherwise("Failure")
    ).otherwise(F.col("status"))).drop("mean")
    held = outcomes(ruled, forecast.predict_crime_success(ruled))
    assert sum(won == (p >= 0.5) for won, p in held) >= 0.9 * len(held)


def test_forecast_without_examples_is_even(spark, sf001):
    crimes = read_table(spark, sf001, "crime_slots").filter("status = 'Planning'")
    got = forecast.predict_crime_success(crimes).agg(F.min("success_probability"), F.max("success_probability")).first()
    assert tuple(got) == (0.5, 0.5)


def test_new_columns_take_the_latest_hint(spark, sf001):
    def poll(response, hint):
        return (response, "v2_faction_5_crimes", response, {"crimes": [{"id": 1, "slots": [], "scope_hint": hint}]})

    hints = table_changes.scope_hints(landing(spark, [poll(1, {"cost": 3, "note": "old"}), poll(2, {"cost": "4.9", "note": 7}), poll(3, "none")]))
    crimes = read_table(spark, sf001, "crime_slots").limit(1).withColumn("faction_id", F.lit(5).cast("bigint")).withColumn("id", F.lit(1).cast("bigint"))
    row = table_changes.change_table(crimes, table_changes.SCOPE_HINTS, hints, ["faction_id", "id"]).first()
    assert (row.scope_hint_cost, row.scope_hint_note) == (4, None)
