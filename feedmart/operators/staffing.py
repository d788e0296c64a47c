"""Proposing free members for vacant crime slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.reports import member_readiness
from feedmart.session import checkpointed

SLOT_ORDER = ["id", "slots_position", "slots_item_requirement_id", "slots_success_chance", "slots_crime_pass_rate"]


def staff_open_slots(crimes: DataFrame, members: DataFrame) -> DataFrame:
    """Fill vacant slots greedily: hardest crimes first, best proven members first, each used once.

    Within one difficulty a member's rank depends on the member alone, so the n-th free member of a
    team takes its n-th slot.  That needs one join per difficulty and never lists the possible
    pairs.  Each difficulty's result is checkpointed, since the next one starts from who is left.
    """
    c = F.col
    open_slots = checkpointed(
        crimes.filter(c("status").isin("Recruiting", "Planning") & c("slots_position").isNotNull() & c("slots_user_id").isNull())
        .select("faction_id", "difficulty", *SLOT_ORDER)
        .distinct()
        .withColumn("n", F.row_number().over(Window.partitionBy("faction_id", "difficulty").orderBy(*SLOT_ORDER)))
    )
    idle = members.groupBy("faction_id", c("id").alias("member_id")).agg(F.max(F.coalesce("is_in_oc", F.lit(False))).alias("busy"))
    ready = member_readiness(members, crimes).select("faction_id", "member_id", "recommended_difficulty").distinct()
    free = checkpointed(idle.filter(~c("busy")).join(ready, ["faction_id", "member_id"]).drop("busy"))
    rates = checkpointed(
        crimes.filter((c("status") == "Successful") & c("slots_user_id").isNotNull())
        .groupBy("faction_id", c("slots_user_id").alias("member_id"), "difficulty")
        .agg(F.max("slots_crime_pass_rate").alias("pass_rate"))
    )
    # difficulties are a handful of levels
    levels = [r.difficulty for r in open_slots.select("difficulty").distinct().orderBy(F.desc("difficulty")).collect()]
    best_first = Window.partitionBy("faction_id").orderBy(F.desc_nulls_last("pass_rate"), "member_id")
    taken = None
    for level in levels:
        left = free if taken is None else free.join(taken, ["faction_id", "member_id"], "left_anti")
        proven = rates.filter(c("difficulty") == level).drop("difficulty")
        ranked = (
            left.filter(c("recommended_difficulty") >= level)
            .join(proven, ["faction_id", "member_id"], "left")
            .select("faction_id", "member_id", "pass_rate", F.row_number().over(best_first).alias("n"))
        )
        pairs = checkpointed(open_slots.filter(c("difficulty") == level).join(ranked, ["faction_id", "n"]).select(
            "faction_id", "member_id", c("id").alias("crime_id"), "difficulty", c("slots_position").alias("position"),
            c("slots_item_requirement_id").alias("item_requirement_id"), "pass_rate",
        ))
        taken = pairs if taken is None else taken.unionByName(pairs)
    if taken is None:
        none = F.lit(None).cast("bigint")
        return free.limit(0).select(
            "faction_id", "member_id", none.alias("crime_id"), none.alias("difficulty"), F.lit("").alias("position"),
            none.alias("item_requirement_id"), none.alias("pass_rate"),
        )
    return taken
