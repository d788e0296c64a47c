"""Money questions over the loaded tables: what moved a team's treasury, and which crimes pay off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.reports import _shares, left_join_nonnull, paid_successful


def treasury_reconciliation(funds: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per two consecutive treasury polls of a team: the money change, the crime income and the rest.

    A payout belongs to the interval that ends with the first poll at or after its payment.  Polls
    and payouts are sorted together by time, so each payout finds its poll without a range join.
    """
    c = F.col
    by_time = Window.partitionBy("faction_id").orderBy("to_at")
    polls = funds.groupBy("faction_id", c("server_timestamp").alias("to_at")).agg(F.max("money").alias("money_after"))
    polls = polls.select(
        "*", F.lag("to_at").over(by_time).alias("from_at"), F.lag("money_after").over(by_time).alias("money_before")
    )
    team_share, _ = _shares(c("rewards_money"), c("rewards_payout_type"), c("rewards_payout_percentage"))
    payouts = paid_successful(crimes).select(
        "faction_id", "id", "rewards_money", "rewards_payout_type", "rewards_payout_percentage", "rewards_payout_paid_at",
    ).distinct().select("faction_id", "id", c("rewards_payout_paid_at").alias("at"), team_share.cast("bigint").alias("share"))
    events = polls.withColumn("at", c("to_at")).unionByName(payouts, allowMissingColumns=True)
    # from the latest event back, a poll before the payouts of the same moment
    back = Window.partitionBy("faction_id").orderBy(F.desc("at"), c("to_at").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("to_at", F.last("to_at", ignorenulls=True).over(back))
    out = placed.groupBy("faction_id", "to_at").agg(
        F.max("from_at").alias("from_at"),
        F.max("money_before").alias("money_before"),
        F.max("money_after").alias("money_after"),
        F.count_distinct("id").alias("crimes_paid"),
        F.coalesce(F.sum("share"), F.lit(0)).cast("bigint").alias("crime_income"),
    ).filter(c("from_at").isNotNull() & c("to_at").isNotNull())
    change = c("money_after") - c("money_before")
    return out.select(
        "faction_id", "from_at", "to_at", "money_before", "money_after", change.alias("money_change"),
        "crimes_paid", "crime_income", (change - c("crime_income")).alias("unexplained"),
    )


def crime_profitability(crimes: DataFrame, items: DataFrame) -> DataFrame:
    """Per team, crime name and difficulty: average income of executed crimes less the items used up.

    Each row states up to three facts: its crime's money, a reward item, and a slot whose item is
    used up.  Repeated facts of a crime collapse in one aggregate, so the table is read once.
    """
    c = F.col
    crime = ["faction_id", "name", "difficulty", "id"]

    def fact(kind, item_id=None, quantity=None, slot=()):
        slots = {"slots_position": "string", "slots_user_id": "bigint", "slots_success_chance": "bigint", "slots_crime_pass_rate": "bigint"}
        return F.struct(
            F.lit(kind).alias("kind"),
            (c(item_id) if item_id else F.lit(None)).cast("bigint").alias("item_id"),
            (c(quantity) if quantity else F.lit(None)).cast("bigint").alias("quantity"),
            *[(c(s) if slot else F.lit(None)).cast(t).alias(s) for s, t in slots.items()],
        )

    rewarded = c("rewards_items_id").isNotNull() & c("rewards_items_quantity").isNotNull()
    used_up = c("slots_item_requirement_id").isNotNull() & ~F.coalesce("slots_item_requirement_is_reusable", F.lit(False))
    facts = F.array_compact(F.array(
        fact("money"),
        F.when(rewarded, fact("reward", "rewards_items_id", "rewards_items_quantity")),
        F.when(used_up, fact("used", "slots_item_requirement_id", slot=True)),
    ))
    stated = (
        crimes.filter(c("status").isin("Successful", "Failure"))
        .select(*crime, "rewards_money", F.explode(facts).alias("fact"))
        .groupBy(*crime, "fact")
        .agg(F.coalesce(F.max("rewards_money"), F.lit(0)).alias("money"))
        .select(*crime, "money", "fact.kind", "fact.item_id", "fact.quantity")
    )
    prices = items.groupBy(c("id").alias("priced_id")).agg(F.max("value_market_price").alias("price"))
    priced = left_join_nonnull(stated, prices, [("item_id", "priced_id")], ["price"])
    price = F.coalesce("price", F.lit(0))
    income = F.when(c("kind") == "money", c("money")).when(c("kind") == "reward", c("quantity") * price).otherwise(0)
    n = F.count_if(c("kind") == "money")
    return priced.groupBy("faction_id", "name", "difficulty").agg(
        n.alias("crimes"),
        (F.sum(income) / n).alias("avg_income"),
        (F.sum(F.when(c("kind") == "used", price).otherwise(0)) / n).alias("avg_item_cost"),
    ).withColumn("avg_profit", c("avg_income") - c("avg_item_cost"))
