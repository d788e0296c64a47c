"""Report figures on small made-up crime tables, worked by hand."""

import datetime as dt

from feedmart.operators import reports as R
from feedmart.tables import schema_of

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def crime_row(**kw):
    base = {f.name: None for f in schema_of("crime_slots").fields}
    base.update(faction_id=1, server_timestamp=T0, name="Job", difficulty=1, status="Successful", created_at=T0)
    base.update(kw)
    return base


def frame(spark, rows):
    schema = schema_of("crime_slots")
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def test_earnings_row_inflation_and_per_crime(spark):
    paid = dict(rewards_money=1000, rewards_payout_type="balance", rewards_payout_percentage=80, rewards_payout_paid_at=T0)
    rows = [crime_row(id=1, slots_position=f"P{i}", **paid) for i in range(3)]
    df = frame(spark, rows)
    r = R.crime_earnings(df).first()
    assert (r.total_money, r.faction_money, r.participant_money) == ("3000", "600", "2400")
    r = R.crime_earnings(df, per_crime=True).first()
    assert (r.total_money, r.faction_money, r.participant_money) == ("1000", "200", "800")


def test_earnings_rounding_in_doubles(spark):
    df = frame(spark, [crime_row(id=2, rewards_money=15, rewards_payout_type="balance", rewards_payout_percentage=90, rewards_payout_paid_at=T0)])
    r = R.crime_earnings(df).first()
    assert (r.faction_money, r.participant_money) == ("1", "14")


def test_earnings_keeps_first_100_per_team(spark):
    paid = dict(rewards_money=10, rewards_payout_type="wallet", rewards_payout_paid_at=T0)
    rows = [crime_row(id=i, faction_id=f, **paid) for f in (1, 2) for i in range(150)]
    out = R.crime_earnings(frame(spark, rows)).groupBy("faction_id").count().orderBy("faction_id").collect()
    assert [(r.faction_id, r["count"]) for r in out] == [(1, 100), (2, 100)]


def test_readiness_recommendation(spark):
    members = spark.createDataFrame(
        [(1, T0, m, f"m{m}", 10, 5, "", "", False, False, False, False, "Idle", T0, "", "", "", "", "", None, None) for m in (7, 8, 9)],
        schema_of("faction_members"),
    )
    ex = T0 - dt.timedelta(days=1)
    rows = [
        crime_row(id=1, slots_user_id=7, difficulty=2, slots_crime_pass_rate=95, executed_at=ex),
        crime_row(id=2, slots_user_id=7, difficulty=5, slots_crime_pass_rate=70, executed_at=ex),
        crime_row(id=3, slots_user_id=8, difficulty=2, slots_crime_pass_rate=95, executed_at=ex),
        crime_row(id=4, slots_user_id=8, difficulty=5, slots_crime_pass_rate=80, executed_at=ex),
    ]
    out = {r.member_id: r for r in R.member_readiness(members, frame(spark, rows)).collect()}
    assert out[7].recommended_difficulty == 4 and out[8].recommended_difficulty == 5
    assert out[9].recommended_difficulty == 1 and out[9].d2 is None and out[9].ocs_30d == 0
    assert out[7].ocs_7d == 2 and out[7].d5 == 70


def test_overview_weights_match_the_plain_join(spark):
    rows = [crime_row(id=1, rewards_money=100) for _ in range(2)] + [crime_row(id=2, rewards_money=200) for _ in range(3)]
    r = R.crime_overview(frame(spark, rows)).first()
    assert (r.avg_reward, r.positions, r.pay_per_position) == (169.0, 3, 56.0)


def test_roster_placeholders(spark):
    members = spark.createDataFrame(
        [(1, T0, 7, "Ann", 10, 5, "", "", False, False, False, False, "Idle", T0, "", "", "", "", "", None, None)],
        schema_of("faction_members"),
    )
    items = spark.createDataFrame([], schema_of("item_catalog"))
    rows = [crime_row(id=1, slots_position="A", slots_user_id=None), crime_row(id=1, slots_position="B", slots_user_id=99),
            crime_row(id=1, slots_position="C", slots_user_id=7, slots_item_requirement_id=5)]
    out = R.crime_roster(frame(spark, rows), members, items, prefix="p:").collect()
    assert [(r.position, r.member_name, r.member_profile, r.required_item) for r in out] == [
        ("A", "Empty", None, "None"), ("B", "Empty", "p:99", "None"), ("C", "Ann", "p:7", "None")
    ]
