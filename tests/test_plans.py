"""Physical plans: no Python UDFs or cartesian products, filters and pruning reach the scan."""

import pytest

from feedmart.plans import landing, reports
from feedmart.sources import landing as sources
from feedmart.tables import read_table

JOBS = [reports.crime_earnings, reports.crime_roster, reports.member_readiness, reports.item_requirements,
        reports.crime_overview, reports.open_slots, landing.flatten_crimes, landing.backfill_windows]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def formatted(spark, df):
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_earnings_filter_pushed_and_columns_pruned(spark, sf001):
    text = formatted(spark, reports.crime_earnings(spark, sf001))
    assert "EqualTo(status,Successful)" in text and "GreaterThan(rewards_money,0)" in text
    assert "ReadSchema: struct<faction_id:bigint,id:bigint,name:string,status:string,rewards_money:bigint," in text
    # the per-team top 100 is cut map-side, before the shuffle, as well as after it
    assert text.count("WindowGroupLimit (") >= 2


@pytest.mark.parametrize("view", [sources.split_errors, sources.scan_responses, sources.unwrap_envelope, sources.poll_times],
                         ids=lambda v: v.__name__)
def test_copies_are_dropped_without_shuffling_bodies(spark, sf001, view):
    text = formatted(spark, view(read_table(spark, sf001, "api_responses")))
    shuffles = [part for part in text.split("\n\n") if ") Exchange" in part]
    assert shuffles and not any("body#" in part or "doc#" in part for part in shuffles)


def test_flattening_many_files_shuffles_no_bodies(spark, sf001, tmp_path):
    landed = read_table(spark, sf001, "api_responses").filter("endpoint LIKE 'v2_faction_%'").limit(60).persist()
    copies = landed.unionByName(landed.limit(20)).repartition(2 * spark.sparkContext.defaultParallelism)
    copies.write.parquet(f"{tmp_path}/api_responses.parquet")
    many = read_table(spark, str(tmp_path), "api_responses")
    assert sources.distinct_responses(many).exceptAll(landed).isEmpty() and sources.distinct_responses(many).count() == 60
    loaded = landed.limit(30).select("response_id")
    assert sources.distinct_responses(many, loaded).count() == 30
    for job in (landing.flatten_crimes, landing.flatten_members, landing.flatten_faction_basic, landing.flatten_faction_currency):
        assert "Exchange" not in plan_text(job(spark, str(tmp_path))).replace("BroadcastExchange", "")
