"""Safe replace, write-if-empty, and streams that equal the batch loaders across restarts."""

import tempfile

from pyspark.sql import functions as F

from feedmart.operators import ingest as I
from feedmart.operators import sinks as S
from feedmart.streaming import streams as T
from feedmart.tables import column_names, read_table, schema_of


def test_empty_replace_keeps_old_rows(spark):
    root = tempfile.mkdtemp(prefix="replace-")
    S.write_replace(spark.range(3).toDF("x"), root)
    assert not S.write_replace(spark.range(0).toDF("x"), root)
    assert S.read_current(spark, root).count() == 3


def test_write_if_empty(spark):
    path = tempfile.mkdtemp(prefix="empty-") + "/t"
    assert S.write_if_empty(spark.range(2).toDF("x"), path)
    assert not S.write_if_empty(spark.range(5).toDF("x"), path)
    assert spark.read.parquet(path).count() == 2


def _split_landing(spark, folder, parts=4, src=None):
    """The landing written as several files, so a stream sees several micro-batches."""
    src = src or tempfile.mkdtemp(prefix="landing-")
    land = read_table(spark, folder, "api_responses")
    land.repartition(parts, "response_id").write.mode("append").parquet(src)
    return src


def test_history_stream_equals_batch_and_restart_adds_nothing(spark, sf001):
    src = _split_landing(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-")
    T.stream_history(spark, src, f"{work}/h", f"{work}/cp", "basic", max_files_per_trigger=1)
    T.stream_history(spark, src, f"{work}/h", f"{work}/cp", "basic", max_files_per_trigger=1)
    got = spark.read.parquet(f"{work}/h").select(*column_names("faction_profiles"))
    empty = spark.createDataFrame([], schema_of("faction_profiles"))
    want = I.faction_profile_history(read_table(spark, sf001, "api_responses"), empty).table
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_finished_crimes_stream_emits_each_crime_once(spark, sf001):
    src = _split_landing(spark, sf001)
    work = tempfile.mkdtemp(prefix="finished-")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    for _ in range(2):  # the second run starts from the checkpoint and sees every response again
        query = T.stream_finished_crimes(spark, src, f"{work}/out", f"{work}/cp", max_files_per_trigger=1)
        _split_landing(spark, sf001, 1, src)
    assert any("rocksdb" in key for key in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(setting) == before
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == out.select("faction_id", "id").distinct().count() > 0
    assert out.filter(~F.col("status").isin("Successful", "Failure", "Expired")).count() == 0


def test_funds_stream_equals_batch(spark, sf001):
    src = _split_landing(spark, sf001, parts=3)
    work = tempfile.mkdtemp(prefix="funds-")
    T.stream_history(spark, src, f"{work}/f", f"{work}/cp", "currency", max_files_per_trigger=1)
    got = spark.read.parquet(f"{work}/f").select(*column_names("faction_funds"))
    empty = spark.createDataFrame([], schema_of("faction_funds"))
    want = I.faction_funds_history(read_table(spark, sf001, "api_responses"), empty).table
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
