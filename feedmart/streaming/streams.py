"""Structured Streaming over the landing folder: history appends, the crimes snapshot, finished crimes.

The landing arrives as files in any order, with re-delivered copies and late rows.  Each stream
keeps its progress in a checkpoint folder and is safe to stop and restart:

* history streams use `foreachBatch` and append only response ids the target table does not hold
  yet (the table is its own ledger), so a replayed micro-batch adds nothing;
* the crimes snapshot keeps what each response said and decides the teams of the batch anew from
  that, so pages of a poll may straddle batches;
* finished crimes are de-duplicated on (team, crime id) and written by the file sink, whose own log
  makes the output exactly-once.  Their ids can never be forgotten, so they are kept on the
  executors' disks (RocksDB) rather than in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.text import endpoint_is
from feedmart.operators import deliveries as D
from feedmart.operators import ingest as I
from feedmart.operators import normalize as N
from feedmart.operators import sinks as S
from feedmart.operators.warehouse import Warehouse
from feedmart.sources import landing as L
from feedmart.tables import LANDING_SCHEMA, column_names, schema_of

FINISHED = ["Successful", "Failure", "Expired"]


def landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """The landing folder `source` as a stream of responses (files matching `file_glob` only)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str, once: bool = True, interval: str | None = None):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once or not interval else w.trigger(processingTime=interval)
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def stream_history(spark: SparkSession, source: str, target: str, checkpoint: str, kind: str = "basic",
                   max_files_per_trigger: int | None = None, once: bool = True, interval: str | None = None,
                   file_glob: str | None = None):
    """Append each good team profile ('basic') or treasury ('currency') response to a history, once.

    The target keeps `response_id` and is partitioned by poll date; an error log sits beside it.
    """
    loader = I.faction_profile_history if kind == "basic" else I.faction_funds_history
    table = "faction_profiles" if kind == "basic" else "faction_funds"
    cols = column_names(table)
    empty = spark.createDataFrame([], schema_of(table))

    def batch(df: DataFrame, batch_id: int) -> None:
        load = loader(df, empty)
        rows = load.added.select(*cols, "response_id").withColumn("poll_date", F.to_date("server_timestamp"))
        S.append_once(rows, target, "response_id", ["poll_date"])
        S.append_once(load.errors, f"{target}_error_log", "response_id")

    return _run(landing_stream(spark, source, max_files_per_trigger, file_glob).writeStream.foreachBatch(batch), checkpoint, once, interval)


def stream_crime_snapshot(spark: SparkSession, source: str, initial: DataFrame, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, once: bool = True, interval: str | None = None,
                   file_glob: str | None = None):
    """Keep the crimes table at each team's newest complete poll as responses stream in.

    `target` is a warehouse with the table crime_slots.  A batch parses only its own responses; which poll a team
    shows follows from all responses loaded so far, so a poll that proves bad with a late page gives
    way to the poll before it, or to the team's rows in `initial`.  Only teams of the batch are written.
    """
    warehouse = Warehouse(spark, target)

    def batch(df: DataFrame, batch_id: int) -> None:
        warehouse.remove_replaced()  # by earlier batches, so that readers have the time of a batch to finish
        D.load(warehouse, df.filter(endpoint_is("v2_faction_", "_crimes")), {"crime_slots": initial}, transforms={})

    with warehouse.change() as change:
        D.start(change, {"crime_slots": initial})
    return _run(landing_stream(spark, source, max_files_per_trigger, file_glob).writeStream.foreachBatch(batch), checkpoint, once, interval)


def finished_crimes(stream: DataFrame) -> DataFrame:
    """Finished crime records of good current crimes responses, one row per (team, crime id)."""
    crimes = stream.filter(endpoint_is("v2_faction_", "_crimes"))
    good = L.classify(L.parse(crimes)).filter(F.col("outcome") == "ok")
    recs = N.crime_records(good).filter(F.col("reason").isNull())
    rows = N.crime_rows(recs)
    done = rows.filter(F.col("status").isin(FINISHED)).select(
        "faction_id", "id", "status", "executed_at", F.col("server_timestamp").alias("first_seen_at")
    )
    return done.dropDuplicates(["faction_id", "id"])


def stream_finished_crimes(spark: SparkSession, source: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, once: bool = True, interval: str | None = None,
                   file_glob: str | None = None):
    """Emit each finished crime once to a Parquet folder (file sink, exactly once)."""
    out = finished_crimes(landing_stream(spark, source, max_files_per_trigger, file_glob))
    with state_on_disk(spark):
        return _run(out.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint, once, interval)


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",  # a batch uploads its changes only
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB; others of the session keep their own setting."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
