"""A rehearsal of the day on which the warehouse has to be rebuilt from its backup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.text import route_kind
from feedmart.operators import archive
from feedmart.operators import deliveries as D
from feedmart.operators import sinks as S
from feedmart.operators.warehouse import Warehouse
from feedmart.session import checkpointed, scratch_dir
from feedmart.tables import WAREHOUSE_SCHEMAS, read_table, schema_of

COUNTS = ["rows_expected", "rows_restored", "rows_missing", "rows_extra"]


def check_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint, whether the archive of the landing rebuilds the rows that the whole landing gives.

    The archive is written as `archive_landing` writes it, and restored from those files.  Snapshot tables should come
    back whole; histories lack the polls that the archive thins out.  All scratch tables are removed, also after an error.
    """
    landing = read_table(spark, folder, "api_responses")
    backup = f"{scratch_dir(spark, 'check_restore')}/responses"
    S.write_append(archive.archived_responses(landing, checkpointed(archive.polls_to_keep(landing))), backup)
    return compare_loads(landing, spark.read.schema(landing.schema).parquet(backup))


def compare_loads(landing: DataFrame, backup: DataFrame) -> DataFrame:
    """Load both into scratch tables that start empty, and compare what each endpoint contributed."""
    spark = landing.sparkSession
    scratch = [Warehouse(spark, scratch_dir(spark, name)) for name in ("expected", "restored")]
    empty = {name: spark.createDataFrame([], schema_of(name)) for name in WAREHOUSE_SCHEMAS}
    try:
        for warehouse, responses in zip(scratch, (landing, backup)):
            D.load(warehouse, responses, empty, transforms={})
        tables = [{r.table_name for r in w.read(D.LOADED).select("table_name").distinct().collect()} & set(w.tables()) for w in scratch]
        compared = []
        for name in sorted(tables[0] | tables[1]):
            held = [D.rows_by_endpoint(w, name) if name in found else None for w, found in zip(scratch, tables)]
            some = held[0] if held[0] is not None else held[1]
            compared.append(archive.compare_restored(*[some.limit(0) if rows is None else rows for rows in held]))
        endpoints = landing.select("endpoint").distinct().withColumn("kind", route_kind("endpoint")).filter("kind IS NOT NULL")
        if compared:
            endpoints = endpoints.join(reduce(DataFrame.unionByName, compared), "endpoint", "left")
        counts = [(F.coalesce(n, F.lit(0)) if compared else F.lit(0)).cast("bigint").alias(n) for n in COUNTS]
        return checkpointed(endpoints.select("endpoint", "kind", *counts).withColumn("restorable", F.expr("rows_missing = 0 AND rows_extra = 0")))
    finally:
        for warehouse in scratch:
            warehouse.remove()
