"""The job that forgets people who asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators import erasure
from feedmart.operators.sinks import CheckFailed
from feedmart.operators.warehouse import Warehouse
from feedmart.session import scratch_dir
from feedmart.tables import read_table


def forget_members(spark: SparkSession, folder: str, ids: DataFrame, target: str | None = None) -> DataFrame:
    """Write copies of the folder's tables without the members in `ids`, check them, and report the rows changed.

    The folder itself stays as it is, so a failure leaves the old tables readable; put the copies in its place after the check.
    """
    warehouse = Warehouse(spark, target or scratch_dir(spark, "forget_members"))
    report = erasure.forget_members(warehouse, {name: read_table(spark, folder, name) for name in erasure.ERASE}, ids)
    left = {name: rows for name, rows in erasure.left_to_forget({n: warehouse.read(n) for n in erasure.ERASE}, ids).items() if rows}
    if left:
        raise CheckFailed(f"the copies at {warehouse.root} still name forgotten members: {left}")
    return report
