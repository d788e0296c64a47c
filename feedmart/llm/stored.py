"""Intermediate tables in the cluster's shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to a new folder under the shared checkpoint folder and read back."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
