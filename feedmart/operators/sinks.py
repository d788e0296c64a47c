"""Writing tables: append, safe replace, write-if-empty, checked append, and table management.

Parquet has no transactions, and a failed `overwrite` leaves a folder empty.  A replaced table is
therefore written to a new version folder and becomes current only when a new pointer file naming
it is created.  Pointer names sort by creation time and readers take the newest, so making a
version current is one atomic file creation (no rename, which object stores cannot do
atomically); readers always see a complete version, old or new.  Files are handled through
Hadoop's FileSystem API so the same code works on HDFS or object stores.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = "_version-"
IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
MAX_DESCRIPTION = 1024


class CheckFailed(RuntimeError):
    """A batch failed its pre-write check; nothing was written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it already exists)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def _new_pointer_name() -> str:
    """A pointer file name that sorts after every earlier one."""
    return f"{POINTER}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the table's current version, or None when the table was never written."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    pointers = [str(st.getPath().getName()) for st in fs.listStatus(p)]
    pointers = sorted(n for n in pointers if n.startswith(POINTER))
    if not pointers:
        return None
    name = _read_text(spark, f"{root}/{pointers[-1]}")
    return f"{root}/{name}" if name else None


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The table's current version (an empty frame of `schema` when it has none)."""
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no table at {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_replace(df: DataFrame, root: str, partition_by: list[str] | None = None, refuse_empty: bool = True) -> bool:
    """Replace a table with `df`: write a new version, then swap the pointer.

    An empty batch never replaces the table (returns False).  If the write fails the pointer
    still names the old, complete version.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{version}")
    if refuse_empty and spark.read.schema(df.schema).parquet(f"{root}/{version}").isEmpty():
        return False
    _write_text(spark, f"{root}/{_new_pointer_name()}", version)
    return True


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append a batch (no de-duplication); partitioned output adds files only to its partitions.

    A partitioned write is clustered with the REBALANCE hint first, so each partition value is
    written by few tasks (few files) while adaptive execution still splits an oversized one.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_once(df: DataFrame, path: str, key: str = "response_id", partition_by: list[str] | None = None) -> int:
    """Append the rows whose `key` the table at `path` does not hold yet; returns rows added.

    The table itself is the ledger of loaded keys, so a re-run or a replayed batch adds nothing.
    """
    spark = df.sparkSession
    if _exists(spark, path):
        loaded = spark.read.parquet(path)
        if partition_by:
            # copies of a row share its partition values, so only the batch's partitions can
            # hold its keys; the semi-join lets dynamic partition pruning skip the others
            loaded = loaded.join(df.select(*partition_by).distinct(), partition_by, "left_semi")
        df = df.join(loaded.select(key).distinct(), key, "left_anti")
    staged = df.cache()
    try:
        n = staged.count()
        if n:
            write_append(staged, path, partition_by)
        return n
    finally:
        staged.unpersist()


def write_if_empty(batch: DataFrame, path: str) -> bool:
    """Write `batch` only when the table at `path` is missing or empty; True when written."""
    spark = batch.sparkSession
    if _exists(spark, path) and not spark.read.parquet(path).isEmpty():
        return False
    if batch.isEmpty():
        return False
    write_append(batch, path)
    return True


def write_checked(batch: DataFrame, violations: DataFrame, path: str) -> int:
    """Append `batch` only when `violations` is empty; create the table from the batch's schema.

    The append goes through Spark's commit protocol: task retries are built in and a failed job
    commits no files.  Raises CheckFailed with the violation count otherwise.
    """
    bad = violations.count()
    if bad:
        raise CheckFailed(f"type check failed with {bad} violations; nothing written")
    write_append(batch.select(*[F.col(f.name) for f in batch.schema.fields]), path)
    return 0


# ----------------------------------------------------------------------------------------------
# table management


_TYPES = {"STRING": "string", "INTEGER": "bigint", "INT64": "bigint", "FLOAT": "double", "FLOAT64": "double",
          "BOOLEAN": "boolean", "BOOL": "boolean", "TIMESTAMP": "timestamp", "DATETIME": "timestamp_ntz",
          "DATE": "date", "BYTES": "binary", "NUMERIC": "decimal(38,9)", "BIGNUMERIC": "decimal(38,9)",
          "TIME": "string", "GEOGRAPHY": "string"}


def field_list_schema(fields: list[dict]) -> T.StructType:
    """A schema from field dicts {name, type='STRING', mode='NULLABLE', description=''}.

    Names must be identifiers and descriptions at most 1,024 characters; REPEATED gives an array.
    """
    out = []
    for f in fields:
        name = f["name"]
        if not IDENTIFIER.match(name):
            raise ValueError(f"invalid field name: {name!r}")
        desc = f.get("description", "") or ""
        if len(desc) > MAX_DESCRIPTION:
            raise ValueError(f"description of {name} is longer than {MAX_DESCRIPTION} characters")
        t = T._parse_datatype_string(_TYPES[f.get("type", "STRING").upper()])
        mode = f.get("mode", "NULLABLE").upper()
        if mode == "REPEATED":
            t = T.ArrayType(t, containsNull=False)
        out.append(T.StructField(name, t, mode != "REQUIRED", metadata={"description": desc, "mode": mode}))
    return T.StructType(out)


class TableManager:
    """Create, inspect and drop tables in the session catalog from field lists."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def create_table(self, name: str, fields: list[dict], path: str) -> DataFrame:
        if not IDENTIFIER.match(name):
            raise ValueError(f"invalid table name: {name!r}")
        schema = field_list_schema(fields)
        if not self.table_exists(name):
            self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        return self.spark.table(name)

    def table_exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def get_table_schema(self, name: str) -> T.StructType:
        return self.spark.table(name).schema

    def delete_table(self, name: str) -> None:
        """Drop the catalog entry; the data of an external table stays where it is."""
        self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")

    def describe(self, names: list[str]) -> DataFrame:
        rows = []
        for n in names:
            for f in self.get_table_schema(n).fields:
                rows.append((n, f.name, f.dataType.simpleString(), f.nullable, (f.metadata or {}).get("description", "")))
        return self.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean, description string")
