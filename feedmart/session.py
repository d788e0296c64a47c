"""Session settings the library relies on, and the shared folder it writes work tables to."""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC for calendar days, last-wins for repeated JSON keys (as the
# API client's JSON decoder does), payloads written whole, as splitting them into columns takes
# longer than parsing them, and adaptive execution for join strategy and skew.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the transforms depend on; keep any tuning the caller already made."""
    for key, value in _REQUIRED.items():
        spark.conf.set(key, value)
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a session on one machine may lack the setting; it then gets a temporary folder of its own.
    On a cluster every executor would see another folder, so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL.get(spark.sparkContext.applicationId)
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local($|\[)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that the driver and all executors of {master} share")
        root = _LOCAL[spark.sparkContext.applicationId] = tempfile.mkdtemp(prefix="feedmart-")
    return root.rstrip("/")


_LOCAL: dict[str, str] = {}
_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    folder = _SHIPPED[context.applicationId] = tempfile.TemporaryDirectory()  # executors that start later fetch it too
    archive = Path(folder.name) / "feedmart.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, so that later steps reuse them."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
