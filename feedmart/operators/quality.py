"""Data-quality figures: a per-column profile of a table and threshold alerts over all tables.

A profile is one wide aggregate over the table (null counts, ranges, empty texts), one
aggregate over all columns for duplicate rows, and one distinct count per text column from an
unpivoted (column, value) frame — so a table with many columns never multiplies its rows the
way a plain multi-column `count(DISTINCT ...)` (an Expand) would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.sources.landing import responses

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)

NULL_PCT_LIMIT = 10.0
DUPLICATE_PCT_LIMIT = 5.0
ERROR_PCT_LIMIT = 5.0


def _copies(df: DataFrame) -> DataFrame:
    """How many rows share each 128-bit fingerprint, that is, are identical (NULLs compare equal).

    Hashes skip NULLs, so which columns are NULL is hashed as well.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    halves = [F.xxhash64(F.lit(seed), nulls, *df.columns).alias(f"half{seed}") for seed in (1, 2)]
    return df.select(*halves).groupBy("half1", "half2").count()


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first copy of each identical row (NULLs compare equal)."""
    return _copies(df).agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_rows"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: rows, duplicates, nulls and their shares, numeric range, text counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, NUMERIC):
            aggs += [F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}"), F.avg(c).alias(f"mu{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == "").alias(f"e{i}"))
    wide = df.agg(*aggs)
    total_nulls = sum((F.col(f"n{i}") for i in range(len(fields))), F.lit(0))
    rows = []
    for i, f in enumerate(fields):
        num = isinstance(f.dataType, NUMERIC)
        txt = isinstance(f.dataType, T.StringType)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("nulls"),
            (F.col(f"lo{i}") if num else F.lit(None).cast("double")).alias("min_value"),
            (F.col(f"hi{i}") if num else F.lit(None).cast("double")).alias("max_value"),
            (F.col(f"mu{i}") if num else F.lit(None).cast("double")).alias("mean_value"),
            (F.col(f"e{i}").cast("long") if txt else F.lit(None).cast("long")).alias("empty_values"),
        ))
    long = wide.select(
        F.col("_rows").alias("row_count"),
        (F.lit(100.0) * total_nulls / (F.col("_rows") * F.lit(len(fields)))).alias("table_null_pct"),
        F.inline(F.array(*rows)),
    )
    text_cols = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    if text_cols:
        values = df.select(*text_cols).unpivot([], text_cols, "column_name", "value")
        distinct = values.filter(F.col("value").isNotNull()).groupBy("column_name").agg(
            F.count_distinct("value").alias("distinct_values")
        )
        text = df.sparkSession.createDataFrame([(c,) for c in text_cols], "column_name string")
        distinct = text.join(distinct, "column_name", "left").select(
            "column_name", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")
        )
        long = long.join(distinct, "column_name", "left")
    else:
        long = long.withColumn("distinct_values", F.lit(None).cast("long"))
    dups = duplicate_rows(df).scalar()
    return long.select(
        "column_name",
        "row_count",
        dups.alias("duplicate_rows"),
        "nulls",
        F.when(F.col("row_count") > 0, F.lit(100.0) * F.col("nulls") / F.col("row_count")).alias("null_pct"),
        F.when(F.col("row_count") > 0, F.col("table_null_pct")).alias("table_null_pct"),
        "min_value",
        "max_value",
        "mean_value",
        "empty_values",
        F.col("distinct_values").cast("long").alias("distinct_values"),
    )


def null_alerts(name: str, df: DataFrame, limit: float = NULL_PCT_LIMIT) -> DataFrame:
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    long = wide.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)
    ])))
    pct = F.lit(100.0) * F.col("nulls") / F.col("_rows")
    return long.filter((F.col("_rows") > 0) & (pct > limit)).select(
        F.lit("null_pct").alias("metric"), F.lit(name).alias("table_name"), "column_name",
        F.lit(None).cast("timestamp").alias("window_start"), pct.alias("value"), F.lit(limit).alias("threshold"),
    )


def duplicate_alerts(name: str, df: DataFrame, limit: float = DUPLICATE_PCT_LIMIT) -> DataFrame:
    counts = _copies(df).agg(
        F.sum("count").alias("_rows"), F.sum(F.col("count") - 1).alias("_dups")
    )
    pct = F.lit(100.0) * F.col("_dups") / F.col("_rows")
    return counts.filter((F.col("_rows") > 0) & (pct > limit)).select(
        F.lit("duplicate_pct").alias("metric"), F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("timestamp").alias("window_start"), pct.alias("value"), F.lit(limit).alias("threshold"),
    )


def error_alerts(landing: DataFrame, limit: float = ERROR_PCT_LIMIT) -> DataFrame:
    r = responses(landing).select("endpoint", F.date_trunc("hour", "fetched_at").alias("window_start"), "outcome")
    g = r.groupBy("endpoint", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") != "ok").alias("bad")
    )
    pct = F.lit(100.0) * F.col("bad") / F.col("n")
    return g.filter(pct > limit).select(
        F.lit("error_pct").alias("metric"), F.lit("api_responses").alias("table_name"), F.col("endpoint").alias("column_name"),
        "window_start", pct.alias("value"), F.lit(limit).alias("threshold"),
    )


def quality_alerts(tables: dict[str, DataFrame], landing: DataFrame) -> DataFrame:
    """Alerts: columns over 10% NULL, tables over 5% duplicate rows, endpoint-hours over 5% errors."""
    out = error_alerts(landing)
    for name, df in tables.items():
        out = out.unionByName(null_alerts(name, df)).unionByName(duplicate_alerts(name, df))
    return out


# (table, column, table referred to); a member must be on the roster of the same team
REFERENCES = [
    ("crime_slots", "faction_id", "faction_profiles"),
    ("faction_members", "faction_id", "faction_profiles"),
    ("faction_funds", "faction_id", "faction_profiles"),
    ("crime_slots", "slots_user_id", "faction_members"),
    ("crime_slots", "rewards_payout_paid_by", "faction_members"),
    ("faction_profiles", "leader_id", "faction_members"),
    ("faction_profiles", "co_leader_id", "faction_members"),
    ("crime_slots", "slots_item_requirement_id", "item_catalog"),
    ("crime_slots", "rewards_items_id", "item_catalog"),
]


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference between the tables: rows and distinct ids that point to something missing.

    References are counted per id before they meet the targets, so a busy team or item joins as
    one row.  NULL and 0 refer to nothing.
    """
    c = F.col
    names = ["source_table", "source_column", "target_table"]

    def team_of(table: str, target: str):
        # ids of teams and items are the same for everyone, so team 0 stands for all
        return F.lit(0).cast("bigint") if target != "faction_members" else c("id" if table == "faction_profiles" else "faction_id")

    counted = None
    for table in dict.fromkeys(t for t, _, _ in REFERENCES):
        refs = F.array(*[
            F.struct(F.lit(table).alias(names[0]), F.lit(column).alias(names[1]), F.lit(target).alias(names[2]),
                     team_of(table, target).alias("team"), c(column).alias("ref"))
            for t, column, target in REFERENCES if t == table
        ])
        some = tables[table].select(F.inline(refs)).filter(c("ref") != 0).groupBy(*names, "team", "ref").agg(F.count("ref").alias("n"))
        counted = some if counted is None else counted.unionByName(some)
    targets = None
    for target in dict.fromkeys(t for _, _, t in REFERENCES):
        team = c("faction_id") if target == "faction_members" else F.lit(0).cast("bigint")
        ids = tables[target].select(F.lit(target).alias("target_table"), team.alias("team"), c("id").alias("ref")).distinct()
        targets = ids if targets is None else targets.unionByName(ids)
    found = counted.join(targets.withColumn("found", F.lit(True)), ["target_table", "team", "ref"], "left")
    orphan = c("found").isNull()
    sums = found.groupBy(*names).agg(
        F.sum("n").alias("checked"), F.sum(F.when(orphan, c("n"))).alias("orphans"),
        F.count_distinct(F.when(orphan, c("ref"))).alias("ids"),
    )
    every = counted.sparkSession.createDataFrame(REFERENCES, ", ".join(f"{n} string" for n in names))
    return every.join(sums, names, "left").select(
        *names,
        F.coalesce("checked", F.lit(0)).alias("rows_checked"),
        F.coalesce("orphans", F.lit(0)).alias("orphan_rows"),
        F.coalesce("ids", F.lit(0)).alias("orphan_ids"),
        (F.lit(100.0) * F.coalesce("orphans", F.lit(0)) / c("checked")).alias("orphan_pct"),
    )
