"""Erasing people from the warehouse tables and from the raw responses they came from."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.operators.reports import left_join_nonnull
from feedmart.operators.warehouse import Warehouse
from feedmart.session import ship_library

NUMBER = "\0number:"  # marks text that stands for a JSON number with a fraction or an exponent


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def erase_from_body(body: str, ids: set[str]) -> str | None:
    """The body without the members named by `ids`; None if they play no part in it.

    Their records in `members` and entries in `participants` go, a slot's `user` and a payout's `paid_by` become null,
    and a team they lead gets leader 0.  Numbers keep every digit.  Raises ValueError if the body is not JSON.
    """
    try:
        doc = json.loads(body, parse_float=lambda text: NUMBER + text, parse_constant=_no_constant)
    except RecursionError as deep:
        raise ValueError("nested too deeply") from deep
    changed = False

    def named(value) -> bool:
        if isinstance(value, dict):
            value = value.get("id")
        return not isinstance(value, bool) and isinstance(value, (int, str)) and str(value).strip() in ids

    def without(people):
        if isinstance(people, list):
            return [p for p in people if not named(p)]
        return {k: p for k, p in people.items() if not (named(p) if isinstance(p, dict) and "id" in p else k in ids or named(p))}

    todo = [doc]
    while todo:
        value = todo.pop()
        if isinstance(value, dict):
            for key, inner in value.items():
                new = inner
                if key in ("members", "participants") and isinstance(inner, (list, dict)):
                    new = without(inner)
                    new = inner if len(new) == len(inner) else new
                elif key in ("user", "paid_by") and named(inner):
                    new = None
                elif key in ("leader_id", "co-leader_id", "co_leader_id") and named(inner) and str(inner).strip() != "0":
                    new = 0
                if new is not inner:
                    value[key], changed = new, True
                todo.append(new)
        elif isinstance(value, list):
            todo.extend(value)
    if not changed:
        return None
    return re.sub(r'"\\u0000number:([^"]*)"', r"\1", json.dumps(doc))


@F.pandas_udf(T.StructType([T.StructField("readable", T.BooleanType()), T.StructField("body", T.StringType())]))
def _erased(bodies: pd.Series, ids: pd.Series) -> pd.DataFrame:
    rows = []
    for body, found in zip(bodies, ids):
        try:
            rows.append((True, None if body is None else erase_from_body(body, set(found))))
        except ValueError:
            rows.append((False, None))
    return pd.DataFrame(rows, columns=["readable", "body"])


def _is_forgotten(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    return left_join_nonnull(df, ids.withColumn(flag, F.lit(True)), [(column, "id")], [flag]).withColumn(flag, F.coalesce(flag, F.lit(False)))


def _marked(df: DataFrame, removed: Column, new: dict[str, Column], changed: Column) -> DataFrame:
    """All rows with their new values, and whether each is removed or changed."""
    marked = df.withColumns({"_removed": removed, "_changed": changed & ~removed})
    return marked.withColumns(new)


def erase_members(members: DataFrame, ids: DataFrame) -> DataFrame:
    marked = _is_forgotten(members, "id", ids, "_gone")
    return _marked(marked, F.col("_gone"), {}, F.lit(False)).drop("_gone")


def erase_slots(crimes: DataFrame, ids: DataFrame) -> DataFrame:
    """Slots of forgotten members become vacant, and payouts lose the name of who paid them."""
    marked = _is_forgotten(_is_forgotten(crimes, "slots_user_id", ids, "_user"), "rewards_payout_paid_by", ids, "_payer")
    empty = lambda flag, name, value=None: F.when(F.col(flag), F.lit(value).cast(crimes.schema[name].dataType)).otherwise(F.col(name))
    return _marked(marked, F.lit(False), {
        "slots_user_id": empty("_user", "slots_user_id"), "slots_user_joined_at": empty("_user", "slots_user_joined_at"),
        "slots_user_progress": empty("_user", "slots_user_progress", 0), "rewards_payout_paid_by": empty("_payer", "rewards_payout_paid_by"),
    }, F.col("_user") | F.col("_payer")).drop("_user", "_payer")


def erase_leaders(profiles: DataFrame, ids: DataFrame) -> DataFrame:
    names, flags = ["leader_id", "co_leader_id"], ["_leader", "_second"]
    ids = ids.filter("id <> 0")  # 0 stands for nobody
    marked = _is_forgotten(_is_forgotten(profiles, names[0], ids, flags[0]), names[1], ids, flags[1])
    new = {n: F.when(F.col(f), F.lit(0).cast("bigint")).otherwise(F.col(n)) for n, f in zip(names, flags)}
    return _marked(marked, F.lit(False), new, F.col("_leader") | F.col("_second")).drop(*flags)


def erase_responses(landing: DataFrame, ids: DataFrame) -> DataFrame:
    """Responses about forgotten members go, and so do unreadable ones that hold their ids; others are edited.

    The runs of digits in each body meet the ids first, so only bodies that hold one are edited, and no body is
    shuffled unless very many are.  A body nested too deeply to edit counts as unreadable.
    """
    c = F.col
    ship_library(landing.sparkSession)
    owner = F.regexp_extract("endpoint", r"^v1_user_([0-9]+)$", 1)
    runs = F.array_distinct(F.regexp_extract_all("body", F.lit("([0-9]+)"), 1))
    tokens = landing.select("response_id", F.explode(F.concat(
        F.transform(F.coalesce(runs, F.array().cast("array<string>")), lambda run: F.struct(run.alias("id"), F.lit(False).alias("own"))),
        F.array(F.struct(owner.alias("id"), F.lit(True).alias("own"))),
    )).alias("token")).select("response_id", "token.*")
    hits = tokens.join(ids.select(c("id").cast("string").alias("id")), "id").groupBy("response_id").agg(
        F.bool_or("own").alias("_own"), F.collect_set(F.when(~c("own"), c("id"))).alias("_ids")
    )
    found = left_join_nonnull(landing, hits, [("response_id", "response_id")], ["_own", "_ids"])
    touched = c("_own").isNotNull()
    none = F.array().cast("array<string>")
    edited = found.withColumn("_new", _erased(F.when(touched & ~c("_own"), c("body")), F.coalesce("_ids", none)))
    removed = F.coalesce(c("_own") | ~c("_new.readable"), F.lit(False))
    new = {"body": F.coalesce("_new.body", "body")}
    return _marked(edited, removed, new, c("_new.body").isNotNull()).drop("_own", "_ids", "_new")


ERASE = {"faction_members": erase_members, "crime_slots": erase_slots, "faction_profiles": erase_leaders, "api_responses": erase_responses}


def forget_members(warehouse: Warehouse, tables: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Write erased copies of the tables, and report what that took from each.

    `ids` has one column, `id`.  The warehouse shows all new copies at once, or after an error the tables it had.
    """
    spark = warehouse.spark
    ids = ids.select(F.col("id").cast("bigint").alias("id")).filter("id IS NOT NULL").distinct()
    report = []
    with warehouse.change() as change:
        known = set(warehouse.tables())
        for name, table in tables.items():
            seen = Observation()
            # counted while the copy is written
            marked = ERASE[name](table, ids).observe(
                seen, F.count(F.lit(1)).alias("rows"), F.count_if("_removed").alias("removed"), F.count_if("_changed").alias("changed")
            )
            kept = marked.filter(~F.col("_removed")).select(*table.columns)
            change.replace(name, kept) if name in known else change.create(name, kept)
            report.append((name, *[seen.get[n] for n in ("rows", "removed", "changed")]))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint")


def left_to_forget(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, int]:
    """Rows of each table that still name a member who should be forgotten."""
    return {name: ERASE[name](table, ids).filter("_removed OR _changed").count() for name, table in tables.items()}
