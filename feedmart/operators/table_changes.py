"""Changing a table's columns as one checked set, and filling new crime columns from the landing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import variant as V
from feedmart.operators.contracts import ChangeRefused
from feedmart.operators.timelines import accepted_crimes

REQUIRED_CRIME_FIELDS = ["server_timestamp", "id", "name", "difficulty", "status", "created_at"]


@dataclass(frozen=True)
class Change:
    """One change: 'add' a column, 'drop' it, or 'alter' its type or whether it is required."""

    action: str
    column: str
    type: str | None = None
    required: bool = False


SCOPE_HINTS = (Change("add", "scope_hint_cost", "bigint"), Change("add", "scope_hint_note", "string"))


def refusals(table: DataFrame, changes, required=REQUIRED_CRIME_FIELDS) -> list[str]:
    """Why each change that would break the table is refused."""
    types = {f.name.lower(): f.dataType.simpleString() for f in table.schema.fields}
    required, added = {name.lower() for name in required}, set()
    out = []
    for ch in changes:
        name = ch.column.lower()  # Spark does not tell columns apart by case
        exists = name in types or name in added
        if ch.action == "add":
            if exists:
                out.append(f"{ch.column} exists already")
            elif ch.required and not table.isEmpty():
                out.append(f"{ch.column} is required but the table has rows without it")
            added.add(name)
        elif not exists:
            out.append(f"{ch.column} does not exist")
        elif ch.action == "drop":
            if name in required:
                out.append(f"{ch.column} is required")
        elif ch.action == "alter":
            if ch.type is not None and ch.type != types.get(name):
                out.append(f"{ch.column} would change from {types.get(name)} to {ch.type}")
            elif name in required and not ch.required:
                out.append(f"{ch.column} would no longer be required")
        else:
            out.append(f"unknown action {ch.action}")
    return out


def change_table(table: DataFrame, changes, values: DataFrame, keys: list[str], required=REQUIRED_CRIME_FIELDS) -> DataFrame:
    """The table with the whole change set applied, or ChangeRefused when any change is not allowed.

    New columns take the value that `values` (one row per `keys`) holds under their name, else NULL.
    """
    bad = refusals(table, changes, required)
    if bad:
        raise ChangeRefused("table change refused: " + "; ".join(bad))
    dropped = {ch.column.lower() for ch in changes if ch.action == "drop"}
    added = [ch for ch in changes if ch.action == "add"]
    filled = [ch.column for ch in added if ch.column in values.columns]
    wide = table.join(values.select(*keys, *filled), keys, "left") if filled else table
    return wide.select(
        *[n for n in table.columns if n.lower() not in dropped],
        *[(F.col(ch.column) if ch.column in filled else F.lit(None)).cast(ch.type).alias(ch.column) for ch in added],
    )


def scope_hints(landing: DataFrame) -> DataFrame:
    """Cost and note of each crime's latest landed scope hint."""
    hint = V.vget("rec", "$.scope_hint")
    hints = accepted_crimes(landing).select("faction_id", "id", "fetched_at", "response_id", "pos", hint.alias("hint"))
    stated = hints.filter(V.is_object("hint")).select(
        "faction_id", "id", "fetched_at", "response_id", "pos",
        V.as_long(V.vget("hint", "$.cost")).alias("scope_hint_cost"),
        V.as_string_only(V.vget("hint", "$.note")).alias("scope_hint_note"),
    )
    latest = F.max_by(F.struct("scope_hint_cost", "scope_hint_note"), F.struct("fetched_at", "response_id", "pos"))
    return stated.groupBy("faction_id", "id").agg(latest.alias("hint")).select("faction_id", "id", "hint.*")
