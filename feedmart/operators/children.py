"""Automatic normalisation: any nested payload to a parent table plus one child table per array.

The record schema is inferred once with `schema_of_variant_agg` (a one-row aggregate), the
records are cast to that struct, and the struct is walked: scalar leaves become `_`-joined
columns of the owning table, and every array becomes a child table exploded with `posexplode`
that repeats its parent's key columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# A field's name, which may hold anything but these marks, or a type's name before one of them.
_NAME = re.compile(r"(?<=[<,])\s*(`(?:[^`]|``)*`|[^<>:,`]+):\s*")


def _as_ddl(schema: str) -> str:
    """The schema text of a Variant as column types: field names quoted, objects as structs, nulls as text."""
    parts, last = [], 0
    for m in _NAME.finditer(schema):
        name = m[1] if m[1].startswith("`") else f"`{m[1]}`"
        parts += [_types(schema[last:m.start()]), f"{name}: "]
        last = m.end()
    return "".join([*parts, _types(schema[last:])])


def _types(text: str) -> str:
    return text.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")


def record_struct_type(records: DataFrame, col: str = "rec") -> T.DataType:
    """The merged type of all records, as a Spark struct (mixed types stay Variant)."""
    ddl = records.agg(F.schema_of_variant_agg(col).alias("s")).first()["s"]
    return T._parse_datatype_string(_as_ddl(ddl))


def _leaves(dtype: T.DataType, prefix: list[str]):
    """(path, name, type) of scalar leaves and (path, name, element type) of arrays below a struct."""
    scalars, arrays = [], []
    for f in dtype.fields:
        path = prefix + [f.name]
        if isinstance(f.dataType, T.StructType):
            s, a = _leaves(f.dataType, path)
            scalars += s
            arrays += a
        elif isinstance(f.dataType, T.ArrayType):
            arrays.append((path, "_".join(path), f.dataType.elementType))
        else:
            scalars.append((path, "_".join(path), f.dataType))
    return scalars, arrays


def _get(base: str, path: list[str]):
    c = F.col(base)
    for p in path:
        c = c.getField(p)
    return c


def normalize_children(records: DataFrame, name: str, keys: list[str], col: str = "rec") -> dict[str, DataFrame]:
    """{table name: DataFrame} for a parent table and one child table per (nested) array."""
    dtype = record_struct_type(records, col)
    typed = records.select(*keys, F.try_variant_get(F.col(col), "$", _as_ddl(dtype.simpleString())).alias("_r"))
    return _walk(typed, name, keys, "_r", dtype)


def _walk(df: DataFrame, name: str, keys: list[str], base: str, dtype: T.DataType) -> dict[str, DataFrame]:
    out: dict[str, DataFrame] = {}
    if not isinstance(dtype, T.StructType):
        out[name] = df.select(*keys, F.col(base).alias("value"))
        return out
    scalars, arrays = _leaves(dtype, [])
    out[name] = df.select(*keys, *[_get(base, p).alias(n) for p, n, _ in scalars])
    for path, child, elem in arrays:
        pos = f"{child}_pos"
        exploded = df.select(*keys, F.posexplode(_get(base, path)).alias(pos, "_e"))
        out.update(_walk(exploded, f"{name}_{child}", keys + [pos], "_e", elem))
    return out
