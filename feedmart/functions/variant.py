"""Column expressions over parsed JSON (Spark Variant) that reproduce the API loader's coercions.

The API's JSON is loosely typed: numbers arrive as text or fractions, booleans as text, and an
explicit null means something different from an absent key.  Each helper here is a pure
`Column -> Column` built from Spark built-ins (`try_variant_get`, `schema_of_variant`, ...), so
the whole flatten stays inside whole-stage code generation.

Conventions: a helper returns NULL for an absent value (`v` itself NULL) so callers can apply the
field's default with `coalesce`; an explicit JSON null is a VOID variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that schema_of_variant reports for JSON numbers.
NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
# First second of year 10000; epochs at or past it are out of range.
MAX_EPOCH_SECONDS = 253402300800


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vget(v: str | Column, path: str) -> Column:
    """Sub-value at a JSON path as a Variant; NULL when absent or the parent has the wrong type."""
    return F.try_variant_get(col(v), path, "variant")


def vtype(v: str | Column) -> Column:
    """Spark's type name of a Variant value (`BIGINT`, `STRING`, `OBJECT<...>`, `VOID`, ...)."""
    return F.schema_of_variant(col(v))


def is_json_null(v: str | Column) -> Column:
    """True for an explicit JSON null; NULL when the value is absent."""
    return F.is_variant_null(col(v))


def present(v: str | Column) -> Column:
    """The key exists and is not JSON null."""
    v = col(v)
    return v.isNotNull() & ~F.is_variant_null(v)


def is_object(v: str | Column) -> Column:
    """True for a JSON object.  Casting to an empty struct checks only the value's type, so this
    costs the same for a large record as for a small one (unlike building its full schema)."""
    return F.coalesce(F.try_variant_get(col(v), "$", "struct<>").isNotNull(), F.lit(False))


def is_array(v: str | Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_number(v: str | Column) -> Column:
    return F.coalesce(vtype(v).rlike(NUMERIC_TYPES), F.lit(False))


def is_integer(v: str | Column) -> Column:
    """A JSON integer: digits without a fraction or exponent (so 14.0 and "14" are not)."""
    return F.coalesce(vtype(v).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"), F.lit(False))


def is_string(v: str | Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_boolean(v: str | Column) -> Column:
    return F.coalesce(vtype(v) == "BOOLEAN", F.lit(False))


def json_kind(v: str | Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; NULL when `v` is NULL."""
    t = vtype(v)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.isNotNull(), "number")
    )


def object_keys(v: str | Column) -> Column:
    """Top-level keys of an object, sorted by code point; an empty array for non-objects."""
    m = F.try_variant_get(col(v), "$", "map<string,variant>")
    return F.coalesce(F.array_sort(F.map_keys(m)), F.array().cast("array<string>"))


def as_text(v: str | Column) -> Column:
    """Text of a value: strings as they are, other scalars as JSON text, NULL for absent or null."""
    v = col(v)
    return F.when(present(v), F.try_variant_get(v, "$", "string"))


def as_string_only(v: str | Column) -> Column:
    """The value when it is JSON text, else NULL."""
    return F.when(is_string(v), F.try_variant_get(col(v), "$", "string"))


# Text that counts as a number; casts alone would also take "7d", "NaN" or "Infinity".
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number_like(v: Column) -> Column:
    """False only for JSON text that is not written as a number."""
    return ~is_string(v) | F.try_variant_get(v, "$", "string").rlike(NUMBER_TEXT)


def as_long(v: str | Column, text: str = "numeric") -> Column:
    """A value as a long, truncating fractions toward zero; NULL when it is not a number.

    text='numeric' also accepts numeric text such as "7" or "78.9"; text='integer' accepts only
    integer text ("3.9" is rejected); text=None accepts JSON numbers only.  Booleans are never
    numbers.
    """
    v = col(v)
    t = vtype(v)
    as_bigint = F.try_variant_get(v, "$", "bigint")
    if text == "numeric":
        value = F.coalesce(as_bigint, F.try_variant_get(v, "$", "double").try_cast("bigint"))
        return F.when((t != "BOOLEAN") & _number_like(v), value)
    if text == "integer":
        return F.when(t != "BOOLEAN", as_bigint)
    return F.when(t.rlike(NUMERIC_TYPES), as_bigint)


def as_double(v: str | Column, text: bool = True) -> Column:
    """A value as a double; numeric text is accepted when `text`; booleans are not numbers."""
    v = col(v)
    t = vtype(v)
    value = F.try_variant_get(v, "$", "double")
    if text:
        return F.when((t != "BOOLEAN") & _number_like(v), value)
    return F.when(t.rlike(NUMERIC_TYPES), value)


def is_whole_number(v: str | Column) -> Column:
    """A JSON number with no fractional part."""
    d = F.try_variant_get(col(v), "$", "double")
    return is_number(v) & (d == F.floor(d))


def is_numeric_text(v: str | Column) -> Column:
    return is_string(v) & _number_like(col(v)) & F.try_variant_get(col(v), "$", "double").isNotNull()


def truthy(v: str | Column) -> Column:
    """JSON truthiness as of Python's `bool(value)`: null, false, 0, '', {} and [] are false.

    So the text 'false' is true.  NULL when the value is absent.
    """
    v = col(v)
    members = F.try_variant_get(v, "$", "map<string,variant>")
    elements = F.try_variant_get(v, "$", "array<variant>")
    t = vtype(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("boolean"))
        .when(is_object(v), F.size(members) > 0)
        .when(elements.isNotNull(), F.size(elements) > 0)
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "VOID", F.lit(False))
        .when(t.rlike(NUMERIC_TYPES), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Positive epoch seconds before year 10000 to a timestamp; anything else NULL."""
    s = seconds.cast("double")
    ok = (s > 0) & (s < MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_micros(F.round(s * 1_000_000).cast("long")))


def as_epoch(v: str | Column, text: bool = False) -> Column:
    """A JSON number (or numeric text when `text`) read as epoch seconds."""
    return epoch_to_timestamp(as_double(v, text=text))


def records(payload: str | Column, key: str, kind: str = "variant") -> Column:
    """Records under `payload.key`, read as type `kind`, as array<struct<pos, key, rec>>.

    An array gives its elements with 0-based `pos`; an object keyed by id gives its members with
    `key` (and `pos` NULL, since Variant keeps no key order).  Anything else gives NULL.
    """
    p = col(payload)
    path = f"$.{key}"
    arr = F.try_variant_get(p, path, f"array<{kind}>")
    obj = F.try_variant_get(p, path, f"map<string,{kind}>")
    from_array = F.transform(
        arr,
        lambda x, i: F.struct(i.alias("pos"), F.lit(None).cast("string").alias("key"), x.alias("rec")),
    )
    from_object = F.transform(
        F.map_entries(obj),
        lambda e: F.struct(F.lit(None).cast("int").alias("pos"), e["key"].alias("key"), e["value"].alias("rec")),
    )
    return F.coalesce(from_array, from_object)
