"""Coercion helpers against literal values, as the loader's rules state them."""

from pyspark.sql import functions as F

from feedmart.functions import variant as V
from feedmart.functions.text import redact_secrets, route_kind, team_id


def values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.try_parse_json("t").alias("v"))
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_numbers(spark):
    texts = ['12', '"12"', '3.9', '"78.9"', 'true', '"abc"', 'null', '-7.9']
    assert values(spark, texts, V.as_long) == [12, 12, 3, 78, None, None, None, -7]
    assert values(spark, texts, lambda v: V.as_long(v, text="integer")) == [12, 12, 3, None, None, None, None, -7]
    assert values(spark, texts, lambda v: V.as_long(v, text=None)) == [12, None, 3, None, None, None, None, -7]


def test_truthiness(spark):
    texts = ['"false"', 'false', '0', '""', '{}', '[]', 'null', '{"a":1}', '[0]', '1.5']
    assert values(spark, texts, V.truthy) == [True, False, False, False, False, False, False, True, True, True]


def test_epoch_range(spark):
    texts = ['1700000000', '0', '-5', '253402300800', '"1700000000"']
    got = values(spark, texts, V.as_epoch)
    assert got[0] is not None and got[1:] == [None, None, None, None]


def test_json_kind_and_objects(spark):
    texts = ['{"a":1}', '[1]', '"x"', '5', 'true', 'null']
    assert values(spark, texts, V.json_kind) == ["object", "array", "string", "number", "boolean", "null"]
    assert values(spark, texts, V.is_object) == [True, False, False, False, False, False]


def test_endpoint_routing(spark):
    names = ["v2_faction_9041_crimes", "v1_user_1000020", "v2_world_currency", "V2_FACTION_7_MEMBERS", "v2_world_unknown"]
    df = spark.createDataFrame([(n,) for n in names], "e string")
    got = [(r[0], r[1]) for r in df.select(route_kind(F.col("e")), team_id(F.col("e"))).collect()]
    assert got == [("crimes", 9041), ("user", None), ("currency", None), ("members", 7), (None, None)]


def test_redaction_removes_keys(spark):
    # made-up keys for the test
    urls = ["https://h/x?key=abcDEF123&cat=all", "https://h/y?id=ABCDEFGHIJKLMNOP12&key=k"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(redact_secrets(F.col("u"))).collect()]
    assert got == ["https://h/x?key=***&cat=all", "https://h/y?id=***&key=***"]
