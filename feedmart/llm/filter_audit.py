"""How quality filters interact: what each one removes in every order in which they could run.

A document matters only through the set of filters that it fails, its part of the corpus and its
labels, so documents are first counted by these.  Each of the few resulting cells is then folded over
all orders of the filters, and the cells of a part are added element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.stored import stored

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at it alone; the filters' letters are their names.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: over 3 % capital letters A-Z.
    D: holds any of # $ % & * |.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask): bit i of `mask` is set if the document fails the i-th filter of ABCDE.

    E fails a text that a row with a smaller doc_id holds as well.  Texts meet by their SHA-256, and only
    the smallest id of each text is joined back, so large groups of copies never come together.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    alone = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values())), F.lit(0))
    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    seen = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), part, alone.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")), "failed-filters")
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return seen.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"))


def fold_orders(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every step of every order of `filters` does in each part.

    `cells` has part, mask and the numbers of documents n, good and toxic, one row for each part and mask.
    """
    places = {letter: 1 << i for i, letter in enumerate(filters)}
    orders = [*permutations(filters)]
    shared = F.array(*[F.array(*[F.lit(places[letter]) for letter in order]) for order in orders])

    def step(state: Column, bit: Column, cell: Column) -> Column:
        """One filter of an order: what becomes of the cell's documents, which all share one fate."""
        fails = cell["mask"].bitwiseAND(bit) != 0
        here = state["left"] & fails
        fates = [state["left"] & ~fails, here, ~state["left"] & fails, cell["mask"] == bit, here, here]
        weights = [cell["n"]] * 4 + [cell["good"], cell["toxic"]]
        done = F.struct(*[F.when(fate, weight).otherwise(0).cast("long").alias(name) for name, fate, weight in zip(COUNTS, fates, weights, strict=True)])
        return F.struct(fates[0].alias("left"), F.concat(state["steps"], F.array(done)).alias("steps"))

    struct = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
    start = F.struct(F.lit(True).alias("left"), F.array().cast(f"array<{struct}>").alias("steps"))
    none = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS]), len(orders) * len(filters))
    folded = lambda cell: F.flatten(F.transform("orders", lambda order: F.aggregate(order, start, lambda state, bit: step(state, bit, cell), lambda state: state["steps"])))
    added = lambda a, b: F.zip_with(a, b, lambda x, y: F.struct(*[(x[name] + y[name]).alias(name) for name in COUNTS]))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).withColumn("orders", shared)
    steps = parts.select("part", F.posexplode(F.aggregate("cells", none, lambda total, cell: added(total, folded(cell)))).alias("at", "count"))
    names = F.array(*[F.lit("".join(order)) for order in orders])
    order, place = F.element_at(names, (F.floor(F.col("at") / len(filters)) + 1).cast("int")), F.col("at") % len(filters) + 1
    return steps.select("part", order.alias("filter_order"), place.cast("int").alias("step"), "count.*")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, counts): the filters A to E in all 120 orders, for each language.

    `kept` and `removed` say what a step does; `redundant` counts documents failing its filter that are
    gone already, `unique_fails` those failing no other, `good_lost` and `toxic_lost` removed ones by label,
    and `shapley` what the filter removes over all orders.  Null texts are empty, and a null language is
    the part ''.  A document with several label rows has each label that any of them gives; without any
    it has none.  Rows with one doc_id are no copies of each other, nor is a row without one.  Parts
    without documents give no rows.
    """
    label = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(label("quality"), label("toxic"))
    seen = failed_filters(docs).join(known, "doc_id", "left")
    cells = seen.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("quality").alias("good"), F.count_if("toxic").alias("toxic"))
    steps = fold_orders(cells)
    own = F.substring("filter_order", F.col("step"), F.lit(1)).alias("filter")
    shares = steps.groupBy("part", own).agg(F.sum("removed").alias("shapley"))
    return steps.withColumn("filter", own).join(shares, ["part", "filter"]).drop("filter")
