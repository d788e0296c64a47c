"""Multi-response polls: following next-page links and walking 7-day backfill windows.

The API client walks pages and windows one request at a time.  Here the responses are already
landed, so each walk is decided in set form: every body is reduced to short facts where it is read,
and these facts are ranked with window functions over their poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import variant as V
from feedmart.functions.text import route_kind
from feedmart.session import checkpointed
from feedmart.sources.landing import classify, parse

# Array key holding the records of each paged kind.
PAGED_KEYS = {"crimes": "crimes", "members": "members", "items": "items"}


def integer_id(v) -> "F.Column":
    """An 'id' that is a whole JSON number or integer text; NULL otherwise."""
    return F.when(V.is_whole_number(v), V.as_long(v, text=None)).when(V.is_string(v), V.as_long(v, text="integer"))


def strict_integer_id(v) -> "F.Column":
    """An 'id' that is a JSON integer (not text, not a fraction); NULL otherwise."""
    return F.when(V.is_integer(v), V.as_long(v, text=None))


def one_per_slot(responses: DataFrame, slot: str) -> DataFrame:
    """One row per (poll, page or window): the response with the smallest response_id.

    One aggregate both drops re-delivered copies and picks the response for each slot; the partial
    aggregate keeps one row per slot per map task.
    """
    cols = responses.columns
    picked = responses.filter(F.col(slot).isNotNull()).groupBy("poll_id", slot).agg(
        F.min_by(F.struct(*cols), F.col("response_id")).alias("_r")
    )
    return picked.select([F.col(f"_r.{c}").alias(c) for c in cols])


def page_facts(landing: DataFrame) -> DataFrame:
    """What a walk needs to know of each page: whether it is good, its next link, and its records' ids.

    Bodies are parsed where they are read; only these short facts are shuffled.  `records` holds
    (pos, key, record_id) of each record.  Records come as an array, or as an object keyed by id,
    whose members count in key order.
    """
    link = F.coalesce(
        V.as_string_only(V.vget("payload", "$._metadata.next")),
        V.as_string_only(V.vget("doc", "$._metadata.next")),
    )
    kind = route_kind(F.col("endpoint"))
    listed = F.coalesce(*[F.when(kind == k, V.records("payload", key)) for k, key in PAGED_KEYS.items()])
    brief = F.transform(listed, lambda r, i: F.struct(
        i.cast("int").alias("pos"), r["key"].alias("key"), strict_integer_id(V.vget(r["rec"], "$.id")).alias("record_id"),
    ))
    good = F.col("outcome") == "ok"
    facts = classify(parse(landing.filter(F.col("page_no").isNotNull()))).select(
        "response_id", "poll_id", "endpoint", "page_no", good.alias("good"),
        (good & F.coalesce(F.length(link) > 0, F.lit(False))).alias("leads_on"), brief.alias("records"),
    )
    return one_per_slot(facts, "page_no")


def page_walk(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """`page_facts` with whether the walk uses each page, and whether that walk completed.

    Page k+1 is used only when pages 1..k are all present and good, each with a non-empty
    `_metadata.next` link (in the payload or the body), and k < max_pages.
    """
    meta = pages.filter(F.col("page_no") >= 1)
    if max_pages is not None:
        meta = meta.withColumn("leads_on", F.col("leads_on") & (F.col("page_no") < F.lit(max_pages)))
    w = Window.partitionBy("poll_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    meta = meta.withColumn("_lead_before", F.coalesce(F.sum(F.col("leads_on").cast("int")).over(w), F.lit(0)))
    meta = meta.withColumn("used", F.col("good") & (F.col("_lead_before") == F.col("page_no") - 1))
    # The walk is complete unless its last used page links on to a page that is missing or bad.
    last = Window.partitionBy("poll_id")
    meta = meta.withColumn(
        "complete",
        ~F.coalesce(F.max_by(F.col("leads_on"), F.when(F.col("used"), F.col("page_no"))).over(last), F.lit(True)),
    )
    return meta.drop("_lead_before")


def merge_pages(landing: DataFrame, max_pages: int | None = None) -> DataFrame:
    """One row per record of the pages each paged poll's walk uses, in page order.

    Array records all count, repeats included; of records keyed by id, the latest page's is kept.
    """
    recs = page_walk(page_facts(landing), max_pages).filter("used").select(
        "poll_id", "endpoint", "page_no", "complete", F.inline("records")
    )
    # array records have no key: each is a group of its own, so none is replaced or piled up
    same_key = Window.partitionBy("poll_id", "key", *[F.when(F.col("key").isNull(), F.col(c)) for c in ("page_no", "pos")])
    last = recs.withColumn("_last", F.max("page_no").over(same_key)).filter("page_no = _last")
    return last.select("poll_id", "endpoint", "page_no", "pos", "record_id", "complete")


def _in_windows(landing: DataFrame) -> DataFrame:
    return landing.filter((route_kind(F.col("endpoint")) == "crimes") & F.col("window_no").isNotNull())


def window_facts(landing: DataFrame) -> DataFrame:
    """One short row per (poll, window): its outcome and the (pos, id) of its crime records."""
    ids = F.transform(V.records("payload", "crimes"), lambda r: F.struct(
        r["pos"].alias("pos"), integer_id(V.vget(r["rec"], "$.id")).alias("id"),
    ))
    facts = classify(parse(_in_windows(landing))).select(
        "response_id", "poll_id", "endpoint", "window_no", "outcome", ids.alias("ids")
    )
    return one_per_slot(facts, "window_no")


def backfill_windows(landing: DataFrame) -> DataFrame:
    """Per backfill walk: how many windows count, where and why the walk stopped."""
    return _walks(landing)[0]


def _walks(landing: DataFrame):
    """The walks, and the (poll_id, window_no, pos, id) of every record in their windows.

    Bodies are read once: the short facts are checkpointed, and all else is built from them.
    """
    rows = checkpointed(window_facts(landing))
    ids = rows.select("poll_id", "window_no", F.inline("ids"))
    first = ids.filter(F.col("id").isNotNull()).groupBy("poll_id", "id").agg(F.min("window_no").alias("window_no"))
    n_new = first.groupBy("poll_id", "window_no").agg(F.count(F.lit(1)).alias("n_new"))
    meta = (
        rows.select("poll_id", "endpoint", "window_no", "outcome", F.size("ids").alias("n_records"))
        .filter(F.col("window_no") >= 1)
        .join(n_new, ["poll_id", "window_no"], "left")
    )
    reason = (
        F.when(F.col("outcome") != "ok", "error")
        .when(F.coalesce(F.col("n_records"), F.lit(0)) <= 0, "empty")
        .when(F.coalesce(F.col("n_new"), F.lit(0)) == 0, "no_new_id")
    )
    w = Window.partitionBy("poll_id").orderBy("window_no")
    meta = meta.withColumn("_prev", F.coalesce(F.lag("window_no").over(w), F.lit(0)))
    # Candidate stops: a window that fails a rule, the first number of a gap, and the end.
    bad = meta.filter(reason.isNotNull()).select("poll_id", F.col("window_no").alias("k"), reason.alias("reason"))
    gaps = meta.filter(F.col("window_no") > F.col("_prev") + 1).select(
        "poll_id", (F.col("_prev") + 1).alias("k"), F.lit("missing").alias("reason")
    )
    ends = meta.groupBy("poll_id").agg((F.max("window_no") + 1).alias("k")).withColumn("reason", F.lit("end"))
    stops = bad.unionByName(gaps).unionByName(ends)
    stop = stops.groupBy("poll_id").agg(F.min_by(F.struct("k", "reason"), "k").alias("s"))
    endpoints = meta.groupBy("poll_id").agg(F.min("endpoint").alias("endpoint"))
    walks = stop.join(endpoints, "poll_id").select(
        "poll_id",
        "endpoint",
        (F.col("s.k") - 1).cast("int").alias("windows_used"),
        F.when(F.col("s.reason") != "end", F.col("s.k")).cast("int").alias("stop_window"),
        F.col("s.reason").alias("stop_reason"),
        (~F.col("s.reason").isin("error", "missing")).alias("complete"),
    )
    return walks, ids


def _newest(walks: DataFrame, ids: DataFrame) -> DataFrame:
    used = ids.join(walks.select("poll_id", "windows_used"), "poll_id").filter(
        (F.col("window_no") <= F.col("windows_used")) & F.col("id").isNotNull()
    )
    return used.groupBy("poll_id", "id").agg(
        F.min_by(F.struct("window_no", "pos"), F.struct("window_no", (-F.coalesce("pos", F.lit(0))).alias("p"))).alias("c")
    ).select("poll_id", "id", F.col("c.window_no").cast("int").alias("window_no"), F.col("c.pos").cast("int").alias("pos"))


def dedup_by_id(landing: DataFrame) -> DataFrame:
    """Each crime id once per walk: its newest (smallest) used window and last position there."""
    return _newest(*_walks(landing))


def used_window_records(landing: DataFrame):
    """Crime records chosen by each backfill walk, one per id, and the walks themselves.

    Returns (records, walks): records has poll_id, endpoint, fetched_at, response_id, window_no,
    pos and rec for the copy dedup_by_id keeps.
    """
    walks, ids = _walks(landing)
    chosen = _newest(walks, ids).withColumnRenamed("pos", "chosen_pos")
    rows = classify(parse(one_per_slot(_in_windows(landing), "window_no")))
    exploded = rows.filter(F.col("outcome") == "ok").select(
        "poll_id", "window_no", "response_id", "endpoint", "fetched_at",
        F.inline(V.records("payload", "crimes")),
    ).withColumn("id", integer_id(V.vget("rec", "$.id")))
    picked = exploded.join(chosen, ["poll_id", "id", "window_no"], "inner").filter(
        F.col("pos").eqNullSafe(F.col("chosen_pos"))
    )
    return picked.drop("chosen_pos", "id"), walks
