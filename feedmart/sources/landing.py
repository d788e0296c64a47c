"""Reading landed API responses: parse, classify, unwrap and route them.

The landing table holds one row per API response (`response_id`, `endpoint`, `poll_id`,
`fetched_at`, `page_no`, `window_no`, `url`, `body`).  A response may be re-delivered as an
identical copy, so every reader first keeps one row per `response_id`.  Bodies are parsed once
into Variant with `try_parse_json`, so broken JSON stays visible as a NULL document instead of
failing the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import variant as V
from feedmart.functions.text import redact_secrets, route_kind, team_id
from feedmart.session import checkpointed

META_COLUMNS = ["response_id", "endpoint", "poll_id", "fetched_at", "page_no", "window_no"]


# Copies of a response are identical rows, so grouping on the metadata columns as well as the id
# keeps exactly one row per response_id, and lets filters on those columns (endpoint, poll,
# page, window, fetch time) move below the de-duplication, down to the scan.
COPY_KEY = ["response_id", "endpoint", "poll_id", "fetched_at", "page_no", "window_no"]


# Bodies up to this size always fit the JSON parser's limits.
PARSED_BYTES = 64 * 1024 * 1024


# Places of this many rows fit every executor's memory (24 bytes each).
MOST_PLACES = 1_000_000


def distinct_responses(landing: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """One row per response_id (copies of a response are identical rows), without those in `loaded`.

    Rows to leave out are found on a scan of the ids alone and then skipped by their place in the files, so
    bodies are read where they lie and not shuffled, unless the landing has fewer files than there are cores: then it is
    dealt out, which lets all cores parse it.  Rows without a place in a file, and a landing with more than MOST_PLACES
    rows to leave out, are grouped by their ids instead.
    """
    places = _places_to_skip(landing, loaded)
    if places is None:
        once = landing.dropDuplicates([c for c in COPY_KEY if c in landing.columns])
        return once if loaded is None else once.join(loaded.select("response_id"), "response_id", "left_anti")
    once = landing.selectExpr("*", *_PLACE).join(F.broadcast(places), ["response_id", "_file", "_row"], "left_anti").select(landing.columns)
    return once if len(landing._jdf.inputFiles()) >= landing.sparkSession.sparkContext.defaultParallelism else once.repartition("response_id")


_PLACE = ["xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"]


def _places_to_skip(landing: DataFrame, loaded: DataFrame | None) -> DataFrame | None:
    """Places of further copies and of loaded responses; None if they cannot be told or are too many."""
    if not landing._jdf.inputFiles():
        return None
    try:
        rows = landing.selectExpr("response_id", *_PLACE)
    except AnalysisException:
        return None
    place = F.struct("_file", "_row")
    copied = rows.groupBy("response_id").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    skipped = rows.join(copied, "response_id").filter(place != F.col("first")).select(rows.columns)
    if loaded is not None:
        skipped = skipped.unionByName(rows.join(loaded.select("response_id"), "response_id", "left_semi"))
    skipped = checkpointed(skipped)
    return skipped if skipped.count() <= MOST_PLACES else None


def for_endpoints(landing: DataFrame, prefix: str | None = None, suffix: str | None = None) -> DataFrame:
    """Narrow the landing to endpoint names with a prefix and suffix (pushed down to the scan)."""
    cond = F.lit(True)
    if prefix:
        cond = cond & F.col("endpoint").startswith(prefix)
    if suffix:
        cond = cond & F.col("endpoint").endswith(suffix)
    return landing.filter(cond)


def parse(responses: DataFrame) -> DataFrame:
    """Add `doc`, the parsed body (NULL when the body is not valid JSON).

    The parse sits in a one-element explode: filters that read `doc` stay above it, where a plain
    projection would be copied into them and parse the body once for every mention.
    """
    return responses.select("*", F.explode(F.array(F.try_parse_json("body"))).alias("doc"))


def body_kind(body: Column, doc: Column) -> Column:
    """JSON type of a parsed body, read from its first non-blank character (cheap for big bodies)."""
    first = F.regexp_extract(body, r"^\s*(\S)", 1)
    return F.when(doc.isNotNull(), (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    ))


def outcome(body: Column, doc: Column) -> Column:
    """'malformed', 'empty', 'error' or 'ok' for one response, or 'too_large'.

    The parser gives nothing for bodies past its size limit, valid or not; a long body without a
    document is therefore called 'too_large', which loads treat as a failed response.
    Empty means blank, or JSON null, false, 0, '', {} or [].  The whole-body tests read the body
    text (its first character, or an empty-container pattern) rather than the parsed document.
    """
    blank = body.isNull() | body.rlike(r"^\s*$")
    kind = body_kind(body, doc)
    falsy = (
        (kind == "null")
        | ((kind == "boolean") & ~F.coalesce(F.try_variant_get(doc, "$", "boolean"), F.lit(True)))
        | ((kind == "number") & (F.try_variant_get(doc, "$", "double") == 0))
        | ((kind == "string") & (F.try_variant_get(doc, "$", "string") == ""))
        | ((kind == "object") & body.rlike(r"^\s*\{\s*\}\s*$"))
        | ((kind == "array") & body.rlike(r"^\s*\[\s*\]\s*$"))
    )
    return (
        F.when(blank, "empty")
        .when(doc.isNull() & (F.octet_length(body) > PARSED_BYTES), "too_large")
        .when(doc.isNull(), "malformed")
        .when(F.coalesce(falsy, F.lit(False)), "empty")
        .when((kind == "object") & V.vget(doc, "$.error").isNotNull(), "error")
        .otherwise("ok")
    )


def classify(parsed: DataFrame) -> DataFrame:
    """Add outcome, error_code, error_message, and for good responses payload and wrapped."""
    doc = F.col("doc")
    err = V.vget(doc, "$.error")
    code = V.vget(err, "$.code")
    data = V.vget(doc, "$.data")
    use_data = (body_kind(F.col("body"), doc) == "object") & V.present(data)
    return (
        parsed.withColumn("outcome", outcome(F.col("body"), doc))
        .withColumn(
            "error_code",
            F.when((F.col("outcome") == "error") & V.is_integer(code), V.as_long(code, text=None)),
        )
        .withColumn(
            "error_message",
            F.when(F.col("outcome") == "error", V.as_string_only(V.vget(err, "$.error"))),
        )
        .withColumn("wrapped", F.when(F.col("outcome") == "ok", use_data))
        .withColumn("payload", F.when(F.col("outcome") == "ok", F.when(use_data, data).otherwise(doc)))
    )


def responses(landing: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Distinct, parsed and classified responses, without those whose id is in `loaded`.

    A frame that is already classified (it has `outcome` and `payload`) is returned as it is, so
    a job can classify the landing once, stage it, and hand it to several loaders.
    """
    if {"outcome", "payload"} <= set(landing.columns):
        return landing if loaded is None else landing.join(loaded.select("response_id"), "response_id", "left_anti")
    return classify(parse(distinct_responses(landing, loaded)))


def response_facts(landing: DataFrame, *facts) -> DataFrame:
    """The id of each distinct response with some short facts about it.

    Copies of a response give the same facts, so they are dropped after the bodies have been read:
    only the facts are shuffled, never the bodies.
    """
    if {"outcome", "payload"} <= set(landing.columns):
        return landing.select("response_id", *facts)
    return classify(parse(landing)).select("response_id", *facts).distinct()


def good(landing: DataFrame) -> DataFrame:
    """Usable responses only, with their payload."""
    return responses(landing).filter(F.col("outcome") == "ok")


def scan_responses(landing: DataFrame) -> DataFrame:
    """Metadata of each distinct response, the JSON type of its body and its length in characters."""
    return response_facts(
        landing,
        *META_COLUMNS[1:],
        body_kind(F.col("body"), F.col("doc")).alias("json_kind"),
        F.char_length("body").cast("bigint").alias("body_chars"),
    )


def split_errors(landing: DataFrame) -> DataFrame:
    """Outcome of each distinct response, with the API's error code and message for errors."""
    return response_facts(landing, "endpoint", "outcome", "error_code", "error_message")


def response_log(landing: DataFrame) -> DataFrame:
    """`split_errors` with each response's poll, fetch time and masked URL, for a log table."""
    return response_facts(
        landing, "endpoint", "poll_id", "fetched_at", "outcome", "error_code", "error_message",
        redact_secrets(F.col("url")).alias("url_masked"),
    )


def unwrap_envelope(landing: DataFrame) -> DataFrame:
    """For each usable response: whether a 'data' wrapper was used and the payload's keys."""
    facts = response_facts(landing, "outcome", "wrapped", V.object_keys("payload").alias("payload_keys"))
    return facts.filter(F.col("outcome") == "ok").drop("outcome")


def route_by_endpoint(landing: DataFrame) -> DataFrame:
    """Per distinct endpoint: the transform kind, the team id in the name and its response count."""
    return (
        landing.groupBy("endpoint")
        .agg(F.count_distinct("response_id").alias("responses"))
        .select(
            "endpoint",
            route_kind(F.col("endpoint")).alias("kind"),
            team_id(F.col("endpoint")).alias("team_id"),
            "responses",
        )
    )


def with_kind(landing: DataFrame) -> DataFrame:
    """The landing with each response's transform kind (NULL when its endpoint has none)."""
    return landing.withColumn("kind", route_kind(F.col("endpoint")))


def poll_times(landing: DataFrame) -> DataFrame:
    """One row per poll: its smallest endpoint, earliest fetch time, responses and good responses."""
    classified = response_facts(landing, "endpoint", "poll_id", "fetched_at", "outcome")
    return classified.groupBy("poll_id").agg(
        F.min("endpoint").alias("endpoint"),
        F.min("fetched_at").alias("server_timestamp"),
        F.count("response_id").alias("responses"),
        F.count(F.when(F.col("outcome") == "ok", F.col("response_id"))).alias("good"),
    )


def redact_urls(landing: DataFrame) -> DataFrame:
    """Masked request URL of each distinct response."""
    return distinct_responses(landing.select("response_id", "url")).select(
        "response_id", redact_secrets(F.col("url")).alias("url_masked")
    )
