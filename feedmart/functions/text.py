"""Scalar helpers on text and numbers: endpoint parsing, secret masking and rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.variant import col

# Response kinds a landed endpoint can route to.
KINDS = ["basic", "crimes", "currency", "items", "members", "user"]


def team_id(endpoint: str | Column) -> Column:
    """The digits between 'faction_' and the next '_' of an endpoint name, as a long."""
    digits = F.regexp_extract(F.lower(col(endpoint)), r"faction_([0-9]+)_", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def endpoint_is(prefix: str, suffix: str = "", endpoint: str | Column = "endpoint") -> Column:
    """Endpoint names of the form <prefix><digits><suffix>, e.g. v2_faction_<team>_crimes.

    The prefix and suffix tests are plain string predicates, which Parquet scans can use to skip
    row groups; the pattern then checks the digits in between.
    """
    e = col(endpoint)
    cond = e.startswith(prefix)
    if suffix:
        cond = cond & e.endswith(suffix)
    return cond & e.rlike(f"^{prefix}[0-9]+{suffix}$")


def route_kind(endpoint: str | Column) -> Column:
    """The transform kind of an endpoint name.

    Lower-case and split on '_'; if a token is 'faction' and the token two places after its first
    occurrence is a kind, that wins; otherwise the first token that is a kind; otherwise NULL.
    """
    tokens = F.split(F.lower(col(endpoint)), "_")
    kinds = F.array(*[F.lit(k) for k in KINDS])
    at = F.array_position(tokens, "faction")
    after_faction = F.when(at > 0, F.try_element_at(tokens, (at + 2).cast("int")))
    faction_kind = F.when(F.array_contains(kinds, after_faction), after_faction)
    first_kind = F.try_element_at(F.filter(tokens, lambda t: F.array_contains(kinds, t)), F.lit(1))
    return F.coalesce(faction_kind, first_kind)


def redact_secrets(url: str | Column) -> Column:
    """Mask API keys: every `key=` value up to '&', then every run of 16+ ASCII letters/digits."""
    step1 = F.regexp_replace(col(url), r"key=[^&]*", "key=***")
    return F.regexp_replace(step1, r"[A-Za-z0-9]{16,}", "***")


def round_half_away(x: Column) -> Column:
    """Round a double to a whole number, halves away from zero."""
    return F.signum(x) * F.floor(F.abs(x) + F.lit(0.5))


def round_cents_half_even(x: Column) -> Column:
    """Round a double to 2 decimals with halves to even on the value times 100 (as pandas does)."""
    return F.rint(x * 100) / 100


def plain_digits(x: Column) -> Column:
    """A whole number written as plain decimal digits (no fraction or exponent)."""
    return x.cast("decimal(38,0)").cast("string")
