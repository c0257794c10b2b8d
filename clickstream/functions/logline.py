"""Column expressions that parse classic load-balancer access-log lines.

A line is split into tokens on runs of ASCII whitespace (space, tab, newline,
vertical tab, form feed, carriage return); trailing whitespace adds no token
and leading whitespace makes token 0 empty.  Only three tokens are used:

* token 0, the request time, e.g. ``2026-03-02T14:07:51.402716Z``;
* token 2, the client as ``ip:port``;
* token 12, the URL, used verbatim.

A line is kept only if these rules hold, checked in this order; the first one
that fails is the line's reject reason:

1. ``too_few_tokens`` -- the line has at least 13 tokens;
2. ``bad_timestamp`` -- the first 25 characters of token 0 exist and are a
   valid ``yyyy-MM-ddTHH:mm:ss.fffff`` date-time;
3. ``bad_zone`` -- the 27th character of token 0 exists and is ``Z``;
4. ``bad_client`` -- token 2 split on ``:``, trailing empty parts dropped,
   has exactly two parts (so IPv6 addresses and clients without a port fail).

The time is those 25 characters read as UTC, so a sixth fraction digit is
dropped rather than rounded.  The client is the part before the colon and may
be empty.  Everything is a built-in expression, so parsing runs inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_TOKENS = 13
TS_TOKEN, CLIENT_TOKEN, URI_TOKEN = 0, 2, 12

# Reject reasons, in the order the rules are checked.
TOO_FEW_TOKENS = "too_few_tokens"
BAD_TIMESTAMP = "bad_timestamp"
BAD_ZONE = "bad_zone"
BAD_CLIENT = "bad_client"
REJECT_REASONS = (TOO_FEW_TOKENS, BAD_TIMESTAMP, BAD_ZONE, BAD_CLIENT)
KEPT = "kept"

_WS = r"[ \t\n\x0B\f\r]"
_TS_PREFIX_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{5}$"
_CLIENT_RE = r"^[^:]*:[^:]+:*\z"  # unlike $, \z doesn't match before a line end such as U+0085


def tokens(line: Column) -> Column:
    """Whitespace tokens of a line, ignoring trailing whitespace."""
    stripped = F.regexp_replace(line, _WS + r"+\z", "")
    return F.split(stripped, _WS + "+")


def _token(toks: Column, i: int) -> Column:
    return F.get(toks, F.lit(i))


def _ts_prefix(tok0: Column) -> Column:
    return F.substring(tok0, 1, 25)


def parse_time(tok0: Column) -> Column:
    """The first 25 characters of token 0 as a UTC timestamp, or null."""
    prefix = _ts_prefix(tok0)
    parsed = F.try_to_timestamp(F.concat(prefix, F.lit("Z")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSX"))
    return F.when(prefix.rlike(_TS_PREFIX_RE), parsed)


def reject_reason(toks: Column, ts: Column) -> Column:
    """The first rule a tokenized line breaks, or null when it is kept.

    ``ts`` is :func:`parse_time` of token 0, passed in so that it is computed once.
    """
    tok0 = _token(toks, TS_TOKEN)
    return (F.when(F.size(toks) < MIN_TOKENS, F.lit(TOO_FEW_TOKENS))
             .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
             .when(F.substring(tok0, 27, 1) != F.lit("Z"), F.lit(BAD_ZONE))
             .when(~_token(toks, CLIENT_TOKEN).rlike(_CLIENT_RE), F.lit(BAD_CLIENT)))


def _text(value: Column) -> Column:
    """A field as written; null when empty or ``-``."""
    return F.when(~value.isin("", "-"), value)


def _number(value: Column, kind: str) -> Column:
    """A field of ASCII digits as a number; null for anything else, and for numbers too large for ``kind``."""
    digits = r"^[0-9]+(\.[0-9]+)?\z" if kind == "double" else r"^[0-9]+\z"
    number = value.try_cast(kind)
    if kind == "double":
        number = F.when(number < float("inf"), number)
    return F.when(value.rlike(digits), number)


def user_agent(line: Column) -> Column:
    """What stands between the third and fourth double quote of a line; null with fewer than four."""
    parts = F.split(line, '"', 5)
    return F.when(F.size(parts) == 5, F.get(parts, F.lit(3)))


def _after_agent(line: Column, place: int) -> Column:
    """The ``place``-th run of non-whitespace after the fourth double quote, counted from zero."""
    return F.get(tokens(F.ltrim(F.get(F.split(line, '"', 5), F.lit(4)), F.lit(" \t\n\x0B\f\r"))), F.lit(place))


def access_fields(line: Column, toks: Column) -> dict[str, Column]:
    """The typed fields of a valid line besides client, time and URL.

    Failed requests write ``-`` and ``-1`` where the backend would have answered; those are null.
    """
    return {
        "balancer": _text(_token(toks, 1)),
        "client_port": _number(F.get(F.split(_token(toks, CLIENT_TOKEN), ":"), F.lit(1)), "int"),
        "backend": _text(_token(toks, 3)),
        "request_s": _number(_token(toks, 4), "double"),
        "backend_s": _number(_token(toks, 5), "double"),
        "response_s": _number(_token(toks, 6), "double"),
        "lb_status": _number(_token(toks, 7), "int"),
        "backend_status": _number(_token(toks, 8), "int"),
        "received_bytes": _number(_token(toks, 9), "bigint"),
        "sent_bytes": _number(_token(toks, 10), "bigint"),
        "method": _text(F.regexp_replace(_token(toks, 11), '^"', "")),
        "protocol": _text(F.regexp_replace(_token(toks, 13), r'"\z', "")),
        "user_agent": _text(user_agent(line)),
        "tls_cipher": _text(_after_agent(line, 0)),
        "tls_version": _text(_after_agent(line, 1)),
    }


def parse_lines(df: DataFrame, line: str = "line", more: Iterable[str] = ()) -> DataFrame:
    """Append ``client, ts, uri, reject_reason`` to a DataFrame of raw lines, and ``more`` of :func:`access_fields`.

    All but ``reject_reason`` are null for rejected lines.  Tokens and the
    time are projected once and the fields come out of a generator, so the
    optimizer neither copies the split into every expression that uses it nor
    into filters on the result.
    """
    cols = df.columns
    toks = df.select(*cols, tokens(F.col(line)).alias("_toks"))
    timed = toks.select(*cols, "_toks", parse_time(_token(F.col("_toks"), TS_TOKEN)).alias("_ts"))
    judged = timed.select(*cols, "_toks", "_ts", reject_reason(F.col("_toks"), F.col("_ts")).alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    typed = access_fields(F.col(line), F.col("_toks"))
    fields = F.struct(
        F.when(ok, F.substring_index(_token(F.col("_toks"), CLIENT_TOKEN), ":", 1)).alias("client"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, _token(F.col("_toks"), URI_TOKEN)).alias("uri"),
        F.col("reject_reason").alias("reject_reason"),
        *(F.when(ok, typed[name]).alias(name) for name in more))
    # The one-row generator is a barrier: filters on the parsed fields stay
    # above it instead of being pushed down with a copy of the split inlined.
    return judged.select(*cols, F.inline(F.array(fields)))
