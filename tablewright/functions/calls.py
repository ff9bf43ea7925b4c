"""Parameter rules of the two services, as column expressions.

``/gen`` takes ``name`` (default ``mytable``), ``n`` (default 5, 0..2^31-1)
and ``namenode`` (default ``file:///``); ``/request`` takes ``name``. Paths are
matched after cutting a ``;`` suffix (such as a session id) and one trailing
slash; case matters. Table names are plain identifiers and compare in lower
case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NAME = "mytable"
DEFAULT_N = "5"
DEFAULT_NAMENODE = "file:///"
MAX_N = 2147483647

IDENTIFIER = r"\A[A-Za-z_][A-Za-z0-9_]*\z"
# ASCII white space trimmed around n: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "[ \\t\\n\\x0B\\f\\r]"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def service_of(path: Column) -> Column:
    """``'gen'``, ``'request'`` or null for a request path as sent."""
    base = F.regexp_replace(F.substring_index(path, ";", 1), "/\\z", "")
    return F.when(base == "/gen", F.lit("gen")).when(base == "/request", F.lit("request"))


def _or_default(c: Column, default: str) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def resolved_name(name: Column) -> Column:
    return _or_default(name, DEFAULT_NAME)


def name_ok(name: Column) -> Column:
    return resolved_name(name).rlike(IDENTIFIER)


def _n_text(n: Column) -> Column:
    return F.regexp_replace(_or_default(n, DEFAULT_N), f"\\A{_WS}+|{_WS}+\\z", "")


def n_ok(n: Column) -> Column:
    """n (or its default) is an optional sign and ASCII digits after trimming."""
    return _n_text(n).rlike(_SIGNED_DIGITS)


def n_value(n: Column) -> Column:
    """The INT value of n when it is well formed and within 0..2^31-1, else null.
    Digits of any length are handled without overflow: leading zeros are
    dropped and more than ten significant digits is out of range."""
    t = _n_text(n)
    negative = t.startswith("-")
    magnitude = F.regexp_replace(F.regexp_replace(t, "\\A[+-]", ""), "\\A0+", "")
    as_long = F.when(magnitude == "", F.lit(0).cast("bigint")).otherwise(magnitude.try_cast("bigint"))
    in_range = (
        t.rlike(_SIGNED_DIGITS)
        & (F.length(magnitude) <= 10)
        & ((~negative) | (magnitude == ""))
        & (as_long <= MAX_N)
    )
    return F.when(in_range, as_long.cast("int"))


def resolved_namenode(namenode: Column) -> Column:
    return _or_default(namenode, DEFAULT_NAMENODE)
