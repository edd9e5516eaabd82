"""Column-level functions shared by the models.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake import schemas

# Text written for a NULL part of a surrogate key, and the separator between
# parts. Keys built elsewhere with the same convention compare equal.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"
SURROGATE_KEY_SEPARATOR = "-"

# Player availability codes and their meanings.
STATUS_NAMES = {
    "a": "Available",
    "u": "Unavailable",
    "s": "Suspended",
    "i": "Injured",
    "d": "Doubtful",
    "n": "Not playing",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def history_json_schema(columns: Iterable[str] | None = None) -> T.StructType:
    """Schema for parsing a payload body: only ``history`` is read, and of it what ``columns`` need.

    Every leaf is read as text. Spark's JSON reader keeps the literal text of
    a number for a string field, so ``"0.45"`` and ``0.45`` both become the
    text ``0.45``; the typed cast happens afterwards in
    :func:`json_extract_typed`. Reading leaves as doubles directly would turn
    quoted numbers into NULL without an error.
    """
    element = T.StructType([T.StructField(key, T.StringType(), True)
                            for key, _, _ in schemas.history_fields(columns)])
    return T.StructType([T.StructField("history", T.ArrayType(element, True), True)])


def parse_history(data: Column | str, failfast: bool = True, columns: Iterable[str] | None = None) -> Column:
    """The ``history`` array of a JSON body; NULL when the body is NULL or has no history."""
    options = {"mode": "FAILFAST"} if failfast else {"mode": "PERMISSIVE"}
    return F.from_json(_col(data), history_json_schema(columns), options).getField("history")


def parse_history_numbers(data: Column | str, failfast: bool = True, columns: Iterable[str] | None = None) -> Column:
    """:func:`parse_history` with the whole-number fields as integers; the other leaves stay text.

    The JSON reader gives integers written as plain digits directly, which takes
    half the time of reading text and casting it. A body in which that leaves
    any of these fields NULL is read again as text: the number may be quoted
    or written otherwise, or be really missing.
    """
    fields = schemas.history_fields(columns)
    element = T.StructType([T.StructField(key, dtype if isinstance(dtype, T.LongType) else T.StringType()) for key, _, dtype in fields])
    direct = F.from_json(_col(data), T.StructType([T.StructField("history", T.ArrayType(element))])).getField("history")

    def incomplete(e: Column) -> Column:
        return reduce(Column.__or__, [e.getField(key).isNull() for key, _, dtype in fields if isinstance(dtype, T.LongType)], e.isNull())

    def from_text(e: Column) -> Column:
        return F.struct(*[(_typed(e.getField(key), dtype) if isinstance(dtype, T.LongType) else e.getField(key)).alias(key)
                          for key, _, dtype in fields])

    def complete(history: Column) -> Column:
        again = F.transform(parse_history(data, failfast, columns), from_text)
        return F.when(history.isNull() | F.exists(history, incomplete), again).otherwise(history)

    # As an element of an array, the parsed history is computed once for all its uses.
    return F.get(F.transform(F.array(direct), complete), F.lit(0))


def read_text(text: Column, dtype: T.DataType) -> Column:
    """Text as ``dtype``, or NULL where it cannot be read.

    Whole numbers are integers however they are written (``90``, ``90.0``,
    ``9e1``); plain digits are read exactly, also beyond 2^53. A fraction is no
    integer.
    """
    if not isinstance(dtype, T.LongType):
        return text.try_cast(dtype)
    number = text.try_cast("decimal(38,10)")
    return F.coalesce(text.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Text as :func:`read_text` reads it; the plain cast is only reached by text that cannot be read, and fails on it."""
    return F.coalesce(read_text(text, dtype), text.cast(dtype))


def json_extract_typed(element: Column | str, columns: Iterable[str] | None = None) -> list[Column]:
    """Typed, renamed columns from one element of :func:`parse_history_numbers`; only ``columns`` if given.

    A value that cannot be read as its type fails the job. A
    missing key or JSON null gives NULL. ``kickoff_time`` is ISO-8601 text in
    UTC and becomes a timestamp without zone. ``value`` is converted from
    tenths to units.
    """
    e = _col(element)
    out = []
    for key, name, dtype in schemas.history_fields(columns):
        c = e.getField(key).cast(dtype)
        if key == "value":
            c = scale_units(c, 10)
        out.append(c.alias(name))
    return out


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL with a default in the named columns, keeping column order."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def scale_units(value: Column | str, divisor: float) -> Column:
    """True division as a double, e.g. a price in tenths to units."""
    return _col(value).cast("double") / F.lit(float(divisor))


def decode_codes(code: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Map exact codes to names; anything else, NULL included, passes through."""
    mapping = STATUS_NAMES if mapping is None else mapping
    c = _col(code)
    expr = None
    for key, name in mapping.items():
        expr = F.when(c == key, F.lit(name)) if expr is None else expr.when(c == key, F.lit(name))
    return c if expr is None else expr.otherwise(c)


def pick_by_flag(flag: Column | str, if_true: Column | str, otherwise: Column | str) -> Column:
    """``if_true`` where the flag is true; a false or NULL flag takes ``otherwise``."""
    return F.when(_col(flag), _col(if_true)).otherwise(_col(otherwise))


def indicator(condition: Column) -> Column:
    """1 where the condition is true, else 0 (NULL gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def round_metrics(df: DataFrame, columns: list[str], scale: int = 3) -> DataFrame:
    """Round columns to ``scale`` places, halves away from zero."""
    return df.withColumns({c: F.round(F.col(c), scale) for c in columns})


def rank_difference(own: Column | str, opponent: Column | str) -> Column:
    """Own league position minus the opponent's; positive means a stronger opponent."""
    return _col(own) - _col(opponent)


def surrogate_key(*columns: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced first."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_KEY_NULL)) for c in columns]
    return F.md5(F.concat_ws(SURROGATE_KEY_SEPARATOR, *parts))


def datetime_now_utc() -> datetime:
    """The current UTC time without zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def build_time(as_of: datetime | None = None) -> Column:
    """The build time as a zone-less UTC timestamp literal.

    The value is fixed on the Python side, so every row of every model of
    one build carries the same time, whichever query reads it.
    """
    when = as_of or datetime_now_utc()
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def audit_timestamp(df: DataFrame, as_of: datetime | None = None, column: str = "updated_at") -> DataFrame:
    """Stamp every row with the build time."""
    return df.withColumn(column, build_time(as_of))
