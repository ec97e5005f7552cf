"""Tolerant decoding of JSON trade messages, all in JVM-side expressions.

A message is kept when its value is UTF-8 text holding exactly one JSON
object (white space aside).  Each field then decodes on its own: a bad field
becomes NULL and never drops the message.  Spark's VARIANT type keeps the JSON
type of every value, which is what tells a quoted "12.5" from 12.5 and a
string trade_id from a number.

Spark's JSON parser stops after the first complete value, so trailing text
such as ``{"a":1} junk`` would parse.  The object is therefore parsed inside
two wrappers, ``{"k": <text>}`` and ``[<text>]``: text after the object breaks
the first wrapper unless it starts with ``}``, and the second unless it
starts with ``]``, so only a single complete object passes both.

An object may name a field twice; its last value counts.  Spark takes that
only under a setting of the session, which decoding switches on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five trade fields and their SQL types, in table order.
TRADE_FIELDS = ["trade_id", "symbol", "price", "volume", "trade_time"]
TRADE_TYPES = {
    "trade_id": "string",
    "symbol": "string",
    "price": "double",
    "volume": "int",
    "trade_time": "timestamp_ntz",
}
TRADE_DDL = ", ".join(f"{name} {TRADE_TYPES[name]}" for name in TRADE_FIELDS)

_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_TEXT = r"^-?[0-9]+\z"
_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def value_text(value: Column) -> Column:
    """The message bytes as text, NULL when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def _parse_stage(value: Column) -> list[Column]:
    """Columns computed once per message: the wrapped parse, the single-text check and the mark of an object."""
    text = value.cast("string")
    return [
        F.call_function("is_valid_utf8", text).alias("_utf8"),
        F.call_function("try_parse_json", F.concat(F.lit('{"k":'), text, F.lit("}"))).alias("_wrapped"),
        (F.call_function("json_array_length", F.concat(F.lit("["), text, F.lit("]"))) == 1).alias("_single"),
        # A JSON text is an object if it begins like one, which is much cheaper to see than its type with all fields.
        (text.startswith("{") | F.ltrim(text, F.lit(" \t\n\r")).startswith("{")).alias("_braced"),
    ]


def _reason_from_stage(value: Column) -> Column:
    valid_json = F.coalesce(F.col("_utf8") & F.col("_wrapped").isNotNull() & F.col("_single"), F.lit(False))
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.octet_length(value) == 0, F.lit("empty"))
            .when(~valid_json, F.lit("not_json"))
            .when(~F.col("_braced"), F.lit("not_object")))


def with_decode_state(records: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_reason`` (why the message is dropped, NULL if kept) and ``_obj``.

    Reasons: 'null_value', 'empty', 'not_json' (not UTF-8, or not exactly one
    JSON text) and 'not_object' (valid JSON that is not an object).  ``_obj``
    is the message as a VARIANT object when it decodes.  Each message is
    parsed once; later steps reuse the parsed value.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = records.select("*", *_parse_stage(F.col(value)))
    reason = _reason_from_stage(F.col(value))
    inner = F.call_function("variant_get", F.col("_wrapped"), F.lit("$.k"))
    out = staged.select("*", reason.alias("_reason"))
    return out.select("*", F.when(F.col("_reason").isNull(), inner).alias("_obj")) \
        .drop("_utf8", "_wrapped", "_single", "_braced")


def decodable(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``_obj`` of the records that decode; the others give no row.

    The rows are dropped by a generator over a zero- or one-element array
    rather than a filter: Catalyst would push a filter on ``_obj`` below the
    projections and parse every message twice, the first time before any
    repartitioning.
    """
    state = with_decode_state(records.select(*keep, "value"))
    one = F.array(F.struct(*[F.col(c) for c in keep], F.col("_obj").alias("_obj")))
    return state.select(F.inline(F.when(F.col("_obj").isNotNull(), one)))


def _field(obj: Column, name: str) -> Column:
    return F.call_function("variant_get", obj, F.lit(f"$['{name}']"))


def _type_of(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def _as(v: Column, sql_type: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(sql_type))


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")


def iso_timestamp_millis(text: Column) -> Column:
    """ISO-8601 ``YYYY-MM-DDThh:mm:ss[.f{1,9}]`` text as TIMESTAMP_NTZ cut to milliseconds.

    Anything else (a space for T, a zone or offset, impossible dates) is NULL.
    No time zone is applied: the result is the wall-clock time as written.
    """
    to_millis = F.substring(text, 1, len("YYYY-MM-DDThh:mm:ss.fff"))
    return F.when(text.rlike(_ISO_TEXT), to_millis.try_cast("timestamp_ntz"))


def decode_field(obj: Column, name: str) -> Column:
    """One trade field of a decoded object, NULL when missing or bad."""
    return decode_value(_field(obj, name), name)


def decode_value(v: Column, name: str, t: Column | None = None) -> Column:
    """A field's VARIANT value decoded by the rules of trade field ``name``.

    ``name`` 'string' decodes any string field.  ``t`` may carry the value's
    type name (``schema_of_variant``) when it is already computed.
    """
    t = _type_of(v) if t is None else t
    if name in ("trade_id", "symbol", "string"):
        return F.when(t == "STRING", _as(v, "string"))
    if name == "price":
        text = _as(v, "string")
        return (F.when(_is_number(t), _as(v, "double"))
                .when((t == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double")))
    if name == "volume":
        as_double = _as(v, "double")
        # A double can't tell 10.00000000000000001 from 10; a decimal can, where the value fits.
        exact = _as(v, "decimal(38,27)")
        is_whole = (as_double == F.floor(as_double)) & F.coalesce(exact == F.floor(exact), F.lit(True))
        whole = is_whole & as_double.between(-2147483648, 2147483647)
        text = _as(v, "string")
        return (F.when(t == "BIGINT", _as(v, "int"))  # NULL beyond the type's range
                .when(_is_number(t) & whole, as_double.cast("int"))
                .when((t == "STRING") & text.rlike(_INTEGER_TEXT), text.try_cast("int")))
    if name == "trade_time":
        return F.when(t == "STRING", iso_timestamp_millis(_as(v, "string")))
    raise ValueError(f"unknown trade field {name}")


def value_state(v: Column, name: str) -> Column:
    """'missing', 'json_null', 'invalid' or 'valid' for a field's VARIANT value."""
    return (F.when(v.isNull(), F.lit("missing"))
            .when(F.call_function("is_variant_null", v), F.lit("json_null"))
            .when(decode_value(v, name).isNull(), F.lit("invalid"))
            .otherwise(F.lit("valid")))


def object_field(obj: Column, name: str) -> Column:
    """A top-level field of a decoded object as VARIANT (NULL when the name is absent)."""
    return _field(obj, name)


def decode_trades(records: DataFrame, keep: list[str] | None = None,
                  extra_strings: list[str] | None = None) -> DataFrame:
    """Typed trade rows from log records; undecodable messages give no row.

    ``keep`` names record columns carried through (partition, offset, ...);
    ``extra_strings`` names further top-level string fields to extract.
    """
    keep = keep or []
    names = TRADE_FIELDS + list(extra_strings or [])
    with_obj = decodable(records, keep)
    # Each stage is its own projection, so a field's value and its type
    # name are computed once rather than in every branch that tests them.
    fields = with_obj.select(*keep, *[_field(F.col("_obj"), n).alias(f"_v_{n}") for n in names])
    typed = fields.select("*", *[_type_of(F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names])
    cols = [F.col(c) for c in keep]
    cols += [decode_value(F.col(f"_v_{n}"), n, F.col(f"_t_{n}")).alias(n) for n in TRADE_FIELDS]
    cols += [decode_value(F.col(f"_v_{n}"), "string", F.col(f"_t_{n}")).alias(n) for n in (extra_strings or [])]
    return typed.select(*cols)
