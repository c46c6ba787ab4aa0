"""Decoding of log messages: call payloads, transit payloads and event keys.

Payloads are JSON text.  Decoding stays in built-in expressions
(``from_json``, ``try_parse_json``, ``variant_get``) so it runs inside
whole-stage code generation, with no Python in the hot path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard import schemas

_JSON_BLANKS = " \t\n\r"


def object_text(text: Column) -> Column:
    """Whether text starts and ends like a JSON object, JSON white space aside."""
    trimmed = F.btrim(text, F.lit(_JSON_BLANKS))
    return F.startswith(trimmed, F.lit("{")) & F.endswith(trimmed, F.lit("}"))


def as_array(text: Column) -> Column:
    """The text as the only element of a JSON array.

    The JSON parsers stop after the first value and ignore what follows; inside
    an array, an object followed by more text is an error or a second element.
    """
    return F.concat(F.lit("["), text, F.lit("]"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message position; exact repeats of a row collapse.

    Rows at one (topic, kafka_partition, kafka_offset) are exact copies, so
    every column derived from them agrees too.  De-duplicating on all
    columns is then the same as de-duplicating on the position, and it
    groups by hashing instead of sorting.  Apply it after projecting to the
    columns a job needs: the shuffle then carries only those, and partial
    aggregation drops local repeats first.
    """
    return df.distinct()


def decoded_once(columns) -> Column:
    """Emit decoded columns through a one-row generator.

    A filter on a decoded column (``readable``, ``crime_id IS NOT NULL``)
    would otherwise be pushed below the projection and re-run the JSON
    parse; predicates are not pushed below a generator's output, so each
    payload is parsed exactly once.
    """
    return F.inline(F.array(F.struct(*columns)))


def _all_and(conds) -> Column:
    return reduce(lambda a, b: a & b, conds)


# ---------------------------------------------------------------- calls

_CALL_TEXT_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in schemas.CALL_FIELDS]))


def parse_call_timestamp(text: Column) -> Column:
    """UTC instant of ``yyyy-MM-ddTHH:mm:ss.SSS`` text, null for any other text."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                F.lit(schemas.CALL_TIMESTAMP_FORMAT + "X"))
    return F.when(text.rlike(schemas.CALL_TIMESTAMP_PATTERN), parsed)


def with_call_fields(log: DataFrame, keep_value: bool = False) -> DataFrame:
    """Add the 14 call fields and ``call_readable`` to each log row.

    A JSON value that is not an object gives all fields null; a missing,
    null or unparsable field is null; a non-string JSON value in a string
    field is kept as its JSON text.  A message is readable when its value
    is a JSON object whose present timestamp fields all have the declared
    text layout.
    """
    parsed = F.from_json(as_array(F.col("value")), _CALL_TEXT_SCHEMA)
    # Each piece is computed once in its own projection and then referenced:
    # inside the generator below, repeated sub-expressions would be re-evaluated.
    staged = log.select(*log.columns, parsed.alias("_calls"))
    staged = staged.select(*log.columns, F.when(F.size("_calls") == 1, F.get("_calls", F.lit(0))).alias("_call"))
    staged = staged.select(
        *log.columns, "_call",
        F.coalesce(F.col("_call").isNotNull() & object_text(F.col("value")), F.lit(False)).alias("_obj"),
        *[parse_call_timestamp(F.col(f"_call.{name}")).alias(f"_ts_{name}")
          for name in schemas.CALL_TIMESTAMP_FIELDS])
    is_object = F.col("_obj")
    fields = []
    ts_ok = []
    for name in schemas.CALL_FIELDS:
        raw = F.col(f"_call.{name}")
        if name in schemas.CALL_TIMESTAMP_FIELDS:
            ts = F.col(f"_ts_{name}")
            ts_ok.append(raw.isNull() | ts.isNotNull())
            fields.append(F.when(is_object, ts).alias(name))
        else:
            fields.append(F.when(is_object, raw).alias(name))
    readable = (is_object & _all_and(ts_ok)).alias("call_readable")
    base = [c for c in log.columns if keep_value or c not in ("value", "key")]
    return staged.select(*base, decoded_once(fields + [readable]))


# ---------------------------------------------------------------- transit

_SPARK_TYPE = {"integer": "bigint", "string": "string", "double": "double"}
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _json_type_ok(type_name: Column, declared: str) -> Column:
    if declared == "integer":
        return type_name.isin(_INTEGER_TYPES)
    if declared == "string":
        return type_name == "STRING"
    return type_name.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | type_name.startswith("DECIMAL")


def _type_column(name: str) -> str:
    return f"_t_{name}"


def _field_columns(variant: Column, fields) -> list:
    """One column per field holding its JSON type name (null when absent, VOID when null)."""
    return [F.schema_of_variant(F.variant_get(variant, f"$.{name}", "variant")).alias(_type_column(name))
            for name in fields]


def _field_ok(name: str, declared: str) -> Column:
    """True unless the field is present, non-null and of another JSON type."""
    type_name = F.col(_type_column(name))
    return type_name.isNull() | (type_name == "VOID") | _json_type_ok(type_name, declared)


def _field_value(variant: Column, name: str, declared: str) -> Column:
    """The field as its declared Spark type, null unless it has the declared JSON type."""
    good = _json_type_ok(F.col(_type_column(name)), declared)
    return F.when(good, F.variant_get(variant, f"$.{name}", _SPARK_TYPE[declared]))


_KIND_FIELDS = {
    "arrival": schemas.ARRIVAL_FIELDS,
    "turnstile": schemas.TURNSTILE_FIELDS,
    "weather": schemas.WEATHER_FIELDS,
}


def transit_kind(topic: Column) -> Column:
    """'arrival', 'turnstile' or 'weather' for the board's topics, else null."""
    return (F.when(topic.startswith(schemas.ARRIVAL_TOPIC_PREFIX), F.lit("arrival"))
            .when(topic == schemas.TURNSTILE_TOPIC, F.lit("turnstile"))
            .when(topic == schemas.WEATHER_TOPIC, F.lit("weather")))


def key_millis(key: Column) -> Column:
    """The integer ``timestamp`` of a JSON key object, null otherwise."""
    raw = F.variant_get(F.try_parse_json(key), "$.timestamp", "variant")
    is_integer = F.schema_of_variant(raw).isin(_INTEGER_TYPES)
    return F.when(object_text(key) & is_integer, F.variant_get(raw, "$", "bigint"))


def with_transit_fields(log: DataFrame, kinds=("arrival", "turnstile", "weather"),
                        keep_value: bool = False) -> DataFrame:
    """Add ``kind``, ``key_ms``, typed payload fields and ``readable``.

    Only messages of the requested kinds are kept.  A message is readable
    when its value is a JSON object and every declared field of its kind that
    is present and non-null has the declared JSON type (an integer fits a
    double).  Fields of a readable message are typed values; missing or null
    fields are null.

    The JSON is parsed once per message; each field's JSON type is computed
    once, in its own projection, and then reused by the checks and the value.
    """
    names = {}
    for kind in kinds:
        for name, declared in _KIND_FIELDS[kind].items():
            names.setdefault(name, declared)
    base = [c for c in log.columns if keep_value or c not in ("value", "key")]

    staged = (log.withColumn("kind", transit_kind(F.col("topic")))
              .where(F.col("kind").isin(list(kinds)))
              .select(*log.columns, "kind", F.try_parse_json(as_array(F.col("value"))).alias("_values")))
    only = F.when(F.variant_get("_values", "$[1]", "variant").isNull(), F.variant_get("_values", "$[0]", "variant"))
    staged = staged.select(*log.columns, "kind", only.alias("_v"))
    typed = staged.select(*log.columns, "kind", "_v", *_field_columns(F.col("_v"), names))

    ok_by_kind = None
    for kind in kinds:
        ok = _all_and([_field_ok(n, _KIND_FIELDS[kind][n]) for n in _KIND_FIELDS[kind]])
        ok_by_kind = (F.when(F.col("kind") == kind, ok) if ok_by_kind is None
                      else ok_by_kind.when(F.col("kind") == kind, ok))
    is_object = object_text(F.col("value")) & F.col("_v").isNotNull()
    readable = F.coalesce(is_object & ok_by_kind.otherwise(F.lit(False)), F.lit(False))
    return typed.select(*base, "kind", decoded_once(
        [key_millis(F.col("key")).alias("key_ms")]
        + [_field_value(F.col("_v"), n, d).alias(n) for n, d in names.items()]
        + [readable.alias("readable")]))


def seq_struct(phase: Column | None = None) -> Column:
    """Delivery order of a transit message: (key_ms, topic, partition, offset[, phase]).

    Null key times sort first.
    """
    parts = [F.col("key_ms"), F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset")]
    names = ["key_ms", "topic", "kafka_partition", "kafka_offset"]
    if phase is not None:
        parts.append(phase)
        names.append("phase")
    return F.struct(*[p.alias(n) for p, n in zip(parts, names)])


def readable_transit(log: DataFrame, kinds=("arrival", "turnstile", "weather")) -> DataFrame:
    """Readable messages of the given kinds, typed."""
    return with_transit_fields(log, kinds).where(F.col("readable")).drop("readable")
