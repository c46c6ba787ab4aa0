"""Call and transit decoding agree with a plain Python reading of the rules on generated payloads."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eventboard import schemas
from eventboard.operators.messages import with_call_fields, with_transit_fields

TS_FORM = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")

scalars = st.one_of(st.none(), st.booleans(), st.integers(-2 ** 40, 2 ** 40),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(alphabet="abcÉü /-'", max_size=6))
timestamps = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}"),
    st.sampled_from(["2026/03/16 13:15", "2026-02-30T00:00:00.000", "2026-03-01T00:00:00", ""]))
values = st.one_of(scalars, timestamps, st.lists(scalars, max_size=2),
                   st.dictionaries(st.sampled_from(["k", "l"]), scalars, max_size=2))


def payloads(fields):
    obj = st.dictionaries(st.sampled_from(fields + ["extra"]), values, max_size=len(fields))
    return st.one_of(obj.map(lambda d: json.dumps(d, ensure_ascii=False)),
                     st.sampled_from(["", "   ", "{bad", "[]", "null", "123", '"text"', '{"crime_id": "1']),
                     st.none())


def _json_text(v):
    return v if isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _timestamp(v):
    if isinstance(v, str) and TS_FORM.fullmatch(v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S.%f")
        except ValueError:
            return None
    return None


def model_call(value):
    try:
        record = json.loads(value) if value is not None else None
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return {f: None for f in schemas.CALL_FIELDS}, False
    out, readable = {}, True
    for f in schemas.CALL_FIELDS:
        v = record.get(f)
        if f in schemas.CALL_TIMESTAMP_FIELDS:
            out[f] = _timestamp(v) if v is not None else None
            readable &= v is None or out[f] is not None
        else:
            out[f] = None if v is None else _json_text(v)
    return out, readable


@settings(max_examples=6, deadline=None)
@given(st.lists(payloads(schemas.CALL_FIELDS), min_size=1, max_size=60))
def test_call_decoding_matches_model(spark, payload_list):
    rows = [("incidents.calls.v1", 0, i, None, p) for i, p in enumerate(payload_list)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    got = {r["kafka_offset"]: r for r in with_call_fields(df).collect()}
    for i, p in enumerate(payload_list):
        fields, readable = model_call(p)
        row = got[i]
        assert row["call_readable"] == readable, p
        for f in schemas.CALL_FIELDS:
            if f in schemas.CALL_TIMESTAMP_FIELDS:
                assert row[f] == fields[f], (p, f)
            elif fields[f] is not None and not isinstance(json.loads(p)[f], str):
                # A non-string value is kept as JSON text; Spark re-serializes
                # numbers (2.50 as 2.5), so compare the JSON it denotes.
                assert json.loads(row[f]) == json.loads(fields[f]), (p, f)
            else:
                assert row[f] == fields[f], (p, f)


TYPES = {"integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
         "string": lambda v: isinstance(v, str),
         "double": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)}


def model_transit(value, declared):
    try:
        record = json.loads(value) if value is not None else None
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return False, {}
    ok = all(record.get(f) is None or TYPES[t](record[f]) for f, t in declared.items())
    return ok, {f: record.get(f) if ok and record.get(f) is not None and TYPES[t](record[f]) else None
                for f, t in declared.items()}


@settings(max_examples=6, deadline=None)
@given(st.lists(payloads(list(schemas.TURNSTILE_FIELDS) + ["temperature"]), min_size=1, max_size=60))
def test_transit_decoding_matches_model(spark, payload_list):
    rows = [("transit.turnstiles", 0, i, None, '{"timestamp": 5}', p) for i, p in enumerate(payload_list)]
    df = spark.createDataFrame(rows, schemas.LOG_SCHEMA)
    got = {r["kafka_offset"]: r for r in with_transit_fields(df, ["turnstile"]).collect()}
    for i, p in enumerate(payload_list):
        readable, fields = model_transit(p, schemas.TURNSTILE_FIELDS)
        assert got[i]["readable"] == readable, p
        assert got[i]["key_ms"] == 5
        if readable:
            for f in schemas.TURNSTILE_FIELDS:
                assert got[i][f] == fields[f], (p, f)
