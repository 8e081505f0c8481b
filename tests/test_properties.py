"""Generated inputs: name cleaning and value decoding against plain-Python versions.

The payloads are made up by the generators, including deliberately malformed ones.
"""

import datetime as dt
import json

from hypothesis import example, HealthCheck, given, settings
from hypothesis import strategies as st

from playmart.functions import clean_name
from playmart.schemas import LISTEN, WIRE_FIELDS
from playmart.sources.wire import decode_topic

FAST = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

names = st.text(alphabet=st.sampled_from(['a', 'B', ' ', '"', '\\', 'é', '&', "'"]), max_size=12)


@FAST
@given(st.lists(st.one_of(st.none(), names), min_size=1, max_size=200))
def test_clean_name_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    got = [r[0] for r in df.select(clean_name("n")).collect()]
    assert got == [None if v is None else v.replace('"', "").replace("\\\\", "") for v in values]


INT_RANGE = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}


def _expected(text):
    """Decode one value by the lake rules, with Python's json module."""
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None
    out = {}
    for wire, name, dtype in WIRE_FIELDS[LISTEN]:
        v = obj.get(wire)
        kind = dtype.simpleString()
        if name == "session_id" and (not isinstance(v, int) or isinstance(v, bool) or not -(2 ** 31) <= v < 2 ** 31):
            v = obj.get("sessionid")
        if kind in INT_RANGE:
            lo, hi = INT_RANGE[kind]
            ok = isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi
            v = v if ok else None
        elif kind == "double":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            v = float(v) if ok else None
        elif kind == "string":
            # Text columns keep a scalar of another JSON type as its JSON text.
            v = v if isinstance(v, str) or v is None else json.dumps(v)
        out[name] = v
    if out["ts"] is not None and abs(out["ts"]) > (2 ** 63 - 1) // 1000:
        out["ts"] = None  # no timestamp in microseconds
    if out["ts"] is not None:
        out["ts"] = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=out["ts"])
    return out


numbers = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2 ** 40), max_value=2 ** 40),
    st.integers(min_value=2 ** 63, max_value=2 ** 64), st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="09", min_size=1, max_size=5))
texts = st.one_of(st.none(), st.booleans(), st.text(alphabet="abc 09\"\\é", max_size=6))
payloads = st.fixed_dictionaries({}, optional={
    "ts": numbers, "sessionId": numbers, "sessionid": numbers, "itemInSession": numbers, "userId": numbers,
    "zip": numbers, "lat": numbers, "level": texts, "artist": texts, "extra": numbers})


@FAST
@given(st.lists(st.one_of(payloads.map(json.dumps), st.sampled_from(['{"ts": 1', "[1]", '"x"', "{oops", '{"ts": 1} x', '{"ts": 1}{"ts": 2}', "{'ts': 1}", '{"ts": -9223372036854775808}'])),
                min_size=1, max_size=200))
@example(['{"sessionId": false, "sessionid": 0}', '{"ts": 1} x', "{'ts': 1}", '{"artist": "it\'s"}', '{"ts": -9223372036854775808}'])
def test_decode_matches_plain_decoder(spark, texts):
    records = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "value binary")
    rows = decode_topic(records, LISTEN).collect()
    for text, row in zip(texts, rows):
        want = _expected(text)
        if want is None:
            assert row.corrupt_record == text and row.ts is None, text
            continue
        assert row.corrupt_record is None, text
        for name in ["ts", "session_id", "item_in_session", "user_id", "zip", "lat", "level", "artist"]:
            got = getattr(row, name)
            if isinstance(want[name], float):
                assert got is not None and abs(got - want[name]) <= 1e-6 * max(1.0, abs(want[name])), (text, name)
            else:
                assert got == want[name], (text, name, got, want[name])
