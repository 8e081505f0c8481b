"""Fields and value types of raw records against Python's own JSON reader."""

import json
from collections import defaultdict

import pytest

from playmart.jobs import lake
from playmart.sources.wire import field_types
from tests.conftest import data_root

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def _expected(records):
    found, objects = defaultdict(list), defaultdict(int)
    for topic, sent, value in records:
        try:
            pairs = json.loads(bytes(value).decode("utf-8", "replace"), object_pairs_hook=lambda p: ("object", p))
        except (TypeError, ValueError):
            continue
        if type(pairs) is not tuple:
            continue
        objects[topic] += 1
        for field, kind in {(name, "object" if type(v) is tuple else TYPES[type(v)]) for name, v in pairs[1]}:
            found[topic, field, kind].append(sent)
    return sorted((*key, len(sent), len(sent) / objects[key[0]], min(sent), max(sent)) for key, sent in found.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_records(spark, scale):
    root = data_root(scale)
    records = spark.read.parquet(f"{root}/wire_messages.parquet").select("topic", "msg_ts", "value").collect()
    assert sorted(map(tuple, lake.wire_schema_drift(spark, root).collect())) == _expected(records)


def test_odd_records(spark):
    # Made-up values: repeated names, escapes, names that differ in case, values of every type, and what isn't an object.
    values = ['{"a": 1, "a": "1", "a": 2, "A": null, "\\u0061b": true}', '{"a": {"x": 1, "x": 2}, "b": [], "": 1.5e400}', "{}", "[1]", '"a"', "7", "", None,
              '{"a": 1', '{"a": 1} {"a": 2}', "{'a': 1}", '{"z": 12345678901234567890123456789012345678901234567890, "z": -0.0}', '{"a b.c`": false}']
    rows = [(topic, n, None if v is None else bytearray(v, "utf-8")) for topic in ("t", None) for n, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "topic string, n int, value binary").selectExpr("coalesce(topic, 'other') topic", "timestamp_seconds(n) msg_ts", "value")
    assert sorted(map(tuple, field_types(frame).collect())) == _expected(frame.collect())
    assert field_types(frame.limit(0)).count() == 0
