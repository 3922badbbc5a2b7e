import json
import random

from tablelab.functions.json_entries import decoder, get_entry, json_entries, object_entries, put_entry
from tablelab.plans import events


def test_values_stay_as_written():
    # Made-up properties, valid and broken.
    assert object_entries('{"a": 1.50, "b" : {"x" :  [1, 2.0 ]}, "c":"q\\u00e9\\n", "d":null, "e":true, "a": 1e3} ', decoder()) == [
        ("a", "1.50"), ("b", '{"x" :  [1, 2.0 ]}'), ("c", "qé\n"), ("d", None), ("e", "true"), ("a", "1e3")]
    assert object_entries(" { } ", decoder()) == [] and object_entries('{"\\ud800": 1}', decoder()) == [("�", "1")]
    for broken in [None, "", "[1]", "7", '{"a": 1} x', '{"a": 1', '{"a": 1,}', '{,"a": 1}', '{"a" 1}', "{'a': 1}", '{1: 2}',
                   '{"a": NaN}', '{"a": 1 "b": 2}', "{", '{"a":', "[" * 100_000]:
        assert object_entries(broken, decoder()) is None, broken


def test_valid_exactly_where_json_is():
    rng, strict = random.Random(5), decoder()
    parts = ['"a"', '"b"', ":", ",", "{", "}", "1", "null", " ", "[", "]"]
    texts = ["{" + "".join(rng.choice(parts) for _ in range(rng.randrange(8))) + "}" for _ in range(20_000)]
    for text in texts:
        try:
            want = json.loads(text)
        except ValueError:
            want = None
        got = object_entries(text, strict)
        assert (got is None) == (want is None) and set(dict(got or [])) == set(want or {}), text


def test_edited_properties(spark, odd):
    rows = [(1, '{"b": 2, "k": "x", "event_type": 1, "k": 3, "A": null}', "view"), (2, "broken", None), (3, None, "view")]
    table = spark.createDataFrame(rows, "event_id long, props string, event_type string")
    found = json_entries(table["props"])
    got = table.select("event_id", get_entry(found, "k"), put_entry(found, "event_type", table["event_type"])).collect()
    assert got[0][1] == "3" and got[1][1:] == (None, None)
    assert [tuple(e) for e in got[0][2]] == [("A", None), ("b", "2"), ("event_type", "view"), ("k", "3")]
    edited = events.event_props_edit(spark, odd).collect()
    source = events._events(spark, odd).select("event_id", "props", "event_type").collect()
    want = sorted((i, str(json.loads(p)["k"]) if p else "", t or "") for i, p, t in source)
    assert sorted((r.event_id, r.removed or "", r.entries[0].value or "") for r in edited) == want
    assert all([e.key for e in r.entries] == ["event_type"] for r in edited)
