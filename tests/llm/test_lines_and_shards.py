import random
from collections import defaultdict

import pytest

from tablelab.llm.line_dedup import dedup_lines
from tablelab.llm.sharding import assign_shards


def expected_lines(rows, min_chars, min_docs):
    white = " \t\n\x0b\x0c\r"
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    holders = defaultdict(set)
    split = [(i, [(x, x.strip(white).translate(lower)) for x in (t or "").split("\n")]) for i, t in rows]
    for i, lines in split:
        for _, key in lines:
            if len(key) >= min_chars:
                holders[key].add(i)
    out = {}
    for i, lines in split:
        kept = [x for x, key in lines if len(holders[key]) < min_docs or i == max(holders[key])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_match_brute_force(spark):
    # Made-up lines: shared ones differ in case and white space, É must not equal é.
    rng = random.Random(5)
    shared = ["Common LINE", "common line ", "\tcommon line\r", "É line", "é line", "ab", "", "x\x1cy long"]
    rows = [(i, "\n".join(rng.choice([*shared, f"own {i}"]) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "common line\n" * 3000)]
    docs = spark.createDataFrame([(i, t, 1, "e") for i, t in rows], "doc_id long, text string, n_lines int, h1 string")
    got = dedup_lines(docs, min_chars=5, min_docs=5)
    assert got.columns == ["doc_id", "text", "h1", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected_lines(rows, 5, 5)


def test_lines_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert dedup_lines(empty).count() == 0
    rows = [(1, "same long line"), (1, "same long line"), (None, "same long line"), (2, "same long line")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=5, min_docs=2).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 0)]


def test_shards(spark):
    rows = [(i, "é" * (i % 5)) for i in range(4000)] + [(5000, None), (7, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, shard int")
    got = assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == len(rows)
    assert 0.44 < len(slots[2]) / len(rows) < 0.56
    assert {r.size for r in got if r.doc_id in (5000, 4)} == {1, 9}
    with pytest.raises(ValueError):
        assign_shards(docs, [1.0, 0.0])
