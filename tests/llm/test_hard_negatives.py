import math
import random

from tablelab.llm.hard_negatives import mine_hard_negatives
from tablelab.llm.queries import embedding_hard_negatives


def by_hand(rows, anchors):
    """Score every pair of rows."""
    rows = [r for r in rows if None not in r and None not in r[1]]
    for a, vector, label in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, v, other in rows)
        for p, i, _ in [s for s in scored if s[2] and s[1] != a][:5]:
            fits = [(n, j) for n, j, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p]
            yield from ((a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits[:10], 1))


def table_rows():
    """Made-up vectors around three centres, with many equal ones, nulls and a shorter one."""
    rng = random.Random(3)
    centres = [[rng.randrange(-40, 40) for _ in range(6)] for _ in range(3)]
    rows = [(i, [x + rng.randrange(-25, 25) for x in centres[i % 3]], rng.choice((i % 3, 4))) for i in range(900)]
    rows += [(i, rows[5][1], i % 2) for i in range(900, 1100)]
    return rows + [(2000, None, 1), (2001, [1, None, 2, 3, 4, 5], 1), (2002, rows[0][1], None), (None, rows[1][1], 1),
                   (2004, [30, 30], 2), (2005, [0] * 6, 1)]


def test_same_as_scoring_every_pair(spark):
    rows = table_rows()
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label int")
    anchors = {i for i in range(0, 2006) if i % 50 == 0 or i > 1999}
    got = mine_hard_negatives(table, table.where("vec_id % 50 = 0 or vec_id > 1999")).collect()
    want = list(by_hand(rows, anchors))
    assert len(want) > 500 and sorted(map(tuple, got)) == sorted(want)
    assert mine_hard_negatives(table.limit(0), table).count() == 0
    assert mine_hard_negatives(table, table.limit(0)).count() == 0


def test_embeddings_become_whole_numbers(spark):
    rows = [(i, [x / 256 + 0.001 if x is not None else math.nan for x in v or [None]], label)
            for i, v, label in table_rows()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    whole = [(i, None if v is None or None in v else v, label) for i, v, label in table_rows()]
    got = embedding_hard_negatives(table).collect()
    assert sorted(map(tuple, got)) == sorted(by_hand(whole, {i for i in range(0, 2006, 100)}))
