import random

from pyspark.sql import functions as F

from tablelab.llm.decontaminate import best_match, find_contamination
from tablelab.llm.near_duplicates import connected_components, near_duplicate_groups


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_match_brute_force(spark):
    # Made-up texts: random words, and copies with a few words changed.
    rng = random.Random(4)
    bases = [[rng.choice("abcdefghijklmnop") + str(rng.randrange(50)) for _ in range(80)] for _ in range(12)]
    rows = []
    for i in range(260):
        words = list(rng.choice(bases[:1] * 8 + bases))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, " \n"), (302, "a b"), (303, "a b"), (304, "a b c d e")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    for size in (1500, 40):
        got = near_duplicate_groups(docs, node_size=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected_groups(rows)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_pairs_within_a_large_family(spark):
    # Made-up texts on one template, too different to be linked, and near copies of some.
    rng = random.Random(8)
    template = [f"t{i}" for i in range(75)]
    texts = [template + [f"w{rng.randrange(10**6)}" for _ in range(25)] for _ in range(160)]
    texts += [t[:-3] + [f"w{rng.randrange(10**6)}" for _ in range(3)] for t in texts[:40]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_groups(docs, trees=4, node_size=20, levels=1).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected_groups(rows)
    assert sum(not r.kept for r in got) == 40


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.member: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def edit_distance(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(words, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(6)
    for _ in range(400):
        item = [rng.choice("abc") for _ in range(rng.randrange(1, 90))]
        words = [rng.choice("abcd") for _ in range(rng.randrange(90))]
        assert best_match(item, words)[0] == edit_distance(item, words)


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(7)
    item = [f"w{rng.randrange(1000)}" for _ in range(40)]

    def leaked(edits):
        words = list(item)
        for k in range(edits):
            words[3 + 8 * k] = "changed"
        return "Before that. " + " ".join(words).title() + "! after"

    rows = [(0, leaked(0)), (1, leaked(1)), (4, leaked(4)), (5, leaked(5)), (6, None), (7, " ".join(item[:30])), (8, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item int")
    items = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (10, None), (11, "too short")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in find_contamination(docs, items).collect()}
    assert got == {(0, 9, 0), (1, 9, 1), (4, 9, 4)}
    assert find_contamination(docs, items.where(F.lit(False))).count() == 0


def test_short_items_and_very_long_texts(spark):
    # Made-up words.  The item of three words matches only as it is.
    rng = random.Random(9)
    item = [f"w{rng.randrange(10**6)}" for _ in range(40)]
    filler = " ".join(f"é{rng.randrange(10**6)}" for _ in range(300_000))
    long = " ".join([filler, *item[:20], "changed", *item[21:], filler, " ".join(item[:9])] * 2)
    rows = [(1, long), (2, "So rare, a PHRASE."), (3, "rare phrase a"), (4, "rare apex phrase")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "rare a phrase"), (3, "...")], "item_id long, text string")
    assert len(long) > 9_000_000
    assert {tuple(r) for r in find_contamination(docs, items).collect()} == {(1, 1, 1), (2, 2, 0)}
