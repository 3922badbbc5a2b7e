import random
import time
from collections import Counter
from pathlib import Path

from tablelab.llm import long_repeats
from tablelab.llm.sentence_spans import dedup_sentence_spans, sentences


def test_sentences_join_to_the_text():
    for text in ("", "a", "One. Two!  Three?\n\nFour", "...", "\n", "w " * 200, "a b. " * 3 + "c" * 500):
        assert "".join(sentences(text)) == text


def test_repeated_sentences_go_from_all_but_the_first(spark):
    # Made-up sentences.
    passage = "".join(f"Here comes sentence {x} of the passage. " for x in ("one", "two", "three", "four"))
    rows = [(1, "Only here at first. " + passage), (2, passage.upper() + "A closing remark."),
            (3, "Nothing in common. At all. With anyone."), (4, None), (5, ""), (6, "Hi. Hi. Hi. Hi. Hi. Hi."),
            (None, passage)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, run int")
    got = {r.doc_id: r for r in dedup_sentence_spans(docs).collect()}
    assert got[1].text == rows[0][1] and got[1].n_removed == 0
    assert (got[2].text, got[2].n_removed, got[2].n_sentences) == ("A closing remark.", 4, 5)
    assert got[3].text == rows[2][1] and got[4].text == got[5].text == "" and got[6].n_removed == 0
    assert got[None].text == passage and got[1].run == 0
    assert dedup_sentence_spans(docs.limit(0)).count() == 0


def test_long_passages_of_few_sentences_go(spark):
    # Made-up words.
    rng = random.Random(5)

    def sentence(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + ". "

    two, one, short, inner = sentence(27) + sentence(26), sentence(55), sentence(20), sentence(120)[:-2]
    cut = " ".join(inner.split()[30:80])
    rows = [(1, sentence(9) + two + sentence(9)), (2, sentence(9) + two + sentence(9)),
            (3, sentence(9) + one + sentence(9)), (4, sentence(9) + one + sentence(9)), (5, short), (6, short),
            (7, inner), (8, "before " + cut + " after"), (9, sentence(9) + short + sentence(9))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in dedup_sentence_spans(docs).collect()}
    for i in (1, 3, 5, 7, 9):
        assert got[i].text == rows[i - 1][1] and got[i].n_removed == 0
    assert got[2].text == rows[1][1].replace(two, "") and (got[2].n_sentences, got[2].n_removed) == (4, 2)
    assert got[4].text == rows[3][1].replace(one, "") and got[4].n_removed == 1
    assert got[6].text == ""
    assert len(got[8].text.split()) <= 22 and got[8].text.startswith("before ") and got[8].text.endswith("after")


def test_long_repeats_match_brute_force(spark):
    rng, length = random.Random(3), 24
    word = ["ab", "é", "xyz", "hello ", "0"]
    shared = ["".join(rng.choice(word) for _ in range(25)) for _ in range(6)]
    rows = [(i, "".join(rng.choice([rng.choice(shared), "".join(rng.choice(word) for _ in range(12))])
                        for _ in range(rng.randrange(5)))) for i in range(80)]
    rows += [(100, None), (101, "a" * 300), (102, shared[0] * 2), (103, shared[0]), (103, shared[0])]
    count = Counter(b[i:i + length] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    want = []
    for key, text in rows:
        b = (text or "").encode()
        gone = {j for i in range(len(b) - length + 1) if count[b[i:i + length]] > 1 for j in range(i, i + length)}
        spans = sum(j - 1 not in gone for j in gone)
        want.append((key, bytes(x for j, x in enumerate(b) if j not in gone), len(b), len(gone), spans))
    docs = spark.createDataFrame([(i, t, "e") for i, t in rows], "doc_id long, text string, gram string")
    got = long_repeats.remove_long_repeats(docs, length=length).collect()
    assert sorted((r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in got) == sorted(want)
    assert long_repeats.remove_long_repeats(docs.limit(0)).count() == 0


def test_long_repeats_keep_no_shuffled_stretches(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {f.name for folder in folders for f in Path(folder).glob("*/shuffle_*.data")}

    before = shuffled()
    docs = spark.range(40).selectExpr("id as doc_id", "concat(id, repeat('made-up text ', 9), id) as text")
    found = long_repeats.remove_long_repeats(docs, length=24)
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert found.where("n_removed > 0").count() == 40


def test_copies_of_short_texts_go(spark):
    # Made-up short texts.
    docs = spark.createDataFrame([(1, "Short text."), (2, "short  text."), (3, "Short text. And more."), (4, "Hi"), (5, "Hi")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in dedup_sentence_spans(docs).collect()}
    assert got == {1: "Short text.", 2: "", 3: "Short text. And more.", 4: "Hi", 5: ""}
