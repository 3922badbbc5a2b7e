import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    # Made-up tables: an insult, a near copy and a leaked item among ordinary texts.
    rng = random.Random(10)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(500)]
    plain = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(300)]
    item = " ".join(rng.choice(words) for _ in range(30))
    rows = [(i, t + (" nitwit" if i % 3 == 0 else "")) for i, t in enumerate(plain)]
    rows += [(500, plain[1] + " more"), (501, plain[2] + " " + item), (502, None)]
    spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(250)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(300) if i % 3} | {502}
    assert got <= clean and 502 in got
    assert len(got) >= 0.98 * len(clean)  # a classifier learnt from 250 rows may misjudge a few


def test_rows_of_one_id_are_removed_one_by_one(spark, tmp_path):
    # Made-up texts under repeated ids.
    rng = random.Random(11)
    a, b, c, item = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, a), (2, a + " more"), (2, b), (3, c), (3, c)], "doc_id long, text string")
    got = corpus_pipeline.one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(1, a), (2, b), (3, c)]
    docs = spark.createDataFrame([(1, a), (1, "see " + item)], "doc_id long, text string")
    got = corpus_pipeline.without_benchmark_text(spark, docs, str(tmp_path)).collect()
    assert list(map(tuple, got)) == [(1, a)]


def test_many_equal_rows_and_names_of_working_columns(spark, tmp_path):
    # Made-up texts; the extra columns are called like those that the stages work with.
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(12)]
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    table = spark.createDataFrame([(i, t, f"k{i}", i / 2, i, "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, row_key string, score double, n_lines int, `a.b` string")
    copies = spark.range(100_000).crossJoin(table.where("doc_id = 5")).drop("id")
    for name, stage in corpus_pipeline.STAGES[:4]:
        got = stage(spark, table.union(copies) if name == "near duplicates" else table, str(tmp_path))
        assert got.columns == table.columns
        kept = {tuple(r) for r in got.collect()}
        assert kept <= {tuple(r) for r in table.collect()}
        assert name == "toxicity" or len(kept) == got.count() == 12 - (name == "benchmark decontamination")
        assert stage(spark, table.limit(0), str(tmp_path)).count() == 0
