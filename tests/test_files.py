import json
import os

from tablelab.sources import files


def test_read_csv_bom_cr_and_null_tokens(spark, tmp_path):
    # Made-up CSV for the test: byte-order mark, bare-CR line ends, an NA cell and a dotted name.
    p = tmp_path / "cars.csv"
    p.write_bytes("﻿S.No,model,mpg\r1,Alpha,21.0\r2,Beta,NA\r3,NA,NaN\r".encode("utf-8"))
    df = files.read_csv(spark, str(p), schema="`S.No` int, model string, mpg double")
    rows = df.orderBy("`S.No`").collect()
    assert [r["model"] for r in rows] == ["Alpha", "Beta", None]
    assert rows[0]["mpg"] == 21.0 and rows[1]["mpg"] is None and rows[2]["mpg"] is None
    assert files.read_csv(spark, str(p), schema="`S.No` int, model string, mpg double",
                          columns=["model"]).columns == ["model"]


def test_lookups(spark, tmp_path):
    (tmp_path / "names.txt").write_text("beagle\n  basset hound, basset \n\nboxer\n")
    names = [r.name for r in files.read_lookup(spark, str(tmp_path / "names.txt")).orderBy("key").collect()]
    assert names == ["beagle", "basset hound, basset", "boxer"]
    (tmp_path / "map.json").write_text(json.dumps({"1": "pink primrose", "2": "hard-leaved pocket orchid"}))
    got = dict(files.read_lookup(spark, str(tmp_path / "map.json"), "json").collect())
    assert got == {"1": "pink primrose", "2": "hard-leaved pocket orchid"}
    (tmp_path / "ids.txt").write_text("{0: 'tench, Tinca tinca',\n 1: 'goldfish'}\n")
    got = dict(files.read_lookup(spark, str(tmp_path / "ids.txt"), "listing").collect())
    assert got == {"0": "tench, Tinca tinca", "1": "goldfish"}


def test_scan_labelled_files_skips_dot_files(spark, tmp_path):
    for split, label, name in [("train", "cat", "a.jpg"), ("train", "dog", "b.jpg"), ("test", "cat", ".DS_Store")]:
        os.makedirs(tmp_path / split / label, exist_ok=True)
        (tmp_path / split / label / name).write_bytes(b"x")
    rows = sorted((r.split, r.label, r.name) for r in files.scan_labelled_files(spark, str(tmp_path)).collect())
    assert rows == [("train", "cat", "a.jpg"), ("train", "dog", "b.jpg")]
