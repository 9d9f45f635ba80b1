"""Parsing rules on invented lines, including the dirty cases the loaders must set apart."""

from __future__ import annotations

from tallyfold.sources.parse import (
    EXAMPLE, QUARANTINE, SKIPPED, parse_labeled_lines, parse_libsvm, parse_wide_lines)


def _lines(spark, texts, name="f"):
    rows = [(name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _status(df):
    return [r["status"] for r in df.orderBy("line_no").collect()]


def test_labeled_line_rules(spark):
    good = "1,5.7,0.2,0.42,2.9,0.046,47,97,0.99449,3.35,0.60,12.1"
    texts = [good, "  " + good + "  ", good + "\r", good.replace(",", " "), "", "label,a,b",
             good.replace(",", ", "), good + ",", good.replace("47", "NA"), good.replace("47", "nan"),
             good.replace("47", "1.2.3"), good.replace(",", "\t"), good + "\r\r", "1" * 400 + good[1:]]
    got = _status(parse_labeled_lines(_lines(spark, texts)))
    assert got == [EXAMPLE] * 4 + [QUARANTINE] * 10


def test_labeled_line_values_and_copies(spark):
    line = "0,7.4,0.36,0.28,12.5,0.056,48,181,0.9978,3.09,0.52,9.1"
    df = _lines(spark, [line]).unionByName(_lines(spark, [line]))
    out = parse_labeled_lines(df).collect()
    assert len(out) == 1
    assert out[0]["label"] == 0.0 and out[0]["features"][-1] == 9.1 and len(out[0]["features"]) == 11


def test_wide_line_rules(spark):
    good = ",".join(["1987.0"] + [str(i * 0.5 - 3) for i in range(90)])
    texts = [good, " " + good.replace(",", " , ") + " \r", good.replace(",", " "), good + ",",
             good.replace("1987.0", "?", 1)]
    got = parse_wide_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r["status"] for r in got] == [EXAMPLE, EXAMPLE, QUARANTINE, QUARANTINE, QUARANTINE]
    assert got[0]["year"] == 1987.0 and len(got[0]["features"]) == 90


def test_libsvm_rules(spark):
    texts = ["1 1:0.5 4:2.25 9:1", "-1 2:1.5 4:0.75  ", "", "# comment", "1 0:1.0", "1 3:1 2:1",
             "1 1:1 1:nan", "x 1:1", "1 1:abc", "-1"]
    got = parse_libsvm(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r["status"] for r in got] == [EXAMPLE, EXAMPLE, SKIPPED, SKIPPED] + [QUARANTINE] * 5 + [EXAMPLE]
    assert got[0]["indices"] == [0, 3, 8] and got[0]["values"] == [0.5, 2.25, 1.0]


def test_csv_readers(spark, tmp_path):
    from pyspark.sql import types as T

    from tallyfold.sources.csv import read_labeled_csv, read_mixed_csv
    numeric = tmp_path / "n.csv"
    numeric.write_text("1,2.5,3\n0,4,5.5\n")
    got = read_labeled_csv(spark, str(numeric), 2).orderBy("label").collect()
    assert [(r["label"], r["features"]) for r in got] == [(0.0, [4.0, 5.5]), (1.0, [2.5, 3.0])]
    mixed = tmp_path / "m.csv"
    mixed.write_text("44, Private, 120500\n")
    schema = T.StructType([T.StructField("age", T.DoubleType()), T.StructField("work", T.StringType()),
                           T.StructField("w", T.DoubleType())])
    row = read_mixed_csv(spark, str(mixed), schema).first()
    assert (row["age"], row["work"], row["w"]) == (44.0, "Private", 120500.0)


def test_text_folder_lines_are_numbered(spark, tmp_path):
    from tallyfold.sources.lines import line_counts, read_text_lines
    (tmp_path / "a.txt").write_text("x y\n\nz\n")
    (tmp_path / "b.txt").write_text("only")
    rows = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"])
                  for r in read_text_lines(spark, str(tmp_path)).collect())
    assert rows == [("a.txt", 1, "x y"), ("a.txt", 2, ""), ("a.txt", 3, "z"), ("b.txt", 1, "only")]
    doubled = read_text_lines(spark, str(tmp_path)).unionByName(read_text_lines(spark, str(tmp_path / "a.txt")))
    counts = line_counts(doubled).first()
    assert counts["lines"] == 4 and counts["repeated_rows"] == 3
