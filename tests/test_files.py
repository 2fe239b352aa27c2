import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import (
    drop_header_rows,
    scan_basket_lines,
    scan_csv_header,
    scan_delimited,
    scan_libsvm,
    scan_rating_text,
    scan_typed_csv,
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_libsvm(spark, scratch):
    path = _write(scratch, "a.txt", "# c\n1 1:2.0 3:4.0\n\n0 2:1.0\n")
    rows = scan_libsvm(spark, path).select("label", vector_to_array("features").alias("f")).collect()
    assert [(r.label, r.f) for r in rows] == [(1.0, [2.0, 0.0, 4.0]), (0.0, [0.0, 1.0, 0.0])]
    wide = scan_libsvm(spark, path, num_features=5).select(vector_to_array("features").alias("f")).first()
    assert len(wide.f) == 5


def test_header_csv_and_repeated_header(spark, scratch):
    path = _write(scratch, "h.csv", "a,b\n1,x\na,b\n2,\n")
    rows = scan_csv_header(spark, path).collect()
    assert [(r.a, r.b) for r in rows] == [("1", "x"), ("a", "b"), ("2", None)]
    lines = spark.read.text(path)
    assert [r.value for r in drop_header_rows(lines, "a,b").collect()] == ["1,x", "2,"]


def test_delimited_fails_fast(spark, scratch):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    good = _write(scratch, "g.csv", "1|x\n2|y\n")
    assert [tuple(r) for r in scan_delimited(spark, good, schema, sep="|").collect()] == [(1, "x"), (2, "y")]
    bad = _write(scratch, "b.csv", "1|x\nz|y\n")
    with pytest.raises(Exception):
        scan_delimited(spark, bad, schema, sep="|").select(F.sum("a")).collect()


def test_rating_text_and_baskets(spark, scratch):
    path = _write(scratch, "r.tsv", "7\t9\t4\t881250949\n8\t1\t2\t1\n")
    assert [tuple(r) for r in scan_rating_text(spark, path).valid.collect()] == [(7, 9, 4.0), (8, 1, 2.0)]
    # Made-up till lines.
    path = _write(scratch, "b.txt", "tea\n  \njam tea jam\n")
    assert [r.items for r in scan_basket_lines(spark, path).collect()] == [["tea"], [], ["jam", "tea"]]


def test_malformed_rating_lines_are_set_aside(spark, scratch):
    """Lines made up for the test."""
    good = ["9007199254740993\t-2\t0", "1\t2\t1e1\tx\ty", "1\t2\t.5", "1\t2\t.5", "+1\t2\t-3.\t"]
    bad = {
        "": "user_id is missing", "1": "film_id is missing", "1\t2": "rating is missing", "1\t2\t\t5": "rating is missing",
        "1.5\t2\t3": "user_id is not a number", "9223372036854775808\t2\t3": "user_id is not a number", "1\tx\t3": "film_id is not a number",
        "1\t2\tNaN": "rating is not a number", "1\t2\t1e999": "rating is not a number", "1\t2\t3d": "rating is not a number", "1\t2\t 3": "rating is not a number",
    }
    checked = scan_rating_text(spark, _write(scratch, "r.tsv", "".join(f"{line}\n" for line in [*bad, *good])))
    assert [tuple(r) for r in checked.valid.collect()] == [(9007199254740993, -2, 0.0), (1, 2, 10.0), (1, 2, 0.5), (1, 2, 0.5), (1, 2, -3.0)]
    assert {r.line: r.reason for r in checked.quarantine.collect()} == bad


EXPORT = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])


def test_exports_come_back_as_written(spark, scratch):
    """Records made up for the test: two files, with headers at the start and in between."""
    _write(scratch, "1.csv", 'id,name,age\n1," a, ""b"" ",-1\n\nid,name,age\n2,,\n2,,\n')
    _write(scratch, "2.csv", 'id,name,age\n3,"",7\n4,É \\ ,7\n,name,\nx,y,1\n5,y,1.5\n6,y\n7,y,1,z\n')
    checked = scan_typed_csv(spark, scratch, EXPORT)
    want = [(1, ' a, "b" ', -1), (2, None, None), (2, None, None), (3, None, 7), (4, "É \\ ", 7), (None, "name", None)]
    assert sorted(map(tuple, checked.valid.collect()), key=str) == sorted(want, key=str)
    reasons = {r.id: r.reason for r in checked.quarantine.collect()}
    assert reasons == {"x": "id is not of type bigint", "5": "age is not of type int", "6": "wrong number of fields", "7": "wrong number of fields"}
    assert checked.valid.count() == 6  # also without reading any column


def test_exports_with_line_breaks(spark, scratch):
    path = _write(scratch, "1.csv", 'id,name,age\n1,"a\nid,name,age\nb",2\nid,name,age\n')
    assert [tuple(r) for r in scan_typed_csv(spark, path, EXPORT, multi_line=True).valid.collect()] == [(1, "a\nid,name,age\nb", 2)]
