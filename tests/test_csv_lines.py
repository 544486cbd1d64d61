"""Files read split, with the same rows and line numbers as when read whole."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from croplens.plans.csv_load_job import load_new_files
from croplens.sources import csv_lines, landing
from croplens.sources.csv_folder import csv_scan
from croplens.sources.tables import landing_files


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_split_files_equal_whole_files(spark, sf0001, scratch_dir, small_blocks):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    for row in landing_files(spark, sf0001).toLocalIterator():
        with open(os.path.join(source, os.path.basename(row.file_name)), "wb") as handle:
            handle.write(row.content)
    with open(os.path.join(source, "large.csv"), "w", newline="", encoding="latin-1") as handle:
        handle.write(",".join(landing.LANDING_HEADER) + "\r\n" + "".join(f'LIMÓN,"a, ""{n}""",,2020,202001,{n},1,NA,2,3\r\n\r\n' for n in range(3000)))
    split = csv_lines.csv_files(spark, source, os.path.join(scratch_dir, "work"), landing.LANDING_HEADER)
    blocks = spark.read.parquet(os.path.join(scratch_dir, "work", "blocks")).where("file_name LIKE '%large.csv'")
    assert blocks.count() > 3
    whole = landing.csv_scan_any_encoding(landing.landing_folder(spark, source))
    assert split.columns == whole.columns
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, whole.collect()))


def test_fields_of_a_line(spark):
    lines = {"": [""], ",": ["", ""], 'a,"b, ""c""",': ["a", 'b, "c"', ""], '"",x': ["", "x"], ' a ,"': [" a ", '"'], '"' + "x" * 50_000 + '"': ["x" * 50_000]}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.fields for r in rows.select("line", csv_lines.split_fields(rows.line).alias("fields")).collect()} == lines


def test_columns_are_found_by_name(spark, scratch_dir):
    for name, text in (("a.csv", "a,b\n1,x\n"), ("b.csv", "b,a,c\ny,2,3\n")):
        with open(os.path.join(scratch_dir, name), "w") as handle:
            handle.write(text)
    rows = csv_scan(spark, scratch_dir)
    assert dict(rows.dtypes) == {"a": "bigint", "b": "string", "c": "bigint"}
    assert {(r.a, r.b, r.c) for r in rows.collect()} == {(1, "x", None), (2, "y", 3)}


def test_only_new_files_are_loaded(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.makedirs(source)
    schema = StructType.fromDDL("n int, word string")

    def deliver(name: str, text: str) -> None:
        with open(os.path.join(source, name), "w") as handle:
            handle.write(text)

    assert not load_new_files(spark, source, target, schema).collect()
    deliver("a.csv", "n,word\n1, x \n2,y,extra\n3\n-,\n")
    assert load_new_files(spark, source, target, schema).count() == 2
    deliver("b.csv", "word,n\nz,5\nz,5\n")
    for _ in range(2):  # the second run finds nothing new
        rows = load_new_files(spark, source, target, schema)
        assert Counter(map(tuple, rows.collect())) == {(1, " x "): 1, (None, None): 1, (5, "z"): 2}
    faulty = spark.read.parquet(os.path.join(target, "faulty"))
    assert {(os.path.basename(r.file_name), r.line_no, len(r.fields)) for r in faulty.collect()} == {("a.csv", 3, 3), ("a.csv", 4, 1)}
    files = spark.read.parquet(os.path.join(target, "files"))
    assert {(os.path.basename(r.file_name), r.n_loaded, r.n_faulty) for r in files.collect()} == {("a.csv", 2, 2), ("b.csv", 2, 0)}


def test_headers_are_searched_once_a_file(spark, scratch_dir, capsys):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as handle:
        handle.write("b,a\n1,2\n")
    lines = csv_lines.csv_files(spark, scratch_dir, os.path.join(scratch_dir, "work"), ("a", "b", "c"))
    for rows in (lines, csv_scan(spark, scratch_dir, "a int, b int, c int")):
        assert rows.select("a", "b", "c").first()[:] in ((2, 1, None), ("2", "1", None))
        capsys.readouterr()
        rows.explain()
        assert capsys.readouterr().out.count("array_position(") == 3
