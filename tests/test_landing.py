"""Landing-file decoding, manifest, head/tail and CSV parsing against plain Python."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from croplens.sources import landing
from tests import landing_reference as ref
from tests.compare import assert_same_rows

# Made-up files for the test: BOM, CRLF, quoting, Latin-1, missing tokens, blank lines.
MADE_UP_FILES = [
    ("a.csv", b"\xef\xbb\xbfDEPARTAMENTO,PROVINCIA,CULTIVO,ANO,MES,SIEMBRA,COSECHA,PRODUCCION,VERDE_ACTUAL,PRECIO_CHACRA\r\n"
              b"NORTE,\"CASA, \"\"LA\"\" ALTA\",PI\xc3\x91A,2020,202001,1.5,NA,-,null,s/d\r\n"
              b"\r\n"
              b" SUR ,,ARROZ,2021,7,2,1,10,,0\r\n"),
    ("b.csv", b"DEPARTAMENTO,PROVINCIA,CULTIVO,ANO,MES,SIEMBRA,COSECHA,PRODUCCION,VERDE_ACTUAL,PRECIO_CHACRA\n"
              b"LIM\xd3N,X,Y,2019,201912,1,1,1,1,1\n\n\n"),
    ("c.csv", b""),
    ("d.csv", b"DEPARTAMENTO,PROVINCIA,CULTIVO,ANO,MES,SIEMBRA,COSECHA,PRODUCCION,VERDE_ACTUAL,PRECIO_CHACRA"),
    ("e.csv", b"H\n1\n2\n3\n4\n5\n6\n7"),
]
MODIFIED = dt.datetime(2020, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(i, name, MODIFIED, bytearray(content)) for i, (name, content) in enumerate(MADE_UP_FILES)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, modified_at timestamp, content binary")


def _files(path):
    table = pq.read_table(path).to_pylist()
    return [(r["file_name"], r["modified_at"].replace(tzinfo=None), r["content"]) for r in table]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_root):
    path = os.path.join(data_root, request.param, "landing_files.parquet")
    return spark.read.parquet(path), _files(path)


def test_manifest_made_up(made_up):
    expected = [ref.manifest_row(n, MODIFIED, c) for n, c in MADE_UP_FILES]
    assert_same_rows(landing.file_manifest(made_up).collect(), expected, "manifest")


def test_manifest_stored(stored):
    df, files = stored
    expected = [ref.manifest_row(n, m, c) for n, m, c in files]
    assert_same_rows(landing.file_manifest(df).collect(), expected, "manifest")


def test_scan_made_up(made_up):
    expected = [r for n, c in MADE_UP_FILES for r in ref.scan_rows(n, c)]
    got = landing.csv_scan_any_encoding(made_up).collect()
    assert_same_rows(got, expected, "scan")
    by_line = {(r.file_name, r.line_no): r for r in got}
    first = by_line[("a.csv", 2)]
    assert first.provincia == 'CASA, "LA" ALTA' and first.cultivo == "PIÑA" and first.cosecha is None
    assert by_line[("a.csv", 3)].departamento == " SUR "
    assert by_line[("b.csv", 2)].departamento == "LIMÓN"


def test_scan_stored(stored):
    df, files = stored
    expected = [r for n, m, c in files for r in ref.scan_rows(n, c)]
    assert_same_rows(landing.csv_scan_any_encoding(df).collect(), expected, "scan")


def test_head_tail(made_up, stored):
    expected = [r for n, c in MADE_UP_FILES for r in ref.head_tail_rows(n, c)]
    assert_same_rows(landing.file_head_tail(made_up).collect(), expected, "head_tail")
    df, files = stored
    expected = [r for n, m, c in files for r in ref.head_tail_rows(n, c)]
    assert_same_rows(landing.file_head_tail(df).collect(), expected, "head_tail")


def test_crop_load_types_and_counts(made_up):
    obs = Observation("load")
    rows = landing.crop_csv_load(made_up, obs).collect()
    assert obs.get["rows"] == len(rows) == 3 + 7  # a.csv 2, b.csv 1, e.csv 7
    assert obs.get["unreadable_numbers"] == 1  # the 's/d' price
    sur = [r for r in rows if r.department == " SUR "][0]
    assert (sur.year, sur.period, sur.sown, sur.standing, sur.price) == (2021, 7, 2.0, None, 0.0)
