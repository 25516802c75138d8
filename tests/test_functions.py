"""Cell parsing: text trimming, null tokens, integers, decimals and dates."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from basketindex.functions import clean_text, parse_date, parse_double, parse_long
from basketindex.operators.cleaning import typed_price_lines


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_clean_text_trims_unicode_space_and_maps_tokens(spark):
    cells = [" a ", "\tb ", "　c　", "null", "NULL", "None", "nan", "NA", "#N/A", "",
             None, "Null", "N/A", "in\nner", "\x1cx\x1f"]
    got = _one_column(spark, cells, clean_text("s"))
    assert got == ["a", "b", "c", "", "", "", "", "", "", "", "", "Null", "N/A", "in\nner", "x"]


@pytest.mark.parametrize("cell, expected", [
    ("42", 42), ("3.14", 3), (" 100 ", 100), ("-3.9", -3), ("1e3", 1000), ("1_000", 1000),
    ("１２", 12), ("9007199254740993", 9007199254740993), ("2000000000008.0", 2000000000008),
    ("", None), ("null", None), (None, None), ("1d", None), ("0x1p3", None), ("1,000", None),
    ("inf", None), ("9223372036854775808", None), ("abc", None), ("1__0", None),
])
def test_parse_long(spark, cell, expected):
    assert _one_column(spark, [cell], parse_long("s")) == [expected]


@pytest.mark.parametrize("cell, expected", [
    ("3.14", 3.14), ("42", 42.0), (" 2.5 ", 2.5), (".5", 0.5), ("-0.25", -0.25), ("5e-2", 0.05),
    ("", None), ("nan", None), ("NaN", None), ("inf", None), ("1e999", None), ("1,000", None),
    ("0x1p3", None), ("1d", None), ("￥12.5", None), ("12.5元", None), ("N/A", None),
])
def test_parse_double(spark, cell, expected):
    assert _one_column(spark, [cell], parse_double("s")) == [expected]


@pytest.mark.parametrize("cell, expected", [
    ("2025-05-17", "2025-05-17"), ("2025/05/17", "2025-05-17"), ("20250517", "2025-05-17"),
    ("2025-05-17 10:11:12", "2025-05-17"), ("2025/5/7 1:2:3", "2025-05-07"),
    ("2025.05.17", "2025-05-17"), ("2025-5-7", "2025-05-07"), ("05/06/2025", "2025-05-06"),
    ("17/05/2025", "2025-05-17"), ("2025-05-17T23:00:00-08:00", "2025-05-17"),
    ("May 17, 2025", "2025-05-17"), (" 2025-05-17\t", "2025-05-17"),
    ("2025-02-30", None), ("junk", None), ("2025517", None), ("", None), ("null", None),
    ("2025-13-01", None), ("2025.5.17 10:00:00", None), ("0000-01-01", None),
])
def test_parse_date(spark, cell, expected):
    want = None if expected is None else dt.date.fromisoformat(expected)
    assert _one_column(spark, [cell], parse_date("s")) == [want]


def test_parsers_build_one_expression_each(spark):
    """Each parser is a single SQL expression node tree built JVM-side."""
    df = spark.createDataFrame([("1",)], "s string")
    plan = df.select(parse_long("s"), parse_double("s"), parse_date("s"), clean_text("s"),
                     F.lit(1))._jdf.queryExecution().analyzed().toString()
    assert "PythonUDF" not in plan


def test_typing_a_price_line_is_compiled(spark, tmp_path):
    """The JVM never compiles a method of more than 8,000 bytes, which makes typing several times slower."""
    cells = "product_id string, category_id string, name string, price string, change_date string"
    spark.createDataFrame([], f"{cells}, file_id long, line_no int, source_path string").write.parquet(str(tmp_path / "lines"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        typed_price_lines(spark.read.parquet(str(tmp_path / "lines"))).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) < 8000


@pytest.mark.parametrize("cell, expected", [
    ("2025-05", "2025-05-01"), ("2025", "2025-01-01"), ("2025-05-17 23:59", "2025-05-17"), ("2025-5-17 23:59", None),
    ("2025-05-17 junk", None), ("2025/05-17", None), ("20250230", None), ("02/30/2025", None), ("2025-05-17T10:11:12.5Z", "2025-05-17"),
])
def test_parse_date_takes_no_more_than_the_layouts(spark, cell, expected):
    want = None if expected is None else dt.date.fromisoformat(expected)
    assert _one_column(spark, [cell], parse_date("s")) == [want]
