"""Landing-file parsers against a plain-Python reading of the same rules."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from partlake.sources.landing import parse_event_lines, parse_sales_lines
from tests.plain_python import parse_event, parse_sales

# Made-up landing lines covering the dirty cases: quotes, doubled quotes,
# padding, \N, short and long rows, bad numbers, byte order mark, CR, blank.
TRICKY_SALES = [
    '1,"Product, Deluxe ""Gold""",12.50,2024-01-02',
    ' 2 , Product B ,3.5,2024-01-03  ',
    '\\N,Product C,1,2024-01-04',
    'N/A,Product D,12,50,2024-01-05',
    '﻿5,Product E,7.00,2024-01-06\r',
    '6,Product F',
    '',
    '\r',
    '7,"unclosed,8.0,2024-01-07',
    '8,"a"b",9,2024-01-08',
    '99999999999999999999999,X,1,2024-01-09',
    '9,,,',
    '10,Y,abc,',
    'id,product,amount,sale_date',
    '11,Z,1e3,2024-01-10,EXTRA',
]
TRICKY_EVENTS = [
    '1,click,{"page":"home","element":"button"},1705305660',
    '2,view,{"page":"product","id":"123"},1705305720',
    '3,login',
    '4,logout,{"session":"x"}',
    ' 5 ,view,{},abc',
    '\\N,view,{"a":1},1705305600',
    ',view,{"a":1},1705305600',
    '6,,,1',
    '﻿7,purchase,{"product":"Product A","amount":100.50},1705392060\r',
    '',
]


def _lines(spark, texts, name):
    return spark.createDataFrame(
        [(f"/landing/{name}", i + 1, t) for i, t in enumerate(texts)], "path string, line_no int, line string"
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def _check(rows, expected_fn, lines):
    want = {}
    for p, n, line in lines:
        r = expected_fn(line)
        if r is not None:
            want[(p, n)] = r
    got = {(r.path, r.line_no): tuple(r)[2:] for r in rows}
    assert set(got) == set(want)
    for k, g in got.items():
        assert all(_same(a, b) for a, b in zip(g, want[k])), (k, g, want[k])


def test_sales_tricky_lines(spark):
    df = _lines(spark, TRICKY_SALES, "sales_2024_01_1.csv")
    _check(parse_sales_lines(df).collect(), parse_sales, [tuple(r) for r in df.collect()])


def test_event_tricky_lines(spark):
    df = _lines(spark, TRICKY_EVENTS, "events_2024-01-15_1.csv")
    _check(parse_event_lines(df).collect(), parse_event, [tuple(r) for r in df.collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_tables(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = spark.read.parquet(f"{d}/landing_lines.parquet")
    name = F.substring_index("path", "/", -1)
    sales = lines.where(name.startswith("sales_"))
    events = lines.where(name.startswith("events_"))
    _check(parse_sales_lines(sales).collect(), parse_sales, [tuple(r) for r in sales.collect()])
    _check(parse_event_lines(events).collect(), parse_event, [tuple(r) for r in events.collect()])
