"""Randomised differential tests: generated dirty lines and partition specs
through the Spark parsers and through the plain-Python rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from partlake.functions.spec import spec_text_column, spec_values
from partlake.sources.landing import parse_event_lines, parse_sales_lines
from tests.plain_python import parse_event, parse_sales
from tests.test_landing import _check

PIECES = ["1", "42", "-7", " ", ",", '"', '""', "\\N", "N/A", "12.5", ".5", "1e3", "abc", "\t", "\r",
          "﻿", "Café", "{", "}", ":", "2024-01-02", "99999999999999999999", "'"]


def _random_lines(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_parsers_on_random_lines(spark):
    lines = _random_lines(11, 3000)
    df = spark.createDataFrame([("/f", i + 1, t) for i, t in enumerate(lines)], "path string, line_no int, line string")
    rows = [tuple(r) for r in df.collect()]
    _check(parse_sales_lines(df).collect(), parse_sales, rows)
    _check(parse_event_lines(df).collect(), parse_event, rows)


def _python_spec(spec, keys, sep):
    pairs = {}
    for p in spec.split(sep):
        if "=" not in p:
            return None
        k, v = p.split("=", 1)
        k, v = k.strip(" ").lower(), v.strip(" ")
        if len(v) >= 2 and v[0] == "'" and v[-1] == "'":
            v = v[1:-1]
        if k in pairs:
            return None
        pairs[k] = v
    if set(pairs) != {n for n, _ in keys}:
        return None
    out = []
    for n, t in keys:
        v = pairs[n]
        if t == "int":
            stripped = v[1:] if v[:1] in "+-" else v
            if not stripped.isdigit() or not stripped.isascii() or not -(2**31) <= int(v) < 2**31:
                return None
            v = str(int(v))
        elif v == "":
            return None
        out.append(f"{n}={v}")
    return "/".join(out)


def test_spec_checker_on_random_specs(spark):
    rng = random.Random(3)
    names = ["year", "YEAR", " month ", "month", "day", "date", ""]
    values = ["2024", "01", "1", " 7 ", "'12'", "'x'", "", "1.5", "+3", "-1", "99999999999", "a b", "'"]
    specs = []
    for _ in range(2000):
        parts = [f"{rng.choice(names)}{rng.choice(['=', '', '=='])}{rng.choice(values)}" for _ in range(rng.randint(0, 3))]
        specs.append(rng.choice([",", ", "]).join(parts))
    keys = [("year", "int"), ("month", "int")]
    df = spark.createDataFrame([(s,) for s in specs], "spec string").withColumn(
        "keys", F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in keys])
    )
    got = [r.p for r in df.select(spec_text_column(F.col("keys"), spec_values(F.col("spec"), F.col("keys"), ",")).alias("p")).collect()]
    want = [_python_spec(s, keys, ",") for s in specs]
    assert got == want
