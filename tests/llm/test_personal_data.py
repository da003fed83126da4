"""Personal data against regular expressions in Python.  All persons, numbers and keys are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from partlake.llm.personal_data import find, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = [int(digit) for digit in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [digit if i % 2 == 0 else sum(divmod(2 * digit, 10)) for i, digit in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text: str | None) -> str:
    kinds = list(PATTERNS)
    spans = [(found.start(), kinds.index(kind), found.end()) for kind, pattern in PATTERNS.items()
             for found in re.finditer(pattern, text or "") if valid(kind, found.group())]
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def texts() -> list[str | None]:
    draw = random.Random(6)
    pieces = ["a.b@c.de", "@", ".", "x_y@z", "a@b.c_d@e.fg", "1.2.3.4", "300.1.1.1", "0255.1.2.3.4.5.6.7", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+1 (743) 555-3824", "+49", "-", " ", "\n", "9", "\U0001f600", "é", "+", "(", "7 7"]
    return [None, "", " \n", "a" * 50_000, "1." * 20_000, "a@b.c " * 3000] + [
        "".join(draw.choices(pieces, k=draw.randint(1, 25))) for _ in range(300)]


@pytest.fixture(scope="module")
def found(spark):
    rows = list(enumerate(texts()))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("x"))
    return rows, {row.doc_id: row for row in find_personal_data(table).collect()}


def test_fixed_patterns(found):
    rows, results = found
    for doc_id, text in rows:
        want = expected(text)
        row = results[doc_id]
        assert row.fixed_spans == want
        assert set(filter(None, want.split(","))) <= set(row.spans.split(","))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [want.count(kind + ":") for kind in PATTERNS]


def test_labelers_and_classifier_find_credentials_and_names(spark):
    draw = random.Random(3)
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows = []
    for i in range(300):
        kind = ("secret", "hash", "name", "place")[i % 4]
        text = {"secret": f'{word()} token = "{key()}" {word()}', "hash": f"{word()} commit {key()[:-3]}. {word()}",
                "name": f"{word()} by Dr. {draw.choice(['Maria', 'Peter', 'Laura'])} {word().title()} said {word()}",
                "place": f"{word()} in New {word().title()} City {word()}"}[kind]
        rows.append((i, text, kind))
    table = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    kinds = {row.doc_id: row.spans.split(":")[0] for row in find_personal_data(table).collect()}
    assert all(kinds[i] == {"secret": "secret", "name": "name"}.get(kind, "") for i, _, kind in rows)


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_matches_keep_their_places(spark):
    text = "ab, " * 2500
    row = spark.createDataFrame([(text,)], "text string").select(find(F.col("text"), "b").alias("m")).first()
    assert [(m.start, m.stop) for m in row.m] == [(4 * i + 1, 4 * i + 2) for i in range(2500)]
    assert row.m[0].before == "a" and row.m[1].before == ", a" and row.m[-1].after == ", "
