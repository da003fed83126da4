"""Runs in texts against a search of every period, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from partlake.llm.periodic_runs import collapse_runs, find_runs, run_report


def every_run(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            run = words[start:stop]
            smaller = any(run[shift:] == run[:-shift] for shift in range(1, period))
            if len(run) >= max(min_words, 2 * period) and not smaller:
                found.append((start, len(run), period))
            start = max(start + 1, stop - period)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(4)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(1, 5)):
            words = [draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.randint(0, 60))]
            if words and draw.random() < 0.5:
                start, period = draw.randrange(len(words)), draw.randint(1, 9)
                words[start:] = [words[start:start + period][i % len(words[start:start + period])]
                                 for i in range(len(words) - start)]
            texts.append(words)
        for min_words in (2, 12):
            found = find_runs([np.array(words, dtype=np.int64) for words in texts], min_words)
            assert [[tuple(run) for run in runs.tolist()] for runs in found] == [
                every_run(words, min_words) for words in texts]


def test_one_word_repeated_without_end():
    assert find_runs([np.zeros(100_000, dtype=np.int64)])[0].tolist() == [[0, 100_000, 1]]


def test_texts_are_collapsed_and_reported(spark):
    line = "buy it now at the old shop"
    texts = [None, "", " \n", "one", f"a b {line} {line}\n{line}  end", "x " * 50, f"{line} {line}"]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(None, "y " * 12, "x")] + [(3, "one", "x")],
                                 "doc_id long, text string, runs string")
    found = {(row.doc_id, row.collapsed, tuple(map(tuple, row.runs))) for row in collapse_runs(rows).collect()}
    assert found == {(0, "", ()), (1, "", ()), (2, "", ()), (3, "one", ()), (4, f"a b {line} end", ((2, 21, 7),)),
                     (5, "x", ((0, 50, 1),)), (6, line, ((0, 14, 7),)), (None, "y", ((0, 12, 1),))}
    report = {row.doc_id: row for row in run_report(collapse_runs(rows)).collect()}
    assert (report[4].n_runs, report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (1, 2, 21, 7, 3000)
    assert report[0].start is None and report[0].runs_sha256 == report[3].runs_sha256
    assert collapse_runs(rows.limit(0)).count() == 0
