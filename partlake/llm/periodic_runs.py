"""Runs: stretches of a text that repeat with a period, and their removal.

The words of a text are ordered by what follows them (a suffix array, with the number of
words that neighbours share).  Neighbours that share exactly d words or more form an
interval.  A period of d words that ends somewhere shows up there as two suffixes d words
apart that lie in the same interval but in different halves of it.  Only suffixes of the
smaller half are looked at: for suffix i, the place of i + d and of i - d in the order
tells whether it is in the other half.  Each square found so is shifted to the left while
it stays one; squares that cover the same stretch are one run, with the smallest period.

All texts of a batch are ordered together, in whole-array steps; no suffix tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are ordered together; a longer text is ordered alone.
BATCH_WORDS = 200_000


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, parted by ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def _dense(keys: np.ndarray) -> np.ndarray:
    """The rank of every key, equal keys alike."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
    return ranks


def _doubled_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all stretches of 1, 2, 4, ... words, until no two are equal; beyond the end comes nothing."""
    levels, width = [_dense(words)], 1
    while levels[-1].max() + 1 < len(words):
        last = levels[-1]
        following = np.concatenate([last[width:] + 1, np.zeros(min(width, len(last)), dtype=np.int64)])
        levels.append(_dense(last * (len(words) + 1) + following))
        width *= 2
    return levels


def _shared(levels: list[np.ndarray], one: np.ndarray, two: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words two places have in common from there on, or before them."""
    size = len(levels[0])
    one, two, total = one.copy(), two.copy(), np.zeros(len(one), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        width, ranks = 1 << level, levels[level]
        if backwards:
            inside = np.minimum(one, two) >= width
            equal = inside & (ranks[np.maximum(one - width, 0)] == ranks[np.maximum(two - width, 0)])
        else:
            inside = np.maximum(one, two) + width <= size
            equal = inside & (ranks[np.minimum(one, size - 1)] == ranks[np.minimum(two, size - 1)])
        step = np.where(equal, width, 0)
        total += step
        one, two = (one - step, two - step) if backwards else (one + step, two + step)
    return total


def _halves(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours, how far its interval reaches to the left and to the right.

    The interval ends at the next border with a smaller depth; of equal ones the first splits it.
    """
    left, right = np.zeros(len(depths), dtype=np.int64), np.full(len(depths), len(depths), dtype=np.int64)
    open_borders: list[int] = []
    values = depths.tolist()
    for at, depth in enumerate(values):
        while open_borders and values[open_borders[-1]] > depth:
            right[open_borders.pop()] = at
        left[at] = open_borders[-1] + 1 if open_borders else 0
        open_borders.append(at)
    return left, right


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the word after it breaks."""
    place = levels[-1]
    order = np.empty(len(place), dtype=np.int64)
    order[place] = np.arange(len(place))
    depths = _shared(levels, order[:-1], order[1:])
    left, right = _halves(depths)
    # Border b parts the suffixes left[b] .. b from b + 1 .. right[b].
    border = np.flatnonzero(depths > 0)
    low, high, depth = left[border], right[border], depths[border]
    first = border - low <= high - border - 1
    begin, size = np.where(first, low, border + 1), np.where(first, border - low + 1, high - border)
    other_low, other_high = np.where(first, border + 1, low), np.where(first, high, border)
    owner = np.repeat(np.arange(len(border)), size)
    suffix = order[np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + begin[owner]]
    starts, halves = [], []
    for shift in (depth[owner], -depth[owner]):
        twin = suffix + shift
        inside = np.flatnonzero((twin >= 0) & (twin < len(place)))
        at = place[twin[inside]]
        inside = inside[(at >= other_low[owner[inside]]) & (at <= other_high[owner[inside]])]
        starts.append(np.minimum(suffix[inside], twin[inside]))
        halves.append(depth[owner[inside]])
    return np.concatenate(starts), np.concatenate(halves)


def find_runs(texts: list[np.ndarray], min_words: int = 12) -> list[np.ndarray]:
    """The runs of each text (arrays of word numbers): rows of start, length and period, by start, then period.

    A run is at least ``min_words`` and two periods long, has no smaller period, and no
    word beside it continues it.
    """
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    nothing = [np.empty((0, 3), dtype=np.int64)] * len(texts)
    # A run repeats half of its shortest length, so a text without such a repeat has none.
    half, owner = (min_words + 1) // 2, np.repeat(np.arange(len(texts)), sizes)
    if not len(owner):
        return nothing
    words = np.concatenate(texts) * len(texts) + owner
    ranks, width = _dense(words), 1
    while width < half:
        step = min(width, half - width)
        ranks = _dense(ranks * (len(words) + 1) + np.concatenate([ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)]))
        width += step
    repeats = np.bincount(ranks)[ranks] > 1
    chosen = np.bincount(owner, weights=repeats, minlength=len(texts)) > 0
    kept = chosen[owner]
    if not kept.any():
        return nothing
    levels = _doubled_ranks(_dense(words[kept]))
    starts, periods = _squares(levels)
    before = _shared(levels, starts, starts + periods, backwards=True)
    stops, starts = starts + 2 * periods, starts - before
    long_enough = stops - starts >= min_words
    found = np.stack([starts, stops - starts, periods], axis=1)[long_enough]
    # Of squares that cover the same stretch the smallest period counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    smallest = np.ones(len(found), dtype=bool)
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    # Words of different texts never match, so no run crosses from one to another.
    begins = np.cumsum(np.where(chosen, sizes, 0)) - np.where(chosen, sizes, 0)
    numbers = np.flatnonzero(chosen)
    home = numbers[np.searchsorted(begins[numbers], found[:, 0], side="right") - 1]
    found[:, 0] -= begins[home]
    return np.split(found, np.searchsorted(home, np.arange(1, len(texts))))


def repeated_words(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run after its first period."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:size] > 0


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The texts of a batch as words, about BATCH_WORDS at a time, with the place of the first."""
    first, texts, total = 0, [], 0
    for at, text in enumerate(batch.column("text")):
        words = split_words(text.as_py())
        if texts and total + len(words) > BATCH_WORDS:
            yield first, texts
            first, texts, total = at, [], 0
        texts.append(words)
        total += len(words)
    if texts:
        yield first, texts


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """The runs of every text, and the text with one period left of each.

    ``documents`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``, ``runs``
    (start, length, period; by start, then period) and ``collapsed``: the words that no run
    repeats, joined by single spaces.  Words stand between ASCII white space and are
    compared exactly.

    A null or empty text has no words and no runs and collapses to an empty text; repeated
    rows give one row each; a null doc_id stays null.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _batches(batch):
                known: dict[bytes, int] = {}
                numbers = [np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
                           for words in texts]
                runs = find_runs(numbers, min_words)
                gone = [repeated_words(own, len(words)) if len(own) else None for own, words in zip(runs, texts)]
                kept = [words if drop is None else [word for word, dropped in zip(words, drop.tolist()) if not dropped]
                        for words, drop in zip(texts, gone)]
                rows = np.concatenate(runs)
                ends = pa.array(np.concatenate([[0], np.cumsum([len(own) for own in runs])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array([len(words) for words in texts], pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                        [pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])),
                    pa.array([b" ".join(words).decode("utf-8", "replace") for words in kept], pa.string()),
                ], names=["doc_id", "n_words", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """One row per document of :func:`collapse_runs`: its longest run, and checksums of its runs and its collapsed text.

    Of runs equally long the first counts, then the one with the smaller period.
    """
    best = F.get(F.array_sort(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period")))), 0)
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return collapsed.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_best.start").alias("start"),
        (-F.col("_best.shorter")).alias("length"), F.col("_best.period").alias("period"),
        F.floor(1000 * -F.col("_best.shorter") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
