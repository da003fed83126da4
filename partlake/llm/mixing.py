"""Mixing sources to target weights, block by block.

The words of each source form one long line, cut into blocks of fixed length.
A source's target says how many words the mix takes from it: whole passes over
its blocks, then part of one more.  Each pass visits the blocks in its own
pseudorandom order, and the slots of a source are dealt over the output shards
by a multinomial draw, so that every shard is a small copy of the mix.  Slots and
documents meet in a join on the block's index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlake.llm.line_quality import WORD
from partlake.llm.storage import stored

#: Ranges of a source's line that are laid out side by side, so that a source
#: with most of all rows is spread over this many window groups.
STRETCHES = 1024


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, ceiling: float) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` of all words by them.  No target is above ``ceiling`` times its
    source; what is cut off goes to the others by weight.  The level at which
    all that holds is the largest that any prefix of the sources, sorted by
    ceiling per weight, leaves for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ceilings_first = Window.orderBy("_ratio", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(ceilings_first), F.lit(0))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                            (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("_most", ceiling * F.col("source_size"))
        .withColumn("_ratio", F.col("_most") / F.col("_weight"))
        .withColumn("_level", (share * F.sum("source_size").over(everything) - before("_most"))
                    / (F.sum("_weight").over(everything) - before("_weight")))
        .withColumn("target", F.least(F.col("_most"), F.max("_level").over(everything) * F.col("_weight"))
                    .cast("double"))
        .select("source", "source_no", "source_size", "target")
    )


def lay_out(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's place: ``source_no``, ``stretch``, ``row`` and its first word ``start``."""
    here = ["source_no", "stretch"]
    order = Window.partitionBy(*here).orderBy("doc_id", "size", "fingerprint")
    placed = (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
        .withColumn("stretch", F.pmod(F.xxhash64("doc_id", "fingerprint"), F.lit(STRETCHES)))
        .withColumn("row", F.row_number().over(order))
        .withColumn("_before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
                    - F.col("size"))
    )
    stretches = placed.groupBy(*here).agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    stretches = stretches.withColumn("_first", F.sum("_words").over(earlier) - F.col("_words")).drop("_words")
    return placed.join(stretches, here).withColumn("start", F.col("_first") + F.col("_before")).drop(
        "_first", "_before")


def _scramble(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return value ^ (value >> np.uint64(29))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places of ``index`` in a pseudorandom order of ``range(count)``, one order per key.

    A four-round Feistel network permutes the next power of four; values that
    land outside the range go through it again until they are inside.  Every
    index must be inside its range.
    """
    index, count, key = (np.asarray(x).astype(np.uint64) for x in (index, count, key))
    half = np.ceil(np.log2(np.maximum(count, 1).astype(np.float64)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.copy(), np.ones(len(index), dtype=bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(4):
            mixed = _scramble(right + _scramble(key[todo] + np.uint64(turn)))
            left, right = right, left ^ (mixed & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo = value >= count
    return value.astype(np.int64)


def draw_slots(sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The slots of the mix: ``shard``, ``source_no``, ``pass_no``, ``block`` and ``slot_words``.

    ``slot_words`` is below the block's length only in the last slot of a source,
    which ends the source exactly at its target, rounded to whole words.  The
    short block at the end of a source comes last in every pass.
    """
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    planned = sources.where(size > 0).select(
        "source_no", "source_size", wanted.alias("wanted"),
        F.ceil(size / block_words).alias("blocks"),
    ).withColumn("passes", F.floor(F.col("wanted") / F.col("source_size"))).withColumn(
        "slots", F.col("passes") * F.col("blocks")
        + F.ceil((F.col("wanted") - F.col("passes") * F.col("source_size")) / block_words))
    planned = planned.withColumn(
        "shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                draw = np.random.default_rng([seed, int(row.source_no)])
                shards = int(row.shards)
                counts = draw.multinomial(int(row.slots), np.full(shards, 1 / shards))
                shard = np.flatnonzero(counts)
                yield pd.DataFrame({
                    "source_no": row.source_no, "shard": shard, "slots": counts[shard],
                    "first": (np.cumsum(counts) - counts)[shard]})

    dealt = planned.select("source_no", "slots", "shards").mapInPandas(
        deal, "source_no int, shard long, slots long, first long")

    @F.pandas_udf("long")
    def place(index: pd.Series, count: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index, count, key))

    slot, whole = F.col("slot"), F.col("blocks") - 1
    return (
        dealt.withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1)))
        .drop("slots", "first").join(planned.drop("slots", "shards"), "source_no")
        .withColumn("pass_no", F.floor(slot / F.col("blocks")))
        .withColumn("_turn", slot % F.col("blocks"))
        .withColumn("_key", F.xxhash64(F.lit(seed), "source_no", "pass_no"))
        .withColumn("block", F.when(F.col("_turn") == whole, whole).otherwise(
            place(F.least(F.col("_turn"), F.greatest(whole - 1, F.lit(0))), F.greatest(whole, F.lit(1)), "_key")))
        .withColumn("slot_words", F.least(F.lit(block_words), F.col("wanted")
                    - F.col("pass_no") * F.col("source_size") - F.col("_turn") * block_words))
        .select("shard", "source_no", "pass_no", "block", "slot_words")
    )


def cut_into_blocks(placed: DataFrame, block_words: int) -> DataFrame:
    """A row for each block that a document reaches into, with the words it has there."""
    start, end = F.col("start"), F.col("start") + F.col("size")
    first, last = F.floor(start / block_words), F.floor((end - 1) / block_words)
    return (
        placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("from_word", F.greatest(F.col("block") * block_words - start, F.lit(0)))
        .withColumn("_to", F.least((F.col("block") + 1) * block_words - start, F.col("size")))
        .withColumn("_in_block", start + F.col("from_word") - F.col("block") * block_words)
    )


def _word_runs(text: pd.Series, size: pd.Series, runs: pd.Series) -> pd.Series:
    """The parts of each text between the first and last words of its runs, adjoining runs as one."""
    def parts(text: str, size: int, runs: np.ndarray) -> list[str]:
        joined: list[list[int]] = []
        for run in runs:
            if joined and joined[-1][1] == run["from_word"]:
                joined[-1][1] = run["to_word"]
            else:
                joined.append([run["from_word"], run["to_word"]])
        if joined == [[0, size]]:
            return [text]
        words = [found.span() for found in re.finditer(WORD + "+", text)]
        return [text[words[first][0]:words[stop - 1][1]] for first, stop in joined]

    return pd.Series(list(map(parts, text, size, runs)), dtype=object)


class Mix:
    """A mix of ``documents`` (doc_id, text, source).

    * ``placed``: one row per document with ``size`` in words, ``source_size``,
      ``target`` and its place in its source's line;
    * ``pieces``: one row per stretch of words that the mix takes: ``shard``,
      ``source_no``, ``stretch``, ``row`` (the document), ``pass_no``,
      ``from_word`` and ``to_word``.

    A null text has no words and is never taken; a null source is a source of
    its own; equal rows are taken independently.  Equal input gives an equal mix.
    """

    def __init__(self, documents: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
                 ceiling: float = 2.0, block_words: int = 1024, shard_slots: int = 1024, seed: int = 17):
        text = F.coalesce(F.col("text"), F.lit(""))
        sized = stored(documents.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"),
            F.regexp_count(text, F.lit(WORD + "+")).cast("long").alias("size"),
            F.xxhash64("text").alias("fingerprint")), "word-counts")
        self.sources = source_targets(sized, weights, share, ceiling)
        self.placed = stored(lay_out(sized, self.sources), "mix-layout")
        slots = draw_slots(self.sources, block_words, shard_slots, seed)
        self.pieces = (
            cut_into_blocks(self.placed.select("source_no", "stretch", "row", "start", "size"), block_words)
            .join(slots, ["source_no", "block"])
            .withColumn("to_word", F.least(F.col("_to"), F.col("from_word") + F.col("slot_words")
                                           - F.col("_in_block")))
            .where("to_word > from_word")
            .select("shard", "source_no", "stretch", "row", "pass_no", "from_word", "to_word")
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """The mix as rows of ``documents``: one for each run of words that a pass takes.

        A document taken whole keeps its text; ``n_chars``, if there, is counted anew.
        """
        key = ["source_no", "stretch", "row"]
        runs = self.pieces.groupBy(*key, "pass_no").agg(
            F.array_sort(F.collect_list(F.struct("from_word", "to_word"))).alias("_runs"))
        runs = runs.join(self.placed, key).select(
            F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("fingerprint").alias("_print"),
            F.col("size").alias("_size"), "_runs")
        text = F.coalesce(F.col("text"), F.lit(""))
        mixed = (
            documents.withColumn("_own", F.xxhash64(text)).dropDuplicates(["doc_id", "source", "_own"])
            .join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                  & (F.col("_own") == F.col("_print")))
            .withColumn("text", F.explode(F.pandas_udf(_word_runs, "array<string>")("text", "_size", "_runs"))).select(*documents.columns)
        )
        return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in mixed.columns else mixed

    def taken(self) -> DataFrame:
        """``placed`` with ``taken``, the words that the mix takes of each document."""
        key = ["source_no", "stretch", "row"]
        words = self.pieces.groupBy(*key).agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
        return self.placed.join(words, key, "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


