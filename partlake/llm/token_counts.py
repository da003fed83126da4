"""Token counts that follow edits without encoding a text anew.

A text is cut into leaves where one space stands between two words.  The vocabulary
never merges across such a place, so the count of a text is the sum over its leaves.
The sums form a binary tree per document.  An edit encodes only the leaves it
touches, with a little context, and corrects the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake.llm.tokens import encoder

#: Characters after which a leaf ends at the next place that allows it.
LEAF_CHARS = 512
_CUT = re.compile(r"(?<=\S) (?=\S)")


def leaves_of(text: str) -> list[str]:
    leaves, start = [], 0
    while found := _CUT.search(text, start + LEAF_CHARS):
        leaves.append(text[start:found.start()])
        start = found.start()
    return [*leaves, text[start:]] if start < len(text) else leaves


class CountTree:
    """Characters and tokens of a text's leaves, summed pairwise up to the root."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.levels = [[[*chars], [*tokens]]]
        self._sum_from(0)

    def _sum_from(self, leaf: int) -> None:
        """Bring the sums above ``leaf`` and all later leaves up to date."""
        depth = 0
        while len(self.levels[depth][0]) > 1:
            below = self.levels[depth]
            leaf //= 2
            depth += 1
            if depth == len(self.levels):
                self.levels.append([[], []])
            for sums, values in zip(self.levels[depth], below):
                sums[leaf:] = [sum(values[at:at + 2]) for at in range(2 * leaf, len(values), 2)]
        del self.levels[depth + 1:]

    @property
    def total(self) -> int:
        return sum(self.levels[-1][1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds the character at ``char``, and where that leaf starts."""
        leaf, start = 0, 0
        for depth in range(len(self.levels) - 2, -1, -1):
            leaf *= 2
            chars = self.levels[depth][0]
            if leaf + 1 < len(chars) and char >= start + chars[leaf]:
                start += chars[leaf]
                leaf += 1
        return leaf, start

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put new leaves in place of those from ``first`` to ``last``."""
        own_chars, own_tokens = self.levels[0]
        if len(chars) == last - first + 1:
            for at, changes in enumerate(zip(chars, tokens), first):
                self._correct(at, [new - old for new, old in zip(changes, (own_chars[at], own_tokens[at]))])
            return
        own_chars[first:last + 1] = chars
        own_tokens[first:last + 1] = tokens
        self._sum_from(first)

    def _correct(self, leaf: int, changes: list[int]) -> None:
        for level in self.levels:
            for values, change in zip(level, changes):
                values[leaf] += change
            leaf //= 2


def edit(text: str, tree: CountTree, at: int, removed: int, inserted: str,
         count: Callable[[str], int]) -> tuple[str, int]:
    """The text after one edit, and how many characters were encoded; ``tree`` is brought up to date.

    ``at`` and ``removed`` are clipped to the text.  The leaves that hold the two
    characters before the edit and the two after it are encoded again, so the
    places where the remaining leaves meet them stay what they were.
    """
    at = min(max(at, 0), len(text))
    stop = min(at + max(removed, 0), len(text))
    changed = text[:at] + inserted + text[stop:]
    if not text:
        first, last, start, end = 0, len(tree.levels[0][0]) - 1, 0, 0
    else:
        first, start = tree.leaf_at(max(at - 2, 0))
        last, last_start = tree.leaf_at(min(stop + 1, len(text) - 1))
        end = last_start + tree.levels[0][0][last]
    region = changed[start:end + len(changed) - len(text)]
    leaves = leaves_of(region)
    tree.replace(first, last, list(map(len, leaves)), list(map(count, leaves)))
    return changed, len(region)


def count_tokens(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``documents`` with ``leaf_chars`` and ``leaf_tokens``, the lowest level of each text's tree.

    Their sums are the lengths of the text in characters and in tokens; a null
    text has no leaves.
    """
    @F.pandas_udf("leaf_chars array<int>, leaf_tokens array<int>")
    def measure(text: pd.Series) -> pd.DataFrame:
        encode = encoder(tokenizer_dir)
        leaves = [leaves_of(own or "") for own in text]
        return pd.DataFrame({"leaf_chars": [list(map(len, own)) for own in leaves],
                             "leaf_tokens": [[len(encode(leaf)) for leaf in own] for own in leaves]})

    return documents.withColumn("_leaves", measure("text")).select(
        *(name for name in documents.columns if name not in ("leaf_chars", "leaf_tokens")), "_leaves.*")


def apply_edits(counted: DataFrame, edits: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Token counts of :func:`count_tokens` rows before and after ``edits``.

    ``edits`` has ``doc_id``, ``edit_no`` (their order within a document), ``at``
    (a character place in the text as earlier edits left it), ``removed`` (a number of
    characters) and ``inserted``.  Returns ``doc_id``, ``text`` as edited,
    ``tokens_before``, ``tokens_after`` and ``encoded_chars``.

    A null text is edited as an empty one and stays null without edits.  Nulls in an
    edit count as 0 or as nothing inserted.  Edits of unknown documents are ignored;
    rows that share a doc_id all get its edits.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir)
        count = lambda leaf: len(encode(leaf))
        for rows in batches:
            done = []
            for row in rows.itertuples():
                tree = CountTree(list(row.leaf_chars), list(row.leaf_tokens))
                text, before, encoded = row.text, tree.total, 0
                for step in row.edits if row.edits is not None else ():
                    text, chars = edit(text or "", tree, step["at"], step["removed"], step["inserted"], count)
                    encoded += chars
                done.append((text, before, tree.total, encoded))
            result = pd.DataFrame(done, columns=["text", "tokens_before", "tokens_after", "encoded_chars"])
            result.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield result

    step = F.struct(F.coalesce("edit_no", F.lit(0)).cast("long").alias("edit_no"),
                    F.coalesce("at", F.lit(0)).cast("int").alias("at"),
                    F.coalesce("removed", F.lit(0)).cast("int").alias("removed"),
                    F.coalesce("inserted", F.lit("")).alias("inserted"))
    by_document = edits.groupBy("doc_id").agg(F.array_sort(F.collect_list(step)).alias("edits"))
    return (
        counted.select("doc_id", "text", "leaf_chars", "leaf_tokens").join(by_document, "doc_id", "left")
        .mapInPandas(rewrite, "doc_id long, text string, tokens_before long, tokens_after long, encoded_chars long")
    )
