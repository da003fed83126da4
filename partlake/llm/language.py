"""Language identification by cross-parsing.

A text is parsed into the longest phrases that occur in a sample of a language,
one after another.  The fewer phrases it takes, the less the sample has to be
told about the text; the language with the fewest normalised phrases wins.
Suffix automata of the samples find the longest matches.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts are parsed side by side in stretches of this many characters.
STRETCH = 256
#: Codes of characters that no sample knows, of word gaps, and of nothing.
UNKNOWN, GAP, PAD, FIRST_LETTER = 0, 1, 2, 3
MOST_LETTERS = 80
ROOT = 1
UNDETERMINED = "und"


class Alphabet:
    """Lower-case letters as small numbers; everything else is a gap between words."""

    def __init__(self, texts: list[str]):
        seen = Counter(letter for text in texts for letter in text.lower() if letter.isalpha())
        letters = sorted(letter for letter, _ in seen.most_common(MOST_LETTERS))
        self.codes = np.full(0x110000, GAP, dtype=np.uint8)
        everything = np.arange(0x110000, dtype=np.uint32)
        everything[0xD800:0xE000] = 0x20
        is_letter = np.fromiter(map(str.isalpha, everything.tobytes().decode("utf-32-le")), bool)
        self.codes[is_letter] = UNKNOWN
        for code, letter in enumerate(letters, FIRST_LETTER):
            self.codes[ord(letter)] = code
        self.size = FIRST_LETTER + len(letters)

    def encode(self, text: str) -> np.ndarray:
        """The codes of ``text``, with one gap between words."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)]
        gap = codes == GAP
        gap[1:] &= gap[:-1]
        return codes[~gap] if len(codes) else codes


def suffix_automaton(codes: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: ``table[state, code]``, 0 for none."""
    moves: list[dict[int, int]] = [{}, {}]
    length, link, last = [0, 0], [0, 0], ROOT
    for code in codes.tolist():
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(ROOT)
        at = last
        while at and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at:
            target = moves[at][code]
            if length[target] != length[at] + 1:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = clone
                while at and moves[at].get(code) == target:
                    moves[at][code] = clone
                    at = link[at]
                target = clone
            link[state] = target
        last = state
    table = np.zeros((len(moves), width), dtype=np.int32)
    for state, own in enumerate(moves):
        table[state, list(own)] = list(own.values())
    table[:, PAD] = ROOT
    return table


@lru_cache(maxsize=1)
def automata(samples: tuple[tuple[str, str], ...]) -> tuple[Alphabet, list[np.ndarray], np.ndarray]:
    """Per worker process: the alphabet, a table per language, and what a phrase costs in each."""
    alphabet = Alphabet([text for _, text in samples])
    codes = [alphabet.encode(text) for _, text in samples]
    return (alphabet, [suffix_automaton(own, alphabet.size) for own in codes],
            np.array([math.log2(len(own) + 2) for own in codes]))


def phrase_counts(stretches: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that end inside each row of codes."""
    width, flat = table.shape[1], table.ravel()
    from_root = np.where(table[ROOT] == 0, ROOT, table[ROOT])
    state = np.full(len(stretches), ROOT, dtype=np.int64)
    phrases = np.zeros(len(stretches), dtype=np.int32)
    for codes in stretches.T:
        following = flat[state * width + codes]
        missed = following == 0
        phrases += missed
        state = np.where(missed, from_root[codes], following)
    return phrases


def label_texts(texts: list[str], samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of the best language, and by how much it beats the next, 0 to 1."""
    alphabet, tables, cost = automata(samples)
    coded = [alphabet.encode(text) for text in texts]
    rows = np.array([-(-len(codes) // STRETCH) for codes in coded], dtype=np.int64)
    stretches = np.full((int(rows.sum()), STRETCH), PAD, dtype=np.uint8)
    flat, at = stretches.ravel(), 0
    for codes, count in zip(coded, rows):
        flat[at:at + len(codes)] = codes
        at += int(count) * STRETCH
    owner = np.repeat(np.arange(len(texts)), rows)
    columns = np.asfortranarray(stretches)
    total = np.stack([(np.bincount(owner, phrase_counts(columns, table), len(texts)) + 1) * unit
                      for table, unit in zip(tables, cost)], axis=1)
    best = total.argmin(axis=1)
    ordered = np.sort(total, axis=1)
    score = 1 - ordered[:, 0] / ordered[:, 1] if len(samples) > 1 else np.ones(len(texts))
    return best, score


def language_samples(labelled: DataFrame, texts_per_language: int = 80,
                     chars_per_text: int = 600) -> tuple[tuple[str, str], ...]:
    """A bounded sample of ``labelled`` (doc_id, text, lang): a text for each language.

    The only rows that reach the driver: at most ``texts_per_language`` texts of
    a language, chosen by a hash of their content, and of each its first
    ``chars_per_text`` characters.  Rows without a label or a letter are left out.
    """
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = (
        labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
        .select("lang", F.substring("text", 1, chars_per_text).alias("text"))
        .withColumn("_place", F.row_number().over(chosen)).where(F.col("_place") <= texts_per_language)
        .orderBy("lang", "_place").collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return tuple((lang, "\n".join(texts)) for lang, texts in samples.items())


def identify_language(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there are no samples.  A tie goes to the language that comes
    first by name.
    """
    names = [lang for lang, _ in samples]
    if not names:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.pandas_udf("lang string, score double")
    def identify(text: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for first in range(0, len(text), 1000):
            best, score = label_texts(text.iloc[first:first + 1000].tolist(), samples)
            langs += [names[number] for number in best]
            scores += score.tolist()
        return pd.DataFrame({"lang": langs, "score": scores})

    # A filter on the result would otherwise be pushed below it and parse every text twice.
    identify = identify.asNondeterministic()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        documents.withColumn("_found", identify(F.coalesce("text", F.lit(""))))
        .withColumn("lang_pred", F.when(has_letter, F.col("_found.lang")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(has_letter, F.col("_found.score")).otherwise(0.0)).drop("_found")
    )
