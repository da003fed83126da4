"""Line-first cleaning: bad lines go, then documents that lost too much go.

Everything is a column expression over one row, so the work is a single scan
with no shuffle, and no key can be hot.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space and the ASCII controls tab to carriage return.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

#: A word that ends a sentence, closing quotes and brackets included.
SENTENCE_END = r"""[.!?…。！？।؟]["'”’»)\]]*(?:[\x20\x09-\x0D]|$)"""
#: A word made of marks that part the entries of menus, trails and tables.
SEPARATOR = r"(?<![^\x20\x09-\x0D])[|»›•·>/]+(?![^\x20\x09-\x0D])"
#: A symbol inside a word, or exclamation and question marks in a row.
MARKED = SYMBOL + r"+|[!?]{2,}"
#: Phrases of page furniture, without the letter that may be a capital.
FURNITURE = (
    "ookies", "nable javascript", "rivacy policy", "erms of use", "erms of service", "og in to",
    "ign up for", "ll rights reserved", "ack to top", "orem ipsum",
)


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK + "+"), "")


def _holds_any(text: Column, phrases: tuple[str, ...]) -> Column:
    return reduce(or_, (text.contains(phrase) for phrase in phrases))


def good_line(line: Column, marks: Column, phrases: Column, furniture_words: int = 25) -> Column:
    """The rules for one line that has a word.

    * punctuation: it ends a sentence somewhere, and fewer than one word in
      three carries a symbol or a doubled exclamation or question mark;
    * navigation: fewer than one word in five is a separator;
    * boilerplate: it is no short line with a phrase of page furniture.

    ``marks`` and ``phrases`` say whether the whole text holds any such mark or
    phrase; most texts hold none, and their lines skip those rules.
    """
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    return (
        line.rlike(SENTENCE_END)
        & (~marks | ((count(MARKED) * 3 < count(WORD + "+")) & (count(SEPARATOR) * 5 < count(WORD + "+"))))
        & (~phrases | ~_holds_any(line, FURNITURE) | (count(WORD + "+") > furniture_words))
    )


def _window_hashes(tokens: Column, window: int) -> Column:
    """A 64-bit hash of every run of ``window`` words, in order."""
    return F.slice(
        F.transform(tokens, lambda word, at: F.xxhash64(
            word, *(F.get(tokens, at + step) for step in range(1, window)))),
        F.lit(1), F.greatest(F.size(tokens) - (window - 1), F.lit(0)))


def clean_lines(documents: DataFrame, max_lost: float = 0.5, min_words: int = 10,
                max_repeated: float = 0.2, window: int = 5) -> DataFrame:
    """``documents`` with counts, the cleaned text and a verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``clean_text`` (the lines that pass :func:`good_line`),
    ``lost_share`` (of the characters in lines with a word), ``base_failed`` (too
    few words, or too many in repeated windows) and ``kept``.  Columns of these
    names in the input are replaced; a null text counts as one without words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = documents.withColumns({
        "_words": words(text),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        "_marks": text.rlike(r"[#*$%&|<>»›•·/]|[!?]{2}"),
        "_phrases": _holds_any(text, FURNITURE),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOL, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": _window_hashes(F.col("_words"), window),
        "_good": F.filter("_lines", lambda line: good_line(line, F.col("_marks"), F.col("_phrases"))),
    })
    return _verdict(_count_repeats(counted, window), max_lost, min_words, max_repeated)


#: Bits of a word's place in its text, when packed below the top bits of a hash.
PLACE_BITS = 26


def _count_repeats(counted: DataFrame, window: int) -> DataFrame:
    """Replace ``_windows`` by ``n_repeat_words``; texts without a repeat skip the sort.

    Hashes are sorted with their places in the low bits, so equal windows become
    neighbours; the full hashes of neighbours are compared before they count.
    """
    place = (1 << PLACE_BITS) - 1
    has_repeat = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.when(has_repeat, F.sort_array(F.transform(
        "_windows", lambda value, at: value.bitwiseAND(~place).bitwiseOR(at.cast("long")))))
    neighbours = F.array_compact(F.zip_with(
        "_ordered", F.slice("_ordered", F.lit(2), F.size("_ordered")),
        lambda one, other: F.when(
            one.bitwiseXOR(other).bitwiseAND(~place) == 0,
            F.shiftleft(one.bitwiseAND(place), PLACE_BITS).bitwiseOR(other.bitwiseAND(place)))))
    first = lambda pair: F.shiftright(pair, PLACE_BITS).cast("int")
    second = lambda pair: pair.bitwiseAND(place).cast("int")
    twins = F.filter("_neighbours", lambda pair: F.get("_windows", first(pair)) == F.get("_windows", second(pair)))
    starts = F.sort_array(F.array_union(F.transform("_twins", first), F.transform("_twins", second)))
    covered = F.aggregate(
        F.transform("_starts", lambda start, at: F.least(
            F.lit(window), F.coalesce(F.get("_starts", at + 1) - start, F.lit(window)))),
        F.lit(0), lambda total, step: total + step)
    return (counted.withColumn("_ordered", ordered).withColumn("_neighbours", neighbours)
            .withColumn("_twins", twins).withColumn("_starts", starts)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_ordered", "_neighbours", "_twins", "_starts"))


def _verdict(counted: DataFrame, max_lost: float, min_words: int, max_repeated: float) -> DataFrame:
    chars = lambda lines: F.length(F.array_join(lines, ""))
    return counted.withColumns({
        "clean_text": F.array_join("_good", "\n"),
        "lost_share": F.coalesce(1 - F.try_divide(chars("_good"), chars("_lines")), F.lit(0.0)),
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words")),
    }).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)
                  ).drop("_words", "_lines", "_good", "_marks", "_phrases")
