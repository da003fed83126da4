"""Packing by powers of two: no training sequence crosses a document.

A document of n tokens is cut into pieces whose lengths are the powers of two
that add up to n, none above the longest sequence.  Every piece is a sequence of
its own, so nothing is padded and no piece sees another document; training
takes each batch from one bucket of equally long pieces.  The work is one pass
over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake.llm.storage import slices
from partlake.llm.tokens import encoder

#: Ends every document.
END_ID = 0

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first, that sum to ``tokens``; none above ``longest``."""
    full, rest = divmod(tokens, longest)
    bits = range(longest.bit_length() - 1, -1, -1)
    return [longest] * full + [1 << bit for bit in bits if rest >> bit & 1]


def pack(documents: DataFrame, tokenizer_dir: str, longest: int = 1024) -> DataFrame:
    """One row per piece of ``documents`` (doc_id, text).

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length`` (the bucket, a power of two), ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens`` (including the end id), ``sequence_id`` and
    ``offset`` (always 0: the piece fills its sequence).

    A null text counts as empty and gives the end id alone; a null doc_id stays
    null; repeated rows are packed once each.  ``longest`` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        end = np.array([END_ID], dtype=np.uint32)
        for batch in slices(batches):
            ids, lengths, starts, pieces, totals = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                tokens = encode(text or "")
                ids += [tokens, end]
                own = piece_lengths(len(tokens) + 1, longest)
                lengths += own
                starts.append(np.cumsum([0, *own[:-1]]))
                pieces.append(len(own))
                totals.append(len(tokens) + 1)
            if not totals:
                continue
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64) * 4
            data = np.concatenate(ids).astype("<u4")
            owner = pa.array(np.repeat(np.arange(len(pieces)), pieces))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(owner),
                pa.array(np.concatenate(starts).astype(np.int64)),
                pa.array(np.array(lengths, dtype=np.int64)),
                pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                      [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary()),
                pa.array(np.repeat(np.array(totals, dtype=np.int64), pieces)),
            ], names=["doc_id", "start", "length", "ids", "doc_tokens"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (texts.mapInArrow(cut, _PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
