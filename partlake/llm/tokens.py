"""Byte-level BPE token ids from a folder of vocabulary files."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary splits a text before merging bytes.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = {"<|endoftext|>": 50256}


def default_folder() -> str:
    """The vocabulary folder named by the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (uint32) under ``byte_bpe_50k``.

    The rank file and the JSON file in ``folder`` hold the same vocabulary; the
    rank file's encoder is several times faster.  It gives up on white-space
    runs of about a million characters, which the JSON file's encoder takes.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=END_OF_TEXT)
    thorough = lru_cache(maxsize=1)(
        lambda: Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            ids = thorough().encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=np.uint32)

    return encode
