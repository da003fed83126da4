"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles.  One permutation scatters the
shingles over a ring; a second one, applied after turning the ring one step
further each time, gives all coordinates of the signature.  Documents that agree on
a band of coordinates share a bucket.

No bucket is expanded into pairs.  Every member is compared with the bucket's
first document on full sets, which links most copies at once.  What is left are
members not similar to it; they may still be similar to another member, so
they, and only they, are compared with all members, in blocks of bounded size.
The comparison needs just the shingles by which each member differs from the
first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake.llm.components import connected_components
from partlake.llm.storage import discard, slices, stored

#: Coordinates per band and bands: at a similarity of 0.8 two documents miss
#: all common buckets with a chance of 5 in a million.
BAND, BANDS = 6, 40
#: Members of a bucket that are compared in one task, squared.
BLOCK = 256
#: Numbers worked on at a time, so that they stay in a core's cache.
CACHED = 1 << 15

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Word to 64-bit hash, remembered while the batch lasts."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * MULTIPLIER
    return value ^ (value >> np.uint64(29))


def word_hashes(text: str | None, known: dict[bytes, int]) -> np.ndarray:
    """Hashes of the words between ASCII white space, with A-Z in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words; one of the whole if it is shorter."""
    length = min(length, len(words))
    runs = words[:len(words) - length + 1].copy() if length else words
    for step in range(1, length):
        runs = mix(runs * np.uint64(31) + words[step:len(words) - length + 1 + step])
    return runs


def shingle_set(text: str | None, shingle_words: int, known: dict[bytes, int]) -> np.ndarray:
    return np.unique(run_hashes(word_hashes(text, known), shingle_words))


def signature_bands(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the circulant signature."""
    ring = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(BAND * BANDS, dtype=np.uint32)[:, None]
    lowest = np.empty(len(turns), dtype=np.uint64)
    at_once = max(1, CACHED // len(ring))
    for first in range(0, len(turns), at_once):
        value = ring + turns[first:first + at_once]
        value *= np.uint32(0x85EBCA6B)
        value ^= value >> np.uint32(15)
        value *= np.uint32(0xC2B2AE35)
        lowest[first:first + at_once] = value.min(axis=1)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for coordinate in lowest.reshape(BANDS, BAND).T:
        bands = mix(bands * np.uint64(31) + coordinate)
    return bands


def set_hash(shingles: np.ndarray) -> int | None:
    """One signed 64-bit number for a whole set; none for an empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (a hash of the whole set) and ``bands``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known, sizes, nodes, bands = WordHashes(), [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, shingle_words, known)
                sizes.append(len(shingles))
                nodes.append(set_hash(shingles))
                bands.append(signature_bands(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "bands"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, bands array<long>")


def bucket_leaders(classes: DataFrame) -> DataFrame:
    """``node`` and ``leader``: the smallest node of each bucket that a class shares."""
    banded = classes.select("node", F.explode("bands").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("_last")).where(
        "leader < _last").drop("_last")
    return banded.join(leaders, "bucket").where("node <> leader").select("node", "leader").distinct()


def shingle_sets(nodes: DataFrame, classes: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``shingles`` (sorted 64-bit hashes as bytes) of the given nodes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = WordHashes()
            sets = [shingle_set(text, shingle_words, known) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_hash(own) for own in sets], pa.int64()),
                 pa.array([own.tobytes() for own in sets], pa.binary())], names=["node", "shingles"])

    examples = classes.join(nodes, "node", "left_semi").select(F.col("lowest").alias("doc_id"))
    return (documents.join(examples, "doc_id", "left_semi").select("text")
            .mapInArrow(read, "node long, shingles binary").dropDuplicates(["node"]))


def _similar(common_less: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``sizes`` together that differ in ``common_less`` shingles are linked."""
    return (100 - percent) * sizes >= (100 + percent) * common_less


def compare_with_leader(pairs: DataFrame, percent: int) -> DataFrame:
    """Adds to each pair ``linked``, the size ``n`` and ``apart``, the shingles only one side has."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, linked, apart = [], [], []
            for own, first in zip(batch.column("own").to_pylist(), batch.column("first").to_pylist()):
                own, first = np.frombuffer(own, np.uint64), np.frombuffer(first, np.uint64)
                differ = np.setxor1d(own, first, assume_unique=True)
                sizes.append(len(own))
                linked.append(bool(_similar(len(differ), len(own) + len(first), percent)))
                apart.append(differ.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("leader"), batch.column("node"), pa.array(sizes, pa.int64()),
                 pa.array(linked, pa.bool_()), pa.array(apart, pa.binary())],
                names=["leader", "node", "n", "linked", "apart"])

    return pairs.mapInArrow(compare, "leader long, node long, n long, linked boolean, apart binary")


def links_of_the_rest(stars: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between members of a star that do not all go through its leader.

    Each member not linked to the leader is compared with every other member.
    Of the links in a block, those that close a circle are left out.
    """
    def blocks(side: str, count: str) -> DataFrame:
        return F.ceil(F.col(count) / BLOCK).cast("int").alias(side)

    counts = stars.groupBy("leader").agg(F.count("*").alias("_all"), F.count_if(~F.col("linked")).alias("_rest")).where(
        "_rest > 0 and _all > 1").select("leader", blocks("_columns", "_all"), blocks("_rows", "_rest"))
    spread = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    members = stars.join(counts, "leader")
    rest = members.where("not linked").select(
        "leader", "node", "n", "linked", "apart", spread("_rows").alias("row"), every("_columns").alias("column"),
        F.lit(True).alias("asks"))
    members = members.select(
        "leader", "node", "n", "linked", "apart", every("_rows").alias("row"), spread("_columns").alias("column"),
        F.lit(False).alias("asks"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        asking, others = block[asks], block[~asks]
        sets = [np.frombuffer(value, np.uint64) for value in others["apart"]]
        if not len(asking) or not sets:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        lengths = np.array([len(value) for value in sets])
        owner = np.repeat(np.arange(len(sets)), lengths)
        shingles = np.concatenate(sets)
        sizes, nodes = others["n"].to_numpy(), others["node"].to_numpy()
        with_leader = others["linked"].to_numpy()
        tree: dict[int, int] = {}

        def root(node: int) -> int:
            while (above := tree.get(node, node)) != node:
                tree[node] = node = tree.get(above, above)
            return node

        found = []
        for node, n, apart in zip(asking["node"], asking["n"], asking["apart"]):
            own = np.frombuffer(apart, np.uint64)
            common = np.bincount(owner[np.isin(shingles, own)], minlength=len(sets))
            near = _similar(len(own) + lengths - 2 * common, n + sizes, percent) & (nodes != node)
            for other in [*nodes[near & with_leader][:1].tolist(), *nodes[near & ~with_leader].tolist()]:
                one, two = root(node), root(other)
                if one != two:
                    tree[one] = two
                    found.append((node, other))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rest.union(members).groupBy("leader", "row", "column").applyInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each of ``documents`` (doc_id, text) is in.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100.  Returns for every row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links
    lead to) and ``kept`` (whether that is its own).

    A text with fewer words is one shingle; one without words has none and is
    linked with nothing.  Rows with equal sets are linked, and rows with the same
    doc_id count as one document.  A row without a doc_id is linked with nothing,
    has no component_id and is kept.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = stored(sketches(documents, shingle_words), "sketches")
    classes = stored(sketched.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("lowest"), F.first("bands").alias("bands")), "shingle-classes")
    pairs = stored(bucket_leaders(classes), "bucket-members")
    sets = stored(shingle_sets(pairs.select("node").union(pairs.select("leader")), classes, documents,
                               shingle_words), "shingle-sets")
    stars = stored(compare_with_leader(
        pairs.join(sets.withColumnRenamed("shingles", "own"), "node")
        .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("first")), "leader"),
        percent), "bucket-stars")
    discard(pairs, sets)
    same_id = classes.select(F.col("node").alias("b"), "lowest").join(
        classes.groupBy("lowest").agg(F.min("node").alias("a")), "lowest").select("a", "b")
    links = stars.where("linked").select(F.col("leader").alias("a"), F.col("node").alias("b")).union(
        links_of_the_rest(stars, percent)).union(same_id)
    groups = stored(_with_components(sketched, classes, connected_components(links)), "groups")
    discard(sketched, classes, stars)
    return groups


def _with_components(sketched: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """The smallest doc_id of its component for every row."""
    rooted = classes.select("node", "lowest").join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = rooted.join(smallest, "root").select("node", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        sketched.select("doc_id", "n_shingles", "node").join(named, "node", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), own))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
        .select("doc_id", "n_shingles", "component_id", "kept")
    )
