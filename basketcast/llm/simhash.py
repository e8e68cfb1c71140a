"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if most shingle hashes of the text have it set, so
similar texts differ in few bits. To find fingerprints that differ in at most k
bits, each one is mapped to the bit counts of 32 two-bit segments. The Manhattan
distance of two such count vectors never exceeds the number of differing bits.
Vectors within distance k agree in all but k of any set of blocks of segments, so
they meet in a grid cell named by the blocks that agree. Pairs from a cell are then
checked bit by bit. Equal fingerprints are one node of the graph however many
documents share them, so copies are never paired.

A null or empty text has fingerprint 0 and is linked like any other. Rows that
repeat an id are versions of one document: they share a group, and one row stays
when duplicates are dropped.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.components import connected_components
from basketcast.llm.tables import stored, without_repeated_keys
from basketcast.operators.joins import bounded_broadcast

SEED = 42
SEGMENTS = 32
# Shingles whose bits are counted at a time.
BLOCK = 1 << 14


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint as a signed number; A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    last = max(len(words) - shingle_words, 0)
    digest, votes, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), last + 1
    for at in range(0, n, BLOCK):
        starts, stops = ends[at : min(at + BLOCK, n)], ends[min(shingle_words, len(words)) + at :]
        hashes = np.array([digest(joined[s : e - 1], SEED) for s, e in zip(starts, stops)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def segment_counts(bits: Column) -> Column:
    """The bit counts of all two-bit segments, each in its segment's place of a 64-bit number."""
    low = F.lit(0x5555555555555555)
    a, b = bits.bitwiseAND(low), F.shiftrightunsigned(bits, 1).bitwiseAND(low)
    return a.bitwiseXOR(b).bitwiseOR(F.shiftleft(a.bitwiseAND(b), 1))  # a + b in each segment


def grid_cells(bits: Column, max_distance: int, blocks: int) -> Column:
    """Keys of the grid cells of a fingerprint: one for each way to leave out max_distance blocks."""
    bounds = [SEGMENTS * i // blocks for i in range(blocks + 1)]
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(bounds, bounds[1:])]
    counts, cells = segment_counts(bits), []
    for k, kept in enumerate(combinations(masks, blocks - max_distance)):
        mask = sum(kept)
        cells.append(F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*cells)


def near_pairs(nodes: DataFrame, max_distance: int, blocks: int = 6) -> DataFrame:
    """Pairs (a, b) of labels of `nodes` (fingerprint, label) whose fingerprints differ in 1 to max_distance bits."""
    if not 0 <= max_distance < blocks <= SEGMENTS:
        raise ValueError("max_distance must be below blocks, and blocks at most 32")
    keyed = nodes.select("fingerprint", "label", F.explode(grid_cells(F.col("fingerprint"), max_distance, blocks)).alias("cell"))
    other = keyed.select(F.col("fingerprint").alias("fingerprint_b"), F.col("label").alias("b"), "cell")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint_b"))) <= max_distance
    return (
        keyed.withColumnRenamed("label", "a")
        .join(other, (keyed.cell == other.cell) & (F.col("fingerprint") < F.col("fingerprint_b")) & close)
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of docs; component_id is the smallest id reachable over links.

    Rows without an id keep their fingerprint and take their group's component_id.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("label")), "fingerprint_nodes")
    # Rows that repeat an id are versions of one document, which links their fingerprints.
    versions = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y")
    same_id = prints.join(versions, "doc_id", "left_semi").join(nodes, "fingerprint")
    links = near_pairs(nodes.where("label IS NOT NULL"), max_distance).unionByName(
        same_id.select(F.col("doc_id").alias("a"), F.col("label").alias("b"))
    )
    groups = connected_components(links)
    named = nodes.join(groups, nodes.label == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "label").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """docs with one row of each near-duplicate group: that with the smallest id. Rows without an id stay."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near_duplicate_ids")
    return without_repeated_keys(docs.join(bounded_broadcast(copies), "doc_id", "left_anti"), "doc_id")
