"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most d bits differ in at most d of their 8 bytes, so they share
8 - d bytes at the same positions. An inverted index lists fingerprints by every combination of that
many positional bytes: a pair's tally of shared bytes reaches the guaranteed minimum exactly if the pair meets
in one of the lists. Pairs that meet are verified by their bits. A list hands on one star of
links per connected group instead of all its pairs, and distinct fingerprints stand for all their copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.components import connected_components, join_one
from panelcast.llm.texts import WORD, add_text_columns
from panelcast.sources.store import cut_lineage
from panelcast.sources.tables import read_table

#: Shingle hashes whose bits are counted at once.
COUNTED = 1 << 18


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash as a signed 64-bit number: the majority bits of the XXH64 of all word shingles; 0 without words."""
    import xxhash

    words = re.findall(WORD.encode(), text.encode().lower())
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(len(words) - shingle, 0) + 1
    pairs = zip(starts[:last].tolist(), (ends[min(shingle, len(words)) - 1:] - 1).tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in pairs), np.uint64, last)
    ones = sum(np.unpackbits(hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, last, COUNTED))
    return int(np.packbits(2 * ones > last).view(np.int64)[0])


def add_simhash(df: DataFrame, column: str, name: str = "simhash", shingle: int = 4) -> DataFrame:
    """Add the fingerprint of each whole text; texts with fewer words than a shingle are one shingle."""
    return add_text_columns(df, column, [T.StructField(name, T.LongType())],
                            lambda: lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())])


def _bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; counted unsigned, since numpy counts the bits of a negative number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def stars(prints: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within one list: each member to the least of its group.

    Every member is compared with those not reached yet, so a dense group costs few comparisons.
    """
    left = np.unique(prints)
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = _bits(left, queue.pop()) <= most
            found = left[near]
            left = left[~near]
            queue.extend(found)
            yield from ((int(x), int(root)) for x in found)


def _links(most: int):
    """Read rows ordered by (combination, shared) and link the fingerprints of every list."""
    def link(part: np.ndarray, shared: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        new = np.concatenate([[True], (part[1:] != part[:-1]) | (shared[1:] != shared[:-1])]) if len(part) else np.zeros(0, bool)
        at = np.flatnonzero(new)
        sizes = np.diff(np.append(at, len(part)))
        two = at[sizes == 2]
        close = two[_bits(prints[two], prints[two + 1]) <= most]
        rows = list(zip(prints[close].tolist(), prints[close + 1].tolist()))
        for start, size in zip(at[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            rows.extend(stars(prints[start:start + size], most))
        return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in rows], pa.int64()), "b": pa.array([b for _, b in rows], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            whole = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1])) if len(held[0]) else []
            if len(whole):  # the last list may go on in the next batch
                cut = int(whole[-1]) + 1
                yield link(*(h[:cut] for h in held))
                held = [h[cut:] for h in held]
        yield link(*held)

    return run


def near_links(prints: DataFrame, most: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct values of column ``simhash`` within ``most`` differing bits."""
    if not 0 <= most < 8:
        raise ValueError("the positional index needs 0 to 7 differing bits")
    masks = [sum(255 << 8 * i for i in c) for c in combinations(range(8), 8 - most)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = prints.select("simhash").distinct().select("simhash", F.explode(F.array(*(
        F.struct(F.lit(k).alias("part"), F.col("simhash").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(signed)))).alias("key"))
    lists = index.select("key.part", "key.shared", "simhash").repartition("part", "shared").sortWithinPartitions("part", "shared")
    return lists.mapInArrow(_links(most), "a long, b long")


def near_groups(df: DataFrame, column: str = "text", identity: str = "doc_id", shingle: int = 4, most: int = 4) -> DataFrame:
    """(identity, simhash, component_id): groups of rows whose fingerprints are linked within ``most`` bits.

    ``component_id`` is the least identity of the group; a row without near texts is its own group. Rows
    without words have fingerprint 0 and are linked like all others.
    """
    prints = cut_lineage(add_simhash(df.select(identity, column), column, shingle=shingle).select(F.col(identity).alias("id"), "simhash"))
    groups = connected_components(near_links(prints, most)).withColumnRenamed("node", "simhash")
    firsts = prints.groupBy("simhash").agg(F.min("id").alias("first"))
    rooted = cut_lineage(firsts.join(groups, "simhash", "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = cut_lineage(join_one(rooted, least, "root").select("simhash", "component_id"))
    return prints.join(named, "simhash").select(F.col("id").alias(identity), "simhash", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
