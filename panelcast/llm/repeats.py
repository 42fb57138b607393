"""Remove passages that an earlier document already has, byte for byte.

Any window of 50 bytes holds 35 substrings of 16 bytes; the one with the least hash is its anchor, so equal
windows have equal anchors in whatever documents they stand. An anchor's context is the text of all
consecutive windows that have it. The job first compares hashes: anchors that two documents share together with
16 more bytes on one side matter, and where all their contexts are equal, the first document keeps its
own. Other contexts are cut out of the texts. Equal ones are counted before they are shuffled, which leaves one row
for a passage that very many documents share. The different contexts of an anchor meet in one task, which builds an enhanced suffix array of their repeated suffixes and scans its common-prefix
intervals with a stack. An interval whose members have different bytes to their left is a maximal repeat; it is
reported with all its members. Others are part of a longer repeat that starts further left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.components import join_one
from panelcast.llm.texts import SLICE_BYTES, slices
from panelcast.sources.store import cut_lineage
from panelcast.sources.tables import read_table

ANCHOR = 16
#: Bytes of text whose anchors one task compares.
PART_BYTES = 16 << 20
#: Contexts of whole anchor groups that one suffix array holds at least.
ARRAY_CONTEXTS = 1 << 15


def _windows(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all substrings of ``size`` bytes, joined from substrings of doubling length."""
    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left[:len(right)] * np.uint64(0xC2B2AE3D27D4EB4F) + right
        return mixed ^ mixed >> np.uint64(29)

    if len(data) < size:
        return np.zeros(0, np.uint64)
    piece, length = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    done, width = piece, 0
    while width < size:
        if size & length:
            done = joined(done, piece[width:]) if width else piece
            width += length
        if width < size:
            piece, length = joined(piece, piece[length:]), 2 * length
    return done


def anchors(data: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: its key, the start and end of its context, and the hashes of all 16-byte substrings.

    A key has 40 bits of the anchor's hash and 12 bits each of the hashes of the 16 bytes before and behind it.
    """
    if len(data) < least:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _windows(np.frombuffer(data, np.uint8), ANCHOR)
    found = []
    for at in range(0, len(data) - least + 1, 1 << 23):  # positions must fit 24 bits
        part = hashes[at:at + (1 << 23) + least - ANCHOR]
        packed = part & np.uint64(0xFFFFFFFFFF000000) | np.arange(len(part), dtype=np.uint64)
        size, width = 1, least - ANCHOR + 1
        while size < width:  # least value of ever longer windows
            step = min(size, width - size)
            packed = np.minimum(packed[:-step], packed[step:])
            size += step
        found.append((packed & np.uint64(0xFFFFFF)).astype(np.int64) + at)
    where = np.concatenate(found)
    first = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
    end = np.append(first[1:], len(where)) - 1 + least
    where = where[first]
    beside = lambda p: np.where((p >= 0) & (p < len(hashes)), hashes[np.clip(p, 0, len(hashes) - 1)] >> np.uint64(52), np.uint64(0))
    key = hashes[where] & np.uint64(0xFFFFFFFFFF000000) | beside(where - ANCHOR) << np.uint64(12) | beside(where + ANCHOR)
    return key, first, end, hashes


def _content(least: int, first: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """32-bit hashes of contexts, joined from pieces that cover them from both ends."""
    content = (end - first).astype(np.uint64)
    for step in range(0, least, ANCHOR):
        for piece in (np.minimum(first + step, end - ANCHOR), np.maximum(end - ANCHOR - step, first)):
            content = content * np.uint64(0x9E3779B97F4A7C15) + hashes[piece]
            content ^= content >> np.uint64(31)
    return (content >> np.uint64(32)).astype(np.uint32)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, since they are shuffled twice."""
    import zstandard

    for batch in slices(batches, "data"):
        small = [zstandard.compress(d) for d in batch.column("data").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("data"), "data", pa.array(small, pa.binary()))


def _unpacked(batch: pa.RecordBatch) -> list[bytes]:
    import zstandard

    return [zstandard.decompress(d) for d in batch.column("data").to_pylist()]


def _deal_anchors(parts: int, least: int):
    """One row for every slice of documents and part: the keys that fall in the part, their contexts' hashes and documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            found = [anchors(d, least) for d in batch.column("data").to_pylist()]
            columns = (np.concatenate([f[0] for f in found]), np.concatenate([_content(least, *f[1:]) for f in found]),
                       np.repeat(batch.column("id").to_numpy(zero_copy_only=False), [len(f[0]) for f in found]))
            part = (columns[0] >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            at = np.searchsorted(part[order], np.arange(parts + 1))
            some = [p for p in range(parts) if at[p + 1] > at[p]]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(
                pa.array([c[order[at[p]:at[p + 1]]].tobytes() for p in some], pa.binary()) for c in columns)], names=["part", "keys", "contents", "ids"])

    return run


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where the runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _differ(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row whether its group has different values, and the group's least value."""
    order = np.argsort(group, kind="stable")
    starts = _starts(group[order])
    least, most = (f.reduceat(values[order], starts) for f in (np.minimum, np.maximum))
    sizes, differ, first = np.diff(np.append(starts, len(group))), np.zeros(len(group), bool), np.zeros(len(group), values.dtype)
    differ[order], first[order] = np.repeat(least != most, sizes), np.repeat(least, sizes)
    return differ, first


def _shared(table: pa.Table) -> pa.Table:
    """Anchors of one part that two documents have with the same 16 bytes before or the same 16 behind.

    A key that shares neither side with another key of its anchor, and has equal contexts everywhere, is
    ``whole``; only documents after the first are returned for it.
    """
    keys, contents, ids = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("contents", np.uint32), ("ids", np.int64)))
    sides = np.uint64(0xFFFFFFFFFFFFF000), np.uint64(0xFFFFFFFFFF000FFF)
    both = _differ(keys & sides[0], ids)[0] | _differ(keys & sides[1], ids)[0]
    keys, contents, ids = keys[both], contents[both], ids[both]
    if not len(keys):
        return pa.table({"id": pa.array([], pa.int64()), "anchor": pa.array([], pa.int64()), "whole": pa.array([], pa.bool_())})
    mixed = _differ(keys & sides[0], keys)[0] | _differ(keys & sides[1], keys)[0] | _differ(keys, contents)[0]
    whole, first = ~mixed, _differ(keys, ids)[1]
    kept = ~whole | (ids > first)
    return pa.table({"id": pa.array(ids[kept], pa.int64()), "anchor": pa.array(keys[kept].view(np.int64), pa.int64()), "whole": pa.array(whole[kept])})


def _known(keys: np.ndarray, listed: list[int] | None) -> np.ndarray:
    return np.isin(keys, np.array(listed or [], np.int64).view(np.uint64))


def _cut_contexts(least: int):
    """The contexts of a document's mixed anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data", SLICE_BYTES // 4):
            rows = []
            for i, digest, data, mixed in zip(*(batch.column(c).to_pylist() for c in ("id", "digest")), _unpacked(batch), batch.column("mixed").to_pylist()):
                keys, first, end, _ = anchors(data, least)
                known = _known(keys, mixed)
                rows += [(k, data[a:b], i, digest, a) for k, a, b in zip((keys[known] >> np.uint64(24)).tolist(), first[known].tolist(), end[known].tolist())]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["anchor", "context", "id", "digest", "start"])

    return run


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(length, [(text, start), ...]) of the maximal repeats of at least ``least`` bytes among ``texts``.

    Suffixes whose first ``least`` bytes occur once are in no interval and are left out of the array.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    inside = np.maximum(sizes - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), inside)
    start = np.arange(inside.sum()) - np.repeat(np.cumsum(inside) - inside, inside)
    hashes = _windows(np.frombuffer(b"".join(texts), np.uint8), least)[start + (np.cumsum(sizes) - sizes)[text]]
    _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[back] > 1)
    text, start = text[again].tolist(), start[again].tolist()
    suffixes = [texts[t][s:] for t, s in zip(text, start)]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    stack: list[tuple[int, int]] = []  # (common prefix, first suffix of the interval)
    for k in range(1, len(order) + 1):
        common = _common(suffixes[order[k - 1]], suffixes[order[k]]) if k < len(order) else 0
        begin = k - 1
        while stack and stack[-1][0] > common:
            length, begin = stack.pop()
            members = [(text[i], start[i]) for i in order[begin:k]]
            before = {texts[t][s - 1] if s else None for t, s in members}
            if len(before) > 1 or None in before:
                yield length, members
        if common >= least and (not stack or stack[-1][0] < common):
            stack.append((common, begin))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _earlier(least: int):
    """For each context, the spans that an earlier document has: (start, end, that document)."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first", pa.int64())])

    def find(rows: list[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
        spans = [[(0, len(context), first)] if first < last else [] for _, context, first, last in rows]
        for length, members in maximal_repeats([r[1] for r in rows], least):
            first = min(rows[t][2] for t, _ in members)
            for t, s in members:
                if rows[t][2] > first:
                    spans[t].append((s, s + length, first))
        kept = [i for i, x in enumerate(spans) if x]
        return pa.RecordBatch.from_arrays([
            pa.array([rows[i][0] for i in kept], pa.int64()), pa.array([rows[i][1] for i in kept], pa.binary()),
            pa.array([[dict(zip(("start", "end", "first"), x)) for x in spans[i]] for i in kept], pa.list_(span))], names=["anchor", "context", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes, int, int]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= ARRAY_CONTEXTS and row[0] != held[-1][0]:
                    yield find(held)
                    held = []
                held.append(row)
        yield find(held)

    return run


def earlier_text(docs: DataFrame, packed: DataFrame, least: int) -> DataFrame:
    """(id, whole, spans): what each document shares with a smaller id.

    ``docs`` has (id, data), ``packed`` (id, digest, data) with compressed texts. ``whole`` lists the keys of anchors
    whose contexts go, ``spans`` further byte spans with the digest of the text that they were found in.
    """
    total = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    dealt = docs.where("id is not null").mapInArrow(_deal_anchors(total // PART_BYTES + 1, least), "part int, keys binary, contents binary, ids binary")
    listed = lambda chosen: F.collect_list(F.when(chosen, F.col("anchor")))
    shared = cut_lineage(dealt.groupBy("part").applyInArrow(_shared, "id long, anchor long, whole boolean").groupBy("id").agg(
        listed(F.col("whole")).alias("whole"), listed(~F.col("whole")).alias("mixed")))
    contexts = packed.join(shared.where(F.size("mixed") > 0), "id").select("id", "digest", "data", "mixed").mapInArrow(
        _cut_contexts(least), "anchor long, context binary, id long, digest long, start int")
    different = contexts.groupBy("anchor", "context").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    found = different.repartition("anchor").sortWithinPartitions("anchor", "context").mapInArrow(
        _earlier(least), "anchor long, context binary, spans array<struct<start: int, end: int, first: long>>")
    key = lambda df: df.withColumn("context", F.xxhash64("context"))
    spans = join_one(key(contexts), key(found), ["anchor", "context"]).select("id", "digest", "start", F.explode(
        F.filter("spans", lambda s: s["first"] < F.col("id"))).alias("span"))
    listed = spans.groupBy("id").agg(F.collect_list(F.struct(
        "digest", (F.col("start") + F.col("span.start")).alias("start"), (F.col("start") + F.col("span.end")).alias("end"))).alias("spans"))
    return cut_lineage(shared.select("id", "whole").join(listed, "id", "left").where((F.size("whole") > 0) | F.col("spans").isNotNull()))


def _remove(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes outside of all spans, how many went, and in how many runs."""
    out, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            out.append(data[at:start])
            runs += 1
        at = max(at, end)
    kept = b"".join([*out, data[at:]])
    return kept, len(data) - len(kept), runs


def remove_repeats(docs: DataFrame, column: str = "text", identity: str = "doc_id", least: int = 50) -> DataFrame:
    """Replace ``column`` by kept (the remaining bytes), n_removed and n_spans (maximal removed runs).

    A byte goes if a string of ``least`` bytes covers it that also starts in a document with a smaller
    identity. Overlaps count, and all strings are judged on the input. NULL texts are empty. Rows that share an
    identity don't remove each other's text; rows without one are left whole.
    """
    data = F.coalesce(F.col(f"`{column}`"), F.lit("")).cast("binary")
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in (column, "kept", "n_removed", "n_spans")), F.lit(0).alias("__row__"))
    rows = docs.select(others.alias("row"), F.col(identity).cast("long").alias("id"), F.xxhash64(data).alias("digest"), data.alias("data"))
    packed = lambda df: df.mapInArrow(_pack, df.schema)
    earlier = earlier_text(rows.select("id", "data"), packed(rows.select("id", "digest", "data")), least)
    joined = packed(rows).join(earlier, "id", "left").select("row", "digest", "data", "whole", "spans")
    schema = T.StructType([joined.schema["row"], T.StructField("kept", T.BinaryType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data", SLICE_BYTES // 4):
            left = []
            for data, digest, whole, spans in zip(_unpacked(batch), *(batch.column(c).to_pylist() for c in ("digest", "whole", "spans"))):
                cut = [(s["start"], s["end"]) for s in spans or () if s["digest"] == digest]
                if whole:
                    keys, first, end, _ = anchors(data, least)
                    known = _known(keys, whole)
                    cut += zip(first[known].tolist(), end[known].tolist())
                left.append(_remove(data, cut))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(
                pa.array([x[i] for x in left], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64())))], names=schema.names)

    return joined.mapInArrow(run, schema).select("row.*", "kept", "n_removed", "n_spans").drop("__row__")


def remaining_text() -> Column:
    """The remaining bytes as text, without the characters that a cut has split."""
    text = F.col("kept").cast("string")
    return F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))).otherwise(text)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once it loses the passages of earlier ones."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
