"""Tree of the turn sequences with which conversations start, for sharing their common beginnings.

Every turn becomes a fixed-width big-endian id, a 16-byte digest of its role and text, and a conversation the
string of its turns' ids. Conversations are range-partitioned by these strings, so those with a common beginning
stand together, however many there are. Each block of them grows an adaptive radix tree: paths without a branch are one
node, and a node's layout grows with its children. Only byte depths at the end of a turn are reported.

A beginning that several blocks share is reported by each of them. Its figures add up, since only
the first block counts it as a new node and only the last one can tell that nothing follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.sources.store import cut_lineage

WIDTH = 16
FIGURES = [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
#: ``node`` and ``parent`` name beginnings that other blocks report too.
MERGED = pa.schema([*FIGURES, ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary())])
#: ``ids`` are the members that end at such a beginning, as far as the block knows them.
REPORTED = pa.schema([*MERGED, ("ids", pa.string()), ("part", pa.int32()), ("block", pa.int32())])


class RadixNode:
    """A node under a compressed path. Up to 16 children stand beside a list of their first bytes, up to 48 behind an
    index of 256 bytes, and more in one slot per byte."""

    __slots__ = ("path", "slots", "children", "sizes", "ids")

    def __init__(self, path: bytes, sizes: list[int]):
        self.path, self.sizes = path, sizes
        self.slots: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []
        self.ids: list[int] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.slots is None:
            return self.children[byte]
        at = self.slots.find(byte) if len(self.children) <= 16 else self.slots[byte] - 1
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, node: RadixNode) -> None:
        if self.slots is None:
            self.children[byte] = node
            return
        self.children.append(node)
        n = len(self.children)
        if n <= 16:
            self.slots.append(byte)
        elif n == 17:
            index = bytearray(256)
            for at, b in enumerate((*self.slots, byte), 1):
                index[b] = at
            self.slots = index
        elif n <= 48:
            self.slots[byte] = n
        else:
            direct: list[RadixNode | None] = [None] * 256
            for b, at in enumerate(self.slots):
                if at:
                    direct[b] = self.children[at - 1]
            direct[byte] = node
            self.slots, self.children = None, direct

    def split(self, at: int) -> None:
        """Cut the path after ``at`` bytes; what hangs below moves to a new child with the rest."""
        rest = RadixNode(self.path[at:], self.sizes)
        rest.slots, rest.children, rest.ids = self.slots, self.children, self.ids
        self.path, self.slots, self.children, self.ids = self.path[:at], bytearray(), [], []
        self.add(rest.path[0], rest)

    def insert(self, key: bytes, sizes: list[int]) -> RadixNode:
        """The node at which ``key`` ends, made if needed; call it on the root."""
        node, at = self, 0
        while True:
            if not key.startswith(node.path, at):
                node.split(_shared(node.path, key[at:at + len(node.path)]))
            at += len(node.path)
            if at == len(key):
                return node
            below = node.child(key[at])
            if below is None:
                below = RadixNode(key[at:], sizes)
                node.add(key[at], below)
                return below
            node = below


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def _names(key: bytes, turns: int) -> list[bytes]:
    """Digests of the beginnings of ``key`` with 0 to ``turns`` turns."""
    so_far = hashlib.blake2b(digest_size=WIDTH)
    names = [so_far.digest()]
    for at in range(0, turns * WIDTH, WIDTH):
        so_far.update(key[at:at + WIDTH])
        names.append(so_far.digest())
    return names


def block_nodes(keys: list[bytes], sizes: list[list[int]], ids: list[int], before: int, after: int) -> dict[str, list]:
    """The beginnings in one block of sorted keys, as columns of REPORTED.

    ``before`` is the number of turns that the first key shares with the key before the block, ``after`` that of the last
    key and the key behind the block; -1 where there is none.
    """
    root = RadixNode(b"", [])
    for key, size, conv in zip(keys, sizes, ids):
        root.insert(key, size).ids.append(conv)
    first, last = root.insert(keys[0], []), root.insert(keys[-1], [])
    earlier, later = _names(keys[0], before) if before >= 0 else [], _names(keys[-1], after) if after >= 0 else []
    order, above, ends = [root], [-1], [0]
    for i, node in enumerate(order):  # the list grows while it is walked
        for below in node.children:
            if below is not None:
                order.append(below)
                above.append(i)
                ends.append(ends[i] + len(below.path))
    # Per node, over what hangs below: members, least id, leaves, saved bytes, new top nodes, first key, last key, rows of the top nodes.
    sums: list[list] = [[0, None, 0, 0, 0, False, False, []] for _ in order]
    out: dict[str, list] = {c: [] for c in REPORTED.names[:-2]}
    for i in range(len(order) - 1, -1, -1):
        node, (n, least, leaves, saved, fresh, has_first, has_last, tops) = order[i], sums[i]
        if node.ids:
            n, least = n + len(node.ids), min(node.ids) if least is None else min(least, *node.ids)
        has_first, has_last = has_first or node is first, has_last or node is last
        start = ends[i] - len(node.path)
        for depth in range(ends[i] // WIDTH, start // WIDTH if i else -1, -1):
            known, goes_on = has_first and depth < len(earlier), has_last and depth < len(later)
            name = earlier[depth] if known else later[depth] if goes_on else None
            size = node.sizes[depth - 1] if depth else 0
            leaves += not tops and not goes_on
            saved += size * (n - (not known))
            members = ",".join(map(str, node.ids)) if node.ids and depth * WIDTH == ends[i] else ""
            for row in tops:
                out["parent_conv_id"][row], out["parent"][row] = least, name
            tops = [len(out["depth"])]
            ended = None if name else hashlib.sha256(members.encode()).hexdigest()
            for column, value in zip(out.values(), (least, depth, None, n, fresh, leaves, saved, ended, name, None, members if name else None)):
                column.append(value)
            fresh = int(not known)
        if i:
            up = sums[above[i]]
            up[0] += n
            up[1] = least if up[1] is None else min(up[1], least)
            up[2] += leaves
            up[3] += saved
            up[4] += fresh
            up[5], up[6] = up[5] or has_first, up[6] or has_last
            up[7] += tops
    return out


def _blocks(bounds: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that grows one tree per Arrow batch of sorted conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for block, (batch, following) in enumerate(pairwise(chain((b for b in batches if b.num_rows), [None]))):
            part = batch.column("part")[0].as_py()
            keys = batch.column("key").to_pylist()
            before = bounds[part][0] if before is None else before
            after = _shared(keys[-1], following.column("key")[0].as_py()) // WIDTH if following else bounds[part][1]
            out = block_nodes(keys, batch.column("sizes").to_pylist(), batch.column("conv_id").to_pylist(), before, after)
            rows = len(out["depth"])
            yield pa.RecordBatch.from_pydict(out | {"part": [part] * rows, "block": [block] * rows}, schema=REPORTED)
            before = after
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the reports on each beginning, which come sorted by node and place; only one node is held at a time."""
    node, total, members, started = None, {}, None, False
    for batch in chain(batches, [None]):
        done = []
        for row in batch.to_pylist() if batch else [None]:
            if total and (row is None or row["node"] != node):
                done.append(total | {"ends_sha256": members.hexdigest()})
                total = {}
            if row is None:
                break
            if not total:
                node, total, members, started = row["node"], row, hashlib.sha256(), False
            else:
                total["conv_id"] = min(total["conv_id"], row["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    total[c] += row[c]
            if row["ids"]:
                members.update((("," if started else "") + row["ids"]).encode())
                started = True
        yield pa.RecordBatch.from_pylist(done, schema=MERGED)


def with_turn_ids(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text): ``turns``, an array of (turn_id, n_bytes) in order.

    Roles and texts are reduced to ids before the shuffle. NULL roles and texts count as empty. Turns are ordered by
    ``turn``, NULL first, and equal ones by their ids; repeated rows stay repeated turns. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)).alias("turn_id"),
                    F.octet_length(text).alias("n_bytes"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["turn_id"].alias("turn_id"), t["n_bytes"].alias("n_bytes"))).alias("turns"))


def shared_beginnings(talks: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations ``talks`` (conv_id, turns as made by with_turn_ids).

    ``conv_id`` is the least id among the ``n_convs`` conversations that start so, ``depth`` the number of turns (0: the root,
    which all share), ``parent_conv_id`` the same for the beginning one turn shorter. ``n_children`` counts the
    beginnings one turn longer, ``n_leaves`` those in the subtree that nothing continues. ``saved_tokens`` is what storing each
    turn of the subtree once saves, in bytes of text. ``ends_sha256`` is the digest of the comma-joined ids of
    conversations that end there. A conversation without turns ends at the root; no conversation gives no row. Ids
    must be unique. One conversation's ids are held whole in a task, 16 bytes a turn; a beginning, never.
    """
    keys = cut_lineage(talks.select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["turn_id"]), "")).alias("key"),
        F.transform("turns", lambda t: t["n_bytes"]).alias("sizes"),
    ).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").withColumn("part", F.spark_partition_id()))
    # Two keys per partition reach the driver program, as many as the range partitioning itself holds there.
    edges = [(r["part"], bytes(r["low"]), bytes(r["high"]))
             for r in keys.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part").collect()]
    gaps = [-1, *(_shared(a[2], b[1]) // WIDTH for a, b in pairwise(edges)), -1]
    reports = cut_lineage(keys.mapInArrow(_blocks({e[0]: gap for e, gap in zip(edges, pairwise(gaps))}), from_arrow_schema(REPORTED)))
    merged = (reports.where("node is not null").repartition("node").sortWithinPartitions("node", "part", "block")
              .mapInArrow(_merge, from_arrow_schema(MERGED)))
    nodes = reports.where("node is null").select(*MERGED.names).unionByName(merged)
    tops = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("top"))
    figures = [c for c in MERGED.names if c not in ("node", "parent")]
    return nodes.where("parent is null").select(*figures).unionByName(
        nodes.where("parent is not null").join(tops, "parent").withColumn("parent_conv_id", F.col("top")).select(*figures))
