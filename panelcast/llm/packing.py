"""Pack tokenised documents into sequences of a fixed length, cutting only those that are longer.

Encoding: texts are split at white space, which the tokenizer drops anyway, and every distinct chunk is encoded once per
Python worker.

Packing: documents of one length are interchangeable, so the packer works on the number of documents per length, however many
there are. It fills a sequence greedily with the longest document that fits. Once none does, it takes the
shortest one out again if two others fill the larger gap better. The same filling is repeated while its documents last.
That gives a short table of fillings, from which each document reads its place by its rank among those of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.texts import pick_runs, slices, word_merges
from panelcast.operators.indexing import row_index
from panelcast.sources.store import cut_lineage
from panelcast.sources.tables import read_table

CAPACITY, END_ID = 4096, 1
#: Distinct words and other strings that a Python worker remembers before it starts afresh; bounds memory, never the result.
CACHED_PARTS = 600_000
#: A Latin word whose lower case has as many letters (not so the dotted capital I), and ASCII punctuation behind it. Tokens end
#: between the two, but may cross an apostrophe.
WORD = r"^(?P<word>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"


class ChunkEncoder:
    """Token ids of texts for a tokenizer to which white space only separates."""

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config)
        self.merged = word_merges(self.tokenizer)
        if self._ids(["Straßenœuvre a", "\n a \t b"]) != [self.merged("straßenœuvre") + self.merged("a"), self.merged("a") + self.merged("b")]:
            raise ValueError("the tokenizer doesn't drop white space and take a word as one lower-case string of bytes")
        self._forget()

    def _ids(self, chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _learn(self, parts: list[str], words: int) -> None:
        """Encode the parts not seen before; the first ``words`` of them are lower-case Latin words."""
        if len(self.known) > CACHED_PARTS:
            self._forget()
        new = [p for p in parts[:words] if p not in self.known]
        found = list(map(self.merged, new))
        others = [p for p in parts[words:] if p not in self.known]
        found += self._ids(others)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(chain(new, others), range(len(self.known), len(self.known) + len(found))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, counts.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids end; the first end is 0.

        Words are looked up in lower case and without the punctuation behind them, which leaves fewer to encode.
        """
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        found = pc.extract_regex(chunks.dictionary, WORD)
        words = pc.utf8_lower(found.field("word")).filter(found.is_valid()).dictionary_encode()
        rest = pa.concat_arrays([chunks.dictionary.filter(found.is_null()), found.field("tail").filter(found.is_valid())]).dictionary_encode()
        parts = [*words.dictionary.to_numpy(False), *rest.dictionary.to_numpy(False)]
        self._learn(parts, len(words.dictionary))
        at = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        is_word = found.is_valid().to_numpy(False)
        odd = len(is_word) - is_word.sum()
        at_rest = at[len(words.dictionary):][rest.indices.to_numpy()]
        pair = np.zeros((len(is_word), 2), np.int64)
        pair[is_word] = np.stack([at[:len(words.dictionary)][words.indices.to_numpy()], at_rest[odd:]], 1)
        pair[~is_word, 0], pair[~is_word, 1] = at_rest[:odd], self.known[""]
        ids, ends = pick_runs(self.ids, self.ends, pair.ravel())
        ids, ends = pick_runs(ids, ends[::2], chunks.indices.to_numpy())
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


_ENCODERS: dict[str, ChunkEncoder] = {}


def cut_documents(docs: DataFrame, column: str, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode the whole texts of ``column`` and cut them into pieces of at most ``capacity`` tokens.

    Every text gets ``end_id`` behind its ids; NULL counts as empty, so it is one piece with one token. The other columns stay,
    but for those named like the new ones: ``piece`` (from 0), ``start`` (tokens before it), ``length``, and ``ids``, the tokens
    as little-endian unsigned 32-bit numbers. Strings of special tokens inside texts are encoded as the tokenizer does by default.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        config = f.read()
    fields = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids", T.BinaryType())]
    kept = [c for c in docs.columns if c not in {column, *(f.name for f in fields)}]
    schema = T.StructType([*(docs.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if config not in _ENCODERS:
            _ENCODERS[config] = ChunkEncoder(config)
        for batch in slices(batches, "__text__"):
            ids, ends = _ENCODERS[config].encode(batch.column("__text__"))
            ids = np.insert(ids, ends[1:], end_id).astype("<u4")
            ends = ends + np.arange(len(ends))
            pieces = -(-np.diff(ends) // capacity)
            rows = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begins = ends[rows] + piece * capacity
            stops = np.minimum(begins + capacity, ends[rows + 1])
            offsets = (np.append(begins, ends[-1]) * 4).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows)) for c in kept), pa.array(piece, pa.int32()),
                                              pa.array(piece * capacity), pa.array(stops - begins), binary], names=schema.names)

    return docs.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(f"`{column}`"), F.lit("")).alias("__text__")).mapInArrow(run, schema)


def fillings(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, longest first, and how many sequences are filled so, for ``counts`` documents per length.

    At most a few fillings per length arise, as each uses up one length or leaves fewer of it than one sequence takes.
    """
    left = {n: c for n, c in counts.items() if c}
    lengths, out = sorted(left), []
    while lengths:
        filling: list[int] = []
        gap, at = capacity, len(lengths)
        while at := bisect_right(lengths, gap, 0, at):
            n = lengths[at - 1]
            taken = min(gap // n, left[n])
            filling += [n] * taken
            gap -= taken * n
            at -= 1
        if gap and len(filling) > 1:
            used = Counter(filling)
            free = [n for n in lengths[:bisect_right(lengths, gap + filling[-1])] if left[n] > used[n]]
            pair = _tightest_pair(np.array(free, np.int64), np.array([left[n] > used[n] + 1 for n in free], bool), gap + filling[-1])
            if sum(pair) > filling[-1]:
                filling[-1:] = pair
        used = Counter(filling)
        times = min(left[n] // m for n, m in used.items())
        out.append((sorted(filling, reverse=True), times))
        for n, m in used.items():
            left[n] -= m * times
        lengths = [n for n in lengths if left[n]]
    return out


def _tightest_pair(lengths: np.ndarray, twice: np.ndarray, gap: int) -> tuple[int, ...]:
    """The two of the sorted ``lengths`` whose sum comes nearest to ``gap`` from below; the same one twice only where ``twice``."""
    longer = np.arange(len(lengths))
    other = np.minimum(np.searchsorted(lengths, gap - lengths, "right") - 1, longer)
    other -= (other == longer) & ~twice
    sums = np.where(other >= 0, lengths + lengths[other], 0)
    best = sums.argmax() if len(sums) else 0
    return (int(lengths[best]), int(lengths[other[best]])) if sums.any() else ()


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows (doc_id, piece, length, ...), in as few sequences as the packer finds.

    Places in a sequence follow each other without gaps. A length above ``capacity``, below 1 or NULL is an error. An empty
    table stays empty. Rows equal in length, doc_id and piece are told apart by an arbitrary but stored order.
    """
    ranked = row_index(pieces.drop("sequence_id", "offset"), [F.desc("length"), "doc_id", "piece"], "__position__")
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}  # at most ``capacity`` rows
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    lengths = sorted(counts, reverse=True)
    first = dict(zip(lengths, accumulate([0, *(counts[n] for n in lengths)])))
    places, sequence = [], 0
    for filling, times in fillings(counts, capacity):
        offset = 0
        for n, m in Counter(filling).items():
            places.append((n, first[n], first[n] + m * times, sequence, m, offset))
            first[n] += m * times
            offset += m * n
        sequence += times
    table = pieces.sparkSession.createDataFrame(
        [(p,) for p in places], "__at__ struct<length: long, first: long, last: long, base: long, per: long, start: long>")
    at, position = F.col("__at__"), F.col("__position__")
    rank = position - at["first"]
    found = ranked.join(F.broadcast(table), (F.col("length") == at["length"]) & (position >= at["first"]) & (position < at["last"]))
    return found.select(*(f"`{c}`" for c in ranked.columns if c != "__position__"), (at["base"] + F.floor(rank / at["per"])).alias("sequence_id"),
                        (at["start"] + rank % at["per"] * at["length"]).alias("offset"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``ids`` of its pieces in order, ready to be written as training data."""
    return packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")).select(
        "sequence_id", F.unhex(F.array_join(F.transform("pieces", lambda p: F.hex(p["ids"])), "")).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the packed sequences, with a checksum of its tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(read_table(spark, folder, "documents").select("doc_id", "text"), "text", path)
    return pack(cut_lineage(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
