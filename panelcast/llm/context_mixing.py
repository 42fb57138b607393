"""Probability of texts under a mix of bit predictors that see the preceding letters and words.

A text is read letter by letter, and each letter is predicted as a path of yes-or-no decisions, the bits of
a fixed prefix code. Several predictors look up, under a hash of their context and of the path so far, how often
each bit followed in the training texts. The contexts are the last letters, across word boundaries, and
the start of the word, alone and with the word before it. The log odds are added with weights that are chosen by
how sure the word contexts are, and learned online, one batch of bits after the other. A last table,
learned in the same way, refines the mixed probability towards what was observed at that level.

Every occurrence in the training texts counts. The training texts form two halves, and each is scored by what the other
half taught: no training text vouches for itself, nor do its exact copies, so that it can be compared with others.
Hashing bounds the predictors' tables, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.texts import slices
from panelcast.sources.store import cut_lineage
from panelcast.sources.tables import read_table

#: The token behind the last word of a text. No word holds white space, so it can't be one.
END = b"\n"
#: Letters before the current one that the first predictors see.
ORDERS = (3, 5)
#: These and the start of the word, alone and with the word before it.
PREDICTORS = len(ORDERS) + 2
TABLE_BITS = 21
#: Log odds are stored in steps of 1 / STEPS. Mixed ones lie between -TOP and TOP, in LEVELS levels.
STEPS, TOP, LEVELS = 14, 9, 289
#: Probability at each level.
EVEN = 1 / (1 + np.exp(-np.linspace(-TOP, TOP, LEVELS)))
#: Weight sets: how sure the start of the word is with the word before it (4 levels), and alone (4 levels).
GATES = 16
_SURE = np.minimum(np.abs(np.arange(256, dtype=np.uint8).view(np.int8).astype(np.int64)) // (2 * STEPS) + (np.arange(256) != 0), 3)
RATE, BATCH = 0.1, 1 << 15
#: Partitions of text that are counted into one set of tables, so that the tables moved stay smaller than the text.
MERGED = 4
#: Words with at least this share of all tokens are looked up in a broadcast list, all others by a join. No more
#: than half a million words can have such a share.
FREQUENT = 1 / 500_000
WORDS_PER_TASK = 1 << 20
#: Table slots that are added up in one piece.
SLICE = 1 << 16

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_POWERS, _INVERSES = (np.cumprod(np.array([1] + [b] * BATCH, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _prefix_code() -> tuple[np.ndarray, np.ndarray]:
    """Code and its length for each byte. Usual letters have short codes, which only saves time."""
    usual = b" eationsrhldcumfpgwybvkxjqz.,"
    heap = [(1 / (usual.index(b) + 4) if b in usual else 0.001, b, [b]) for b in range(256)]
    heapq.heapify(heap)
    code, size = np.zeros(256, np.int64), np.zeros(256, np.int64)
    while len(heap) > 1:
        (n, i, few), (m, _, more) = heapq.heappop(heap), heapq.heappop(heap)
        code[more] += 1 << size[more]
        size[few + more] += 1
        heapq.heappush(heap, (n + m, i, few + more))
    return code, size


_CODE, _SIZE = _prefix_code()


@dataclass
class Mixer:
    """Weights for each gate (one per predictor and a constant), and the refinement counts by gate and level of the mixed odds."""

    weights: np.ndarray
    ones: np.ndarray
    seen: np.ndarray

    def values(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.ones.ravel(), self.seen.ravel()])

    @staticmethod
    def of(values: np.ndarray) -> Mixer:
        weights, ones, seen = np.split(values, [GATES * (PREDICTORS + 1), GATES * (PREDICTORS + 1 + LEVELS)])
        return Mixer(weights.reshape(GATES, -1), ones.reshape(GATES, -1), seen.reshape(GATES, -1))

    @staticmethod
    def fresh() -> Mixer:
        weights = np.full((GATES, PREDICTORS + 1), 0.3)
        weights[:, -1] = 0
        return Mixer(weights, np.tile(EVEN, (GATES, 1)) * 20, np.full((GATES, LEVELS), 20.0))


def plain(text: str) -> bytes:
    """The words with A to Z in lower case, one space between them, and the end token."""
    return b" ".join(text.encode().lower().split()) + END


def contexts(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(start, context hashes with one row per predictor) for each batch of letters of plain texts in a row.

    No context reaches into the text before. What a word or text that goes on needs is carried from batch to batch.
    """
    padded = np.concatenate([np.full(max(ORDERS), END[0], np.uint8), data])
    begun, power, before = np.uint64(0), np.ones(1, np.uint64), np.zeros(1, np.uint64)
    for at in range(0, len(data), BATCH):
        some = data[at:at + BATCH]
        n, rows = len(some), []
        recent, inside = np.zeros(n, np.uint64), np.ones(n, bool)
        for order in range(1, max(ORDERS) + 1):
            letter = padded[at + max(ORDERS) - order:][:n]
            inside = inside & (letter != END[0])
            recent = recent << np.uint64(8) | letter * inside
            if order in ORDERS:
                rows.append((recent + np.uint64(order << 56)) * _PRIME)
        run = np.concatenate([[np.uint64(0)], np.cumsum((some + np.uint64(1)) * _POWERS[:n])])
        # Word by word; the first one may have begun in the batch before, and the last one may be empty.
        starts = np.concatenate([[0], np.flatnonzero((some == 32) | (some == END[0])) + 1])
        sizes = np.diff(starts, append=n)
        head, scale = np.zeros(len(starts), np.uint64), _INVERSES[starts]
        head[0], scale[0] = begun, power[0]
        whole = head + (run[starts + sizes] - run[starts]) * scale
        goes_on = np.concatenate([[True], some[starts[1:] - 1] != END[0]])
        last = np.concatenate([before, whole[:-1]]) * goes_on
        word = np.repeat(np.arange(len(starts)), sizes)
        start = head[word] + (run[:-1] - run[starts][word]) * scale[word]
        one = last * _PRIME ^ np.uint64(1)
        rows += [start * _PRIME, (start + one[word]) * _PRIME]
        begun, before = whole[-1], last[-1:]
        power = _POWERS[sizes[-1:]] * (power if len(starts) == 1 else np.uint64(1))
        yield at, np.stack(rows)


def _bits(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the letters' codes, batch by batch: the letters' places, the predictors' table slots and the bits."""
    for at, hashes in contexts(data):
        letters = data[at:at + BATCH]
        order = np.argsort(-_SIZE[letters], kind="stable")  # letters that still have bits stay in front
        hashes, size, code = hashes[:, order], _SIZE[letters[order]], _CODE[letters[order]]
        node = np.ones(len(order), np.uint64)
        for k in range(size[0]):
            n = np.searchsorted(-size, -k, "left")
            bit = code[:n] >> (size[:n] - 1 - k) & 1
            slots = (hashes[:, :n] ^ node[:n] * np.uint64(0xA24BAED4963EE407)) * _PRIME >> np.uint64(64 - TABLE_BITS)
            yield order[:n] + at, slots.astype(np.int64), bit
            node = 2 * node[:n] + bit.astype(np.uint64)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of (zeros, ones) in steps of 1 / STEPS, in one byte each: small tables stay in the processor's cache."""
    n = counts.astype(np.float32) + np.float32(0.1)
    return np.clip(np.rint(np.log(n[..., 1] / n[..., 0]) * STEPS), -127, 127).astype(np.int8)


def _mix(odds: np.ndarray, weights: np.ndarray, slots: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each predictor's log odds, the gate, and the cell (gate, level of the mixed log odds)."""
    found = [table.take(slot) for table, slot in zip(odds, slots)]
    gate = _SURE.take(found[-1].view(np.uint8)) * 4 + _SURE.take(found[-2].view(np.uint8))
    mixed = weights[-1].take(gate)
    for w, o in zip(weights, found):
        mixed += w.take(gate) * o
    np.clip(mixed, 0, LEVELS - 1, out=mixed)
    return found, gate, gate * LEVELS + mixed.astype(np.int64)


def _scaled(weights: np.ndarray) -> np.ndarray:
    """Weights that turn log odds as stored into levels, one row per predictor and the constant."""
    scaled = weights.T * (LEVELS - 1) / (2 * TOP)
    scaled[:-1] /= STEPS
    scaled[-1] += LEVELS / 2  # the middle level, with 0.5 for rounding
    return scaled.astype(np.float32)


def new_counts() -> np.ndarray:
    """Empty counts by predictor, slot and bit."""
    return np.zeros((PREDICTORS, 1 << TABLE_BITS, 2), np.int32)


def count_bits(texts: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Add how often each bit followed in plain texts to ``counts``. Every occurrence counts."""
    for _, slots, bit in _bits(np.frombuffer(b"".join(texts), np.uint8)):
        slots *= 2
        slots += bit
        for table, slot in zip(counts, slots):
            np.add.at(table.reshape(-1), slot, np.int32(1))
    return counts


def learn_mixer(texts: list[bytes], odds: np.ndarray, mixer: Mixer) -> None:
    """One online pass: after each batch of bits, weights step against the error and the refinement counts grow.

    ``odds`` must rest on other texts, so that no text vouches for itself.
    """
    for _, slots, bit in _bits(np.frombuffer(b"".join(texts), np.uint8)):
        found, gate, cell = _mix(odds, _scaled(mixer.weights), slots)
        error = bit - np.tile(EVEN, GATES).take(cell)
        many = np.bincount(gate, minlength=GATES) + 100
        for i, o in enumerate(found):
            mixer.weights[:, i] += RATE / STEPS * np.bincount(gate, error * o, GATES) / many
        mixer.weights[:, -1] += RATE * np.bincount(gate, error, GATES) / many
        mixer.ones += np.bincount(cell, bit, mixer.ones.size).reshape(mixer.ones.shape)
        mixer.seen += np.bincount(cell, minlength=mixer.seen.size).reshape(mixer.seen.shape)


def log_probabilities(texts: list[bytes], odds: np.ndarray, mixer: Mixer) -> np.ndarray:
    """log10 probability of each plain text."""
    if not texts:
        return np.zeros(0)
    ends = np.cumsum([len(t) for t in texts])
    # What was observed at a level counts more the more bits were seen there.
    refined = np.clip((mixer.ones + 50 * EVEN) / (mixer.seen + 50), 1e-5, 1 - 1e-5).ravel()
    cost, weights = np.log10(np.stack([1 - refined, refined], axis=1)).ravel(), _scaled(mixer.weights)
    total = np.zeros(ends[-1])
    for place, slots, bit in _bits(np.frombuffer(b"".join(texts), np.uint8)):
        cell = _mix(odds, weights, slots)[2]
        total[place] += cost.take(2 * cell + bit)
    return np.add.reduceat(total, np.concatenate([[0], ends[:-1]]))


def _tokens(text: str) -> list[bytes]:
    """The words with A to Z in lower case, then the end token."""
    return [*text.encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count): training tokens for every word of (text, train).

    Words that only other documents have are listed with zeros. Tasks add up their own words first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def rows() -> pa.RecordBatch:
            words = [w for c in counts.values() for w in c]
            n = [*counts[True].values(), *[0] * len(counts[False])]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n, pa.int64())], names=["word", "n"])

        for batch in slices(batches, "text"):
            for text, train in zip(batch.column("text").to_pylist(), batch.column("train").to_pylist()):
                counts[train].update(_tokens(text))
            if sum(map(len, counts.values())) > WORDS_PER_TASK // 2:
                yield rows()
                for c in counts.values():
                    c.clear()
        yield rows()

    return docs.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))


def _by_half(texts: list[str]) -> tuple[list[int], list[list[bytes]]]:
    """The half that each text belongs to, by a hash of its words, and the plain texts of both halves."""
    halves, parts = [], ([], [])
    for text in map(plain, texts):
        halves.append(zlib.crc32(text) & 1)
        parts[halves[-1]].append(text)
    return halves, list(parts)


def _unpack(packed: dict[int, bytes]) -> np.ndarray:
    """Log odds learned from the first half, the second half and all training texts, from their compressed slices."""
    odds = np.zeros((3, PREDICTORS * (1 << TABLE_BITS) // SLICE, SLICE), np.int8)
    for part, values in packed.items():
        odds[:, part] = np.frombuffer(pa.decompress(values, 3 * SLICE, "zstd"), np.int8).reshape(3, SLICE)
    return odds.reshape(3, PREDICTORS, -1)


def learn_bits(texts: DataFrame) -> tuple[Broadcast, Broadcast]:
    """Compressed log odds and mixer from the whole of ``text``. Both have a fixed size, so they may be collected and broadcast.

    Every task counts the bits of its texts, by half, and the counts are added up slice by slice, one task's at a time.
    Then every task learns weights on its own texts, each from the odds of the half it is not in, and these are averaged.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for batch in slices(batches, "text"):
            counts = counts or [new_counts(), new_counts()]
            for half, some in enumerate(_by_half(batch.column("text").to_pylist())[1]):
                count_bits(some, counts[half])
        pieces = zip(*(c.reshape(-1, SLICE * 2) for c in counts or []))
        for i, piece in enumerate(pieces):
            packed = pa.compress(np.stack(piece).tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([packed], pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SLICE, 2), np.int64)
        for batch in batches:
            part = batch.column("part")[:1]
            for packed in batch.column("counts"):
                total += np.frombuffer(pa.decompress(packed.as_buffer(), 16 * SLICE, "zstd"), np.int32).reshape(total.shape)
        odds = log_odds(np.concatenate([total, total.sum(axis=0, keepdims=True)]))
        yield pa.RecordBatch.from_arrays([part, pa.array([pa.compress(odds.tobytes(), "zstd", asbytes=True)], pa.binary())], names=["part", "odds"])

    context = texts.sparkSession.sparkContext
    texts = texts.coalesce(max(context.defaultParallelism, texts.rdd.getNumPartitions() // MERGED))
    sums = texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, odds binary")
    shared = context.broadcast({r["part"]: bytes(r["odds"]) for r in sums.toLocalIterator()})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, letters, odds = Mixer.fresh(), 0, _unpack(shared.value)
        for batch in slices(batches, "text"):
            for half, some in enumerate(_by_half(batch.column("text").to_pylist())[1]):
                learn_mixer(some, odds[1 - half], mixer)
                letters += sum(map(len, some))
        if letters:
            yield pa.RecordBatch.from_pydict({"letters": [float(letters)], "values": [mixer.values().tolist()]})

    learned = texts.mapInArrow(learn, "letters double, values array<double>").select("letters", F.posexplode("values").alias("at", "value"))
    means = learned.groupBy("at").agg((F.sum(F.col("letters") * F.col("value")) / F.sum("letters")).alias("value")).orderBy("at").collect()
    return shared, context.broadcast(Mixer.of(np.array([r["value"] for r in means])) if means else Mixer.fresh())


def _text_scores(texts: list[str], train: list[bool], odds: np.ndarray, mixer: Mixer) -> np.ndarray:
    """log10 probability of each text. Training texts are scored by what the other half taught."""
    halves, _ = _by_half(texts)
    source = np.array([1 - h if t else 2 for h, t in zip(halves, train)], np.int64)
    scores = np.zeros(len(texts))
    for which in range(3):
        at = np.flatnonzero(source == which)
        scores[at] = log_probabilities([plain(texts[i]) for i in at], odds[which], mixer)
    return scores


def score_texts(docs: DataFrame, text: str = "text", train: str = "train") -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to rows; learn from those where ``train`` is true.

    Tokens are the words, A to Z in lower case, and one end of text. ``base_score`` adds up log10 of each token's share
    with 0.1 added to every count. ``score`` is the log10 probability by the mixed bit predictors.
    NULL texts are empty. Without training rows, scores rest on an even start.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    words = cut_lineage(count_words(texts))
    distinct, tokens = words.agg(F.count_if(F.col("count") > 0), F.coalesce(F.sum("count"), F.lit(0))).first()
    shared, mixer = learn_bits(texts.where("train").select("text"))

    base = F.log10((F.col("count") + 0.1) / (tokens + 0.1 * (distinct + 1)))
    sums = ["known", "base"]
    listed = words.select("word", "count", (F.col("count") > 0).cast("double").alias("known"), base.alias("base"))
    frequent = listed.where(F.col("count") >= max(1.0, FREQUENT * tokens)).select("word", *sums).collect()
    places = spark.sparkContext.broadcast(({bytes(r["word"]): i for i, r in enumerate(frequent)}, np.array([r[1:] for r in frequent]).reshape(-1, len(sums))))

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        (place, values), odds = places.value, _unpack(shared.value)
        for batch in slices(batches, "text"):
            rows, found_texts = [], batch.column("text").to_pylist()
            for found in map(_tokens, found_texts):
                at = np.fromiter((place.get(w, -1) for w in found), np.int64, len(found))
                rare = np.array([xxhash.xxh64_intdigest(found[i], 42) for i in np.flatnonzero(at < 0).tolist()], np.uint64).view(np.int64)
                rows.append((len(found), values[at[at >= 0]].sum(axis=0).tolist(), rare.tolist()))
            scores = _text_scores(found_texts, batch.column("train").to_pylist(), odds, mixer.value)
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64())))), pa.array(scores)],
                                             names=["row", "n_tokens", "sums", "rare", "score"])

    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in (*new, text))).alias("row"),
                       F.coalesce(text, F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    schema = T.StructType([rows.schema["row"], *(T.StructField(n, t) for n, t in (
        ("n_tokens", T.LongType()), ("sums", T.ArrayType(T.DoubleType())), ("rare", T.ArrayType(T.LongType())), ("score", T.DoubleType())))])
    first = cut_lineage(rows.mapInArrow(add_scores, schema).withColumn("at", F.monotonically_increasing_id()))
    keyed = listed.select(F.xxhash64("word").alias("key"), *sums)
    more = first.select("at", F.explode("rare").alias("key")).join(keyed, "key").groupBy("at").agg(*(F.sum(c).alias(c) for c in sums))
    total = {c: F.get("sums", F.lit(i)) + F.coalesce(c, F.lit(0.0)) for i, c in enumerate(sums)}
    return first.join(more, "at", "left").select("row.*", "n_tokens", total["known"].cast("long").alias("n_known"),
                                                 F.lit(tokens).cast("long").alias("train_tokens"), total["base"].alias("base_score"), "score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; a tenth, by the hash of doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train"))
    scored = score_texts(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0))))
    bits = -F.col("score") / math.log10(2) / F.nullif(F.col("n_bytes"), F.lit(0))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", bits.alias("bits_per_byte"))
