"""Align the tokens that a byte-level tokenizer and a SentencePiece model make of the same texts.

Both cut a text into tokens that tile its bytes. Where tokens of both end, a group ends, and all tokens of one tokenizer in a
group are linked with all of the other. How many documents link a pair of ids tells how well the ids translate.

The work is done on Arrow arrays. Neither tokenizer joins text across a space behind another character, so blocks of texts are cut
there and every distinct chunk is encoded once. Token lengths, flattened with their chunks as parents and added up per chunk, give
the byte offsets at which tokens end, and a hash join of these finds the groups. Every block counts its documents per pair, Spark
adds up the counts, and each block gets back those of its own pairs, never the table of all pairs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.piece_encoding import PieceEncoder, default_model
from panelcast.llm.texts import pick_runs, slices, word_merges
from panelcast.sources.store import work_dir, write_table
from panelcast.sources.tables import read_table

#: Bytes of text whose pairs are numbered and counted together.
BLOCK_BYTES = 2 << 20
#: A space behind anything but white space; the byte FF stands in no text and marks the cut.
CUT, MARKED = r"([^\x09-\x0D\x{85}\p{Z}]) ", b"\\1\xff "
#: A space and a Latin word, and ASCII punctuation behind it. Tokens end between the two, but may cross an apostrophe.
WORD = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = T.StructType([*(T.StructField(c, T.LongType()) for c in FIGURES), T.StructField("groups", T.StringType())])
#: ``links`` numbers a document's distinct pairs within its block, ``times`` says how often each is linked.
#: The last document of a block carries the block's list of ``pairs`` with their numbers of documents.
COUNTED = (T.StructType().add("block", T.LongType()).add("links", T.ArrayType(T.IntegerType())).add("times", T.ArrayType(T.IntegerType()))
           .add("pairs", T.ArrayType(T.StructType().add("a", T.IntegerType()).add("b", T.IntegerType()).add("n_docs", T.LongType()))))


def _starts(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start, and the end of the last one."""
    return np.concatenate([[0], np.cumsum(counts)])


def _lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(_starts(counts), pa.int32()), values)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with these lengths; 0 for empty ones."""
    return np.diff(_starts(values)[_starts(counts)])


class Tokens:
    """Tokens of all distinct chunks by one tokenizer: ids, parent chunks, and the byte of the chunk at which each ends."""

    def __init__(self, found: list[list[int]], lengths: np.ndarray):
        lists = pa.array(found, pa.list_(pa.int32()))
        self.ids, self.parents = pc.list_flatten(lists).to_numpy(), pc.list_parent_indices(lists).to_numpy()
        self.counts = np.diff(lists.offsets.to_numpy())
        run = pc.cumulative_sum(pa.array(lengths[self.ids], pa.int64())).to_numpy()
        before = np.concatenate([[0], run])[lists.offsets.to_numpy()]
        self.ends, self.sizes = run - before[self.parents], np.diff(before)

    def keep(self, chunks: np.ndarray) -> None:
        """Drop the tokens of chunks that are not to be aligned."""
        kept = chunks[self.parents]
        self.ids, self.parents, self.ends = self.ids[kept], self.parents[kept], self.ends[kept]
        self.counts = self.counts * chunks

    def table(self, name: str) -> pa.Table:
        return pa.table({"chunk": self.parents, "end": self.ends, name: np.arange(len(self.ids))})


class Aligner:
    """One task's pair of tokenizers."""

    def __init__(self, config: str, model: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.sizes_a = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])  # one character for each byte
        self.merged = word_merges(self.tokenizer)
        if self._bytewise([" Straßenœuvre.)"]) != [self.tokenizer.encode(" Straßenœuvre.)").ids]:
            raise ValueError("the tokenizer doesn't take a word as one string of bytes")
        self.pieces = PieceEncoder(model)
        if self.pieces.map.units or self.pieces.squeeze or not self.pieces.dummy:
            raise ValueError("the model must add a space before a text and leave the rest as it is")
        self.decimals = pa.array(map(str, range(max(size, len(self.pieces.lengths)))))

    def _bytewise(self, chunks: list[str]) -> list[list[int]]:
        """Ids by the byte-level tokenizer."""
        cut = [WORD.fullmatch(c) for c in chunks]
        others = list(dict.fromkeys(m[2] if m else c for c, m in zip(chunks, cut)))
        found = (e.ids for few in batched(others, 10_000) for e in self.tokenizer.encode_batch_fast(few, add_special_tokens=False))
        known = dict(zip(others, found))
        return [self.merged(m[1]) + known[m[2]] if m else known[c] for c, m in zip(chunks, cut)]

    def _groups(self, a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of tokens per group, by tokenizer, and each group's chunk."""
        both = a.table("a").join(b.table("b"), ["chunk", "end"], join_type="inner", use_threads=False)
        last_a, last_b = np.sort(both["a"].to_numpy()), np.sort(both["b"].to_numpy())
        return np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1), a.parents[last_a]

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """ALIGNED and COUNTED columns of one block of texts, but for its number."""
        split = pc.split_pattern(pc.replace_substring_regex(pc.binary_join_element_wise("", texts, " "), CUT, MARKED), b"\xff")
        coded = pc.list_flatten(split).dictionary_encode()
        chunks = coded.dictionary.to_numpy(False).tolist()
        a = Tokens(self._bytewise(chunks), self.sizes_a)
        b = Tokens(self.pieces.segmenter.encode(chunks, num_threads=1), self.pieces.lengths)
        # A literal space mark in a text is read as a space, which is shorter; nothing else gets lost.
        size = pc.binary_length(coded.dictionary).to_numpy()
        whole = (a.sizes == size) & (b.sizes == size)
        a.keep(whole)
        b.keep(whole)
        many_a, many_b, chunk = self._groups(a, b)
        groups = np.bincount(chunk, minlength=len(chunks))
        written = pc.binary_join(_lists(groups, pc.binary_join_element_wise(
            pc.binary_join(_lists(many_a, self.decimals.take(pa.array(a.ids))), ","),
            pc.binary_join(_lists(many_b, self.decimals.take(pa.array(b.ids))), ","), "|")), ";")
        links = many_a * many_b
        group = np.repeat(np.arange(len(links)), links)
        at = np.arange(len(group)) - _starts(links)[group]
        left = a.ids[_starts(many_a)[group] + at // many_b[group]].astype(np.int64)
        pairs = pa.array(left << 32 | b.ids[_starts(many_b)[group] + at % many_b[group]]).dictionary_encode()
        chunk_links = _sums(links, groups)

        which, words = coded.indices.to_numpy(), np.diff(split.offsets.to_numpy())
        usable = (_sums(~whole[which], words) == 0) & (pc.binary_length(texts).to_numpy() > 0)
        which, words = which[np.repeat(usable, words)], words * usable
        out = dict(zip(FIGURES, (pa.array(_sums(x[which], words)) for x in (a.counts, b.counts, groups, chunk_links))))
        out["groups"] = pc.binary_join(_lists(words, written.take(pa.array(which))), ";")
        return out | self._count(pairs, _starts(chunk_links), which, words)

    def _count(self, pairs: pa.DictionaryArray, ends: np.ndarray, which: np.ndarray, words: np.ndarray) -> dict[str, pa.Array]:
        """Distinct pairs of every document, and documents per pair."""
        linked, run = pick_runs(pairs.indices.to_numpy(), ends, which)
        docs = np.repeat(np.arange(len(words)), np.diff(run[_starts(words)]))
        found = pa.table({"doc": docs, "pair": linked}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
        doc = found["doc"].to_numpy()
        order, each = pa.array(np.argsort(doc, kind="stable")), np.bincount(doc, minlength=len(words))
        partial = found.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        key = pairs.dictionary.to_numpy()
        n_docs = np.zeros(len(key), np.int64)
        n_docs[partial["pair"].to_numpy()] = partial["count_all"].to_numpy()
        listed = pa.StructArray.from_arrays(
            [pa.array(key >> 32, pa.int32()), pa.array(key & 0xFFFFFFFF, pa.int32()), pa.array(n_docs)], ["a", "b", "n_docs"])
        in_last = np.where(np.arange(len(words)) == len(words) - 1, len(key), 0)
        numbers, times = (found[c].combine_chunks().take(order).cast(pa.int32()) for c in ("pair", "count_all"))
        return {"links": _lists(each, numbers), "times": _lists(each, times), "pairs": _lists(in_last, listed)}


def align_tokens(docs: DataFrame, column: str, byte_level_path: str, model_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens, groups and links of the whole texts in ``column``, which is replaced.

    The byte-level tokenizer reads a space and the text, the SentencePiece model the text, before which it adds a space. ``groups``
    lists the ids of all groups, as in ``a1,a2|b1;a3|b2,b3``. NULL and empty texts have no tokens, nor have texts whose bytes a
    tokenizer changes. The columns ``block``, ``links``, ``times`` and ``pairs`` serve count_links. Other columns with these names go.
    """
    with open(byte_level_path, encoding="utf-8") as f:
        config = f.read()
    with open(model_path, "rb") as f:
        model = f.read()
    new = [*ALIGNED.fields, *COUNTED.fields]
    kept = [c for c in docs.columns if c not in {column, *(f.name for f in new)}]
    schema = T.StructType([*(docs.schema[c] for c in kept), *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(config, model), TaskContext.get().partitionId() << 32
        for batch in slices(batches, "__text__", block_bytes):
            found = aligner.align(batch.column("__text__")) | {"block": pa.array(np.full(batch.num_rows, block))}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(found[f.name] for f in new)], names=schema.names)
            block += 1

    return docs.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(f"`{column}`"), F.lit("")).alias("__text__")).mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of align_tokens; its helper columns go.

    The count of an id pair is the number of documents that link it. ``count_sum`` adds it up over a document's links, and ``n_best``
    counts the links that no other pair with the same first id surpasses. ``aligned`` is stored first, since the counts
    depend on all of it.
    """
    spark = aligned.sparkSession
    stored = spark.read.parquet(write_table(aligned, f"{work_dir(spark)}/panelcast/token_alignment"))
    pairs = stored.select("block", F.posexplode("pairs").alias("link", "pair")).select("block", "link", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    ranked = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    counted = pairs.join(ranked, ["a", "b"]).select(F.col("block").alias("of"), "link", "count", "best")
    docs = stored.drop("pairs")
    kept = [c for c in docs.columns if c not in COUNTED.names]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def look_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        count, best = np.zeros((2, len(known)), np.int64)
        count[known["link"].to_numpy()], best[known["link"].to_numpy()] = known["count"].to_numpy(), known["best"].to_numpy()
        links, times = rows["links"].combine_chunks(), rows["times"].combine_chunks()
        at, many = pc.list_flatten(links).to_numpy(), pc.list_flatten(times).to_numpy()
        each = pc.list_value_length(links).to_numpy()
        return pa.table([*(rows[c] for c in kept), pa.array(_sums(best[at] * many, each)), pa.array(_sums(count[at] * many, each))], names=schema.names)

    return docs.groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(look_up, schema)


def aligned_documents(spark: SparkSession, folder: str, byte_level_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How the tokens of every document translate, with a digest of its groups ("" without tokens)."""
    path = byte_level_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    aligned = align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), "text", path, model_path or default_model())
    return count_links(aligned.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups"))
