"""Packing against brute force, on small texts and lengths made up for the tests."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import packing

TEXTS = [None, "", " \t", "don't stop, O'Neill's café... ²x 12,5!", "e\u0301, ΟΔΟΣ, a\u00a0b", "x <|endoftext|> y<|endoftext|>", "word " * 700, "a.b " * 50, "a.b " * 50]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_equal_the_library_and_fill_sequences_without_gaps(spark, path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, first string, length long")
    packed = packing.pack(packing.cut_documents(docs, "text", path, capacity=100), capacity=100)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["first"] == "x"
        documents[r["doc_id"]].append((r["piece"], r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], ids))
    for i, text in enumerate(TEXTS):
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert sorted(documents[i]) == [(k // 100, k, whole[k:k + 100]) for k in range(0, len(whole), 100)]
    for members in sequences.values():
        assert [at for at, _ in sorted(members)] == np.cumsum([0, *(len(ids) for _, ids in sorted(members))])[:-1].tolist()
    joined = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.join_sequences(packed).collect()}
    assert joined == {k: [i for _, ids in sorted(v) for i in ids] for k, v in sequences.items()}
    assert len(joined) == -(-sum(map(len, joined.values())) // 100)


def test_two_documents_replace_the_shortest_one():
    assert packing.fillings({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]
    assert packing.fillings({6: 1, 3: 1, 2: 1}, 10) == [([6, 3], 1), ([2], 1)]
    assert packing.fillings({}, 10) == []


def test_fillings_use_every_document_once_and_few_sequences():
    rng = np.random.default_rng(1)
    for _ in range(30):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 61, 40), rng.integers(1, 10_000, 40))}
        used, sequences = defaultdict(int), 0
        for filling, times in packing.fillings(counts, 100):
            assert sum(filling) <= 100 and times > 0
            sequences += times
            for n in filling:
                used[n] += times
        assert used == counts
        # The method is known to need at most a quarter more than the best packing, which is never below this volume.
        assert sequences <= 1.25 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_empty_tables_and_wrong_lengths(spark):
    pieces = spark.createDataFrame([(1, 0, 5)], "doc_id long, piece int, length long")
    assert packing.pack(pieces.limit(0)).count() == 0
    for wrong in (F.lit(None).cast("long"), F.lit(0).cast("long"), F.lit(packing.CAPACITY + 1).cast("long")):
        with pytest.raises(ValueError):
            packing.pack(pieces.withColumn("length", wrong))
