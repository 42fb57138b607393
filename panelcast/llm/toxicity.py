"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: look-alike letters and digits that stand for letters become plain letters. An
Aho-Corasick automaton then finds the lexicon's entries, which are starts of words, and its exception
phrases, which cancel an entry where they cover it. The sum of weights is divided by the
logarithm of the text's length and turned into a probability by a logistic curve.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.texts import add_text_columns, slices
from panelcast.sources.store import cut_lineage
from panelcast.sources.tables import read_table

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs that stand for letters.
LOOK_ALIKES = str.maketrans(
    "авеіјкмнорѕстухԁԛԝһӏαβεικνορτυχ" + "0134578@$",
    "abeijkmhopsctyxdqwhlabeikvoptux" + "oieastbas")
#: Signs that also mask letters inside a word; only at its edges are they punctuation.
MASKS = "*#!"
EDGES = re.compile(r"[*#!]+(?!\S)|(?<!\S)[*#!]+")
INVISIBLE = re.compile("[­​-‏⁠﻿]")

#: Labelled documents that the lexicon is learned from at most; those with the smallest hashes are taken.
SAMPLE = 20_000
LONGEST = 16
#: Toxic documents that one clean document with the same entry outweighs.
CLEAN_COST = 3


class _Plain(dict):
    """Translation of characters: look-alikes to letters, then punctuation and symbols to spaces. Filled as characters occur."""

    def __missing__(self, code: int) -> int:
        sign = unicodedata.category(chr(code))[0] in "PS" and chr(code) not in MASKS
        self[code] = 32 if sign else code
        return self[code]


_PLAIN = _Plain(LOOK_ALIKES)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word starts, phrases that cancel them, and the logistic curve from sum to probability."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    slope: float = 0.0
    offset: float = -20.0


def fold(text: str) -> str:
    """Lower case with plain letters for look-alikes and spaces for punctuation.

    Each word has one space before it and the last one behind.
    """
    text = text if text.isascii() else unicodedata.normalize("NFKC", INVISIBLE.sub("", text))
    return f" {' '.join(EDGES.sub(' ', text.lower().translate(_PLAIN)).split())} "


def _starts(text: str) -> set[str]:
    """Starts of the folded words with 3 to 16 letters, each behind the space that opens the word."""
    return {w[:n] for w in {" " + w for w in fold(text).split()} for n in range(4, min(len(w), LONGEST + 1) + 1)}


class Matcher:
    """One task's automaton over the entries and exception phrases of a lexicon."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for entry in sorted({*lexicon.weights, *lexicon.exceptions}):
            self.automaton.add_word(entry, entry)
        self.automaton.make_automaton()

    def hits(self, folded: str) -> list[tuple[int, str]]:
        """(start, entry) of all entries that no exception phrase covers."""
        if not self.lexicon.weights:
            return []
        found = [(end + 1 - len(entry), entry) for end, entry in self.automaton.iter(folded)]
        covered = [(a, a + len(e)) for a, e in found if e in self.lexicon.exceptions]
        return [(a, e) for a, e in found if e in self.lexicon.weights and not any(x <= a and a + len(e) <= y for x, y in covered)]

    def amount(self, text: str) -> float:
        folded = fold(text)
        weight = sum(self.lexicon.weights[e] for _, e in self.hits(folded))
        return weight / math.log2(7 + folded.count(" "))

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.lexicon.slope * self.amount(text) + self.lexicon.offset))))


def least_gain(n_toxic: int) -> float:
    return max(3, 0.01 * n_toxic)


def choose_entries(found: dict[str, tuple[int, int]], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Word starts that tell toxic documents apart, with their log odds, from (toxic, clean) document counts.

    An entry's gain is the toxic documents it is in less three times the clean ones. The entry with the
    highest gain, the longest of equal ones, is taken before every start or continuation of it.
    """
    gains = sorted(((p - CLEAN_COST * n, len(e), e) for e, (p, n) in found.items() if p - CLEAN_COST * n >= least_gain(n_toxic)), reverse=True)
    taken: dict[str, float] = {}
    beginnings: set[str] = set()
    for _, size, entry in gains:
        if entry not in beginnings and not any(entry[:n] in taken for n in range(2, size)):
            toxic, clean = found[entry]
            taken[entry] = math.log((toxic + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean + 0.5))
            beginnings.update(entry[:n] for n in range(2, size + 1))
    return taken


def phrases_around(matcher: Matcher, text: str) -> set[str]:
    """The whole word around every entry found, alone and with the word before or behind it."""
    folded, phrases = fold(text), set()
    for start, entry in matcher.hits(folded):
        end = folded.index(" ", start + 1)
        phrases.add(folded[start:end + 1])
        if start:
            phrases.add(folded[folded.rindex(" ", 0, start):end + 1])
        if end + 1 < len(folded):
            phrases.add(folded[start:folded.index(" ", end + 1) + 1])
    return phrases


def fit_curve(amounts: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small ridge so that separable labels converge."""
    x = np.column_stack([amounts, np.ones(len(amounts))])
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ beta)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _counted(labelled: DataFrame, task: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """(entry, toxic, clean): labelled documents with each string that ``task`` finds, summed within each Spark task first."""
    def run(batches):
        find, counts = task(), {0: Counter(), 1: Counter()}
        for part in slices(batches, "text"):
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                counts[label].update(find(text))
        for label, found in counts.items():
            entries = list(found)
            for at in range(0, len(entries), 100_000):
                some = entries[at:at + 100_000]
                yield pa.RecordBatch.from_pydict({"entry": pa.array(some, pa.string()), "label": pa.array([label] * len(some), pa.int32()),
                                                  "n": pa.array([found[e] for e in some], pa.int64())})

    times = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    return labelled.mapInArrow(run, "entry string, label int, n long").groupBy("entry").agg(times(1).alias("toxic"), times(0).alias("clean"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn from at most ``sample`` labelled documents of (doc_id, text) and (doc_id, toxic 0/1).

    The sample's bound also bounds what is broadcast and what reaches the driver program: ids with labels,
    entries that one in a hundred toxic documents has, and one number per document. A document
    labelled more than once is toxic if one label says so. Without toxic or without clean examples the
    lexicon is empty and every score is 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    labelled = cut_lineage(docs.join(chosen, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label"))
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    found = _counted(labelled, lambda: _starts).where(F.col("toxic") - CLEAN_COST * F.col("clean") >= least_gain(n_toxic)).collect() if n_clean and n_toxic else []
    if not found:
        return Lexicon()
    weights = choose_entries({r["entry"]: (r["toxic"], r["clean"]) for r in found}, n_toxic, n_clean)
    around = _counted(labelled, lambda: partial(phrases_around, Matcher(Lexicon(weights))))
    lexicon = Lexicon(weights, frozenset(r["entry"] for r in around.where("clean >= 2 and toxic = 0").collect()))
    amounts = add_text_columns(labelled, "text", [AMOUNT], lambda: _column(Matcher(lexicon).amount)).select("amount", "label").toPandas()
    slope, offset = fit_curve(amounts["amount"].to_numpy(float), amounts["label"].to_numpy(float))
    return replace(lexicon, slope=slope, offset=offset)


AMOUNT, SCORE = (T.StructField(name, T.DoubleType()) for name in ("amount", "score"))


def _column(measure: Callable[[str], float]) -> Callable[[list[str]], list[pa.Array]]:
    return lambda texts: [pa.array([measure(t) for t in texts], pa.float64())]


def score_texts(df: DataFrame, column: str, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, the probability that a text is toxic; NULL and empty texts have no hits."""
    return add_text_columns(df, column, [SCORE], lambda: _column(Matcher(lexicon).score))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by the hash of doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_texts(docs, "text", lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
