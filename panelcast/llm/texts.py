"""What the text operators share: the word pattern, ASCII folding, and Arrow batches cut by text size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ASCII white space separates words; every other character belongs to one.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that a Python worker holds decoded at once; one longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each; long texts stay whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def pick_runs(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values`` in a row, where run i lies between the ends i and i + 1, and the new ends."""
    counts = ends[which + 1] - ends[which]
    run = np.concatenate([[0], np.cumsum(counts)])
    return values[np.arange(run[-1]) + np.repeat(ends[which] - run[:-1], counts)], run


def word_merges(tokenizer) -> Callable[[str], list[int]]:
    """Ids of a Latin word, or of one behind a space, by the merges of a byte-level ``tokenizer`` alone.

    That spares its normaliser and splitter, which take most of the time; they must leave such a word as it is.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    spelling, merge = {ord(c): spell(c)[0][0] for c in [" ", *map(chr, range(ord("À"), ord("ɏ") + 1))]}, tokenizer.model.tokenize
    return lambda word: [t.id for t in merge(word if word.isascii() and word[0] != " " else word.translate(spelling))]


def add_text_columns(df: DataFrame, column: str, fields: list[T.StructField],
                     task: Callable[[], Callable[[list], list[pa.Array]]]) -> DataFrame:
    """Append columns computed from the whole texts of ``column`` in Arrow batches.

    ``task`` runs once per Spark task and returns the function from a list of texts (NULL: "") to
    one Arrow array per field. Input columns with the name of a new field are replaced.
    """
    names = {f.name for f in fields}
    kept = [c for c in df.columns if c not in names]
    schema = T.StructType([*(df.schema[c] for c in kept), *fields])
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(f"`{column}`"), F.lit("")).alias("__text__"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = task()
        for batch in slices(batches, "__text__"):
            new = compute(batch.column("__text__").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, *(f.name for f in fields)])

    return source.mapInArrow(run, schema)
