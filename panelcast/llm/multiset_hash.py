"""Fingerprints of texts as sums of vectors hashed from their paragraphs.

Adding is commutative and invertible, so equal multisets of paragraphs have equal fingerprints in
any order, and a paragraph is inserted or deleted by adding or subtracting its vector. The vector
has two parts. Four wide numbers, hashes of the paragraph modulo 2^62, tell different texts apart.
128 counters modulo 2^16 count the clauses of the paragraph by a hash of each; the angle between two texts'
counters estimates which share of their clauses they have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDE, WIDE_BITS = 4, 62
#: Each clause falls in one bucket, written as one ASCII character.
BUCKETS, COUNTER_BITS = 128, 16
#: A clause ends at punctuation, a line's end or its fifth word.
CLAUSE = r"(?:[^\s.,;:!?|]+[ \t]*){1,5}"


def _hashes(parts: Column, seed: int) -> Column:
    return F.transform(parts, lambda p: F.xxhash64(p, F.lit(seed)))


def _wide(paragraphs: Column, seed: int) -> Column:
    modulus = F.lit((1 << WIDE_BITS) - 1)
    return F.aggregate(_hashes(paragraphs, seed), F.lit(0).cast("long"),
                       lambda total, h: (total + h.bitwiseAND(modulus)).bitwiseAND(modulus))


def _counters(marks: Column) -> Column:
    """How often each bucket's character occurs: what the string loses without it."""
    return F.array(*((F.octet_length(marks) - F.octet_length(F.replace(marks, F.lit(chr(b)), F.lit("")))).cast("long")
                     for b in range(BUCKETS)))


def add_fingerprint(df: DataFrame, column: str, name: str = "fingerprint") -> DataFrame:
    """Add struct ``name`` (wide array<long>, counters array<long>, clauses long) for the texts of ``column``.

    Paragraphs are the lines of a text. NULL counts as the empty text, which has one empty paragraph
    and no clause. Repeated rows have equal fingerprints. A column called ``name`` is replaced.
    """
    text = F.coalesce(F.col(f"`{column}`"), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in df.columns if c != name)).alias("row")
    marks = F.transform(F.regexp_extract_all(text, F.lit(CLAUSE), F.lit(0)), lambda c: F.char(F.pmod(F.xxhash64(F.trim(c)), F.lit(BUCKETS))))
    parts = df.select(row, F.split(text, "\n").alias("paragraphs"), F.array_join(marks, "").alias("marks"))
    return parts.select("row.*", F.struct(
        F.array(*(_wide(F.col("paragraphs"), WIDE + s) for s in range(WIDE))).alias("wide"),
        _counters(F.col("marks")).alias("counters"), F.octet_length("marks").cast("long").alias("clauses")).alias(name))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of both texts, or with ``sign`` -1 of ``left`` without those of ``right``."""
    modulus = F.lit((1 << WIDE_BITS) - 1)
    return F.struct(
        F.zip_with(left["wide"], right["wide"], lambda a, b: (a + sign * b).bitwiseAND(modulus)).alias("wide"),
        F.zip_with(left["counters"], right["counters"], lambda a, b: a + sign * b).alias("counters"),
        (left["clauses"] + sign * right["clauses"]).alias("clauses"))


def as_text(fingerprint: Column) -> Column:
    """Lower-case hex: the wide numbers with 16 digits each, then the counters modulo 2^16 with 4."""
    digits = lambda numbers, width: F.array_join(F.transform(numbers, lambda n: F.lpad(F.hex(n), width, "0")), "")
    low = F.transform(fingerprint["counters"], lambda n: n.bitwiseAND(F.lit((1 << COUNTER_BITS) - 1)))
    return F.lower(F.concat(digits(fingerprint["wide"], 16), digits(low, 4)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated cosine, 0 to 1, between the clause multisets of two fingerprints; 1 for equal ones.

    n random clauses put n / 128 into each counter. What a counter has beyond that is a random
    projection of the multiset, so the angle between two lists of excesses estimates the cosine.
    """
    def dot(a: Column, b: Column) -> Column:
        """Product of the excesses: the sum of products less the product of the means, summed."""
        products = F.aggregate(F.zip_with(a["counters"], b["counters"], lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
        return products - a["clauses"] * b["clauses"] / BUCKETS

    norm = F.sqrt(dot(left, left) * dot(right, right))
    cosine = F.when(norm > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(left, right) / norm))).otherwise(0.0)
    return F.when(left["wide"] == right["wide"], 1.0).otherwise(cosine)
