"""CSV and keyed JSON files: readers with declared or supplied names, writers with an optional byte-order mark."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, header: bool = True,
             names: list[str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """CSV scan; columns are text unless a schema is declared, ``names`` label headerless files.

    A UTF-8 byte-order mark before the first header name is dropped. Legacy encodings such as
    GB2312 need ``spark.sql.legacy.javaCharsets``, which is switched on here when asked for.
    """
    if encoding.upper().replace("-", "") not in ("UTF8",):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.option("header", header).option("encoding", encoding).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if names is not None:
        df = df.toDF(*names)
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def read_csv_dir(spark: SparkSession, folder: str, schema: T.StructType, source: str = "source") -> DataFrame:
    """All CSV files below ``folder``, such as one per series, as one table.

    Columns are matched by their names in each file's header, so files may order them differently; one that a
    file lacks is NULL there. ``source`` is the file's path below ``folder``. Files are UTF-8 with or without a
    byte-order mark. One task parses a file whole, so each must fit in a task's memory.
    """
    names = schema.fieldNames()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = list(csv.DictReader(io.StringIO(content.as_py().decode("utf-8-sig"), newline="")))
                columns = [[r.get(n) or None for r in rows] for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (*columns, [path.as_py()] * len(rows))], names=[*names, source])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    text = T.StructType([T.StructField(n, T.StringType()) for n in (*names, source)])
    below = F.substring_index(source, f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    return files.select("path", "content").mapInArrow(parse, text).select(
        *(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields), below.alias(source))


def write_csv(df: DataFrame, path: str, bom: bool = False, encoding: str = "UTF-8", mode: str = "errorifexists") -> str:
    """CSV with a header and no index column; ``bom`` prefixes a UTF-8 byte-order mark to the header."""
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    writer = (out.write.mode(mode).option("header", True).option("encoding", encoding)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if encoding.upper().replace("-", "") != "UTF8":
        df.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    writer.csv(path)
    return path


def write_keyed_json(df: DataFrame, path: str, key: str, values: list[str]) -> str:
    """One JSON line per key: ``{"key": ..., "values": [...]}``, the keyed form of a side result."""
    (df.select(F.col(key).alias("key"), F.array(*[F.col(v).cast("double") for v in values]).alias("values"))
     .write.mode("errorifexists").json(path))
    return path


def read_keyed_json(spark: SparkSession, path: str, key: str, values: list[str],
                    key_type: str = "bigint") -> DataFrame:
    """Read lines written by ``write_keyed_json`` back into (key, value columns)."""
    raw = spark.read.schema(f"key {key_type}, values array<double>").json(path)
    return raw.select(F.col("key").alias(key), *[F.col("values")[i].alias(v) for i, v in enumerate(values)])


def read_encoded_files(spark: SparkSession, files: list[tuple[str, str]], schema: T.StructType,
                       header_names: dict[str, str]) -> DataFrame:
    """Read CSV files written in different encodings (such as GB2312, or UTF-8 with a byte-order mark)
    and with translated headers into one typed table.

    ``files`` pairs each path with its encoding; ``header_names`` maps file headers to column names.
    Each file is read as text in its own encoding (no inference pass), renamed, cast to ``schema``
    and the parts are unioned by name.
    """
    out = None
    for path, encoding in files:
        raw = read_csv(spark, path, header=True, encoding=encoding)
        renamed = raw.toDF(*[header_names.get(c, c) for c in raw.columns])
        typed = renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out = typed if out is None else out.unionByName(typed)
    return out
