"""Encode texts with a SentencePiece model and keep, for every piece, the bytes it came from.

The model's compiled character map is read here and applied by longest prefix, noting for each
normalised byte the source byte it stems from. The normalised text is cut where no vocabulary
piece can cross, at a space that follows another character. Each distinct chunk is segmented once
per task by the model itself, so the ids equal those of the sentencepiece library on the whole text.
Piece lengths, added up along the normalised text, are then projected to spans of source bytes.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.texts import add_text_columns
from panelcast.sources.tables import read_table

ESCAPED_SPACE = "▁"
#: Distinct chunks that a task remembers before it starts afresh; bounds memory, never the result.
CACHED_CHUNKS = 400_000

ENCODED = [T.StructField("piece_ids", T.ArrayType(T.IntegerType(), False)),
           T.StructField("piece_starts", T.ArrayType(T.IntegerType(), False)),
           T.StructField("piece_ends", T.ArrayType(T.IntegerType(), False))]


class CharacterMap:
    """The double-array trie of a model's normaliser: replaces the longest known prefix of a text."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.strings = blob[4 + size:]

    def replace_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``data[at:]`` and its replacement, if there is one."""
        units, found = self.units, None
        if not units:
            return None
        node = self._child(0)
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(units) or units[node] & 0x800000FF != data[i]:
                break
            leaf = units[node] >> 8 & 1
            node = node ^ self._child(node)
            if leaf:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.strings[start:self.strings.index(b"\0", start)]

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return unit >> 10 << ((unit & 512) >> 6)


class PieceEncoder:
    """One task's encoder: normaliser with alignment, chunk cache and span projection."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        pieces = [p.piece for p in proto.pieces]
        if proto.trainer_spec.treat_whitespace_as_suffix or any(re.search(f"[^{ESCAPED_SPACE}]{ESCAPED_SPACE}", p) for p in pieces):
            raise ValueError("pieces with a space behind another character are not supported")
        if any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("user-defined pieces are not supported")
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.dummy, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == p.UNKNOWN)
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.replace(ESCAPED_SPACE, " ").encode()) for p in proto.pieces])
        # The texts that reach the segmenter are normalised already.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        self.counts: list[int] = []

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text with plain spaces, and the source byte of each of its byte boundaries.

        Where nothing is replaced or removed, the alignment is a shift by the added leading space and is
        left out.
        """
        if not self.map.units and not self.squeeze and ESCAPED_SPACE not in text:
            return (" " + text if self.dummy and text else text), None
        data, out, source = text.encode(), bytearray(), []
        at, behind_space = 0, self.squeeze
        if self.dummy:
            out += b" "
            source.append(0)
        while at < len(data):
            step, new = self.map.replace_prefix(data, at) or (1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0), None)
            new = data[at:at + step] if new is None else new
            new = new.replace(ESCAPED_SPACE.encode(), b" ")
            if self.squeeze and behind_space:
                new = new.lstrip(b" ")
            if new:
                out += new
                source += [at] * len(new)
                behind_space = self.squeeze and new.endswith(b" ")
            at += step
        end = len(data)
        if self.squeeze:
            while out.endswith(b" "):
                out.pop()
                end = source.pop()
        return out.decode(), np.array([*source, end])

    def _learn(self, chunks: list[str]) -> None:
        """Segment the chunks not seen before in this task."""
        if len(self.known) > CACHED_CHUNKS:
            self._forget()
        new = [c for c in dict.fromkeys(chunks) if c not in self.known]
        if not new:
            return
        found = self.segmenter.encode(new, num_threads=1)
        counts = [len(x) for x in found]
        ids = np.fromiter((i for x in found for i in x), np.int32, sum(counts))
        sizes = self.lengths[ids]
        starts = np.cumsum([0, *counts])
        for k in np.unique(np.searchsorted(starts, np.flatnonzero(ids == self.unknown), "right") - 1).tolist():
            surfaces = self.segmenter.encode(new[k], out_type=str)
            sizes[starts[k]:starts[k + 1]] = [len(s.replace(ESCAPED_SPACE, " ").encode()) if i == self.unknown else n
                                              for s, i, n in zip(surfaces, found[k], sizes[starts[k]:starts[k + 1]])]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids.append(ids)
        self.sizes.append(sizes.astype(np.int32))
        self.counts += counts

    def encode(self, texts: list[str]) -> list[pa.Array]:
        """Ids, first source bytes and end source bytes of the pieces of each text."""
        normal = [self.normalise(t) for t in texts]
        cut = re.compile(" +[^ ]*|[^ ]+").findall
        chunks = [cut(n) for n, _ in normal]
        flat = [c for x in chunks for c in x]
        self._learn(flat)
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        which = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        counts = np.array(self.counts, np.int64)
        first = np.cumsum(counts) - counts
        many = counts[which]
        begin = np.cumsum(many) - many
        pick = np.arange(many.sum()) + np.repeat(first[which] - begin, many)
        ids, sizes = self.ids[0][pick], self.sizes[0][pick]
        per_text = np.zeros(len(texts) + 1, np.int64)
        ends_of_chunks = np.concatenate([[0], np.cumsum(many)])
        per_text[1:] = ends_of_chunks[np.cumsum([len(x) for x in chunks])]
        run = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        offset = np.repeat(run[per_text[:-1]], np.diff(per_text))
        starts, ends = run[:-1] - offset, run[1:] - offset
        shifted = np.maximum(starts - self.dummy, 0), np.maximum(ends - self.dummy, 0)
        for k, (_, align) in enumerate(normal):
            if align is not None:
                part = slice(per_text[k], per_text[k + 1])
                shifted[0][part], shifted[1][part] = align[starts[part]], align[ends[part]]
        starts, ends = shifted
        at = pa.array(per_text, pa.int32())
        return [pa.ListArray.from_arrays(at, pa.array(x, pa.int32())) for x in (ids, starts, ends)]


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def default_model() -> str:
    """The 32k byte-fallback model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(df: DataFrame, column: str, model_path: str) -> DataFrame:
    """Add ``piece_ids``, ``piece_starts`` and ``piece_ends`` (UTF-8 byte offsets in the source text).

    NULL and empty texts give empty arrays. The model file is read by the driver program and sent with the
    tasks, so executors need no copy. Spans of pieces made from the added leading space are empty.
    """
    model = _read(model_path)
    return add_text_columns(df, column, ENCODED, lambda: PieceEncoder(model).encode)


def decode_pieces(df: DataFrame, column: str, model_path: str, name: str = "decoded") -> DataFrame:
    """Add the text that the model decodes from the id array in ``column``; NULL decodes to ""."""
    model = _read(model_path)
    kept = [c for c in df.columns if c != name]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(name, T.StringType())])

    def run(batches):
        import sentencepiece

        decode = sentencepiece.SentencePieceProcessor(model_proto=model).decode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [decode(ids) if ids else "" for ids in part.column(column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], names=schema.names)

    return df.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and decoded text: a cheap way to compare two tokenised corpora.

    ``span_bytes`` counts the source bytes that the spans cover; it equals the text's length unless
    normalisation drops characters.
    """
    model_path = model_path or default_model()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, "text", model_path).select(
        "doc_id", "piece_ids", (F.try_element_at("piece_ends", F.lit(-1)) - F.get("piece_starts", 0)).cast("long").alias("span_bytes"))
    return decode_pieces(encoded, "piece_ids", model_path).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.coalesce("span_bytes", F.lit(0).cast("long")).alias("span_bytes"))
