"""Byte-level BPE with tiktoken and a local rank file: encode and decode."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, tokenizer_file

# How the vocabulary's texts are cut into pieces that are encoded apart.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Texts longer than this are encoded part by part.
PART_CHARS = 100_000
# Runs of white space from this length on would exhaust the pattern engine's
# stack, so they are cut out and encoded as the one piece they are.
BLANK_CHARS = 5_000
LONG_BLANK = re.compile(rf"[^\S\x1c-\x1f]{{{BLANK_CHARS},}}")
# A piece of the split pattern always begins at a single space that stands
# between two characters that are not white space.
SAFE_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


class ByteBpe:
    """Encodes texts of any length as ``tiktoken`` would encode them whole."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._one_piece = tiktoken.Encoding(
            "one-piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < BLANK_CHARS:
            return self._encoding.encode_ordinary(text)
        ids: list[int] = []
        at = 0
        for blank in LONG_BLANK.finditer(text):
            # The last white-space character before other text belongs to
            # what follows; the rest of the run is one piece.
            end = blank.end() if blank.end() == len(text) else blank.end() - 1
            ids += self._encode_parts(text[at:blank.start()])
            ids += self._one_piece.encode_ordinary(text[blank.start():end])
            at = end
        return ids + self._encode_parts(text[at:])

    def _encode_parts(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        while len(text) - at > PART_CHARS:
            cut = SAFE_BOUNDARY.search(text, at + PART_CHARS)
            if cut is None:
                break
            ids += self._encoding.encode_ordinary(text[at:cut.start()])
            at = cut.start()
        return ids + self._encoding.encode_ordinary(text[at:])

    def decode(self, ids: list[int]) -> bytes:
        """The raw bytes, which need not be valid UTF-8 for a part of a text."""
        return self._encoding.decode_bytes(ids)


_encoders: dict[int, ByteBpe] = {}


def _worker_encoder(rank_file: bytes) -> ByteBpe:
    key = zlib.crc32(rank_file)
    if key not in _encoders:
        _encoders[key] = ByteBpe(rank_file)
    return _encoders[key]


def _pack(ids: list[int]) -> bytes:
    import numpy as np

    return np.array(ids, "<u4").tobytes()


def encode_texts(docs: DataFrame, rank_file: bytes, digests_only: bool = False) -> DataFrame:
    """Encode ``text`` of every row and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` (binary, little-endian
    unsigned 32-bit), ``decoded`` (binary), or with ``digests_only`` the
    SHA-256 of both as lower-case hexadecimal text.  A null text is encoded
    like the empty text, which has no ids.  Repeated rows give repeated
    results; columns other than ``doc_id`` and ``text`` are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    kind = "string" if digests_only else "binary"
    names = ["ids_sha256", "decoded_sha256"] if digests_only else ["token_ids", "decoded"]

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        bpe = _worker_encoder(shared.value)
        of = (lambda data: hashlib.sha256(data).hexdigest()) if digests_only else (lambda data: data)
        arrow = pa.string() if digests_only else pa.binary()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                counts, packed, decoded = [], [], []
                for text in part.column("text").to_pylist():
                    ids = bpe.encode(text or "")
                    counts.append(len(ids))
                    packed.append(of(_pack(ids)))
                    decoded.append(of(bpe.decode(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(packed, arrow),
                     pa.array(decoded, arrow)], names=["doc_id", "n_tokens", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, f"doc_id long, n_tokens long, {names[0]} {kind}, {names[1]} {kind}")


def document_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents and of their decoded ids."""
    return encode_texts(read_table(spark, data_dir, "documents"),
                        tokenizer_file("byte_bpe_multi_50k.tiktoken"), digests_only=True)
