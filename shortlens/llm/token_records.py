"""Token sequences as length-delimited binary records with an offset index.

A record file is a run of frames.  One frame holds one document:

    length of the data   8 bytes, little-endian
    masked checksum      4 bytes, of the length's 8 bytes
    data                 the token ids, little-endian, 2 or 4 bytes each
    masked checksum      4 bytes, of the data

The mask rotates the CRC-32 right by 15 bits and adds a constant, so that a
checksum of data which itself holds checksums stays meaningful.  A separate
Parquet index names file, offset and length of each record, which lets a
reader fetch records in any order without scanning the files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, tokenizer_file
from shortlens.session import run_folder

INDEX_SCHEMA = ("doc_id long, file string, record_offset long, data_bytes long, "
                "token_bytes int, n_tokens long, file_start long")
CRC_MASK = 0xA282EAD8
# Words whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + CRC_MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)),
                     data, struct.pack("<I", masked_crc(data))))


def unframe(framed: bytes) -> bytes:
    """The data of one frame; raises ``ValueError`` if a checksum is wrong."""
    length, check = struct.unpack_from("<QI", framed)
    if masked_crc(framed[:8]) != check or len(framed) != length + 16:
        raise ValueError("damaged record length")
    data = framed[12:-4]
    if masked_crc(data) != struct.unpack("<I", framed[-4:])[0]:
        raise ValueError("damaged record data")
    return data


class WordEncoder:
    """Token ids of whole texts from a tokenizer that treats words apart.

    The tokenizer lower-cases, drops white space and never merges across it,
    so the ids of a text are those of its words in order.  Each distinct word
    is encoded once and remembered; ASCII letters are lower-cased first and a
    single punctuation mark after a letter is encoded apart, as the tokenizer
    splits there too."""

    def __init__(self, tokenizer_json: bytes):
        import numpy as np
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self._wide = self._tokenizer.get_vocab_size() > 1 << 16
        self.dtype = np.dtype("<u4" if self._wide else "<u2")
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, words: list[bytes]) -> None:
        import numpy as np

        texts = {w: w.decode() for w in words}
        # Words of letters alone are encoded many at a time and told apart by
        # the tokens that end a word.
        plain = [w for w, text in texts.items() if text.isalpha()]
        for at in range(0, len(plain), 1000):
            part = plain[at:at + 1000]
            ids = np.array(self._tokenizer.encode(" ".join(map(texts.get, part)), add_special_tokens=False).ids)
            ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(ends) == len(part):  # else a word fell apart: encode each by itself
                data = ids.astype(self.dtype).tobytes()
                self._known.update(zip(part, map(data.__getitem__, map(slice, [0, *ends], ends))))
                for word in part:
                    del texts[word]
        for word, found in zip(texts, self._tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)):
            self._known[word] = np.array(found.ids, self.dtype).tobytes()

    def __call__(self, text: bytes) -> bytes:
        """The ids as bytes of ``dtype``; a text without words has none."""
        words = text.lower().split()
        known = self._known
        new = {w for w in words if w not in known}
        if new:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = set(words)
            marked = {w for w in new if w[-1:] in b".,!?;:" and w[-2:-1].isalpha()}
            parts = {w[:-1] for w in marked} | {w[-1:] for w in marked}
            self._encode([w for w in (new - marked) | parts if w not in known])
            for w in marked:
                known[w] = known[w[:-1]] + known[w[-1:]]
        return b"".join(map(known.__getitem__, words))


_encoders: dict[int, WordEncoder] = {}


def _worker_encoder(tokenizer_json: bytes) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    key = zlib.crc32(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_token_records(docs: DataFrame, folder: str, tokenizer_json: bytes, end_id: int) -> DataFrame:
    """Encode ``text`` of every row, append ``end_id`` and write the sequences
    below ``folder`` in ascending ``doc_id`` order (null ids first, repeated
    ids side by side).  Returns the offset index, read back from
    ``folder/index``.

    A null or blank text becomes a record of ``end_id`` alone.  Each task
    attempt writes a file of its own, and only files that the committed index
    names count, so a repeated attempt leaves no half-written record behind.
    Columns other than ``doc_id`` and ``text`` are ignored."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyarrow import fs

        encoder = _worker_encoder(shared.value)
        width = encoder.dtype.itemsize
        end = np.array([end_id], encoder.dtype).tobytes()
        out, name, offset, start = None, f"{folder}/records-{uuid.uuid4().hex}", 0, 0
        try:
            for batch in batches:
                if out is None:
                    files, path = fs.FileSystem.from_uri(name)
                    files.create_dir(path.rpartition("/")[0])
                    out = files.open_output_stream(path)
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                        binary_values(batch.column("text"))):
                    data = encoder(text or b"") + end
                    out.write(frame(data))
                    n = len(data) // width
                    rows.append((doc_id, name, offset, len(data), width, n, start))
                    offset += len(data) + 16
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, (
                        pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    names=["doc_id", "file", "record_offset", "data_bytes", "token_bytes", "n_tokens", "file_start"])
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, check them, and return
    ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``token_ids`` (binary, little-endian unsigned 32-bit integers)."""
    spark = index.sparkSession
    # One row per file, of which there are as many as write tasks.
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("files_before"))

    def read(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyarrow import fs

        opened, name = None, None
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    ids = []
                    for row in part.select(["file", "record_offset", "data_bytes", "token_bytes"]).to_pylist():
                        if row["file"] != name:
                            if opened is not None:
                                opened.close()
                            name = row["file"]
                            files, path = fs.FileSystem.from_uri(name)
                            opened = files.open_input_file(path)
                        opened.seek(row["record_offset"])
                        data = unframe(opened.read(row["data_bytes"] + 16))
                        ids.append(np.frombuffer(data, f"<u{row['token_bytes']}").astype("<u4").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), part.column("start"),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "token_ids"])
        finally:
            if opened is not None:
                opened.close()

    # The starts join the index, not the records, which never move again.
    located = index.join(starts, "file").withColumn("start", F.col("files_before") + F.col("file_start"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = located.repartition(partitions, "file").sortWithinPartitions("file", "record_offset")
    return spread.select("doc_id", "start", "file", "record_offset", "data_bytes", "token_bytes").mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary")


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and digest what the files hold."""
    folder = run_folder(spark, "token-records")
    index = write_token_records(read_table(spark, data_dir, "documents"), folder,
                                tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_records(index).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
