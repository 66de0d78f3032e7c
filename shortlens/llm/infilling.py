"""Fill-in-the-middle rearrangement of texts by secondary sort.

A text is cut into prefix, middle and suffix, and its middle moves to the end,
behind a marker, so that a model learns to fill gaps.  No task puts a whole
output together: every text is cut into unit chunks that know their row and
their position in the output.  One shuffle by row, sorted by position, brings
them into output order, where they stream into a running digest.  Sorting the
same partitions again by the place that the markers give each chunk brings the
original text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.llm.common import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
PLAIN_FROM = 90     # of 100: texts from here on stay as they are
SUFFIX_FIRST = 20   # of 100: rearranged texts below this begin with the suffix
SEED = 1
CHUNK_CHARS = 16_384

ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"


def plan_cuts(doc_id, text: str, seed: int = SEED) -> tuple[str, int, int]:
    """Form of the output (``plain``, ``psm`` or ``spm``) and where prefix and
    middle end, drawn from a digest of the id.  A null id counts as no digits."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, keep, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    if not text or any(m in text for m in MARKERS) or keep % 100 >= PLAIN_FROM:
        return "plain", low, high
    return ("spm" if order % 100 < SUFFIX_FIRST else "psm"), low, high


def output_chunks(text: str, form: str, low: int, high: int) -> Iterator[str]:
    """The output in order.  Each part begins with its marker, and chunks never
    cross parts."""
    prefix, middle, suffix = (PREFIX, 0, low), (MIDDLE, low, high), (SUFFIX, high, len(text))
    parts = {"plain": [("", 0, len(text))], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[form]
    for marker, begin, end in parts:
        for at in range(begin, max(end, begin + 1), CHUNK_CHARS):
            yield (marker if at == begin else "") + text[at:min(at + CHUNK_CHARS, end)]


def _columns(batch, names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names.split()))


def _batch(rows: list[tuple], schema: str):
    """Rows as an Arrow batch of the given Spark schema."""
    import pyarrow as pa

    types = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def infill_pieces(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Chunks of the rearranged texts, shuffled by ``row`` and sorted by
    ``position``.

    Returns ``row`` (a number of its own for each input row, so that repeated
    rows stay apart), ``position``, ``piece``, ``doc_id``, ``n`` (code points),
    ``form``, ``prefix_chars`` and ``middle_chars`` (both null for plain
    texts).  A null text is an empty one, and an empty text is one empty piece.
    Other columns are ignored."""
    schema = f"row long, position long, piece string, {ABOUT}"

    def cut(batches: Iterator) -> Iterator:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                pieces = []
                for row, doc_id, text in _columns(batch.slice(start, 1000), "row doc_id text"):
                    text = text or ""
                    form, low, high = plan_cuts(doc_id, text, seed)
                    sizes = (None, None) if form == "plain" else (low, high - low)
                    pieces += [(row, position, piece, doc_id, len(text), form, *sizes)
                               for position, piece in enumerate(output_chunks(text, form, low, high))]
                yield _batch(pieces, schema)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(cut, schema).repartition("row").sortWithinPartitions("row", "position")


def infilled_texts(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The rearranged text (``output``) of every row with its ``doc_id`` and
    ``form``.  Odd rows are treated as in :func:`infill_pieces`."""
    schema = "doc_id long, form string, output string"

    def join(batches: Iterator) -> Iterator:
        last, about, held = None, None, []
        for batch in batches:
            done = []
            for row, piece, *values in _columns(batch, "row piece doc_id form"):
                if row != last:
                    if about:
                        done.append((*about, "".join(held)))
                    last, about, held = row, values, []
                held.append(piece)
            yield _batch(done, schema)
        if about:
            yield _batch([(*about, "".join(held))], schema)

    return infill_pieces(docs, seed).select("row", "piece", "doc_id", "form").mapInArrow(join, schema)


def infill_digests(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, and the
    SHA-256 of the output and of the text restored from output and form
    (``output_sha256``, ``restored_sha256``).  No task holds a whole output.
    Odd rows are treated as in :func:`infill_pieces`."""
    placed = f"row long, place long, piece string, {ABOUT}, output_sha256 string"
    finished = f"{ABOUT}, output_sha256 string, restored_sha256 string"

    def assemble(batches: Iterator) -> Iterator:
        """Digest each output, and give every chunk its place in the original,
        which the markers tell.  Place -1 says what is known of the row."""
        last, about, digest, part = None, None, None, 0
        for batch in batches:
            out = []
            for row, position, piece, *values in _columns(
                    batch, "row position piece doc_id n form prefix_chars middle_chars"):
                if row != last:
                    if about:
                        out.append((last, -1, None, *about, digest.hexdigest()))
                    last, about, digest, part = row, values, hashlib.sha256(), 0
                digest.update(piece.encode())
                if values[2] != "plain" and piece.startswith(MARKERS):
                    part = (PREFIX, MIDDLE, SUFFIX).index(piece[:3])
                    piece = piece[3:]
                out.append((row, part << 32 | position, piece, *[None] * 6))
            yield _batch(out, placed)
        if about:
            yield _batch([(last, -1, None, *about, digest.hexdigest())], placed)

    def restore(batches: Iterator) -> Iterator:
        about, digest = None, None
        for batch in batches:
            done = []
            for place, piece, *values in _columns(
                    batch, "place piece doc_id n form prefix_chars middle_chars output_sha256"):
                if place >= 0:
                    digest.update(piece.encode())
                    continue
                if about:
                    done.append((*about, digest.hexdigest()))
                about, digest = values, hashlib.sha256()
            yield _batch(done, finished)
        if about:
            yield _batch([(*about, digest.hexdigest())], finished)

    return infill_pieces(docs, seed).mapInArrow(assemble, placed).sortWithinPartitions("row", "place").mapInArrow(
        restore, finished)


INFILL_SQL = """
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS t, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS h FROM documents
), drawn AS (
  SELECT *, ('0x' || h[1:8])::BIGINT % (n + 1) AS a, ('0x' || h[9:16])::BIGINT % (n + 1) AS b,
         CASE WHEN n = 0 OR regexp_matches(t, '<[PSM]>') OR ('0x' || h[17:24])::BIGINT % 100 >= 90 THEN 'plain'
              WHEN ('0x' || h[25:32])::BIGINT % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM texts
), cut AS (
  SELECT *, left(t, least(a, b)) AS p, substring(t, least(a, b) + 1, abs(a - b)) AS m,
         substring(t, greatest(a, b) + 1) AS s FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN least(a, b) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN abs(a - b) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN t WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
                        ELSE '<S>' || s || '<P>' || p || '<M>' || m END) AS output_sha256,
       sha256(t) AS restored_sha256
FROM cut
"""


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms, cuts and digests of all documents after the rearrangement."""
    return infill_digests(read_table(spark, data_dir, "documents"))
