"""Removal of text that repeats verbatim, by merging sorted suffix shards.

A string of ``LENGTH`` bytes that starts at two places is repeated, and every
byte under it goes.  Sorting all suffixes of a corpus would bring such strings
together but cannot be done whole, so the work is cut where it may be cut:

1. *Frames.*  The anchor of a window of ``LENGTH`` bytes is the smallest hash
   of the ``GRAM``-byte strings in it.  Equal windows have equal anchors, so a
   run of windows with one anchor (a frame) can only repeat what other frames
   of that anchor hold.  Anchors that occur once are done.
2. *Merging.*  The distinct frames that share an anchor are two shards of a
   suffix collection.  Each shard is sorted by itself and turned into its
   Burrows-Wheeler transform, over an alphabet of ``BLOCK``-byte strings.  The
   transforms are merged by refining their interleave: every round orders the
   suffixes of both shards by one more block, without sorting them again, and
   marks where neighbours cease to agree.  Suffixes that still agree after
   ``LENGTH`` bytes are repeated intervals.

Copies of one frame are merged once and count as often as they occur, so a
large group of copies costs no more than its differences.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, written

LENGTH = 200
GRAM = 64
BLOCK = 50                 # divides LENGTH
GRAMS = LENGTH - GRAM + 1  # in a window
# Bytes hashed at once; longer texts are cut into overlapping segments.
SEGMENT = 1 << 20
# Distinct frames of one anchor that are merged in one piece, and bytes that one
# merge holds as a mean.  A merge takes about 60 times as much memory.
TILE = 2_500
GROUP_BYTES = 400_000

_BASE = 0x9E3779B97F4A7C15
_powers = None


def _power_tables():
    """Powers of an odd base and of its inverse, modulo 2 to the 64."""
    global _powers
    if _powers is None:
        import numpy as np

        n = 2 * SEGMENT + LENGTH + 1
        _powers = tuple(np.cumprod(np.full(n, x, np.uint64))
                        for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers


class RollingHash:
    """Hashes of substrings of ``data`` by start and end, from running sums."""

    def __init__(self, data):
        import numpy as np

        power, self._inverse = _power_tables()
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=self._sums[1:])

    def _mixed(self, x):
        import numpy as np

        x ^= x >> np.uint64(31)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        return x

    def every(self, length: int):
        """Hashes of all substrings of ``length``, by start."""
        n = len(self._sums) - length
        return self._mixed((self._sums[length:] - self._sums[:n]) * self._inverse[:n])

    def between(self, starts, ends):
        return self._mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def _sliding(values, width: int, extreme):
    """Minimum or maximum of every ``width`` neighbours."""
    import numpy as np

    blocks = np.full(-(-len(values) // width) * width, values[-1])
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = extreme.accumulate(blocks, axis=1).ravel()
    from_right = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(from_right[:len(values) - width + 1], from_left[width - 1:len(values)])


def frames_of(data, offsets):
    """Frames of texts that lie one after another in ``data``.

    Returns text number, first byte, windows, anchor, hash of the frame's
    bytes, and whether the anchor occurs twice close by, so that the frame may
    repeat itself."""
    import numpy as np

    hashes = RollingHash(data)
    grams = hashes.every(GRAM)
    anchors = _sliding(grams, GRAMS, np.minimum)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:len(anchors)] == text[LENGTH - 1:]
    first = np.ones(len(anchors), bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | (text[1:len(anchors)] != text[:len(anchors) - 1])
    first[1:] |= inside[1:] != inside[:-1]
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(anchors))
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    # A gram is the anchor of some window if no window around it has a larger
    # one; neighbouring anchors with one hash are the same string twice.
    edge = np.zeros(GRAMS - 1, np.uint64)
    anchoring = np.flatnonzero(grams == _sliding(np.concatenate((edge, anchors, edge)), GRAMS, np.maximum))
    twice = grams[anchoring[1:]][grams[anchoring[1:]] == grams[anchoring[:-1]]]
    return (text[starts], starts - offsets[text[starts]], ends - starts, anchors[starts],
            hashes.between(starts, ends + LENGTH - 1), np.isin(anchors[starts], twice))


def _segments(texts: list) -> Iterator:
    """Lists of (text number, first byte, bytes) with about ``SEGMENT`` bytes."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), SEGMENT):
            part = text[at:at + SEGMENT + LENGTH - 1]
            if held and size + len(part) > SEGMENT + LENGTH:
                yield held
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield held


def text_frames(keyed: DataFrame) -> DataFrame:
    """Frames of every ``text``: the row's ``key``, ``start`` and ``windows``,
    and the ``anchor``, ``frame`` hash and ``twice`` of ``frames_of``."""

    def cut(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            keys = batch.column("key").to_numpy()
            for held in _segments([t or b"" for t in binary_values(batch.column("text"))]):
                rows, at, parts = zip(*held)
                offsets = np.cumsum([0, *map(len, parts)])
                text, start, windows, anchor, frame, twice = frames_of(
                    np.frombuffer(b"".join(parts), np.uint8), offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[np.array(rows)[text]]), pa.array(np.array(at)[text] + start),
                     pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64)),
                     pa.array(frame.view(np.int64)), pa.array(twice)],
                    names=["key", "start", "windows", "anchor", "frame", "twice"])

    return keyed.select("key", "text").mapInArrow(
        cut, "key long, start long, windows int, anchor long, frame long, twice boolean")


def _stable_order(ranks):
    """Positions in the order of ``ranks``, equal ones as they stand."""
    import numpy as np

    keys = ranks.astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= np.arange(len(ranks), dtype=np.uint32)
    keys.sort()
    return keys.astype(np.uint32).view(np.int32)


def repeated_windows(frames: list, counts):
    """For every byte of every frame (and one place after each), whether the
    ``LENGTH`` bytes from there on occur at least twice, a frame counting as
    often as ``counts`` says."""
    import numpy as np

    lengths = np.array([len(f) for f in frames], np.int32)
    data = np.frombuffer(b"\0".join(frames) + b"\0", np.uint8)
    owner = np.repeat(np.arange(len(frames), dtype=np.int32), lengths + 1)
    begins = np.cumsum(lengths + 1, dtype=np.int32) - lengths - 1
    place = np.arange(len(data), dtype=np.int32)
    behind = place - begins[owner]
    ahead = lengths[owner] - behind

    # Number the distinct blocks; 0 stands for the end of a frame.
    symbols = np.zeros(len(data), np.int32)
    full = np.flatnonzero(ahead >= BLOCK).astype(np.int32)
    blocks = np.concatenate([
        RollingHash(data[i:i + SEGMENT + BLOCK - 1]).every(BLOCK) for i in range(0, len(data) - BLOCK + 1, SEGMENT)])[full]
    order = np.argsort(blocks)
    blocks = blocks[order]
    symbols[full[order]] = np.cumsum(np.concatenate(([True], blocks[1:] != blocks[:-1])), dtype=np.int32)
    del blocks, order, full

    shards, transforms = [], []
    for shard in (0, 1):
        suffixes = place[owner % 2 == shard]
        for block in range(LENGTH // BLOCK - 1, -1, -1):
            known = ahead[suffixes] >= (block + 1) * BLOCK
            ranks = np.where(known, symbols[np.minimum(suffixes + block * BLOCK, len(data) - 1)], 0)
            suffixes = suffixes[_stable_order(ranks)]
        shards.append(suffixes)
        transforms.append(np.where(behind[suffixes] >= BLOCK, symbols[suffixes - BLOCK], 0))
    del symbols, behind, place

    # Refine the interleave of the two transforms block by block.
    ended = [int((ahead[s] < BLOCK).sum()) for s in shards]
    source = np.repeat(np.array([0, 1], np.int8), [len(s) for s in shards])
    agreeing = np.zeros(len(data), np.int32)
    for _ in range(LENGTH // BLOCK):
        before = np.empty(len(data), np.int32)
        before[source == 0], before[source == 1] = transforms
        known = np.flatnonzero(before).astype(np.int32)
        known = known[_stable_order(before[known])]
        before, agreed = before[known], agreeing[known]
        differs = np.concatenate(([True], (before[1:] != before[:-1]) | (agreed[1:] != agreed[:-1])))[:len(known)]
        source = np.concatenate((np.repeat(np.array([0, 1], np.int8), ended), source[known]))
        agreeing = np.concatenate((np.zeros(sum(ended), np.int32), np.cumsum(differs, dtype=np.int32)))

    merged = np.empty(len(data), np.int32)
    merged[source == 0], merged[source == 1] = shards
    whole = ahead[merged] >= LENGTH
    occurs = np.bincount(agreeing, np.asarray(counts)[owner[merged]] * whole)
    repeated = np.zeros(len(data), bool)
    repeated[merged] = whole & (occurs[agreeing] >= 2)
    return repeated, begins


def _runs(flags):
    """First and end of every run of true values."""
    import numpy as np

    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _packed(keyed: DataFrame, *columns: str) -> DataFrame:
    """``keyed`` with its text compressed, to halve what a join moves."""

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard

        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = pa.array([press.compress(t or b"") for t in binary_values(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), texts], names=[*columns, "packed"])

    chosen = keyed.select(*columns)
    return keyed.select(*columns, "text").mapInArrow(pack, chosen.schema.add("packed", "binary"))


def _frame_texts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` frames, cut from the texts that hold them.
    Rows with one key are the same text, so one of them is enough."""
    per_text = wanted.groupBy("key").agg(F.collect_list(
        F.struct("start", "windows", "anchor", "frame", "copies")).alias("wanted"))

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard

        unpress = zstandard.ZstdDecompressor()
        schema = pa.schema([("anchor", pa.int64()), ("frame", pa.int64()), ("copies", pa.int64()), ("data", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(at, 500).to_pylist():
                    text = unpress.decompress(row["packed"])
                    rows += [{"anchor": x["anchor"], "frame": x["frame"], "copies": x["copies"],
                              "data": text[x["start"]:x["start"] + x["windows"] + LENGTH - 1]} for x in row["wanted"]]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return _packed(keyed, "key").join(per_text, "key").dropDuplicates(["key"]).select("packed", "wanted").mapInArrow(
        cut, "anchor long, frame long, copies long, data binary")


def _merge_frames(texts: DataFrame, size: int) -> DataFrame:
    """Repeated byte ranges ``low`` to ``high`` of every distinct frame; they
    have ``size`` bytes in all."""
    crowded = texts.groupBy("anchor").count().where(F.col("count") > TILE).select(
        F.col("anchor").alias("crowded"), F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.col("frame"), F.col("tiles")).cast("int")
    tiled = texts.join(crowded, F.col("anchor") == F.col("crowded"), "left").withColumn(
        "other", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0)))
                           .otherwise(F.sequence(F.lit(0), F.col("tiles") - 1))))
    meeting = F.when(F.col("tiles").isNull(), F.col("anchor")).otherwise(
        F.xxhash64("anchor", F.least(own, "other"), F.greatest(own, "other")))

    def merge(table):
        import numpy as np
        import pyarrow as pa

        seen, picked = set(), []
        for i, name in enumerate(zip(table.column("anchor").to_pylist(), table.column("frame").to_pylist())):
            if name not in seen:  # tiles of one anchor may meet again here
                seen.add(name)
                picked.append(i)
        table = table.take(picked)
        repeated, begins = repeated_windows(table.column("data").to_pylist(), table.column("copies").to_numpy())
        low, end = _runs(repeated)
        owner = np.searchsorted(begins, low, "right") - 1
        return pa.table({
            "anchor": table.column("anchor").take(pa.array(owner)), "frame": table.column("frame").take(pa.array(owner)),
            "low": pa.array(low - begins[owner]), "high": pa.array(end - begins[owner] + LENGTH - 1)})

    group = F.pmod(F.xxhash64(meeting), F.lit(max(1, size // GROUP_BYTES)))
    return tiled.select("anchor", "frame", "copies", "data", group.alias("group")).groupBy("group").applyInArrow(
        merge, "anchor long, frame long, low long, high long")


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """Repeated byte ranges of every text that has any: ``key`` and ``spans``,
    a list of ``low`` and ``high`` that may overlap.  Equal rows share a key and
    have equal spans, which are listed once."""
    # Even if all documents were copies, one anchor would hold a small part of
    # all frames, as every text has many; its rows stream through the window.
    same = Window.partitionBy("anchor")
    shared = text_frames(keyed).withColumns({
        "occurs": F.count("*").over(same), "least": F.min("frame").over(same),
        "most": F.max("frame").over(same), "twice": F.max("twice").over(same),
    }).where((F.col("occurs") > 1) | F.col("twice")).select(
        "key", "start", "windows", "anchor", "frame",
        (F.col("twice") | (F.col("least") != F.col("most"))).alias("mixed"))
    shared = written(shared, "shared-frames")
    mixed = shared.where("mixed")
    wanted = written(mixed.groupBy("anchor", "frame").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("at")).select(
        "anchor", "frame", "copies", "at.*"), "shared-frames")
    texts = written(_frame_texts(keyed, wanted), "frame-texts")
    size = wanted.agg(F.coalesce(F.sum(F.col("windows") + LENGTH), F.lit(0)).cast("long")).first()[0]
    ranges = _merge_frames(texts, size).distinct()
    alike = shared.where(~F.col("mixed")).select(
        "key", F.col("start").alias("low"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("high"))
    partly = mixed.join(ranges, ["anchor", "frame"]).select(
        "key", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return alike.union(partly).groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def without_spans(text: bytes, spans: list) -> tuple[bytes, int]:
    """``text`` without the bytes under ``spans``, and the number of gaps."""
    kept, at, gaps, end = [], 0, 0, -1
    for low, high in sorted(spans):
        if low > end:
            gaps += 1
            kept.append(text[at:low])
        at = end = max(end, high)
    kept.append(text[at:])
    return b"".join(kept), gaps


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``text`` that a repeated string of ``LENGTH``
    bytes covers, wherever else it starts, the same text included.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``,
    the remaining bytes, which may cut a character of several bytes.  A null
    text is an empty one; texts shorter than ``LENGTH`` stay whole.  Repeated
    rows repeat each other.  Columns other than ``doc_id`` and ``text`` are
    ignored."""
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_spans(keyed)

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard

        unpress = zstandard.ZstdDecompressor()
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                            ("n_spans", pa.int64()), ("kept", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for row in batch.slice(at, 1000).to_pylist():
                    text = unpress.decompress(row["packed"])
                    kept, gaps = without_spans(text, [(x["low"], x["high"]) for x in row["spans"] or []])
                    rows.append({"doc_id": row["doc_id"], "n_bytes": len(text), "n_removed": len(text) - len(kept),
                                 "n_spans": gaps, "kept": kept})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return _packed(keyed, "key", "doc_id").join(spans, "key", "left").select("doc_id", "packed", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def replace_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with repeated passages cut out of
    ``text``.  What is left of a character that a cut divides goes too; a null
    text stays null.  A column ``n_chars`` is counted anew."""
    schema = docs.schema
    keyed = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = []
            for text, spans in zip(binary_values(batch.column("row").field("text")), batch.column("spans").to_pylist()):
                if text is not None and spans:
                    text = without_spans(text, [(x["low"], x["high"]) for x in spans])[0]
                texts.append(None if text is None else text.decode(errors="ignore"))
            columns = {name: batch.column("row").field(name) for name in schema.names}
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    found = keyed.select("key", "row").join(repeated_spans(keyed), "key", "left").select("row", "spans").mapInArrow(
        cut, schema)
    if "n_chars" in schema.names:
        found = found.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType))
    return found


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without repeated passages."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
