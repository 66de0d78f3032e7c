"""Mixing sources to target weights by hash thresholds.

Each source gets a share of a word budget.  A document's place in its source
is the hash of its id, so "the documents below a threshold" is a random but
repeatable part of the source, and a larger budget always contains a smaller
one.  The threshold comes from a histogram of words per hash bucket: the
bucket in which the running sum passes the budget is cut into finer buckets,
again and again, while all others are settled.  No source is ever sorted or
gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, written

LEVELS = 3
LEVEL_BITS = 12
PLACE_BITS = LEVELS * LEVEL_BITS


def place(id_column: str) -> Column:
    """Place of a document in its source: the top bits of the id's hash."""
    return F.shiftrightunsigned(F.xxhash64(id_column, F.lit("mix")), 64 - PLACE_BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words of the text, null: none) and
    ``place`` of every row."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            sizes = [len(t.split()) if t else 0 for t in binary_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())],
                names=["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), "source", "text").mapInArrow(
        count, "doc_id long, source string, size long").withColumn("place", place("doc_id"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` words.

    Sources in code-point order, null last, take ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds ``limit``
    times its source's size; what is over is divided again among the others.
    Repeating that until none is over means one common level of words per
    weight, at which exactly the sources with the least room per weight are
    full, so the level follows from running sums in that order."""
    everything = Window.partitionBy()
    by_room = Window.orderBy("room_per_weight", "rank").rowsBetween(Window.unboundedPreceding, -1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = sources.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", weight).withColumn("room", limit * F.col("source_size")).withColumn(
        "room_per_weight", F.col("room") / F.col("weight"))
    levels = ranked.withColumns({
        "full": F.coalesce(F.sum("room").over(by_room), F.lit(0.0)),
        "open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0)),
        "budget": F.lit(float(share)) * F.sum("source_size").over(everything),
    }).withColumn("level", (F.col("budget") - F.col("full")) / F.col("open"))
    # The first source that the level does not fill sets it for the rest.
    level = F.min(F.when(F.col("level") <= F.col("room_per_weight"), F.struct("room_per_weight", "rank", "level"))
                  ).over(everything)["level"]
    return levels.withColumn("target", F.coalesce(F.least("room", level * F.col("weight")), F.col("room"))).select(
        "source", "source_size", "target")


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                limit: float = 2.0) -> DataFrame:
    """One row per source: how often each of its documents is taken
    (``copies``), and the ``threshold`` below whose place a document is taken
    once more.  ``sizes`` is read once per level; pass a written table."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = source_targets(sizes, weights, share, limit).withColumn("copies", F.floor(ratio)).withColumns({
        "missing": F.col("target") - F.col("copies") * F.col("source_size"), "cell": F.lit(0).cast("long")})
    for level in range(1, LEVELS + 1):
        plan = written(plan, "mixing-plan")
        rest = PLACE_BITS - level * LEVEL_BITS
        known = plan.select(F.col("source").alias("of"), F.col("cell").alias("within"))
        buckets = sizes.join(
            known, F.col("source").eqNullSafe(F.col("of"))
            & (F.shiftright("place", rest + LEVEL_BITS) == F.col("within"))
        ).groupBy("of", F.shiftright("place", rest).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        boundary = buckets.withColumn("upto", running).join(
            plan.select(F.col("source").alias("s"), "missing"), F.col("of").eqNullSafe(F.col("s"))
        ).where(F.col("upto") > F.col("missing")).groupBy("of").agg(
            F.min(F.struct("bucket", "words", "upto")).alias("edge"))
        # Without an edge the whole cell is taken: its end is the threshold.
        edge = F.coalesce(F.col("edge.bucket"), F.shiftleft(F.col("cell") + 1, LEVEL_BITS))
        left = F.coalesce(F.col("missing") - (F.col("edge.upto") - F.col("edge.words")), F.lit(0.0))
        if level == LEVELS:  # take the last bucket if that comes nearer
            edge = edge + F.when(2 * left >= F.col("edge.words"), 1).otherwise(0)
        plan = plan.join(boundary, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "copies", left.alias("missing"), edge.alias("cell"))
    return written(plan.select("source", "source_size", "target", "copies",
                               F.col("cell").alias("threshold")), "mixing-plan")


def times_taken(place_column: Column, plan_copies: Column, threshold: Column) -> Column:
    return plan_copies + F.when(place_column < threshold, 1).otherwise(0)


def mixed_sizes(docs: DataFrame, **parameters) -> DataFrame:
    """Mix ``docs`` and return, per row, what the mix takes of it.

    Blank texts have no words and add none, whatever their place.  Repeated
    rows share one place and are taken alike.  An empty table gives an empty
    result.  Columns other than ``doc_id``, ``source`` and ``text`` are
    ignored."""
    sizes = written(document_sizes(docs), "mixing-sizes")
    plan = mixing_plan(sizes, **parameters).withColumnRenamed("source", "of")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * times_taken(F.col("place"), F.col("copies"), F.col("threshold"))).alias("taken"))


def mix_documents(docs: DataFrame, **parameters) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as it is taken."""
    plan = mixing_plan(written(document_sizes(docs), "mixing-sizes"), **parameters)
    plan = plan.select(F.struct("source", "copies", "threshold").alias("plan"))
    rows = docs.select(F.struct("*").alias("row"))
    times = times_taken(place("row.doc_id"), F.col("plan.copies"), F.col("plan.threshold"))
    taken = rows.join(plan, F.col("row.source").eqNullSafe(F.col("plan.source"))).select(
        "row", F.explode(F.array_repeat(F.lit(True), times.cast("int"))))
    return taken.select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all
    words, none more than twice its own."""
    return mixed_sizes(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, limit=2.0)
