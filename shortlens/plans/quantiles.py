"""Exact quantiles without holding a column's values in one place.

Every needed order statistic is searched for in rounds.  A round cuts the range
that holds it into ``BUCKETS`` parts and counts the values in
each; the part that the rank falls into is the range of the next round, until
it holds a single value.  However large the table is, a round sends at most
``BUCKETS`` rows per range to the driver, and a few rounds are enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
WIDE = 1e6


def _clean(c: str) -> Column:
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def bucket_of(value: Column, low: float, high: float, buckets: int = BUCKETS) -> Column:
    """Which of ``buckets`` parts of the range a value is in.  The parts of a
    wide range grow with the values, so that outliers cost no rounds.  Both
    ends are parts of their own, so every round takes something off, even where
    the width of the range is infinite or too small to divide."""
    if high - low > WIDE:
        at = F.signum(value) * F.log1p(F.abs(value))
        first, last = (math.copysign(math.log1p(abs(x)), x) for x in (low, high))
    else:
        at, first, last = value, low, high
    share = (at - F.lit(first)) / F.lit(last - first or 1.0)
    inner = F.floor(F.least(F.greatest(F.nanvl(share, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * (buckets - 3)) + 1
    return (F.when(value == F.lit(low), 0).when(value == F.lit(high), buckets - 1).otherwise(inner)).cast("int")


def order_statistics(df: DataFrame, ranks: dict[str, set[int]], extents: dict[str, tuple],
                     buckets: int = BUCKETS) -> dict[tuple[str, int], float]:
    """Values at the zero-based ``ranks`` of each column, whose least and
    greatest values are its ``extents``."""
    found: dict[tuple[str, int], float] = {}
    # Ranges still to be searched: column, ends, values below, and ranks in it.
    ranges = [(c, *extents[c], 0, wanted) for c, wanted in ranks.items() if wanted]
    while True:
        for c, low, high, _, wanted in ranges:
            if low == high:
                found.update({(c, rank): low for rank in wanted})
        ranges = [r for r in ranges if r[1] != r[2]]
        if not ranges:
            return found
        inside = F.array(*[
            F.when(_clean(c).between(F.lit(low), F.lit(high)),
                   F.struct(F.lit(i).alias("i"), bucket_of(_clean(c), low, high, buckets).alias("bucket"), _clean(c).alias("v")))
            for i, (c, low, high, _, _) in enumerate(ranges)])
        counted: dict[int, list] = {}
        for row in (df.select(F.inline(F.array_compact(inside))).groupBy("i", "bucket")
                    .agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()):
            counted.setdefault(row["i"], []).append((row["bucket"], row["n"], row["low"], row["high"]))
        narrower = []
        for i, (c, _, _, below, wanted) in enumerate(ranges):
            for _, n, low, high in sorted(counted[i]):
                held = {rank for rank in wanted if below <= rank < below + n}
                if held:
                    narrower.append((c, low, high, below, held))
                below += n
        ranges = narrower


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    buckets: int = BUCKETS) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles ``probs`` of each column (nulls and
    NaN left out); returns them by column, with None for a column without
    values."""
    known = df.agg(*[f(_clean(c)) for c in columns for f in (F.count, F.min, F.max)]).first()
    sizes = {c: known[3 * i] for i, c in enumerate(columns)}
    extents = {c: (known[3 * i + 1], known[3 * i + 2]) for i, c in enumerate(columns)}
    places = {c: [(n - 1) * p for p in probs] if n else [] for c, n in sizes.items()}
    ranks = {c: {rank for h in hs for rank in (math.floor(h), math.ceil(h))} for c, hs in places.items()}
    values = order_statistics(df, ranks, extents, buckets)

    def between(c: str, h: float) -> float:
        low, high = values[c, math.floor(h)], values[c, math.ceil(h)]
        return low if low == high else low + (h - math.floor(h)) * (high - low)

    return {c: [between(c, h) for h in hs] or [None] * len(probs) for c, hs in places.items()}


def medians_by(df: DataFrame, group: str, labels, value: str) -> dict:
    """Exact median of ``value`` for each of a small, fixed set of group
    labels, in the same passes for all groups: each label becomes its
    own masked column."""
    masked = df.select(*[F.when(F.col(group) == lab, F.col(value)).alias(f"_g{i}")
                         for i, lab in enumerate(labels)])
    qs = exact_quantiles(masked, [f"_g{i}" for i in range(len(labels))], [0.5])
    return {lab: qs[f"_g{i}"][0] for i, lab in enumerate(labels)}
