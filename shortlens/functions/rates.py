"""Engagement rates and the like-rate segment.

The segment carries a duration name in published tables, but it buckets the
like rate; the name is kept so those tables line up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Like-rate segment labels: below 0.01 short, 0.01 to 0.05 inclusive medium,
# otherwise long.
SHORT = "短时长"
MEDIUM = "中时长"
LONG = "长时长"
SEGMENT_LOW = 0.01
SEGMENT_HIGH = 0.05


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """Double division that gives null instead of failing on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def like_rate(likes="likes", views="views") -> Column:
    return ratio(likes, views)


def comment_rate(comments_count="comments_count", views="views") -> Column:
    return ratio(comments_count, views)


def like_rate_segment(rate) -> Column:
    r = _col(rate)
    return (F.when(r < SEGMENT_LOW, F.lit(SHORT))
            .when(r <= SEGMENT_HIGH, F.lit(MEDIUM))
            .otherwise(F.lit(LONG)))
