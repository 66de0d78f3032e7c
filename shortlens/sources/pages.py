"""Landed API response pages: declared payload schemas and parsing.

A page table holds one row per landed response with its JSON payload as text.
Delivery is at least once, so a page can be landed more than once; copies
share ``page_seq`` and are identical.  Parsing uses declared schemas that list
only the fields the jobs read; a payload that is not a JSON object (cut off or
otherwise invalid) reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_payload"

_S = T.StringType()

SEARCH_ITEM = T.StructType([
    T.StructField("id", T.StructType([
        T.StructField("kind", _S),
        # Kept with its JSON type: only a text names a video.
        T.StructField("videoId", T.VariantType()),
        T.StructField("channelId", _S),
    ])),
    T.StructField("snippet", T.StructType([
        T.StructField("publishedAt", _S),
        T.StructField("channelId", _S),
        T.StructField("title", _S),
        T.StructField("description", _S),
        T.StructField("channelTitle", _S),
    ])),
])

STATS_ITEM = T.StructType([
    T.StructField("id", _S),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", _S),
        T.StructField("likeCount", _S),
        T.StructField("favoriteCount", _S),
        T.StructField("commentCount", _S),
    ])),
])

COMMENT_ITEM = T.StructType([
    T.StructField("id", _S),
    T.StructField("snippet", T.StructType([
        T.StructField("videoId", _S),
        T.StructField("topLevelComment", T.StructType([
            T.StructField("snippet", T.StructType([
                T.StructField("textDisplay", _S),
            ])),
        ])),
    ])),
])


def _envelope(item: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("nextPageToken", _S),
        T.StructField("items", T.ArrayType(item)),
        T.StructField("error", _S),
        T.StructField(CORRUPT, _S),
    ])


SEARCH_PAYLOAD = _envelope(SEARCH_ITEM)
STATS_PAYLOAD = _envelope(STATS_ITEM)
COMMENT_PAYLOAD = _envelope(COMMENT_ITEM)

PAYLOADS = {"search": SEARCH_PAYLOAD, "stats": STATS_PAYLOAD, "comment": COMMENT_PAYLOAD}


def parse_payload(payload, schema: T.StructType) -> Column:
    """Parse a JSON payload; null when the text is not exactly one JSON object.

    A field of an unexpected type reads as null and leaves the rest of the
    page as it is; of a repeated key the last value counts."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.when(is_json_object(c), F.from_json(c, schema, STRICT))


STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def is_json_object(c: Column) -> Column:
    """Whether a text is exactly one JSON object, whose keys may repeat."""
    # Read without any field, the object has no value of a wrong type, so only
    # damage marks it as corrupt.
    damage = F.from_json(c, T.StructType([T.StructField(CORRUPT, _S)]), STRICT)[CORRUPT]
    # The parser stops after the first value.  Text behind it cannot make one
    # element of the first array and two of the second.
    alone = ((F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
             & (F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2))
    return F.coalesce(c.rlike(r"^\s*\{") & damage.isNull() & alone, F.lit(False))


def is_text(value: Column) -> Column:
    """Whether a JSON value is a text; false for null and absent ones."""
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def is_object(parsed: Column) -> Column:
    return parsed.isNotNull()


def one_copy_per_page(pages: DataFrame) -> DataFrame:
    """Keep one copy of each landed page.  Copies are identical, so any copy
    will do; the aggregation combines copies map-side before the shuffle.
    Jobs read the fields they need first, so that no payload is shuffled."""
    return pages.dropDuplicates(["page_seq"])


def base10_count(text: Column) -> Column:
    """A decimal-string counter as BIGINT: absent gives 0, a present value that
    is not a base-10 integer (or does not fit) gives null."""
    return (F.when(text.isNull(), F.lit(0).cast("long"))
            .when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long")))
