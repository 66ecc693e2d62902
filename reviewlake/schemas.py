"""Schemas of the staged tables and the column limits of their relational targets."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUSINESS = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("categories", S),
)

USERS = _struct(
    ("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("friends", S),
    ("useful", L), ("funny", L), ("cool", L), ("fans", L), ("elite", S), ("average_stars", D),
)

TIPS = _struct(
    ("business_id", S), ("user_id", S), ("compliment_count", L), ("text", S), ("date", S),
)

REVIEW = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("date", S),
    ("text", S), ("useful", L), ("funny", L), ("cool", L),
)

#: Reviews as daily deliveries bring them.
FEED = _struct(
    ("review_id", S), ("delivery", S), ("user_id", S), ("business_id", S), ("stars", D), ("date", S),
)

STAGED = {"business": BUSINESS, "users": USERS, "tips": TIPS, "review": REVIEW}


def dump_record_fields() -> T.StructType:
    """Union of the four record kinds: every field of every kind, by name."""
    fields: dict[str, T.DataType] = {}
    for schema in STAGED.values():
        for field in schema.fields:
            fields.setdefault(field.name, field.dataType)
    return _struct(*fields.items())


LOCATION_STRUCT = _struct(
    ("location_id", L), ("city", S), ("state", S), ("postal_code", S),
)

# Declared column limits of the relational targets, in characters (VARCHAR lengths).
MAX_LENGTHS = {
    "business": {"business_id": 32, "name": 128, "address": 128, "city": 128, "state": 8, "postal_code": 8},
    "users": {"user_id": 32, "name": 128, "member_since": 32, "elite": 512},
    "tips": {"business_id": 32, "user_id": 32, "date": 32},
    "review": {"review_id": 32, "user_id": 32, "business_id": 32, "date": 32},
    "dim_business": {"name": 128},
    "dim_location": {"city": 64, "state": 8, "postal_code": 32},
    "review_fact": {"user_id": 32},
    "tips_fact": {"user_id": 32},
}

# Declared NOT NULL columns of the relational targets.
NOT_NULL = {
    "users": ["name"],
    "review": ["user_id", "business_id"],
    "dim_business": ["name"],
    "review_fact": ["user_id", "business_id", "location_id", "date_id", "stars"],
    "tips_fact": ["user_id", "business_id", "location_id", "date_id"],
}

# Column types used when creating the relational tables (JDBC full refresh).
JDBC_COLUMN_TYPES = {
    "business": "business_id VARCHAR(32), name VARCHAR(128), address VARCHAR(128), city VARCHAR(128), "
                "state VARCHAR(8), postal_code VARCHAR(8), latitude DOUBLE, longitude DOUBLE, stars DOUBLE, "
                "review_count BIGINT, categories VARCHAR(4000)",
    "dim_business": "business_id BIGINT, name VARCHAR(128), categories VARCHAR(4000)",
    "dim_location": "location_id BIGINT, city VARCHAR(64), state VARCHAR(8), postal_code VARCHAR(32)",
    "dim_date": "date_id BIGINT, day SMALLINT, month SMALLINT, year SMALLINT",
    "review_fact": "user_id VARCHAR(32), business_id BIGINT, location_id BIGINT, date_id BIGINT, stars DOUBLE",
}
