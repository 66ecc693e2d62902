"""The raw delivery: JSON lines mixing outlets, users, tips and reviews.

No field names a record's kind, so kinds are told apart by which fields are
null, exactly as the staged tables are filled:

* business - business_id and name, no user_id;
* user     - user_id, no business_id;
* tip      - user_id and business_id, no review_id;
* review   - review_id (nothing else is tested).

A record of two kinds goes to both. A line counts only when its whole text is
one JSON object; other lines (truncated, empty, arrays, scalars, an object
followed by more text) are quarantined, and valid objects of no kind are
reported rather than dropped silently. Fields are read by name with the staged
tables' types; absent fields are null and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.session import ensure_checkpoint_dir
from reviewlake.schemas import BUSINESS, REVIEW, TIPS, USERS, dump_record_fields

KIND_COLUMNS = {
    "business": [f.name for f in BUSINESS.fields],
    "users": [f.name for f in USERS.fields],
    "tips": [f.name for f in TIPS.fields],
    "review": [f.name for f in REVIEW.fields],
}


#: JSON as its standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_object(line: Column) -> Column:
    """True when the whole text is exactly one JSON object.

    Spark's JSON reader stops after the first complete value. So the text must also read as an
    object when it stands as the only item of an array and as the value of a field: text before
    or after the object breaks one of them.
    """
    fields = "map<string,string>"
    return (
        F.from_json(line, fields, STRICT).isNotNull()
        & F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<{fields}>", STRICT).isNotNull()
        & F.from_json(F.concat(F.lit('{"a":'), line, F.lit("}")), f"map<string,{fields}>", STRICT).isNotNull()
    )


def _typed(value: Column, kind: T.DataType) -> Column:
    """A field's text as its declared type; numbers may be given as text, and whole ones as 3.0."""
    if kind == T.StringType():
        return value
    number = value.try_cast("double")
    if kind == T.DoubleType():
        return number
    return F.coalesce(value.try_cast("long"), F.when(number == F.floor(number), number.try_cast("long")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, line) -> the same plus ``is_object`` and the decoded ``rec`` struct.

    ``rec`` is null for lines that aren't one object.
    """
    fields = dump_record_fields().fields
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    decoded = lines.select(
        "file", "line_no", "line", F.coalesce(is_single_object(F.col("line")), F.lit(False)).alias("is_object"),
        F.from_json("line", texts, STRICT).alias("_texts"))
    record = F.struct(*(_typed(F.col("_texts")[f.name], f.dataType).alias(f.name) for f in fields))
    return decoded.select("file", "line_no", "line", "is_object", F.when(F.col("is_object"), record).alias("rec"))


def kind_test(kind: str) -> Column:
    r = F.col("rec")
    has = {c: r[c].isNotNull() for c in ("business_id", "name", "user_id", "review_id")}
    tests = {
        "business": has["business_id"] & has["name"] & ~has["user_id"],
        "users": has["user_id"] & ~has["business_id"],
        "tips": has["user_id"] & has["business_id"] & ~has["review_id"],
        "review": has["review_id"],
    }
    return F.col("is_object") & tests[kind]


def extract(parsed: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind, with that staged table's columns."""
    return parsed.where(kind_test(kind)).select(*[F.col("rec")[c].alias(c) for c in KIND_COLUMNS[kind]])


def broken_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_object")).select("file", "line_no", "line")


def unmatched_records(parsed: DataFrame) -> DataFrame:
    any_kind = kind_test("business") | kind_test("users") | kind_test("tips") | kind_test("review")
    return parsed.where(F.col("is_object") & ~any_kind).select("file", "line_no", "line")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered JSON-lines files as (file, line_no, line) without decoding them.

    Files are read in splits, as any text source, so one large file is still
    read by many tasks. ``line_no`` counts lines from 1 within each file: a line's
    position inside its split plus the line counts of the file's earlier splits
    (one small row per split).
    """
    ensure_checkpoint_dir(spark)
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    ).checkpoint()
    splits = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = raw.join(offsets, ["file", "_block"])
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    return numbered.select("file", line_no.alias("line_no"), "line")
