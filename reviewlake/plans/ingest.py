"""Ingest: split the delivered dump into the four staged tables, and upsert a
delivery into tables staged earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.dump import KIND_COLUMNS, broken_lines, extract, kind_test, parse_lines

STAGED_OUTPUTS = ("business", "users", "tips", "review")


def split_dump(lines: DataFrame) -> dict[str, DataFrame]:
    """The four staged tables and the quarantined lines of one delivery."""
    return split_parsed(parse_lines(lines))


def split_parsed(parsed: DataFrame) -> dict[str, DataFrame]:
    out = {kind: extract(parsed, kind) for kind in STAGED_OUTPUTS}
    out["broken_lines"] = broken_lines(parsed)
    return out


def _store_parsed(lines: DataFrame, write) -> DataFrame:
    """The decoded rows of a delivery as a stored table, with the raw text of quarantined lines only."""
    return write(parse_lines(lines).withColumn("line", F.when(~F.col("is_object"), F.col("line"))), "parsed_lines")


def stage_parsed(lines: DataFrame, write) -> dict[str, DataFrame]:
    """Write the five outputs of a delivery with ``write(df, name)``, which returns the stored table.

    The delivery is parsed once: its decoded rows are written as a table of their own first.
    """
    return {name: write(df, name) for name, df in split_parsed(_store_parsed(lines, write)).items()}


#: Tables of which a delivery replaces rows, with their keys. Tips have none, so theirs are added.
MERGE_KEYS = {"business": "business_id", "users": "user_id", "review": "review_id"}


def merge_delivery(staged: dict[str, DataFrame], lines: DataFrame, write) -> dict[str, DataFrame]:
    """Write the four ``staged`` tables as they are after a delivery, and the lines set aside from it.

    ``write`` is as in ``stage_parsed``. The staged tables stay as they were, so the same delivery merged again
    gives the same tables.
    """
    parsed = _store_parsed(lines, write)
    write(broken_lines(parsed), "broken_lines")
    merged = {kind: upsert_from_dump(staged[kind], parsed, kind, key) for kind, key in MERGE_KEYS.items()}
    merged["tips"] = staged["tips"].select(*KIND_COLUMNS["tips"]).unionByName(extract(parsed, "tips"))
    return {name: write(df, name) for name, df in merged.items()}


def upsert_from_dump(staged: DataFrame, parsed: DataFrame, kind: str, key: str) -> DataFrame:
    """One current row per ``key``: the dump record with the greatest (file, line_no) when the
    dump has the key, else the staged row.

    The winner is picked among the dump's rows and among the few staged rows that share a key.
    All other staged rows are only tested for a newer version, by hash, and never sorted. Both steps
    read the same rows, those with a key, so Spark sends these whole rows only once.
    """
    columns = KIND_COLUMNS[kind]
    row = F.struct(*columns).alias("_row")
    delivered = parsed.where(kind_test(kind)).select("rec.*", "file", "line_no")
    newest = delivered.groupBy(key).agg(F.max_by(row, F.struct("file", "line_no")).alias("_row"))
    repeated = staged.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    keyed = staged.select(*columns).where(F.col(key).isNotNull())
    copies = keyed.join(repeated.hint("shuffle_hash"), key, "left_semi").join(newest.select(key), key, "left_anti")
    one_copy = copies.groupBy(key).agg(F.min(row).alias("_row"))
    settled = newest.select(key).unionByName(repeated)
    rest = keyed.join(settled.hint("shuffle_hash"), key, "left_anti").select(*columns).unionByName(
        staged.select(*columns).where(F.col(key).isNull()))
    return rest.unionByName(newest.unionByName(one_copy).select("_row.*"))
