"""Which fields the records of a delivery carry, and in which JSON types they are written."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.dump import kind_test

KIND_NAMES = {"business": "business", "users": "user", "tips": "tip", "review": "review"}
TYPE_NAMES = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def written_types(line: str) -> dict[str, str]:
    """Type of each top-level field as the object writes it: 4 is an integer, 4.0 and 4e0 are decimals."""
    # Numbers stay unread: their kind is all that counts, and they may be too long for any type.
    numbers = {"parse_int": lambda _: int, "parse_float": lambda _: float}
    names = {int: "integer", float: "decimal"}
    return {field: names[value] if isinstance(value, type) else TYPE_NAMES[type(value)]
            for field, value in json.loads(line, strict=False, **numbers).items()}


def field_profile(parsed: DataFrame) -> DataFrame:
    """(kind, field, type, records) over the lines that are one object; ``parsed`` comes from ``parse_lines``.

    Spark's own types lose how a number was written, so lines are read in Python, and counted there per batch.
    """
    kinds = F.array_compact(F.array(*(F.when(kind_test(k), name) for k, name in KIND_NAMES.items())))
    rows = parsed.where("is_object").select(F.when(F.size(kinds) > 0, kinds).otherwise(F.array(F.lit("none"))).alias("kinds"), "line")

    def counted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = Counter((kind, *field) for kinds, line in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                            for field in written_types(line).items() for kind in kinds)
            columns = list(zip(*((*key, n) for key, n in found.items()), strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64())], ["kind", "field", "type", "records"])

    counts = rows.mapInArrow(counted, "kind string, field string, type string, records long")
    return counts.groupBy("kind", "field", "type").agg(F.sum("records").alias("records"))
