"""Lines that many documents share, such as menus, licences and footers, found batch by batch and removed.

How often each line occurs is kept in levelled runs: every batch of documents adds one table of (line, documents),
sorted by line, at level 0. As soon as a level holds ``fan_in`` runs they are merged into one run of the next
level, so a line is rewritten only a few times however many batches follow. Lines that have reached
``min_docs`` documents are settled: they move to a run of their own, and later batches are merge-anti-joined
with it, so that common lines cost nothing more. A stopped run goes on from its folder.

Lines are compared without the spaces, tabs and line ends around them and with A-Z in lower case, by 128-bit
hashes. Blank lines are never removed. A document without text is one blank line.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.shared import new_folder, written
from reviewlake.sources.tables import complete_batches

_SPACE = b" \t\n\v\f\r"
_LINES = "row_a long, row_b long, line binary, places array<int>"
_RUN = "line binary, docs long, settled boolean"
_STEP = "level int, name string"
_PLACES = "dropped places"


def _row_key() -> list:
    """Two hashes that tell documents with different ids or texts apart; equal rows share their lines."""
    return [F.xxhash64("doc_id", "text").alias("row_a"), F.xxhash64("text", "doc_id").alias("row_b")]


def document_lines(docs: DataFrame) -> DataFrame:
    """(row_a, row_b, line, places) for each distinct line of each document that isn't blank."""

    def hashed(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import xxhash

        for batch in batches:
            rows_a, rows_b, lines, places = [], [], [], []
            for a, b, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate((text or "").encode().lower().split(b"\n")):
                    if key := line.strip(_SPACE):
                        found.setdefault(xxhash.xxh3_128_digest(key), []).append(place)
                rows_a += [a] * len(found)
                rows_b += [b] * len(found)
                lines += found.keys()
                places += found.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows_a, pa.int64()), pa.array(rows_b, pa.int64()), pa.array(lines, pa.binary()),
                 pa.array(places, pa.list_(pa.int32()))], ["row_a", "row_b", "line", "places"])

    return docs.select(*_row_key(), "text").mapInArrow(hashed, _LINES)


class LineRuns:
    """Sorted runs of line counts in ``folder``: one per added batch until a full level is merged.

    Each step ends by naming the runs that count from then on, so a stopped step leaves the ones before it valid.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 10, fan_in: int = 4):
        self.spark, self.folder, self.min_docs, self.fan_in = spark, folder.rstrip("/"), min_docs, fan_in
        steps = complete_batches(spark, f"{self.folder}/steps")
        self._step = max(steps, default=0)
        last = spark.read.schema(_STEP).parquet(f"{self.folder}/steps/batch={self._step}").collect() if steps else []
        self._runs = [(r["level"], r["name"]) for r in last if r["level"] is not None]
        self._added = {r["name"] for r in last if r["level"] is None}

    def _counts(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], _RUN)
        stored = self.spark.read.schema(_RUN).option("basePath", f"{self.folder}/runs")
        return stored.parquet(*(f"{self.folder}/runs/run={name}" for name in runs)).select("line", "docs", "settled")

    def _write(self, counts: DataFrame) -> str:
        name = uuid.uuid4().hex
        split = counts.withColumn("settled", F.col("docs") >= self.min_docs).sortWithinPartitions("settled", "line")
        split.write.partitionBy("settled").parquet(f"{self.folder}/runs/run={name}")
        return name

    def _total(self, runs: list[str]) -> DataFrame:
        return self._counts(runs).groupBy("line").agg(F.sum("docs").alias("docs"))

    def add(self, lines: DataFrame, batch: str) -> None:
        """Count the lines of a new batch, as ``document_lines`` gives them. A batch added before is skipped."""
        if batch in self._added:
            return
        settled = self._counts([name for _, name in self._runs]).where("settled").select("line")
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        runs = [*self._runs, (0, self._write(counts.join(settled.hint("merge"), "line", "left_anti")))]
        level = 0
        while len(full := [name for at, name in runs if at == level]) >= self.fan_in:
            runs = [run for run in runs if run[0] != level] + [(level + 1, self._write(self._total(full)))]
            level += 1
        self._runs, self._added, self._step = runs, self._added | {batch}, self._step + 1
        state = [*runs, *((None, name) for name in sorted(self._added))]
        self.spark.createDataFrame(state, _STEP).coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/steps/batch={self._step}")

    def common_lines(self) -> DataFrame:
        """Hashes of the lines that occur in at least ``min_docs`` documents of all batches."""
        return self._total([name for _, name in self._runs]).where(F.col("docs") >= self.min_docs).select("line")


def without_lines(docs: DataFrame, lines: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` with the ``common`` ones of their ``lines`` removed from ``text``, and two more columns.

    n_lines counts a text's lines before, n_dropped the removed ones; columns of these names are replaced. Only
    places of lines are joined to documents, and a line that stands in very many is split over tasks by Spark's
    handling of skewed joins.
    """
    places = lines.join(common, "line", "left_semi").groupBy("row_a", "row_b").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    plain = docs.drop("n_lines", "n_dropped")
    keyed = plain.select(F.struct(*(plain[f"`{c}`"] for c in plain.columns)).alias("doc"), *_row_key())
    joined = keyed.join(places, ["row_a", "row_b"], "left").select("doc.*", F.col("places").alias(_PLACES))
    out = T.StructType([*plain.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    at = plain.columns.index("text")

    def shortened(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column(at).to_pylist(), batch.columns[-1].to_pylist(), strict=True):
                parts = (text or "").split("\n")
                gone = set(dropped or ())
                texts.append("\n".join(p for k, p in enumerate(parts) if k not in gone) if gone else text or "")
                n_lines.append(len(parts))
                n_dropped.append(len(gone))
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], out.names)

    return joined.mapInArrow(shortened, out)


def without_common_lines(batches: list[DataFrame], min_docs: int = 10) -> DataFrame:
    """All documents of ``batches`` without the lines that at least ``min_docs`` of them hold.

    See ``without_lines`` for the columns. Rows are documents of their own even if they repeat a doc_id; a null
    text becomes an empty one, and empty tables stay empty.
    """
    spark = batches[0].sparkSession
    folder = new_folder(spark, "line-runs")
    runs = LineRuns(spark, folder, min_docs)
    for k, docs in enumerate(batches):
        document_lines(docs).write.parquet(f"{folder}/lines/{k}")
        runs.add(spark.read.schema(_LINES).parquet(f"{folder}/lines/{k}"), str(k))
    lines = spark.read.schema(_LINES).parquet(*(f"{folder}/lines/{k}" for k in range(len(batches))))
    common = written(runs.common_lines(), "common-lines")
    return without_lines(reduce(DataFrame.unionByName, batches), lines, common)
