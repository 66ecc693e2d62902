"""Streaming jobs, each taking ``(spark, tables_dir)``.

A table of ``tables_dir`` is read as a stream of the files that make it up, whether it is a folder or a
single file, up to the end of what has arrived (``availableNow``); ``arriving`` names another folder to read.
The job returns the table its sink holds afterwards. Each call is a new run with its own checkpoint below the
output root; passing a run's ``run_id`` again, in this or a later process, resumes it from its progress record.

``files_per_batch`` limits the files of a micro-batch. Fewer files make smaller, more frequent updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.dates import valid_day, valid_time
from reviewlake.plans.ingest import stage_parsed
from reviewlake.schemas import FEED, REVIEW, STAGED
from reviewlake.sources.tables import TableStore, read_table
from reviewlake.streaming.sinks import UpsertTable, prefer_rocksdb_state, read_batches, read_table_stream, write_batch

DUMP_LINES = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
OUTLET_RATING = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("reviews", T.LongType()),
    T.StructField("mean_stars", T.DoubleType()),
])
MONTH_COUNTS = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("year", T.ShortType()),
    T.StructField("month", T.ShortType()), T.StructField("reviews", T.LongType()),
])
DAILY_REVIEWS = T.StructType([T.StructField("day", T.DateType()), T.StructField("reviews", T.LongType())])


def _run(query_builder, store: TableStore) -> None:
    query = query_builder.option("checkpointLocation", store.path("_checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()


def _reviews(spark: SparkSession, tables_dir: str, arriving: str | None, files_per_batch: int | None) -> DataFrame:
    return read_table_stream(spark, arriving or f"{tables_dir.rstrip('/')}/review.parquet", REVIEW, files_per_batch)


def stream_dedup_reviews(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         arriving: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each review_id emitted once; the seen ids live in the checkpointed state store, so a
    review delivered again later, or after a restart, is not emitted twice."""
    prefer_rocksdb_state(spark)
    store = TableStore(spark, "stream_dedup_reviews", run_id)
    unique = _reviews(spark, tables_dir, arriving, files_per_batch).dropDuplicates(["review_id"])
    _run(unique.writeStream.format("parquet").option("path", store.path("review")).outputMode("append"), store)
    return spark.read.schema(REVIEW).parquet(store.path("review"))


def stream_outlet_rating_upsert(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                                arriving: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per outlet: distinct reviews and their mean rating, upserted after every micro-batch."""
    prefer_rocksdb_state(spark)
    store = TableStore(spark, "stream_outlet_rating_upsert", run_id)
    outlets = read_table(spark, tables_dir, "business").select("business_id")
    rows = _reviews(spark, tables_dir, arriving, files_per_batch)
    reviews = rows.select("review_id", "business_id", "stars").dropDuplicates(["review_id"]).join(outlets, "business_id")
    totals = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    table = UpsertTable(spark, store.path("outlet_rating"), ["business_id"], OUTLET_RATING)
    _run(totals.writeStream.outputMode("update").foreachBatch(table.upsert), store)
    return table.read()


def stream_review_month_counts(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                               arriving: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running review counts per (lower-cased outlet state, year, month); no row is dropped as late."""
    prefer_rocksdb_state(spark)
    store = TableStore(spark, "stream_review_month_counts", run_id)
    outlets = read_table(spark, tables_dir, "business").select("business_id", F.lower("state").alias("state"))
    reviews = _reviews(spark, tables_dir, arriving, files_per_batch)
    dated = reviews.select("business_id", valid_day(F.col("date")).alias("_day")).where("_day IS NOT NULL")
    rows = dated.join(outlets, "business_id").where(F.col("state").isNotNull())
    counts = rows.groupBy(
        "state", F.year("_day").cast("smallint").alias("year"), F.month("_day").cast("smallint").alias("month")
    ).agg(F.count(F.lit(1)).alias("reviews"))
    table = UpsertTable(spark, store.path("month_counts"), ["state", "year", "month"], MONTH_COUNTS)
    _run(counts.writeStream.outputMode("update").foreachBatch(table.upsert), store)
    return table.read()


def stream_daily_reviews_watermark(spark: SparkSession, tables_dir: str, lateness: str = "30 days",
                                   run_id: str | None = None, arriving: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Reviews per calendar day; rows older than the watermark (latest time seen minus ``lateness``)
    are dropped, which bounds the state to the open days.

    Spark compares each row with the watermark of the previous micro-batch, so the limit trails
    the newest time seen by one micro-batch, and rows that arrive in one batch are never late.
    """
    prefer_rocksdb_state(spark)
    store = TableStore(spark, "stream_daily_reviews_watermark", run_id)
    # A watermark needs instants. Dates have no zone, so each is taken as UTC, whatever the session's zone is.
    time = valid_time(F.col("date"))
    instant = F.make_timestamp(F.year(time), F.month(time), F.day(time), F.hour(time), F.minute(time), F.second(time), F.lit("UTC"))
    timed = _reviews(spark, tables_dir, arriving, files_per_batch).select(instant.alias("event_time")).where("event_time IS NOT NULL")
    daily = timed.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("reviews"))
    day = F.date_from_unix_date((F.unix_seconds("window.start") / 86_400).cast("int"))
    out = daily.select(day.alias("day"), "reviews")
    table = UpsertTable(spark, store.path("daily_reviews"), ["day"], DAILY_REVIEWS)
    _run(out.writeStream.outputMode("update").foreachBatch(table.upsert), store)
    return table.read()


def late_and_daily(spark: SparkSession, tables_dir: str, delay_hours: int = 168, run_id: str | None = None,
                   arriving: str | None = None, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(late rows, reviews per day of the others) of the daily deliveries ``review_feed``.

    A row is late if its valid date lies more than ``delay_hours`` before the greatest valid date of all earlier
    deliveries. Each micro-batch records the newest date of its deliveries, so a delivery may be split over files
    and batches. Rows without a valid date are neither late nor counted.
    """
    store = TableStore(spark, "stream_late_reviews", run_id)
    newest_schema = T.StructType([T.StructField("delivery", T.StringType()), T.StructField("newest", T.TimestampNTZType())])
    feed = read_table_stream(spark, arriving or f"{tables_dir.rstrip('/')}/review_feed.parquet", FEED, files_per_batch)

    def divide(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("_time", valid_time(F.col("date"))).where("_time IS NOT NULL")
        write_batch(timed.groupBy("delivery").agg(F.max("_time").alias("newest")), store.path("newest"), batch_id)
        # One row per delivery and batch. A replayed batch may also see later ones, whose deliveries don't count.
        newest = read_batches(spark, store.path("newest"), newest_schema).groupBy("delivery").agg(F.max("newest").alias("newest"))
        earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
        limits = newest.select("delivery", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("_limit"))
        judged = timed.join(limits, "delivery")
        late = F.coalesce(F.col("_time") < F.col("_limit"), F.lit(False))
        write_batch(judged.where(late).select(*FEED.fieldNames()), store.path("late"), batch_id)
        days = judged.where(~late).groupBy(F.to_date("_time").alias("day")).agg(F.count(F.lit(1)).alias("reviews"))
        write_batch(days, store.path("daily"), batch_id)

    _run(feed.writeStream.foreachBatch(divide), store)
    daily = read_batches(spark, store.path("daily"), DAILY_REVIEWS).groupBy("day").agg(F.sum("reviews").alias("reviews"))
    return read_batches(spark, store.path("late"), FEED), daily


def stream_late_reviews_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews that arrived too late for the daily counts, kept aside for inspection."""
    return late_and_daily(spark, tables_dir)[0]


def stream_ingest_dump(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                       arriving: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Arriving dump lines split into the four staged tables plus quarantined lines, batch by batch.

    Lines arrive as Parquet files of (file, line_no, line); the checkpoint records which files were
    processed, so a restart picks up only files not yet staged.
    """
    store = TableStore(spark, "stream_ingest_dump", run_id)
    path = arriving or f"{tables_dir.rstrip('/')}/dump_lines.parquet"
    lines = read_table_stream(spark, path, DUMP_LINES, files_per_batch)

    def stage(batch: DataFrame, batch_id: int) -> None:
        def write(df: DataFrame, name: str) -> DataFrame:
            write_batch(df, store.path(name), batch_id)
            return spark.read.parquet(f"{store.path(name)}/batch={batch_id}")

        stage_parsed(batch, write)

    _run(lines.writeStream.foreachBatch(stage), store)
    schemas = dict(STAGED, broken_lines=DUMP_LINES)
    counts = [(name, read_batches(spark, store.path(name), schemas[name]).count())
              for name in ("business", "users", "tips", "review", "broken_lines")]
    return spark.createDataFrame(counts, "table string, rows bigint")
