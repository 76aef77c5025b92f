"""Streaming jobs: cleaning with copy counts, per-ZIP listing means, raw line counts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hearth import defaults
from hearth.functions import to_int
from hearth.operators import cleaning
from hearth.plans.national import LISTING_MEAN_COLUMNS
from hearth.schemas import INCOME_COLUMNS, INCOME_LINES, LISTING_COLUMNS, LISTING_LINES, LISTING_TABLE
from hearth.sources import listing_rows


@dataclass(frozen=True)
class StreamLocation:
    """Folders of one streaming job: checkpoints, cleaned lines and results."""

    root: str

    def folder(self, name: str) -> str:
        """One of the job's folders."""
        return f"{self.root.rstrip('/')}/{name}"


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "10 seconds"}


# Batches folded into a stored table: the folders each wrote, and the table partitions it replaced.
_FOLDED = "batch_id long, run string, partitions array<string>"


def _folded(spark: SparkSession, location: StreamLocation) -> DataFrame:
    """The record of finished batches; empty before the first."""
    return _read_if_there(spark, location.folder("folded"), T.StructType.fromDDL(_FOLDED))


def _read_if_there(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _counted(spark: SparkSession, location: StreamLocation, columns: list[str], part: str, only: list[str] | None = None) -> DataFrame:
    """The stored table: projected text with its copies, from the latest folder of every partition (or of those named)."""
    schema = T.StructType([*[T.StructField(c, T.StringType()) for c in columns], T.StructField("dup_count", T.LongType()),
                           T.StructField(part, T.IntegerType())])
    parts = _folded(spark, location).select("batch_id", "run", F.explode("partitions").alias("partition"))
    if only is not None:
        parts = parts.where(F.col("partition").isin(only))
    latest = parts.groupBy("partition").agg(F.max_by("run", "batch_id").alias("run")).collect()
    table = location.folder("table")
    if not latest:
        return spark.createDataFrame([], schema)
    folders = [f"{table}/version={r['run']}/{r['partition']}" for r in latest]
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.names)


def _start_table(lines: DataFrame, location: StreamLocation, columns: list[str], part: str, available_now: bool) -> StreamingQuery:
    """Fold every batch of sorted lines into a stored table of counted projections.

    ``part`` is the whole number the table is partitioned by.  A batch counts its own kept
    lines, adds them to the partitions they fall in and writes those anew; the others
    stay.  Dropped lines go to a folder of the batch.  The batch then enters the record,
    which readers follow: what a stopped batch left behind is never read, and one that is
    in the record already changes nothing when it runs again.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _folded(spark, location).where(F.col("batch_id") >= batch_id).isEmpty():
            return
        run = f"{batch_id:09d}-{uuid.uuid4().hex}"
        batch = batch.persist()
        try:
            new = batch.where("kept").groupBy(part, *columns).agg(F.count("*").alias("dup_count"))
            values = [r[0] for r in batch.where("kept").select(part).distinct().collect()]
            names = [f"{part}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values]
            if names:
                both = _counted(spark, location, columns, part, names).unionByName(new)
                table = both.groupBy(part, *columns).agg(F.sum("dup_count").alias("dup_count"))
                table.hint("rebalance", part).write.partitionBy(part).parquet(location.folder(f"table/version={run}"))
            batch.where("NOT kept").drop("kept", *columns).write.parquet(location.folder(f"rejects/run={run}"))
            spark.createDataFrame([(batch_id, run, names)], _FOLDED).coalesce(1).write.mode("append").parquet(location.folder("folded"))
        finally:
            batch.unpersist()

    return (
        lines.writeStream.option("checkpointLocation", location.folder("checkpoints/lines"))
        .foreachBatch(fold).trigger(**_trigger(available_now)).start()
    )


def _rejects(spark: SparkSession, location: StreamLocation, schema: T.StructType) -> DataFrame:
    """Lines dropped by the batches on record."""
    dropped = _read_if_there(spark, location.folder("rejects"), T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
    return dropped.join(_folded(spark, location).select("run"), "run", "left_semi").select(*schema.names)


def _start_result(result: DataFrame, location: StreamLocation, available_now: bool) -> StreamingQuery:
    """Write a small running aggregate whole after every batch, each time to a folder of its own.

    A folder counts once its name is on the list of results, which is written last;
    what a stopped batch leaves behind is never read.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = location.folder(f"results/{batch_id:09d}-{uuid.uuid4().hex}")
        batch.write.parquet(folder)
        done = batch.sparkSession.createDataFrame([(batch_id, folder)], _RESULTS)
        done.coalesce(1).write.mode("append").parquet(location.folder("finished"))

    return (
        result.writeStream.outputMode("complete").option("checkpointLocation", location.folder("checkpoints/result"))
        .foreachBatch(publish).trigger(**_trigger(available_now)).start()
    )


_RESULTS = "batch_id long, folder string"


def _latest_result(spark: SparkSession, location: StreamLocation, schema: T.StructType) -> DataFrame:
    """The result of the last finished batch; empty before the first."""
    finished = _read_if_there(spark, location.folder("finished"), T.StructType.fromDDL(_RESULTS))
    last = finished.orderBy(F.desc("batch_id"), "folder").first()
    return spark.read.schema(schema).parquet(last["folder"]) if last else spark.createDataFrame([], schema)


ZIP_MEANS_SCHEMA = T.StructType(
    [T.StructField("zipcode", T.StringType())] + [T.StructField(n, T.DoubleType()) for n in LISTING_MEAN_COLUMNS])
LINE_COUNTS_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("lines", T.LongType())])


def start_clean_income(spark: SparkSession, source: str, location: StreamLocation,
                       available_now: bool = False) -> StreamingQuery:
    """Start cleaning income lines (``value``, ``tax_year``) as files land under ``source``."""
    raw = spark.readStream.schema(INCOME_LINES).parquet(source)
    return _start_table(cleaning.sorted_income_lines(raw), location, INCOME_COLUMNS, "tax_year", available_now)


def current_clean_income(spark: SparkSession, location: StreamLocation) -> DataFrame:
    """The cleaned income table over every line processed so far (equal to ``clean_income`` over them).

    The table is stored with its counts, so nothing is counted here; a filter on the tax
    year reads only that year's files.
    """
    return cleaning.type_income(_counted(spark, location, INCOME_COLUMNS, "tax_year"))


def stream_clean_income(spark: SparkSession, source: str, location: StreamLocation) -> DataFrame:
    """Process every income file landed so far (resuming from saved progress); the current table."""
    start_clean_income(spark, source, location, available_now=True).awaitTermination()
    return current_clean_income(spark, location)


def income_stream_rejects(spark: SparkSession, location: StreamLocation) -> DataFrame:
    """Every raw income line the stream dropped so far, with its tax year and reason."""
    return _rejects(spark, location, T.StructType.fromDDL("value string, tax_year int, reason string"))


def start_clean_listings(spark: SparkSession, source: str, location: StreamLocation,
                         start: str = defaults.LISTING_START, end: str = defaults.LISTING_END,
                         available_now: bool = False) -> StreamingQuery:
    """Start cleaning listing lines (``value``) as files land under ``source``."""
    raw = spark.readStream.schema(LISTING_LINES).parquet(source)
    lines = cleaning.sorted_listing_lines(raw, start, end).withColumn("month", to_int(F.col("date_col")))
    return _start_table(lines, location, LISTING_COLUMNS, "month", available_now)


def current_clean_listings(spark: SparkSession, location: StreamLocation) -> DataFrame:
    """The cleaned listing table over every line processed so far, stored by month with its counts."""
    return cleaning.type_listings(_counted(spark, location, LISTING_COLUMNS, "month"))


def stream_clean_listings(spark: SparkSession, source: str, location: StreamLocation,
                          start: str = defaults.LISTING_START, end: str = defaults.LISTING_END) -> DataFrame:
    """Process every listing file landed so far (resuming from saved progress); the current table."""
    start_clean_listings(spark, source, location, start, end, available_now=True).awaitTermination()
    return current_clean_listings(spark, location)


def listing_stream_rejects(spark: SparkSession, location: StreamLocation) -> DataFrame:
    """Every raw listing line the stream dropped so far, with its reason."""
    return _rejects(spark, location, T.StructType.fromDDL("value string, reason string"))


def start_zip_listing_means(spark: SparkSession, source: str, location: StreamLocation,
                            year: int = defaults.YEAR, available_now: bool = False) -> StreamingQuery:
    """Start keeping per-ZIP means of four listing measures over ``year`` as listing rows stream in."""
    rows = listing_rows(spark.readStream.schema(LISTING_TABLE).parquet(source), year)
    means = rows.groupBy("zipcode").agg(*[F.avg(src).alias(name) for name, src in LISTING_MEAN_COLUMNS.items()])
    return _start_result(means, location, available_now)


def current_zip_listing_means(spark: SparkSession, location: StreamLocation) -> DataFrame:
    """Per-ZIP listing means over every row processed so far."""
    return _latest_result(spark, location, ZIP_MEANS_SCHEMA)


def stream_zip_listing_means(spark: SparkSession, source: str, location: StreamLocation,
                             year: int = defaults.YEAR) -> DataFrame:
    """Process every listing file landed so far; the current per-ZIP means."""
    start_zip_listing_means(spark, source, location, year, available_now=True).awaitTermination()
    return current_zip_listing_means(spark, location)


def start_record_count_audit(spark: SparkSession, income_source: str, listing_source: str,
                             location: StreamLocation, available_now: bool = False) -> StreamingQuery:
    """Start counting raw lines received per dataset."""
    income = spark.readStream.schema(INCOME_LINES).parquet(income_source).select(F.lit("income_raw").alias("dataset"))
    listings = spark.readStream.schema(LISTING_LINES).parquet(listing_source).select(
        F.lit("listings_raw").alias("dataset"))
    counts = income.unionByName(listings).groupBy("dataset").agg(F.count(F.lit(1)).alias("lines"))
    return _start_result(counts, location, available_now)


def current_record_count_audit(spark: SparkSession, location: StreamLocation) -> DataFrame:
    """Lines received per dataset so far; 0 for a dataset with no lines yet."""
    current = _latest_result(spark, location, LINE_COUNTS_SCHEMA)
    names = spark.createDataFrame([("income_raw",), ("listings_raw",)], "dataset string")
    return names.join(current, "dataset", "left").select(
        "dataset", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))


def stream_record_count_audit(spark: SparkSession, income_source: str, listing_source: str,
                              location: StreamLocation) -> DataFrame:
    """Process every raw file landed so far; the running line counts."""
    start_record_count_audit(spark, income_source, listing_source, location, available_now=True).awaitTermination()
    return current_record_count_audit(spark, location)
