"""Incremental versions of the ingest, scoring, merge and price-index jobs.

Each job is a Structured Streaming query whose micro-batches run through
``foreachBatch``.  Progress lives in the query's checkpoint; job state lives
in versioned tables: micro-batch ``e`` reads state version ``e - 1`` and
writes version ``e`` (overwrite), and its outputs go to ``.../epoch=e``.
A restart that replays an epoch therefore rewrites the same files: nothing is
lost and nothing is applied twice.  All paths must be on shared storage.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.dates import utc_week_monday
from ..operators.cleaning import clean_features
from ..operators.features import Preparation
from ..operators.linear import LinearModel
from ..operators.updates import UPDATE_FIELDS, apply_changes, change_summary, distinct_changes, split_known
from ..session import shuffle_partitions
from ..sources import listing_files as lf

#: Stands for a batch after all others.
AFTER_LAST = 1 << 30
LATE_AFTER_MICROS = 7 * 24 * 3600 * 1_000_000
#: Whole rows that a task sorts at once.
ROWS_PER_TASK = 100_000


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Committed state versions under ``root`` (folders ``v=<epoch>``), via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, root: str, epoch: int, initial: DataFrame | None) -> DataFrame | None:
    """State as of the end of micro-batch ``epoch - 1`` (``initial`` before the first one)."""
    older = [v for v in _versions(spark, root) if v < epoch]
    return spark.read.parquet(f"{root}/v={older[-1]}") if older else initial


def write_version(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={epoch}")


def latest_version(spark: SparkSession, root: str, initial: DataFrame | None = None) -> DataFrame | None:
    return read_version(spark, root, AFTER_LAST, initial)


def epoch_output(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")


def read_epochs(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The outputs of all batches, or of those before a given one."""
    try:
        rows = spark.read.parquet(root)
    except AnalysisException:
        rows = spark.createDataFrame([], schema)
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    return rows.drop("epoch")


def start(source: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True):
    writer = source.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ----- valuation requests -----

def score_requests_stream(source: DataFrame, towns: DataFrame, prep: Preparation, model: LinearModel,
                          out: str, checkpoint: str, available_now: bool = True):
    """Append one prediction per request; the model is loaded once by the caller."""
    expr = model.prediction_from(prep.feature_exprs())

    def batch(df: DataFrame, epoch: int) -> None:
        scored = clean_features(df, towns).select("request_id", expr.alias("predicted_price"))
        epoch_output(scored, f"{out}/predictions", epoch)

    return start(source, batch, checkpoint, available_now)


# ----- agency CSV lines -----

def ingest_listing_stream(source: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Parse lines as they arrive; header lines and seen file names are kept as state.

    Lines that arrive before their file's header wait for it; finish_ingest() rejects those that still wait at the end.
    """
    def batch(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        prev = read_version(spark, f"{out}/headers", epoch, None)
        heads = df.where(F.col("line_no") == 1).select("file_name", "line_id", "line")
        if prev is not None:
            heads = prev.unionByName(heads)
        # Keep at most the two earliest header lines per name: the first copy and where it ends.
        w = Window.partitionBy("file_name").orderBy("line_id")
        kept = heads.withColumn("__r", F.row_number().over(w)).where("__r <= 2").drop("__r")
        write_version(kept, f"{out}/headers", epoch)
        kept = spark.read.parquet(f"{out}/headers/v={epoch}")
        waiting = read_version(spark, f"{out}/waiting", epoch, None)
        lines = df.where(F.col("line_no") > 1)
        lines = lines if waiting is None else waiting.unionByName(lines)
        write_version(lines.join(kept, "file_name", "left_anti"), f"{out}/waiting", epoch)
        parsed = lf.parse_body(lines, lf.copy_bounds(kept))
        parsed.write.mode("overwrite").parquet(f"{out}/parsed/epoch={epoch}")
        parsed = spark.read.parquet(f"{out}/parsed/epoch={epoch}")
        epoch_output(lf.accepted(parsed), f"{out}/listings", epoch)
        epoch_output(lf.rejected(parsed), f"{out}/quarantine", epoch)

    return start(source, batch, checkpoint, available_now)


def finish_ingest(spark: SparkSession, out: str) -> None:
    """After the last batch, quarantine the lines whose header never came, as the batch ingest does."""
    waiting = latest_version(spark, f"{out}/waiting")
    if waiting is not None:
        no_headers = lf.copy_bounds(waiting.where("line_no = 1").select("file_name", "line_id", "line"))
        epoch_output(lf.rejected(lf.parse_body(waiting, no_headers, how="left")), f"{out}/quarantine", AFTER_LAST)


# ----- change feed -----

def summary_aggs() -> list:
    """Merging two change summaries: every part is a max."""
    return [F.max(f"__{c}").alias(f"__{c}") for c in UPDATE_FIELDS] + [
        F.max("__deleted").alias("__deleted"), F.max("last_changed_at").alias("last_changed_at")]


def bucketed_listings(listings: DataFrame, path: str) -> DataFrame:
    """Store the starting table in buckets of dwelling_id, so that no micro-batch has to shuffle it to merge changes."""
    spark, n = listings.sparkSession, shuffle_partitions(listings.sparkSession)
    name = f"listings_{uuid.uuid4().hex}"
    listings.repartition(n, "dwelling_id").write.bucketBy(n, "dwelling_id").option("path", path).saveAsTable(name)
    return spark.table(name)


def apply_updates_stream(source: DataFrame, base: DataFrame, towns: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True):
    """Merge each micro-batch of changes into the listings table, by way of per-listing change state.

    The state keeps, per listing and field, the (changed_at, update_id, value)
    of the latest change: merging is a max, so redelivered and late changes
    are harmless and the order of arrival does not matter.  Changes of unknown
    listings are written once, however often they are delivered.  Every batch
    joins ``base``: for a large one, use bucketed_listings().
    """
    def batch(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        known, unknown = split_known(distinct_changes(df), base)
        written = read_epochs(spark, f"{out}/unknown_updates", "update_id long, epoch int", before=epoch)
        epoch_output(unknown.join(written, "update_id", "left_anti"), f"{out}/unknown_updates", epoch)
        summary = change_summary(known, towns)
        prev = read_version(spark, f"{out}/state", epoch, None)
        merged = summary if prev is None else prev.unionByName(summary).groupBy("dwelling_id").agg(*summary_aggs())
        write_version(merged, f"{out}/state", epoch)
        write_version(apply_changes(base, spark.read.parquet(f"{out}/state/v={epoch}")), f"{out}/listings", epoch)

    return start(source, batch, checkpoint, available_now)


def current_listings(spark: SparkSession, base: DataFrame, out: str) -> DataFrame:
    return latest_version(spark, f"{out}/listings", base.withColumn("last_changed_at", F.lit(None).cast("timestamp")))


# ----- weekly price index -----

def listed_before(rows: DataFrame) -> DataFrame:
    """For each ingested_at, the largest listed_at in microseconds of rows ingested before it (__before; null if none).

    Runs within each minute; only one row per minute passes through a single task.
    """
    minute = F.floor(F.unix_micros("ingested_at") / 60_000_000)
    moments = rows.groupBy("ingested_at").agg(F.max(F.unix_micros("listed_at")).alias("__top")).withColumn("__minute", minute)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("__minute").agg(F.max("__top").alias("__top"))
    minutes = minutes.select("__minute", F.max("__top").over(earlier.orderBy("__minute")).alias("__past"))
    within = F.max("__top").over(earlier.partitionBy("__minute").orderBy("ingested_at"))
    return moments.withColumn("__within", within).join(minutes, "__minute").select("ingested_at", F.greatest("__within", "__past").alias("__before"))


def price_index_stream(source: DataFrame, towns: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True):
    """Weekly (Monday, UTC) mean asking price per town; rows more than a week behind are dropped.

    A row is late when its listed_at is more than 7 days before the largest
    listed_at of rows ingested before it: the running maximum within the
    micro-batch plus the maximum carried in state.  Exact repeats are dropped
    against a state table of row digests.
    """
    def batch(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        # JSON cuts times down to milliseconds, which would make rows equal that aren't.
        cells = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        digest = F.sha2(F.to_json(F.struct(*cells)), 256)
        seen = read_version(spark, f"{out}/seen", epoch, None)
        n_rows = df.count() + (seen.count() if seen is not None else 0)
        n_tasks = max(shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))
        # Dealt out first: where the rows are read, dropping repeats would sort whole files in memory.
        rows = df.withColumn("__digest", digest).repartition(n_tasks, "__digest").dropDuplicates(["__digest"])
        if seen is not None:
            rows = rows.join(seen, "__digest", "left_anti")
        marks = read_version(spark, f"{out}/watermark", epoch, None)
        carried = marks.first()["max_listed"] if marks is not None else None
        before = F.greatest("__before", F.lit(carried).cast("long"))
        rows = rows.repartition(n_tasks, "ingested_at").join(listed_before(rows), "ingested_at", "left").withColumn("__before", before).cache()
        late = F.col("__before").isNotNull() & (F.unix_micros("listed_at") < F.col("__before") - LATE_AFTER_MICROS)
        epoch_output(rows.where(late).drop("__before", "__digest"), f"{out}/late", epoch)
        kept = rows.where(~late & F.col("price").isNotNull() & (F.col("price") > 0))
        kept = clean_features(kept.select("city", "listed_at", "price"), towns)
        agg = kept.groupBy("city", utc_week_monday("listed_at").alias("week_start")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"))
        prev = read_version(spark, f"{out}/windows", epoch, None)
        merged = agg if prev is None else prev.unionByName(agg).groupBy("city", "week_start").agg(
            F.sum("n").alias("n"), F.sum("s").alias("s"))
        write_version(merged, f"{out}/windows", epoch)
        new_seen = rows.select("__digest") if seen is None else seen.unionByName(rows.select("__digest"))
        write_version(new_seen, f"{out}/seen", epoch)
        mx = rows.agg(F.max(F.unix_micros("listed_at"))).first()[0]
        mark = max(x for x in (mx, carried) if x is not None) if (mx is not None or carried is not None) else None
        write_version(spark.createDataFrame([(mark,)], "max_listed bigint"), f"{out}/watermark", epoch)
        rows.unpersist()

    return start(source, batch, checkpoint, available_now)


def price_index(spark: SparkSession, out: str) -> DataFrame:
    windows = latest_version(spark, f"{out}/windows")
    if windows is None:
        return spark.createDataFrame([], "city string, week_start date, n bigint, mean_price double")
    return windows.select("city", "week_start", F.col("n").cast("bigint").alias("n"),
                          (F.col("s") / F.col("n")).alias("mean_price"))
