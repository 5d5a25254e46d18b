"""Streaming jobs over a folder of feed files.

Progress lives in a checkpoint folder, so a stopped query resumes from its
last committed batch. Winners per slot are kept by Spark's state store (a
streaming aggregate whose value only grows with ``_pos``), and each batch
writes all of them to a folder named after the batch id. Only the last folder
is read, so a batch costs the same however many came before. A batch that is
replayed after a failure writes the same rows again, which are folded into one.
Because the winner is the greatest ``_pos`` (not the latest arrival), arrival
order never changes the result.

Labels are checked as they arrive: an in-scope row with an unreadable one fails its batch, as it
fails a refresh, unless the rules read such years as outside the horizon. ``stream_label_check``
quarantines these rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotsync.operators.clean import blank_key
from slotsync.operators.dedup import keep_last
from slotsync.operators.reconcile import CANDIDATE_ORDER, upsert
from slotsync.plans.feed import check_quarter_labels, enrich, fail_on_unreadable_labels, family_revenue_counts, horizon_rows
from slotsync.rules import DEFAULT_RULES, Rules
from slotsync.schema import FEED_SCHEMA, PLAN_COLUMNS, PREPARED_COLUMNS
from slotsync.sources.snapshots import read_snapshot, store_schema, write_snapshot

WINNERS = "winners"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """The feed files in folder ``source`` (Parquet) as a stream; ``file_glob``
    limits which file names count as feed files."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _checked_stream(spark: SparkSession, source: str, rules: Rules, *options) -> DataFrame:
    return fail_on_unreadable_labels(feed_stream(spark, source, *options), rules)


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def run_key(*parts: object) -> str:
    """A short stable name for one input and parameter set, so a checkpoint is
    never reused for a different source."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


SEEN = "path string, modificationTime timestamp, length long, run string, seen_at timestamp"


def note_files(files: DataFrame, root: str, run: str) -> None:
    """Enters the feed files (path, modificationTime, length) that a run of the stream may have read."""
    now = dt.datetime.now(dt.timezone.utc)
    files.select("path", "modificationTime", "length", F.lit(run).alias("run"), F.lit(now).alias("seen_at")).write.mode("append").parquet(f"{root}/seen")


def run_to_resume(files: DataFrame, root: str) -> str:
    """The name of the run whose progress still holds: the last one, or a new one if a file it knew is gone or changed.

    Rows of a rewritten feed thus never mix with those of the files before. Added files change nothing."""
    spark = files.sparkSession
    spark.createDataFrame([], SEEN).write.mode("append").parquet(f"{root}/seen")
    seen = spark.read.schema(SEEN).parquet(f"{root}/seen")
    last = seen.agg(F.max_by("run", F.struct("seen_at", "run"))).first()[0]
    known = seen.filter(F.col("run") == F.lit(last)).select("path", "modificationTime", "length")
    if last is None or not known.subtract(files.select("path", "modificationTime", "length")).isEmpty():
        last = uuid.uuid4().hex
    return last


def _run(writer, available_now: bool):
    q = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def stream_label_check(spark: SparkSession, source: str, quarantine: str, checkpoint: str,
                       rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None, file_glob: str | None = None,
                       available_now: bool = True) -> DataFrame:
    """Write in-scope rows with unreadable labels to the ``quarantine`` table as
    they arrive. The file sink commits each batch once, so a restart neither
    repeats nor loses rows. Returns the quarantine table."""
    flagged = check_quarter_labels(feed_stream(spark, source, max_files_per_trigger, file_glob), rules)
    writer = (flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    _run(writer.option("path", quarantine), available_now)
    return spark.read.schema(flagged.schema).parquet(quarantine)


def _winner_stream(stream: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """Per slot, the row with the greatest ``order`` seen so far (state store)."""
    row = F.struct(*[F.col(c) for c in columns])
    key = F.struct(*[F.col(c) for c in order])
    return stream.groupBy("slot_id").agg(F.max_by(row, key).alias("w")).select("slot_id", "w.*")


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("append").parquet(f"{folder}/batch_id={batch_id}")


def _winners(spark: SparkSession, folder: str, schema, order: list[str]) -> DataFrame:
    """The winners as of the last batch."""
    rows = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    last = rows.agg(F.max("batch_id")).first()[0]
    return keep_last(rows.filter(F.col("batch_id") == F.lit(last)).drop("batch_id"), "slot_id", order)


def stream_revenue_slot_counts(spark: SparkSession, source: str, as_of: dt.date | str, state: str,
                               rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None, file_glob: str | None = None,
                               available_now: bool = True) -> DataFrame:
    """Per-family counts of horizon slots and revenue slots, kept current as the
    feed arrives. ``state`` holds the checkpoint and the winners."""
    rows = horizon_rows(_checked_stream(spark, source, rules, max_files_per_trigger, file_glob), as_of, rules, check=False)
    rows = rows.select(blank_key("slot_id").alias("slot_id"), "_pos", "product_family", "revenue")
    winners = _winner_stream(rows, ["_pos", "product_family", "revenue"], ["_pos"])
    folder = f"{state}/{WINNERS}"
    _write_batch(spark.createDataFrame([], winners.schema), folder, -1)
    writer = (winners.writeStream.outputMode("complete").option("checkpointLocation", f"{state}/checkpoint")
              .foreachBatch(lambda df, batch_id: _write_batch(df, folder, batch_id)))
    _run(writer, available_now)
    return family_revenue_counts(_winners(spark, folder, _with_batch_id(winners.schema), ["_pos"]))


def stream_feed_into_plan(spark: SparkSession, source: str, shortcuts: DataFrame, workdays: DataFrame,
                          plan: DataFrame, as_of: dt.date | str, state: str, root: str,
                          rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None, file_glob: str | None = None,
                          available_now: bool = True) -> DataFrame:
    """Keep the schedule reconciled while the feed arrives: after each batch the
    schedule is merged with the winners so far and published as the snapshot
    of ``as_of``. Returns the last published schedule."""
    rows = horizon_rows(_checked_stream(spark, source, rules, max_files_per_trigger, file_glob), as_of, rules, check=False)
    candidates = enrich(rows, shortcuts, workdays).select(*PREPARED_COLUMNS)
    order = list(CANDIDATE_ORDER)
    winners = _winner_stream(candidates, [c for c in PREPARED_COLUMNS if c != "slot_id"], order)
    folder = f"{state}/{WINNERS}"
    _write_batch(spark.createDataFrame([], winners.schema), folder, -1)
    schema = _with_batch_id(winners.schema)

    def publish(df: DataFrame, batch_id: int) -> None:
        _write_batch(df, folder, batch_id)
        merged = upsert(plan, _winners(spark, folder, schema, order).select(*PREPARED_COLUMNS))
        write_snapshot(merged, root, as_of)

    writer = (winners.writeStream.outputMode("complete").option("checkpointLocation", f"{state}/checkpoint")
              .foreachBatch(publish))
    _run(writer, available_now)
    if available_now:
        publish_all = upsert(plan, _winners(spark, folder, schema, order).select(*PREPARED_COLUMNS))
        write_snapshot(publish_all, root, as_of)
    return read_snapshot(spark, root, as_of, store_schema()).select("_pos", *PLAN_COLUMNS)
