"""Structured Streaming jobs over arriving claim lines and claim files.

Every job reads with a declared schema, checkpoints its progress, and writes
so that replaying a micro-batch after a restart gives the same output:

* stateless and append-only outputs use the file sink, whose log makes
  every batch land exactly once;
* ``foreachBatch`` sinks write the batch into a partition keyed by the
  batch id (or by source file) with dynamic partition overwrite, so a
  replayed batch replaces what it wrote before instead of adding to it;
* running aggregates merge each batch into the totals published before and
  publish the result, named after the batch, as a new version.

Running totals are ordinary tables, merged by one shuffle a trigger. The state
of first arrivals grows with the lines seen so far, so it lives in RocksDB on
the executors' disks, with bounded memory, and not in their heap.

The incremental refresh of the feature store is in
:mod:`claimsight.streaming.refresh`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimsight.operators import dedup as D
from claimsight.plans import ingest as I
from claimsight.schema import TYPED_CLAIM_SCHEMA
from claimsight.session import materialize, new_version, publish_table, publish_version
from claimsight.sources.claims import claim_text_schema, read_if_exists

CLAIM_LINE_SCHEMA = T.StructType(
    TYPED_CLAIM_SCHEMA.fields
    + [
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("source_batch", T.StringType(), True),
    ]
)

MICROS_PER_DAY = 86_400_000_000

_STATE = "spark.sql.streaming.stateStore."
STATE_CONF = {
    _STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STATE + "rocksdb.changelogCheckpointing.enabled": "true",
    _STATE + "rocksdb.boundedMemoryUsage": "true",
}


def read_claim_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed claim lines arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(CLAIM_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_claim_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                           named_by_folder: bool = False) -> DataFrame:
    """Claim CSV files arriving under ``path``: header, declared all-text schema, file name attached.

    With ``named_by_folder``, a delivery is a folder ``source_file=<name>``
    and takes its name from it.
    """
    reader = (
        spark.readStream.schema(claim_text_schema(["remarks"] + ["source_file"] * named_by_folder))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(path)
    return rows if named_by_folder else rows.withColumn("source_file", F.col("_metadata.file_name"))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A stream keeps the settings that it starts with; the session gets its own back.
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


# --------------------------------------------------------------------------
# Claim files, judged and landed once each
# --------------------------------------------------------------------------

def ingest_claim_file_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Judge each arriving file whole; land accepted files, record every file's status.

    Batches are named after the stream's own id, which its checkpoint keeps, so
    several streams can land in one folder.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # A file with quoted line ends is read by one task, in order; the header is line 1.
        numbered = batch.drop("remarks").withColumn("_row", F.monotonically_increasing_id()).persist()
        rows = numbered.withColumn("file_line", F.col("_row") - F.min("_row").over(Window.partitionBy("source_file")) + 2)
        # Written and read back, verdicts take few tasks and files; a cached table keeps every shuffle partition.
        verdicts = materialize(I.file_verdicts(rows), "file-verdicts")
        landed = verdicts.where(F.col("status") == "landed").select("source_file")
        typed = I.text_to_typed(rows.join(landed, "source_file", "left_semi"), I.FILE_KEYS)
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        I.land_files(typed, verdicts, out_dir, f"{stream_id}-{batch_id}")
        numbered.unpersist()

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def claim_file_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return I.file_status(spark, out_dir).drop("run")


# --------------------------------------------------------------------------
# Claim lines: first arrivals only
# --------------------------------------------------------------------------

def dedup_stream(stream: DataFrame, landing: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append only the first arrival of each delivery group to the landing table.

    A streaming aggregation per delivery group keeps the group's earliest
    ``(received_at, source_batch)`` in Spark's state store, so a trigger's
    work follows the lines it brings, not everything landed before. The state
    also keeps the first and last trigger time of each group: they are equal
    only in the trigger that brings the group for the first time, whatever
    order lines arrive in, and only then is it appended. Each trigger lands
    under ``batch_id=<id>`` and keeps its time when replayed, so a replayed
    trigger replaces its own output.
    """
    keys = D.group_columns(stream)
    firsts = stream.withColumn("_trigger", F.current_timestamp()).groupBy(*keys).agg(
        F.min(F.struct("received_at", "source_batch")).alias("_first"),
        F.min("_trigger").alias("_since"), F.max("_trigger").alias("_last"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_since") == F.col("_last")).select(
            *keys, "_first.received_at", "_first.source_batch", F.lit(batch_id).alias("batch_id"))
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(landing))

    writer = firsts.writeStream.outputMode("update").foreachBatch(process)
    return _start(writer, checkpoint, available_now)


def landed_first_arrivals(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.parquet(landing).drop("batch_id")


# --------------------------------------------------------------------------
# Late arrivals
# --------------------------------------------------------------------------

def late_claims(stream: DataFrame, min_lag_days: int = 90) -> DataFrame:
    """Lines received more than ``min_lag_days`` whole days after their service date (UTC)."""
    lag = F.floor(
        (F.unix_micros(F.col("received_at")) - F.unix_date(F.col("service_date")).cast("bigint") * MICROS_PER_DAY)
        / F.lit(MICROS_PER_DAY)
    ).cast("int")
    return stream.select("claim_id", "line_no", "provider_id", "service_date", "received_at", lag.alias("lag_days")).where(
        F.col("lag_days") > min_lag_days
    )


def late_claims_stream(stream: DataFrame, alerts: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append flagged lines to an alert table (file sink: each batch exactly once)."""
    return _start(late_claims(stream).writeStream.format("parquet").option("path", alerts), checkpoint, available_now)


# --------------------------------------------------------------------------
# Running aggregates
# --------------------------------------------------------------------------

_MERGE = {"sum": F.sum, "max": F.max}


def _last_batch(spark: SparkSession, folder: str, stream_id: str) -> tuple[int, str | None]:
    """The last batch whose totals a stream has published in ``folder``, and where they are."""
    log = read_if_exists(spark, os.path.join(folder, "published"))
    if log is None:
        return -1, None
    name = F.split(F.element_at(F.split("version", "/"), -1), "[.]")
    own = log.select("version", name[0].alias("stream"), name[1].cast("bigint").alias("batch")).where(F.col("stream") == stream_id)
    batch, version = own.agg(F.max("batch"), F.max_by("version", "batch")).first()
    return (-1, None) if version is None else (batch, version)


def _add_batch(totals: DataFrame, batch_id: int, keys: list[str], rules: dict[str, str], folder: str) -> DataFrame:
    """Merge a batch's totals into those that its stream published before, publish the result and read it back.

    ``totals`` may hold several rows per key; ``rules`` says how each column
    merges. Versions are named after stream and batch, so a batch replayed
    after a restart finds its own version and isn't counted twice.
    """
    spark = totals.sparkSession
    stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    last, version = _last_batch(spark, folder, stream_id)
    if last < batch_id:
        every = totals if version is None else totals.unionByName(spark.read.schema(totals.schema).parquet(version))
        merged = every.groupBy(*keys).agg(*[_MERGE[rule](c).cast(totals.schema[c].dataType).alias(c) for c, rule in rules.items()])
        version = new_version(folder, f"{stream_id}.{batch_id}.")
        merged.write.parquet(version)
        publish_version(spark, folder, version)
    return spark.read.schema(totals.schema).parquet(version)


def member_running_cost_stream(stream: DataFrame, published: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Lines, allowed cost and latest arrival per member, published after each trigger."""
    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("member_id", F.lit(1).cast("bigint").alias("claim_lines"),
                             F.col("allowed_amount").cast("decimal(28,2)").alias("allowed_total"), F.col("received_at").alias("last_received_at"))
        _add_batch(lines, batch_id, ["member_id"], {"claim_lines": "sum", "allowed_total": "sum", "last_received_at": "max"}, published)

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def provider_daily_claims_stream(stream: DataFrame, published: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Per provider and service day, published after each trigger; no watermark, so late lines still update their day."""
    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("provider_id", "service_date", F.lit(1).cast("bigint").alias("claim_lines"),
                             F.col("allowed_amount").cast("decimal(28,2)").alias("allowed_total"),
                             F.when(F.col("denial_flag") == 1, 1).otherwise(0).cast("bigint").alias("denied_lines"))
        _add_batch(lines, batch_id, ["provider_id", "service_date"], dict.fromkeys(["claim_lines", "allowed_total", "denied_lines"], "sum"), published)

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


ID_COLUMNS = ["claim_id", "member_id", "provider_id", "service_code"]
FLAG_COLUMNS = ["denial_flag", "readmission_30d"]


def value_occurrences(lines: DataFrame) -> DataFrame:
    """``field, value, n`` for every line's ids and flags, and for its number of ``null_cells``: all that the nine metrics need."""
    nulls = sum((F.col(c).isNull().cast("int") for c in lines.columns), F.lit(0))
    fields = {c: F.col(c) for c in ID_COLUMNS + FLAG_COLUMNS} | {"null_cells": nulls}
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), v.cast("string").alias("value")) for name, v in fields.items()])
    return lines.select(F.inline(pairs)).withColumn("n", F.lit(1).cast("bigint"))


def metrics_from_values(values: DataFrame) -> DataFrame:
    """The nine metric rows from merged :func:`value_occurrences`, which have one row per field and value."""
    number = F.when(F.col("field").isin(*FLAG_COLUMNS, "null_cells"), F.col("value").cast("bigint"))
    fields = values.groupBy("field").agg(
        F.sum("n").alias("lines"), F.count("value").alias("distinct"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.sum(number * F.col("n")).alias("total"))
    of = lambda field, column: F.coalesce(F.max(F.when(F.col("field") == field, F.col(column))), F.lit(0))
    rate = lambda flag: F.try_divide(of(flag, "total").cast("double"), F.nullif(of(flag, "filled"), F.lit(0)))
    metrics = {
        "row_count": of("claim_id", "lines"), **{f"{c}_unique_count": of(c, "distinct") for c in ID_COLUMNS},
        "duplicate_claim_id_count": of("claim_id", "lines") - of("claim_id", "groups"),
        "null_cell_count": of("null_cells", "total"), "denial_rate": rate("denial_flag"), "readmission_rate": rate("readmission_30d"),
    }
    one = fields.agg(*[v.cast("double").alias(name) for name, v in metrics.items()])
    return one.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m")).select("m.*")


def quality_metrics_stream(stream: DataFrame, published: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish all nine metrics together after each trigger; the values seen so far are kept beside them."""
    def process(batch: DataFrame, batch_id: int) -> None:
        values = _add_batch(value_occurrences(batch), batch_id, ["field", "value"], {"n": "sum"}, os.path.join(published, "values"))
        publish_table(metrics_from_values(values), published)

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)
