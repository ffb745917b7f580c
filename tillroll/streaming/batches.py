"""Exactly-once processing of landed files with Structured Streaming.

A stream reads a landing folder with the file source. Every micro-batch goes
through ``foreachBatch`` here:

1. lines of files already recorded in the ledger by an earlier batch are
   dropped (a file seen again adds nothing), and repeated lines count once;
2. the stream's handler turns the remaining lines into named outputs;
3. each output is written to ``<out>/<name>/batch_id=<id>`` replacing that
   folder, so a retried batch rewrites the same rows;
4. the ledger gets one row per processed file for this batch id.

Readers see only outputs of batches present in the ledger, which is written
last, so a batch interrupted half way is invisible and is redone from the
stream checkpoint on restart. Outputs are deltas (per-batch partial results);
each stream's reader combines them with associative aggregations, so state
never has to be rewritten. ``compact`` folds the deltas of an output up to
the last completed batch into one snapshot (recorded after it is written), so
reading stays proportional to the state, not to the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import files

LEDGER = "_ledger"
COMPACTIONS = "_compactions"

Handler = Callable[[DataFrame, "BatchContext"], dict[str, DataFrame]]


@dataclass
class BatchContext:
    """What a handler may read while processing batch ``batch_id``."""
    spark: SparkSession
    out_dir: str
    batch_id: int
    kept: list[DataFrame] = field(default_factory=list)

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a step that several outputs need; it is released when the batch is done."""
        self.kept.append(df.persist())
        return df

    def earlier(self, name: str) -> DataFrame | None:
        """Rows of output ``name`` from completed batches before this one."""
        return read_output(self.spark, self.out_dir, name, before=self.batch_id)


def ledger(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = f"{out_dir}/{LEDGER}"
    return spark.read.parquet(path) if files.table_exists(spark, path) else None


def _snapshot(spark: SparkSession, out_dir: str, name: str, before: int | None) -> tuple[DataFrame | None, int]:
    """The latest recorded snapshot of ``name`` usable before batch ``before``, and the batch it covers."""
    path = f"{out_dir}/{COMPACTIONS}"
    if not files.table_exists(spark, path):
        return None, -1
    marks = spark.read.parquet(path).where(F.col("output") == name)
    if before is not None:
        marks = marks.where(F.col("upto") < before)
    upto = marks.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return spark.read.parquet(f"{out_dir}/{name}{SNAPSHOT_SUFFIX}/upto={upto}"), upto


SNAPSHOT_SUFFIX = "__snapshot"


def read_output(spark: SparkSession, out_dir: str, name: str, before: int | None = None) -> DataFrame | None:
    """Rows of output ``name`` from completed batches (optionally only those before ``before``):
    the latest snapshot, if any, plus the deltas of later completed batches."""
    done = ledger(spark, out_dir)
    path = f"{out_dir}/{name}"
    if done is None or not files.table_exists(spark, path):
        return None
    snapshot, upto = _snapshot(spark, out_dir, name, before)
    batches = done.select("batch_id").distinct().where(F.col("batch_id") > upto)
    if before is not None:
        batches = batches.where(F.col("batch_id") < before)
    data = spark.read.option("basePath", path).parquet(path)
    deltas = data.join(batches, "batch_id", "left_semi").drop("batch_id")
    return deltas if snapshot is None else snapshot.unionByName(deltas)


def compact(spark: SparkSession, out_dir: str, name: str, combine: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold output ``name`` of all completed batches into one snapshot; return the batch it covers.

    ``combine`` must turn rows of the output into fewer rows of the same
    schema that the stream's reader combines to the same result (for example
    a per-key sum or max). Run between batches, not during one.
    """
    done = ledger(spark, out_dir)
    if done is None:
        return None
    upto = done.agg(F.max("batch_id")).first()[0]
    rows = read_output(spark, out_dir, name, before=upto + 1)
    if rows is None:
        return None
    target = f"{out_dir}/{name}{SNAPSHOT_SUFFIX}/upto={upto}"
    combine(rows).write.mode("overwrite").parquet(target)
    (spark.createDataFrame([(name, int(upto))], "output string, upto bigint").coalesce(1)
     .write.mode("append").parquet(f"{out_dir}/{COMPACTIONS}"))
    return upto


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, handler: Handler) -> None:
    spark = batch.sparkSession
    done = ledger(spark, out_dir)
    if done is not None:
        batch = batch.join(done.where(F.col("batch_id") < batch_id), "source_file", "left_anti")
    ctx = BatchContext(spark, out_dir, batch_id)
    lines = ctx.keep(batch.dropDuplicates(["source_file", "line_no"]))
    try:
        if lines.limit(1).count() == 0:
            return
        outputs = handler(lines, ctx)
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        (lines.select("source_file").distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .coalesce(1).write.mode("append").parquet(f"{out_dir}/{LEDGER}"))
    finally:
        for df in ctx.kept:
            df.unpersist()


def run_landing_stream(spark: SparkSession, landing: str, schema: T.StructType, out_dir: str,
                       checkpoint: str, handler: Handler, files_per_batch: int | None = None,
                       available_now: bool = True, source_format: str = "parquet") -> StreamingQuery:
    """Start a stream over the files landing at ``landing`` (a folder or a glob).

    ``source_format="parquet"``: files hold feed lines (source_file, line_no,
    landed_at and the fields). ``source_format="csv"``: files are landed
    header CSV whose header must name the schema's text columns in order (checked), every
    field read as text; the file name, its modification time
    and the line number within the file become source_file, landed_at and
    line_no. Files are taken oldest first. With ``available_now`` the stream
    processes what has landed and stops; otherwise it keeps running. Progress
    lives in ``checkpoint``, so a restarted stream resumes where it stopped.
    """
    reader = spark.readStream.option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source_format == "csv":
        text_columns = [f.name for f in schema.fields if f.name not in ("source_file", "line_no", "landed_at")]
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in text_columns])
        stream = files.with_file_columns(
            reader.schema(text_schema).option("header", True).option("escape", '"')
            .option("enforceSchema", False).csv(landing))

        def prepare(df: DataFrame) -> DataFrame:
            return files.number_landed_lines(df, text_columns)
    elif source_format == "parquet":
        stream = reader.schema(schema).parquet(landing)

        def prepare(df: DataFrame) -> DataFrame:
            return df
    else:
        raise ValueError(f"source_format must be 'parquet' or 'csv', not {source_format!r}")
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(prepare(df), batch_id, out_dir, handler))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
