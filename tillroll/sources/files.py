"""CSV and table input/output.

* ``read_csv``          -- header CSV, every column as text or under a given schema
* ``read_landed_csv``   -- landed CSV files with file name, landing time and line number
* ``read_changing_csv`` -- the same for files whose columns differ, each bound by its own header
* ``write_csv``         -- header CSV export, replacing the target
* ``append_table``      -- add a batch to a Parquet table
* ``create_table``      -- materialise a result, failing if the table exists
* ``replace_table``     -- materialise a result, replacing the table
* ``load_typed``        -- cast text columns to a declared schema, enforcing required columns
"""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import checkpoint


class MissingInputError(FileNotFoundError):
    """A landed input file or folder does not exist."""


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multiline: bool = False, infer_types: bool = False) -> DataFrame:
    """Read header CSV. Without a schema every column is text, so nothing is lost to type guessing.

    ``infer_types=True`` reads the files once more to guess column types. Files read together
    must have the same header; one with other columns, or in another order, fails the read.

    Doubled quotes inside quoted fields are unescaped. Quoted line breaks need
    ``multiline=True``, which makes each file a single split, so it is opt-in.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
    if multiline:
        reader = reader.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_types).option("enforceSchema", False)
    try:
        df = reader.csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"no input at {path}") from exc
        raise
    if not df.columns:
        raise ValueError(f"input at {path} has no header or columns")
    return df


def read_landed_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Landed header CSV files as feed lines: source_file, line_no, landed_at and the text columns.

    Every field is read as text and bound by its header name (files read
    together must share one header, else the read fails); ``columns`` picks and orders them, all
    header columns by default. The file name becomes ``source_file`` and the
    file's modification time ``landed_at``.
    """
    raw = read_csv(spark, path)
    wanted = list(raw.columns) if columns is None else list(columns)
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise ValueError(f"landed files at {path} lack column(s) {', '.join(missing)}")
    return number_landed_lines(with_file_columns(raw), wanted)


def read_changing_csv(spark: SparkSession, path: str) -> list[DataFrame]:
    """Landed header CSV files whose columns differ in order and number, as feed lines.

    Gives one DataFrame for each distinct header, in the order in which the headers first landed:
    ``source_file``, ``line_no``, ``landed_at`` and the header's columns as text, each value under the column
    that its own file's header names. Empty text becomes null, other text stays as it is. A line
    with more or fewer fields than its header fails the read.

    Files may be split anywhere between lines for reading. A ``source_file`` folder for each file
    (``source_file=<name>/``) gives its name, else the file's own name does; likewise a column
    ``line_no`` numbers the lines, else their place does. Quoted line breaks are not supported.
    """
    text = spark.read.text(path).where(F.trim("value") != "")
    tagged = with_file_columns(text) if "source_file" not in text.columns else \
        with_file_columns(text.withColumnRenamed("source_file", "__name")).drop("source_file") \
        .withColumnRenamed("__name", "source_file")
    # Numbering stores the lines once; headers, one small row for each file, come from that copy.
    lines = number_landed_lines(tagged, ["__path", "value"])
    headers = lines.where(F.col("line_no") == 1).select("__path", F.col("value").alias("header"))
    first = lines.where(F.col("line_no") == 1).groupBy("value") \
        .agg(F.min(F.struct("landed_at", "source_file")).alias("first")).orderBy("first").collect()
    data = lines.where(F.col("line_no") > 1).join(headers, "__path")
    return [_bound(data, row["value"]) for row in first]


def _bound(data: DataFrame, header: str) -> DataFrame:
    """The lines under one header, with its columns."""
    names = next(csv.reader([header]))
    if len(set(names)) < len(names):
        raise ValueError(f"landed files name a column twice: {header}")
    fields = F.from_csv("value", ", ".join(f"`{n.replace('`', '``')}` string" for n in names),
                        {"escape": '"', "mode": "FAILFAST"})
    own = lambda name: F.nullif(F.col("f").getField(name), F.lit(""))
    number = own("line_no").cast("bigint") if "line_no" in names else F.col("line_no") - 1
    return data.where(F.col("header") == header).select("source_file", "line_no", "landed_at", fields.alias("f")).select(
        "source_file", number.alias("line_no"), "landed_at",
        *[own(n).alias(n) for n in names if n not in ("source_file", "line_no", "landed_at")])


def with_file_columns(raw: DataFrame) -> DataFrame:
    """Add the landed file's name, landing time and split offset to rows read from files."""
    return raw.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
    )


def number_landed_lines(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Number the data lines of each file from 1, without moving a file to one task.

    Must be applied directly to rows as read (before any shuffle): rows keep
    their in-split order, so an increasing id gives each row's position in
    its split; each (file, split) gets its line offset from the row counts of
    the earlier splits of the same file (one small row per split).

    Where Spark splits a file depends on the cores at hand and may change from
    one action to the next, so the rows are stored with their split first, and
    both the counts and the numbered lines come from that one copy.
    """
    tagged = checkpoint(tagged.withColumn("__seq", F.monotonically_increasing_id()))
    # Splits are keyed by the full path: two landed copies of one file name
    # are numbered separately (and later count once as equal lines).
    splits = tagged.groupBy("__path", "__block").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__seq").alias("__first"))
    before = F.sum("__rows").over(
        Window.partitionBy("__path").orderBy("__block")
        .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("__offset", F.coalesce(before, F.lit(0))).select(
        "__path", "__block", "__first", "__offset")
    lined = tagged.join(splits, ["__path", "__block"])
    line_no = (F.col("__offset") + F.col("__seq") - F.col("__first") + 1).cast("bigint")
    return lined.select("source_file", line_no.alias("line_no"), "landed_at", *columns)


def write_csv(df: DataFrame, path: str) -> str:
    """Export as header CSV (a folder of part files), replacing the target.

    Text is written as is (no trimming); null is an empty field and empty
    text a quoted empty field, so both survive a round trip.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Add ``df`` to the Parquet table at ``path``; rows already there are not checked."""
    return load_table(df, path, "append")


def load_table(df: DataFrame, path: str, mode: str) -> str:
    """Add ``df`` to the Parquet table at ``path`` (mode "append") or replace its rows ("overwrite")."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    df.write.mode(mode).parquet(path)
    return path


def create_table(df: DataFrame, path: str) -> str:
    """Materialise ``df`` at ``path``; fails if a table is already there."""
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_table(df: DataFrame, path: str) -> str:
    """Materialise ``df`` at ``path``, replacing any earlier table."""
    df.write.mode("overwrite").parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, asked of the cluster's file system (local, HDFS or object store).

    None when the session has no JVM-side file system access (a remote client).
    """
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
    except AttributeError:
        return None


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table is at ``path``."""
    if path_exists(spark, path) is False:
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def load_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name and fail if a non-nullable column holds null.

    The check is one aggregate over all required columns, run before any write.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    required = [f.name for f in schema.fields if not f.nullable]
    if required:
        counts = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        bad = [c for c in required if counts[c]]
        if bad:
            raise ValueError(f"required column(s) {', '.join(bad)} hold null values")
    return typed
