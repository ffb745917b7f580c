"""Data-quality checks on landed batches.

Each check is a DataFrame of violations (which reports can show and tests
can compare) plus a per-batch verdict. A batch is one landed file; a batch
that fails any gate contributes nothing downstream. The verdicts are
computed by aggregation per file, so a very large file is still checked by
all tasks in parallel.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import parse_key
from tillroll.functions.text import is_missing, is_valid_email
from tillroll.operators.cleaning import distinct_lines

log = logging.getLogger(__name__)

REQUIRED_CUSTOMER_COLUMNS = ["customer_id", "name", "email"]

# Values put in place of a missing customer name and email when a load is
# asked to fill rather than reject.
UNKNOWN_NAME = "Unknown"
UNKNOWN_EMAIL = "unknown@email.com"


def first_missing_column(columns: list[str]) -> Column:
    """Name of the first of ``columns`` that is null or empty, else null."""
    expr = F.lit(None).cast("string")
    for name in reversed(columns):
        expr = F.when(is_missing(F.col(name)), F.lit(name)).otherwise(expr)
    return expr


def customer_lines(feed: DataFrame) -> DataFrame:
    """Distinct customer feed lines that have an id (lines without one are dropped first)."""
    return distinct_lines(feed).where(F.col("customer_id").isNotNull())


def customer_required_violations(feed: DataFrame) -> DataFrame:
    """Lines breaking the required-field rule with the first failing column."""
    lines = customer_lines(feed).withColumn("failed_column", first_missing_column(REQUIRED_CUSTOMER_COLUMNS))
    return lines.where(F.col("failed_column").isNotNull()).select("source_file", "line_no", "failed_column")


def first_line_per_customer(lines: DataFrame) -> DataFrame:
    """Per file, the first line (lowest line_no) of each integer customer id ('7.0' equals 7)."""
    keyed = lines.withColumn("customer_key", parse_key(F.col("customer_id"))).where(F.col("customer_key").isNotNull())
    first = keyed.groupBy("source_file", "customer_key").agg(
        F.min_by(F.struct("line_no", "landed_at", "name", "email", "customer_id"), F.col("line_no")).alias("f"))
    return first.select(
        "source_file", F.col("f.line_no").alias("line_no"), F.col("f.landed_at").alias("landed_at"),
        F.col("customer_key").alias("customer_id"), F.col("f.name").alias("name"), F.col("f.email").alias("email"))


def invalid_customer_emails(feed: DataFrame) -> DataFrame:
    """Kept lines (first per id in each file) whose email is null or malformed."""
    kept = first_line_per_customer(customer_lines(feed))
    return kept.where(~is_valid_email(F.col("email"))).select("source_file", "line_no", "customer_id", "email")


def customer_batches(feed: DataFrame, on_missing: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Check every customer batch; return (kept lines of passing batches, per-batch report).

    Order of checks within a batch: drop lines without an id; every remaining
    line needs id, name and email present and an integer id; keep the first
    line per id; every kept email must be valid. The report has one row per
    batch: lines, duplicate lines removed and ``failed_check`` (null if passed).
    With ``on_missing="fill"`` a null name or email is replaced by a default
    before the checks instead of failing the batch.
    """
    lines = customer_lines(feed)
    if on_missing == "fill":
        lines = lines.withColumns({"name": F.coalesce(F.col("name"), F.lit(UNKNOWN_NAME)),
                                   "email": F.coalesce(F.col("email"), F.lit(UNKNOWN_EMAIL))})
    elif on_missing != "fail":
        raise ValueError(f"on_missing must be 'fail' or 'fill', not {on_missing!r}")
    line_checks = lines.groupBy("source_file").agg(
        F.first("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(first_missing_column(REQUIRED_CUSTOMER_COLUMNS).isNotNull()).alias("missing_required"),
        F.count_if(parse_key(F.col("customer_id")).isNull()).alias("bad_ids"))
    kept = first_line_per_customer(lines)
    kept_checks = kept.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(~is_valid_email(F.col("email"))).alias("bad_emails"))
    report = line_checks.join(kept_checks, "source_file", "left").select(
        "source_file", "landed_at", "lines",
        (F.col("lines") - F.coalesce(F.col("kept"), F.lit(0))).alias("duplicates_removed"),
        F.when(F.col("missing_required") > 0, F.lit("required fields"))
        .when(F.col("bad_ids") > 0, F.lit("customer id not an integer"))
        .when(F.col("bad_emails") > 0, F.lit("email format"))
        .alias("failed_check"))
    passing = report.where(F.col("failed_check").isNull()).select("source_file")
    return kept.join(passing, "source_file", "left_semi"), report


def product_duplicate_ids(lines: DataFrame) -> DataFrame:
    """(file, integer product id) pairs that occur on two or more distinct lines."""
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("source_file", "product_id")
            .agg(F.count(F.lit(1)).alias("line_count"))
            .where(F.col("line_count") >= 2))


def product_batches(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check product batches (cleaned lines); return (lines of passing batches, per-batch report).

    A batch fails when a product id repeats, compared by integer value, or
    when an id is not an integer (the table requires one).
    """
    per_id = lines.groupBy("source_file", "product_id").agg(F.count(F.lit(1)).alias("n"))
    report = per_id.groupBy("source_file").agg(
        F.sum("n").alias("lines"),
        F.count_if((F.col("n") > 1) & F.col("product_id").isNotNull()).alias("repeated_ids"),
        F.sum(F.when(F.col("product_id").isNull(), F.col("n")).otherwise(0)).alias("bad_ids"))
    report = report.select(
        "source_file", "lines",
        F.when(F.col("repeated_ids") > 0, F.lit("repeated product id"))
        .when(F.col("bad_ids") > 0, F.lit("product id not an integer"))
        .alias("failed_check"))
    passing = report.where(F.col("failed_check").isNull()).select("source_file")
    return lines.join(passing, "source_file", "left_semi"), report


def log_batches(report: DataFrame, kind: str) -> None:
    """Log every batch by its file: the failed check of a rejected one, the lines of a loaded one.

    ``report`` has a row for each landed file; they pass through the driver a few at a time.
    """
    counts = [F.col(c) if c in report.columns else F.lit(None).alias(c) for c in ("lines", "duplicates_removed")]
    for row in report.select("source_file", "failed_check", *counts).orderBy("source_file").toLocalIterator():
        if row["failed_check"] is not None:
            log.warning("%s batch %s rejected: %s", kind, row["source_file"], row["failed_check"])
        elif row["duplicates_removed"] is not None:
            log.info("%s batch %s loaded: %d lines, %d duplicates removed",
                     kind, row["source_file"], row["lines"] - row["duplicates_removed"], row["duplicates_removed"])
        else:
            log.info("%s batch %s loaded: %d lines", kind, row["source_file"], row["lines"])


def require_populated(df: DataFrame, column: str) -> None:
    """Fail when ``column`` is absent or holds no value at all (an empty table fails too)."""
    if column not in df.columns:
        raise ValueError(f"column {column} is absent")
    if df.where(F.col(column).isNotNull()).limit(1).count() == 0:
        raise ValueError(f"column {column} holds no value")
