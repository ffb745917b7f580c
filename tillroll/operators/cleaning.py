"""Cleaning landed feed lines into typed rows.

Feeds hold one row per landed data line: ``source_file``, ``line_no``,
``landed_at`` and the fields as text. A file that landed twice repeats its
lines exactly, so every cleaner first keeps one row per (source_file, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import normalize_date_text
from tillroll.functions.numbers import (PRICE_TYPE, clamp_non_negative, nullify_tokens, parse_key, parse_price,
                                        parse_whole_number)

LINE_KEY = ["source_file", "line_no"]

# Columns that a cleaned line of the standard sale feed has, in order.
CLEAN_TRANSACTION_COLUMNS = ["source_file", "line_no", "customer_id", "product_id", "quantity", "price",
                             "transaction_date", "store_code", "channel", "receipt_no", "remark"]
NUMERIC_FIELDS = ["customer_id", "product_id", "quantity", "price"]

# Defaults for missing product text.
UNKNOWN_PRODUCT = "Unknown Product"
UNKNOWN_CATEGORY = "Unknown Category"


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); re-landed copies of a file count once."""
    return feed.dropDuplicates(LINE_KEY)


def clean_transaction_lines(feed: DataFrame) -> DataFrame:
    """Typed sale lines from landed transaction text, each once however often it landed; see ``typed_transaction_lines``."""
    # Copies of a line are equal throughout, so whole rows are compared: that aggregates by hash,
    # where keeping the first row of each line key would sort.
    return typed_transaction_lines(feed).distinct()


def typed_transaction_lines(feed: DataFrame) -> DataFrame:
    """Typed sale lines from landed transaction text; no line is dropped, and copies stay.

    Numbers are trimmed and null tokens read as null; ids and quantity must be
    whole numbers, price a number with at most two decimals. A null price
    becomes 0.00, negative price and quantity become 0, a null quantity stays
    null. The sale date text is normalised; the raw ``date`` column is renamed
    ``transaction_date``. All other columns pass through unchanged.
    """
    passing = [F.col(f"`{c}`") for c in feed.columns if c not in {*LINE_KEY, "landed_at", "date", *NUMERIC_FIELDS}]
    # Trimmed, token-free text first, in its own projection, so each field is
    # trimmed once; then the typed values. Cleaning is per line and
    # deterministic, so lines are typed first and de-duplicated after: the
    # shuffle then moves compact typed rows.
    texts = feed.select(
        "source_file", "line_no", "date", *passing,
        *[nullify_tokens(F.col(c)).alias(f"__{c}") for c in NUMERIC_FIELDS])
    price = parse_price(F.col("__price"), tokens_removed=True)
    return texts.select(
        "source_file", "line_no",
        parse_whole_number(F.col("__customer_id"), tokens_removed=True).alias("customer_id"),
        parse_whole_number(F.col("__product_id"), tokens_removed=True).alias("product_id"),
        clamp_non_negative(parse_whole_number(F.col("__quantity"), tokens_removed=True))
        .cast("bigint").alias("quantity"),
        clamp_non_negative(F.coalesce(price, F.lit(0).cast(PRICE_TYPE))).cast(PRICE_TYPE).alias("price"),
        normalize_date_text(F.col("date")).alias("transaction_date"),
        *passing,
    )


def transaction_audit_columns(feed: DataFrame) -> DataFrame:
    """Per distinct line, how often it landed and flags for each cleaning action (for load logs)."""
    quantity = parse_whole_number(F.col("quantity"))
    price = parse_price(F.col("price"))
    flags = feed.select(
        "source_file", "line_no",
        normalize_date_text(F.col("date")).isNull().alias("null_date"),
        quantity.isNull().alias("null_quantity"),
        (quantity < 0).alias("clamped_quantity"),
        price.isNull().alias("filled_price"),
        (price < 0).alias("clamped_price"),
    )
    return flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("copies"))


def product_lines(feed: DataFrame) -> DataFrame:
    """Product feed lines with a usable id, names and categories filled, id read as an integer.

    Lines whose id is null or exactly empty are dropped; missing names and
    categories get the defaults; empty text stays empty and nothing is trimmed.
    """
    lines = distinct_lines(feed).where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    return lines.select(
        "source_file", "line_no", "landed_at",
        parse_key(F.col("product_id")).alias("product_id"),
        F.col("product_id").alias("product_id_text"),
        F.coalesce(F.col("product_name"), F.lit(UNKNOWN_PRODUCT)).alias("product_name"),
        F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
    )
