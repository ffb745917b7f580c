"""Revenue, ranking and recency reports over the fact table.

Every public function takes ``(spark, data_dir, ...)``, reads the tables it
needs from ``data_dir`` and returns a DataFrame. Reports that the business
stores (customer revenue, latest purchase) also write their table or CSV
export; where that happens, the target is a fresh folder of the run under
the session's warehouse unless a path is passed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (as_of_date, as_of_timestamp, calendar_days_between,
                                      elapsed_whole_days, first_of_month, parse_timestamp_strict, year_of,
                                      year_range_filter)
from tillroll.functions.money import REVENUE_TYPE, line_revenue, revenue_sum, share
from tillroll.operators import active, copurchase, ranking, sales
from tillroll.plans import feeds
from tillroll.session import checkpoint, job_folder
from tillroll.sources import files, tables

# The reporting date of the packaged reports, fixed so reruns agree; pass
# ``as_of=None`` to report as of today.
REPORT_DATE = _dt.date(2025, 1, 1)
# The reporting moment for elapsed-time reports (noon of the reporting date).
REPORT_MOMENT = _dt.datetime(2025, 1, 1, 12, 0, 0)
# The reporting moment for summaries of the staged sales, which reach into January 2025.
STAGED_MOMENT = _dt.datetime(2025, 2, 1, 12, 0, 0)
# The calendar year of the year-scoped reports.
REPORT_YEAR = 2024
# The account that the tills book cash sales on; not one person.
CASH_SALE_ACCOUNT = 7_100_000_000


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transactions(spark, data_dir)


# --------------------------------------------------------------------------- revenue per customer

def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per customer over all time (null ids form one group)."""
    return sales.customer_revenue(_tx(spark, data_dir))


def revenue_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's revenue with its percent rank, highest revenue first."""
    rev = sales.customer_revenue(_tx(spark, data_dir))
    return ranking.percent_rank_desc(rev, "total_revenue").select(
        "customer_id", "total_revenue", "rank_percentile")


def top_percent_customers(spark: SparkSession, data_dir: str, fraction: float = 0.10,
                          table: str | None = None) -> DataFrame:
    """Store revenue per customer as a new table, then return the top ``fraction`` by percent rank.

    Ties at the boundary are all in. The table is created, failing if it
    already exists; the ranking reads it back, which also cuts the lineage.
    """
    target = table or f"{job_folder(spark, 'top_percent_customers')}/customer_revenue"
    files.create_table(sales.customer_revenue(_tx(spark, data_dir)), target)
    return (ranking.top_fraction(spark.read.parquet(target), "total_revenue", fraction)
            .select("customer_id", "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()))


def approx_top_percent_customers(spark: SparkSession, data_dir: str, fraction: float = 0.10,
                                 accuracy: int = 10_000) -> DataFrame:
    """Customers at or above an estimated revenue cut-off for the top ``fraction``.

    Instead of a global rank, one aggregation estimates the revenue at the
    cut-off position with a quantile sketch (rank error about n / accuracy);
    customers are then kept by a plain filter. Equal revenues are all in or out.
    """
    rev = checkpoint(sales.customer_revenue(_tx(spark, data_dir)))
    counts = rev.agg(F.count(F.lit(1)).alias("n"), F.count("total_revenue").alias("m")).first()
    n, m = counts["n"], counts["m"]
    if not m:
        return rev.where(F.lit(False)).select("customer_id", "total_revenue")
    from_top = fraction * max(n - 1, 0) + 1
    q = min(1.0, max(0.0, (m - from_top + 1) / m))
    cut = rev.agg(F.percentile_approx("total_revenue", q, accuracy).alias("cut")).first()["cut"]
    return rev.where(F.col("total_revenue") >= F.lit(cut)).select("customer_id", "total_revenue")


def approx_customer_revenue_quantiles(spark: SparkSession, data_dir: str,
                                      probabilities=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of revenue per customer (named customers, non-null revenue)."""
    rev = sales.customer_revenue(_tx(spark, data_dir)).where(
        F.col("customer_id").isNotNull() & F.col("total_revenue").isNotNull())
    values = rev.agg(F.percentile_approx("total_revenue", list(probabilities), accuracy).alias("v"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (values.select(F.arrays_zip(probs.alias("q"), F.col("v").alias("value")).alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast(REVENUE_TYPE).alias("value")))


def customer_revenue_deciles(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Ten revenue deciles of named customers, highest first: size, revenue, range."""
    rev = sales.customer_revenue(_tx(spark, data_dir)).where(
        F.col("customer_id").isNotNull() & F.col("total_revenue").isNotNull())
    ordered, grand = ranking.running_totals(
        rev, [F.col("total_revenue").desc(), F.col("customer_id").asc()])
    decile = ranking.ntile_of(F.col("position"), grand["rows"], buckets)
    return (ordered.withColumn("decile", decile)
            .groupBy("decile")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_revenue").cast(REVENUE_TYPE).alias("revenue"),
                 F.min("total_revenue").alias("min_revenue"),
                 F.max("total_revenue").alias("max_revenue")))


def revenue_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue share against cumulative customer share, richest first."""
    rev = sales.customer_revenue(_tx(spark, data_dir)).where(
        F.col("customer_id").isNotNull() & F.col("total_revenue").isNotNull())
    ordered, grand = ranking.running_totals(
        rev, [F.col("total_revenue").desc(), F.col("customer_id").asc()],
        {"cumulative_revenue": F.col("total_revenue")})
    n, total = grand["rows"], grand["cumulative_revenue"]
    revenue_share = (F.col("cumulative_revenue").cast("double") / F.lit(float(total))
                     if total else F.lit(None).cast("double"))
    return ordered.select(
        "customer_id", "total_revenue", "position",
        (F.col("position") / F.lit(max(n, 1))).cast("double").alias("customer_share"),
        F.col("cumulative_revenue").cast(REVENUE_TYPE).alias("cumulative_revenue"),
        revenue_share.alias("revenue_share"))


# --------------------------------------------------------------------------- categories and products

def category_revenue_for_year(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Revenue per product category within one calendar year, all categories."""
    return sales.category_revenue(_tx(spark, data_dir), tables.products(spark, data_dir), year=year)


def top_category_of_year(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The category with the most revenue in ``year``; ties to the first category in binary order."""
    per_category = category_revenue_for_year(spark, data_dir, year)
    return per_category.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc()).limit(1)


def category_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and year with the category's rank within its year."""
    per_year = sales.category_revenue(_tx(spark, data_dir), tables.products(spark, data_dir), by_year=True)
    return sales.rank_within(per_year, ["year"], [F.col("total_revenue").desc_nulls_last()], "year_rank") \
        .select("year", "category", "total_revenue", "year_rank")


def top_category_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top revenue category of every year; ties to the first category in binary order."""
    per_year = sales.category_revenue(_tx(spark, data_dir), tables.products(spark, data_dir), by_year=True)
    w = Window.partitionBy("year").orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc())
    return (per_year.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1)
            .select("year", "category", "total_revenue"))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per calendar month and product category."""
    tx = _tx(spark, data_dir).where(F.col("transaction_date").isNotNull())
    per_product = sales.product_revenue_by(tx, first_of_month(F.col("transaction_date")).alias("month"))
    joined = sales.with_categories(per_product, tables.products(spark, data_dir))
    return joined.groupBy("month", "category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def top_products_per_category(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR,
                              k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category for one year."""
    tx = _tx(spark, data_dir).where(year_range_filter(F.col("transaction_date"), year))
    per_product = sales.product_revenue_by(tx)
    joined = sales.with_categories(per_product, tables.products(spark, data_dir))
    per_pair = joined.groupBy("category", "product_id").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return sales.top_per_group(per_pair, ["category"], order, k, "product_rank", "product_id") \
        .select("category", "product_id", "revenue", "product_rank")


def product_sales_summary(spark: SparkSession, data_dir: str, export: str | None = None) -> DataFrame:
    """Units sold and summed unit price per product, exported as header CSV.

    ``total_revenue`` is the sum of unit prices alone, not quantity times
    price: the summary export has always defined it that way.
    """
    summary = checkpoint(product_sales(_tx(spark, data_dir)))
    target = export or f"{job_folder(spark, 'product_sales_summary')}/product_sales_summary.csv"
    files.write_csv(summary, target)
    return summary


def product_sales(tx: DataFrame, weighted: bool = False) -> DataFrame:
    """Units and revenue per product (named products only; sums over nothing are 0).

    By default ``total_revenue`` sums unit prices, as the summary export
    defines it; ``weighted=True`` sums quantity times price instead.
    """
    revenue = (F.coalesce(revenue_sum(), F.lit(0)).cast(REVENUE_TYPE) if weighted
               else F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)"))
    return (tx.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity_sold"),
                 revenue.alias("total_revenue")))


def head_by_key(summary: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a summary in key order (a preview; a top-k, not a full sort)."""
    return summary.orderBy(F.col(key).asc_nulls_last()).limit(n)


def product_first_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale, sale lines and distinct buyers per product."""
    return (_tx(spark, data_dir).where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.min("transaction_date").alias("first_sale"),
                 F.max("transaction_date").alias("last_sale"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_id").alias("buyers")))


def approx_product_distinct_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per product, from a HyperLogLog sketch per product."""
    return (_tx(spark, data_dir)
            .where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("product_id")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers")))


def orphan_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines whose product is null or missing from the product dimension, per product id."""
    per_product = (_tx(spark, data_dir).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("line_count"), revenue_sum().alias("total_revenue")))
    known = tables.products(spark, data_dir).select("product_id")
    return per_product.join(known, "product_id", "left_anti")


def product_dim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed more than once in the dimension, with their number of distinct versions."""
    return (tables.products(spark, data_dir).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("product_name", "category").alias("versions"))
            .where(F.col("row_count") >= 2))


def duplicate_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows stored more than once (all eight columns equal, nulls equal), with copy counts."""
    return (_tx(spark, data_dir).groupBy(*tables.TRANSACTION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


# --------------------------------------------------------------------------- calendar reports

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, sale lines, units and distinct customers per calendar month."""
    return (_tx(spark, data_dir).where(F.col("transaction_date").isNotNull())
            .groupBy(first_of_month(F.col("transaction_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("units"),
                 revenue_sum().alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and sale lines per store and calendar day (online sales have no store)."""
    return (_tx(spark, data_dir).where(F.col("transaction_date").isNotNull())
            .groupBy("store_code", F.to_date("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue")))


def channel_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's revenue and share of its year's revenue."""
    per_channel = (_tx(spark, data_dir).where(F.col("transaction_date").isNotNull())
                   .groupBy(year_of(F.col("transaction_date")).alias("year"), "channel")
                   .agg(F.coalesce(revenue_sum(), F.lit(0)).cast(REVENUE_TYPE).alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_channel.withColumn("share", share(F.col("revenue"), year_total))


def approx_daily_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per calendar day."""
    return (_tx(spark, data_dir)
            .where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("day"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")))


def active_customers_rolling(spark: SparkSession, data_dir: str, window_days: tuple[int, ...] = (7, 30, 90, 365),
                             summaries: str | None = None) -> DataFrame:
    """About how many customers were active in the days up to each day, for several lengths of time.

    One summary for each day is stored in ``summaries`` and answers every period; the sales are read once.
    """
    target = summaries or f"{job_folder(spark, 'active_customers_rolling')}/daily_customers"
    files.replace_table(active.daily_customers(_tx(spark, data_dir)), target)
    return active.active_customers(spark.read.parquet(target), window_days)


def also_bought_products(spark: SparkSession, data_dir: str, k: int = 5,
                         left_out: tuple[int, ...] = (CASH_SALE_ACCOUNT,)) -> DataFrame:
    """For each product the ``k`` other products that most of its buyers also bought."""
    return copurchase.also_bought(_tx(spark, data_dir), k, left_out)


def category_revenue_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by each product's category on the day of sale and by its latest category.

    A product's categories over time, one for each file that lists it, travel with it as one small
    array. So every sale meets its product once, and finds the category of its day in the array.
    """
    name = F.lower(F.trim(F.regexp_replace("new_category", " +", " "))).alias("category")
    history = feeds.product_file_categories(spark, data_dir).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("landed_at", "source_file", name))).alias("versions"))
    sold = _tx(spark, data_dir).where(F.col("transaction_date").isNotNull()).join(history, "product_id", "left")
    known = F.filter("versions", lambda v: v["landed_at"] <= F.col("transaction_date"))
    views = sold.select(first_of_month("transaction_date").alias("month"), line_revenue().alias("revenue"),
                        F.coalesce(F.get(known, F.size(known) - 1), F.get("versions", F.lit(0)))["category"].alias("then"),
                        F.get("versions", F.size("versions") - 1)["category"].alias("now")) \
        .groupBy("month", "then", "now").agg(F.sum("revenue").alias("revenue"))
    both = views.select("month", F.explode(F.array(
        F.struct(F.col("then").alias("category"), F.col("revenue").alias("at_sale"), F.lit(None).cast(REVENUE_TYPE).alias("latest")),
        F.struct(F.col("now").alias("category"), F.lit(None).cast(REVENUE_TYPE).alias("at_sale"), F.col("revenue").alias("latest"))))
        .alias("view")).select("month", "view.*")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE_TYPE)
    return both.groupBy("month", "category").agg(total("at_sale").alias("revenue_at_sale"), total("latest").alias("revenue_latest"))


def approx_store_line_value_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median sale-line value per store, with the exact line count."""
    return (_tx(spark, data_dir).where(F.col("quantity").isNotNull())
            .groupBy("store_code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx(line_revenue(), 0.5, accuracy).cast(REVENUE_TYPE).alias("median_value")))


# --------------------------------------------------------------------------- customer behaviour

def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last purchase, tenure, lines, purchase days, units and revenue."""
    day = F.to_date("transaction_date")
    agg = (_tx(spark, data_dir).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.min("transaction_date").alias("first_purchase"),
                F.max("transaction_date").alias("last_purchase"),
                F.count(F.lit(1)).alias("lines"),
                F.count_distinct(day).alias("purchase_days"),
                F.sum("quantity").alias("units"),
                revenue_sum().alias("revenue")))
    return agg.select(
        "customer_id", "first_purchase", "last_purchase",
        calendar_days_between(F.to_date("last_purchase"), F.col("first_purchase")).alias("tenure_days"),
        "lines", F.col("purchase_days").cast("bigint").alias("purchase_days"), "units", "revenue",
        F.when(F.col("purchase_days") > 0,
               F.col("revenue").cast("double") / F.col("purchase_days")).alias("revenue_per_day"))


def _purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, calendar day) pairs of named customers with a dated sale."""
    return (_tx(spark, data_dir)
            .where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("customer_id", F.to_date("transaction_date").alias("day"))
            .distinct())


def inter_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in days between consecutive purchase days, summarised per customer.

    The window runs per customer over distinct purchase days, which the
    calendar bounds, so a customer with very many sale lines is still small here.
    """
    days = _purchase_days(spark, data_dir)
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)).cast("bigint")) \
        .where(F.col("gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.max_by("gap", "day").alias("last_gap_days"))


def _customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, month) pairs with each customer's first buying month."""
    tx = (_tx(spark, data_dir)
          .where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()))
    months = tx.groupBy("customer_id", first_of_month(F.col("transaction_date")).alias("month")) \
        .agg(revenue_sum().alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return months.withColumn("first_month", first)


def cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and how many members buy in each later month."""
    cm = _customer_months(spark, data_dir).withColumn(
        "month_offset", F.months_between("month", "first_month").cast("int"))
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), "month_offset") \
        .agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where(F.col("month_offset") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).cast("double").alias("retention")))


def repeat_customer_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's customers who had bought in an earlier month."""
    cm = _customer_months(spark, data_dir)
    return (cm.groupBy("month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("month") > F.col("first_month")).alias("returning"))
            .withColumn("repeat_rate", (F.col("returning") / F.col("customers")).cast("double")))


def new_vs_returning_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue and customers split into first-month and returning customers."""
    cm = _customer_months(spark, data_dir).withColumn("is_new", F.col("month") == F.col("first_month"))
    zero = F.lit(0).cast(REVENUE_TYPE)
    return cm.groupBy("month").agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), zero).cast(REVENUE_TYPE).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), zero).cast(REVENUE_TYPE)
        .alias("returning_revenue"))


def customer_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer and year with the previous calendar year's revenue and the change."""
    per_year = (_tx(spark, data_dir)
                .where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
                .groupBy("customer_id", year_of(F.col("transaction_date")).alias("year"))
                .agg(revenue_sum().alias("revenue")))
    w = Window.partitionBy("customer_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("revenue").over(w))
    return (per_year.withColumn("prev_revenue", prev.cast(REVENUE_TYPE))
            .withColumn("change", (F.col("revenue") - F.col("prev_revenue")).cast(REVENUE_TYPE)))


def dormant_customers(spark: SparkSession, data_dir: str, as_of=REPORT_DATE, days: int = 365) -> DataFrame:
    """Customers whose last purchase date is more than ``days`` before ``as_of``, with lifetime revenue."""
    agg = (_tx(spark, data_dir).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.max(F.to_date("transaction_date")).alias("last_purchase_date"), revenue_sum().alias("revenue")))
    since = calendar_days_between(as_of_date(as_of), F.col("last_purchase_date"))
    return (agg.where(F.col("last_purchase_date").isNotNull())
            .withColumn("days_since", since)
            .where(F.col("days_since") > days)
            .select("customer_id", "last_purchase_date", "days_since", "revenue"))


# --------------------------------------------------------------------------- latest purchase

def latest_transaction_per_customer(spark: SparkSession, data_dir: str, as_of=REPORT_DATE,
                                    table: str | None = None) -> DataFrame:
    """Latest sale per customer with its date and calendar days since; stored, returned newest first."""
    latest = (_tx(spark, data_dir).groupBy("customer_id")
              .agg(F.max("transaction_date").alias("latest_transaction_date")))
    result = latest.select(
        "customer_id", "latest_transaction_date",
        F.to_date("latest_transaction_date").alias("latest_transaction_date_only"),
        calendar_days_between(as_of_date(as_of), F.col("latest_transaction_date")).alias("days_ago"))
    target = table or f"{job_folder(spark, 'latest_transaction_per_customer')}/latest_transaction_per_customer"
    files.replace_table(result, target)
    return (spark.read.parquet(target)
            .orderBy(F.col("latest_transaction_date").desc_nulls_last(), F.col("customer_id").asc_nulls_last()))


def latest_transactions_summary(spark: SparkSession, data_dir: str, as_of=REPORT_MOMENT,
                                export_dir: str | None = None) -> DataFrame:
    """Latest sale time per named customer with whole elapsed days to ``as_of``.

    Exports this summary and the per-product sales summary as header CSV.
    """
    tx = _tx(spark, data_dir)
    result = checkpoint(latest_sales(tx, as_of))
    target = export_dir or job_folder(spark, "latest_transactions_summary")
    files.write_csv(result, f"{target}/latest_transactions_summary.csv")
    files.write_csv(product_sales(tx), f"{target}/product_sales_summary.csv")
    return result


def latest_sales(tx: DataFrame, as_of) -> DataFrame:
    """Latest sale time per named customer and the whole elapsed days from it to ``as_of``."""
    return (tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max("transaction_date").alias("transaction_date"))
            .withColumn("days_ago", elapsed_whole_days(F.col("transaction_date"), as_of_timestamp(as_of))))


def staged_sales_summaries(spark: SparkSession, data_dir: str, as_of=STAGED_MOMENT, out_dir: str | None = None,
                           n: int = 5) -> DataFrame:
    """Export both sales summaries from the staged file of cleaned sales; return the first rows of each.

    The cleaned lines of the landed feed are staged as header CSV, and everything else works from
    that file. Date text in it that is not a timestamp fails the job.
    """
    folder = out_dir or job_folder(spark, "staged_sales_summaries")
    lines = feeds.clean_transactions(spark, data_dir)
    staged = files.write_csv(lines.withColumn("transaction_date", F.col("transaction_date").cast("string")),
                             f"{folder}/staged/transactions")
    tx = checkpoint(read_staged_sales(spark, staged))
    summaries = {"product_sales": ("product_id", checkpoint(product_sales(tx))),
                 "latest_transactions": ("customer_id", checkpoint(latest_sales(tx, as_of)))}
    heads = []
    for name, (key, summary) in summaries.items():
        files.write_csv(summary, f"{folder}/{name}.csv")
        heads.append(head_by_key(summary, key, n).select(
            F.lit(name).alias("summary"), F.row_number().over(Window.orderBy(key)).alias("position"),
            F.col(key).alias("id"), *[c for c in summary.columns if c != key]))
    return heads[0].unionByName(heads[1], allowMissingColumns=True)


def read_staged_sales(spark: SparkSession, path: str) -> DataFrame:
    """Staged sale lines with column types found from the file's content.

    Fractions are read as exact decimals, and dates as text that must hold timestamps. Text may
    hold line breaks, so each part of the file is read by one task.
    """
    found = files.read_csv(spark, path, multiline=True, infer_types=True).schema
    exact = {"double": "decimal(18,2)"}
    kinds = {f.name: "string" if f.name == "transaction_date" else exact.get(f.dataType.simpleString(), f.dataType.simpleString())
             for f in found}
    rows = files.read_csv(spark, path, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()), multiline=True)
    return rows.select(*[F.col(c).cast("bigint") for c in ("customer_id", "product_id", "quantity")],
                       F.col("price").cast("decimal(18,2)"), parse_timestamp_strict(F.col("transaction_date")).alias("transaction_date"))
