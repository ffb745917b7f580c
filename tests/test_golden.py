"""Small landed CSV files with known outcomes, including gates that must reject and write nothing.

All names, emails and sales below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, datedim, sales
from tillroll.plans import feeds, reports
from tillroll.sources import files

CUSTOMERS_CSV = (
    "customer_id,name,email\n"
    "1,Ann,ann@example.com\n"
    "2,สมชาย,somchai@example.co.th\n"
    ",Ghost,\n"
    "1,Ann Again,not-an-email\n"
    '3,"Lee, ""J""",lee@example.org\n'
)

PRODUCTS_CSV = """product_id,product_name,category
10,Pen,Office
11,,Office
12,Mug,
,Orphan,Toys
"""

TRANSACTIONS_CSV = """customer_id,product_id,quantity,price,date
1,10,2,5.00,2567-02-29 09:00:00
1,11,1,20.00,2024/2/29 23:00:00
1,12,3,4.00,2023-12-31
2,12,10,4.00,2567/03/01
2,10,-1,5.00,2024-03-01 23:30:00
3,99,1,100.00,2024-01-15
3,10,4,,2024-01-15 12:00:00
4,11,,-20.00,15/03/2567
"""

TX_COLUMNS = ["customer_id", "product_id", "quantity", "price", "date"]


def _land(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)
    return folder


def test_landed_csv_lines_are_numbered_per_file(spark, scratch_dir):
    landing = _land(f"{scratch_dir}/landing", "customers_1.csv", CUSTOMERS_CSV)
    _land(landing, "customers_2.csv", "customer_id,name,email\n9,Zed,zed@example.com\n")
    feed = files.read_landed_csv(spark, landing, ["customer_id", "name", "email"])
    rows = {(r["source_file"], r["line_no"]): r for r in feed.collect()}
    assert sorted(rows) == [("customers_1.csv", i) for i in range(1, 6)] + [("customers_2.csv", 1)]
    assert rows[("customers_1.csv", 5)]["name"] == 'Lee, "J"'
    assert rows[("customers_1.csv", 3)]["customer_id"] is None


def test_customer_load_keeps_first_line_per_id(spark, scratch_dir):
    feed = files.read_landed_csv(spark, _land(f"{scratch_dir}/in", "c.csv", CUSTOMERS_CSV),
                                 ["customer_id", "name", "email"])
    table = feeds.load_customer_batches(spark, feed, f"{scratch_dir}/out")
    got = sorted((r["customer_id"], r["name"], r["email"]) for r in table.collect())
    assert got == [(1, "Ann", "ann@example.com"), (2, "สมชาย", "somchai@example.co.th"),
                   (3, 'Lee, "J"', "lee@example.org")]
    staged = spark.read.option("header", True).option("escape", '"').csv(f"{scratch_dir}/out/staged/customers")
    assert staged.count() == 3


@pytest.mark.parametrize("text", [
    "customer_id,name,email\n1,Ann,ann@example.com\n2,,b@example.com\n",      # missing name
    "customer_id,name,email\n1,Ann,ann@example.com\n1,,b@example.com\n",      # missing name on a later duplicate
    "customer_id,name,email\n1,Ann,ann@example\n",                            # kept email malformed
    "customer_id,name,email\n1.5,Ann,ann@example.com\n",                      # id not an integer
])
def test_customer_batch_failing_a_gate_loads_nothing(spark, scratch_dir, text):
    landing = _land(f"{scratch_dir}/in", "bad.csv", text)
    _land(landing, "good.csv", "customer_id,name,email\n7,Kim,kim@example.com\n")
    feed = files.read_landed_csv(spark, landing, ["customer_id", "name", "email"])
    table = feeds.load_customer_batches(spark, feed, f"{scratch_dir}/out")
    assert [(r["source_file"], r["customer_id"]) for r in table.collect()] == [("good.csv", 7)]


def test_every_rejected_file_and_all_duplicates_are_logged(spark, scratch_dir, caplog):
    caplog.set_level("INFO")
    landing = _land(f"{scratch_dir}/in", "a.csv", "customer_id,name,email\n1,Ann,ann@example\n")
    _land(landing, "b.csv", "customer_id,name,email\n2,Bo,bo@example\n")
    _land(landing, "c.csv", "customer_id,name,email\n3,Cy,cy@example.com\n3,Cy,cy@example.com\n4,Di,di@example.com\n")
    columns = ["customer_id", "name", "email"]
    feeds.load_customer_batches(spark, files.read_landed_csv(spark, landing, columns), f"{scratch_dir}/out")
    assert {"customers batch a.csv rejected: email format", "customers batch b.csv rejected: email format",
            "customers batch c.csv loaded: 2 lines, 1 duplicates removed"} <= set(caplog.messages)

    landing = _land(f"{scratch_dir}/products", "p1.csv", "product_id,product_name,category\n5,A,X\n5.0,A,X\n")
    _land(landing, "p2.csv", "product_id,product_name,category\n6,A,X\n6,A,X\n")
    columns = ["product_id", "product_name", "category"]
    feeds.load_product_batches(spark, files.read_landed_csv(spark, landing, columns), f"{scratch_dir}/out")
    assert {f"products batch {name} rejected: repeated product id" for name in ("p1.csv", "p2.csv")} <= set(caplog.messages)


def test_product_load_fills_defaults_and_rejects_repeated_ids(spark, scratch_dir):
    landing = _land(f"{scratch_dir}/in", "p1.csv", PRODUCTS_CSV)
    _land(landing, "p2.csv", "product_id,product_name,category\n5,A,X\n5.0,A,X\n")
    feed = files.read_landed_csv(spark, landing, ["product_id", "product_name", "category"])
    table = feeds.load_product_batches(spark, feed, f"{scratch_dir}/out")
    got = sorted((r["source_file"], r["product_id"], r["product_name"], r["category"]) for r in table.collect())
    assert got == [("p1.csv", 10, "Pen", "Office"), ("p1.csv", 11, "Unknown Product", "Office"),
                   ("p1.csv", 12, "Mug", "Unknown Category")]


def _transactions(spark, scratch_dir):
    feed = files.read_landed_csv(spark, _land(f"{scratch_dir}/in", "tx.csv", TRANSACTIONS_CSV), TX_COLUMNS)
    return feed, cleaning.clean_transaction_lines(feed)


def test_transaction_cleaning_keeps_every_line(spark, scratch_dir):
    _, clean = _transactions(spark, scratch_dir)
    rows = {r["line_no"]: r for r in clean.collect()}
    assert len(rows) == 8
    assert rows[1]["transaction_date"] == dt.datetime(2024, 2, 29, 9, 0, 0)
    assert rows[4]["transaction_date"] == dt.datetime(2024, 3, 1)
    assert rows[5]["quantity"] == 0
    assert rows[7]["price"] == Decimal("0.00")
    assert rows[8]["quantity"] is None and rows[8]["price"] == Decimal("0.00")
    assert rows[8]["transaction_date"] is None


def test_rfm_and_latest_purchase_on_the_golden_batch(spark, scratch_dir):
    _, clean = _transactions(spark, scratch_dir)
    features = {r["customer_id"]: r for r in sales.rfm_features(clean, dt.date(2024, 3, 2)).collect()}
    assert (features[1]["recency"], features[1]["frequency"], features[1]["monetary"]) == (2, 2, Decimal("42.00"))
    assert (features[2]["recency"], features[2]["frequency"], features[2]["monetary"]) == (1, 1, Decimal("40.00"))
    assert (features[3]["recency"], features[3]["frequency"], features[3]["monetary"]) == (47, 1, Decimal("100.00"))
    assert (features[4]["recency"], features[4]["frequency"], features[4]["monetary"]) == (None, 0, None)
    from tillroll.functions.dates import as_of_timestamp, elapsed_whole_days
    latest = (clean.groupBy("customer_id").agg(F.max("transaction_date").alias("t"))
              .withColumn("days", elapsed_whole_days(F.col("t"), as_of_timestamp(dt.datetime(2024, 3, 2, 1)))))
    elapsed = {r["customer_id"]: r["days"] for r in latest.collect()}
    assert elapsed == {1: 1, 2: 0, 3: 46, 4: None}


def test_product_sales_and_category_revenue_on_the_golden_batch(spark, scratch_dir):
    _, clean = _transactions(spark, scratch_dir)
    summary = {r["product_id"]: (r["total_quantity_sold"], r["total_revenue"])
               for r in reports.product_sales(clean).collect()}
    assert summary == {10: (6, Decimal("10.00")), 11: (1, Decimal("20.00")), 12: (13, Decimal("8.00")),
                       99: (1, Decimal("100.00"))}
    products = spark.createDataFrame([(10, "Pen", "Office"), (11, "Unknown Product", "Office"),
                                      (12, "Mug", "Unknown Category")], "product_id bigint, product_name string,"
                                                                         " category string")
    per_category = {r["category"]: r["total_revenue"] for r in
                    sales.category_revenue(clean, products, year=2024).collect()}
    assert per_category == {"Unknown Category": Decimal("40.00"), "Office": Decimal("30.00")}


def test_date_dimension_on_the_golden_batch(spark, scratch_dir):
    feed, clean = _transactions(spark, scratch_dir)
    dim = {r["date_id"]: r["date"] for r in datedim.build_date_dimension(clean).collect()}
    assert dim == {1: dt.datetime(2023, 12, 31), 2: dt.datetime(2024, 1, 15), 3: dt.datetime(2024, 2, 29),
                   4: dt.datetime(2024, 3, 1)}
    stored = feeds.load_date_dimension(spark, feed, f"{scratch_dir}/out")
    assert stored.count() == 4


@pytest.mark.parametrize("text", ["customer_id,product_id,quantity,price\n1,2,3,4.00\n",
                                  "customer_id,product_id,quantity,price,date\n1,2,3,4.00,\n1,2,3,4.00,junk\n"])
def test_date_dimension_gate_writes_nothing(spark, scratch_dir, text):
    header = text.split("\n", 1)[0].split(",")
    feed = files.read_landed_csv(spark, _land(f"{scratch_dir}/in", "tx.csv", text), header)
    with pytest.raises(ValueError):
        feeds.load_date_dimension(spark, feed, f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/out")


def test_missing_and_empty_inputs(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        files.read_csv(spark, f"{scratch_dir}/nothing-here")
    _land(f"{scratch_dir}/empty", "zero.csv", "")
    with pytest.raises(ValueError):
        files.read_csv(spark, f"{scratch_dir}/empty")


def test_table_write_modes(spark, scratch_dir):
    batch = spark.createDataFrame([(1, "a")], "id bigint, v string")
    path = f"{scratch_dir}/t"
    files.append_table(batch, path)
    files.append_table(batch, path)
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(Exception):
        files.create_table(batch, path)
    files.replace_table(batch, path)
    files.replace_table(batch, path)
    assert spark.read.parquet(path).count() == 1


def test_customer_load_can_fill_missing_text(spark, scratch_dir):
    text = "customer_id,name,email\n1,,ann@example.com\n2,Bo,\n"
    feed = files.read_landed_csv(spark, _land(f"{scratch_dir}/in", "c.csv", text), ["customer_id", "name", "email"])
    table = feeds.load_customer_batches(spark, feed, f"{scratch_dir}/out", on_missing="fill")
    assert sorted((r["customer_id"], r["name"], r["email"]) for r in table.collect()) == [
        (1, "Unknown", "ann@example.com"), (2, "Bo", "unknown@email.com")]


def test_line_numbers_do_not_depend_on_file_splits(spark, scratch_dir):
    lines = "".join(f"{i},Name {i},c{i}@example.com\n" for i in range(1, 2001))
    landing = _land(f"{scratch_dir}/in", "big.csv", "customer_id,name,email\n" + lines)
    _land(landing, "small.csv", "customer_id,name,email\n5,Five,five@example.com\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        feed = files.read_landed_csv(spark, landing, ["customer_id", "name", "email"])
        assert feed.rdd.getNumPartitions() > 3
        rows = [(r["source_file"], r["line_no"], r["customer_id"]) for r in feed.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((n, c) for f, n, c in rows if f == "big.csv")
    assert big == [(i, str(i)) for i in range(1, 2001)]
    assert [(n, c) for f, n, c in rows if f == "small.csv"] == [(1, "5")]


def test_daily_load_of_landed_folders(spark, scratch_dir):
    from tillroll.plans import daily

    loaded = daily.load_landed_day(
        spark, f"{scratch_dir}/out",
        customers_path=_land(f"{scratch_dir}/c", "customers_20240301_000.csv", CUSTOMERS_CSV),
        products_path=_land(f"{scratch_dir}/p", "products_20240301.csv", PRODUCTS_CSV),
        transactions_path=_land(f"{scratch_dir}/t", "tx_20240302_000.csv", TRANSACTIONS_CSV))
    assert loaded.customers.count() == 3 and loaded.products.count() == 3
    assert loaded.transactions.count() == 8 and loaded.date_dim.count() == 4


def test_daily_load_run_twice_appends_or_replaces(spark, scratch_dir):
    from tillroll.plans import daily

    landed = {"customers_path": _land(f"{scratch_dir}/c", "customers_20240301_000.csv", CUSTOMERS_CSV),
              "products_path": _land(f"{scratch_dir}/p", "products_20240301.csv", PRODUCTS_CSV),
              "transactions_path": _land(f"{scratch_dir}/t", "tx_20240302_000.csv", TRANSACTIONS_CSV)}
    for mode, expected in [("append", [3, 3, 8, 4]), ("append", [6, 6, 16, 8]), ("overwrite", [3, 3, 8, 4])]:
        loaded = daily.load_landed_day(spark, f"{scratch_dir}/out", **landed, mode=mode)
        assert [t.count() for t in (loaded.customers, loaded.products, loaded.transactions, loaded.date_dim)] == expected


def test_daily_load_gates_before_the_fact_load(spark, scratch_dir):
    from tillroll.plans import daily

    text = "customer_id,product_id,quantity,price,date\n1,2,3,4.00,junk\n"
    with pytest.raises(ValueError):
        daily.load_landed_day(spark, f"{scratch_dir}/out", transactions_path=_land(f"{scratch_dir}/t", "tx.csv", text))
    assert not os.path.exists(f"{scratch_dir}/out")


def test_landed_columns_bind_by_header_name(spark, scratch_dir):
    landing = _land(f"{scratch_dir}/in", "c.csv", "email,customer_id,name\nann@example.com,1,Ann\n")
    row = files.read_landed_csv(spark, landing, ["customer_id", "name", "email"]).first()
    assert (row["customer_id"], row["name"], row["email"]) == ("1", "Ann", "ann@example.com")
    with pytest.raises(ValueError):
        files.read_landed_csv(spark, landing, ["customer_id", "phone"])


def test_landed_lines_survive_other_file_splits(spark, scratch_dir):
    rows = 200_000  # made-up lines
    path = f"{scratch_dir}/landing"
    spark.range(rows).selectExpr("id AS customer_id", "concat('name ', id) AS name").coalesce(1) \
        .write.option("header", True).csv(path)
    splits = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
        landed = files.read_landed_csv(spark, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700k")
        same = landed.where("line_no = customer_id + 1").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", splits)
    assert same == rows


def test_landed_files_with_another_column_order_fail(spark, scratch_dir):
    for name, header in (("a", "customer_id,name"), ("b", "name,customer_id")):
        spark.createDataFrame([(header,), ("1,2",)], "value string").coalesce(1).write.text(f"{scratch_dir}/in/{name}")
    with pytest.raises(Exception, match="(?i)header"):
        files.read_landed_csv(spark, f"{scratch_dir}/in/*").collect()


def test_unknown_columns_and_padding_reach_table_and_staging(spark, scratch_dir):
    # Made-up sale and customer lines.
    schema = "source_file string, line_no long, landed_at timestamp, customer_id string, product_id string, " \
             "quantity string, price string, date string"
    line = ("f.csv", 1, None, "7", "8", "1", "2.00", "2025-01-05")
    feeds.load_transaction_batch(spark, spark.createDataFrame([line], schema), scratch_dir)
    later = spark.createDataFrame([("g.csv", *line[1:], "late")], schema + ", till string")
    table = feeds.load_transaction_batch(spark, later, scratch_dir)
    assert {(r.source_file, r.till) for r in table.collect()} == {("f.csv", None), ("g.csv", "late")}
    customers = spark.createDataFrame([("c.csv", 1, None, "7", "  Ann  ", "ann@example.com")],
                                      "source_file string, line_no long, landed_at timestamp, customer_id string, name string, email string")
    feeds.load_customer_batches(spark, customers, scratch_dir)
    staged = spark.read.option("header", True).csv(f"{scratch_dir}/staged/customers")
    assert [r.name for r in staged.collect()] == ["  Ann  "]
