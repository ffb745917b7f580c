"""The repaired fact table: each row once, by month, with a report of what was removed."""

from __future__ import annotations

import pytest

from tillroll.plans import repair
from tillroll.plans.sql import statement
from tillroll.sources import tables

from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_table_holds_each_row_once(spark, request, scratch_dir, folder):
    data_dir = request.getfixturevalue(folder)
    repaired = repair.fact_table_repair(spark, data_dir, scratch_dir)
    assert_same(repaired, data_dir, statement("fact_table_repair"))
    removed = spark.read.parquet(f"{scratch_dir}/copies_removed").agg({"copies_removed": "sum"}).first()[0] or 0
    assert repaired.count() + removed == tables.transactions(spark, data_dir).count()


def test_repairing_again_replaces_the_table_and_changes_nothing(spark, sf001, scratch_dir):
    first = repair.fact_table_repair(spark, sf001, f"{scratch_dir}/a").count()
    (spark.read.parquet(f"{scratch_dir}/a/transactions").drop("sale_month")
     .write.parquet(f"{scratch_dir}/data/txn_history.parquet"))
    for _ in range(2):
        assert repair.fact_table_repair(spark, f"{scratch_dir}/data", f"{scratch_dir}/b").count() == first
    assert spark.read.parquet(f"{scratch_dir}/b/copies_removed").count() == 0
