"""Global orderings without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. Here a
global order is built the distributed way instead:

1. range-partition the rows on the ordering keys and sort inside each
   partition (Spark samples the keys, so partitions are balanced even when
   one value is very common, as long as the keys form a total order);
2. checkpoint that layout, so later steps see the same partition of every row
   even if an executor is lost and work is redone;
3. take running counts and sums inside each partition;
4. add the totals of all earlier partitions, which are one row per partition
   and are collected (a bounded list) and applied as literals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint

_PART = "__part"
_SEQ = "__seq"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column] | None = None,
                   partitions: int | None = None) -> tuple[DataFrame, dict]:
    """Add a 1-based ``position`` and running sums in the global order ``order``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be deterministic. For each ``name -> expr`` in ``sums`` the result
    gets ``name`` = sum of ``expr`` over all rows up to and including this
    one. Returns the frame and the grand totals ``{"rows": n, name: total}``.
    """
    sums = sums or {}
    n_parts = _partitions(df, partitions)
    laid_out = (df.repartitionByRange(n_parts, *order)
                .sortWithinPartitions(*order)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_SEQ, F.monotonically_increasing_id()))
    for name, expr in sums.items():
        laid_out = laid_out.withColumn(f"__v_{name}", expr)
    laid_out = checkpoint(laid_out)

    totals = (laid_out.groupBy(_PART)
              .agg(F.count(F.lit(1)).alias("rows"),
                   *[F.sum(f"__v_{name}").alias(name) for name in sums])
              .collect())
    by_part = {r[_PART]: r for r in totals}
    offsets_rows: list[int] = []
    offsets_sums: dict[str, list] = {name: [] for name in sums}
    grand = {"rows": 0, **{name: None for name in sums}}
    for part in range(n_parts):
        offsets_rows.append(grand["rows"])
        for name in sums:
            offsets_sums[name].append(grand[name])
        row = by_part.get(part)
        if row is None:
            continue
        grand["rows"] += row["rows"]
        for name in sums:
            if row[name] is not None:
                grand[name] = row[name] if grand[name] is None else grand[name] + row[name]

    part_col = F.col(_PART)
    in_part = Window.partitionBy(_PART).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, 0)
    # The low 33 bits of the increasing id are the row's place in its partition.
    place = F.col(_SEQ).bitwiseAND(F.lit((1 << 33) - 1)) + 1
    out = laid_out.withColumn("position", (_lookup(offsets_rows, part_col, "bigint") + place).cast("bigint"))
    for name in sums:
        value_type = dict(laid_out.dtypes)[f"__v_{name}"]
        before = _lookup(offsets_sums[name], part_col, value_type)
        running = F.sum(f"__v_{name}").over(in_part)
        out = out.withColumn(name, F.coalesce(before + running, running, before).cast(value_type))
    out = out.drop(_PART, _SEQ, *[f"__v_{name}" for name in sums])
    return out, grand


def _lookup(values: list, index: Column, value_type: str) -> Column:
    """``values[index]`` for a small list of literals (one per partition)."""
    literals = [F.lit(v if not isinstance(v, Decimal) else str(v)).cast(value_type) for v in values]
    if not literals:
        return F.lit(None).cast(value_type)
    return F.element_at(F.array(*literals), index + 1)


def ntile_of(position: Column, total: int, buckets: int) -> Column:
    """The bucket 1..``buckets`` of a 1-based position, sizes differing by at most one, larger first."""
    if total <= 0:
        return F.lit(None).cast("int")
    q, r = divmod(total, buckets)
    big = q + 1
    head = r * big
    if q == 0:
        return position.cast("int")
    return F.when(position <= head, F.floor((position - 1) / big) + 1) \
        .otherwise(F.floor((position - head - 1) / q) + r + 1).cast("int")


def percent_rank_desc(df: DataFrame, value: str, partitions: int | None = None,
                      materialize: bool = True) -> DataFrame:
    """Add ``rank_percentile`` = (r - 1) / (n - 1) with r counted by ``value`` descending.

    Equal values share r (1 plus the number of rows with a strictly larger
    value); null ranks after every value; a single row gets 0. The ranking
    runs over the distinct values with their counts, so a value shared by
    many rows is one row here, then the ranks are joined back (adaptive
    execution splits a hot value on the join). ``df`` is read twice; unless it
    is already a stored table (``materialize=False``) it is checkpointed
    first so its upstream work runs once.
    """
    if materialize:
        df = checkpoint(df)
    ranks = _value_ranks(df, value, partitions)
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "inner").drop(ranks[value])


def _value_ranks(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """The distinct values with their ``rank_percentile``."""
    counted = df.groupBy(value).agg(F.count(F.lit(1)).alias("__rows"))
    ranked, grand = running_totals(counted, [F.col(value).desc_nulls_last()],
                                   {"__through": F.col("__rows")}, partitions)
    last = max((grand["__through"] or 0) - 1, 1)
    return ranked.select(
        value, ((F.col("__through") - F.col("__rows")) / F.lit(last)).cast("double").alias("rank_percentile"))


def top_fraction(df: DataFrame, value: str, fraction: float) -> DataFrame:
    """Rows of the stored table ``df`` whose percent rank by ``value`` descending is at most ``fraction``.

    Only the lowest value that qualifies is looked up, so no row is joined to its rank.
    """
    cut = (_value_ranks(df, value).where(F.col("rank_percentile") <= fraction)
           .agg(F.min(value).alias("lowest"), F.count_if(F.col(value).isNull()).alias("nulls")).first())
    kept = F.col(value).isNull() if cut["nulls"] else F.lit(False)
    if cut["lowest"] is not None:
        kept = kept | (F.col(value) >= F.lit(cut["lowest"]))
    return df.where(kept)
