"""Records of one person under mistyped names: an edit-distance join and the groups that its links form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint


def _third(size: Column, number: int) -> Column:
    """Where the given third of a text of ``size`` characters starts, from 0."""
    return F.floor(size * number / 3).cast("int")


def _slots(shorter: int, shifts: range) -> list[Column]:
    """A hash of each third of a ``name`` that is ``shorter`` by some characters, as found here at each of the shifts."""
    size = F.length("name") - shorter
    found = []
    for number in range(3):
        start, end = _third(size, number), _third(size, number + 1)
        for shift in shifts:
            inside = (size >= 0) & (start + shift >= 0) & (end + shift <= F.length("name"))
            found.append(F.when(inside, F.xxhash64("key", size, F.lit(number), F.substring("name", start + shift + 1, end - start))))
    return found


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of ``id`` whose ``name`` is at most two edits apart and whose ``key`` is equal.

    Two edits leave one third of a name as it was. The other name, if it isn't the shorter one, has that
    third at the same place or so near that both sides of it need no more than two edits. Only
    names that meet by a third, together with the key, are compared. Equal
    names under one key count as one, so many copies of a record make one link each.
    """
    named = names.where(F.col("key").isNotNull() & F.col("name").isNotNull())
    kinds = checkpoint(named.groupBy("key", "name").agg(F.min("id").alias("kind")))

    def side(s: str, slots: list[Column]) -> DataFrame:
        return kinds.select(F.explode(F.array_compact(F.array(*slots))).alias("slot"), F.col("key").alias(f"key_{s}"),
                            F.col("name").alias(f"name_{s}"), F.col("kind").alias(s))

    longer = side("b", _slots(0, range(-1, 2)) + _slots(1, range(2)) + _slots(2, range(3)))
    # Size estimates leave out what exploding adds, so Spark might broadcast a side that is too large for it.
    near = side("a", _slots(0, range(1))).hint("merge").join(longer, "slot").where(
        (F.col("key_a") == F.col("key_b")) & (F.col("name_a") != F.col("name_b"))
        & (F.levenshtein("name_a", "name_b") <= 2)).select("a", "b")
    copies = named.join(kinds, ["key", "name"]).where("id <> kind").select(F.col("kind").alias("a"), F.col("id").alias("b"))
    return near.union(copies).distinct()


def _hung(links: DataFrame) -> DataFrame:
    """Hang each id's neighbours ``other`` on the least of them and the id itself."""
    least = links.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
    return links.join(least, "id").select("id", F.col("other").alias("moved"), "least")


def groups(links: DataFrame) -> DataFrame:
    """Each id that has a link (``a``, ``b``), with the least id that links reach from it: ``id``, ``least``.

    Ids are hung on their least neighbour, first those above an id and then the id with those below
    it, until every group hangs on one id. The number of rounds grows with the logarithm of a group's size.
    """
    down = checkpoint(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("other")).where("id <> other").distinct())
    while True:
        above = _hung(down.union(down.select("other", "id"))).where("moved > id").select(F.col("moved").alias("id"), F.col("least").alias("other"))
        below = _hung(above.distinct())
        hung = checkpoint(below.select(F.col("moved").alias("id"), F.col("least").alias("other"))
                          .union(below.select("id", "least")).where("id <> other").distinct())
        if hung.count() == down.count() and hung.join(down, ["id", "other"], "left_anti").limit(1).count() == 0:
            return hung.select("id", F.col("other").alias("least")).union(hung.select("other", "other").distinct())
        down = hung
