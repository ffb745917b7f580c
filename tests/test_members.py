"""Sign-up forms brought together, against comparing every two forms; invented rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pyarrow.parquet as pq
import pytest

from tillroll.operators import linking
from tillroll.plans import members


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _merged(forms: list[dict]) -> list[tuple[int, int, int]]:
    names = [(f["name"] or "").lower().replace(" ", "") for f in forms]
    first = list(range(len(forms)))
    for i, one in enumerate(forms):
        for j in range(i):
            other = forms[j]
            same = (one["phone"] not in (None, "0000000000") and one["phone"] == other["phone"]) or \
                (one["birth_date"] is not None and one["birth_date"] == other["birth_date"])
            if same and names[i] and names[j] and _edits(names[i], names[j]) <= 2 and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    person = {group: min(f["form_id"] for f, g in zip(forms, first) if g == group) for group in set(first)}
    return sorted((f["form_id"], person[g], first.count(g)) for f, g in zip(forms, first))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_forms(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forms = pq.read_table(os.path.join(data_dir, "member_forms.parquet")).to_pylist()
    assert sorted(map(tuple, members.member_forms_merge(spark, data_dir).collect())) == _merged(forms)


def test_chains_short_names_and_missing_values(spark, scratch_dir):
    born = dt.date(1990, 1, 2)
    names = ["abcdefgh", "abcdefxy", "abcdzzxy", "AB cdzzxy q", "a", "b", "", None, "abc", "zbd", "abcdefgh", "ทองดี", "ทองดีมา", "dlrow", "world"]
    rows = [(100 - k, name, "0000000000", born) for k, name in enumerate(names)]
    rows += [(200, "abcdefgh", None, None), (201, "abcdefgh", "0812345678", None), (202, "abcdefg", "0812345678", born)]
    forms = spark.createDataFrame(rows, "form_id long, name string, phone string, birth_date date")
    forms.write.parquet(f"{scratch_dir}/member_forms.parquet")
    wanted = _merged([dict(zip(forms.columns, row)) for row in rows])
    assert sorted(map(tuple, members.member_forms_merge(spark, scratch_dir).collect())) == wanted


def test_a_long_chain_is_one_group(spark):
    links = spark.createDataFrame([((k * 37) % 101, ((k + 1) * 37) % 101) for k in range(100)] + [(500, 501)], "a long, b long")
    found = dict(map(tuple, linking.groups(links).collect()))
    assert found == {k: 0 for k in range(101)} | {500: 500, 501: 500}


def test_every_pair_of_short_names_within_two_edits_is_found(spark):
    names = ["".join(letters) for size in range(7) for letters in itertools.product("ab", repeat=size)] + ["abcdefghij", "cdefghij", "abcdefghijkl", "bcdxefghij"]
    rows = spark.createDataFrame([(k, name, "one key") for k, name in enumerate(names)], "id long, name string, key string")
    found = {tuple(sorted(pair)) for pair in linking.similar_names(rows).collect()}
    assert found == {(i, k) for k in range(len(names)) for i in range(k) if _edits(names[i], names[k]) <= 2}


def test_parts_of_names_are_not_broadcast(spark, scratch_dir, capsys):
    """Size estimates miss how many rows the parts of names make, which must not all meet in one process."""
    rows = spark.createDataFrame([(k, f"name {k}", "one key") for k in range(50)], "id long, name string, key string")
    rows.write.parquet(f"{scratch_dir}/names")
    linking.similar_names(spark.read.parquet(f"{scratch_dir}/names")).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "slot" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
