"""Tables with one current row per key: results against a dictionary, and which files an update touches."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from billreach.operators.kept_tables import read_kept, upsert

SCHEMA = "run_id string, ban string, status string, version int"
KEYS = ("run_id", "ban")


def files(table: Path) -> dict[str, int]:
    return {str(f): f.stat().st_mtime_ns for f in table.rglob("*.parquet")}


@pytest.mark.parametrize("folders", [(), ("run_id",)])
def test_updates_equal_a_dictionary(spark, tmp_path, folders):
    draw = random.Random(3)
    table, want = str(tmp_path / "table"), {}
    for step in range(3):
        rows = [(draw.choice(["0012", "12", None]), str(draw.randrange(12)), f"{step}-{i}", draw.randrange(4)) for i in range(30)]
        best = {}
        for r in rows:
            best[r[:2]] = max(best.get(r[:2], r), r, key=lambda x: (x[3], x[2]))
        for key, r in best.items():
            if key not in want or r[3] >= want[key][3]:
                want[key] = r
        incoming = spark.createDataFrame(rows, SCHEMA)
        upsert(incoming, table, KEYS, "version", folders, parts=4)
        assert sorted(map(repr, map(tuple, read_kept(incoming, table).collect()))) == sorted(map(repr, want.values()))


def test_an_update_rewrites_only_the_folders_of_its_keys(spark, tmp_path):
    table = tmp_path / "table"
    first = spark.createDataFrame([(run, str(i), "new", 1) for run in ("a", "b") for i in range(200)], SCHEMA)
    upsert(first, str(table), KEYS, "version", ("run_id",))
    before = files(table)
    upsert(spark.createDataFrame([("a", "7", "changed", 2)], SCHEMA), str(table), KEYS, "version", ("run_id",), parts=5)
    after = files(table)
    gone = {Path(f).parent for f in before if after.get(f) != before[f]}
    assert len(gone) == 1 and "run_id=a" in str(gone) and len({Path(f).parent for f in before}) == 32
    rows = read_kept(first, str(table))
    assert rows.count() == 400 and [tuple(r) for r in rows.where("version = 2").collect()] == [("a", "7", "changed", 2)]


def test_an_empty_update_changes_nothing(spark, tmp_path):
    table, empty = tmp_path / "table", spark.createDataFrame([], SCHEMA)
    for rows in ([], [("a", "1", "new", 1)]):
        upsert(spark.createDataFrame(rows, SCHEMA), str(table), KEYS, "version")
        before = files(table)
        upsert(empty, str(table), KEYS, "version")
        assert files(table) == before and read_kept(empty, str(table)).count() == len(rows)
