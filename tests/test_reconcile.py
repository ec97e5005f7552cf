"""Comparing tables, exact percentiles and repeated compaction.  Rows are made up for the tests."""

import random

from tidelake.operators.maintenance import compact_files
from tidelake.operators.reconcile import differing_rows, exact_percentile
from tidelake.operators.table import Table
from tidelake.session import fresh_dir


def test_differences_match_a_plain_comparison(spark):
    rng = random.Random(2)
    side = lambda: {f"k{i}": (rng.choice(["a", None]), rng.choice(["a", None])) for i in range(60) if rng.random() < 0.9}
    left, right = side(), side()
    frame = lambda rows: spark.createDataFrame([(k, *v) for k, v in rows.items()], "key string, x string, y string")
    expected = {k: "missing" if k not in right else "extra" if k not in left else "different"
                for k in left.keys() | right.keys() if left.get(k) != right.get(k)}
    for ranges in (1, 7, 4096):
        assert {r.key: r.status for r in differing_rows(frame(left), frame(right), "key", ranges).collect()} == expected
    assert differing_rows(frame(left), frame(left), "key").collect() == []


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {"one": [5], "same": [7] * 50, "wide": [rng.randint(-10**13, 10**13) for _ in range(500)], "small": [rng.randint(0, 9) for _ in range(101)]}
    table = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [("none", None)], "g string, v long")
    for percent in (1, 50, 99, 100):
        found = {r.g: r.percentile for r in exact_percentile(table, ["g"], "v", percent).collect()}
        assert found == {g: sorted(v)[-(-percent * len(v) // 100) - 1] for g, v in groups.items()}
    assert exact_percentile(table.where("false"), ["g"], "v", 99).collect() == []


def test_second_compaction_does_nothing(spark):
    table = Table.create(spark, fresh_dir(spark, "pack"), "k long, part string", partition_by=["part"])
    for i in range(3):
        table.append(spark.range(4).selectExpr("id AS k", "CASE WHEN id % 2 = 0 THEN 'a' END AS part"))
    before = sorted(map(str, table.read().collect()))
    assert compact_files(table) is not None
    assert compact_files(table) is None and len(table.versions()) == 4
    assert sorted(map(str, table.read().collect())) == before
