"""Widening, cleaning up and auditing a feature table, on rows that the tests build."""

import datetime as dt

import pytest

from candlewick.plans.table_care import add_columns, audit
from candlewick.schema import FEATURE_COLUMNS, FEATURES
from candlewick.sources.feature_table import FeatureTable
from candlewick.sources.tables import input_bytes

DAY = dt.date(2025, 3, 4)


def rows(spark, *given):
    """Feature rows; what isn't given is null, flags are false."""
    flags = dict.fromkeys(["buy_flag", "sell_flag", "golden_cross", "death_cross"], False)
    filled = [{"date": DAY, "open": 1.0, "high": 2.0, "low": 1.0, "close": 2.0, "volume": 5} | flags | r for r in given]
    return spark.createDataFrame([tuple(r.get(c) for c in FEATURE_COLUMNS) for r in filled], FEATURES)


def test_new_columns_fill_history_and_leave_readers_and_writers_alone(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "features"))
    with pytest.raises(ValueError):
        add_columns(table, rows(spark))
    table.replace(rows(spark, {"ticker": "A"}, {"ticker": "B"}, {"ticker": "C", "date": None}))
    before = table.read().select(*FEATURE_COLUMNS)
    kept = before.collect()
    values = spark.createDataFrame([("A", DAY, 1.5), ("X", DAY, 9.0)], "ticker string, date date, risk double")
    assert sorted((r.ticker, r.risk) for r in add_columns(table, values).collect()) == [("A", 1.5), ("B", None), ("C", None)]
    assert sorted(before.collect()) == sorted(kept) == sorted(table.read().select(*FEATURE_COLUMNS).collect())

    add_columns(table, values.withColumn("risk", values.risk * 2))
    assert table.versions() == [1, 2]
    table.append(rows(spark, {"ticker": "D"}))
    table.append(rows(spark, {"ticker": "E"}).selectExpr("*", "7 as risk", "8 as unknown"))
    assert table.read().columns == [*FEATURE_COLUMNS, "risk"]
    assert sorted((r.ticker, r.risk) for r in table.read().collect())[-2:] == [("D", None), ("E", 7.0)]
    add_columns(table, values.withColumnRenamed("risk", "other"))
    assert table.read().columns == [*FEATURE_COLUMNS, "risk", "other"]
    assert sorted(r.risk or 0 for r in table.read().collect()) == [0, 0, 0, 1.5, 7.0]


def test_vacuum_deletes_only_expired_versions_of_its_own(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)
    earlier = FeatureTable(spark, str(tmp_path / "features"))
    earlier.replace(rows(spark, {"ticker": "A"}), published_at=at(1))
    table = FeatureTable(spark, earlier.root)
    for day in (2, 5, 9):
        table.replace(rows(spark, *[{"ticker": str(i)} for i in range(day)]), published_at=at(day))
    seen = lambda found: [(r.version, r.state, r.rows) for r in found.orderBy("version").collect()]
    # Version 2 was replaced exactly five days earlier; version 1 was written by another table object.
    assert seen(table.vacuum(at(10), 5)) == [(1, "expired", 1), (2, "expired", 0), (3, "kept", 5), (4, "current", 9)]
    assert seen(table.vacuum(at(10), 5)) == [(1, "expired", 1), (3, "kept", 5), (4, "current", 9)]
    assert table.read().count() == 9
    assert seen(table.vacuum(at(30), 5)) == [(1, "expired", 1), (3, "expired", 0), (4, "current", 9)]
    table.replace(rows(spark, {"ticker": "Z"}))
    assert table.versions() == [1, 4, 5]


def test_audit_names_what_differs(spark):
    same = {"ticker": "SAME", "close": 3.0, "volume": None}
    stored = rows(spark, same, {"ticker": "NEAR", "close": 1e6}, {"ticker": "PRICE"}, {"ticker": "FLAG"}, {"ticker": "OLD", "buy_flag": True}, {"ticker": "VOLUME", "volume": 10**12})
    current = rows(
        spark,
        same | {"rsi": 50.0},
        {"ticker": "NEAR", "close": 1e6 + 1e-4},
        {"ticker": "PRICE", "high": None},
        {"ticker": "FLAG", "death_cross": True},
        {"ticker": "VOLUME", "volume": 10**12 + 1},
        {"ticker": "NEW"},
    )
    assert sorted(map(tuple, audit(stored, current).collect())) == [
        ("FLAG", DAY, "changed", 2.0, 2.0, True),
        ("NEW", DAY, "missing", None, 2.0, False),
        ("OLD", DAY, "orphaned", 2.0, None, True),
        ("PRICE", DAY, "changed", 2.0, 2.0, False),
        ("VOLUME", DAY, "changed", 2.0, 2.0, False),
    ]
    assert audit(stored, stored).isEmpty()


def test_audit_of_a_large_table_is_shared_among_more_tasks(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "features"))
    table.replace(rows(spark, {"ticker": "A"}, {"ticker": "B"}, {"ticker": "C"}))
    current = rows(spark, {"ticker": "A"}, {"ticker": "B", "close": 3.0})
    found = audit(table.read(), current, task_bytes=input_bytes(table.read()) // 20)
    assert found.rdd.getNumPartitions() >= 20
    assert sorted((r.ticker, r.finding) for r in found.collect()) == [("B", "changed"), ("C", "orphaned")]
