"""Staged and stored rows come back as they were, whatever went wrong before."""

import datetime as dt

import pytest

from candlewick.schema import FEATURE_COLUMNS, FEATURES
from candlewick.sources.feature_table import FeatureTable
from candlewick.sources.stage import read_stage, write_stage


def feature_rows(spark, *rows):
    """Feature rows with a ticker, a date and a volume; all else is null."""
    filled = [{"ticker": t, "date": d, "volume": v} for t, d, v in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in FEATURE_COLUMNS) for r in filled], FEATURES)


def test_stage_keeps_spaces_quotes_and_large_volumes(spark, tmp_path):
    day = dt.date(2025, 3, 4)
    rows = feature_rows(spark, (" A ", day, 9007199254740993), ('B"x,y', None, None), ("C\\", day, 1))
    back = read_stage(spark, write_stage(rows, str(tmp_path), "2025-03-04"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_a_retry_after_a_failed_write_succeeds(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "features"))
    bad = feature_rows(spark, ("A", dt.date(2025, 3, 4), 1)).selectExpr("* except (volume)", "raise_error('disk full') as volume")
    good = feature_rows(spark, ("A", dt.date(2025, 3, 4), 1), ("B", None, 2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(bad.withColumn("volume", bad.volume.cast("bigint")))
    assert table.read() is None
    table.replace(good)
    assert table.read().count() == 2 and table.mark() == dt.date(2025, 3, 4)
    table.append(feature_rows(spark, ("C", None, 3)))
    assert table.read().where("date is null").count() == 2


def test_a_half_finished_append_is_never_visible(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "features"))
    day = dt.date(2025, 3, 4)
    table.append(feature_rows(spark, ("A", day, 1)))
    table.append(feature_rows(spark, ("B", day, 2)))
    (tmp_path / "features/version=00000001/load=00000002/_SUCCESS").unlink()
    assert [r.ticker for r in table.read().collect()] == ["A"]
    table.append(feature_rows(spark, ("B", dt.date(2024, 3, 4), 2)))
    assert sorted(r.ticker for r in table.read().collect()) == ["A", "B"]
    assert [r.ticker for r in table.read_since(day).collect()] == ["A"] and table.mark() == day


def test_an_empty_table_has_no_mark(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "features"))
    assert table.read() is None and table.mark() is None
    table.append(feature_rows(spark, ("A", None, 1)).where("false"))
    assert table.read().count() == 0 and table.mark() is None
