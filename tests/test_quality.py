import datetime as dt

import pytest

from candlewick.operators.quality import QualityGateError, quality_report, validate

D = dt.date(2025, 1, 2)
SCHEMA = "ticker string, date date, close double"


def report(spark, rows):
    return {r["check"]: (r["violations"], r["blocking"]) for r in quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_clean_batch_passes(spark):
    rows = [("A", D, 1.0), ("B", D, 2.0), ("A", D + dt.timedelta(days=1), None)]
    validate(spark.createDataFrame(rows, SCHEMA))
    assert report(spark, rows) == {
        "null_date": (0, False), "duplicate_key": (0, False), "close_positive": (0, False)
    }


def test_each_fault_is_found(spark):
    with pytest.raises(QualityGateError) as e:
        validate(spark.createDataFrame([("A", None, 1.0)], SCHEMA))
    assert e.value.check == "null_date"
    with pytest.raises(QualityGateError) as e:
        validate(spark.createDataFrame([("A", D, 1.0), ("A", D, 2.0)], SCHEMA))
    assert e.value.check == "duplicate_key"
    for bad in (0.0, -1.0):
        with pytest.raises(QualityGateError) as e:
            validate(spark.createDataFrame([("A", D, bad)], SCHEMA))
        assert e.value.check == "close_positive"


def test_first_failure_blocks(spark):
    rows = [("A", None, 1.0), ("A", D, 1.0), ("A", D, -1.0)]
    r = report(spark, rows)
    assert r == {"null_date": (1, True), "duplicate_key": (1, False), "close_positive": (1, False)}
    with pytest.raises(QualityGateError) as e:
        validate(spark.createDataFrame(rows, SCHEMA))
    assert e.value.check == "null_date"


def test_null_keys_compare_equal(spark):
    r = report(spark, [(None, None, 1.0), (None, None, 1.0)])
    assert r["duplicate_key"] == (1, False)
