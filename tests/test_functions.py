"""Column functions and record transforms on small rows built here, odd values included."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from recallkit.functions import compact_date, int32_text, iso_date
from recallkit.operators.counts import ingest_counts
from recallkit.operators.enrichment import add_duration, duration_as_of, explode_locations, flag_high_risk
from recallkit.operators.periods import month_windows, previous_month_bounds

D = datetime.date


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_event_ids(spark):
    rows = one_col(spark, ["70001", " 42 ", "", "x", "12.7", "2147483648", "-7", None]).select(
        int32_text("v").alias("i")).collect()
    assert [r.i for r in rows] == [70001, 42, None, None, None, None, -7, None]


def test_event_id_strict_raises(spark):
    with pytest.raises(PySparkException):
        one_col(spark, ["12", "x"]).select(int32_text("v", strict=True)).collect()


def test_compact_dates(spark):
    values = ["20240229", "02121207", "20230229", "", "2024-02-29", "2024011", " 20240229", None]
    rows = one_col(spark, values).select(compact_date("v").alias("d")).collect()
    assert [r.d for r in rows] == [D(2024, 2, 29), D(212, 12, 7), None, None, None, None, None, None]


def test_compact_date_strict_raises(spark):
    with pytest.raises(PySparkException):
        one_col(spark, ["20240101", "20230229"]).select(compact_date("v", strict=True)).collect()


def test_iso_dates(spark):
    rows = one_col(spark, ["2024-02-29", "2023-02-29", "20240229", None]).select(
        iso_date("v").alias("d")).collect()
    assert [r.d for r in rows] == [D(2024, 2, 29), None, None, None]


def test_high_risk_is_exact(spark):
    rows = one_col(spark, ["Class I", "Class II", "class i", "Class I ", None], "classification").transform(
        flag_high_risk).collect()
    assert [r.is_high_risk for r in rows] == [True, False, False, False, False]


def test_durations(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 15), D(2024, 3, 1)), (D(2024, 1, 15), D(2024, 1, 15)),
         (D(2024, 1, 15), D(2024, 1, 10)), (D(2024, 1, 15), D(9999, 12, 31)),
         (D(2024, 1, 15), None), (None, D(2024, 1, 1))],
        "recall_initiation_date date, termination_date date")
    assert [r.recall_duration for r in df.transform(add_duration).collect()] == [
        46, 0, -5, 2913159, 2913159, None]
    as_of = df.transform(duration_as_of, as_of="2024-02-01").collect()
    assert [r.recall_duration for r in as_of] == [46, 0, -5, 17, 17, None]
    assert [r.is_open for r in as_of] == [False, False, False, True, True, False]


def test_locations(spark):
    cases = {"CA, NV,  OR": ["CA", "NV", "OR"], "NY,,NJ,": ["NY", "", "NJ", ""],
             "TX, TX": ["TX", "TX"], "Sold in FL, GA, and AL.": ["Sold in FL", "GA", "and AL."],
             "": [""], "a;b": ["a;b"]}
    for pattern, expected in cases.items():
        got = one_col(spark, [pattern], "distribution_pattern").transform(explode_locations).collect()
        assert [r.distribution_location for r in got] == expected
    assert one_col(spark, [None], "distribution_pattern").transform(explode_locations).count() == 0


def test_previous_month_rolls_back_in_january():
    assert previous_month_bounds("2024-01-10") == (D(2023, 12, 1), D(2023, 12, 31))
    assert previous_month_bounds(D(2024, 3, 31)) == (D(2024, 2, 1), D(2024, 2, 29))


def test_month_windows(spark):
    df = spark.createDataFrame([(D(2024, 2, 10),), (None,)], "report_date date")
    rows = df.transform(month_windows, prefix="recalls").collect()
    assert (rows[0].month_start, rows[0].month_end, rows[0].file_name) == (
        "20240201", "20240229", "recalls_2024_02.json")
    assert (rows[1].month_start, rows[1].month_end, rows[1].file_name) == (None, None, None)


def test_ingest_counts_of_no_rows_is_empty(spark):
    assert ingest_counts(spark.createDataFrame([], "report_date date")).count() == 0


def test_ingest_counts_total_and_null_month(spark):
    df = spark.createDataFrame([(D(2024, 1, 2),), (D(2024, 1, 30),), (None,)], "report_date date")
    rows = {(r.report_month, r.is_total): r.records for r in ingest_counts(df).collect()}
    assert rows == {(D(2024, 1, 1), False): 2, (None, False): 1, (None, True): 3}


patterns = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab ,;\t")), max_size=12))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(patterns, min_size=1, max_size=8))
def test_location_count_law(spark, values):
    df = one_col(spark, values, "distribution_pattern")
    expected = sum(v.count(",") + 1 for v in values if v is not None)
    assert df.transform(explode_locations).count() == expected


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aZ -é ")), max_size=10))
