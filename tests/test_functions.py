"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from scorewright.functions import points
from scorewright.functions.csv_records import parse_number, split_record
from scorewright.functions.probability import (
    assign_train_test_split,
    log_loss,
    log_odds,
    sigmoid,
)
from scorewright.functions.times import timestamp_literal, parse_time, elapsed_days
from scorewright.runtime import create_small_df
from tests.support import session_settings, collect_sorted_rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column expression maps each input to its expected output."""

    def assert_maps(expression, data_type: str, cases: dict) -> None:
        input_df = create_small_df(
            spark, enumerate(cases), f"place int, value {data_type}"
        )
        results = [
            result
            for _, result in collect_sorted_rows(
                input_df.select("place", expression(col("value")))
            )
        ]
        assert results == [
            pytest.approx(value) if isinstance(value, float) else value
            for value in cases.values()
        ]

    return assert_maps


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(check):
    invalid = [
        "0000-00-00 00:00:00",
        "2019-05-00 00:00:00",
        "2019-02-29 00:00:00",
        "2019-5-1 00:00:00",
        "2019-05-01",
    ]
    invalid += [
        "2019-05-01 00:00:60",
        "2019-05-01 00:00:00 ",
        "2019-05-01 00:00:00\n",
        "2019-05-01 00:00:00.5",
        None,
    ]
    check(
        parse_time,
        "string",
        {
            "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
            **dict.fromkeys(invalid),
        },
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_elapsed_days_counts_whole_days_in_any_session_time_zone(spark, check, zone):
    cases = {
        datetime(2015, 4, 8): 1728,
        datetime(2019, 7, 1, 0, 30): 182,
        datetime(2019, 12, 30): 1,
        datetime(2019, 12, 30, 12): 0,
        datetime(2019, 12, 31, 0, 0, 0, 1): -1,
        datetime(2020, 1, 1): -1,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        check(
            lambda start: elapsed_days(start, timestamp_literal(date(2019, 12, 31))),
            "timestamp_ntz",
            cases,
        )


def test_linear_points_are_capped_and_preserve_nulls(check):
    check(
        lambda value: points.linear_points(value, 5, cap=100),
        "bigint",
        {19: 95, 20: 100, 2**62: 100, None: None},
    )


def test_code_points_pass_through_unmapped_codes(check):
    check(
        lambda value: points.code_points(value, {1: 100, 3: 0}),
        "int",
        {1: 100, 3: 0, 4: 4, None: None},
    )


def test_tier_upper_bounds_are_inclusive(check):
    cases = {-1.0: 10, 1000.0: 10, 1000.5: 30, 10_000.0: 30, 10_001.0: 100, None: None}
    check(
        lambda value: points.tier_points(value, {10_000: 30, 1000: 10}, above=100),
        "double",
        cases,
    )


def test_min_max_points_are_zero_for_constant_column(check):
    check(
        lambda value: points.min_max_points(value, 2, 6),
        "int",
        {2: 0, 3: 25, 6: 100, None: None},
    )
    check(lambda value: points.min_max_points(value, 2, 2), "int", {2: 0, None: None})


def test_safe_ratio_is_zero_for_zero_denominator_even_with_null_numerator(check):
    check(
        lambda value: points.safe_ratio(lit(3), value),
        "int",
        {0: 0, 2: 1.5, None: None},
    )
    check(
        lambda value: points.safe_ratio(lit(None).cast("int"), value),
        "int",
        {0: 0, 2: None},
    )


def test_weighted_mean_normalizes_weights(check):
    check(
        lambda value: points.weighted_mean([(value, 0.1), (lit(100), 0.3)]),
        "int",
        {20: 80.0, None: None},
    )


def test_log_odds_and_log_loss_are_finite_at_zero_and_one(check):
    check(
        lambda value: sigmoid(log_odds(value)),
        "double",
        {0.0: 1e-6, 0.3: 0.3, 1.0: 1 - 1e-6, None: None},
    )
    check(
        log_loss,
        "double",
        {0.0: -math.log(1e-15), 0.5: math.log(2), 1.0: 0.0, None: None},
    )


def test_train_test_split_is_determined_by_key_and_seed(spark):
    def get_holdout_keys(df, seed=1000) -> set:
        return set(
            collect_sorted_rows(
                df.where(assign_train_test_split("id", seed=seed) == "test")
            )
        )

    holdout_keys = get_holdout_keys(spark.range(10_000))
    assert abs(len(holdout_keys) - 2000) <= 161
    assert get_holdout_keys(spark.range(5000).repartition(7)) == {
        key for key in holdout_keys if key[0] < 5000
    }
    assert get_holdout_keys(spark.range(10_000), seed=1) != holdout_keys


def test_records_split_on_commas_outside_quotes(check):
    records = {
        "a,,c,": ["a", "", "c", ""],
        ',"x, y","say ""hi""",""': ["", "x, y", 'say "hi"', ""],
        ' a ,"b\nc"': [" a ", "b\nc"],
        '"' + 'x""' * 200_000 + '"': ['x"' * 200_000],
        **dict.fromkeys(['a"b,c', '"a"b,c', '"a,b', ' "a",b', '"a""']),
    }
    check(split_record, "string", records)


def test_parse_number_accepts_only_finite_ascii_numbers(check):
    invalid = [
        "",
        " 1",
        "+1",
        ".5",
        "5.",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "３５",
        "1\n",
    ]
    check(
        parse_number,
        "string",
        {"-0.5": -0.5, "007": 7.0, "1e+05": 1e5, "2E-1": 0.2, **dict.fromkeys(invalid)},
    )
