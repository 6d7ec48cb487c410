import operator
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from sparkmart import quality
from sparkmart.quality.comparisons import (
    EQUAL_ROWCOUNT_FAILURES,
    EQUALITY_FAILURES,
    FEWER_ROWS_FAILURES,
)
from sparkmart.quality.profile import profile_columns
from sparkmart.quality.suite import store_check_failures
from tests.builders import parse_ts
from tests.compare import assert_rows, rows

GROUPED_SCHEMA = "g string, v int"


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize(
    "data", [[], [("a", None), ("a", None)]], ids=["empty", "all null"]
)
def test_value_checks_pass_on_empty_or_all_null_input(frame, data):
    df = frame(GROUPED_SCHEMA, data)
    results = [
        quality.check_accepted_range(df, "v", 0, 1),
        quality.check_expression_is_true(df, "v > 0"),
        quality.check_accepted_values(df, "v", [1]),
        quality.check_not_accepted_values(df, "v", [1]),
        quality.check_not_empty_string(df, F.col("v").cast("string")),
        quality.check_not_constant(df, "v"),
        quality.check_unique(df, "v"),
        quality.check_recency(df, F.timestamp_seconds("v"), "day", 1),
        quality.check_sequential_values(df, "v"),
        quality.check_relationships_where(df, "v", df, "v"),
        quality.check_equality(df, df),
        quality.check_cardinality_equality(df, "v", df, "v"),
    ]
    assert [rows(failures_df) for failures_df in results] == [[]] * len(results)


def test_not_null(frame):
    assert rows(
        quality.check_not_null(frame(GROUPED_SCHEMA, [("a", None), ("b", 0)]), "v")
    ) == [("a", None)]


def test_accepted_range(frame):
    df = frame("v int, top int", [(0, 5), (1, 5), (5, 5), (6, 5), (0, None), (9, None)])
    assert_rows(
        quality.check_accepted_range(df, "v", 1, F.col("top")),
        [(0, 5), (6, 5), (0, None)],
    )
    assert_rows(
        quality.check_accepted_range(df, "v", max_value=6, inclusive=False),
        [(6, 5), (9, None)],
    )
    assert rows(quality.check_accepted_range(df, "v")) == []


def test_expression_is_true(frame):
    df = frame("v int", [0, 0, 1, None])
    assert rows(quality.check_expression_is_true(df, "v > 0")) == [(0,), (0,)]
    assert rows(quality.check_expression_is_true(df, "< 1", column="v")) == [(1,)]


def test_allow_and_deny_lists(frame):
    df = frame("v string", ["a", "A", "A", "", None])
    assert_rows(quality.check_accepted_values(df, "v", ["a"]), [("A", 2), ("", 1)])
    assert_rows(quality.check_not_accepted_values(df, "v", ["A", "z"]), [("A",)])


def test_not_empty_string(frame):
    df = frame("v string", ["", "  ", "\t", "x", None])
    assert_rows(quality.check_not_empty_string(df, "v"), [("",), ("  ",)])
    assert_rows(quality.check_not_empty_string(df, "v", trim_whitespace=False), [("",)])


def test_failed_rows_query_can_reference_other_tables(frame):
    query = "SELECT v FROM {table} WHERE v > (SELECT max(v) FROM {limits})"
    assert rows(
        quality.check_failed_rows(
            frame("v int", [1, 5]), query, limits=frame("v int", [3])
        )
    ) == [(5,)]


def test_aggregate_checks(frame):
    df = frame(
        GROUPED_SCHEMA,
        [
            ("a", 1),
            ("a", 1),
            ("a", None),
            ("b", 1),
            ("b", 2),
            (None, None),
            (None, None),
        ],
    )
    assert rows(quality.check_at_least_one(df, "v", "g")) == [(None, 2)]
    assert rows(quality.check_at_least_one(df, "v")) == []
    assert rows(quality.check_at_least_one(df.limit(0), "v")) == [(0,)]
    assert rows(quality.check_not_constant(df, "v", "g")) == [("a", 1)]
    assert rows(quality.check_unique(df, "v")) == [(1, 3)]
    assert_rows(
        quality.check_unique_combination(df, ["g", "v"]), [("a", 1, 2), (None, None, 2)]
    )
    assert_rows(
        quality.check_not_null_proportion(df, "v", 0.5, 0.9, "g"),
        [("b", 1.0), (None, 0.0)],
    )


def test_not_null_proportion_threshold_is_inclusive(frame):
    assert (
        rows(
            quality.check_not_null_proportion(
                frame("v int", [1] * 19 + [None]), "v", 0.95
            )
        )
        == []
    )


def test_recency_by_timestamp_and_by_date(frame):
    timestamps = [
        ("old", "2025-01-08 23:00"),
        ("same day", "2025-01-09 01:00"),
        ("on limit", "2025-01-09 12:00"),
    ]
    df = frame(
        "g string, t timestamp_ntz", [(group, parse_ts(ts)) for group, ts in timestamps]
    )
    options = {"group_by": "g", "now": parse_ts("2025-01-10 12:00")}
    assert_rows(
        quality.check_recency(df, "t", "day", 1, **options).select("g"),
        [("old",), ("same day",)],
    )
    stale_by_date_df = quality.check_recency(
        df, "t", "day", 1, ignore_time_component=True, **options
    )
    assert rows(stale_by_date_df) == [("old", date(2025, 1, 8), date(2025, 1, 9))]


@pytest.mark.parametrize("copies", [0, 100])
@pytest.mark.parametrize("grouped", [True, False])
def test_sequential_values_matches_python_reference(frame, as_if_huge, grouped, copies):
    rng = random.Random(1)
    data = [
        (rng.choice(["a", "a", "b", None]), rng.choice([8, None, *range(0, 200, 2)]))
        for _ in range(300)
    ]
    data += [("a", 8)] * copies
    sorted_rows = sorted(
        [(g, v) if grouped else (v,) for g, v in data if v is not None], key=nulls_first
    )
    expected = [
        (*curr, prev[-1])
        for prev, curr in zip(sorted_rows, sorted_rows[1:])
        if prev[:-1] == curr[:-1] and prev[-1] + 2 != curr[-1]
    ]
    failures_df = quality.check_sequential_values(
        frame(GROUPED_SCHEMA, data), "v", 2, group_by="g" if grouped else ()
    )
    assert failures_df.columns[-1] == "previous_v"
    assert_rows(failures_df, expected)


def test_sequential_values_supports_timestamps_and_dates(frame):
    timestamps = [parse_ts(f"2025-03-{day:02d} 02:30") for day in (8, 9, 10, 12)]
    df = frame("t timestamp_ntz, d date", [(ts, ts.date()) for ts in timestamps])
    assert rows(quality.check_sequential_values(df, "t", datepart="day")) == [
        (timestamps[3], timestamps[2])
    ]
    assert rows(quality.check_sequential_values(df, "d", datepart="day")) == [
        (timestamps[3].date(), timestamps[2].date())
    ]


def test_sequential_values_does_not_overflow_at_int64_max(frame):
    int64_max = 2**63 - 1
    assert rows(
        quality.check_sequential_values(
            frame("v bigint", [int64_max - 1, int64_max, int64_max]), "v"
        )
    ) == [(int64_max, int64_max)]


@pytest.mark.parametrize("copies", [0, 40])
@pytest.mark.parametrize(
    "gaps, in_step, zero_length",
    [
        ("allowed", operator.le, True),
        ("not_allowed", operator.eq, False),
        ("required", operator.lt, True),
    ],
)
def test_mutually_exclusive_ranges_matches_python_reference(
    frame, as_if_huge, gaps, in_step, zero_length, copies
):
    rng = random.Random(2)
    starts = [rng.randrange(120) for _ in range(150)]
    data = [
        (rng.choice(["a", "a", None]), start, start + rng.randrange(-1, 4))
        for start in starts
    ]
    data += [("a", 5, 5)] * copies + [
        ("a", None, 3),
        ("a", None, None),
        ("b", 1, None),
        ("c", 1, 2),
    ]
    sorted_rows = sorted(data, key=nulls_first)
    expected = []
    for (group, lower, upper), next_row in zip(sorted_rows, [*sorted_rows[1:], None]):
        is_last = next_row is None or next_row[0] != group
        is_valid = None not in (lower, upper) and (
            lower < upper or zero_length and lower == upper
        )
        if not (is_valid and (is_last or in_step(upper, next_row[1]))):
            expected.append((group, lower, upper, None if is_last else next_row[1]))
    df = frame("g string, a int, b int", data)
    assert_rows(
        quality.check_mutually_exclusive_ranges(df, "a", "b", "g", gaps, zero_length),
        expected,
    )


def test_mutually_exclusive_ranges_rejects_invalid_gaps_option(frame):
    with pytest.raises(ValueError):
        quality.check_mutually_exclusive_ranges(
            frame("a int, b int", []), "a", "b", gaps="sometimes"
        )


@pytest.fixture
def sides(frame):
    left_rows = [
        ("same", 1),
        ("more", 1),
        ("more", 1),
        ("more", 2),
        ("only a", 1),
        (None, None),
    ]
    right_rows = [("same", 1), ("more", 1), ("only b", 1), (None, None), (None, None)]
    return frame(GROUPED_SCHEMA, left_rows), frame(GROUPED_SCHEMA, right_rows)


def test_equal_rowcount(sides):
    result_df, failure_count = store_check_failures(
        "rows", quality.check_equal_rowcount(*sides, "g"), EQUAL_ROWCOUNT_FAILURES
    )
    expected = [
        ("same", 1, 1, 0),
        ("more", 3, 1, 2),
        ("only a", 1, 0, 1),
        ("only b", 0, 1, 1),
        (None, 1, 2, 1),
    ]
    assert_rows(result_df, expected)
    assert failure_count == 5
    assert rows(quality.check_equal_rowcount(sides[0].limit(0), sides[1])) == [
        (0, 5, 5)
    ]


def test_fewer_rows_than(sides):
    result_df, failure_count = store_check_failures(
        "fewer", quality.check_fewer_rows_than(*sides, "g"), FEWER_ROWS_FAILURES
    )
    deltas = [("same", 1), ("more", 2), ("only a", 1), ("only b", 0), (None, 0)]
    assert_rows(result_df.select("g", "row_count_delta"), deltas)
    assert failure_count == 4


def test_equality_uses_set_semantics(sides):
    diff_df, failure_count = store_check_failures(
        "equality", quality.check_equality(*sides), EQUALITY_FAILURES
    )
    assert_rows(
        diff_df,
        [
            ("a_minus_b", "more", 2),
            ("a_minus_b", "only a", 1),
            ("b_minus_a", "only b", 1),
        ],
    )
    assert failure_count == 3 + abs(2 - 1)
    assert rows(quality.check_equality(*sides, compare_columns=["v"])) == [
        ("a_minus_b", 2)
    ]


def test_equal_tables_have_no_failures(sides):
    for df in (sides[0], sides[0].limit(0)):
        assert (
            store_check_failures(
                "equality", quality.check_equality(df, df), EQUALITY_FAILURES
            ).failure_count
            == 0
        )


def test_cardinality_equality(sides):
    diff_df = quality.check_cardinality_equality(
        sides[0], "v", sides[1].toDF("g", "other"), "other"
    )
    assert_rows(
        diff_df.filter("which_diff = 'a_minus_b'").drop("which_diff"),
        [(1, 4), (2, 1), (None, 1)],
    )
    assert_rows(
        diff_df.filter("which_diff = 'b_minus_a'").drop("which_diff"),
        [(1, 3), (None, 2)],
    )


def test_relationships_where(frame):
    child_df = frame("v int", [1, 2, 2, 4, None])
    parent_df = frame("p int", [1, 1, 2, None])
    assert rows(quality.check_relationships_where(child_df, "v", parent_df, "p")) == [
        (4,)
    ]
    assert rows(
        quality.check_relationships_where(
            child_df, "v", parent_df, "p", "v <> 4", "p < 2"
        )
    ) == [(2,), (2,)]


def test_schema(frame):
    df = frame("Id bigint, t timestamp_ntz, n bigint, extra string", [])
    expected_types = {"ID": "int64", "t": "timestamp", "n": "int", "gone": "date"}
    assert rows(quality.check_schema(df, expected_types, exact=True)) == [
        ("id", "bigint", "bigint", "ok"),
        ("t", "timestamp", "timestamp", "ok"),
        ("n", "int", "bigint", "wrong_type"),
        ("gone", "date", None, "missing"),
        ("extra", None, "string", "unexpected"),
    ]
    result_df = quality.check_schema(df, {"gone": "date"}, required=["extra", "needed"])
    assert rows(result_df.select("column_name", "status")) == [
        ("gone", "ok"),
        ("extra", "ok"),
        ("needed", "missing"),
    ]


def test_profile_columns(frame):
    populated_df = frame(
        "s string, x double",
        [("", 0.0), ("", -0.0), ("a", None), (None, None), ("A", 1.0)],
    )
    assert_rows(
        profile_columns({"filled": populated_df, "empty": frame("n int", [])}),
        [
            ("filled", "s", 5, 1, 2, 3, 1),
            ("filled", "x", 5, 2, 0, 2, 1),
            ("empty", "n", 0, 0, 0, 0, 0),
        ],
    )


def test_profile_columns_handles_wide_table(spark):
    wide_df = spark.range(3).select(*[F.col("id").alias(f"c.{i}") for i in range(70)])
    assert_rows(
        profile_columns({"wide": wide_df}),
        [("wide", name, 3, 0, 0, 3, 0) for name in wide_df.columns],
    )
