from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sparkmart import operators
from sparkmart.operators.series import repeat_rows
from tests.compare import assert_rows, rows


def test_select_except_ignores_case_and_unknown_columns(frame):
    df = frame("a int, `b.c` int, D int", [(1, 2, 3)])
    assert operators.select_except(df, ["d", "nope"], "x_", "_y").columns == [
        "x_a_y",
        "x_b.c_y",
    ]
    assert operators.select_except(df, df.columns).columns == []


def test_select_except_selects_join_side_by_alias(frame):
    left_df = frame("k int, v int", [(1, 2)]).alias("l")
    right_df = frame("k int, v int", [(1, 3)]).alias("r")
    joined_df = left_df.join(right_df, F.col("l.k") == F.col("r.k"))
    assert rows(operators.select_except(joined_df, ["k"], relation_alias="r")) == [(3,)]


def test_blank_to_null_does_not_trim_whitespace(frame):
    df = frame("`a.a` string, b string, n int", [("", "", 0), (" ", "NA", None)])
    assert_rows(operators.blank_to_null(df), [(None, None, 0), (" ", "NA", None)])
    assert_rows(operators.blank_to_null(df, ["B"]), [("", None, 0), (" ", "NA", None)])


def test_with_scalar_uses_default_only_for_empty_subquery(frame):
    df = frame("k int", [1])
    values_df = frame("v int, other int", [(5, 0), (9, 0), (None, 0)])
    assert rows(operators.with_scalar(df, "s", values_df.sort(F.desc("v")), 7)) == [
        (1, 9)
    ]
    assert rows(operators.with_scalar(df, "s", values_df.sort("v"), 7)) == [(1, None)]
    assert rows(operators.with_scalar(df, "s", values_df.filter("v < 0"), 7)) == [
        (1, 7)
    ]


def test_deduplicate_keeps_full_top_ranked_rows_and_null_keys(frame):
    df = frame(
        "k string, version int, v string",
        [("a", 1, "x"), ("a", 2, None), (None, 1, "y"), (None, 1, "y")],
    )
    assert_rows(
        operators.deduplicate(df, "k", F.desc("version")),
        [("a", 2, None), (None, 1, "y")],
    )


def test_deduplicate_applies_partial_group_limit_before_shuffle(spark):
    plan = (
        operators.deduplicate(spark.range(100), F.col("id") < 5, "id")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "row_number(), 1, Partial" in plan.toString()


def test_concat_frames_aligns_columns_by_name(frame):
    dfs = [
        frame("a int, b int", [(1, 2)]),
        frame("b int, a int", [(2, 1)]),
        frame("c int", [3]),
    ]
    assert_rows(
        operators.concat_frames(dfs), [(1, 2, None), (1, 2, None), (None, None, 3)]
    )
    with pytest.raises(ValueError):
        operators.concat_frames([])


def test_union_relations(frame):
    tables = {
        "x": frame("id int, n string", [(1, "pi")]),
        "y": frame("N int, ID int, c string", [(7, 2, "red")]),
    }
    union_df = operators.union_relations(tables)
    assert union_df.columns == ["source_relation", "id", "n", "c"]
    assert_rows(union_df, [("x", 1, "pi", None), ("y", 2, "7", "red")])
    filtered_df = operators.union_relations(
        tables, include=["N"], source_column_name=None, where="id > 1"
    )
    assert rows(filtered_df) == [("7",)]
    assert_rows(
        operators.union_relations(tables, {"Id": "string"}, exclude=["N", "c"]),
        [("x", "1"), ("y", "2")],
    )


@pytest.mark.parametrize(
    "choice",
    [{"include": ["a"], "exclude": ["b"]}, {"exclude": ["A"]}, {"include": ["z"]}],
)
def test_union_relations_rejects_invalid_column_selection(frame, choice):
    with pytest.raises(ValueError):
        operators.union_relations({"x": frame("a int", [1])}, **choice)


@pytest.fixture
def shirts(frame):
    stock = [
        ("S", "red", 2),
        ("S", "red", 2),
        ("S", "sky's edge", 5),
        (None, "red", 1),
        ("L", None, 9),
    ]
    return frame("size string, colour string, n int", stock)


def test_pivot_fills_missing_values_with_zero(shirts):
    wide_df = operators.pivot(
        shirts,
        "size",
        "colour",
        ["red", "sky's edge"],
        quote_identifiers=False,
        suffix=" n",
    )
    assert wide_df.columns == ["size", "red_n", "skys_edge_n"]
    assert_rows(wide_df, [("S", 2, 1), (None, 1, 0), ("L", 0, 0)])


def test_pivot_options(shirts):
    options = {"then_value": "n", "else_value": None}
    assert rows(
        operators.pivot(shirts, [], "colour", ["red"], distinct=True, **options)
    ) == [(3,)]
    assert rows(
        operators.pivot(shirts, [], "n", [2, 10], agg="min", cmp=">", **options)
    ) == [(5, None)]
    assert rows(operators.pivot(shirts, [], "colour", ["%ED%"], cmp="ilike")) == [(4,)]
    with pytest.raises(ValueError):
        operators.pivot(shirts, [], "n", [1], cmp="~")


def test_pivot_with_dynamic_values(shirts, configure):
    values_df = operators.column_values(shirts, "colour")
    wide_df = operators.pivot(shirts, [], "colour", values_df, cmp="<=>")
    assert wide_df.first().asDict() == {"red": 3, "None": 1, "sky's edge": 1}
    configure("spark.sql.pivotMaxValues", 2)
    with pytest.raises(ValueError):
        operators.pivot(shirts, [], "colour", values_df)


def test_unpivot_preserves_null_values(frame):
    df = frame("Id int, gone int, flag boolean, `a.b` int", [(1, 0, True, None)])
    long_df = operators.unpivot(
        df, exclude=["ID"], remove=["GONE"], field_name="f", value_name="v"
    )
    assert long_df.columns == ["Id", "f", "v"]
    assert_rows(long_df, [(1, "flag", "true"), (1, "a.b", None)])


def test_group_by_first(shirts):
    assert_rows(
        operators.group_by_first(shirts, 1, F.sum("n")), [("S", 9), (None, 1), ("L", 9)]
    )
    with pytest.raises(ValueError):
        operators.group_by_first(shirts, 4, F.sum("n"))


def test_column_values_breaks_ties_by_value(shirts):
    assert rows(operators.column_values(shirts, "size")) == [
        ("S", 3),
        (None, 1),
        ("L", 1),
    ]
    assert rows(operators.column_values(shirts, "size", F.max("n").desc(), 1)) == [
        ("L", 1)
    ]
    assert rows(operators.column_values(shirts, "size", where="n = 2")) == [("S", 2)]


def test_generate_series(spark):
    assert rows(operators.generate_series(spark, 3)) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError):
        operators.generate_series(spark, 0)


def test_date_spine_computes_offsets_from_start_date(spark):
    months_df = operators.date_spine(
        spark, "month", date(2024, 10, 31), date(2025, 1, 31)
    )
    assert months_df.columns == ["date_month"]
    assert rows(months_df) == [
        (date(2024, 10, 31),),
        (date(2024, 11, 30),),
        (date(2024, 12, 31),),
    ]


def test_date_spine_is_continuous_across_dst_transition(spark):
    hours_df = operators.date_spine(
        spark, "hour", date(2025, 3, 9), datetime(2025, 3, 9, 3, 1)
    )
    assert rows(hours_df) == [(datetime(2025, 3, 9, hour),) for hour in range(4)]


@pytest.mark.parametrize(
    "datepart, end", [("day", date(2025, 1, 1)), ("fortnight", date(2026, 1, 1))]
)
def test_date_spine_rejects_empty_range_or_unknown_datepart(spark, datepart, end):
    with pytest.raises(ValueError):
        operators.date_spine(spark, datepart, date(2025, 1, 1), end)


def test_repeat_rows_distributes_copies_across_partitions(frame):
    repeated_df = repeat_rows(frame("n int", [0, 1, 1024, 1025, 50_000]), F.col("n"))
    assert_rows(
        repeated_df.groupBy("n").count(), [(n, n) for n in (1, 1024, 1025, 50_000)]
    )
    assert (
        max(
            count
            for _, count in repeated_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 20_000
    )
