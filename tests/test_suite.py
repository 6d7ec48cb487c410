import pytest

from sparkmart import quality
from sparkmart.quality import measures
from sparkmart.quality.comparisons import EQUAL_ROWCOUNT_FAILURES
from sparkmart.quality.suite import Check, ChecksFailed, above, at_most, run_checks
from tests.compare import assert_rows, rows


@pytest.fixture
def tables(frame):
    return {
        "t": frame(
            "k string, v double",
            [
                ("a", -1.5),
                ("a", None),
                ("a", 3.0),
                ("b", None),
                (None, 9.0),
                (None, 0.0),
            ],
        ),
        "keys": frame("k string", ["a"]),
    }


def test_each_metric_type_returns_expected_value(tables):
    keys_ref = measures.Table("keys")
    expected = [
        (measures.missing_count("V"), 2),
        (measures.invalid_count("v", 0, 3), 2),
        (measures.invalid_count("v", valid_min=0), 1),
        (measures.minimum("v"), -1.5),
        (measures.duplicate_count("k"), 1),
        (measures.failed_rows("SELECT * FROM {table} JOIN {keys} USING (k)"), 3),
        (measures.SchemaMeasure({"k": "int", "gone": "int", "v": "double"}), 2),
        (
            measures.violations(
                quality.check_relationships_where, column="k", to=keys_ref, field="k"
            ),
            1,
        ),
        (
            measures.violations(
                quality.check_equal_rowcount, EQUAL_ROWCOUNT_FAILURES, other=keys_ref
            ),
            5,
        ),
    ]
    result = run_checks(tables, [Check("t", metric) for metric, _ in expected])
    assert [outcome.measured for outcome in result.outcomes] == [
        value for _, value in expected
    ]


def test_each_check_has_its_own_row_filter(tables):
    suite = [
        Check("t", measures.missing_count("v"), where="k = 'a'"),
        Check("t", measures.missing_count("v"), where="k = 'nobody'"),
        Check("t", measures.minimum("v"), where="k = 'b'", fail_if=at_most(0)),
        Check("t", measures.duplicate_count("k"), where="v > 0"),
    ]
    outcomes = [outcome[-2:] for outcome in run_checks(tables, suite).outcomes]
    assert outcomes == [(1, "fail"), (0, "pass"), (None, "pass"), (0, "pass")]


def test_warning_does_not_fail_suite(tables):
    result = run_checks(
        tables,
        [Check("t", measures.missing_count("v"), warn_if=above(0), fail_if=above(2))],
    )
    assert result.outcomes[0].status == "warn"
    assert result.passed
    result.enforce()


def test_check_on_missing_column_fails_without_aborting_suite(tables):
    suite = [
        Check("t", measures.missing_count("gone"), name="lost"),
        Check("t", measures.invalid_count("v", -9, 9)),
    ]
    result = run_checks(tables, suite)
    assert [outcome[-2:] for outcome in result.outcomes] == [
        (None, "fail"),
        (0, "pass"),
    ]
    with pytest.raises(ChecksFailed, match="lost"):
        result.enforce()


def test_to_frame_preserves_fractional_metric_values(spark, tables):
    result = run_checks(
        tables,
        [Check("t", measures.minimum("v")), Check("t", measures.missing_count("k"))],
    )
    assert rows(result.to_frame(spark)) == [
        ("t", "min", "v", -1.5, "pass"),
        ("t", "missing_count", "k", 2, "fail"),
    ]


def test_audit_tables_store_full_failing_rows_until_checks_pass(tables, warehouse):
    suite = [
        Check("t", measures.duplicate_count("k")),
        Check("t", measures.missing_count("v"), where="k = 'b'"),
        Check("t", measures.missing_count("v"), fail_if=above(2)),
        Check("t", measures.minimum("v"), fail_if=at_most(0)),
        Check("t", measures.failed_where("v > 5")),
        Check("t", measures.SchemaMeasure({"k": "int"})),
    ]
    expected = [
        [("a", -1.5), ("a", None), ("a", 3.0)],
        [("b", None)],
        [],
        [("a", -1.5)],
        [(None, 9.0)],
    ]
    result = run_checks(tables, suite, audit=warehouse)
    assert result.outcomes == run_checks(tables, suite).outcomes
    for (_, name), failing_rows in zip(result.audit_tables, expected, strict=True):
        assert_rows(warehouse.table(name), failing_rows)
    run_checks({"t": tables["t"].filter("v = 3")}, suite, audit=warehouse)
    assert all(warehouse.table(name).isEmpty() for _, name in result.audit_tables)
