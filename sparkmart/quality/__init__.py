"""Data quality checks.

A ``check_*`` function returns the violations of its rule, so an empty result means the check passes. A rule
that evaluates to null passes, unless the check tests for nulls. Every check on rows accepts a ``where``
condition to filter its input. ``sparkmart.quality.suite`` evaluates checks into counts and pass/fail results.
"""

from sparkmart.quality.comparisons import (
    check_cardinality_equality,
    check_equal_rowcount,
    check_equality,
    check_fewer_rows_than,
    check_relationships_where,
)
from sparkmart.quality.groups import (
    check_at_least_one,
    check_not_constant,
    check_not_null_proportion,
    check_recency,
    check_unique,
    check_unique_combination,
)
from sparkmart.quality.rows import (
    check_accepted_range,
    check_accepted_values,
    check_expression_is_true,
    check_failed_rows,
    check_not_accepted_values,
    check_not_empty_string,
    check_not_null,
)
from sparkmart.quality.schema import check_schema
from sparkmart.quality.sequences import (
    check_mutually_exclusive_ranges,
    check_sequential_values,
)

__all__ = [
    "check_accepted_range",
    "check_accepted_values",
    "check_at_least_one",
    "check_cardinality_equality",
    "check_equal_rowcount",
    "check_equality",
    "check_expression_is_true",
    "check_failed_rows",
    "check_fewer_rows_than",
    "check_mutually_exclusive_ranges",
    "check_not_accepted_values",
    "check_not_constant",
    "check_not_empty_string",
    "check_not_null",
    "check_not_null_proportion",
    "check_recency",
    "check_relationships_where",
    "check_schema",
    "check_sequential_values",
    "check_unique",
    "check_unique_combination",
]
