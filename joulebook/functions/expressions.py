"""General-purpose SQL expressions for arithmetic and null handling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

INFINITY = "double('infinity')"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for use in `agg`."""
    return [expr(expression) for expression in expressions]


def quoted(strings: Iterable[str]) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + string.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for string in strings
    )


def number(value: float) -> str:
    """Format a value as a double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def string_array_literal(strings: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({quoted(strings)})"


def bind_once(column: str, body: str) -> str:
    """Wrap `body` so that `column` is evaluated only once.

    Spark inlines a derived column that is referenced only once. Inside a lambda, it would then be re-evaluated
    for every array element.
    """
    return f"transform(array({column}), {column} -> {body})[0]"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null. One comparison covers both, since Spark orders NaN above infinity."""
    return f"if(abs({value}) < {INFINITY}, {value}, NULL)"


def round_for_comparison(value: str) -> str:
    """Round to nine decimal places to mask floating-point differences caused by summation order."""
    return f"round({value}, 9)"


def rounded_sort_key(value: str) -> str:
    """Build a sort key with the same ordering and ties as `round_for_comparison`.

    This is much cheaper, since Spark's `round` goes through a string conversion.
    """
    return f"rint(({value}) * 1e9)"


def is_positive(value: str) -> str:
    """Check whether the value is positive when rounded to nine decimal places."""
    return f"({value} >= 5e-10)"


def clamp(value: str, limit: float) -> str:
    """Clamp the value to [-limit, limit]. Unlike `least` and `greatest`, this preserves nulls."""
    return f"if(abs({value}) > {number(limit)}, signum({value}) * {number(limit)}, {value})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null unless the denominator is positive when rounded to nine decimal places."""
    return (
        f"if({is_positive(denominator)}, try_divide({numerator}, {denominator}), NULL)"
    )


def sum_or_zero(values: Iterable[str]) -> str:
    """Sum the values, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({value}, 0D)" for value in values) + ")"


def sum_or_null(values: Sequence[str]) -> str:
    """Sum the non-null values, returning null if all are null."""
    return f"if({any_not_null(values)}, {sum_or_zero(values)}, NULL)"


def all_not_null(values: Iterable[str]) -> str:
    """Check whether all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def any_not_null(values: Iterable[str]) -> str:
    """Check whether at least one value is non-null."""
    return "(" + " OR ".join(f"{value} IS NOT NULL" for value in values) + ")"
