"""Statistical SQL expressions that handle degenerate input safely."""

from joulebook.functions.expressions import clamp, number

# Relative tolerance for floating-point differences in sums and means caused by summation order.
ROUNDING_TOLERANCE = 1e-12


def has_variance(min_value: str, max_value: str) -> str:
    """Check whether the minimum and maximum differ by more than floating-point rounding error."""
    return f"({max_value} - {min_value} > {number(ROUNDING_TOLERANCE)} * least(abs({min_value}), abs({max_value})))"


def pearson_corr(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over two non-null columns, or null if either is constant within tolerance.

    On a constant column, the built-in `corr` raises in ANSI mode or returns floating-point noise.
    """
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    both_have_variance = " AND ".join(
        has_variance(f"min({column})", f"max({column})") for column in (x, y)
    )
    return f"if({both_have_variance}, {clamp(coefficient, 1)}, NULL)"


def sorted_median(values: str) -> str:
    """Return the median of a sorted array, or null if it is empty."""
    return f"((get({values}, int((size({values}) - 1) / 2)) + get({values}, int(size({values}) / 2))) / 2)"
