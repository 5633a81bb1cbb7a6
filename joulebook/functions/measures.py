"""SQL expressions for measures derived from feed columns."""

from joulebook.functions.expressions import all_not_null, sum_or_zero
from joulebook.model import RENEWABLES, source_columns

YearRange = tuple[int, int]

HAS_COUNTRY_YEAR = all_not_null(["country", "year"])
# Age band label, e.g. 15_24.
AGE_BAND = "concat(string(agefrom), '_', string(ageto))"
# The feed reports population in thousands. The warehouse truncates to whole thousands, so 12.9 becomes 12000.
POPULATION = "try_multiply(try_cast(pop AS bigint), 1000)"
DECADE = "(year - pmod(year, 10))"
RENEWABLE_PRODUCTION = sum_or_zero(source_columns("production", sources=RENEWABLES))
KWH_PER_TWH = 1e9


def within(year_range: YearRange) -> str:
    """Check whether `year` is in the inclusive range."""
    start_year, end_year = year_range
    return f"(year BETWEEN {start_year:d} AND {end_year:d})"


def log_scale(amount: str) -> str:
    """Compute ln(1 + amount) to reduce the skew of energy use. Negative amounts count as 0; nulls are preserved."""
    return f"log1p(if({amount} < 0, 0D, {amount}))"
