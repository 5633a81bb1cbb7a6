"""Brute-force reference implementations for jobs that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from joulebook.analytics.sql import FEED_CTES
from joulebook.model import FUELS
from tests.support import connect_duckdb


def query_feed_metrics(folder: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query with CTEs for current feed values, yearly schooling and per-capita consumption."""
    return connect_duckdb(folder).sql(f"WITH {FEED_CTES} {sql}").df()


def observations(folder: str) -> pd.DataFrame:
    """Return log per-capita consumption `x` and schooling `y` by source, country and year."""
    columns = "source, country, year, ln(1 + greatest(kwh, 0)) AS x, schooling AS y"
    return query_feed_metrics(
        folder, f"SELECT {columns} FROM per_person JOIN schooled USING (country, year)"
    )


def compute_energy_profiles(folder: str) -> pd.DataFrame:
    consumption = query_feed_metrics(folder, "FROM energy_feed").set_index("country")[
        [f"{fuel}_consumption" for fuel in FUELS]
    ]
    means = consumption[consumption >= 0].groupby("country").mean().fillna(0)
    return means.div(means.sum(axis=1), axis=0).dropna()


def edit_distance(a: str, b: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `limit`."""
    if abs(len(a) - len(b)) > limit:
        return None
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1] if row[-1] <= limit else None


def huber_loss(residuals: np.ndarray) -> float:
    return np.where(abs(residuals) <= 1, residuals**2 / 2, abs(residuals) - 0.5).mean()


def find_min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum Huber loss of a linear fit, using nested ternary searches over slope and intercept."""

    def minimize(convex_fn) -> float:
        low, high = -1e5, 1e5
        while high - low > 1e-9:
            left = low + (high - low) * 0.45
            right = high - (high - low) * 0.45
            low, high = (
                (low, right) if convex_fn(left) < convex_fn(right) else (left, high)
            )
        return convex_fn(low)

    return minimize(
        lambda slope: minimize(
            lambda intercept: huber_loss(y - intercept - slope * (x - x.mean()))
        )
    )
