"""The scan of one index segment, which abandons most candidates after part of their dimensions.

After ADSampling (Gao and Long, 2023). Vectors are randomly rotated, so the first d of D dimensions hold a share of
a squared distance that follows a Beta(d / 2, (D - d) / 2) distribution. After each block of columns, a candidate
is dropped if its partial distance is significantly too large for one that would enter the query's present best.
"""

from typing import NamedTuple

import numpy as np

_TILE_ROWS = 256
_PAIRS_AT_ONCE = 1024
# The share of a tile's pairs below which following them one by one beats a matrix product.
_FEW_PAIRS = 0.1
# Covers the rounding of distances in single precision.
_SLACK = 1e-5


class Vectors(NamedTuple):
    """Vectors with their `ids`: as given, their lengths, and their rotated directions in blocks of columns."""

    ids: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]


class Found(NamedTuple):
    """Pairs of a query's and a candidate's row, with their inner products."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray


def scan(
    queries: Vectors,
    bars: np.ndarray,
    probing: np.ndarray,
    stored: Vectors,
    lists: np.ndarray,
    k: int,
    sigmas: float,
) -> Found:
    """Each query's best `k` among the stored vectors in the lists that it probes, if they reach its bar.

    `lists` numbers the stored vectors' lists in rising order, and `probing` has a column for each.
    """
    bars, held = bars.copy(), [
        Found(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ]
    for list_number, probes in enumerate(probing.T):
        members = np.flatnonzero(lists == list_number)
        asking = np.flatnonzero(probes)
        for rows in np.split(members, range(_TILE_ROWS, len(members), _TILE_ROWS)):
            query, row = survivors(queries, asking, bars, stored, rows, sigmas)
            score = _inner_products(queries.exact, query, stored.exact, row)
            held.append(
                Found(*(values[score >= bars[query]] for values in (query, row, score)))
            )
            # The bars are raised whenever the new finds outnumber those that set them, which keeps the sorting cheap.
            if sum(len(found.row) for found in held[1:]) > len(held[0].row):
                best, rank = top(_joined(held), stored.ids, k)
                bars[best.query[rank == k - 1]], held = best.score[rank == k - 1], [
                    best
                ]
    return top(_joined(held), stored.ids, k)[0]


def survivors(
    queries: Vectors,
    asking: np.ndarray,
    bars: np.ndarray,
    stored: Vectors,
    rows: np.ndarray,
    sigmas: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of the given queries and rows that no test rules out from reaching the query's bar.

    While many pairs are left, a matrix product is the cheapest way to their next block. Then they go on one by one.
    """
    # An inner product reaches the bar exactly if the two directions are within this squared distance.
    radius = (
        2
        - 2 * (bars[asking] / queries.norms[asking])[:, None] / stored.norms[rows]
        + _SLACK
    )
    blocks = zip(
        queries.blocks,
        stored.blocks,
        _plausible_shares([block.shape[1] for block in stored.blocks], sigmas),
    )
    distance = np.zeros(radius.shape, np.float32)
    is_close = np.ones(radius.shape, bool)
    for left, right, share in blocks:
        left, right = left[asking], right[rows]
        distance += (
            (left * left).sum(axis=1)[:, None]
            + (right * right).sum(axis=1)
            - 2 * left @ right.T
        )
        is_close &= distance <= share * radius + _SLACK
        if np.count_nonzero(is_close) <= _FEW_PAIRS * is_close.size:
            break
    close = np.nonzero(is_close)
    query = asking[close[0]]
    row = rows[close[1]]
    distance = distance[close]
    radius = radius[close]
    for left, right, share in blocks:
        difference = left.take(query, axis=0) - right.take(row, axis=0)
        distance = distance + np.einsum("ij,ij->i", difference, difference)
        close = np.flatnonzero(distance <= share * radius + _SLACK)
        query = query[close]
        row = row[close]
        distance = distance[close]
        radius = radius[close]
    return query, row


def top(found: Found, ids: np.ndarray, k: int) -> tuple[Found, np.ndarray]:
    """Each query's best `k` pairs, with ties going to the smaller id, and their ranks from 0."""
    order = np.lexsort([ids[found.row], -found.score, found.query])
    rank = np.arange(len(order)) - np.searchsorted(
        found.query[order], found.query[order]
    )
    return Found(*(values[order[rank < k]] for values in found)), rank[rank < k]


def _plausible_shares(widths: list[int], sigmas: float) -> np.ndarray:
    """The largest share of a squared distance that the blocks so far plausibly hold. After the last it is 1."""
    mean = np.cumsum(widths) / sum(widths)
    return np.minimum(
        mean + sigmas * np.sqrt(2 * mean * (1 - mean) / (sum(widths) + 2)), 1
    )


def _joined(parts: list[Found]) -> Found:
    return Found(*map(np.concatenate, zip(*parts)))


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_rows))
    for start in range(0, len(scores), _PAIRS_AT_ONCE):
        part = slice(start, start + _PAIRS_AT_ONCE)
        scores[part] = (left[left_rows[part]] * right[right_rows[part]]).sum(axis=1)
    return scores
