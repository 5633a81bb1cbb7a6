"""Split ingested records into batches by arrival time."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame

from joulebook.operators.reshape import union_all


def build_arrival_time_filters(dfs: Iterable[DataFrame], num_batches: int) -> list[str]:
    """Build ordered `received_at` predicates for up to `num_batches` equal time ranges.

    Every timestamp matches exactly one predicate. Simple range predicates allow data skipping, so each batch
    reads only its own part of a table stored in arrival order.
    """
    if num_batches < 1:
        raise ValueError("count must be at least 1")
    arrival_times = union_all(df.select("received_at") for df in dfs)
    min_ts, max_ts = arrival_times.selectExpr(
        "min(received_at)", "max(received_at)"
    ).first()
    boundaries = (
        sorted(
            {
                min_ts + (max_ts - min_ts) * i / num_batches
                for i in range(1, num_batches)
            }
        )
        if min_ts != max_ts
        else []
    )
    predicates = []
    for start, end in pairwise([None, *boundaries, None]):
        lower_bound = f"received_at >= timestamp_ntz'{start}'" if start else "true"
        upper_bound = f"received_at < timestamp_ntz'{end}'" if end else "true"
        predicates.append(f"{lower_bound} AND {upper_bound}")
    return predicates
