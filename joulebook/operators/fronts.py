"""Pareto fronts in two dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnull, least, lit, when

from joulebook.operators.ranking import with_range_partition_id


def leading_fronts(points: DataFrame, x: str, y: str, max_fronts: int) -> DataFrame:
    """Return the distinct points on the first `max_fronts` Pareto fronts with their `front_no`, minimising `x` and `y`.

    In sorted order, a point is dominated if and only if a preceding point has an equal or lower `y`. The points
    are range-partitioned in that order, so each front needs only a running minimum within each partition and the
    minimum of the preceding partitions. This holds even if every point lies on the first front.
    """
    partitioned = with_range_partition_id(points.select(x, y).distinct(), [x, y])
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(x, y)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = partitioned.withColumn("front_no", lit(None).cast("int"))
    unranked_y = when(isnull("front_no"), col(y))
    for front_no in range(1, max_fronts + 1):
        min_by_partition = dict(
            ranked.filter("front_no IS NULL").groupBy("_range").min(y).collect()
        )
        if not min_by_partition:
            break
        prefix_mins = [float("inf")]
        for partition_id in range(max(min_by_partition)):
            prefix_mins.append(
                min(prefix_mins[-1], min_by_partition.get(partition_id, float("inf")))
            )
        threshold = least(
            get(lit(prefix_mins), "_range"), F.min(unranked_y).over(preceding_window)
        )
        ranked = ranked.withColumn(
            "front_no", coalesce("front_no", when(col(y) < threshold, front_no))
        )
    return ranked.filter("front_no IS NOT NULL").drop("_range")
