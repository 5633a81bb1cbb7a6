"""Upserts into Parquet tables that are hash-partitioned by key. Each batch rewrites only the affected buckets."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from joulebook.functions.expressions import exprs
from joulebook.session import get_shuffle_partitions
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.table_set import TableSet


def get_or_init_bucket_count(tables: TableSet, num_buckets: int | None = None) -> int:
    """Return the keyed tables' bucket count. The first call sets it, defaulting to the shuffle partition count."""
    return tables.notes.setdefault(
        "buckets", num_buckets or get_shuffle_partitions(tables.spark)
    )


def _repartition_by_bucket(df: DataFrame, buckets: Collection[int]) -> DataFrame:
    """Assign each `bucket` its own partition (`_task`). Hash partitioning would put several buckets in some tasks."""
    partition_ids = accumulate(
        (bucket_id in buckets for bucket_id in range(max(buckets, default=0))),
        initial=0,
    )
    partition_col = expr(f"array({', '.join(map(str, partition_ids))})[int(bucket)]")
    return df.withColumn("_task", partition_col).repartitionById(
        max(len(buckets), 1), "_task"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table in a `TableSet` with one row per key. Key matching is null-safe.

    Rows are bucketed by the `bucketed_by` columns, which default to the full key.
    """

    name: str
    key: tuple[str, ...]
    bucketed_by: tuple[str, ...] = ()

    def bucket(self, tables: TableSet) -> Column:
        """Return a column expression for each row's bucket ID."""
        return pmod(
            xxhash64(*(self.bucketed_by or self.key)),
            lit(get_or_init_bucket_count(tables)),
        )

    def upsert(self, tables: TableSet, updates_df: DataFrame) -> DataFrame:
        """Upsert rows, which must be unique by key, and return the new contents of the rewritten buckets."""
        latest_exprs = [
            f"max_by({name}, _is_new) AS {name}"
            for name in updates_df.columns
            if name not in self.key
        ]
        return self._rewrite(tables, updates_df, latest_exprs)

    def merge(
        self, tables: TableSet, updates_df: DataFrame, agg_exprs: Sequence[str]
    ) -> DataFrame:
        """Merge incoming and stored rows per key using `agg_exprs`, and return the rewritten buckets' contents."""
        return self._rewrite(
            tables, updates_df.groupBy(*self.key).agg(*exprs(*agg_exprs)), agg_exprs
        )

    def _rewrite(
        self, tables: TableSet, updates_df: DataFrame, agg_exprs: Sequence[str]
    ) -> DataFrame:
        df, bucket_col = checkpoint_rows(updates_df).withColumn(
            "_is_new", lit(True)
        ), self.bucket(tables)
        affected_buckets = {
            bucket_id for (bucket_id,) in df.select(bucket_col).distinct().collect()
        }
        if self.name in tables:
            df = df.unionByName(
                tables.read_buckets(self.name, affected_buckets).withColumn(
                    "_is_new", lit(False)
                )
            )
        grouped = _repartition_by_bucket(
            df.withColumn("bucket", bucket_col), affected_buckets
        ).groupBy("bucket", "_task", *self.key)
        tables.replace_buckets(
            self.name, grouped.agg(*exprs(*agg_exprs)).drop("_task"), affected_buckets
        )
        return tables.read_buckets(self.name, affected_buckets)
