"""Run streaming jobs over a landing directory with exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from joulebook.model import SCHEMAS, schema_to_ddl
from joulebook.operators.batches import build_arrival_time_filters
from joulebook.session import settings, run_concurrently
from joulebook.sources.files import StoragePath
from joulebook.sources.keyed_table import get_or_init_bucket_count
from joulebook.sources.scratch import new_scratch_path, temporary_folder
from joulebook.sources.table_set import TableSet
from joulebook.sources.tables import Dataset, TableProvider, nullify_non_finite

INPUT_BYTES_PER_STATE_PARTITION = 2**30
# Tasks sort or hash rows in memory, where they take up many times their Parquet size.
ROWS_PER_TASK = 250_000
# State never expires in these jobs, so store it on disk with RocksDB instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Keep input partitions small: an aggregation may sort a task's entire input before the shuffle.
READ_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
# Each loaded state partition has its own write buffer. Short-lived runs gain little from keeping them loaded.
CATCH_UP_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


class StreamJob(ABC):
    """Base class for streaming jobs that update a `TableSet`. `inputs` maps each input table to the columns to read."""

    inputs: Mapping[str, Collection[str]]

    def changes(self, streams: TableProvider) -> DataFrame:
        """Build the stream passed to `apply`. Aggregations emit only the groups updated by each micro-batch."""
        (name,) = self.inputs
        return streams[name]

    @abstractmethod
    def apply(self, tables: TableSet, batch: DataFrame) -> None:
        """Write one micro-batch of changes. All writes are committed atomically."""

    @abstractmethod
    def result(self, tables: TableSet) -> DataFrame:
        """Return the job's current result from its output tables."""


def start(
    job: StreamJob,
    spark: SparkSession,
    landing: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that streams Parquet files from `<landing>/<table>` and writes the job's tables under `output`.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it processes the
    available data and terminates. In both cases it resumes from the checkpoint under `output`.

    The first run fixes the partition count of the state store and the keyed tables, which defaults to the
    session's number of shuffle partitions. Partitions are never coalesced, and each one has its own files.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tables = TableSet(spark, output)
        committed_batch_id = tables.notes.get("batch_id", -1)
        if batch_id < committed_batch_id:
            raise RuntimeError(
                f"The saved progress under {output} is older than its tables."
            )
        if batch_id == committed_batch_id:
            # The query stopped after the tables were committed. The batch must still run to restore the state store.
            batch.write.format("noop").mode("append").save()
            return
        with tables.transaction():
            get_or_init_bucket_count(tables, state_partitions)
            job.apply(tables, batch)
            tables.notes["batch_id"] = batch_id

    def read_stream(name: str) -> DataFrame:
        schema = schema_to_ddl(
            {column: SCHEMAS[name][column] for column in job.inputs[name]}
        )
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return nullify_non_finite(reader.parquet(f"{landing}/{name}"))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        job.changes({name: read_stream(name) for name in job.inputs})
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/_progress")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with settings(
        spark,
        STATE_SETTINGS
        | READ_SETTINGS
        | partition_settings
        | ({} if interval else CATCH_UP_SETTINGS),
    ):
        return writer.start()


def append_to_landing(
    spark: SparkSession, landing: str, rows: Mapping[str, DataFrame]
) -> None:
    """Append each DataFrame in `rows` to its table in the landing directory."""

    def append_table(name: str) -> None:
        rows[name].write.option("maxRecordsPerFile", ROWS_PER_TASK).parquet(
            f"{landing}/{name}", mode="append"
        )

    run_concurrently(spark, append_table, rows)


def replay(job: StreamJob, dataset: Dataset, num_batches: int = 3) -> DataFrame:
    """Backfill a job by replaying stored tables in arrival order, and return its result.

    The query terminates after each input batch and restarts from its checkpoint, as it would under a scheduler.
    Any row may introduce a new key, so the partition count of the state store and keyed tables scales with row count.
    """
    spark = dataset.spark
    output = new_scratch_path(spark, "stream")
    tables = {name: dataset[name] for name in job.inputs}
    input_bytes = sum(StoragePath(spark, dataset.path(name)).size() for name in tables)
    partitions_by_rows = ceil(sum(df.count() for df in tables.values()) / ROWS_PER_TASK)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes // INPUT_BYTES_PER_STATE_PARTITION,
        partitions_by_rows,
    )
    with temporary_folder(spark, "landing") as landing:
        for arrival_filter in build_arrival_time_filters(tables.values(), num_batches):
            batch_dfs = {
                name: df.filter(arrival_filter).select(*job.inputs[name])
                for name, df in tables.items()
            }
            append_to_landing(spark, landing, batch_dfs)
            start(
                job, spark, landing, output, state_partitions=num_partitions
            ).awaitTermination()
    return job.result(TableSet(spark, output))
