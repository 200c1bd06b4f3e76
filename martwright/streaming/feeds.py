"""Streaming file sources for the folders where the collector writes Parquet files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from martwright.operators.combine import union_all
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.paths import child
from martwright.runtime.scratch import create_scratch_folder
from martwright.schema import LANDED_AT
from martwright.sources.tables import Store, Table

BATCH_ID = "batch_id"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Read a Parquet folder as a stream, inferring the schema from existing files by default.

    A backlog is processed in micro-batches of about `batch_bytes`.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(folder).schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def create_checkpointed_writer(
    stream_df: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Create a stream writer that checkpoints in the same store as its output tables."""
    return stream_df.writeStream.option(
        "checkpointLocation", child(store.folder, f"_progress/{name}")
    )


def read_stored_versions(table: Table, like: DataFrame) -> DataFrame:
    """Read all stored row versions with the columns of `like`. The result is empty if the table does not exist."""
    if not table.exists():
        return create_local_dataframe(like.sparkSession, [], like.schema.toDDL())
    return table.versions().select(*like.columns)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_history(
    history_dfs: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    deliveries: int = 3,
) -> None:
    """Backfill a streaming job's tables by replaying historical data.

    Rows are replayed in arrival order, in `deliveries` chunks of roughly equal size. `job` receives one stream
    per input DataFrame; it stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = history_dfs[0].sparkSession
    folders = [create_scratch_folder(spark) for _ in history_dfs]
    arrival_seconds = expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {LANDED_AT})"
    )
    arrivals_df = union_all(
        df.select(arrival_seconds.alias("second")) for df in history_dfs
    )
    boundaries = arrivals_df.approxQuantile(
        "second", [i / deliveries for i in range(1, deliveries)], 0.01
    )
    chunk_col = sum(
        ((arrival_seconds > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for chunk_index in range(deliveries):
        for df, folder in zip(history_dfs, folders):
            df.filter(chunk_col == chunk_index).write.mode("append").parquet(folder)
        run_available_now(
            job(
                *(
                    read_file_stream(spark, folder, df.schema)
                    for df, folder in zip(history_dfs, folders)
                )
            )
        )
