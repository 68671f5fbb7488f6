"""Run streaming jobs over a landing directory of raw POS files."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmart.schemas import RAW_POS_SCHEMA


class StreamJob(Protocol):
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. After a restart, Spark replays any uncommitted batch."""

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""


def read_till_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``landing_dir`` as a stream of raw POS rows."""
    reader = spark.readStream.schema(RAW_POS_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files a week older than the newest one, which could skip late-arriving files.
    return reader.option("maxFileAge", "36500d").parquet(landing_dir)


def start(
    job: StreamJob,
    stream_df: DataFrame,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job from its checkpoint. Without an ``interval``, stop after processing all available data."""
    writer = stream_df.writeStream.foreachBatch(job.update).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def process_available(
    job: StreamJob, stream_df: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Process all available rows and return the job's output table."""
    start(job, stream_df, checkpoint_dir).awaitTermination()
    return job.result()
