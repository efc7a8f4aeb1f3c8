"""Streaming reader for the feed and the base class for feed jobs.

Messages can be redelivered or arrive weeks out of order, and none may be dropped, so a watermark
could never evict Spark state. The jobs therefore keep their state in Parquet tables instead of the
state store. A batch reads only the affected buckets: one minute of messages, or one day of quotes
for one expiry. Aggregates are stored per bucket, and small files are compacted as the stream runs.
Batches are idempotent, which together with the stream's checkpoint gives exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainmood.schema import DELIVERY_SCHEMA

# Process a backlog in batches of about this size so an interruption loses little work.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a single Parquet file or from files arriving in a folder."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if its name is written as a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


class FeedJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one folder."""

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of raw messages to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            feed_df.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all messages that arrived since the last run and return the result."""
        self.start(feed_df).awaitTermination()
        return self.result()
