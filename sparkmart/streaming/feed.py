"""Streaming source for Parquet files that land in a directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparkmart.sinks.catalog import Relation
from sparkmart.sinks.files import Folder
from sparkmart.sources.registry import Sources


@dataclass(frozen=True)
class Feed:
    """Input directory and trigger settings for a file stream.

    Without an ``interval`` such as ``"5 minutes"``, a query processes the available files and
    stops. Its checkpoint is stored with the target table, so a restart resumes where it left off.
    """

    folder: str | None = None
    max_files_per_batch: int | None = None
    interval: str | None = None

    def of(self, sources: Sources, name: str) -> Feed:
        """Return a copy of this feed with ``folder`` defaulting to the named source's path."""
        path = self.folder or sources.path(name)
        if Folder(sources.spark, path).is_single_file():
            # File streams reject a single file path but accept a glob that matches only that file.
            parent, _, filename = path.rpartition("/")
            path = f"{parent}/{{{filename}}}"
        return replace(self, folder=path)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the directory as a stream with the given DDL schema, oldest file first."""
        reader = spark.readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)

    def start(self, writer: DataStreamWriter, target: Relation) -> StreamingQuery:
        """Start the streaming query for ``target``, checkpointing under its location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{target.location}/progress"
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        target: Relation,
    ) -> StreamingQuery:
        """Start a query that runs ``process_batch``, which must be idempotent, per micro-batch."""
        return self.start(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            ),
            target,
        )


AVAILABLE_NOW_FEED = Feed()
