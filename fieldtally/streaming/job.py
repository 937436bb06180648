"""Base class for Structured Streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldtally.campaign import Campaign
from fieldtally.sources.workspace import new_work_folder


class StreamJob(ABC):
    """A streaming job defined by a source, a micro-batch handler and a persisted result.

    Tables and checkpoints are both stored under ``output``. Reusing an ``output`` resumes from its
    last checkpoint; omitting it starts from scratch in the shared work directory.
    """

    # Number of pending batches a large table accumulates before compaction.
    batches_between_rewrites = 15

    def __init__(self, campaign: Campaign, output: str | None = None) -> None:
        self.campaign = campaign
        self.spark = campaign.spark
        self.settings = campaign.settings
        self.output = output or new_work_folder(self.spark, type(self).__name__)

    def prepare(self) -> None:
        """Precompute static data used by the stream. Called before every start."""

    @abstractmethod
    def source(self, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. An interrupted batch is replayed with the same rows and ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current persisted result."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or run it once."""
        self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source(files_per_batch)
            .writeStream.foreachBatch(self.process)
            .outputMode("update")
            .option("checkpointLocation", f"{self.output}/offsets")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()
