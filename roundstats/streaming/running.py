"""Trigger configuration and execution of streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roundstats.functions.literals import create_empty_df
from roundstats.sources.stored import VersionedTable
from roundstats.sources.tables import stream_table

# Receives a micro-batch DataFrame and its batch ID. If no file has ever arrived, it is called once with
# an empty DataFrame and a batch ID of None, so that its output tables are still created.
BatchHandler = Callable[[DataFrame, int | None], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a streaming query.

    By default the query processes all available input and stops, which suits scheduled jobs. With
    `interval`, such as '1 minute', it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        return stream_table(spark, data_dir, table_name, self.files_per_batch)

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        target_table: VersionedTable,
        output_mode: str = "append",
    ) -> DataFrame:
        """Pass each micro-batch to `batch_handler`, which updates `target_table`, and return the table on termination.

        The checkpoint is stored next to the table. After a restart, the last batch may be replayed.
        """
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger_options)
        )
        query = writer.option(
            "checkpointLocation", f"{target_table.path}_progress"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not target_table.exists:
            batch_handler(
                create_empty_df(stream_df.sparkSession, stream_df.schema), None
            )
        return target_table.read()
