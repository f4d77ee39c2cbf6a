"""Trigger, checkpoint and state partition settings for starting streaming queries."""

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from priceloom.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamSettings:
    """Trigger interval and number of state partitions for a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available data and stops,
    which suits scheduled runs. `state_partitions` cannot change after the query's first start and
    defaults to the session's number of shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, writer: DataStreamWriter, warehouse: Warehouse, name: str
    ) -> StreamingQuery:
        """Start the named query, or resume it from its checkpoint in the warehouse."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = warehouse.folder("checkpoints") / name
        configured_writer = writer.trigger(**trigger).option(
            "checkpointLocation", checkpoint.path
        )

        # A query copies the session config on start, so it is safe to restore it right away.
        conf = warehouse.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions)
        try:
            return configured_writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


AVAILABLE_NOW = StreamSettings()
