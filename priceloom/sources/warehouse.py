"""Catalog of the stored tables in a deployment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloom import schemas
from priceloom.analysis.items import merge_states
from priceloom.sources.folders import Folder
from priceloom.sources.scratch import create_scratch_folder
from priceloom.sources.table import ExtractTable, Table


class Warehouse:
    """Tables stored in subfolders of `root`. `locations` overrides the path by table name."""

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._locations = dict(locations or {})
        self._declared: dict[str, Table] = {}

        self.pull_report = self._declare(
            "pull_report", schemas.PULL_REPORT_TABLE, current=_last_extraction_per_run
        )
        self.extracts = self._declared["extracts"] = ExtractTable(
            self.folder("extracts"),
            schemas.EXTRACT_TABLE,
            file_format="json",
            report=self.pull_report,
        )
        self.page_log = self._declare(
            "page_log", schemas.PAGE_LOG_TABLE, partition_by="fetch_date"
        )
        self.page_monitor = self._declare("page_monitor", schemas.PAGE_MONITOR_TABLE)
        self.deliveries = self._declare("deliveries", schemas.DELIVERY_TABLE)
        self.raw = self._declare(
            "raw_listings", schemas.RAW_TABLE, partition_by="load_date"
        )
        self.quarantine = self._declare(
            "quarantine", schemas.QUARANTINE_TABLE, partition_by="load_date"
        )
        # Dashboards filter by date (partition pruning) and category (row group skipping).
        self.clean = self._declare(
            "listings",
            schemas.CLEAN_TABLE,
            partition_by="snapshot_date",
            sort_by=["category"],
        )
        # Store the reserved IDs inside the clean table's folder so that they move with the table.
        self.listing_ids = Table(self.clean.folder / "_ids", schemas.LISTING_ID_TABLE)
        self.fresh_sightings = self._declare(
            "fresh_sightings", schemas.SIGHTING_TABLE, partition_by="load_date"
        )
        self.load_counters = self._declare("load_counters", schemas.LOAD_COUNTER_TABLE)
        self.daily_summary = self._declare("daily_summary", schemas.DAILY_SUMMARY_TABLE)
        self.current_listings = self._declare(
            "current_listings", schemas.CURRENT_LISTING_TABLE, current=merge_states
        )
        self.price_drops = self._declare(
            "price_drops", schemas.PRICE_DROP_TABLE, partition_by="snapshot_date"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for a trial run. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def folder(self, name: str) -> Folder:
        """Return the storage folder of the named table or output."""
        return Folder(self.spark, self._locations.get(name) or (self.root / name).path)

    def table(self, name: str) -> Table:
        """Return a table by name. Published results do not need to be declared."""
        return self._declared.get(name) or Table(self.folder(name))

    def stored_tables(self) -> dict[str, Table]:
        """Return the tables that have at least one commit, keyed by name."""
        names = sorted({*self.root.names("*"), *self._locations})
        return {name: self.table(name) for name in names if self.table(name).commits()}

    def create_views(self) -> None:
        """Register the current snapshot of each stored table as a temp view of the same name."""
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)

    def _declare(self, name: str, schema: StructType, **table_options) -> Table:
        self._declared[name] = Table(self.folder(name), schema, **table_options)
        return self._declared[name]


def _last_extraction_per_run(pulls: DataFrame) -> DataFrame:
    last_extraction = F.max("extraction").over(Window.partitionBy("run_id"))
    return pulls.withColumn("last", last_extraction).filter(
        F.col("extraction") == F.col("last")
    )
