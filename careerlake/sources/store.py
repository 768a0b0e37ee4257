"""Access to the bronze, silver and gold layers and job reports under a single root."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careerlake.schemas import BRONZE_SCHEMA, RECORD_FOLDER
from careerlake.sources.filesystem import Folder
from careerlake.sources.scratch import scratch_path
from careerlake.sources.tables import (
    JSON_LINES,
    PARQUET,
    BatchLog,
    FileFormat,
    KeyedTable,
    Table,
    Versions,
)

log = logging.getLogger(__name__)


class BronzeLayer(KeyedTable):
    """Player records stored as sparse JSON Lines, each with the `change_id` that wrote it, if any.

    All jobs open the layer with the same schema, so a rewrite cannot drop a column.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{BRONZE_SCHEMA}, change_id bigint"
        super().__init__(spark, path, schema, ["player_id"], JSON_LINES)

    def records(self) -> DataFrame:
        """Read the layer with the `bronze_players` schema."""
        return self.read().drop("change_id")

    def merge(self, changes_df: DataFrame, tag: str | None = None) -> DataFrame:
        if "change_id" not in changes_df.columns:
            changes_df = changes_df.withColumn("change_id", lit(None).cast("bigint"))
        return super().merge(changes_df, tag)


class Store:
    """A catalog of the tables under one root.

    Without a root, the store uses a scratch directory that is deleted when the application exits,
    which turns any job into a dry run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "store")
        self._opened: list[Table] = []

    def _open[T: Table](self, table: T) -> T:
        self._opened.append(table)
        return table

    def prune(self, keep: int) -> None:
        """Delete superseded versions written by this instance, retaining `keep` per table."""
        for table in self._opened:
            table.versions.prune(keep)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: str | None = None, file_format: FileFormat = PARQUET
    ) -> Table:
        return self._open(Table(self.spark, self.path(name), schema, file_format))

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        file_format: FileFormat = PARQUET,
    ) -> KeyedTable:
        return self._open(
            KeyedTable(self.spark, self.path(name), schema, key, file_format)
        )

    def batch_log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, self.path(name), schema)

    def release(self, name: str) -> Versions:
        """Return a versioned location for publishing several tables atomically."""
        return Versions(self.spark, self.path(name))

    def read_released(self, name: str, table: str) -> DataFrame:
        """Read one table from the latest committed release."""
        current_paths = self.release(name).current()
        if not current_paths:
            raise FileNotFoundError(
                f"Nothing has been released under {self.path(name)}"
            )
        return self.spark.read.parquet(f"{current_paths[0]}/{table}")

    def bronze(self, initial: DataFrame | None = None) -> BronzeLayer:
        """Open the bronze layer of player records, seeding it with `initial` if it is missing."""
        layer = self._open(BronzeLayer(self.spark, self.path(RECORD_FOLDER)))
        if initial is not None and not layer.exists():
            layer.replace(initial)
        return layer

    def silver(self) -> Table:
        """Open the silver Parquet table of cleaned players."""
        return self.table("silver/players")

    def report(self, job: str, **metrics) -> None:
        """Log a run's summary metrics and save them under `reports/<job>`."""
        report_json = json.dumps(metrics)
        log.info("%s: %s", job, report_json)
        with self.release(f"reports/{job}").create() as path:
            Folder(self.spark, path).write_text("report.json", report_json + "\n")

    def read_report(self, job: str) -> dict:
        """Return the metrics from the job's latest run."""
        (path,) = self.release(f"reports/{job}").current()
        return json.loads(self.spark.read.text(path).first().value)
