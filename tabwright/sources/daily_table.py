"""An append-only event table partitioned by event date."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tabwright.session import run_concurrently
from tabwright.sources.layers import LayerStore
from tabwright.sources.locations import Location


@dataclass(frozen=True)
class DailyTable:
    """A table with one layer store per date partition. Appends and reads never list or open unrelated partitions."""

    folder: Location
    schema: StructType

    def append(self, df: DataFrame, event_date: Column, batch_no: int) -> list[date]:
        """Append a batch idempotently, skipping partitions that already have it. Return all dates in the batch."""

        def commit_partition(partition_dir: Location) -> date:
            partition_date = date.fromisoformat(partition_dir.name.removeprefix("day="))
            layers = self._layers(partition_date)
            if layers.last_batch < batch_no:
                layers.adopt(partition_dir, batch_no)
                layers.join_small()
            return partition_date

        with self.folder.workspace() as staging_dir:
            df.withColumn("day", event_date).hint("rebalance", "day").write.parquet(
                f"{staging_dir}/rows", partitionBy="day"
            )
            return run_concurrently(
                self.folder.spark,
                *(
                    partial(commit_partition, path)
                    for path in staging_dir.glob("rows/day=*")
                ),
            )

    def read(self, days: Iterable[date]) -> DataFrame:
        paths = [path for day in sorted(set(days)) for path in self._layers(day).paths]
        spark = self.folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else spark.createDataFrame([], self.schema)
        )

    def _layers(self, day: date) -> LayerStore:
        return LayerStore(self.folder / day.isoformat())
