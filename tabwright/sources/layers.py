"""Layered Parquet storage that compacts small appends so that reads scan only a few directories."""

import math
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame

from tabwright.sources.locations import Location

MIN_LAYERS_TO_COMPACT = 4

# Layers above this size do not benefit from compaction that only merges files without dropping rows.
_COMPACTED_LAYER_BYTES = 256 * 1024 * 1024

_MANIFEST = "_layers.json"


class LayerStore:
    """Parquet directories (layers) numbered from 1. The latest layer's manifest lists the live layers and their sizes.

    Each layer is committed atomically by a rename. Recent layers are compacted once the oldest of them is no larger
    than the rest combined, so each row is rewritten O(log n) times. Concurrent writers are not supported.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.n_added = self._count()
        manifest = (
            (self._layer(self.n_added) / _MANIFEST).read_json() if self.n_added else {}
        )
        self._sizes: dict[int, int] = dict(manifest.get("sizes", []))
        self.last_batch: int = manifest.get("last_batch", -1)

    @property
    def paths(self) -> list[str]:
        return [self._layer(layer_no).path for layer_no in self._sizes]

    @property
    def size(self) -> int:
        return sum(self._sizes.values())

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(*self.paths)

    def add(self, df: DataFrame, batch_no: int = -1, n_replaced: int = 0) -> None:
        """Write a new layer that replaces the last ``n_replaced`` layers."""
        with self.folder.workspace() as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            self.adopt(staging_dir / "rows", max(batch_no, self.last_batch), n_replaced)

    def adopt(self, source_dir: Location, batch_no: int, n_replaced: int = 0) -> None:
        """Commit a fully written Parquet directory as a new layer and record its batch number in the manifest."""
        layer_no = self.n_added + 1
        retained_sizes = list(self._sizes.items())[: len(self._sizes) - n_replaced]
        sizes = [*retained_sizes, (layer_no, source_dir.size())]
        (source_dir / _MANIFEST).write_json({"sizes": sizes, "last_batch": batch_no})
        source_dir.move_to(self._layer(layer_no))
        self.n_added, self._sizes, self.last_batch = layer_no, dict(sizes), batch_no

    def fold(
        self, reduce_rows: Callable[[DataFrame], DataFrame], max_bytes: float = math.inf
    ) -> None:
        """If compaction is due, merge the newest layers (each at most ``max_bytes``) into one with ``reduce_rows``."""
        sizes = list(self._sizes.values())
        for start in range(len(sizes) - MIN_LAYERS_TO_COMPACT + 1):
            if (
                sizes[start] <= sum(sizes[start + 1 :])
                and max(sizes[start:]) <= max_bytes
            ):
                paths_to_compact = self.paths[start:]
                self.add(
                    reduce_rows(self.folder.spark.read.parquet(*paths_to_compact)),
                    n_replaced=len(paths_to_compact),
                )
                return

    def join_small(self) -> None:
        """Compact small layers, preserving all rows."""
        self.fold(lambda df: df.hint("rebalance"), _COMPACTED_LAYER_BYTES)

    def _layer(self, layer_no: int) -> Location:
        return self.folder / f"layer-{layer_no}"

    def _count(self) -> int:
        """Count layers by binary search, since listing the directory gets slower with every layer added."""
        upper_bound = 1
        while self._layer(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda layer_no: not self._layer(layer_no).exists(),
        )
