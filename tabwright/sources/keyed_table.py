"""Upserts into plain Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError
from tabwright.operators.joins import broadcast_limit, fits_broadcast, prefilter_by_keys
from tabwright.operators.versions import keep_latest
from tabwright.session import checkpoint, compute_num_partitions
from tabwright.sources.layers import MIN_LAYERS_TO_COMPACT, LayerStore
from tabwright.sources.locations import current_version, new_version

_METADATA_FILE = "_keyed.json"

# Skip the broadcast size check when the delta files total at most this fraction of the broadcast threshold.
_TINY_FRACTION = 1 / 32


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row, by ``order``, for each non-null key.

    Data is stored as a base snapshot plus delta layers. An upsert writes only the changed rows, and a small upsert
    reads the stored keys in its key range without shuffling them. Small deltas are compacted together, and the
    base is rewritten only when the deltas exceed its size. Concurrent writers are not supported.

    Before the first write, reads return the ``initial`` rows, if provided.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str]
    initial: DataFrame | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the keyed table at ``path``, or return ``None`` if the path does not contain one."""
        version = current_version(spark, path)
        if version is None or not (version / _METADATA_FILE).exists():
            return None
        return cls(spark, path, **(version / _METADATA_FILE).read_json())

    def exists(self) -> bool:
        return current_version(self.spark, self.path) is not None

    def starting_from(self, load_initial: Callable[[], DataFrame]) -> "KeyedTable":
        """Return this table if it exists, otherwise a copy with ``initial`` set by calling ``load_initial``."""
        return self if self.exists() else replace(self, initial=load_initial())

    def start(self) -> None:
        """Write the ``initial`` rows if the table does not exist yet."""
        if self.initial is not None and not self.exists():
            self._publish_base(self.initial)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current_rows(lambda df: df)

    def with_stored(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Left join ``columns`` of each key's current row as the struct ``stored``. ``df`` must be unique by key."""
        current_df = self._current_rows(
            lambda stored_df: prefilter_by_keys(stored_df, df, self.keys)
        )
        return df.join(
            current_df.select(*self.keys, F.struct(*columns).alias("stored")),
            list(self.keys),
            "left",
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must be unique by key. Stale and replayed updates are ignored."""
        self.put(self.newer(checkpoint(updates_df)) if self.exists() else updates_df)

    def newer(
        self, updates_df: DataFrame, stored_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the updates that :meth:`merge` would apply, with ``stored_columns`` from the rows they replace."""
        stored = F.col("stored")
        stored_order = F.struct(*(stored[name].alias(name) for name in self.order))
        return (
            self.with_stored(updates_df, [*self.order, *stored_columns])
            .filter(stored.isNull() | (F.struct(*self.order) > stored_order))
            .select(
                *updates_df.columns,
                *(stored[name].alias(name) for name in stored_columns),
            )
        )

    def put(self, df: DataFrame) -> None:
        """Upsert without checks. The caller must ensure rows are unique by key and no older than the stored rows."""
        self.start()
        version = current_version(self.spark, self.path)
        if version is None:
            self._publish_base(df)
            return
        delta_store = LayerStore(version / "changes")
        delta_store.add(df)
        if (
            delta_store.n_added >= MIN_LAYERS_TO_COMPACT
            and delta_store.size > (version / "base").size()
        ):
            self.compact()
        else:
            delta_store.fold(
                lambda delta_df: keep_latest(delta_df, self.keys, self.order)
            )

    def rewrite(self, df: DataFrame) -> None:
        """Upsert like :meth:`put`, but write a new base. For large updates, this avoids a shuffle on every read."""
        self._publish_base(self._without(self.read(), df, many=True).unionByName(df))

    def compact(self) -> None:
        """Compact the deltas into a new base without changing the result of :meth:`read`."""
        self._publish_base(self.read())

    def _current_rows(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge the base and the deltas, applying ``prefilter`` to both first."""
        version = current_version(self.spark, self.path)
        if version is None:
            if self.initial is not None:
                return prefilter(self.initial)
            raise MissingInputError(f"Nothing has been stored in {self.path} yet.")
        base_df = prefilter(self.spark.read.parquet(f"{version}/base"))
        delta_store = LayerStore(version / "changes")
        layer_paths = delta_store.paths
        if not layer_paths:
            return base_df
        delta_df = prefilter(
            self.spark.read.schema(base_df.schema).parquet(*layer_paths)
        )
        is_tiny = delta_store.size <= _TINY_FRACTION * broadcast_limit(self.spark)
        unchanged_df = self._without(
            base_df,
            delta_df,
            many=not (is_tiny or fits_broadcast(delta_df.select(*self.keys))),
        )
        return unchanged_df.unionByName(
            delta_df
            if len(layer_paths) == 1
            else keep_latest(delta_df, self.keys, self.order)
        )

    def _without(
        self, base_df: DataFrame, delta_df: DataFrame, many: bool
    ) -> DataFrame:
        """Return the rows of ``base_df`` whose keys are not in ``delta_df`` (left anti join)."""
        changed_keys_df = delta_df.select(*self.keys)
        if many:
            # Force a shuffled hash join. Spark estimates the size of the keys from their share of the compressed
            # files, so it would otherwise collect millions of them on the driver for a broadcast on every scan.
            changed_keys_df = changed_keys_df.repartition(
                compute_num_partitions(self.spark, changed_keys_df.count()), *self.keys
            ).hint("shuffle_hash")
        return base_df.join(changed_keys_df, list(self.keys), "left_anti").select(
            *base_df.columns
        )

    def _publish_base(self, df: DataFrame) -> None:
        with new_version(self.spark, self.path) as version:
            df.write.parquet(f"{version}/base")
            (version / _METADATA_FILE).write_json(
                {"keys": self.keys, "order": self.order}
            )
