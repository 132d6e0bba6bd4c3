"""Impute missing values and encode features using statistics fitted on the training data."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.functions.labels import INCOME
from tabwright.functions.values import count_true, known_number, quoted
from tabwright.operators.fitting import (
    CategoryStatistics,
    category_modes,
    fit_numeric_stats,
)
from tabwright.operators.joins import broadcast_limit, fits_broadcast, hot_key_hashes
from tabwright.operators.reshape import value_counts
from tabwright.session import checkpoint, run_concurrently, create_small_df
from tabwright.sources.locations import Location, resolve_input_path
from tabwright.sources.tables import read_table, write_tables
from tabwright.specs import Classes, EncodingSpec

log = logging.getLogger(__name__)

UNKNOWN_CODE = -1.0

# Maximum size of a broadcast entry when the dictionaries are too large to broadcast in full.
_BROADCAST_ENTRY_BYTES = 512


def fill_gaps(df: DataFrame, train: DataFrame, encoding: EncodingSpec) -> DataFrame:
    """Impute missing values with the training mean (numeric) or mode (text), and count them in ``n_filled``."""
    means_df = fit_numeric_stats(train, encoding).select("feature", "mean_value")
    modes_df = category_modes(value_counts(train, encoding.text), encoding.text).select(
        "feature", "mode_value"
    )
    means, modes = map(
        dict, run_concurrently(df.sparkSession, means_df.collect, modes_df.collect)
    )
    null_checks = [
        f"{known_number(name)} is null"
        for name, mean in means.items()
        if mean is not None
    ]
    null_checks += [
        f"{quoted(name)} is null" for name, mode in modes.items() if mode is not None
    ]
    return df.withColumns(
        {"n_filled": count_true(null_checks), **_imputed_columns(means, modes)}
    )


def _imputed_columns(
    means: Mapping[str, float | None], modes: Mapping[str, str | None]
) -> dict[str, Column]:
    numeric_cols = {
        name: F.coalesce(F.expr(known_number(name)), F.lit(mean))
        for name, mean in means.items()
    }
    return numeric_cols | {
        name: F.coalesce(name, F.lit(mode)) for name, mode in modes.items()
    }


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted encoder state: per-feature statistics and two category dictionaries of arbitrary size."""

    encoding: EncodingSpec
    means: dict[str, float]
    scales: dict[str, float]
    modes: dict[str, str]
    positive_rate: float | None
    category_codes: DataFrame
    target_encoding: DataFrame

    @classmethod
    def fit(
        cls, train: DataFrame, encoding: EncodingSpec, classes: Classes = INCOME
    ) -> "FeatureEncoder":
        """Fit on training data with the features and a cleaned ``income`` label. Each feature is scanned once."""
        numeric_stats, category_stats = run_concurrently(
            train.sparkSession,
            fit_numeric_stats(train, encoding).collect,
            lambda: CategoryStatistics.of(train, encoding.text, classes),
        )
        if category_stats.positive_rate == 0:
            log.warning(
                "No train row has the class %r. Name the classes or have them learned.",
                classes.positive,
            )
        means = {row.feature: row.mean_value for row in numeric_stats}
        empty_features = [
            name
            for name, fill_value in (means | category_stats.modes).items()
            if fill_value is None
        ]
        if empty_features:
            raise InputError(
                f"The train rows have no value for {', '.join(empty_features)}."
            )
        return cls(
            encoding=encoding,
            means=means,
            scales={
                row.feature: row.scale_value
                for row in numeric_stats
                if row.feature in encoding.scaled
            },
            modes=category_stats.modes,
            positive_rate=category_stats.positive_rate,
            category_codes=category_stats.ordinal_codes(encoding.ordinal),
            target_encoding=category_stats.target_encoding(encoding.target_encoded),
        )

    def save(self, folder: Location) -> "FeatureEncoder":
        """Write the scaler, dictionaries and settings to ``folder``; return an encoder backed by the saved tables."""
        (folder / "scaler.json").write_json(
            {"means": self.means, "scales": self.scales}
        )
        settings = {
            "encoding": asdict(self.encoding),
            "modes": self.modes,
            "positive_rate": self.positive_rate,
        }
        (folder / "encoder.json").write_json(settings)
        dictionaries = {
            "category_codes": self.category_codes,
            "target_encoding": self.target_encoding,
        }
        return replace(self, **write_tables(dictionaries, folder))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        folder = resolve_input_path(spark, path)
        settings = (folder / "encoder.json").read_json() | (
            folder / "scaler.json"
        ).read_json()
        features_by_encoding = {
            kind: tuple(names) for kind, names in settings.pop("encoding").items()
        }
        return cls(
            encoding=EncodingSpec(**features_by_encoding),
            category_codes=read_table(spark, f"{folder}/category_codes"),
            target_encoding=read_table(spark, f"{folder}/target_encoding"),
            **settings,
        )

    def parameters(self) -> DataFrame:
        """Return the fitted state as one table of ``feature``, ``parameter``, ``category`` and ``value``."""
        scalars = [(name, "mean", None, mean) for name, mean in self.means.items()]
        scalars += [(name, "scale", None, scale) for name, scale in self.scales.items()]
        scalars += [(name, "mode", mode, None) for name, mode in self.modes.items()]
        scalars += [
            (name, "fallback", None, self._fallback(name))
            for name in self.encoding.text
        ]
        schema = "feature string, parameter string, category string, value double"
        return (
            create_small_df(self.category_codes.sparkSession, scalars, schema)
            .union(
                self.category_codes.selectExpr(
                    "feature", "'code'", "category", "double(code)"
                )
            )
            .union(
                self.target_encoding.selectExpr(
                    "feature", "'rate'", "category", "encoded_value"
                )
            )
        )

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the encoded features. For a stream, call this on each micro-batch.

        An undefined logarithm is null. An unseen category is encoded as -1 (ordinal encoding) or the overall
        positive rate (target encoding).
        """
        imputed = df.select(*keep_cols, *self.encoding.features).withColumns(
            _imputed_columns(self.means, self.modes)
        )
        encoded = {
            name: (F.col(name) - self.means[name]) / self.scales[name]
            for name in self.encoding.scaled
        }
        encoded |= {name: F.log1p(name) for name in self.encoding.logged}
        for i, name in enumerate(self.encoding.text):
            encoded[name] = F.coalesce(f"_value_{i}", F.lit(self._fallback(name)))
        return self._look_up(imputed).select(
            *keep_cols, *(value.alias(name) for name, value in encoded.items())
        )

    def _fallback(self, feature: str) -> float:
        return UNKNOWN_CODE if feature in self.encoding.ordinal else self.positive_rate

    @cached_property
    def _dictionary(self) -> DataFrame:
        """Both dictionaries keyed by ``<feature index>=<category>``, so all features can reuse one broadcast."""
        codes = self.category_codes.selectExpr(
            "feature", "category", "n_rows", "double(code) as _found"
        )
        entries = codes.union(
            self.target_encoding.select(
                "feature", "category", "n_rows", "encoded_value"
            )
        )
        feature_index = (
            F.array_position(F.lit(self.encoding.text), F.col("feature")) - 1
        )
        return entries.select(
            F.concat(feature_index, F.lit("="), "category").alias("_key"),
            "_found",
            "n_rows",
        )

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self._dictionary)

    @cached_property
    def _frequent_entries(self) -> DataFrame:
        """Entries with short keys that were frequent in training.

        The result is bounded: fewer than ``max_entries`` entries can each exceed ``1 / max_entries`` of the total.
        """
        max_entries = (
            broadcast_limit(self._dictionary.sparkSession) // _BROADCAST_ENTRY_BYTES
        )
        (total_count,) = self._dictionary.agg(F.sum("n_rows")).first()
        short_entries = self._dictionary.filter(
            F.octet_length("_key") <= _BROADCAST_ENTRY_BYTES
        )
        return checkpoint(
            short_entries.filter(F.col("n_rows") * max_entries > total_count)
        )

    def _look_up(self, df: DataFrame) -> DataFrame:
        """Add ``_value_<index>`` for every text feature. Only rows with a rare category are shuffled."""
        keys = {
            f"_value_{i}": F.concat(F.lit(f"{i}="), name)
            for i, name in enumerate(self.encoding.text)
        }
        if self._is_small:
            return _lookup_broadcast(df, self._dictionary, keys)
        return _lookup_large_dictionary(
            df, self._dictionary, self._frequent_entries, keys
        )


def _lookup_broadcast(
    df: DataFrame, entries: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Broadcast join ``entries`` on each named key, adding a column with the matched value or null."""
    lookup_df = F.broadcast(entries.select("_key", "_found"))
    for output_col, key in keys.items():
        df = (
            df.join(lookup_df, key == F.col("_key"), "left")
            .drop("_key")
            .withColumnRenamed("_found", output_col)
        )
    return df


def _lookup_large_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    frequent_entries: DataFrame,
    keys: Mapping[str, Column],
) -> DataFrame:
    """Look up ``keys`` in a dictionary of any size, broadcasting only ``frequent_entries`` and hot keys.

    A category can be a hot key in ``df`` even if it was rare or absent in training. Entries for hot keys (at most
    a thousand per feature) are broadcast too, so a hot key with no broadcast match is known to be unseen and its
    rows do not need a shuffle.
    """
    hot_key_tasks = [
        partial(hot_key_hashes, df.select(key.alias("_key")), ["_key"])
        for key in keys.values()
    ]
    hot_hashes = dict(
        zip(keys, run_concurrently(df.sparkSession, *hot_key_tasks), strict=True)
    )
    is_hot = F.xxhash64("_key").isin(list(chain(*hot_hashes.values())))
    df = _lookup_broadcast(
        df, frequent_entries.filter(~is_hot).union(dictionary.filter(is_hot)), keys
    )

    is_unresolved = {
        name: F.isnull(name) & ~F.xxhash64(key).isin(hot_hashes[name])
        for name, key in keys.items()
    }
    any_unresolved = reduce(or_, is_unresolved.values())
    # Resolved values join on a dummy key that matches nothing. Its hash includes the row's rare category to avoid skew.
    dummy_key = F.hex(F.xxhash64(*keys.values()))
    unresolved_df = df.filter(any_unresolved)
    for output_col, key in keys.items():
        join_key = F.when(is_unresolved[output_col], key).otherwise(dummy_key)
        unresolved_df = unresolved_df.join(
            dictionary.select("_key", "_found"), join_key == F.col("_key"), "left"
        )
        unresolved_df = unresolved_df.withColumn(
            output_col, F.coalesce(output_col, "_found")
        ).drop("_key", "_found")
    return df.filter(~any_unresolved).unionByName(unresolved_df)


def fill_undefined_logs(encoded: DataFrame, encoding: EncodingSpec) -> DataFrame:
    """Replace undefined log-transformed values with zero so the rows can still be used for training or scoring."""
    return encoded.fillna(0.0, list(encoding.logged))
