"""Exact nearest neighbours of binary codes by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` segments of about log2(rows) bits, and each segment keys a hash table. A code within
``m * (r + 1) - 1`` bits of a query is within ``r`` bits of it in some segment. Round ``r`` therefore probes every
table at radius ``r`` and verifies the candidates against the full code. A query is complete as soon as its k-th
distance is within that bound.

The tables are partitioned into cells of bounded size by the low bits of their key. A query is routed only to cells
within its search radius, along with its current k-th distance as a pruning bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.llm.arrays import MEGABYTE, concat_ranges, to_raw_bytes, run_start_mask
from tabwright.llm.frames import materialize, staged
from tabwright.operators.joins import broadcast_if_small
from tabwright.session import register_pickle_by_value, create_small_df

_RESULT_DDL = "query_id long, rank int, neighbour_id long, distance int"


def binarize_vector(vector: Column) -> Column:
    """Encode a vector as a binary code with a bit set for each positive component; null if it is null or empty."""
    bits = F.array_join(
        F.transform(
            vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
        ),
        "",
    )
    octets = F.regexp_extract_all(bits, F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_bytes, "")))


@staged
def nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int = 10, cell_rows: int = 16_384
) -> DataFrame:
    """Find the ``k`` nearest rows per query: ``query_id``, ``rank`` (1-based), ``neighbour_id``, Hamming ``distance``.

    Both inputs have an integer ``id`` and a binary ``code``. Ties go to the smaller id, and self-matches are excluded.
    If fewer than ``k`` other rows exist, all are returned. Shorter codes are zero-padded. Rows with a null id or a
    null or empty code are ignored, and duplicate ids are resolved by keeping the smallest code.
    """
    if k < 1:
        raise InputError("k must be at least 1.")
    register_pickle_by_value()
    rows, queries = (materialize(_clean_codes(df), "codes") for df in (rows, queries))
    (n_rows, row_bytes), (n_queries, query_bytes) = (
        df.selectExpr("count(*)", "max(length(code))").first() for df in (rows, queries)
    )
    if not n_rows or not n_queries:
        return create_small_df(rows.sparkSession, [], _RESULT_DDL)
    layout = _Layout.of(max(row_bytes, query_bytes), n_rows, cell_rows)
    rows, queries = (
        df.selectExpr("id", f"rpad(code, {layout.n_bytes}) as code")
        for df in (rows, queries)
    )

    # Fetch k + 1 neighbours to allow for a self-match. Duplicates of a code beyond that can never be in the result.
    top_k = min(k + 1, n_rows)
    duplicate_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    cells = _build_cells(
        rows.withColumn("copy_no", duplicate_rank).filter(F.col("copy_no") <= top_k),
        layout,
        cell_rows,
    )
    routing_table = broadcast_if_small(cells.select("cell", "segment", "route"))

    pending = queries.select("code").distinct()
    pending = pending.withColumn(
        "nearest", F.array().cast("array<struct<distance: int, id: long>>")
    )
    bound = F.coalesce(
        F.get("nearest", top_k - 1)["distance"], F.lit(8 * layout.n_bytes)
    )
    results = []
    for radius in range(min(layout.widths) + 1):
        candidates = _probe_cells(
            pending.withColumn("bound", bound),
            cells,
            routing_table,
            layout,
            radius,
            top_k,
        )
        state = materialize(
            _top_k_neighbours(
                pending.select("code", F.inline_outer("nearest")).union(candidates),
                top_k,
            ),
            "nearest",
        )
        is_complete = bound < len(layout.widths) * (radius + 1)
        results.append(state.filter(is_complete))
        pending = state.filter(~is_complete)
        if pending.isEmpty():
            break

    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["id"] != F.col("id")), 1, k
    )
    ranked = queries.join(reduce(DataFrame.union, results), "code").select(
        "id", F.posexplode(neighbours)
    )
    return ranked.selectExpr(
        "id as query_id", "pos + 1 as rank", "col.id as neighbour_id", "col.distance"
    )


@dataclass(frozen=True)
class _Layout:
    """The bit width of each segment and the number of low bits used to route a segment to its cell."""

    widths: tuple[int, ...]
    route_bits: int

    @classmethod
    def of(cls, n_bytes: int, n_rows: int, cell_rows: int) -> "_Layout":
        digits_per_segment = min(8, max(2, round(math.log2(n_rows) / 4)))
        segment_digits = np.array_split(
            np.arange(2 * n_bytes), math.ceil(2 * n_bytes / digits_per_segment)
        )
        widths = tuple(4 * len(digits) for digits in segment_digits)
        return cls(widths, min(*widths, (n_rows // cell_rows).bit_length()))

    @property
    def n_bytes(self) -> int:
        return sum(self.widths) // 8

    def _bounds(self) -> Iterator[tuple[int, int]]:
        return pairwise(np.cumsum([0, *self.widths]).tolist())

    def routes(self) -> Column:
        """Explode ``code`` into one (``segment``, ``route``) row per segment."""
        segments = (
            F.substring(F.hex("code"), start // 4 + 1, (stop - start) // 4)
            for start, stop in self._bounds()
        )
        routes = (
            F.conv(hex_digits, 16, 10).cast("long") % (1 << self.route_bits)
            for hex_digits in segments
        )
        return F.posexplode(F.array(*routes)).alias("segment", "route")

    def keys(self, codes: pa.Array) -> np.ndarray:
        """Return the segments of each code as integer keys."""
        bits = np.unpackbits(to_raw_bytes(codes)[0]).reshape(len(codes), -1)
        values = [
            bits[:, start:stop] @ (1 << np.arange(stop - start))[::-1]
            for start, stop in self._bounds()
        ]
        return np.stack(values, axis=1).astype(np.uint32)


def _clean_codes(df: DataFrame) -> DataFrame:
    valid_rows = df.select(F.col("id").cast("long"), "code").filter(
        "id is not null and length(code) > 0"
    )
    return valid_rows.groupBy("id").agg(F.min("code").alias("code"))


def _bit_flip_masks(n_bits: int, n_flipped: int) -> np.ndarray:
    """Return all masks of ``n_bits`` bits with exactly ``n_flipped`` bits set."""
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(n_bits), n_flipped)
        ],
        np.int64,
    )


def _build_cells(rows: DataFrame, layout: _Layout, cell_rows: int) -> DataFrame:
    """Build one row of ``entries`` per cell. Routes with more than ``cell_rows`` rows are salted across cells."""
    entries = materialize(rows.select("id", "code"), "indexed-codes").select(
        "*", layout.routes()
    )
    cell_counts = entries.groupBy("segment", "route").agg(
        F.ceil(F.count("*") / cell_rows).alias("n_cells")
    )
    cell = F.xxhash64("segment", "route", F.pmod(F.xxhash64("id"), "n_cells")).alias(
        "cell"
    )
    grouped = entries.join(
        broadcast_if_small(cell_counts), ["segment", "route"]
    ).groupBy(cell, "segment", "route")
    return materialize(
        grouped.agg(F.collect_list(F.struct("id", "code")).alias("entries")), "cells"
    )


def _probe_cells(
    queries: DataFrame,
    cells: DataFrame,
    routing_table: DataFrame,
    layout: _Layout,
    radius: int,
    top_k: int,
) -> DataFrame:
    """Find each query's candidates at exactly ``radius``. Queries are streamed, so a cell can serve any number."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_table = None
        for batch in batches:
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(batch["cell"].to_numpy())), len(batch)]
            ):
                if batch["entries"][start].is_valid:
                    hash_table = _HashTableCell(
                        batch["entries"][start].values,
                        batch["segment"][start].as_py(),
                        layout,
                    )
                    start += 1
                for block_start in range(start, stop, hash_table.block_size):
                    block = batch[
                        block_start : min(stop, block_start + hash_table.block_size)
                    ]
                    query, distance, ids = hash_table.search(
                        block["code"], block["bound"].to_numpy(), radius, top_k
                    )
                    yield pa.record_batch(
                        {
                            "code": block["code"].take(query),
                            "distance": distance,
                            "id": ids,
                        }
                    )

    flip_masks = np.concatenate(
        [
            _bit_flip_masks(layout.route_bits, n_flipped)
            for n_flipped in range(radius + 1)
        ]
    )
    probes = queries.select("code", "bound", layout.routes()).withColumn(
        "detour", F.explode(F.lit(flip_masks))
    )
    probes = probes.withColumn("route", F.expr("route ^ detour")).join(
        routing_table, ["segment", "route"]
    )
    combined = cells.drop("route").unionByName(
        probes.select("cell", "code", "bound"), allowMissingColumns=True
    )
    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = combined.repartition(n_partitions, "cell").sortWithinPartitions(
        "cell", F.col("bound").asc_nulls_first()
    )
    return ordered.mapInArrow(search_partition, "code binary, distance int, id long")


def _top_k_neighbours(candidates: DataFrame, top_k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.col("distance").asc_nulls_last(), "id")
    )
    top_by_code = (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= top_k)
        .groupBy("code")
    )
    neighbours = F.collect_list(
        F.when(F.col("id").isNotNull(), F.struct("distance", "id"))
    )
    return top_by_code.agg(F.sort_array(neighbours).alias("nearest"))


class _HashTableCell:
    """One partition of a segment's hash table, with rows bucketed by the key bits not used for routing."""

    def __init__(self, entries: pa.StructArray, segment: int, layout: _Layout):
        keys = layout.keys(entries.field("code"))
        order = np.argsort(keys[:, segment])
        self._layout, self._segment = layout, segment
        self._keys = keys[order]
        self._ids = entries.field("id").to_numpy()[order]
        buckets, routes = np.divmod(
            self._keys[:, segment].astype(np.int64), 1 << layout.route_bits
        )
        self._route = routes[0]
        self._buckets, self._starts, self._sizes = np.unique(
            buckets, return_index=True, return_counts=True
        )
        self.block_size = max(1, 8 * MEGABYTE // keys.size)

    def search(
        self, codes: pa.Array, bounds: np.ndarray, radius: int, top_k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, distance and id of each query's nearest new matches at ``radius``."""
        keys = self._layout.keys(codes)
        query, bucket = self._buckets_at(
            keys[:, self._segment].astype(np.int64), radius
        )
        query = np.repeat(query, self._sizes[bucket])
        row = concat_ranges(self._starts[bucket], self._sizes[bucket])
        segment_distances = np.bitwise_count(keys[query] ^ self._keys[row])
        distance = segment_distances.sum(axis=1, dtype=np.int32)
        # Emit a row only from the first of its closest segments to avoid duplicates across segments and rounds.
        is_new = (segment_distances.argmin(axis=1) == self._segment) & (
            distance <= bounds[query]
        )
        query = query[is_new]
        distance = distance[is_new]
        ids = self._ids[row[is_new]]
        order = np.lexsort((ids, distance, query))
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < top_k
        ]
        return query[top_indices], distance[top_indices], ids[top_indices]

    def _buckets_at(
        self, keys: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, bucket) index pairs whose keys differ in exactly ``radius`` bits."""
        query_buckets, route = np.divmod(keys, 1 << self._layout.route_bits)
        remaining_radius = radius - np.bitwise_count(route ^ self._route).astype(
            np.int64
        )
        n_bits = self._layout.widths[self._segment] - self._layout.route_bits
        pairs = []
        for n_flipped in np.unique(remaining_radius).tolist():
            queries = np.flatnonzero(remaining_radius == n_flipped)
            # Scanning the buckets is cheaper when there are more probe keys than buckets.
            if math.comb(n_bits, n_flipped) > len(self._buckets):
                query, bucket = np.nonzero(
                    np.bitwise_count(query_buckets[queries, None] ^ self._buckets)
                    == n_flipped
                )
            else:
                probes = query_buckets[queries, None] ^ _bit_flip_masks(
                    n_bits, n_flipped
                )
                positions = np.searchsorted(self._buckets, probes)
                is_hit = self._buckets.take(positions, mode="clip") == probes
                query = np.nonzero(is_hit)[0]
                bucket = positions[is_hit]
            pairs.append((queries[query], bucket))
        return tuple(map(np.concatenate, zip(*pairs, strict=True)))
