"""Near-duplicate removal by a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Compute a MinHash signature for each distinct shingle set. In each of several independent trees, the current path
   selects the next signature position, and a node's documents are split by that value. Similar sets tend to collide.
2. Compare every document with its most frequent leader, which connects most of each duplicate cluster in linear
   work. Pairs within a component then need no comparison, and single-component nodes are pruned.
3. Compare nodes with few documents outside their largest component exhaustively, in blocks. Split the rest further.
4. Verify candidate pairs on their full shingle sets and compute the connected components of the resulting edges.

Trees are built from ids and sketches. Texts are shuffled once, to materialize those that share a node with another.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.llm import linking
from tabwright.llm.arrays import (
    MEGABYTE,
    byte_lengths,
    combine,
    list_lengths,
    lists_overlap,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    to_raw_bytes,
    chunk_rows,
    slice_by_weight,
    rebatch_by_key,
)
from tabwright.llm.frames import (
    document_key,
    select_keyed_texts,
    materialize,
    staged,
    temp_column_name,
)
from tabwright.llm.shingles import (
    NUM_PERMUTATIONS,
    are_similar,
    may_be_similar,
    compute_minhash_signatures,
    build_parity_bitmaps,
    compute_set_digests,
    build_shingle_sets,
)
from tabwright.session import register_pickle_by_value

_MAX_TREES = 1000
_MAX_TRACKED_NODES = 24


@dataclass(frozen=True)
class ChosenPathSpec:
    """Similarity criteria and search parameters for near-duplicate detection.

    ``recall`` is the worst-case probability of finding a pair: one whose Jaccard similarity equals ``threshold`` and
    that shares only nodes that are split for all ``max_rounds``. A node is a leaf if at most ``leaf_size`` of its
    documents are outside its largest component. In the last round, every node is treated as a leaf.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 256
    max_rounds: int = 4
    seed: int = 0

    def __post_init__(self):
        counts = self.shingle_words, self.leaf_size, self.max_rounds
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and min(counts) > 0):
            raise InputError(f"Settings out of range: {self}")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def levels_per_round(self) -> int:
        """Number of tree levels between shuffles, limited so that similar pairs remain reasonably likely to collide."""
        return max(
            levels
            for levels in range(1, 9)
            if levels == 1 or self.threshold**levels >= 0.4
        )

    @property
    def paths_per_node(self) -> int:
        """Branching factor, chosen so that a similar pair is expected to collide on more than one path."""
        return math.ceil(1.2 / self.threshold**self.levels_per_round)

    @property
    def n_trees(self) -> int:
        """Minimum number of trees to reach ``recall``, allowing for the variance of their shared MinHash signature."""
        n_matches = np.arange(NUM_PERMUTATIONS + 1)
        binom_coeffs = np.array(
            [float(math.comb(NUM_PERMUTATIONS, count)) for count in n_matches]
        )
        likelihood = (
            binom_coeffs
            * self.threshold**n_matches
            * (1 - self.threshold) ** (NUM_PERMUTATIONS - n_matches)
        )
        survival = np.ones(len(n_matches))
        for _ in range(self.max_rounds):
            survival = (
                1
                - (
                    1
                    - (n_matches / NUM_PERMUTATIONS) ** self.levels_per_round * survival
                )
                ** self.paths_per_node
            )
        for n_trees in range(1, _MAX_TREES):
            if likelihood @ (1 - survival) ** n_trees <= 1 - self.recall:
                return n_trees
        raise InputError(
            f"A recall of {self.recall} is out of reach at a threshold of {self.threshold}."
        )


def near_duplicate_groups(
    docs: DataFrame, search: ChosenPathSpec = ChosenPathSpec()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept``.

    Texts without words never match. If an id has several texts, the one with the most shingles is used.
    Rows with null ids are dropped.
    """
    return _groups(docs, search).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathSpec = ChosenPathSpec()
) -> DataFrame:
    """Keep one unchanged row for the smallest id in each near-duplicate group, plus all rows with null ids."""
    key_cols = {name: temp_column_name() for name in document_key()}
    kept_keys = (
        _groups(docs, search)
        .filter("kept")
        .select(*key_cols)
        .withColumnsRenamed(key_cols)
    )
    keyed = docs.filter(F.col("doc_id").isNotNull()).withColumns(
        {key_cols[name]: v for name, v in document_key().items()}
    )
    deduped = (
        keyed.dropDuplicates(list(key_cols.values()))
        .join(kept_keys, list(key_cols.values()), "left_semi")
        .drop(*key_cols.values())
    )
    return deduped.union(docs.filter(F.col("doc_id").isNull()))


@staged
def _groups(docs: DataFrame, search: ChosenPathSpec) -> DataFrame:
    register_pickle_by_value()
    texts = select_keyed_texts(docs)
    sketches = materialize(
        linking.deduplicate_by_id(_compute_sketches(texts, search)), "sketches"
    )
    representatives = linking.select_representatives(sketches)

    roots = F.array(
        *(F.xxhash64(F.lit(search.seed), F.lit(tree)) for tree in range(search.n_trees))
    )
    members = linking.filter_shared_nodes(
        _expand_nodes(representatives.withColumn("nodes", roots), search)
    )
    candidate_keys = representatives.join(
        members.select("doc_id").distinct(), "doc_id"
    ).select("doc_id", "text_key")
    candidate_texts = texts.join(
        candidate_keys, candidate_keys.columns, "left_semi"
    ).dropDuplicates(candidate_keys.columns)
    candidate_texts = materialize(candidate_texts.drop("text_key"), "suspects")
    labels = linking.connected_components(
        _verify_pairs(
            linking.find_leader_pairs(members, min_shared=2), candidate_texts, search
        )
    )

    candidate_pairs = []
    for round_no in range(1, search.max_rounds + 1):
        members = linking.contested(members, labels)
        is_leaf = (F.col("n_outsiders") <= search.leaf_size) | F.lit(
            round_no == search.max_rounds
        )
        candidate_pairs.append(
            _compare_exhaustively(members.filter(is_leaf), representatives, search)
        )
        if members.filter(~is_leaf).isEmpty():
            break
        parents = (
            members.filter(~is_leaf)
            .groupBy("doc_id")
            .agg(F.collect_list("node").alias("nodes"))
        )
        members = linking.filter_shared_nodes(
            _expand_nodes(
                materialize(parents.join(representatives, "doc_id"), "large-nodes"),
                search,
            )
        )

    edges = _verify_pairs(
        reduce(DataFrame.union, candidate_pairs).distinct(), candidate_texts, search
    )
    grouped = linking.with_components(
        sketches, representatives, linking.connected_components(edges, labels)
    )
    return grouped.selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "component_id",
        "doc_id = component_id as kept",
    )


def _compute_sketches(texts: DataFrame, search: ChosenPathSpec) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches):
            shingle_sets = build_shingle_sets(batch["text"], search.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(shingle_sets[1]),
                    "text_key": batch["text_key"],
                    "digest": compute_set_digests(*shingle_sets),
                    "minima": compute_minhash_signatures(*shingle_sets),
                    "parity": build_parity_bitmaps(*shingle_sets),
                }
            )

    schema = "doc_id long, n_shingles long, text_key int, digest binary, minima binary, parity binary"
    return texts.mapInArrow(sketch_partition, schema)


def _expand_nodes(parents: DataFrame, search: ChosenPathSpec) -> DataFrame:
    """Expand each document's ``nodes`` into their children for one round. A node id is the hash of its path."""
    n_paths = search.paths_per_node
    n_levels = search.levels_per_round

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                list_lengths(batch["nodes"]) * n_paths, MEGABYTE // 8
            ):
                rows = batch[chunk]
                signatures = (
                    to_raw_bytes(rows["minima"])[0]
                    .view(np.uint16)
                    .reshape(-1, NUM_PERMUTATIONS)
                )
                row_indices = parent_indices(list_lengths(rows["nodes"]) * n_paths)
                nodes = rows["nodes"].flatten().to_numpy().view(np.uint64)
                paths = combine(
                    nodes[:, None], np.arange(n_paths, dtype=np.uint64)
                ).ravel()
                for _ in range(n_levels):
                    paths = combine(
                        paths, signatures[row_indices, paths % NUM_PERMUTATIONS]
                    )
                yield pa.record_batch(
                    {
                        "node": paths.view(np.int64),
                        "doc_id": rows["doc_id"].take(row_indices),
                    }
                )

    return parents.select("doc_id", "minima", "nodes").mapInArrow(
        expand_partition, "node long, doc_id long"
    )


def _compare_exhaustively(
    members: DataFrame, representatives: DataFrame, search: ChosenPathSpec
) -> DataFrame:
    """Return the pairs within each node that belong to different components and pass the sketch filter.

    Similar documents share many nodes. To reduce duplicate pairs, each document tracks its first few nodes, and a
    pair that already co-occurred in one of them is not emitted again.
    """
    threshold = search.exact_threshold

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "cell"):
            cell, ids, label, sizes, is_outsider = columns_to_numpy(
                rows, "cell", "doc_id", "label", "n_shingles", "is_outsider"
            )
            probes, targets = map(
                np.flatnonzero, columns_to_numpy(rows, "is_probe", "is_target")
            )
            starts = np.searchsorted(cell[targets], cell[probes])
            counts = np.searchsorted(cell[targets], cell[probes], "right") - starts
            for chunk in slice_by_weight(counts, MEGABYTE // 4):
                left = np.repeat(probes[chunk], counts[chunk])
                right = targets[concat_ranges(starts[chunk], counts[chunk])]
                should_compare = (label[left] != label[right]) & ~(
                    is_outsider[right] & (ids[right] < ids[left])
                )
                left = left[should_compare]
                right = right[should_compare]
                passes_filter = may_be_similar(
                    left, right, sizes, rows["parity"], threshold
                )
                left = left[passes_filter]
                right = right[passes_filter]
                is_new = ~lists_overlap(rows["earlier_nodes"], left, right)
                left = ids[left[is_new]]
                right = ids[right[is_new]]
                yield pa.record_batch(
                    {"left": np.maximum(left, right), "right": np.minimum(left, right)}
                )

    doc_window = Window.partitionBy("doc_id").orderBy("node")
    members = members.withColumn(
        "early",
        F.when(F.row_number().over(doc_window) <= _MAX_TRACKED_NODES, F.col("node")),
    )
    earlier_nodes = F.collect_list("early").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    members = members.withColumn("earlier_nodes", earlier_nodes).drop("early")
    cells = linking.partition_into_cells(members, search.leaf_size).join(
        representatives.select("doc_id", "n_shingles", "parity"), "doc_id"
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare_partition, "left long, right long")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, search: ChosenPathSpec
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    shingle_size = search.shingle_words
    threshold = search.exact_threshold

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(
                byte_lengths(batch["left_text"]) + byte_lengths(batch["right_text"]),
                MEGABYTE,
            ):
                rows = batch[chunk]
                is_similar = are_similar(
                    rows["left_text"], rows["right_text"], shingle_size, threshold
                )
                yield rows.select(["left", "right"]).filter(is_similar)

    for side in ("left", "right"):
        pairs = pairs.join(
            texts.withColumnsRenamed({"doc_id": side, "text": f"{side}_text"}), side
        )
    return pairs.mapInArrow(verify_partition, "left long, right long")
