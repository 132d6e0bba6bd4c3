"""Deduplicate passages across documents using prefix-partitioned suffix trees.

1. Index suffixes at content-defined anchors, chosen so that every window contains one
   (see :mod:`tabwright.llm.suffix_trees`). This indexes about one word in twenty without missing any repeat.
2. Drop suffixes whose seed (leading words) occurs in only one document, since they cannot match another. Suffixes
   with identical context share a leaf, represented by the earliest document.
3. Group the leaves by the shortest prefix that keeps the group within the size limit: one word for most leaves,
   several for those that start with common words.
4. Build each group's subtree in memory. Its deep internal nodes are the repeats, which are merged per
   document into maximal passages.

Words are delimited by ASCII whitespace and compared by 64-bit hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.llm.arrays import (
    MEGABYTE,
    byte_lengths,
    from_raw_bytes,
    list_lengths,
    columns_to_numpy,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_rows,
    slice_by_weight,
    rebatch_by_key,
    hash_words,
)
from tabwright.llm.frames import (
    join_results,
    document_key,
    select_keyed_texts,
    materialize,
    staged,
    temp_column_name,
    sanitize_text,
    flatten_struct,
)
from tabwright.llm.suffix_trees import (
    select_anchored_suffixes,
    remove_word_spans,
    find_repeats,
)
from tabwright.operators.joins import broadcast_if_small
from tabwright.session import register_pickle_by_value

_DOCUMENT_KEY = ["doc_id", "text_key"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "stop"]
_MIN_GROUP_SUFFIXES = 256


def repeated_spans(
    docs: DataFrame, window: int = 50, group_suffixes: int = 20_000
) -> DataFrame:
    """Return maximal word spans (``doc_id``, ``start``, ``stop``; 0-based, stop exclusive) that repeat earlier text.

    A word is repeated if it lies in a run of ``window`` words that also occurs in a document with a smaller id.
    Repeats within a document or between rows with the same id are ignored, as are rows with a null id. Each subtree
    has at most ``group_suffixes`` leaves.
    """
    return _passages(docs, window, group_suffixes).drop("text_key")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, group_suffixes: int = 20_000
) -> DataFrame:
    """Remove the :func:`repeated_spans` from ``text``, and add ``n_words`` (before removal) and ``n_removed``.

    The rest of the text is preserved, including whitespace. Null text becomes an empty string.
    """
    spans_col = temp_column_name()
    spans = _passages(docs, window, group_suffixes).groupBy(*_DOCUMENT_KEY)
    spans = spans.agg(F.collect_list(F.struct("start", "stop")).alias(spans_col))

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, batch_spans in batches:
            for chunk in slice_by_weight(byte_lengths(batch_texts), MEGABYTE):
                texts = batch_texts[chunk]
                text_indices = parent_indices(list_lengths(batch_spans[chunk]))
                start, stop = columns_to_numpy(
                    batch_spans[chunk].flatten(), "start", "stop"
                )
                cleaned, n_words = remove_word_spans(texts, text_indices, start, stop)
                n_removed = np.bincount(text_indices, stop - start, len(texts)).astype(
                    np.int64
                )
                yield pa.StructArray.from_arrays(
                    [cleaned, n_words, n_removed], ["text", "n_words", "n_removed"]
                )

    return flatten_struct(
        join_results(docs, spans, document_key()),
        remove_spans(sanitize_text(), spans_col),
    ).drop(spans_col)


@staged
def _passages(docs: DataFrame, window: int, group_suffixes: int) -> DataFrame:
    if min(window, group_suffixes) < 1:
        raise InputError("The window and the size of a group must be at least 1.")
    register_pickle_by_value()
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    seed_words = max(1, window // 4)
    prefix_lengths = [
        *(length for length in (1, 2, 4) if length < seed_words),
        seed_words,
    ]

    suffixes = _shared_suffixes(_extract_suffixes(texts, window, prefix_lengths))
    leaves = _assign_prefix_groups(
        suffixes.filter("doc_id = first_doc"), prefix_lengths, group_suffixes
    )
    contexts = materialize(_with_contexts(leaves, texts), "contexts")
    spans = _find_subtree_repeats(contexts.filter(F.col("group").isNotNull()), window)
    spans = spans.union(
        _find_hot_prefix_repeats(contexts.filter(F.col("group").isNull()), window)
    )
    return _merge_spans(
        spans.union(suffixes.filter("doc_id > first_doc").select(*_SPAN_COLUMNS))
    )


def _extract_suffixes(
    texts: DataFrame, window: int, prefix_lengths: list[int]
) -> DataFrame:
    def select_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches):
            text_indices, columns = select_anchored_suffixes(
                *hash_words(batch["text"]), window, prefix_lengths
            )
            yield pa.record_batch(
                {name: batch[name].take(text_indices) for name in _DOCUMENT_KEY}
                | columns
            )

    schema = "doc_id long, text_key int, start int, anchor int, stop int, seed long, context long"
    return texts.mapInArrow(
        select_suffixes,
        schema + "".join(f", prefix_{length} int" for length in prefix_lengths[:-1]),
    )


@staged
def _shared_suffixes(suffixes: DataFrame) -> DataFrame:
    """Keep suffixes whose seed occurs in multiple documents, and add ``first_doc``, the smallest id for each leaf."""
    suffixes = materialize(suffixes, "suffixes")
    seeds = (
        suffixes.groupBy("seed")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("is_shared"))
        .filter("is_shared")
    )
    shared = materialize(
        suffixes.join(materialize(seeds.select("seed"), "shared-seeds"), "seed"),
        "shared-suffixes",
    )
    leaves = materialize(
        shared.groupBy("seed", "context").agg(F.min("doc_id").alias("first_doc")),
        "leaves",
    )
    return shared.join(leaves, ["seed", "context"])


def _assign_prefix_groups(
    leaves: DataFrame, prefix_lengths: list[int], group_suffixes: int
) -> DataFrame:
    """Add ``group``: the hash of the leaf's shortest non-hot prefix, or null if even its full seed is hot.

    A prefix is hot if its subtree would not fit in memory or would exceed the average shuffle partition size.
    """
    rows_per_partition = leaves.count() // int(
        leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_group_size = min(group_suffixes, max(rows_per_partition, _MIN_GROUP_SUFFIXES))
    prefixes = [
        F.xxhash64(name)
        for name in (*(f"prefix_{length}" for length in prefix_lengths[:-1]), "seed")
    ]
    counts = (
        leaves.select(F.explode(F.array(*prefixes)).alias("prefix"))
        .groupBy("prefix")
        .count()
    )
    hot_prefixes = broadcast_if_small(
        counts.filter(F.col("count") > max_group_size).select("prefix")
    )
    candidate_keys = []
    for level, prefix in enumerate(prefixes):
        name = f"crowded_{level}"
        leaves = leaves.join(hot_prefixes.toDF(name), prefix == F.col(name), "left")
        candidate_keys.append(F.when(F.col(name).isNull(), prefix))
    return leaves.select(
        *_SPAN_COLUMNS, "anchor", F.coalesce(*candidate_keys).alias("group")
    )


def _with_contexts(leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each leaf's context word hashes as ``words``. Each text is shuffled once, regardless of its leaf count."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches):
            word_hashes, n_words = hash_words(batch["text"])
            flat_leaves, text_indices = batch["leaves"].flatten(), parent_indices(
                list_lengths(batch["leaves"])
            )
            start, stop = columns_to_numpy(flat_leaves, "start", "stop")
            offsets = lengths_to_offsets(n_words)[text_indices] + start
            lengths = stop - start
            for chunk in slice_by_weight(lengths, MEGABYTE // 2):
                context_hashes = word_hashes[
                    concat_ranges(offsets[chunk], lengths[chunk])
                ]
                contexts = from_raw_bytes(
                    context_hashes, 8 * lengths_to_offsets(lengths[chunk]), pa.binary()
                )
                columns = {
                    name: batch[name].take(text_indices[chunk])
                    for name in _DOCUMENT_KEY
                }
                columns |= {
                    name: flat_leaves[chunk].field(name)
                    for name in ("group", "start", "anchor")
                }
                yield pa.record_batch(columns | {"words": contexts})

    leaves_by_doc = leaves.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("group", "start", "anchor", "stop")).alias("leaves")
    )
    schema = (
        "doc_id long, text_key int, group long, start int, anchor int, words binary"
    )
    return texts.join(leaves_by_doc, _DOCUMENT_KEY).mapInArrow(extract_contexts, schema)


def _find_subtree_repeats(leaves: DataFrame, window: int) -> DataFrame:
    def search_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            doc_ids, text_keys, start, anchor = columns_to_numpy(
                batch, "doc_id", "text_key", "start", "anchor"
            )
            matches, n_before, n_after = find_repeats(
                batch["words"], anchor - start, doc_ids, window
            )
            positions = anchor[matches]
            yield pa.record_batch(
                [
                    doc_ids[matches],
                    text_keys[matches],
                    positions - n_before,
                    positions + n_after,
                ],
                _SPAN_COLUMNS,
            )

    grouped = leaves.repartition("group").sortWithinPartitions("group")
    return grouped.mapInArrow(
        search_subtrees, "doc_id long, text_key int, start int, stop int"
    )


def _find_hot_prefix_repeats(leaves: DataFrame, window: int) -> DataFrame:
    """Find repeats for hot seeds by extending the prefix to a full window, so that equal prefixes are repeats.

    An aggregation finds each window's earliest document, so no task has to hold all of its leaves in memory.
    """
    offsets = F.explode(
        F.sequence(F.lit(0), (F.length("words") / 8).cast("int") - window)
    ).alias("offset")
    window_hash = F.unhex(
        F.md5(F.substring("words", F.col("offset") * 8 + 1, window * 8))
    ).alias("node")
    windows = leaves.select("*", offsets).select(
        *_DOCUMENT_KEY, (F.col("start") + F.col("offset")).alias("start"), window_hash
    )
    first_docs = materialize(
        windows.groupBy("node").agg(F.min("doc_id").alias("first_doc")), "crowded-nodes"
    )
    repeated = windows.join(first_docs, "node").filter("doc_id > first_doc")
    return repeated.withColumn("stop", F.col("start") + window).select(*_SPAN_COLUMNS)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    passages = flagged.withColumn(
        "passage", F.count_if("opens").over(doc_window)
    ).groupBy(*_DOCUMENT_KEY, "passage")
    return passages.agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    ).drop("passage")
