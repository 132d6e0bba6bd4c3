"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008), using built-in expressions.

A signature is an anchor word, such as an article, plus a chain of the content words that follow it. Anchors are
frequent in prose but rare in boilerplate such as menus and ads, so the signature set captures a page's main content.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.llm import linking
from tabwright.llm.frames import eval_once, materialize, staged, sanitize_text

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHOR_WORDS = (
    "a an the is are was were be "
    "der die das den dem des ein eine ist sind "
    "le la les un une du est sont "
    "el los las una del es son"
).split()

# Other function words in these languages. Chains skip both these and the anchor words.
STOP_WORDS = (
    "of and to in that it for on with as by this at from or not "
    "und von zu mit sich auf für nicht im als "
    "de et en que pour par dans qui sur pas avec au "
    "y se por con su no para al lo"
).split()


def spot_signatures(text: Column, distance: int = 2, chain_length: int = 3) -> Column:
    """Return a text's spot signatures as a sorted array of distinct hashes.

    Words are lowercased runs of letters and digits. A chain takes every ``distance``-th content word after its
    anchor, up to ``chain_length`` words or the end of the text. Texts with no such chain fall back to word n-grams
    starting at every word. The result is empty only if the text is null or has no words.
    """

    def is_function_word(word: Column) -> Column:
        return word.isin(ANCHOR_WORDS + STOP_WORDS)

    def index_words(words: Column) -> Column:
        skipped_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(is_function_word(word), pos))
        )
        content_words = F.filter(words, lambda word: ~is_function_word(word))
        return F.struct(
            words.alias("words"),
            skipped_positions.alias("common_at"),
            content_words.alias("content"),
        )

    def build_signatures(word_index: Column) -> Column:
        words = word_index["words"]
        content_words = word_index["content"]

        def hash_chain(pos: Column, n_skipped_before: Column) -> Column:
            chain = [
                F.get(content_words, pos - n_skipped_before + distance * step - 1)
                for step in range(1, chain_length + 1)
            ]
            return F.when(
                words[pos].isin(ANCHOR_WORDS) & chain[0].isNotNull(),
                F.xxhash64(words[pos], *chain),
            )

        ngram_hashes = F.transform(
            words,
            lambda _, pos: F.xxhash64(
                *(F.get(words, pos + step) for step in range(chain_length))
            ),
        )
        chain_hashes = F.array_compact(F.transform(word_index["common_at"], hash_chain))
        return eval_once(
            chain_hashes,
            lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(ngram_hashes),
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.sort_array(
        F.array_distinct(eval_once(eval_once(words, index_words), build_signatures))
    )


def fingerprint(signatures: Column) -> Column:
    """Return the hex SHA-256 digest of a signature set. Equal sets have equal digests."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), " "), 256)


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If the set sizes alone rule out reaching ``min_similarity``, skip the comparison and return 0.
    """
    lengths = F.size(left), F.size(right)
    jaccard = eval_once(
        F.size(F.array_intersect(left, right)),
        lambda n_shared: n_shared / (sum(lengths) - n_shared),
    )
    is_pruned = F.least(*lengths) / F.greatest(*lengths) < min_similarity
    return (
        F.when(F.greatest(*lengths) == 0, 1.0).when(is_pruned, 0.0).otherwise(jaccard)
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns computed from each document's full text."""
    with_signatures = docs.withColumn("signatures", spot_signatures(sanitize_text()))
    return with_signatures.withColumn("fingerprint", fingerprint(F.col("signatures")))


@staged
def signature_classes(
    signed: DataFrame, threshold: float = 0.8, block_rows: int = 1024
) -> DataFrame:
    """Assign each ``doc_id`` a ``class_id``: the smallest id in its connected component of similar documents.

    Two documents match if their Jaccard similarity is at least ``threshold``, and the result is exact. Documents are
    partitioned by their number of ``signatures`` so that matches fall in the same or an adjacent partition, then
    joined through an inverted index of their rarest signatures. Frequent signatures are joined in blocks of about
    ``block_rows`` rows to spread the load across the cluster. Documents without signatures match nothing. For
    duplicate ids the largest set is used, and rows with a null id are dropped.
    """
    if not 0 < threshold <= 1 or block_rows < 1:
        raise InputError(
            "The threshold must be above 0 and at most 1, and a block must have at least one row."
        )
    length = F.size("signatures").cast("long")
    digest = F.when(length > 0, F.unhex(fingerprint(F.col("signatures")))).alias(
        "digest"
    )
    doc_signatures = signed.select(
        F.col("doc_id").cast("long"), length.alias("length"), digest, "signatures"
    )
    doc_signatures = materialize(
        linking.deduplicate_by_id(doc_signatures), "signatures"
    )
    sets = linking.select_representatives(doc_signatures)
    exact_threshold = Fraction(threshold).limit_denominator(10_000)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            pairs = pairs.join(
                sets.selectExpr(f"doc_id as {side}", f"signatures as {side}_set"), side
            )
        is_match = (
            jaccard_similarity(F.col("left_set"), F.col("right_set"), threshold)
            >= threshold
        )
        return pairs.filter(is_match).select("left", "right")

    index = linking.filter_shared_nodes(_build_prefix_index(sets, exact_threshold))
    labels = linking.connected_components(
        verify_pairs(linking.find_leader_pairs(index, min_shared=1))
    )
    cells = linking.partition_into_cells(linking.contested(index, labels), block_rows)
    edges = verify_pairs(_find_candidate_pairs(cells, exact_threshold))
    classes = linking.with_components(
        doc_signatures, sets, linking.connected_components(edges, labels)
    )
    return classes.select("doc_id", F.col("component_id").alias("class_id"))


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a prefix-filter index of the signatures (``node``) that could be the rarest one shared with a match.

    ``remaining`` counts the document's signatures that are at least as frequent, an upper bound on the overlap.
    """
    postings = sets.select("doc_id", "length", F.explode("signatures").alias("node"))
    frequencies = materialize(
        postings.groupBy("node").count().filter("count > 1"), "signature-frequencies"
    )
    remaining = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "node")
    )
    ranked = postings.join(frequencies, "node").withColumn(
        "remaining", remaining.cast("long")
    )
    is_in_prefix = (
        F.col("remaining") * threshold.denominator
        >= F.col("length") * threshold.numerator
    )
    return materialize(ranked.filter(is_in_prefix).drop("count"), "signature-index")


def _find_candidate_pairs(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs from different classes that share an indexed signature and pass the length and overlap filters."""
    # Partition bounds grow geometrically, by slightly more than the maximum length ratio of a matching pair.
    cells = cells.withColumn(
        "partition", F.floor(F.log(1.01 / float(threshold), "length"))
    )
    adjacent_partitions = F.explode(
        F.sequence(F.col("partition") - 1, F.col("partition") + 1)
    )
    probes = cells.filter("is_probe").withColumn("partition", adjacent_partitions)
    targets = cells.filter("is_target")
    # Spark's size estimates ignore the replication of rows across cells, so neither side is safe to broadcast.
    pairs = (
        probes.alias("a")
        .join(targets.hint("merge").alias("b"), ["cell", "partition"])
        .filter("a.label != b.label")
    )
    max_overlap = F.least("a.remaining", "b.remaining")
    min_union = F.col("a.length") + F.col("b.length") - max_overlap
    candidates = pairs.filter(
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    return candidates.selectExpr(
        "greatest(a.doc_id, b.doc_id) as left", "least(a.doc_id, b.doc_id) as right"
    ).distinct()
