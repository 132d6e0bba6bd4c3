"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark counts the n-grams of the labelled texts per class and selects the most discriminative. Each feature is the
log-scaled count of one n-gram across all words of a text, times the log ratio of its frequencies in toxic and clean
texts. A logistic regression is fitted on these features. Scoring requires no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    GOLDEN_RATIO_64,
    MEGABYTE,
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_rows,
    split_words,
    chunk_texts,
)
from tabwright.llm.frames import (
    SAMPLE_TASKS,
    labelled_sample,
    temp_column_name,
    sanitize_text,
)
from tabwright.llm.sparse_logistic import fit_sparse_logistic, sigmoid
from tabwright.session import register_pickle_by_value
from tabwright.sources.locations import Location

TOXICITY_THRESHOLD = 0.3

_NGRAM_LENGTHS = range(3, 11)
_PREFILTER_BITS = 20
# Values are quantised and summed as integers, so the model does not depend on Spark's summation order.
_COUNT_STEP = 1 / 64
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram hashes in ascending order and their effects on the log-odds (weight times log-count ratio)."""

    ngrams: list[int]
    effects: list[float]
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_json(vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**Location(spark, path).read_json())

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic."""
        ngrams = np.array(self.ngrams, np.int64)
        effects = np.array(self.effects)
        intercept = self.intercept
        register_pickle_by_value()

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chunk_texts(batches, 2 * MEGABYTE):
                rows, features, values, _ = _extract_features(texts, ngrams)
                yield pa.array(
                    sigmoid(
                        intercept
                        + np.bincount(rows, values * effects[features], len(texts))
                    )
                )

        # Mark the UDF nondeterministic so the optimiser does not inline it into a filter and evaluate it twice.
        return toxicity.asNondeterministic()(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The regression is fitted on a sparse matrix of at most ``max_examples`` by ``max_features``. Conflicting labels
    resolve to toxic. If either class has no examples, a constant model that classifies every text as clean is
    returned.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter("label in (0, 1)")
    examples = labelled_sample(docs, valid_labels, max_examples)
    n_toxic, n_clean = examples.select(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel([], [], -10.0)
    register_pickle_by_value()
    ngrams, log_ratios = _select_ngrams(examples, n_toxic, n_clean, max_features)
    rows, features, values, is_toxic = _build_feature_matrix(examples, ngrams)
    scaled_matrix = (rows, features, values * log_ratios[features])
    weights, intercept = fit_sparse_logistic(
        scaled_matrix, len(ngrams), is_toxic, l1=0.1, l2=0.5
    )
    is_nonzero = weights != 0
    return ToxicityModel(
        ngrams[is_nonzero].tolist(),
        (weights * log_ratios)[is_nonzero].tolist(),
        intercept,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``). Empty texts get the model's base rate."""
    scored = docs.withColumn("score", model.score(sanitize_text()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = temp_column_name()
    return (
        docs.withColumn(score_col, model.score(sanitize_text()))
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _select_ngrams(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by chi-squared association with the label, and their log-count ratios.

    Each text is weighted by its feature value, so a chance match in a long text contributes little.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches, MEGABYTE // 4):
            rows, features, values, ngrams = _extract_features(batch["text"])
            is_toxic = batch["label"].to_numpy()[rows] == 1
            quantised = np.ceil(values / _COUNT_STEP)
            terms = quantised * is_toxic, quantised * ~is_toxic, quantised**2
            sums = [
                np.bincount(features, term, len(ngrams)).astype(np.int64)
                for term in terms
            ]
            yield pa.record_batch(
                [ngrams, *sums], ["ngram", "toxic", "clean", "squares"]
            )

    counts = (
        examples.mapInArrow(
            count_ngrams, "ngram long, toxic long, clean long, squares long"
        )
        .groupBy("ngram")
        .agg(
            (F.sum("toxic") * _COUNT_STEP).alias("toxic"),
            (F.sum("clean") * _COUNT_STEP).alias("clean"),
            (F.sum("squares") * _COUNT_STEP**2).alias("squares"),
        )
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    squares = F.col("squares")
    n_texts = n_toxic + n_clean + 1
    variance = squares / n_texts - ((toxic + clean) / n_texts) ** 2
    chi_squared = (toxic / n_toxic - clean / n_clean) ** 2 / variance
    is_in_multiple_texts = (toxic + clean) * (toxic + clean) > squares
    candidates = counts.filter(is_in_multiple_texts).coalesce(SAMPLE_TASKS)
    top_ngrams = (
        candidates.orderBy(chi_squared.desc(), "ngram")
        .limit(limit)
        .toArrow()
        .sort_by("ngram")
    )
    ngrams, toxic_counts, clean_counts = (
        top_ngrams[name].to_numpy() for name in ("ngram", "toxic", "clean")
    )
    # Smooth in proportion to class size so a rare n-gram does not look toxic just because that class is small.
    prior = 1 / n_clean + 1 / n_toxic
    return ngrams, np.log(
        (toxic_counts / n_toxic + prior) / (clean_counts / n_clean + prior)
    )


def _build_feature_matrix(
    examples: DataFrame, ngrams: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sparse feature matrix in COO format (rows, columns, values), followed by the labels."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches):
            rows, features, values, _ = _extract_features(batch["text"], ngrams)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            list_columns = [
                to_list_array(features.astype(np.int32), offsets),
                to_list_array(values.astype(np.float32), offsets),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], *list_columns],
                ["doc_id", "label", "features", "values"],
            )

    projected = examples.select(F.col("doc_id").cast("long"), "label", "text")
    schema = "doc_id long, label int, features array<int>, values array<float>"
    table = projected.mapInArrow(vectorize, schema).toArrow().sort_by("doc_id")
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    return (
        parent_indices(list_lengths(table["features"])),
        features,
        values,
        table["label"].to_numpy(),
    )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text indices, n-gram indices and values of all features, followed by the vocabulary.

    ``vocabulary`` defaults to all n-grams in ``texts``. Counts are normalised by the square root of the text length,
    since longer texts contain more chance matches, and then log-scaled.
    """
    words, word_ids, n_words = split_words(pc.utf8_lower(texts))
    ngram_word_ids, hashes = _hash_char_ngrams(words, vocabulary)
    if vocabulary is None:
        vocabulary, feature_idx = np.unique(hashes, return_inverse=True)
    else:
        feature_idx = np.searchsorted(vocabulary, hashes)
    n_ngrams = np.bincount(ngram_word_ids, minlength=len(words))
    has_ngrams = n_ngrams[word_ids] > 0
    text_word_pairs, pair_counts = np.unique(
        parent_indices(n_words)[has_ngrams] << 32 | word_ids[has_ngrams],
        return_counts=True,
    )
    rows, pair_word_ids = np.divmod(text_word_pairs, 1 << 32)
    features = feature_idx[np.argsort(ngram_word_ids, kind="stable")][
        concat_ranges(
            lengths_to_offsets(n_ngrams)[pair_word_ids], n_ngrams[pair_word_ids]
        )
    ]
    entry_keys, entry_idx = np.unique(
        np.repeat(rows, n_ngrams[pair_word_ids]) << 32 | features, return_inverse=True
    )
    (rows, features), counts = np.divmod(entry_keys, 1 << 32), np.bincount(
        entry_idx, np.repeat(pair_counts, n_ngrams[pair_word_ids])
    )
    return (
        rows,
        features,
        np.log1p(counts * np.sqrt(300 / (n_words + 100))[rows]),
        vocabulary,
    )


def _hash_char_ngrams(
    words: pa.Array, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ID and hash of each n-gram. Words are space-padded, and ASCII punctuation becomes spaces."""
    padded = (
        f" {'  '.join(words.to_pylist())} ".encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .decode()
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    word_ids = parent_indices(pc.utf8_length(words).to_numpy() + 2).astype(np.int32)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    if vocabulary is not None:
        prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True
    hash_state = np.ones(len(word_ids), np.uint64)
    results = [(word_ids[:0], np.zeros(0, np.int64))]
    for length in range(1, min(_NGRAM_LENGTHS.stop, len(word_ids) + 1)):
        hash_state = hash_state[: len(word_ids) - length + 1]
        hash_state ^= code_points[length - 1 :]
        hash_state *= GOLDEN_RATIO_64
        if length in _NGRAM_LENGTHS:
            hashes = hash_state.view(np.int64)
            starts = (
                np.arange(len(hash_state))
                if vocabulary is None
                else np.flatnonzero(prefilter[hashes >> (64 - _PREFILTER_BITS)])
            )
            starts = starts[word_ids[starts] == word_ids[starts + length - 1]]
            if vocabulary is not None:
                starts = starts[
                    vocabulary.take(
                        np.searchsorted(vocabulary, hashes[starts]), mode="clip"
                    )
                    == hashes[starts]
                ]
            results.append((word_ids[starts], hashes[starts]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))
