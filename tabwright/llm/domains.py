"""A naive Bayes classifier on words that says how far each document belongs to each domain. Built-ins only."""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.frames import (
    SAMPLE_TASKS,
    WHITE_SPACE,
    select_keyed_texts,
    labelled_sample,
    materialize,
)

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """``vocabulary`` has one row per ``word`` hash, with its log-likelihood in each domain as ``scores``."""

    domains: list[str]
    log_priors: list[float]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Collection[str],
        max_examples: int = 10_000,
        max_words: int = 30_000,
    ) -> "DomainClassifier":
        """Learn from at most ``max_examples`` documents that ``labels`` (``doc_id``, ``domain``) puts in ``domains``.

        A domain without examples is left out. The ``max_words`` commonest words are kept, which bounds the model.
        """
        marks = labels.select("doc_id", F.col("domain").cast("string").alias("label"))
        examples = labelled_sample(
            docs, marks.filter(F.col("label").isin(list(domains))), max_examples
        )
        n_examples = dict(examples.groupBy("label").count().collect())
        known = sorted(n_examples)
        words = examples.select("label", F.explode(_words()).alias("word")).filter(
            "word != ''"
        )
        per_domain = F.array(
            *(F.count_if(F.col("label") == domain) for domain in known)
        ).cast("array<long>")
        by_word = words.groupBy(F.xxhash64("word").alias("word"))
        counts = by_word.agg(
            F.count("*").alias("n"), per_domain.alias("counts")
        ).coalesce(SAMPLE_TASKS)
        counts = materialize(
            counts.orderBy(F.desc("n"), "word").limit(max_words), "domain-words"
        )
        n_words, *totals = counts.select(
            F.count("*"), *(F.sum(F.col("counts")[d]) for d in range(len(known)))
        ).first()
        scores = (
            F.log(
                (F.col("counts")[d] + _SMOOTHING)
                / ((total or 0) + _SMOOTHING * max(n_words, 1))
            )
            for d, total in enumerate(totals)
        )
        vocabulary = counts.select(
            "word", F.array(*scores).cast("array<double>").alias("scores")
        )
        return cls(
            known, [math.log(n_examples[domain]) for domain in known], vocabulary
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Per distinct document: its key, ``n_rows``, ``n_tokens`` (words) and ``posteriors`` in order of domain.

        The evidence of ``n`` known words is divided by the root of ``n``, since words are far from independent and
        the posteriors would else all be 0 or 1. A text without known words has the priors.
        """
        words = select_keyed_texts(docs).select(
            "doc_id", "text_key", F.posexplode(_words()).alias("place", "spelling")
        )
        scored = words.join(
            F.broadcast(self.vocabulary),
            F.xxhash64("spelling") == F.col("word"),
            "left",
        )
        n_rows = F.count_if(F.col("place") == 0)
        damping = n_rows * F.sqrt(F.greatest(F.count("word") / n_rows, F.lit(1)))
        logits = (
            log_prior + F.coalesce(F.sum(F.col("scores")[d]), F.lit(0)) / damping
            for d, log_prior in enumerate(self.log_priors)
        )
        sums = scored.groupBy("doc_id", "text_key").agg(
            n_rows.alias("n_rows"),
            (F.count_if(F.col("spelling") != "") / n_rows)
            .cast("long")
            .alias("n_tokens"),
            F.array(*logits).cast("array<double>").alias("logits"),
        )
        odds = sums.withColumn(
            "odds",
            F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
        )
        total = F.aggregate("odds", F.lit(0.0), lambda so_far, own: so_far + own)
        return odds.withColumn(
            "posteriors", F.transform("odds", lambda own: own / total)
        ).drop("logits", "odds")


def _words() -> Column:
    return F.split(F.lower("text"), WHITE_SPACE)
