"""Corpus pipeline: filter toxic text, drop near duplicates, redact secrets, resample by language and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the models' training labels.
All but the last preserve the input columns. Null and empty texts are never flagged as toxic or duplicate and encode
to zero tokens. Duplicate rows are dropped in the near-deduplication stage, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.bpe import round_trip
from tabwright.llm.frames import materialize, temp_column_name
from tabwright.llm.mixing import Mixture, resample_documents
from tabwright.llm.near_duplicates import drop_near_duplicates
from tabwright.llm.queries import (
    DOCUMENT_OWNERSHIP,
    LANGUAGE_WEIGHTS,
    TOKENIZER,
    language_classifier,
    toxicity_model,
)
from tabwright.llm.secret_scan import redact_secrets
from tabwright.llm.toxicity import drop_toxic
from tabwright.session import build_session, repartition_if_small
from tabwright.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    return drop_toxic(
        repartition_if_small(docs, "doc_id"), toxicity_model(spark, sf_dir)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(repartition_if_small(docs, "doc_id"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and update ``n_chars`` where the text length changes."""
    original_length_col = temp_column_name()
    redacted_df = redact_secrets(
        repartition_if_small(docs, "doc_id").withColumn(
            original_length_col, F.length("text")
        ),
        DOCUMENT_OWNERSHIP,
    )
    n_chars = F.when(
        F.length("text") != F.col(original_length_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement so that each language's share of tokens matches its weight."""
    return resample_documents(
        repartition_if_small(docs, "doc_id"),
        language_classifier(spark, sf_dir),
        Mixture(LANGUAGE_WEIGHTS, max_rate=1.0),
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded text."""
    return round_trip(repartition_if_small(docs, "doc_id"), TOKENIZER).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("secret_scan", with_secrets_masked),
    ("mixing", mixed_to_weights),
    ("bpe_encoding", encoded),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    for name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_DIR OUTPUT_DIR")
    run_pipeline(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(
        sys.argv[2]
    )
