"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.bpe import round_trip
from tabwright.llm.domains import DomainClassifier
from tabwright.llm.frames import WHITE_SPACE
from tabwright.llm.hamming_search import nearest_codes, binarize_vector
from tabwright.llm.mixing import Mixture, build_mixing_plan
from tabwright.llm.near_duplicates import ChosenPathSpec, near_duplicate_groups
from tabwright.llm.repeated_passages import remove_repeated_passages
from tabwright.llm.secret_scan import (
    KNOWN_FORMAT_DETECTORS,
    GENERIC_TOKEN_DETECTOR,
    OwnershipSpec,
    scan_secrets,
)
from tabwright.llm.token_counts import count_tokens
from tabwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tabwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_listed_rules,
    classify_urls,
    mine_rules,
)
from tabwright.session import repartition_if_small
from tabwright.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Treat each document as its own repository, owned by its source.
DOCUMENT_OWNERSHIP = OwnershipSpec(repository="doc_id", owner="source")

LISTED_URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}

# DuckDB SQL templates for splitting text into words and for ASCII-only lowercasing.
_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate({}, '" + string.ascii_uppercase + "', '" + string.ascii_lowercase + "')"
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(_table(spark, data_dir, "documents"), "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), ChosenPathSpec(shingle_words=2)
    )


NEAR_DUPLICATES_SQL = f"""
with recursive sets as (
    select doc_id, list_distinct([w[i:i + 1] for i in range(1, greatest(len(w), 2)) if len(w) > 0]) as shingles
    from (select doc_id, {_WORDS.format(_ASCII_LOWER.format("text"))} as w from documents)),
postings as (select doc_id, len(shingles) as n, unnest(shingles) as shingle from sets),
links as (
    select a.doc_id as source, b.doc_id as target from postings a join postings b using (shingle)
    group by a.doc_id, b.doc_id, a.n, b.n having 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached as (
    select doc_id, doc_id as other from documents
    union select doc_id, target from reached join links on other = source)
select doc_id, len(shingles) as n_shingles, component_id, doc_id = component_id as kept
from sets join (select doc_id, min(other) as component_id from reached group by doc_id) using (doc_id)
"""


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts by kind and verdict.

    A span covers the full match, so an assignment's span starts at the variable name.
    """
    kinds = F.lit(
        [
            detector.kind
            for detector in (*KNOWN_FORMAT_DETECTORS, GENERIC_TOKEN_DETECTOR)
        ]
    )

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def to_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        return F.struct(
            start,
            F.array_position(kinds, kind),
            F.concat_ws(":", kind, start, finding["end"]).alias("span"),
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(F.sort_array(F.transform(secrets, to_span))["span"], ",")

    return scan_secrets(_read_documents(spark, data_dir), DOCUMENT_OWNERSHIP).select(
        "doc_id",
        *(count_findings("kind", detector.kind) for detector in KNOWN_FORMAT_DETECTORS),
        F.sha2(
            format_spans(
                F.filter(
                    "secrets",
                    lambda finding: finding["kind"] != GENERIC_TOKEN_DETECTOR.kind,
                )
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "unclear")
        ),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the 10 nearest other embeddings by Hamming distance between sign bits."""
    embeddings = _table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), binarize_vector(F.col("embedding")).alias("code")
    )
    return nearest_codes(codes, codes.filter("id % 50 = 0"), k=10)


NEAREST_EMBEDDINGS_SQL = """
with codes as (
    select vec_id, array_to_string([if(x > 0 and not isnan(x), '1', '0') for x in embedding], '')::bit as code
    from embeddings where len(embedding) > 0)
select query_id, (row_number() over (partition by query_id order by distance, neighbour_id))::int as rank,
       neighbour_id, distance
from (select q.vec_id as query_id, r.vec_id as neighbour_id, bit_count(xor(q.code, r.code))::int as distance
      from codes q join codes r on q.vec_id != r.vec_id where q.vec_id % 50 = 0)
qualify rank <= 10
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(_read_documents(spark, data_dir), TOKENIZER)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page. URLs matched by the listed rules are the training labels for the rest."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, LISTED_URL_RULES, mine_rules(apply_listed_rules(pages, LISTED_URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a language classifier using the documents labeled ``quality = 1`` as examples."""
    docs = _table(spark, data_dir, "documents")
    quality_docs = docs.join(
        _table(spark, data_dir, "labels").filter("quality = 1"), "doc_id", "left_semi"
    )
    return DomainClassifier.fit(
        docs,
        quality_docs.select("doc_id", F.col("lang").alias("domain")),
        LANGUAGE_WEIGHTS,
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target token share across all sources."""
    plan = build_mixing_plan(
        _read_documents(spark, data_dir),
        language_classifier(spark, data_dir),
        Mixture(LANGUAGE_WEIGHTS),
    )
    shares = (
        F.coalesce(F.col("memberships")[name], F.lit(0.0)).alias(f"share_{name}")
        for name in LANGUAGE_WEIGHTS
    )
    return plan.select("doc_id", "source", "n_tokens", *shares, "rate", "n_copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages of 50+ words repeated from an earlier one, and hash the remainder."""
    normalized_text = F.trim(F.regexp_replace("text", WHITE_SPACE, " "))
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
with texts as (select doc_id, {_WORDS.format("text")} as w from documents),
words as (select doc_id, unnest(w) as word, generate_subscripts(w, 1) as place from texts),
windows as (
    select *, if(count(*) over ahead = 50, string_agg(word, ' ') over ahead, null) as passage from words
    window ahead as (partition by doc_id order by place rows between current row and 49 following)),
judged as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 49 preceding) as removed
    from (select *, passage is not null and doc_id > min(doc_id) over (partition by passage) as repeats from windows))
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join judged using (doc_id) group by doc_id
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return round_trip(_read_documents(spark, data_dir), TOKENIZER).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the ``labels`` table, holding out 25% of the labels."""
    labels = _table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag documents in the holdout set."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )
