"""Detect credentials and distinguish widely copied examples from secrets that belong to a single owner.

Regexes extract candidates, then distinct repositories and owners are counted per candidate hash across the corpus.
A value with many owners is treated as a documentation example, while a random-looking value with a single owner is
probably live. Only hashes are shuffled or stored, never raw values, and only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.frames import (
    join_results,
    document_key,
    select_keyed_texts,
    eval_once,
    materialize,
    temp_column_name,
    sanitize_text,
)
from tabwright.operators.joins import lookup_join


@dataclass(frozen=True)
class Detector:
    """Detects leftmost matches of ``pattern``. The secret is capture ``group``: ASCII text at the end of the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Formats that are always reported: credential assignments, cloud access key ids and long hex strings.
KNOWN_FORMAT_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Any other long token. Reported only if the ownership check classifies it as live.
GENERIC_TOKEN_DETECTOR = Detector("owned", r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}")

_DETECTORS = (*KNOWN_FORMAT_DETECTORS, GENERIC_TOKEN_DETECTOR)
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|123456|000000"
)
_DOCUMENT_KEY = ("doc_id", "text_key")


@dataclass(frozen=True)
class OwnershipSpec:
    """Document provenance columns and the thresholds for classifying a value as an example.

    An example has at least ``example_owners`` owners, or multiple owners and at least ``example_repositories``
    repositories. All nulls count as a single owner or repository.
    """

    repository: str = "repository"
    owner: str = "owner"
    example_owners: int = 5
    example_repositories: int = 20


def scan_secrets(
    docs: DataFrame, ownership: OwnershipSpec = OwnershipSpec()
) -> DataFrame:
    """Add ``secrets``: each document's findings sorted by start offset, then detector order; empty if there are none.

    A finding has ``start`` and ``end`` (0-based code point offsets, end exclusive), ``kind``, the value's ``sha256``,
    its ``n_repositories`` and ``n_owners``, and a ``verdict``: ``example`` if it is widely copied, ``live`` if it has
    one owner and looks random, otherwise ``unclear``. ``start`` is the offset of the value and ``match_start`` is the
    offset of the full match, which for an assignment includes the variable name.
    """
    by_document = _detect_secrets(docs, ownership).groupBy(*_DOCUMENT_KEY)
    findings = materialize(
        by_document.agg(F.collect_list("finding").alias("secrets")), "secrets"
    )
    sorted_findings = F.transform(
        F.sort_array("secrets"), lambda finding: finding.dropFields("detector")
    )
    return join_results(docs, findings, document_key()).withColumn(
        "secrets", F.coalesce(sorted_findings, F.array())
    )


def redact_secrets(
    docs: DataFrame, ownership: OwnershipSpec = OwnershipSpec(), mask: str = "<SECRET>"
) -> DataFrame:
    """Replace all findings except examples with ``mask``. Overlapping findings are merged into a single mask.

    All rows and columns are preserved. Texts with nothing to redact, including nulls, are unchanged.
    """
    # Slice by byte offset, since seeking to a code point takes time linear in its position.
    secrets = _detect_secrets(docs, ownership).filter("finding.verdict != 'example'")
    spans = secrets.select(
        *_DOCUMENT_KEY, "finding.detector", "bytes.start", "bytes.end"
    )
    preceding_rows = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("covered", F.max("end").over(preceding_rows))
    gap = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    gaps = F.sort_array(
        F.collect_list(F.when(F.expr("covered is null or start > covered"), gap))
    )
    plan_col = temp_column_name()
    retained_ranges = F.struct(gaps.alias("gaps"), F.max("end").alias("tail"))
    plans = materialize(
        spans.groupBy(*_DOCUMENT_KEY).agg(retained_ranges.alias(plan_col)), "redactions"
    )
    plan = F.col(plan_col)

    def apply_mask(text: Column) -> Column:
        segments = F.transform(
            plan["gaps"],
            lambda span: F.substr(text, span["start"] + 1, span["end"] - span["start"]),
        )
        return F.array_join(
            F.array_append(segments, F.substr(text, plan["tail"] + 1)).cast(
                "array<string>"
            ),
            mask,
        )

    redacted = F.when(
        plan.isNotNull(), eval_once(sanitize_text().cast("binary"), apply_mask)
    )
    return (
        join_results(docs, plans, document_key())
        .withColumn("text", F.coalesce(redacted, "text"))
        .drop(plan_col)
    )


def _detect_secrets(docs: DataFrame, ownership: OwnershipSpec) -> DataFrame:
    """Return one row per document and ``finding``, with its start and end byte offsets in ``bytes``."""
    candidates = materialize(_extract_candidates(docs, ownership), "secret-candidates")
    # Aggregate in stages so that each task reduces a hot value to one row per repository, then one per owner.
    per_owner = (
        candidates.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
    )
    ownership_counts = per_owner.groupBy("sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= ownership.example_owners) | (
        (n_owners > 1) & (n_repositories >= ownership.example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when((n_owners == 1) & F.col("looks_random"), "live")
        .otherwise("unclear")
    )
    # Spark does not split a skewed join when the next step reuses its partitioning, so handle hot keys separately.
    classified = lookup_join(
        candidates.drop("owner", "repository"),
        materialize(ownership_counts, "secret-spread"),
        ["sha256"],
    )
    classified = classified.withColumn("verdict", verdict).distinct()

    is_known_format = F.col("detector") < len(KNOWN_FORMAT_DETECTORS)
    known_end = F.max(F.when(is_known_format, F.col("end")).otherwise(0)).over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    )
    is_uncovered_live = (F.col("verdict") == "live") & (
        F.col("end") > F.col("known_end")
    )
    kind = F.lit([detector.kind for detector in _DETECTORS])[F.col("detector")].alias(
        "kind"
    )
    detail_cols = "sha256", "n_repositories", "n_owners", "verdict", "match_start"
    finding = F.struct("start", "detector", "end", kind, *detail_cols)
    reported = classified.withColumn("known_end", known_end).filter(
        is_known_format | is_uncovered_live
    )
    return reported.select(*_DOCUMENT_KEY, finding.alias("finding"), "bytes")


def _extract_candidates(docs: DataFrame, ownership: OwnershipSpec) -> DataFrame:
    """Extract matches for all detectors. End offsets are the cumulative sum of match and gap lengths."""
    ownership_cols = {"repository": ownership.repository, "owner": ownership.owner}
    texts = select_keyed_texts(
        docs,
        *(
            F.col(column).cast("string").alias(name)
            for name, column in ownership_cols.items()
        ),
    )
    match_array = F.flatten(
        F.array(
            *(
                _extract_matches(index, detector)
                for index, detector in enumerate(_DETECTORS)
            )
        )
    )
    matches = texts.select(
        *_DOCUMENT_KEY, *ownership_cols, F.inline(match_array)
    ).distinct()
    match_window = Window.partitionBy(
        *_DOCUMENT_KEY, *ownership_cols, "detector"
    ).orderBy("match_no")
    end_offsets = {
        "end": F.sum("advance").over(match_window),
        "byte_end": F.sum("byte_advance").over(match_window),
    }
    return (
        matches.withColumns(end_offsets)
        .filter("long_enough")
        .selectExpr(
            *_DOCUMENT_KEY,
            *ownership_cols,
            "detector",
            "int(`end` - length) as start",
            "int(`end`) as `end`",
            "int(`end` - match_length) as match_start",
            "struct(int(byte_end - length) as start, int(byte_end) as `end`) as bytes",
            "sha256",
            "looks_random",
        )
    )


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Extract all matches of one detector from ``text``. Texts with no match are scanned only once."""
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, detector.group).alias("value"),
        F.split("text", pattern).alias("gap"),
    )

    def to_match_struct(part: Column, match_no: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("detector"),
            match_no.alias("match_no"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            (F.octet_length(part["gap"]) + F.octet_length(part["match"])).alias(
                "byte_advance"
            ),
            F.length(part["match"]).alias("match_length"),
            F.length(part["value"]).alias("length"),
            (F.length(part["value"]) >= detector.min_length).alias("long_enough"),
            F.sha2(part["value"], 256).alias("sha256"),
            _looks_random(part["value"]).alias("looks_random"),
        )

    matches = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), to_match_struct
    )
    return F.when(F.rlike("text", pattern), matches).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    """Check that a value has enough distinct characters and letter/digit transitions, and no placeholder keyword."""
    has_diverse_chars = F.size(F.array_distinct(F.split(value, ""))) >= 8
    has_transitions = F.regexp_count(value, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) >= 2
    return has_transitions & has_diverse_chars & ~value.rlike(_PLACEHOLDER_PATTERN)
