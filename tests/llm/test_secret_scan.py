"""Tests that secret detection matches a plain regex scan and that secrets are classified by ownership."""

import random
import re

from tabwright.llm import frames
from tabwright.llm.secret_scan import OwnershipSpec, redact_secrets, scan_secrets
from tabwright.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import executed_plan

# All credentials in this file are synthetic test data.
HEX = "4f1c09be77d2a6e83b5c90d1f2a7"
TOKEN = "zq_8Xk2Lm9Pw4Rt7Vb1Nc6Yh3"
COPIED = "Tk5Wd8Qz2Xc7Vb4Nm1Lp9Jh6G"

BY_SOURCE = OwnershipSpec("doc_id", "source")
PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force_scan(text, whole_matches=False):
    matches = [
        (
            match.start(0 if whole_matches else group),
            pattern_index,
            match.end(group),
            kind,
        )
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def make_fuzz_texts():
    rng = random.Random(1)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
        "Q7" * 4,
        HEX[:12],
    ]
    random_texts = ["".join(rng.choices(fragments, k=n % 80)) for n in range(400)]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "secret: token: abcdefg",
        f"😀 token={HEX} " * 2000,
        "a" * 200_000,
    ]


def test_known_patterns_are_detected_with_code_point_offsets(spark):
    texts = make_fuzz_texts()

    rows_by_id = by_id(
        scan_secrets(
            with_conflicting_columns(make_documents_df(spark, texts)), BY_SOURCE
        )
    )

    spans = [
        [(s.kind, s.start, s.end) for s in rows_by_id[i].secrets if s.kind != "owned"]
        for i in range(len(texts))
    ]
    assert spans == [brute_force_scan(text) for text in texts]
    assert {kind for doc_spans in spans for kind, _, _ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def repository_docs(spark):
    rows = [(n, f"ours {TOKEN}", f"repo{n}", "ada") for n in range(3)]
    rows += [
        (10 + n, f"token={COPIED} and {COPIED}", "docs", f"owner{n}") for n in range(5)
    ]
    rows += [
        (20, HEX, "app", "ada"),
        (21, HEX, "app", None),
        (22, "password = changeme", None, None),
    ]
    rows += [
        (23, None, "app", "ada"),
        (24, "donaudampfschifffahrtsgesellschaft", "app", "ada"),
    ]
    return create_small_df(
        spark, rows, "doc_id long, text string, repository string, owner string"
    )


def test_ownership_distinguishes_examples_from_live_secrets(spark, as_if_large):
    rows_by_id = by_id(scan_secrets(repository_docs(spark)))

    findings = {
        i: [(s.kind, s.n_repositories, s.n_owners, s.verdict) for s in row.secrets]
        for i, row in rows_by_id.items()
    }
    assert findings[0] == [("owned", 3, 1, "live")]
    assert findings[10] == [("assign", 5, 5, "example")]
    assert findings[20] == findings[21] == [("hex", 2, 2, "unclear")]
    assert findings[22] == [("assign", 1, 1, "unclear")]
    assert findings[23] == findings[24] == []


def test_skewed_secret_value_uses_broadcast_join(spark, as_if_large, monkeypatch):
    rows = [
        (
            n,
            f"token={COPIED if n % 3 == 0 else f'own-{n:04d}'}",
            f"repo{n}",
            f"owner{n % 10}",
        )
        for n in range(300)
    ]
    plans, original_write = [], frames.write_table

    def capture_plan_and_write(df, target):
        plans.append(executed_plan(df))
        return original_write(df, target)

    monkeypatch.setattr(frames, "write_table", capture_plan_and_write)

    rows_by_id = by_id(
        scan_secrets(
            create_small_df(
                spark, rows, "doc_id long, text string, repository string, owner string"
            )
        )
    )

    ownership_counts = [
        [(s.n_repositories, s.n_owners) for s in rows_by_id[n].secrets]
        for n in range(300)
    ]
    assert ownership_counts == [[(100, 10)], [(1, 1)], [(1, 1)]] * 100
    assert "BroadcastHashJoin [sha256" in plans[-1]


def test_redacts_all_secrets_except_examples(spark):
    rows_by_id = by_id(redact_secrets(repository_docs(spark), mask="#"))

    assert [rows_by_id[i].text for i in (0, 20, 22, 23)] == [
        "ours #",
        "#",
        "password = #",
        None,
    ]
    assert rows_by_id[10].text.count(COPIED) == 2


def test_redaction_merges_overlapping_spans_and_handles_duplicate_and_null_ids(spark):
    text = f"é token = 'x-{HEX}-{HEX}' 😀 {HEX}!"
    docs = with_conflicting_columns(
        make_documents_df(spark, [text, text, "clean", text], [1, 1, 1, None])
    )

    redacted_df = redact_secrets(docs, BY_SOURCE, mask="#")

    assert redacted_df.columns == docs.columns
    assert sorted(row.text for row in redacted_df.collect()) == [
        "clean",
        *["é token = '#' 😀 #!"] * 3,
    ]


def test_empty_table(spark):
    assert (
        redact_secrets(
            scan_secrets(make_documents_df(spark, []), BY_SOURCE), BY_SOURCE
        ).count()
        == 0
    )
