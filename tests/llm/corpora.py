"""Synthetic text for the corpus tests, and edge-case rows that every operator must handle."""

import random
import re
from itertools import combinations

from tabwright.session import create_small_df

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   Words\n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ǅ é",
    "no\u00a0break \u00a0 spaces\u3000 and \u2003 more\x85 \x1c here ",
    "世界 😀 emoji\u200d\U0001f4a1 and \x00 nul",
    "it's <|endoftext|>we'll<|startoftext|> <|ENDOFTEXT|> 1234.5",
    "x" * 5000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "text_key label score predicted node digest left right count start stop end group words secrets owner repository "
    "rate n_copies n_tokens token_ids decoded signatures fingerprint host path rule verdict tokens row kept"
).split()


def make_documents_df(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return create_small_df(spark, rows, DOCUMENTS_DDL).repartition(3)


def with_conflicting_columns(rows):
    return rows.selectExpr(
        "*",
        *(
            f"'other' as `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in rows.columns
        ),
    )


def by_id(rows, key="doc_id"):
    collected = rows.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator:
    def __init__(
        self,
        seed,
        syllables="ka lo mi ren to sa vu pe dor ni",
        common_words="the a is of and to",
    ):
        self.random = random.Random(seed)
        self._syllables = syllables.split()
        self._common = common_words.split()

    def word(self):
        if self.random.random() < 0.35:
            return self.random.choice(self._common)
        return "".join(
            self.random.choices(self._syllables, k=self.random.randint(1, 4))
        )

    def text(self, n_words):
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text, edit_rate):
        return " ".join(
            self.word() if self.random.random() < edit_rate else word
            for word in text.split()
        )

    def families(self, n_clusters, n_copies, n_words, max_edit_rate):
        """Return shuffled texts from near-duplicate clusters, each an original plus copies at increasing edit rates."""
        originals = [
            self.text(self.random.randint(n_words // 2, 2 * n_words))
            for _ in range(n_clusters)
        ]
        texts = [
            self.edited(text, max_edit_rate * n / n_copies)
            for text in originals
            for n in range(n_copies)
        ]
        self.random.shuffle(texts)
        return texts


def brute_force_components(sets, threshold_pct=80):
    """Return the smallest index in each set's connected component, linking pairs that meet the Jaccard threshold."""
    components = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and components[i] != components[j]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return components
