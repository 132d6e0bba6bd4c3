"""URL classification by allow/block list, falling back to association rules mined from labelled URLs.

FP-growth finds itemsets of URL tokens that predict the label ``block`` with sufficient support and confidence. Each
rule is stored in an inverted index under its rarest token, so a URL is checked only against candidate rules.
"""

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.llm.frames import join_results, materialize, staged, sanitize_text
from tabwright.operators.joins import broadcast_if_small
from tabwright.session import create_small_df

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_MINED_RULES_DDL = (
    "tokens array<string>, support double, confidence double, index_token string"
)
_COUNT_COLUMNS = ("n_blocked", "n_allowed")


def url_parts(url: Column) -> dict[str, Column]:
    """Extract ``host`` (ASCII-lowercased), ``path`` and ``query`` after the first ``://``; empty if it is missing."""
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "query": query,
    }


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase tokens of a URL, each prefixed with its component, e.g. ``host:shop``."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(*(tokenize_part(name, part) for name, part in url_parts(url).items()))
    )


def apply_listed_rules(pages: DataFrame, listed_rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    ``listed_rules`` maps rules like ``example.org/news/`` to ``allow`` or ``block``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. Ties on rule length go to the rule with the longer host.
    """
    if not set(listed_rules.values()) <= {ALLOW, BLOCK}:
        raise InputError(f"A listed rule says {ALLOW} or {BLOCK}.")
    parts = url_parts(sanitize_text("url"))
    matches = [F.lit(None).cast("string")]
    for rule in sorted(
        listed_rules,
        key=lambda rule: (len(rule), len(rule.partition("/")[0])),
        reverse=True,
    ):
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(slash + path)
        matches.append(F.when(is_match, rule))
    block_rules = [rule for rule, verdict in listed_rules.items() if verdict == BLOCK]
    with_rule = pages.withColumns(
        {name: parts[name] for name in ("host", "path")}
    ).withColumn("rule", F.coalesce(*matches))
    return with_rule.withColumn(
        "verdict",
        F.when(F.col("rule").isin(block_rules), BLOCK).when(F.isnotnull("rule"), ALLOW),
    )


@staged
def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    tree_tokens: int = 10,
) -> DataFrame:
    """Mine rules (``tokens``, ``support``, ``confidence``, ``index_token``) from rows with a ``url`` and ``verdict``.

    URLs are deduplicated, and a URL is blocked if any of its rows is. Returns every itemset that meets
    ``min_support``, occurs in at least ``min_urls`` blocked URLs, reaches ``min_confidence`` and is not a superset
    of another rule.

    FP-growth enumerates all frequent itemsets, whose number is exponential in the token count. URLs with more than
    ``tree_tokens`` frequent tokens therefore use a level-wise search instead. This affects only cost, not the result.
    """
    by_url = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).groupBy(
        sanitize_text("url").alias("url")
    )
    urls = materialize(
        by_url.agg(F.max(F.col("verdict") == BLOCK).alias("is_blocked")),
        "labelled-urls",
    )
    n_urls = urls.count()
    thresholds = _RuleThresholds(
        max(math.ceil(min_support * n_urls), min_urls, 1), min_confidence
    )
    if n_urls < thresholds.min_blocked:
        return create_small_df(labelled.sparkSession, [], _MINED_RULES_DDL)

    count_aggs = F.count_if("is_blocked").alias("n_blocked"), F.count_if(
        ~F.col("is_blocked")
    ).alias("n_allowed")
    occurrences = urls.withColumn("token", F.explode(url_tokens(F.col("url"))))
    frequent_tokens = broadcast_if_small(
        occurrences.groupBy("token").agg(*count_aggs).filter(thresholds.is_frequent)
    )
    frequency_key = F.struct(F.col("n_blocked") + F.col("n_allowed"), "token")
    rarest_first = F.sort_array(F.collect_list(frequency_key))["token"].alias("own")
    tokens_per_url = (
        occurrences.join(frequent_tokens, "token")
        .groupBy("url", "is_blocked")
        .agg(rarest_first)
    )
    baskets = materialize(
        tokens_per_url.select(
            "own", "is_blocked", (F.size("own") > tree_tokens).alias("is_long")
        ),
        "baskets",
    )
    basket_counts = materialize(
        baskets.groupBy("own", "is_long").agg(*count_aggs), "distinct-baskets"
    )

    # If a rule matches no long blocked URL, long URLs can only lower its confidence, so no rule is missed.
    candidates = _mine_fp_growth_rules(baskets.filter("not is_long"), thresholds)
    validated_rules = (
        _join_matching_itemsets(basket_counts, candidates)
        .groupBy("tokens")
        .agg(*_sum_counts())
        .filter(thresholds.is_confident)
    )
    all_rules = reduce(
        DataFrame.unionByName,
        _mine_long_url_rules(basket_counts, frequent_tokens, thresholds),
        validated_rules,
    )
    rules = materialize(
        all_rules.withColumn("tokens", F.sort_array("tokens")).distinct(), "rules"
    )

    redundant = _join_matching_itemsets(
        rules.selectExpr("tokens as own"), rules.select("tokens")
    ).filter("own != tokens")
    minimal = rules.join(redundant.selectExpr("own as tokens"), "tokens", "left_anti")
    rule_metrics = minimal.select(
        "tokens",
        (F.col("n_blocked") / n_urls).alias("support"),
        _confidence().alias("confidence"),
    )
    rule_tokens = rule_metrics.withColumn("token", F.explode("tokens")).join(
        frequent_tokens, "token"
    )
    return rule_tokens.groupBy(*rule_metrics.columns).agg(
        F.min_by("token", frequency_key).alias("index_token")
    )


@dataclass(frozen=True)
class _RuleThresholds:
    """Minimum support count and confidence for a rule, checked against ``n_blocked`` and ``n_allowed`` URL counts."""

    min_blocked: int
    min_confidence: float

    @property
    def is_frequent(self) -> Column:
        return F.col("n_blocked") >= self.min_blocked

    @property
    def is_confident(self) -> Column:
        return _confidence() >= self.min_confidence


def _confidence() -> Column:
    return F.col("n_blocked") / (F.col("n_blocked") + F.col("n_allowed"))


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _mine_fp_growth_rules(baskets: DataFrame, thresholds: _RuleThresholds) -> DataFrame:
    """Return the ``tokens`` of all itemsets that meet the thresholds within these baskets."""
    n_baskets = baskets.count()
    if n_baskets < thresholds.min_blocked:
        return create_small_df(baskets.sparkSession, [], "tokens array<string>")
    items = baskets.select(
        F.array_append(
            "own", F.when(F.col("is_blocked"), BLOCK).otherwise(ALLOW)
        ).alias("items")
    )
    model = FPGrowth(
        minSupport=(thresholds.min_blocked - 0.5) / n_baskets,
        minConfidence=thresholds.min_confidence,
    ).fit(items)
    return model.associationRules.filter(F.col("consequent")[0] == BLOCK).selectExpr(
        "antecedent as tokens"
    )


def _mine_long_url_rules(
    baskets: DataFrame, frequent_tokens: DataFrame, thresholds: _RuleThresholds
) -> Iterator[DataFrame]:
    """Yield the rules that match a long blocked URL, one itemset size at a time, with counts over all URLs.

    An itemset is not extended once it is a rule or is infrequent. Extensions that exclude no allowed URL are pruned,
    since any resulting rule would be as good without the extra token. This avoids a combinatorial explosion from
    tokens that always co-occur.
    """
    is_long_blocked = F.col("is_long") & (F.col("n_blocked") > 0)
    if baskets.filter(is_long_blocked).isEmpty():
        return
    remaining_tokens = F.slice(
        "own",
        F.array_position("own", F.element_at("tokens", -1)).cast("int") + 1,
        F.size("own"),
    )
    itemsets = materialize(
        frequent_tokens.select(F.array("token").alias("tokens"), *_COUNT_COLUMNS),
        "combinations",
    )
    while not itemsets.isEmpty():
        yield itemsets.filter(thresholds.is_confident)
        low_confidence = itemsets.filter(~thresholds.is_confident).selectExpr(
            "tokens", "n_allowed as n_allowed_before"
        )
        extensions = _join_matching_itemsets(baskets, low_confidence).withColumn(
            "token", F.explode(remaining_tokens)
        )
        by_itemset = extensions.groupBy(
            F.array_append("tokens", F.col("token")).alias("tokens"), "n_allowed_before"
        )
        candidates = by_itemset.agg(
            *_sum_counts(), F.max(is_long_blocked).alias("is_wanted")
        ).filter(thresholds.is_frequent & F.col("is_wanted"))
        itemsets = materialize(
            candidates.filter("n_allowed < n_allowed_before").select(
                "tokens", *_COUNT_COLUMNS
            ),
            "combinations",
        )


def _join_matching_itemsets(df: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each row to the itemsets whose ``tokens`` are a subset of the row's ``own`` column.

    The join acts as an inverted index lookup on ``index_token``, which defaults to the itemset's first token.
    """
    if "index_token" not in itemsets.columns:
        itemsets = itemsets.withColumn("index_token", F.col("tokens")[0])
    candidates = df.withColumn("index_token", F.explode("own")).join(
        broadcast_if_small(itemsets), "index_token"
    )
    return candidates.filter(F.size(F.array_except("tokens", "own")) == 0)


def classify_urls(
    pages: DataFrame, listed_rules: Mapping[str, str], mined_rules: DataFrame
) -> DataFrame:
    """Run :func:`apply_listed_rules`, then block the remaining URLs that match ``mined_rules`` and allow the rest.

    Also adds the highest-confidence matching ``mined_rule`` (its tokens joined by ``&``) and its ``confidence``, or
    nulls if none matches. A null or malformed URL has an empty host and path, matches no rule and is allowed.
    """
    urls = (
        pages.select(sanitize_text("url").alias("url"))
        .distinct()
        .withColumn("own", url_tokens(F.col("url")))
    )
    matches = _join_matching_itemsets(urls, mined_rules)
    best_rule = F.max(
        F.struct(
            "confidence", "support", F.array_join("tokens", "&").alias("mined_rule")
        )
    ).alias("best")
    best_matches = materialize(
        matches.groupBy("url")
        .agg(best_rule)
        .select("url", "best.mined_rule", "best.confidence"),
        "url-matches",
    )
    classified = apply_listed_rules(
        join_results(pages, best_matches, {"url": sanitize_text("url")}), listed_rules
    )
    return classified.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)),
    )
