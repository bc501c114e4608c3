"""URL filtering with explicit allow/block rules, falling back to mined association rules.

Everything runs in the JVM as DataFrame and MLlib operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tillsight.sources.scratch import materialize, materialize_with_cleanup

_DECISION_TYPE = "struct<rule string, verdict string>"
# FP-growth enumerates every frequent subset of a basket, so baskets above this size use a
# level-wise search instead. Both methods produce the same rules.
_SHORT_BASKET_SIZE = 8


class ListedRule(NamedTuple):
    """An allow/block rule matching ``host`` and its subdomains with the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token itemset must meet to become a rule.

    An itemset must occur in at least a ``min_support`` fraction of the blocked URLs, and in at
    least ``min_urls`` of them. At least a ``min_confidence`` fraction of the labelled URLs that
    contain it must be blocked.
    """

    min_support: float = 0.01
    min_urls: int = 3
    min_confidence: float = 0.9


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://``, ASCII-lowercased, or an empty string if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if absent."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct words of the host, path and query, prefixed with their URL component."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def label_by_host_words(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Generate weak labels: a ``url`` is ``blocked`` if its host contains a blocked word."""
    tokens = lit([f"host:{word}" for word in blocked_words])
    return pages.select(
        "url", arrays_overlap(url_tokens(col("url")), tokens).alias("blocked")
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine all blocking rules from the ``url`` and ``blocked`` columns and materialize them.

    Each rule has its ``tokens`` (rarest first), its ``support`` (number of blocked URLs) and its
    ``confidence``, both computed over all labelled URLs. Supersets of other rules are dropped.
    Rows with a null are ignored. URLs are deduplicated and count as blocked if any of their rows is.
    """
    return materialize_with_cleanup(
        lambda: _mine_minimal_rules(labelled_urls, config), "url-rules"
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, listed ``rule`` and ``verdict`` for each row.

    The longest matching listed rule takes precedence, with ties going to block rules. If none
    matches, a URL is blocked when it contains all tokens of a rule from ``mine_rules``; the
    highest-confidence match is reported as ``mined_rule`` and ``confidence``. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Rows with null or duplicate ids are
    all returned, and other columns are ignored.
    """
    url = col("url")
    parsed = pages.select(
        "page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")
    )
    rule_matches = [
        when(
            _matches_listed_rule(rule), struct(lit(rule.name), lit(rule.verdict))
        ).cast(_DECISION_TYPE)
        for rule in sorted(
            listed_rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    # Include the page id in the join key to avoid skew from frequently crawled URLs.
    parsed = parsed.withColumn("page", struct("page_id", "url"))
    parsed = parsed.withColumn(
        "listed", coalesce(*rule_matches, lit(None).cast(_DECISION_TYPE))
    )

    unmatched = parsed.filter("listed IS NULL").select(
        "page", url_tokens(url).alias("held")
    )
    best_rule = F.max(struct("confidence", "support", "tokens")).alias("mined")
    classified = parsed.join(
        _join_matching_rules(unmatched, mined_rules).groupBy("page").agg(best_rule),
        "page",
        "left",
    )
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return classified.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", mined_verdict).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    part = regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group)
    return coalesce(part, lit(""))


def _matches_listed_rule(rule: ListedRule) -> Column:
    host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
    return host_matches & col("path").startswith(rule.path)


def _mine_minimal_rules(labelled_urls: DataFrame, config: MiningConfig) -> DataFrame:
    urls = labelled_urls.select("url", col("blocked").cast("boolean")).dropna()
    urls = urls.groupBy("url").agg(F.max("blocked").alias("blocked"))
    urls = materialize(urls.withColumn("held", url_tokens(col("url"))), "url-tokens")
    n_blocked = urls.filter("blocked").count()
    min_count = max(config.min_urls, ceil(config.min_support * n_blocked))
    is_frequent = col("support") >= min_count
    confidence = col("support") / col("urls")
    is_confident = confidence >= config.min_confidence

    items = urls.select("url", "blocked", explode("held").alias("token"))
    frequent_tokens = (
        items.groupBy("token").agg(*_support_aggregates()).filter(is_frequent)
    )
    frequent_tokens = materialize(frequent_tokens, "frequent-tokens")
    singletons = frequent_tokens.select(
        array("token").alias("tokens"), "support", "urls"
    )

    # A token that is a rule on its own cannot be part of any other minimal rule.
    baskets = items.join(frequent_tokens.filter(~is_confident), "token").groupBy(
        "url", "blocked"
    )
    baskets = baskets.agg(_collect_tokens_rarest_first().alias("held")).filter(
        "size(held) > 1"
    )
    is_long = col("blocked") & (size("held") > _SHORT_BASKET_SIZE)
    baskets = materialize(
        baskets.select("held", "blocked", is_long.alias("long")), "url-baskets"
    )

    # A rule either occurs in a long blocked basket or has all its support in the short ones.
    long_basket_rules = _mine_rules_levelwise(
        baskets, singletons.filter(~is_confident), is_frequent, is_confident
    )
    short_basket_rules = _frequent_itemsets_in_short_baskets(
        baskets, frequent_tokens, min_count
    ).filter(is_confident)
    rules = (
        singletons.filter(is_confident)
        .union(long_basket_rules)
        .union(short_basket_rules)
        .distinct()
    )
    rules = rules.select("tokens", "support", confidence.alias("confidence"))
    rules = materialize(rules, "sure-combinations")

    subset_pairs = _join_matching_rules(
        rules.select(col("tokens").alias("held")), rules.select("tokens")
    )
    redundant = subset_pairs.filter("size(held) > size(tokens)").select(
        col("held").alias("tokens")
    )
    return rules.join(redundant, "tokens", "left_anti")


def _frequent_itemsets_in_short_baskets(
    baskets: DataFrame, frequent_tokens: DataFrame, min_count: int
) -> DataFrame:
    """Find itemsets that are frequent in the short baskets alone, and count them in all baskets."""
    short_baskets = baskets.filter(col("blocked") & ~col("long")).select(
        col("held").alias("items")
    )
    fp_growth = FPGrowth(
        minSupport=min(1, (min_count - 0.5) / max(short_baskets.count(), 1))
    )
    itemsets = fp_growth.fit(short_baskets).freqItemsets.filter(
        col("freq") >= min_count
    )
    itemset_tokens = itemsets.filter("size(items) > 1").withColumn(
        "token", explode("items")
    )
    sorted_itemsets = (
        itemset_tokens.join(frequent_tokens, "token")
        .groupBy("items")
        .agg(_collect_tokens_rarest_first().alias("tokens"))
    )
    candidates = materialize(sorted_itemsets.select("tokens"), "url-combinations")
    return (
        _join_matching_rules(baskets, candidates)
        .groupBy("tokens")
        .agg(*_support_aggregates())
    )


def _mine_rules_levelwise(
    baskets: DataFrame, frontier: DataFrame, is_frequent: Column, is_confident: Column
) -> DataFrame:
    """Mine the rules that occur in long baskets by extending ``frontier`` one token at a time.

    ``frontier`` starts as the frequent tokens below the confidence threshold. An itemset is kept
    only if it contains no smaller rule and each token excludes some allowed URL that the other
    tokens match. Dropping a token that excludes none cannot lower the support or confidence of the
    itemset or any extension of it. Tokens that always co-occur are therefore never combined.
    """
    rules = frontier.limit(0)
    if baskets.filter(col("long")).isEmpty():
        return rules
    allowed_count = col("urls") - col("support")
    remaining_tokens = expr(
        "slice(held, int(array_position(held, element_at(tokens, -1))) + 1, size(held))"
    )
    subsets = transform("tokens", lambda token: array_except("tokens", array(token)))
    while not frontier.isEmpty():
        candidates = _join_matching_rules(
            baskets, frontier.select("tokens")
        ).withColumn("added", explode(remaining_tokens))
        candidates = candidates.groupBy(
            concat("tokens", array("added")).alias("tokens")
        )
        candidates = candidates.agg(*_support_aggregates(), F.max("long").alias("long"))
        candidates = candidates.filter(is_frequent & col("long")).withColumn(
            "part", explode(subsets)
        )

        subset_counts = frontier.select(
            col("tokens").alias("part"), allowed_count.alias("let_in")
        )
        improvements = candidates.join(subset_counts, "part").filter(
            allowed_count < col("let_in")
        )
        level = improvements.groupBy("tokens", "support", "urls").count()
        level = level.filter(col("count") == size("tokens")).drop("count")
        level = materialize(level, "url-combinations")
        rules = rules.union(level.filter(is_confident))
        frontier = level.filter(~is_confident)
    return rules


def _support_aggregates() -> list[Column]:
    return [count_if("blocked").alias("support"), count("*").alias("urls")]


def _collect_tokens_rarest_first() -> Column:
    return sort_array(collect_list(struct("urls", "token")))["token"]


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``held`` column.

    Uses an inverted index keyed on each rule's rarest token. The number of rules is unbounded, so
    the broadcast decision is left to the planner, which knows the size of a materialized table.
    """
    index = rules.withColumn("token", col("tokens")[0])
    candidates = df.withColumn("token", explode("held")).join(index, "token")
    return candidates.filter(size(array_except("tokens", "held")) == 0).drop("token")
