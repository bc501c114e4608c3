import random
from itertools import combinations

import pytest

from tests.compare import assert_matches_spec, assert_same_rows, collect_rows
from tests.llm.corpus import table, with_conflicting_columns
from tillsight.llm import queries, urls

LABELLED = "url string, blocked boolean"
PAGES = "page_id long, url string"
MINED_RULE_SCHEMA = "tokens array<string>, support long, confidence double"


def test_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng, rows = random.Random(0), []
    words = ["free", "bonus", "spins", "news", "maps", "cheap", "meds", "rare"]
    for i in range(600):
        tokens = {
            word for word in words if rng.random() < (0.005 if word == "rare" else 0.3)
        }
        blocked = (
            {"free", "spins"} <= tokens
            or {"cheap", "meds", "bonus"} <= tokens
            or "rare" in tokens
        )
        url = f"http://1/{'-'.join(sorted(tokens))}/{i}"
        rows.append((url, blocked or i % 40 == 0, tokens))
    n_blocked = sum(row[1] for row in rows)
    expected = {}
    for size in range(1, len(words) + 1):
        for itemset in map(frozenset, combinations(words, size)):
            labels = [blocked for _, blocked, tokens in rows if itemset <= tokens]
            meets_thresholds = sum(labels) >= max(0.08 * n_blocked, 0.9 * len(labels))
            if meets_thresholds and not any(rule < itemset for rule in expected):
                expected[itemset] = (sum(labels), sum(labels) / len(labels))

    labelled = [row[:2] for row in rows + rows[:50]] + [
        (None, True),
        ("http://1/maps", None),
    ]
    rules_df = urls.mine_rules(
        table(spark, labelled, LABELLED), urls.MiningConfig(min_support=0.08)
    )
    actual = {
        frozenset(token[5:] for token in row.tokens): row[1:]
        for row in rules_df.collect()
    }
    assert actual == expected
    assert {frozenset({"free", "spins"}), frozenset({"cheap", "meds", "bonus"})} <= set(
        actual
    )


def mine_rules_from_words(spark, rows, config=urls.MiningConfig()):
    # Synthetic URLs.
    labelled = [
        (f"http://1/{'-'.join(sorted(tokens))}/{i}", blocked)
        for i, (tokens, blocked) in enumerate(rows)
    ]
    rules = urls.mine_rules(table(spark, labelled, LABELLED), config).collect()
    return sorted(
        (sorted(token[5:] for token in row.tokens), *row[1:]) for row in rules
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rules_match_brute_force_for_long_and_short_urls(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng, rows = (
        random.Random(0),
        [({"x", "y"}, True), ({"x"}, False), ({"y"}, False)] * 20,
    )
    for i in range(400):
        tokens = {
            token for token in "abcdefghijkl" if rng.random() < (0.8 if i % 2 else 0.3)
        }
        rows.append(
            (tokens, set("abc") <= tokens or set("ijkl") <= tokens or i % 9 == 0)
        )
    rows += [
        (set(rule) - {token}, False) for rule in ("abc", "ijkl") for token in rule
    ] * 20
    n_blocked = sum(blocked for _, blocked in rows)
    expected = []
    for size in range(1, 15):
        for itemset in map(set, combinations("abcdefghijklxy", size)):
            labels = [blocked for tokens, blocked in rows if itemset <= tokens]
            meets_thresholds = sum(labels) >= max(0.08 * n_blocked, 0.9 * len(labels))
            if meets_thresholds and not any(
                itemset.issuperset(rule[0]) for rule in expected
            ):
                expected.append(
                    (sorted(itemset), sum(labels), sum(labels) / len(labels))
                )

    assert {"xy", "abc", "ijkl"} <= {"".join(rule[0]) for rule in expected}
    assert mine_rules_from_words(
        spark, rows, urls.MiningConfig(min_support=0.08)
    ) == sorted(expected)


def test_rule_can_require_every_token_of_long_url(spark):
    words = set("abcdefghi")
    rows = [(words, True)] * 3 + [(words - {word}, False) for word in words]
    assert mine_rules_from_words(spark, rows) == [(sorted(words), 3, 1.0)]


def test_long_url_template_does_not_cause_combinatorial_explosion(spark):
    template = {first + second for first in "abcdefgh" for second in "abcde"}
    rows = [(template | {"free", "spins"}, True)] * 5
    rows += [(template | {word}, False) for word in ("free", "spins")] * 5
    rows += [({word}, False) for word in ("free", "spins")] * 20
    assert mine_rules_from_words(spark, rows) == [(["free", "spins"], 5, 1.0)]


def test_higher_confidence_tokens_in_long_url_do_not_suppress_valid_rule(spark):
    # Synthetic URLs.
    spam = "https://lucky-casino.example.com/promo/landing/jackpot/{}?aff&clickid&subid&camp"
    templates = [spam] * 125 + ["https://games.example.com/en/jackpot/{}"] * 10
    templates += ["https://news.example.com/en/{}"] * 250
    pages_df = table(
        spark, [(i, template.format(i)) for i, template in enumerate(templates)], PAGES
    )
    rules_df = urls.mine_rules(urls.label_by_host_words(pages_df, ["casino"]))
    classified_df = urls.classify_urls(pages_df, [], rules_df).filter(
        "host = 'games.example.com'"
    )
    assert [row[4:] for row in classified_df.collect()] == [
        ("block", "path:jackpot", 125 / 135)
    ] * 10


def test_applies_longest_listed_rule_and_falls_back_to_mined_rules(spark):
    # Synthetic URLs.
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/free-spins": ("", "", None, "allow"),
        "http://A.NÉT.NET/X?y/#z": ("a.nÉt.net", "/X", "net/", "block"),
        "://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://m.example.net/en/free-spins": (
            "m.example.net",
            "/en/free-spins",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://a.org/go/http://b.net/": ("a.org", "/go/http://b.net/", None, "allow"),
        "http://a.org/Spins/4/free": ("a.org", "/Spins/4/free", None, "block"),
        "http://free.org/spins": ("free.org", "/spins", None, "allow"),
        "http://a.org" + "/x" * 50_000: ("a.org", "/x" * 50_000, None, "allow"),
    }
    page_ids = [None, 1, 1]
    pages_df = with_conflicting_columns(
        table(spark, [(page_id, url) for url in cases for page_id in page_ids], PAGES)
    )
    rules_df = table(spark, [(["path:spins", "path:free"], 9, 1.0)], MINED_RULE_SCHEMA)
    classified_df = urls.classify_urls(pages_df, queries.URL_RULES, rules_df)
    expected = [(page_id, *fields) for fields in cases.values() for page_id in page_ids]
    assert_same_rows([row[:5] for row in collect_rows(classified_df)], expected)


def test_applies_listed_rules_and_blocks_sample_spam_without_python_udfs(
    spark, sample_dir
):
    result_df = queries.url_verdicts(spark, sample_dir)
    listed_df = result_df.filter("rule IS NOT NULL").select(result_df.columns[:5])
    assert_matches_spec(listed_df, "listed_url_verdicts", sample_dir)
    blocked = result_df.filter("rule IS NULL AND verdict = 'block'").collect()
    assert blocked and all(row.mined_rule and "-" in row.host for row in blocked)
    assert (
        result_df.count() == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
