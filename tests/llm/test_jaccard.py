import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_matches_spec, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    random_text,
    rows_as_documents,
    with_conflicting_columns,
    word,
)
from tillsight.llm import jaccard, queries
from tillsight.llm.arrays import mix64
from tillsight.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillsight.llm.prefixes import prefix_signatures


def brute_force(texts: list[str | None], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    group_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), group_ids))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocab_size: int = 50
) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = word(rng.randrange(vocab_size))
    return " ".join(words)


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 2), (8, 25), (4, 15, 30)])
def test_similar_sets_share_signature_passing_position_filter(percent, class_limits):
    rng = random.Random(percent)
    vocabulary = mix64(np.arange(1, 150, dtype=np.uint64)).tolist()
    sets = []
    for size in (1, 2, 3, 4, 5, 8, 14, 15, 16, 28, 30, 57, 60, 110):
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(8):
            subset = rng.sample(
                base_tokens, rng.randint(-(-size * percent // 100), size)
            )
            sets.append({*subset, *rng.sample(vocabulary, rng.randrange(2))})
    frequencies = Counter(token for token_set in sets for token in token_set)
    rows, tokens = zip(
        *[
            (row, token)
            for row, token_set in enumerate(sets)
            for token in sorted(token_set)
        ]
    )
    counts = np.array([frequencies[token] for token in tokens], np.uint32)
    signatures = prefix_signatures(
        np.array(rows), np.array(tokens, np.uint64), counts, percent, class_limits
    )
    max_overlap = [{} for _ in sets]
    for row, signature, num_skipped in zip(*signatures):
        max_overlap[row][signature] = len(sets[row]) - num_skipped

    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    assert len(similar_pairs) > 50
    for i, j in similar_pairs:
        shared = max_overlap[i].keys() & max_overlap[j].keys()
        assert max(
            min(max_overlap[i][sig], max_overlap[j][sig]) for sig in shared
        ) >= len(sets[i] & sets[j])


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85, (3, 12)), SimilarityConfig(1, 60, (2, 6))]
)
def test_groups_match_brute_force(spark, spread_out, similarity):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "É a",
        "é a",
    ]
    for num_words in (12, 60, 150, 300):
        edited_text = base_text = random_text(rng, num_words, 400)
        for _ in range(25):
            edited_text = apply_random_edits(rng, edited_text, rng.randrange(3))
            texts += [edited_text, apply_random_edits(rng, base_text, rng.randrange(8))]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(create_documents(spark, texts))
    groups_df = near_duplicate_groups(docs_df, similarity, block_bytes=30_000)
    assert sorted(collect_rows(groups_df)) == brute_force(texts, similarity)


def test_similarity_threshold_is_inclusive(spark):
    words = [word(number) for number in range(200)]
    texts = [
        " ".join(words[a:b]) for a, b in ((0, 23), (0, 20), (100, 122), (100, 119))
    ]
    groups_df = near_duplicate_groups(
        create_documents(spark, texts), SimilarityConfig(4, 85)
    )
    assert sorted(collect_rows(groups_df)) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 19, 2),
        (3, 16, 3),
    ]


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    base_text = random_text(rng, 200)
    texts = [base_text] * 300 + [
        apply_random_edits(rng, base_text, 1, 10**6) for _ in range(600)
    ]
    pair_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    groups_df = near_duplicate_groups(create_documents(spark, texts))
    assert Counter(row.component_id for row in groups_df.collect()) == {0: 900}
    assert sum(pair_counts) < 3 * 600


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = random_text(random.Random(3), 60_000)
    rows = [(5, long_text), (2, long_text + " more"), (7, None), (8, None)]
    rows += [(None, "no id"), (9, "b"), (9, "a")]
    docs_df = with_conflicting_columns(rows_as_documents(spark, rows * 2))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (2, long_text + " more", "extra"),
        (7, None, "extra"),
        (8, None, "extra"),
        (9, "a", "extra"),
    ]


def test_jaccard_join_matches_sql_spec_on_sample_data(spark, sample_dir):
    assert_matches_spec(
        queries.jaccard_join(spark, sample_dir), "jaccard_join", sample_dir
    )
