import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    random_text,
    rows_as_documents,
    read_sample_texts,
    with_conflicting_columns,
)
from tillsight.llm import parcels, queries
from tillsight.llm.blocks import Blocks
from tillsight.llm.repeats import remove_repeats, without_repeats
from tillsight.llm.suffixes import longest_previous_factors


def brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return the expected ID, byte size, removed spans and retained bytes for each row."""
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if (
                first_seen.setdefault(data[offset : offset + min_length], doc_id)
                < doc_id
            ):
                removal_mask[offset : offset + min_length] = b"x" * min_length
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, retained))
    return sorted(results)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_longest_previous_factors_match_brute_force(
    text, min_length, suffixes_per_position
):
    offsets = np.arange(len(text))
    suffixes = np.array([text[i:] + [0] * i for i in offsets], np.uint8)
    positions = offsets // suffixes_per_position
    actual = longest_previous_factors(
        suffixes, len(text) - offsets, positions, min_length
    )
    for i in offsets:
        earlier = offsets[positions < positions[i]]
        longest = max(
            (len(commonprefix([text[i:], text[j:]])) for j in earlier), default=0
        )
        assert actual[i] == (longest if longest >= min_length else 0)


@pytest.mark.parametrize(
    ("length", "hot_anchor", "block_bytes"),
    [(50, 20_000, 2**22), (50, 3, 20_000), (9, 40, 50_000)],
)
def test_repeat_removal_matches_brute_force(
    spark, monkeypatch, length, hot_anchor, block_bytes
):
    # Lower the limit so the smallest block size yields enough blocks to route parcels via relays.
    monkeypatch.setattr(parcels, "MAX_DIRECT_BLOCKS", 15)
    rng = random.Random(length)
    passage = random_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "\0" * 60,
        "\0" * 55,
        random_text(rng, 15_000),
    ]
    texts.append(texts[-1][7:] + "ab" * 40_000)
    for _ in range(150):
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.choice((40, 47, 50, 53, 120, 400))]
        texts.append(
            random_text(rng, rng.randrange(20), 5)
            + excerpt
            + random_text(rng, rng.randrange(20))
        )
    texts += ["".join(rng.choices("ab", (9, 1), k=200)) for _ in range(30)]
    # Include duplicate IDs and exact duplicate rows.
    rows = [(rng.randrange(-100, 400), text) for text in texts]
    rows += rows[::9]
    docs_df = with_conflicting_columns(
        rows_as_documents(spark, [*rows, (None, passage)])
    )
    result_rows = remove_repeats(docs_df, length, hot_anchor, block_bytes).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result_rows
    ]
    assert sorted(actual) == brute_force(rows, length)


def test_matches_do_not_cross_document_boundaries(spark):
    left, right = "0123456789" * 3, "abcdefghij" * 3
    result_df = without_repeats(
        create_documents(spark, [left, right, left + right, left + right + "!"])
    )
    assert sorted(collect_rows(result_df)) == [
        (0, left),
        (1, right),
        (2, left + right),
        (3, "!"),
    ]


def test_drops_partially_removed_multibyte_characters(spark):
    # In UTF-8, "é" and "©" share their last byte; "ä" and "ö" share their first.
    middle = "0123456789" * 5
    docs_df = with_conflicting_columns(
        create_documents(spark, [f"aé{middle}äb", f"c©{middle}öd"])
    )
    result_df = without_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert result_df.filter("doc_id = 1").first()[:3] == (1, "cd", "extra")


def test_sample_matches_brute_force_with_single_file_scan(spark, sample_dir):
    result_df = queries.repeat_removal(spark, sample_dir)
    assert sorted(collect_rows(result_df)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(
            list(read_sample_texts(sample_dir).items()), 50
        )
    ]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("file_format", "is_spread"), [("parquet", True), ("json", False)]
)
def test_heavily_duplicated_row_matches_brute_force(
    spark, target, file_format, is_spread
):
    rng = random.Random(3)
    passage = random_text(rng, 20)
    rows = [
        (doc_id, random_text(rng, 20) + passage * (doc_id % 50 == 0))
        for doc_id in range(200)
    ]
    rows += [(70, f"{passage} and more")] * 400
    docs_df = rows_as_documents(spark, rows).selectExpr("*", "'extra' AS _metadata")
    docs_df.write.format(file_format).save(target)
    stored_df = spark.read.format(file_format).load(target)

    block_sizes = collect_rows(
        Blocks.of(stored_df, 10_000).rows.groupBy("block").count()
    )
    assert (max(size for _, size in block_sizes) < 100) == is_spread
    actual = remove_repeats(stored_df, block_bytes=10_000).collect()
    assert sorted((*row[:3], bytes(row.kept)) for row in actual) == brute_force(
        rows, 50
    )
