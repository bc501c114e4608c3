import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    random_text,
    rows_as_documents,
    read_sample_texts,
    with_conflicting_columns,
)
from tillsight.llm import bpe, queries
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.tokenizing import (
    TokenizerFile,
    WordwiseEncoder,
    pack_ids,
    tokenizer_path,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aAé©Σ1'.́日🙂",
    ",",
    "'s",
    "the",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)
hypothesis_settings = settings(database=None, deadline=None, max_examples=200)


def load_reference_encoder(name: str):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.read(tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = map(bytes.split, tokenizer_path(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_ids(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_batch_encoding_matches_reference_encoder(name):
    tokenizer = TokenizerFile.read(tokenizer_path(name))
    reference_encode = load_reference_encoder(name)
    assert isinstance(tokenizer.encode, WordwiseEncoder) == name.endswith(".json")

    @hypothesis_settings
    @given(tricky_texts | st.just(EDGE_CASE_TEXTS))
    def check(texts):
        actual = tokenizer.encode(pa.array(texts, pa.string())).tolist()
        assert actual == [pack_ids(reference_encode(text or "")) for text in texts]

    check()


def test_full_word_cache_retains_earliest_entries():
    cache_misses = []

    def fake_encode(parts):
        cache_misses.extend(parts)
        return [part.encode() for part in parts]

    encode = WordwiseEncoder(fake_encode, max_entries=8)
    for i in range(30):
        text = f"the cat, the cat. rare{i}"
        assert encode(pa.array([text])).tolist() == [text.encode()]
    encode(pa.array([" rare10"]))
    assert (cache_misses.count(" cat"), cache_misses.count(" rare10")) == (1, 2)


def test_added_token_containing_period_is_not_split():
    extended = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    extended.add_tokens(["e.g."])
    actual = TokenizerFile("tokenizers", extended.to_str().encode()).encode(
        pa.array(["so e.g. a"])
    )
    assert actual.tolist() == [pack_ids(extended.encode("so e.g. a").ids)]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, spread_out, target):
    word_tokenizer = TokenizerFile.read(tokenizer_path("word_bpe_49k.json"))

    def count(tokenizer, texts):
        counts_df = count_tokens(
            create_documents(spark, texts), tokenizer, target
        ).orderBy("doc_id")
        return [row[2:] for row in counts_df.collect()], spark.read.parquet(
            target
        ).count()

    assert count(word_tokenizer, ["a cat", " a \n cat", "a cat"]) == (
        [(2, False)] * 3,
        1,
    )
    assert count(word_tokenizer, ["a\tcat", "a black cat"]) == (
        [(2, True), (3, False)],
        2,
    )
    assert count(word_tokenizer, ["a black cat"]) == ([(3, True)], 2)
    # Counts are cached per tokenizer, and the byte-level tokenizer is whitespace-sensitive.
    byte_tokenizer = TokenizerFile.read(tokenizer_path("byte_bpe_50k.json"))
    assert count(byte_tokenizer, ["a cat", "a  cat"]) == ([(2, False), (3, False)], 4)


def test_counts_edge_case_rows_despite_duplicate_cache_entries(spark, target):
    name = "word_bpe_49k.json"
    tokenizer = TokenizerFile.read(tokenizer_path(name))
    encode = load_reference_encoder(name)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, random_text(random.Random(1), 30_000)),
    ] * 2
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    docs_df = with_conflicting_columns(rows_as_documents(spark, rows))
    for _ in range(2):
        counts_df = count_tokens(docs_df, tokenizer, target).drop("was_cached")
        assert_same_rows(collect_rows(counts_df), expected)
        partition_path = f"{target}/tokenizer={tokenizer.version}"
        spark.read.parquet(partition_path).write.mode("append").parquet(partition_path)


def test_sample_counts_match_reference_encoder(spark, sample_dir):
    encode = load_reference_encoder("word_bpe_49k.json")
    texts = read_sample_texts(sample_dir)
    expected = {
        doc_id: (len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    }
    actual = queries.token_counts(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == [
        (doc_id, size, n_tokens, n_tokens > 2048)
        for doc_id, (size, n_tokens) in sorted(expected.items())
    ]


@hypothesis_settings
@given(
    tricky_texts | st.just(EDGE_CASE_TEXTS) | st.lists(st.text("aeht ", max_size=300))
)
def test_codec_matches_tiktoken_and_round_trips(codec, by_tiktoken, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == list(map(by_tiktoken, texts))
    assert codec.decode(ids).tolist() == [(text or "").encode() for text in texts]


@hypothesis_settings
@given(
    st.lists(st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True),
    st.tuples(*[st.text("ab", max_size=25).map(str.encode)] * 3),
)
def test_join_is_associative_and_matches_naive_bpe_for_any_ranks(tokens, parts):
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *tokens])
    }
    merged = [bytes([byte]) for byte in b"".join(parts)]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(merged, merged[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        merged[i : i + 2] = [merged[i] + merged[i + 1]]

    encoder = bpe.BytePairCodec(ranks)
    a, b, c = map(encoder.encode_piece, parts)
    assert encoder.join(encoder.join(a, b), c) == encoder.join(a, encoder.join(b, c))
    assert encoder.join(encoder.join(a, b), c) == tuple(map(ranks.get, merged))


def test_decode_rejects_unknown_token_ids(codec):
    with pytest.raises(ValueError, match="99999 is not a token id"):
        codec.decode(pa.array([pack_ids([5, 99999])]))


def test_edge_case_rows_round_trip(spark, codec, by_tiktoken):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 50_001),
        (3, " " * 20_001 + "end"),
    ] * 2
    encoded_df = bpe.with_encoding(
        with_conflicting_columns(rows_as_documents(spark, rows)), codec
    )
    decoded_df = bpe.with_decoding(encoded_df, codec).select("doc_id", "ids", "decoded")
    expected = [
        (doc_id, by_tiktoken(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(decoded_df), expected)


def test_sample_digests_match_tiktoken(spark, sample_dir, by_tiktoken):
    expected = []
    for doc_id, text in read_sample_texts(sample_dir).items():
        ids = by_tiktoken(text)
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(collect_rows(queries.bpe_round_trip(spark, sample_dir)), expected)
