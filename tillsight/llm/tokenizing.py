"""Batch tokenization with pretrained tokenizers, caching repeated words to avoid re-encoding.

Token ids are serialized as binary: little-endian unsigned 32-bit integers.
"""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version
from itertools import compress, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.llm import arrays
from tillsight.llm.words import is_space
from tillsight.llm.workers import with_computed_column

ID_BYTES = 4
# Longer chunks, such as sentences in scripts without spaces, rarely recur and would bloat the cache.
_MAX_CACHED_WORD_LENGTH = 20
# Split pattern used by tokenizers that keep words and drop the whitespace between them.
_WORDS_ONLY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Lookup table for the last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _WIDE_SPACE_ENDS[*_space.encode()[-2:]] = True
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# Matches wherever ``WordwiseEncoder`` might split a string.
_SPLIT_POINT_PATTERN = re.compile(r"\s|[A-Za-z][.,]")


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return array("I", ids).tobytes()


def count_ids(ids: pa.Array) -> pa.Array:
    return pa.array(np.diff(arrays.from_binary(ids, "<u4")[1]))


def textwise(
    encode: Callable[[list[str]], list[bytes]],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``encode`` to encode each full text in an Arrow array, treating nulls as empty."""
    return lambda texts: pa.array(encode(texts.fill_null("").tolist()), pa.binary())


class WordwiseEncoder:
    """Encode texts word by word, caching token ids for about ``max_entries`` words.

    The result is exact for any tokenizer that always splits where whitespace follows
    non-whitespace, and where a full stop or comma follows an ASCII letter.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], max_entries: int = 600_000
    ) -> None:
        self._encode = encode
        self._max_entries = max_entries
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.from_binary(texts)
        is_whitespace = is_space(data)
        space_starts = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
        is_split = np.zeros(len(data) + 1, bool)
        is_split[space_starts] = ~_WIDE_SPACE_ENDS[
            data[space_starts - 2], data[space_starts - 1]
        ]
        punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_split[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)

        chunks = (
            arrays.to_binary(data, split_points).view(pa.string()).dictionary_encode()
        )
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, bounds = arrays.from_binary(
            pa.array(encoded, pa.binary()).take(chunks.indices)
        )
        return arrays.to_binary(ids, bounds[np.searchsorted(split_points, offsets)])

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        if len(self._known) > self._max_entries:
            # Frequent words tend to be cached first, so evict the newest quarter of the entries.
            for _ in range(len(self._known) - self._max_entries * 3 // 4):
                self._known.popitem()
        encoded = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([chunks[i] for i in cache_misses])
        ):
            encoded[i] = ids
            if len(chunks[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[chunks[i]] = ids
        return encoded


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``.json`` file for tokenizers or a ``.model`` file for sentencepiece.

    Encoding uses the library's defaults, but without added special tokens, truncation or
    padding.
    """

    library: str
    contents: bytes

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if Path(path).suffix not in libraries:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(libraries[Path(path).suffix], Path(path).read_bytes())

    def __reduce__(self) -> tuple:
        return type(self), (self.library, self.contents)

    @property
    def version(self) -> str:
        """SHA-256 digest of the library name, library version and vocabulary file."""
        release = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(release + self.contents).hexdigest()

    @cached_property
    def drops_white_space(self) -> bool:
        """Whether whitespace only delimits words, so its type and length do not affect tokens."""
        first_step = next(iter(_stage_steps(self._settings.get("pre_tokenizer"))), {})
        words_only = {
            "pattern": {"Regex": _WORDS_ONLY_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return first_step == {"type": "Split", **words_only} and self._keeps_words_apart

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        """Function that encodes texts to token ids, treating nulls as empty."""
        pre_tokenizer = self._settings.get("pre_tokenizer") or {}
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        is_plain_byte_level = (
            byte_level.items() <= pre_tokenizer.items()
            and not self._settings["normalizer"]
        )
        if (
            is_plain_byte_level
            and self._keeps_words_apart
            and self._token_bytes is not None
        ):
            return WordwiseEncoder(self._run_together)
        if self.drops_white_space:
            return WordwiseEncoder(self._by_library)
        return textwise(self._by_library)

    @cached_property
    def _settings(self) -> dict:
        settings = json.loads(self.contents) if self.library == "tokenizers" else {}
        return {key: value for key, value in settings.items() if key != "model"}

    @property
    def _keeps_words_apart(self) -> bool:
        """Whether all normalizers and added tokens preserve word boundaries."""
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        safe_steps = ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
        return all(
            step in safe_steps for step in _stage_steps(self._settings["normalizer"])
        ) and not any(
            any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            or _SPLIT_POINT_PATTERN.search(token["content"])
            for token in self._settings["added_tokens"]
        )

    @cached_property
    def _by_library(self) -> Callable[[list[str]], list[bytes]]:
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.contents)
            return lambda texts: [pack_ids(processor.encode(text)) for text in texts]
        return lambda texts: [
            pack_ids(encoding.ids)
            for start in range(0, len(texts), 256)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length of each token by id, or None if the vocabulary does not cover every byte."""
        vocabulary = self._tokenizer.get_vocab()
        if not vocabulary.keys() >= set(ByteLevel.alphabet()):
            return None
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _run_together(self, chunks: list[str]) -> list[bytes]:
        """Concatenate words to halve encoding time, then split the ids per word by byte length."""
        is_word = [chunk[0] == " " and not chunk[-1].isspace() for chunk in chunks]
        words = list(compress(chunks, is_word))
        lines = [
            "".join(words[start : start + 64]) for start in range(0, len(words), 64)
        ]
        ids = b"".join(self._by_library(lines))
        token_ends = arrays.sizes_to_offsets(
            self._token_bytes[np.frombuffer(ids, "<u4")]
        )
        _, word_ends = arrays.from_binary(pa.array(words, pa.string()))
        bounds = (ID_BYTES * np.searchsorted(token_ends, word_ends)).tolist()
        encoded_words = (ids[start:end] for start, end in pairwise(bounds))
        encoded_others = iter(
            self._by_library(
                [chunk for chunk, word in zip(chunks, is_word) if not word]
            )
        )
        return [next(encoded_words if word else encoded_others) for word in is_word]


def with_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    name: str = "ids",
    result_type: str = "binary",
    transform: Callable[[pa.Array], pa.Array] = lambda ids: ids,
) -> DataFrame:
    """Add or replace a column with the token ids of each full text. Null text has no tokens.

    Pass ``transform`` to store a derived value instead, so the ids never leave the worker.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_column(
        documents,
        name,
        result_type,
        lambda texts: transform(broadcast_tokenizer.value.encode(texts)),
        "text",
    )


def _stage_steps(stage: dict | None) -> list[dict]:
    if stage and stage["type"] == "Sequence":
        return stage.get("normalizers") or stage.get("pretokenizers") or []
    return [stage] if stage else []
