"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm import arrays
from tillroll.llm.texts import LINE_BREAK, byte_set, slices

EOS_TOKEN_ID = 0

_SLICE_BYTES = 2**22
_MEMORY_BYTES = 2**26
_WORDS_PER_CALL = 2048
_WORDS_PER_TEXT = 16
# A Unicode noncharacter, reserved for internal use.
_SEPARATOR = "\ufdd0"
# UTF-8 leading bytes that never start a whitespace or control character.
_VISIBLE = byte_set([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_ASCII_LETTERS = byte_set(string.ascii_letters.encode())
# Latin and Cyrillic letters in UTF-8, with an optional leading space.
_PLAIN_WORD = r"^ ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc9\xd0\xd1][\x80-\xbf])+$"
_PROBE_TEXT = "It's  a test: 12 345 ,\n \n of the.\nGröße,\n\ne.g. x.com \t e \u0301x\u00a0漢字 ... end "


class EncodedBatch(NamedTuple):
    """Tokenized documents as a flat ``tokens`` array, delimited by ``offsets``."""

    ids: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an :class:`Encoder`. The tokenizer file only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """Encodes texts without special tokens, and appends :data:`EOS_TOKEN_ID` to each.

    Many tokenizers never merge a word with the text before its leading space, with a line break,
    or with a trailing period or comma. For those, each distinct word is encoded once and stored in
    a bounded cache, which gives the same ids several times faster. A probe text detects whether
    this is safe; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = pa.array([], pa.binary())
        self._tokens = pa.array([], pa.list_(pa.uint32()))

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Tokenize batches with ``doc_id`` and binary ``text``, preserving document order."""
        for batch in slices(batches, _SLICE_BYTES):
            data, offsets = arrays.from_binary(batch["text"])
            tokens, offsets = self._encode(data, offsets, self._keeps_words_apart)
            tokens_with_eos = np.insert(tokens, offsets[1:], EOS_TOKEN_ID)
            yield EncodedBatch(
                batch["doc_id"].to_numpy(),
                tokens_with_eos,
                offsets + np.arange(len(offsets)),
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _for_any_words(self) -> tuple[Tokenizer, str]:
        """A copy of the tokenizer with an added word separator token, and that separator."""
        tokenizer = Tokenizer.from_str(self._tokenizer.to_str())
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=True)])
        return tokenizer, _SEPARATOR

    @cached_property
    def _for_plain_words(self) -> tuple[Tokenizer, str]:
        """The tokenizer and separator for letter-only words.

        A byte-level pre-tokenizer never splits these words, so its regex can be skipped.
        """
        if self._tokenizer.normalizer or not isinstance(
            self._tokenizer.pre_tokenizer, ByteLevel
        ):
            return self._for_any_words
        tokenizer = Tokenizer.from_str(self._tokenizer.to_str())
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer, "\0"

    @cached_property
    def _word_starts(self) -> np.ndarray:
        """Mask of bytes that can start a word, excluding the first bytes of added tokens.

        Whitespace before a special token is encoded as trailing whitespace and must not be split.
        """
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return _VISIBLE & ~byte_set(token.content.encode()[0] for token in added_tokens)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        probe = np.frombuffer(_PROBE_TEXT.encode(), np.uint8)
        results = [
            self._encode(probe, np.array([0, len(probe)]), by_word)[0]
            for by_word in (False, True)
        ]
        return np.array_equal(*results)

    def _encode(self, data: np.ndarray, offsets: np.ndarray, by_word: bool) -> tuple:
        if not by_word:
            encoded = _encode_texts(arrays.to_binary(data, offsets), self._tokenizer)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        boundaries = _find_word_boundaries(data, offsets, self._word_starts)
        words = arrays.to_binary(data, boundaries).dictionary_encode()
        tokens = self._tokens_of(words.dictionary).take(words.indices)
        token_offsets = tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return tokens.flatten().to_numpy(), token_offsets.astype(np.int64)

    def _tokens_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._tokens.nbytes > _MEMORY_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._tokens = self._words[:half], self._tokens[:half]
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        is_new = cache_idx < 0
        is_plain = np.zeros(len(words), bool)
        is_plain[is_new] = pc.match_substring_regex(words.filter(is_new), _PLAIN_WORD)
        word_chunks = [self._words]
        token_chunks = [self._tokens]
        strategies = self._for_plain_words, self._for_any_words
        for mask, strategy in zip((is_plain, is_new & ~is_plain), strategies):
            new_words = words.filter(mask)
            cache_idx[mask] = sum(map(len, word_chunks)) + np.arange(len(new_words))
            word_chunks.append(new_words)
            for start in range(0, len(new_words), _WORDS_PER_CALL):
                token_chunks.append(
                    self._together(
                        new_words[start : start + _WORDS_PER_CALL], *strategy
                    )
                )
        self._words, self._tokens = pa.concat_arrays(word_chunks), pa.concat_arrays(
            token_chunks
        )
        return self._tokens.take(cache_idx)

    def _together(
        self, words: pa.Array, tokenizer: Tokenizer, separator: str
    ) -> pa.Array:
        """Batch words into short separator-delimited texts, encode them and split the ids by word."""
        join_args = pa.scalar(separator.encode()), pa.scalar(b"")
        data, offsets = arrays.from_binary(
            pc.binary_join_element_wise(words, *join_args)
        )
        texts = arrays.to_binary(
            data, np.append(offsets[:-1:_WORDS_PER_TEXT], len(data))
        )
        tokens = _encode_texts(texts, tokenizer).flatten().to_numpy()
        separator_idx = np.flatnonzero(tokens == tokens[-1])
        if len(separator_idx) != len(words):
            return _encode_texts(words, self._tokenizer)
        offsets = np.append(0, separator_idx - np.arange(len(words))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(tokens, separator_idx))


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, word_start_mask: np.ndarray
) -> np.ndarray:
    """Return the word boundary offsets in concatenated texts, including the text boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == LINE_BREAK))
    whitespace_idx = whitespace_idx[word_start_mask.take(data.take(whitespace_idx + 1))]
    before_punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[whitespace_idx] = True
    is_boundary[offsets[1:] - 1] = False
    is_boundary[whitespace_idx[data.take(whitespace_idx) == LINE_BREAK] + 1] = True
    is_boundary[
        before_punct_idx[_ASCII_LETTERS.take(data.take(before_punct_idx))] + 1
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
