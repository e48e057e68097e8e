"""Encode batches of texts using a vocabulary file from the `tokenizers` library."""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from climatally.llm.arrays import lengths_to_offsets, get_bytes_and_offsets
from climatally.llm.word_cache import WordCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token ids are passed between operators as binary values of this dtype.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_REQUEST = 64
_WINDOW_BYTES = 1 << 19

_VISIBLE_ASCII = list(range(0x21, 0x7F))
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Texts are split between these two characters, so no word contains this sequence.
_SEPARATOR = "q~"


@dataclass(frozen=True)
class Encoding:
    """Tokenizer configuration: a vocabulary file and the end-of-document token id.

    `path` must be readable from every executor. The tokenizer adds no special tokens, but one that
    appears literally in a text is encoded as that token, unless `specials_as_text` is set.
    """

    path: str
    end_id: int = 2
    specials_as_text: bool = False

    @classmethod
    def default(cls) -> "Encoding":
        """Return the encoding for the default byte-level vocabulary in `TOKENIZER_DIR`."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with `end_id` after each text, and per-text offsets."""
        ids, offsets = _get_encoder(self.path, self.specials_as_text).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _TextEncoder:
    """Passes whole texts directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])


class _CachingWordEncoder:
    """Produces the same ids as a byte-level tokenizer, but calls it only for uncached words.

    Such a tokenizer never merges a letter with the punctuation after it, a visible character with
    the whitespace after it, or anything with the next word's leading space. Texts are split at
    these boundaries, and long texts are processed in windows that end on a boundary.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        letters = list(string.ascii_letters.encode())
        punctuation = list(string.punctuation.encode())
        self._cuts_between = np.zeros((256, 256), bool)
        self._cuts_between[np.ix_(letters, punctuation)] = True
        self._cuts_between[np.ix_(_VISIBLE_ASCII, list(b" \t\r\n"))] = True
        self._starts_word = np.zeros(256, bool)
        self._starts_word[[*_VISIBLE_ASCII, *range(0xC2, 0xF5)]] = True
        self._starts_word[_WHITESPACE_LEAD_BYTES] = False
        for added_token in tokenizer.get_added_tokens_decoder().values():
            self._starts_word[added_token.content.encode()[0]] = False
            for pair in pairwise(added_token.content.encode()):
                self._cuts_between[pair] = False
        tokenizer.add_tokens([_SEPARATOR])
        self._separator_id = tokenizer.token_to_id(_SEPARATOR)
        self._requests = _TextEncoder(tokenizer)
        self._cache = WordCache(max(tokenizer.get_vocab().values()), self._ask)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.token_to_id(_SEPARATOR) is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(token.content.split() == [token.content] for token in added_tokens)
            and not any(_SEPARATOR in token.content for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = self._word_bounds(text_bytes, text_offsets)
        id_chunks = [np.zeros(0, ID_TYPE)]
        id_offsets = np.zeros_like(text_offsets)
        start = 0
        while start < len(text_bytes):
            end = min(start + _WINDOW_BYTES, len(text_bytes))
            end += is_boundary[end:].argmax()
            word_offsets = np.flatnonzero(is_boundary[start : end + 1])
            window_ids, window_offsets = self._cache.ids_of(
                text_bytes[start:end], word_offsets
            )
            id_offsets += window_offsets[
                np.searchsorted(word_offsets[:-1], text_offsets - start)
            ]
            id_chunks.append(window_ids)
            start = end
        return np.concatenate(id_chunks), id_offsets

    def _word_bounds(
        self, text_bytes: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[text_offsets] = True
        for start in range(0, len(text_bytes), _WINDOW_BYTES):
            window = text_bytes[start : start + _WINDOW_BYTES + 1]
            flags = is_boundary[start:][: len(window)]
            current_bytes = window[:-1]
            next_bytes = window[1:]
            spaces = np.flatnonzero((current_bytes == ord(" ")) & ~flags[1:])
            flags[spaces] |= self._starts_word[next_bytes[spaces]]
            flags[1:] |= self._cuts_between.take(
                current_bytes.astype(np.uint16) << 8 | next_bytes
            )
        return is_boundary

    def _ask(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batched requests, delimited by a dedicated separator token."""
        requests = [
            _SEPARATOR.encode().join([*words[start : start + _WORDS_PER_REQUEST], b""])
            for start in range(0, len(words), _WORDS_PER_REQUEST)
        ]
        ids, _ = self._requests.encode(pa.array(requests, pa.large_string()))
        ends = np.flatnonzero(ids == self._separator_id)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))


@lru_cache(maxsize=1)
def _get_encoder(
    path: str, specials_as_text: bool
) -> _TextEncoder | _CachingWordEncoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return (
        _CachingWordEncoder(tokenizer)
        if _CachingWordEncoder.suits(tokenizer)
        else _TextEncoder(tokenizer)
    )
