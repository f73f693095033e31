"""Turning whole texts into token ids with a `tokenizers` file, without encoding the same word again and again."""

from __future__ import annotations

import os
import re
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

TOKEN_ID_BYTES = 4

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_BATCH = 64
# UTF-8 never has this byte, so no merge is learnt across it.
_WORD_SEPARATOR = b"\xff"
# An optional space and Latin-1 letters in UTF-8, which byte-level BPE never splits before merging.
_PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++"
)
# Byte-level vocabularies write each visible byte as itself and number the others from 256.
_REMAPPED_BYTES = [
    byte for byte in range(256) if chr(byte).isspace() or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(256 + _REMAPPED_BYTES.index(byte) if byte in _REMAPPED_BYTES else byte)
    for byte in range(256)
)


def _bytes_to_symbols(data: bytes) -> str:
    return charmap_decode(data, "strict", _BYTE_SYMBOLS)[0]


def _merges_stop_at_separator(tokenizer: Tokenizer) -> bool:
    """Whether words that are joined by `_GAP` get the ids that they would get one by one."""
    model = tokenizer.model
    gap = _bytes_to_symbols(_WORD_SEPARATOR)
    return (
        isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and [token for token in tokenizer.get_vocab() if gap in token] == [gap]
    )


def _has_independent_words(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer never looks across the places that `_word_starts` finds."""
    splitter = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(
            re.fullmatch(r"<[^\s.,]*>", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """True before bytes where byte-level BPE is sure to start a new word. One more entry stands for the end."""
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    space = data == ord(" ")
    line_feed = data == ord("\n")
    punctuation = (data == ord(".")) | (data == ord(","))
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (visible[:-1] & (space | line_feed)[1:]) | (
        letter[:-1] & punctuation[1:]
    )
    starts[:-2] |= space[:-1] & letter[1:]
    starts[2:-1] |= visible[:-2] & line_feed[1:-1] & letter[2:]
    return starts


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_token_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _batch_words(words: list[bytes]) -> Iterator[list[bytes]]:
    return (
        words[start : start + _WORDS_PER_BATCH]
        for start in range(0, len(words), _WORDS_PER_BATCH)
    )


class _WordTokenCache:
    """The ids of the words met so far. New ones are encoded many to a call, since a call costs more than a word."""

    def __init__(self, tokenizer: Tokenizer):
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._merges = Tokenizer(tokenizer.model)
        self._ids: dict[bytes, bytes] = {}

    def ids_of(self, words: np.ndarray) -> list[bytes]:
        if len(self._ids) > _WORD_CACHE_SIZE:
            self._ids.clear()
        plain, others = [], []
        for word in filterfalse(self._ids.__contains__, words):
            (plain if _PLAIN_WORD_PATTERN.fullmatch(word) else others).append(word)
        self._ids.update(zip(plain, self._merged(plain)))
        for call in _batch_words(others):
            texts = [word.decode(errors="replace") for word in call]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            self._ids.update(
                zip(call, [_pack_token_ids(encoding.ids) for encoding in encodings])
            )
        return list(map(self._ids.__getitem__, words))

    def _merged(self, plain: list[bytes]) -> list[bytes]:
        """Plain words go straight to the merges, in runs with a gap after each word."""
        runs = (
            _bytes_to_symbols(_WORD_SEPARATOR.join(call) + _WORD_SEPARATOR)
            for call in _batch_words(plain)
        )
        encodings = (
            self._merges.encode_batch_fast([run], add_special_tokens=False)[0]
            for run in runs
        )
        ids = np.frombuffer(
            b"".join(_pack_token_ids(encoding.ids) for encoding in encodings), "<u4"
        )
        gaps = np.flatnonzero(
            ids == self._merges.token_to_id(_bytes_to_symbols(_WORD_SEPARATOR))
        )
        packed = np.delete(ids, gaps).tobytes()
        ends = (gaps - np.arange(len(plain))) * TOKEN_ID_BYTES
        return [packed[start:stop] for start, stop in pairwise([0, *ends.tolist()])]


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)` as little-endian 32-bit numbers."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _has_independent_words(
            self._tokenizer
        ) and _merges_stop_at_separator(self._tokenizer)
        self._known = _WordTokenCache(self._tokenizer)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text."""
        joined = b"".join(texts)
        if not (self._by_word and joined):
            return [_encode_full_text(self._tokenizer, text) for text in texts]
        text_bounds = np.cumsum([0, *map(len, texts)])
        starts = _mark_word_starts(np.frombuffer(joined, np.uint8))
        starts[text_bounds] = True
        word_bounds = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()

        vocabulary = self._known.ids_of(words.dictionary.to_numpy(zero_copy_only=False))
        _, offsets, ids = (
            pa.array(vocabulary, pa.large_binary()).take(words.indices).buffers()
        )
        cuts = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_bounds, text_bounds)
        ].tolist()
        return [ids[start:stop].to_pybytes() for start, stop in zip(cuts, cuts[1:])]
