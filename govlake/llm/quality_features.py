"""Two disjoint feature sets, content and page, for the document quality classifier."""

from __future__ import annotations

import numpy as np
import zstandard

from govlake.llm.arrays import hash_ngrams, mix_hashes, sorted_unique, hash_words

_WORD_BUCKETS = 128
_PAIR_BUCKETS = 128
_TAG_BUCKETS = 64
_REPETITION_NGRAM_SIZES = (1, 2, 5)
# Scale up document-level ratios so the ridge penalty shrinks them less than size features or individual buckets.
_RATIO_SCALE = 4

CONTENT_DIM = _WORD_BUCKETS + _PAIR_BUCKETS + len(_REPETITION_NGRAM_SIZES) + 1
PAGE_DIM = _TAG_BUCKETS + 10

_PAIR_BUCKET_LOOKUP = (
    mix_hashes(np.arange(1 << 16, dtype=np.uint64)) % _PAIR_BUCKETS
).astype(np.uint8)
# Uppercase letters, digits, whitespace, sentence punctuation, other symbols, and non-ASCII bytes.
_BYTE_CLASSES = np.array(
    [
        np.isin(range(256), list(members))
        for members in (
            b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            b"0123456789",
            b" \t\n\r",
            b".,;:?'\"()-",
            b"!#$%&*+/<=>@[\\]^_`{|}~",
            range(128, 256),
        )
    ]
)


def _normalized_histogram(bucket_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return np.sqrt(
        np.bincount(bucket_ids, minlength=num_buckets) / max(len(bucket_ids), 1)
    )


def extract_content_features(text: bytes) -> np.ndarray:
    """Return hashed word and byte-bigram histograms, followed by word repetition ratios."""
    words = hash_words(text.split())
    data = np.frombuffer(text, np.uint8)
    bigram_buckets = _PAIR_BUCKET_LOOKUP.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    ngrams = [hash_ngrams(words, n) for n in _REPETITION_NGRAM_SIZES]
    repeats = [len(hashes) - len(sorted_unique(hashes)) for hashes in ngrams] + [
        np.count_nonzero(words[1:] == words[:-1])
    ]
    return np.concatenate(
        [
            _normalized_histogram(
                words.view(np.int64) & (_WORD_BUCKETS - 1), _WORD_BUCKETS
            ),
            _normalized_histogram(bigram_buckets, _PAIR_BUCKETS),
            np.multiply(repeats, _RATIO_SCALE / max(len(words), 1)),
        ]
    )


def extract_page_features(
    text: bytes, tags: list[int], compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    """Return non-lexical features: hashed tags, size, line layout, character class ratios and compression ratio."""
    size = max(len(text), 1)
    num_lines = text.count(b"\n") + 1
    class_ratios = (
        _BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / size
    )
    compression_ratio = min(len(compressor.compress(text)) / size, 1)
    layout = np.log1p([size, num_lines, size / num_lines]) / _RATIO_SCALE
    hashed_tags = (
        np.bincount(np.array(tags, np.int64) % _TAG_BUCKETS, minlength=_TAG_BUCKETS)
        / _RATIO_SCALE
    )
    return np.concatenate(
        [
            hashed_tags,
            layout,
            _RATIO_SCALE * np.sqrt(class_ratios),
            [_RATIO_SCALE * compression_ratio],
        ]
    )
