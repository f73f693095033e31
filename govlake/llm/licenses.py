"""Detect license text in documents.

Template word trigrams are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index. Every document
trigram is looked up in the index, and hits on nearby diagonals form a candidate. A banded Smith-Waterman alignment then
computes its template coverage and location. The index size depends only on the templates, so the scan needs no shuffle.

Words are case-insensitive runs of letters and digits, so comment markers and line breaks are ignored. Texts are
scanned in full. Null or empty texts produce no rows, duplicate rows produce duplicate matches, and a null `doc_id` is
preserved. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from govlake.llm.arrays import (
    ddl_to_arrow_schema,
    to_record_batch,
    hash_ngrams,
    hash_words,
)
from govlake.llm.corpus import document_id, text_bytes
from govlake.llm.license_templates import LicenseTemplate

_MATCH_SCHEMA = "doc_id long, license string, form string, coverage double, start long, end long, spans array<array<long>>"
_WORD_PATTERN = re.compile(r"[^\W_]+")
_NGRAM_SIZE = 3
_FILTER_SLOTS = 1 << 20
_MATCH_REWARD, _EDIT_COST = 2, 1


@dataclass(frozen=True)
class LicenseScanConfig:
    """A match must cover at least `min_coverage` of its template's words and align within `band` words of its hits.

    One trigram per `window` is indexed. A candidate must hit at least a `min_votes` fraction of template fingerprints.
    """

    min_coverage: float = 0.75
    band: int = 16
    window: int = 4
    min_votes: float = 0.15


class _Alignment(NamedTuple):
    score: int
    coverage: float
    template: int
    words: np.ndarray


def _tokenize_and_hash(text: str) -> np.ndarray:
    return hash_words(" ".join(_WORD_PATTERN.findall(text)).lower().encode().split())


def winnow(ngrams: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the sliding-window minima, so any `window` consecutive hashes include at least one."""
    windows = np.lib.stride_tricks.sliding_window_view(ngrams, window)
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def banded_alignment(
    template: np.ndarray, words: np.ndarray, low: int, high: int
) -> tuple[int, np.ndarray]:
    """Align locally on diagonals `low` to `high`; return the best score and matched `(template, word)` positions."""
    indices = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    is_match = (
        (indices >= 0)
        & (indices < len(words))
        & (words[indices.clip(0, len(words) - 1)] == template[:, None])
    )
    match_scores = np.where(is_match, _MATCH_REWARD, -_EDIT_COST)
    gap_costs = _EDIT_COST * np.arange(high - low + 1)
    scores = np.zeros((len(template) + 1, high - low + 2), int)
    for row, row_match_scores in enumerate(match_scores):
        best = np.maximum(
            np.maximum(
                scores[row, :-1] + row_match_scores, scores[row, 1:] - _EDIT_COST
            ),
            0,
        )
        scores[row + 1, :-1] = np.maximum.accumulate(best + gap_costs) - gap_costs

    (row, column), pairs = divmod(scores.argmax(), scores.shape[1]), []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                pairs.append((row, indices[row, column]))
        elif score == scores[row - 1, column + 1] - _EDIT_COST:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), np.array(pairs[::-1], int).reshape(-1, 2)


class TemplateIndex:
    """Inverted index from each winnowed fingerprint to the templates and positions where it occurs."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], settings: LicenseScanConfig
    ):
        self._templates = list(templates)
        self._settings = settings
        self._words = [_tokenize_and_hash(template.wording) for template in templates]
        self._phrases = [
            list(self._required_phrases(template.wording)) for template in templates
        ]
        self._postings = defaultdict(list)
        self._fingerprint_counts = []
        for template_id, words in enumerate(self._words):
            ngrams = hash_ngrams(words, _NGRAM_SIZE)
            if not len(ngrams):
                raise ValueError(
                    f"A template needs {_NGRAM_SIZE} words: {templates[template_id]}"
                )
            # Short notices have too few trigrams to winnow, so index all of them.
            positions = winnow(
                ngrams, settings.window if len(ngrams) > settings.window**2 else 1
            )
            self._fingerprint_counts.append(len(positions))
            for pos in positions.tolist():
                self._postings[int(ngrams[pos])].append((template_id, pos))
        self._occupied = np.zeros(_FILTER_SLOTS, bool)
        self._occupied[[ngram % _FILTER_SLOTS for ngram in self._postings]] = True

    @staticmethod
    def _required_phrases(wording: str) -> Iterator[slice]:
        for phrase in re.finditer(r"\{[^}]+\}", wording):
            yield slice(
                *[
                    len(_WORD_PATTERN.findall(wording[:offset]))
                    for offset in phrase.span()
                ]
            )

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield `(template ID, min diagonal, max diagonal)` for each in-order chain of hits that meets `min_votes`."""
        ngrams = hash_ngrams(words, _NGRAM_SIZE)
        hits = defaultdict(list)
        for text_pos in np.flatnonzero(
            self._occupied[ngrams.view(np.int64) & (_FILTER_SLOTS - 1)]
        ).tolist():
            for template_id, template_pos in self._postings.get(
                int(ngrams[text_pos]), ()
            ):
                hits[template_id].append((template_pos, text_pos - template_pos))
        for template_id, template_hits in hits.items():
            for chain in self._chains(template_hits, len(self._words[template_id])):
                if (
                    len(chain)
                    >= self._settings.min_votes * self._fingerprint_counts[template_id]
                ):
                    diagonals = [diagonal for _, diagonal in chain]
                    yield template_id, min(diagonals), max(diagonals)

    def _chains(
        self, hits: list[tuple[int, int]], template_length: int
    ) -> Iterator[list[tuple[int, int]]]:
        """Group `(template position, diagonal)` hits into chains by nearest diagonal. Hits must be in text order."""
        max_gap, chains = max(self._settings.band, template_length // 4), []
        for pos, diagonal in hits:
            min_diagonal = pos + diagonal - template_length - max_gap
            yield from (chain for chain in chains if chain[-1][1] < min_diagonal)
            chains = [chain for chain in chains if chain[-1][1] >= min_diagonal]
            compatible = [
                chain
                for chain in chains
                if chain[-1][0] < pos and abs(chain[-1][1] - diagonal) <= max_gap
            ]
            if compatible:
                min(compatible, key=lambda chain: abs(chain[-1][1] - diagonal)).append(
                    (pos, diagonal)
                )
            else:
                chains.append([(pos, diagonal)])
        yield from chains

    def _alignments(self, words: np.ndarray) -> Iterator[_Alignment]:
        for template_id, low, high in self._candidates(words):
            template_words = self._words[template_id]
            # A band wider than the template would match the adjacent copy of a repeated notice instead.
            band = min(self._settings.band, len(template_words) // 2)
            score, pairs = banded_alignment(
                template_words, words, low - band, high + band
            )
            text_positions = np.full(len(template_words), -1)
            text_positions[pairs[:, 0]] = pairs[:, 1]
            phrases = [text_positions[phrase] for phrase in self._phrases[template_id]]
            has_required_phrases = all(
                phrase[0] >= 0 and (np.diff(phrase) == 1).all() for phrase in phrases
            )
            if has_required_phrases and len(pairs) >= self._settings.min_coverage * len(
                template_words
            ):
                yield _Alignment(
                    score, len(pairs) / len(template_words), template_id, pairs[:, 1]
                )

    def scan(self, text: str) -> Iterator[tuple]:
        """Yield the matches in `text`, resolving overlaps by highest score, then coverage, then template order."""
        words = _tokenize_and_hash(text)
        matches = sorted(
            self._alignments(words),
            key=lambda match: (-match.score, -match.coverage, match.template),
        )
        bounds = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if matches else []
        )
        covered = np.zeros(len(words), bool)
        for _, coverage, template_id, positions in matches:
            if not covered[positions].any():
                covered[positions] = True
                runs = np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
                spans = [(bounds[run[0]][0], bounds[run[-1]][1]) for run in runs]
                template = self._templates[template_id]
                yield template.license, template.form, coverage, spans[0][0], spans[-1][
                    1
                ], spans


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    settings: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return `(doc_id, license, form, coverage, start, end, spans)` for each license match.

    `coverage` is the fraction of template words matched, and `spans` lists the `[start, end]` of each contiguous run
    of matched words. Offsets are zero-based, measured in code points, and end-exclusive.
    """
    index = TemplateIndex(templates, settings)
    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py().decode(errors="replace") for text in batch["text"])
            rows = zip(batch["doc_id"].to_pylist(), texts)
            yield to_record_batch(
                [
                    (doc_id, *match)
                    for doc_id, text in rows
                    for match in index.scan(text)
                ],
                schema,
            )

    return docs.select(document_id(), text_bytes(docs)).mapInArrow(
        scan_partition, _MATCH_SCHEMA
    )
