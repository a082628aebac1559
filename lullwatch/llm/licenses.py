"""Find licence texts and notices in documents.

Each template is reduced to a few fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003),
which are stored in an inverted index. Every word trigram of a document is looked up in the index.
Hits that imply a similar start position for the same template form a candidate, and a banded local
alignment around that position determines the template's coverage and exact span.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from lullwatch.llm import texts
from lullwatch.llm.license_templates import TEMPLATES, Template

NGRAM_WORDS = 3
WINNOW_WINDOW = 3
_MAX_BAND_WIDTH = 32
_MATCH, _MISS = 2, -1
_FILTER_BITS = 20
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: int, end: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return each document's `doc_id`, sorted distinct `licenses` and all `matches` in text order.

    A match has a `license`, the `coverage` of the template's words, and `start` and `end` code
    point offsets. Matching ignores case, punctuation and line breaks. Overlapping matches are
    resolved by highest alignment score, then by highest coverage, then by template order.

    Texts are never truncated, and no shuffle is needed. Null and empty texts have no matches.
    Null ids and duplicate rows pass through, other columns are ignored, and empty input produces
    empty output.
    """
    index = TemplateIndex(templates, min_coverage)
    scanned = texts.map_chunks(
        texts.select_id_and_text(docs),
        lambda chunk: (chunk["doc_id"], index.scan(chunk["text"])),
        f"doc_id long, matches {_MATCHES_SCHEMA}",
    )
    licenses = sort_array(array_distinct("matches.license")).alias("licenses")
    return scanned.select("doc_id", licenses, "matches")


class TemplateIndex:
    """Tokenized templates with an inverted index from fingerprint to (template, position)."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._min_coverage = min_coverage
        self._licenses = [template.license for template in templates]
        words = _words(pa.array([template.text for template in templates], pa.string()))
        hashes = words.hashes()[words.ids]
        ngrams = words.shingles(NGRAM_WORDS)
        self._words = []
        self._required = []
        self._fingerprints = []
        self._postings = defaultdict(list)
        for template_id, (start, end) in enumerate(pairwise(words.offsets)):
            if end - start < NGRAM_WORDS:
                raise ValueError(
                    f"A template needs {NGRAM_WORDS} words: {templates[template_id]}"
                )
            positions = winnow(ngrams[start : end - NGRAM_WORDS + 1], WINNOW_WINDOW)
            for position in positions:
                self._postings[ngrams.item(start + position)].append(
                    (template_id, position)
                )
            required_phrases = re.finditer(r"\{[^}]*\}", templates[template_id].text)
            word_starts = words.starts[start:end]
            self._required.append(
                [
                    range(*word_starts.searchsorted(match.span()))
                    for match in required_phrases
                ]
            )
            self._words.append(hashes[start:end].tolist())
            self._fingerprints.append(len(positions))

    def scan(self, values: pa.Array) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        words = _words(values)
        ngrams = words.shingles(NGRAM_WORDS)
        hashes = words.hashes()
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[[ngram >> 64 - _FILTER_BITS for ngram in self._postings]] = True
        positions = np.flatnonzero(prefilter[ngrams >> np.uint64(64 - _FILTER_BITS)])

        matches = [[] for _ in range(len(values))]
        for doc_index, group in groupby(
            zip(words.owners[positions], positions), key=lambda hit: hit[0]
        ):
            doc_start, doc_end = words.offsets[doc_index : doc_index + 2].tolist()
            hits = sorted(
                (template_id, int(position) - doc_start - offset, offset)
                for _, position in group
                for template_id, offset in self._postings.get(ngrams.item(position), ())
            )
            for first_word, last_word, template_id, coverage in self._matches(
                hits, hashes[words.ids[doc_start:doc_end]]
            ):
                span = words.starts.item(doc_start + first_word), words.ends.item(
                    doc_start + last_word
                )
                matches[doc_index].append(
                    (self._licenses[template_id], coverage, *span)
                )
        return matches

    def _matches(self, hits: list[tuple], text: np.ndarray) -> list[tuple]:
        """Return a text's non-overlapping matches: (first word, last word, template, coverage)."""
        alignments = []
        for template_id, band in self._candidates(hits):
            score, pairs = align(self._words[template_id], text, band)
            coverage = len(pairs) / len(self._words[template_id])
            has_required_phrases = all(
                _is_exact_match(phrase, pairs) for phrase in self._required[template_id]
            )
            if has_required_phrases and coverage >= self._min_coverage:
                span = min(pairs.values()), max(pairs.values())
                alignments.append((-score, -coverage, template_id, *span))
        is_covered = np.zeros(len(text), bool)
        matches = []
        for _, coverage, template_id, first_word, last_word in sorted(alignments):
            if not is_covered[first_word : last_word + 1].any():
                is_covered[first_word : last_word + 1] = True
                matches.append((first_word, last_word, template_id, -coverage))
        return sorted(matches)

    def _candidates(self, hits: list[tuple]) -> Iterator[tuple[int, range]]:
        """Yield (template id, band) for each cluster of nearby diagonals with enough hits."""
        for template_id, group in groupby(hits, key=lambda hit: hit[0]):
            tolerance = min(_MAX_BAND_WIDTH, max(2, len(self._words[template_id]) // 4))
            clusters = []
            for _, diagonal, offset in group:
                if not clusters or diagonal > clusters[-1][0][0] + tolerance:
                    clusters.append([])
                clusters[-1].append((diagonal, offset))
            # A single edited word can invalidate up to NGRAM_WORDS fingerprints.
            min_hits = (
                self._fingerprints[template_id] * self._min_coverage / NGRAM_WORDS
            )
            for cluster in clusters:
                if len({offset for _, offset in cluster}) >= min_hits:
                    yield template_id, range(
                        cluster[0][0] - tolerance, cluster[-1][0] + tolerance + 1
                    )


def winnow(ngrams: np.ndarray, window_size: int) -> list[int]:
    """Return the distinct positions of each sliding window's minimum hash, rightmost on ties."""
    windows = np.lib.stride_tricks.sliding_window_view(
        ngrams, min(window_size, len(ngrams))
    )
    offsets_from_end = windows[:, ::-1].argmin(axis=1)
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - offsets_from_end
    ).tolist()


def align(
    template: list[int], text: np.ndarray, band: range
) -> tuple[int, dict[int, int]]:
    """Find the best local alignment, where template word `i` may match text word `i + band[...]`.

    Returns the score and a mapping from each matched template position to its text position.
    """
    # Each cell holds a score and a linked list of its matched pairs.
    empty_cell = 0, None
    best = empty_cell
    prev_row = [empty_cell] * (len(band) + 1)
    for template_pos, word in enumerate(template):
        row, left = [], empty_cell
        for column, diagonal in enumerate(band):
            text_pos, (score, pairs) = template_pos + diagonal, prev_row[column]
            if 0 <= text_pos < len(text) and text.item(text_pos) == word:
                left = score + _MATCH, (template_pos, text_pos, pairs)
                best = left if left[0] > best[0] else best
            else:
                score, pairs = max(
                    prev_row[column],
                    prev_row[column + 1],
                    left,
                    key=lambda cell: cell[0],
                )
                left = (score + _MISS, pairs) if score + _MISS > 0 else empty_cell
            row.append(left)
        prev_row = [*row, empty_cell]
    (score, pairs), alignment = best, {}
    while pairs:
        template_pos, text_pos, pairs = pairs
        alignment[template_pos] = text_pos
    return score, alignment


def _is_exact_match(phrase: range, pairs: dict[int, int]) -> bool:
    """Return whether all words of a phrase are matched contiguously."""
    shifts = {
        pairs[position] - position if position in pairs else None for position in phrase
    }
    return len(shifts) <= 1 and None not in shifts


def _words(values: pa.Array) -> texts.Words:
    return texts.split_words(pc.utf8_lower(values), str.isalnum)
