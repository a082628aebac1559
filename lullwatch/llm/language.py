"""Span-level language identification for documents.

A word's script determines its candidate languages, and its character n-grams give it a score for
each candidate. Viterbi decoding then assigns the best language to every word of the text, with a
penalty for each language switch. As a result, a single loanword does not trigger a switch, while
a paragraph in another language becomes a separate span.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from lullwatch.llm import texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The main Unicode blocks of each script, as inclusive code point ranges.
_SCRIPTS = {
    "Latin": [(0x0000, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Other": [(0x0000, 0x10FFFF)],
}
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e6
# Longer training texts are down-weighted to the equivalent of this many words.
_FULL_VOTE_WORDS = 300
_RESULT_SCHEMA = (
    "doc_id long, lang_pred string, score double, confidence double, "
    "spans array<struct<start: int, end: int, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios for each n-gram bucket and usage flags for each script."""

    languages: list[str]
    gram_scores: np.ndarray
    writes_script: np.ndarray
    switch_penalty: float = 15.0

    @property
    def chunk_bytes(self) -> int:
        """Chunk size in bytes. Shrinks with more languages, as every word has a score for each."""
        return min(texts.CHUNK_BYTES, 8 * texts.CHUNK_BYTES // len(self.languages))

    def label(
        self, values: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.ListArray]:
        """Return the primary language, score, confidence and spans of each text."""
        words = _words(values)
        scores, letter_counts, has_known_script = self._word_scores(words.vocabulary)
        scores = scores.take(words.ids, axis=1)
        span_starts, labels = decode_viterbi_spans(
            scores, words.offsets, self.switch_penalty
        )

        span_scores = np.add.reduceat(scores, span_starts, axis=1, dtype=float)
        odds = np.exp(span_scores - span_scores.max(axis=0))
        label_probs = odds[labels, np.arange(len(span_starts))] / odds.sum(axis=0)
        letter_totals, lang_scores = np.zeros((2, len(values), len(self.languages)))
        doc_lang_indices = words.owners[span_starts], labels
        np.add.at(
            letter_totals,
            doc_lang_indices,
            np.add.reduceat(letter_counts[words.ids], span_starts),
        )
        np.add.at(
            lang_scores,
            doc_lang_indices,
            np.add.reduceat((letter_counts * has_known_script)[words.ids], span_starts)
            * label_probs,
        )

        primary_lang = letter_totals.argmax(axis=1)
        lang_scores /= letter_totals.sum(axis=1, keepdims=True).clip(1)
        names = pa.array([*self.languages, UNDETERMINED])
        span_ends = np.append(span_starts, len(words.ids))[1:] - 1
        spans = pa.StructArray.from_arrays(
            [words.starts[span_starts], words.ends[span_ends], names.take(labels)],
            ["start", "end", "lang"],
        )
        return (
            names.take(
                np.where(letter_totals.any(axis=1), primary_lang, len(self.languages))
            ),
            lang_scores[np.arange(len(values)), primary_lang],
            lang_scores.sum(axis=1).clip(max=1),
            texts.lists(np.searchsorted(span_starts, words.offsets), spans),
        )

    def _word_scores(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's language scores, its letter count and whether its script is known."""
        code_points, starts = _pad_code_points(vocabulary)
        position_scores = sum(
            self.gram_scores.take(buckets, axis=1)
            for buckets in _hash_ngrams(code_points)
        )
        scores = np.add.reduceat(position_scores, starts, axis=1) / np.float32(
            _MAX_NGRAM_LENGTH
        )
        is_candidate = self.writes_script[
            :, texts.classify_code_points(code_points[starts + 1], _get_script_id)
        ]
        has_known_script = is_candidate.any(axis=0)
        scores = (
            np.where(is_candidate, scores, np.float32(_EXCLUDED_SCORE))
            * has_known_script
        )
        letter_counts = np.add.reduceat(
            texts.classify_code_points(code_points, str.isalpha), starts, dtype=int
        )
        return scores, letter_counts, has_known_script


def fit(docs: DataFrame, docs_per_language: int = 5_000) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows whose `lang` is null.

    About `docs_per_language` documents per language are sampled by a hash of their text. The
    model has a fixed size per language and supports up to MAX_LANGUAGES. A model trained without
    any labelled rows predicts `und`.
    """
    labelled = docs.select(
        texts.sanitize_text().alias("text"), col("lang").cast("string")
    ).dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang")
    languages = sorted(doc_counts) or [UNDETERMINED]
    lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
    doc_count = get(
        lit([doc_counts.get(language, 1) for language in languages]), lang_index
    )
    sampled = labelled.filter(pmod(xxhash64("text"), doc_count) < docs_per_language)
    sampled = sampled.select("text", lang_index.alias("language"))
    feature_counts = texts.map_batches(
        sampled, _count_features, "language int, feature int, n long"
    )
    feature_counts = (
        feature_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    counts = np.zeros((len(languages), _BUCKETS + 1 + len(_SCRIPTS)))
    counts[
        feature_counts["language"].to_numpy(), feature_counts["feature"].to_numpy()
    ] = feature_counts["n"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(1)
        for part in np.hsplit(counts, [_BUCKETS])
    )
    # Smoothing towards the mean of all languages makes unseen n-grams neutral.
    mean_freqs = ngram_freqs.mean(axis=0) + 1 / _BUCKETS
    ngram_scores = np.log(0.99 * ngram_freqs / mean_freqs + 0.01)
    ngram_scores -= ngram_scores.max(axis=0)
    return LanguageModel(
        languages, ngram_scores.astype(np.float32), script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `confidence` and labelled `spans` for each document.

    `lang_pred` is the language with the most letters, with ties broken by sort order. `score` is
    its fraction of the letters, weighting each span by its label probability. `confidence` sums
    that score over all languages, so it stays high for clearly multilingual text; letters in an
    unknown script contribute nothing. A span's `start` and `end` are code point offsets.

    Texts are never truncated, and no shuffle is needed. Null texts and texts without letters get
    `und` with a score of 0. Null ids and duplicate rows pass through, other columns are ignored,
    and empty input produces empty output.
    """

    def label_chunk(chunk):
        return chunk["doc_id"], *model.label(chunk["text"])

    return texts.map_chunks(
        texts.select_id_and_text(docs), label_chunk, _RESULT_SCHEMA, model.chunk_bytes
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows in a recognised language (or in one of `languages`), preserving all columns."""
    allowed_languages = pa.array(
        {*(model.languages if languages is None else languages)} - {UNDETERMINED}
    )

    def should_keep(values):
        primary_lang, _, confidence, _ = model.label(values)
        is_allowed = pc.is_in(
            primary_lang, allowed_languages.cast(primary_lang.type)
        ).to_numpy(zero_copy_only=False)
        return is_allowed & (confidence >= min_confidence)

    return texts.filter_by_text(docs, should_keep, model.chunk_bytes)


def decode_viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode language-by-word scores and return each span's first word and language.

    Decoding is vectorized across texts, one word per step. Texts are sorted by length, so those
    still active at a given step form a contiguous slice of the trellis.
    """
    lengths = np.diff(offsets)
    steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    step_offsets = texts.sizes_to_offsets(np.bincount(steps))
    columns = step_offsets[steps] + np.repeat(np.argsort(np.argsort(-lengths)), lengths)
    trellis = np.empty(scores.shape, scores.dtype)
    trellis[:, columns] = scores
    for prev_start, (start, end) in zip(
        step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
    ):
        prev_scores = trellis[:, prev_start : prev_start + end - start]
        trellis[:, start:end] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    trellis = trellis.take(columns, axis=1)
    is_switch = np.roll(trellis < trellis.max(axis=0) - penalty, 1, axis=1) | (
        steps == 0
    )
    last_switch = np.maximum.accumulate(
        is_switch * np.arange(len(steps), dtype=np.int32), axis=1
    )
    labels = np.full(len(steps), -1)
    span_ends = offsets[1:][lengths > 0] - 1
    while len(span_ends):
        best_labels = trellis[:, span_ends].argmax(axis=0)
        span_starts = last_switch[best_labels, span_ends]
        labels[span_starts] = best_labels
        span_ends = span_starts[steps[span_starts] > 0] - 1
    span_starts = np.flatnonzero(labels >= 0)
    return span_starts, labels[span_starts]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield one partition's feature counts per language: n-gram buckets, followed by scripts."""
    counts = {}
    for chunk in texts.iter_chunks(batches):
        for language in pc.unique(chunk["language"]).to_pylist():
            words = _words(chunk["text"].filter(pc.equal(chunk["language"], language)))
            weights = np.ceil(
                100 * _FULL_VOTE_WORDS / words.counts.clip(_FULL_VOTE_WORDS)
            )
            weights = np.bincount(words.ids, weights[words.owners])
            code_points, starts = _pad_code_points(words.vocabulary)
            lang_counts = counts.setdefault(
                language, np.zeros(_BUCKETS + 1 + len(_SCRIPTS))
            )
            np.add.at(
                lang_counts[_BUCKETS:],
                texts.classify_code_points(code_points[starts + 1], _get_script_id),
                weights,
            )
            weights = np.repeat(weights, np.diff(starts, append=len(code_points)))
            for buckets in _hash_ngrams(code_points):
                lang_counts[1:_BUCKETS] += np.bincount(buckets, weights, _BUCKETS)[1:]
    for language, lang_counts in counts.items():
        features = np.flatnonzero(lang_counts)
        yield np.full(len(features), language), features, lang_counts[features].astype(
            int
        )


def _words(values: pa.Array) -> texts.Words:
    """Tokenize texts into lowercase runs of letters from the same script."""
    return texts.split_words(pc.utf8_lower(values), _get_script_id)


def _get_script_id(character: str) -> int:
    """Return the 1-based script id of a letter or mark, or `texts.GAP` for other characters."""
    if category(character)[0] not in "LM":
        return texts.GAP
    return next(
        script_id
        for script_id, blocks in enumerate(_SCRIPTS.values(), 1)
        if any(first <= ord(character) <= last for first, last in blocks)
    )


def _pad_code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all words' code points, each word zero-padded on both sides, and the padded starts."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets = texts.sizes_to_offsets(lengths + 2)
    code_points = np.zeros(offsets[-1], np.uint32)
    utf8, _ = texts.get_bytes_and_offsets(vocabulary)
    code_points[texts.concat_ranges(offsets[:-1] + 1, lengths)] = (
        texts.decode_code_points(utf8)
    )
    return code_points, offsets[:-1]


def _hash_ngrams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the bucket at each position (0 across word boundaries)."""
    hashes = np.ones(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    for _ in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points) * _NGRAM_HASH_MULTIPLIER
        yield (hashes >> np.uint32(32 - _BUCKET_BITS)) * within_word
        next_code_points = np.roll(code_points, -1)
        within_word &= (code_points | next_code_points) != 0
        code_points = next_code_points
