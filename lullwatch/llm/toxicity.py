"""Score documents for toxicity by matching their clauses against a weighted grammar.

The grammar (see `clause_grammar`) is fixed. Training on labelled documents learns two things: a
language-independent lexicon of additional insult words and stems, and a calibration that maps the
weight of a document's matched clauses to a probability.
"""

from dataclasses import dataclass, field, replace
from math import log
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, struct, xxhash64

from lullwatch.llm import texts
from lullwatch.llm.clause_grammar import (
    GRAMMAR_WORDS,
    Tag,
    Transducer,
    composed_grammar,
)
from lullwatch.sources.scratch import materialize

THRESHOLD = 0.7

# Minimum stem length, and maximum length of the suffix that a matching word may add to a stem.
_STEM_LETTERS, _ENDING_LETTERS = 4, 4
_SHINGLE_WORDS = 4
_MIN_DOCUMENTS = 3
# Minimum fraction of the documents containing a term that must be toxic.
_PRECISION = 0.75
# Default intercept and weights for `_build_features`: one targeted insult flags a short text.
_PRIOR_COEFFICIENTS = -4.0, 4.0, 4.0
_CLAUSE_SCHEMA = "struct<start: int, end: int, weight: double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. The optional `insults` maps words and `*`-suffixed stems to strengths."""

    insults: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS
    grammar: Transducer = field(
        default_factory=composed_grammar, repr=False, compare=False
    )

    def assess(self, values: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the toxicity score and matched clauses for each text."""
        features, clauses = self.match(values)
        return _predict_probability(features, self.coefficients), clauses

    def match(self, values: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Run the grammar on clauses with an insult or violent verb; return features and spans."""
        words = _words(values)
        tags, strengths = (table[words.ids] for table in self._tagged(words.vocabulary))
        boundaries = np.union1d(words.offsets, np.flatnonzero(tags == Tag.STOP) + 1)
        triggers = np.flatnonzero((tags == Tag.INSULT) | (tags == Tag.HARM))
        candidates = np.unique(np.searchsorted(boundaries, triggers, side="right"))
        starts, ends = boundaries[candidates - 1], boundaries[candidates]
        clauses = (
            zip(tags[a:b].tolist(), strengths[a:b].tolist())
            for a, b in zip(starts, ends)
        )
        is_quoted = _within_quotation(words, tags, starts)
        weights = np.fromiter(
            map(self.grammar.weigh, clauses, is_quoted), float, len(candidates)
        )
        starts, ends, weights = (
            column[weights > 0] for column in (starts, ends, weights)
        )

        total_weights = np.bincount(words.owners[starts], weights, len(values))
        spans = pa.StructArray.from_arrays(
            [words.starts[starts], words.ends[ends - 1], weights],
            ["start", "end", "weight"],
        )
        matched_clauses = texts.lists(np.searchsorted(starts, words.offsets), spans)
        return _build_features(total_weights, words.counts), matched_clauses

    def _tagged(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        grammar_tags = {
            word: tag
            for tag, words in GRAMMAR_WORDS.items()
            for word in words.split(" ")
        }
        tags = _lookup_terms(vocabulary, grammar_tags).astype(np.uint8)
        strengths = np.max(
            [_lookup_terms(terms, self.insults) for terms in _expand_terms(vocabulary)],
            axis=0,
        )
        is_learned = (tags == Tag.WORD) & (strengths > 0)
        tags[is_learned] = Tag.INSULT
        return tags, np.where(is_learned, strengths, 1.0)


def fit(
    docs: DataFrame, labels: DataFrame, max_labels: int = 30_000, max_terms: int = 2_000
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Samples at most `max_labels` documents by id hash and learns at most `max_terms` insults.
    These two limits bound all broadcast and collected data. Null labels and ids are ignored.
    Exact duplicates and most near-duplicates count once, as toxic if any of them is. Returns the
    default grammar-only model unless both classes are present.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled_docs = texts.select_id_and_text(docs).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(_deduplicate_by_minhash(labelled_docs), "labelled")
    toxic_rate = sample.agg(avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return ToxicityModel()
    model = ToxicityModel(_select_toxic_terms(sample, toxic_rate, max_terms))
    return replace(model, coefficients=_fit_calibration(model, sample, max_labels))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` and the matched `clauses` for each document.

    Texts are scored without truncation or a shuffle. A clause's `start` and `end` are code point
    offsets. A score equal to `threshold` predicts 1. Null and empty texts get the same score as
    any text with no matched clauses. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input produces empty output.
    """
    scored = texts.map_chunks(
        texts.select_id_and_text(docs),
        lambda chunk: (chunk["doc_id"], *model.assess(chunk["text"])),
        f"doc_id long, score double, clauses array<{_CLAUSE_SCHEMA}>",
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "clauses")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return texts.filter_by_text(
        docs, lambda values: model.assess(values)[0] < threshold
    )


def _within_quotation(
    words: texts.Words, tags: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Check whether each position is inside a quotation that opens and closes on the same line."""
    is_newline = pc.equal(words.vocabulary, "\n").to_numpy(zero_copy_only=False)[
        words.ids
    ]
    line_offsets = np.union1d(words.offsets, np.flatnonzero(is_newline) + 1)
    line = np.searchsorted(line_offsets, positions, side="right")
    quotes = np.flatnonzero(tags == Tag.QUOTE)
    start_idx, current_idx, end_idx = np.searchsorted(
        quotes, [line_offsets[line - 1], positions, line_offsets[line]]
    )
    return ((current_idx - start_idx) % 2 == 1) & (end_idx > current_idx)


def _deduplicate_by_minhash(labelled_docs: DataFrame) -> DataFrame:
    """Deduplicate by MinHash so that a repeated toxic text does not make all its words insults."""

    def with_hashes(chunk):
        words = _words(chunk["text"])
        shingles = words.shingles(_SHINGLE_WORDS).view(np.int64)
        min_hashes, max_hashes = np.zeros((2, chunk.num_rows), np.int64)
        np.minimum.at(min_hashes, words.owners, shingles)
        np.maximum.at(max_hashes, words.owners, shingles)
        return chunk["toxic"], chunk["text"], min_hashes, max_hashes

    df = texts.map_chunks(
        labelled_docs, with_hashes, "toxic int, text string, low long, high long"
    )
    for key in ("low", "high"):
        df = (
            df.groupBy(key).agg(F.max(struct(*df.columns)).alias("one")).select("one.*")
        )
    return df.select("text", "toxic")


def _select_toxic_terms(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the terms significantly overrepresented in toxic documents, with their strengths."""

    def count_terms(batches):
        for chunk in texts.iter_chunks(batches):
            words = _words(chunk["text"])
            terms, doc_indices, term_ids = _find_term_occurrences(words)
            toxic_counts = np.bincount(
                term_ids, chunk["toxic"].to_numpy()[doc_indices]
            ).astype(int)
            yield terms, np.bincount(term_ids), toxic_counts

    counts = texts.map_batches(
        sample, count_terms, "term string, seen long, toxic long"
    ).groupBy("term")
    counts = counts.agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    counts = materialize(counts.filter(col("seen") >= _MIN_DOCUMENTS), "terms")

    toxic_count = col("toxic")
    doc_count = col("seen")
    precision = (toxic_count + toxic_rate / 4) / (doc_count + 1 / 4)
    llr = toxic_count * F.log(precision / toxic_rate)
    llr += (doc_count - toxic_count) * F.log((1 - precision) / (1 - toxic_rate))
    is_stem = col("term").endswith("*")
    significant_terms = (
        counts.filter(toxic_count >= doc_count * _PRECISION)
        # Among n terms, the largest log-likelihood ratio (LLR) expected by chance is about log(n).
        .filter(llr > log(1 + counts.count())).orderBy(
            llr.desc(), is_stem, length("term").desc(), "term"
        )
    )
    top_terms = significant_terms.withColumn("strength", precision).limit(max_terms)
    return _prune_stems(top_terms.collect())


def _prune_stems(terms: list[Row]) -> dict[str, float]:
    """Keep a stem only if its matches beyond its dominant longer term are also mostly toxic.

    Otherwise one common insult would flag every harmless word that shares its prefix.
    """
    dominant_terms: dict[str, Row] = {}
    for row in sorted(terms, key=lambda row: (row.toxic, -row.seen)):
        word = row.term.removesuffix("*")
        stems = {
            f"{word[: len(word) - suffix_len]}*"
            for suffix_len in range(_ENDING_LETTERS + 1)
        }
        dominant_terms |= dict.fromkeys(stems - {row.term}, row)

    def should_keep(row: Row) -> bool:
        if (dominant := dominant_terms.get(row.term)) is None:
            return True
        return row.toxic - dominant.toxic >= max(
            1, _PRECISION * (row.seen - dominant.seen)
        )

    return {row.term: row.strength for row in terms if should_keep(row)}


def _fit_calibration(
    model: ToxicityModel, sample: DataFrame, max_labels: int
) -> tuple[float, ...]:
    """Fit a logistic regression on the grammar features, L2-regularized towards the prior."""
    examples = texts.map_chunks(
        sample,
        lambda chunk: (chunk["toxic"], *model.match(chunk["text"])[0].T),
        "toxic double, intercept double, amount double, density double",
    )
    examples = examples.limit(max_labels).groupBy(*examples.columns).count().toArrow()
    matrix = np.unique(np.column_stack(examples.columns), axis=0)
    labels = matrix[:, 0]
    features = matrix[:, 1:-1]
    counts = matrix[:, -1]
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = _predict_probability(features, coefficients)
        gradient = (
            features.T @ (counts * (probs - labels))
            + coefficients
            - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    # Clip negative weights so that more toxic content never lowers a score.
    return (coefficients[0].item(), *coefficients[1:].clip(0).tolist())


def _build_features(total_weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return an intercept plus the clause weight in total and per 100 words, saturating at 1."""
    density = 100 * total_weights / (word_counts + 50)
    return np.column_stack(
        [np.ones(len(total_weights)), 1 - np.exp(-total_weights), 1 - np.exp(-density)]
    )


def _predict_probability(features: np.ndarray, coefficients) -> np.ndarray:
    return 1 / (1 + np.exp(-(features * coefficients).sum(axis=1)))


def _words(values: pa.Array) -> texts.Words:
    return texts.split_words(pc.utf8_lower(values), _classify_character)


def _classify_character(character: str) -> int:
    if category(character)[0] in "LMN":
        return texts.LETTER
    punctuation_groups = (
        GRAMMAR_WORDS[tag].split(" ") for tag in (Tag.QUOTE, Tag.PAUSE, Tag.STOP)
    )
    return (
        texts.ALONE
        if any(character in group for group in punctuation_groups)
        else texts.GAP
    )


def _expand_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, then one array of stems per suffix length (null for too-short words)."""
    lengths = pc.utf8_length(vocabulary)
    max_length = pc.max(lengths).as_py() or 0
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, _STEM_LETTERS + suffix_len),
            pc.utf8_replace_slice(
                vocabulary, -suffix_len or max_length, max_length, "*"
            ),
            None,
        )
        for suffix_len in range(_ENDING_LETTERS + 1)
    ]
    return [vocabulary, *stems]


def _find_term_occurrences(
    words: texts.Words,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the term dictionary and the distinct (text index, term id) pairs as two arrays."""
    forms = _expand_terms(words.vocabulary)
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_ids = (
        terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)[:, words.ids]
    )
    pairs = np.sort((words.owners << 32 | term_ids)[term_ids >= 0])
    return terms.dictionary, *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _lookup_terms(words: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    indices = pc.index_in(words, pa.array(lexicon, words.type)).fill_null(-1).to_numpy()
    return np.array([*lexicon.values(), 0])[indices]
