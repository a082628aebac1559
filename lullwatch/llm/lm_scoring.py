"""Score texts with a distributed n-gram model trained on the whole corpus.

The model keeps every n-gram, so it grows with the corpus and cannot be broadcast. Instead:

1. Documents are tokenised into blocks of bounded size, which are materialized.
2. Each block sends its distinct n-grams, with their training counts, to the shards that own them.
   An n-gram is shuffled only once per block, regardless of its frequency.
3. Each shard sums its counts and replies to each block with the requested totals.
4. Each block builds the part of the backoff automaton that its texts need, and traverses it.

N-grams are identified by 63-bit hashes. Each request or reply between a block and a shard is
packed into a single row. The full model is never held on one machine.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from lullwatch.llm import texts
from lullwatch.llm.backoff_automaton import END_TOKEN, Automaton, Grams
from lullwatch.sources.scratch import materialize

# Additive smoothing, applied to the count of every token, including the unknown token.
PSEUDO_COUNT = 0.1

_END_HASH = 0x9E3779B97F4A7C15
_BLOCK_SCHEMA = "doc_ids array<long>, trains array<boolean>, tokens long, hashes binary, tape binary"
_REQUEST_SCHEMA = "shard int, block long, keys binary, counts binary"
_REPLY_SCHEMA = (
    "shard int, block long, counts binary, train_tokens long, train_types long"
)
_SCORE_SCHEMA = """doc_id long, trains boolean, n_tokens long, n_known long,
    base_score double, score double"""


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 2,
    prior: float = 1_000.0,
    block_tokens: int = 1_500_000,
) -> DataFrame:
    """Train on the documents for which `trains` is true, then score all documents.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    Returns `doc_id`, `trains`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (corpus-wide total), `base_score` (unigram log10 probability) and `score` (log10 probability
    using n-grams of up to `order` tokens). `prior` is the number of occurrences at which a context
    gets the same weight as its backoff context.

    Texts are never truncated; a null or empty text has only the end token. A null `trains` is
    treated as false, and every score is 0 if there is no training data. Null ids pass through,
    duplicate rows are counted and returned once per occurrence, other columns are ignored, and
    empty input gives empty output. `block_tokens` bounds task memory and does not affect results.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    input_df = texts.select_id_and_text(
        docs, coalesce(trains, lit(False)).alias("trains")
    )
    blocks = texts.map_batches(
        input_df, lambda batches: _build_blocks(batches, block_tokens), _BLOCK_SCHEMA
    )
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )

    total_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(ceil(total_tokens * order / block_tokens), parallelism)
    requests = texts.map_batches(
        blocks,
        lambda batches: _build_shard_requests(batches, order, num_shards),
        _REQUEST_SCHEMA,
    )
    reply_schema = texts.ddl_to_arrow_schema(_REPLY_SCHEMA)
    score_schema = texts.ddl_to_arrow_schema(_SCORE_SCHEMA)

    def build_replies(shard_requests: pa.Table) -> pa.Table:
        return pa.table(_build_shard_replies(shard_requests), schema=reply_schema)

    replies = materialize(
        requests.groupBy("shard").applyInArrow(build_replies, _REPLY_SCHEMA), "counts"
    )
    totals = replies.agg(F.sum("train_tokens"), F.sum("train_types")).first()
    train_tokens, train_types = (total or 0 for total in totals)
    smoothed_total = train_tokens + PSEUDO_COUNT * (train_types + 1)

    def compute_scores(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        return pa.table(
            _score_block(block, block_replies, order, prior, smoothed_total),
            schema=score_schema,
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(compute_scores, _SCORE_SCHEMA)
    )
    corpus_size = lit(train_tokens).cast("long").alias("train_tokens")
    return scores.select(*scores.columns[:4], corpus_size, "base_score", "score")


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[list]:
    doc_ids, train_flags, hashes = [], [], []
    for chunk in texts.iter_chunks(batches, min(texts.CHUNK_BYTES, 2 * block_tokens)):
        words = texts.split_words(pc.ascii_lower(chunk["text"]))
        hashes.append(
            np.insert(words.hashes()[words.ids], words.offsets[1:], _END_HASH)
        )
        doc_ids += chunk["doc_id"].to_pylist()
        train_flags += chunk["trains"].to_pylist()
        if sum(map(len, hashes)) >= block_tokens:
            yield _block(doc_ids, train_flags, np.concatenate(hashes))
            doc_ids, train_flags, hashes = [], [], []
    if doc_ids:
        yield _block(doc_ids, train_flags, np.concatenate(hashes))


def _block(doc_ids: list, train_flags: list, hashes: np.ndarray) -> list:
    """Encode a block as one row.

    The end token gets the first id and the rest follow by descending frequency, which keeps the
    varint encoding compact.
    """
    codes, unique_hashes = pd.factorize(hashes)
    vocab_order = np.lexsort((-np.bincount(codes), unique_hashes != _END_HASH))
    encoded_tokens = _encode_varints(
        np.argsort(vocab_order)[codes], np.array([0, len(codes)])
    )
    return [
        [doc_ids],
        [train_flags],
        [len(codes)],
        [unique_hashes[vocab_order].tobytes()],
        encoded_tokens,
    ]


def _decode_block(block: pa.RecordBatch | pa.Table, order: int) -> tuple:
    """Return a block's token ids, per-document token counts, n-grams and n-gram keys."""
    token_ids = _decode_varints(block["tape"]).astype(np.int32)
    ngrams = Grams.of(token_ids, order)
    keys = ngrams.keys(np.frombuffer(block["hashes"][0].as_py(), np.uint64))
    return (
        token_ids,
        np.diff(np.flatnonzero(token_ids == END_TOKEN), prepend=-1),
        ngrams,
        keys,
    )


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], order: int, num_shards: int
) -> Iterator[list]:
    """Range-partition each block's sorted n-gram keys and counts into per-shard requests."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        token_ids, doc_lengths, ngrams, keys = _decode_block(block, order)
        counts = ngrams.counts(np.repeat(block["trains"][0].as_py(), doc_lengths))
        key_order = np.argsort(keys)
        keys = keys[key_order]
        shard_ids = (
            (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
        ).astype(np.int64)
        offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
        block_ids = pa.repeat(block["block"][0], len(offsets) - 1)
        payload = texts.pack_binary_array(offsets, keys), _encode_varints(
            counts[key_order], offsets
        )
        yield [shard_ids[offsets[:-1]], block_ids, *payload]


def _build_shard_replies(requests: pa.Table) -> list:
    """Sum one shard's n-gram counts and return the totals for each request.

    Only the first reply carries the shard's token and type counts, to avoid double counting.
    """
    keys, offsets = texts.get_bytes_and_offsets(requests["keys"])
    codes, unique_keys = pd.factorize(keys.view(np.uint64))
    totals = np.bincount(codes, _decode_varints(requests["counts"])).astype(np.int64)
    unigram_counts = totals[unique_keys % np.uint64(2) == 1]
    is_first = np.arange(requests.num_rows) == 0
    shard_stats = is_first * unigram_counts.sum(), is_first * np.count_nonzero(
        unigram_counts
    )
    return [
        requests["shard"],
        requests["block"],
        _encode_varints(totals[codes], offsets // 8),
        *shard_stats,
    ]


def _score_block(
    block: pa.Table, replies: pa.Table, order: int, prior: float, smoothed_total: float
) -> list:
    token_ids, doc_lengths, ngrams, keys = _decode_block(block, order)
    counts = np.zeros(len(keys) + 1, np.int64)
    counts[np.argsort(keys) + 1] = _decode_varints(replies.sort_by("shard")["counts"])
    unigram_counts = counts[ngrams.levels[0]]
    unigram_probs = (unigram_counts + PSEUDO_COUNT) / smoothed_total
    doc_starts = texts.sizes_to_offsets(doc_lengths)[:-1]
    return [
        block["doc_ids"][0].values,
        block["trains"][0].values,
        doc_lengths,
        np.add.reduceat((unigram_counts > 0)[token_ids], doc_starts, dtype=np.int64),
        np.add.reduceat(np.log10(unigram_probs)[token_ids], doc_starts),
        np.add.reduceat(
            Automaton(ngrams, counts, unigram_probs, prior).traverse(token_ids),
            doc_starts,
        ),
    ]


def _encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of `numbers` as one binary value of LEB128 varints.

    Each byte holds seven data bits and a continuation bit.
    """
    sizes = np.searchsorted(128 ** np.arange(1, 9), numbers, side="right") + 1
    byte_offsets = texts.sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(numbers):
        has_more = numbers >= 128
        data[positions] = numbers.astype(np.uint8) | has_more * np.uint8(128)
        numbers = numbers[has_more] >> 7
        positions = positions[has_more] + 1
    return texts.pack_binary_array(byte_offsets[offsets], data)


def _decode_varints(values: pa.Array) -> np.ndarray:
    """Decode varint-encoded binary values into one flat integer array."""
    data, _ = texts.get_bytes_and_offsets(values)
    positions = np.append(0, np.flatnonzero(data < 128) + 1)[:-1]
    numbers = np.zeros(len(positions), np.int64)
    pending = np.arange(len(positions))
    shift = 0
    while len(positions):
        current_bytes = data[positions]
        numbers[pending] |= (current_bytes & 127).astype(np.int64) << shift
        continued = np.flatnonzero(current_bytes >= 128)
        pending = pending[continued]
        positions = positions[continued] + 1
        shift = shift + 7
    return numbers
