"""Byte-pair encoding and decoding, with words split at forced boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Every such
position is a safe split point: the fragments between them are encoded independently and their
ids concatenated. Fragments are short and independent, so merges are vectorized with NumPy, and a
long string without spaces costs little more than prose.

Only normalisation and pre-tokenization are delegated to the `tokenizers` library.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lullwatch.llm import texts

_CACHE_BYTES = 48 << 20
_BYTES_PER_ENTRY = 120
_NO_MERGE = np.iinfo(np.uint32).max

# Bytes that byte-level vocabularies map to themselves. The rest map to code points from U+0100 up.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CHAR_TO_BYTE = {byte: byte for byte in _VISIBLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - _VISIBLE_BYTES), 0x100)
)
_ALPHABET = "".join(map(chr, sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)))


class Codec:
    """A byte-level BPE codec, loaded from a `tokenizers` JSON file on the submitting machine.

    `folder` defaults to the TOKENIZER_DIR environment variable. The file's pre-tokenizer must end
    a word wherever whitespace begins. The codec is serialized with the tasks, and its size is
    proportional to the vocabulary.
    """

    def __init__(self, file: str, folder: str | None = None):
        folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
        tokenizer = Tokenizer.from_file(str(Path(folder, file)))
        spec = json.loads(tokenizer.to_str())
        _validate_tokenizer_spec(spec, tokenizer)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        # Token id of each byte: row 0 within a word, row 1 at the end of a word.
        self._byte_ids = np.array(
            [[vocab[byte + end] for byte in _ALPHABET] for end in ("", suffix)]
        )
        self._joinable = np.zeros((256, 256), bool)
        pairs = {
            pair
            for token in vocab
            for pair in pairwise(_token_to_bytes(token.removesuffix(suffix)))
        }
        self._joinable[*np.array(list(pairs), int).reshape(-1, 2).T] = True
        merges = {
            vocab[a] << 32 | vocab[b]: vocab[a + b] for a, b in spec["model"]["merges"]
        }
        self._pairs_by_rank = pd.Index(list(merges))
        self._merged = np.array(list(merges.values()))

        self._decodes_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        bytes_by_id = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that cannot share a token with the previous byte."""
        return np.append(True, ~self._joinable[data[:-1], data[1:]])[: len(data)]

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to ids with a bounded cache. Create one per task."""
        cache: dict[str, bytes] = {}
        cached_bytes = 0

        def encode_texts(values: pa.Array) -> pa.ListArray:
            nonlocal cached_bytes
            if cached_bytes + len(cache) * _BYTES_PER_ENTRY > _CACHE_BYTES:
                cache.clear()
                cached_bytes = 0
            pieces = texts.split_words(values, _classify_whitespace, with_gaps=True)
            distinct = pieces.vocabulary.to_numpy(zero_copy_only=False)
            cache_misses = [piece for piece in distinct if piece not in cache]
            cache.update(zip(cache_misses, self._encode_pieces(cache_misses)))
            cached_bytes += 8 * sum(map(len, cache_misses))
            data, byte_offsets = texts.get_bytes_and_offsets(
                pa.array(list(map(cache.get, distinct)), pa.binary())
            )
            encoded = texts.lists(byte_offsets // 4, data.view(np.int32)).take(
                pieces.ids
            )
            return texts.lists(
                encoded.offsets.to_numpy()[pieces.offsets], encoded.values
            )

        return encode_texts

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        valid_prefix_counts = texts.sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_prefix_counts[
            texts.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = texts.lists(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_pieces(self, pieces: list[str]) -> np.ndarray:
        """Return the packed ids of each piece, a text segment that ends where whitespace begins."""
        words, piece_ends, added_ids = [], [0], {}
        for piece in pieces:
            for index, part in enumerate(self._added_pattern.split(piece)):
                if index % 2:
                    # Use a one-byte word as a placeholder for the added token.
                    added_ids[len(words)] = self._added[part]
                    words.append(_ALPHABET[0])
                    continue
                if self._normalizer is not None:
                    part = self._normalizer.normalize_str(part)
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
            piece_ends.append(len(words))

        data = np.frombuffer(_token_to_bytes("".join(words)), np.uint8)
        word_starts = texts.sizes_to_offsets(
            np.fromiter(map(len, words), int, len(words))
        )
        is_word_start = np.zeros(len(data) + 1, np.uint8)
        is_word_start[word_starts] = 1
        ids = self._byte_ids[is_word_start[1:], data]
        ids[word_starts[list(added_ids)]] = list(added_ids.values())
        ids = self._merge(ids, self.forced_boundaries(data) | (is_word_start[:-1] == 1))
        token_starts = np.flatnonzero(ids >= 0)
        offsets = np.searchsorted(token_starts, word_starts[piece_ends])
        return texts.pack_binary_array(offsets, ids[token_starts]).to_numpy(
            zero_copy_only=False
        )

    def _merge(self, ids: np.ndarray, is_fragment_start: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE merges. Return each token's id at its first byte, and -1 elsewhere.

        In each iteration, every fragment applies its lowest-rank merge or finishes if it has none.
        """
        result = np.full(len(ids), -1, np.int32)
        positions = np.arange(len(ids))
        while len(ids):
            pairs = np.where(is_fragment_start[1:], -1, ids[:-1] << 32 | ids[1:])
            ranks = np.append(self._pairs_by_rank.get_indexer(pairs), -1).astype(
                np.uint32
            )
            starts = np.flatnonzero(is_fragment_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks != _NO_MERGE
            result[positions[~is_active]] = ids[~is_active]
            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # For overlapping pairs, as in "aaa", merge every other one starting from the left.
            run_starts = np.where(
                np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0
            )
            merge_indices = merge_indices[
                (merge_indices - np.maximum.accumulate(run_starts)) % 2 == 0
            ]
            ids[merge_indices] = self._merged[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            remaining = np.flatnonzero(is_active)
            ids = ids[remaining]
            positions = positions[remaining]
            is_fragment_start = is_fragment_start[remaining]
        return result


def encode(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize each document into one row of `doc_id` and `ids`, without a shuffle.

    Texts are never truncated and no special tokens are added, but a special token's string in the
    text is encoded as that token. Null or empty text yields no ids. Null document ids and duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches):
        encoder = codec.encoder()
        for chunk in texts.iter_chunks(batches):
            yield chunk["doc_id"], encoder(chunk["text"])

    return texts.map_batches(
        texts.select_id_and_text(docs_df), encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode each row of `doc_id` and `ids` into a row of `doc_id` and `text`.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown token ids are
    skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches):
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for start, end in texts.split_by_size(sizes, texts.CHUNK_BYTES // 4):
                yield batch["doc_id"][start:end], codec.decode(batch["ids"][start:end])

    input_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return texts.map_batches(input_df, decode_batches, "doc_id long, text string")


def round_trip(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `packed_ids` and `decoded`.

    `packed_ids` holds little-endian unsigned 32-bit integers, as a trainer would memory-map them.
    """

    def round_trip_batches(batches):
        encoder = codec.encoder()
        for chunk in texts.iter_chunks(batches):
            ids = encoder(chunk["text"])
            packed_ids = texts.pack_binary_array(
                ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            )
            yield chunk["doc_id"], ids.value_lengths(), packed_ids, codec.decode(ids)

    schema = "doc_id long, n_tokens long, packed_ids binary, decoded string"
    return texts.map_batches(
        texts.select_id_and_text(docs_df), round_trip_batches, schema
    )


def _classify_whitespace(character: str) -> int:
    """Classify Unicode whitespace as GAP. Unlike `isspace`, exclude the four ASCII separators."""
    is_space = character.isspace() and character not in "\x1c\x1d\x1e\x1f"
    return texts.GAP if is_space else texts.LETTER


def _token_to_bytes(token: str) -> bytes:
    return codecs.charmap_encode(token, "replace", _CHAR_TO_BYTE)[0]


def _validate_tokenizer_spec(spec: dict, tokenizer: Tokenizer) -> None:
    """Raise ValueError for tokenizer settings that would make this module produce incorrect ids."""
    model = spec["model"]
    pre_tokenizer_json = json.dumps(spec["pre_tokenizer"])
    if model["type"] != "BPE" or '"ByteLevel"' not in pre_tokenizer_json:
        raise ValueError("Only byte-level BPE vocabularies are supported")
    settings = "dropout", "continuing_subword_prefix", "ignore_merges"
    flags = "single_word", "lstrip", "rstrip", "normalized"
    unsupported = [name for name in settings if model[name]]
    unsupported += [
        name for name in flags if any(token[name] for token in spec["added_tokens"])
    ]
    if any(len(token["content"].split()) > 1 for token in spec["added_tokens"]):
        unsupported.append("white space in added tokens")
    if '"add_prefix_space": true' in pre_tokenizer_json:
        unsupported.append("add_prefix_space")
    if tokenizer.pre_tokenizer.pre_tokenize_str(".\n")[0][0] != ".":
        unsupported.append("words that run on into white space")
    if spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(f"Unsupported tokenizer settings: {', '.join(unsupported)}")
