"""Executor-side text utilities: size-bounded Arrow batches and NumPy-based tokenisation.

A task processes at most a few megabytes of text at a time, or a single text if that is larger.
To enforce this, a small Arrow batch size is set on sessions that have not configured one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
# By default Spark fills a batch with up to 64 MB, and holds several copies of it off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

# Character classes. A word is a run of characters of one class; other values are valid classes too.
GAP, LETTER, ALONE = 0, 1, 255

_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, sanitized `text` and `extra_cols`, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise hold peak memory while idle.
        pa.default_memory_pool().release_unused()

    return _limit_batch_size(df).mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows that hold about `chunk_bytes` in their `text` column."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def filter_by_text(
    docs: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows whose text satisfies `predicate`, unchanged and without a shuffle."""

    @arrow_udf("boolean")
    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch([texts], ["text"])], chunk_bytes)
        return pa.array(
            np.concatenate(
                [np.zeros(0, bool), *(predicate(chunk["text"]) for chunk in chunks)]
            )
        )

    return _limit_batch_size(docs).where(evaluate_predicate(sanitize_text()))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `chunk_bytes` of text."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, end - start)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices of consecutive chunks of `sizes`.

    Excluding its last item, each chunk sums to less than `target_size`.
    """
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Like `lists`, but pack each list into one binary value to avoid per-element serialization."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(utf8.data, "utf-8").encode("utf-32-le"), "<u4")


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> np.uint64(31))


def between_blanks(character: str) -> int:
    """Classify ASCII whitespace as GAP and every other character as LETTER."""
    return GAP if character in " \t\n\v\f\r" else LETTER


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text `i` spans `offsets[i]:offsets[i + 1]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def shingles(self, width: int) -> np.ndarray:
        """Hash the `width`-word shingle starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.ids)) + self.owners * width
        padded = np.zeros(len(self.ids) + len(self.offsets) * width, np.uint64)
        padded[positions] = self.hashes()[self.ids]
        hashes = padded[:-width]
        for step in range(1, width):
            hashes = mixed(hashes) + padded[step : step - width]
        return hashes[positions]


def split_words(
    texts: pa.Array,
    classify_char: Callable[[str], int] = between_blanks,
    with_gaps: bool = False,
) -> Words:
    """Split texts into words, with start and end positions measured in code points.

    `classify_char` is called once per distinct character. GAP characters are delimiters, and each
    ALONE character is a word by itself. `with_gaps` prepends delimiters to the following word, so
    that concatenating the words reproduces the text.
    """
    utf8, byte_offsets = get_bytes_and_offsets(texts)
    char_byte_offsets = np.flatnonzero(np.append((utf8 & 0xC0) != 0x80, True))
    text_starts = np.searchsorted(char_byte_offsets, byte_offsets)
    char_classes = classify_code_points(decode_code_points(utf8), classify_char)

    boundaries = np.ones(len(char_classes) + 1, bool)
    boundaries[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
        char_classes[1:] == ALONE
    )
    if with_gaps:
        boundaries[1:] &= char_classes != GAP
    boundaries[text_starts] = True
    boundaries = np.flatnonzero(boundaries)
    word_indices = np.flatnonzero((char_classes[boundaries[:-1]] != GAP) | with_gaps)

    buffers = [None, pa.py_buffer(char_byte_offsets[boundaries]), pa.py_buffer(utf8)]
    segments = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    encoded = segments.take(word_indices).dictionary_encode()
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    ids = encoded.indices.to_numpy()
    return Words(
        encoded.dictionary, ids, offsets, starts - base_offsets, ends - base_offsets
    )


def classify_code_points(
    code_points: np.ndarray, classify_char: Callable[[str], int]
) -> np.ndarray:
    """Return the character class of each code point."""
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup_table[:128] = 1
    lookup_table[code_points[code_points >= 128]] = 1
    to_classify = np.flatnonzero(lookup_table)
    lookup_table[to_classify] = [
        classify_char(chr(code_point)) for code_point in to_classify
    ]
    return lookup_table.take(code_points)


def _limit_batch_size(df: DataFrame) -> DataFrame:
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df
