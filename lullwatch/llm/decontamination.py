"""Detect benchmark contamination in documents using only built-in DataFrame functions.

1. Benchmark items are bucketed into size classes. For each class, a window of four fifths of its
   minimum item length slides over every document, producing a 64-bit SimHash at each position.
2. Fingerprints are split into four blocks. If two are within the Hamming radius, at least one
   block is within a quarter of it, so an equi-join on blocks finds every such pair.
3. Each candidate passage is verified against its item using exact weighted shingle containment.

A window is four tiles wide with a stride of one tile, while an item is fingerprinted at every
offset. An exact copy therefore always has a window at distance 0, wherever it starts. An edited
copy is found if any of its windows stays within the radius.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lullwatch.llm.texts import sanitize_text
from lullwatch.scale.joins import join_lookup, join_skewed
from lullwatch.scale.tuning import prevent_filter_pushdown, integer_array
from lullwatch.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
HAMMING_RADIUS = 9
# Broadcast the index (two numeric columns) up to this many rows. Larger indexes are shuffled.
MAX_BROADCAST_ROWS = 4_000_000

# A word is a run of letters and digits, or one character of a script written without spaces.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]]+|[{_CJK_RANGES}]"
_SHORT_WORD_BYTES = 3
# Tile width per size class, for items of at least 5, 10, 20 and 40 words. Widths must double.
_TILE_WORDS = 1, 2, 4, 8
_TILES = 4
_BLOCKS, _BLOCK_BITS = 4, 16
_EACH_NIBBLE = 0x1111111111111111
_EACH_BYTE = 0x0101010101010101
_SIGN = -(1 << 63)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, `similarity`, `first_word`.

    `benchmark` has `item_id` and `text`. Matching ignores case and punctuation. `similarity` is the
    weighted fraction of the item's shingles in the best item-sized passage; shingles shared by more
    items get lower weights. Ties between passages are broken by smallest Hamming distance, then by
    earliest position. `row_key` distinguishes documents with null or duplicate ids.

    Items with identical words are deduplicated, keeping the smallest id. Items shorter than one
    shingle, including null and empty items, never match.

    The index has 308 rows per item window at a `radius` of 9, 68 at 7 and 4 at 3. For a large
    benchmark, a smaller radius keeps the index broadcastable and still finds every exact copy.
    """
    items = _prepare_benchmark_items(benchmark)
    keyed_docs = docs.select(_row_key(), "doc_id", "text")
    candidates = _candidates(keyed_docs, items, radius, max_broadcast_rows)
    candidate_docs = join_lookup(
        keyed_docs, candidates.select("row_key").distinct(), "row_key", "semi"
    )
    candidate_docs = candidate_docs.select("row_key", "doc_id", _words())

    # The margin leaves room for words that were inserted into the copy.
    margin = ceil(col("length") / 10).cast("int")
    slice_start = greatest(col("start") - margin, lit(0))
    passage = F.slice(
        "words", slice_start + 1, col("start") + col("length") + margin - slice_start
    )
    passages = join_skewed(candidates, candidate_docs, "row_key").withColumn(
        "words", passage
    )
    passages = (
        prevent_filter_pushdown(passages, "words")
        .withColumn("found", _build_shingles())
        .drop("words")
    )
    scored = join_skewed(passages, _compute_shingle_weights(items), "item")
    scored = scored.withColumn("similarity", _weighted_containment(col("found")))
    best_match = F.max(
        struct("similarity", -col("distance"), (-col("start")).alias("earliest"))
    )
    return (
        prevent_filter_pushdown(scored, "similarity")
        .filter(col("similarity") >= min_similarity)
        .groupBy("row_key", "doc_id", "item", "item_id")
        .agg(best_match.alias("best"))
        .withColumn("first_word", greatest(-col("best.earliest"), lit(0)))
        .select("doc_id", "item_id", "best.similarity", "first_word", "row_key")
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `find_leaks` match for each row.

    Similarity ties are broken by smallest item id. Texts are never truncated; null and empty texts
    are not flagged. Rows with null or duplicate ids are evaluated independently, and other columns
    are ignored. An empty benchmark flags nothing, and empty input produces empty output.
    """
    sort_key = struct(
        (-col("similarity")).alias("lack"), "item_id", "first_word", "similarity"
    )
    leaks_by_row = find_leaks(docs, benchmark, **kwargs).groupBy("row_key")
    leaks_by_row = leaks_by_row.agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    return join_skewed(
        docs.select("doc_id", _row_key()), leaks_by_row, "row_key", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.similarity",
        "best.first_word",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    leaks = find_leaks(docs, benchmark, **kwargs).select("row_key").distinct()
    keyed_docs = docs.select(_row_key(), struct("*").alias("row"))
    return join_lookup(
        keyed_docs, materialize(leaks, "leaks"), "row_key", "anti"
    ).select("row.*")


def compute_window_fingerprints(df: DataFrame, tile_widths: Sequence[int]) -> DataFrame:
    """Explode `features` into one row per window, with its `tile`, `first` word and `fingerprint`.

    Each SimHash bit is a majority vote on that bit across the window's features. The 64 counters
    are bit-packed into a few integers, so a single addition updates 16 or 8 of them.
    """
    tile = col("tile")
    passthrough_cols = [name for name in df.columns if name != "features"]
    for width in _TILE_WORDS:
        df = df.withColumns(
            {f"by{width}_{bit}": _count_tile_bits(width, bit) for bit in range(4)}
        )
    size_classes = (
        struct(
            lit(width).alias("tile"),
            *(col(f"by{width}_{bit}").alias(f"bit{bit}") for bit in range(4)),
        )
        for width in tile_widths
    )
    tiled = df.select(*passthrough_cols, inline(array(*size_classes))).filter(
        size("bit0") >= _TILES
    )
    windows = tiled.withColumn("at", explode(sequence(lit(0), size("bit0") - _TILES)))
    counts = {
        f"bit{bit}_{n}": coalesce(get(f"bit{bit}", col("at") + n), lit(0))
        for bit in range(4)
        for n in range(_TILES)
    }
    # With this bias, a byte counter reaches 64 if and only if its count exceeds half the window.
    bias = (63 - tile * (_TILES // 2)) * lit(_EACH_BYTE)
    majority_bits = []
    for bit in range(8):
        nibbles = (col(f"bit{bit % 4}_{n}") for n in range(_TILES))
        total = sum(
            (_extract_bits(packed, bit & 4, 15 * _EACH_BYTE) for packed in nibbles),
            col("lift"),
        )
        majority_bits.append(shiftleft(_extract_bits(total, 6, _EACH_BYTE), bit))
    return windows.withColumns(counts | {"lift": coalesce(bias, lit(0))}).select(
        *passthrough_cols,
        "tile",
        (col("at") * tile).alias("first"),
        reduce(lambda acc, bits: acc.bitwiseOR(bits), majority_bits).alias(
            "fingerprint"
        ),
    )


def join_within_radius(
    windows: DataFrame,
    reference: DataFrame,
    radius: int,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join windows to `reference` fingerprints of the same `tile` within Hamming distance `radius`.

    Adds the matched fingerprint as `near`, and `distance`. A pair appears once per matching block.
    """
    # Pigeonhole principle: if every block exceeded its own radius, the total would exceed `radius`.
    flip_masks = [
        block << _BLOCK_BITS | sum(1 << bit for bit in bits)
        for block in range(_BLOCKS)
        for distance in range((radius - block) // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), distance)
    ]
    reference = reference.select("tile", "fingerprint").distinct()
    index = reference.withColumn("flip", explode(integer_array(flip_masks))).select(
        _block_key(shiftright("flip", _BLOCK_BITS))
        .bitwiseXOR(col("flip") % (1 << _BLOCK_BITS))
        .alias("key"),
        col("fingerprint").alias("near"),
    )
    join_keys = array(*(_block_key(lit(block)) for block in range(_BLOCKS)))
    probes = windows.withColumn("key", explode(join_keys))
    if reference.count() * len(flip_masks) <= max_broadcast_rows:
        pairs = probes.join(broadcast(index), "key")
    else:
        pairs = join_skewed(probes, index, "key")
    distance = bit_count(col("fingerprint").bitwiseXOR(col("near")))
    return pairs.withColumn("distance", distance).filter(distance <= radius).drop("key")


def _candidates(
    docs: DataFrame, items: DataFrame, radius: int, max_broadcast_rows: int
) -> DataFrame:
    """Return candidate document-item pairs, with `start` inferred from each window match."""
    tile_widths = (
        sorted(items.agg(collect_set("size_class")).first()[0]) or _TILE_WORDS[-1:]
    )
    shift = col("shift")
    shifted = (
        items.select("item", "length", "size_class", _hash_words()).withColumn(
            "shift", explode(sequence(lit(0), col("size_class") - 1))
        )
        # Exclude the last word, since its feature can depend on the text following the item.
        .withColumn(
            "features", F.slice("features", shift + 1, col("length") - 1 - shift)
        )
    )
    offset = (col("first") + shift).alias("offset")
    item_windows = compute_window_fingerprints(shifted, tile_widths).filter(
        col("tile") == col("size_class")
    )
    item_windows = materialize(
        item_windows.select("item", "length", "tile", "fingerprint", offset), "windows"
    )

    features = docs.select("row_key", _words()).select("row_key", _hash_words())
    doc_windows = compute_window_fingerprints(features, tile_widths)
    pairs = join_within_radius(doc_windows, item_windows, radius, max_broadcast_rows)
    matches = join_skewed(
        pairs, item_windows.withColumnRenamed("fingerprint", "near"), ["tile", "near"]
    )
    start = (col("first") - col("offset")).alias("start")
    grouped = matches.groupBy("row_key", "item", "length", start)
    return materialize(grouped.agg(F.min("distance").alias("distance")), "candidates")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items and assign each the widest tile for which any copy spans a full window."""
    deduplicated = benchmark.select("item_id", _words()).groupBy("words")
    deduplicated = deduplicated.agg(F.min("item_id").alias("item_id"))
    length = size("words")
    valid_widths = F.filter(
        lit(list(_TILE_WORDS)), lambda width: (_TILES + 1) * width <= length
    )
    items = deduplicated.filter(length >= SHINGLE_WORDS).withColumns(
        {
            "item": xxhash64("words"),
            "length": length,
            "size_class": array_max(valid_widths),
        }
    )
    return materialize(items, "items")


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Group each item's shingles by IDF weight. Weights are integers, so sums are exact."""
    shingles = items.select(
        "item", "item_id", explode(_build_shingles()).alias("shingle")
    )
    weight = ceil(1000 * log1p(items.count() / count("*"))).alias("weight")
    return (
        join_skewed(shingles, shingles.groupBy("shingle").agg(weight), "shingle")
        .groupBy("item", "item_id", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item", "item_id")
        .agg(collect_list(struct("weight", "shingles")).alias("by_weight"))
    )


def _weighted_containment(passage_shingles: Column) -> Column:
    def sum_weights(selector) -> Column:
        weights = transform(
            "by_weight", lambda group: group.weight * size(selector(group.shingles))
        )
        return aggregate(weights, lit(0).cast("long"), lambda acc, weight: acc + weight)

    return sum_weights(lambda x: array_intersect(x, passage_shingles)) / sum_weights(
        lambda x: x
    )


def _build_shingles() -> Column:
    def hash_shingle(_: Column, start: Column) -> Column:
        words = [get("words", start + offset) for offset in range(SHINGLE_WORDS)]
        return when(words[-1].isNotNull(), xxhash64(*words))

    return array_distinct(array_compact(transform("words", hash_shingle)))


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _hash_words() -> Column:
    """Hash each word, pairing short words with the next so stop words don't inflate similarity."""

    def hash_word(word: Column, position: Column) -> Column:
        is_short = octet_length(word) <= _SHORT_WORD_BYTES
        return xxhash64(word, when(is_short, get("words", position + 1)))

    return transform("words", hash_word).alias("features")


def _count_tile_bits(width: int, bit: int) -> Column:
    """For each complete tile and each nibble, count the features that have `bit` set."""
    if width == 1:
        return transform(
            "features", lambda feature: _extract_bits(feature, bit, _EACH_NIBBLE)
        )
    half_counts = col(f"by{width // 2}_{bit}")

    def sum_halves(start: Column) -> Column:
        if width < 8:
            return half_counts[start] + half_counts[start + 1]
        # A count of 8 in the top nibble sets the sign bit, so plain addition would overflow.
        return (
            half_counts[start].bitwiseXOR(_SIGN) + half_counts[start + 1]
        ).bitwiseXOR(_SIGN)

    starts = sequence(lit(0), size(half_counts) - 2, lit(2))
    return when(size(half_counts) >= 2, transform(starts, sum_halves))


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _block_key(block: Column) -> Column:
    """Build a join key from a `fingerprint` block, prefixed with its size class and block index."""
    shifted = call_function(
        "shiftright", col("fingerprint"), (block * _BLOCK_BITS).cast("int")
    )
    prefix = shiftleft((col("tile") * _BLOCKS + block).cast("long"), _BLOCK_BITS)
    return prefix.bitwiseOR(shifted.bitwiseAND((1 << _BLOCK_BITS) - 1))


def _extract_bits(value: Column, shift: int, mask: int) -> Column:
    return shiftrightunsigned(value, shift).bitwiseAND(mask)
