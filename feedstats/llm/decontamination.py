"""Benchmark decontamination by greedy string tiling, which detects a test item even if its parts were reordered.

A *seed* is a token n-gram of the minimum tile length. Every tile consists of matching seeds, so the corpus is
scanned once, keeping only the tokens covered by seeds that pass a Bloom filter built from the benchmark. These
excerpts are joined to the benchmark items on their seeds and then tiled. Raw text is never shuffled, and there is
no limit on the benchmark size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedstats.folders import materialize
from feedstats.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    to_struct_array,
    value_counts,
)
from feedstats.llm.bloom import (
    BlockedBloomFilter,
    find_candidate_indices,
    bloom_left_join,
)
from feedstats.llm.rows import ROW_KEY, PositionalTable
from feedstats.llm.tasks import map_texts, make_text_udf
from feedstats.llm.tiling import find_greedy_tiles
from feedstats.llm.words import PUNCTUATION_AS_SPACE, TokenizedTexts
from feedstats.operators.groups import salted_join

_TILE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is leaked if tiles of at least ``min_tile`` tokens cover at least ``min_percent`` of its tokens, or if a
    single tile has at least ``min_passage`` tokens, regardless of the item's length.
    Tokens are lowercased words, split on ASCII whitespace and punctuation.
    """

    min_tile: int = 5
    min_percent: int = 50
    min_passage: int = 13

    def __post_init__(self):
        if min(self.min_tile, self.min_passage) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"all values must be positive, and the percent at most 100: {self}"
            )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Flag the documents (``doc_id``, ``text``) that leak a benchmark item (``item_id``, ``text``).

    Adds ``contaminated`` and ``n_items``, the number of leaked items. Also adds ``item_id``, ``coverage`` (0 to 1)
    and ``tiles`` for the leaked item with the highest coverage, breaking ties by lowest id. Tiles are listed in
    selection order, with offsets and lengths in tokens. For a clean document, these three columns describe the
    item with the highest coverage, and are null if no item shares a tile with it.

    Null texts and texts shorter than a tile never match, on either side. Items with identical tokens are
    deduplicated, keeping the lowest id. Either id may be null or duplicated: each row is evaluated on its own text.
    """
    table = PositionalTable(docs)
    matches = _find_matches(
        table, _prepare_benchmark_items(benchmark, thresholds), thresholds
    )
    sort_key = struct(
        (~col("leaks")).alias("clean"), (-col("coverage")).alias("shortfall")
    )
    best_match = F.min(struct(sort_key.alias("rank"), "item_id", "coverage", "tiles"))
    doc_results = materialize(
        matches.groupBy(*ROW_KEY).agg(
            count_if("leaks").alias("n_items"), best_match.alias("best")
        ),
        "leaks",
    )
    return table.restore(
        bloom_left_join(table.keyed(), doc_results, ROW_KEY),
        contaminated=coalesce("n_items", lit(0)) > 0,
        n_items=coalesce("n_items", lit(0)),
        **{name: col("best")[name] for name in ("item_id", "coverage", "tiles")},
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Return the distinct items long enough for a tile, with their tokens, ordered seeds and a surrogate key."""

    def extract_tokens_and_seeds(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        seeds = words.rolling.of(
            words.windows(thresholds.min_tile), thresholds.min_tile
        )
        return to_struct_array(
            item_tokens=to_list_array(words.hashes.view(np.int64), words.bounds),
            seeds=to_list_array(
                seeds, sizes_to_offsets(words.window_counts(thresholds.min_tile))
            ),
        )

    table = PositionalTable(benchmark)
    tokenized = make_text_udf(
        benchmark.sparkSession,
        extract_tokens_and_seeds,
        "item_tokens array<long>, seeds array<long>",
    )(table.text())
    items = table.frame.select(
        table["item_id"].alias("item_id"), tokenized.alias("own")
    ).select("item_id", "own.*")
    deduplicated = items.groupBy("item_tokens", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return materialize(
        deduplicated.withColumn("item", monotonically_increasing_id()), "items"
    ).filter("size(seeds) > 0")


def _find_matches(
    table: PositionalTable, items: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Return tiled document-item pairs, including all ``leaks`` and each document's highest-coverage item."""
    item_size = size("item_tokens").cast("long")
    seeds = items.select(
        "item",
        "item_id",
        item_size.alias("size"),
        posexplode("seeds").alias("place", "seed"),
    )
    excerpts = _extract_candidate_excerpts(
        table, BlockedBloomFilter(seeds, col("seed")), thresholds
    )
    doc_seeds = excerpts.select(
        *ROW_KEY, explode(array_distinct("seeds")).alias("seed")
    )
    candidate_pairs = (
        salted_join(doc_seeds, _select_join_seeds(seeds, thresholds), ["seed"], ROW_KEY)
        .drop("seed")
        .distinct()
    )
    candidate_pairs = salted_join(
        materialize(candidate_pairs, "seed-pairs"),
        items.drop("seeds"),
        ["item"],
        ROW_KEY,
    )

    @arrow_udf("array<struct<item_start: long, doc_start: long, length: long>>")
    def compute_tiles(
        item_tokens: pa.Array, doc_tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = (
            [scalar.values.to_numpy() for scalar in row]
            for row in zip(item_tokens, doc_tokens, positions)
        )
        return pa.array(
            [_tile_excerpt(*row, thresholds.min_tile) for row in rows], pa.list_(_TILE)
        )

    # Mark the UDF as nondeterministic so the optimizer does not inline it into the filter and evaluate it twice.
    tiles = compute_tiles.asNondeterministic()("item_tokens", "tokens", "places")
    n_covered = aggregate(
        "tiles.length", lit(0).cast("long"), lambda total, length: total + length
    )
    has_passage = exists(
        "tiles.length", lambda length: length >= thresholds.min_passage
    )
    return (
        candidate_pairs.join(excerpts, list(ROW_KEY))
        .withColumn("tiles", tiles)
        .filter(size("tiles") > 0)
        .withColumns(
            {
                "coverage": n_covered / item_size,
                "leaks": has_passage
                | (100 * n_covered >= thresholds.min_percent * item_size),
            }
        )
    )


def _select_join_seeds(seeds: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Select the seeds to use as join keys without losing any leak or any document's highest-coverage item.

    A phrase common to many items, such as an instruction, would pair each of them with every document containing
    it. To avoid this fan-out, an item's shared seeds are dropped unless they alone can reach a leak threshold.

    Items with the same pattern of shared seeds produce equivalent tiles for a document with none of their unique
    seeds. The shortest item then has the highest coverage, so it keeps its shared seeds as the group's
    representative. The others join on its unique seeds instead, to reach the documents where it is not representative.
    """
    items = materialize(_split_unique_and_shared_seeds(seeds, thresholds), "item-seeds")
    shortest = F.min(struct("size", "item_id", "shared", "item", "own")).alias(
        "shortest"
    )
    representatives = items.filter("size(pattern) > 0").groupBy("pattern").agg(shortest)
    items = salted_join(items, representatives, ["pattern"], ["item"], "left")

    lookahead = max(thresholds.min_passage - thresholds.min_tile, 0)
    spans = transform(
        "shared.place",
        lambda position, index: get("shared", index + lookahead)["place"] - position,
    )
    n_covered = aggregate(
        "pattern.step",
        lit(0),
        lambda total, step: total + least(step, lit(thresholds.min_tile)),
    )
    may_leak = array_contains(spans, lookahead) | (
        100 * n_covered.cast("long") >= thresholds.min_percent * col("size")
    )
    keep_shared = may_leak | (col("item") == coalesce("shortest.item", "item"))
    extra_seeds = when(keep_shared, col("shared.seed")).otherwise(col("shortest.own"))
    return items.select("item", explode(array_union("own", extra_seeds)).alias("seed"))


def _split_unique_and_shared_seeds(
    seeds: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Split each item's seeds into those unique to it (``own``) and those ``shared`` with other items.

    Shared seeds are sorted by position. ``pattern`` pairs each with its distance from the previous one, capped at
    ``min_tile + 1`` so that all gaps compare equal.
    """
    shared_seeds = (
        seeds.groupBy("seed")
        .agg((F.min("item") < F.max("item")).alias("is_shared"))
        .filter("is_shared")
    )
    seeds = salted_join(seeds, shared_seeds, ["seed"], ["item"], "left")
    items = seeds.groupBy("item", "item_id", "size").agg(
        collect_set(when(col("is_shared").isNull(), col("seed"))).alias("own"),
        sort_array(collect_list(when(col("is_shared"), struct("place", "seed")))).alias(
            "shared"
        ),
    )

    def to_pattern_entry(shared_seed: Column, index: Column) -> Column:
        step = least(
            shared_seed["place"] - get("shared", index - 1)["place"],
            lit(thresholds.min_tile + 1),
        )
        return struct(shared_seed["seed"].alias("seed"), step.alias("step"))

    return items.withColumn("pattern", transform("shared", to_pattern_entry))


def _extract_candidate_excerpts(
    table: PositionalTable,
    seed_filter: BlockedBloomFilter,
    thresholds: OverlapThresholds,
) -> DataFrame:
    """For each document with Bloom filter hits, return those seeds, the tokens they cover and the token positions."""
    spark = table.frame.sparkSession
    broadcast_filter = spark.sparkContext.broadcast(seed_filter.to_numpy())

    def extract_excerpts(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize(batch["text"])
        starts = words.windows(thresholds.min_tile)
        seeds = words.rolling.of(starts, thresholds.min_tile)
        hits = find_candidate_indices(broadcast_filter.value, seeds)
        token_indices, _ = value_counts(
            concat_ranges(starts[hits], np.full(len(hits), thresholds.min_tile))
        )
        offsets = np.searchsorted(token_indices, words.bounds)
        columns = {
            "seeds": to_list_array(
                seeds[hits], np.searchsorted(starts[hits], words.bounds)
            ),
            "tokens": to_list_array(
                words.hashes[token_indices].view(np.int64), offsets
            ),
            "places": to_list_array(
                token_indices - words.bounds[words.text_of(token_indices)], offsets
            ),
        }
        return pa.record_batch(
            {name: batch[name] for name in ROW_KEY} | columns
        ).filter(np.diff(offsets) > 0)

    schema = "id long, text_hash int, seeds array<long>, tokens array<long>, places array<long>"
    texts = table.keyed().select(*ROW_KEY, table.text().alias("text"))
    return materialize(
        map_texts(texts, extract_excerpts, schema).distinct(), "excerpts"
    )


def _tile_excerpt(
    item_tokens: np.ndarray,
    doc_tokens: np.ndarray,
    positions: np.ndarray,
    min_tile: int,
) -> list[tuple]:
    # Insert a sentinel token that occurs in no item at each gap in the excerpt, so tiles cannot span gaps.
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    doc_tokens, positions = np.insert(doc_tokens, gaps, 0), np.insert(
        positions, gaps, -1
    )
    return [
        (item_start, positions[excerpt_start], length)
        for item_start, excerpt_start, length in find_greedy_tiles(
            item_tokens, doc_tokens, min_tile
        )
    ]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), PUNCTUATION_AS_SPACE)
