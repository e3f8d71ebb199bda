"""A blocked Bloom filter of 64-bit hashes, built with one aggregation and probed without a shuffle.

Each hash selects one 512-bit block, the size of a cache line, and sets one bit in each of the block's eight lanes,
so a probe is a single lookup. There are no false negatives. The filter size is capped, which makes it safe to
broadcast: exceeding its capacity only adds false positives, which the downstream exact join removes.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 16 bits per member gives a false positive rate of about 0.1%.
MEMBERS_PER_BLOCK = 32
# Caps the filter at 64 MiB, which is enough for 33 million members.
MAX_BLOCKS = 1 << 20

_LANES = [f"_lane{lane}" for lane in range(8)]


class BlockedBloomFilter:
    """Bloom filter over the ``hash_col`` values of ``members_df``, which is scanned twice."""

    def __init__(
        self, members_df: DataFrame, hash_col: Column, max_blocks: int = MAX_BLOCKS
    ):
        # Use an odd block count so that the block index depends on all bits of the hash.
        self.n_blocks = min(members_df.count() // MEMBERS_PER_BLOCK, max_blocks - 1) | 1
        lane_aggs = (
            bit_or(_lane_bit_mask(hash_col, lane)).alias(name)
            for lane, name in enumerate(_LANES)
        )
        self._blocks = members_df.groupBy(self._block(hash_col).alias("_block")).agg(
            *lane_aggs
        )

    def probe(self, df: DataFrame, hash_col: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if ``hash_col`` is definitely not in the filter."""
        joined_df = df.withColumn("_block", self._block(hash_col)).join(
            broadcast(self._blocks), "_block", "left"
        )
        bits_set = (
            col(name).bitwiseAND(_lane_bit_mask(hash_col, lane)) != 0
            for lane, name in enumerate(_LANES)
        )
        return joined_df.withColumn(
            output_col, reduce(and_, bits_set).eqNullSafe(True)
        ).drop("_block", *_LANES)

    def possible_members(self, df: DataFrame, hash_col: Column) -> DataFrame:
        return (
            self.probe(df, hash_col, "_possible").filter("_possible").drop("_possible")
        )

    def to_numpy(self) -> np.ndarray:
        """Collect the bits into an array indexed by lane and block, for ``find_candidate_indices`` in Python tasks."""
        blocks = self._blocks.toArrow()
        bits = np.zeros((len(_LANES), self.n_blocks), np.int64)
        bits[:, blocks["_block"].to_numpy()] = [
            blocks[name].to_numpy() for name in _LANES
        ]
        return bits

    def _block(self, hash_col: Column) -> Column:
        return pmod(hash_col, lit(self.n_blocks))


def bloom_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    **derived_cols: Column,
) -> DataFrame:
    """Left join with a Bloom prefilter, shuffling only the rows that may match. The rest bypass the join.

    This avoids most of the shuffle at the cost of a second scan of ``df``. ``lookup_df`` is scanned several times.
    ``derived_cols`` are computed once per row before the shuffle, so their source columns need not be shuffled.
    """
    candidates_df, unmatched_df = (
        part.withColumns(derived_cols)
        for part in split_by_membership(df, lookup_df, join_keys)
    )
    # A shuffle hash join streams the wide rows, whereas a sort-merge join would sort them.
    return unmatched_df.unionByName(
        candidates_df.join(lookup_df.hint("shuffle_hash"), list(join_keys), "left"),
        allowMissingColumns=True,
    )


def split_by_membership(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose join keys may be in ``lookup_df`` and rows whose keys definitely are not."""
    hash_col = xxhash64(*join_keys)
    probed_df = BlockedBloomFilter(lookup_df, hash_col).probe(df, hash_col, "_possible")
    return probed_df.filter("_possible").drop("_possible"), probed_df.filter(
        "NOT _possible"
    ).drop("_possible")


def find_candidate_indices(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that may be in the filter."""
    indices = np.arange(len(hashes))
    blocks = hashes % bits.shape[1]
    for lane, lane_bits in enumerate(bits):
        hits = np.flatnonzero((lane_bits[blocks] >> ((hashes >> 6 * lane) & 63)) & 1)
        indices = indices[hits]
        blocks = blocks[hits]
        hashes = hashes[hits]
    return indices


def _lane_bit_mask(hash_col: Column, lane: int) -> Column:
    bit_position = shiftright(hash_col, 6 * lane).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
