"""Pack documents into training sequences using best-fit decreasing, with lower bounds to check optimality.

Chunks are hash-partitioned into partitions of bounded size, each packed independently. A partition whose sequence
count meets its lower bound is provably optimal and final. Partitions with an optimality gap keep their full sequences,
and the rest are reshuffled and repacked while that reduces the sequence count. Only lengths are shuffled, not tokens.
"""

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from feedstats.folders import materialize
from feedstats.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    get_row_indices,
    concat_ranges,
    find_run_starts,
)
from feedstats.llm.bins import best_fit_decreasing, bin_count_lower_bound
from feedstats.llm.rows import PositionalTable
from feedstats.llm.tasks import map_groups, make_text_udf
from feedstats.llm.token_ids import WordwiseEncoder
from feedstats.llm.vocabulary import BroadcastTokenizer

_ID_BYTES = 4
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, fill long, gap long"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns one row per chunk, with all input columns except ``text``. Adds ``piece`` (0-based chunk index), ``start``
    (token offset in the document), ``length``, and ``ids`` (packed little-endian uint32). A null or empty text
    produces one chunk containing only ``end_id``. Duplicate rows produce duplicate chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    table = PositionalTable(docs)
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)

    def encode_chunks(texts: pa.Array) -> pa.Array:
        ids, bounds = tokenizer.tool(WordwiseEncoder).encode(texts)
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
        chunk_counts = np.diff(bounds) // capacity + 1
        starts = np.repeat(
            bounds[:-1] + np.arange(len(texts)), chunk_counts
        ) + capacity * concat_ranges(0, chunk_counts)
        offsets = (_ID_BYTES * np.append(starts, len(ids))).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
        return to_list_array(chunks, sizes_to_offsets(chunk_counts))

    chunks = make_text_udf(docs.sparkSession, encode_chunks, "array<binary>")(
        table.text()
    )
    return table.restore(
        table.frame.select("*", posexplode(chunks).alias("piece", "ids")),
        piece=col("piece"),
        start=col("piece").cast("long") * capacity,
        length=(octet_length("ids") / _ID_BYTES).cast("long"),
        ids=col("ids"),
    ).drop("text")


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    partition_size: int = 50_000,
    max_exchanges: int = 4,
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity`` tokens, aiming for the fewest sequences.

    Adds ``sequence_id``, ``offset`` (position in the sequence, contiguous from 0) and ``gap`` (the number of sequences
    by which the row's final partition exceeds its lower bound, so 0 means that packing is provably optimal).
    Duplicate rows are packed individually. Rows whose length is null, below 1 or above ``capacity`` get nulls.
    """
    table = PositionalTable(chunks)
    with_ids = materialize(
        table.frame.withColumn("item", monotonically_increasing_id()), "pieces"
    )
    length = table["length"].cast("long")
    # Start with one sequence per chunk.
    pending = with_ids.filter(length.between(1, capacity)).select(
        "item", length.alias("length"), col("item").alias("sequence_id")
    )
    n_chunks = n_sequences = pending.count()
    needs_repack = (col("gap") > 0) & (col("fill") < capacity)
    finalized = []
    for iteration in range(max_exchanges + 1):
        partition = pmod(
            xxhash64("sequence_id", lit(iteration)),
            lit(max(ceil(n_chunks / partition_size), 1)),
        )
        partitioned = pending.select(
            "item", "length", "sequence_id", partition.alias("partition")
        )
        packed = materialize(
            map_groups(
                partitioned,
                ["partition"],
                partial(_repack, capacity=capacity),
                _PLACEMENT_SCHEMA,
            ),
            "placed",
        )
        n_before = n_sequences
        is_first = col("offset") == 0
        n_after, n_chunks, n_sequences = packed.agg(
            *map(count_if, (is_first, needs_repack, needs_repack & is_first))
        ).first()
        if (
            not n_chunks
            or iteration == max_exchanges
            or (iteration and n_after == n_before)
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack)

    placements = reduce(DataFrame.union, finalized)
    output_columns = {name: col(name) for name in ("sequence_id", "offset", "gap")}
    return table.restore(with_ids.join(placements, "item", "left"), **output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per ``sequence_id``, with its concatenated token ``ids`` and chunk ``lengths``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack the chunks, unless the existing packing uses fewer sequences. Each sequence takes its first item's id."""
    partition = partition.sort_by("item")
    items, lengths, previous_bins = (
        partition[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    bins = min(
        best_fit_decreasing(lengths, capacity),
        previous_bins,
        key=lambda packing: len(np.unique(packing)),
    )

    order = np.argsort(bins, kind="stable")
    items, lengths = items[order], lengths[order]
    bounds = np.append(find_run_starts(bins[order]), len(items))
    sequence_indices = get_row_indices(bounds)
    token_offsets = sizes_to_offsets(lengths)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bounds[sequence_indices]],
            "offset": token_offsets[:-1] - token_offsets[bounds[sequence_indices]],
            "fill": np.diff(token_offsets[bounds])[sequence_indices],
            "gap": np.full(
                len(items), len(bounds) - 1 - bin_count_lower_bound(lengths, capacity)
            ),
        }
    )
