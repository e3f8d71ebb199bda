"""Per-document token counts, computed without materializing token ids.

BPE never merges across pre-tokens, and a corpus has far fewer distinct pre-tokens than occurrences. Subword pieces
are therefore counted once per distinct pre-token, joined to each document's pre-token frequencies, and summed.

The join is split by frequency to avoid skew. The most frequent pre-tokens (the hot keys) are broadcast, up to a
size limit, and joined map-side. Only the rare ones are shuffled.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2, octet_length, when

from feedstats.folders import materialize
from feedstats.llm.arrays import get_row_indices, value_counts
from feedstats.llm.pre_tokens import PreTokenizer, validate_byte_level
from feedstats.llm.rows import ROW_KEY, PositionalTable
from feedstats.llm.tasks import map_texts, make_text_udf
from feedstats.llm.vocabulary import BroadcastTokenizer

_SLICE_BYTES = 2 << 20
# Overhead per broadcast pre-token: one offset and one count.
_ENTRY_BYTES = 8
# Prevent a single very long pre-token from using up the broadcast size limit.
_MAX_BROADCAST_TOKEN_LENGTH = 1024
_FREQUENCY_SCHEMA = (
    "id long, text_hash int, pre_token string, frequency long, known_pieces long"
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of ``text`` when encoded without adding special tokens.

    A special token appearing literally in a text counts as that token. Null and empty texts have zero tokens.
    ``doc_id`` may be null or non-unique: each row is counted on its own text. ``broadcast_bytes`` only affects
    performance.
    """
    spark = docs.sparkSession
    table = PositionalTable(docs)
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    validate_byte_level(tokenizer.settings())
    texts_df = table.keyed().select(*ROW_KEY, table.text().alias("text"))
    piece_counts_df = _count_pieces_per_pre_token(texts_df.select("text"), tokenizer)
    broadcast_lookup = spark.sparkContext.broadcast(
        _collect_most_frequent(piece_counts_df, broadcast_bytes)
    )

    frequencies_df = map_texts(
        texts_df,
        lambda batch: _count_pre_tokens(
            batch, tokenizer.tool(PreTokenizer), broadcast_lookup.value
        ),
        _FREQUENCY_SCHEMA,
        _SLICE_BYTES,
    )
    # Salt the subtotal rows: their pre-token is null, so the join would send them all to one partition.
    salt = when(col("pre_token").isNull(), F.hash(*ROW_KEY)).otherwise(0)
    joined_df = frequencies_df.withColumn("spread", salt).join(
        piece_counts_df.drop("occurrences"), ["pre_token", "spread"], "left"
    )
    totals_df = joined_df.groupBy(*ROW_KEY).agg(
        expr(
            "sum(coalesce(known_pieces, frequency * pieces)) div count(known_pieces)"
        ).alias("n_tokens")
    )
    return table.restore(
        table.keyed().join(totals_df, list(ROW_KEY)), n_tokens=col("n_tokens")
    )


def _count_pieces_per_pre_token(
    texts_df: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    def count_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens, _ = tokenizer.tool(PreTokenizer).split(batch["text"])
        return pa.record_batch(
            pre_tokens.value_counts().flatten(), ["pre_token", "occurrences"]
        )

    partial_counts_df = map_texts(
        texts_df, count_occurrences, "pre_token string, occurrences long", _SLICE_BYTES
    )
    pre_tokens_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    count_pieces_udf = make_text_udf(
        texts_df.sparkSession,
        lambda batch: tokenizer.tool(PreTokenizer).count_pieces(batch),
        "int",
    )
    return materialize(
        pre_tokens_df.withColumns(
            {"pieces": count_pieces_udf("pre_token"), "spread": lit(0)}
        ),
        "pre-tokens",
    )


def _collect_most_frequent(piece_counts_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent pre-tokens, taking as many whole frequency bands as fit in ``max_bytes``.

    Bands are logarithmic, with two per doubling of the frequency.
    """
    eligible_df = piece_counts_df.filter(
        octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    banded_df = eligible_df.withColumn("band", floor(2 * log2("occurrences")))
    band_sizes = (
        banded_df.groupBy("band")
        .agg(F.sum(octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )
    band_sizes.sort(reverse=True)
    selected_bands = [
        band
        for (band, _), total in zip(
            band_sizes, accumulate(size for _, size in band_sizes)
        )
        if total <= max_bytes
    ]
    return (
        banded_df.filter(col("band").isin(selected_bands))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens(
    docs: pa.RecordBatch, pre_tokenizer: PreTokenizer, lookup: pa.Table
) -> pa.RecordBatch:
    """For each document, return one frequency row per rare pre-token and one subtotal row for those in ``lookup``."""
    pre_tokens, bounds = pre_tokenizer.split(docs["text"])
    encoded = pre_tokens.dictionary_encode()
    packed_keys, frequencies = value_counts(
        get_row_indices(bounds) << 32 | encoded.indices.to_numpy()
    )
    doc_indices = packed_keys >> 32
    codes = packed_keys & 0xFFFFFFFF
    # Build the hash table from this chunk's pre-tokens, since they are the smaller side of the join.
    matches = lookup.append_column(
        "code", pc.index_in(lookup["pre_token"], encoded.dictionary)
    ).drop_null()
    piece_counts_by_code = np.full(len(encoded.dictionary), -1)
    piece_counts_by_code[matches["code"].to_numpy()] = matches["pieces"].to_numpy()
    piece_counts = piece_counts_by_code[codes]
    is_rare = piece_counts < 0
    subtotals = np.bincount(
        doc_indices, frequencies * np.maximum(piece_counts, 0), len(docs)
    ).astype(np.int64)

    keys = docs.select(ROW_KEY)
    null_frequencies = pa.nulls(len(docs), pa.int64())
    rare_keys = keys.take(doc_indices[is_rare])
    rare_cols = [
        encoded.dictionary.take(codes[is_rare]),
        frequencies[is_rare],
        pa.nulls(len(rare_keys), pa.int64()),
    ]
    subtotal_cols = [pa.nulls(len(docs), pa.string()), null_frequencies, subtotals]
    names = [*ROW_KEY, "pre_token", "frequency", "known_pieces"]
    return pa.concat_batches(
        [
            pa.record_batch(rare_keys.columns + rare_cols, names),
            pa.record_batch(keys.columns + subtotal_cols, names),
        ]
    )
