"""Substring deduplication by iteratively doubling the match length.

A window can only be a duplicate if every shorter window inside it is too, so each full-length window is first
represented by a short sub-window, its *probe*. Probes are counted across the corpus, and only duplicated ones are
extended to twice their length and counted again. A document is pruned as soon as it has no candidate windows left.
Doubling stops at the full window length, since any longer duplicate is fully covered by its windows.

The initial probe is the minimizer: the sub-window with the smallest hash. It depends only on the words, so identical
windows have identical probes and no duplicate is missed. Adjacent windows usually share a probe, so the only level
that scans the whole corpus shuffles about one row per fourteen words, and no text.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, when

from feedstats.folders import materialize
from feedstats.llm.arrays import (
    SECOND_HASH_BASE,
    RollingHash,
    count_per_row,
    window_coverage_mask,
    to_list_array,
    to_struct_array,
    value_counts,
)
from feedstats.llm.bloom import split_by_membership
from feedstats.llm.rows import ROW_KEY, PositionalTable
from feedstats.llm.tasks import map_texts, make_text_udf
from feedstats.llm.words import TokenizedTexts
from feedstats.operators.groups import salted_join

_PROBE_SCHEMA = "hash long, second_hash int, id long, text_hash int, place int"
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, first_length: int = 9
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Duplicates are detected on the original input and all occurrences are removed, including those within a single
    document. Exact copies and duplicate rows of at least ``window`` words therefore become empty. Whitespace between
    the remaining words is preserved, and texts with nothing to remove, including nulls, are returned unchanged.
    ``doc_id`` may be null or non-unique. Windows are compared by 96-bit hash. ``first_length`` only affects performance.

    Adds ``n_words`` (input word count), ``n_removed`` and ``removed_spans`` (starts and lengths, in words).
    """
    if min(window, first_length) < 1:
        raise ValueError("windows need at least one word")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))

    table = PositionalTable(docs)

    def find_candidates(df: DataFrame, level: int) -> DataFrame:
        texts_df = df.withColumn("text", table.text()).drop(table["text"])
        return _find_candidate_docs(
            map_texts(
                texts_df,
                partial(_build_probe_rows, lengths=lengths, level=level),
                _PROBE_SCHEMA,
            ),
            level,
        )

    first_level_df = materialize(
        _mark_exact_duplicates(
            materialize(find_candidates(table.keyed(), 0), "survivors")
        ),
        "survivors",
    )
    state_df, unchanged_df = split_by_membership(table.keyed(), first_level_df, ROW_KEY)
    # Later levels form a single plan and pass all columns through, so candidate texts are shuffled only once.
    state_df = state_df.join(first_level_df, list(ROW_KEY), "left")
    for level in range(1, len(lengths)):
        candidates_df = state_df.filter(
            f"lone{level - 1} IS NOT NULL AND coalesce(original, id) = id"
        )
        state_df = state_df.join(
            find_candidates(candidates_df, level).drop("words_hash"),
            list(ROW_KEY),
            "left",
        )

    removal_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_removal_results, lengths=lengths),
        _RESULT_SCHEMA,
    )
    lone_by_level = (
        expr(f"IF(original IS NULL, lone{level}, array())")
        for level in range(len(lengths))
    )
    result_col = removal_udf(table.text(), *lone_by_level)
    return table.restore(
        state_df.unionByName(unchanged_df, allowMissingColumns=True).withColumn(
            "outcome", result_col
        ),
        text=coalesce("outcome.text", table["text"]),
        **{
            name: col("outcome")[name]
            for name in ("n_words", "n_removed", "removed_spans")
        },
    )


def _find_candidate_docs(probes_df: DataFrame, level: int) -> DataFrame:
    """Return documents with a duplicated probe, and the positions of their unique (``lone``) probes.

    Tracking unique probes rather than duplicated ones avoids a join back to their occurrences, so even a passage
    found in a third of all documents is partially aggregated to one row per task.
    """
    counts_df = probes_df.groupBy("hash", "second_hash").agg(
        count("*").alias("occurrences"),
        *(F.min(name).alias(name) for name in (*ROW_KEY, "place")),
    )
    unique_positions = collect_list(when(col("place") >= 0, col("place")))
    words_hash = expr("min(IF(place < 0, hash ^ id, NULL))")
    return (
        counts_df.filter("occurrences = 1 OR place < 0")
        .groupBy(*ROW_KEY)
        .agg(
            unique_positions.alias("lone"),
            (-F.min("place")).alias("probes"),
            words_hash.alias("words_hash"),
        )
        .filter("size(lone) < probes")
        .select(*ROW_KEY, "words_hash", col("lone").alias(f"lone{level}"))
    )


def _mark_exact_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Set ``original`` to the smallest id in each group of exact duplicates.

    All their windows are known duplicates, so only the original continues to later levels, to match other texts.
    """
    join_keys = ["words_hash", "text_hash"]
    groups_df = candidates_df.groupBy(*join_keys).agg(
        F.min("id").alias("original"), count("*").alias("copies")
    )
    return salted_join(
        candidates_df, groups_df.filter("copies > 1"), join_keys, ["id"], "left"
    ).drop("words_hash", "copies")


def _build_probe_rows(
    docs: pa.RecordBatch, lengths: Sequence[int], level: int
) -> pa.RecordBatch:
    """Build one row per probe, plus a summary row for each document that has probes.

    In a summary row, ``hash`` is the hash of all words XOR the document id, and ``place`` is the negated probe count.
    """
    words = TokenizedTexts(docs["text"])
    starts, _ = value_counts(
        _find_next_probe_starts(
            words, lengths, [docs[f"lone{prev_level}"] for prev_level in range(level)]
        )
    )
    doc_indices = words.text_of(starts)
    unique_doc_indices, probe_counts = value_counts(doc_indices)
    ids, text_hashes = (docs[name].to_numpy() for name in ROW_KEY)
    words_hashes = words.rolling.of(
        words.bounds[unique_doc_indices], words.counts[unique_doc_indices]
    )
    # One hash is enough before the last level, as a collision only passes an extra candidate to the next level.
    is_last_level = level == len(lengths) - 1
    second_hashes = (
        RollingHash(words.hashes, SECOND_HASH_BASE).of(starts, lengths[level])
        if is_last_level
        else np.zeros_like(starts)
    )
    return pa.record_batch(
        {
            "hash": np.append(
                words.rolling.of(starts, lengths[level]),
                words_hashes ^ ids[unique_doc_indices],
            ),
            "second_hash": np.append(
                second_hashes, text_hashes[unique_doc_indices]
            ).astype(np.int32),
            "id": ids[np.append(doc_indices, unique_doc_indices)],
            "text_hash": text_hashes[np.append(doc_indices, unique_doc_indices)],
            "place": np.append(
                starts - words.bounds[doc_indices], -probe_counts
            ).astype(np.int32),
        }
    )


def _find_next_probe_starts(
    words: TokenizedTexts, lengths: Sequence[int], lone_by_level: Sequence[pa.Array]
) -> np.ndarray:
    """Return the start of the next probe for each full window that is still a candidate after the given levels."""
    window = lengths[-1]
    window_starts = words.windows(window)
    probe_starts = _find_minimizers(words, lengths[0], window)[window_starts]
    for unique_positions, length, next_length in zip(
        lone_by_level, lengths, [*lengths[1:], window]
    ):
        is_repeated = np.ones(len(words), bool)
        is_repeated[
            words.bounds[pc.list_parent_indices(unique_positions).to_numpy()]
            + unique_positions.flatten().to_numpy()
        ] = False
        is_candidate = is_repeated[probe_starts]
        window_starts = window_starts[is_candidate]
        probe_starts = probe_starts[is_candidate]
        can_extend_right = probe_starts + next_length <= window_starts + window
        probe_starts = np.where(
            can_extend_right,
            probe_starts,
            np.maximum(probe_starts + length - next_length, window_starts),
        )
    return probe_starts


def _find_minimizers(words: TokenizedTexts, length: int, window: int) -> np.ndarray:
    """Return the start of each full window's minimizer, the leftmost sub-window with the smallest hash."""
    starts = np.arange(max(len(words) - length + 1, 0))
    minimizers = words.rolling.of(starts, length) << 32 | starts
    n_covered, n_subwindows = 1, window - length + 1
    while n_covered < n_subwindows:
        step = min(n_covered, n_subwindows - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    return minimizers & 0xFFFFFFFF


def _compute_removal_results(
    texts: pa.Array, *lone_by_level: pa.Array, lengths: Sequence[int]
) -> pa.Array:
    is_pruned = lone_by_level[-1].is_null()
    words = TokenizedTexts(pc.if_else(is_pruned, "", texts))
    lone_by_level = [
        pc.if_else(is_pruned, None, unique_positions)
        for unique_positions in lone_by_level
    ]
    is_removed = window_coverage_mask(
        _find_next_probe_starts(words, lengths, lone_by_level), lengths[-1], len(words)
    )

    run_bounds = np.union1d(np.flatnonzero(np.diff(is_removed)) + 1, words.bounds)
    removed_runs = np.flatnonzero(is_removed[run_bounds[:-1]])
    starts = run_bounds[removed_runs]
    ends = run_bounds[removed_runs + 1]
    span_bounds = np.searchsorted(starts, words.bounds)
    cleaned_texts = [
        (
            _remove_spans(words, text_index, starts[first:last], ends[first:last])
            if first < last
            else None
        )
        for text_index, (first, last) in enumerate(zip(span_bounds, span_bounds[1:]))
    ]
    span_structs = to_struct_array(
        start=starts - words.bounds[words.text_of(starts)], length=ends - starts
    )
    return to_struct_array(
        n_words=TokenizedTexts(texts).counts,
        n_removed=count_per_row(is_removed, words.bounds),
        removed_spans=to_list_array(span_structs, span_bounds),
        text=pa.array(cleaned_texts, pa.string()),
    )


def _remove_spans(
    words: TokenizedTexts, text_index: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Remove word spans from a text. Join the remaining parts with a newline if the gap had one, otherwise a space."""
    parts, previous_end = [], None
    for word_start, word_end in zip(
        [words.bounds[text_index], *ends], [*starts, words.bounds[text_index + 1]]
    ):
        if word_start < word_end:
            byte_start = words.starts[word_start]
            byte_end = words.ends[word_end - 1]
            if parts:
                parts.append(
                    b"\n" if ord("\n") in words.data[previous_end:byte_start] else b" "
                )
            parts.append(words.data[byte_start:byte_end].tobytes())
            previous_end = byte_end
    return b"".join(parts)
