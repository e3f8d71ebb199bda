"""Quality filtering: per-document text metrics and per-host boilerplate line removal."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    split,
    when,
    xxhash64,
)

from feedstats.folders import materialize
from feedstats.llm.arrays import (
    sizes_to_offsets,
    count_per_row,
    window_coverage_mask,
    to_list_array,
    mix64,
    get_row_indices,
    to_string_array,
    to_struct_array,
    value_counts,
)
from feedstats.llm.bloom import BlockedBloomFilter, bloom_left_join
from feedstats.llm.rows import ROW_KEY, PositionalTable
from feedstats.llm.tasks import make_text_udf
from feedstats.llm.words import DIGITS_AS_ZERO, TokenizedTexts, is_in
from feedstats.operators.groups import salted_join

SYMBOLS = b"#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams of ``repeat_window`` words.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's documents and in
    more than ``max_line_percent`` of them. The percentage protects passages that a large host only has in a few
    versions. A document is rejected if boilerplate removal drops more than ``max_removed_percent`` of its words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_percent: float = 1.0
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove per-host boilerplate from ``text`` and flag low-quality documents. Requires ``doc_id`` and a host column.

    Lines are compared after normalizing case, whitespace and digits. A host's documents with identical lines count
    once, so duplicates never turn each other's content into boilerplate. Null hosts are grouped as one host.
    Null or empty texts have no words and fail. Texts with no removed lines are returned unchanged.

    Adds the following columns, of which the first six describe the original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``)
    - ``n_dup_lines``: lines with at least one word that duplicate an earlier line of the text
    - ``n_repeat_words``: words covered by an n-gram that repeats in the text, including its first occurrence
    - ``base_failed``: the text is too short or too repetitive
    - ``n_removed_lines``, ``n_removed_words``
    - ``kept``: the text passes the base checks and is within ``max_removed_percent``
    """
    spark = docs.sparkSession
    table = PositionalTable(docs)
    hash_lines_udf = make_text_udf(
        spark, _hash_lines, "array<struct<line: long, place: int, words: int>>"
    )
    host_key = xxhash64(table[host]).alias("host")
    lines = materialize(
        table.keyed()
        .select(*ROW_KEY, host_key, hash_lines_udf(table.text()).alias("lines"))
        .distinct(),
        "lines",
    )
    removals = materialize(_find_boilerplate_lines(lines, rules), "removed-lines")

    metrics_udf = make_text_udf(
        spark,
        partial(_compute_metrics, window=rules.repeat_window),
        ", ".join(f"{name} long" for name in QUALITY_METRICS),
    )
    with_host = table.keyed().select("*", host_key)
    with_metrics = bloom_left_join(
        with_host, removals, [*ROW_KEY, "host"], own=metrics_udf(table.text())
    ).withColumn("lines", when(col("places").isNotNull(), split(table["text"], "\n")))
    metrics = col("own")
    removed_words = coalesce("words", lit(0))
    failed = (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), places), place -> lines[place])"
    )
    return table.restore(
        with_metrics,
        text=when(col("places").isNull(), table["text"]).otherwise(
            array_join(remaining_lines, "\n")
        ),
        **{name: metrics[name] for name in QUALITY_METRICS},
        base_failed=failed,
        n_removed_lines=coalesce(array_size("places"), lit(0)).cast("long"),
        n_removed_words=removed_words,
        kept=~failed
        & (100 * removed_words <= rules.max_removed_percent * metrics.n_words),
    )


def _find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line indices (``places``) and their word count (``words``) for each affected document."""
    distinct_docs = lines.select("host", col("lines.line").alias("lines")).distinct()
    host_sizes = distinct_docs.groupBy("host").agg(count("*").alias("host_documents"))
    frequent_lines = (
        distinct_docs.select("host", explode(array_distinct("lines")).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("documents"))
        .filter(col("documents") > rules.max_line_documents)
    )
    with_sizes = salted_join(frequent_lines, host_sizes, ["host"], ["line"])
    is_boilerplate = 100 * col("documents") > rules.max_line_percent * col(
        "host_documents"
    )
    boilerplate = materialize(
        with_sizes.filter(is_boilerplate).select("host", "line"), "boilerplate"
    )

    key_hash = xxhash64("host", "line")
    candidates = BlockedBloomFilter(boilerplate, key_hash).possible_members(
        lines.select(*ROW_KEY, "host", inline("lines")), key_hash
    )
    return (
        salted_join(candidates, boilerplate, ["host", "line"], ROW_KEY)
        .groupBy(*ROW_KEY, "host")
        .agg(collect_list("place").alias("places"), F.sum("words").alias("words"))
    )


class _Lines:
    """Line index for a batch of texts: byte and word offsets per line, and line offsets per text."""

    def __init__(self, words: TokenizedTexts):
        self.byte_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
        self.word_bounds = np.searchsorted(words.starts, self.byte_bounds)
        self.word_counts = np.diff(self.word_bounds)
        self.bounds = np.searchsorted(self.byte_bounds, words.text_bounds)
        self.worded = np.flatnonzero(self.word_counts)
        self.text_of_worded = get_row_indices(self.bounds)[self.worded]
        self.worded_per_text = count_per_row(self.word_counts, self.bounds)


def _hash_lines(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(pc.utf8_lower(texts), DIGITS_AS_ZERO)
    lines = _Lines(words)
    word_counts = lines.word_counts[lines.worded]
    line_structs = to_struct_array(
        line=words.rolling.of(lines.word_bounds[lines.worded], word_counts),
        place=(lines.worded - lines.bounds[lines.text_of_worded]).astype(np.int32),
        words=word_counts.astype(np.int32),
    )
    return to_list_array(line_structs, sizes_to_offsets(lines.worded_per_text))


def _compute_metrics(texts: pa.Array, window: int) -> pa.Array:
    words = TokenizedTexts(texts)
    word_bytes = np.diff(sizes_to_offsets(words.ends - words.starts)[words.bounds])
    continuation_bytes = count_per_row((words.data & 0xC0) == 0x80, words.text_bounds)
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_bytes - continuation_bytes,
        n_symbols=count_per_row(is_in(words.data, SYMBOLS), words.text_bounds),
        n_dup_lines=_count_duplicate_lines(words),
        n_repeat_words=_count_repeated_words(words, window),
    )


def _count_duplicate_lines(words: TokenizedTexts) -> np.ndarray:
    lines = _Lines(words)
    line_codes = (
        to_string_array(words.data, lines.byte_bounds)
        .dictionary_encode()
        .indices.to_numpy()
    )
    distinct_keys, _ = value_counts(
        lines.text_of_worded << 32 | line_codes[lines.worded]
    )
    return lines.worded_per_text - np.bincount(
        distinct_keys >> 32, minlength=len(words.counts)
    )


def _count_repeated_words(words: TokenizedTexts, window: int) -> np.ndarray:
    starts = words.windows(window)
    text_salts = np.repeat(
        mix64(np.arange(len(words.counts))).view(np.int64), words.window_counts(window)
    )
    hashes = words.rolling.of(starts, window) ^ text_salts
    distinct_hashes, counts = value_counts(hashes)
    is_repeated = pc.is_in(hashes, pa.array(distinct_hashes[counts > 1])).to_numpy(
        zero_copy_only=False
    )
    return count_per_row(
        window_coverage_mask(starts[is_repeated], window, len(words)), words.bounds
    )
