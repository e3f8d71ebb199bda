"""Word-level language identification, which labels code-switched text in spans.

A conditional random field (CRF) scores each word using its affixes, byte n-grams and entries in each language's
lexicon, and learns transition weights between languages. Labels are only available per document, so code-switched
training sequences are synthesized by concatenating passages from different documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    floor,
    lit,
    log10,
    pmod,
    row_number,
    when,
    xxhash64,
)

from feedstats.folders import materialize
from feedstats.llm.arrays import (
    GOLDEN,
    read_prefix_uint64,
    to_list_array,
    get_row_indices,
    concat_ranges,
    find_run_starts,
    to_struct_array,
    value_counts,
)
from feedstats.llm.crf import N_FEATURES, ChainCrf, Features
from feedstats.llm.rows import PositionalTable
from feedstats.llm.tasks import map_texts, make_text_udf, slice_by_bytes
from feedstats.llm.words import TokenizedTexts
from feedstats.session import literal_array

UNDETERMINED = "und"
# Caps the size of the broadcast model, which has 1 MiB of weights per language.
MAX_LANGUAGES = 512

# Treat non-letter ASCII characters as word delimiters.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3)
# Avoid label leakage: a word must not enter the lexicon just because it occurs in its own training passage.
_MIN_OCCURRENCES = 5
_PASSAGE_WORDS = 60
_PASSAGE_BYTES = 2000
_TEXTS_PER_LANE = 4
_EPOCHS = 4
_PASSAGES_PER_TEXT = 2
_PASSAGES_PER_BATCH = 400
_BATCH_BYTES, _SLICE_BYTES = 64 << 20, 3 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, length: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``lexicon`` holds the sorted hashes of known words, and ``entries`` the language and frequency bucket of each.
    """

    languages: Sequence[str]
    lexicon: np.ndarray
    entries: np.ndarray
    crf: ChainCrf


def train_language_model(
    training_docs: DataFrame,
    sample_documents: int = 8_000,
    max_lexicon_words: int = 2_000_000,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with a null label or no letters.

    The lexicons are built from all rows and hold at most ``max_lexicon_words`` of the most frequent words. The CRF
    is fitted on one passage from each of at most ``sample_documents`` distinct texts. Both limits are split evenly
    across languages. Training is deterministic, and empty input yields a model with no languages.
    """
    table = PositionalTable(training_docs)
    texts = table.frame.select(
        table["lang"].cast("string").alias("lang"), table.text().alias("text")
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    languages = sorted(
        row.lang
        for row in texts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels have more than {MAX_LANGUAGES} distinct values")
    if not languages:
        return LanguageModel(
            (), np.empty(0, np.int64), np.empty(0, np.int64), ChainCrf(1)
        )

    label = array_position(literal_array(languages, "string"), col("lang")) - 1
    texts = texts.select(label.alias("label"), "text")
    lexicon = _build_lexicon(texts, max_lexicon_words // len(languages)).sort_by(
        [("word", "ascending"), ("entry", "ascending")]
    )
    model = LanguageModel(
        languages,
        lexicon["word"].to_numpy(),
        lexicon["entry"].to_numpy(),
        ChainCrf(len(languages)),
    )
    model.crf.fit(
        _generate_training_batches(
            model, _sample_passages(texts, max(sample_documents // len(languages), 1))
        )
    )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word in ``text``, the only required column.

    Words are split on non-letter ASCII characters.

    Adds ``lang_pred``, the language with the largest expected share of the distinct words (ties go to the first by
    name); ``score``, that share; and ``spans``, the runs of consecutive words with the same most probable language.
    A null text, a text with no letters, or a model with no languages yields ``UNDETERMINED``, score 0 and no spans.
    """
    spark = docs.sparkSession
    table = PositionalTable(docs)
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        # Batch texts of similar length together, since a slice needs one time step per word of its longest text.
        order = pc.sort_indices(pc.binary_length(texts))
        texts = texts.take(order)
        results = [
            _predict_languages(broadcast_model.value, texts[batch_slice])
            for batch_slice in slice_by_bytes(texts, _SLICE_BYTES)
        ]
        return pa.concat_arrays(results).take(pc.sort_indices(order))

    text = when(
        table.text().rlike(r"\p{L}") & lit(bool(model.languages)), table.text()
    ).otherwise("")
    predictions = table.frame.withColumn(
        "own", make_text_udf(spark, predict, _PREDICTION_SCHEMA, _BATCH_BYTES)(text)
    )
    return table.restore(
        predictions,
        **{name: col("own")[name] for name in ("lang_pred", "score", "spans")},
    )


def _build_lexicon(texts: DataFrame, words_per_language: int) -> pa.Table:
    """Collect the words whose relative frequency in their language exceeds ``1 / words_per_language``.

    This threshold guarantees fewer than ``words_per_language`` entries for each language.
    """
    partial_counts = map_texts(
        texts, _count_words, "label long, word long, occurrences long", _SLICE_BYTES
    )
    counts = partial_counts.groupBy("label", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    counts = materialize(
        counts.filter(col("occurrences") >= _MIN_OCCURRENCES), "word-counts"
    )
    totals = counts.groupBy("label").agg(F.sum("occurrences").alias("total"))
    inverse_frequency = col("total") / col("occurrences")
    entry = floor(log10(inverse_frequency)) * MAX_LANGUAGES + col("label")
    frequent_words = counts.join(broadcast(totals), "label").filter(
        inverse_frequency < words_per_language
    )
    return frequent_words.select("word", entry.alias("entry")).toArrow()


def _count_words(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize(docs["text"])
    labels = docs["label"].to_numpy()
    word_labels = np.repeat(labels, words.counts)
    batches = []
    for label in np.unique(labels):
        hashes, counts = value_counts(words.hashes.view(np.int64)[word_labels == label])
        batches.append(
            pa.record_batch(
                {
                    "label": np.full(len(hashes), label),
                    "word": hashes,
                    "occurrences": counts,
                }
            )
        )
    return pa.concat_batches(batches)


def _sample_passages(texts: DataFrame, samples_per_language: int) -> pa.Table:
    """Sample one passage from each of the distinct texts with the lowest hashes.

    Only the hashes are shuffled to select the texts. Each language is split into hash buckets so that no single
    task has to rank all of its texts.
    """
    hashed_texts = texts.withColumn("draw", xxhash64("text"))
    n_buckets = max(samples_per_language // _TEXTS_PER_LANE, 1)
    bucket_window = Window.partitionBy("label", pmod("draw", lit(n_buckets))).orderBy(
        "draw"
    )
    ranked = (
        hashed_texts.select("label", "draw")
        .distinct()
        .withColumn("rank", row_number().over(bucket_window))
    )
    sampled_keys = ranked.filter(col("rank") <= samples_per_language // n_buckets)
    passage = make_text_udf(texts.sparkSession, _extract_passages, "string")(
        "text", "draw"
    )
    sample = hashed_texts.join(broadcast(sampled_keys), ["label", "draw"]).select(
        "label", "draw", passage.alias("passage")
    )
    return (
        sample.distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )


def _extract_passages(texts: pa.Array, draws: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    first_words = words.bounds[:-1] + draws.to_numpy() % np.maximum(
        words.window_counts(_PASSAGE_WORDS), 1
    )
    starts = words.starts[first_words]
    ends = words.ends[np.minimum(first_words + _PASSAGE_WORDS, words.bounds[1:]) - 1]
    spans = zip(starts, np.minimum(ends, starts + _PASSAGE_BYTES))
    return pa.array(
        [
            words.data[start:end].tobytes().decode(errors="ignore")
            for start, end in spans
        ],
        pa.string(),
    )


def _generate_training_batches(
    model: LanguageModel, sample: pa.Table
) -> Iterator[tuple[Features, np.ndarray, np.ndarray]]:
    """Yield batches of synthetic code-switched sequences built from random passage segments, resampled each epoch."""
    passages = [passage.split() for passage in sample["passage"].to_pylist()]
    labels = sample["label"].to_numpy()
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS * max(len(passages) // _PASSAGES_PER_BATCH, 5)):
        indices = rng.integers(len(passages), size=_PASSAGES_PER_BATCH)
        lengths = rng.integers(1, _PASSAGE_WORDS, len(indices))
        segments = []
        for index, length, start_fraction in zip(
            indices, lengths, rng.random(len(indices))
        ):
            start = int(start_fraction * max(len(passages[index]) - length + 1, 1))
            segments.append(" ".join(passages[index][start : start + length]))
        words = _tokenize(pa.array(segments))
        yield _extract_features(model, words), words.bounds[
            ::_PASSAGES_PER_TEXT
        ], np.repeat(labels[indices], words.counts)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    label_names = pa.array([*model.languages, UNDETERMINED])
    features = _extract_features(model, words)
    marginals, _ = model.crf.forward_backward(features, words.bounds)
    # Give each distinct word in a text a total weight of 1, so a heavily repeated phrase cannot dominate the result.
    text_word_ids = (
        pa.array(get_row_indices(words.bounds) << 32 | features.codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    weighted_marginals = (
        marginals / np.bincount(text_word_ids).astype(np.float32)[text_word_ids, None]
    )
    has_words = words.counts > 0
    shares = np.zeros((len(texts), marginals.shape[1]))
    shares[has_words] = np.add.reduceat(
        weighted_marginals, words.bounds[:-1][has_words], dtype=np.float64
    )
    shares[has_words] /= shares[has_words].sum(axis=1, keepdims=True)

    labels = marginals.argmax(axis=1)
    span_offsets = np.union1d(find_run_starts(labels), words.bounds)
    starts = span_offsets[:-1]
    spans = to_struct_array(
        lang=label_names.take(labels[starts]),
        start=starts - words.bounds[words.text_of(starts)],
        length=np.diff(span_offsets),
    )
    return to_struct_array(
        lang_pred=label_names.take(
            np.where(has_words, shares.argmax(axis=1), len(model.languages))
        ),
        score=shares.max(axis=1),
        spans=to_list_array(spans, np.searchsorted(starts, words.bounds)),
    )


def _extract_features(model: LanguageModel, words: TokenizedTexts) -> Features:
    """Compute hashed affix, n-gram and lexicon features once per distinct word in the slice."""
    encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    hashes = encoded.dictionary.to_numpy()
    occurrence_indices = np.empty(len(hashes), np.int64)
    occurrence_indices[codes] = np.arange(len(codes))
    forms = np.arange(len(hashes))
    starts = words.starts[occurrence_indices]
    ends = words.ends[occurrence_indices]

    feature_groups = []
    for size in _AFFIX_BYTES:
        sizes = np.minimum(ends - starts, size)
        feature_groups += [
            (forms, read_prefix_uint64(words.data, offsets, sizes))
            for offsets in (starts, ends - sizes)
        ]
    for size in _NGRAM_BYTES:
        counts = np.maximum(ends - starts - size + 1, 0)
        feature_groups.append(
            (
                np.repeat(forms, counts),
                read_prefix_uint64(words.data, concat_ranges(starts, counts), size),
            )
        )
    order = np.argsort(hashes)
    left, right = (
        np.searchsorted(model.lexicon, hashes[order], side)
        for side in ("left", "right")
    )
    feature_groups.append(
        (
            np.repeat(order, right - left),
            model.entries[concat_ranges(left, right - left)].view(np.uint64),
        )
    )

    shift = 65 - N_FEATURES.bit_length()
    features = [
        (values | group_id << 56) * GOLDEN >> shift
        for group_id, (_, values) in enumerate(feature_groups)
    ]
    form_indices = np.concatenate([form_indices for form_indices, _ in feature_groups])
    return Features(
        codes, len(forms), form_indices, np.concatenate(features).view(np.int64)
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), _LETTERS_ONLY)
