import random
import string
import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from feedstats.llm import token_ids
from feedstats.llm.bins import best_fit_decreasing, bin_count_lower_bound
from feedstats.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_documents
from feedstats.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from feedstats.llm.token_ids import WordwiseEncoder
from feedstats.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    frame,
    make_edge_case_documents,
    generate_text,
    collect_results,
    read_sample_rows,
    sort_by_repr,
)
from tests.llm.test_token_counts import TRICKY_TEXTS


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, COUNTING_TOKENIZER])
def tokenizer_and_encoder(request) -> tuple[Tokenizer, WordwiseEncoder]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, WordwiseEncoder(tokenizer)


def assert_same_ids(
    tokenizer: Tokenizer, encoder: WordwiseEncoder, texts: list[str]
) -> None:
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected


def expected_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    chunks = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start:][:capacity]),
                    ids[start:][:capacity].tobytes(),
                )
            )
    return chunks


def validate_and_group_sequences(
    rows: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group chunks by sequence in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk["length"] for chunk in chunks), initial=0
        )
        assert total_length <= capacity and offsets == [
            chunk["offset"] for chunk in chunks
        ]
    return sequences


def min_bin_count(
    lengths: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    candidates = [
        (*bin_loads[:i], load + lengths[0], *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    ]
    return min(
        min_bin_count(lengths[1:], capacity, loads)
        for loads in candidates
        if max(loads) <= capacity
    )


@given(TRICKY_TEXTS)
@settings(deadline=None, max_examples=200)
def test_wordwise_encoding_matches_reference_tokenizer(tokenizer_and_encoder, texts):
    assert tokenizer_and_encoder[1].is_wordwise
    assert_same_ids(*tokenizer_and_encoder, texts)


def test_encodes_punctuation_after_any_character_class(tokenizer_and_encoder):
    prefixes = ["", " ", "'", *"aZ7éÿß×÷ªΣ"]
    suffixes = ["", "s", "ll", "0", "!", "\u0338", "|endoftext|>"]
    assert_same_ids(
        *tokenizer_and_encoder,
        list(map("".join, product(prefixes, string.punctuation, suffixes))),
    )


def test_encodes_text_containing_word_separator(tokenizer_and_encoder):
    assert_same_ids(
        *tokenizer_and_encoder,
        [token_ids._SEPARATOR.join(["one", "two three", "", ""]), "four"],
    )


def test_token_ids_are_correct_after_word_cache_overflow(monkeypatch):
    monkeypatch.setattr(token_ids, "_SLOTS", 16)
    monkeypatch.setattr(token_ids, "_REMEMBERED_IDS", 100)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    encoder = WordwiseEncoder(tokenizer)
    for length in (3, 300, 3, 5, 300):
        assert_same_ids(tokenizer, encoder, [generate_text("again", length)] * 2)


def test_falls_back_to_full_text_encoding_for_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(tokenizer, WordwiseEncoder(tokenizer), ["One, two.\nThree"])


@given(
    st.integers(2, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=7)
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1], np.int64)
    bin_loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert all(bin_loads <= capacity)
    assert (
        bin_count_lower_bound(lengths, capacity)
        <= min_bin_count(lengths.tolist(), capacity)
        <= len(bin_loads)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([51] * 10), 100) == 10
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5


def test_exchanging_chunks_between_partitions_with_optimality_gap_reduces_sequence_count(
    spark,
):
    rng = random.Random(3)
    chunks_df = frame(
        spark, [(rng.randint(15, 60),) for _ in range(4_000)], length=pa.int64()
    )
    baseline, exchanged = (
        collect_results(pack_chunks(chunks_df, 100, 40, exchanges))
        for exchanges in (0, 3)
    )
    assert len(baseline) == len(exchanged) == 4_000
    assert {0, 1} <= {row["gap"] for row in baseline}
    assert len(validate_and_group_sequences(exchanged, 100)) < len(
        validate_and_group_sequences(baseline, 100)
    )


def test_invalid_chunk_lengths_get_null_offsets(spark):
    rows = collect_results(
        pack_chunks(frame(spark, [(None,), (0,), (11,), (10,)], length=pa.int64()), 10)
    )
    assert {row["length"]: row["offset"] for row in rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }


def test_edge_case_documents_round_trip_through_packing(spark):
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, make_edge_case_documents()),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        501,
    )
    packed_df = pack_chunks(chunks_df, 501)
    rows = collect_results(packed_df)
    actual = [
        tuple(row[name] for name in ("doc_id", "piece", "start", "length", "ids"))
        for row in rows
    ]
    assert sort_by_repr(actual) == sort_by_repr(
        expected_pieces(make_edge_case_documents(), 501)
    )
    expected_sequences = {
        sequence_id: b"".join(chunk["ids"] for chunk in chunks)
        for sequence_id, chunks in validate_and_group_sequences(rows, 501).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_empty_input(spark):
    assert (
        collect_results(
            pack_chunks(
                tokenize_and_chunk(
                    make_documents_df(spark, []),
                    resolve_tokenizer_path(PACKING_TOKENIZER),
                )
            )
        )
        == []
    )


def test_job_packs_all_chunks_into_nearly_full_sequences(spark, sample_dir):
    rows = packed_documents(spark, sample_dir).toArrow().to_pylist()
    expected_chunks = expected_pieces(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_sample_rows(sample_dir, "documents")
        ],
        2048,
    )
    actual = [
        tuple(row[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32"))
        for row in rows
    ]
    assert sort_by_repr(actual) == sort_by_repr(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    assert (
        len(validate_and_group_sequences(rows, 2048))
        <= 1.005 * sum(row["length"] for row in rows) / 2048 + 1
    )
