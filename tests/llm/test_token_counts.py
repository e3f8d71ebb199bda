import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedstats.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from feedstats.llm.pre_tokens import PreTokenizer
from feedstats.llm.token_counts import count_tokens
from feedstats.llm.vocabulary import resolve_tokenizer_path
from tests.checks import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    collect_results,
    read_sample_rows,
    sort_by_repr,
)

_CHARACTERS = "'stmd aZ7.,!\n\t\r\x1c\x85\u00a0\u2003\u3000é\u0663Σ\u0301\U0001f600"
_PARTS = [*_CHARACTERS, "re", "ve", "ll", "  ", "<|endoftext|>", "<|"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(_PARTS) | st.characters(codec="utf-8"), max_size=25).map(
        "".join
    )
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))


def count(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@given(TRICKY_TEXTS)
@settings(deadline=None, max_examples=300)
def test_pre_tokens_match_tokenizers_library(tokenizer, texts):
    pre_tokens, offsets = PreTokenizer(tokenizer).split(pa.array(texts, pa.string()))
    for text, token_start, token_end in zip(texts, offsets, offsets[1:]):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        spans = map(encoding.word_to_chars, sorted(set(encoding.word_ids)))
        assert pre_tokens[token_start:token_end].to_pylist() == [
            text[start:end] for start, end in spans
        ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 8 << 20])
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, tokenizer, broadcast_bytes
):
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_documents()),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
        broadcast_bytes,
    )
    expected = [
        (doc_id, text, count(tokenizer, text))
        for doc_id, text in make_edge_case_documents()
    ]
    assert sort_by_repr(
        (row["doc_id"], row["text"], row["n_tokens"])
        for row in collect_results(counts_df)
    ) == sort_by_repr(expected)


def test_empty_input(spark):
    assert (
        collect_results(
            count_tokens(
                make_documents_df(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
            )
        )
        == []
    )


def test_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        )


def test_job_counts_match_tokenizers_library(spark, sample_dir, tokenizer):
    counts = [
        (doc, count(tokenizer, doc["text"]))
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc["doc_id"], len((doc["text"] or "").encode()), n_tokens, n_tokens > 512)
        for doc, n_tokens in counts
    ]
    assert_rows_equal(document_token_counts(spark, sample_dir), expected)
