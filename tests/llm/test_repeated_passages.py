import random
from collections import Counter

import pytest

from feedstats.llm.jobs import read_table, repeated_passage_removals
from feedstats.llm.repeated_passages import remove_repeated_passages
from feedstats.session import session_settings
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
    sort_by_repr,
    words_of,
)


def assert_matches_brute_force(
    rows: list[dict], docs: list[tuple], window: int
) -> None:
    doc_words = [words_of(text) for _, text in docs]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = []
    for (doc_id, _), words, ngrams in zip(docs, doc_words, doc_ngrams):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
    actual = []
    for row in rows:
        removed_positions = [
            span["start"] + offset
            for span in row["removed_spans"]
            for offset in range(span["length"])
        ]
        actual.append(
            (
                row["doc_id"],
                row["n_words"],
                row["n_removed"],
                removed_positions,
                words_of(row["text"]),
            )
        )
    assert sort_by_repr(actual) == sort_by_repr(expected)


def test_removes_passages_of_at_least_window_length_and_handles_edge_cases(spark):
    docs = [
        *(
            (
                n,
                f"{generate_text(n, n)}\n{generate_text('too short', 34)} {generate_text(-n, 9)}",
            )
            for n in (1, 2, 3)
        ),
        *((n, f"a  b{n}\n{generate_text('long enough', 35)} c{n}\td ") for n in (4, 5)),
        (6, f"{generate_text('inner', 40)} between {generate_text('inner', 40)}"),
        (7, generate_text("long enough", 35).upper()),
        *((n, generate_text("copied", 90)) for n in (8, 9, 10)),
        (11, f"{generate_text('copied', 40)} own"),
        *make_edge_case_documents(),
    ]
    rows = collect_results(remove_repeated_passages(make_documents_df(spark, docs)))
    assert_matches_brute_force(rows, docs, 35)
    modified_texts = {row["doc_id"]: row["text"] for row in rows if row["n_removed"]}
    empty_texts = dict.fromkeys((8, 9, 10, 9008, 9009), "")
    assert (
        modified_texts
        == {4: "a  b4\nc4\td", 5: "a  b5\nc5\td", 6: "between", 11: "own"} | empty_texts
    )
    assert all(
        (row["doc_id"], row["text"]) in docs for row in rows if not row["n_removed"]
    )


@pytest.mark.parametrize(
    ("window", "first_length"), [(1, 9), (11, 2), (13, 5), (35, 9)]
)
def test_multilevel_pruning_matches_brute_force_on_two_word_vocabulary(
    spark, window, first_length
):
    rng = random.Random(window)
    word_pool = rng.choices("ab", k=1_500)
    passages = [
        word_pool[rng.randrange(1_500) :][: rng.randrange(50)] for _ in range(160)
    ]
    docs = [
        (n, " ".join([*passages[n], *rng.choices("ab", k=20), *passages[n + 80]]))
        for n in range(80)
    ]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, docs), window, first_length
    )
    assert_matches_brute_force(collect_results(cleaned_df), docs, window)


def test_empty_input(spark):
    assert collect_results(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_later_levels_reuse_one_shuffle_of_candidate_texts(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_repeated_passages(
            read_table(spark, sample_dir, "documents")
        )
        cleaned_df.collect()
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    scans = [
        line
        for line in final_plan.splitlines()
        if "FileScan" in line and "text#" in line
    ]
    assert len(scans) == 2


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        repeated_passage_removals(spark, sample_dir),
        "repeated_passage_removals",
        sample_dir,
    )
