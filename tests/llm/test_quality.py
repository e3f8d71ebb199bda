from collections import Counter

import pytest

from feedstats.llm.jobs import document_quality
from feedstats.llm.quality import QUALITY_METRICS, QualityRules, apply_quality_rules
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
    sort_by_repr,
    words_of,
)

NOTICE = "Please accept our Cookies before 2024 ends, since this small site cannot work at all without them"


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def given_rows() -> list[tuple]:
    notice_variants = [
        NOTICE,
        f"  {NOTICE.upper()}\r",
        NOTICE.replace("2024", "1999").replace(" ", "\t "),
    ]
    return [
        *(
            (
                n,
                f"{generate_text(n, 30)}\n{notice_variants[n % 3]}\n\n{generate_text(-n - 1, 5)}",
                "shop",
            )
            for n in range(6)
        ),
        (10, f"{NOTICE}\n{generate_text('little', 16)}", "shop"),
        (11, f"{NOTICE}\n{generate_text('half', 17)}", "shop"),
        *((20 + n, f"{NOTICE}\n{generate_text(20 + n, 30)}", "blog") for n in range(5)),
        *((30 + n, f"{NOTICE}\n{generate_text(30 + n, 30)}", None) for n in range(6)),
        *((100 + n, generate_text("copied", 40), "shop") for n in range(50)),
        (200, f"same\nsame\n same\n \n \n{generate_text('lines', 20)}", "odd"),
        *((*row, "odd") for row in make_edge_case_documents()),
    ]


@pytest.fixture(scope="module")
def judged(spark, given_rows) -> list[dict]:
    return collect_results(
        apply_quality_rules(make_documents_df(spark, given_rows, "source"))
    )


def test_metrics_match_brute_force(given_rows, judged):
    actual = [
        (row["doc_id"], *(row[name] for name in QUALITY_METRICS)) for row in judged
    ]
    assert sort_by_repr(actual) == sort_by_repr(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in given_rows
    )
    for row in judged:
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])


def test_removes_boilerplate_variants_only_on_hosts_above_threshold(judged):
    by_id = {row["doc_id"]: row for row in judged}
    assert {doc_id for doc_id, row in by_id.items() if row["n_removed_lines"]} == {
        *range(6),
        10,
        11,
        *range(30, 36),
    }
    assert all(
        by_id[n]["text"] == f"{generate_text(n, 30)}\n\n{generate_text(-n - 1, 5)}"
        for n in range(6)
    )


def test_boilerplate_removal_drops_only_documents_losing_more_than_half(judged):
    assert [
        row["doc_id"] for row in judged if not row["kept"] and not row["base_failed"]
    ] == [10]


def test_documents_without_boilerplate_are_unchanged(given_rows, judged):
    unchanged_rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in judged
        if not row["n_removed_lines"]
    ]
    assert not Counter(unchanged_rows) - Counter(given_rows)


def test_keeps_lines_below_host_percent_threshold(spark, given_rows):
    result_df = apply_quality_rules(
        make_documents_df(spark, given_rows, "source"),
        QualityRules(max_line_percent=90),
    )
    assert {
        row["doc_id"] for row in collect_results(result_df) if row["n_removed_lines"]
    } == set(range(30, 36))


def test_empty_input(spark):
    assert (
        collect_results(apply_quality_rules(make_documents_df(spark, [], "source")))
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        document_quality(spark, sample_dir), "document_quality", sample_dir
    )
