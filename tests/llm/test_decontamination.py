import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedstats.llm.arrays import mix64
from feedstats.llm.decontamination import mark_contaminated
from feedstats.llm.jobs import benchmark_leaks
from feedstats.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    make_documents_df,
    frame,
    make_edge_case_documents,
    generate_text,
    collect_results,
    read_sample_rows,
)


def reference_greedy_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    """Compute greedy string tiling by brute force, replacing matched tokens with unique sentinels."""
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(left: int, right: int) -> tuple[int, int, int]:
        pairs = [*zip(pattern[left:], text[right : right + len(pattern)]), (0, 1)]
        return (
            -next(length for length, (a, b) in enumerate(pairs) if a != b),
            left,
            right,
        )

    while True:
        starts = (
            pair
            for pair in product(range(len(pattern)), range(len(text)))
            if pattern[pair[0]] == text[pair[1]]
        )
        neg_length, left, right = min(
            (match_at(*pair) for pair in starts), default=(0, 0, 0)
        )
        if -neg_length < min_length:
            return tiles
        tiles.append((left, right, -neg_length))
        for offset in range(-neg_length):
            pattern[left + offset], text[right + offset] = object(), object()


def make_benchmark_df(spark, items: list[tuple]):
    return frame(spark, items, item_id=pa.int64(), text=pa.string())


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=400)
def test_karp_rabin_tiling_matches_reference(pattern, text, min_length):
    hashes = (mix64(np.array(tokens, np.int64) + 1) for tokens in (pattern, text))
    assert find_greedy_tiles(*hashes, min_length) == reference_greedy_tiling(
        pattern, text, min_length
    )


def test_detects_full_reordered_and_partial_leaks_with_edge_case_rows(spark):
    item = generate_text("item", 40).split()
    instruction = generate_text("instruction", 12)
    items = [
        *(
            (7, " ".join(item)),
            (3, " ".join(item).upper()),
            (None, generate_text("nameless", 20)),
        ),
        *((8, None), (9, ""), (10, "la la la")),
        *((20 + n, f"{instruction} {generate_text(n, 20)}") for n in range(5)),
        (30, f"{instruction} short"),
    ]
    docs = [
        (
            1,
            f"{generate_text('before', 10)} {' '.join(item)} {generate_text('after', 10)}",
        ),
        (
            2,
            " filler ".join(
                " ".join(item[start : start + 8]) for start in (32, 8, 24, 0, 16)
            ),
        ),
        (3, ",\n".join(item[:20]).title()),
        (4, " ".join(item[:19] * 3)),
        (
            5,
            " filler ".join(
                " ".join(item[start : start + 4]) for start in range(0, 40, 4)
            ),
        ),
        (6, generate_text("nameless", 20)),
        (7, f"{instruction} {generate_text('no item', 30)}"),
        (8, f"{instruction} {generate_text(2, 5)}"),
        *[(9, " ".join(item))] * 2,
        (None, " ".join(item)),
        *make_edge_case_documents(),
    ]
    rows = collect_results(
        mark_contaminated(
            make_documents_df(spark, docs), make_benchmark_df(spark, items)
        )
    )
    leaks = {
        row["doc_id"]: (row["n_items"], row["item_id"], row["coverage"])
        for row in rows
        if row["contaminated"]
    }
    full_leaks = dict.fromkeys((1, 2, 9, None), (1, 3, 1.0))
    partial_leaks = {3: (1, 3, 0.5), 4: (1, 3, 19 / 40)}
    assert leaks == full_leaks | partial_leaks | {
        6: (1, None, 1.0),
        7: (1, 30, 12 / 13),
        8: (2, 30, 12 / 13),
    }
    assert (len(rows), sum(row["contaminated"] for row in rows)) == (len(docs), 10)
    tiles = {
        row["doc_id"]: [tuple(tile.values()) for tile in row["tiles"] or ()]
        for row in rows
    }
    assert tiles[1] == [(0, 10, 40)]
    assert tiles[2] == [(0, 27, 8), (8, 9, 8), (16, 36, 8), (24, 18, 8), (32, 0, 8)]


def collect_contamination_results(
    spark, docs: list[tuple], items: list[tuple]
) -> dict[int, tuple]:
    rows = collect_results(
        mark_contaminated(
            make_documents_df(spark, docs), make_benchmark_df(spark, items)
        )
    )
    return {
        row["doc_id"]: (
            row["contaminated"],
            row["n_items"],
            row["item_id"],
            row["coverage"],
        )
        for row in rows
    }


def test_flags_passage_from_long_item_and_reports_coverage_below_threshold(spark):
    items = [(1, generate_text("reading", 200))]
    items += [
        (10 + n, f"{generate_text('shared', 13)} {generate_text(n, 60 - n)}")
        for n in range(3)
    ]
    items += [
        (20 + n, f"{generate_text('phrase', 8)} {generate_text(('other', n), 60 - n)}")
        for n in range(3)
    ]
    texts = [
        generate_text("reading", 13),
        generate_text("reading", 12),
        generate_text("shared", 13),
        generate_text("phrase", 8),
        generate_text("reading", 4),
    ]
    texts.append(f"{generate_text('reading', 13)} {generate_text('phrase', 8)}")
    assert collect_contamination_results(spark, list(enumerate(texts)), items) == {
        0: (True, 1, 1, 13 / 200),
        1: (False, 0, 1, 12 / 200),
        2: (True, 3, 12, 13 / 71),
        3: (False, 0, 22, 8 / 66),
        4: (False, 0, None, None),
        5: (True, 1, 1, 13 / 200),
    }


def test_matches_brute_force_when_items_share_phrases(spark):
    rng = random.Random(0)
    phrases = [generate_text(("phrase", length), length) for length in (5, 8, 12, 14)]
    parts = (
        (rng.choice(phrases), generate_text(n, rng.randint(1, 40)), rng.choice(phrases))
        for n in range(60)
    )
    items = [" ".join(part).split() for part in parts]

    def sample_excerpt() -> list[str]:
        item = rng.choice(items)
        return item[rng.randrange(len(item)) :][: rng.randint(3, 15)]

    def compute_expected(text: list[str]) -> tuple:
        matches = []
        for item_id, item in enumerate(items):
            if lengths := [
                length for *_, length in reference_greedy_tiling(item, text, 5)
            ]:
                matches.append(
                    (
                        2 * sum(lengths) >= len(item) or max(lengths) >= 13,
                        sum(lengths) / len(item),
                        item_id,
                    )
                )
        contaminated, coverage, item_id = max(
            matches, key=lambda match: match[:2], default=(False, None, None)
        )
        return contaminated, sum(match[0] for match in matches), item_id, coverage

    texts = [sample_excerpt() + sample_excerpt() for _ in range(300)]
    actual = collect_contamination_results(
        spark, *(list(enumerate(map(" ".join, corpus))) for corpus in (texts, items))
    )
    assert actual == dict(enumerate(map(compute_expected, texts)))


def test_empty_documents_or_benchmark(spark):
    assert (
        collect_results(
            mark_contaminated(
                make_documents_df(spark, []),
                make_benchmark_df(spark, [(1, generate_text(1, 20))]),
            )
        )
        == []
    )
    marked_df = mark_contaminated(
        make_documents_df(spark, [(1, generate_text(1, 20))]),
        make_benchmark_df(spark, []),
    )
    assert [row["contaminated"] for row in collect_results(marked_df)] == [False]


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    def tokenize_with_ngrams(row: dict) -> tuple[list[str], set]:
        tokens = re.findall(r"[^\x09-\x0D -/:-@\[-`{-~]+", (row["text"] or "").lower())
        return tokens, {
            tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        }

    items = list(map(tokenize_with_ngrams, read_sample_rows(sample_dir, "benchmark")))
    expected = set()
    for doc in read_sample_rows(sample_dir, "documents"):
        doc_tokens, doc_ngrams = tokenize_with_ngrams(doc)
        for item in (item for item, item_ngrams in items if doc_ngrams & item_ngrams):
            lengths = [
                length for *_, length in reference_greedy_tiling(item, doc_tokens, 5)
            ]
            if 2 * sum(lengths) >= len(item) or max(lengths) >= 13:
                expected.add(doc["doc_id"])
    assert expected == {
        row.doc_id
        for row in benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    }
    assert expected
