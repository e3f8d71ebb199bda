import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from feedstats.llm import near_duplicates
from feedstats.llm.jobs import near_duplicate_groups
from feedstats.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from feedstats.llm.shingles import SimilarityConfig, signatures
from tests.checks import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
    read_sample_rows,
    sort_by_repr,
    words_of,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def cluster_by_brute_force(
    docs: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    size = similarity.shingle_words
    shingle_sets = []
    for _, text in docs:
        words = words_of((text or "").translate(ascii_lower))
        shingle_sets.append(
            {
                tuple(words[i : i + size])
                for i in range(max(len(words) - size + 1, bool(words)))
            }
        )
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles if docs[i][0] is not None else ():
            inverted_index[shingle].append(i)
    roots = {doc_id: doc_id for doc_id, _ in docs}
    for (left, right), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 100 * overlap >= similarity.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted(roots[docs[i][0]] for i in (left, right))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def assert_matches_brute_force(
    spark, docs: list[tuple], similarity: SimilarityConfig, **options: int
) -> None:
    rows = collect_results(
        mark_near_duplicates(make_documents_df(spark, docs), similarity, **options)
    )
    actual = [
        (row["doc_id"], row["n_shingles"], row["component_id"], row["kept"])
        for row in rows
    ]
    assert sort_by_repr(actual) == sort_by_repr(
        cluster_by_brute_force(docs, similarity)
    )


def make_similarity_edge_cases() -> list[tuple]:
    base = generate_text("base", 102).split()
    chain = generate_text("chain", 200).split()
    return [
        (1, " ".join(base)),
        (2, " ".join(base[:87])),
        (3, " ".join(base[16:])),
        (4, "\n\t".join(base).upper().replace("É", "é")),
        *((30 - n, " ".join(chain[5 * n :][:100])) for n in range(12)),
        *((40, "two Words"), (41, "Two words"), (42, "two"), (43, "É"), (44, "é")),
        *((50, generate_text("other text", 70)), (None, " ".join(base))),
        *make_edge_case_documents(),
    ]


def test_handles_threshold_boundary_transitive_matches_short_texts_and_edge_case_rows(
    spark,
):
    components = {
        row[0]: row[2]
        for row in cluster_by_brute_force(
            make_similarity_edge_cases(), STRICT_SIMILARITY
        )
    }
    assert [components[doc_id] for doc_id in (2, 3, 4, 30, 41, 44, 9010)] == [
        1,
        3,
        1,
        19,
        40,
        44,
        50,
    ]
    assert_matches_brute_force(spark, make_similarity_edge_cases(), STRICT_SIMILARITY)


@pytest.mark.parametrize(
    ("similarity", "block_size"), [(STRICT_SIMILARITY, 4), (SimilarityConfig(), 16)]
)
def test_finds_cross_block_matches_among_many_variants_near_threshold(
    spark, similarity, block_size
):
    rng = random.Random(block_size)
    texts = [generate_text("crowd", 150).split()]
    for n in range(200):
        words = list(texts[0] if n % 2 else rng.choice(texts))
        for position in rng.sample(range(150), rng.randint(1, 7)):
            words[position] = f"edit{rng.randrange(40)}"
        texts.append(words)
    docs = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(1_000), 200), texts[1:])
    ]
    assert 20 < len({row[2] for row in cluster_by_brute_force(docs, similarity)}) < 180
    assert_matches_brute_force(spark, docs, similarity, block_size=block_size)


def test_skips_cross_block_comparison_of_large_clusters_just_below_threshold(
    spark, monkeypatch
):
    suffixes = [generate_text("one group", 8), generate_text("another", 26)]
    docs = [
        (n, f"{generate_text('both', 190)} {suffixes[n % 2]} copy{n}")
        for n in range(160)
    ]
    assert {row[2] for row in cluster_by_brute_force(docs, STRICT_SIMILARITY)} == {0, 1}
    member_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(members, *args):
        member_counts.append(members.count())
        return original_verify(members, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    assert_matches_brute_force(spark, docs, STRICT_SIMILARITY, block_size=8)
    assert member_counts[1:] == [0]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    deduplicated = [
        (row["doc_id"], row["text"])
        for row in collect_results(
            drop_near_duplicates(make_documents_df(spark, make_similarity_edge_cases()))
        )
    ]
    expected_ids = {
        doc_id
        for doc_id, *_, is_kept in cluster_by_brute_force(
            make_similarity_edge_cases(), SimilarityConfig()
        )
        if is_kept
    }
    assert Counter(doc_id for doc_id, _ in deduplicated) == {
        doc_id: 4 if doc_id is None else 1 for doc_id in expected_ids
    }
    assert set(deduplicated) <= set(make_similarity_edge_cases())


def test_half_key_collision_rate_matches_theoretical_probability():
    texts = [generate_text(n, 102).split() for n in range(1_000)]
    full, truncated = (
        signatures(
            pa.array([" ".join(words[:size]) for words in texts]), STRICT_SIMILARITY
        )
        for size in (102, 87)
    )
    collisions = [
        len({*a["half_keys"]} & {*b["half_keys"]})
        for a, b in zip(full.to_pylist(), truncated.to_pylist())
    ]
    assert min(collisions) >= 2 and STRICT_SIMILARITY.half_keys == 19
    assert sum(collisions) / (1_000 * STRICT_SIMILARITY.half_keys) == pytest.approx(
        0.85**3, abs=0.015
    )


def test_empty_input(spark):
    assert collect_results(mark_near_duplicates(make_documents_df(spark, []))) == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        near_duplicate_groups(spark, sample_dir),
        cluster_by_brute_force(docs, STRICT_SIMILARITY),
    )
