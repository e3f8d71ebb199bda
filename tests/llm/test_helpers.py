"""Tests for word tokenization, the Bloom filter, join helpers and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from feedstats.llm.bloom import (
    BlockedBloomFilter,
    find_candidate_indices,
    bloom_left_join,
)
from feedstats.llm.components import connected_components
from feedstats.llm.rows import PositionalTable
from feedstats.llm.tasks import slice_by_bytes
from feedstats.llm.words import TokenizedTexts
from feedstats.operators.groups import salted_join
from feedstats.session import session_settings
from tests.checks import rows_of
from tests.llm.corpus import words_of


@given(
    st.lists(st.text("ab\x00é\U0001f600 \t\n\x0b\x1c\u00a0", max_size=40), max_size=6)
)
@settings(deadline=None)
def test_tokenizes_words_with_one_unique_hash_per_distinct_word(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [
        actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_slice_by_bytes_includes_each_text_once_without_splitting_it():
    texts = pa.array(["a" * size for size in (3, 3, 50, 0, 0, 3, 9)])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 10)
    ]
    assert len(batches) > 2 and sum(batches, []) == texts.to_pylist()


def test_restore_replaces_columns_case_insensitively_and_preserves_duplicate_names(
    spark,
):
    table = PositionalTable(spark.sql("SELECT 1 AS KEPT, 2 AS twin, 3 AS twin"))
    restored_df = table.restore(table.frame, kept=lit(7), new=lit(8))
    assert (restored_df.columns, tuple(restored_df.first())) == (
        ["KEPT", "twin", "twin", "new"],
        (7, 2, 3, 8),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_in_spark_and_numpy(
    spark,
):
    hashed_df = spark.range(200_000).withColumn("hash", xxhash64("id"))
    bloom = BlockedBloomFilter(hashed_df.filter("id < 20000"), col("hash"))
    candidates = [
        row_id
        for (row_id,) in rows_of(bloom.possible_members(hashed_df, col("hash")), "id")
    ]
    assert (
        candidates[:20_000] == list(range(20_000))
        and len(candidates) < 20_000 + 180_000 * 0.003
    )
    assert np.array_equal(
        find_candidate_indices(
            bloom.to_numpy(), hashed_df.toArrow()["hash"].to_numpy()
        ),
        candidates,
    )


def test_salted_and_bloom_joins_match_plain_left_join(spark):
    left_df = spark.range(3_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 7) AS key"
    )
    right_df = spark.range(0, 1_000, 5).selectExpr("id % 900 AS key", "id AS value")
    expected = rows_of(left_df.join(right_df, "key", "left"), "id", "key", "value")
    assert (
        rows_of(
            salted_join(left_df, right_df, ["key"], ["id"], "left"),
            "id",
            "key",
            "value",
        )
        == expected
    )
    assert (
        rows_of(bloom_left_join(left_df, right_df, ["key"]), "id", "key", "value")
        == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    sql_conf = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
    }
    with session_settings(
        spark, {f"spark.sql.{key}": value for key, value in sql_conf.items()}
    ):
        skewed_df = spark.range(10_000).withColumn("key", col("id") % 1)
        joined_df = salted_join(skewed_df, spark.range(5).toDF("key"), ["key"], ["id"])
        partition_sizes = [
            size
            for (size,) in rows_of(
                joined_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2_000


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 150), 199)
    ]
    assert (
        rows_of(
            connected_components(spark.createDataFrame(edges, "id long, root long"))
        )
        == expected
    )
