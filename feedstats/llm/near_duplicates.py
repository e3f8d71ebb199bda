"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document has several half-keys of a few minhashes each, and every pair of half-keys is the bucket key for one
hash table. Nineteen half-keys of three give 171 tables from 57 minhashes, where standard banding would need 1,026.

1. Identical shingle sets are linked directly and deduplicated to one representative.
2. Half-keys unique to one set cannot produce a bucket collision. They are dropped first, so most sets emit no keys.
3. Buckets with the same minimum id (the *pivot*) form a *neighbourhood*. It is split into blocks of bounded size,
   and each block is verified together with the pivot using full shingle sets. This resolves single-block
   neighbourhoods, and any near-duplicate cluster that ends up connected, at linear cost.
4. In the remaining neighbourhoods, most members are pruned by counting the shingles unique to one text or component.
   The rest are split into blocks, which are verified pairwise wherever a new link is still possible.

Buckets are never truncated and candidate pairs are never emitted: verification returns at most one link per document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from feedstats.folders import materialize
from feedstats.llm.bloom import BlockedBloomFilter, bloom_left_join
from feedstats.llm.components import connected_components
from feedstats.llm.rows import PositionalTable
from feedstats.llm.shingles import (
    SIGNATURE_SCHEMA,
    SimilarityConfig,
    compute_shingle_sets,
    signatures,
    verified_links,
)
from feedstats.llm.tasks import map_groups, map_texts, make_text_udf
from feedstats.operators.groups import salted_join
from feedstats.session import empty_frame

# Documents with more shingles than this occupy multiple block slots (the "seats" column).
_SHINGLES_PER_BLOCK_SLOT = 4096
# Bit flags for neighbourhood members. Two members that share a flag need not be compared.
_IN_LARGEST_COMPONENT, _DISTINCTIVE = 1, 2
_KINDS = 4


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components. Requires ``doc_id`` and ``text`` columns.

    Adds ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept`` (true for that ``doc_id``).
    Texts without words are never linked. Rows with a null ``doc_id`` are also never linked, and are kept with a null
    component. Rows that share a ``doc_id`` are treated as one document with several texts and get the same decision.
    ``block_size`` is the number of documents verified together and only affects performance.
    """
    table = PositionalTable(docs)
    signatures_df = _compute_signatures(table, similarity)
    shingle_counts = signatures_df.select(
        coalesce("id", lit(-1)).alias("id"), "text_hash", "n_shingles"
    ).distinct()
    assignments = shingle_counts.join(
        _find_component_roots(table, signatures_df, similarity, block_size),
        "id",
        "left",
    )
    component_id = when(table["doc_id"].isNotNull(), coalesce("root", "id"))
    return table.restore(
        table.keyed().join(assignments, ["id", "text_hash"]),
        n_shingles=col("n_shingles"),
        component_id=component_id,
        kept=component_id.eqNullSafe(table["doc_id"]),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, unchanged, without shuffling all texts.

    Rows that share a ``doc_id`` are deduplicated to one row with the text that sorts first.
    """
    table = PositionalTable(docs)
    signatures_df = _compute_signatures(table, similarity)
    duplicate_ids = (
        signatures_df.groupBy("id").count().filter("count > 1 AND id IS NOT NULL")
    )
    decisions = _find_component_roots(
        table, signatures_df, similarity, block_size
    ).join(duplicate_ids, "id", "full")
    decisions = materialize(
        decisions.select("id", col("root").isNull().alias("keep_one")), "duplicates"
    )
    marked = bloom_left_join(
        table.frame.withColumn("id", table["doc_id"].cast("long")), decisions, ["id"]
    )
    columns = table.frame.columns
    deduplicated = (
        marked.filter("keep_one")
        .groupBy("id")
        .agg(min_by(struct(*columns), table.text()).alias("row"))
    )
    return table.restore(
        marked.filter("keep_one IS NULL")
        .select(*columns)
        .union(deduplicated.select("row.*"))
    )


def _compute_signatures(
    table: PositionalTable, similarity: SimilarityConfig
) -> DataFrame:
    signature_udf = make_text_udf(
        table.frame.sparkSession,
        partial(signatures, similarity=similarity),
        SIGNATURE_SCHEMA,
    )
    signatures_df = table.keyed().select(
        table["doc_id"].cast("long").alias("id"),
        "text_hash",
        signature_udf(table.text()).alias("own"),
    )
    return materialize(signatures_df.select("id", "text_hash", "own.*"), "signatures")


def _find_component_roots(
    table: PositionalTable,
    signatures_df: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return ``id`` and ``root`` for every document except the root (minimum id) of each component."""
    signatures_df = signatures_df.filter("id IS NOT NULL AND n_shingles > 0")
    shingle_sets = materialize(
        signatures_df.groupBy(
            "fingerprint",
            "half_keys",
            ceil(col("n_shingles") / _SHINGLES_PER_BLOCK_SLOT).alias("seats"),
        ).agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "shingle-sets",
    )
    representatives = shingle_sets.filter("copies > 1").select(
        "fingerprint", col("id").alias("root")
    )
    exact_links = salted_join(
        signatures_df.select("id", "fingerprint"),
        representatives,
        ["fingerprint"],
        ["id"],
    ).drop("fingerprint")

    members = materialize(
        _assign_neighbourhoods(_build_lsh_bucket_keys(shingle_sets)), "neighbourhoods"
    )
    all_texts = table.frame.select(
        table["doc_id"].cast("long").alias("id"), table.text().alias("text")
    )
    texts = materialize(_get_member_texts(members, all_texts), "candidate-texts")
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum("seats") / block_size).alias("blocks")
    )
    members = materialize(
        salted_join(members, block_counts, ["pivot"], ["id"]), "neighbourhoods"
    )

    n_blocks = col("blocks")
    tiles = when(col("id") == col("pivot"), _index_sequence(n_blocks)).otherwise(
        array(_block(n_blocks))
    )
    roots = connected_components(
        _verify(members.withColumn("tile", explode(tiles)), texts, similarity)
    )
    cross_block_links = _find_cross_block_links(
        members.filter("blocks > 1"), roots, texts, similarity, block_size
    )
    return connected_components(
        roots.unionByName(cross_block_links).unionByName(exact_links)
    )


def _build_lsh_bucket_keys(shingle_sets: DataFrame) -> DataFrame:
    """Return one bucket key per shingle set and pair of its half-keys, excluding half-keys unique to that set."""
    singleton_keys = (
        shingle_sets.select("id", explode("half_keys").alias("half_key"))
        .groupBy("half_key")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(collect_list("half_key").alias("lone"))
    )
    shared_keys = array_except("half_keys", coalesce("lone", array())).alias("shared")
    candidates = materialize(
        shingle_sets.join(singleton_keys, "id", "left")
        .select("id", "seats", shared_keys)
        .filter("size(shared) > 1"),
        "half-keys",
    )
    return (
        candidates.select("*", posexplode("shared").alias("place", "first"))
        .select("*", explode(expr("slice(shared, 1, place)")).alias("second"))
        .select("id", "seats", xxhash64("first", "second").alias("key"))
    )


def _assign_neighbourhoods(keys: DataFrame) -> DataFrame:
    """Return one row per shingle set and distinct pivot of its buckets, ignoring single-document buckets."""
    pivots = (
        keys.groupBy("key")
        .agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
        .filter("pivot < last")
    )
    return (
        salted_join(keys, pivots.drop("last"), ["key"], ["id"])
        .select("pivot", "id", "seats")
        .distinct()
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the members' distinct texts using a Bloom filter. Later joins drop the false positives."""
    id_hash = xxhash64("id")
    return (
        BlockedBloomFilter(members, id_hash).possible_members(texts, id_hash).distinct()
    )


def _verify(
    seated: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified links within each ``tile`` of each neighbourhood."""
    tiles = seated.select("pivot", "tile", "id").join(texts, "id")
    return map_groups(
        tiles,
        ["pivot", "tile"],
        partial(verified_links, similarity=similarity),
        "id long, root long",
    )


def _find_cross_block_links(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Find the remaining links between components within multi-block neighbourhoods."""
    members = members.join(roots, "id", "left").select(
        "pivot", "id", "seats", coalesce("root", "id").alias("root")
    )
    unresolved = (
        members.groupBy("pivot")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    if unresolved.isEmpty():
        return empty_frame(members.sparkSession, "id long, root long")
    members = materialize(
        salted_join(members, unresolved.select("pivot"), ["pivot"], ["id"]), "divided"
    )
    candidates = _filter_by_shared_shingles(
        texts.join(members, "id", "semi"), similarity
    )
    members = _prune_large_neighbourhoods(
        materialize(members.join(candidates, "id"), "hopeful"),
        texts,
        similarity,
        block_size,
    )
    return materialize(
        _verify(_build_block_pairs(members, block_size), texts, similarity), "links"
    )


def _filter_by_shared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids that share enough shingles with other texts to possibly reach the similarity threshold.

    A shingle unique to one text adds to the union but never the intersection. A text is ``distinctive`` if it cannot
    reach the threshold against a text with as many unique shingles, so two distinctive texts are never linked.
    """
    shingles = map_texts(
        texts,
        partial(_explode_shingles, similarity=similarity),
        "shingle long, id long, size long",
    )
    # Each text also emits a null-shingle sentinel row, so it is counted even if it has no unique shingles.
    unique_shingles = (
        shingles.groupBy("shingle", when(col("shingle").isNull(), col("id")))
        .agg(
            F.min("id").alias("id"),
            F.min("size").alias("size"),
            F.count("*").alias("holders"),
        )
        .filter("holders = 1 OR shingle IS NULL")
    )
    shingle_counts = unique_shingles.groupBy("id").agg(
        F.count("shingle").alias("own"),
        F.min("size").alias("size"),
        (F.max("holders") == 1).alias("single_text"),
    )
    n_unique = col("own")
    size = col("size")
    percent = similarity.percent
    is_below_threshold = col("single_text") & (100 * (size - n_unique) < percent * size)
    is_distinctive = col("single_text") & (
        100 * (size - n_unique) < percent * (size + n_unique)
    )
    return shingle_counts.filter(~is_below_threshold).select(
        "id", is_distinctive.alias("distinctive")
    )


def _prune_large_neighbourhoods(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Apply a tighter, more expensive bound to neighbourhoods with more than one block outside the largest component.

    Only these need a superlinear number of comparisons, e.g. between two large clusters just below the threshold.
    """
    component_sizes = members.groupBy("pivot", "root").agg(
        F.sum("seats").alias("seats")
    )
    remainder_sizes = component_sizes.groupBy("pivot").agg(
        (F.sum("seats") - F.max("seats")).alias("outside")
    )
    needs_pruning = col("outside") > block_size
    if remainder_sizes.filter(needs_pruning).isEmpty():
        return members
    with_sizes = materialize(
        salted_join(members, remainder_sizes, ["pivot"], ["id"]), "crowds"
    )
    to_prune = with_sizes.filter(needs_pruning)
    candidates = _filter_by_similarity_bound(
        materialize(
            to_prune.join(_compute_overlap_bounds(to_prune, texts, similarity), "id"),
            "overlaps",
        ),
        similarity,
    )
    return materialize(
        with_sizes.filter(~needs_pruning)
        .select(*members.columns)
        .union(candidates.select(*members.columns)),
        "hopeful",
    )


def _compute_overlap_bounds(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bound each id's overlap: at most ``shared`` of a text's shingles occur in other components, at least ``own`` do not."""
    roots = members.select("id", "root").distinct()
    schema = "shingle long, id long, root long, size long"
    shingles = map_texts(
        roots.join(texts, "id"),
        partial(_explode_shingles, similarity=similarity),
        schema,
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("crosses"))
        .filter("crosses")
    )
    shingle_counts = (
        salted_join(shingles, shared_shingles, ["shingle"], ["id"], "left")
        .groupBy("id")
        .agg(F.count("crosses").alias("shared"), F.min("size").alias("size"))
    )
    return shingle_counts.select(
        "id", "shared", greatest(col("size") - col("shared"), lit(0)).alias("own")
    )


def _filter_by_similarity_bound(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could reach the threshold against the best candidate (lowest ``own``) in another component."""

    def can_reach_threshold(other_unique_col: str) -> Column:
        return 100 * col("shared") >= similarity.percent * (
            col("shared") + col("own") + col(other_unique_col)
        )

    best = members.groupBy("pivot").agg(F.min(struct("own", "root")).alias("best"))
    members = materialize(salted_join(members, best, ["pivot"], ["id"]), "overlaps")
    is_in_best = col("root") == col("best.root")
    second_best = (
        members.filter(~is_in_best)
        .groupBy("pivot")
        .agg(F.min("own").alias("second_own"))
    )
    return (
        salted_join(members, second_best, ["pivot"], ["id"])
        .filter(
            when(is_in_best, can_reach_threshold("second_own")).otherwise(
                can_reach_threshold("best.own")
            )
        )
        .withColumn("distinctive", ~can_reach_threshold("own"))
    )


def _explode_shingles(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    shingle_sets = compute_shingle_sets(docs["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    row_indices = np.concatenate(
        [np.repeat(np.arange(len(shingle_sets)), sizes), np.arange(len(shingle_sets))]
    )
    shingles = pa.concat_arrays(
        [
            pa.array(np.concatenate(shingle_sets)),
            pa.nulls(len(shingle_sets), pa.int64()),
        ]
    )
    key_columns = {
        name: docs[name].take(row_indices)
        for name in docs.schema.names
        if name != "text"
    }
    return pa.record_batch(
        {"shingle": shingles, **key_columns, "size": sizes[row_indices]}
    )


def _build_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Split members into blocks by their flags (``kind``), and assign a tile to each pair of blocks with no shared flag."""
    component_sizes = members.groupBy("pivot", "root").agg(
        F.sum("seats").alias("seats")
    )
    largest = (
        component_sizes.groupBy("pivot")
        .agg(
            F.max(struct("seats", "root"))["root"].alias("largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    in_largest = (col("root") == col("largest")).cast("int")
    kind = _IN_LARGEST_COMPONENT * in_largest + _DISTINCTIVE * col("distinctive").cast(
        "int"
    )
    members = materialize(
        salted_join(members, largest, ["pivot"], ["id"]).withColumn("kind", kind),
        "kinds",
    )

    block_counts = (
        ceil(expr(f"sum(if(kind = {kind}, seats, 0))") / block_size)
        for kind in range(_KINDS)
    )
    members = salted_join(
        members,
        members.groupBy("pivot").agg(array(*block_counts).alias("blocks")),
        ["pivot"],
        ["id"],
    )
    block_id = _KINDS * _block(col("blocks")[col("kind")]) + col("kind")
    other_block_id = _KINDS * col("other_block") + col("other_kind")
    return (
        members.select("*", posexplode("blocks").alias("other_kind", "other_blocks"))
        .filter("kind & other_kind = 0 AND other_blocks > 0")
        .withColumn("other_block", explode(_index_sequence(col("other_blocks"))))
        .withColumn(
            "tile",
            shiftleft(least(block_id, other_block_id), 32)
            + greatest(block_id, other_block_id),
        )
    )


def _block(n_blocks: Column) -> Column:
    return pmod(xxhash64("id", "pivot"), n_blocks)


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
