"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All but the last preserve
the input columns and keep ``n_chars`` in sync with the text. Handling of null texts, missing or duplicate ids,
duplicate rows and empty tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedstats.folders import materialize
from feedstats.llm.decontamination import mark_contaminated
from feedstats.llm.jobs import build_packing_plan, read_table
from feedstats.llm.near_duplicates import drop_near_duplicates
from feedstats.llm.quality import apply_quality_rules
from feedstats.llm.repeated_passages import remove_repeated_passages

_KNOWN_COLUMNS = ("doc_id", "text", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, and drop documents that are short, repetitive or boilerplate-heavy."""
    return _restore_input_columns(
        docs, apply_quality_rules(_alias_extra_columns(docs)).filter("kept")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by 80 percent overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 35 words or more, and drop documents that become empty as a result."""
    return _restore_input_columns(
        docs,
        remove_repeated_passages(_alias_extra_columns(docs)).filter(
            "n_removed = 0 OR n_removed < n_words"
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item in any order, or 13 consecutive tokens of it."""
    flagged_df = mark_contaminated(
        _alias_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(docs, flagged_df.filter("NOT contaminated"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2,048 tokens."""
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename any extra columns so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _KNOWN_COLUMNS else f"extra{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` and project an operator's output back to the columns of ``docs``."""
    with_length_df = result_df.withColumn("n_chars", length("text").cast("long"))
    return with_length_df.select(*_alias_extra_columns(docs).columns).toDF(
        *docs.columns
    )
