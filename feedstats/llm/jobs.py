"""Jobs that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from feedstats.folders import new_work_dir
from feedstats.llm.decontamination import mark_contaminated
from feedstats.llm.extraction import extract_main_text
from feedstats.llm.language import identify_languages, train_language_model
from feedstats.llm.near_duplicates import mark_near_duplicates
from feedstats.llm.packing import tokenize_and_chunk, pack_chunks
from feedstats.llm.quality import QUALITY_METRICS, apply_quality_rules
from feedstats.llm.repeated_passages import remove_repeated_passages
from feedstats.llm.shingles import SimilarityConfig
from feedstats.llm.token_counts import count_tokens
from feedstats.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from feedstats.llm.vocabulary import resolve_tokenizer_path
from feedstats.llm.warc import archive_pages, list_archived_pages

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much source boilerplate was removed, and whether it is kept."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's token ``limit``."""
    # Compute the byte length first to avoid shuffling the text in the final join of count_tokens.
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_bytes", expr("coalesce(octet_length(text), 0L)")
    )
    token_counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def page_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, and list the archived pages."""
    folder = folder or new_work_dir(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return list_archived_pages(spark, folder)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document chunk after packing into 2,048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per packed chunk, with its token ids replaced by a checksum."""
    chunks = tokenize_and_chunk(
        docs.select("doc_id", "text"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 85% of their three-word shingles."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, its best-matching benchmark item and that item's coverage."""
    marked = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_tiles = coalesce(array_size("tiles"), lit(0)).alias("n_tiles")
    return marked.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", n_tiles
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeated passages, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, listed: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked, applying ``URL_RULES`` and then the ``listed`` URLs."""
    classified = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES, listed
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")
