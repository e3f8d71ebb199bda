"""Read and write WARC archives, and archive pages with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    spark_partition_id,
    substring,
    translate,
    when,
)

from feedstats.folders import Folder, materialize
from feedstats.llm.bloom import bloom_left_join
from feedstats.llm.rows import PositionalTable
from feedstats.llm.tasks import ship_library
from feedstats.llm.warc_source import DEFAULT_SCHEMA, WarcDataSource
from feedstats.operators.groups import salted_join

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for the session's Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves formats through the thread's active session, which is not set on new threads.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = DEFAULT_SCHEMA,
    where: Column | str = "true",
    **options: object
) -> DataFrame:
    """Read the records matching ``where`` from a file or directory, pushing header predicates down to the scan.

    Filters applied to the result are not pushed down. See ``warc_source`` for the columns and options.
    """
    register_warc(spark)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    records_df = reader.load(
        Folder(spark, path).uri(), pushFilters=True, **options
    ).filter(where)
    # A nondeterministic filter blocks further pushdown, so every query on the result pushes the same predicates.
    return records_df.filter(spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, path: str, **options: object) -> None:
    """Append rows to a directory of WARC files. Output from failed jobs or lost tasks never becomes visible."""
    register_warc(records_df.sparkSession)
    records_df.write.save(
        Folder(records_df.sparkSession, path).uri(), "warc", "append", **options
    )


def sha1_hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to uppercase Base32, in four 40-bit chunks."""
    chunks = (
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)


def archive_pages(
    pages_df: DataFrame, path: str, min_revisit_bytes: int = 0, **options: object
) -> None:
    """Write one WARC record per row from ``page_id``, ``url`` and ``html``; other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes the response
    record, and the others become revisit records that refer to it. Null HTML is written as an empty payload. A null
    URL or ID omits that header, and a null ID ranks lowest. Rows tied for the highest ID are all written as
    responses with the same record ID.
    """
    table = PositionalTable(pages_df)
    hashed_df = table.frame.select(
        table["page_id"].cast("long").alias("page_id"),
        coalesce(table["page_id"].cast("long"), lit(-(1 << 63))).alias("rank"),
        table["url"].alias("url"),
        table.text("html").cast("binary").alias("html"),
    ).withColumn("sha1", sha1("html"))

    digests_df = materialize(
        hashed_df.filter(length("html") >= min_revisit_bytes).select("sha1", "rank"),
        "digests",
    )
    rank_bounds_df = digests_df.groupBy("sha1").agg(
        F.max("rank").alias("original"), F.min("rank").alias("least")
    )
    duplicates_df = salted_join(
        digests_df,
        rank_bounds_df.filter("least < original").drop("least"),
        ["sha1"],
        ["rank"],
    )
    revisits_df = materialize(
        duplicates_df.filter("rank < original").distinct(), "revisits"
    )

    is_revisit = col("original").isNotNull()
    records_df = bloom_left_join(hashed_df, revisits_df, ["sha1", "rank"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("rank").alias("record_id"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), sha1_hex_to_base32(col("sha1"))).alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        concat(lit(_HTTP_HEAD), length("html")).alias("http_headers"),
        when(~is_revisit, col("html")).alias("payload"),
    )
    write_warc(records_df, path, **options)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``archive_pages``, one row per record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page ID of the
    response a revisit refers to) and ``url``. Size and digest are computed from the stored payload. Revisits take
    both from the referenced response, or get nulls if that response is missing.
    """
    stored_df = read_warc(
        spark,
        path,
        "record_type string, record_id string, page_id long, target_uri string, payload binary",
        "record_type = 'response'",
    )
    hashed_df = stored_df.withColumns(
        {"payload_bytes": length("payload").cast("long"), "sha1": sha1("payload")}
    )
    responses = materialize(hashed_df.drop("payload"), "responses")
    revisits = read_warc(
        spark,
        path,
        "record_type string, refers_to string, page_id long, target_uri string",
        "record_type = 'revisit'",
    )
    lookup_df = responses.select(
        "record_id", col("page_id").alias("refers_to"), "payload_bytes", "sha1"
    ).distinct()
    revisits = materialize(
        revisits.withColumnRenamed("refers_to", "record_id"), "revisits"
    )
    resolved_df = salted_join(revisits, lookup_df, ["record_id"], ["page_id"], "left")
    return responses.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        sha1_hex_to_base32(col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        col("target_uri").alias("url"),
    )


def _record_id(rank_col: str) -> Column:
    """Build a name-based UUID from the page rank and payload digest, so a revisit can derive its response's ID."""
    hex_digest = md5(concat_ws(" ", rank_col, "sha1"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
