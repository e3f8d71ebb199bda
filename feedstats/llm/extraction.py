"""Main text extraction from web pages, using wrapper induction over pages from the same host.

Pages are parsed map-side, so only their serialized outlines are shuffled. Each host's pages are split into cohorts
of bounded size, and a separate wrapper is induced for each cohort. Every page therefore contributes to a wrapper,
and a skewed host, such as one with a third of all pages, is spread across all tasks.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    length,
    lit,
    pmod,
    xxhash64,
)

from feedstats.llm.outline import Page, parse_outline
from feedstats.llm.rows import PositionalTable
from feedstats.llm.tasks import make_text_udf
from feedstats.llm.url_filter import url_host
from feedstats.llm.wrapper import extract_articles

# Hosts with more than this fraction of all pages are salted before the shuffle. There are at most 100,000 of them.
_LARGE_HOST_SHARE = 1e-5
_MAX_COHORT_BYTES = 16 << 20


def extract_main_text(pages: DataFrame, cohort_size: int = 64) -> DataFrame:
    """Replace ``html`` with the page's article ``text`` and its length, ``n_chars``.

    Also requires the ``page_id`` and ``url`` columns.

    The text has one block per line in page order, with character references decoded and whitespace collapsed.
    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Null or empty HTML, or a page without an article, yields an empty string. Pages without a host are grouped as
    one host. Duplicate pages and rows count once during wrapper induction, but each still receives its text.
    """
    table = PositionalTable(pages)
    pages_with_host = table.frame.withColumn("host", xxhash64(url_host(table["url"])))
    large_hosts = (
        pages_with_host.groupBy("host")
        .count()
        .filter(col("count") > pages.count() * _LARGE_HOST_SHARE)
    )
    n_shards = coalesce(ceil(col("count") / cohort_size), lit(1))
    page_hash = xxhash64(table["page_id"], table["url"], "outline")
    outline = make_text_udf(pages.sparkSession, _serialize_outlines, "binary")(
        table.text("html")
    )
    sharded = (
        pages_with_host.withColumns(
            {"outline": outline, table.alias_of("html"): lit("")}
        )
        .join(broadcast(large_hosts), "host", "left")
        .select(
            *table.frame.columns,
            xxhash64("host", pmod(page_hash, n_shards)).alias("shard"),
            "outline"
        )
        .repartition("shard")
        .sortWithinPartitions("shard", page_hash)
    )
    schema = sharded.drop("outline").withColumn("text", lit("")).schema
    extracted = sharded.mapInArrow(
        lambda batches: map(
            _extract_cohort_text, _split_into_cohorts(batches, 2 * cohort_size)
        ),
        schema,
    )
    return table.restore(
        extracted, text=col("text"), n_chars=length("text").cast("long")
    ).drop("html")


def _serialize_outlines(pages: pa.Array) -> pa.Array:
    return pa.array(
        [parse_outline(html).pack() for html in pages.to_pylist()], pa.binary()
    )


def _split_into_cohorts(
    batches: Iterator[pa.RecordBatch], max_pages: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of consecutive rows from the same shard, starting a new batch at the page or byte limit."""
    buffer = []
    current_shard = None
    n_pages = 0
    n_bytes = 0
    for batch in batches:
        start = 0
        sizes = pc.binary_length(batch["outline"]).to_pylist()
        for index, (shard, size) in enumerate(zip(batch["shard"].to_pylist(), sizes)):
            if n_pages and (
                shard != current_shard
                or n_pages == max_pages
                or n_bytes > _MAX_COHORT_BYTES
            ):
                yield pa.concat_batches([*buffer, batch[start:index]])
                buffer, start, n_pages, n_bytes = [], index, 0, 0
            current_shard = shard
            n_pages = n_pages + 1
            n_bytes = n_bytes + size
        buffer.append(batch[start:])
    if n_pages:
        yield pa.concat_batches(buffer)


def _extract_cohort_text(cohort: pa.RecordBatch) -> pa.RecordBatch:
    outlines = cohort["outline"].dictionary_encode()
    articles = extract_articles(
        [Page.unpack(serialized) for serialized in outlines.dictionary.to_pylist()]
    )
    return cohort.drop_columns("outline").append_column(
        "text", pa.array(articles, pa.string()).take(outlines.indices)
    )
