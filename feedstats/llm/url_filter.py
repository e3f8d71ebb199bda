"""URL filtering against allow/block rules and a blocklist of any size.

Each URL is expanded into the few lookup keys that could match it. A blocked Bloom filter of the known keys discards
nearly all of them map-side, and an exact hash join on the rest removes the filter's false positives.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from feedstats.folders import materialize
from feedstats.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from feedstats.llm.rows import PositionalTable
from feedstats.operators.groups import salted_join
from feedstats.session import literal_frame

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|\z)"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, repeated and trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    listed: DataFrame | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each ``url`` by its longest matching rule. If none matches, block it if its canonical URL is blocklisted.

    ``listed`` is the blocklist; its ``url`` column may contain nulls and duplicates. Block rules take precedence over
    allow rules of equal length. URLs that are null or lack ``://`` have an empty host and path and are allowed.
    Duplicate rows get the same verdict. ``page_id`` is only used to salt the join on URL and may be null.
    ``max_blocks`` limits the Bloom filter size and only affects performance.

    Adds ``host``, ``path``, ``rule`` (the matching rule's host and path, or null), ``listed`` and ``verdict``.
    """
    for rule in rules:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.host
            or rule.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"a rule needs a verdict, a host, and a path that is empty or begins with a slash: {rule}"
            )
    table = PositionalTable(pages)
    urls_df = table.frame.withColumn("url", coalesce(table["url"], lit("")))
    entries_df = materialize(_build_lookup_entries(pages, rules, listed), "url-entries")

    join_keys = ["is_rule", "key"]
    key_hash = xxhash64("is_rule", "key")
    probes_df = urls_df.select("url", inline(_build_lookup_keys(col("url"), rules)))
    candidates_df = materialize(
        BlockedBloomFilter(entries_df, key_hash, max_blocks).possible_members(
            probes_df, key_hash
        ),
        "url-probes",
    )
    rule_priority = when(col("is_rule"), struct(length("key"), "verdict", "key"))
    matches_df = (
        salted_join(candidates_df, entries_df, join_keys, ["url"])
        .groupBy("url")
        .agg(
            F.max(rule_priority).alias("best"), bool_or(~col("is_rule")).alias("listed")
        )
    )

    joined_df = salted_join(urls_df, matches_df, ["url"], [table["page_id"]], "left")
    is_listed = coalesce("listed", lit(False))
    return table.restore(
        joined_df,
        host=url_host(col("url")),
        path=url_path(col("url")),
        rule=col("best.key"),
        listed=is_listed,
        verdict=coalesce("best.verdict", when(is_listed, BLOCK).otherwise(ALLOW)),
    )


def _build_lookup_entries(
    pages: DataFrame, rules: Sequence[UrlRule], listed: DataFrame | None
) -> DataFrame:
    rules_df = literal_frame(
        pages.sparkSession,
        map(UrlRule._asdict, rules),
        "verdict string, host string, path string",
    )
    key = concat(url_host(concat(lit("://"), "host")), "path")
    entries_df = rules_df.select(
        lit(True).alias("is_rule"), key.alias("key"), "verdict"
    )
    if listed is not None:
        entries_df = entries_df.union(
            listed.select(lit(False), canonical_url(col("url")), lit(BLOCK))
        )
    return entries_df.distinct().filter("key IS NOT NULL")


def _build_lookup_keys(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Build lookup keys: the canonical URL, plus the URL truncated to each rule's host label count and path length."""
    rule_lengths = sorted(
        {(rule.host.count(".") + 1, len(rule.path)) for rule in rules}
    )
    rule_keys = [
        concat(
            substring_index(url_host(url), ".", -n_labels),
            substring(url_path(url), 1, path_length),
        )
        for n_labels, path_length in rule_lengths
    ]
    keys = [(False, canonical_url(url)), *((True, rule_key) for rule_key in rule_keys)]
    return array(
        *(
            struct(lit(is_rule).alias("is_rule"), key.alias("key"))
            for is_rule, key in keys
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
