"""Filter web pages using a small set of host and path rules and a large URL blocklist.

Most pages are not on the blocklist, and a Bloom filter rules them out on the map side. Only
candidate matches are shuffled, into an exact hash join that eliminates false positives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    struct,
    when,
)

from fleetfit.llm.bloom import BlockedBloomFilter
from fleetfit.llm.urls import canonical_url, extract_host, extract_path
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize

ALLOW = "allow"
BLOCK = "block"


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Classify each page's ``url`` by the longest matching rule, falling back to the blocklist.

    Returns one row per input row, including duplicates, with the input nested in a ``page`` struct
    to avoid column name collisions, plus ``host``, ``path``, ``rule``, ``verdict``,
    ``canonical_url`` and ``listed``. If no rule matches, a page is blocked if and only if its
    canonical URL equals that of a ``url`` in ``blocklist_df``. ``bits_per_url`` sizes the Bloom
    filter and affects only how many pages are shuffled.

    Ties between rules of equal length go to the first. A URL that is null or lacks ``://`` has an
    empty host and path and matches no rule. A URL without any host never matches the blocklist.
    URLs may be of any length, and either DataFrame may be empty.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"a rule needs a host, and the verdict {ALLOW!r} or {BLOCK!r}")
    url = col("url").cast("string")
    canonical = canonical_url(url).alias("canonical_url")
    blocked_urls_df = materialize(blocklist_df.select(canonical).distinct())
    bloom = BlockedBloomFilter.of(blocked_urls_df, "canonical_url", bits_per_url)

    url_parts = extract_host(url).alias("host"), extract_path(url).alias("path")
    # The generator blocks predicate pushdown, so the expensive expression is not inlined in filters.
    canonical_with_barrier = explode_outer(array(canonical)).alias("canonical_url")
    df = pages_df.select(struct("*").alias("page"), *url_parts, canonical_with_barrier)
    df = bloom.probe(df, "canonical_url", "possible")
    lookup_df = blocked_urls_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined_df = skew_join(df.where("possible"), lookup_df, ["canonical_url"])
    df = joined_df.unionByName(df.where("NOT possible"), allowMissingColumns=True)

    df = df.withColumns(
        {"rule": _match_longest_rule(rules), "listed": col("listed").isNotNull()}
    )
    verdict_expr = (
        f"coalesce(rule.verdict, IF(listed, '{BLOCK}', '{ALLOW}')) AS verdict"
    )
    return df.selectExpr(
        "page",
        "host",
        "path",
        "rule.name AS rule",
        verdict_expr,
        "canonical_url",
        "listed",
    )


def drop_blocked_pages(
    pages_df: DataFrame, blocklist_df: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    return (
        classify_urls(pages_df, blocklist_df, rules)
        .where(col("verdict") == ALLOW)
        .select("page.*")
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching host and path, or null."""
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
