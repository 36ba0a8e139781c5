"""Rule-based URL filtering that propagates blocks to a page's aliases."""

from __future__ import annotations

import html
from functools import partial
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from linklore.graph.contraction import connected_components
from linklore.llm.rows import unwrap_rows, wrap_rows
from linklore.operators.joins import lookup
from linklore.plans.materialize import materialize, materialize_step

# Also match comments and scripts so that tags inside them are skipped.
LINK_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
CANONICAL_TAG_PATTERN = r"""(?is)^link.*\srel\s*=\s*["']?\s*canonical\b"""
CANONICAL_TARGET_PATTERN = r"""(?is)\shref\s*=\s*("[^"]*"|'[^']*'|\S+)"""
REFRESH_TAG_PATTERN = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
REFRESH_TARGET_PATTERN = r"""(?is)[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
# URL parts that sites commonly ignore or strip through implicit redirects.
MIRROR_PREFIX_PATTERN = r"^(?:www|m)\.(?=[^/?]*\.)"
DEFAULT_PAGE_PATTERN = r"/(?:index\.(?:html?|php))?\z"
TRACKING_PARAMETER = r"^(?:utm_\w+|gclid|fbclid)=|^\z"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def declared_aliases(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for each canonical link and meta refresh redirect in the pages' ``html``."""

    def extract_target(tag: Column) -> Column:
        canonical = btrim(regexp_extract(tag, CANONICAL_TARGET_PATTERN, 1), lit("\"' "))
        return when(tag.rlike(CANONICAL_TAG_PATTERN), canonical).when(
            tag.rlike(REFRESH_TAG_PATTERN),
            regexp_extract(tag, REFRESH_TARGET_PATTERN, 1),
        )

    def resolve_targets(urls: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve, urls.to_pylist(), targets.to_pylist()), pa.string()
        )

    targets = transform(
        regexp_extract_all("html", lit(LINK_TAGS_PATTERN)), extract_target
    )
    raw_aliases = pages.select(
        "url", explode(F.filter(targets, lambda target: target != "")).alias("target")
    )
    return raw_aliases.withColumn(
        "target", arrow_udf(resolve_targets, "string")("url", "target")
    )


def _resolve(url: str | None, target: str) -> str | None:
    try:
        return urljoin(url or "", html.unescape(target))
    except ValueError:
        return None


def filter_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_via``.

    ``rules`` has rows ``(verdict, host, path)``, where the verdict is ``allow`` or ``block``. A rule matches
    URLs on its host or any subdomain by path prefix. The longest rule takes precedence, with ties broken
    by longer host, then ``allow``. Rules with any other verdict or a null host are ignored.

    ``aliases`` has rows ``(url, target)``, from redirects and ``declared_aliases``. These and common
    implicit redirects (``www.``, ``m.``, index pages, tracking parameters) group addresses into connected
    components, ignoring scheme and fragment. A URL that matches a rule keeps that rule's verdict. An
    unmatched URL is blocked if a rule blocks an address in its group and no rule allows any of them;
    ``blocked_via`` is then the lexicographically smallest blocked address. All other URLs are allowed,
    including null and malformed ones, which have no group. Duplicate rows each receive a verdict.
    """
    verdicts = materialize_step(
        pages.sparkSession, partial(_verdicts_by_address, pages, rules, aliases)
    )
    url = col("row.url")
    with_verdicts = lookup(
        wrap_rows(pages, node=_address(col("url"))),
        verdicts,
        "node",
        "left",
        row_count="n_pages",
    )
    return unwrap_rows(
        with_verdicts,
        host=url_host(url),
        path=url_path(url),
        rule=col("rule"),
        verdict=coalesce("verdict", lit("allow")),
        alias_group=col("alias_group"),
        blocked_via=col("blocked_via"),
    )


def _address(url: Column) -> Column:
    """Return the URL's host, path and query string, or null if it has no host."""
    host = nullif(url_host(url), lit(""))
    return concat(host, regexp_extract(url, "://[^/?#]*([^#]*)", 1))


def _normalize_address(address: Column) -> Column:
    """Strip mirror prefixes, index pages, trailing slashes and tracking parameters from ``address``."""
    base = regexp_replace(
        substring_index(address, "?", 1),
        f"{MIRROR_PREFIX_PATTERN}|{DEFAULT_PAGE_PATTERN}",
        "",
    )
    parameters = split(regexp_extract(address, r"(?s)\?(.*)", 1), "&")
    query = array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(TRACKING_PARAMETER)),
        "&",
    )
    return concat_ws("?", base, nullif(query, lit("")))


def _verdicts_by_address(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one verdict row per distinct page address, including null, with a count for hot key detection."""
    node = col("node")
    source = _address(col("url"))
    target = _address(col("target"))
    page_counts = materialize(
        pages.groupBy(source.alias("node")).agg(count("*").alias("n_pages"))
    ).df
    alias_edges = materialize(aliases.select("url", "target")).df.select(source, target)
    edges = (
        alias_edges.union(page_counts.select(node, _normalize_address(node)))
        .toDF("src", "dst")
        .filter("src != dst")
    )
    nodes = materialize(
        page_counts.join(connected_components(edges).df, "node", "full")
    ).df
    with_rules = nodes.join(_best_matching_rules(nodes, rules), "node", "left")
    labelled_nodes = materialize(
        with_rules.withColumn("label", coalesce("label", node))
    )
    groups = labelled_nodes.df.groupBy("label").agg(
        count("*").alias("n_nodes"),
        F.min(node).alias("alias_group"),
        expr(
            "if(bool_or(verdict = 'allow'), NULL, min(node) FILTER (WHERE verdict = 'block')) AS blocked"
        ),
    )
    blocked_via = when(col("rule").isNull(), col("blocked"))
    verdict = coalesce("verdict", when(blocked_via.isNotNull(), "block"))
    return (
        lookup(
            labelled_nodes,
            groups,
            "label",
            "left",
            row_count="n_nodes",
            summary_of=labelled_nodes,
        )
        .filter("n_pages > 0")
        .withColumns({"verdict": verdict, "blocked_via": blocked_via})
        .select("node", "n_pages", "rule", "verdict", "alias_group", "blocked_via")
    )


def _best_matching_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``(node, rule, verdict)`` per node, joining on host suffix to scale to any number of rules."""
    valid_rules = rules.filter(
        col("verdict").isin("allow", "block") & col("host").isNotNull()
    ).select(
        url_host(concat(lit("://"), "host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rule_table = materialize(valid_rules, depth=F.max(size(split("suffix", r"\."))))
    url = concat(lit("://"), "node")
    depths = range(1, (rule_table.metrics["depth"] or 1) + 1)
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -depth) for depth in depths))
    )
    parsed_nodes = nodes.select(
        "node", url_host(url).alias("host"), url_path(url).alias("path")
    )
    rule = concat("suffix", "prefix").alias("rule")
    precedence = struct(
        length(rule), length("suffix"), col("verdict") == "allow", rule, "verdict"
    )
    return (
        lookup(
            parsed_nodes.select("node", "path", explode(suffixes).alias("suffix")),
            rule_table,
            "suffix",
        )
        .filter(col("path").startswith(col("prefix")))
        .groupBy("node")
        .agg(F.max(precedence).alias("winner"))
        .select("node", "winner.rule", "winner.verdict")
    )
