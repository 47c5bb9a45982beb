"""URL allowlist and blocklist filtering that follows redirects and canonical links.

A blocked page can still be reached through its aliases. Redirects and canonical links are therefore
treated as graph edges, and a block propagates to the whole connected component, including through
URLs that were never fetched. A URL's own rule takes precedence, so a link from a blocked page
cannot block an explicitly allowed one. Only DataFrame functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.frames import ascii_lower
from tallylake.llm.urls import normalize_url, extract_host, extract_path, resolve_url
from tallylake.operators.components import connected_components
from tallylake.operators.skew import HotKeys
from tallylake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_MAX_BROADCAST_RULE_BYTES = 1 << 24
_RULE_OVERHEAD_BYTES = 64

_CANONICAL_TAG = r"""(?i)<link\b[^<>]*\brel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\b[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a small list of (verdict, host, path)."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def extract_url_aliases(pages_df: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each page's canonical link and meta refresh redirect."""
    html = F.col("html")
    candidates_df = pages_df.select("url", "html").filter(
        html.rlike(f"{_CANONICAL_TAG}|{_REFRESH_TAG}")
    )
    cleaned_df = candidates_df.withColumn(
        "html", F.regexp_replace(html, _INERT_MARKUP, "")
    )

    def extract_link(tag_pattern: str, attribute: str) -> Column:
        value_pattern = rf"""(?i)[\s;]{attribute}\s*=\s*["']?\s*([^"'\s>]+)"""
        link = F.regexp_extract(
            F.regexp_extract(html, tag_pattern, 0), value_pattern, 1
        )
        return F.replace(link, F.lit("&amp;"), F.lit("&"))

    links = F.array(
        extract_link(_CANONICAL_TAG, "href"), extract_link(_REFRESH_TAG, "url")
    )
    links_df = cleaned_df.select("url", F.explode(links).alias("link")).filter(
        "link != ''"
    )
    return links_df.select(
        "url", resolve_url(F.col("url"), F.col("link")).alias("target")
    )


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` per page.

    ``pages_df`` has ``page_id``, ``url`` and ``html``; ``rules_df`` has ``verdict``, ``host`` and
    ``path``; ``redirects_df`` has the ``url`` and ``target`` of HTTP redirects seen while crawling.
    A rule matches its host and all subdomains by path prefix. The longest match takes precedence,
    and ties resolve to allow. A page with no matching rule is allowed unless a rule blocks one of
    its aliases; ``blocked_alias`` is the first such alias in sort order.

    A URL that is null or lacks ``://`` gets an empty host and path, no rule and no alias. Null or
    empty HTML yields no aliases, and long HTML is not truncated. Rules with a missing host or an
    unknown verdict are ignored; a null rule path matches every path. Duplicate rows get the same
    result. Extra columns are ignored, and empty input returns no rows.
    """
    rule_index = _RuleIndex(rules_df)
    links_df = extract_url_aliases(pages_df)
    if redirects_df is not None:
        target = resolve_url(F.col("url"), F.col("target"))
        links_df = links_df.union(redirects_df.select("url", target))
    edge_cols = [
        normalize_url(F.col("url")).alias("a"),
        normalize_url(F.col("target")).alias("b"),
    ]
    components_df = materialize(
        connected_components(materialize(links_df).select(*edge_cols).dropna())
    )

    nodes_df = rule_index.judge(
        components_df.withColumn("url", F.concat(F.lit("://"), "node"))
    )
    blocked_alias = F.min(F.when(F.col("verdict") == BLOCK, F.col("node"))).alias(
        "blocked_alias"
    )
    blocked_components_df = materialize(
        nodes_df.groupBy("component")
        .agg(blocked_alias, F.count("*").alias("n"))
        .dropna()
    )
    blocked_nodes_df = HotKeys.from_sizes(blocked_components_df, "n", "component").join(
        components_df, blocked_components_df, spread_by="node"
    )

    node = F.coalesce(normalize_url(F.col("url")), F.lit(""))
    page_nodes_df = pages_df.select("page_id", "url", node.alias("node"))
    hot_nodes = HotKeys.of(page_nodes_df, "node")
    has_no_rule = F.col("rule").isNull()
    inherited_verdict = F.when(F.col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    return (
        hot_nodes.join(
            rule_index.judge(page_nodes_df),
            blocked_nodes_df,
            how="left",
            spread_by="page_id",
        )
        .withColumn("blocked_alias", F.when(has_no_rule, F.col("blocked_alias")))
        .withColumn("verdict", F.coalesce("verdict", inherited_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "blocked_alias")
    )


class _RuleIndex:
    """Matches URLs to rules using equi-joins on domain and path prefix.

    Each URL is looked up only at the prefix lengths used by a domain's rules. This avoids a
    Cartesian product for a domain with millions of rules and a large share of the pages.
    """

    def __init__(self, rules_df: DataFrame) -> None:
        valid_df = rules_df.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
        )
        domain = ascii_lower(F.col("host"))
        prefix = F.coalesce("path", F.lit(""))
        grouped = valid_df.groupBy(domain.alias("domain"), prefix.alias("prefix"))
        deduplicated_df = materialize(
            grouped.agg(F.max(F.col("verdict") == ALLOW).alias("allows"))
        )
        size_bytes, self._most_labels = deduplicated_df.agg(
            F.sum(F.octet_length(F.concat("domain", "prefix")) + _RULE_OVERHEAD_BYTES),
            F.max(_label_count(F.col("domain"))),
        ).first()
        self._is_small = (size_bytes or 0) <= _MAX_BROADCAST_RULE_BYTES
        self._rules = deduplicated_df
        self._lengths = deduplicated_df.select(
            "domain", F.length("prefix").alias("cut")
        ).distinct()
        if self._is_small:
            self._rules, self._lengths = F.broadcast(self._rules), F.broadcast(
                self._lengths
            )

    def judge(self, df: DataFrame) -> DataFrame:
        """Add ``host``, ``path``, and the best matching ``rule`` and ``verdict`` (null if none)."""
        url = F.col("url")
        # Include the row hash in the join key so a frequent host or path does not become a hot key.
        key_cols = {
            "host": extract_host(url),
            "path": extract_path(url),
            "row": F.xxhash64(*df.columns),
        }
        df = df.withColumns(key_cols)
        depth = F.least(_label_count(F.col("host")), F.lit(self._most_labels or 1))
        domains_df = df.select(
            *key_cols, F.explode(F.sequence(F.lit(1), depth)).alias("labels")
        )
        domains_df = domains_df.withColumn(
            "domain", F.expr("substring_index(host, '.', -labels)")
        )
        hot_domains = (
            HotKeys("domain", {})
            if self._is_small
            else HotKeys.of(domains_df, "domain")
        )
        prefix_lengths_df = hot_domains.join(domains_df, self._lengths, spread_by="row")
        prefixes_df = prefix_lengths_df.withColumn("prefix", F.left("path", "cut"))
        matches_df = hot_domains.join(
            prefixes_df, self._rules, ["prefix"], spread_by="row"
        )

        rule = F.concat("domain", "prefix")
        best_match = F.max(F.struct(F.length(rule), "allows", rule.alias("rule")))
        best_matches_df = matches_df.groupBy(*key_cols).agg(
            best_match["rule"].alias("rule"),
            F.when(best_match["allows"], ALLOW).otherwise(BLOCK).alias("verdict"),
        )
        return df.join(best_matches_df, list(key_cols), "left")


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))
