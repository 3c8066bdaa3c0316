"""URL allow/block rules that propagate to a blocked page's aliases, using only DataFrame operations.

Redirects and canonical links indicate that two URLs are the same page. Each connected component of the link graph is a
set of aliases, and a block on any alias propagates to all that have no matching rule of their own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from tripstats.functions import ColumnOrName, as_column
from tripstats.llm.components import connected_components
from tripstats.llm.frames import restore_input_columns, alias_input_columns
from tripstats.operators.columns import with_column_evaluated_once
from tripstats.operators.joins import join_lookup
from tripstats.storage.workspace import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HTML_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
_CANONICAL_LINK_PATTERN = r"""<(?i)link\s(?=[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*?(?<=\s)href\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH_PATTERN = r"""<(?i)meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""
# Tracking query parameters, which identify the traffic source and don't affect page content.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to any ``/``, ``?`` or ``#``, or empty."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the query and fragment; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract the canonical link and meta refresh from each page's ``html`` as ``url`` and absolute ``target``."""
    pages = with_column_evaluated_once(
        pages.select("url", "html"),
        "html",
        regexp_replace("html", _HTML_COMMENT_PATTERN, ""),
    )
    targets = array(
        *(
            regexp_extract("html", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    links = pages.select("url", explode_outer(targets).alias("target")).filter(
        col("target") != ""
    )
    target = replace("target", lit("&amp;"), lit("&"))
    return links.select("url", _resolve_url(col("url"), target).alias("target"))


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule``, a ``verdict`` and ``blocked_by``.

    ``pages`` has ``page_id`` and ``url``, and ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest match wins, and allow wins ties. A null
    path matches all paths, and rules with no host or an unknown verdict are ignored. ``links`` has two URL columns,
    from ``extract_alias_links`` or a crawler log.

    A directly matching rule takes precedence, so an explicit allow is never overridden. A URL without one is blocked if
    a rule blocks any of its aliases, even one absent from ``pages``; ``blocked_by`` is the lexicographically smallest
    such URL. URLs that differ only in scheme, default port, trailing slash, fragment or tracking parameters are
    treated as aliases even without a link.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows each get a verdict.
    """
    links = links.toDF("url", "target")
    with Scratch() as scratch:
        links = materialize(links.filter(col("url") != col("target")))
        urls = pages.select("url").union(links.select(explode(array("url", "target"))))
        verdicts = materialize(
            _match_rules(urls, rules).withColumn("page", _normalise_url("url"))
        )
        aliases = connected_components(
            links.select(_normalise_url("url"), _normalise_url("target"))
        )
        verdicts = join_lookup(verdicts, aliases, {"page": "node"}, spread_by=["url"])
        verdicts = materialize(
            verdicts.withColumn("root", coalesce("root", "page")).drop("page")
        )
        blocked = (
            verdicts.filter(col("verdict") == BLOCK)
            .groupBy("root")
            .agg(F.min("url").alias("blocked_by"))
        )
        unmatched = verdicts.filter("rule IS NULL")
        inherited = join_lookup(
            unmatched,
            blocked,
            ["root"],
            "inner",
            spread_by=["url"],
            may_broadcast=False,
        )
        resolved = verdicts.filter("rule IS NOT NULL").unionByName(
            inherited.fillna({"verdict": BLOCK}), True
        )
        resolved = scratch.keep(resolved.select("url", "rule", "verdict", "blocked_by"))
    df = alias_input_columns(pages, url="url", page_id="page_id")
    df = join_lookup(df, resolved, ["url"], spread_by=["page_id"], may_broadcast=False)
    verdict = coalesce("verdict", lit(ALLOW))
    return restore_input_columns(
        df,
        pages,
        host=url_host("url"),
        path=url_path("url"),
        rule="rule",
        verdict=verdict,
        blocked_by="blocked_by",
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return coalesce(regexp_extract(as_column(url), _URL_PARTS_PATTERN, group), lit(""))


def _lower_ascii(text: ColumnOrName) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _normalise_url(url_col: str) -> Column:
    """Strip the scheme, default port, trailing slash, fragment and tracking parameters; null if there is no host."""
    host = regexp_replace(url_host(url_col), r":(?:80|443)\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url_col, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return when(
        host != "", concat(host, regexp_replace(url_path(url_col), r"/\z", ""), query)
    )


def _resolve_url(base: Column, target: Column) -> Column:
    scheme, origin = regexp_extract(base, r"^([^/]*:)//", 1), regexp_extract(
        base, r"^[^/]*://[^/?#]*", 0
    )
    path, query_and_fragment = (
        regexp_extract(target, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    merged_path = concat(
        regexp_extract(url_path(base), r"(?s)^(.*)/", 1), lit("/"), path
    )
    path = (
        when(path == "", url_path(base))
        .when(path.startswith("/"), path)
        .otherwise(merged_path)
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    path = array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), resolve_segment), "/"
    )
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(scheme, target))
        .otherwise(concat(origin, path, query_and_fragment))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its best matching ``rule`` and ``verdict``, or nulls. Joins on host suffix."""
    rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    rules = rules.select(
        _lower_ascii("host").alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rules = materialize(rules.distinct())
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    parsed = with_column_evaluated_once(
        urls.dropna().withColumn("path", url_path("url")), "host", url_host("url")
    )
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    joined = join_lookup(
        parsed.withColumn("suffix", explode_outer(suffixes)),
        rules,
        ["suffix"],
        spread_by=["url"],
    )
    rule = concat("suffix", "prefix")
    candidate = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = joined.groupBy("url").agg(
        F.max(when(startswith("path", "prefix"), candidate)).alias("best")
    )
    return best_matches.select("url", "best.rule", "best.verdict")
