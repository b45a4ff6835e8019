"""Allow or block pages using URL rules, and block aliases of blocked URLs.

Redirects and canonical links identify two URLs as the same resource. Their connected components are computed with
joins. If a component contains a blocked URL, all its URLs are blocked unless a rule explicitly allows them. Only
built-in Spark functions are used, and the rules are a DataFrame, so rule lists scale to millions of hosts.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.llm.text import lower_ascii, null_to_empty
from rankfolio.llm.urls import url_key, extract_alias_links, parse_url, resolve_link
from rankfolio.operators.components import connected_components
from rankfolio.operators.skew import skew_join
from rankfolio.sources.scratch import frees_scratch, materialize

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` URLs on a host and its subdomains whose path starts with ``path``."""

    action: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``judge_urls`` expects."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<action: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _group_rules_by_domain(rules: DataFrame) -> DataFrame:
    """Collect the valid ``rules`` for each ``domain`` as structs that compare by precedence."""
    valid_rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    normalized = valid_rules.select(
        "action",
        lower_ascii("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
    )
    rule_name = F.concat("domain", "prefix")
    precedence = F.length(rule_name).alias("length"), (F.col("action") == ALLOW).alias(
        "allows"
    )
    rule = F.struct(*precedence, rule_name.alias("rule"), "action", "prefix")
    return materialize(
        normalized.groupBy("domain").agg(F.collect_set(rule).alias("rules")), "rules"
    )


def _with_best_rule(
    df: DataFrame, rules_by_domain: DataFrame, depths: Iterable[int]
) -> DataFrame:
    """Add the best matching ``rule`` and ``action`` per ``location``, looking up its host at each domain depth."""
    with_best = df.withColumn(
        "best", F.lit(None).cast(rules_by_domain.schema["rules"].dataType.elementType)
    )
    matching_rules = F.filter(
        "rules", lambda rule: F.startswith("location.path", rule["prefix"])
    )
    for depth in depths:
        with_domain = with_best.withColumn(
            "domain", F.substring_index("location.host", ".", -depth)
        )
        joined = skew_join(with_domain, rules_by_domain, ["domain"], "left")
        with_best = joined.select(
            *df.columns, F.greatest("best", F.array_max(matching_rules)).alias("best")
        )
    return with_best.select(*df.columns, "best.rule", "best.action")


def _find_blocked_aliases(links: DataFrame, with_rules: DataFrame) -> DataFrame:
    """Return each ``address`` in a component with blocked URLs, with the minimum blocked address as ``blocked_by``."""
    roots = connected_components(
        links.select(url_key(F.col("location")), url_key(F.col("target")))
    )
    members = roots.union(
        roots.select(F.col("root").alias("node"), "root").distinct()
    ).toDF("address", "root")
    blocked = (
        with_rules.filter(F.col("action") == BLOCK)
        .select(url_key(F.col("location")).alias("address"))
        .distinct()
    )
    blocked_members = members.join(blocked.hint("merge"), "address", "left_semi")
    blocked_components = blocked_members.groupBy("root").agg(
        F.min("address").alias("blocked_by")
    )
    return materialize(
        skew_join(members, blocked_components.hint("merge"), ["root"]).drop("root"),
        "aliases",
    )


@frees_scratch
def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page's ``url`` against a rules table with ``action``, ``host`` and ``path`` columns.

    Returns one row per input row, including duplicates: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``
    and ``blocked_by``. The longest matching rule takes precedence, and ``allow`` wins ties. A page with no matching
    rule is allowed unless links connect it to a blocked URL, crawled or not, which is then reported in ``blocked_by``.
    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null ``html`` has no links.
    Rules with no host or an unknown action are ignored, as are other page columns. URLs and pages are never truncated.
    Empty input produces no rows.

    Args:
        redirects: The crawler's HTTP redirects, as ``url`` and ``target``, in addition to the links in ``html``.
    """
    location = parse_url("url").alias("location")
    parsed = materialize(
        pages.select(
            "page_id", "url", location, extract_alias_links("html").alias("links")
        ),
        "pages",
    )
    raw_links = parsed.select("location", F.explode("links").alias("link"))
    if redirects is not None:
        raw_links = raw_links.union(redirects.select(location, "target"))
    links = materialize(
        raw_links.select(
            "location", resolve_link(F.col("location"), F.col("link")).alias("target")
        ),
        "links",
    )

    rules_by_domain = _group_rules_by_domain(rules)
    (depths,) = rules_by_domain.agg(
        F.collect_set(F.size(F.split("domain", r"\.")))
    ).first()
    linked_urls = links.select(
        F.explode(F.array("location", "target")).alias("location")
    )
    blocked_aliases = _find_blocked_aliases(
        links, _with_best_rule(linked_urls, rules_by_domain, depths)
    )
    with_rules = _with_best_rule(parsed, rules_by_domain, depths).withColumn(
        "address", url_key(F.col("location"))
    )
    joined = skew_join(with_rules, blocked_aliases.hint("merge"), ["address"], "left")
    verdict = F.coalesce(
        "action", F.when(F.col("blocked_by").isNull(), ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    blocked_by = F.when(F.col("rule").isNull(), F.col("blocked_by")).alias("blocked_by")
    return joined.select(
        "page_id", "url", "location.host", "location.path", "rule", verdict, blocked_by
    )
