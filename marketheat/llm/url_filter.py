"""Allow or block URLs by rule, falling back to host reputation when no rule matches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.llm.columns import temp_column_name
from marketheat.llm.host_graph import (
    extract_host_links,
    lower_ascii,
    propagate_trust,
    url_host,
    url_path,
)
from marketheat.runtime import broadcast_if_small, literal_table, collect_scalar


def create_rules_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Create a ``rule``/``verdict`` table from a mapping like ``{"example.com/ads/": "block"}``."""
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("a verdict is either 'allow' or 'block'")
    return literal_table(spark, list(rules.items()), "rule string, verdict string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    min_distrust: float = 0.1,
    damping: float = 0.85,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every page.

    A matching rule determines the verdict. Rules also seed the link graph: a host's initial trust
    and distrust are the fractions of its pages that they allow and block. A page with no matching
    rule is blocked if its host's final distrust exceeds its trust and is at least
    ``min_distrust``. Otherwise it is allowed, including on ties.

    ``links`` has ``source`` and ``target`` hosts. By default, links are extracted from ``html``,
    and null HTML has none. A null or malformed URL gets an empty host, which has no reputation and
    is allowed. All rows are kept, including duplicates, and empty input produces empty output.
    URLs and pages are not truncated. Other columns are preserved unless an output column has the
    same name.
    """
    pages_with_rules = apply_rules(pages, rules)
    seeds = pages_with_rules.groupBy("host").agg(
        (F.count_if(F.col("verdict") == "allow") / F.count("*")).alias("trust"),
        (F.count_if(F.col("verdict") == "block") / F.count("*")).alias("distrust"),
    )
    ranks = propagate_trust(
        extract_host_links(pages) if links is None else links, seeds, damping
    )
    reputation_col = temp_column_name("standing")
    trust = F.col("trust")
    distrust = F.col("distrust")
    fallback_verdict = F.when(
        (distrust > trust) & (distrust >= min_distrust), "block"
    ).otherwise("allow")
    host_reputations = ranks.select(
        "host", F.struct(trust, distrust).alias(reputation_col)
    )
    return (
        pages_with_rules.join(broadcast_if_small(host_reputations), "host", "left")
        .withColumn("trust", F.coalesce(F.col(reputation_col).trust, F.lit(0.0)))
        .withColumn("distrust", F.coalesce(F.col(reputation_col).distrust, F.lit(0.0)))
        .withColumn("verdict", F.coalesce("verdict", fallback_verdict))
        .drop(reputation_col)
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the URL's ``host`` and ``path``, and the best matching ``rule`` with its ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by longer host and then block over allow. If no
    rule matches, ``rule`` and ``verdict`` are null.
    """
    parsed_pages = pages.drop("host", "path").withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    rules_col = temp_column_name("rules")
    rules_by_host = _collect_rules_by_host(
        parsed_pages.select("host").distinct(), rules
    ).toDF("host", rules_col)
    matching_rules = F.filter(
        rules_col, lambda rule: F.col("path").startswith(rule.path)
    )
    return (
        parsed_pages.join(broadcast_if_small(rules_by_host), "host", "left")
        .withColumn(rules_col, F.array_max(matching_rules))
        .withColumns(
            {"rule": F.col(rules_col).rule, "verdict": F.col(rules_col).verdict}
        )
        .drop(rules_col)
    )


def _collect_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains as structs that sort by precedence."""
    rules = rules.select(
        lower_ascii(F.substring_index("rule", "/", 1)).alias("domain"),
        F.regexp_replace("rule", "^[^/]*", "").alias("path"),
        "rule",
        "verdict",
    ).dropna()
    max_domain_labels = (
        collect_scalar(rules.agg(F.max(F.size(F.split("domain", r"\."))))) or 1
    )
    domains = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_domain_labels + 1))
    )
    sortable_rule = F.struct(
        F.length("rule"), F.length("domain"), "verdict", "rule", "path"
    )
    return (
        hosts.select("host", F.explode(F.array_distinct(domains)).alias("domain"))
        .join(broadcast_if_small(rules), "domain")
        .groupBy("host")
        .agg(F.collect_set(sortable_rule))
    )
