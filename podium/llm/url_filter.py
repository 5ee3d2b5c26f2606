"""URL filter: pattern rules found through their rarest literal token.

Testing every rule on every URL does not scale. Each rule is therefore indexed
under one token that a matching URL must contain, the one that the fewest URLs
have. The tokens of a URL fetch its candidate rules by an equi-join, and only
those run their regular expression. A rule without any such token is indexed
under the empty token, which every URL has.

Two kinds of rules exist. A site rule is a host and the start of a path
(``example.org/es/``); it also covers subdomains, and the longest one decides. A
pattern rule is a piece of a URL in which ``*`` stands for any text; patterns
decide only where no site rule fits. Everything runs as built-in DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import read_table

#: Site rules of the crawl: host and path start, with the verdict.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Parts of URLs of sites that sell or track, and of pages without prose: forms, baskets, feeds and session copies.
PATTERN_RULES = (
    ("ads-track.", "block"),
    ("adult-x.", "block"),
    ("casino-win.", "block"),
    ("cheap-pills.", "block"),
    ("free-bets.", "block"),
    ("spam-farm.", "block"),
    ("/wp-login.php", "block"),
    ("/wp-admin/", "block"),
    ("/cgi-bin/", "block"),
    ("/checkout/", "block"),
    ("/cart/", "block"),
    ("?replytocom=", "block"),
    ("&phpsessid=", "block"),
    ("/feed/*/rss", "block"),
)

_TOKEN = "[a-z0-9]+"
_WHOLE_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\.\[\]{}()+?^$|])", r"\\$1")


def rule_table(spark: SparkSession, sites: Iterable[tuple[str, str]], patterns: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Rules as a table of ``rule``, ``verdict`` and ``site`` (else a pattern)."""
    rows = [(rule, verdict, True) for rule, verdict in sites] + [(rule, verdict, False) for rule, verdict in patterns]
    return spark.createDataFrame(rows, "rule string, verdict string, site boolean")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty if the
    URL is null or has no ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, the site
    ``rule`` that decided (null if none fits), ``verdict`` (``allow`` or
    ``block``) and ``pattern``, the pattern rule that decided instead.

    The longest fitting rule of a kind decides; of equally long ones, the last
    in alphabetical order. Where no rule fits, or the URL is null or empty, the
    verdict is ``allow``. Without ``://``, only pattern rules can fit. Repeated rows are all returned. Other columns
    of ``pages`` are ignored."""
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    split = rows.select("page_id", "url", host.alias("host"), path.alias("path"))

    # What site rules and patterns look at: host and path, and the whole URL in lower case.
    urls = split.where("url != ''").select("url", F.concat("host", "path").alias("place")).distinct()
    tokens = urls.withColumn(
        "token",
        F.explode(F.array_union(F.array(F.lit("")), F.regexp_extract_all(F.lower("url"), F.lit(f"({_TOKEN})")))),
    )

    text = F.lower(F.when(F.col("site"), F.concat(F.lit("."), "rule")).otherwise(F.col("rule")))
    rule_tokens = rules.select(
        "rule",
        "verdict",
        "site",
        F.when(F.col("site"), F.concat(F.lit(r"^(?:[^/]*\.)?"), _escaped(F.col("rule"))))
        .otherwise(F.regexp_replace(_escaped(F.lower("rule")), r"\*", ".*"))
        .alias("regex"),
        F.explode(F.array_union(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(f"({_WHOLE_TOKEN})")))).alias("token"),
    )
    used = rule_tokens.select("token").distinct()
    url_counts = tokens.join(used, "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    # The empty token is never rarer than another one; a token that no URL has makes its rule idle.
    index = (
        rule_tokens.join(url_counts, "token", "left")
        .groupBy("rule", "verdict", "site", "regex")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), F.col("token") == "", F.col("token"))).alias("token"))
    )
    fits = F.when(F.col("site"), F.regexp_like("place", F.col("regex"))).otherwise(
        F.regexp_like(F.lower("url"), F.col("regex"))
    )
    longest = F.struct(F.length("rule"), F.col("rule"), F.col("verdict"))
    decided = (
        tokens.join(index, "token")
        .where(fits)
        .groupBy("url")
        .agg(
            F.max(F.when(F.col("site"), longest)).alias("by_site"),
            F.max(F.when(~F.col("site"), longest)).alias("by_pattern"),
        )
    )
    return split.join(decided, "url", "left").select(
        "page_id",
        "host",
        "path",
        F.col("by_site.rule").alias("rule"),
        F.coalesce("by_site.verdict", "by_pattern.verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("by_site").isNull(), F.col("by_pattern.rule")).alias("pattern"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page, by the crawl's rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, SITE_RULES, PATTERN_RULES))
