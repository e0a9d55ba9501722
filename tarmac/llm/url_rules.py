"""URL filtering by pattern rules that are fetched through their rarest literal token.

Rules are a table: a verdict and a regular expression over host and path, with
the literal tokens that any match must hold. A rule is filed under the one of
its tokens that the fewest URLs hold. A join on the URLs' own tokens then
fetches the few rules that could match, and only those run their expression,
so the cost of a URL does not grow with the number of rules.

The longest matching site rule decides; its host fits in any case, its path as
written. Without one, any matching block pattern blocks, and everything else is
allowed. A null URL, or one without ``://``, has an empty host and path. Rows
with equal URLs are judged once and alike. A rule without a token is tried on
every URL, and without rules every URL is allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import lower_ascii

# Tokens are runs of letters, digits and any character beyond ASCII, after A-Z became a-z.
BETWEEN_TOKENS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULES = "name string, verdict string, tokens array<string>, pattern string, is_site boolean"

# Site rules: verdict, then host and path start.
SITE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]

# Block patterns for hosts: the literal tokens that every match holds, then the expression.
HOST_PATTERNS = [
    (("spam",), r"\bspam\b"),
    (("pills",), r"\b(?:cheap|buy|online|discount)-pills\b"),
    (("cheap", "meds"), r"\bcheap-meds\b"),
    (("casino",), r"\bcasino\b"),
    (("poker",), r"\b(?:free|online)-poker\b"),
    (("payday", "loans"), r"\bpayday-loans\b"),
    (("porn",), r"\bporn\b"),
    (("xxx",), r"\bxxx\b"),
    (("warez",), r"\bwarez\b"),
    (("torrent",), r"\btorrent\b"),
    (("replica", "watches"), r"\breplica-watches\b"),
    (("link", "farm"), r"\blink-farm\b"),
]


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path, joined; ``tokens`` stand in every URL that it matches."""

    name: str
    verdict: str
    tokens: tuple[str, ...]
    pattern: str
    is_site: bool


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and all paths that start as given.

    The path's last token may go on in the URL, so only the host's tokens are certain.
    """
    host = site.partition("/")[0]
    tokens = tuple(filter(None, re.split(BETWEEN_TOKENS, lower(host))))
    return Rule(site, verdict, tokens, rf"^(?:[^/]*\.)?{re.escape(site)}", True)


def default_rules() -> list[Rule]:
    sites = [site_rule(verdict, site) for verdict, site in SITE_RULES]
    return sites + [Rule(pattern, "block", tokens, rf"^[^/]*{pattern}", False) for tokens, pattern in HOST_PATTERNS]


def lower(text: str) -> str:
    """A to Z in lower case, all else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def rule_table(spark: SparkSession, rules: Iterable[Rule] | None = None) -> DataFrame:
    """Rules as a table; the default ones when none are given."""
    return spark.createDataFrame([astuple(rule) for rule in (default_rules() if rules is None else rules)], RULES)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path without query and fragment; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def tokens_of(site: Column | str) -> Column:
    """The distinct tokens of a host and path, and the empty one, which every URL has."""
    return F.array_distinct(F.concat(F.split(lower_ascii(site), BETWEEN_TOKENS), F.array(F.lit(""))))


def filed_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules with the ``token`` that each is filed under: the one that comes least often in ``tokens``."""
    options = rules.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    counts = tokens.join(options.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)), "token")
    keys = ["name", "verdict", "pattern", "is_site"]
    return options.join(counts, "token", "left").groupBy(*keys).agg(F.min_by("token", rarity).alias("token"))


@lru_cache(maxsize=100_000)
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.DOTALL)


def _found(site: Column | str, pattern: Column | str) -> Column:
    """Whether each row's own expression matches its host and path."""

    def search(sites: pd.Series, patterns: pd.Series) -> pd.Series:
        return pd.Series([_compiled(p).search(s) is not None for s, p in zip(sites, patterns, strict=True)], dtype=bool)

    return F.pandas_udf(search, "boolean")(site, pattern)


def judged_urls(urls: DataFrame, rules: DataFrame, column: str = "url") -> DataFrame:
    """Each row of ``urls`` as struct ``row``, with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` of its URL."""
    host, path = host_and_path(F.col(column))
    rows = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("site", F.concat("host", "path"))
    tokens = rows.select("site").distinct().select("site", F.explode(tokens_of("site")).alias("token"))
    fits = tokens.join(filed_rules(tokens, rules), "token").filter(_found("site", "pattern"))
    longest = F.max(F.when(F.col("is_site"), F.struct(F.length("name").alias("length"), "name", "verdict")))
    first = F.min(F.when(~F.col("is_site"), F.col("name")))
    decided = fits.groupBy("site").agg(longest.alias("best"), first.alias("pattern"))
    otherwise = F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")
    verdict = F.coalesce("best.verdict", otherwise).alias("verdict")
    return rows.join(decided, "site", "left").select("row", "host", "path", F.col("best.name").alias("rule"), "pattern", verdict)
