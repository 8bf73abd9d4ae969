"""Allow and block rules for web addresses, found through their rarest literal token."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A pattern over ``host + path`` and literal tokens that every match contains."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    #: The address rule as written, such as ``example.net/en/``; None for a general pattern.
    address: str | None = None


def tokens_of(text: str) -> list[str]:
    return [t for t in re.split(r"[^a-z0-9]+", text.lower()) if t]


def address_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host, its subdomains and the paths that start with ``path``."""
    host = host.lower()
    whole = path[: max((m.end() for m in re.finditer(r"[^A-Za-z0-9]", path)), default=0)]
    pattern = r"^(?:[^/]*\.)?" + re.escape(host + path)
    return Rule(verdict, pattern, tuple(tokens_of(f"{host}/{whole}")), host + path)


#: Words in a host or path that mark advertising farms, gambling and adult sites.
UNWANTED_WORDS = ("ads", "spam", "casino", "poker", "viagra", "porn", "xxx", "escort")
UNWANTED = tuple(
    Rule(BLOCK, rf"(?i)(?:^|[^a-z0-9]){word}(?:[^a-z0-9]|$)", (word,)) for word in UNWANTED_WORDS
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(found, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", otherwise: str = ALLOW
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to pages, replacing such columns.

    The longest matching address rule decides and is named in ``rule``. Without one, ``rule`` is
    null and a matching general pattern decides (block before allow), else ``otherwise``. A url
    that is null or has no ``://`` has an empty host and path and gets ``otherwise``.

    Each rule is indexed by the one of its tokens that is rarest among the addresses. The tokens
    of an address fetch its candidate rules, and only those run their regular expression. Equal
    urls are judged once.
    """
    spark = pages.sparkSession
    own = spark.createDataFrame(
        [(i, r.verdict, r.pattern, r.address, list(r.tokens)) for i, r in enumerate(rules)],
        "rule_id int, verdict string, pattern string, rule string, tokens array<string>",
    )
    source = F.col(url)
    urls = pages.select(source.alias("url")).where(source.contains("://")).distinct()
    address = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    words = F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))
    by_token = urls.select("url", address.alias("address"), F.explode(words).alias("token"))

    literals = own.select("rule_id", F.explode("tokens").alias("token"))
    seen = by_token.join(literals.select("token").distinct(), "token").groupBy("token").count()
    index = (
        literals.join(seen, "token", "left")
        .groupBy("rule_id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
        .join(own.drop("tokens"), "rule_id")
    )
    strength = F.struct(
        F.coalesce(F.length("rule"), F.lit(0)).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "rule",
        "verdict",
    )
    decided = (
        by_token.join(index, "token")
        .where(F.regexp_like("address", F.col("pattern")))
        .groupBy(F.col("url").alias("judged_url"))
        .agg(F.max(strength).alias("decision"))
    )
    added = ("host", "path", "rule", "verdict")
    kept = [pages[c] for c in pages.columns if c not in added]
    return pages.join(decided, source == F.col("judged_url"), "left").select(
        *kept,
        host_of(source).alias("host"),
        path_of(source).alias("path"),
        F.col("decision.rule").alias("rule"),
        F.coalesce("decision.verdict", F.lit(otherwise)).alias("verdict"),
    )
