"""Blocking and allowing web addresses by rules that are looked up through their rarest word.

A rule is a pattern over ``host/path?query``, in the notation of browser filter lists:

* ``||`` at the start: the host itself or any subdomain of it
* ``*``: any characters; ``^``: one character that is no letter, digit, ``_``, ``-``, ``.`` or ``%``, or the end
* ``|`` at the end: the end of the address

Every word that a pattern spells out whole must stand in each address it fits.  A rule is filed under the one of
these words that the fewest addresses contain, so an address meets only the rules filed under its own words.
Rules without such a word are tried on every address.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import read_table

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
REST = r"(?s)^.*?://[^/?#]*(.*)$"
WORD = re.compile(rb"[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``name`` is what results show; a ``site`` rule outranks all patterns and takes the case of the path as it is."""

    name: str
    pattern: str
    allow: bool = False
    site: bool = False

    @classmethod
    def of_site(cls, place: str, allow: bool) -> UrlRule:
        """Rule for a host with its subdomains and the paths below one folder, e.g. ``example.net/en/``."""
        return cls(place, "||" + place, allow, True)

    def regex(self) -> re.Pattern[bytes]:
        body = self.pattern.removeprefix("||").removesuffix("|")
        parts = {"*": ".*", "^": r"(?:[^\w.%-]|$)"}
        text = "".join(parts.get(c, re.escape(c)) for c in body)
        start = r"\A(?:[^/?#]*\.)?" if self.pattern.startswith("||") else ""
        end = r"\Z" if self.pattern.endswith("|") else ""
        return re.compile((start + text + end).encode(), re.S if self.site else re.S | re.I)

    def words(self) -> set[str]:
        """Words that stand whole in every address the pattern fits."""
        closed = ("|" if self.pattern.startswith("||") else "*") + self.pattern.removeprefix("||").lower()
        closed += "" if closed.endswith("|") else "*"
        return set(re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", closed))

    def rank(self) -> tuple:
        """The greatest of the rules that fit decides: site rules, then exceptions, then the longest."""
        return self.site, self.allow and not self.site, len(self.name), self.name


#: Sites judged as a whole; of several that fit, the longest decides.
SITE_RULES = [UrlRule.of_site("net/", False), UrlRule.of_site("example.net/en/", True),
              UrlRule.of_site("example.com/de/", False), UrlRule.of_site("org/fr/", True)]

#: Parts of addresses whose pages hold no prose worth training on.
UNWANTED = [
    # Gambling, adult content, pharmacy spam and link farms
    "casino^", "casino-", "-casino", "^poker^", "^slots^", "free-bets", "^betting^", "^adult^", "adult-", "^porn^", "^xxx^", "^escorts^",
    "cheap-pills", "^viagra^", "^cialis^", "^pharmacy-online^", "spam-farm", "link-farm", "^payday-loans^", "replica-watches",
    # Advertising and tracking
    "ads-track", "||ads.", "||adserver.", "||doubleclick.", "^adclick^", "^banner^*^click^", "^popunder^", "^beacon^", "||track.", "||pixel.",
    # Accounts, carts and forms
    "/login^", "/signin^", "/signup^", "/register^", "/logout^", "/password-reset^", "/cart^", "/checkout^", "/basket^", "/wishlist^",
    # Machine-made views of other pages
    "/calendar/*/*/", "/search?", "/search/", "^sessionid=", "^phpsessid=", "^replytocom=", "^share=", "/print/", "/wp-admin/", "/cgi-bin/",
    # Files without text
    ".jpg|", ".jpeg|", ".png|", ".gif|", ".mp4|", ".zip|", ".exe|", ".css|", ".js|",
]
#: Pages about these subjects that the patterns above would catch.
WANTED = ["||wikipedia.org^", "/research/*casino", "/health/*adult-", "^adult-education^", "^adult-literacy^"]
PATTERN_RULES = [UrlRule(p, p) for p in UNWANTED] + [UrlRule(p, p, allow=True) for p in WANTED]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def word_counts(addresses: DataFrame, address: str, words: set[str]) -> dict[str, int]:
    """How many addresses hold each of the rules' ``words``, over the whole table."""
    found = F.array_distinct(F.regexp_extract_all(F.translate(address, UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0)))
    rows = addresses.select(F.explode(F.array_intersect(found, F.array(*map(F.lit, sorted(words))))).alias("word"))
    return {r["word"]: r["count"] for r in rows.groupBy("word").count().collect()}


def file_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str | None, list[UrlRule]]:
    """The rules by their rarest whole word; under None those without one."""
    filed: dict[str | None, list[UrlRule]] = {}
    for rule in rules:
        word = min(rule.words(), key=lambda w: (counts.get(w, 0), -len(w), w), default=None)
        filed.setdefault(word, []).append(rule)
    return filed


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the site rule that decided), ``pattern`` (else the pattern) and ``verdict``.

    The verdict is ``allow`` where no rule fits.  Null addresses and those without ``://`` have an empty host and
    path and fit no rule.  Earlier columns of these names are replaced; repeated rows are judged alike.
    """
    kept = pages.drop(*({"host", "path", "rule", "pattern", "verdict", "_address", "_judged"} - {url}))
    host = host_of(F.col(url))
    kept = kept.withColumn("_address", F.concat(host, F.coalesce(F.regexp_extract(url, REST, 1), F.lit(""))))
    words = set().union(*(rule.words() for rule in rules))
    filed = file_rules(rules, word_counts(kept, "_address", words) if words else {})

    @F.pandas_udf("rule string, pattern string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = {w and w.encode(): [(r.regex(), r) for r in rs] for w, rs in filed.items()}
        always = index.pop(None, [])

        def decide(address: str) -> tuple:
            raw = address.encode()
            tries = always + [entry for word in set(WORD.findall(raw.lower())) & index.keys() for entry in index[word]]
            fits = [rule for regex, rule in tries if regex.search(raw)] if raw else []
            best = max(fits, key=UrlRule.rank, default=None)
            if best is None:
                return None, None, "allow"
            return (best.name if best.site else None, None if best.site else best.name, "allow" if best.allow else "block")

        for batch in batches:
            yield pd.DataFrame([decide(a) for a in batch], columns=["rule", "pattern", "verdict"])

    judged = kept.withColumn("_judged", judge("_address"))
    return judged.select("*", host.alias("host"), path_of(F.col(url)).alias("path"), "_judged.*").drop("_address", "_judged")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its address, and the rule that says so."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + PATTERN_RULES).select("page_id", "host", "path", "rule", "verdict", "pattern")
