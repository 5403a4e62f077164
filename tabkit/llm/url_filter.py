"""Allow or block pages by rules on their host and path.

A rule such as ``example.org/es/`` covers its host, all subdomains, and every
path that begins like its own. Each URL yields the few keys that could be a rule
for it; a Bloom filter cascade tells exactly which of them are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.bloom_cascade import build_cascade
from tabkit.session import table

ALLOW, BLOCK = "allow", "block"
#: Rules for the crawled pages. A page that none covers is on no list, and so allowed.
PAGE_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could cover a URL, the longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    return F.reverse(F.array_sort(keys, lambda a, b: F.length(a) - F.length(b)))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict`` made from ``url``.

    ``rules`` maps host and path, joined, to allow or block. The longest rule
    that covers a URL decides; without one, ``rule`` is null and the page is
    allowed. A null URL, or one without ``://``, has an empty host and path,
    which no rule covers. Columns of ``pages`` with those four names are replaced.
    """
    lengths = sorted({len(r) - r.index("/") for r in rules})
    pages = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    keys = _rule_keys(F.col("host"), F.col("path"), lengths)
    universe = pages.select("host", "path").distinct().select(F.explode(keys))

    def listed(verdict: str) -> DataFrame:
        named = F.array(*(F.lit(r) for r, v in rules.items() if v == verdict)).cast("array<string>")
        return pages.sparkSession.range(1).select(F.explode(named))

    lists = {verdict: build_cascade(listed(verdict), universe) for verdict in (ALLOW, BLOCK)}
    rule = F.get(F.filter(keys, lambda k: lists[ALLOW].lists(k) | lists[BLOCK].lists(k)), F.lit(0))
    blocked = F.coalesce(lists[BLOCK].lists(F.col("rule")), F.lit(False)) & F.col("rule").isNotNull()
    return pages.withColumn("rule", rule).withColumn("verdict", F.when(blocked, BLOCK).otherwise(ALLOW))


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Judge the URL of every page by the page rules."""
    pages = table(spark, table_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
