"""Allow and block lists for URLs, looked up in a trie of host labels and path segments."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.session import table_path

ALLOW, BLOCK = "allow", "block"
#: The rules are sent to every executor; this many take some hundred megabytes at most.
MAX_RULES = 1_000_000
#: A key that no host label or path segment equals.
RULE = None

#: Sites and sections of the crawl that are kept or left out.
CRAWL_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def rule_trie(rules: dict[str, str]) -> dict:
    """Nested dictionaries over the host's labels from the last one on, then over path segments.

    A rule is written ``host/`` or ``host/path/``.  Its path ends with a slash, so it covers whole segments.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are sent to the executors")
    trie: dict = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not host or not slash or path and not path.endswith("/") or verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule is host/ or host/path/ with {ALLOW} or {BLOCK}: {rule!r}: {verdict!r}")
        node = trie
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        for segment in rule[len(host):].split("/")[:-1]:
            node = node.setdefault("/" + segment, {})
        node[RULE] = rule, verdict
    return trie


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path: the host follows the first ``://``, lower-cased in A-Z; both are empty without it."""
    _, found, rest = (url or "").partition("://")
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The fitting rule with the most host labels, and among those the one with the longest path."""
    node, hosts = trie, []
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        hosts.append(node)
    segments = path.split("/")[:-1]
    for node in reversed(hosts):
        best = None
        for segment in segments:
            node = node.get("/" + segment)
            if node is None:
                break
            best = node.get(RULE, best)
        if best:
            return best
    return None


def judge_url(url: Column, rules: dict[str, str], default: str = ALLOW) -> Column:
    """Struct of host, path, the longest fitting rule (null if none) and its verdict, else ``default``.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path.  A null URL, or one without ``://``, has an empty host and path
    and gets the default.
    """
    trie = rule_trie(rules)

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        rows = []
        for value in urls.to_pylist():
            host, path = split_url(value)
            rows.append((host, path, *(longest_rule(trie, host, path) or (None, default))))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns],
                                          ["host", "path", "rule", "verdict"])

    return judge(url)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return pages.select("page_id", judge_url(F.col("url"), CRAWL_RULES).alias("judged")).select("page_id", "judged.*")
