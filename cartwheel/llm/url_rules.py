"""URL rules that reach every alias of a page.

A page answers under several addresses: redirects and canonical links connect
them. A block found for one address counts for all of them, unless an address
is explicitly allowed.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.graph import components, store

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = "(?is)<link\\b[^>]*\\brel\\s*=\\s*[\"']?canonical\\b[^>]*>"
REFRESH = "(?is)<meta\\b[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh\\b[^>]*>"
BASE = "(?is)<base\\b[^>]*\\bhref\\s*=[^>]*>"
TARGET = "(?is)(?:\\bhref\\s*=\\s*[\"']?|\\burl\\s*=\\s*[\"']?)([^\"'\\s>]+)"


def host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for null or where `://` is missing."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty for null or where `://` is missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def _identity(url: Column) -> Column:
    """One name for addresses that sites redirect to each other as a rule.

    Drops the scheme, a leading `www.`, the fragment, tracking parameters and a final slash.
    """
    query = F.regexp_extract(F.regexp_replace(url, "(?s)#.*", ""), "(?s)\\?(.*)$", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike("^(utm_|ref=)")), "&")
    return F.concat(
        F.regexp_replace(host(url), "^www\\.", ""),
        F.regexp_replace(path(url), "/+$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""),
    )


def full_address(url: str, base: str, target: str) -> str | None:
    """The address that a link in the page at `url` leads to; null where it cannot be read.

    `base` and `target` are as written in the html, with character references.
    """
    try:
        return urljoin(urljoin(url, unescape(base)), unescape(target))
    except ValueError:
        return None


def _resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        full = map(full_address, *(column.to_pylist() for column in batch.columns))
        yield pa.RecordBatch.from_arrays([batch["url"], pa.array(full, pa.string())], ["url", "full"])


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (`a`, `b`) between page identities, from canonical links and refresh redirects in the html.

    `host` and `path` are those of the target `b`, which need not be a page of the table.
    Targets may be relative to the page's address, or to the one that its `base` element gives.
    """
    tags = F.concat(
        F.regexp_extract_all("html", F.lit(CANONICAL), F.lit(0)), F.regexp_extract_all("html", F.lit(REFRESH), F.lit(0))
    )
    linking = pages.select("url", "html", tags.alias("tags")).where("size(tags) > 0 and url is not null")
    base = F.regexp_extract(F.regexp_extract("html", BASE, 0), TARGET, 1)
    found = linking.select("url", base.alias("base"), F.explode("tags").alias("tag"))
    full = F.col("full")
    return (
        found.select("url", "base", F.regexp_extract("tag", TARGET, 1).alias("target"))
        .where("target <> ''")
        .mapInArrow(_resolve, "url string, full string")
        .select(_identity(F.col("url")).alias("a"), _identity(full).alias("b"), host(full).alias("host"), path(full).alias("path"))
        .where("a <> '' and b <> ''")
    )


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct `host` and `path`.

    `rules` has `rule` (host, then path, like `example.com/de/`) and `action`.
    A rule fits its host and all subdomains where the path starts with the
    rule's path. Of equally long rules an allowing one wins. Addresses without
    a rule have no row.
    """
    parts = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, 1000), "."))
    split_rules = rules.select(
        F.substring_index("rule", "/", 1).alias("suffix"),
        F.expr("substring(rule, instr(rule, '/'))").alias("start"),
        F.struct(F.length("rule").alias("size"), (F.col("action") == "allow").alias("allowed"), "rule").alias("fit"),
    )
    return (
        addresses.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .join(split_rules, "suffix")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path")
        .agg(F.max("fit").alias("fit"))
        .select("host", "path", "fit.rule", F.when(F.col("fit.allowed"), "allow").otherwise("block").alias("action"))
    )


def judge_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Allow or block every row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `host`, `path`, `rule` (null if none fits) and
    `verdict`: the rule's action. Without a rule it is `block` if an alias of
    the page is blocked by a rule and none is allowed by one, else `allow`.
    Addresses that pages only link to are aliases, too.
    Null and malformed urls have an empty host and path, fit no rule and are
    allowed. Repeated rows are judged each; other columns are not read.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame(list(rules.items()), "rule string, action string")
    located = store(
        pages.select(
            "page_id",
            host(F.col("url")).alias("host"),
            path(F.col("url")).alias("path"),
            F.coalesce(_identity(F.col("url")), F.lit("")).alias("node"),
        )
    )
    links = store(alias_links(pages).distinct())
    targets = links.select("host", "path", F.col("b").alias("node")).distinct()
    fitting = store(matching_rules(located.select("host", "path").union(targets.select("host", "path")), listed))
    labels = components(links)

    def named(addresses: DataFrame) -> DataFrame:
        ruled = addresses.join(fitting, ["host", "path"], "left").join(labels, "node", "left")
        return ruled.withColumn("component", F.coalesce("component", "node"))

    judged = named(located)
    blocked = (
        judged.select("component", "action")
        .union(named(targets).select("component", "action"))
        .where("action is not null and component <> ''")
        .groupBy("component")
        .agg(F.max(F.col("action") == "allow").alias("allowed"))
        .where("not allowed")
        .select("component", F.lit("block").alias("by_alias"))
    )
    return judged.join(blocked, "component", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "by_alias", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the standing rules for all pages."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), RULES)
