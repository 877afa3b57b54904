"""Web address rules that also reach a page's aliases: the addresses it redirects to or names as canonical."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components

#: Host, path and verdict of each rule.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """From the first :// up to the path, query or fragment, in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """Host, path and query, which name a page whatever the scheme and fragment; null if there is no host."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))
    return F.when(host(url) != "", F.concat(host(url), path(url), query))


def resolve(target: Column, page: Column) -> Column:
    """The absolute address of a link's target on a page; null for empty ones, places in the page and schemes without a host."""
    scheme = F.regexp_extract(page, r"\A([^:/?#]+)://", 1)
    origin = F.concat(scheme, F.lit("://"), host(page))
    page_path = F.when(path(page) == "", "/").otherwise(path(page))
    own_path, rest = (F.regexp_extract(target, r"(?s)\A([^?#]*)(.*)", k) for k in (1, 2))
    full = F.when(target.startswith("/"), own_path).otherwise(F.concat(F.regexp_extract(page_path, r"(?s)\A.*/", 0), own_path))
    steps = F.split(F.regexp_replace(full, r"(/\.\.?)\z", "$1/"), "/")
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return (
        F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"\A([A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), None)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("?"), F.concat(origin, page_path, target))
        .otherwise(F.concat(origin, F.lit("/"), F.array_join(walked, "/"), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of the canonical links and immediate redirects in the html column of `pages`.

    Relative targets start from the page's address, or from its base tag if it has one.
    """
    attribute = lambda tag, name: F.regexp_extract(tag, rf"(?is)\b{name}\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
    base = F.regexp_extract("html", r"(?is)<base\b[^>]*>", 0)
    canonical = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(attribute(canonical, "href"), attribute(refresh, "url"))
    return (
        pages.select("url", attribute(base, "href").alias("base"), F.explode(targets).alias("target"))
        .where("target <> ''")
        .withColumn("base", F.coalesce(resolve(F.col("base"), F.col("url")), "url"))
        .select("url", resolve(F.col("target"), F.col("base")).alias("target"))
        .where("target is not null")
    )


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each address (address, host, path): (address, rule, verdict).

    A rule fits its host and all subdomains where the path starts with the rule's. Of equally long
    rules, one that allows wins. Addresses that no rule fits are left out.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = addresses.withColumn("domain", F.explode(domains)).join(
        rules.select(F.col("host").alias("domain"), F.col("path").alias("rule_path"), "verdict"), "domain"
    ).where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("domain", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule")))
    return fits.groupBy("address").agg(best.alias("best")).select(
        "address", "best.rule", F.when(F.col("best.allows"), "allow").otherwise("block").alias("verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Verdict of the address rules on each page, also through its aliases.

    `pages` has url and html, `rules` host, path and verdict (allow or block), `redirects` (url, target) what a
    crawl saw beside the links in the pages. Pages linked by redirects and canonical links, over any
    number of steps, are aliases.

    A page's own rule decides. Without one it is blocked if an alias is blocked by a rule and none is
    explicitly allowed; otherwise it is allowed. Null urls and those without :// have an empty host and path.

    Adds host, path, rule (null if none fits) and verdict to `pages`, replacing columns of these names.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    named = lambda url: [address(url).alias("address"), host(url).alias("host"), path(url).alias("path")]
    links = links.where(address(F.col("url")) != address(F.col("target"))).distinct().checkpoint()
    url, target = F.col("url"), F.col("target")
    addresses = pages.select(*named(url)).union(links.select(*named(target))).where("address is not null").distinct()
    ruled = match_rules(addresses, rules).checkpoint()
    aliases = connected_components(links.select(address(url).alias("a"), address(target).alias("b")))
    inherited = (
        aliases.join(ruled, aliases["node"] == ruled["address"])
        .groupBy("component").agg(F.min("verdict").alias("least"), F.max("verdict").alias("most"))
        .where("least = 'block' and most = 'block'")
        .join(aliases, "component")
        .select(F.col("node").alias("address"), F.lit("block").alias("inherited"))
    )
    known = ruled.join(inherited, "address", "full").select(
        F.col("address").alias("__address"), "rule", F.coalesce("verdict", "inherited").alias("verdict")).checkpoint()
    return (
        pages.drop("host", "path", "rule", "verdict")
        .withColumns({"__at": address(url), "host": host(url), "path": path(url)})
        .join(known, F.col("__at") == F.col("__address"), "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
        .drop("__at", "__address")
    )


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_pages(pages, rules).select("page_id", "host", "path", "rule", "verdict")
