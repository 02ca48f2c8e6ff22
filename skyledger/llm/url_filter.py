"""URL rules that also hold for a page's other addresses.

Rules name a host (with its subdomains) and the start of a path; the longest fitting rule
decides. Pages without a rule inherit the decision of their aliases: addresses tied together by
redirects and canonical links form connected components. If a rule allows any address of a
component, the component is allowed; otherwise one blocked address blocks it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tables import corpus_table
from skyledger.operators.graph import connected_components
from skyledger.session import scratch_root


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    tests = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule:string,verdict:string>")


def standard_address(host: Column, path: Column, rest: Column) -> Column:
    """Where sites usually redirect to: no ``www.`` or ``m.``, no final slash or ``.html``."""
    plain = F.regexp_replace(path, r"(/index)?(\.html?)?/*$", "")
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), plain, rest)


def _address(url: Column) -> Column:
    """An absolute URL without scheme and fragment; null for anything else."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), url_path(url), query))


def resolved(target: Column, url: Column) -> Column:
    """A link's target as an absolute URL, seen from the page at ``url``."""
    part = lambda text, pattern: F.regexp_extract(text, "(?s)" + pattern, 1)
    target = F.trim(target)
    path = part(target, r"^([^?#]*)")
    scheme, site = part(url, r"^(.*?:)//"), part(url, r"^(.*?://[^/?#]*)")
    folder = F.concat(F.lit("/"), part(url_path(url), r"^/(.*/)"))
    own = F.when(url_path(url) == "", F.lit("/")).otherwise(url_path(url))
    joined = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    # Steps of "." and ".." are taken from left to right, as browsers do.
    steps = F.split(F.substr(joined, F.lit(2)), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.array_append(done, step)))
    final = F.when(F.element_at(steps, -1).isin(".", "..") & (F.size(taken) > 0), "/").otherwise("")
    plain = F.concat(F.lit("/"), F.array_join(taken, "/"), final)
    query = part(target, r"^[^?#]*(\?[^#]*)")
    own_query = F.when(query == "", part(url, r"^[^?#]*(\?[^#]*)")).otherwise(query)
    return (F.when(target == "", F.lit(None)).when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
            .when(url_host(url) == "", F.lit(None))
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(path == "", F.concat(site, own, own_query))
            .otherwise(F.concat(site, plain, query)))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(address, target): usual redirects, and canonical links and refreshes in the HTML."""
    url, html = F.col(url_col), F.col(html_col).cast("string")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    tags = [r'(?is)<link\b(?=[^>]*\brel\s*=\s*["\']?canonical\b)[^>]*\bhref\s*=\s*["\']?([^"\'\s>]+)',
            r'(?is)<meta\b(?=[^>]*http-equiv\s*=\s*["\']?refresh\b)[^>]*\burl\s*=\s*["\']?([^"\'\s>]+)']
    targets = [standard_address(url_host(url), url_path(url), query),
               *(_address(resolved(F.regexp_extract(html, tag, 1), url)) for tag in tags)]
    return (pages.select(_address(url).alias("address"), F.explode(F.array(*targets)).alias("target"))
            .where("address IS NOT NULL AND target IS NOT NULL AND address != target").distinct())


def judge_pages(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every page row.

    ``links`` holds pairs of addresses (address, target) that stand for one page. A null URL, or
    one without ``://``, has an empty host and path, fits no rule, has no alias and is allowed.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    scratch_root(pages.sparkSession)
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"),
                        url_path(url).alias("path"), _address(url).alias("address")) \
        .withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    members = links.select(F.col("target").alias("g"), F.explode(F.array("address", "target"))
                           .alias("address"))
    classes = connected_components(members, "g", "address")
    bare = F.regexp_extract("address", r"(?s)^([^?]*)", 1)
    host, path = F.regexp_extract(bare, "(?s)^([^/]*)", 1), F.regexp_extract(bare, "(?s)(/.*)$", 1)
    ruled = classes.withColumn("own", fitting_rule(host, path, rules))
    # "allow" sorts before "block", so the least verdict of a class gives allow precedence.
    verdicts = ruled.groupBy("component").agg(F.min("own.verdict").alias("shared"))
    aliases = classes.join(verdicts, "component").where("shared = 'block'") \
        .select("address", "shared")
    return (rows.join(aliases, "address", "left")
            .select("id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, fitting rule and verdict."""
    pages = corpus_table(spark, tables_dir, "pages")
    return judge_pages(pages, alias_links(pages)).withColumnRenamed("id", "page_id")
