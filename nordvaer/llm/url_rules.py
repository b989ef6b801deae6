"""Allow and block rules for URLs, looked up by hashed expressions.

A URL is expanded into its host suffixes combined with its path prefixes. The
expressions meet the rules on the first bytes of their digest; full digests,
the rest of the rule's path and the longest-rule order settle what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(rest, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The verdict of the longest fitting rule for every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains when the URL's path starts with the rule's. The longest host
    and path together win, ``block`` before ``allow`` at equal length. Returns
    one row per page: id, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits). Null and malformed URLs have empty
    host and path and fit no rule with a host. Repeated pages give repeated
    rows, an empty table none.

    URLs are expanded only as deep as some rule goes, so a very long URL costs
    no more than the rules need; no rule can fit deeper.
    """
    pages = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rules = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "verdict").filter(
        "_host is not null and _path is not null and verdict is not null").distinct()
    deepest = rules.agg(F.max(F.size(F.split("_host", r"\."))), F.max(F.size(F.split("_path", "/")))).first()
    labels, folders = (deepest[0] or 0), (deepest[1] or 0)

    # substring_index with a negative count keeps whole labels from the end, a positive one folders from the start.
    hosts = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(max(1, labels))),
                                         lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)))
    more = F.size(F.split("path", "/", folders + 1))
    prefixes = F.array_union(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.lit(max(1, folders))),
        lambda n: _folder(F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n),
                                   F.when(more > n, F.lit("/")).otherwise(F.lit(""))))))
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.sha2(F.concat_ws("\n", h, p), 256))))
    asked = (pages.select("host", "path").distinct()
             .withColumn("_digest", F.explode(expressions))
             .withColumn("_short", F.substring("_digest", 1, SHORT_DIGITS)))
    keyed = (rules.withColumn("_full", F.sha2(F.concat_ws("\n", "_host", _folder(F.col("_path"))), 256))
             .withColumn("_short", F.substring("_full", 1, SHORT_DIGITS)))
    fitting = asked.join(keyed, "_short").filter(
        (F.col("_digest") == F.col("_full")) & F.expr("startswith(path, _path)"))
    order = F.struct(F.length("_host") + F.length("_path"), F.length("_host"), "verdict", "_host", "_path")
    best = fitting.groupBy(F.col("host").alias("_h"), F.col("path").alias("_p")).agg(F.max(order).alias("_best"))
    return (pages.join(best, (F.col("host") == F.col("_h")) & (F.col("path") == F.col("_p")), "left")
            .select(id_col, "host", "path", F.concat("_best._host", "_best._path").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))
