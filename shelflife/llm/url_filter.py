"""URL allow and block verdicts: listed rules first, mined association rules for the rest.

The listed rules label the URLs that they fit. FP-growth finds which token
combinations go with a verdict among those, and the resulting rules judge the
URLs that no listed rule fits. A token may stand anywhere in a URL; only how
often it occurs and how much it tells decides whether it is mined.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_TOKENS = 8  # the most telling tokens of a URL that are mined, as combinations double with every token
_VERDICT = "verdict:"


def url_host(url: Column) -> Column:
    """From behind the first :// up to /, ?, # or the end, A-Z lower-cased; empty for null or without ://."""
    host = F.regexp_extract(_behind_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.regexp_extract(_behind_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host/path...) whose host or a subdomain of it has a path that starts with the rule's, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, path_start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + path_start)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """All labels of the host and parts of the path, without numbers, as a set."""
    parts = F.filter(F.split(F.lower(path), "/"), lambda p: (p != "") & ~p.rlike(r"^[0-9]+(\.[a-z]+)?$"))
    tokens = F.concat(F.transform(F.filter(F.split(host, r"\."), lambda t: t != ""), lambda t: F.concat(F.lit("host:"), t)),
                      F.transform(parts, lambda t: F.concat(F.lit("path:"), t)))
    return F.array_sort(F.array_distinct(tokens))


def telling_tokens(labelled: DataFrame, min_support: float) -> DataFrame:
    """(token, telling): tokens in at least that share of the URLs, and how far their share of blocked URLs is from that of all.

    At most the mean number of tokens of a URL, divided by min_support, are left.
    """
    blocked = F.avg((F.col("verdict") == "block").cast("double"))
    n, share = labelled.agg(F.count("*"), blocked).first()
    return (labelled.select("verdict", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), blocked.alias("share"))
            .where(F.col("n") >= min_support * n).select("token", F.abs(F.col("share") - F.lit(share)).alias("telling")))


def mine_rules(labelled: DataFrame, min_support: float, error_cut: float) -> DataFrame:
    """Token combinations that imply a verdict: (rule_id, tokens, implied, confidence, support).

    A rule must be wrong at most ``error_cut`` times as often as its verdict is
    for all labelled URLs. As no basket has more than MOST_TOKENS tokens, there are at
    most 2 ** (MOST_TOKENS + 1) / min_support rules, whatever the number of URLs.
    """
    known = labelled.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    best = F.slice(F.sort_array(F.collect_list(F.struct("telling", "token")), asc=False), 1, MOST_TOKENS)["token"]
    baskets = (known.select("row", "verdict", F.explode("tokens").alias("token"))
               .join(F.broadcast(telling_tokens(known, min_support)), "token").groupBy("row", "verdict").agg(best.alias("tokens")))
    items = F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict")))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(baskets.select(items.alias("items"))).associationRules
    shares = {r.verdict: r["count"] for r in known.groupBy("verdict").count().collect()}
    total, implied = sum(shares.values()), F.col("consequent")[0]
    wrong = F.create_map(*[F.lit(v) for verdict, n in shares.items() for v in (_VERDICT + verdict, error_cut * (1 - n / total))]) if shares else None
    rules = rules.where(implied.startswith(_VERDICT))
    return (rules if wrong is None else rules.where(1 - F.col("confidence") <= wrong[implied])).select(
        F.xxhash64(F.array_sort("antecedent"), implied).alias("rule_id"), F.col("antecedent").alias("tokens"),
        F.substring(implied, len(_VERDICT) + 1, 100).alias("implied"), "confidence", "support")


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], otherwise: str = "allow", min_support: float = 0.005,
               error_cut: float = 0.5, url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to the pages; all rows stay.

    The longest listed rule decides. Where none fits, the mined rule with the
    highest confidence does (then the higher support, the more tokens, the
    smaller id), and without one the verdict is `otherwise`. Null and malformed
    URLs have an empty host and path. Columns of the added names are replaced.

    Mined rules are found through an index from token to rules: a rule applies
    when all of its tokens were found. Equal token sets are looked up once.
    """
    added = ("host", "path", "rule", "verdict")
    url = F.col(f"page.{url_col}")
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
    judged = judged.select("page", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    parts = judged.select("rule", url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    listed = F.when(F.col("rule").isin(block), "block").otherwise("allow")
    rules = mine_rules(parts.where("rule is not null").select("tokens", listed.alias("verdict")), min_support, error_cut).checkpoint()
    index = rules.select("rule_id", "implied", "confidence", "support", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    asked = parts.where("rule is null").select("tokens").distinct()
    # the number of rules is bounded (see mine_rules), so that common tokens needn't meet in one task
    applies = (asked.select("tokens", F.explode("tokens").alias("token")).join(F.broadcast(index), "token")
               .groupBy("tokens", "rule_id", "implied", "confidence", "support", "needed").count().where("count = needed"))
    mined = applies.groupBy("tokens").agg(
        F.max(F.struct("confidence", "support", "needed", -F.col("rule_id"), "implied"))["implied"].alias("implied"))
    # pages that a listed rule decides need no lookup: keys of their own spread them over all tasks
    own_key = F.array(F.monotonically_increasing_id().cast("string"))
    judged = judged.withColumn("key", F.when(F.col("rule").isNull(), url_tokens(F.col("host"), F.col("path"))).otherwise(own_key))
    verdict = F.when(F.col("rule").isNotNull(), listed).otherwise(F.coalesce("implied", F.lit(otherwise)))
    return judged.join(mined, F.col("key") == F.col("tokens"), "left").select(
        *[F.col("page")[c].alias(c) for c in pages.columns if c not in added], "host", "path", "rule", verdict.alias("verdict"))
