"""URL filtering by host and path rules, and by token associations mined from the URLs they judge.

Every URL that a rule fits is a labelled example. Spark's FP-growth mines token combinations that imply a
verdict; combinations with too little support or confidence are pruned. The rest, indexed by the rarest
token of each, judge the URLs that no rule fits.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.session import materialize, prepare

#: (host and path prefix, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Least share of the labelled URLs that hold a combination, and least share of those with its verdict.
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.7
#: Verdict for URLs that no rule and no combination fits.
DEFAULT = "allow"
_LABEL = "verdict="


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty if the url is null or lacks ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits the host or a parent domain and starts the path, and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column) -> Column:
    """Distinct lower-case words of a URL; numbers are left out, since they name single pages."""
    return F.filter(F.array_distinct(F.split(F.lower(url), "[^\\p{L}\\p{N}]+")), lambda t: t.rlike("\\p{L}"))


def mine_associations(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(token, needs, verdict, confidence, support) per combination: ``needs`` are its tokens, and ``token``
    is the rarest of them, under which the combination is indexed. ``labelled``: tokens, verdict."""
    baskets = materialize(
        labelled.select(F.array_append("tokens", F.concat(F.lit(_LABEL), "verdict")).alias("items")), "url-baskets")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    found = model.associationRules.where(F.col("consequent")[0].startswith(_LABEL)).select(
        F.array_sort("antecedent").alias("needs"), F.substr(F.col("consequent")[0], F.lit(len(_LABEL) + 1)).alias("verdict"),
        "confidence", "support")
    keyed = found.withColumn("token", F.explode("needs")).join(counts, "token")
    return keyed.groupBy("needs", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("token"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    A null url has an empty host and path and gets the default verdict, as do all URLs that nothing fits.
    Repeated rows are judged alike; other columns are not read.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = materialize(parts.withColumns({"rule": name, "verdict": verdict}), "ruled-urls")

    associations = materialize(
        mine_associations(ruled.where("rule is not null").select(url_tokens(F.col("url")).alias("tokens"), "verdict"),
                          min_support, min_confidence), "url-associations")
    open_urls = ruled.where("rule is null and url is not null").select("url").distinct()
    tokens = open_urls.withColumn("tokens", url_tokens(F.col("url")))
    fitting = tokens.withColumn("token", F.explode("tokens")).join(associations, "token").where(
        F.size(F.array_except("needs", "tokens")) == 0)
    best = fitting.groupBy("url").agg(
        F.max_by("verdict", F.struct("confidence", "support", F.size("needs"), "needs", "verdict")).alias("mined"))
    return ruled.where("rule is not null").select("page_id", "host", "path", "rule", "verdict").unionByName(
        ruled.where("rule is null").join(best, "url", "left").select(
            "page_id", "host", "path", "rule", F.coalesce("mined", F.lit(DEFAULT)).alias("verdict")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every page."""
    prepare(spark)
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"))
