"""Allow or block web addresses by rules and, where none fits, by a classifier.

Rules name a host and the start of a path; the longest that fits decides. The
classifier is a logistic regression over hashed character n-grams of host and
path. It learns from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
NGRAM = 4
FEATURES = 1 << 14
#: Labelled addresses that the classifier learns from, at most.
SAMPLE = 20_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is NULL or has no '://'."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substr(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add `features` to rows (host, path): hashed counts of the character n-grams of both."""
    text = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$" * NGRAM))
    starts = F.sequence(F.lit(1), F.length(text) - (NGRAM - 1))
    grams = urls.withColumn("grams", F.transform(starts, lambda i: F.substring(text, i, F.lit(NGRAM))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def train(labelled: DataFrame, sample: int = SAMPLE):
    """Fit the classifier to rows (host, path, verdict); None without an example of each verdict.

    It sees up to `sample` distinct addresses, the first by the hash of host and path.
    """
    distinct = labelled.select("host", "path", "verdict").distinct()
    chosen = distinct.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(sample)
    rows = with_features(chosen).select("features", (F.col("verdict") == BLOCK).cast("double").alias("label")).cache()
    try:
        if rows.agg(F.count_distinct("label")).first()[0] < 2:
            return None
        return LogisticRegression(regParam=0.01, maxIter=30).fit(rows)
    finally:
        rows.unpersist()


def filter_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Judge every address: rows (page, host, path, rule, verdict, block_score), page the whole row as a struct.

    labelled holds known addresses (host, path, verdict). By default these are
    the pages that a rule decides, so the classifier carries the rules over to
    the rest. block_score is its probability of a block; it decides, at 0.5,
    where no rule fits. NULL and malformed addresses have an empty host and path
    and are judged like any other. Without examples of both verdicts every
    address that no rule fits is allowed, with a score of NULL.
    """
    host, path = host_and_path(url)
    parts = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = judged.where(F.col("ruled").isNotNull()).select("host", "path", "ruled.verdict")
    model = train(labelled)
    if model is None:
        scored = judged.withColumn("block_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(with_features(judged)).withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    learned = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", learned).alias("verdict"), "block_score",
    )
