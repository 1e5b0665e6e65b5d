"""Find secrets in every version of every document, scanning each content once.

The ledger is a Parquet table of blobs: a content's SHA-256, the version of the
rules it was scanned with, and what was found. A run hashes all documents,
scans only the blobs that the ledger lacks for the current rules, adds them to
it, and joins the findings back to every document with that content.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.scans import join_spread


@dataclass(frozen=True)
class SecretRule:
    """A pattern; a match counts if `group` has min_length characters. `hints`: one must occur, in any case."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    flags: int = re.ASCII
    hints: tuple[str, ...] = ()


ASSIGN = SecretRule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    min_length=6, group=2, flags=re.ASCII | re.IGNORECASE, hints=("passw", "secret", "token", "api"),
)
#: A run of 20 or more characters starts where the leftmost match of any length would.
ACCESS = SecretRule("access", r"AKIA[A-Z0-9]{16,}", hints=("akia",))
HEX = SecretRule("hex", r"[0-9a-f]{24,}")
PRIVATE_KEY = SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("private key",))
WEB_TOKEN = SecretRule(
    "web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hints=("eyj",)
)
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, WEB_TOKEN)

#: A content in more than one row of MOST_SPREAD, and in LEAST_COPIES at least, is joined in parts.
MOST_SPREAD = 500
LEAST_COPIES = 1000

FINDINGS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: tuple[SecretRule, ...] = RULES) -> list[dict]:
    """Spans in code points, by start, then in the order of the rules."""
    lowered = text.encode("utf-8", "surrogatepass").lower()
    found = []
    for number, rule in enumerate(rules):
        if rule.hints and not any(hint.encode() in lowered for hint in rule.hints):
            continue
        for match in re.finditer(rule.pattern, text, rule.flags):
            if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                found.append((match.start(), number, match.end()))
    return [{"kind": rules[number].kind, "start": start, "end": end} for start, number, end in sorted(found)]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at path; empty if there is none yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Findings of every row of docs: rows (doc_id, blob, findings).

    docs needs doc_id and text. ledger is a folder that all executors share; a
    run appends one file set to it. A run that stops before its commit leaves the
    ledger as it was. Two runs at once may scan a blob twice; that does no harm.
    NULL text is empty text. Rows that repeat each get the findings of their
    content. Further columns are ignored.
    """
    spark = docs.sparkSession
    version = rules_version(rules)

    @F.arrow_udf(FINDINGS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([find_secrets(t.as_py(), rules) for t in texts], kind)

    text = F.coalesce("text", F.lit(""))
    blobs = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    known = read_ledger(spark, ledger).where(F.col("rules") == version).select("blob", F.lit(True).alias("known"))
    # one copy of each text leaves a task; an anti join would be moved below this step and shuffle them all
    unseen = blobs.select("blob", "text").dropDuplicates(["blob"]).join(known, "blob", "left").where("known is null")
    scanned = unseen.select("blob", F.lit(version).alias("rules"), scan("text").alias("findings"))
    scanned.write.mode("append").parquet(ledger)

    findings = read_ledger(spark, ledger).where(F.col("rules") == version).groupBy("blob").agg(
        F.first("findings").alias("findings")
    )
    found = findings.where(F.size("findings") > 0)
    nothing = F.array().cast(FINDINGS)
    copies = max(LEAST_COPIES, docs.count() // MOST_SPREAD)
    return join_spread(blobs.select("doc_id", "blob"), found, ["blob"], "doc_id", copies).select(
        "doc_id", "blob", F.coalesce("findings", nothing).alias("findings")
    )


def spans(findings: str = "findings") -> Column:
    """kind:start:end of all findings, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def count_kind(kind: str, findings: str = "findings") -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")
