"""Secret scans over a ledger of text blobs, with DataFrame functions only."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.llm.storage import Workspace
from ripple.session import table_path


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``value`` has ``least`` characters or more; group 0 is the match."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}:{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


#: In order of preference where several begin at one place. A match takes in as much as it can.
RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
]
FINDING = "array<struct<rule:int,nth:int,before:int,length:int,value:int>>"


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def matches(text: Column, number: int, rule: Rule) -> Column:
    """Every match of a rule with the number of characters between it and the one before."""
    whole = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    group = lambda i: F.regexp_extract_all(text, whole, F.lit(i))
    parts = F.arrays_zip(group(1).alias("before"), group(2).alias("found"), group(2 + rule.value).alias("value"))
    return F.when(text.rlike(rule.pattern), F.transform(parts, lambda part, i: F.struct(
        F.lit(number).alias("rule"), i.alias("nth"), F.length(part["before"]).alias("before"),
        F.length(part["found"]).alias("length"), F.length(part["value"]).alias("value")))).otherwise(F.array().cast(FINDING))


def scan(docs: DataFrame, ledger: DataFrame | None = None, text_col: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """New rows for the ledger: ``(blob, versions, spans)``.

    A blob is a text named by its SHA-256, whichever documents or versions of them
    hold it. ``versions`` are the rule versions that it was searched with, and
    ``spans`` the findings as ``(kind, start, end, version)`` in code points, end
    exclusive, with the version of the rule that made each.
    With the ``ledger`` of earlier scans, only blobs and rule versions that it does
    not pair yet are searched; append the result to it.
    """
    work = Workspace(docs.sparkSession, "secrets")
    blobs = docs.select(content_address(F.col(text_col)).alias("blob"), F.coalesce(text_col, F.lit("")).alias("text"))
    todo = F.array(*(F.lit(rule.version) for rule in rules))
    if ledger is None:
        blobs = blobs.dropDuplicates(["blob"]).withColumn("versions", todo)
    else:
        seen = work.save(ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("versions"))).alias("seen")), "seen")
        left = F.array_except(todo, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").withColumn("versions", left).drop("seen").where(F.size("versions") > 0).dropDuplicates(["blob"])

    each = [F.when(F.array_contains("versions", rule.version), matches(F.col("text"), i, rule)).otherwise(F.array().cast(FINDING)) for i, rule in enumerate(rules)]
    searched = work.save(blobs.select("blob", "versions", F.concat(*each).alias("found")), "searched")

    order = Window.partitionBy("blob", "rule").orderBy("nth")
    found = searched.select("blob", F.inline("found")).withColumn("end", F.sum(F.col("before") + F.col("length")).over(order))
    least = F.element_at(F.array(*(F.lit(rule.least) for rule in rules)), F.col("rule") + 1)
    spans = (
        found.where(F.col("value") >= least)
        .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("length")).alias("start"), "rule", "end"))).alias("spans")))
    named = F.transform("spans", lambda s: F.struct(
        F.element_at(F.array(*(F.lit(rule.kind) for rule in rules)), s["rule"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(todo, s["rule"] + 1).alias("version")))
    return searched.select("blob", "versions").join(spans, "blob", "left").select(
        "blob", "versions", F.coalesce(named, F.array().cast("array<struct<kind:string,start:bigint,end:bigint,version:string>>")).alias("spans"))


def findings(docs: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``(id_col, spans)`` of every row of ``docs``, from the ledger's rows about its text.

    ``spans`` are ``(kind, start, end)`` by start, then in the order of ``rules``. Only
    the versions in ``rules`` count: what a rule found before it changed stays in the
    ledger and out of the result. Repeated rows have equal findings, and pairs that the
    ledger holds twice count once.
    """
    current = F.array(*(F.lit(rule.version) for rule in rules))
    placed = lambda s: F.struct(s["start"].alias("start"), F.array_position(current, s["version"]).alias("rule"), s["end"].alias("end"), s["kind"].alias("kind"))
    spans = ledger.where(F.size("spans") > 0).groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    sorted_spans = F.array_sort(F.array_distinct(F.transform(F.filter("spans", lambda s: F.array_contains(current, s["version"])), placed)))
    spans = spans.select("blob", F.transform(sorted_spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
    spans = Workspace(docs.sparkSession, "secrets").save(spans, "findings")
    paths = docs.select(F.col(id_col), content_address(F.col(text_col)).alias("blob"))
    return paths.join(spans, "blob", "left").select(
        id_col, F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each basic kind, and where all are."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    ledger = Workspace(spark, "secrets").save(scan(docs), "ledger")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return findings(docs, ledger).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(basic), 256).alias("base_sha256"), listed("spans").alias("spans"))
