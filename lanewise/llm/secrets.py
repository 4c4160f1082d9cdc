"""Secrets in texts, found once per content and rule version.

A text is known by its SHA-256.  A ledger in shared storage keeps what each
rule version found in each content, so a run scans only pairs that no earlier
run has seen, and joins the findings back to every row that holds the content.
Scanning uses Spark's own functions only.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``part`` has ``least`` characters or more.

    ``hint`` is a cheaper pattern that every match contains; texts without it aren't searched.
    """

    kind: str
    pattern: str
    least: int = 1
    part: int = 0
    hint: str = ""

    @property
    def version(self) -> str:
        """Names the rule and changes with everything that decides what it finds."""
        return f"{self.kind}-{sha256(repr((self.pattern, self.least, self.part)).encode()).hexdigest()[:16]}"


# In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2,
         r"(?i)(?:password|passwd|secret|token|api_?key)"),
    Rule("access", r"AKIA[A-Z0-9]+", 16, hint="AKIA"),
    Rule("hex", r"[0-9a-f]+", 32, hint=r"[0-9a-f]{32}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", hint="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
)
LEDGER = "blob string, rules array<string>, found array<struct<start:int,end:int,version:string>>"


def in_parts(items: Column, size: int = 1000) -> Column:
    """An array as an array of short ones; results that grow item by item are copied at each step, so they must stay short."""
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * size + 1, F.lit(size)))


def spans(text: Column, rule: Rule) -> Column:
    """Start and end of a rule's matches, in characters, leftmost first and without overlap.

    Splitting at the pattern gives the gaps between its matches, and the
    lengths of gaps and matches add up to the places.
    """
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length).alias("match"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.part)), F.char_length).alias("part"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["match"], F.lit(0))
        found = F.when(x["part"] >= rule.least, F.concat(
            state["found"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"), state["done"].alias("done"))

    def add_part(state: Column, part: Column) -> Column:
        done = F.concat(state["done"], F.array(state["found"]))
        return F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("found"), done.alias("done")), add)

    begin = F.struct(F.lit(0).alias("at"), none.alias("found"), F.array().cast("array<array<struct<start:int,end:int>>>").alias("done"))
    every = F.aggregate(in_parts(lengths), begin, add_part, lambda state: F.flatten(F.concat(state["done"], F.array(state["found"]))))
    return F.when(text.rlike(rule.hint or rule.pattern), every).otherwise(none)


def blob_of(text: Column) -> Column:
    """The address of a content; NULL counts as empty."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """What is known of each content: one row per blob.  A ledger that doesn't exist yet is empty."""
    try:
        rows = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], LEDGER)
    # Runs at the same time may both have scanned a content.  Spark tells equal texts apart quickly, but not equal structs.
    named = F.transform(F.flatten(F.collect_list("found")), lambda s: F.concat_ws(" ", s["start"], s["end"], s["version"]))
    read = lambda name: (lambda part: F.struct(part[0].cast("int").alias("start"), part[1].cast("int").alias("end"), part[2].alias("version")))(F.split(name, " "))
    return rows.groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"), F.transform(F.array_distinct(named), read).alias("found"))


def scan_unseen(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Search the contents of column ``text`` by the rules that haven't seen them, and add the outcome to the ledger."""
    spark = texts.sparkSession
    contents = texts.select(blob_of(F.col("text")).alias("blob"), "text").groupBy("blob").agg(F.any_value("text").alias("text"))
    seen = read_ledger(spark, ledger).select("blob", F.col("rules").alias("seen"))
    versions = F.array(*(F.lit(rule.version) for rule in rules))
    todo = contents.join(seen, "blob", "left").withColumn("rules", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))))
    none = F.array().cast("array<struct<start:int,end:int,version:string>>")

    def outcome(rule: Rule) -> Column:
        found = F.transform(spans(F.coalesce("text", F.lit("")), rule), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(rule.version).alias("version")))
        return F.when(F.array_contains("rules", rule.version), found).otherwise(none)

    todo.where(F.size("rules") > 0).select("blob", "rules", F.concat(*map(outcome, rules)).alias("found")).write.mode("append").parquet(ledger)


def find_secrets(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets, as (doc_id, blob, secrets).

    ``secrets`` lists (kind, start, end) by start, then in the order of the
    rules; places count characters, the end is exclusive.  It is empty for
    documents without secrets and for NULL and empty texts.  Rows that share a
    content, repeated rows and rows with a NULL doc_id included, get the same
    findings.  ``ledger`` is a folder in shared storage, made when missing.
    """
    scan_unseen(documents, ledger, rules)
    known = read_ledger(documents.sparkSession, ledger).select("blob", F.filter(
        "found", lambda s: s["version"].isin([rule.version for rule in rules])).alias("found")).where(F.size("found") > 0)
    place = {rule.version: i for i, rule in enumerate(rules)}
    order = F.create_map(*(F.lit(x) for item in place.items() for x in item))
    kinds = F.create_map(*(F.lit(x) for rule in rules for x in (rule.version, rule.kind)))
    ordered = F.sort_array(F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), order[s["version"]].alias("order"), s["end"].alias("end"), kinds[s["version"]].alias("kind"))))
    known = known.select("blob", F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
    return documents.select("doc_id", blob_of(F.col("text")).alias("blob")).join(known, "blob", "left").select(
        "doc_id", "blob", F.coalesce("secrets", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret replaced; secrets that overlap are replaced as one."""

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(state["near"], state["at"] - state["from"] + 1, s["start"] - state["at"])
        text = F.when(s["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), text.alias("text"), *(state[name].alias(name) for name in ("from", "near", "done")))

    def add_part(state: Column, part: Column) -> Column:
        # Finding a place in a text takes as long as the text before it, so each part gets its own piece.
        near = F.substring(text, state["at"] + 1, F.greatest(F.coalesce(F.try_element_at(part, F.lit(-1))["start"] - state["at"], F.lit(0)), F.lit(0)))
        return F.aggregate(part, F.struct(state["at"].alias("at"), F.lit("").alias("text"), state["at"].alias("from"), near.alias("near"), F.concat(
            state["done"], F.array(state["text"])).alias("done")), add)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"), F.lit(0).alias("from"), F.lit("").alias("near"), F.array().cast("array<string>").alias("done"))
    return F.aggregate(in_parts(secrets), begin, add_part, lambda state: F.concat(
        F.array_join(state["done"], ""), state["text"], F.substring(text, state["at"] + 1, F.char_length(text))))


def without_secrets(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All documents, with the secrets in ``text`` replaced; all columns stay."""
    found = find_secrets(documents, ledger, rules).where(F.size("secrets") > 0).groupBy(
        F.col("blob").alias("_blob")).agg(F.any_value("secrets").alias("_secrets"))
    rows = documents.select(F.struct(*documents.columns).alias("_row"))  # so that no column's name can clash
    joined = rows.join(found, blob_of(F.col("_row.text")) == F.col("_blob"), "left")
    text = F.when(F.col("_secrets").isNull(), F.col("_row.text")).otherwise(redacted(F.col("_row.text"), F.col("_secrets")))
    return joined.select(*(text.alias(name) if name == "text" else F.col("_row")[name].alias(name) for name in documents.columns))
