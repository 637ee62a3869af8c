"""Find secrets in every version of every file, scanning each content once.

Contents are addressed by their SHA-256. A ledger in Parquet holds, for each
content, which versions of which rules have scanned it and what they found. A
run scans only the pairs of content and rule version that the ledger lacks, adds
them to it, and joins the findings back to every path that has the content.
Files that were copied, moved or reverted cost a hash; after a change of one
rule, only that rule runs again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arrears.llm.tables import new_folder, written

Found = list[tuple[int, int]]


def _matches(pattern: str, least: int = 0, group: int = 0, flags: int = 0) -> Callable[[str], Found]:
    """Leftmost matches that do not overlap, without those whose group is shorter than ``least``."""
    find = re.compile(pattern, re.ASCII | flags).finditer
    return lambda text: [m.span() for m in find(text) if m.end(group) - m.start(group) >= least]


_ASSIGNED = _matches(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     least=12, group=2, flags=re.IGNORECASE)
_ASSIGNED_WORD = re.compile(r"pass|secret|token|api", re.ASCII | re.IGNORECASE).search

_KEY_BEGINS, _KEY_ENDS = (re.compile(rf"-----{edge} [A-Z ]{{0,40}}PRIVATE KEY(?: BLOCK)?-----").search for edge in ("BEGIN", "END"))


def _private_keys(text: str) -> Found:
    """Private keys in PEM, headers and all, up to the next END line; each character is read once."""
    found, at = [], 0
    while (begin := _KEY_BEGINS(text, at)) and (end := _KEY_ENDS(text, begin.end())):
        at = end.end()
        found.append((begin.start(), at))
    return found


#: Rules in the order in which findings that start together are listed: name,
#: version (raise it when the rule changes) and function from a text to spans.
RULES: dict[str, tuple[int, Callable[[str], Found]]] = {
    "assign": (1, lambda text: _ASSIGNED(text) if _ASSIGNED_WORD(text) else []),
    "access": (1, lambda text: _matches(r"AKIA[A-Z0-9]+", least=18)(text) if "AKIA" in text else []),
    "hex": (1, _matches(r"[0-9a-f]{16,}")),
    "private_key": (3, lambda text: _private_keys(text) if " PRIVATE KEY" in text else []),
    "service_token": (1, _matches(r"(?<![A-Za-z0-9_])(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,}|AIza[A-Za-z0-9_-]{35}"
                                  r"|xox[abprs]-[A-Za-z0-9-]{10,}|glpat-[A-Za-z0-9_-]{20,}|sk_live_[A-Za-z0-9]{16,})")),
    "web_token": (1, lambda text: _matches(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")(text)
                  if "eyJ" in text else []),
    "url_login": (3, lambda text: _matches(r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]*:[^\s/@]{3,}@(?=[A-Za-z0-9])")(text)
                  if "://" in text else []),
}
#: The rules whose findings are counted one by one in the report.
COUNTED = ("assign", "access", "hex")

_ENTRY = "blob binary, rules array<string>, found array<struct<rule:string,start:int,end:int>>"


def content_address(text: Column) -> Column:
    """SHA-256 of a text in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256))


def _scan(batches: Iterator[pd.DataFrame], rules) -> Iterator[pd.DataFrame]:
    functions = {f"{name}@{version}": find for name, (version, find) in rules.items()}
    for batch in batches:
        found = [[{"rule": key, "start": start, "end": end} for key in keys for start, end in functions[key](text)]
                 for text, keys in zip(batch["text"], batch["rules"])]
        yield pd.DataFrame({"blob": batch["blob"], "rules": batch["rules"], "found": found})


def scan_contents(versions: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """Bring the ledger up to date with ``versions`` (``path``, ``text``).

    ``ledger`` is a folder that keeps what was scanned, for this run and later
    ones; it need not exist yet. Returns all contents in it that any current
    rule scanned: ``blob`` and ``found``, an array of ``start``, ``place`` (of the rule), ``kind`` and
    ``end`` in this order, sorted; offsets are in code points, end exclusive.
    """
    spark = versions.sparkSession
    current = F.array(*[F.lit(f"{name}@{version}") for name, (version, _) in rules.items()])
    names = F.array(*[F.lit(name) for name in rules])
    spark.createDataFrame([], _ENTRY).write.mode("append").parquet(ledger)
    scanned = (spark.read.schema(_ENTRY).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
               .groupBy("blob").agg(F.collect_set("rule").alias("done")))  # no more than there are rule versions
    # One path stands for all that share a content: only its text is scanned.
    contents = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                               content_address(F.col("text")).alias("blob"))
    unseen = written(contents.groupBy("blob").agg(F.min("path").alias("path")).join(scanned, "blob", "left")
                     .withColumn("rules", F.array_except(current, F.coalesce("done", F.array().cast("array<string>"))))
                     .filter(F.size("rules") > 0).drop("done"), "unseen")
    same = F.col("c.path").eqNullSafe(F.col("u.path")) & (F.col("c.blob") == F.col("u.blob"))
    (contents.alias("c").join(unseen.alias("u"), same).select("u.blob", "u.rules", "c.text")
     .mapInPandas(lambda batches: _scan(batches, rules), _ENTRY).write.mode("append").parquet(ledger))

    place = lambda span: F.array_position(current, span["rule"])
    return (spark.read.schema(_ENTRY).parquet(ledger).filter(F.arrays_overlap("rules", current))
            .groupBy("blob").agg(F.flatten(F.collect_set("found")).alias("found"))  # a set for each scan of the content
            .withColumn("found", F.filter("found", lambda span: place(span) > 0))
            .withColumn("found", F.array_sort(F.array_distinct(F.transform("found", lambda span: F.struct(
                span["start"].alias("start"), place(span).alias("place"),
                F.element_at(names, place(span).cast("int")).alias("kind"), span["end"].alias("end")))))))


def scan_versions(versions: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """``path``, ``blob`` and ``found`` (see ``scan_contents``) of each row of ``versions``.

    ``versions`` needs ``path`` and ``text``; more columns are left out. A path
    may come more than once, for its versions in time, and repeated rows give
    repeated rows. A null text counts as empty; a null path is kept.
    """
    found = scan_contents(versions, ledger, rules)
    return versions.select("path", content_address(F.col("text")).alias("blob")).join(found, "blob", "left")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _redacted(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts with their spans, sorted by start, replaced; spans that overlap become one."""
    def one(text, starts, ends):
        if starts is None:
            return text
        out, at = [], 0
        for start, end in zip(starts, ends):
            if start >= at:
                out += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*out, text[at:]])
    return pd.Series([one(*row) for row in zip(text, starts, ends)], dtype=object)


def redact_secrets(docs: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with ``[secret]`` in place of each secret in its text."""
    found = scan_contents(docs.select(F.col("doc_id").alias("path"), "text"), ledger, rules)
    redacted = F.pandas_udf(_redacted, StringType())
    found = written(found.filter(F.size("found") > 0).select(F.col("blob").alias("_blob"), F.col("found").alias("_found")),
                    "secrets")
    return (docs.withColumn("_blob", content_address(F.col("text"))).join(found, "_blob", "left")
            .withColumn("text", redacted("text", "_found.start", "_found.end"))
            .select(*docs.columns))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the counted kinds and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("path"), "text")
    base = F.filter("found", lambda s: s["kind"].isin(*COUNTED))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return scan_versions(docs, new_folder(spark, "secret-ledger")).select(
        F.col("path").alias("doc_id"), *[count(kind).alias(f"n_{kind}") for kind in COUNTED],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
