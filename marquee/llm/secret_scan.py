"""Incremental scans for secrets, with a ledger of scanned blobs.

Every version of every file is addressed by the SHA-256 of its text. The ledger
holds which blobs were scanned with which version of the rules, and what was
found. A scan reads only blobs that the ledger lacks for the present rules, each
once however many paths hold it, adds them to the ledger, and joins the findings
back to all paths.

The ledger is a folder of Parquet tables, one for each scan. Each is complete or
absent, so a scan that was stopped is simply run again.

Assignments of passwords and tokens, access key ids and long hexadecimal strings
are found by their patterns and always count. Further rules add private key
blocks, prefixed service tokens, signed web tokens and passwords in URLs, unless
one of the former holds all of it. A key block goes up to its end line, whatever
lies between; without an end line, up to the last character that a key may have.

A null text counts as empty. Repeated rows each get the findings. An empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import spans as S
from marquee.session import fresh_dir, ship_package
from marquee.sources.store import exists, list_children, is_committed

#: Part of the key in the ledger; a change to any rule needs a new version.
RULES_VERSION = "1.1"
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY_BEGIN = re.compile(r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----")
_KEY_END = re.compile(r"-----END [A-Z ]{0,32}PRIVATE KEY-----")
_KEY_BODY = re.compile(r"(?:(?:Proc-Type|DEK-Info):[^\n\\]*|\\[nr]|[A-Za-z0-9+/=\s])*+")
#: A secret is the last group, or all of the match. No part is read again from a later start, so long texts take linear time.
_MORE = {
    "service_token": re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
    "web_token": re.compile(r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?\b(?=eyJ[A-Za-z0-9_-]{8}))"
                            r"([A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,})"),
    "url_password": re.compile(r"(?<=://)[A-Za-z0-9._-]++:[^\s:@/]{3,}+(?=@)"),
}
_MARKS = {"service_token": "_", "web_token": "eyJ", "url_password": "://"}
_FINDINGS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _private_keys(text: str) -> Iterator[tuple[int, int]]:
    begin, closed = _KEY_BEGIN.search(text), True
    while begin:
        last = _KEY_END.search(text, begin.end()) if closed else None
        closed = last is not None
        end = (last or _KEY_BODY.match(text, begin.end())).end()
        yield begin.start(), end
        begin = _KEY_BEGIN.search(text, end)


def find_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """start, rank of the kind, kind and end of each finding, in that order."""
    found = []
    low = text.lower()
    if any(w in low for w in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, "access", m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, "hex", m.end()) for m in _HEX.finditer(text)]
    more = [(3, "private_key", _private_keys(text))]
    more += [(rank, kind, (m.span(m.re.groups) for m in rule.finditer(text)))
             for rank, (kind, rule) in enumerate(_MORE.items(), start=4) if _MARKS[kind] in text]
    for rank, kind, spans in more:
        found += [(start, rank, kind, end) for start, end in S.not_within(spans, [(a, b) for a, _, _, b in found])]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch], find: Callable) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())])
    for batch in batches:
        found = [[dict(zip(("start", "rank", "kind", "end"), f)) for f in find(t.as_py())] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, pa.list_(kind))], ["blob", "findings"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """What all finished scans have added: blob, rules and findings."""
    schema = f"blob binary, rules string, findings {_FINDINGS}"
    done = [p for p in list_children(spark, ledger) if is_committed(spark, p)] if exists(spark, ledger) else []
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)


def scan(files: DataFrame, ledger: str, text: str = "text", path: tuple[str, ...] = ("doc_id",),
         rules: str = RULES_VERSION, find: Callable[[str], list[tuple[int, int, str, int]]] = find_secrets) -> DataFrame:
    """Scan what the ledger lacks; return the columns ``path`` and ``findings`` for every row.

    ``files`` has a row for each version of each file. ``findings`` is an array
    of start, rank, kind and end, as ``find`` returns them for a text; ``rules``
    names the version of ``find``.
    """
    spark = files.sparkSession
    ship_package(spark)
    blob = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    rows = files.select(F.struct(*path).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), blob.alias("blob"))
    known = read_ledger(spark, ledger).where(F.col("rules") == rules)
    # Copies are dropped before the join, within each task first, so a text with many copies crowds no task.
    unseen = rows.select("blob", "text").dropDuplicates(["blob"]).join(known.select("blob"), "blob", "left_anti")
    (unseen.mapInArrow(partial(_scan, find=find), f"blob binary, findings {_FINDINGS}").select("blob", F.lit(rules).alias("rules"), "findings")
     .write.parquet(f"{ledger.rstrip('/')}/scan-{fresh_dir(spark, 'x').rsplit('-', 1)[1]}"))
    found = read_ledger(spark, ledger).where((F.col("rules") == rules) & (F.size("findings") > 0)).dropDuplicates(["blob"])
    return (rows.select("row", "blob").join(found.select("blob", "findings"), "blob", "left")
            .select("row.*", F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings")))


def redacted(text: Column, findings: Column) -> Column:
    """The text with each finding replaced by its kind in brackets; of overlapping findings, the first is named."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def replace(s: Column, f: Column) -> Column:
        before = F.substr(text, s["at"].cast("int") + 1, (f["start"] - s["at"]).cast("int"))
        named = F.concat(s["out"], before, F.lit("["), f["kind"], F.lit("]"))
        return F.when(f["start"] >= s["at"], F.struct(named.alias("out"), f["end"].alias("at"))).otherwise(
            F.struct(s["out"].alias("out"), F.greatest(s["at"], f["end"]).alias("at")))

    rest = F.aggregate(findings, start, replace, lambda s: F.concat(s["out"], F.substr(text, s["at"].cast("int") + 1)))
    return F.when(F.size(findings) > 0, rest).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a digest of the findings by the fixed patterns in every document, and all findings."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet"), fresh_dir(spark, "secret-ledger"))
    fixed = F.filter("findings", lambda s: s["rank"] < len(KINDS))
    return found.select("doc_id", *[S.count_column(fixed, k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(S.joined_column(fixed), 256).alias("base_sha256"), S.joined_column(F.col("findings")).alias("spans"))
