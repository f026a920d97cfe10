"""Secret scanning with a ledger of scanned blobs.

Every version of every file is addressed by the digest of its content. A scan looks only at blobs
that the ledger doesn't hold yet for the current rules, adds their findings to it, and then joins
the findings back to all paths with that content. A later run over a grown history scans just what
is new, and a new version of the rules scans everything once more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Raise it with every change of the patterns below.
RULES_VERSION = 2
LEDGER_SCHEMA = "blob string, rules_version int, findings array<struct<kind:string, start:long, end:long>>"

ASSIGNMENT = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
#: Kinds found by their fixed format: a string that every match holds, and the pattern.
FORMATS = {
    "private_key": ("PRIVATE KEY-----", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?")),
    "hosting_token": ("gh", re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}")),
    "chat_token": ("xox", re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}")),
    "url_login": ("://", re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]+:[^\s:/@]{3,}@")),
}
#: What comes before the second part of a web token, and the token itself. Its first part may begin within that.
TOKEN_HEAD = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]+(?=\.eyJ[A-Za-z0-9_-]{10})")
TOKEN_START = re.compile(r"\beyJ[A-Za-z0-9_-]{10}")
WEB_TOKEN = re.compile(r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "web_token", "hosting_token", "chat_token", "url_login")


def web_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of every web token. Each part is looked at once, however often it could begin one."""
    found, last = [], 0
    for head in TOKEN_HEAD.finditer(text) if ".eyJ" in text else ():
        start = TOKEN_START.search(text, head.start(), head.end())
        if start and start.start() >= last and (token := WEB_TOKEN.match(text, start.start())):
            last = token.end()
            found.append(token.span())
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every finding, by start and then in the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX_KEY.finditer(text)]
    for kind, (part, pattern) in FORMATS.items():
        if part in text:
            found += [(kind, *m.span()) for m in pattern.finditer(text)]
    found += [("web_token", *span) for span in web_tokens(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All findings stored so far; the folder may not exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if exists else spark.createDataFrame([], LEDGER_SCHEMA)


def scan_unseen(versions: DataFrame, ledger: str) -> None:
    """Scan the blobs of ``versions`` (id, blob, text) that the ledger lacks for ``RULES_VERSION``, and append them to it.

    One version stands for each blob. A stopped run leaves the ledger as it was, and a blob that two
    runs scan at once is stored twice with the same findings.
    """
    spark = versions.sparkSession
    seen = read_ledger(spark, ledger).where(F.col("rules_version") == RULES_VERSION).select("blob")
    chosen = versions.groupBy("blob").agg(F.min("id").alias("id")).join(seen, "blob", "left_anti")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            findings = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)] for text in batch.text]
            yield pd.DataFrame({"blob": batch.blob, "rules_version": RULES_VERSION, "findings": findings})

    # Only the texts of the chosen versions go on; the ids are the smaller side, so no text is sorted.
    texts = versions.join(chosen.select("id").hint("shuffle_hash"), "id", "left_semi").select("blob", "text")
    texts.mapInPandas(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger)


def secrets_by_path(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per version: its id and its findings, scanned now or in an earlier run.

    ``id_col`` must tell versions apart. Null texts count as empty and have no findings; equal
    texts share one scan.
    """
    named = versions.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = named.select("id", F.sha2("text", 256).alias("blob"), "text")
    scan_unseen(named, ledger)
    # Most blobs have no finding. Leaving them out keeps the join small.
    known = read_ledger(versions.sparkSession, ledger).where((F.col("rules_version") == RULES_VERSION) & (F.size("findings") > 0))
    known = known.groupBy("blob").agg(F.first("findings").alias("findings"))
    return (
        named.select("id", "blob")
        .join(known, "blob", "left")
        .select(F.col("id").alias(id_col), F.coalesce("findings", F.array().cast("array<struct<kind:string, start:long, end:long>>")).alias("findings"))
    )


def finding_digests(findings: DataFrame) -> DataFrame:
    """One row per document: how many findings of each base kind, a digest of the base spans, and all spans.

    Spans read ``kind:start:end``, joined by commas.
    """

    def joined(items):
        return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def of(kind):
        return F.size(F.filter("findings", lambda x: x.kind == kind)).cast("long")

    base = F.filter("findings", lambda x: x.kind.isin(*BASE_KINDS))
    return findings.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )
