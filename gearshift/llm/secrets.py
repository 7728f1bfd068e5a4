"""Secrets in every version of every text, scanned once per content and rule set.

Texts are addressed by the SHA-256 of their content.  A ledger table records
for each content (blob) and rule version what was found, so a run scans only
the pairs that the ledger lacks, however many paths or versions share a text.
Findings are then joined back to all paths.

Matches are leftmost and don't overlap within a kind; positions are code
points, the end is exclusive.  A private key reaches from its BEGIN line to
its END line, or to its last base64 line if that is missing.  A null text counts as empty.  Repeated rows and
repeated paths each get the findings of their own text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gearshift.session import checkpoint_base, ship_package

_BEGIN = r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
#: Up to the END line, unless another block begins before it.
_TO_END = r"(?:[^-]|-(?!----BEGIN ))*?-----END [A-Z ]{0,40}PRIVATE KEY-----"
#: Without an END line: headers, long base64 runs however they are quoted or broken, and directly following base64 lines.
_KEY_LINES = (r"""(?:(?:\\[nrt]|[\s>#|*"'+,])*(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*|[A-Za-z0-9+/=]{16,})"""
              r"""|(?:\r?\n|\\n)[\x20\t>#|"']*[A-Za-z0-9+/=]+(?=[\x20\t"',+]*(?:[\r\n\\]|\Z)))*""")

#: Kinds in the order in which findings at the same place are listed, with the text that a match must contain.
RULES = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ""),
    "access": (r"AKIA[A-Z0-9]{16,}", "AKIA"),
    "hex": (r"[0-9a-f]{24,}", ""),
    "private_key": (f"{_BEGIN}(?:{_TO_END}|{_KEY_LINES})", "PRIVATE KEY-----"),
}
LEAST_VALUE = 6
VERSION = hashlib.sha256(repr((RULES, LEAST_VALUE)).encode()).hexdigest()[:16]
FINDINGS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob string, rule_version string, findings {FINDINGS}"


def find_secrets(text: str) -> list[dict]:
    """All findings of one text by start, then kind.

    An assignment with a short value is dropped after matching, so what it
    covers isn't searched again.
    """
    found = []
    for rank, (kind, (pattern, needed)) in enumerate(RULES.items()):
        if needed in text:
            found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text)
                      if kind != "assign" or len(m[2]) >= LEAST_VALUE]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def _scan(text: Column) -> Column:
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for column in columns:
            yield pa.array([find_secrets(value.as_py() or "") for value in column], kind)

    return F.arrow_udf(run, FINDINGS).asNondeterministic()(text)


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, version: str = VERSION) -> DataFrame:
    """Ledger rows (blob, rule_version, findings) of contents not yet scanned under this rule version.

    ``versions`` has ``row``, an id or row number, and ``text``.  The scan
    reads one row of each content; only ids and digests take part in choosing
    it.  Rows may share an id or have none: of those with the same content too,
    each is scanned, and the ledger still gets one row.
    """
    ship_package(versions.sparkSession)
    named = versions.select("row", "text", blob_id(F.col("text")).alias("blob"))
    blobs = named.groupBy("blob").agg(F.min("row").alias("row"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rule_version") == version).select("blob"), "blob", "left_anti")
    chosen = blobs.select(F.col("blob").alias("new_blob"), F.col("row").alias("new_row"))
    scanned = named.join(chosen, (F.col("blob") == F.col("new_blob")) & F.col("row").eqNullSafe(F.col("new_row")))
    return scanned.select("blob", F.lit(version).alias("rule_version"), _scan(F.col("text")).alias("findings")
                          ).dropDuplicates(["blob"])


def findings_by_path(docs: DataFrame, ledger: DataFrame, key: str = "doc_id", version: str = VERSION) -> DataFrame:
    """``key`` and findings of every row of ``docs``, from the ledger."""
    known = (ledger.where((F.col("rule_version") == version) & (F.size("findings") > 0))
             .select("blob", "findings").dropDuplicates(["blob"]))
    return (docs.select(key, blob_id(F.col("text")).alias("blob")).join(known, "blob", "left")
            .select(key, F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")))


def secrets_by_document(docs: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings per doc_id, and the ledger rows that this run adds to ``ledger``."""
    checkpoint_base(docs.sparkSession)
    new = scan_new_blobs(docs.select(F.col("doc_id").alias("row"), "text"), ledger).checkpoint()
    known = new if ledger is None else ledger.select("blob", "rule_version", "findings").unionByName(new)
    return findings_by_path(docs, known), new


def secrets_with_ledger(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and findings of every row, with a ledger kept at ``path`` from run to run.

    Only contents that the ledger lacks under this rule version are scanned; their rows are added to it.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(path)
    ledger = spark.read.schema(LEDGER).parquet(path)
    scan_new_blobs(docs.select(F.col("doc_id").alias("row"), "text"), ledger).write.mode("append").parquet(path)
    return findings_by_path(docs, spark.read.schema(LEDGER).parquet(path))


def listed(findings: Column) -> Column:
    """``kind:start:end`` of all findings, comma-joined."""
    return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))


def masked(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every finding replaced by ``mark``; overlapping findings share one."""
    zero = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, f: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(f["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.when(f["start"] < done["at"], done["text"]).otherwise(F.concat(done["text"], kept, F.lit(mark)))
            .alias("text"), F.greatest(done["at"], f["end"]).alias("at"))

    return F.when(F.size(findings) > 0, F.aggregate(
        findings, zero, step, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.lit(2**31 - 1))))
    ).otherwise(text)
