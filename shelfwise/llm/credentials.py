"""Secret scans with an incremental ledger of content-addressed texts.

Every version of every document is known by the digest of its text, its blob.
The ledger records which blobs were scanned under which version of the rules and
what was found. An update scans only blobs it has not seen under the present
rules, and findings are joined back to all documents that hold the blob. All of
it is DataFrame work.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters.

    ``hides`` is the same secret as a replaceable pattern, whose first group stays.
    """

    kind: str
    pattern: str
    least: int
    hides: str
    group: int = 0


_NAMES = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", _NAMES + "([A-Za-z0-9+/_.=-]+)", 6,
         "(" + _NAMES.replace("(pass", "(?:pass") + ")[A-Za-z0-9+/_.=-]{6,}", group=2),
    Rule("access", "AKIA[A-Z0-9]+", 20, "()AKIA[A-Z0-9]{16,}"),
    # Runs are maximal, so the least length can stand in the pattern itself.
    Rule("hex", "[0-9a-f]{24,}+", 24, "()[0-9a-f]{24,}+"),
)
# Tokens that name their issuer, and private keys.
MORE_RULES = (
    Rule("issued", "(?:gh[opsu]_|xox[abp]-|AIza)[A-Za-z0-9_-]{20,}", 24,
         "()(?:gh[opsu]_|xox[abp]-|AIza)[A-Za-z0-9_-]{20,}"),
    Rule("key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 27,
         "()-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*"),
)
RULES = BASE_RULES + MORE_RULES
_FINDINGS = "blob binary, kind string, start int, end int"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Changes whenever a rule does, so that all blobs are scanned anew."""
    return f"{zlib.crc32(repr(rules).encode()):08x}"


def blob_of(text: Column) -> Column:
    """The content address of a text; NULL counts as an empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All findings (blob, kind, start, end) in ``blobs`` (blob, text).

    Offsets are code points from 0, end exclusive. Matches of a rule are leftmost
    and do not overlap; where they stand follows from the lengths of the text
    between them.
    """
    text = F.col("text")

    def hits(rule: Rule) -> Column:
        found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
        return F.when(text.rlike(rule.pattern), F.struct(
            F.lit(rule.kind).alias("kind"), F.arrays_zip(found.alias("found"), gaps.alias("gap"))
            .alias("hits")))

    each = (blobs.select("blob", F.explode(F.array(*map(hits, rules))).alias("rule"))
            .where("rule IS NOT NULL")
            .select("blob", "rule.kind", F.posexplode("rule.hits").alias("n", "hit"))
            .select("blob", "kind", "n", "hit.found", "hit.gap").where("found IS NOT NULL"))
    end = F.sum(F.col("gap") + F.length("found")).over(
        Window.partitionBy("blob", "kind").orderBy("n")).cast("int")
    counted = F.length("found")
    for rule in rules:
        if rule.group:
            counted = F.when(F.col("kind") == rule.kind, F.length(
                F.regexp_extract("found", rule.pattern, rule.group))).otherwise(counted)
    least = F.element_at(F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.least))),
                         F.col("kind"))
    return (each.withColumn("end", end).where(counted >= least)
            .select("blob", "kind", (F.col("end") - F.length("found")).alias("start"), "end"))


class SecretLedger:
    """Scanned blobs and their findings, stored below ``location`` by rules version.

    Each update appends; an update that fails leaves blobs unrecorded, so the next
    one scans them again. ``location`` must be in storage that all executors share.
    """

    def __init__(self, spark: SparkSession, location: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.rules = spark, rules
        self._folder = f"{location.rstrip('/')}/rules={rules_version(rules)}"

    def _stored(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self._folder}/{name}/*")
        except AnalysisException:  # nothing stored yet
            return self.spark.createDataFrame([], schema)

    def scanned(self) -> DataFrame:
        return self._stored("scanned", "blob binary")

    def findings(self) -> DataFrame:
        """Everything found under the present rules; a blob's findings stand once."""
        return self._stored("findings", _FINDINGS).distinct()

    def update(self, docs: DataFrame, text_col: str = "text") -> None:
        """Scan the texts that were never scanned under the present rules."""
        blobs = docs.select(blob_of(docs[text_col]).alias("blob"),
                            F.coalesce(docs[text_col], F.lit("")).alias("text"))
        unseen = blobs.dropDuplicates(["blob"]).join(self.scanned(), "blob", "left_anti")
        part = uuid.uuid4().hex
        find_secrets(unseen, self.rules).write.parquet(f"{self._folder}/findings/{part}")
        # Recorded last: only blobs whose findings are stored count as scanned.
        (blobs.select("blob").distinct().join(self.scanned(), "blob", "left_anti")
         .write.parquet(f"{self._folder}/scanned/{part}"))


def secret_report(docs: DataFrame, ledger: SecretLedger, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Join the ledger's findings back to every document.

    One row per input row: the id, a count for each base kind, ``base_sha256`` (the
    digest of the base findings as ``kind:start:end``, by start and then kind,
    comma-joined) and ``spans`` (all findings, joined likewise). Repeated rows are
    each reported; NULL texts count as empty and hold nothing.
    """
    rank = {rule.kind: i for i, rule in enumerate(ledger.rules)}
    base = [rule.kind for rule in BASE_RULES]
    order = F.element_at(F.create_map(*(F.lit(x) for p in rank.items() for x in p)), F.col("kind"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = (ledger.findings().groupBy("blob")
             .agg(F.sort_array(F.collect_list(F.struct("start", order.alias("rank"), "end", "kind")))
                  .alias("found")))
    rows = (docs.select(docs[id_col].alias("doc_id"), blob_of(docs[text_col]).alias("blob"))
            .join(found, "blob", "left"))
    spans = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    of_kind = lambda *kinds: F.filter("all", lambda s: s["kind"].isin(*kinds))
    return (rows.select("doc_id", spans.alias("all"))
            .select("doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base),
                    F.sha2(joined(of_kind(*base)), 256).alias("base_sha256"),
                    joined(F.col("all")).alias("spans")))


def hide_secrets(docs: DataFrame, ledger: SecretLedger, text_col: str = "text",
                 mask: str = "[hidden]") -> DataFrame:
    """Replace the secrets of documents for which the ledger has findings.

    Names in an assignment stay, the value goes. All rows and columns are kept.
    """
    clean = F.col("row")[text_col]
    for rule in ledger.rules:
        clean = F.regexp_replace(clean, rule.hides, "$1" + mask)
    found = ledger.findings().select("blob").distinct().withColumn("found", F.lit(True))
    # The row travels as one value, so its columns may have any names.
    held = docs.select(F.struct(*docs.columns).alias("row"), blob_of(docs[text_col]).alias("blob")).join(
        found, "blob", "left")
    return held.select(*(F.when(F.col("found"), clean).otherwise(F.col("row")[c]).alias(c)
                         if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
