"""Incremental secret scanning over versioned texts, scanning each distinct text only once.

Texts are content-addressed blobs keyed by SHA-256. A ledger directory records the results for each
blob and rule version, so later runs scan only new blobs and rescan existing ones only for new or
changed rules. The ledger stores offsets, never the secrets. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.llm.joins import salted_join
from earshot.sources.files import list_complete_tables, scan
from earshot.sources.staging import stage, staging_scope

_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
_ENTRY_SCHEMA = {"blob": "binary", "rule_version": "bigint", "spans": _SPANS_TYPE}


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    A match is discarded if its capture ``group`` is shorter than ``min_length`` characters, and the
    search resumes after it. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A 64-bit hash of the fields that affect what the rule matches."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return int.from_bytes(
            sha256(definition.encode()).digest()[:8], "big", signed=True
        )


# Assignments to credential-like names, cloud access key IDs, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Standard credential formats: PEM private keys, JSON web tokens, and passwords in URLs.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class SecretLedger:
    """Results of all previous scans, stored in a ``folder`` that every executor can access.

    Each scan appends one table. Incomplete tables are ignored, so an interrupted scan can safely
    be rerun.
    """

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Return each scanned ``blob`` and ``rule_version`` with its matched ``spans``, if any."""
        paths = [
            f"{self.folder}/{name}"
            for name in list_complete_tables(self.spark, self.folder)
        ]
        empty_df = self.spark.range(0).select(
            *(
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in _ENTRY_SCHEMA.items()
            )
        )
        return scan(self.spark, *paths, schema=empty_df.schema) if paths else empty_df

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str],
        rules: Sequence[Rule] = ALL_RULES,
    ) -> DataFrame:
        """Incrementally scan ``text``, update the ledger, and return the findings for every row.

        ``keys`` identify a version, for example a path and a commit. The result has these columns
        and ``findings``: the ``kind``, ``start`` and ``end`` (exclusive, 0-based code points) of
        each secret in the full text, sorted by start and then by position in ``rules``.

        Null text is treated as empty and has no findings. Each input row produces one output row,
        including duplicates and rows with null keys. Empty input returns an empty result. Other
        columns are ignored.
        """
        if not rules or len({rule.version for rule in rules}) < len(rules):
            raise ValueError(
                "give at least one rule, and no two that are defined alike"
            )
        text = F.coalesce("text", F.lit(""))
        hashed = versions.select(
            F.struct(*keys).alias("name"),
            F.xxhash64(*keys).alias("holder"),
            F.unhex(F.sha2(text, 256)).alias("blob"),
            text.alias("text"),
        )
        blob_refs = stage(hashed.drop("text"))
        with staging_scope():
            pending = stage(self._unseen(blob_refs, rules))
            if not pending.isEmpty():
                # Adding holder to the join key avoids skew and selects only one copy of each blob.
                entries = _scan_blobs(hashed.join(pending, ["blob", "holder"]), rules)
                entries.write.parquet(f"{self.folder}/scan-{uuid4().hex}")

        findings = stage(_aggregate_findings(self.entries(), rules))
        joined = salted_join(blob_refs, findings, "blob", ["holder"], "left")
        return joined.select(
            "name.*", F.coalesce("findings", F.array()).alias("findings")
        )

    def _unseen(self, blob_refs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs with pending rule versions (``due``) and a source row hash (``holder``)."""
        blobs = blob_refs.groupBy("blob").agg(F.min("holder").alias("holder"))
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        due = F.array_except(
            _rule_versions(rules), F.coalesce("seen", F.array())
        ).alias("due")
        return (
            blobs.join(seen, "blob", "left")
            .select("blob", "holder", due)
            .filter("size(due) > 0")
        )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.array(*(F.lit(rule.version).cast("bigint") for rule in rules))


def _rule_matches(rule: Rule) -> Column:
    """Return each match's ``length``, preceding ``gap`` and capture group length (``checked``)."""
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    match_lengths = F.arrays_zip(
        get_lengths(F.split("text", pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all("text", pattern, 0)).alias("length"),
        get_lengths(F.regexp_extract_all("text", pattern, rule.group)).alias("checked"),
    )
    return F.when(
        F.array_contains("due", rule.version) & F.rlike("text", pattern), match_lengths
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the blobs and return one ledger entry per blob and pending rule version."""
    rule_results = [
        F.struct(
            F.lit(rule.version).cast("bigint").alias("rule_version"),
            F.lit(rule.min_length).alias("min_length"),
            _rule_matches(rule).alias("matches"),
        )
        for rule in rules
    ]
    keys = ["blob", "rule_version"]
    matches = (
        blobs.select("blob", "due", F.inline(F.array(*rule_results)))
        .filter("array_contains(due, rule_version)")
        .selectExpr(*keys, "min_length", "posexplode_outer(matches) AS (number, match)")
        .repartition("blob")
        .distinct()
    )
    # A running sum of gap and match lengths gives all offsets in one pass, for any match count.
    window = (
        Window.partitionBy(*keys)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_ends = matches.withColumn(
        "stop", F.sum(F.expr("match.gap + match.length")).over(window)
    )
    span_sql = "named_struct('start', stop - match.length, 'end', stop)"
    spans_sql = f"collect_list({span_sql}) FILTER (WHERE match.checked >= min_length)"
    return with_ends.groupBy(keys).agg(F.expr(f"sort_array({spans_sql}) AS spans"))


def _aggregate_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate the findings of ``rules`` per blob, omitting blobs with no findings."""
    ranked = entries.withColumn(
        "rank", F.array_position(_rule_versions(rules), F.col("rule_version"))
    )
    spans = ranked.filter("rank > 0").selectExpr(
        "blob", "int(rank) AS rank", "inline(spans)"
    )
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        kind = F.element_at(kinds, span["rank"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
    return spans.groupBy("blob").agg(
        F.transform(sorted_spans, to_finding).alias("findings")
    )
