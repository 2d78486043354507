"""Incremental secret scanning of all file versions, with results cached by content and rule.

A file version's content is a *blob*, addressed by its SHA-256. The cache records which rule versions each blob
has been scanned with, and where they matched. A scan processes only the uncached (blob, rule version) pairs,
then joins each blob's findings back to its paths and versions. Secrets themselves are never stored.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import working_tables
from tallyhouse.operators.skew import broadcast_if_small, salted_lookup
from tallyhouse.sinks.folders import list_committed_folders, next_folder
from tallyhouse.storage import stored

_ENTRY_SCHEMA = """
    blob binary, rule_versions array<string>, findings array<struct<rule_version: string, start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex ``pattern``.

    A match whose capture ``group`` has fewer than ``min_length`` characters is dropped, but still suppresses
    overlapping matches. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier derived from the rule's definition, so that editing the rule triggers a rescan."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Assignments to credential names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0123456789abcdef]{24,}"),
)
# Credentials with a published format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"),
    Rule("service_token", r"gh[opsru]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobScanCache:
    """An append-only cache of scan results in a shared ``folder``. Supports one writer at a time.

    Each scan writes its entries to a numbered folder that is only read once committed, so a failed scan can be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` and scan that read it, with the ``rule_versions`` run and their ``findings``."""
        folders = list_committed_folders(self.spark, self.folder)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*folders)

    def scan(
        self,
        file_versions: DataFrame,
        keys: Sequence[str] = ("path", "version"),
        content: str = "content",
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan ``file_versions`` with ``rules`` and return each row's ``keys``, ``blob`` and ``findings``.

        A finding has the ``kind``, ``start`` and ``end`` of the whole match, as zero-based code point offsets with an
        exclusive end. Findings are sorted by start and then by rule order. Null content is treated as empty, keys may
        be null, and duplicate input rows each produce an output row. Result columns replace keys with the same name.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        texts = file_versions.select(
            F.struct(*keys).alias("key"),
            F.coalesce(content, F.lit("")).alias("content"),
        )
        texts = texts.withColumns(
            {
                "blob": F.unhex(F.sha2("content", 256)),
                "holder": F.xxhash64("key", "content"),
            }
        )
        with working_tables(self.spark, "secret-scan") as store:
            references = store(texts.drop("content"))
            blobs = store(
                references.groupBy("blob").agg(
                    F.min("holder").alias("holder"), F.count("*").alias("uses")
                )
            )
            pending = store(self._pending(blobs, rules))
            if not pending.isEmpty():
                pending_texts = texts.join(broadcast_if_small(pending), "holder")
                _scan_new_blobs(pending_texts, rules).write.parquet(
                    next_folder(self.spark, self.folder, "scan")
                )

            cached_findings = blobs.join(self._merged("findings"), "blob", "left")
            active_findings = store(
                cached_findings.select(
                    "blob",
                    "uses",
                    _filter_active_findings("findings", rules).alias("findings"),
                )
            )
            results = salted_lookup(
                references, active_findings, "blob", "uses", spread_by="holder"
            )
            key_columns = [
                F.col("key")[key].alias(key)
                for key in keys
                if key.lower() not in ("blob", "findings")
            ]
            return stored(results.select(*key_columns, "blob", "findings"))

    def _merged(self, column: str) -> DataFrame:
        non_empty = self.entries().filter(F.size(column) > 0)
        return non_empty.groupBy("blob").agg(
            F.flatten(F.collect_list(column)).alias(column)
        )

    def _pending(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return one representative row hash (``holder``) per blob that needs scanning, with a ``due`` flag per rule."""
        cached_versions = F.coalesce("rule_versions", F.array())
        pending_flags = F.array(
            *(~F.array_contains(cached_versions, rule.version) for rule in rules)
        )
        scan_status = blobs.join(self._merged("rule_versions"), "blob", "left").select(
            "holder", pending_flags.alias("due")
        )
        return scan_status.filter(F.array_contains("due", True))


def _scan_new_blobs(pending_texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run the pending rules on each blob and return the new cache entries.

    Spark's regex extraction returns no offsets, so they are computed as running sums of match and gap lengths.
    """
    is_pending = {rule: F.col("due")[index] for index, rule in enumerate(rules)}
    applied_versions = F.array_compact(
        F.array(*(F.when(is_pending[rule], rule.version) for rule in rules))
    )
    rule_matches = [
        F.when(
            is_pending[rule] & F.col("content").rlike(rule.pattern),
            _extract_matches(rule),
        )
        for rule in rules
    ]
    all_matches = F.flatten(F.array_compact(F.array(*rule_matches)))
    scanned = pending_texts.select(
        "blob", applied_versions.alias("rule_versions"), all_matches.alias("matches")
    )
    matches = scanned.select(
        "blob", "rule_versions", F.inline_outer("matches")
    ).distinct()

    offset_window = Window.partitionBy("blob", "rule_versions", "rule_version").orderBy(
        "number"
    )
    with_offsets = matches.repartition("blob").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(offset_window)
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    findings = F.collect_list(F.when(F.col("long_enough"), finding))
    return with_offsets.groupBy("blob", "rule_versions").agg(findings.alias("findings"))


def _extract_matches(rule: Rule) -> Column:
    """Return the length of each match and of the gap before it.

    The text after the last match produces one extra element, with null match fields.
    """
    segments = F.arrays_zip(
        F.split("content", rule.pattern).alias("gap"),
        F.regexp_extract_all("content", F.lit(rule.pattern), 0).alias("match"),
        F.regexp_extract_all("content", F.lit(rule.pattern), rule.group).alias(
            "secret"
        ),
    )
    return F.transform(
        segments,
        lambda segment, index: F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            (F.length(segment["secret"]) >= rule.min_length).alias("long_enough"),
        ),
    )


def _filter_active_findings(findings_column: str, rules: Sequence[Rule]) -> Column:
    """Keep only the findings from the current versions of ``rules``, sorted by start and then by rule order."""
    versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])

    def to_sort_key(finding: Column) -> Column:
        rule_position = F.array_position(versions, finding["rule_version"]).cast("int")
        return F.struct(
            finding["start"].alias("start"),
            rule_position.alias("rule"),
            finding["end"].alias("end"),
        )

    def resolve_kind(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["rule"])
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    active_findings = F.filter(
        F.transform(findings_column, to_sort_key), lambda finding: finding["rule"] > 0
    )
    return F.coalesce(
        F.transform(F.sort_array(active_findings), resolve_kind), F.array()
    )
