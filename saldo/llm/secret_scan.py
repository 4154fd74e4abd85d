"""Incremental secret scanning across all file versions, deduplicated by content and rule.

A *blob* is a text identified by its SHA-256. The ledger records which rule versions have been applied to each blob
and the offsets of their findings; it never stores the secrets themselves. Each run scans only the (blob, rule version)
pairs missing from the ledger, appends the results, and joins both existing and new findings back to the input rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.columns import sql_list, named_columns, quoted
from saldo.llm.groups import add_salt, aggregate_salted_groups, join_group_values
from saldo.llm.secret_rules import DEFAULT_RULES, SecretRule
from saldo.llm.spans import mask_spans
from saldo.operators.ordered import THROUGH_CURRENT_ROW, over
from saldo.session import checkpoint, checkpoint_counted
from saldo.sources import files
from saldo.sources.tables import local_table

_BLOB_HASH = "unhex(sha2(coalesce(text, ''), 256))"
_SMALL_BLOB_COUNT = 20_000
_MERGED_SUFFIX = "-merged"
_TABLE_SCHEMAS = {
    "scanned": "blob binary, rule_versions array<bigint>",
    "findings": "blob binary, rule_version bigint, start int, end int",
}


class BlobLedger:
    """Scan state stored as two tables per run. A run needs a commit marker to be visible, so partial runs are ignored.

    When there are more than ``max_runs`` runs, they are compacted into one whose marker lists the runs it replaces.
    Replaced runs are no longer read, but are not deleted because an in-progress scan may still need them.
    """

    def __init__(self, spark: SparkSession, folder: str, max_runs: int = 32) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._max_runs = max_runs

    def runs(self) -> list[str]:
        """Return the folder names under ``runs`` that are committed and have not been replaced by compaction."""
        marker_dir = f"{self._folder}/committed"
        committed = [
            run
            for run in files.list_names(self._spark, marker_dir)
            if not run.startswith("_")
        ]
        merge_markers = (
            files.read_first_line(self._spark, f"{marker_dir}/{run}")
            for run in committed
            if run.endswith(_MERGED_SUFFIX)
        )
        replaced = {run for marker in merge_markers for run in marker.decode().split()}
        return [run for run in committed if run not in replaced]

    def scanned(self) -> DataFrame:
        """Return the ``rule_versions`` applied to each ``blob``, with one row per run and blob."""
        return self._read("scanned", self.runs())

    def findings(self) -> DataFrame:
        """Return one row per finding: ``blob``, ``rule_version``, ``start`` and ``end``."""
        return self._read("findings", self.runs())

    def add(self, scanned: DataFrame, findings: DataFrame) -> None:
        self._commit(scanned, findings)
        if len(runs := self.runs()) > self._max_runs:
            merged = _collect_rule_versions(
                self._read("scanned", runs), "rule_versions"
            )
            self._commit(merged, self._read("findings", runs).distinct(), replaced=runs)

    def _commit(
        self, scanned: DataFrame, findings: DataFrame, replaced: Sequence[str] = ()
    ) -> None:
        run = uuid.uuid4().hex + (_MERGED_SUFFIX if replaced else "")
        scanned.write.parquet(f"{self._folder}/runs/{run}/scanned")
        findings.write.parquet(f"{self._folder}/runs/{run}/findings")
        files.create_text(
            self._spark, f"{self._folder}/committed", run, " ".join(replaced)
        )

    def _read(self, table: str, runs: Sequence[str]) -> DataFrame:
        if not runs:
            return local_table(self._spark, [], _TABLE_SCHEMAS[table])
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            *(f"{self._folder}/runs/{run}/{table}" for run in runs)
        )


def scan_history(
    versions: DataFrame,
    ledger: BlobLedger,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan ``versions`` incrementally, update ``ledger``, and return each row's ``keys``, ``blob`` and ``findings``.

    ``keys`` identify the source of each ``text``, such as repository, commit and path. Findings have ``kind``,
    ``start`` and ``end`` (code points, end exclusive) and are sorted by start, then by position in ``rules``. Findings
    from rules no longer in ``rules`` remain in the ledger but are not returned. Null text is treated as the empty
    blob. Rows with null or duplicate keys are handled like any other row.
    """
    occurrences, blob_findings = _update_ledger(
        ledger, _add_content_hashes(versions, keys), rules
    )
    return join_group_values(occurrences, blob_findings, ["blob"]).selectExpr(
        "place.*", "lower(hex(blob)) AS blob", "coalesce(findings, array()) AS findings"
    )


def redact_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Replace each ``scan_history`` finding in ``text`` with ``placeholder``, merging overlapping findings.

    Text without findings, including null or empty text, is left unchanged, as are all other columns.
    """
    hashed = _add_content_hashes(versions, keys, row="struct(*)")
    _, blob_findings = _update_ledger(ledger, hashed.drop("row"), rules)
    joined = join_group_values(
        add_salt(hashed.drop("text"), "origin"), blob_findings, ["blob"]
    )
    (text,) = named_columns(
        text=f"IF(findings IS NULL, row.text, {mask_spans('row.text', 'findings', placeholder)})"
    )
    return joined.select(joined["row"].withField("text", text).alias("row")).select(
        "row.*"
    )


def _add_content_hashes(
    versions: DataFrame, keys: Sequence[str], **extra_columns: str
) -> DataFrame:
    """Select ``text``, its content hash (``blob``), a struct of the keys (``place``) and the key hash (``origin``)."""
    key_columns = sql_list(f"`{key}`" for key in keys)
    hashed = versions.select(
        *named_columns(
            place=f"struct({key_columns})",
            blob=_BLOB_HASH,
            text="text",
            **extra_columns,
        )
    )
    return hashed.selectExpr("*", "xxhash64(place) AS origin")


def _collect_rule_versions(scanned: DataFrame, output_col: str) -> DataFrame:
    """Collect the distinct rule versions applied to each ``blob`` into ``output_col``."""
    return scanned.groupBy("blob").agg(
        *named_columns(
            **{output_col: "array_distinct(flatten(collect_set(rule_versions)))"}
        )
    )


def _update_ledger(
    ledger: BlobLedger, hashed: DataFrame, rules: Sequence[SecretRule]
) -> tuple[DataFrame, DataFrame]:
    """Run the scans missing from ``ledger``. Return salted blob occurrences and the blob groups with ``findings``."""
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("give at least one rule, and each only once")
    occurrences = add_salt(checkpoint(hashed.drop("text")), "origin")
    blobs = checkpoint(
        aggregate_salted_groups(occurrences, ["blob"], origin="min(origin)")
    )

    active_versions = f"array({sql_list(f'{rule.version}L' for rule in rules)})"
    pending = blobs.join(
        _collect_rule_versions(ledger.scanned(), "seen"), "blob", "left"
    ).selectExpr(
        "blob",
        "origin",
        f"array_except({active_versions}, coalesce(seen, array())) AS rule_versions",
    )
    pending, pending_count = checkpoint_counted(
        pending.filter("size(rule_versions) > 0")
    )
    if pending_count:
        # Scan one row per blob. When few blobs are pending, broadcast them to avoid shuffling the texts.
        build_side = pending.hint(
            "broadcast" if pending_count <= _SMALL_BLOB_COUNT else "shuffle_hash"
        )
        ledger.add(
            pending.drop("origin"),
            _scan_texts(
                hashed.drop("place").join(build_side, ["blob", "origin"]), rules
            ),
        )

    kinds = f"array({sql_list(quoted(rule.kind) for rule in rules)})"
    ranked = ledger.findings().selectExpr(
        "*", f"INT(array_position({active_versions}, rule_version)) AS rule"
    )
    to_span = f"found -> struct({kinds}[found.rule - 1] AS kind, found.start AS start, found.end AS end)"
    blob_findings = (
        ranked.filter("rule > 0")
        .groupBy("blob")
        .agg(
            *named_columns(
                findings=f"transform(sort_array(collect_set(struct(start, rule, end))), {to_span})"
            )
        )
    )
    return occurrences, blobs.drop("origin").join(blob_findings, "blob")


def _scan_texts(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each text with the rules listed in its ``rule_versions`` and return the findings.

    Spark SQL returns regex matches and the gaps between them, but not their offsets. Offsets are computed as a
    running sum of those lengths, over the few match rows rather than over the text itself.
    """
    segments = sql_list(_match_segments(rule) for rule in rules)
    # Rows with identical keys and text are indistinguishable before the scan, so deduplicate their matches here.
    matches = texts.selectExpr("blob", f"inline(concat({segments}))").distinct()
    end_offset = f"INT(sum(gap + length) {over(['blob', 'rule_version'], ['number'], THROUGH_CURRENT_ROW)})"
    return (
        matches.selectExpr("*", f"{end_offset} AS end")
        .filter("valid")
        .selectExpr("blob", "rule_version", "end - length AS start", "end")
    )


def _match_segments(rule: SecretRule) -> str:
    """Build a SQL array with each match's index (``number``), preceding ``gap``, ``length`` and ``valid`` flag."""
    pattern = quoted(rule.pattern)
    matches = sql_list(
        f"regexp_extract_all(text, {pattern}, {group})" for group in (0, rule.group)
    )
    parts = f"""CAST(arrays_zip(split(text, {pattern}, -1), {matches})
        AS ARRAY<STRUCT<gap STRING, whole STRING, value STRING>>)"""
    to_segment = f"""(part, number) -> struct(
        {rule.version}L AS rule_version, number AS number, length(part.gap) AS gap, length(part.whole) AS length,
        length(part.value) >= {rule.min_length} AS valid)"""
    should_scan = (
        f"array_contains(rule_versions, {rule.version}L) AND text RLIKE {pattern}"
    )
    return f"IF({should_scan}, transform(filter({parts}, part -> part.whole IS NOT NULL), {to_segment}), array())"
