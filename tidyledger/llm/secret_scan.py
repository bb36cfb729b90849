"""Incremental credential scanning across all file versions, deduplicated by content.

Each version's text is a blob addressed by its SHA-256. A ledger records which rule versions have been
applied to which blobs, and where they matched. A scan evaluates only the (blob, rule) pairs missing from
the ledger, then joins the ledger back to all versions. Tasks run SQL functions only.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tidyledger.functions.bindings import let
from tidyledger.functions.text import literal, literals
from tidyledger.llm.spans import mask_spans, find_matches
from tidyledger.llm.tables import left_join_by_key, lean_execution, stored
from tidyledger.operators.frames import aggregate, comma_join, with_columns
from tidyledger.storage import SUCCESS_MARKER_OPTIONS, glob, escape_glob

LEDGER_SCHEMA = "blob_id binary, rule_ids array<string>, findings array<struct<rule_id string, start int, end int>>"
BLOB_ID_EXPR = "unhex(sha2(coalesce(text, ''), 256))"


@dataclass(frozen=True)
class SecretRule:
    """Flags matches of `pattern` that also match `confirm` and have at least `min_entropy` bits per character."""

    kind: str
    pattern: str
    confirm: str = ""
    min_entropy: float = 0.0

    @property
    def id(self) -> str:
        """The rule's kind plus a hash of its definition, so editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        confirm=r"""\A[^:=]++[:=] *+["']?+.{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}+"),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
)

RULES = (
    *CORE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+",
    ),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@$<{*][^\s/@]{5,}+(?=@)"),
    SecretRule(
        "service_token",
        r"(?=[gxsr])(?<![A-Za-z0-9])(?:gh[pousr]_|glpat-|xox[abpr]-|[sr]k_live_)[A-Za-z0-9_-]{20,}+",
        min_entropy=3.0,
    ),
)


class SecretLedger:
    """Append-only scan results under `path` on shared storage. Stores offsets, never the secrets themselves.

    Each scan writes its own directory, which is read only once it has a `_SUCCESS` marker. An
    interrupted scan is therefore redone, and concurrent scans at worst duplicate some work.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.rules = tuple(rules)
        self._rule_ids = f"array({literals(rule.id for rule in rules)})"

    def entries(self) -> DataFrame:
        """Return one row per blob and completed scan: `blob_id`, the applied `rule_ids`, and their `findings`."""
        markers = glob(self.spark, f"{escape_glob(self.path)}/scan-*/_SUCCESS")
        committed_paths = [
            escape_glob(marker.removesuffix("/_SUCCESS")) for marker in markers
        ]
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*committed_paths)

    def pending(self, versions: DataFrame) -> DataFrame:
        """Return the `blob_id` and unapplied `rule_ids` of each blob in `versions` that still needs scanning."""
        blobs = versions.selectExpr(f"{BLOB_ID_EXPR} AS blob_id").distinct()
        applied_df = aggregate(
            self.entries(), ["blob_id"], seen="flatten(collect_set(rule_ids))"
        )
        pending_expr = (
            f"array_except({self._rule_ids}, coalesce(seen, array())) AS rule_ids"
        )
        return (
            blobs.join(applied_df, "blob_id", "left")
            .selectExpr("blob_id", pending_expr)
            .where("size(rule_ids) > 0")
        )

    def update(self, versions: DataFrame) -> None:
        """Apply pending rules to the blobs in `versions` and append the results to the ledger."""
        pending_df = stored(self.pending(versions), "pending-blobs")
        if pending_df.isEmpty():
            return
        # Duplicates are dropped map-side, before the shuffle. If few blobs are pending, Spark pushes the
        # semi join below the deduplication, so already scanned texts are not shuffled at all.
        blobs = versions.selectExpr(
            f"{BLOB_ID_EXPR} AS blob_id", "text"
        ).dropDuplicates(["blob_id"])
        blobs = blobs.join(pending_df.select("blob_id"), "blob_id", "semi").join(
            pending_df, "blob_id"
        )
        entries = blobs.selectExpr(
            "blob_id",
            "rule_ids",
            f"concat({comma_join(map(_findings, self.rules))}) AS findings",
        )
        with lean_execution(self.spark):
            entries.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                f"{self.path}/scan-{uuid.uuid4().hex}"
            )

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and return every row of `versions` with the `secret_spans` found in its full `text`.

        Other columns, such as a path or revision, are passed through unchanged; an existing
        `secret_spans` column is replaced. Null text is treated as the empty blob and has no spans.
        Duplicate rows are preserved. Findings from rules that have since been edited or removed are
        excluded. Empty input returns an empty DataFrame and leaves the ledger unchanged.
        """
        self.update(versions)
        kinds_expr = f"array({literals(rule.kind for rule in self.rules)})"
        findings = self.entries().selectExpr("blob_id AS key", "inline(findings)")
        findings = with_columns(
            findings, rank=f"int(array_position({self._rule_ids}, rule_id)) - 1"
        ).where("rank >= 0")
        span_expr = f"struct(start, rank, end, {kinds_expr}[rank] AS kind)"
        spans_df = stored(
            aggregate(
                findings, ["key"], secret_spans=f"sort_array(collect_set({span_expr}))"
            ),
            "secrets",
        )
        joined_df = left_join_by_key(
            versions.drop("secret_spans"), BLOB_ID_EXPR, spans_df
        )
        return with_columns(joined_df, secret_spans="coalesce(secret_spans, array())")

    def redact(self, versions: DataFrame) -> DataFrame:
        """Run `scan` and replace each secret in `text` with its kind. Span offsets refer to the original text."""
        return with_columns(
            self.scan(versions), text=mask_spans("text", "secret_spans")
        )


def entropy(value: str) -> str:
    """Return SQL for the Shannon entropy of `value`, in bits per character."""
    probability = f"1 - length(replace({value}, letter)) / length({value})"
    merge_expr = let("bits - share * log2(share)", share=probability)
    return f"aggregate(array_distinct(split({value}, '')), 0D, (bits, letter) -> {merge_expr})"


def _findings(rule: SecretRule) -> str:
    matches = find_matches("text", rule.pattern)
    if rule.confirm:
        matches = f"filter({matches}, hit -> hit.value RLIKE {literal(rule.confirm)})"
    if rule.min_entropy:
        matches = (
            f"filter({matches}, hit -> {entropy('hit.value')} >= {rule.min_entropy!r}D)"
        )
    finding = f"named_struct('rule_id', {literal(rule.id)}, 'start', hit.start, 'end', hit.end)"
    return f"if(array_contains(rule_ids, {literal(rule.id)}), transform({matches}, hit -> {finding}), array())"
