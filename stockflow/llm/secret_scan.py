"""Incremental secret scanning over every version of every file.

The ledger identifies each file version by its blob (the SHA-256 of its text) and records which rule
versions each blob has been scanned with. A scan only evaluates unrecorded (blob, rule) pairs, so
copies, reverts and unchanged files only need hashing, and a new or changed rule does not rerun the
others. Findings are stored per blob and joined back to all paths on read. The ledger stores only
locations, never text or secrets. The implementation uses only built-in Spark SQL functions.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from stockflow.functions.columns import alias_columns
from stockflow.operators.joins import lookup_join
from stockflow.sources.schemas import LONG, STRING, Table, schema
from stockflow.sources.scratch import materialize, scratch_scope
from stockflow.sources.store import TableStore, append

BLOB_TYPE = BinaryType()
PATHS = Table("blob_paths", schema(path=STRING, version=LONG, blob=BLOB_TYPE))
SCANS = Table("blob_scans", schema(blob=BLOB_TYPE, rules=ArrayType(STRING)))
FINDINGS = Table(
    "blob_findings", schema(blob=BLOB_TYPE, rule=STRING, start=LONG, end=LONG)
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    A match whose capture ``group`` is shorter than ``min_length`` is dropped, but still consumes
    its text. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to secret-like names, cloud access key ids, and long hexadecimal keys.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, min_length=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _match_lengths(rule: Rule) -> Column:
    """Return the preceding gap, match and capture group lengths for each match in ``text``."""

    def string_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def group_lengths(group: int) -> Column:
        return string_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), group))

    gap_lengths = string_lengths(F.split("text", rule.pattern))
    should_extract = F.array_contains("rules", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    length_cols = alias_columns(
        gap=gap_lengths, length=group_lengths(0), secret=group_lengths(rule.group)
    )
    return F.when(should_extract, F.arrays_zip(*length_cols))


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each blob's pending ``rules`` on its ``text``.

    Spark has no function that returns all match offsets, so they are computed as the running sum
    of the match lengths and the gaps between matches.
    """
    rule_structs = [
        F.struct(
            *alias_columns(
                rule=F.lit(r.version),
                shortest=F.lit(r.min_length),
                matches=_match_lengths(r),
            )
        )
        for r in rules
    ]
    scanned_df = blobs_df.select("blob", F.inline(F.array(*rule_structs)))
    matches_df = scanned_df.select(
        "*", F.posexplode("matches").alias("n", "match")
    ).drop("matches")
    matches_df = (
        matches_df.select("*", "match.*")
        .drop("match")
        .repartition("blob", "rule")
        .distinct()
    )
    running_window = Window.partitionBy("blob", "rule").orderBy("n")
    offsets_df = matches_df.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
    )
    valid_df = offsets_df.where(F.col("secret") >= F.col("shortest"))
    return valid_df.withColumn("start", F.col("end") - F.col("length"))


class SecretLedger:
    """Tracks paths, scans and findings in a table store for a given rule set."""

    def __init__(self, store: TableStore, rules: Sequence[Rule] = RULES):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("a scan needs rules, each of its own kind")
        self.store = store
        self.rules = rules

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _due(self, blobs_df: DataFrame) -> DataFrame:
        """Return the blobs with pending rules, listing those rule versions in ``rules``."""
        scans_by_blob = self.store.read(SCANS).groupBy("blob")
        scanned_df = scans_by_blob.agg(F.flatten(F.collect_list("rules")).alias("seen"))
        pending_rules = F.array_except(
            self._rule_versions(), F.coalesce("seen", F.array())
        )
        pending_df = (
            lookup_join(blobs_df, scanned_df, "blob")
            .withColumn("rules", pending_rules)
            .drop("seen")
        )
        return pending_df.where(F.size("rules") > 0)

    @scratch_scope()
    def scan(self, versions_df: DataFrame) -> None:
        """Atomically record ``path``, ``version`` and ``text`` rows and scan the pending blobs.

        Null text is treated as empty, and a null path or version as an ordinary value. Duplicate
        rows are recorded once; different texts with the same path and version are all kept.
        The operation is idempotent, empty input is a no-op, and other columns are ignored. Even a
        very long text is scanned in a single task, once per rule.
        """
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        key_cols = [F.col("path").cast("string"), F.col("version").cast("bigint")]
        texts_df = versions_df.select(
            *key_cols, *alias_columns(text=text, blob=F.unhex(F.sha2(text, 256)))
        )
        # Join texts on (blob, holder) to avoid the skew of sending all copies of a blob to one task.
        texts_df = texts_df.withColumn("holder", F.xxhash64("path", "version"))
        paths_df = materialize(texts_df.drop("text"))
        pending_df = materialize(
            self._due(
                paths_df.groupBy("blob").agg(*alias_columns(holder=F.min("holder")))
            )
        )
        self.store.commit(
            f"scan:{len(self.store.batches(SCANS))}",
            self.store.append_unseen(PATHS, paths_df),
            append(SCANS, pending_df),
            append(
                FINDINGS,
                _scan_blobs(
                    lookup_join(texts_df, pending_df, ["blob", "holder"], "inner"),
                    self.rules,
                ),
            ),
        )

    def unscanned(self) -> DataFrame:
        """Return the file versions that must be passed to ``scan`` again after a rule change."""
        return self._due(self.store.read(PATHS))

    def findings(self) -> DataFrame:
        """Return every recorded ``path`` and ``version`` with its ``blob`` and ``spans``, if any.

        A span holds the ``kind``, ``start`` and exclusive ``end`` of a full match, as zero-based
        code point offsets. Spans are sorted by start, then by rule order.
        """
        rule_order = F.array_position(self._rule_versions(), F.col("rule")).cast("int")
        current_df = (
            self.store.read(FINDINGS)
            .withColumn("order", rule_order)
            .where(F.col("order") > 0)
        )
        kinds = F.lit([rule.kind for rule in self.rules])

        def to_span(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["order"])
            return F.struct(
                *alias_columns(kind=kind, start=finding["start"], end=finding["end"])
            )

        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", "order", "end"))
        )
        spans_df = current_df.groupBy("blob").agg(
            F.transform(sorted_findings, to_span).alias("spans")
        )
        joined_df = lookup_join(self.store.read(PATHS), spans_df, "blob")
        return joined_df.withColumn("spans", F.coalesce("spans", F.array()))
