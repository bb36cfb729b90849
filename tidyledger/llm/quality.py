"""Text quality filters: per-document metrics and per-host boilerplate removal.

Boilerplate such as menus, footers and notices appears as lines shared by many documents from one host.
Detection counts line hashes, so it does not shuffle the text. Tasks run SQL functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidyledger.functions.bindings import let
from tidyledger.functions.text import quoted
from tidyledger.llm.expressions import WORD_PATTERN, split_words
from tidyledger.llm.tables import (
    left_join_by_key,
    row_key,
    stored,
    materialize_with_cleanup,
)
from tidyledger.operators.frames import (
    aggregate,
    row_hash,
    unique_column_name,
    with_columns,
)
from tidyledger.operators.lookup import salted_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_LINES_EXPR = r"split(text, '\n')"


@dataclass(frozen=True)
class BoilerplateLimits:
    """Thresholds for removing boilerplate lines and flagging documents as `depleted`.

    A line is removed if it appears in more than `max_documents` documents from its host. On small hosts
    it is also removed if it appears in at least `min_documents` and more than `max_share` of the host's
    documents. A document is `depleted` if less than `min_remaining_share` of its normalised characters remain.
    """

    max_documents: int = 20
    min_documents: int = 5
    max_share: float = 0.3
    min_remaining_share: float = 0.5


def text_metrics(text: str) -> str:
    """Return a SQL expression for a struct of counts over the full `text`; all are 0 for a null text.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols` (markup characters),
    `n_dup_lines` (lines that contain a word and duplicate an earlier line) and `n_repeat_words`
    (words covered by a repeated trigram).
    """
    return let(
        f"""named_struct(
            'n_words', bigint(size(tokens)),
            'word_chars', bigint(length(concat_ws('', tokens))),
            'n_symbols', bigint(length(regexp_replace(whole, '[^#*$%&|<>]+', ''))),
            'n_dup_lines', bigint(size(filled) - size(array_distinct(filled))),
            'n_repeat_words', bigint(if(size(tokens) > 3, {_repeated_words("tokens")}, 0)))""",
        whole=f"coalesce({text}, '')",
        tokens=split_words("whole"),
        filled=rf"filter(split(whole, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
    )


def fails_quality_checks(metrics: str) -> str:
    """Return a SQL predicate on a `text_metrics` struct that is true if the text is too short or too repetitive."""
    too_repetitive = (
        f"100 * {metrics}.n_repeat_words > {MAX_REPEATED_PERCENT} * {metrics}.n_words"
    )
    return f"({metrics}.n_words < {MIN_WORDS} OR {too_repetitive})"


def normalised_line(line: str) -> str:
    """Return SQL to normalise `line` for comparison: strip punctuation and spaces, lowercase, and map numbers to 0."""
    return rf"regexp_replace(lower(regexp_replace({line}, r'[^\p{{L}}\p{{M}}\p{{N}}]+', '')), r'\p{{N}}+', '0')"


def remove_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateLimits = BoilerplateLimits(),
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines` and `depleted` to `docs`, which needs `doc_id`, `text` and `host_col`.

    Existing output columns are replaced and all others pass through. A line counts once per document.
    Rows with the same id, host and text count as one document and get the same result. Null hosts are
    grouped as one host. Lines without a letter or digit are neither counted nor removed. Texts without
    boilerplate, including null and empty ones, are unchanged and not flagged as `depleted`. Empty
    input produces empty output.
    """
    key = row_key("doc_id", quoted(host_col), "text")
    host_hash = row_hash([quoted(host_col)])
    keyed_docs = docs.selectExpr(f"{key} AS key", f"{host_hash} AS host", "text")
    removed_lines = materialize_with_cleanup(
        docs.sparkSession,
        "removed-lines",
        lambda: _find_removed_lines(keyed_docs, limits),
    )
    removed_indices_col = unique_column_name("_removed_places", docs)
    joined = left_join_by_key(
        docs.drop("depleted"),
        key,
        removed_lines.withColumnRenamed("places", removed_indices_col),
    )
    clean_text_expr = let(
        rf"array_join(transform(array_except(sequence(0, size(lines) - 1), {removed_indices_col}), place -> lines[place]), '\n')",
        lines=_LINES_EXPR,
    )
    return with_columns(
        joined,
        clean_text=f"if({removed_indices_col} IS NULL, text, {clean_text_expr})",
        n_removed_lines=f"bigint(coalesce(array_size({removed_indices_col}), 0))",
        depleted="coalesce(depleted, false)",
    ).drop(removed_indices_col)


def _find_removed_lines(docs: DataFrame, limits: BoilerplateLimits) -> DataFrame:
    """Return `key`, `places` (indices of the removed lines) and `depleted` for documents containing boilerplate."""
    lines = stored(_hash_lines(docs), "lines")
    host_sizes = stored(
        aggregate(docs, ["host"], host_documents="count(DISTINCT key)"), "host-sizes"
    )
    doc_frequencies = aggregate(
        lines, ["host", "line"], documents="count(DISTINCT key)"
    )
    doc_frequencies = stored(
        doc_frequencies.where(
            f"documents >= {min(limits.min_documents, limits.max_documents + 1)}"
        ),
        "line-counts",
    )
    frequent_lines = salted_join(
        doc_frequencies, host_sizes, ["host"], "inner", never_null=["host"]
    ).where(
        f"documents > {limits.max_documents} OR documents > {limits.max_share} * host_documents"
    )
    frequent_lines = stored(frequent_lines.select("host", "line"), "frequent-lines")
    removed_lines = salted_join(
        lines, frequent_lines, ["host", "line"], "semi", never_null=["host", "line"]
    )
    return aggregate(
        removed_lines.select("key", "place", "chars", "text_chars").distinct(),
        ["key", "text_chars"],
        places="collect_list(place)",
        depleted=f"text_chars - sum(chars) < {limits.min_remaining_share} * text_chars",
    ).drop("text_chars")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the hash, index (`place`) and normalised line and text lengths for each line with a letter or digit."""
    line_structs = let(
        "transform(forms, (form, place) -> struct(xxhash64(form) AS line, place, length(form) AS chars, text_chars))",
        forms=f"transform({_LINES_EXPR}, line -> {normalised_line('line')})",
        text_chars="length(concat_ws('', forms))",
    )
    return docs.selectExpr(
        "key", "host", f"inline({line_structs}) AS (line, place, chars, text_chars)"
    ).where("chars > 0")


def _repeated_words(tokens: str) -> str:
    """Return SQL counting words in repeated trigrams. Candidates get a position suffix and are sorted to find duplicates."""
    trigram_with_position = (
        f"concat_ws(' ', {tokens}[i], {tokens}[i + 1], {tokens}[i + 2], string(i))"
    )
    return let(
        "size(array_distinct(flatten(transform(starts, start -> array(start, start + 1, start + 2)))))",
        runs=f"sort_array(transform({_candidate_repeat_positions(tokens)}, i -> {trigram_with_position}))",
        phrases="transform(runs, run -> substring_index(run, ' ', 3))",
        repeated="filter(runs, (run, i) -> phrases[i] = get(phrases, i - 1) OR phrases[i] = get(phrases, i + 1))",
        starts="transform(repeated, run -> int(substring_index(run, ' ', -1)))",
    )


def _candidate_repeat_positions(tokens: str) -> str:
    """Return SQL for the positions of trigrams with a duplicate hash, so most trigrams are never built as strings.

    Each trigram is packed into a bigint with its hash in the upper 32 bits and its position in the lower 32.
    """
    packed_hash = (
        f"shiftleft(xxhash64({tokens}[i], {tokens}[i + 1], {tokens}[i + 2]), 32) | i"
    )
    has_duplicate_hash = " OR ".join(
        f"shiftright(mark ^ get(marks, i {sign} 1), 32) = 0" for sign in "-+"
    )
    return let(
        f"transform(filter(marks, (mark, i) -> {has_duplicate_hash}), mark -> int(mark & {2**32 - 1}))",
        marks=f"sort_array(transform(sequence(0, size({tokens}) - 3), i -> {packed_hash}))",
    )
