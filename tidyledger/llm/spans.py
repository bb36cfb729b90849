"""SQL expressions for finding, formatting and masking text spans entirely in the JVM.

A span is a struct whose first fields are `start`, `rank`, `end` and `kind`. Offsets are 0-based code
point positions, and `end` is exclusive. `rank` is the index of the span's kind in its rule set, so
sorting an array of spans orders them by start, then by kind.
"""

from __future__ import annotations

from collections.abc import Iterable

from tidyledger.functions.bindings import let
from tidyledger.functions.text import literal, literals
from tidyledger.llm.expressions import prefix_scan


def find_matches(text: str, pattern: str) -> str:
    """Return SQL for the leftmost non-overlapping matches of `pattern` in `text`.

    Each match has `start`, `end`, `value`, and the text `before` and `after` it up to the adjacent match.
    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps
    between them. As a result, `pattern` must not match the empty string.
    """
    matches_expr = let(
        """transform(found, (value, i) -> named_struct(
            'start', ends[i] - length(value), 'end', ends[i], 'value', value,
            'before', gaps[i], 'after', gaps[i + 1]))""",
        gaps=f"split({text}, {literal(pattern)})",
        steps="transform(found, (value, i) -> length(gaps[i]) + length(value))",
        ends=prefix_scan("steps", "{0} + {1}"),
    )
    return let(
        f"if(size(found) > 0, {matches_expr}, array())",
        found=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
    )


def filter_by_kind(spans: str, kinds: Iterable[str]) -> str:
    """Return SQL that filters `spans` to the given `kinds`."""
    return f"filter({spans}, span -> span.kind IN ({literals(kinds)}))"


def format_spans(spans: str) -> str:
    """Return SQL that formats `spans` as comma-separated `kind:start:end` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def mask_spans(text: str, spans: str) -> str:
    """Return SQL that replaces each span in `text` with its kind, e.g. `[EMAIL]`. `spans` must be sorted.

    Overlapping spans are merged and labelled with the first span's kind. Text without spans is unchanged.
    """

    def slice_text(start: str, stop: str) -> str:
        # Indexing a character array keeps this linear; `substr` would rescan the text from the start for every span.
        return f"if({start} < {stop}, array_join(transform(sequence({start}, {stop} - 1), at -> letters[at]), ''), '')"

    prev_end = "if(i = 0, 0, reach[i - 1])"
    segment = f"if(span.start < {prev_end}, '', concat({slice_text(prev_end, 'span.start')}, '[', upper(span.kind), ']'))"
    suffix = slice_text("element_at(reach, -1)", "size(letters)")
    masked_expr = let(
        f"concat(array_join(transform(to_mask, (span, i) -> {segment}), ''), {suffix})",
        letters="split(unmasked, '')",
        ends="transform(to_mask, span -> span.end)",
        reach=prefix_scan("ends", "greatest({0}, {1})"),
    )
    return let(
        f"if(size(to_mask) > 0, {masked_expr}, unmasked)", to_mask=spans, unmasked=text
    )
