"""SQL expression helpers that operate on a single document."""

from __future__ import annotations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: str) -> str:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD_PATTERN}', 0)"


def word_count(text: str) -> str:
    """Count the words produced by `split_words`."""
    return f"bigint(size({split_words(text)}))"


def prefix_scan(values: str, combine_template: str) -> str:
    """Return the inclusive prefix scan of the array variable `values`.

    `combine_template` combines an earlier value `{0}` with a later value `{1}`. The stride doubles
    in each pass, so n elements take O(n log n) steps. Appending one running total at a time would
    copy the array n times.
    """
    combine_expr = combine_template.format(
        "totals[place - shiftleft(1, pass)]", "total"
    )
    return f"""aggregate(
        sequence(0, int(log2(size({values}) + 1))),
        {values},
        (totals, pass) -> transform(totals, (total, place) -> if(place < shiftleft(1, pass), total, {combine_expr})))"""
