"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust the score.

Detection is a single SQL expression over the text, so it needs no shuffle or Python UDFs.
The patterns run in linear time: they are anchored at the start of a character run, and their
repeated groups are possessive, which also prevents stack overflows in Java's regex engine.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidyledger.functions.bindings import let
from tidyledger.functions.text import literal
from tidyledger.llm.spans import mask_spans, find_matches
from tidyledger.operators.frames import comma_join, with_columns

# Confidence scores are on a 100-point scale.
MIN_SCORE = 50
CONTEXT_SCORE_BOOST = 35
NEGATIVE_CONTEXT_PENALTY = 20
CONTEXT_CHARACTERS = 40

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def _extract_digits(value: str) -> str:
    return f"transform(regexp_extract_all({value}, '[0-9]', 0), digit -> int(digit))"


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0L, (total, number) -> total + number)"


def passes_luhn(value: str) -> str:
    """Return a SQL predicate that validates the digits of `value` with the Luhn checksum used by payment cards."""
    weighted_digits = f"transform(reverse({_extract_digits(value)}), (d, place) -> if(place % 2 = 0, d, d * 2 % 10 + d div 5))"
    return f"{_array_sum(weighted_digits)} % 10 = 0"


def passes_mod_97(value: str) -> str:
    """Return a SQL predicate for the IBAN mod-97 check on `value`, using a running remainder to avoid overflow."""
    rotated = f"replace(concat(substr({value}, 5), left({value}, 4)), ' ')"
    remainder_expr = "if(symbol <= '9', rest * 10 + ascii(symbol) - 48, rest * 100 + ascii(symbol) - 55) % 97"
    return f"aggregate(split({rotated}, ''), 0, (rest, symbol) -> {remainder_expr}) = 1"


def passes_routing_check(value: str) -> str:
    """Return a SQL predicate that validates the digits of `value` with the US (ABA) routing number checksum."""
    return f"{_array_sum(f'transform({_extract_digits(value)}, (d, place) -> d * array(3, 7, 1)[place % 3])')} % 10 = 0"


def _has_digit_count(value: str, min_digits: int, max_digits: int) -> str:
    return f"regexp_count({value}, '[0-9]') BETWEEN {min_digits} AND {max_digits}"


def _has_valid_octets(value: str) -> str:
    return rf"forall(split({value}, '[.]'), part -> part RLIKE r'\A0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z')"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type.

    `pattern` finds candidate spans, and `check` builds a validation predicate from the SQL expression
    for the matched text. The base `score` is raised by nearby context words in `cues` and lowered by
    those in `counter_cues`. `trigger` is a cheap prefilter regex; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: int
    check: Callable[[str], str] = lambda value: "true"
    cues: tuple[str, ...] = ()
    counter_cues: tuple[str, ...] = ()
    trigger: str = "[0-9]"


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_REFERENCE_CONTEXT_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")

# These are reported in any context: negative context words lower their score, but not below `MIN_SCORE`.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=85,
        cues=("email", "e-mail", "mail", "contact", "courriel", "correo"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=70,
        check=_has_valid_octets,
        cues=("ip", "address", "host", "server", "client", "login"),
        counter_cues=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        score=75,
        check=lambda value: f"{_has_digit_count(value, 14, 19)} AND {passes_luhn(value)}",
        cues=_CARD_CONTEXT_WORDS,
        counter_cues=_REFERENCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=70,
        check=lambda value: _has_digit_count(value, 10, 15),
        cues=_PHONE_CONTEXT_WORDS,
        counter_cues=_REFERENCE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        "(?=[A-Z][A-Z][0-9])(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])".format(
            "|".join(
                f"(?:{countries.replace(' ', '|')})[0-9][0-9](?: ?[A-Z0-9]){{{length - 4}}}"
                for length, countries in IBAN_LENGTHS.items()
            )
        ),
        score=65,
        check=passes_mod_97,
        cues=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        counter_cues=("tracking", "serial", "sku"),
    ),
    # The remaining patterns are prone to false positives, so they need a context word to reach `MIN_SCORE`.
    Recognizer(
        "card_with_expiry",
        r"(?<![0-9])[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3} [01][0-9]/[0-9]{2,4}(?![0-9])",
        score=45,
        check=lambda value: passes_luhn(
            f"regexp_replace({value}, ' [0-9]+/[0-9]+', '')"
        ),
        cues=_CARD_CONTEXT_WORDS,
        counter_cues=_REFERENCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        score=30,
        cues=_PHONE_CONTEXT_WORDS,
        counter_cues=_REFERENCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "social_security",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=30,
        check=lambda value: f"NOT {value} RLIKE '^(000|666|9)|-00-|-0000'",
        cues=("ssn", "social security", "taxpayer"),
        counter_cues=_REFERENCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "bank_routing",
        r"(?<![A-Za-z0-9])[0-9]{9}(?![A-Za-z0-9])",
        score=20,
        check=passes_routing_check,
        cues=("routing", "aba", "rtn"),
        counter_cues=_REFERENCE_CONTEXT_WORDS,
    ),
)


def personal_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> str:
    """Return a SQL expression for the sorted PII spans in `text` whose `score` is at least `min_score`."""
    spans_by_trigger: dict[str, list[str]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_trigger.setdefault(recognizer.trigger, []).append(
            _scored_spans("searched", recognizer, rank)
        )
    span_arrays = comma_join(
        f"if(searched RLIKE {literal(trigger)}, concat({comma_join(spans)}), array())"
        for trigger, spans in spans_by_trigger.items()
    )
    return let(
        f"sort_array(filter(concat({span_arrays}), span -> span.score >= {min_score:d}))",
        searched=text,
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add or replace the `personal_spans` column with the PII spans found in each row's full `text`.

    Null and empty texts have no spans. Rows are processed independently, so duplicate rows get the
    same result and empty input produces empty output. Spans of different entity types may overlap.
    """
    return with_columns(
        docs, personal_spans=personal_spans("text", recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace PII in `text` with its entity type. Null texts and texts without PII are unchanged."""
    return with_columns(
        docs, text=mask_spans("text", personal_spans("text", recognizers, min_score))
    )


def _scored_spans(text: str, recognizer: Recognizer, rank: int) -> str:
    valid_matches = f"filter({find_matches(text, recognizer.pattern)}, hit -> {recognizer.check('hit.value')})"
    score_expr = f"""least(100, {recognizer.score:d}
        + if({_has_context_word(recognizer.cues)}, {CONTEXT_SCORE_BOOST}, 0)
        - if({_has_context_word(recognizer.counter_cues)}, {NEGATIVE_CONTEXT_PENALTY}, 0))"""
    return f"""transform({valid_matches}, hit -> named_struct(
        'start', hit.start, 'rank', {rank}, 'end', hit.end, 'kind', {literal(recognizer.kind)}, 'score', {score_expr}))"""


def _has_context_word(words: Sequence[str]) -> str:
    """Return SQL testing for any of `words` as a whole word near `hit`. Context stops at adjacent matches of its type."""
    if not words:
        return "false"
    context = f"concat(right(hit.before, {CONTEXT_CHARACTERS}), ' ', left(hit.after, {CONTEXT_CHARACTERS}))"
    alternatives = "|".join(map(re.escape, words))
    return f"{context} RLIKE " + literal(
        rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"
    )
