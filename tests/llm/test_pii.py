"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

from tests.llm.corpora import (
    write_data_dir,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    column,
    get_executed_plan,
    read_rows,
    collect_rows,
)
from tidyledger.llm.pii import detect_pii, redact_pii
from tidyledger.llm.queries import personal_data_spans


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = {
        f"n_{kind}": sum(span[1] == rank for span in spans)
        for rank, kind in enumerate(REFERENCE_RULES)
    }
    digest = hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
    return {"doc_id": doc_id, **counts, "base_sha256": digest}


def found(spark, *texts):
    spans_per_doc = column(
        detect_pii(make_documents(spark, *texts)), "personal_spans", by="doc_id"
    )
    return [
        [(s["kind"], text[s["start"] : s["end"]], s["score"]) for s in spans]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_core_spans_match_reference_regexes(spark, corpus_dir, tmp_path):
    rng = random.Random(2)
    fragments = "a b.c @ @ _ . . - + +1 ( ) 0 00 7 25 255 256 1.2 555 4111 1111 4111111111111111 😀 é order version".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randint(0, 60)))
        for _ in range(3000)
    ]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999999999999.1.1.1",
    ]
    texts += [row["text"] for row in read_rows(corpus_dir, "documents")]
    result = personal_data_spans(
        spark, write_data_dir(tmp_path, make_documents(spark, *texts))
    )
    expected = [reference_report(*id_and_text) for id_and_text in enumerate(texts)]
    assert_same_rows(result.drop("spans"), expected)
    assert all(
        sum(row[f"n_{kind}"] for row in expected) > 20 for kind in REFERENCE_RULES
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "😀 GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 65)
        ],
        "IBAN: BE68 5390 0754 7034 BIC": [("iban", "BE68 5390 0754 7034", 100)],
        "iban GB82 WEST 1234 5698 7654 33": [],
        "tracking DE89370400440532013000": [],
        "4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 75)],
        "Visa 4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 100)],
        "4111 1111 1111 1111 is the order": [("card", "4111 1111 1111 1111", 55)],
        "card 4111 1111 1111 1112": [],
        "card 4111 1111 1111 1111 12/30": [
            ("card_with_expiry", "4111 1111 1111 1111 12/30", 80)
        ],
        "SSN 123-45-6789": [("social_security", "123-45-6789", 65)],
        "lessness 123-45-6789": [],
        "ssn" + " " * 50 + "123-45-6789": [],
        "ssn 666-45-6789": [],
        "TÉLÉPHONE (212) 555-0100": [("national_phone", "(212) 555-0100", 65)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 100)],
        "routing 123456780": [("bank_routing", "123456780", 55)],
        "routing 123456781": [],
    }
    assert found(spark, *cases) == list(cases.values())


def test_extra_pii_types_are_listed_but_excluded_from_core_digest(spark, tmp_path):
    text = "ssn 123-45-6789 a@b.example"
    [row] = collect_rows(
        personal_data_spans(
            spark, write_data_dir(tmp_path, make_documents(spark, text))
        )
    )
    assert row == reference_report(0, text) | {
        "spans": "social_security:4:15,email:16:27"
    }


def test_long_inputs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    long_texts = [
        "7" * 500_000,
        "1 " * 300_000,
        "x" * 500_000 + "@",
        "a@" + "b." * 200_000,
        "+1" + " " * 500_000,
    ]
    assert list(map(len, found(spark, *long_texts))) == [0, 0, 0, 1, 0]
    [row] = collect_rows(redact_pii(make_documents(spark, "é a@b.example " * 50_000)))
    assert row["text"] == "é [EMAIL] " * 50_000


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        None,
        "",
        "clean\n",
        "😀 me@10.0.0.1x, then 10.0.0.2",
        "a@b.c",
        {"doc_id": 4, "text": "a@b.c"},
    ]
    result = collect_rows(
        redact_pii(
            with_conflicting_columns(
                make_documents(spark, *texts), "searched", "letters"
            )
        )
    )
    assert column(result, "text", by="doc_id") == [
        None,
        "",
        "clean\n",
        "😀 [EMAIL], then [IP]",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert preserves_conflicting_columns(result)
    assert collect_rows(redact_pii(make_documents(spark))) == []
