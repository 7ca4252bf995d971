"""Test detection and redaction of identifiers and quasi-identifiers. All PII here is synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.identifiers import IdentifierDetector
from rollbook.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.support import create_documents_df
from tests.support.compare import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@._-+( 0é🙂",
    "a@b.c",
    "1.",
    "255.",
    "256",
    "4111 1111 ",
    "0000",
    "+1 555 0100",
]


def passes(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", candidate))]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return {
        "email": lambda: True,
        "ip": lambda: all(int(octet) <= 255 for octet in candidate.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


@settings(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_mentions_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if passes(kind, match[0])
    ]
    assert [span[:3] for span in IdentifierDetector().mentions(text)] == sorted(
        expected, key=lambda s: s[1]
    )


def test_scans_long_character_runs_in_linear_time():
    assert (
        IdentifierDetector().mentions("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1")
        == []
    )


def test_generalises_or_redacts_terms_by_disclosure_risk(spark):
    texts = {
        1: "ask the Zookeeper at kim@example.org",
        2: "the zookeeper is at KIM@example.org",
        3: "kim@example.org is the zookeeper",
        4: "ask the zookeeper",
        5: "🙂 Margit is at +1 202 555 0100",
        6: "ask the market, the marina, the marsh 🙂",
        7: "quokka at 192.0.2.1",
        8: "quokka at 192.0.2.1",
        9: "the quokka is",
        10: "Orin Vale is the xylographer",
        11: "the card is 4111 1111 1111 1111@example.org",
    } | dict.fromkeys(range(20, 30), "ask at the desk, the card is")
    sanitised_rows = collect_sorted_rows(
        sanitise(
            create_documents_df(spark, texts),
            SanitisationPolicy(protected_names=("orin vale",)),
        )
    )
    assert {doc_id: text for doc_id, text, _ in sanitised_rows} == texts | {
        1: "ask the [REMOVED] at [EMAIL]",
        2: "the [REMOVED] is at [EMAIL]",
        3: "[EMAIL] is the [REMOVED]",
        # Three distinct passages link the term to the email, so it is identifying on its own.
        4: "ask the [REMOVED]",
        5: "🙂 mar* is at [PHONE]",
        7: "[REMOVED] at [IP]",
        8: "[REMOVED] at [IP]",
        10: "[NAME] is the [REMOVED]",
        11: "the card is [CARD]",
    }
    spans_by_doc = {
        doc_id: [tuple(span.values()) for span in spans]
        for doc_id, _, spans in sanitised_rows
    }
    assert spans_by_doc[5] == [("term", 2, 8), ("phone", 15, 30)]
    assert spans_by_doc[11] == [("card", 12, 31), ("email", 27, 43)]


def test_redacts_quasi_identifiers_anywhere_in_document(spark):
    filler = "of the billing office, can be reached at"
    texts = {
        1: f"Quillfeather, head {filler} q@example.org",
        2: f"ask Quillfeather, head {filler} q@example.org",
        3: f"q@example.org 192.0.2.7 head {filler} Quillfeather",
        4: "ask Quillfeather",
        # The term is adjacent to the email in only one of its two documents.
        5: "Thistlewick t@example.org 192.0.2.8",
        6: f"Thistlewick, head {filler} t@example.org 192.0.2.8",
        # A 50% co-occurrence rate is just low enough to avoid redaction.
        7: f"Nettlebed, head {filler} n@example.org",
        8: "ask Nettlebed",
    } | dict.fromkeys(range(20, 30), f"ask the head {filler} the desk")
    sanitised_rows = collect_sorted_rows(sanitise(create_documents_df(spark, texts)))
    assert {doc_id: text for doc_id, text, _ in sanitised_rows} == texts | {
        1: f"[REMOVED], head {filler} [EMAIL]",
        2: f"ask [REMOVED], head {filler} [EMAIL]",
        3: f"[EMAIL] [IP] head {filler} [REMOVED]",
        4: "ask [REMOVED]",
        5: "[REMOVED] [EMAIL] [IP]",
        6: f"[REMOVED], head {filler} [EMAIL] [IP]",
        7: f"Nettlebed, head {filler} [EMAIL]",
    }
