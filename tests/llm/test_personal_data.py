"""Test PII span detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re

from crosstally.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
)

CARD = "4111 1111 1111 1111"


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted = (
        digit * (1 + index % 2) for index, digit in enumerate(digits(text)[::-1])
    )
    return (
        12 <= len(digits(text)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def test_unobfuscated_spans_match_reference_regexes(spark):
    fragments = [
        *"1..@ -+_(é𝄞",
        "0255",
        "256",
        "a@b.c",
        "1.2.3.4",
        "+1 555 010 0199",
        CARD,
        " dot ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    for text, row in zip(
        texts, collect_sorted_by_id(find_personal_data(make_documents(spark, texts)))
    ):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        actual = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if not s["disguised"]
        ]
        assert actual == sorted(expected, key=lambda span: span[1]), text


def test_obfuscated_identifiers_map_to_original_character_offsets(spark):
    obfuscated = {
        "ann [at] example [dot] com": "email",
        "ann dot lee AT mail.example DOT org": "email",
        "ann(at)example.com": "email",
        "аnn＠ехample․com": "email",
        "ann\u200b@exam\u00adple.com": "email",
        "one nine two dot zero dot two dot one": "ip",
        "192[.]0[.]2[.]1": "ip",
        "４１１１ ١١١١ 1ll1 one one one one": "card",
        "plus one five five five-zero one zero 0199": "phone",
    }
    texts = [f"𝄞 two\u200b, {identifier}; seven" for identifier in obfuscated]
    result = collect_sorted_by_id(find_personal_data(make_documents(spark, texts)))
    for (identifier, kind), row in zip(obfuscated.items(), result, strict=True):
        assert [tuple(span.values()) for span in row["spans"]] == [
            (kind, 8, 8 + len(identifier), True)
        ]
        assert row["redacted"] == f"𝄞 two\u200b, [{kind.upper()}]; seven"


def test_detects_identifiers_adjacent_to_other_numbers(spark):
    years = " ".join(map(str, range(1990, 2030)))
    expected = {
        "+1 (555) 010-0199 192.0.2.1 up": "[PHONE] [IP] up",
        f"+1 (555) 010-0199 {CARD}": "[PHONE] [CARD]",
        f"192.0.2.1 {CARD}": "[IP] [CARD]",
        f"{CARD} {CARD} 12/30": "[CARD] [CARD] 12/30",
        "4111111111111112 4111111111111111.": "4111111111111112 [CARD].",
        "plus 1 555 010 0199 192[.]0[.]2[.]1": "[PHONE] [IP]",
        "123456789012 [at] example.com, plus 49 301234567891": "[EMAIL], [PHONE]",
        years: years,
    }
    result = collect_sorted_by_id(find_personal_data(make_documents(spark, expected)))
    assert [row["redacted"] for row in result] == list(expected.values())
    assert [tuple(span.values()) for span in result[0]["spans"]] == [
        ("phone", 0, 17, True),
        ("ip", 18, 27, False),
    ]


def test_prose_is_not_redacted_and_long_texts_are_fully_scanned(spark):
    clean_texts = [
        "Look at example.com at one.",
        "Version 2.0, plus 3",
        "a dot at last",
        "9" * 500_000,
    ]
    texts = [
        *clean_texts,
        "a" * 500_000 + " one ann@example.com",
        "1.2.3.4@example.com",
    ]
    redacted = [
        row["redacted"]
        for row in collect_sorted_by_id(
            find_personal_data(make_documents(spark, texts))
        )
    ]
    assert redacted == [*clean_texts, "a" * 500_000 + " one [EMAIL]", "[EMAIL]"]


def test_edge_case_rows_pass_through_unchanged(spark):
    result = collect_sorted_by_id(
        find_personal_data(make_edge_case_documents(spark, "spans", "found"))
    )
    assert all(row["spans"] == [] and row["redacted"] == row["text"] for row in result)
    assert len(result) == 7


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
