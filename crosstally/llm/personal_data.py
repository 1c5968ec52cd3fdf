"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is and again after deobfuscation, which handles homoglyphs, invisible
characters, spelled-out digits, "at" and "dot" as words or in brackets, and adjacent numbers that
merge with an identifier. Matches in deobfuscated text are mapped back to offsets in the original.
"""

import re
from collections.abc import Callable, Iterator
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crosstally.llm.common.frames import WorkTable
from crosstally.llm.disguises import (
    OBFUSCATION_HINT_PATTERN,
    Reading,
    build_homoglyph_table,
    deobfuscate_text,
)

_REDACTION_SCHEMA = "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>, redacted string"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


class _Detector:
    """Find the leftmost non-overlapping regex matches that pass validation.

    ``lead`` is the repeated character class that the pattern starts with. Skipping match attempts
    inside a run of those characters keeps the search linear without changing the results.
    """

    def __init__(self, pattern: str, is_valid: Callable[[str], bool], lead: str = ""):
        self._here = re.compile(pattern)
        self._further = re.compile(f"(?<!{lead}){pattern}") if lead else self._here
        self._is_valid = is_valid

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        end = 0
        while match := self._here.match(text, end) or self._further.search(text, end):
            end = match.end()
            if self._is_valid(match[0]):
                yield match.span()


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_DETECTORS = {
    "email": _Detector(
        rf"{_EMAIL_LOCAL_CHARS}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        lead=_EMAIL_LOCAL_CHARS,
    ),
    "ip": _Detector(r"[0-9]+(?:\.[0-9]+){3}", _is_ip_address, lead="[0-9]"),
    "card": _Detector(r"[0-9](?:[ -]?[0-9]+)+", _is_card_number),
    "phone": _Detector(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
KINDS = tuple(_DETECTORS)


def find_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Detect PII in each text and add the matching ``spans`` and the ``redacted`` text.

    Each span has a ``kind``, ``start`` and exclusive ``end`` code-point offsets into the original
    text, and a ``disguised`` flag for obfuscated matches. Spans are sorted by start, then by kind
    in :data:`KINDS` order, and spans of different kinds may overlap. Redaction substitutes
    ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``; overlapping spans share the first placeholder.

    Null or empty texts have no spans and are returned unchanged. Long texts are not truncated, and
    duplicate rows get identical results. Invalid UTF-8 bytes are treated as U+FFFD, and are
    replaced with it if the text has any spans. Empty input returns an empty result. Other columns
    pass through, including nulls, unless their names collide with an output column.
    """
    homoglyphs = build_homoglyph_table()
    schema = StructType.fromDDL(_REDACTION_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def detect_and_redact(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        maybe_obfuscated = pc.match_substring_regex(texts, OBFUSCATION_HINT_PATTERN)
        needs_scan = pc.or_(maybe_obfuscated, pc.match_substring_regex(texts, "[0-9@]"))
        for row in pc.indices_nonzero(needs_scan).to_pylist():
            text = texts[row].as_py()
            variants = (
                deobfuscate_text(text, homoglyphs)
                if maybe_obfuscated[row].as_py()
                else []
            )
            spans = _detect_spans(text, variants)
            results[row] = (
                list(map(tuple, spans)),
                _redact(text, spans) if spans else None,
            )
        return pa.array(results, arrow_type)

    table = WorkTable(docs, text=text_col)
    scanned = table.rows.withColumn("found", detect_and_redact(make_valid_utf8("text")))
    redacted = coalesce("found.redacted", "text")
    return table.result(scanned, spans="found.spans", redacted=redacted)


def _detect_spans(text: str, variants: list[Reading]) -> list[Span]:
    spans = []
    for kind, detector in _DETECTORS.items():
        covered = bytearray(len(text))
        for variant in (Reading(text), *variants):
            for start, end in starmap(
                variant.source_span, detector.spans(variant.text)
            ):
                if 0 in covered[start:end]:
                    spans.append(Span(kind, start, end, disguised=bool(variant.stages)))
                    covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
