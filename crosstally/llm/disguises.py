"""Transducers that deobfuscate text and map character offsets back to the original."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and dots, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    ("АВЕКМНОРСТУХаеорсухѕіј", "ABEKMHOPCTYXaeopcyxsij"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ", "ABEZHIKMNOPTYXaivop"),
    ("\u2010\u2011\u2012\u2013\u2212\u3002", "-----."),
)
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAME_PATTERN = rf"\b({'|'.join(_DIGIT_NAMES)})\b"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
_DELIMITED_AT_PATTERN = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ "
_TLD_PATTERN = r"(?:com|org|net|edu|gov|info|biz|example|[a-z]{2})\b"
# A bare "at" is ordinary prose unless it is followed by a domain with an obfuscated dot.
_BARE_AT_PATTERN = rf" at (?=(?:[\w-]{{1,63}}(?:\.|{_OBFUSCATED_DOT_PATTERN})){{0,8}}[\w-]{{1,63}}{_OBFUSCATED_DOT_PATTERN}{_TLD_PATTERN})"
# Formats with clear boundaries: IP addresses, and card numbers (contiguous or in groups of four).
_IP_OR_CARD_PATTERN = (
    r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9]{12,19}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3}"
)

# RE2-compatible prefilter that matches every text that any transducer would modify.
OBFUSCATION_HINT_PATTERN = (
    r"[^\x00-\x7F\x{C0}-\x{17E}]|[0-9][OoIl]+[0-9]"
    rf"|(?i:{_DIGIT_NAME_PATTERN}|plus [0-9]|{_OBFUSCATED_DOT_PATTERN}|{_DELIMITED_AT_PATTERN})|{_IP_OR_CARD_PATTERN}"
)


class _Edit(NamedTuple):
    """Maps the output span ``[start, end)`` to the input span ``[source_start, source_end)``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A regex substitution that records the offsets of each edit."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        edits = [_Edit(0, 0, 0, 0)]

        def replace_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            start = edits[-1].end + match.start() - edits[-1].source_end
            edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


_TRANSDUCERS = (
    Transducer(re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+"), lambda _: ""),
    Transducer(
        re.compile("(?<=[0-9])[OoIl]+(?=[0-9])"),
        lambda match: match[0].translate(str.maketrans("OoIl", "0011")),
    ),
    Transducer(
        re.compile(rf"(?ai){_DIGIT_NAME_PATTERN}(?:[ -](?={_DIGIT_NAME_PATTERN}))?"),
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(re.compile(r"(?ai)\bplus (?=[0-9])"), lambda _: "+"),
    Transducer(
        re.compile(f"(?ai){_DELIMITED_AT_PATTERN}|{_BARE_AT_PATTERN}"), lambda _: "@"
    ),
    Transducer(re.compile(f"(?ai){_OBFUSCATED_DOT_PATTERN}"), lambda _: "."),
)
_NUMBER_DELIMITER = Transducer(
    re.compile(rf"(?<![0-9])(?<![0-9][.-])(?:{_IP_OR_CARD_PATTERN})(?![.-]?[0-9])"),
    lambda match: f";{match[0]};",
)


def build_homoglyph_table() -> dict[int, str]:
    """Build a table that translates homoglyphs, Unicode digits and compatibility forms to ASCII."""
    table = {
        ord(glyph): normalized
        for group in _HOMOGLYPHS
        for glyph, normalized in zip(*group, strict=True)
    }
    for codepoint in range(0x80, 0x20000):
        normalized = str(
            unicodedata.decimal(chr(codepoint), "")
        ) or unicodedata.normalize("NFKC", chr(codepoint))
        if len(normalized) == 1 and normalized.isascii():
            table[codepoint] = normalized
    return table


class Reading(NamedTuple):
    """A rewritten text with the edit history needed to map its spans back to the original."""

    text: str
    stages: tuple[list[_Edit], ...] = ()

    def through(self, transducer: Transducer) -> "Reading":
        text, edits = transducer.apply(self.text)
        return Reading(text, (*self.stages, edits))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span to its character offsets in the original text."""
        for edits in reversed(self.stages):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def deobfuscate_text(original: str, homoglyphs: dict[int, str]) -> list[Reading]:
    """Return the deobfuscated text and a variant with delimiters around IPs and card numbers.

    A variant is omitted if its step changed nothing. Both are needed because an apparently
    standalone number may also be part of a longer identifier.
    """
    deobfuscated = reduce(
        Reading.through, _TRANSDUCERS, Reading(original.translate(homoglyphs))
    )
    steps = (
        (original, deobfuscated),
        (deobfuscated.text, deobfuscated.through(_NUMBER_DELIMITER)),
    )
    return [variant for input_text, variant in steps if variant.text != input_text]


def _get_source_span(edits: list[_Edit], offset: int) -> tuple[int, int]:
    edit = edits[bisect_right(edits, offset, key=lambda edit: edit.start) - 1]
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = edit.source_end + offset - edit.end
    return source_offset, source_offset + 1
