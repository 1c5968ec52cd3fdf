"""Generate a small data directory consisting mostly of edge cases.

All data, including the corrupted text, is synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from crosstally.functions.dates import SEASONS, WEEKDAYS
from crosstally.questionnaire import (
    CODES,
    CSV_HEADERS,
    MISSING_MARKERS,
    RAW_COLUMNS,
    SCALES,
)
from tests.support import (
    make_coded_response,
    make_response,
    make_message,
    write_data_dir,
)

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "back\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "bare\rreturn",
    "ends\r",
    "\n",
    " padded ",
    " ",
    "\ttab",
    "#hash",
    "nul\x00byte",
    "\x00",
    "\ufeffmark",
    "it's",
    "${env:HOME}",
    "a.b`c",
    "007",
    "caf\u00e9",
    "cafe\u0301",
    "\uff29\uff34",
    "\U0001f41d",
    "line\u2028separator",
    "long " * 3000,
]
COUNTRIES = (
    ["Aland"] * 8
    + ["Borea"] * 5
    + ["aland", "Aland ", "St. Ives", "Oz", "NA", "", None]
)
OCCUPATIONS = ["Baker"] * 20 + ["Nurse"] * 10 + ["", "None", None, *EDGE_CASE_STRINGS]
TIMES = [
    "3/12/2023 2:30",
    "11/5/2023 1:30",
    "03/12/2023 02:30",
    "2/29/2024 0:00",
    "12/31/2023 23:59",
    "6/10/2023 9:05",
    "1/1/2024 0:00",
    "2/29/2023 0:00",
    "13/1/2023 1:00",
    "1/1/2023 24:00",
    "1/1/2023 1:60",
    "1/1/0000 1:00",
    "1/1/23 1:00",
    " 1/1/2023 1:00",
    "1/1/2023 1:00\n",
    "1/1/2023 1:00:00",
    "\u0661/1/2023 1:00",
    "2023-01-01T01:00",
    "####",
    "null",
    None,
]
CODED_TIMES = [
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 4, 30, 23, 59, 59, 999999),
    datetime(2020, 3, 1, 0, 0, 0, 120000),
    datetime(2020, 5, 5, 5, 5),
    datetime(2020, 11, 1, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1582, 10, 10),
    datetime(987, 6, 5),
    None,
]


def write_edge_case_data(data_dir: Path) -> str:
    rng = random.Random(7)
    responses = _make_responses(rng)
    return write_data_dir(
        data_dir,
        responses=responses,
        coded_responses=_make_coded_responses(rng),
        response_feed=_make_feed(rng),
        export_lines=_make_export_lines(rng, responses),
        codebook=_make_codebook(),
        countries=[
            {"country": country, "world_region": region}
            for country, region in [
                ("Borea", "North"),
                ("Aland", "South"),
                ("St. Ives", None),
                ("Silent", "North"),
                ("NA", "North"),
            ]
        ],
        spelling_fixes=[
            {"column_name": column, "old_text": old, "new_text": new}
            for column, old, new in [
                ("country", "aland", "Aland "),
                ("country", "Aland ", "Aland"),
                ("country", "NA", "Borea"),
                ("treatment", "yes", "Yes"),
                ("treatment", "No", "No"),
                ("unknown", "No", "Yes"),
                *(
                    ("occupation", old, new)
                    for old, new in zip(EDGE_CASE_STRINGS, EDGE_CASE_STRINGS[1:])
                ),
            ]
        ],
        population_margins=[
            {"column_name": column, "category": category, "people": population}
            for column, category, population in [
                ("country", "Aland", 300),
                ("country", "Borea", 500),
                ("country", "St. Ives", 0),
                ("country", "Silent", 900),
                ("gender", "Female", 51),
                ("gender", "Male", 49),
                ("self_employed", "No", 8),
                ("self_employed", "Yes", 1),
            ]
        ],
    )


def _random_response(rng: random.Random) -> dict:
    def sample_answer(scale):
        return rng.choice(
            [*scale] * 6 + [None, "yes", " No", rng.choice(MISSING_MARKERS)]
        )

    return make_response(
        submitted=rng.choice(TIMES[:7] * 4 + TIMES),
        country=rng.choice(COUNTRIES),
        occupation=rng.choice(OCCUPATIONS),
        **{question: sample_answer(scale) for question, scale in SCALES.items()},
    )


def _make_responses(rng: random.Random) -> list[dict]:
    rows = [_random_response(rng) for _ in range(400)]
    rows += [make_response(submitted=timestamp) for timestamp in TIMES]
    rows += [
        make_response(submitted=text, occupation=text, care_options=text)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [
        make_response(self_employed=value)
        for value in ("No", "Yes", None, *MISSING_MARKERS)
    ]
    rows += [
        make_response(gender="x", treatment=None),
        make_response(gender=None, treatment="x"),
    ]
    rows += [dict.fromkeys(RAW_COLUMNS), dict.fromkeys(RAW_COLUMNS, "NA")]
    return rows + rows[:20] + [rows[0]] * 200


def _make_coded_responses(rng: random.Random) -> list[dict]:
    rows = [
        make_coded_response(
            submitted=rng.choice(CODED_TIMES),
            country=rng.choice(COUNTRIES),
            occupation=rng.choice(OCCUPATIONS),
            day_name=rng.choice([*WEEKDAYS[1:], "monday", None]),
            season=rng.choice(SEASONS),
            **{
                name: rng.choice([*codes] * 8 + [None, 0, 9])
                for name, codes in CODES.items()
            },
        )
        for _ in range(600)
    ]
    rows += [
        make_coded_response(occupation=text, country="Solo")
        for text in EDGE_CASE_STRINGS
    ]
    rows += [make_coded_response(country="occupation"), {"season": "Winter"}]
    rows += [{"country": "Mute", "occupation": "Mute", "season": "Winter"}]
    return rows + [rows[0]] * 100


def _make_feed(rng: random.Random) -> list[dict]:
    messages = [
        make_message(
            message_id,
            response_id=rng.choice([1, rng.randrange(150), rng.randrange(150)]),
            revision=rng.choice([1, 1, 2, 3]),
            received_at=datetime(2023, 6, 9) + timedelta(hours=rng.randrange(400)),
            withdrawn=rng.random() < 0.15,
            **_random_response(rng),
        )
        for message_id in rng.sample(range(1000), 300)
    ]
    week_later = datetime(2023, 3, 19, 2, 30)
    for message_id, delay in enumerate(
        [timedelta(0), timedelta(microseconds=1)], start=2000
    ):
        messages.append(
            make_message(
                message_id,
                message_id,
                submitted=TIMES[0],
                received_at=week_later + delay,
            )
        )
    return messages + messages[::7]


def _make_export_lines(rng: random.Random, responses: list[dict]) -> list[dict]:
    def format_line(values, always_quote=False) -> str:
        def format_field(value: str | None) -> str:
            needs_quotes = (
                always_quote or "," in (value or "") or (value or "").startswith('"')
            )
            return (
                '"' + (value or "").replace('"', '""') + '"'
                if needs_quotes
                else value or ""
            )

        return ",".join(map(format_field, values))

    def make_data_lines(columns, always_quote=False) -> list[str]:
        rows = [_random_response(rng) for _ in range(30)] + rng.sample(responses, 10)
        rows.append(make_response(occupation="Sent in every file"))
        return [
            format_line([row.get(name) for name in columns], always_quote)
            for row in rows
        ]

    headers = list(CSV_HEADERS.values())
    malformed_lines = ['"open', '"a"b,c', 'a,"b" ,c', '"""', "," * 17]
    valid_lines = ["", " ", ",", "," * 16, 'a"b,c""', '"",""""', ' "a,b"']
    files = {
        1: [
            format_line(headers),
            *make_data_lines(RAW_COLUMNS),
            *malformed_lines,
            *valid_lines,
        ],
        2: [
            "\ufeff" + format_line(headers[::-1], True),
            *make_data_lines(RAW_COLUMNS[::-1], True),
        ],
        3: [
            format_line(["note", *headers, "", "note"]),
            *make_data_lines(["note", *RAW_COLUMNS]),
        ],
        4: [
            format_line(["gender", "Country ", *headers[3:]]),
            *make_data_lines(RAW_COLUMNS),
        ],
        5: [
            format_line([*headers, "treatment", "Gender"]),
            *make_data_lines(RAW_COLUMNS),
        ],
        6: ['"' + format_line(headers), *make_data_lines(RAW_COLUMNS)],
        7: ["", format_line(headers)],
        8: [None, *make_data_lines(RAW_COLUMNS)],
        9: [format_line(headers)],
        10: [None, ""],
        11: ["\ufeff"],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def _make_codebook() -> list[dict]:
    entries = [
        (question, answer, code, answer.upper())
        for question, scale in SCALES.items()
        for answer, code in scale.items()
        if question != "changes_habits"
    ]
    entries += [
        ("treatment", "yes", 1, "Affirmative"),
        ("treatment", "NA", 9, "Unknown"),
    ]
    columns = ("question", "answer", "code", "display_label")
    return [dict(zip(columns, entry), display_order=1) for entry in entries]
