"""Columns, answer scales and table schemas for the well-being questionnaire.

Functions, operators and models take column names and scales as arguments. Only the plans and the
streaming jobs depend on this specific questionnaire.
"""

# Raw table columns, in order, mapped to their CSV export headers.
CSV_HEADERS = {
    "submitted": "Timestamp",
    "gender": "Gender",
    "country": "Country",
    "occupation": "Occupation",
    "self_employed": "self_employed",
    "family_history": "family_history",
    "treatment": "treatment",
    "days_indoors": "Days_Indoors",
    "growing_stress": "Growing_Stress",
    "changes_habits": "Changes_Habits",
    "mental_health_history": "Mental_Health_History",
    "mood_swings": "Mood_Swings",
    "coping_struggles": "Coping_Struggles",
    "work_interest": "Work_Interest",
    "social_weakness": "Social_Weakness",
    "mental_health_interview": "mental_health_interview",
    "care_options": "care_options",
}

# Answer-to-code mapping for each question. Answers use the same spelling as the form.
NO_YES = {"No": 0, "Yes": 1}
NO_MAYBE_YES = {"No": 1, "Maybe": 2, "Yes": 3}
SCALES = {
    "gender": {"Female": 0, "Male": 1},
    "self_employed": NO_YES,
    "family_history": NO_YES,
    "treatment": NO_YES,
    "days_indoors": {
        "1-14 days": 1,
        "15-30 days": 2,
        "31-60 days": 3,
        "More than 2 months": 4,
        "Go out Every day": 5,
    },
    "growing_stress": NO_MAYBE_YES,
    "changes_habits": NO_MAYBE_YES,
    "mental_health_history": NO_MAYBE_YES,
    "mood_swings": {"Low": 1, "Medium": 2, "High": 3},
    "coping_struggles": NO_YES,
    "work_interest": NO_MAYBE_YES,
    "social_weakness": NO_MAYBE_YES,
    "mental_health_interview": NO_MAYBE_YES,
    "care_options": {"No": 1, "Not sure": 2, "Yes": 3},
}

# Standard spreadsheet and pandas missing-value markers, matched against entire export fields.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

QUESTIONS = tuple(SCALES)
CODES = {question: tuple(scale.values()) for question, scale in SCALES.items()}
ANSWERS = {
    question: {code: answer for answer, code in scale.items()}
    for question, scale in SCALES.items()
}

# The measures that the study compares between groups.
OUTCOMES = (
    "growing_stress",
    "treatment",
    "mental_health_history",
    "mood_swings",
    "coping_struggles",
)

# Questions about a respondent's well-being, as opposed to demographics.
SYMPTOMS = (
    "days_indoors",
    "growing_stress",
    "changes_habits",
    "mental_health_history",
    "mood_swings",
    "coping_struggles",
    "work_interest",
    "social_weakness",
)

RAW_COLUMNS = tuple(CSV_HEADERS)
CODED_COLUMNS = (*RAW_COLUMNS, "day_name", "season")

_CODED_TYPES = {"submitted": "timestamp_ntz", **dict.fromkeys(QUESTIONS, "int")}

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
CODED_SCHEMA = ", ".join(
    f"{name} {_CODED_TYPES.get(name, 'string')}" for name in CODED_COLUMNS
)
FEED_SCHEMA = (
    "message_id bigint, response_id bigint, revision int, received_at timestamp_ntz, "
    f"withdrawn boolean, {RAW_SCHEMA}"
)

# Sort key for a response's feed messages. The message with the highest key takes precedence.
MESSAGE_PRECEDENCE = ("revision", "message_id")


def get_valid_codes(*questions: str) -> dict[str, tuple[int, ...]]:
    """Return the valid codes for each question, preserving argument order."""
    return {question: CODES[question] for question in questions}


def answer_columns(question: str, suffix: str) -> dict[int, str]:
    """Map a question's codes to output column names, such as ``{0: "no_pct", ...}``."""
    return {
        code: f"{answer.lower()}{suffix}" for code, answer in ANSWERS[question].items()
    }
