"""Fuzzy-match suggestions for the manually maintained table of spelling fixes."""

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    lower,
)

from crosstally.functions.recoding import is_one_of
from crosstally.operators.profiling import value_counts
from crosstally.questionnaire import MISSING_MARKERS, QUESTIONS
from crosstally.sources.tables import read_table

# Shorter answers, such as Yes and No, cannot be matched reliably after even one edit.
MIN_FUZZY_MATCH_LENGTH = 4

# Unicode whitespace characters.
_WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character)[0] == "Z"
)


def fuzzy_match_spellings(observed_df: DataFrame, canonical_df: DataFrame) -> DataFrame:
    """Match each ``old_text`` in ``observed_df`` to the closest ``new_text`` in ``canonical_df``.

    Values are compared within each ``column_name``, ignoring case and surrounding whitespace, up
    to an edit distance of one. Values with a tie for the closest match get no suggestion. Strings
    within one edit become equal after deleting at most one character from each, so an equi-join on
    these deletion variants finds every candidate pair.
    """
    max_length = canonical_df.agg(F.max(length(lower("new_text")))).scalar()

    def explode_deletion_variants(
        df: DataFrame, text_col: str, normalized_col: str
    ) -> DataFrame:
        delete_char_sql = (
            f"i -> left({normalized_col}, i) || substring({normalized_col}, i + 2)"
        )
        variants_sql = f"array_distinct(transform(sequence(0, length({normalized_col})), {delete_char_sql}))"
        return (
            df.withColumn(normalized_col, lower(btrim(text_col, lit(_WHITE_SPACE))))
            .filter(length(normalized_col) <= max_length + 1)
            .withColumn("variant", explode(expr(variants_sql)))
        )

    max_edits = (length("new") >= MIN_FUZZY_MATCH_LENGTH).cast("int")
    return (
        explode_deletion_variants(observed_df, "old_text", "old")
        .join(
            explode_deletion_variants(canonical_df, "new_text", "new"),
            ["column_name", "variant"],
        )
        .withColumn("edits", levenshtein("old", "new"))
        .filter(col("edits") <= max_edits)
        .groupBy(*observed_df.columns)
        .agg(
            expr("min(struct(edits, new_text)).new_text AS new_text"),
            expr("max(struct(-edits, new_text)).new_text AS rival"),
        )
        .filter("new_text = rival")
        .drop("rival")
    )


def suggest_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new fixes for likely misspelled answers and countries, with occurrence counts."""
    answers_df = read_table(spark, data_dir, "codebook").select("question", "answer")
    countries_df = read_table(spark, data_dir, "countries").selectExpr(
        "'country'", "country"
    )
    canonical_df = answers_df.union(countries_df).toDF("column_name", "new_text")
    existing_fixes_df = read_table(spark, data_dir, "spelling_fixes").select(
        "column_name", "old_text"
    )
    unmatched_df = (
        value_counts(read_table(spark, data_dir, "responses"), ["country", *QUESTIONS])
        .filter(~is_one_of("category", MISSING_MARKERS))
        .withColumnRenamed("category", "old_text")
        .join(
            existing_fixes_df.union(canonical_df),
            ["column_name", "old_text"],
            "left_anti",
        )
    )
    return fuzzy_match_spellings(unmatched_df, canonical_df).select(
        "column_name", "old_text", "new_text", "n"
    )
