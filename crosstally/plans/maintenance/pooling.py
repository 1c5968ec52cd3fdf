"""Pool all waves into one cleaned, encoded table and reconcile row counts for each source."""

import logging
from collections import Counter
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from crosstally.operators.cleaning import nullify_missing_markers, nullify_off_scale
from crosstally.operators.duplicates import count_duplicates_by_hash
from crosstally.operators.encoding import encode_ordinal, replace_by_table
from crosstally.operators.ordering import preview
from crosstally.operators.packing import PackedRows, group_equal_rows
from crosstally.operators.revisions import get_latest_per_key
from crosstally.plans.preparation import stages
from crosstally.questionnaire import (
    CODED_COLUMNS,
    CODES,
    CSV_HEADERS,
    MESSAGE_PRECEDENCE,
    MISSING_MARKERS,
    RAW_COLUMNS,
    SCALES,
)
from crosstally.runtime.session import run_concurrently, wide_codegen_scope
from crosstally.runtime.workspace import (
    constant_table,
    materialize,
    create_scratch_folder,
)
from crosstally.sources.export_lines import parse_exports
from crosstally.sources.outputs import replace_table, save_report
from crosstally.sources.tables import read_table

logger = logging.getLogger(__name__)


def pool_waves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the earlier wave, all current exports and the live feed into a cleaned, encoded table.

    Overwrites ``pooled``, ``quarantine`` (rejected export lines) and ``report.json`` in
    ``output_dir``. The report ends with a five-row preview of the pooled table.
    """
    with wide_codegen_scope(spark):
        return _pool_responses(
            spark, data_dir, output_dir or create_scratch_folder(spark, "pooled-waves")
        )


def _pool_responses(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    read_source = partial(read_table, spark, data_dir)
    fixes_df = read_source("spelling_fixes").select(
        "column_name", "old_text", "new_text"
    )
    exported_df, rejected_df = parse_exports(read_source("export_lines"), CSV_HEADERS)
    raw_latest_df = get_latest_per_key(
        read_source("response_feed"), ["response_id"], MESSAGE_PRECEDENCE
    )
    quarantine_df, current_packed, latest_df = run_concurrently(
        spark,
        [
            lambda: replace_table(rejected_df, f"{output_dir}/quarantine"),
            lambda: _deduplicate_responses(read_source("responses"), exported_df),
            lambda: materialize(
                nullify_missing_markers(raw_latest_df, MISSING_MARKERS),
                "deciding-messages",
            ),
        ],
    )

    earlier_df = replace_by_table(
        read_source("coded_responses"), fixes_df, ["country", "occupation"]
    )
    live_df = _clean_responses(
        latest_df.filter("NOT withdrawn"), fixes_df, "response_id"
    )
    waves = {
        "earlier": nullify_off_scale(earlier_df, CODES),
        "current": stages.encode(
            stages.impute(_clean_packed_responses(current_packed, fixes_df))
        ),
        "live": stages.encode(stages.impute(live_df), keep=["response_id"]),
    }
    labeled_dfs = (df.withColumn("wave", lit(wave)) for wave, df in waves.items())
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    pooled_df = union_df.select("wave", "response_id", *CODED_COLUMNS)
    pooled_df = replace_table(pooled_df, f"{output_dir}/pooled")

    source_counts, duplicates_after, preview_rows = run_concurrently(
        spark,
        [
            lambda: _reconcile_row_counts(
                read_source, pooled_df, quarantine_df, current_packed.groups, latest_df
            ),
            lambda: count_duplicates_by_hash(
                current_packed.unpack().select(*RAW_COLUMNS)
            ),
            lambda: preview(pooled_df, pooled_df.columns).toArrow().to_pylist(),
        ],
    )
    duplicates_before = sum(
        counts["left_out"].get("repeated", 0) for counts in source_counts.values()
    )
    report = {
        "sources": source_counts,
        "repeated_rows": {
            "before_deduplication": duplicates_before,
            "after_deduplication": duplicates_after,
        },
        "preview": preview_rows,
    }
    save_report(spark, f"{output_dir}/report.json", report)
    return pooled_df


def _deduplicate_responses(stored_df: DataFrame, exported_df: DataFrame) -> PackedRows:
    """Union and deduplicate both inputs, counting each row's occurrences by input in ``copies``."""
    union_df = stored_df.selectExpr(*RAW_COLUMNS, "true AS is_stored").union(
        exported_df.selectExpr(*RAW_COLUMNS, "false")
    )
    counts_sql = "struct(count_if(is_stored) AS stored, count_if(NOT is_stored) AS exported) AS copies"
    grouped = group_equal_rows(
        union_df, RAW_COLUMNS, expr(counts_sql), SCALES, MISSING_MARKERS
    )
    return grouped.stored()


def _clean_responses(
    responses_df: DataFrame, fixes_df: DataFrame, *id_cols: str
) -> DataFrame:
    """Apply spelling fixes and encode the questions that are not imputed."""
    cleaned_df = replace_by_table(
        responses_df.select(*id_cols, *RAW_COLUMNS), fixes_df, RAW_COLUMNS
    )
    return encode_ordinal(cleaned_df, stages.UNIMPUTED_SCALES)


def _clean_packed_responses(responses: PackedRows, fixes_df: DataFrame) -> DataFrame:
    """Like :func:`_clean_responses`, but fix each scale value once instead of once per row."""
    on_scale, off_scale = responses.split()
    scales = _build_cleaned_scales(fixes_df)
    text_cols = [name for name in RAW_COLUMNS if name not in scales]
    cleaned_df = replace_by_table(
        on_scale.unpack(scales).select(*RAW_COLUMNS), fixes_df, text_cols
    )
    return cleaned_df.unionByName(_clean_responses(off_scale.unpack(), fixes_df))


def _build_cleaned_scales(fixes_df: DataFrame) -> dict[str, dict[str, int | None]]:
    """Map the answers of each non-imputed question to their codes after spelling fixes."""
    scales = stages.UNIMPUTED_SCALES
    answer_rows = sorted({(answer,) for scale in scales.values() for answer in scale})
    answers_df = constant_table(fixes_df.sparkSession, answer_rows, "answer string")
    wide_df = answers_df.withColumns(dict.fromkeys(scales, col("answer")))
    cleaned_rows = replace_by_table(wide_df, fixes_df, list(scales)).collect()
    return {
        question: {row.answer: scale.get(row[question]) for row in cleaned_rows}
        for question, scale in scales.items()
    }


def _reconcile_row_counts(
    read_source: Callable[[str], DataFrame],
    pooled_df: DataFrame,
    quarantine_df: DataFrame,
    current_df: DataFrame,
    latest_df: DataFrame,
) -> dict[str, dict]:
    """Independently count the rows read, kept and dropped per source, and verify they reconcile."""
    kept_counts = Counter()
    wave_counts_df = pooled_df.groupBy("wave").agg(F.count("*"), F.count("submitted"))
    for wave, row_count, timestamp_count in wave_counts_df.collect():
        kept_counts[wave] = row_count
        if not timestamp_count:
            logger.warning(
                "The %s wave has %d rows but no readable time", wave, row_count
            )

    dedup_counts = current_df.selectExpr(
        "count_if(copies.stored > 0) AS stored",
        "sum(greatest(copies.stored - 1, 0)) AS stored_again",
        "sum(copies.exported - INT(copies.stored = 0)) AS exported_again",
    ).first()
    line_counts_df = read_source("export_lines").selectExpr(
        "count_if(line_no = 1)",
        "count_if(line_no < 1 OR line_no > 1 AND line_text = '')",
    )
    header_count, empty_count = line_counts_df.first()
    reason_category = expr("IF(line_no = 1, 'header', substring_index(reason, ':', 1))")
    delivery_counts_df = read_source("response_feed").groupBy("message_id").count()
    message_counts_df = delivery_counts_df.join(
        latest_df.select("message_id", "withdrawn"), "message_id", "left"
    )
    message_counts_df = message_counts_df.selectExpr(
        "sum(count - 1) AS redelivered",
        "count_if(withdrawn IS NULL) AS superseded",
        "count_if(withdrawn) AS withdrawn",
    )
    source_counts = {
        "coded_responses": (kept_counts["earlier"], {}),
        "responses": (dedup_counts.stored, {"repeated": dedup_counts.stored_again}),
        "export_lines": (
            kept_counts["current"] - dedup_counts.stored,
            dict(quarantine_df.groupBy(reason_category).count().collect())
            | {
                "header": header_count,
                "empty line": empty_count,
                "repeated": dedup_counts.exported_again,
            },
        ),
        "response_feed": (kept_counts["live"], message_counts_df.first().asDict()),
    }
    return {
        name: _reconcile_source_counts(
            name, read_source(name).count(), *source_counts[name]
        )
        for name in source_counts
    }


def _reconcile_source_counts(
    source: str, read_count: int, kept_count: int, dropped_counts: dict[str, int | None]
) -> dict:
    dropped_counts = {
        reason: count or 0 for reason, count in sorted(dropped_counts.items())
    }
    if read_count != kept_count + sum(dropped_counts.values()):
        raise ValueError(
            f"{source}: {read_count} rows read, but {kept_count} kept and {dropped_counts} left out"
        )
    return {"read": read_count, "kept": kept_count, "left_out": dropped_counts}
