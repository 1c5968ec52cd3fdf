"""Tests for the end-to-end corpus pipeline and the reports that summarize operator output."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import lit

import corpus_pipeline
from crosstally.llm import queries
from crosstally.runtime.workspace import constant_table, materialize
from crosstally.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.support import load, rows

LABEL_SCHEMA = "doc_id long, toxic int"


def stage_results(spark, docs, data_dir: str) -> list[list[dict]]:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [collect_sorted_by_id(result) for result in results[1:]]


def count_words(docs: list[dict]) -> int:
    return sum(len(words_of(row["text"])) for row in docs)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_stage_takes_effect(spark, medium_data):
    docs = read_table(spark, medium_data, "documents")
    non_toxic, deduplicated, redacted, mixed, packed = stage_results(
        spark, docs, medium_data
    )

    retained_ids = {row["doc_id"] for row in non_toxic}
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in load(medium_data, "labels")
    )
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    assert (
        len({row["text"] for row in deduplicated}) == len(deduplicated) < len(non_toxic)
    )
    assert any("[EMAIL]" in row["text"] for row in redacted) and len(redacted) == len(
        deduplicated
    )
    assert all(
        "@" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in redacted
    )
    assert 1.45 < count_words(mixed) / count_words(redacted) < 1.55
    assert count_words(packed) == count_words(mixed)
    assert len({(row["bin_id"], row["doc_id"]) for row in packed}) == len(packed)


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    constant_table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_edge_case_documents(
        spark, "score", "kept", "spans", "redacted", "size", "copies", "bin_id"
    )
    docs = docs.withColumn("n_chars", lit(None).cast("long"))
    non_toxic, deduplicated, redacted, mixed, packed = stage_results(
        spark, docs, str(tmp_path)
    )
    assert (len(non_toxic), len(deduplicated), len(redacted)) == (7, 5, 5)
    assert all(row["kept"] == "kept" and row["copies"] == "copies" for row in mixed)
    assert Counter(row["text"] for row in packed) == Counter(
        row["text"] for row in mixed
    )


def test_pipeline_handles_invalid_utf8(spark, tmp_path):
    # The corrupted texts and the email address are synthetic.
    texts = [b"\xff ann@example.com", random_text(0, 3000).encode() + b" \xc3"]
    docs = constant_table(spark, enumerate(texts), "doc_id long, text binary")
    docs = docs.selectExpr("doc_id", "STRING(text) AS text", "'web' AS source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    constant_table(spark, [(0, 1), (1, 0)], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    packed = corpus_pipeline.run(spark, str(tmp_path))
    pieces = sorted(set(rows(packed.selectExpr("doc_id", "piece", "BINARY(text)"))))
    redacted, first_piece, second_piece = (text for _, _, text in pieces)
    assert (
        redacted.decode() == "\ufffd [EMAIL]" and first_piece + second_piece == texts[1]
    )


def test_empty_corpus_produces_no_sequences(spark, small_data, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_run_leaves_only_stage_outputs_in_checkpoint_dir(spark, small_data):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, small_data).count() > 0
    output_names = [
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ]
    assert sorted(output_names) == sorted(name for name, _ in corpus_pipeline.STAGES)


def test_held_out_labels_are_predicted_without_leakage(spark, medium_data, tmp_path):
    labels = {row["doc_id"]: row["toxic"] for row in load(medium_data, "labels")}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    constant_table(spark, flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, medium_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    scored = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(queries.toxicity_scores(spark, tmp_path))
    }
    assert {doc_id for doc_id in labels if scored[doc_id]["held_out"]} == held_out_ids
    confusion_matrix = Counter(
        (labels[doc_id], scored[doc_id]["predicted"]) for doc_id in held_out_ids
    )
    assert confusion_matrix[1, 1] >= 3 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_reports_summarize_operator_output(spark, tmp_path):
    # The email address is synthetic.
    passage = random_text(0, 60)
    suffix = "\n a@b.c\t\tCC BY-NC "
    make_documents(spark, [passage, passage + suffix, None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def run_report(query) -> list[tuple]:
        return [row[1:] for row in sorted(rows(query(spark, str(tmp_path))))[1:]]

    assert run_report(queries.repeated_bytes) == [
        (317, 299, 1, sha256(suffix)),
        (0, 0, 0, sha256("")),
    ]
    assert run_report(queries.repeated_passages) == [
        (63, 60, sha256("a@b.c CC BY-NC")),
        (0, 0, sha256("")),
    ]
    assert run_report(queries.license_labels) == [
        (66, 1, 63, 63, "cc-by-nc", "cc-by-nc", 1.0),
        (0, 0, None, None, "", "", 0.0),
    ]
    assert run_report(queries.personal_data_spans) == [
        (1, 0, 0, 0, sha256("email:301:306"), "email:301:306"),
        (0, 0, 0, 0, sha256(""), ""),
    ]
