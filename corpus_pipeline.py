"""Build training sequences from a raw corpus: filter toxicity, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including extra columns with arbitrary names. Empty
input produces empty output, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from crosstally.llm.common.frames import WorkTable
from crosstally.llm.minhash import MinHash
from crosstally.llm.mixing import plan_mix, repeat_rows
from crosstally.llm.near_duplicates import group_near_duplicates
from crosstally.llm.packing import pack_documents, with_piece_texts
from crosstally.llm.personal_data import find_personal_data
from crosstally.llm.queries import MIX_CONFIG, TOXICITY_THRESHOLD
from crosstally.llm.toxicity import fit_from_labels
from crosstally.runtime.workspace import materialize, short_lived
from crosstally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on ``docs`` and the ``labels`` table.

    Null and empty texts are kept. If no document is confirmed toxic, all rows are kept. Duplicate
    rows are either all kept or all dropped.
    """
    table = WorkTable(docs, doc_id="doc_id", text="text")
    model = fit_from_labels(table.rows, read_table(spark, sf_dir, "labels"))
    return table.result(
        model.score(table.rows).filter(col("score") < TOXICITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest ID in each group.

    Duplicate rows collapse to one, and null IDs sort last. Texts with no words are always kept.
    """
    table = WorkTable(docs, doc_id="doc_id", text="text")
    grouped_df = group_near_duplicates(
        table.rows, MinHash(shingle_words=5, threshold=0.8)
    )
    return table.result(grouped_df.filter("kept"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` for changed rows.

    No rows are dropped, and null text remains null.
    """
    length_roles = {"n_chars": "n_chars"} if "n_chars" in docs.columns else {}
    table = WorkTable(docs, text="text", **length_roles)
    length_expr = expr("IF(redacted <=> text, n_chars, length(redacted))")
    length_outputs = dict.fromkeys(length_roles, length_expr)
    return table.result(
        find_personal_data(table.rows), text="redacted", **length_outputs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document at most twice with its original ID.

    Null sources form their own group. Null texts, null IDs and duplicate rows are sampled normally.
    """
    table = WorkTable(docs, doc_id="doc_id", text="text", source="source")
    return table.result(repeat_rows(plan_mix(table.rows, **MIX_CONFIG)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-word sequences, returning each chunk's position and text.

    Copies of a document never share a sequence. Null or empty text produces a zero-length chunk.
    """
    return with_piece_texts(pack_documents(docs), docs).drop("digest")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived(stage, spark, docs, sf_dir) as result_df:
            docs = materialize(result_df, name)
    return docs
