"""Build an ordered training dataset from raw documents.

Toxicity filtering runs first so that deduplication never keeps a toxic document as the
representative of its cluster. Decontamination runs before PII redaction, which could hide benchmark
matches. Source mixing runs last, once the source sizes are final.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.columns import use_small_batches
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.mixing import mix_sources, tempered_weights
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.pii import redact_personal_data
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.toxicity import fit_toxicity, is_held_out
from shelfcast.session import build_session
from shelfcast.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in `sf_dir` and drop flagged documents.

    Null and empty texts, duplicate rows, null ids and extra columns are preserved.
    """
    use_small_batches(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), labels
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with no words or a null id are all kept; duplicate rows are reduced to one.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Other rows are unchanged."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample smaller sources to temperature-scaled weights and sort into training order.

    Every row appears at least once, and a null source is treated as its own source. The schedule
    columns are added, replacing any existing columns of the same name.
    """
    return mix_sources(docs, tempered_weights(docs)).orderBy("position")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces empty output.

    Intermediate results are materialized as Parquet on shared storage between stages.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training stream."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the stream")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
