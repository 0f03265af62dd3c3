"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage takes the session, the remaining documents and the data folder. Its output is written to
Parquet and read back, so losing an executor recomputes at most one stage. All stages but the last
preserve their input columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roundstats.llm.decontamination import drop_contaminated
from roundstats.llm.language_id import LanguageModel, filter_by_language
from roundstats.llm.near_duplicates import drop_near_duplicates
from roundstats.llm.repetition import drop_low_quality
from roundstats.llm.reports import pack_documents, explode_pieces
from roundstats.llm.tasks import repartition_if_small
from roundstats.session import build_session
from roundstats.sources.folders import HadoopFolder
from roundstats.sources.tables import read_table
from roundstats.workspace import resolve_output_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short or too repetitive."""
    return drop_low_quality(repartition_if_small(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one of the languages of the labelled documents.

    Documents without a `lang` label can still pass. If no document is labelled, all are kept.
    """
    model = LanguageModel.fit(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle similarity), keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, one row of token ids per piece. Null text becomes one end token."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table, write each result under `output`, and return the final one.

    Rerunning with the same `output` resumes from the first incomplete stage.
    """
    folder = HadoopFolder(spark, resolve_output_folder(spark, output))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = [f"{name}/{attempt}" for attempt in folder.names(name)]
        completed = [
            attempt for attempt in attempts if folder.contains(f"{attempt}/_SUCCESS")
        ]
        stage_path = completed[0] if completed else f"{name}/attempt-{len(attempts)}"
        if not completed:
            stage(spark, docs, sf_dir).write.parquet(folder / stage_path)
        docs = spark.read.parquet(folder / stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets the result of each stage")
    arguments = parser.parse_args()
    with build_session() as session:
        run(session, arguments.data, output=arguments.output)
