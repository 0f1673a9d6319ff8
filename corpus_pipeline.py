"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the documents from the previous stage, and the data directory with
the labels and benchmark tables. Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.llm.corpus import read_table, filter_training_rows
from cabledger.llm.decontamination import drop_contaminated
from cabledger.llm.packing import pack_documents
from cabledger.llm.simhash import drop_near_duplicates
from cabledger.llm.substrings import remove_repeated_substrings
from cabledger.llm.texts import unwrap_rows
from cabledger.llm.tokens import BytePairEncoder
from cabledger.llm.toxicity import drop_toxic, fit_toxicity
from cabledger.session import open_session
from cabledger.storage import IterationTables, Storage, staging_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the training labels. Null text scores as empty."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, filter_training_rows(read_table(spark, sf_dir, "labels"))),
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest ID, even if that ID repeats."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def repeated_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that occur in earlier documents, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_substrings(
        docs.select(passthrough_struct, "doc_id", "text")
    )
    is_unchanged = F.size("removed") == 0
    deduped_df = deduped_df.filter(is_unchanged | (F.col("text") != ""))
    if "n_chars" not in docs.columns:
        return unwrap_rows(deduped_df, "text")
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unwrap_rows(deduped_df.withColumn("n_chars", n_chars), "text", "n_chars")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the segments with their token IDs."""
    return pack_documents(docs, BytePairEncoder()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_substrings", repeated_substrings),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    stage_tables = IterationTables(spark, "corpus")
    for _, stage in STAGES:
        docs = stage_tables.store(stage(spark, docs, sf_dir))
        stage_tables.keep_only(docs)
    return docs


def build(spark: SparkSession, data_dir: str, output: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but resumable: write each stage's table to ``output`` and return them all.

    A stage's directory appears only once it is complete, and stages that already have one are
    skipped. Call again to resume after a failure, and use a new ``output`` for different input data.
    """
    storage, stage_tables = Storage(spark), {}
    docs = read_table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        output_path = f"{output}/{stage_number}-{name}"
        if not storage.exists(output_path):
            with staging_folder(spark, output) as staging_dir:
                stage(spark, docs, data_dir).write.parquet(f"{staging_dir}/{name}")
                storage.move(f"{staging_dir}/{name}", output_path)
        docs = stage_tables[name] = spark.read.parquet(output_path)
    return stage_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`build` from the command line and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables; reuse it to resume"
    )
    args = parser.parse_args(argv)
    with open_session("corpus-pipeline") as spark:
        for name, table in build(spark, args.data, args.output).items():
            print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
