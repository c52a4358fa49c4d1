"""Turn raw documents into training sequences: filter, deduplicate, redact and pack.

Run it as `spark-submit corpus_pipeline.py DATA OUTPUT`.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tabflow.llm import stages
from tabflow.session import build_session
from tabflow.sources.frames import read_dataset

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("jaccard_near_duplicates", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("secret_scan", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` dataset in `sf_dir` and return the packed sequences."""
    return stages.run_stages(
        spark, STAGES, read_dataset(spark, sf_dir, "documents"), sf_dir
    )


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for the sequences, with a subfolder for each length",
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.partitionBy("length").parquet(args.output)


if __name__ == "__main__":
    main()
