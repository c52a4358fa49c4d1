"""Pipeline stages that turn raw documents into training sequences. Each takes `(spark, docs, data_dir)`.

All stages except the last return `DOCUMENT_COLUMNS` and drop any other columns. Nulls in `lang`, `source` and `n_chars`
pass through, except that stages that rewrite the text recompute `n_chars`. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tabflow.llm.bpe import BPETokenizer
from tabflow.llm.jaccard_join import cluster_by_jaccard
from tabflow.llm.joins import lookup_documents, row_key
from tabflow.llm.packing import pack
from tabflow.llm.quality import score_documents
from tabflow.llm.repeats import deduplicate_substrings
from tabflow.llm.secret_scan import SecretScanner
from tabflow.llm.tasks import Batches, Columns, map_in_arrow, materialize
from tabflow.sources.frames import read_dataset, repartition_to_cores

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
) -> DataFrame:
    """Run the named stages in order, materializing each result to shared storage for the next stage to read."""
    try:
        for name, stage in stages:
            spark.sparkContext.setJobDescription(name)
            docs = materialize(stage(spark, docs, data_dir))
    finally:
        spark.sparkContext.setJobDescription(None)
    return docs


def score_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score documents using the `labels` dataset. They have no URL, so `source` and `lang` serve as host and path."""
    return score_documents(
        docs,
        read_dataset(spark, data_dir, "labels"),
        host=col("source"),
        path=col("lang"),
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no words or are more likely bad than good. Duplicate rows get the same outcome."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    rejected_df = score_by_source(spark, repartition_to_cores(docs), data_dir).filter(
        "not kept"
    )
    rejected_df = rejected_df.select(
        struct(struct("doc_id", "text_hash"), "host", "path").alias("rejected")
    )
    host_path_cols = col("source").cast("string"), col("lang").cast("string")
    return docs.join(
        rejected_df, struct(row_key(), *host_path_cols) == col("rejected"), "left_anti"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingles at a Jaccard threshold of 0.8 and keep the smallest id per cluster.

    Texts without words are not clustered and are kept. One row is kept per id, and rows with a null id are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    representatives_df = cluster_by_jaccard(
        repartition_to_cores(docs), words=5, threshold=0.8
    ).filter("doc_id = component_id")
    return lookup_documents(docs, representatives_df)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, along with any character split by the removal.

    Documents that lose all their text are dropped, including duplicate rows of at least 200 bytes. Rows with null text
    are kept, with empty text.
    """
    deduped_df = deduplicate_substrings(
        repartition_to_cores(docs.select(*DOCUMENT_COLUMNS)),
        keep=["doc_id", "lang", "source"],
    )
    deduped_df = deduped_df.filter("n_bytes = 0 or length(kept) > 0").select(
        "doc_id", "lang", "source", "removed", "kept"
    )
    decoded_df = map_in_arrow(
        deduped_df,
        _decode_kept_segments,
        deduped_df.drop("removed", "kept").withColumn("text", lit("")).schema,
    )
    return _recompute_n_chars(decoded_df)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. All rows are kept, including duplicates, and null text becomes empty."""
    docs = repartition_to_cores(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(SecretScanner.fit(docs).redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, end each document with token id 1, and `pack` into sequences of up to 2048 tokens."""
    return pack(
        repartition_to_cores(docs),
        BPETokenizer.load("byte_bpe_50k.json"),
        end_id=1,
        longest=2048,
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def _decode_kept_segments(batches: Batches) -> Iterator[Columns]:
    """Decode each kept segment separately, so that partial UTF-8 sequences never combine into a new character."""
    for batch in batches:
        texts = []
        for removed_spans, kept_bytes in zip(
            batch["removed"].to_pylist(), batch["kept"].to_pylist()
        ):
            prev_ends = [0, *(span["end"] for span in removed_spans)]
            boundaries = np.cumsum(
                [
                    span["start"] - prev_end
                    for span, prev_end in zip(removed_spans, prev_ends)
                ],
                dtype=int,
            ).tolist()
            texts.append(
                "".join(
                    kept_bytes[start:end].decode(errors="ignore")
                    for start, end in zip([0, *boundaries], [*boundaries, None])
                )
            )
        yield [*batch.columns[:-2], texts]
