"""Build training sequences: filter toxicity, drop near-duplicates, redact secrets, and pack.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns, regardless of name, and empty input produces
empty output. Texts are never truncated. Null or empty text is never flagged as toxic or as a
duplicate, and is packed as a single end-of-text token. The second stage deduplicates rows that
share an id. Rows with a null id are never treated as duplicates, and other nulls pass through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit

from yardmart.llm.columns import configure_arrow_batch_size
from yardmart.llm.inputs import read_documents, tokenizer_file, read_training_labels
from yardmart.llm.near_duplicates import drop_near_duplicates
from yardmart.llm.packing import pack_documents, write_buckets
from yardmart.llm.secret_examples import generate_synthetic_findings
from yardmart.llm.secret_scan import redact_secrets, train_secret_filter
from yardmart.llm.toxicity import drop_toxic, train_toxicity
from yardmart.runtime import materialize_scratch_table, start_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    configure_arrow_batch_size(spark)
    model = train_toxicity(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` without dropping any documents."""
    configure_arrow_batch_size(spark)
    model = train_secret_filter(generate_synthetic_findings(spark))
    return redact_secrets(docs, model, path="source", length="n_chars")


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into sequences with power-of-two lengths up to 1024."""
    configure_arrow_batch_size(spark)
    sequences = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return sequences.withColumns(
        {"ids_crc32": crc32("ids"), "offset": lit(0).cast("long")}
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_scratch_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or via ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, split by their length"
    )
    args = parser.parse_args()
    write_buckets(run(start_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
