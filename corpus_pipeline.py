"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained documents with the
input schema. Each stage's output is materialized to shared storage before the next one starts.

In every stage, extra columns may have any name, texts are never truncated, ties are broken by the
lowest id (nulls last), and empty input produces an empty result.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.llm.corpus import read_table, materialize_result
from tripstrata.llm.decontamination import drop_contaminated
from tripstrata.llm.line_chunks import remove_repeated_chunks
from tripstrata.llm.near_duplicates import drop_near_duplicates
from tripstrata.llm.packing import assemble_sequences, pack_documents, with_checksums
from tripstrata.llm.quality_rules import keep_good_documents
from tripstrata.session import build_session
from tripstrata.sources.scratch import release, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents using the quality rules; duplicate rows get the same result."""
    return keep_good_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks after their first occurrence, and drop documents left empty.

    Null and empty texts pass through unchanged, and duplicate rows are transformed identically.
    """
    return remove_repeated_chunks(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates that share 80% of their five-word shingles.

    Duplicate rows are reduced to one. Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data directory's benchmark table.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequence pieces, each with its token ids and their checksum.

    Every row is packed. Null or empty text becomes one end-of-document token; null counts as a separate source.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs, previous_docs = (
            materialize_result(partial(stage, spark, docs, sf_dir), name),
            docs,
        )
        release(previous_docs)
    return docs


def main() -> None:
    """Turn the documents of a data folder into training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder to write the sequences to, as Parquet"
    )
    args = parser.parse_args()
    with scratch_scope():
        assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
