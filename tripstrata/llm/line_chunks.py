"""Deduplicate blocks of lines across a corpus, using only built-in Spark functions.

Uses content-defined chunking: documents are split at local minima of a rolling hash over their line hashes.
A boundary depends only on nearby lines, so a shared block is split the same way in every document,
regardless of what precedes it. Minima are never adjacent, so chunks span multiple lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.corpus import (
    count_copies,
    hint_shuffle_hash,
    index_range,
    select_keyed_rows,
    select_keyed_texts,
    let,
    read_table,
    stored,
)
from tripstrata.operators.joins import join_salted
from tripstrata.sources.scratch import release

# Base and prime modulus of the polynomial rolling hash.
_BASE, _MODULUS = 1_000_003, (1 << 31) - 1


def split_line_chunks(text: Column, window_lines: int = 2) -> Column:
    """Split a text into content-defined chunks; joining them with newlines restores the text.

    Every chunk has at least two lines, unless the text has only one.
    """

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(end_index: Column) -> Column:
            value = F.lit(0).cast("long")
            for lag in reversed(range(window_lines)):
                value = (
                    value * _BASE
                    + F.coalesce(F.get(line_hashes, end_index - lag), F.lit(0))
                ) % _MODULUS
            return value

        return F.transform(line_hashes, lambda _, i: hash_window(i))

    def find_boundaries(rolling_hashes: Column) -> Column:
        positions = F.transform(
            index_range(F.size(rolling_hashes) - 3), lambda i: i + 2
        )
        boundaries = F.filter(
            positions,
            lambda i: (rolling_hashes[i - 1] < rolling_hashes[i - 2])
            & (rolling_hashes[i - 1] <= rolling_hashes[i]),
        )
        return F.concat(F.array(F.lit(0)), boundaries, F.array(F.size(rolling_hashes)))

    def chunk_lines(lines: Column) -> Column:
        def join_lines(start: Column, end: Column) -> Column:
            # Slicing would copy all lines for every chunk.
            return F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: lines[i]), "\n"
            )

        def split_at(boundaries: Column) -> Column:
            return F.transform(
                index_range(F.size(boundaries) - 1),
                lambda i: join_lines(boundaries[i], boundaries[i + 1]),
            )

        line_hashes = F.transform(
            lines, lambda line: F.pmod(F.xxhash64(line), F.lit(_MODULUS))
        )
        return let(
            let(let(line_hashes, compute_rolling_hashes), find_boundaries), split_at
        )

    return let(F.split(text, "\n"), chunk_lines)


def remove_repeated_chunks(documents: DataFrame, window_lines: int = 2) -> DataFrame:
    """Remove duplicate multi-line chunks of any length from the documents.

    Keeps the first occurrence, ordered by document id and then position. Duplicates must be
    byte-identical. Documents with no remaining chunks are dropped; other rows keep their columns,
    and an integer ``n_chars`` column is updated. Null, empty and single-line texts of any length
    are unchanged. Duplicate rows are treated as one document and get the same result.
    """
    cleaned = _deduplicate_chunks(documents, window_lines).filter(
        "n_removed = 0 OR n_removed < n_chunks"
    )
    row = F.col("row").withField("text", F.col("text"))
    if (dtype := dict(documents.dtypes).get("n_chars")) in ("int", "bigint"):
        length = F.when(F.col("n_removed") > 0, F.length("text").cast(dtype)).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return cleaned.select(row.alias("row")).select("row.*")


def _deduplicate_chunks(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return each ``row`` with its deduplicated ``text``, ``n_removed`` and ``n_chunks`` (null if unchanged)."""
    duplicates = _find_duplicate_chunks(select_keyed_texts(documents), window_lines)
    original_text = F.col("row.text")

    def join_remaining_chunks(chunks: Column) -> Column:
        remaining_indices = F.array_except(
            index_range(F.size(chunks)), F.col("removed")
        )
        return F.array_join(F.transform(remaining_indices, lambda i: chunks[i]), "\n")

    deduplicated_text = let(
        split_line_chunks(original_text, window_lines), join_remaining_chunks
    )
    return (
        select_keyed_rows(documents)
        .join(hint_shuffle_hash(duplicates), "doc", "left")
        .select(
            "row",
            F.when(F.col("removed").isNull(), original_text)
            .otherwise(deduplicated_text)
            .alias("text"),
            F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed"),
            "n_chunks",
        )
    )


def _find_duplicate_chunks(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return the indices of duplicate chunks (``removed``) for each document that has any."""
    # Use explode_outer so that Spark does not infer a filter that would compute the chunks twice.
    chunked = texts.select(
        "doc",
        F.explode_outer(F.array(split_line_chunks(F.col("text"), window_lines))).alias(
            "all"
        ),
    )
    chunks = (
        chunked.select("doc", F.size("all").alias("n_chunks"), "all")
        .select("doc", "n_chunks", F.posexplode("all").alias("number", "chunk"))
        .filter(F.col("chunk").contains("\n"))
        .withColumn("digest", F.xxhash64("chunk"))
    )
    duplicate_digests = stored(
        chunks.groupBy("digest").agg(count_copies()).filter("copies > 1"),
        "repeated-digests",
    )
    candidates = stored(
        join_salted(
            chunks,
            hint_shuffle_hash(duplicate_digests),
            "digest",
            duplicate_digests,
            "doc",
            "semi",
        ),
        "suspect-chunks",
    )

    # Also group by the chunk text so that a hash collision cannot remove a distinct chunk.
    first_occurrences = candidates.groupBy("digest", "chunk").agg(
        F.min(F.struct("doc", "number")).alias("place")
    )
    duplicates = candidates.join(
        first_occurrences.select("place.*"), ["doc", "number"], "anti"
    )
    duplicates_by_doc = stored(
        duplicates.groupBy("doc", "n_chunks").agg(
            F.collect_set("number").alias("removed")
        ),
        "later-chunks",
    )
    release(duplicate_digests, candidates)
    return duplicates_by_doc


def repeated_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's deduplicated text and the number of chunks, lines and bytes removed."""
    all_removed = F.col("n_removed").eqNullSafe(F.col("n_chunks"))
    line_counts = [
        F.size(F.split(F.coalesce(col_name, F.lit("")), "\n"))
        for col_name in ("row.text", "text")
    ]
    return _deduplicate_chunks(
        read_table(spark, data_dir).select("doc_id", "text"), 2
    ).select(
        "row.doc_id",
        F.col("n_removed").cast("long").alias("n_removed_chunks"),
        (line_counts[0] - F.when(all_removed, 0).otherwise(line_counts[1]))
        .cast("long")
        .alias("n_removed_lines"),
        F.expr(
            "bigint(nvl(octet_length(row.text) - octet_length(text), 0)) AS n_removed_bytes"
        ),
        "text",
    )
