"""Corpus loading and conventions shared by all text operators.

A documents table has an integer ``doc_id`` and a string ``text``. Both are nullable, and null text is
treated as empty. Operators read only the columns they need, so extra columns may have any name;
operators that return documents pass those columns through unchanged.

A document is identified by the composite key of its id and text. Rows that match on both are the same
document. Rows that share only an id are distinct documents, ordered by text hash. Null ids
sort last.
"""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.session import default_settings
from tripstrata.sources.dataset import table_path
from tripstrata.sources.scratch import materialize, scratch_scope

DOCUMENT_KEY_TYPE = "struct<id:bigint,text_hash:bigint>"

_MAX_LONG = (1 << 63) - 1
# Clean up a step's shuffle files once its result is materialized, and cap Arrow batches at a few MB.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000k",
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def document_key() -> Column:
    """Build the non-null ``doc`` key column used to identify and sort documents.

    Its ``text_hash`` is negative if and only if ``doc_id`` is not null.
    """
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_or_empty()).bitwiseAND(_MAX_LONG)
    signed_hash = F.when(doc_id.isNull(), text_hash).otherwise(-1 - text_hash)
    key = F.struct(F.coalesce(doc_id, F.lit(_MAX_LONG)), signed_hash)
    # Match the type of a materialized key exactly, or joining with one would add a cast and reshuffle the texts.
    return key.cast(DOCUMENT_KEY_TYPE).alias("doc")


def doc_id_from_key(key_column: str = "doc") -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.when(
        F.col(f"{key_column}.text_hash") < 0, F.col(f"{key_column}.id")
    ).alias("doc_id")


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select the ``doc`` key and ``text`` of every row."""
    return documents_df.select(document_key(), text_or_empty())


def select_keyed_rows(documents_df: DataFrame) -> DataFrame:
    """Select the ``doc`` key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents_df.select(document_key(), F.struct("*").alias("row"))


def count_copies() -> Column:
    """Count the rows in a group as ``copies``, the column name that salted joins expect."""
    return F.count("*").alias("copies")


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so that the narrow side, which grows with the corpus, is never broadcast.

    The join then uses the same plan at any scale, and hashes this side instead of sorting the texts.
    """
    return lookup_df.hint("shuffle_hash")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch space and clean up the shuffle files used to compute them."""
    with default_settings(rows.sparkSession, _LOW_FOOTPRINT_CONF):
        return materialize(rows, label)


def materialize_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, compute(), label)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise inlines an expression into a lambda and re-evaluates it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
