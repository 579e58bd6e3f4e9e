"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, SIGCOMM 1995).
In each round a source is credited with its share of one sequence, emits as many whole *grains*
(fixed-size token blocks) as its credit covers, and carries the remainder over as its deficit. A source's
cumulative output therefore depends only on the round number, so each partition can independently
compute exactly the deficits that a sequential scheduler would have reached.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.llm.arrays import Ragged, to_ragged_bytes
from tripstrata.llm.batches import (
    SLICE_BYTES,
    Batches,
    split_by_size,
    map_batches,
    map_texts,
)
from tripstrata.llm.corpus import (
    document_key,
    hint_shuffle_hash,
    read_table,
    stored,
    text_or_empty,
)
from tripstrata.llm.tokens import shared_encoder, load_tokenizer_json
from tripstrata.sources.scratch import release

END_OF_DOCUMENT = 1

# Prefix sums are computed within shards of about this many tokens, then across the shard totals.
_SHARD_TOKENS = 1 << 18
_MAX_SHARDS = 1 << 17
_ENCODE_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class PackingConfig:
    """Source weights, sequence length and scheduling granularity for packing."""

    weights: Mapping[str | None, float] | None = None
    """Relative weight of each source. Defaults to the source's share of the corpus's tokens.

    No token is dropped or repeated: once a source is exhausted, the others keep their proportions.
    """
    default_weight: float = 1.0
    """Weight for sources missing from ``weights``."""
    length: int = 2048
    grain: int = 16
    """Sources emit tokens in multiples of this. Larger values give fewer document splits but coarser mixing."""

    def __post_init__(self) -> None:
        if (
            min(
                self.length,
                self.grain,
                self.default_weight,
                *(self.weights or {}).values(),
            )
            <= 0
        ):
            raise ValueError("length, grain and all weights must be positive")

    def weight(self, source: Column, token_count: Column) -> Column:
        """Return the source's configured weight, or its token count if ``weights`` is unset."""
        if self.weights is None:
            return token_count.cast("double")
        cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default_weight)))


def pack_documents(
    documents: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its position.

    Each document is encoded as its token ids followed by ``END_OF_DOCUMENT``, ``doc_tokens`` in total.
    A piece holds ``length`` tokens from ``start``, as little-endian 32-bit ``ids``, and is placed at
    ``offset`` in ``sequence_id``. ``deficit`` is the credit its ``source`` carries over after that turn.
    All sequences but the last are full, and the result is independent of input order and partitioning.

    Null or empty text yields only ``END_OF_DOCUMENT``, a null source is treated as a separate source,
    and long texts span as many sequences as needed. Input rows are not deduplicated.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        load_tokenizer_json(tokenizer_path)
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64(document_key()).alias("rank"),
        text_or_empty(),
    )
    schema = "doc_id long, source string, rank long, doc_tokens long, ids binary"
    encoded = map_texts(
        texts,
        partial(_tokenize_batch, definition=definition),
        schema,
        _ENCODE_BATCH_BYTES,
    )
    tokens = stored(
        encoded.withColumn("row", F.monotonically_increasing_id()), "tokens"
    )
    scheduled = tokens.drop("rank").join(
        hint_shuffle_hash(_schedule_pieces(tokens, config)), "row"
    )
    schema = (
        "doc_id long, source string, doc_tokens long, "
        "start long, length long, sequence_id long, offset long, deficit double, ids binary"
    )
    return map_batches(scheduled, _cut_pieces, schema)


def _tokenize_batch(batch: pa.RecordBatch, definition: Broadcast) -> dict:
    ids = shared_encoder(definition.value).encode(batch["text"])
    ids_with_eod = Ragged.of_sizes(
        np.insert(ids.values, ids.offsets[1:], END_OF_DOCUMENT), ids.sizes() + 1
    )
    return {name: batch[name] for name in ("doc_id", "source", "rank")} | {
        "doc_tokens": ids_with_eod.sizes(),
        "ids": ids_with_eod.as_binary(),
    }


def _schedule_pieces(tokens: DataFrame, config: PackingConfig) -> DataFrame:
    """Compute the ``pieces`` of each ``row`` from document lengths, without reading token ids."""
    lengths = tokens.select(
        "row", F.struct("source").alias("queue"), "rank", "doc_tokens"
    )
    source_totals = lengths.groupBy("queue").agg(F.sum("doc_tokens").alias("tokens"))
    weight = config.weight(F.col("queue.source"), F.col("tokens"))
    total_tokens, total_weight = source_totals.agg(
        F.sum("tokens"), F.sum(weight)
    ).first()
    shards = min(math.ceil((total_tokens or 1) / _SHARD_TOKENS), _MAX_SHARDS)

    queued = _assign_queue_offsets(lengths, shards).withColumn(
        "quantum", config.length * weight / (total_weight or 1)
    )
    queued = stored(
        queued.select("row", "queue", "queued_at", "doc_tokens", "quantum"), "queues"
    )
    turns = _assign_output_offsets(
        _split_into_rounds(queued, config.grain),
        (total_tokens or 1) / config.length,
        shards,
    )

    # Split each turn's tokens again at sequence boundaries.
    seq_len = config.length
    sequence_ids = F.expr(
        f"sequence(sent_at div {seq_len}, (sent_at + length - 1) div {seq_len})"
    )
    pieces = (
        turns.withColumn("sequence_id", F.explode(sequence_ids))
        .withColumn("begin", F.greatest("sent_at", F.col("sequence_id") * seq_len))
        .selectExpr(
            "row",
            "start + begin - sent_at AS start",
            f"least(sent_at + length, (sequence_id + 1) * {seq_len}) - begin AS length",
            "sequence_id",
            f"begin % {seq_len} AS offset",
            "deficit",
        )
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*pieces.columns[1:]))).alias(
        "pieces"
    )
    schedule = stored(pieces.groupBy("row").agg(sorted_pieces), "schedule")
    release(queued)
    return schedule


def _exclusive_prefix_sum(column: str, window: Window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _assign_queue_offsets(lengths: DataFrame, shards: int) -> DataFrame:
    """Add each document's token offset ``queued_at`` within its source, by rank, and the source's total ``tokens``."""
    sharded = lengths.withColumn(
        "shard", F.shiftright("rank", 64 - shards.bit_length())
    )
    queue_window = Window.partitionBy("queue")
    shard_totals = sharded.groupBy("queue", "shard").agg(
        F.sum("doc_tokens").alias("own")
    )
    shard_starts = shard_totals.select(
        "queue",
        "shard",
        _exclusive_prefix_sum("own", queue_window.orderBy("shard")).alias(
            "shard_start"
        ),
        F.sum("own").over(queue_window).alias("tokens"),
    )
    local_offset = _exclusive_prefix_sum(
        "doc_tokens", Window.partitionBy("queue", "shard").orderBy("rank", "row")
    )
    return sharded.join(shard_starts, ["queue", "shard"]).withColumn(
        "queued_at", F.col("shard_start") + local_offset
    )


def _split_into_rounds(queued: DataFrame, grain: int) -> DataFrame:
    """Split documents into the token ranges their source emits in each ``round``.

    A source whose quantum is at least one grain is scheduled in every round. Other sources accumulate
    credit and emit one grain whenever they have enough.
    """
    doc_end = "(queued_at + doc_tokens)"
    first = f"floor((queued_at div {grain}) / stride)"
    last = f"floor((({doc_end} - 1) div {grain} + 1) / stride)"
    return (
        queued.withColumn("rate", F.col("quantum") / grain)
        .withColumn("stride", F.greatest("rate", F.lit(1.0)))
        .withColumn("turn", F.expr(f"explode(sequence({first}, {last}))"))
        .withColumns(
            {
                "round": F.expr("if(rate >= 1, turn + 1, ceil((turn + 1) / rate))"),
                "begin": F.expr(f"greatest(queued_at, {grain} * floor(turn * stride))"),
                "served": F.expr(f"{grain} * floor((turn + 1) * stride)"),
            }
        )
        .selectExpr(
            "row",
            "round",
            "queue",
            "queued_at",
            "begin - queued_at AS start",
            f"least({doc_end}, served) - begin AS length",
            "greatest(round * quantum - served, 0d) AS deficit",
        )
        .filter("length > 0")
    )


def _assign_output_offsets(
    turns: DataFrame, num_sequences: float, shards: int
) -> DataFrame:
    """Add ``sent_at``, the global token offset when ordered by round and then by source.

    Rounds shrink as sources are exhausted, so later shards cover progressively more rounds.
    """
    sharded = turns.withColumn(
        "shard", F.floor(shards * F.log1p(F.col("round") / num_sequences))
    )
    totals = sharded.groupBy("shard").agg(F.sum("length").alias("own"))
    shard_starts = totals.select(
        "shard",
        _exclusive_prefix_sum("own", Window.orderBy("shard")).alias("shard_start"),
    )
    local_offset = _exclusive_prefix_sum(
        "length", Window.partitionBy("shard").orderBy("round", "queue", "queued_at")
    )
    return sharded.join(shard_starts, "shard").withColumn(
        "sent_at", F.col("shard_start") + local_offset
    )


def _cut_pieces(batches: Batches) -> Batches:
    """Emit one row per piece. A document's pieces are contiguous, so splitting its ids only needs new offsets."""
    for input_batch in batches:
        for start, end in split_by_size(
            input_batch["doc_tokens"].to_numpy(), SLICE_BYTES
        ):
            batch = input_batch.slice(start, end - start)
            content, pieces = (
                to_ragged_bytes(batch["ids"]).values,
                batch["pieces"].flatten(),
            )
            bytes_per_id = len(content) // batch["doc_tokens"].to_numpy().sum()
            ids = Ragged.of_sizes(
                content.view(f"<u{bytes_per_id}").astype("<u4"),
                pieces.field("length").to_numpy(),
            )
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["pieces"].value_lengths()
            )
            columns = {
                name: batch[name].take(doc_indices)
                for name in ("doc_id", "source", "doc_tokens")
            }
            columns |= {field.name: pieces.field(field.name) for field in pieces.type}
            yield pa.record_batch(columns | {"ids": ids.as_binary()})


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and little-endian 32-bit ``ids``.

    A short sequence is padded to ``length``, unless its token count is a power of two.
    """
    ordered_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ordered_ids.alias("ids")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return sequences.withColumn("ids", F.concat("ids", padding))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with a CRC-32 checksum of their ids, so readers can verify integrity."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *position_columns,
        "source",
        "ids",
    )


def packed_piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how all documents pack into 2048-token sequences using the corpus's source proportions."""
    return with_checksums(pack_documents(read_table(spark, data_dir))).drop("ids")
