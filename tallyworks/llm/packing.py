"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is split only if it exceeds the sequence length. The histogram of piece lengths defines a cutting-stock
problem, whose solution determines which lengths share a sequence. Pieces are then ranked within each length and
assigned to slots by rank.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import bounds_to_segment_ids, iter_text_slices
from tallyworks.llm.cutting_stock import Cut, plan_cuts
from tallyworks.llm.tokens import ID_TYPE, Encoder
from tallyworks.workspace import materialize_parquet

PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = (
    "slot_size",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
)


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 2048,
    eos_id: int = 1,
    max_length_buckets: int = 512,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, append `eos_id` to each, and assign every piece a sequence and offset.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `ids_crc32`, `doc_tokens`,
    `sequence_id` (zero-based), `offset` (contiguous from 0) and `ids` (little-endian 32-bit). Placement does not depend
    on input order or partitioning.

    For planning, lengths are rounded up into at most `max_length_buckets` buckets to bound the linear program's size.
    The defaults add 1.5 padding tokens per piece on average. `vocabulary_path` is passed to `tokens.Encoder`.

    A null or empty text yields only `eos_id`, and long texts are split into as many pieces as needed. All rows are
    packed, including duplicates and rows with a null `doc_id`. Other columns are ignored. Empty input gives empty
    output.
    """
    spark = docs.sparkSession
    step = next(
        s
        for s in range(-(-sequence_length // max_length_buckets), sequence_length + 1)
        if not sequence_length % s
    )
    pieces = _split_into_pieces(
        docs, Encoder(spark, vocabulary_path), sequence_length, eos_id
    )
    id_cols = {"ids_crc32": F.crc32("ids"), "piece": F.monotonically_increasing_id()}
    pieces = materialize_parquet(pieces.withColumns(id_cols), "pieces")

    sized = pieces.drop("ids").withColumn("size", F.ceil(F.col("length") / step))
    histogram = dict(sized.groupBy("size").count().collect())
    slots = _build_slots(spark, plan_cuts(histogram, sequence_length // step))
    join_condition = F.expr(
        "size = slot_size AND rank >= first_rank AND rank < end_rank"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    placements = (
        _rank_within_size(sized, max(histogram.values(), default=0))
        .join(F.broadcast(slots), join_condition)
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .select(
            "piece",
            "sequence_id",
            (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
        )
    )
    return pieces.join(placements.hint("shuffle_hash"), "piece").select(
        *PLACEMENT_COLUMNS, "ids"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `n_tokens`, `doc_ids`, `lengths` and `ids`.

    `ids` is padded to `sequence_length` unless `n_tokens` is a power of two, as those sequences are batched unpadded.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_length - n_tokens)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_parts.alias("parts"))
        .withColumns(
            {"doc_ids": F.col("parts.doc_id"), "lengths": F.col("parts.length")}
        )
        .withColumn("ids", F.concat(concatenated_ids, padding))
        .drop("parts")
    )


def _split_into_pieces(
    docs: DataFrame, encoder: Encoder, sequence_length: int, eos_id: int
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], eos_id)
                bounds = bounds + np.arange(len(bounds))
                token_counts = np.diff(bounds)
                first_piece = np.append(
                    0, np.cumsum(-(-token_counts // sequence_length))
                )
                doc_indices = bounds_to_segment_ids(first_piece)
                starts = (
                    np.arange(len(doc_indices)) - first_piece[doc_indices]
                ) * sequence_length
                piece_bounds = np.append(bounds[doc_indices] + starts, len(ids))
                buffers = [
                    None,
                    pa.py_buffer(piece_bounds * ID_TYPE.itemsize),
                    pa.py_buffer(ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": starts,
                        "length": np.diff(piece_bounds),
                        "doc_tokens": token_counts[doc_indices],
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), len(doc_indices), buffers
                        ).cast(pa.binary()),
                    }
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def _rank_within_size(pieces: DataFrame, max_pieces_per_size: int) -> DataFrame:
    """Assign each piece a zero-based rank within its size.

    Pieces of each size are hashed into buckets, ranked per bucket, and then offset. Using the square root of the
    largest count as the number of buckets keeps both the buckets and the offset table small.
    """
    n_buckets = int(max_pieces_per_size**0.5) + 1
    pieces = pieces.withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(n_buckets))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("share")
    ) - F.col("count")
    offsets = (
        pieces.groupBy("size", "share")
        .count()
        .select("size", "share", bucket_offset.alias("earlier"))
    )
    bucket_window = Window.partitionBy("size", "share").orderBy(
        "doc_id", "start", "ids_crc32", "piece"
    )
    rank = F.col("earlier") + F.row_number().over(bucket_window) - 1
    return pieces.join(offsets.hint("shuffle_hash"), ["size", "share"]).withColumn(
        "rank", rank
    )


def _build_slots(spark: SparkSession, cuts: list[Cut]) -> DataFrame:
    """Build one row per pattern and size, mapping a range of ranks to the sequences they fill."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for pattern, n_bins in cuts:
        for size, per_sequence in pattern.items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + n_bins * per_sequence,
                    next_sequence,
                    per_sequence,
                )
            )
            next_rank[size] += n_bins * per_sequence
        next_sequence += n_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
