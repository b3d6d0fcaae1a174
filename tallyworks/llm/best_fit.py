"""Pack whole documents into as few training sequences as possible, splitting only those longer than a sequence.

A histogram of piece lengths is collected to the driver, where `linear_grouping` uses it to plan the sequences. The plan
maps the n-th piece of each length to a slot, so a single shuffle to rank pieces within each length places them all.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import iter_text_slices
from tallyworks.llm.linear_grouping import Slot, plan_slots
from tallyworks.llm.tokens import ID_TYPE
from tallyworks.llm.word_tokens import load_encoder
from tallyworks.operators.ordering import with_row_numbers
from tallyworks.workspace import materialize_parquet

PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)

# Larger batches have a lower proportion of distinct words to encode.
_ENCODE_BATCH_BYTES = 8 << 20


def pack_best_fit(
    docs: DataFrame,
    sequence_length: int = 4096,
    end_id: int = 1,
    large_share: float = 1 / 3,
    groups: int = 512,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, append `end_id` to each, and assign every piece a sequence and an offset.

    Returns one row per piece, in the format `packing.assemble_sequences` expects: `doc_id`, `piece` (0-based), `start`
    (token offset in the document), `length`, `ids_crc32`, `sequence_id` (0-based), `offset` (contiguous from 0) and
    `ids` (little-endian 32-bit). The `ids` column is shuffled only if it is selected.

    For planning, pieces longer than `large_share` of a sequence are rounded to at most `groups` sizes. More groups
    waste less space but take longer to plan. `vocabulary` is the file passed to `word_tokens.load_encoder`.

    Null or empty text yields only `end_id`. Oversized documents are split into full-length pieces plus a remainder.
    Every row is packed, including duplicates and rows with a null `doc_id`. Pieces of equal length are assigned in
    `doc_id` order, regardless of input partitioning. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1 or groups < 1 or not 0 <= large_share <= 1:
        raise ValueError(
            "The sequence length and the number of groups must be positive, and the share from 0 to 1"
        )
    pieces = _split_into_pieces(_tokenize(docs, end_id, vocabulary), sequence_length)
    pieces = materialize_parquet(
        pieces.withColumn("serial", F.monotonically_increasing_id()), "best-fit-pieces"
    )
    histogram = dict(pieces.groupBy("length").count().collect())

    order_cols = ["doc_id", "piece", "ids_crc32", "serial"]
    ranked = with_row_numbers(
        pieces, ["length"], order_cols, "position", always_slice=True
    )
    slots = plan_slots(histogram, sequence_length, large_share, groups)
    return (
        join_candidate_slots(ranked.withColumn("rank", F.col("position") - 1), slots)
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("rank_in_slot", F.expr("rank - first_rank"))
        .withColumn("sequence_id", F.expr("first_bin + rank_in_slot div per_bin"))
        .withColumn("offset", F.expr("offset + rank_in_slot % per_bin * length"))
        .select(*PLACEMENT_COLUMNS, "ids")
    )


def join_candidate_slots(ranked: DataFrame, slots: list[Slot]) -> DataFrame:
    """Join each (`length`, `rank`) row to its slot, plus at most one other candidate on average.

    A common short length can fill thousands of slots. To limit join fan-out, the ranks of each length are split into
    as many equal-width buckets as that length has slots, and a piece joins only the slots that overlap its bucket.
    """
    plan = np.array(slots, np.int64).reshape(-1, len(Slot._fields))
    plan = ranked.sparkSession.createDataFrame(
        pa.table(dict(zip(Slot._fields, plan.T)))
    )
    strides = plan.groupBy("length").agg(
        F.expr("(max(end_rank) - 1) div count(*) + 1").alias("stride")
    )
    rank_buckets = F.expr(
        "explode(sequence(first_rank div stride, (end_rank - 1) div stride))"
    )
    plan = (
        plan.join(F.broadcast(strides), "length")
        .withColumn("stretch", rank_buckets)
        .drop("stride")
    )
    ranked = ranked.join(F.broadcast(strides), "length").withColumn(
        "stretch", F.expr("rank div stride")
    )
    # The settings bound the broadcast size: each slot finishes a length or configuration, or halves a run's free space.
    return ranked.join(F.broadcast(plan), ["length", "stretch"]).drop(
        "stride", "stretch"
    )


def _tokenize(docs: DataFrame, end_id: int, vocabulary: str | None) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, terminated by `end_id`."""
    encoder = load_encoder(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(
                batch["text"], _ENCODE_BATCH_BYTES
            ):
                ids, bounds = encoder.encode(texts)
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                offsets = bounds + np.arange(len(bounds))
                buffers = [
                    None,
                    pa.py_buffer(offsets * ID_TYPE.itemsize),
                    pa.py_buffer(terminated_ids),
                ]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(texts), buffers
                ).cast(pa.binary())
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": packed_ids}
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )


def _split_into_pieces(tokenized: DataFrame, sequence_length: int) -> DataFrame:
    piece_bytes = sequence_length * ID_TYPE.itemsize
    byte_starts = F.sequence(F.lit(1), F.length("ids"), F.lit(piece_bytes))
    return (
        tokenized.select("*", F.posexplode(byte_starts).alias("piece", "first_byte"))
        .withColumn("ids", F.substring("ids", F.col("first_byte"), piece_bytes))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("bigint") * sequence_length).alias("start"),
            (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
            F.crc32("ids").alias("ids_crc32"),
            "ids",
        )
    )
