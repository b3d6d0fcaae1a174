"""Format conversations as prefix trees to deduplicate shared turns for training.

Sorting conversations by their turns puts the leaves of the prefix tree in depth-first order. The sort uses range
partitioning, which avoids skew even when most conversations share a first turn. Each task then builds one tree at a
time from its sorted rows. A conversation with a unique first turn forms its own tree and skips that shuffle. One too
large to collect into a single row is range-partitioned by turn and split into consecutive parts. Its prefix is then
sorted with the other conversations, and any turns it shares with them move from its parts into their tree.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm import chat_template
from tallyworks.llm.batches import SLICE_BYTES
from tallyworks.llm.tokens import Encoder
from tallyworks.operators.skew import broadcast_if_small, join_lookup
from tallyworks.workspace import materialize_parquet

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<bigint>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, n_conversations: int, attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, last_node: int>>, continued array<bigint>, part_start bigint"""
CONVERSATION_SCHEMA = """
    conv_id bigint, part_start bigint,
    formatted string, turns array<struct<role: string, text: string>>, loss_text string"""

_PART_SCHEMA = f"{TREE_SCHEMA}, turns array<struct<role: string, text: string>>"
_CONTROL_STRINGS = (chat_template.TURN_START, chat_template.TURN_END)
_TURN_BYTES = 32
_ROUTING_CHARS = 64


def build_trees(
    turns: DataFrame,
    max_tokens: int = 16_384,
    trained_role: str = "assistant",
    vocabulary: str | None = None,
    gathered_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows into training samples matching `TREE_SCHEMA`.

    Each node is one turn. Its tokens appear once in `token_ids`, in depth-first order, and its `position_ids` are
    relative to the start of its conversation. A token attends to the earlier tokens in its node's `attends` intervals,
    which cover the node and its ancestors. `loss_mask` marks the text of `trained_role` turns. Weight each node by
    `n_conversations` to reproduce the loss of training on separate samples.

    A tree ends when it would exceed `max_tokens` tokens or conversations, or at a partition boundary, and the next
    tree repeats the shared turns. A single conversation over that limit stays in one row up to `gathered_bytes`.
    Beyond that size, only its shared turns are stored in a tree, which lists it in `continued`. The rest is split at
    turn boundaries into parts of at most `max_tokens`, or one turn if that is longer. `part_start` is a part's first
    position, and its tokens also attend to all earlier tokens in the conversation. Other rows have a null `part_start`.

    A null text or role is treated as empty. Turns are ordered by `turn` with nulls last, then by role and text.
    Duplicate rows count as separate turns, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    encoder = Encoder(turns.sparkSession, vocabulary, _CONTROL_STRINGS)

    def to_samples(
        df: DataFrame, build_rows: Callable[..., Iterator[dict]], ddl: str = TREE_SCHEMA
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = build_rows(
                _encode_conversations(batches, encoder, trained_role), max_tokens
            )
            for tree_batch in _batch_by_size(
                (tree, 12 * len(tree["token_ids"])) for tree in trees
            ):
                yield pa.RecordBatch.from_pylist(tree_batch, schema)

        return df.mapInArrow(process_batches, ddl)

    message_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    normalized = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *message_cols
    )
    summaries = materialize_parquet(
        _summarize_conversations(normalized), "conversation-outlines"
    )
    oversized_ids = summaries.where(F.col("size") > gathered_bytes).select(
        F.col("conv_id").alias("huge_id")
    )
    shared_keys = materialize_parquet(
        _route_shared_prefixes(summaries), "related-conversations"
    )
    shared_keys = broadcast_if_small(shared_keys, shared_keys.count())

    def merge_into_trees(df: DataFrame, prefixes: DataFrame | None = None) -> DataFrame:
        keyed_df = df.withColumn("route", F.xxhash64("conv_id"))
        unique_df, shared_df = (
            _collect_conversations(keyed_df.join(shared_keys, "route", how))
            for how in ("left_anti", "left_semi")
        )
        shared_df = shared_df if prefixes is None else shared_df.unionByName(prefixes)
        return to_samples(unique_df, _build_prefix_trees).unionByName(
            to_samples(_sort_depth_first(shared_df), _build_prefix_trees)
        )

    if not (n_oversized := oversized_ids.count()):
        return merge_into_trees(normalized)
    oversized_ids = broadcast_if_small(oversized_ids, n_oversized)
    id_matches = F.col("conv_id").eqNullSafe(F.col("huge_id"))
    single_turns = _to_single_turn_rows(
        normalized.join(oversized_ids, id_matches, "left_semi")
    )
    parts = _add_partition_offsets(
        to_samples(single_turns, _build_part_rows, _PART_SCHEMA)
    )
    join_key = F.xxhash64(F.col("conversations")[0]["conv_id"])
    parts = parts.join(shared_keys, join_key == F.col("route"), "left")
    may_be_shared = F.isnotnull("route") & (F.col("part_start") < max_tokens)
    trees = merge_into_trees(
        normalized.join(oversized_ids, id_matches, "left_anti"),
        _collect_conversation_prefixes(parts.where(may_be_shared)),
    )
    return trees.unionByName(parts.where(~may_be_shared).drop("turns", "route"))


def read_conversations(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode the tokens each conversation's last turn attends to, returning rows matching `CONVERSATION_SCHEMA`.

    `formatted` is the model's input text, `turns` its parsed turns, and `loss_text` the unescaped text selected by the
    loss mask. A split conversation yields one row per part and one for its shared turns; read them in `part_start`
    order.
    """
    encoder = Encoder(trees.sparkSession, vocabulary, _CONTROL_STRINGS)
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = (
            row
            for batch in batches
            for tree in batch.to_struct_array()
            for row in _decode_tree(tree, encoder)
        )
        for rows in _batch_by_size((row, len(row["formatted"])) for row in decoded):
            yield pa.RecordBatch.from_pylist(rows, schema)

    projected = trees.select(
        "token_ids", "loss_mask", "nodes", "conversations", "continued", "part_start"
    )
    return projected.mapInArrow(decode_batches, CONVERSATION_SCHEMA)


def _routing_key() -> Column:
    """Return a short, order-preserving text prefix. It only affects partitioning; turns are compared in full."""
    return F.left("text", F.lit(_ROUTING_CHARS))


def _summarize_conversations(turns: DataFrame) -> DataFrame:
    """Return the `size` in bytes of each `conv_id` and an `opening` hash that matches for identical first turns."""
    first_turn = F.min(
        F.struct(
            F.isnull("turn"), "turn", F.struct("role", _routing_key()).alias("said")
        )
    )["said"]
    size = F.sum(F.octet_length("role") + F.octet_length("text") + _TURN_BYTES)
    return turns.groupBy("conv_id").agg(
        size.alias("size"), F.xxhash64(first_turn).alias("opening")
    )


def _route_shared_prefixes(summaries: DataFrame) -> DataFrame:
    """Return the `route` join key of conversations that share an `opening`. As a hash of the ID, it is never null."""
    shared = summaries.groupBy("opening").count().where("count > 1")
    return join_lookup(summaries, shared, ["opening"], "left_semi").select(
        F.xxhash64("conv_id").alias("route")
    )


def _collect_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate turns into one `_Conversation` row per conversation, reusing any `route` partitioning from a join."""
    message = F.struct("role", "text").alias("said")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message))
    )["said"]
    return (
        turns.groupBy("route", "conv_id")
        .agg(sorted_turns.alias("turns"), F.lit(False).alias("is_cut"))
        .drop("route")
    )


def _collect_conversation_prefixes(leading_parts: DataFrame) -> DataFrame:
    """Aggregate the leading parts of oversized conversations into the same schema as `_collect_conversations`."""
    sorted_turns = F.flatten(
        F.sort_array(F.collect_list(F.struct("part_start", "turns")))["turns"]
    )
    conv_id = F.col("conversations")[0]["conv_id"].alias("conv_id")
    return leading_parts.groupBy(conv_id).agg(
        sorted_turns.alias("turns"), F.lit(True).alias("is_cut")
    )


def _sort_depth_first(conversations: DataFrame) -> DataFrame:
    """Sort conversations so that those with a common prefix are adjacent."""
    with_paths = conversations.withColumn(
        "path", F.transform("turns", lambda turn: F.xxhash64(turn))
    )
    return (
        with_paths.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )


def _to_single_turn_rows(turns: DataFrame) -> DataFrame:
    """Return one `_Conversation` row per turn, sorted across partitions."""
    order_cols = ["conv_id", F.asc_nulls_last("turn"), "role"]
    partitioned = turns.repartitionByRange(*order_cols, _routing_key())
    turn_array = F.array(F.struct("role", "text")).alias("turns")
    return partitioned.sortWithinPartitions(*order_cols, "text").select(
        "conv_id", turn_array, F.lit(True).alias("is_cut")
    )


def _add_partition_offsets(parts: DataFrame) -> DataFrame:
    """Offset partition-local positions by the conversation's token count in preceding partitions."""
    helper_cols = {
        "owner": F.col("conversations.conv_id"),
        "task": F.spark_partition_id(),
        "n_tokens": F.size("token_ids"),
    }
    annotated = materialize_parquet(
        parts.withColumns(helper_cols), "conversation-parts"
    )
    totals = annotated.groupBy("owner", "task").agg(F.sum("n_tokens").alias("total"))
    offset = F.sum("total").over(Window.partitionBy("owner").orderBy("task")) - F.col(
        "total"
    )
    shifted_cols = {
        "position_ids": F.transform(
            "position_ids", lambda position: position + F.col("earlier")
        ),
        "part_start": F.col("part_start") + F.col("earlier"),
    }
    with_offsets = annotated.join(
        totals.withColumn("earlier", offset), ["owner", "task"]
    )
    return with_offsets.withColumns(shifted_cols).select(parts.columns)


class _Turn(NamedTuple):
    ids: np.ndarray
    is_trained: np.ndarray
    said: dict[str, str]


class _Conversation(NamedTuple):
    """A tokenized conversation. If `is_cut` is set, `turns` holds only a contiguous slice of it."""

    conv_id: int | None
    turns: list[_Turn]
    is_cut: bool


class _Tree:
    """A prefix tree built from conversations in depth-first order. `path` holds the nodes of the last one added."""

    def __init__(self, part_start: int | None = None) -> None:
        self.part_start = part_start
        self.turns: list[_Turn] = []
        self.positions: list[np.ndarray] = []
        self.nodes: list[dict] = []
        self.conversations: list[tuple[int | None, int]] = []
        self.continued: list[int | None] = []
        self.path: list[int] = []
        self.n_tokens = 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        """Count the leading turns shared with the last conversation added."""
        return _count_shared_turns([self.turns[node] for node in self.path], turns)

    def add(self, conv_id: int | None, turns: list[_Turn], shared: int) -> None:
        """Add a conversation, branching from the previous one after its first `shared` turns."""
        del self.path[shared:]
        for turn in turns[shared:]:
            start = self.n_tokens
            end = self.n_tokens + len(turn.ids)
            attends = list(self.nodes[self.path[-1]]["attends"]) if self.path else []
            prefix_length = sum(
                span_end - span_start for span_start, span_end in attends
            )
            attends.append(
                (
                    attends.pop()[0] if attends and attends[-1][1] == start else start,
                    end,
                )
            )
            self.path.append(len(self.nodes))
            self.nodes.append(
                {"start": start, "end": end, "n_conversations": 0, "attends": attends}
            )
            self.turns.append(turn)
            self.positions.append(
                np.arange(prefix_length, prefix_length + len(turn.ids), dtype=np.int64)
            )
            self.n_tokens = end
        for node in self.path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self.path[-1]))

    def as_row(self) -> dict:
        """Return the tree as a row matching `TREE_SCHEMA`."""
        return {
            "token_ids": np.concatenate([turn.ids for turn in self.turns]).astype(
                np.int32
            ),
            "position_ids": np.concatenate(self.positions) + (self.part_start or 0),
            "loss_mask": np.concatenate([turn.is_trained for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
            "continued": self.continued,
            "part_start": self.part_start,
        }


def _encode_conversations(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, trained_role: str
) -> Iterator[_Conversation]:
    """Tokenize conversations, encoding header, body and footer separately to align the loss mask with tokens."""
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for row_batch in _batch_by_size(
        (row, sum(len(turn["text"]) + _TURN_BYTES for turn in row["turns"]))
        for row in rows
    ):
        segments = [
            segment
            for row in row_batch
            for turn in row["turns"]
            for segment in chat_template.render(**turn)
        ]
        ids, bounds = encoder.encode(pa.array(segments, pa.large_string()))
        turn_bounds = zip(bounds[0::3], bounds[1::3], bounds[2::3], bounds[3::3])
        loss_mask = np.zeros(len(ids), bool)
        for row in row_batch:
            turns = []
            for turn, (header_start, body_start, footer_start, end) in zip(
                row["turns"], turn_bounds
            ):
                loss_mask[body_start:footer_start] = turn["role"] == trained_role
                turns.append(
                    _Turn(ids[header_start:end], loss_mask[header_start:end], turn)
                )
            yield _Conversation(row["conv_id"], turns, row["is_cut"])


def _count_shared_turns(left: list[_Turn], right: list[_Turn]) -> int:
    return [*(np.array_equal(a.ids, b.ids) for a, b in zip(left, right)), False].index(
        False
    )


def _build_prefix_trees(
    conversations: Iterable[_Conversation], max_tokens: int
) -> Iterator[dict]:
    """Build trees from conversations in depth-first order, where each shares its longest prefix with a neighbour."""
    tree, prev_turns = _Tree(), []
    for (conv_id, turns, is_cut), next_conv in pairwise(
        chain(conversations, [_Conversation(None, [], False)])
    ):
        neighbours, prev_turns = (prev_turns, next_conv.turns), turns
        n_tree_turns = (
            max(_count_shared_turns(turns, neighbour) for neighbour in neighbours)
            if is_cut
            else len(turns)
        )
        turns, suffix = turns[:n_tree_turns], turns[n_tree_turns:]
        yield from map(
            _Tree.as_row,
            _split_into_parts(
                conv_id, suffix, sum(len(turn.ids) for turn in turns), max_tokens
            ),
        )
        if not turns:
            continue
        shared = tree.shared_turns(turns)
        new_tokens = sum(len(turn.ids) for turn in turns[shared:])
        is_full = (new_tokens and tree.n_tokens + new_tokens > max_tokens) or len(
            tree.conversations
        ) >= max_tokens
        if tree.nodes and (is_full or not shared):
            yield tree.as_row()
            tree, shared = _Tree(), 0
        tree.add(conv_id, turns, shared)
        if is_cut:
            tree.continued.append(conv_id)
    if tree.nodes:
        yield tree.as_row()


def _build_part_rows(
    single_turns: Iterable[_Conversation], max_tokens: int
) -> Iterator[dict]:
    """Yield `_PART_SCHEMA` rows. Only the leading parts in a partition keep their `turns`, as they may be shared."""
    for conv_id, rows in groupby(single_turns, lambda row: row.conv_id):
        for part in _split_into_parts(
            conv_id, (row.turns[0] for row in rows), 0, max_tokens
        ):
            yield part.as_row() | {
                "turns": [
                    turn.said for turn in part.turns if part.part_start < max_tokens
                ]
            }


def _split_into_parts(
    conv_id: int | None, turns: Iterable[_Turn], position: int, max_tokens: int
) -> Iterator[_Tree]:
    for turn_batch in _batch_by_size(
        ((turn, len(turn.ids)) for turn in turns), max_tokens
    ):
        part = _Tree(position)
        part.add(conv_id, turn_batch, shared=0)
        position += part.n_tokens
        yield part


def _decode_tree(tree: pa.StructScalar, encoder: Encoder) -> Iterator[dict]:
    ids, mask = (
        tree[name].values.to_numpy(zero_copy_only=False)
        for name in ("token_ids", "loss_mask")
    )
    continued_ids = set(tree["continued"].as_py())
    for conversation in tree["conversations"].as_py():
        attends = tree["nodes"][conversation["last_node"]]["attends"].as_py()
        token_indices = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in attends]
        )
        formatted = encoder.decode(ids[token_indices])
        loss_segments = np.split(
            ids[token_indices], np.flatnonzero(np.diff(mask[token_indices])) + 1
        )[1::2]
        yield {
            "conv_id": conversation["conv_id"],
            "part_start": (
                0
                if conversation["conv_id"] in continued_ids
                else tree["part_start"].as_py()
            ),
            "formatted": formatted,
            "turns": chat_template.parse(formatted),
            "loss_text": "".join(
                chat_template.unescape(encoder.decode(segment))
                for segment in loss_segments
            ),
        }


def _batch_by_size(
    sized_rows: Iterable[tuple[Any, int]], max_size: int = SLICE_BYTES
) -> Iterator[list]:
    """Group (row, size) pairs into row batches totalling at most `max_size`. An oversized row gets its own batch."""
    batch, batch_size = [], 0
    for row, size in sized_rows:
        if batch and batch_size + size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(row)
        batch_size += size
    if batch:
        yield batch
