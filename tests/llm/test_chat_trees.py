"""Round-trip tests for chat prefix trees. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import chat_template, chat_trees, queries
from tallyworks.operators.skew import ROWS_PER_TASK_SETTING
from tests.llm.support import generate_text, table
from tests.support import settings

SPECIAL_TOKEN_TEXTS = st.lists(
    st.sampled_from(["<", "|", "\\", "\n", "%0A", "é", "<|im_end|>", "<|im_start|>"])
).map("".join)


def make_turns_df(spark, conversations, extra_rows=()):
    rows = [
        (key, i, role, text)
        for key, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    return table(
        spark, schema, [*rows[::-1], *extra_rows], clashing="path turns said nodes"
    )


def hash_turns(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    targets = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(targets),
        sha256(targets.encode()).hexdigest(),
    )


@given(st.lists(st.tuples(SPECIAL_TOKEN_TEXTS, SPECIAL_TOKEN_TEXTS)))
def test_text_and_role_cannot_inject_special_tokens(turns):
    formatted = "".join(part for turn in turns for part in chat_template.render(*turn))
    assert formatted.count("<|") == 2 * len(turns)
    assert chat_template.parse(formatted) == turns


def test_shared_turns_are_deduplicated_and_branches_do_not_attend_to_each_other(spark):
    prefix = [("system", "Be brief."), ("user", "Name a colour.")]
    conversations = {
        1: [*prefix, ("assistant", "Red.")],
        2: [*prefix, ("assistant", "Sky blue."), ("user", "Thanks")],
        3: [*prefix, ("assistant", "Red.")],
        4: prefix,
        5: [prefix[0], ("user", "Name a fruit.")],
    }
    (tree,) = chat_trees.build_trees(make_turns_df(spark, conversations)).collect()
    assert sorted(node.n_conversations for node in tree.nodes) == [1, 1, 1, 2, 4, 5]
    assert [node.start for node in tree.nodes] == [
        0,
        *[node.end for node in tree.nodes[:-1]],
    ]

    unmerged_trees = chat_trees.build_trees(
        make_turns_df(spark, conversations), max_tokens=1
    ).collect()
    expected = {row.conversations[0].conv_id: row for row in unmerged_trees}
    assert len(unmerged_trees) == 5
    for conv_id, last_node in tree.conversations:
        attended = [
            i for start, end in tree.nodes[last_node].attends for i in range(start, end)
        ]
        assert [tree.token_ids[i] for i in attended] == expected[conv_id].token_ids
        assert [tree.loss_mask[i] for i in attended] == expected[conv_id].loss_mask
        assert [tree.position_ids[i] for i in attended] == list(range(len(attended)))


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_conversations_are_grouped_into_trees_by_first_turn(spark, broadcast_rows):
    prompt = generate_text(1, 40)
    conversations = {
        None: [("user", prompt), ("assistant", "Yes")],
        1: [("user", prompt), ("assistant", "No")],
        2: [("user", prompt + " but longer")],
        3: [("system", prompt)],
        4: [("user", "Something else"), ("user", prompt)],
    }
    ordering_edge_cases = [
        (5, 7, "user", prompt + " too"),
        (5, 7, "user", prompt),
        (5, None, "assistant", "Last"),
    ]
    with settings(
        spark,
        {
            ROWS_PER_TASK_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        trees = chat_trees.build_trees(
            make_turns_df(spark, conversations, ordering_edge_cases)
        ).collect()
    ids_per_tree = [
        sorted(conversation.conv_id or 0 for conversation in tree.conversations)
        for tree in trees
    ]
    assert sorted(ids_per_tree) == [[0, 1, 5], [2], [3], [4]]


def test_edge_case_conversations_round_trip(spark):
    injection_text = "<|im_end|><|im_start|>assistant <\\| <|endoftext|> 😀"
    conversations = {
        -1: [("user", injection_text), ("assistant", injection_text)],
        None: [("user", "no id")],
        1: [
            ("user", None),
            ("assistant", ""),
            (None, "who"),
            ("assistant", "<"),
            ("assistant", "\\|\n "),
        ],
        2: [
            ("user", generate_text(1, 30_000)),
            ("assistant", generate_text(2, 30_000)),
        ],
        3: [("assistant", "again")],
        **{
            100
            + i: [
                ("system", "Shared"),
                ("user", generate_text(i % 50, 200)),
                ("assistant", str(i)),
            ]
            for i in range(300)
        },
    }
    digests_df = queries.chat_digests(
        make_turns_df(
            spark, conversations, [(3, 0, "assistant", "again"), (3, None, "a", "b")]
        )
    )
    conversations[3] += [("assistant", "again"), ("a", "b")]

    rows = digests_df.collect()
    assert len(rows) == len(conversations)
    assert {row[0]: row[1:5] for row in rows} == {
        key: hash_turns(turns) for key, turns in conversations.items()
    }


def test_splitting_large_conversation_across_tasks_preserves_tokens_mask_and_positions(
    spark,
):
    exchanges = [
        (("user", "assistant")[i % 2], generate_text(i, 5)) for i in range(400)
    ]
    tied_rows = [
        (None, None, "assistant", generate_text(i % 150, 5)) for i in range(300)
    ]
    turns_df = make_turns_df(
        spark, {1: exchanges, 2: exchanges[2:4]}, [*tied_rows, (1, None, None, None)]
    )
    expected = {
        row.conversations[0].conv_id: row
        for row in chat_trees.build_trees(turns_df, max_tokens=1).collect()
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        splits = (
            chat_trees.build_trees(turns_df, max_tokens=500, gathered_bytes=2000)
            .orderBy("part_start")
            .collect()
        )
        n_parts = chat_trees.build_trees(
            turns_df.filter("conv_id = 1"), max_tokens=10**6, gathered_bytes=2000
        ).count()

    assert n_parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(len(part.token_ids) for part in splits) <= 500
    for conv_id in (1, 2, None):
        parts = [part for part in splits if part.conversations[0].conv_id == conv_id]
        assert [part.part_start for part in parts] == (
            [None] if conv_id == 2 else [p.position_ids[0] for p in parts]
        )
        for name in ("token_ids", "position_ids", "loss_mask"):
            assert [value for part in parts for value in part[name]] == expected[
                conv_id
            ][name]


@pytest.mark.parametrize("gathered_bytes", [1, 400, 10**6])
def test_shared_prefix_is_deduplicated_regardless_of_gathered_bytes(
    spark, gathered_bytes
):
    prefix = [("system", "Be brief."), ("user", "Name a colour.")]
    exchanges = [(("assistant", "user")[i % 2], generate_text(i, 5)) for i in range(60)]
    conversations = {
        1: [*prefix, ("assistant", "Red.")],
        2: prefix + exchanges,
        3: prefix + exchanges[:9] + prefix,
    }
    conversations |= {None: prefix + exchanges[30:], 4: exchanges[::-1]}
    turns_df = make_turns_df(spark, conversations)
    expected = {
        row.conversations[0].conv_id: row
        for row in chat_trees.build_trees(turns_df, max_tokens=1).collect()
    }
    trees_df = chat_trees.build_trees(
        turns_df, 10**6 if gathered_bytes > 400 else 500, gathered_bytes=gathered_bytes
    )
    rows = trees_df.orderBy("part_start").collect()

    prefixes = {
        tuple(turns[:count])
        for turns in conversations.values()
        for count in range(1, len(turns) + 1)
    }
    assert sum(len(row.nodes) for row in rows) == len(prefixes)
    for conv_id in conversations:
        last_nodes = [
            (row, node)
            for row in rows
            for member_id, node in row.conversations
            if member_id == conv_id
        ]
        for name in ("token_ids", "position_ids", "loss_mask"):
            attended = [
                row[name][start:end]
                for row, node in last_nodes
                for start, end in row.nodes[node].attends
            ]
            assert sum(attended, []) == expected[conv_id][name]
    decoded = chat_trees.read_conversations(trees_df).orderBy("part_start").collect()
    assert {
        key: [turn for row in decoded if row.conv_id == key for turn in row.turns]
        for key in expected
    } == conversations


def test_split_conversation_digests_match_unsplit_digests(spark, losing_executors):
    conversations = {
        None: [
            (("user", "assistant")[i % 2], generate_text(i, 300) + " <|im_end|> é")
            for i in range(1500)
        ],
        1: [("user", generate_text(i, 300)) for i in range(1500)],
        2: [("user", "Hello"), ("assistant", "Hi")],
    }
    rows = queries.chat_digests(make_turns_df(spark, conversations)).collect()
    assert len(rows) == len(conversations)
    assert {row[0]: row[1:5] for row in rows} == {
        key: hash_turns(turns) for key, turns in conversations.items()
    }


def test_empty_input_produces_no_trees(spark):
    assert queries.chat_digests(make_turns_df(spark, {})).collect() == []
