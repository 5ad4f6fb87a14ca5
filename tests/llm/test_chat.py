"""Tests for conversation prefix trees. All chat turns are synthetic."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries
from hazeline.llm.chat import (
    MAX_TREE_CONVERSATIONS,
    build_prefix_trees,
    read_conversations,
)
from hazeline.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_turn_header,
    parse_turn,
)
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_extra_columns
from tests.support import make_df, rows

TURN_SCHEMA = queries.SCHEMAS["conversations"]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "<", "&", "#", "60;", "&#60;", "/s>", "\n", "a"])
).map("".join)


def make_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def decode_conversations(trees, tokenizer) -> dict:
    decoded = read_conversations(trees, tokenizer).collect()
    for row in decoded:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert (
            row.formatted.count("<s>") == row.formatted.count("</s>") == len(row.turns)
        )
    assert len({row.conv_id for row in decoded}) == len(decoded)
    return {row.conv_id: [tuple(turn) for turn in row.turns] for row in decoded}


@settings(deadline=None, database=None, derandomize=True)
@given(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)
def test_escape_replaces_control_strings_and_round_trips(role, text):
    assert parse_turn(format_turn_header(role) + escape(text)) == (role, text)
    assert not any(
        control in escape(text) for control in CONTROL_STRINGS if control != "&#"
    )


def test_deduplicates_shared_turns_and_each_path_matches_its_conversation(
    spark, tokenizer
):
    prefix = [("system", "Be brief."), ("user", "How is the air?")]
    conversations = {
        1: [*prefix, ("assistant", "Clean."), ("user", "Why?"), ("assistant", "Wind.")],
        2: [*prefix, ("assistant", "Smoky.")],
        3: [*prefix, ("assistant", "Clean."), ("user", "Sure?")],
        4: [*prefix, ("assistant", "Smoky.")],
        5: prefix,
    }
    trees = build_prefix_trees(
        make_df(spark, TURN_SCHEMA, make_turn_rows(conversations)),
        tokenizer,
        train_turn_end=True,
    )
    (tree,) = trees.collect()
    assert sorted(node.n_conversations for node in tree.nodes) == [1, 1, 1, 2, 2, 5, 5]
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.stop for node in tree.nodes[:-1]),
    ]
    assert decode_conversations(trees, tokenizer) == conversations

    def get_ancestors(index: int) -> list[int]:
        parent = tree.nodes[index].parent
        return [] if parent is None else [*get_ancestors(parent), parent]

    for index, node in enumerate(tree.nodes):
        assert index == 0 or node.parent in [*get_ancestors(index - 1), index - 1]
        attended = [pos for span in node.attends for pos in range(*span)]
        assert attended == [
            pos
            for ancestor in get_ancestors(index)
            for pos in range(tree.nodes[ancestor].start, tree.nodes[ancestor].stop)
        ]
        path = [*attended, *range(node.start, node.stop)]
        assert [tree.position_ids[pos] for pos in path] == list(range(len(path)))
    assert sum(tree.loss_mask[node.stop - 1] for node in tree.nodes) == 3


def test_splits_frequent_prefix_across_bounded_trees(spark, tokenizer):
    system_turn = ("system", "The same long instructions for everyone. " * 5)
    conversations = {
        n: [system_turn, ("user", f"question {n}"), ("assistant", "ok")]
        for n in range(500)
    }
    conversations |= {n: [("user", "hello")] for n in range(500, 3000)}
    trees = build_prefix_trees(
        make_df(spark, TURN_SCHEMA, make_turn_rows(conversations)),
        tokenizer,
        max_tokens=500,
    )
    tree_rows = trees.collect()
    assert (
        max(len(tree.token_ids) for tree in tree_rows) <= 500
        and 10 < len(tree_rows) < 50
    )
    assert max(len(tree.conversations) for tree in tree_rows) == MAX_TREE_CONVERSATIONS
    assert decode_conversations(trees, tokenizer) == conversations


def test_handles_edge_case_rows(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        " ▁&#9601; ",
        random_text(random.Random(1), 30_000),
    ]
    data = make_turn_rows({1: [("assistant", text) for text in texts]})
    data += [
        (2, None, "user", "last"),
        (2, 1, "user", "b"),
        *[(2, 1, "user", "a")] * 2,
        (2, 0, None, ""),
    ]
    data += [(None, 0, "odd\nrole</s>", "x"), (3, 0, "user", "assistant\nnot trained")]
    trees = build_prefix_trees(
        with_extra_columns(make_df(spark, TURN_SCHEMA, data), "turns", "size"),
        tokenizer,
    )
    assert decode_conversations(trees, tokenizer) == {
        1: [("assistant", text or "") for text in texts],
        2: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        3: [("user", "assistant\nnot trained")],
        None: [("odd\nrole</s>", "x")],
    }


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        rows(
            read_conversations(
                build_prefix_trees(make_df(spark, TURN_SCHEMA, []), tokenizer),
                tokenizer,
            )
        )
        == []
    )
