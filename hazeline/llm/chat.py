"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Each tree is one training sequence. Its `nodes` are turns in depth-first order, each covering a span
of `token_ids`. `position_ids` are relative to the start of the turn's conversation. A node `attends`
to the half-open token intervals of its ancestors, in addition to its own earlier tokens. With this
attention mask, the model's output for each conversation is the same as for a separate sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import bounded_slices
from hazeline.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    format_turn_header,
    parse_turn,
    unescape,
)
from hazeline.llm.frames import SLICE_BYTES, arrow_schema
from hazeline.llm.pieces import PieceTokenizer

TRAINED_ROLE = "assistant"

# Bounds row size: a new tree starts after this many conversations, even if they add no tokens.
MAX_TREE_CONVERSATIONS = 1024

_CHAT_SLICE_BYTES = 4 * SLICE_BYTES
_TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<parent: int, start: int, stop: int, n_conversations: int, "
    "attends: array<struct<start: int, stop: int>>>>, "
    "conversations array<struct<conv_id: bigint, last_node: int>>"
)
_CONVERSATION_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, loss_text string, formatted string"


class _TokenizedTurn(NamedTuple):
    content: tuple[str, str]
    token_ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _PrefixTree:
    """A prefix tree built from conversations in sorted order, so that each branches off the previous one."""

    turns: list[_TokenizedTurn] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    last_path: list[int] = field(default_factory=list)
    n_tokens: int = 0

    def shared_nodes(self, turns: list[_TokenizedTurn]) -> list[int]:
        """Return the node indices of the common prefix of `turns` and the last conversation added."""
        pairs = zip(self.last_path, turns, strict=False)
        return [
            node
            for node, _ in takewhile(
                lambda pair: self.turns[pair[0]].content == pair[1].content, pairs
            )
        ]

    def has_room_for(self, turns: list[_TokenizedTurn], max_tokens: int) -> bool:
        n_shared = len(self.shared_nodes(turns))
        n_new_tokens = sum(len(turn.token_ids) for turn in turns[n_shared:])
        within_limit = n_new_tokens == 0 or self.n_tokens + n_new_tokens <= max_tokens
        return (
            n_shared > 0
            and within_limit
            and len(self.conversations) < MAX_TREE_CONVERSATIONS
        )

    def add(self, conv_id: int | None, turns: list[_TokenizedTurn]) -> None:
        path = self.shared_nodes(turns)
        for turn in turns[len(path) :]:
            parent = path[-1] if path else None
            start = self.n_tokens
            self.n_tokens += len(turn.token_ids)
            attends = _path_intervals(self.nodes[parent]) if path else []
            path.append(len(self.nodes))
            self.turns.append(turn)
            self.nodes.append(
                dict(
                    parent=parent,
                    start=start,
                    stop=self.n_tokens,
                    n_conversations=0,
                    attends=attends,
                )
            )
        for node in path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "last_node": path[-1]})
        self.last_path = path

    def as_row(self) -> dict:
        offsets = (
            sum(span["stop"] - span["start"] for span in node["attends"])
            for node in self.nodes
        )
        positions = [
            offset + np.arange(len(turn.token_ids))
            for offset, turn in zip(offsets, self.turns, strict=True)
        ]
        return {
            "token_ids": np.concatenate([turn.token_ids for turn in self.turns]),
            "position_ids": np.concatenate(positions).astype(np.int32),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def build_prefix_trees(
    turns: DataFrame,
    tokenizer: PieceTokenizer,
    max_tokens: int = 16_384,
    train_turn_end: bool = False,
) -> DataFrame:
    """Build prefix trees from (conv_id, turn, role, text) rows and return one row per tree.

    `loss_mask` covers the assistant's text, plus its end markers if `train_turn_end` is set.
    Weighting a node's loss by `n_conversations` gives the same loss as separate sequences would.
    `conversations` records the last node of each conversation in the tree.

    Conversations are globally sorted by their turns, which gives the depth-first order of the
    corpus-wide prefix tree. That tree is split at partition boundaries and wherever a part would
    exceed `max_tokens`, so a prefix shared by, say, a third of the corpus is spread over many trees.
    A conversation longer than `max_tokens` is never split and produces an oversized tree.

    A null role or text is treated as empty. Rows are ordered by `turn` (nulls last), then by role
    and text; duplicate rows become repeated turns. Rows with a null `conv_id` form one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    if (
        not tokenizer.spells_any_character
        or not {TURN_START, TURN_END} <= tokenizer.control_ids.keys()
    ):
        raise ValueError(
            f"the tokenizer needs byte fallback and the control pieces {TURN_START} and {TURN_END}"
        )
    schema = arrow_schema(_TREE_SCHEMA)

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree = _PrefixTree()
        for batch in batches:
            for chunk in bounded_slices(batch["size"].to_numpy(), _CHAT_SLICE_BYTES):
                completed_trees = []
                conversations = _tokenize(
                    batch["turns"][chunk].to_pylist(), tokenizer, train_turn_end
                )
                for conv_id, conv_turns in zip(
                    batch["conv_id"][chunk].to_pylist(), conversations, strict=True
                ):
                    if tree.nodes and not tree.has_room_for(conv_turns, max_tokens):
                        completed_trees.append(tree.as_row())
                        tree = _PrefixTree()
                    tree.add(conv_id, conv_turns)
                yield pa.RecordBatch.from_pylist(completed_trees, schema)
        yield pa.RecordBatch.from_pylist([tree.as_row()] if tree.nodes else [], schema)

    return _sort_depth_first(turns).mapInArrow(build_partition_trees, _TREE_SCHEMA)


def read_conversations(trees: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode each conversation from the tokens of its last node and that node's ancestors.

    Returns `conv_id`, `turns` as unescaped (role, text) pairs, `loss_text` (all text covered by the
    loss mask, unescaped), and the `formatted` text with its markers and escape sequences.
    """
    schema = arrow_schema(_CONVERSATION_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens = (
                pc.list_value_length(batch["token_ids"]).to_numpy().astype(np.int64)
            )
            for chunk in bounded_slices(
                n_tokens * pc.list_value_length(batch["conversations"]).to_numpy(),
                SLICE_BYTES,
            ):
                yield pa.RecordBatch.from_pylist(
                    _decode_trees(batch[chunk], tokenizer), schema
                )

    return trees.select("token_ids", "loss_mask", "nodes", "conversations").mapInArrow(
        decode_partition, _CONVERSATION_SCHEMA
    )


def _sort_depth_first(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
        )
    )
    size = F.sum(F.octet_length(role) + F.octet_length(text) + 64)
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    conversations = turns.groupBy(conv_id).agg(
        sorted_turns.alias("turns"), size.alias("size")
    )
    path = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    return conversations.withColumn("path", path).orderBy("path", "conv_id")


def _tokenize(
    conversations: list[list[dict]], tokenizer: PieceTokenizer, train_turn_end: bool
) -> list[list[_TokenizedTurn]]:
    """Tokenize each distinct turn once, encoding header and text separately so no token crosses a loss mask boundary."""
    unique_turns = list(
        dict.fromkeys(
            (turn["role"], turn["text"]) for turns in conversations for turn in turns
        )
    )
    parts = pa.array(
        [
            part
            for role, text in unique_turns
            for part in (format_turn_header(role), escape(text))
        ],
        pa.string(),
    )
    encoded = tokenizer.encode(parts, verbatim=True)
    ids = np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])
    start, end = (
        np.array([tokenizer.control_ids[marker]], np.int32)
        for marker in (TURN_START, TURN_END)
    )
    tokenized = {}
    for content, header_ids, text_ids in zip(
        unique_turns, ids[0::2], ids[1::2], strict=True
    ):
        is_trained = content[0] == TRAINED_ROLE
        mask = np.repeat(
            [False, is_trained, is_trained and train_turn_end],
            [1 + len(header_ids), len(text_ids), 1],
        )
        tokenized[content] = _TokenizedTurn(
            content, np.concatenate([start, header_ids, text_ids, end]), mask
        )
    return [
        [tokenized[turn["role"], turn["text"]] for turn in turns]
        for turns in conversations
    ]


def _path_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node's ancestors and the node itself, merging adjacent intervals."""
    ancestor_spans = node["attends"]
    if ancestor_spans and ancestor_spans[-1]["stop"] == node["start"]:
        return [
            *ancestor_spans[:-1],
            {"start": ancestor_spans[-1]["start"], "stop": node["stop"]},
        ]
    return [*ancestor_spans, {"start": node["start"], "stop": node["stop"]}]


def _decode_trees(trees: pa.RecordBatch, tokenizer: PieceTokenizer) -> list[dict]:
    conv_slices, turn_tokens, loss_tokens = [], [], []
    for ids, mask, nodes, conversations in zip(*trees.columns, strict=True):
        ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
        for conversation in conversations.as_py():
            intervals = _path_intervals(nodes[conversation["last_node"]].as_py())
            indices = np.concatenate(
                [np.arange(span["start"], span["stop"]) for span in intervals]
            )
            turns = np.split(
                indices,
                np.flatnonzero(ids[indices] == tokenizer.control_ids[TURN_START])[1:],
            )
            conv_slices.append(
                (
                    conversation["conv_id"],
                    slice(len(turn_tokens), len(turn_tokens) + len(turns)),
                )
            )
            turn_tokens += [ids[turn] for turn in turns]
            loss_tokens += [ids[turn[mask[turn]]] for turn in turns]
    contents, loss_texts = (
        tokenizer.decode(
            pa.array(sequences, pa.list_(pa.int32())), verbatim=True
        ).to_pylist()
        for sequences in (turn_tokens, loss_tokens)
    )
    return [
        {
            "conv_id": conv_id,
            "turns": [parse_turn(content) for content in contents[conv_slice]],
            "loss_text": "".join(map(unescape, loss_texts[conv_slice])),
            "formatted": "".join(
                f"{TURN_START}{content}{TURN_END}" for content in contents[conv_slice]
            ),
        }
        for conv_id, conv_slice in conv_slices
    ]
