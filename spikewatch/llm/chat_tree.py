"""Chat transcripts as token trees: conversations that begin alike share their first turns."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
SEQUENCE_TOKENS = 32_768
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)
# How the public byte-level vocabularies split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TREE_SCHEMA = (
    "sequence_id string, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "node_starts array<int>, node_ends array<int>, node_attends array<array<int>>, "
    "conv_ids array<bigint>, conv_nodes array<int>")
_ARROW = pa.schema([
    ("sequence_id", pa.string()), ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
    ("loss_mask", pa.list_(pa.bool_())), ("node_starts", pa.list_(pa.int32())), ("node_ends", pa.list_(pa.int32())),
    ("node_attends", pa.list_(pa.list_(pa.int32()))), ("conv_ids", pa.list_(pa.int64())),
    ("conv_nodes", pa.list_(pa.int32()))])


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where backslashes stand between already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ChatTokenizer:
    """Byte-level tokens of a public rank file, with one further token for each control string."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        first = max(ranks.values()) + 1
        self.controls = {START: first, BODY: first + 1, END: first + 2}
        self._coding = tiktoken.Encoding("chat", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=self.controls)

    def turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Tokens of one turn, and where in them the text starts and ends."""
        head = [self.controls[START], *self._coding.encode_ordinary(escape(role)), self.controls[BODY]]
        body = self._coding.encode_ordinary(escape(text))
        return [*head, *body, self.controls[END]], len(head), len(head) + len(body)

    def decode(self, tokens: np.ndarray) -> str:
        """The formatted text of some tokens."""
        return self._coding.decode(tokens.tolist())


@dataclass
class _Tree:
    """The token tree under construction, and the path to its latest conversation."""

    tokens: list[int] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)
    loss: list[bool] = field(default_factory=list)
    starts: list[int] = field(default_factory=list)
    attends: list[list[int]] = field(default_factory=list)
    conv_ids: list[int | None] = field(default_factory=list)
    conv_nodes: list[int] = field(default_factory=list)
    path: list[tuple[tuple[str, str], int]] = field(default_factory=list)

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the latest conversation has in common with ``turns``."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], encoded: list[tuple[list[int], int, int]],
            learned_role: str) -> None:
        """Append the turns that are new, in depth-first order."""
        del self.path[self.shared(turns):]
        for turn, (tokens, first, last) in zip(turns[len(self.path):], encoded, strict=True):
            parent = self.path[-1][1] if self.path else None
            before = [] if parent is None else self.attends[parent]
            start, end = len(self.tokens), len(self.tokens) + len(tokens)
            depth = sum(before[1::2]) - sum(before[0::2])
            # An interval that ends where this turn starts is prolonged, so straight talks have one.
            self.attends.append([*before[:-1], end] if before and before[-1] == start else [*before, start, end])
            self.tokens += tokens
            self.positions += range(depth, depth + len(tokens))
            self.loss += [turn[0] == learned_role and first <= i < last for i in range(len(tokens))]
            self.path.append((turn, len(self.starts)))
            self.starts.append(start)
        self.conv_ids.append(conv_id)
        self.conv_nodes.append(self.path[-1][1] if self.path else -1)

    def row(self, name: str) -> dict:
        return {"sequence_id": name, "token_ids": self.tokens, "position_ids": self.positions, "loss_mask": self.loss,
                "node_starts": self.starts, "node_ends": [*self.starts[1:], len(self.tokens)] if self.starts else [],
                "node_attends": self.attends, "conv_ids": self.conv_ids, "conv_nodes": self.conv_nodes}


def _build(vocabulary: str, learned_role: str, most: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, tree = ChatTokenizer(vocabulary), _Tree()
        for batch in batches:
            for row in batch.to_pylist():
                turns = [(t["role"], t["text"]) for t in row["turns"]]
                encoded = [tokenizer.turn(*t) for t in turns[tree.shared(turns):]]
                if tree.conv_ids and (len(tree.tokens) + sum(len(e[0]) for e in encoded) > most
                                      or len(tree.conv_ids) >= most):
                    yield pa.RecordBatch.from_pylist([tree.row(tree_name(first))], _ARROW)
                    tree = _Tree()
                    encoded = [tokenizer.turn(*t) for t in turns]
                if not tree.conv_ids:
                    first = row
                tree.add(row["conv_id"], turns, encoded, learned_role)
        if tree.conv_ids:
            yield pa.RecordBatch.from_pylist([tree.row(tree_name(first))], _ARROW)

    def tree_name(first: dict) -> str:
        return f"{first['path'][0] & (1 << 64) - 1:016x}-{first['conv_id']}"

    return build


def format_conversations(messages: DataFrame, vocabulary: str, learned_role: str = "assistant",
                         max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token trees of conversations (``conv_id``, ``turn``, ``role``, ``text``), one to a row.

    Conversations are sorted by their turns, so those that begin alike are neighbours, and the
    turns they share are written once, before what follows them (depth first). Columns:
    ``token_ids``; ``position_ids``, as if each conversation stood alone; ``loss_mask``, true on
    the text of ``learned_role``; and for each node (a turn) its token range and
    ``node_attends``, the start and end of every stretch of tokens that it may attend to
    (its ancestors and, causally, itself). ``conv_ids`` and ``conv_nodes`` name each
    conversation's last node.

    A tree has at most ``max_tokens`` tokens, except for one conversation that is longer;
    where a group of conversations is larger, its shared turns start the next tree again, so
    even a first turn that all rows share is spread over many tasks. Null roles and texts are
    empty, rows with the same turn number are ordered by role and text, repeated rows are kept,
    and rows without a conv_id form one conversation. Other columns are ignored.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
             .select("conv_id", F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
                     .alias("turns"), F.transform("t", lambda x: F.xxhash64(x["role"], x["text"])).alias("path")))
    return (talks.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(_build(vocabulary, learned_role, max_tokens), TREE_SCHEMA))


def read_conversations(trees: DataFrame, vocabulary: str) -> DataFrame:
    """The conversations of ``format_conversations`` again, from tokens, intervals and mask alone.

    ``conv_id``; ``turns``, an array of ``role, text``; ``learned``, the texts under the loss
    mask; and ``formatted``, the text as the model sees it, escapes included.
    """
    schema = "conv_id bigint, turns array<struct<role:string,text:string>>, learned array<string>, formatted string"
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    arrow = pa.schema([("conv_id", pa.int64()), ("turns", turns), ("learned", pa.list_(pa.string())),
                       ("formatted", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(vocabulary)
        for batch in batches:
            for tree in batch.to_pylist():
                tokens, mask = np.array(tree["token_ids"], np.int64), np.array(tree["loss_mask"], bool)
                out = []
                for conv_id, node in zip(tree["conv_ids"], tree["conv_nodes"], strict=True):
                    spans = tree["node_attends"][node] if node >= 0 else []
                    own = np.concatenate([np.arange(a, b) for a, b in zip(spans[::2], spans[1::2], strict=True)]
                                         or [np.empty(0, int)])
                    text = tokenizer.decode(tokens[own])
                    learned = np.flatnonzero(np.diff(np.r_[False, mask[own], False]))
                    out.append({"conv_id": conv_id, "formatted": text,
                                "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)],
                                "learned": [unescape(tokenizer.decode(tokens[own[a:b]]))
                                            for a, b in zip(learned[::2], learned[1::2], strict=True)]})
                    if len(out) == 256:
                        yield pa.RecordBatch.from_pylist(out, arrow)
                        out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, arrow)

    return trees.mapInArrow(read, schema)
