"""Conversations for training, from trees of replies.

Messages name the message they answer.  Repeated self-joins, each reaching
twice as far as the one before, list the path from every leaf to its root;
only ids take part.  The branches of a tree are ranked by their mean score and
the best ones are formatted, each as one conversation.

Every turn is ``<|im_start|>role``, a line end, the text and ``<|im_end|>``
with a line end.  A backslash breaks up every control string inside roles and
texts and doubles every backslash there, so the original comes back exactly.
Long conversations are stored in parts of ``PART`` turns.

A null role or text is empty.  A message whose parent doesn't exist starts a
path.  Messages that answer each other in a circle have no root and are left
out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gearshift.llm.components import written
from gearshift.operators.ordered import sequence_within
from gearshift.session import ship_package

PART = 200
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Beginnings of control strings in common chat templates, each cut after its first character.
CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"
DIGEST = ("tree long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Rows (tree, leaf, node, up) for every leaf and each message on its way to the root, ``up`` steps above it.

    ``messages`` has tree, node (unique in its tree) and parent.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jump = written(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("to")))
    answered = jump.select("tree", F.col("to").alias("node")).distinct()
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    roots = nodes.join(jump, ["tree", "node"], "left_anti").select("tree", "node")
    reach, longest = 1, nodes.count()
    while reach <= longest and not jump.isEmpty():
        further = paths.join(jump, ["tree", "node"]).select(
            "tree", "leaf", F.col("to").alias("node"), (F.col("up") + reach).alias("up"))
        paths = written(paths.unionByName(further))
        onward = jump.select("tree", F.col("node").alias("to"), F.col("to").alias("beyond"))
        jump = written(jump.join(onward, ["tree", "to"]).select("tree", "node", F.col("beyond").alias("to")))
        reach *= 2
    rooted = paths.join(roots, ["tree", "node"]).select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` highest-scored paths of each tree: tree, leaf, rank, node and position from the root.

    A path's score is the mean of its messages' ``score``, null as 0; ties go
    to the smaller leaf.
    """
    paths = reply_paths(messages)
    scored = paths.join(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "node"])
    leaves = scored.groupBy("tree", "leaf").agg((-F.avg("score")).alias("order"), F.max("up").alias("height"))
    ranked = sequence_within(leaves, ["tree"], ["order", "leaf"]).where(F.col("position") < branches).select(
        "tree", "leaf", "height", F.col("position").alias("rank"))
    return paths.join(ranked, ["tree", "leaf"]).select(
        "tree", "leaf", "rank", "node", (F.col("height") - F.col("up")).alias("position"))


def escaped(text: Column) -> Column:
    """Text in which no control string occurs; null is empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"({CONTROL})", "$1\\\\")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Formatted text of the chosen paths: tree, leaf, rank, part and text.

    ``messages`` has tree, node, parent, score, role and text.
    """
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    turn = F.concat(F.lit(OPEN), role, F.lit("\n"), escaped(F.col("text")), F.lit(CLOSE))
    turns = best_paths(messages, branches).join(messages.select("tree", "node", turn.alias("turn")), ["tree", "node"])
    part = F.floor(F.col("position") / PART).alias("part")
    ordered = F.array_sort(F.collect_list(F.struct("position", "turn")))
    return turns.groupBy("tree", "leaf", "rank", part).agg(
        F.array_join(F.transform(ordered, lambda t: t["turn"]), "").alias("text"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn; text outside the template is an error."""
    turns = []
    *pieces, rest = formatted.split(CLOSE)
    for piece in pieces:
        head = re.match(r"((?:[^\\\n]|\\.)*)\n", piece[len(OPEN):], re.S)
        if not piece.startswith(OPEN) or head is None:
            raise ValueError(f"no turn begins with {piece[:40]!r}")
        turns.append((unescaped(head[1]), unescaped(piece[len(OPEN) + head.end():])))
    if rest:
        raise ValueError(f"text after the last turn: {rest[:40]!r}")
    return turns


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn count, lengths and digests of every conversation, read back from its formatted text.

    The loss covers the texts of assistant turns.  Parts stream through in
    order, so a long conversation is never held whole.
    """
    ship_package(formatted.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, loss, counts = None, None, None, [0, 0, 0]

        def row() -> list[dict]:
            return [] if now is None else [{
                "tree": now[0], "n_turns": counts[0], "turns_sha256": turns.hexdigest(), "loss_chars": counts[1],
                "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2]}]

        kind = pa.schema([("tree", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                          ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            done = []
            for tree, leaf, text in zip(*(batch[c].to_pylist() for c in ("tree", "leaf", "text"))):
                if (tree, leaf) != now:
                    done += row()
                    now, turns, loss, counts = (tree, leaf), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                counts[2] += len(text)
                for role, said in read_turns(text):
                    counts[0] += 1
                    turns.update(f"{role}\n{said}\n".encode())
                    if role == "assistant":
                        counts[1] += len(said)
                        loss.update(said.encode())
            yield pa.RecordBatch.from_pylist(done, kind)
        yield pa.RecordBatch.from_pylist(row(), kind)

    ordered = formatted.select("tree", "leaf", "part", "text").repartition("tree", "leaf").sortWithinPartitions(
        "tree", "leaf", "part")
    return ordered.mapInArrow(run, DIGEST)


def linear_messages(turns: DataFrame) -> DataFrame:
    """Messages of conversations given as numbered turns (conv_id, turn, role, text): each answers the one before.

    Turns without a number come last; turns of one number are ordered by role
    and text.  Turns without conv_id belong to no conversation and are left out.
    """
    rows = turns.select(F.col("conv_id").alias("tree"), F.col("turn").isNull().alias("late"), "turn", "role", "text")
    placed = sequence_within(rows, ["tree"], ["late", "turn", "role", "text"])
    return placed.select("tree", F.col("position").alias("node"), F.when(F.col("position") > 0, F.col("position") - 1)
                         .alias("parent"), F.lit(0.0).alias("score"), "role", "text")
