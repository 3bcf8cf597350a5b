"""Reply trees written as chat conversations.

Messages point to the message they answer. Iterative self-joins double the
distance that each message sees back, so a thread of n replies needs log2(n)
joins. The best-scored branches of each tree are then walked from their last
reply to the root, and each becomes one conversation in a template that marks
its turns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhouse.llm.tables import settled

TURN_START, TURN_END = "<|turn|>", "<|end|>\n"
LEARNED_ROLE = "assistant"

# A backslash goes behind the first character of whatever a chat model may take for control:
# <| of this template, and <s>, </s>, [INST] and [/INST] of another common one. What already
# looks so gets one more, so that taking one away restores every text.
_CONTROL = r"(?=\||/?s>|/?INST\])"
_TURN = re.compile(re.escape(TURN_START) + r"([^\n]*)\n(.*?)" + re.escape(TURN_END), re.S)


def escape_text(text: Column) -> Column:
    """A text, or nothing for null, without control strings."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape_text(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL, r"\1\2", text)


def escape_role(role: Column) -> Column:
    """A role on one line; null is the empty role."""
    return F.replace(F.replace(escape_text(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: str) -> str:
    return unescape_text(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def read_turns(conversation: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and first and last place in the conversation, of each turn of a formatted conversation."""
    return [(unescape_role(m[1]), unescape_text(m[2]), *m.span(2)) for m in _TURN.finditer(conversation)]


def loss_spans(conversation: str) -> list[tuple[int, int]]:
    """Where the texts stand that a model should learn to write: those of the assistant."""
    return [(first, last) for role, _, first, last in read_turns(conversation) if role == LEARNED_ROLE]


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Root-to-leaf paths of reply trees: (tree, leaf, step, node), steps counted down to 0 at the leaf.

    ``messages`` holds (tree, node, parent, score). Of each tree the
    ``branches`` paths with the highest mean score are kept, ties to the smaller
    leaf; null scores count as 0. A message whose parent is null or missing
    starts a tree of its own. Messages that answer each other in a circle have
    no root and are left out. Messages with a null tree form one tree together;
    a null node is a message like others that none can answer.
    """
    # As a field of a struct, null equals null in joins.
    tree, node, parent = (F.struct(F.col(c).alias("id")) for c in ("tree", "node", "parent"))
    rows = messages.select(tree.alias("tree"), node.alias("node"), F.when(F.col("parent").isNotNull(), parent).alias("parent"),
                           F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = rows.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    jumps = settled(rows.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("back"), "score", F.lit(1).cast("long").alias("length")), "replies")
    levels = [jumps]
    longest = jumps.count()
    # After k rounds, ``back`` is the message 2**k replies before, and score and length cover those in between.
    while 2 ** (len(levels) - 1) <= longest and not jumps.where("back is not null").isEmpty():
        far = jumps.select("tree", F.col("node").alias("back"), F.col("back").alias("further"),
                           F.col("score").alias("more"), F.col("length").alias("longer"))
        jumps = settled(jumps.join(far, ["tree", "back"], "left").select(
            "tree", "node", F.col("further").alias("back"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("length") + F.coalesce("longer", F.lit(0))).alias("length")), "replies")
        levels.append(jumps)
    answered = levels[0].where("back is not null").select("tree", F.col("back").alias("node"))
    leaves = jumps.where("back is null").join(answered, ["tree", "node"], "left_anti")
    rank = F.row_number().over(W.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), "node"))
    paths = leaves.withColumn("rank", rank).where(F.col("rank") <= branches).select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("step"))
    # Every distance from the leaf is a sum of different powers of two, so each message is met once.
    for k in range(len(levels) - 1, -1, -1):
        jump = levels[k].where("back is not null").select("tree", "node", "back")
        further = paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("back").alias("node"), (F.col("step") + 2 ** k).alias("step"))
        paths = settled(paths.unionByName(further), "paths")
    return paths.select(F.col("tree.id").alias("tree"), F.col("leaf.id").alias("leaf"), "step", F.col("node.id").alias("node"))


def format_conversations(messages: DataFrame, branches: int = 1, turns_per_part: int = 64) -> DataFrame:
    """One conversation per chosen path: (tree, leaf, conversation).

    ``messages`` holds (tree, node, parent, score, role, text), with nodes
    unique within a tree; see ``best_paths`` for the choice and for null ids.
    Texts may hold anything; null ones are empty. Long threads are first joined
    in parts.
    """
    turn = F.concat(F.lit(TURN_START), escape_role(F.col("role")), F.lit("\n"), escape_text(F.col("text")), F.lit(TURN_END))
    turns = messages.select(F.col("tree").alias("in_tree"), F.col("node").alias("at_node"), turn.alias("turn"))
    written = best_paths(messages, branches).join(
        turns, F.col("tree").eqNullSafe(F.col("in_tree")) & F.col("node").eqNullSafe(F.col("at_node")))

    def joined(rows: DataFrame, keys: list[str], order: str, text: str) -> DataFrame:
        in_order = F.array_sort(F.collect_list(F.struct((-F.col(order)).alias("at"), F.col(text).alias("said"))))
        return rows.groupBy(*keys).agg(F.array_join(in_order["said"], "").alias("conversation"))

    parts = joined(written.withColumn("part", F.floor(F.col("step") / turns_per_part)), ["tree", "leaf", "part"], "step", "turn")
    return joined(parts, ["tree", "leaf"], "part", "conversation")
