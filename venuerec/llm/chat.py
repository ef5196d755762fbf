"""Reply trees as training conversations.

Messages that answer each other form trees.  Every way from a first message to a
last reply is a path; the best-scored paths of a tree are each written out as one
conversation in a chat template, with the places of the assistant's texts, which
are what a model is trained to produce.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from venuerec.llm.scratch import Scratch

TURN = "<s>[INST] {role} [/INST] {text} </s>"
TRAINED_ROLE = "assistant"
FORMATTED = "struct<conversation:string,trained:array<struct<start:bigint,end:bigint>>>"

# A control string in a text gets a backslash after its first character, which both
# breaks it and can be undone, as strings that already have backslashes there get one more.
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\] (.*?) </s>", re.S)

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """(conversation in the template, [start, end) of each text to train on)."""
    parts, trained, size = [], [], 0
    for role, text in turns:
        text = escape(text)
        turn = TURN.format(role=escape(role), text=text)
        if role == TRAINED_ROLE:
            end = size + len(turn) - len(" </s>")
            trained.append((end - len(text), end))
        parts.append(turn)
        size += len(turn)
    return "".join(parts), trained


def parse_turns(conversation: str) -> list[Turn]:
    """The (role, text) turns that a formatted conversation was made from."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(conversation)]


def trained_text(conversation: str, trained: list[tuple[int, int]]) -> str:
    """All text under the loss mask, as it was before formatting."""
    return "".join(unescape(conversation[start:end]) for start, end in trained)


def _with_tree_key(messages: DataFrame) -> DataFrame:
    """The same with ``tree`` in a struct, which is never null and so joins with itself."""
    return messages.withColumn("tree", F.struct(F.col("tree").isNull().alias("unnamed"), F.col("tree").alias("name")))


def _reach_upwards(messages: DataFrame) -> list[DataFrame]:
    """Tables of (tree, message, up, score, length), each reaching twice as far up as the one before.

    ``up`` is the next message above those that ``score`` and ``length`` sum up, or null
    if the last of them is a root.  In the last table only replies caught in a loop, which
    have no root, still go up.
    """
    scratch = Scratch(messages.sparkSession, "reply-paths")
    known = messages.select("tree", F.col("message").alias("up"), F.lit(True).alias("known"))
    first = (messages.withColumnRenamed("parent", "up").join(known, ["tree", "up"], "left")
             .select("tree", "message", F.when(F.col("known"), F.col("up")).alias("up"),
                     F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
                     F.lit(1).cast("bigint").alias("length")))
    reach = [scratch.write(first)]
    size = reach[0].count()
    while 2 ** (len(reach) - 1) <= size and not reach[-1].where("up is not null").isEmpty():
        last = reach[-1]
        further = last.select("tree", F.col("message").alias("up"), F.col("up").alias("next"),
                              F.col("score").alias("more"), F.col("length").alias("longer"))
        joined = last.where("up is not null").join(further, ["tree", "up"]).select(
            "tree", "message", F.col("next").alias("up"), F.col("score") + F.col("more"), F.col("length") + F.col("longer"))
        reach.append(scratch.write(last.where("up is null").union(joined)))
    return reach


def _best_paths(messages: DataFrame, paths_per_tree: int) -> DataFrame:
    """(tree, leaf, score, message, above): the messages of each tree's best paths, ``above`` counting from the leaf.

    Self-joins double the reach of every message's upward link and sum up the scores on
    the way, so that each leaf knows its path's score before any path is laid out.  The
    chosen ones are then extended from their leaves by 1, 2, 4... messages.  The number of
    joins grows with the logarithm of the longest path, and no row holds a whole path.
    """
    reach = _reach_upwards(messages)
    answered = reach[0].select("tree", F.col("up").alias("message")).where("message is not null")
    leaves = (reach[-1].where("up is null").join(answered, ["tree", "message"], "left_anti")
              .withColumn("score", F.col("score") / F.col("length")))
    best_first = W.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "message")
    chosen = leaves.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= paths_per_tree)
    scratch = Scratch(messages.sparkSession, "reply-paths")
    paths = scratch.write(chosen.select("tree", F.col("message").alias("leaf"), "score", "message",
                                        F.lit(0).cast("bigint").alias("above")))
    for i, links in enumerate(reach[:-1]):
        further = (paths.join(links.where("up is not null").select("tree", "message", "up"), ["tree", "message"])
                   .select("tree", "leaf", "score", "up", F.col("above") + 2**i))
        paths = scratch.write(paths.union(further))
    return paths


def format_reply_trees(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """(tree, leaf, score, conversation, trained): the best paths of every tree, formatted.

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and
    ``score``; other columns are left out.  A null or unknown parent makes a root,
    and replies caught in a loop belong to no path.  A path's score is the mean of
    its messages' scores, a null score being 0; of equal paths the longer and then
    the earlier leaf comes first.  Null roles and texts are empty, and of rows that
    repeat a message any one stands for it.  Messages with a null tree form one tree.
    ``trained`` lists the places of the assistant's texts in code points.
    """
    scratch = Scratch(messages.sparkSession, "reply-trees")
    columns = ("tree", "message", "parent", "role", "text", "score")
    unique = scratch.write(_with_tree_key(messages.select(*columns)).dropDuplicates(["tree", "message"]))
    paths = _best_paths(unique.select("tree", "message", "parent", "score"), paths_per_tree)
    turn = F.struct((-F.col("above")).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (paths.join(unique.select("tree", "message", "role", "text"), ["tree", "message"])
            .groupBy("tree", "leaf", "score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("formatted", F.arrow_udf(_format, FORMATTED)("turns"))
            .select(F.col("tree.name").alias("tree"), "leaf", "score", "formatted.conversation", "formatted.trained"))


def _format(lists: pa.Array) -> pa.Array:
    rows = []
    for turns in lists.to_pylist():
        text, trained = format_turns([(t["role"], t["text"]) for t in turns])
        rows.append({"conversation": text, "trained": [{"start": a, "end": b} for a, b in trained]})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("conversation", pa.string()), ("trained", pa.list_(span))]))


def _read(conversations: pa.Array, lists: pa.Array) -> pa.Array:
    rows = []
    for text, trained in zip(conversations.to_pylist(), lists.to_pylist()):
        turns = parse_turns(text)
        rows.append({"n_turns": len(turns), "turns": "".join(f"{role}\n{said}\n" for role, said in turns),
                     "trained": trained_text(text, [(s["start"], s["end"]) for s in trained])})
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns", pa.string()), ("trained", pa.string())]))


def read_back(conversation: Column, trained: Column) -> Column:
    """``n_turns``, all ``turns`` as lines of role and text, and the ``trained`` text, parsed from the output."""
    return F.arrow_udf(_read, "struct<n_turns:bigint,turns:string,trained:string>")(conversation, trained)
