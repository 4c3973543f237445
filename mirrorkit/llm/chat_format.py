"""Formatting reply trees as training conversations.

Messages form trees through their parents. Each tree's best branches, the
paths from its first message to a last reply with the highest mean message
score, become one conversation each: one text with marked turns, and the
spans of it that a model is trained to write.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.session import stage

#: A turn is TURN role TEXT text END. Other strings that chat models read as control are escaped as well.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: Column) -> Column:
    """Break up control strings with a backslash after their first character; backslashes are doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda out, word: F.replace(out, F.lit(word), F.lit(f"{word[0]}\\{word[1:]}")), CONTROL, doubled)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(formatted: str) -> Iterator[tuple[str, int, int]]:
    """Each turn's role and where its text stands in a formatted conversation."""
    for turn in _TURNS.finditer(formatted):
        yield unescape(turn[1]), turn.start(2), turn.end(2)


def linear_tree(messages: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages of plain conversations as trees in which each answers the one before it.

    Messages with one turn number follow each other by role and text; a null
    number comes first. A null conversation is one of its own.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = messages.select(*(F.col(c).alias(a) for c, a in ((conversation, "tree"), (turn, "turn"), (role, "role"), (text, "text"))))
    return rows.withColumn("message", F.row_number().over(order)).select(
        "tree", "message", F.nullif(F.col("message") - 1, F.lit(0)).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths.

    ``messages`` has ``tree, message, parent, score`` and more columns, which
    are kept; ``message`` is unique in its tree. Returns them with ``branch``
    (1: best) and ``place`` in the path. A message whose parent is null or
    missing starts a tree's path. Null scores count as 0; of equal branches
    the one with the smaller last message ranks first. Messages that answer
    each other in a circle have no first one and are left out.

    Every self-join doubles the distance looked back, so a path of n messages
    takes about log2(n) of them, and only chosen paths are written out.
    """
    messages = stage(messages, "messages")
    ids = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    parents = ids.select(F.col("tree").alias("t"), F.col("message").alias("m"))
    hop = stage(
        ids.join(parents, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("m")), "left").select(
            "tree", "message", F.col("m").alias("above"), "total", F.lit(1).cast("long").alias("length")
        ),
        "reply-hops",
    )
    answered = hop.where("above is not null").select(F.col("tree").alias("t"), F.col("above").alias("m")).distinct()
    leaves = hop.join(answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m")), "left_anti")
    leaves = leaves.select("tree", "message")
    hops, most = [hop], messages.count()
    while not hop.where("above is not null").isEmpty() and 1 << len(hops) <= 2 * most:
        up = hop.toDF("t", "m", "next", "more", "further")
        hop = stage(
            hop.join(up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("above") == F.col("m")), "left").select(
                "tree",
                "message",
                F.col("next").alias("above"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("length") + F.coalesce("further", F.lit(0))).alias("length"),
            ),
            "reply-hops",
        )
        hops.append(hop)
    whole = hop.where("above is null").toDF("t", "m", "next", "total", "length")
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "message")
    paths = (
        leaves.join(whole, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m")))
        .withColumn("branch", F.row_number().over(rank))
        .where(F.col("branch") <= branches)
        .select("tree", "branch", "message", F.col("length").alias("place"))
    )
    for back in reversed(range(len(hops) - 1)):
        up = hops[back].where("above is not null").select(F.col("tree").alias("t"), F.col("message").alias("m"), "above")
        higher = paths.join(up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m"))).select(
            "tree", "branch", F.col("above").alias("message"), (F.col("place") - (1 << back)).alias("place")
        )
        paths = stage(paths.union(higher), "reply-paths")
    chosen = paths.toDF("t", "branch", "m", "place")
    return messages.join(chosen, F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m"))).drop("t", "m")


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``tree, branch, formatted, loss_spans``.

    ``loss_spans`` holds the start and end, in code points, of each text by
    ``trained_role`` in ``formatted``, as it stands there. Null texts and
    roles are empty ones.
    """
    turn = F.struct(
        "place",
        F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"),
    )
    grouped = best_branches(messages, branches).groupBy("tree", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")),
        lambda done, t: F.struct(
            (done.at + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
            F.when(
                t["trained"],
                F.concat(
                    done.spans,
                    F.array(
                        F.struct(
                            (done.at + F.length(t["head"])).alias("start"),
                            (done.at + F.length(t["head"]) + F.length(t["body"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(done.spans)
            .alias("spans"),
        ),
        lambda done: done.spans,
    )
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return grouped.select("tree", "branch", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Add digests of what formatted conversations say, read from their text and spans alone."""

    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            turns = [(role, unescape(text[start:end])) for role, start, end in parse(text)]
            loss = "".join(unescape(text[span["start"] : span["end"]]) for span in own)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), _sha256(said), len(loss), _sha256(loss), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    read = conversations.withColumn("read", F.pandas_udf(digest, kind)("formatted", "loss_spans"))
    return read.select(*conversations.columns, "read.*")


def _sha256(text: str) -> str:
    from hashlib import sha256

    return sha256(text.encode()).hexdigest()
