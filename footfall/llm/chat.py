"""Chat transcripts from reply trees.

Messages form trees: each names the message it replies to. Every path from a
root to a leaf is one possible conversation. Paths are enumerated by
self-joins that double the reach each time (parents, grandparents, ...), so a
thread of n messages takes log2(n) joins. The branches of a tree are ranked by
the sum of their messages' scores, and each chosen branch becomes one
transcript.

The template wraps each message as ``<|im_start|>role``, a line break, the
text, ``<|im_end|>`` and a line break. Texts and roles cannot fake a marker:
a backslash is put between every ``<`` and ``|`` that would touch, after any
backslashes already there, and taken out again when reading. A line break in a
role becomes the marker ``<|n|>``.

Defined results: null roles and texts are empty; null scores are 0; a message
whose parent is missing is a root; messages that reply to each other in a
circle have no root and are left out; of rows with the same message id the
smallest by (parent, role, text) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import materialize

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|n|>"


def escape(text: Column) -> Column:
    """The text without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _climbs(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables (tree, node, up) from each node to its ancestor 1, 2, 4, ... steps above; and the nodes in circles."""
    parents = nodes.select(F.col("tree").alias("t"), F.col("node").alias("up"))
    step = materialize(nodes.join(parents, nodes["tree"].eqNullSafe(parents["t"]) & (nodes["parent"] == parents["up"]))
                       .select("tree", "node", "up"))
    total, climbs = nodes.count(), []
    while not step.isEmpty():
        if 2 ** len(climbs) > total:
            return climbs, step.select("tree", "node")
        climbs.append(step)
        upper = step.toDF("t", "middle", "top")
        step = materialize(step.join(upper, step["tree"].eqNullSafe(upper["t"]) & (step["up"] == upper["middle"]))
                           .select("tree", "node", F.col("top").alias("up")))
    return climbs, step.select("tree", "node")


def conversation_paths(nodes: DataFrame) -> DataFrame:
    """Rows (tree, leaf, node, height): every message on the way from each leaf up to its root.

    ``nodes`` has the columns tree, node and parent.
    """
    climbs, circling = _climbs(nodes)
    replied = nodes.select(F.col("tree").alias("t"), F.col("parent").alias("p")).where("p is not null")
    lost = circling.toDF("t", "p")
    paths = nodes
    for others in (replied, lost):
        paths = paths.join(others, paths["tree"].eqNullSafe(others["t"]) & (paths["node"] == others["p"]), "left_anti")
    paths = paths.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height"))
    for k, climb in enumerate(climbs):
        above = climb.toDF("t", "n", "up")
        higher = paths.join(above, paths["tree"].eqNullSafe(above["t"]) & (paths["node"] == above["n"])).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("height") + 2**k).alias("height"))
        paths = materialize(paths.unionByName(higher))
    return paths


def format_branches(messages: DataFrame, branches: int | None = None, learn: str = "assistant") -> DataFrame:
    """One transcript per chosen branch: tree, leaf, score, branch (rank from 1), formatted and segments.

    ``messages`` has the columns tree, node, parent, role, text and score. The
    best ``branches`` of each tree are chosen, or all. ``segments`` cuts the
    transcript into (text, loss) pieces; loss is true for the texts of role
    ``learn``, the ones to train on.
    """
    content = F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    unique = messages.groupBy("tree", "node").agg(F.min(content).alias("of")).select("tree", "node", "of.*")
    paths = conversation_paths(unique.select("tree", "node", "parent"))
    texts = unique.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text", "score")
    turns = (paths.join(texts, paths["tree"].eqNullSafe(texts["t"]) & (paths["node"] == texts["n"]))
             .groupBy("tree", "leaf")
             .agg(F.sum("score").alias("score"),
                  F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("at"), "role", "text"))).alias("turns")))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    ranked = turns.withColumn("branch", rank)
    chosen = ranked if branches is None else ranked.where(F.col("branch") <= branches)

    def pieces(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(BREAK))
        parts = [(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)), (escape(turn["text"]), turn["role"] == learn),
                 (F.lit(END), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    segments = F.flatten(F.transform("turns", pieces))
    return (chosen.withColumn("segments", segments)
            .select("tree", "leaf", "score", "branch", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a transcript, unescaped."""
    wrapped = F.split(formatted, END.replace("|", r"\|"))
    bodies = F.transform(F.slice(wrapped, F.lit(1), F.size(wrapped) - 1), lambda x: F.substr(x, F.lit(len(START) + 1)))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substr(body, F.length(role) + 2)).alias("text"))

    return F.transform(bodies, turn)


def text_under_loss(segments: Column) -> Column:
    """All text to train on, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def threads_of_turns(conversations: DataFrame) -> DataFrame:
    """Reply trees from plain conversations (conv_id, turn, role, text): each turn replies to the one before it.

    Turns are ordered by turn, then role and text; rows that repeat a turn stay
    separate turns.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return placed.select("tree", "node", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back.

    One row per conversation: conv_id, n_turns, turns_sha256 (role, line break,
    text, line break per turn), loss_chars and loss_sha256 (the text to train
    on) and formatted_chars.
    """
    written = format_branches(threads_of_turns(conversations)).select(
        "tree", "formatted", read_turns(F.col("formatted")).alias("turns"),
        text_under_loss(F.col("segments")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return written.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
