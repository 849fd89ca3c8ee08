"""Conversations from trees of replies, formatted as chat text with a loss mask.

Iterated self-joins enumerate the paths from root to leaf.  Each round doubles how
far a message sees up its tree, so the number of joins follows the logarithm of
the longest path.  Branches are ranked by the summed score of their messages;
the messages of the chosen paths are then collected through the same jumps, in
space proportional to those paths.

A turn is written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed.  Inside a text every ``<|`` gets a backslash between its characters
(and ``<\\|`` one more), so a text can't forge a turn and can be read back exactly.

Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citemirror.session import materialize

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def linear_messages(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as a tree with one branch: each turn answers the one before.

    Turns with equal numbers follow by role and text; a NULL number comes first.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select(F.col("conv_id").alias("tree_id"), order.cast("long").alias("message_id"), "role", "text").select(
        "tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """tree_id, leaf_id, message_id, depth: the messages on the best-scored root-to-leaf paths of each tree."""
    here = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = here.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    # above: the ancestor 2^k steps up; depth and total cover the steps below it.  A lost parent makes a root.
    # Messages that have reached their root are settled; only the others are joined again.
    moved = materialize(here.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above"), F.lit(1).alias("depth"),
        F.col("score").alias("total")), "replies")
    settled, climbing = moved.where(F.col("above").isNull()), moved.where(F.col("above").isNotNull())
    jumps, reach, count = [], 1, moved.count()
    while reach <= count and climbing.limit(1).count():  # what climbs further than there are messages runs in a circle
        jumps.append(climbing.select("tree_id", "message_id", "above"))
        up = settled.unionByName(climbing).select(
            "tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("depth").alias("more"),
            F.col("total").alias("add"))
        moved = materialize(climbing.join(up, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("next").alias("above"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("add")).alias("total")), "replies")
        settled = settled.unionByName(moved.where(F.col("above").isNull()))
        climbing = moved.where(F.col("above").isNotNull())
        reach *= 2
    answered = here.select("tree_id", F.col("parent_id").alias("message_id")).where(F.col("message_id").isNotNull()).distinct()
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.col("total").desc(), "message_id"))
    path = (settled.join(answered, ["tree_id", "message_id"], "left_anti").withColumn("rank", rank)
            .where(F.col("rank") <= paths_per_tree).select("tree_id", F.col("message_id").alias("leaf_id"), "message_id"))
    path = materialize(path, "replies")
    for jump in reversed(jumps):  # the longest first, so that the path is short until the last joins
        further = path.join(jump, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.col("above").alias("message_id"))
        path = path.unionByName(materialize(further, "replies"))
    return path.join(settled.select("tree_id", "message_id", "depth"), ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "message_id", "depth")


def format_replies(messages: DataFrame, paths_per_tree: int = 1, trained_role: str = "assistant") -> DataFrame:
    """tree_id, leaf_id, n_turns, formatted, loss: one chat text per chosen path.

    ``messages`` has tree_id, message_id, parent_id, role, text and score.
    ``loss`` lists the texts of ``trained_role``: turn (from 0), start and length
    in ``formatted`` in characters, and in_turn, the start within the turn.

    * A NULL text is empty, a NULL role too; line breaks in a role become spaces.
    * A message whose parent is missing starts a tree of its own under the same
      tree_id.  Messages that answer each other in a circle lie on no path.
    * Rows that repeat a message id count once (the first by parent, score, role and text).
    * Rows without tree or message id are left out.
    """
    messages = (messages.where(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
                .groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "score", "role", "text")).alias("m"))
                .select("tree_id", "message_id", "m.*"))
    messages = materialize(messages, "replies")
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), r"[\r\n]+", " ")
    turns = (best_paths(messages, paths_per_tree).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
             .select("tree_id", "leaf_id", "depth", (F.col("role") == trained_role).alias("trained"),
                     F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
             .withColumn("block", F.concat("head", "body", F.lit(END + "\n"))))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy("depth")
    turns = turns.withColumn("at", F.sum(F.length("block").cast("long")).over(before) - F.length("block"))
    each = F.struct("depth", "block", "trained", F.struct(
        (F.col("depth") - 1).alias("turn"), (F.col("at") + F.length("head")).alias("start"),
        F.length("head").alias("in_turn"), F.length("body").alias("length")).alias("span"))
    return (turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(each)).alias("turns"))
            .select("tree_id", "leaf_id", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.col("turns.block"), "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the chat texts and their loss masks hold, taken from the texts alone.

    tree_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars, loss_sha256 (the unescaped texts under the mask) and formatted_chars.
    """
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 2**31 - 1)
    read = formatted.select("tree_id", "loss", F.length("formatted").cast("long").alias("formatted_chars"), blocks.alias("blocks"))
    turns = F.transform("blocks", lambda b: unescape(F.regexp_replace(b, r"<\|im_end\|>\n$", "\n")))
    masked = F.transform("loss", lambda s: unescape(F.substring(
        F.element_at("blocks", s["turn"] + 1), s["in_turn"] - len(START) + 1, s["length"])))
    read = read.select("tree_id", F.size("blocks").cast("long").alias("n_turns"), F.array_join(turns, "").alias("turns"),
                       F.array_join(masked, "").alias("masked"), "formatted_chars")
    return read.select("tree_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                       F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
                       "formatted_chars")
