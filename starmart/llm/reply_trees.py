"""Format reply trees as conversations, with DataFrame operations only.

A tree's nodes are messages that name the message they answer.  Self-joins that double
their reach each time list every root-to-leaf path, branches are ranked by the sum of
their messages' scores, and each chosen path becomes one formatted conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: One turn is START role MIDDLE text END.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break up every control string of common chat templates with a backslash, reversibly."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """Every node on the way from each leaf to its root.

    ``nodes`` has tree, node and parent.  A parent that the tree lacks makes its child a
    root.  Returns (tree, leaf, node, height), the leaf at height 0.  Leaves below a
    cycle have no root and are left out.
    """
    ids = materialize(nodes.select("tree", "node", "parent"), "reply-nodes")
    up = ids.join(ids.select("tree", F.col("node").alias("parent")), ["tree", "parent"], "left_semi").select("tree", "node", F.col("parent").alias("above"))
    roots = ids.join(up, ["tree", "node"], "left_anti").select("tree", "node")
    leaves = ids.join(up.select("tree", F.col("above").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    largest = ids.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < largest:
        higher = paths.join(up, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("height") + reach).alias("height"))
        paths = materialize(paths.union(higher), "reply-paths")
        up = materialize(
            up.join(up.select("tree", F.col("node").alias("above"), F.col("above").alias("next")), ["tree", "above"])
            .select("tree", "node", F.col("next").alias("above")),
            "reply-ancestors",
        )
        reach *= 2
    rooted = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def format_branches(nodes: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """Format the ``branches`` best root-to-leaf paths of each tree.

    ``nodes`` has tree, node (unique in its tree), parent, role, text and score.  A
    missing role or text is empty and a missing score is zero; equal branches are taken
    by their leaf.  Rows without a tree or node are left out.  Returns tree, leaf, score,
    formatted, and loss_spans: start and length, in code points of ``formatted``, of
    each text that a model should learn to write.
    """
    known = nodes.where("tree IS NOT NULL AND node IS NOT NULL").select(
        "tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0)).alias("score")
    )
    paths = leaf_paths(known)
    ranked = (
        paths.join(known.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.sum("score").alias("score"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
        .where(F.col("rank") <= branches).drop("rank")
    )
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    turns = (
        paths.join(ranked, ["tree", "leaf"]).join(known.select("tree", "node", "role", "text"), ["tree", "node"])
        .select("tree", "leaf", "score", "height", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"))
    length = F.char_length("head") + F.char_length("body") + len(END)
    placed = turns.withColumn("start", F.sum(length).over(before) - F.char_length("body") - len(END))
    turn = F.struct(
        F.negative("height").alias("order"), F.concat("head", "body", F.lit(END)).alias("text"), (F.col("role") == learn_role).alias("learn"),
        F.struct(F.col("start"), F.char_length("body").cast("long").alias("length")).alias("span"),
    )
    whole = placed.groupBy("tree", "leaf").agg(F.first("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "tree", "leaf", "score", F.array_join(F.col("turns.text"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: t["span"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.filter(F.split(formatted, END.replace("|", r"\|")), lambda t: t != "")
    sides = F.transform(parts, lambda t: F.split(F.substring(t, len(START) + 1, 2**31 - 1), MIDDLE.replace("|", r"\|")))
    return F.transform(sides, lambda s: F.struct(unescape(s[0]).alias("role"), unescape(s[1]).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def turns_as_nodes(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as trees of one branch.

    Each row answers the one before it by turn; rows of equal turn go by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return numbered.select(
        F.col("conv_id").alias("tree"), "node", F.expr("nullif(node - 1, 0)").alias("parent"), "role", "text", F.lit(0).alias("score")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: lengths and digests of turns and learned text."""
    formatted = format_branches(turns_as_nodes(turns))
    back = formatted.select(
        F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
