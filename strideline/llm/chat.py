"""Chat formatting of reply trees.

Messages form trees: each replies to an earlier one. Repeated self-joins, each over links
twice as long, enumerate the path from every leaf to its root. The best-scored path of a
tree becomes one conversation in a template whose control strings can't occur in texts.
Everything runs as Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.llm.storage import saved

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|break|>"


def escaped(text: Column) -> Column:
    r"""The text without ``<|``: a backslash is put in, and one more where there were some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Rows by turn as trees without branches: each message replies to the one before it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Rows of one turn follow each other in
    order of role and text; a NULL comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.withColumn("parent_id", parent).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame) -> DataFrame:
    """The messages on the root-to-leaf path with the highest sum of scores in each tree.

    Returns tree_id, message_id and depth (from 0 at the root). Ties go to the leaf with the
    smallest message_id. A parent must be in the same tree and have a smaller
    message_id; a message without such a parent is a root. A NULL tree_id is a tree of its
    own, and a NULL score counts as 0.
    """
    # Structs compare NULL trees as equal.
    node = F.struct("tree_id", "message_id").alias("node")
    nodes = saved(
        messages.select(
            node,
            F.when(F.col("parent_id") < F.col("message_id"), F.struct("tree_id", F.col("parent_id").alias("message_id")))
            .alias("parent"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
    links = nodes.where("parent is not null").select("node", F.col("parent").alias("up"))
    links = saved(links.join(nodes.select(F.col("node").alias("up")), "up", "left_semi").select("node", "up"))
    leaves = nodes.join(links.select(F.col("up").alias("node")), "node", "left_anti")
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height"))
    step = 1
    while not links.isEmpty():
        further = paths.join(links, "node").select("leaf", F.col("up").alias("node"), F.col("height") + step)
        paths = saved(paths.union(further))
        longer = links.toDF("node", "middle").join(links.toDF("middle", "up"), "middle")
        links = saved(longer.select("node", "up"))
        step *= 2
    ranked = paths.join(nodes.select("node", "score"), "node").groupBy("leaf")
    ranked = ranked.agg(F.sum("score").alias("score"), F.max("height").alias("length"))
    best = ranked.groupBy(F.struct("leaf.tree_id").alias("tree")).agg(
        F.min(F.struct((-F.col("score")).alias("score"), F.col("leaf.message_id").alias("message_id"), "length")).alias("best")
    )
    best = best.select(
        F.struct("tree.tree_id", "best.message_id").alias("leaf"), F.col("best.length").alias("length")
    )
    chosen = paths.join(best, "leaf")
    return chosen.select("node.tree_id", "node.message_id", (F.col("length") - F.col("height")).alias("depth"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Format the best path of every reply tree as one conversation.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id, role, text and
    score. Returns tree_id, formatted, and loss_spans: start (from 0) and length, in
    characters, of each assistant text in ``formatted``. A NULL role or text is empty.
    """
    path = best_paths(messages).select(F.struct("tree_id", "message_id").alias("node"), "depth")
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", BREAK)
    head = F.concat(F.lit(START), role, F.lit("\n"))
    texts = messages.select(
        F.struct("tree_id", "message_id").alias("node"),
        head.alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learned"),
    )
    turns = texts.join(path, "node").select("node.tree_id", "depth", "head", "body", "learned")
    size = F.char_length("head") + F.char_length("body") + len(END)
    before = Window.partitionBy("tree_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("head")
    turns = turns.select(
        "tree_id",
        F.struct(
            "depth",
            F.concat("head", "body", F.lit(END)).alias("turn"),
            "learned",
            F.struct(begin.alias("start"), F.char_length("body").cast("long").alias("length")).alias("span"),
        ).alias("turn"),
    )
    whole = turns.groupBy("tree_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select(
        "tree_id",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"),
    )


def parsed_turns(formatted: str) -> Column:
    """The turns in a formatted conversation, as an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.char_length(role) + 2
        text = F.substr(part, start, F.char_length(part) - start + 1 - len(END))
        return F.struct(
            unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text")
        )

    return F.transform(parts, turn)


def learned_text(formatted: str, loss_spans: str) -> Column:
    """All text under the loss mask, as it was before formatting."""

    def text(span: Column) -> Column:
        return unescaped(F.substr(F.col(formatted), (span["start"] + 1).cast("int"), span["length"].cast("int")))

    return F.array_join(F.transform(loss_spans, text), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn and digest what can be read back.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of all assistant text in order), and formatted_chars.
    """
    formatted = format_conversations(linear_replies(conversations))
    read = formatted.select(
        F.col("tree_id").alias("conv_id"),
        parsed_turns("formatted").alias("turns"),
        learned_text("formatted", "loss_spans").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
