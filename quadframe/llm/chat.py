"""Reply trees of chat messages, formatted as training conversations with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframe.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash goes before every backslash and into every ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def leaf_paths(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path of ``messages (id, parent)``, as ``leaf``, ``id`` and ``up``.

    ``up`` counts the steps from the leaf. Round k joins the table of
    ancestors 2^k steps away with itself, and so a tree of depth d takes
    log2(d) rounds; then the paths grow from the leaves by the same jumps,
    from the longest to the shortest. Replies in a ring have no root, and
    messages of a ring are in no path.
    """
    known = messages.select("id").distinct()
    parents = messages.where("parent is not null").select("id", F.col("parent").alias("ancestor"))
    jumps = [materialize(parents.join(known.withColumnRenamed("id", "ancestor"), "ancestor", "left_semi"))]
    size = known.count()
    while 2 ** len(jumps) <= size and not jumps[-1].isEmpty():
        last = jumps[-1]
        step = last.select(F.col("id").alias("ancestor"), F.col("ancestor").alias("further"))
        jumps.append(materialize(last.join(step, "ancestor").select("id", F.col("further").alias("ancestor"))))
    leaves = known.join(jumps[0].select(F.col("ancestor").alias("id")), "id", "left_anti")
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("bigint").alias("up"))
    for k in range(len(jumps) - 1, -1, -1):
        further = paths.join(jumps[k], "id").select("leaf", F.col("ancestor").alias("id"), (F.col("up") + 2**k).alias("up"))
        paths = materialize(paths.unionByName(further)) if k % 3 == 0 else paths.unionByName(further)
    return paths


def format_reply_trees(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The best branches of each reply tree, each as one conversation.

    ``messages`` has ``id`` (unique), ``parent`` (null at a root; an unknown
    parent also makes a root), ``tree``, ``role``, ``text`` and ``score``.
    Branches are ranked by their mean score, then their length, then their
    leaf; null scores count as 0, and ``branches=None`` keeps them all.

    Returns ``tree``, ``branch`` (rank from 1), ``n_turns``, ``formatted``
    and ``segments``: the pieces of ``formatted`` in order, each with
    ``loss``, which is true for just the texts of the assistant. A turn is
    ``<|im_start|>role``, a newline, the text and ``<|im_end|>`` with a
    newline; ``escape`` keeps control strings inside roles and texts from
    acting as such. Null roles and texts count as empty.
    """
    paths = leaf_paths(messages.select("id", "parent"))
    scored = paths.join(messages.select("id", "tree", F.coalesce("score", F.lit(0.0)).alias("score")), "id")
    branch = scored.groupBy("leaf").agg(F.first("tree").alias("tree"), F.avg("score").alias("mean"), F.count(F.lit(1)).alias("n_turns"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), F.desc("n_turns"), "leaf"))
    ranked = branch.withColumn("branch", rank)
    chosen = ranked if branches is None else ranked.where(F.col("branch") <= branches)

    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\\n"))
    turn = F.struct(
        (-F.col("up")).alias("at"), role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("loss"),
    )
    turns = paths.join(chosen.select("leaf"), "leaf", "left_semi").join(messages.select("id", "role", "text"), "id")
    gathered = turns.groupBy("leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))
        return F.array(piece(head, F.lit(False)), piece(turn["text"], turn["loss"]), piece(F.lit(CLOSE + "\n"), F.lit(False)))

    out = chosen.join(gathered, "leaf").withColumn("segments", F.flatten(F.transform("turns", pieces)))
    return out.select("tree", "branch", "n_turns", F.array_join("segments.text", "").alias("formatted"), "segments")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def turn(part: Column) -> Column:
        header = F.regexp_extract(part, r"(?s)\A((?:[^\\\n]++|\\.)*+)\n", 1)
        text = F.substring(part, F.length(header) + 2, F.length(part) - F.length(header) - 1 - len(CLOSE + "\n"))
        return F.struct(unescape(header).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def turn_chains(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations ``(conv_id, turn, role, text)``: each turn replies to the one before.

    Rows of one conversation follow ``turn``, then role and text; repeated
    rows are turns of their own, and rows without a conversation form one.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    key = lambda at: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), at.cast("string"))
    return placed.select(
        key(F.col("at")).alias("id"), F.when(F.col("at") > 1, key(F.col("at") - 1)).alias("parent"),
        F.col("conv_id").alias("tree"), "role", "text", F.lit(0.0).alias("score"),
    )
