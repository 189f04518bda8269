"""Format conversations from reply trees.

Messages that reply to each other form trees, of which every way from the root to a leaf is a conversation.  Pointers to
ancestors are doubled by self-joins, so that long ways take few steps.  The best ways by score are written as one text
each, with marked turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .graph import saved

START, END = "<s>", "</s>"
#: Control strings of instruction templates: <s>, </s>, [INST] and [/INST], with any backslashes before the last sign.
CONTROL = r"(</?s|\[/?INST)(\\*)"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash before the last sign of every control string, also of those that have some already."""
    return F.regexp_replace(text, CONTROL + r"(>|\])", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL + r"\\(>|\])", "$1$2$3")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the ``branches`` best ways from root to leaf of each tree.

    ``messages`` has tree, node, parent and score; a node whose parent is null or missing is a root.  A way's score is the
    sum of its messages' scores; ties go to the longer way, then to the smaller leaf.  Returns (tree, branch from 1, node,
    place: 0 at the root).  Messages that reply to each other in a circle belong to no
    way, and those without a tree or node are left out.  A message that is listed more than once counts once, with its
    smallest parent.
    """
    first = F.min(F.struct(F.col("parent").isNull().alias("root"), "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    rows = messages.groupBy("tree", "node").agg(first.alias("first")).select("tree", "node", "first.parent", "first.score")
    names = rows.select("tree", F.col("node").alias("parent")).distinct().withColumn("known", F.lit(True))
    step = saved(rows.join(names, ["tree", "parent"], "left")
                 .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).alias("steps")), "replies")
    replied = step.where("up is not null").select("tree", F.col("up").alias("node")).distinct()
    leaves = step.join(replied, ["tree", "node"], "left_anti").select("tree", "node")
    steps, left = [], step.where("up is not null").count()
    while left:  # messages that have reached their root are not joined again
        steps.append(step.where("up is not null"))
        above = step.select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("score").alias("more"), F.col("steps").alias("further"))
        further = steps[-1].join(above, ["tree", "up"]).select(
            "tree", "node", F.col("top").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("steps") + F.col("further")).alias("steps"))
        step = saved(step.where("up is null").unionByName(further), "replies")
        left, before = step.where("up is not null").count(), left
        if left == before:
            break  # only circles are left
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("steps"), "node")
    ranked = leaves.join(step.where("up is null"), ["tree", "node"]).withColumn("branch", F.row_number().over(order))
    chosen = saved(ranked.where(F.col("branch") <= branches).select("tree", "branch", "node"), "paths")
    for jump in reversed(steps):  # each adds the messages that many replies above those found
        found = chosen.join(jump.select("tree", "node", "up"), ["tree", "node"])
        chosen = saved(chosen.unionAll(found.select("tree", "branch", F.col("up").alias("node"))), "paths")
    depth = step.select("tree", "node", (F.col("steps") - 1).alias("place"))
    return chosen.join(depth, ["tree", "node"]).select("tree", "branch", "node", "place")


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One text per way of ``paths``, from the role and text of its ``messages``.

    Each turn is ``<s>role``, a line break, the text and ``</s>``.  Returns tree, branch, formatted, and segments: the same
    text in parts, with ``learned`` true for those that a model is trained on, the texts of LEARNED turns.  Of a message
    that is listed more than once, the smallest role and text count.
    """
    said = F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    turn = F.struct("place", "said.role", "said.text")
    turns = (paths.join(messages.groupBy("tree", "node").agg(said.alias("said")), ["tree", "node"])
             .groupBy("tree", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def part(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    parts = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n")), F.lit(False)),
        part(escape(t.text), t.role == LEARNED), part(F.lit(END), F.lit(False)))))
    return turns.select("tree", "branch", parts.alias("segments")).select(
        "tree", "branch", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that format_paths() wrote."""
    marked = F.filter(F.split(formatted, END), lambda part: part != "")
    return F.transform(marked, lambda part: F.struct(
        F.url_decode(F.substr(F.substring_index(part, "\n", 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that a model is trained on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learned), lambda s: unescape(s.text)), "")


def linear_replies(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Conversations stored turn by turn as trees in which each turn replies to the one before.

    Turns of equal number, repeated rows among them, follow each other by role and text; turns without a number lead.
    """
    order = Window.partitionBy(id_col).orderBy(turn_col, "role", "text")
    return (conversations.select(F.col(id_col).alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text")
            .withColumns({"parent": F.col("node") - 1, "score": F.lit(0.0)}))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text), read them back and describe each.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars.  Rows without a conv_id belong to
    no conversation and are left out.
    """
    messages = saved(linear_replies(conversations), "messages")
    texts = format_paths(best_paths(messages), messages).select(
        F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return texts.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
