"""Conversations from reply trees: choose root-to-leaf paths and format each as one text.

A formatted turn is ``### role``, a line break, the text and ``</turn>`` with a
line break.  Inside roles and texts a backslash stands before each backslash
and ``#`` and before the slash of ``</``, and line breaks in roles are written
``\\n``, so that neither mark can occur there, a role ends at the first line
break, and both can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affordability.llm.tables import stored

OPEN, CLOSE = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=<)/|[\\#]", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def unescape_role(role: Column) -> Column:
    """As :func:`unescape`, with line breaks; escaped backslashes are set apart first."""
    return F.array_join(F.transform(F.split(role, r"\\\\"), lambda part: unescape(F.replace(part, F.lit("\\n"), F.lit("\n")))), "\\")


def threads(conversations: DataFrame) -> DataFrame:
    """Turns as reply trees of one branch each: every row answers the one before it.

    Rows of a conversation go by ``turn``, then ``role`` and ``text``, nulls
    first; repeated rows are turns of their own.  Null roles and texts are
    empty.
    """
    rows = conversations.select(
        F.col("conv_id").alias("tree"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    node = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text")).cast("long")
    rows = rows.withColumn("node", node)
    return rows.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def _jumps(nodes: DataFrame) -> list[DataFrame]:
    """Tables of each node's ancestor 1, 2, 4, ... steps up, while there are any.

    Nodes on a circle never reach a root; the search ends when only they are left.
    """
    step = stored(nodes.where("parent is not null").select("tree", "node", F.col("parent").alias("up")))
    tables, left, before = [], step.count(), None
    while left and left != before:
        tables.append(step)
        above = step.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        step = stored(step.join(above, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")))
        left, before = step.count(), left
    return tables


def choose_paths(nodes: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Root-to-leaf paths of reply trees, best first.

    ``nodes`` has ``tree``, ``node`` (unique in its tree), ``parent`` and
    ``score``.  A node whose parent is null or missing is a root; nodes that
    hang on a circle of parents are on no path.  A path's score is the sum over
    its nodes, null counting 0.  Returns ``tree``, ``leaf``, ``branch`` (rank
    in the tree from 1, ties to the smaller leaf), ``node`` and ``height``
    (steps above the leaf) for every node of the best ``per_tree`` paths, or
    of all if that is None.

    Every round joins the paths so far with as many steps again, so that the
    number of joins grows with the logarithm of a tree's depth.
    """
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    nodes = nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("parent"), F.coalesce("score", F.lit(0.0)).alias("score")
    )
    nodes = stored(nodes)
    answered = nodes.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    for n, jump in enumerate(_jumps(nodes)):
        above = paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("height") + (1 << n)).alias("height"))
        paths = stored(paths.unionByName(above))
    paths = stored(paths.join(nodes, ["tree", "node"]))
    ends = paths.groupBy("tree", "leaf").agg(F.sum("score").alias("total"), F.max(F.col("parent").isNull()).alias("whole")).where("whole")
    ranked = ends.select("tree", "leaf", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")).alias("branch"))
    chosen = ranked if per_tree is None else ranked.where(F.col("branch") <= per_tree)
    return paths.join(stored(chosen), ["tree", "leaf"]).select("tree", "leaf", "branch", "node", "height")


def format_paths(nodes: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """One formatted conversation for each chosen path.

    ``nodes`` is as for :func:`choose_paths`, with ``role`` and ``text``; nulls
    there are empty.  Returns ``tree``, ``leaf``, ``branch``, ``formatted`` and
    ``learned``: first character (from 1) and length of each assistant text in
    ``formatted``, the loss mask.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = choose_paths(nodes, per_tree).join(
        nodes.select("tree", "node", head.alias("head"), body.alias("body"), F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learn")),
        ["tree", "node"],
    )
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(CLOSE)))
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("first", F.sum(F.length("turn")).over(so_far) - F.length("turn") + F.length("head") + 1)
    part = F.struct((-F.col("height")).alias("at"), "turn", F.struct("first", F.length("body").alias("length")).alias("span"), "learn")
    whole = turns.groupBy("tree", "leaf", "branch").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    learned = F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: p["span"])
    return whole.select("tree", "leaf", "branch", F.array_join(F.transform("parts", lambda p: p["turn"]), "").alias("formatted"), learned.alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, CLOSE), lambda t: F.length(t) > 0)
    end = lambda t: F.locate("\n", t)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape_role(F.substring(t, F.lit(len(OPEN) + 1), end(t) - len(OPEN) - 1)).alias("role"), unescape(F.substring(t, end(t) + 1, F.length(t))).alias("text")
        ),
    )


def read_learned(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    spans = F.transform(learned, lambda s: F.substring(formatted, s["first"].cast("int"), s["length"].cast("int")))
    return unescape(F.array_join(spans, ""))
