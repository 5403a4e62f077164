"""Turn reply trees into formatted training conversations.

A tree of messages holds many conversations: one for each path from its first
message to an unanswered one. Self-joins that double their reach each time list
the paths, which are ranked by the scores of their messages; each chosen path
becomes one text with a mask over what the assistant said. Control strings inside
messages are escaped, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.llm.storage import store

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"

# Control strings of common chat templates, cut after their first character, where escaping puts a backslash.
_CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"
_ESCAPED = _CONTROL.replace(r"(\\*)", r"\\(\\*)")
_TURN = r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from the root of a reply tree to a leaf, one row per message on it.

    ``messages`` needs ``tree_id``, ``message_id`` (unique in its tree) and
    ``parent_id``. Returns ``tree_id``, ``leaf_id``, ``message_id`` and ``height``,
    the number of replies between the message and the leaf. A message whose
    parent is null or missing is a root. Messages that answer each other in a
    circle, or hang below one, have no root and are on no path. Messages with a
    null ``tree_id`` are one tree.
    """
    # Joins do not match null, but they match a struct that holds null.
    nodes = store(messages.select(F.struct("tree_id").alias("tree_id"), "message_id", "parent_id"), "reply_links")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = nodes.join(known, ["tree_id", "parent_id"]).select("tree_id", F.col("message_id").alias("below"), F.col("parent_id").alias("above"))
    first = jumps
    leaves = nodes.join(first.select("tree_id", F.col("above").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < largest and not jumps.isEmpty():
        up = jumps.withColumnRenamed("below", "message_id")
        higher = paths.join(up, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.col("above").alias("message_id"), F.col("height") + reach)
        paths = store(paths.union(higher), "reply_paths")
        over = jumps.select("tree_id", F.col("below").alias("above"), F.col("above").alias("top"))
        jumps = store(jumps.join(over, ["tree_id", "above"]).select("tree_id", "below", F.col("top").alias("above")), "reply_jumps")
        reach *= 2
    roots = nodes.join(first.select("tree_id", F.col("below").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    rooted = paths.join(roots, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf_id")
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi").select("tree_id.tree_id", "leaf_id", "message_id", "height")


def format_trees(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The best conversations of each reply tree as formatted texts.

    ``messages`` needs ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``; other columns are not read. Paths are ranked by the
    mean score of their messages (null counts as 0), then by length, then by
    leaf. Returns ``tree_id``, ``leaf_id``, ``rank``, ``formatted`` and
    ``loss_spans``: start and length, in characters of ``formatted``, of each
    assistant message, even if empty. Null roles and texts count as empty.
    Messages with a null ``tree_id`` are one tree.
    """
    messages = messages.withColumn("tree_id", F.struct("tree_id"))
    score = messages.select("tree_id", "message_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    paths = store(reply_paths(messages), "rooted_paths")
    ranked = paths.join(score, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.max("height").alias("height"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("height"), "leaf_id")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= paths_per_tree)

    turns = paths.join(chosen.select("tree_id", "leaf_id", "rank"), ["tree_id", "leaf_id"]).join(
        messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")),
        ["tree_id", "message_id"],
    )
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = turns.withColumn("head", head).withColumn("turn", F.concat("head", "text", F.lit(TURN_END)))
    so_far = Window.partitionBy("tree_id", "leaf_id", "rank").orderBy(F.desc("height"))
    start = F.sum(F.length("turn")).over(so_far) - F.length("turn") + F.length("head")
    turns = turns.withColumn("span", F.when(F.col("role") == ASSISTANT, F.struct(start.alias("start"), F.length("text").cast("long").alias("length"))))
    gathered = turns.groupBy("tree_id", "leaf_id", "rank").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("at"), "turn", "span"))).alias("turns")
    )
    spans = F.filter(F.col("turns.span"), lambda s: s.isNotNull())
    return gathered.select("tree_id.tree_id", "leaf_id", "rank", F.array_join("turns.turn", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as an array of structs."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(group)) for group in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(F.url_decode(r).alias("role"), unescape(t).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The texts that the loss is taken over, joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and describe each by what can be read back from its text.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Each turn
    answers the one before it; rows with the same turn are ordered by role and
    text. Turns with a null ``conv_id`` are one conversation. Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text, each
    followed by a line feed), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = store(conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id")), "conversation_turns")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    messages = rows.withColumn("parent_id", parent).withColumn("score", F.lit(0.0)).withColumnRenamed("conv_id", "tree_id")
    formatted = format_trees(messages)
    formatted = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
