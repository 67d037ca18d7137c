"""Chat logs folded into messages and rendered as training text.

A chat log is a table of events.  Each conversation's events are sorted by
sequence number and folded into final messages, which are then rendered with
a template that marks every turn.  Control strings inside texts are escaped,
so the rendered text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.sources.tables import read_table

#: The assistant's turns are <s>text</s>; all others are [INST]role, a line feed, text[/INST].
ANSWER, ANSWER_END, PROMPT, PROMPT_END = "<s>", "</s>", "[INST]", "[/INST]"
#: A control string, or one with backslashes before its last character.
CONTROL = r"(\[/?INST|</?s)(\\*)([\]>])"
ESCAPED = r"(\[/?INST|</?s)\\(\\*)([\]>])"
TURN_END = r"(?<=\[/INST\]|</s>)"


def escape(text: Column) -> Column:
    """Puts one more backslash before the last character of control strings."""
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a chat log: conv_id, seq, role, text.

    Events have conv_id, seq, message, kind, role and text.  ``message`` names
    the message an event belongs to.  Kinds: ``message`` begins one with its
    text, ``delta`` appends to it, ``edit`` replaces all text so far, and
    ``regenerate`` discards it, with the new text in this and later events.
    A message stands where it began.

    Two ``message`` events with one name are two messages, so repeated rows
    stay repeated.  Events with equal seq are ordered by kind, role and text, begun
    messages first.  Null texts and roles are empty; a null kind means ``message``.
    """
    kind = F.coalesce("kind", F.lit("message"))
    events = events.select(
        "conv_id", "message", "seq", kind.alias("kind"), F.when(kind == "message", 0).otherwise(1).alias("late"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    so_far = Window.partitionBy("conv_id", "message").orderBy("seq", "late", "kind", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    count = lambda *kinds: F.sum(F.col("kind").isin(*kinds).cast("long")).over(so_far)
    numbered = events.select(
        "*", count("message").alias("number"), count("edit", "regenerate").alias("version"),
        F.count("*").over(so_far).alias("at"))
    pieces = F.sort_array(F.collect_list(F.struct("at", "seq", "role", "version", "text")))
    folded = numbered.groupBy("conv_id", "message", "number").agg(pieces.alias("pieces"))
    last = F.element_at("pieces", -1)["version"]
    final = F.filter("pieces", lambda p: p["version"] == last)
    return folded.select("conv_id", F.col("pieces")[0]["seq"].alias("seq"), F.col("pieces")[0]["role"].alias("role"),
                         F.array_join(F.transform(final, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation, its messages ordered by seq.

    Returns conv_id, formatted, and loss_spans: start (from 0) and length, in
    code points, of each assistant text within ``formatted``, the parts to learn.
    """
    answer = F.col("role") == "assistant"
    text = escape(F.col("text"))
    turns = messages.select(
        "conv_id", "seq", "role", "text",
        F.when(answer, F.concat(F.lit(ANSWER), text, F.lit(ANSWER_END))).otherwise(
            F.concat(F.lit(PROMPT), F.url_encode("role"), F.lit("\n"), text, F.lit(PROMPT_END))).alias("turn"))
    before = Window.partitionBy("conv_id").orderBy("seq", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.select("conv_id", "turn", answer.alias("learn"), F.coalesce(
        F.sum(F.char_length("turn")).over(before), F.lit(0)).alias("start"))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "turn", "learn"))).alias("turns"))
    marks = len(ANSWER + ANSWER_END)
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
        (t["start"] + len(ANSWER)).alias("start"), (F.char_length(t["turn"]) - marks).cast("long").alias("length")))
    return grouped.select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                          spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered text: an array of role and text."""
    def parse(turn):
        body = turn.substr(F.lit(len(PROMPT) + 1), F.char_length(turn) - len(PROMPT + PROMPT_END))
        role = F.substring_index(body, "\n", 1)
        said = turn.substr(F.lit(len(ANSWER) + 1), F.char_length(turn) - len(ANSWER + ANSWER_END))
        asked = body.substr(F.char_length(role) + 2, F.char_length(body))
        mine = turn.startswith(ANSWER)
        return F.struct(F.when(mine, "assistant").otherwise(F.url_decode(role)).alias("role"),
                        unescape(F.when(mine, said).otherwise(asked)).alias("text"))
    return F.transform(F.filter(F.split(formatted, TURN_END, -1), lambda t: t != ""), parse)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int"))))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations with one row per turn (conv_id, turn, role, text), rendered
    and read back: digests that prove what the training text holds.

    Every row is one turn, repeated rows too.  Turns with equal or null
    numbers are ordered by role and text; null numbers come first.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.col("turn").alias("message"),
                                  F.lit("message").alias("kind"), "role", "text")
    rendered = render(fold_events(events))
    read = rendered.select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    line_feed = F.lit("\n")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line_feed, t["text"], line_feed)), ""),
               256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")


def conversation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation of the folder as a training text, described by digests."""
    return format_conversations(read_table(spark, root, "conversations", ["conv_id", "turn", "role", "text"]))
