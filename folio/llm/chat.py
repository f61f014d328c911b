"""Chat transcripts from event logs, rendered for training with a loss mask.

A chat service logs events, not messages: a message opens, grows by streamed
deltas, is edited or generated anew.  ``fold_events`` replays each conversation's
log into its final messages; ``render`` turns them into one text whose control
strings mark the turns, and says which bytes of it are assistant text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Control strings before and after a turn's text, by role.
TURNS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: A turn of any other role names it: [ROLE]role[TEXT]text[/ROLE].
OTHER_ROLE, OTHER_TEXT, OTHER_END = "[ROLE]", "[TEXT]", "[/ROLE]"

_CONTROL_START = r"([<\[])(?=/?(?:s>|INST\]|ROLE\]|TEXT\]))"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE\].*?\[/ROLE\]"
_TURN_ROLE = r"(?s)^\[ROLE\](.*?)\[TEXT\]"
_TURN_TEXT = r"(?s)^(?:\[INST\]|<s>|\[ROLE\].*?\[TEXT\])(.*)(?:\[/INST\]|</s>|\[/ROLE\])$"


def escape(text: Column) -> Column:
    """Break up control strings inside a text with a backslash; backslashes double."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Replay event logs into (conv_id, seq, role, text), one row per final message.

    ``events`` has conv_id, seq, message_id, kind, role and text.  The kinds:

    * ``message`` opens a message with a text, ``delta`` adds to it;
    * ``edit`` replaces the text so far;
    * ``regenerate`` drops the text so far; deltas that follow build the new one.

    A message stands where its first event stands and has the role of the first
    event that names one.  An event without a message_id is a message of its own.
    Events with equal seq are taken in order of kind and text.  Null texts are empty.
    An event of a message that is logged twice counts once.
    """
    logs = events.select(
        "conv_id",
        "message_id",
        F.when(F.col("message_id").isNull(), F.monotonically_increasing_id()).alias("single"),
        F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role").alias("event"),
    ).repartition("conv_id")
    resets = F.when(F.col("event.kind") != "delta", F.struct("event.seq", "event.kind", "event.text"))
    messages = logs.groupBy("conv_id", "message_id", "single").agg(
        F.array_sort(F.array_distinct(F.collect_list("event"))).alias("log"), F.max(resets).alias("reset")
    )
    last = F.col("reset")
    current = F.filter(
        "log",
        lambda e: last.isNull() | (F.struct(e.seq, e.kind, e.text) == last) | ((e.kind == "delta") & (F.struct(e.seq, e.kind, e.text) > last)),
    )
    spoken = F.transform(current, lambda e: F.when(e.kind == "regenerate", "").otherwise(e.text))
    roles = F.filter(F.transform("log", lambda e: e.role), lambda r: r.isNotNull())
    return messages.select("conv_id", F.col("log")[0].seq.alias("seq"), F.get(roles, F.lit(0)).alias("role"), F.array_join(spoken, "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Render each conversation's messages, ordered by seq, as one text.

    Returns (conv_id, formatted, loss_spans).  A span is the (start, length) of one
    assistant text in the UTF-8 bytes of ``formatted``.  Equal seq are ordered by
    role and text; null role and text count as empty.  The template is reversible:
    ``read_turns`` gives back what went in.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    before, after = F.concat(F.lit(OTHER_ROLE), escape(role), F.lit(OTHER_TEXT)), F.lit(OTHER_END)
    for name, (opening, closing) in TURNS.items():
        before, after = F.when(role == name, opening).otherwise(before), F.when(role == name, closing).otherwise(after)
    parts = messages.select("conv_id", "seq", role.alias("role"), before.alias("before"), text.alias("text"), after.alias("after"))
    turn = F.concat("before", "text", "after")
    earlier = Window.partitionBy("conv_id").orderBy("seq", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select(
        "conv_id",
        F.coalesce(F.sum(F.octet_length(turn)).over(earlier), F.lit(0)).alias("start"),
        turn.alias("turn"),
        F.when(F.col("role") == "assistant", F.octet_length("before")).alias("skip"),
        F.octet_length("text").alias("length"),
    )
    ordered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "turn", "skip", "length"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t.skip.isNotNull()), lambda t: F.struct((t.start + t.skip).alias("start"), t.length.alias("length")))
    return ordered.select("conv_id", F.array_join(F.transform("turns", lambda t: t.turn), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""

    def turn(part: Column) -> Column:
        role = unescape(F.regexp_extract(part, _TURN_ROLE, 1))
        for name, (opening, _) in TURNS.items():
            role = F.when(part.startswith(opening), name).otherwise(role)
        return F.struct(role.alias("role"), unescape(F.regexp_extract(part, _TURN_TEXT, 1)).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask, one span after the other."""
    raw = formatted.cast("binary")
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(raw, s.start.cast("int") + 1, s.length).cast("string"))), "")
