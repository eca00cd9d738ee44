"""Chat formatting: conversations rebuilt from their event logs, then rendered as one text each.

A conversation arrives as events: streamed pieces of a message (``delta``),
corrections that replace it (``edit``) and fresh attempts at it
(``regenerate``). ``fold_messages`` replays them per message, ``render`` joins
a conversation's messages under a template, and ``turns_of`` and ``loss_text``
read a rendered text back.

Every turn is rendered as::

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings inside roles and texts, these and those of other common
templates, get one backslash after their first character, and any backslashes
already there are kept, so removing one restores the original exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# What follows "<" or "[" in the control strings of common chat templates.
_CONTROL = r"/?s>|/?INST\]|\|(?:im_start|im_sep|im_end|endoftext)\|>"

# Events that discard what the message said before.
_RESTARTS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    """Mark control strings so that none is left in the text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of an event log, one row per (conv_id, message).

    ``events`` has conv_id, message, seq, kind, role and text; other columns
    are ignored. In order of ``seq``, an ``edit`` or ``regenerate`` drops the
    message's text so far and starts it with its own; any other event, also
    one of NULL or unknown kind, appends. A NULL text is empty. Events of equal
    ``seq`` apply by kind, then text. The role is the first one given, or NULL.
    Messages are grouped apart from each other, so a long log is spread out.
    """
    log = F.sort_array(F.collect_list(F.struct(
        "seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")))
    restart = F.coalesce(F.array_max(F.transform(
        "log", lambda e, i: F.when(e["kind"].isin(*_RESTARTS), i))), F.lit(0))
    last = F.slice("log", restart + 1, F.size("log"))
    return events.groupBy("conv_id", "message").agg(log.alias("log")).select(
        "conv_id", "message", F.col("log")[0]["seq"].alias("seq"),
        F.try_element_at(F.filter(F.transform("log", lambda e: e["role"]),
                                  lambda r: r.isNotNull()), F.lit(1)).alias("role"),
        F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted and loss_mask.

    Messages stand in order of ``seq``, equal ones by ``message``. ``loss_mask``
    has an entry per turn: the turn's length in ``formatted`` (``chars``), and
    where in the turn the text to train on starts and how long it is, in code
    points; ``length`` is 0 where nothing is trained. NULL roles and texts are
    rendered empty. A conversation is one text and so is put together in one
    task; only its final messages come there.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(START), role, F.lit(SEPARATOR))
    turn = messages.select(
        "conv_id", "seq", "message", F.concat(head, text, F.lit(END)).alias("turn"),
        F.length(head).alias("start"),
        F.when(F.col("role") == trained_role, F.length(text)).otherwise(0).alias("length"))
    return turn.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "message", "turn", "start", "length")))
        .alias("turns")
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            F.length(t["turn"]).alias("chars"), t["start"].alias("start"),
            t["length"].alias("length"))).alias("loss_mask"))


def _rendered_turns(formatted: Column) -> Column:
    """The rendered turns, without their end marks."""
    parts = F.split(formatted, r"<\|im_end\|>")
    return F.slice(parts, 1, F.size(parts) - 1)


def turns_of(formatted: Column) -> Column:
    """Roles and original texts of a rendered conversation, as array<struct<role, text>>."""
    def turn(t: Column) -> Column:
        parts = F.split(t, r"<\|im_sep\|>")
        return F.struct(unescape(F.substring(parts[0], len(START) + 1, 2**31 - 1)).alias("role"),
                        unescape(parts[1]).alias("text"))

    return F.transform(_rendered_turns(formatted), turn)


def loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, in order and as it was before escaping."""
    return F.array_join(F.zip_with(
        _rendered_turns(formatted), loss_mask,
        lambda t, m: unescape(F.substring(t, m["start"] + 1, m["length"]))), "")
