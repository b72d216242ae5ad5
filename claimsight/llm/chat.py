"""Chat logs to training text: replay each conversation's events, then render and mask it.

Chat systems log events, not messages: streamed pieces of a reply, edits, and
regenerations that throw away what followed. ``final_messages`` replays the log
of each conversation in sequence order into the messages a reader last saw;
``render`` writes them in a turn template with a loss mask over the assistant's
words. Both are plain DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"

# Control strings and what stands for them inside texts. The backslash comes
# first when escaping and last when reading back, so every text survives.
TEXT_ESCAPES = [("\\", "\\s"), ("###", "\\h"), ("</turn>", "\\e")]
ROLE_ESCAPES = [*TEXT_ESCAPES, (":", "\\c")]


def _escape(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for raw, code in pairs:
        text = F.replace(text, F.lit(raw), F.lit(code))
    return text


def _unescape(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for raw, code in reversed(pairs):
        text = F.replace(text, F.lit(code), F.lit(raw))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the messages left when each log is replayed.

    ``events`` has ``conv_id, turn, seq, kind, role, text``. Kinds ``edit`` and
    ``regenerate`` replace what the turn said so far; ``regenerate`` also drops
    everything said before it in later turns; any other kind (a whole message
    or a streamed piece) adds to the turn. Events delivered twice count once.
    A turn keeps the last role given. Null texts are empty, a null ``seq``
    comes first, a null ``turn`` is a turn of its own before the others.
    """
    replaces = F.col("kind").isin("edit", "regenerate")
    seq = F.coalesce(F.col("seq").cast("long"), F.lit(-(2**63)))
    logged = events.select(
        "conv_id", "turn", "role", seq.alias("seq"), F.coalesce(replaces, F.lit(False)).alias("replaces"),
        F.when(F.col("kind") == "regenerate", seq).alias("restart"), F.coalesce("text", F.lit("")).alias("text"))
    turns = logged.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_set(F.struct("seq", "replaces", "text", "role"))).alias("log"),
        F.max("restart").alias("restart"))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("dropped_to", F.max("restart").over(earlier))
    turns = turns.withColumn("log", F.filter("log", lambda e: F.col("dropped_to").isNull() | (e["seq"] > F.col("dropped_to"))))
    turns = turns.where(F.size("log") > 0).withColumn(
        "start", F.array_max(F.transform(F.filter("log", lambda e: e["replaces"]), lambda e: e["seq"])))
    said = F.filter("log", lambda e: F.col("start").isNull() | (e["seq"] >= F.col("start")))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return turns.select("conv_id", "turn", F.try_element_at(roles, F.lit(-1)).alias("role"),
                        F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, segments``: each conversation as ``(text, loss)`` segments in reading order.

    The segments' texts joined are the training text: per turn
    ``### role: words</turn>`` and a line end, with control strings inside
    roles and words escaped. ``loss`` marks exactly the assistant's words.
    ``messages`` has ``conv_id, turn, role, text``; nulls are empty, and turns
    with equal numbers are ordered by role and text. A conversation is one row
    of the result, so its whole text must fit one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda t: F.array(
        segment(F.concat(F.lit("### "), _escape(t["role"], ROLE_ESCAPES), F.lit(": ")), F.lit(False)),
        segment(_escape(t["text"], TEXT_ESCAPES), t["role"] == "assistant"),
        segment(F.lit(TURN_END), F.lit(False)))
    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))


def training_text(segments: str) -> Column:
    """The whole training text of a ``segments`` column."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learned = F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), "")
    return _unescape(learned, TEXT_ESCAPES)


def parse_turns(text: str) -> Column:
    """The ``(role, text)`` turns that a training text was rendered from."""
    pieces = F.split(text, TURN_END)
    turn = lambda p: F.struct(
        _unescape(F.substring_index(p, ": ", 1).substr(F.lit(5), F.length(p)), ROLE_ESCAPES).alias("role"),
        _unescape(p.substr(F.instr(p, ": ") + 2, F.length(p)), TEXT_ESCAPES).alias("text"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_events(conversations: DataFrame) -> DataFrame:
    """One event per row of a table ``conv_id, turn, role, text`` that has no event log.

    Each row becomes a turn of its own, numbered in the order of ``turn``;
    rows with equal numbers follow role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select("conv_id", place.alias("turn"), place.alias("seq"), F.lit("message").alias("kind"),
                                "role", "text")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digest of every formatted conversation, read back from its training text.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    lets a data team prove that formatting lost nothing and that the loss mask
    holds each assistant text once.
    """
    formatted = render(final_messages(conversation_events(conversations))).select(
        "conv_id", training_text("segments").alias("formatted"), learned_text("segments").alias("learned"))
    read = formatted.select("*", parse_turns("formatted").alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
