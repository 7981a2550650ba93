"""Training text from chat event logs.

A chat service logs what happens: messages start, their text streams in as
deltas, people edit what they wrote, and answers are generated anew. Conversations
are rebuilt from that log and rendered with a template that marks the turns.

Events have ``conv_id``, ``seq`` (order within the conversation), ``message`` (its
number in the conversation), ``kind``, ``role`` and ``text``:

- ``start`` opens a message of ``role``;
- ``delta`` adds ``text`` to it;
- ``edit`` replaces its text by ``text``, and ``regenerate`` empties it; both drop
  all later messages, which answered the old text.

Template: ``[INST] text [/INST]`` for users, ``<s>text</s>`` for assistants, and
``[ROLE]role[TEXT]text[/ROLE]`` for all others. Such marks inside a text get a
backslash after their first character (one more if they have some), which reading
takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARK = r"(/?(?:s>|INST\]|ROLE\]|TEXT\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The messages that a log leaves: ``conv_id``, ``message``, ``role``, ``text``.

    Events of one message with the same content and ``seq`` are deliveries of one
    event. Null texts and roles are empty; events without ``seq`` or ``message``
    or of other kinds are ignored, as are messages that were never started. A
    null ``conv_id`` is a conversation of its own.
    """
    known = (events.where("seq is not null and message is not null")
             .where(F.col("kind").isin("start", "delta", "edit", "regenerate"))
             .select("conv_id", "message", F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                                                    F.coalesce("text", F.lit("")).alias("text")).alias("event")))
    seq_of = lambda kinds: F.max(F.when(F.col("event.kind").isin(*kinds), F.col("event.seq")))
    messages = known.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set("event")).alias("log"), seq_of(["start"]).alias("started"),
        seq_of(["edit", "regenerate"]).alias("changed"))
    since = F.greatest("started", "changed")
    text = F.array_join(F.transform(F.filter("log", lambda e: e.seq >= since), lambda e: e.text), "")
    role = F.element_at(F.filter("log", lambda e: (e.seq == F.col("started")) & (e.kind == "start")), -1).role
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (messages.where("started is not null").select("conv_id", "message", role.alias("role"), text.alias("text"), "started",
                                                         F.max("changed").over(earlier).alias("dropped"))
            .where("dropped is null or started > dropped").drop("started", "dropped"))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    A loss span is the ``start`` and ``end`` (exclusive), in code points of
    ``formatted``, of an assistant's text; training counts the loss there only.
    """
    text, role = escape(F.col("text")), F.col("role")
    before = (F.when(role == "user", "[INST] ").when(role == "assistant", "<s>")
              .otherwise(F.concat(F.lit("[ROLE]"), escape(role), F.lit("[TEXT]"))))
    after = F.when(role == "user", " [/INST]").when(role == "assistant", "</s>").otherwise("[/ROLE]")
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    parts = (messages.select("conv_id", "message", "role", before.alias("before"), text.alias("text"), after.alias("after"))
             .withColumn("part", F.concat("before", "text", "after"))
             .withColumn("start", F.coalesce(F.sum(F.length("part")).over(earlier), F.lit(0)) + F.length("before"))
             .select("conv_id", F.struct("message", "part", "role", "start",
                                         (F.col("start") + F.length("text")).alias("end")).alias("turn")))
    turns = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t.role == "assistant"),
                        lambda t: F.struct(t.start.alias("start"), t.end.alias("end")))
    return turns.select("conv_id", F.array_join("turns.part", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered text as an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        cut = lambda before, after: F.substring(part, F.lit(before + 1), F.length(part) - before - after)
        inside = lambda before, after: unescape(cut(before, after))
        other = F.transform(F.split(cut(6, 7), r"\[TEXT\]", 2), unescape)
        return (F.when(part.startswith("[INST]"), F.struct(F.lit("user").alias("role"), inside(7, 8).alias("text")))
                .when(part.startswith("<s>"), F.struct(F.lit("assistant").alias("role"), inside(3, 4).alias("text")))
                .otherwise(F.struct(other[0].alias("role"), other[1].alias("text"))))
    return F.transform(F.split(formatted, r"(?=\[INST\]|<s>|\[ROLE\])"), turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")


def format_chats(events: DataFrame) -> DataFrame:
    """Rebuild every conversation of an event log and render it. An empty log gives no rows."""
    return render(fold_events(events))


def chat_digest(chats: DataFrame) -> DataFrame:
    """Checksums of rendered conversations, read back from the training text."""
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return (chats.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
