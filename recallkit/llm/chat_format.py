"""Render conversations as training text that parses back to the same turns.

Grammar of the rendered text::

    conversation = turn*
    turn         = "<s>" "[INST]" role "[/INST]" text "</s>"

The four quoted strings are control strings.  The parser is deterministic: it
cuts the rendered text at every control string, and a turn is five pieces.
Each turn is first rendered as it is and parsed again.  Only where the parser
does not give back the same role and text (they hold a control string, or
something that looks like an escaped one) are they escaped: one backslash goes
after the first character of each control string, and the parser takes one
away.  The finished conversation is parsed once more and compared with its
source; a difference fails the job instead of reaching the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.llm.words import bind

CONTROL = r"</?s>|\[/?INST\]"
# A place for backslashes inside a control string: after "<" or "[".
ESCAPABLE = r"(?<=<)(\\*)(?=/?s>)|(?<=\[)(\\*)(?=/?INST\])"
ESCAPED = r"(?<=<)\\(?=\\*/?s>)|(?<=\[)\\(?=\\*/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in every control string."""
    return F.regexp_replace(text, ESCAPABLE, r"$0\\")


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`; text without escapes stays as it is."""
    return F.regexp_replace(text, ESCAPED, "")


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the grammar above."""
    return F.concat(F.lit("<s>[INST]"), role, F.lit("[/INST]"), text, F.lit("</s>"))


def parse_turns(rendered: Column) -> Column:
    """Array of (role, text) turns that the rendered text holds.

    Null where the number of control strings does not fit the grammar.
    """
    def turns(pieces: Column) -> Column:
        count = F.floor((F.size(pieces) - 1) / 4).cast("int")
        starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
            F.array().cast("array<int>"))
        parsed = F.transform(starts, lambda i: F.struct(
            unescape(F.get(pieces, i * 4 + 2)).alias("role"),
            unescape(F.get(pieces, i * 4 + 3)).alias("text")))
        return F.when(F.size(pieces) % 4 == 1, parsed)

    return bind(F.split(rendered, CONTROL), turns)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` (the training text) and ``loss_spans``: the
    code point ranges (start, length) of ``formatted`` that a model learns to
    write, one per assistant turn, in order.

    Turns are ordered by turn number, then role and text, so repeated numbers
    have a fixed order; repeated rows are turns of their own.  A null role or
    text is empty.  Rows without a conv_id form one conversation.  Other
    columns are ignored.  No rows give no conversations.

    Rendering, parsing and escaping run per row before the shuffle; a
    conversation comes together only because its text is one value.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = F.coalesce(
        parse_turns(render_turn(F.col("role"), F.col("text")))
        == F.array(F.struct("role", "text")), F.lit(False))
    rows = source.withColumn("same", same).select(
        "conv_id", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))).alias("shown_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("shown_text"))
    rows = rows.select(
        "conv_id", "turn", "role", "text", F.char_length("shown_text").cast("long").alias("length"),
        render_turn(F.col("shown_role"), F.col("shown_text")).alias("block"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("end", F.sum(F.char_length("block").cast("long")).over(so_far))
    start = F.col("end") - len("</s>") - F.col("length")
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "end", "role", "text", "block", start.alias("start"), "length"))).alias("turns"))
    joined = grouped.select("conv_id", "turns", F.array_join(
        F.transform("turns", lambda t: t["block"]), "").alias("formatted"))
    identical = parse_turns(F.col("formatted")) == F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    learned = F.transform(
        F.filter("turns", lambda t: t["role"] == LEARNED_ROLE),
        lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return joined.select(
        "conv_id",
        F.when(F.coalesce(identical, F.lit(False)), F.col("formatted")).otherwise(F.raise_error(
            F.lit("a rendered conversation does not parse back to its turns"))).alias("formatted"),
        learned.alias("loss_spans"))


def text_under_mask(formatted: Column, spans: Column) -> Column:
    """The unescaped texts of ``spans`` in ``formatted``, joined in order.

    Cuts four-byte code points, so each span costs its own length only.
    """
    cut = bind(F.encode(formatted, "UTF-32"), lambda points: F.transform(
        spans, lambda s: unescape(F.decode(F.substring(
            points, (s["start"] * 4 + 1).cast("int"), (s["length"] * 4).cast("int")), "UTF-32"))))
    return F.array_join(cut, "")
