"""Formatting conversations with typed content parts as one training string each.

A turn's content is a list of parts: text, image, audio or document. A visitor
renders each part by its kind: text with its control strings escaped, an
attachment as a placeholder. Attachments are recorded in order with the number
of tokens that their placeholder expands to. Turns are marked as

    <|im_start|>ROLE<|im_sep|>CONTENT<|im_end|>

Escaping is reversible: a backslash goes behind the first character of every
control string, also of one that already has backslashes there, and reading
back takes one away. Parts are joined by line breaks, so that no control string
can arise across two parts.

Defined results for odd input: a null or empty list of parts, a null text and a
null role count as empty; turns are ordered by turn (null first), then role,
then content, so repeated turn numbers keep all their rows; a null conv_id is a
conversation of its own; an empty table gives an empty result; other columns
are ignored. One conversation is one string, so it must fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Placeholders by kind of part.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

# Behind a "<" or "[", each of these forms a control string: the markers above
# and those of other common chat templates.
_TAILS = (r"\|im_start\|>", r"\|im_sep\|>", r"\|im_end\|>", r"\|image\|>", r"\|audio\|>", r"\|document\|>",
          r"\|endoftext\|>", r"/?s>", r"/?INST\]", r"</?SYS>>")
_TAIL = "(" + "|".join(_TAILS) + ")"

PARTS = ("array<struct<kind: string, text: string, uri: string, width: int, height: int, "
         "seconds: double, pages: int>>")

# Tokens that an attachment expands to.
IMAGE_PATCH = 28        # pixels per side of the patch behind one token
AUDIO_TOKENS = 25       # per second
DOCUMENT_TOKENS = 1024  # per page


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, r"$1$2$3")


def text_part(text: Column) -> Column:
    """Content of a turn that is one text."""
    return F.array(F.named_struct(
        F.lit("kind"), F.lit("text"), F.lit("text"), text, F.lit("uri"), F.lit(None).cast("string"),
        F.lit("width"), F.lit(None).cast("int"), F.lit("height"), F.lit(None).cast("int"),
        F.lit("seconds"), F.lit(None).cast("double"), F.lit("pages"), F.lit(None).cast("int")))


def _by_kind(part: Column, image: Column, audio: Column, document: Column, other: Column) -> Column:
    return (F.when(part["kind"] == "image", image).when(part["kind"] == "audio", audio)
            .when(part["kind"] == "document", document).otherwise(other))


def render_part(part: Column) -> Column:
    return _by_kind(part, *(F.lit(p) for p in PLACEHOLDERS.values()),
                    other=escape(F.coalesce(part["text"], F.lit(""))))


def part_tokens(part: Column) -> Column:
    """Tokens of an attachment; at least one, also when its size is unknown."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    tokens = _by_kind(part, patches, F.ceil(part["seconds"] * AUDIO_TOKENS),
                      part["pages"].cast("long") * DOCUMENT_TOKENS, F.lit(0).cast("long"))
    return F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and parts.

    Returns conv_id, formatted, loss_spans (start from 0 and length, in code
    points, of every assistant content) and attachments (kind, uri, tokens, in
    the order of their placeholders).
    """
    parts = F.coalesce("parts", F.from_json(F.lit("[]"), PARTS))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, render_part), "\n").alias("content"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*PLACEHOLDERS)), lambda p: F.struct(
            p["kind"].alias("kind"), p["uri"].alias("uri"), part_tokens(p).alias("tokens"))).alias("attached"),
    ).withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR)))
    rows = rows.withColumn("piece", F.concat("head", "content", F.lit(END)))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "content")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    ordered = F.array_sort(F.collect_list(F.struct(
        "at", "piece", (F.col("role") == "assistant").alias("learn"),
        (F.col("at") + F.length("head")).alias("start"), F.length("content").cast("long").alias("length"),
        "attached")))
    return rows.groupBy("conv_id").agg(ordered.alias("t")).select(
        "conv_id",
        F.array_join(F.col("t.piece"), "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["learn"]), lambda t: F.struct(
            t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.col("t.attached")).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string: array of (role, text), unescaped."""
    pieces = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        unescape(F.substring_index(piece, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, SEPARATOR, -1), END, 1)).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations (conv_id, turn, role, text) and describe them as read back.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.
    """
    formatted = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars")
