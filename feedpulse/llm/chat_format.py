"""Training examples from conversations whose turns hold text, images, audio and documents.

A turn is a list of typed parts. ``flatten_parts`` visits them in order: text is escaped,
anything else leaves a placeholder in its place, a reference to the attachment and the
number of tokens that the model puts there. ``format_turns`` then lays each conversation
out as segments, marked by whether a model learns from them, and ``read_turns`` reads the
turns back from the joined segments.

The layout of a turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. A text that holds
``<|`` itself gets a backslash in between, and one more where it has some already, so no
text can be taken for a mark and every text is restored exactly. Only the content of the
assistant's turns is learned.

Null roles and texts are empty, null parts and turns without parts add nothing. Turns
follow their number, null first; equal numbers are ordered by role and content, and
repeated rows are turns of their own. A conversation is one example and therefore one row.
Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

PART = "kind string, text string, uri string, width int, height int, seconds double, pages int"

#: Tokens that stand for an attachment, as SQL over the fields of a part: an image's squares
#: of 28 pixels, 25 for each second of audio, 256 for each page of a document.
TOKENS = {
    "image": "ceil(part.width / 28) * ceil(part.height / 28)",
    "audio": "ceil(part.seconds * 25)",
    "document": "part.pages * 256",
}


def escape(text: Column) -> Column:
    """``text`` without ``<|``: each gets one more backslash between its two signs than it had."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_part(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (f.split() for f in PART.split(", ")[2:])]
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), *nothing))


def flatten_parts(turns: DataFrame, tokens: dict[str, str] = TOKENS) -> DataFrame:
    """``turns`` with ``content``, ``attachments`` and ``expanded_tokens`` in place of ``parts``.

    A kind in ``tokens`` becomes the placeholder ``<|kind|>``; every other part is text.
    A text that follows another part starts with ``<|text|>``. ``attachments`` lists kind,
    uri and tokens in the order of the placeholders; unknown sizes count no tokens.
    """
    def visit(part: Column, at: Column) -> Column:
        text = F.concat(F.when(at > 0, "<|text|>").otherwise(""), escape(F.coalesce(part["text"], F.lit(""))))
        return F.when(part["kind"].isin(*tokens), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(text)

    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<struct<{PART}>>")), lambda part: part.isNotNull())
    size = " ".join(f"when '{kind}' then {count}" for kind, count in tokens.items())
    kinds = ", ".join(f"'{kind}'" for kind in tokens)
    attachments = F.expr(f"""transform(filter(parts, part -> part.kind in ({kinds})), part -> struct(
        part.kind as kind, part.uri as uri, cast(coalesce(case part.kind {size} end, 0) as long) as tokens))""")
    return (turns.withColumn("parts", parts)
                 .withColumn("content", F.array_join(F.transform("parts", visit), ""))
                 .withColumn("attachments", attachments)
                 .withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))
                 .drop("parts"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, segments (text and whether it is learned), attachments and expanded_tokens.

    ``turns`` has conv_id, turn, role and parts.
    """
    flat = flatten_parts(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attachments", "expanded_tokens")))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def lay_out(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(ROLE_END))
        return F.array(segment(head, F.lit(False)), segment(turn["content"], turn["role"] == "assistant"), segment(F.lit(END), F.lit(False)))

    return flat.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", lay_out)).alias("segments"),
        F.flatten("turns.attachments").alias("attachments"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, turn: n + turn["expanded_tokens"]).alias("expanded_tokens"))


def formatted(segments: str = "segments") -> Column:
    """The whole example as one string."""
    return F.array_join(F.col(segments)["text"], "")


def read_turns(text: Column) -> Column:
    """The (role, text) of every turn in a formatted example."""
    def read(turn: Column) -> Column:
        head = F.substring_index(turn, ROLE_END, 1)
        body = turn.substr(F.length(head) + len(ROLE_END) + 1, F.length(turn) - F.length(head) - len(ROLE_END) - len(END))
        return F.struct(unescape(head).alias("role"), unescape(body).alias("text"))

    marks = F.split(text, START.replace("|", r"\|"))
    return F.transform(F.slice(marks, 2, F.greatest(F.size(marks), F.lit(1))), read)


def learned_text(segments: str = "segments") -> Column:
    """All text that a model learns from, restored."""
    learned = F.filter(F.col(segments), lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")
