r"""Chat templates: conversations of typed content parts as one training text each.

A message is a list of parts: text, image, audio or document. Each kind has a visitor
that says what the part writes into the text and how many tokens it expands to later.
Parts other than text leave a placeholder, and the attachment list keeps, in the same
order, what each stands for.

The template writes a turn as `<|turn|>ROLE<|text|>CONTENT<|end|>`. Inside roles and
texts, a backslash becomes `\\`, and a bar after `<` or at the start of a part becomes
`\|`. So no text can hold a control string, and `read_turns` gets back what went in.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

# Tokens that a part expands to: one for each square patch of an image, and so many per second or page.
PATCH = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.when(text.contains("|") | text.contains("\\"), F.regexp_replace(doubled, r"(^|<)\|", r"$1\\|")).otherwise(text)


def _whole(count: Column) -> Column:
    """A number of tokens: null and negative sizes count as none."""
    return F.greatest(F.coalesce(F.ceil(count), F.lit(0)), F.lit(0)).cast("long")


# For every kind of part: what it writes, and its tokens beyond the text itself.
VISITORS: dict[str, tuple[Callable[[Column], Column], Callable[[Column], Column]]] = {
    "text": (lambda p: escaped(F.coalesce(p["text"], F.lit(""))), lambda p: F.lit(0).cast("long")),
    "image": (lambda p: F.lit("<|image|>"), lambda p: _whole(p["width"] / PATCH) * _whole(p["height"] / PATCH)),
    "audio": (lambda p: F.lit("<|audio|>"), lambda p: _whole(p["seconds"] * TOKENS_PER_SECOND)),
    "document": (lambda p: F.lit("<|document|>"), lambda p: _whole(p["pages"] * TOKENS_PER_PAGE)),
}
PLACEHOLDERS = [f"<|{kind}|>" for kind in VISITORS if kind != "text"]


def visit(part: Column, what: int) -> Column:
    """The visitors' answer for a part; a part of another or no type is read as text."""
    answer = VISITORS["text"][what](part)
    for kind, visitor in VISITORS.items():
        if kind != "text":
            answer = F.when(part["type"] == kind, visitor[what](part)).otherwise(answer)
    return answer


def text_part(text: Column) -> Column:
    """A plain text as the only part of a message."""
    names = [x.split(":")[0] for x in PART_TYPE.removeprefix("struct<").removesuffix(">").split(",")]
    values = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*[values.get(x, F.lit(None)).alias(x) for x in names]).cast(PART_TYPE))


def format_conversations(
    messages: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its formatted text, loss mask and attachments.

    - conv_id and n_turns.
    - formatted: all turns in order, each as the template writes it.
    - loss: (start, end) of every stretch of `formatted` to learn from, in code points, end excluded.
      These are the contents of the trained role's turns, without the template's marks.
    - attachments: (turn, type, uri, n_tokens) of every placeholder, in the order of the text.
    - n_media_tokens: what all placeholders expand to.

    `parts_col` holds arrays of PART_TYPE. A null role, text or list of parts counts
    as empty. Turns are ordered by number, null first, and equal numbers by role and
    content; repeated rows are turns of their own. Rows with a null conversation form
    one conversation. Other columns are ignored. A conversation must fit in memory.
    """
    part = F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART_TYPE}>"))
    kept = F.filter(part, lambda p: p["type"].isin(*[x for x in VISITORS if x != "text"]))
    rows = messages.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.array_join(F.transform(part, lambda p: visit(p, 0)), "").alias("content"),
        F.transform(kept, lambda p: F.struct(p["type"], p["uri"], visit(p, 1).alias("n_tokens"))).alias("media"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    rows = rows.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("n"),
        F.concat(head, "content", F.lit(END)).alias("piece"),
        F.char_length(head).alias("before"),
        F.char_length("content").alias("size"),
        (F.col("role") == trained_role).alias("trained"),
        "media",
    )
    # A running sum finds each turn's place in the whole text without building it.
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.char_length("piece").cast("long")).over(so_far) - len(END) - F.col("size")
    turn = F.struct("n", "piece", "trained", "media", start.alias("start"), (start + F.col("size")).alias("end"))
    turns = rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    attachments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(
                t["media"], lambda m: F.struct(t["n"].alias("turn"), m["type"].alias("type"), m["uri"].alias("uri"), m["n_tokens"].alias("n_tokens"))
            ),
        )
    )
    trained = F.filter("turns", lambda t: t["trained"])
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(trained, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss"),
        attachments.alias("attachments"),
    ).withColumn("n_media_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"]))


def unescaped(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text) if "\\" in text else text


def read_content(content: str) -> str:
    """The text of a formatted content, without its placeholders."""
    pieces = re.split("|".join(map(re.escape, PLACEHOLDERS)), content)
    return "".join(map(unescaped, pieces))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, _, content = turn.removesuffix(END).partition(TEXT)
        turns.append((unescaped(role), read_content(content)))
    return turns


def read_masked(formatted: str, loss: list[tuple[int, int]]) -> str:
    """All text under the loss mask, in order, as it was before formatting."""
    return "".join(read_content(formatted[start:end]) for start, end in loss)
