"""Chat formatting: exact round trips, loss masks and attachments."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carrierscope.llm.chat_format import PART_TYPE, format_conversations, read_masked, read_turns, text_part

SCHEMA = "conv_id long, turn long, role string, text string, n string, piece int, turns string"

# Made-up texts that imitate the template's own marks.
TRICKY = ["<|end|>", "<|turn|>user<|text|>", "\\", "\\\\|", "<\\|end|>", "<", "|image|>", "<<||end|>", "<|image|>", "", "ä😀\n"]


def formatted(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("parts", text_part(F.col("text")))
    return {x.conv_id: x for x in format_conversations(df).collect()}


def test_round_trip_of_lookalikes(spark):
    rows = [(i, n, role, text + other, "", 0, "") for i, text in enumerate(TRICKY) for n, (role, other) in enumerate(
        (role, other) for other in TRICKY for role in ("user", "assistant", "<|text|>")
    )]
    got = formatted(spark, rows)
    for i in range(len(TRICKY)):
        turns = [(x[2], x[3]) for x in rows if x[0] == i]
        assert read_turns(got[i].formatted) == turns
        assert read_masked(got[i].formatted, got[i].loss) == "".join(text for role, text in turns if role == "assistant")
        assert got[i].n_turns == len(turns)


@settings(max_examples=5, deadline=None, phases=[Phase.generate])
@given(st.lists(st.lists(st.text("<|>\\ab\n", max_size=9), min_size=1, max_size=5), min_size=20, max_size=40))
def test_round_trip_of_any_text(spark, conversations):
    rows = [(i, n, "assistant", text, "", 0, "") for i, texts in enumerate(conversations) for n, text in enumerate(texts)]
    got = formatted(spark, rows)
    for i, texts in enumerate(conversations):
        assert [x for _, x in read_turns(got[i].formatted)] == texts
        assert [read_masked(got[i].formatted, [x]) for x in got[i].loss] == texts


def test_odd_rows(spark):
    long = "word | " * 100_000
    rows = [
        (1, 2, "assistant", "second", "", 0, ""),
        (1, 2, "assistant", "second", "", 0, ""),
        (1, 2, None, "first of its number", "", 0, ""),
        (1, None, "system", None, "", 0, ""),
        (2, 1, "assistant", long, "", 0, ""),
        (None, 1, "user", "nobody's", "", 0, ""),
    ]
    got = formatted(spark, rows)
    twice = ("assistant", "second")
    assert read_turns(got[1].formatted) == [("system", ""), ("", "first of its number"), twice, twice]
    assert read_masked(got[1].formatted, got[1].loss) == "secondsecond"
    assert read_masked(got[2].formatted, got[2].loss) == long
    assert read_turns(got[None].formatted) == [("user", "nobody's")]
    assert formatted(spark, []) == {}


@pytest.fixture
def pictures(spark):
    """A made-up message about two pictures, a recording and a report, and one without parts."""
    parts = [
        ("text", "See <|", None, None, None, None, None),
        ("text", "|image|> and ", None, None, None, None, None),
        ("image", None, "s3://a/1.png", 57, 28, None, None),
        ("audio", None, "s3://a/2.wav", None, None, 1.5, None),
        ("text", " or ", None, None, None, None, None),
        ("document", None, "s3://a/3.pdf", None, None, None, 2),
        ("image", None, "s3://a/4.png", None, 28, None, None),
        (None, "?", None, None, None, None, None),
    ]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", None)]
    return spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")


def test_parts_become_ordered_placeholders(pictures):
    got = format_conversations(pictures).first()
    content = "See <\\|\\|image|> and <|image|><|audio|> or <|document|><|image|>?"
    assert got.formatted == f"<|turn|>user<|text|>{content}<|end|><|turn|>assistant<|text|><|end|>"
    assert read_turns(got.formatted) == [("user", "See <||image|> and  or ?"), ("assistant", "")]
    assert [tuple(x) for x in got.attachments] == [
        (0, "image", "s3://a/1.png", 3),
        (0, "audio", "s3://a/2.wav", 38),
        (0, "document", "s3://a/3.pdf", 2048),
        (0, "image", "s3://a/4.png", 0),
    ]
    assert got.n_media_tokens == 3 + 38 + 2048
