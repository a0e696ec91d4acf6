"""The prefix trie against one that lists every start of every conversation."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carrierscope.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def expected(conversations: dict[int, list[tuple[str, str]]]):
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for start, members in nodes.items():
        below = {x: m for x, m in nodes.items() if x[: len(start)] == start}
        children = [x for x in below if len(x) == len(start) + 1]
        leaves = [x for x in below if not any(len(y) > len(x) and y[: len(x)] == x for y in below)]
        saved = sum((len(m) - 1) * len(x[-1][1]) for x, m in below.items() if x)
        ends = ",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(start))))
        parent = min(nodes[start[:-1]]) if start else -1
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(members), len(start), parent, len(members), len(children), len(leaves), saved, digest))
    return sorted(out)


def rows_of(conversations):
    return [(c, i, *turn, "p", 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]


def found(df):
    assert df.columns == trie._RESULT
    return sorted(map(tuple, df.fillna(-1, ["parent_conv_id"]).collect()))


def random_conversations(count, seed):
    """Short made-up chats from few different turns, so that many start alike."""
    rng = random.Random(seed)
    turns = [("user", "a" * 3), ("user", "ä"), ("assistant", "b" * 5), ("", "")]
    some = {i: [rng.choice(turns) for _ in range(rng.randrange(1, 7))] for i in range(count)}
    return some | {1000 + i: some[3] for i in range(count // 2)}  # a third of all are copies of one


@pytest.mark.parametrize("parts", [1, 2, 7, 40])
def test_equals_list_of_all_starts(spark, parts):
    conversations = random_conversations(90, parts)
    paths = trie.turn_paths(spark.createDataFrame(rows_of(conversations), SCHEMA))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert found(trie.prefix_trie(paths)) == expected(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_member_lists_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE", 3)
    monkeypatch.setattr(trie, "BATCH", 5)
    conversations = random_conversations(30, 5)
    assert found(trie.conversation_trie(spark.createDataFrame(rows_of(conversations), SCHEMA))) == expected(conversations)


def test_conversations_without_turns(spark):
    """A path may be empty: such a conversation ends at the root."""
    df = spark.createDataFrame([(4, bytearray(), []), (2, bytearray(b"x" * 16), [7])], "conv_id long, path binary, sizes array<int>")
    assert found(trie.prefix_trie(df)) == expected({4: [], 2: [("user", "seventy")]})


def test_odd_rows(spark):
    """Nulls count as empty, a null turn comes first, equal turns are ordered by role and text, repeated rows stay."""
    rows = [
        (1, 5, "user", "x" * 100_000, "p", 1),
        (1, None, None, None, "p", 1),
        (2, 0, "", "", "p", 1),
        (2, 3, "user", "b", "p", 1),
        (2, 3, "user", "a", "p", 1),
        (3, 0, "", "", "p", 1),
        (3, 0, "", "", "p", 1),
        (None, 0, "user", "nobody's", "p", 1),
    ]
    blank = ("", "")
    conversations = {1: [blank, ("user", "x" * 100_000)], 2: [blank, ("user", "a"), ("user", "b")], 3: [blank, blank]}
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(trie.conversation_trie(df)) == expected(conversations)
    assert trie.conversation_trie(df.where("conv_id < 0")).collect() == []


def test_one_long_conversation(spark):
    """Thousands of turns, half of which another conversation shares."""
    turns = [("user", str(i)) for i in range(3000)]
    df = spark.createDataFrame(rows_of({1: turns, 2: turns[:1500]}), SCHEMA)
    got = trie.conversation_trie(df)
    assert got.count() == 3001
    assert got.where("n_convs = 2").count() == 1501
    assert got.where("depth = 0").first().saved_tokens == sum(len(str(i)) for i in range(1500))
    assert got.where(F.col("ends_sha256") != trie.NO_ENDS).count() == 2
