"""Secret scan over an inverted index of trigrams.

Every rule is a regular expression. From its syntax follows a Boolean query: the
trigrams that any matching text must hold. Texts are scanned in segments; for a
segment, the postings of the rules' trigrams tell which texts hold each, and
intersecting and uniting them leaves the candidates, on which the expression
itself runs. Rules without a mandatory trigram scan every text. An index lives
as long as its segment, so memory is bounded and nothing is shuffled.

Trigrams are compared in lower case. That can only add candidates, never lose one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.sources.tables import read_table

SEGMENT = 1000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression and the least length of one of its groups (0: the match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    # It starts where a token can, so that a long run of its characters is read once.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)


def literal_runs(items) -> list[frozenset[str] | str]:
    """What a parsed expression demands, in order: literal texts and, for alternatives, sets of them.

    An empty text marks a place where anything may stand.
    """
    out: list = []
    for op, value in items:
        if op is sre.LITERAL:
            if out and isinstance(out[-1], str) and out[-1]:
                out[-1] += chr(value)
            else:
                out.append(chr(value))
        elif op is sre.SUBPATTERN:
            out += ["", *literal_runs(value[-1]), ""]
        elif op is sre.BRANCH:
            out += ["", frozenset(trigram_query(x) for x in value[1]), ""]
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
            out += ["", *literal_runs(value[2]), ""]
        else:
            out.append("")
    return out


def trigram_query(items) -> frozenset:
    """A conjunction: trigrams, and sets of conjunctions of which one must hold. Empty: no demand."""
    found: set = set()
    for run in literal_runs(items):
        if isinstance(run, str):
            found.update(run[i : i + 3].lower() for i in range(len(run) - 2))
        elif all(run):
            found.add(run)
    return frozenset(found)


def rule_query(rule: Rule) -> frozenset:
    return trigram_query(sre_parser.parse(rule.pattern, re.ASCII))


def query_trigrams(query: frozenset) -> set[str]:
    return {g for x in query for g in ([x] if isinstance(x, str) else set().union(*map(query_trigrams, x)))}


def postings(texts: pa.Array, trigrams: set[str]) -> dict[str, np.ndarray]:
    """For each trigram the sorted places of the texts that hold it."""
    lower = pc.ascii_lower(texts)
    return {g: np.flatnonzero(pc.match_substring(lower, g).to_numpy(zero_copy_only=False)) for g in trigrams}


def candidates(query: frozenset, index: dict[str, np.ndarray], everything: np.ndarray) -> np.ndarray:
    """The places of the texts that satisfy the query; all of them for an empty one."""
    found = everything
    for part in query:
        if isinstance(part, str):
            hits = index[part]
        else:
            hits = np.unique(np.concatenate([candidates(x, index, everything) for x in part]))
        found = np.intersect1d(found, hits, assume_unique=True)
    return found


def spans(rule: Rule, pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches, less those that are too short."""
    return [m.span() for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = BASE_RULES + MORE_RULES,
) -> DataFrame:
    """One row per document: id and `found`, an array of (kind, start, finish).

    Positions are code points, the end exclusive. Spans come by start, then in
    the order of the rules. A null or empty text has none. Rows are scanned one
    by one, so repeated rows get equal results. Other columns are ignored.
    """
    rules = tuple(rules)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = source.select("id", F.lit(None).cast("array<struct<kind:string,start:int,finish:int>>").alias("found"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [rule_query(r) for r in rules]
        patterns = [r.compiled() for r in rules]
        wanted = set().union(*map(query_trigrams, queries))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("finish", pa.int32())]))
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT):
                segment = batch.slice(at, SEGMENT)
                texts = segment.column(1)
                index = postings(texts, wanted)
                everything = np.arange(len(texts))
                found: list[list] = [[] for _ in everything]
                for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                    for i in candidates(query, index, everything):
                        found[i] += [(a, order, b) for a, b in spans(rule, pattern, texts[i].as_py())]
                rows = [[{"kind": rules[k].kind, "start": a, "finish": b} for a, k, b in sorted(x)] for x in found]
                yield pa.RecordBatch.from_arrays([segment.column(0), pa.array(rows, kind)], ["id", "found"])

    return source.mapInArrow(scan, schema.schema).withColumnRenamed("id", id_col)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its secrets by base kind, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = [r.kind for r in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["finish"])), ",")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(written(F.filter("found", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
