"""Quality rules that clean lines first and judge the document by what is left.

Each line is tested by itself: too little prose punctuation, navigation and
boilerplate. Lines that fail are removed, and a document that loses too large a
part of its words is rejected. Two document rules come first: too few words,
and too many words in repeated three-word windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.llm.text import WORD, bind, count_words, text_or_empty
from carrierscope.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
SENTENCE_END = r"""[.!?:;…。！？][)"'”’»\]]*\s*$"""
# Phrases of notices and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|"
    "enable javascript|sign up for our newsletter|click here to"
)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; percentages are of words.

    min_words, max_repeated: the document's least number of words and largest
    part of words in repeated three-word windows.
    max_symbols, max_shouted: most symbols and most double exclamation marks in a line.
    short_line: a line of fewer words must end a sentence.
    notice_words: a boilerplate phrase fails lines of up to so many words; longer ones are prose that mentions it.
    max_lost: the largest part of a document that the line rules may remove.
    """

    min_words: int = 50
    max_repeated: int = 50
    max_symbols: int = 20
    max_shouted: int = 20
    short_line: int = 8
    notice_words: int = 30
    max_lost: int = 50


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text.

    Windows are sorted by hash, so equal ones become neighbours; each repeated
    window then adds the words that the one before it did not cover.
    """

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.sort_array(
            F.transform(
                starts,
                lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
            )
        )

    def repeats(s: Column) -> Column:
        def twice(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(s, at - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                F.get(s, at + 1)["h"] == x["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(s, twice), lambda x: x["i"]))

    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last"))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(
        F.aggregate(
            bind(windows(words), repeats),
            start,
            lambda done, i: F.struct(
                (done["covered"] + F.least(F.lit(3), i - done["last"])).alias("covered"), i.alias("last")
            ),
            lambda done: done["covered"],
        )
    )


def keeps_line(line: Column, rules: Rules) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""

    def passes(n: Column) -> Column:
        punctuated = (n >= rules.short_line) | line.rlike(SENTENCE_END)
        prose = (100 * F.regexp_count(line, F.lit(SYMBOLS)) <= rules.max_symbols * n) & (
            100 * F.regexp_count(line, F.lit("!!")) <= rules.max_shouted * n
        )
        return punctuated & prose & ((n > rules.notice_words) | ~F.lower(line).rlike(BOILERPLATE))

    return bind(F.regexp_count(line, F.lit(WORD)), passes)


def judged(docs: DataFrame, text_col: str, rules: Rules) -> DataFrame:
    """Two columns: `document`, a struct of all that the input has, and `quality` (see `judge`)."""
    text = text_or_empty(text_col)
    lines = F.split(text, "\n")

    def repeated_lines(x: Column) -> Column:
        return bind(F.filter(x, lambda line: line.rlike(WORD)), lambda w: F.size(w) - F.size(F.array_distinct(w)))

    counts = docs.select(
        F.struct(*docs.columns).alias("document"),
        text.alias("text"),
        bind(
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("quality"),
        bind(
            lines,
            lambda x: F.struct(
                repeated_lines(x).cast("long").alias("n_dup_lines"),
                bind(
                    F.array_join(F.filter(x, lambda line: ~line.rlike(WORD) | keeps_line(line, rules)), "\n"),
                    lambda passing: F.struct(count_words(passing).alias("n_words"), passing.alias("text")),
                ).alias("passing"),
            ),
        ).alias("_lines"),
    )
    n, repeated = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (n < rules.min_words) | (100 * repeated > rules.max_repeated * n)
    enough = 100 * (n - F.col("_lines.passing.n_words")) <= rules.max_lost * n
    return counts.select(
        "document",
        F.struct(
            "quality.n_words",
            "quality.word_chars",
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            "_lines.n_dup_lines",
            "quality.n_repeat_words",
            F.col("_lines.passing.n_words").alias("n_line_words"),
            failed.alias("base_failed"),
            (~failed & enough).alias("kept"),
            "_lines.passing.text",
        ).alias("quality"),
    )


def judge(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The documents with one more column, `quality`, a struct of measures and verdict.

    Its fields are n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_line_words (words in lines that pass), base_failed, kept and text (the
    document without the lines that fail; blank lines stay). A null text
    counts as empty; empty texts fail. Rows are judged one by one, so repeated
    rows get the same verdict. A column of the input with that name, in any case, is
    replaced; all others stay.
    """
    others = [c for c in docs.columns if c.lower() != "quality"]
    return judged(docs, text_col, rules).select(*[F.col("document")[c].alias(c) for c in others], "quality")


def drop_failing(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, without their failing lines. All columns stay, whatever their names."""
    good = judged(docs, text_col, rules).where("quality.kept")
    columns = [F.col("quality.text") if c == text_col else F.col("document")[c] for c in docs.columns]
    return good.select(*[x.alias(c) for x, c in zip(columns, docs.columns)])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", "quality.*").drop("text")
