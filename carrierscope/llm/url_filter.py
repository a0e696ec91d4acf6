"""URL filter: explicit host and path rules, and a character model for the rest.

URLs that a rule decides train two character models, one for accepted and one
for rejected URLs. Each is a variable-order Markov model: the probability of a
character after two others is smoothed with that after one, and this with the
character's own frequency, so that rare contexts count for little. A URL that
no rule decides is judged by the difference of its log-likelihoods per
character, against a threshold set between the labelled URLs of both kinds.

The alphabet is fixed, so a model has a fixed number of entries whatever the
size of the corpus, and can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.llm.text import stored
from carrierscope.sources.tables import read_table

# Verdict, host and path; a rule covers the host's subdomains and longer paths.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Characters of the models; every other one counts as the last.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789/:.-_?=&#%~"
SMOOTHING = 8.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without `://`."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path in one text, and its verdict; null if none does."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in longest]
    name = F.coalesce(*[F.when(f, F.lit(h + p)) for f, (_, h, p) in zip(fits, longest)], F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(f, F.lit(v)) for f, (v, _, _) in zip(fits, longest)], F.lit(None).cast("string"))
    return name, verdict


def grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of each URL: `gram` is the character with the two before it."""
    known = F.regexp_replace(F.lower("url"), r"[^a-z0-9/:.\-_?=&#%]", "~")
    padded = F.concat(F.lit("~~"), known)
    starts = F.sequence(F.lit(1), F.char_length(padded) - 2)
    text = urls.where(F.char_length("url") > 0).select(*keep, padded.alias("padded"), starts.alias("starts"))
    return text.select(*keep, "padded", F.explode("starts").alias("at")).select(
        *keep, F.col("padded").substr(F.col("at"), F.lit(3)).alias("gram")
    )


def character_models(labelled: DataFrame) -> DataFrame:
    """One row per possible gram: the log-probability of its last character, accepted less rejected.

    `labelled` has the columns url and verdict. The table has the cube of the
    alphabet's size as rows, however many URLs there are.
    """
    counts = grams(labelled, "verdict").groupBy("gram").agg(
        *[F.count_if(F.col("verdict") == v).cast("double").alias(v) for v in ("allow", "block")]
    )
    size = len(ALPHABET)

    def letter(k: int) -> Column:
        return F.lit(ALPHABET).substr((F.floor(F.col("id") / size**k) % size + 1).cast("int"), F.lit(1))

    every = labelled.sparkSession.range(size**3).select(F.concat(letter(2), letter(1), letter(0)).alias("gram"))
    table = every.join(F.broadcast(counts), "gram", "left").na.fill(0.0, ["allow", "block"])
    table = table.select(
        "gram",
        F.substring("gram", 1, 2).alias("context"),
        F.substring("gram", 2, 2).alias("pair"),
        F.substring("gram", 2, 1).alias("before"),
        F.substring("gram", 3, 1).alias("last"),
        "allow",
        "block",
    )

    def sums(key: str) -> DataFrame:
        return table.groupBy(key).agg(*[F.sum(v).alias(f"{v}_{key}") for v in ("allow", "block")])

    for key in ("context", "pair", "before", "last"):
        table = table.join(F.broadcast(sums(key)), key)
    table = table.withColumns({f"{v}_all": counts.groupBy().agg(F.sum(v)).scalar() for v in ("allow", "block")})

    def log_probability(v: str) -> Column:
        single = (F.col(f"{v}_last") + 1) / (F.coalesce(f"{v}_all", F.lit(0.0)) + size)
        double = (F.col(f"{v}_pair") + SMOOTHING * single) / (F.col(f"{v}_before") + SMOOTHING)
        return F.log((F.col(v) + SMOOTHING * double) / (F.col(f"{v}_context") + SMOOTHING))

    return table.select("gram", (log_probability("allow") - log_probability("block")).alias("gain"))


def scores(urls: DataFrame, models: DataFrame) -> DataFrame:
    """One row per distinct URL: the mean gain of its characters."""
    return grams(urls.distinct(), "url").join(F.broadcast(models), "gram").groupBy("url").agg(F.avg("gain").alias("score"))


def threshold(labelled: DataFrame, models: DataFrame) -> Column:
    """The score equally many deviations from the means of accepted and rejected URLs.

    0 if there are no URLs of one kind.
    """
    scored = scores(labelled.select("url"), models).join(labelled.distinct(), "url")
    by_kind = {v: F.when(F.col("verdict") == v, F.col("score")) for v in ("allow", "block")}
    means = scored.groupBy().agg(
        *[F.avg(x).alias(f"mean_{v}") for v, x in by_kind.items()],
        *[F.stddev_pop(x).alias(f"sd_{v}") for v, x in by_kind.items()],
    )
    between = (F.col("mean_allow") * (F.col("sd_block") + 1e-9) + F.col("mean_block") * (F.col("sd_allow") + 1e-9)) / (
        F.col("sd_allow") + F.col("sd_block") + 2e-9
    )
    return means.select(F.coalesce(between, F.lit(0.0))).scalar()


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[tuple[str, str, str]] = RULES,
) -> DataFrame:
    """One row per page: id, host, path, rule, score, verdict.

    The longest rule that fits decides; score is then null. Otherwise the
    character models decide. A null or empty URL gives no evidence and is
    allowed, as is every URL if no rule decides any. Repeated rows are judged
    alike. Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": host, "path": path})
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": name, "verdict": verdict})
    labelled = ruled.where("verdict is not null").select("url", "verdict")
    models = stored(character_models(labelled), "url_models")
    judged = scores(ruled.where("verdict is null").select("url"), models)
    judged = judged.withColumn("good", F.col("score") >= threshold(labelled, models))
    return ruled.join(judged, "url", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        "score",
        F.coalesce("verdict", F.when(F.coalesce("good", F.lit(True)), F.lit("allow")).otherwise(F.lit("block"))).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"))
