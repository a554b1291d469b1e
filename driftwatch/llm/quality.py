"""Quality rules that clean a document line by line before judging it as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import fence

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Phrases that only stand in page furniture, in lower case.
BOILERPLATE = (
    "accept all cookies", "we use cookies", "cookie policy", "privacy policy", "terms of service", "terms of use",
    "enable javascript", "click here", "subscribe to our newsletter", "sign up for our", "skip to content",
    "back to top", "share on facebook", "share on twitter", "log in to your account",
)


def _count(text: Column, characters: str) -> Column:
    """Number of characters of the class ``characters`` in a text."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _line_fails(line: Column, max_symbols: float, min_menu: int, menu_share: float, max_shouts: float, furniture_share: float) -> Column:
    """True for a line that reads as furniture or noise rather than prose."""
    size = F.length(line)
    symbols = _count(line, r"#*$%&|<>{}=~^\\") > max_symbols * size
    # The dot in Catalan "col·lecció" is spelling. It is looked for only where a line has enough separators.
    separators = _count(F.regexp_replace(line, "(?<=l)·(?=l)|(?<=L)·(?=L)", ""), "|»›•·")
    menu = (_count(line, "|»›•·") >= min_menu) & (separators >= F.greatest(F.lit(min_menu), menu_share * size))
    # A run of end marks counts as one shout.
    shouts = (F.size(F.split(line, r"[!?]{2,}")) - 1) * 100 > max_shouts * size
    # A sentence may mention a privacy policy; page furniture consists of such phrases to a good part.
    phrases, low = "|".join(BOILERPLATE), F.lower(line)
    furniture = F.when(low.rlike(phrases), F.length(F.regexp_replace(low, phrases, "")) <= (1 - furniture_share) * size).otherwise(False)
    return symbols | menu | shouts | furniture


def judge_lines(docs: DataFrame, text_col: str = "text", *, min_words: int = 10, max_repeated: float = 0.2,
                max_lost: float = 0.3, max_symbols: float = 0.1, min_menu: int = 3, menu_share: float = 0.02,
                max_shouts: float = 3.0, furniture_share: float = 0.25, window: int = 5) -> DataFrame:
    """Drop failing lines from each document, then reject documents that lost too much text.

    A line fails when symbols exceed ``max_symbols`` of its characters, when it has ``min_menu`` menu
    separators and they make up ``menu_share`` of its characters, when it has more than
    ``max_shouts`` repeated end marks (``!!``) per 100 characters, or when boilerplate phrases
    make up ``furniture_share`` of its characters. A document is rejected when the failing lines held more than ``max_lost`` of
    its characters, when it has fewer than ``min_words`` words, or when more than ``max_repeated`` of
    its words stand in ``window``-word runs found at least twice in it.

    Built-in functions only, row by row: nothing is shuffled, and a document's cost grows as n log n.

    Returns one row per input row: ``doc`` (the input row), ``clean_text``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_lines_removed``, ``lost``, ``base_failed``,
    ``kept``. A null or empty text has no words and is rejected. Very long texts are judged whole; repeated rows are
    judged alike, each for itself.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    first = fence(docs.select(F.struct("*").alias("doc"), text.alias("text"),
                              F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
                              F.split(text, "\n", -1).alias("lines")))
    n = F.size("words")
    at = lambda i: F.get(F.col("words"), i)
    grams = F.when(n >= window, F.transform(
        F.sequence(F.lit(0), n - window), lambda i: F.xxhash64(*[at(i + k) for k in range(window)])))
    told = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    fails = F.transform("lines", lambda x: _line_fails(x, max_symbols, min_menu, menu_share, max_shouts, furniture_share))
    second = fence(first.select(
        "doc", "lines", n.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        told.alias("told"), fails.alias("fails"),
        F.coalesce(grams, F.array().cast("array<bigint>")).alias("grams")))
    has_twins = F.size(F.array_distinct("grams")) < F.size("grams")
    order = F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    third = fence(second.select(
        "doc", "lines", "fails", "n_words", "word_chars", "n_symbols",
        (F.size("told") - F.size(F.array_distinct("told"))).cast("long").alias("n_dup_lines"),
        F.when(has_twins, order).alias("order")))
    same = lambda i, x: F.coalesce(F.get("order", i)["g"] == x["g"], F.lit(False))
    marked = F.transform("order", lambda x, i: F.when(same(i - 1, x) | same(i + 1, x), x["i"]))
    twins = fence(third.select("*", F.sort_array(F.filter(marked, lambda i: i.isNotNull())).alias("twins")).drop("order"))
    covered = F.aggregate(
        F.transform("twins", lambda p, i: F.least(F.coalesce(F.get("twins", i + 1) - p, F.lit(window)), F.lit(window))),
        F.lit(0), lambda a, b: a + b)
    kept_lines = F.filter("lines", lambda x, i: ~F.get("fails", i))
    size = lambda lines: F.length(F.array_join(lines, ""))
    judged = fence(twins.select(
        "doc", F.array_join(kept_lines, "\n").alias("clean_text"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("fails", lambda x: x)).cast("long").alias("n_lines_removed"),
        (1 - size(kept_lines) / F.greatest(size(F.col("lines")), F.lit(1))).alias("lost")))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 100 * max_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & (F.col("lost") <= max_lost))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of ``documents``: text statistics and the verdict of the line rules."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge_lines(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines_removed", "lost")
