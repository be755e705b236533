"""Spellings of one word: misspelt and rare forms are traced to the common form next to them.

The index is one of permuted terms. A word is closed by a terminator and turned round so that any place
in it comes last. Two words that differ in one replaced character then share a rotation but for its last
character, and a word with one character more has the whole rotation of the other as its beginning. All
rotations are sorted, and each run with the same beginning is read once: it holds at most one word for
each letter of the alphabet and the word that lacks the letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm.saved import saved

MIN_CHARS = 7
MIN_COUNT = 2
FORM_FACTOR = 10
TERMINATOR = "\u0000"

UPPER_AZ, LOWER_AZ = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: letters of western European languages; upper-case ones beyond A-Z keep their case
LETTERS = "A-Za-zÀ-ÿ"


def lower_az(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.when(text.rlike("[^\u0000-\u007F]"), F.translate(text, UPPER_AZ, LOWER_AZ)).otherwise(F.lower(text))


def letter_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, word) for every longest run of letters in the texts that has ``min_chars`` letters or more."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_az(F.col("word")))


def near_words(words: DataFrame) -> DataFrame:
    """For distinct words with their counts (word, n), the words one edit away from each.

    An edit inserts, deletes or replaces one character. Returns word, n, n_near (how many words are near)
    and near (struct of the near word with the largest n, the smallest of these on a tie; else NULL).
    """
    size = F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(1), 2 * size + 1)).alias("turn"))
    # turns up to the word's size leave out the character at that place; the others are whole rotations
    short = F.col("turn") <= size
    head = F.when(short, F.col("turn") - 1).otherwise(F.col("turn") - size - 1)
    tail = F.col("word").substr(F.when(short, F.col("turn") + 1).otherwise(F.col("turn") - size), size)
    letter = lambda place: F.col("word").substr(place, F.lit(1))
    # only what the beginning of the rotation doesn't tell is sent along; the word is put together again there
    turned = turned.select(
        F.concat(tail, F.lit(TERMINATOR), F.col("word").substr(F.lit(1), head)).alias("start"),
        F.when(short, letter(F.col("turn"))).otherwise("").alias("letter"), "n",
    ).repartition("start")
    before, after = F.substring_index("start", TERMINATOR, -1), F.substring_index("start", TERMINATOR, 1)
    short = F.col("letter") != ""
    # of a letter that stands twice or more in a row, leaving out either gives the same word: the first one counts
    counts = short & ((before == "") | (F.right(before, F.lit(1)) != F.col("letter")))
    turned = turned.select("start", F.concat(before, "letter", after).alias("word"), "n", short.alias("short"), counts.alias("counts"), (short & (before == "")).alias("once"))
    place = F.struct((-F.col("n")).alias("minus_n"), F.col("word").alias("word"))
    run = Window.partitionBy("start").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    read = turned.select(
        "word", "n", "once", "short", "counts", F.sum(F.col("short").cast("long")).over(run).alias("siblings"),
        F.sum(F.col("counts").cast("long")).over(run).alias("longer"), F.count("*").over(run).alias("all"),
        F.first(place).over(run).alias("best"), F.nth_value(place, 2).over(run).alias("second"),
    )
    shorter = F.when(F.col("counts"), F.col("all") - F.col("siblings")).otherwise(0)
    found = F.when(F.col("short"), F.col("siblings") - 1 + shorter).otherwise(F.col("longer"))
    other = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    return (
        read.where("all > 1 OR once").groupBy("word", "n").agg(F.sum(found).alias("n_near"), F.min(other).alias("near"))
        .select("word", "n", "n_near", F.when(F.col("near").isNotNull(), F.struct(F.col("near.word").alias("word"), (-F.col("near.minus_n")).alias("n"))).alias("near"))
    )


def group_spellings(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, factor: int = FORM_FACTOR) -> DataFrame:
    """Trace every word to the common word that it is a spelling of.

    ``words`` has one row for each occurrence, in column ``word``; NULLs, words of fewer than ``min_chars``
    characters and words that occur fewer than ``min_count`` times are left out. Returns one row per word:
    form (the near word with the largest count, if it occurs at least ``factor`` times as often), root (the
    last word reached by following forms, or the word itself), n, n_near and form_n (the form's count).
    Words must not hold the character U+0000.
    """
    counted = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    form = F.when(F.col("near.n") >= factor * F.col("n"), F.col("near"))
    found = saved(near_words(saved(counted)).select("word", "n", "n_near", form.alias("form")))
    forms = found.select("word", "n", "n_near", F.col("form.word").alias("form"), F.col("form.n").alias("form_n"))
    variants = follow_forms(forms.where("form IS NOT NULL"))
    plain = forms.where("form IS NULL").withColumn("root", F.col("word"))
    return plain.unionByName(variants).select("word", "form", "root", "n", "n_near", "form_n")


def follow_forms(variants: DataFrame) -> DataFrame:
    """Add ``root``, the end of each word's chain of forms. Counts rise along a chain, so it ends.

    Every round doubles the part of the chain that is known.
    """
    rows = saved(variants.withColumn("root", F.col("form")))
    while True:
        ahead = rows.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        rows = saved(
            rows.drop("_moved").join(ahead, F.col("root") == F.col("_word"), "left")
            .withColumn("_moved", F.col("_root").isNotNull()).withColumn("root", F.coalesce("_root", "root")).drop("_word", "_root")
        )
        if rows.where("_moved").isEmpty():
            return rows.drop("_moved")
