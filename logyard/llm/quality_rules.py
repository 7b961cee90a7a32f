"""Document quality rules: counts with fixed limits, and divergence from the language.

A document's histograms over character classes and over the commonest words of
its language are compared with the language's own, the per-bin medians of all
its documents, by Jensen-Shannon distance. Short texts give noisy histograms,
so texts below a length are not judged this way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.tables import read_table
from logyard.sources.interim import stored
from logyard.llm.text_columns import WHITE_SPACE, count_characters, let, words

#: The most frequent function words of each supported language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "una", "su"],
}
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Texts with fewer words are not compared with their language.
MIN_COMPARED_WORDS = 80
#: Largest Jensen-Shannon distances (0 to 1) of an acceptable text.
MAX_CHARACTER_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.60


def repeated_words(words_: Column) -> Column:
    """How many words lie in runs of eight words that the text has twice or more."""
    def counted(runs: Column) -> Column:
        numbered = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def repeated(order: Column) -> Column:
            again = F.filter(order, lambda x, i: (
                F.when(i > 0, F.get(order, i - 1)["run"] == x["run"]).otherwise(False)
                | F.coalesce(F.get(order, i + 1)["run"] == x["run"], F.lit(False))))
            places = F.array_sort(F.transform(again, lambda x: x["at"]))
            begun = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
            return F.aggregate(places, begun, lambda state, at: F.struct(
                (at + WINDOW_WORDS).alias("end"),
                (state["n"] + at + WINDOW_WORDS - F.greatest(state["end"], at)).alias("n")),
                lambda state: state["n"])

        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), let(numbered, repeated)).otherwise(0)

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]))

    hashed = F.transform(words_, lambda word: F.xxhash64(word))
    return F.when(F.size(words_) > WINDOW_WORDS,
                  let(hashed, lambda hashes: let(runs(hashes), counted))).otherwise(0).cast("long")


def _occurrences(words_: Column, common: list[str]) -> Column:
    """Occurrences of each common word, then of all other words together."""
    def counts(found: Column) -> Column:
        each = [F.size(found) - F.size(F.array_remove(found, word)) for word in common]
        return F.array(*each, F.size(words_) - F.size(found)).cast("array<double>")

    return let(F.filter(words_, lambda word: word.isin(common)), counts)


def _word_counts(language: Column, words_: Column) -> Column:
    """The common-word histogram of the document's language; null without a list."""
    cases = F.lit(None).cast("array<double>")
    for name, common in COMMON_WORDS.items():
        cases = F.when(language == name, _occurrences(words_, common)).otherwise(cases)
    return cases


def shares(counts: Column) -> Column:
    """Counts divided by their sum."""
    return let(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b),
               lambda total: F.transform(counts, lambda n: n / F.greatest(total, F.lit(1e-9))))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    halves = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(halves, F.lit(0.0), lambda a, b: a + b)))


def text_features(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every document (``doc_id``, ``text``, ``lang``)."""
    split = docs.select("doc_id", F.col("lang").alias("lang"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("words", words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = split.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        count_characters(F.col("text"), WHITE_SPACE).alias("spaces"),
        F.char_length("text").cast("long").alias("n_chars"),
        count_characters(F.col("text"), SYMBOLS + "+").alias("n_symbols"),
        count_characters(F.col("text"), r"\p{Lu}+").alias("upper"),
        count_characters(F.col("text"), r"\p{Ll}+").alias("lower"),
        count_characters(F.col("text"), r"\p{N}+").alias("digits"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        _word_counts(F.col("lang"), F.col("words")).alias("word_counts"))
    other = F.col("n_chars") - F.col("spaces") - F.col("upper") - F.col("lower") - F.col("digits") - F.col("n_symbols")
    return counted.select(
        "doc_id", "lang", "n_words", (F.col("n_chars") - F.col("spaces")).alias("word_chars"),
        "n_symbols", "n_dup_lines", "n_repeat_words",
        shares(F.array("upper", "lower", "digits", "spaces", "n_symbols", other).cast("array<double>")).alias("characters"),
        shares(F.col("word_counts")).alias("common_words"))


def language_references(features: DataFrame) -> DataFrame:
    """Per supported language the median share of each bin over all its documents
    that are long enough; at most one row per language."""
    long_enough = features.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= MIN_COMPARED_WORDS))
    n_words = len(next(iter(COMMON_WORDS.values()))) + 1
    middle = [F.percentile_approx(F.col(name)[i], 0.5, 1000).alias(f"{name}_{i}")
              for name, size in (("characters", 6), ("common_words", n_words)) for i in range(size)]
    return long_enough.groupBy("lang").agg(*middle).select(
        "lang", shares(F.array(*[f"characters_{i}" for i in range(6)])).alias("usual_characters"),
        shares(F.array(*[f"common_words_{i}" for i in range(n_words)])).alias("usual_words"))


def judged(docs: DataFrame) -> DataFrame:
    """The counts of every document with ``base_failed`` and ``kept``.

    Null texts count as empty and fail. A document in an unknown or unsupported
    language, or with few words, is judged by its counts alone.
    """
    features = stored(text_features(docs), "text-features")
    usual = F.broadcast(language_references(features))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    strange = (F.col("n_words") >= MIN_COMPARED_WORDS) & (
        (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE))
    return features.join(usual, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        divergence(F.col("characters"), F.col("usual_characters")).alias("character_distance"),
        divergence(F.col("common_words"), F.col("usual_words")).alias("word_distance")) \
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))


def acceptable(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    rejected = judged(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and the verdict of every document."""
    return judged(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance")
