"""Secrets in texts: known formats, and tokens that look random.

Besides three fixed patterns, every long token of letters and digits is tested
for randomness over the alphabet of its inferred encoding: uniform symbol
counts (chi-squared), the number of runs above and below the alphabet's middle,
and serial correlation. A token is dismissed as structured when its combined
p-value is low enough under the Benjamini-Hochberg procedure over all tokens
of similar length, so that at most a set share of the dismissed tokens are
random; the others are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.llm.tables import quoted, read_table
from logyard.sources.interim import stored
from logyard.llm.text_columns import let, match_spans, overlapping, replace_spans

#: A secret's name, letters in either case, with the value assigned to it.
ASSIGNED = (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
            r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
LONG_HEX = "[0-9a-f]{32,}"
#: Tokens tested for randomness: long, with letters and a digit or letters in both cases.
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
MIXED = "[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z].*[A-Z]|[A-Z].*[a-z]"
KINDS = ["assign", "access", "hex", "random"]
#: Symbols of the encodings, tried in this order.
ALPHABETS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7=]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Largest expected share of random tokens among the dismissed ones.
FALSE_DISMISSALS = 0.01


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _upper_tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * F.pow(z, 3))))


def randomness(token: Column) -> Column:
    """The combined p-value of a token under the hypothesis that it is random."""
    alphabet = F.lit(ALPHABETS[-1][1])
    for pattern, symbols in reversed(ALPHABETS[:-1]):
        alphabet = F.when(F.regexp_like(token, F.lit(pattern)), F.lit(symbols)).otherwise(alphabet)

    def tested(given: Column) -> Column:
        k = F.char_length(given["alphabet"]).cast("double")
        n = F.char_length(given["token"]).cast("double")
        letters = F.array_distinct(F.split(given["token"], ""))
        squares = _sum(F.transform(letters, lambda x: F.pow(
            n - F.char_length(F.replace(given["token"], x, F.lit(""))), 2)))
        share = (k / n * squares - n) / (k - 1)
        spread = 2 / (9 * (k - 1))
        uneven = (F.pow(F.greatest(share, F.lit(0.0)), 1 / 3) - 1 + spread) / F.sqrt(spread)

        def sequence(values: Column) -> Column:
            mean = _sum(values) / n
            high = F.filter(values, lambda x: x > k / 2)
            above = F.size(high).cast("double")
            usual = 2 * above * (n - above) / n + 1
            width = F.sqrt(F.greatest((usual - 1) * (usual - 2) / (n - 1), F.lit(0.25)))

            def pairs(means: Column) -> Column:
                steps = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values)),
                                   lambda x, y: F.struct(x.alias("x"), y.alias("y")))
                changes = F.size(F.filter(steps, lambda s: (s["x"] > k / 2) != (s["y"] > k / 2))) + 1
                together = _sum(F.transform(steps, lambda s: (s["x"] - means) * (s["y"] - means)))
                around = F.greatest(_sum(F.transform(values, lambda x: F.pow(x - means, 2))), F.lit(1e-9))
                return F.greatest(F.abs(changes - usual) / width, F.abs(together / around) * F.sqrt(n))

            return let(mean, pairs)

        values = F.transform(F.split(given["token"], ""), lambda x: F.instr(given["alphabet"], x).cast("double"))
        return F.least(F.lit(1.0), 3 * F.least(_upper_tail(uneven), 2 * _upper_tail(let(values, sequence))))

    return let(F.struct(token.alias("token"), alphabet.alias("alphabet")), tested)


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def _tokens(text: Column, known: Column) -> Column:
    """Tokens outside the known spans, with their length class and p-value."""
    mixed = F.filter(match_spans(text, TOKEN), lambda x: F.regexp_like(x["found"], F.lit(MIXED)))

    def outside(tokens: Column) -> Column:
        marked = F.zip_with(tokens, overlapping(tokens, known), lambda x, met: F.struct(x.alias("token"), met.alias("met")))
        return F.when((F.size(tokens) == 0) | (F.size(known) == 0), tokens).otherwise(
            F.transform(F.filter(marked, lambda x: ~x["met"]), lambda x: x["token"]))

    return F.transform(let(mixed, outside), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        F.least(F.floor(F.log2((x["end"] - x["start"]) / 20)), F.lit(5)).cast("int").alias("length_class"),
        F.greatest(F.ceil(100 * F.log10(randomness(x["found"]))), F.lit(-3000)).cast("int").alias("level")))


def _scanned(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of each row with the secrets in its ``text`` as ``_secret_spans``."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(match_spans(text, ASSIGNED), lambda x: F.char_length(
        F.regexp_extract(x["found"], ASSIGNED, 2)) >= MIN_ASSIGNED)
    known = F.concat(_spans(assigned, 0), _spans(match_spans(text, ACCESS_KEY), 1),
                     _spans(match_spans(text, LONG_HEX), 2))
    found = stored(docs.select(*kept, let(known, lambda spans: F.struct(
        spans.alias("known"), _tokens(text, spans).alias("tokens"))).alias("_secrets")), "secret-candidates")

    # One row per length class and hundredth of a decade of p, at most.
    levels = found.select(F.explode("_secrets.tokens").alias("t")).groupBy("t.length_class", "t.level").count()
    upward = Window.partitionBy("length_class").orderBy("level")
    every = Window.partitionBy("length_class")
    dismissed = levels.withColumn("rank", F.sum("count").over(upward)) \
        .withColumn("all", F.sum("count").over(every)) \
        .where(F.pow(F.lit(10.0), F.col("level") / 100) <= FALSE_DISMISSALS * F.col("rank") / F.col("all")) \
        .groupBy("length_class").agg(F.max("level").alias("limit"))
    limits = dismissed.agg(F.map_from_entries(F.collect_list(F.struct("length_class", "limit"))).alias("_limits"))
    random = F.filter("_secrets.tokens", lambda t: t["level"] > F.coalesce(
        F.try_element_at("_limits", t["length_class"]), F.lit(-10_000)))
    return found.join(F.broadcast(limits)).select(
        *kept, F.array_sort(F.concat("_secrets.known", _spans(random, 3))).alias("_secret_spans"))


def secrets(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) its ``spans``: ``start``, ``kind`` (a
    position in ``KINDS``) and ``end`` in characters, by start and kind.

    Null texts count as empty and have none.
    """
    return _scanned(docs, ["doc_id"]).withColumnRenamed("_secret_spans", "spans")


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; texts without
    secrets stay as they are. Every row stays once, also if ``doc_id`` is null or repeated."""
    # The row travels as one column, so that no name in it can clash with another.
    row = F.struct(*(F.col(quoted(name)) for name in docs.columns)).alias("row")
    masked = F.when(F.size("_secret_spans") == 0, F.col("text")).otherwise(
        replace_spans(F.col("text"), F.col("_secret_spans"), mark))
    return _scanned(docs.select(row, "text"), ["row", "text"]).select(
        *((masked if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns))


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts per known format and all spans as text."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.get(F.array(*map(F.lit, KINDS)), x["kind"]), x["start"], x["end"])), ",")

    spans = F.col("spans")
    return secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *[_count(spans, kind).alias(f"n_{KINDS[kind]}")
          for kind in range(3)],
        F.sha2(written(F.filter(spans, lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        written(spans).alias("spans"))
