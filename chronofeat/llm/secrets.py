"""Secrets in texts: patterns find the usual forms, and a battery of randomness tests finds the rest.

A long token without spaces is a secret if it looks random and ordinary text of its length doesn't. Its encoding
is inferred from its characters, which gives an alphabet. Three tests ask whether the symbols are drawn from it at random: a
chi-squared test of equal frequencies, a runs test of changes between the alphabet's halves, and the serial
correlation of neighbours. Short tokens pass any such test, so a token must also have fewer equal
pairs of characters than words, names and numbers of the same length. That probability is held against
a limit on false discoveries among the text's tokens (Benjamini and Hochberg), where long tokens weigh more.

All of it is built-in Spark functions. Spans count in code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]"
PATTERNS = {
    "assign": KEYWORD + VALUE + "+",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
}
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings, the first that holds all characters of a token is taken: its alphabet in order of value, and how often
# two characters of an ordinary token written in it are equal (digits in numbers, letters in words).
ENCODINGS = (
    (_DIGITS + "abcdef", 0.1),
    (_DIGITS + "ABCDEF", 0.1),
    (_UPPER + "234567", 0.065),
    (_DIGITS + _LOWER, 0.065),
    (_UPPER + _LOWER + _DIGITS + "+/", 0.065),
    (_UPPER + _LOWER + _DIGITS + "-_", 0.065),
)
# How often three characters of ordinary text are equal.
TRIPLES = 0.0057
# Chi-squared with three degrees of freedom exceeds this with a probability of 0.001.
BATTERY_LIMIT = 16.27
_BLOCK = 256
_PLACED = "array<struct<start:int,match:string>>"


def _placed(text: Column, pattern: str) -> Column:
    """Start and match of every occurrence of a pattern.

    Match i begins where i + 1 pieces between the matches and i matches end. The places are added up in
    blocks, so that a text of very many matches isn't copied once for each of them.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    pairs = F.arrays_zip(hits.alias("hit"), F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"))
    blocks = F.transform(F.sequence(F.lit(0), (F.size(hits) - 1).cast("int"), F.lit(_BLOCK)), lambda k: F.slice(pairs, k + 1, F.lit(_BLOCK)))

    def begin(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(_PLACED).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        return F.struct((start + F.length(pair["hit"])).alias("at"), F.concat(
            state["found"], F.array(F.struct(start.alias("start"), pair["hit"].alias("match")))).alias("found"))

    def block_step(state: Column, block: Column) -> Column:
        return F.aggregate(block, begin(state["at"]), step, lambda inner: F.struct(
            inner["at"].alias("at"), F.concat(state["found"], inner["found"]).alias("found")))

    return F.when(F.size(hits) > 0, F.aggregate(blocks, begin(F.lit(0)), block_step, lambda state: state["found"])).otherwise(
        F.array().cast(_PLACED))


def _normal(z: Column) -> Column:
    """The normal distribution function, by a cubic logistic approximation that also holds in the tails."""
    return 1 / (1 + F.exp(-(0.07056 * z * z * z + 1.5976 * z)))


def _each(column: str, **fields) -> Column:
    """Add fields to every struct of an array."""
    def extended(x: Column) -> Column:
        for name, of in fields.items():
            x = x.withField(name, of(x))
        return x
    return F.transform(column, extended)


def _encoding(x: Column) -> Column:
    """Alphabet and rate of equal pairs of a token's encoding; null if it mixes several."""
    out = F.lit(None)
    for alphabet, equal in reversed(ENCODINGS):
        plain = F.translate(x["match"], alphabet, "") == ""
        out = F.when(plain, F.struct(F.lit(alphabet).alias("alphabet"), F.lit(equal).alias("equal"))).otherwise(out)
    return out


def _squared_counts(x: Column) -> Column:
    """The sum of the squared numbers of each character."""
    return F.aggregate(F.array_distinct(x["symbols"]), F.lit(0.0), lambda total, c: total + F.pow(
        F.length(x["match"]) - F.length(F.replace(x["match"], c, F.lit(""))), F.lit(2.0)))


def _battery(x: Column) -> Column:
    """Sum of the squared deviations of the three tests: about chi-squared with three degrees of freedom if random."""
    n, k = x["n"], F.length(x["encoding"]["alphabet"]).cast("double")
    uniform = (k / n * x["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    middle = (k - 1) / 2
    neighbours = F.zip_with(F.slice(x["values"], F.lit(1), F.size(x["values"]) - 1), F.slice(x["values"], F.lit(2), F.size(x["values"]) - 1),
                            lambda a, b: F.struct(((a > middle) != (b > middle)).cast("double").alias("change"),
                                                  ((a - middle) * (b - middle)).alias("product")))
    sums = F.aggregate(neighbours, F.struct(F.lit(0.0).alias("change"), F.lit(0.0).alias("product")), lambda total, pair: F.struct(
        (total["change"] + pair["change"]).alias("change"), (total["product"] + pair["product"]).alias("product")))
    scaled = F.transform(F.array(sums), lambda s: F.pow((s["change"] - (n - 1) / 2) / F.sqrt((n - 1) / 4), F.lit(2.0))
                         + F.pow(s["product"] / ((k * k - 1) / 12) / F.sqrt(n - 1), F.lit(2.0)))
    return F.pow(uniform, F.lit(2.0)) + scaled[0]


def _ordinary(x: Column) -> Column:
    """The probability that an ordinary token of this length has so few equal pairs of characters."""
    n, q = x["n"], x["encoding"]["equal"]
    pairs, equal = n * (n - 1) / 2, (x["squares"] - n) / 2
    spread = pairs * q * (1 - q) + n * (n - 1) * (n - 2) * F.greatest(F.lit(TRIPLES) - q * q, F.lit(0.0))
    return _normal((equal + 0.5 - pairs * q) / F.sqrt(spread))


def _random(docs: DataFrame, false_share: float) -> DataFrame:
    """Replace the tokens in column ``random`` by those that count as random, each with its ``p_value``."""
    tokens = docs.withColumn("random", _each(
        "random", encoding=_encoding, n=lambda x: F.length(x["match"]).cast("double"),
        symbols=lambda x: F.regexp_extract_all(x["match"], F.lit("."), F.lit(0))))
    tokens = tokens.withColumn("random", F.filter("random", lambda x: x["encoding"].isNotNull()))
    tokens = tokens.withColumn("random", _each("random", squares=_squared_counts, values=lambda x: F.transform(
        x["symbols"], lambda c: F.position(c, x["encoding"]["alphabet"]) - 1)))
    tokens = tokens.withColumn("random", F.transform("random", lambda x: F.struct(
        x["start"].alias("start"), x["match"].alias("match"), x["n"].alias("n"), _ordinary(x).alias("p_value"),
        (_battery(x) <= BATTERY_LIMIT).alias("passed"))))
    # Weights are lengths over their mean. The i-th smallest of m weighted values may reach false_share * i / m.
    mean = F.aggregate("random", F.lit(0.0), lambda total, x: total + x["n"]) / F.size("random")
    tokens = tokens.withColumn("mean", mean).withColumn("random", _each("random", weighted=lambda x: x["p_value"] * F.col("mean") / x["n"]))
    ranked = F.array_sort(F.transform("random", lambda x: x["weighted"]))
    within = F.filter(ranked, lambda p, i: p <= false_share * (i + 1) / F.size("random"))
    return tokens.withColumn("limit", F.coalesce(F.array_max(within), F.lit(-1.0))).withColumn(
        "random", F.filter("random", lambda x: x["passed"] & (x["weighted"] <= F.col("limit")))).drop("mean", "limit")


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Every row's ``doc_id`` and ``found``: spans with start, kind, end and p_value, by start and then by kind.

    Kinds: ``assign``, a value of 6 or more characters given to a name like password or api_key; ``access``, AKIA keys
    of 20 or more characters; ``hex``, 24 or more lower-case hexadecimal digits; ``random``, tokens of 20 or more characters
    that look random, with a limit of ``false_share`` on the false ones among a text's tokens. Spans of one kind don't overlap, spans of
    different kinds may: a value that is also random is hardly a placeholder. ``p_value`` is the probability of an ordinary token
    like it, and null for the other kinds. Reads ``doc_id`` and ``text``; a null or empty text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", *[_placed(text, PATTERNS[kind]).alias(kind) for kind in KINDS])
    found = found.withColumn("assign", F.filter("assign", lambda x: F.length(F.regexp_extract(
        x["match"], f"^{KEYWORD}({VALUE}+)$", 1)) >= 6))

    def spans(place: int, kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(
            x["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"),
            (x["start"] + F.length(x["match"])).alias("end"),
            (x["p_value"] if kind == "random" else F.lit(None).cast("double")).alias("p_value")))

    every = F.array_sort(F.concat(*[spans(place, kind) for place, kind in enumerate(KINDS)]))
    return _random(found, false_share).select("doc_id", F.transform(every, lambda x: x.dropFields("place")).alias("found"))
