"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

All of it is built-in Spark functions. Spans count in code points, the end exclusive. Patterns are
written without repeated groups, which Java's matcher would follow by recursion and overflow on long
runs of digits or labels; where a run has an inner structure, characters that break the structure are
first replaced by ones that end the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
CONTEXT = 40
# Words that make a kind likelier when they stand near, and words that make numbers less likely personal.
NEAR = {
    "email": r"mail|contact|write|address",
    "ip": r"\bip\b|address|host|server|login",
    "card": r"card|visa|credit|payment|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|whatsapp",
    "iban": r"iban|bank|account|konto|compte|cuenta",
}
AGAINST = r"order|invoice|version|isbn|serial|part no|ticket"


def _spans(text: Column, pattern: str) -> Column:
    """Start and match of every occurrence of a pattern.

    The pieces between the matches give the places: with match i begins where i + 1 pieces and i matches end.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,match:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        return F.struct((begin + F.length(pair["hit"])).alias("at"), F.concat(
            state["found"], F.array(F.struct(begin.alias("start"), pair["hit"].alias("match")))).alias("found"))

    pairs = F.arrays_zip(hits.alias("hit"), F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, step, lambda state: state["found"])).otherwise(
        F.array().cast("array<struct<start:int,match:string>>"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod_97(iban: Column) -> Column:
    """The remainder of an IBAN, its first four characters moved to the end and letters read as 10 to 35."""
    moved = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _emails(text: Column) -> Column:
    # A dot that separates no two labels ends a domain; before the @ it is as good as an underscore.
    plain = F.regexp_replace(text, r"(?<=@)\.|\.(?![A-Za-z0-9-])", "_")
    found = _spans(plain, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++")
    return F.when(F.contains(text, F.lit("@")), found)


def _ips(text: Column) -> Column:
    found = _spans(text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
    return F.filter(found, lambda x: F.forall(F.split(x["match"], r"\."), lambda part: part.rlike(
        r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)$")))


def _cards(text: Column) -> Column:
    # Separators that don't stand singly between digits end a number.
    plain = F.regexp_replace(text, r"(?<![0-9])[ -]|[ -](?![0-9])", "x")
    found = _spans(plain, r"(?<![0-9 -])[0-9][0-9 -]{15,}+")
    return F.filter(found, lambda x: F.length(_digits(x["match"])).between(16, 19) & F.call_function("luhn_check", _digits(x["match"])))


def _phones(text: Column) -> Column:
    found = _spans(text, r"\+[0-9][ ().0-9-]+[0-9]")
    return F.when(F.contains(text, F.lit("+")), F.filter(
        found, lambda x: F.length(_digits(x["match"])).between(8, 15)))


def _ibans(text: Column) -> Column:
    found = _spans(text, r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+(?![A-Za-z0-9])")
    return F.filter(found, lambda x: _mod_97(x["match"]) == 1)


_FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans}
_BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
_FOUND = "array<struct<kind:string,start:int,end:int,score:double>>"


def _scored(kind: str, text: Column, found: Column) -> Column:
    """Spans with a score: words within ``CONTEXT`` characters before or after raise or lower it."""
    def one(x: Column) -> Column:
        end = x["start"] + F.length(x["match"])
        low = F.greatest(x["start"] - CONTEXT, F.lit(0))
        near = F.lower(F.concat_ws(" ", F.substring(text, low + 1, x["start"] - low), F.substring(text, end + 1, F.lit(CONTEXT))))
        score = (F.lit(_BASE_SCORE[kind]) + F.when(near.rlike(NEAR[kind]), 0.2).otherwise(0.0)
                 - F.when(near.rlike(AGAINST), 0.3).otherwise(0.0))
        return F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), end.alias("end"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.round(score, 2))).alias("score"))
    return F.coalesce(F.transform(found, one).cast(_FOUND), F.array().cast(_FOUND))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and ``found``: spans with kind, start, end and score, by kind and start.

    Kinds: e-mail addresses, IPv4 addresses, payment cards (Luhn), international phone numbers and
    IBANs (remainder 1 modulo 97). Spans of one kind don't overlap. Reads ``doc_id`` and ``text``;
    a null or empty text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    number = text.rlike("[0-9]{2}|[0-9].[0-9]")
    likely = {"email": text.rlike("@"), "phone": text.rlike(r"\+[0-9]")}
    spans = [_scored(kind, text, F.when(likely.get(kind, number), find(text))) for kind, find in _FINDERS.items()]
    return docs.select("doc_id", F.concat(*spans).alias("found"))
