"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh.

Everything is one projection over built-in functions.  ``split`` and
``regexp_extract_all`` cut a text into matches and what lies between them, whose lengths
add up to the places of the matches.  No rows move between machines, so copies, hot
sources and long texts cost what their bytes cost.

The patterns never go back over a run of characters that they have rejected, so time stays
in proportion to the text even where one word has a million letters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters on each side of a match in which context words count, and what one adds.
NEARBY = 40
CONTEXT_WEIGHT = 0.3
LEAST_SCORE = 0.5

# Length of an international bank account number by country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26,
    "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15,
    "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26,
}

_NUMBER_UP_TO_255 = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid_ip(match: Column) -> Column:
    return match.rlike(rf"^{_NUMBER_UP_TO_255}(?:\.{_NUMBER_UP_TO_255}){{3}}$")


def _valid_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _valid_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _valid_iban(match: Column) -> Column:
    """The first four characters go last, letters count from 10, and the rest by 97 is 1."""
    text = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(text, 5, 34), F.substring(text, 1, 4))

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its check and the words that speak for it."""

    name: str
    pattern: str
    valid: object
    score: float
    words: str


# Kinds with a score of at least LEAST_SCORE stand by themselves; others need a context word.
KINDS = (
    # A local part starts where none ran before it, or where the last match ended.
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         None, 0.7, "e-?mail|mail|contact|contacto|kontakt|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _valid_ip, 0.5,
         "ip|address|host|server|client|login|adresse"),
    Kind("card", "[0-9](?:[ -]?[0-9])++", _valid_card, 0.6,
         "card|credit|visa|mastercard|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _valid_phone, 0.6,
         "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"),
    Kind("iban", "(?<![A-Za-z0-9])(?:" + "|".join(
        f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for country, length in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])",
         _valid_iban, 0.7, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", "(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         None, 0.3, "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")

# Sums run in blocks of this many, so that appending to them stays cheap.
BLOCK = 1000


def running_sums(numbers: Column) -> Column:
    """For each number of an array column the sum of it and all before it."""

    def sums(values: Column, start: Column) -> Column:
        first = F.array(start.cast("long"))
        return F.slice(F.aggregate(values, first, lambda done, x: F.concat(
            done, F.array(F.element_at(done, -1) + x))), 2, F.size(values))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")),
        lambda k: F.slice(numbers, k * BLOCK + 1, BLOCK))
    totals = sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"),
                                                            lambda a, x: a + x)), F.lit(0))
    return F.flatten(F.zip_with(blocks, F.concat(F.array(F.lit(0).cast("long")), totals),
                                lambda b, start: F.when(b.isNotNull(), sums(b, start))
                                .otherwise(F.array().cast("array<long>"))))


def _spans(docs: DataFrame, kind: Kind, rank: int, text: str) -> DataFrame:
    """Adds the column ``kind.name``: the confirmed matches of one kind with their scores."""
    none = F.array().cast("array<string>")
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    docs = docs.withColumn("__found", F.coalesce(found, none))
    some = F.size("__found") > 0
    docs = docs.withColumn("__between", F.when(some, F.split(text, kind.pattern, -1)).otherwise(none))
    n = F.size("__found")
    # The end of each match: all that lies between matches, and all matches, up to it.
    lengths = F.zip_with("__found", F.slice("__between", 1, n), lambda m, b: F.length(m) + F.length(b))
    docs = docs.withColumn("__lengths", lengths)
    docs = docs.withColumn("__ends", F.when(some, running_sums(F.col("__lengths"))))
    matches = F.arrays_zip(F.col("__found").alias("match"), F.col("__ends").alias("end"),
                           F.slice("__between", 1, n).alias("before"),
                           F.slice("__between", 2, n).alias("after"))
    valid = F.filter(matches, lambda m: kind.valid(m["match"])) if kind.valid else matches

    def scored(m: Column) -> Column:
        context = F.concat(F.right(m["before"], F.lit(NEARBY)), F.lit(" "),
                           F.left(m["after"], F.lit(NEARBY)))
        told = F.lower(context).rlike(rf"(?<!\p{{L}})(?:{kind.words})(?!\p{{L}})")
        return F.struct(
            (m["end"] - F.length(m["match"])).alias("start"), F.lit(rank).alias("rank"),
            m["end"].alias("stop"), F.lit(kind.name).alias("kind"), m["match"].alias("text"),
            F.when(told, F.lit(kind.score + CONTEXT_WEIGHT)).otherwise(F.lit(kind.score)).alias("score"))

    sure = F.filter(F.transform(valid, scored), lambda s: s["score"] >= LEAST_SCORE)
    return docs.withColumn(f"__{kind.name}", F.when(some, sure)).drop(
        "__found", "__between", "__lengths", "__ends")


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Adds ``out``: an array of (start, stop, kind, text, score), by start, then kind.

    Places count code points from 0, ``stop`` excluded.  Matches of one kind never overlap;
    those of different kinds may.  ``score`` is from 0 to 1: what the pattern and its
    checksum are worth, more with a fitting word nearby; what stays below 0.5 is left out.
    A null or empty text has an empty array.  Rows keep all their columns, except one that
    is called like ``out``, and repeated rows repeat.
    """
    marked = docs.drop(out).select(F.struct("*").alias("__row"), F.col(text).alias("__text"))
    for rank, kind in enumerate(KINDS):
        marked = _spans(marked, kind, rank, "__text")
    none = F.array().cast("array<struct<start:bigint,rank:int,stop:bigint,kind:string,text:string,"
                          "score:double>>")
    found = F.array_sort(F.concat(*[F.coalesce(f"__{kind.name}", none) for kind in KINDS]))
    return marked.select("__row.*", F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"),
        s["text"].alias("text"), s["score"].alias("score"))).alias(out))


def run_find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``spans`` lists kind:start:end of everything found; ``base_sha256`` is the digest of
    that list without the kinds that only some countries have.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), F.concat_ws(":", s["kind"], s["start"], s["stop"])
        .alias("place"))).alias("found"))

    def places(base: bool) -> Column:
        kept = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS)) if base else F.col("found")
        return F.array_join(F.transform(kept, lambda s: s["place"]), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(places(True), 256).alias("base_sha256"),
                        places(False).alias("spans"))
