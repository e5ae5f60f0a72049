"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from column functions, so the search runs inside Spark's
own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What each pattern may propose.  Quantifiers do not give back what they have taken and a match starts
# only where a run of its characters does (or the match before it ended), so that time stays in
# proportion to the text however long such a run is.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+() -])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])"

IP_IN_RANGE = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}$"

# Score of a confirmed span by itself, and the words nearby that raise it by CONTEXT_GAIN.
KINDS = {
    "email": (0.9, "mail|contact|write"),
    "ip": (0.6, "ip|address|host|server|login"),
    "card": (0.8, "card|visa|credit|payment"),
    "phone": (0.7, "phone|tel|call|mobile|fax"),
    "iban": (0.8, "iban|account|bank|konto|compte|cuenta"),
    "national_id": (0.3, "ssn|social security|national id"),
    "local_phone": (0.3, "phone|tel|call|mobile|fax"),
}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
MIN_SCORE = 0.5


def _mod_97(value: Column) -> Column:
    """Remainder of an account number by 97: its first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(step(rest, char)))


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed value passes the checks of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    checks = {
        "ip": value.rlike(IP_IN_RANGE),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "iban": _mod_97(value) == 1,
    }
    return checks.get(kind, F.lit(True))


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All confirmed matches of one kind, as structs of kind, start, end (exclusive, in code points) and score.

    The text between matches gives their places: Spark returns either the
    matches or what lies between them, but not where they are.
    """
    score, words = KINDS[kind]
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,value:string>>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        at = state["at"] + part["gap"]
        return F.struct(
            (at + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
            F.when(part["value"].isNull() | ~_confirmed(kind, part["value"]), state["found"]).otherwise(
                F.concat(state["found"], F.array(F.struct(at.alias("at"), part["value"].alias("value"))))).alias("found"))

    def scored(span: Column) -> Column:
        near = F.lower(F.substring(text, F.greatest(span["at"] - CONTEXT_CHARS, F.lit(0)) + 1,
                                   F.least(span["at"], F.lit(CONTEXT_CHARS))))
        gain = F.when(near.rlike(rf"\b(?:{words})"), CONTEXT_GAIN).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["at"].alias("start"),
                        (span["at"] + F.length(span["value"])).alias("end"),
                        F.least(F.lit(score) + gain, F.lit(1.0)).alias("score"))

    found = F.transform(F.aggregate(parts, start, add, lambda state: state["found"]), scored)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["score"] >= MIN_SCORE)).otherwise(none)


def all_spans(text: Column) -> Column:
    """The spans of every kind in a text, in the order of KINDS."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    patterns = (EMAIL, IP, CARD, PHONE, IBAN, NATIONAL_ID, LOCAL_PHONE)
    return F.concat(*(_spans(text, kind, pattern) for kind, pattern in zip(KINDS, patterns, strict=True)))


def personal_data(docs: DataFrame) -> DataFrame:
    """Add to `docs` (with `text`) the column `spans`: personal data by kind, then by place.

    Each span has its kind, start, end (exclusive, in code points) and score.
    E-mail and IP addresses, payment cards and international phone numbers are
    always reported; account numbers need their checksum, and national ids and
    local phone numbers need a fitting word before them.  Spans of different
    kinds may overlap.

    A null text has no spans.  Rows that repeat are searched one by one, other
    columns are kept (a column named `spans` is replaced), and an empty table
    gives an empty result.
    """
    return docs.withColumn("spans", all_spans(F.col("text")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span of personal data in `text` by its kind in brackets, such as `[EMAIL]`.

    Overlapping spans are replaced together under the kind that starts first.
    Texts without personal data, null ones included, and all other columns
    stay as they are.
    """
    text = F.col("text")
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(inside, state["out"]).otherwise(F.concat(state["out"], F.array(
                            kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))).alias("out"))

    masked = F.aggregate(ordered, start, replace, lambda state: F.concat(
        F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return docs.withColumn("_spans", all_spans(text)).withColumn(
        "text", F.when(F.size("_spans") > 0, masked).otherwise(text)).drop("_spans")
