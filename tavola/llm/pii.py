"""Find and mask personal data with SQL functions alone.

Regular expressions propose spans. Checks confirm them: number ranges for
addresses, the Luhn sum for cards, the mod-97 remainder for bank accounts.
Formats that are common in harmless text (national phone numbers, social
security numbers, short cards) also need a word nearby that speaks of them:
each proposal starts with the score of its format, a confirming checksum and a
context word add to it, and it counts from ``THRESHOLD`` on.

Patterns take whole runs of characters at once and start only where a run
starts, so even a text of one endless word is read in one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 1.0
CONTEXT = 40  # characters before and after a proposal that are searched for context words
_NEAR = 4  # texts between proposals that CONTEXT reaches on one side; proposals with context words have 11 characters or more
_SUMMED = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out only once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(_digits(found)).between(least, most)


def _is_ip(found: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.try_to_number(F.lpad(p, 3, "0"), F.lit("999")) <= 255))


def _passes_luhn(found: Column) -> Column:
    def total(digits: Column) -> Column:
        def add(sum_before: Column, at: Column) -> Column:
            digit = F.substring(digits, at, F.lit(1)).cast("int") * (2 - at % 2)
            return sum_before + F.when(digit > 9, digit - 9).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)

    return _once(F.reverse(_digits(found)), total) % 10 == 0


def _passes_mod_97(found: Column) -> Column:
    """Country and check digits moved to the end, letters as 10 to 35: the remainder by 97 is 1."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        value = F.when(char >= "A", F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how to propose, confirm and score it."""

    name: str
    pattern: str
    needs: str  # every match has a character of this set; texts without are not searched
    is_valid: Callable[[Column], Column]
    score: float = 1.0
    checksum: Callable[[Column], Column] | None = None  # adds a half
    context: str = ""  # adds a half


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda found: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "0-9", _has_digits(16, 19), 0.5, _passes_luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _has_digits(8, 15)),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", "0-9", lambda found: F.lit(True), 0.5, _passes_mod_97),
    Kind(
        "short_card", r"(?<![0-9+.-])[0-9](?:[\x20-]?[0-9]){12,14}(?![\x20-]?[0-9])", "0-9", _passes_luhn, 0.5, None,
        r"(?i)\b(?:card|visa|amex|credit|debit|karte|tarjeta|carte)\b",
    ),
    Kind(
        "national_phone", r"(?<![0-9+.)(-])(?<![0-9+)][\x20])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])", "0-9", lambda found: F.lit(True), 0.5, None,
        r"(?i)\b(?:phone|call|tel|telephone|mobile|fax|telefon|teléfono|téléphone)\b",
    ),
    Kind(
        "social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", lambda found: F.lit(True), 0.5, None,
        r"(?i)\b(?:ssn|social security)\b",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _running_sums(numbers: Column) -> Column:
    """Sums up to each element; block by block, so that long arrays stay cheap."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    count = F.size(numbers)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((count - 1) / _SUMMED).cast("int")), lambda b: total(F.slice(numbers, b * _SUMMED + 1, _SUMMED)))

    def within(before: Column) -> Column:
        def up_to(at: Column) -> Column:
            block = F.floor(at / _SUMMED).cast("int")
            return F.element_at(before, block + 1) + total(F.slice(numbers, block * _SUMMED + 1, at - block * _SUMMED + 1))

        return F.transform(F.sequence(F.lit(0), count - 1), up_to)

    return _once(blocks, lambda b: _once(F.transform(b, lambda _, i: total(F.slice(b, F.lit(1), i))), within))


def _split(text: Column, kind: Kind) -> Column:
    """What the pattern finds, and the texts around it; ``found`` is empty if nothing is."""
    return F.struct(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"), F.split(text, kind.pattern, -1).alias("around")
    )


def _has_context(kind: Kind, parts: Column, at: Column) -> Column:
    """Whether a context word stands close before or after the proposal at a place in ``found``."""

    def joined(pieces: list[Column], cut: Callable[[Column, Column], Column]) -> Column:
        return cut(F.concat_ws("", *[cut(piece, F.lit(CONTEXT)) for piece in pieces]), F.lit(CONTEXT))  # pieces beyond the ends are NULL

    found, around = parts["found"], parts["around"]
    before = [piece for k in range(_NEAR - 1, 0, -1) for piece in (F.get(around, at - k), F.get(found, at - k))]
    after = [piece for k in range(1, _NEAR) for piece in (F.get(found, at + k), F.get(around, at + k + 1))]
    return joined([*before, F.get(around, at)], F.right).rlike(kind.context) | joined([F.get(around, at + 1), *after], F.left).rlike(kind.context)


def _counts(kind: Kind, parts: Column, found: Column, at: Column) -> Column:
    """Whether the proposal ``found`` at a place in ``parts`` is confirmed."""
    score = F.lit(kind.score)
    if kind.checksum:
        score += F.when(kind.checksum(found), 0.5).otherwise(0.0)
    if kind.context:
        score += F.when(_has_context(kind, parts, at), 0.5).otherwise(0.0)
    return F.when(kind.is_valid(found), score >= THRESHOLD).otherwise(F.lit(False))


def _spans(text: Column, kind: Kind) -> Column:
    def place(parts: Column) -> Column:
        found, around = parts["found"], parts["around"]
        steps = F.transform(found, lambda f, i: F.length(f) + F.length(F.get(around, i)))

        def spans(ends: Column) -> Column:
            every = F.transform(
                found,
                lambda f, i: F.struct(
                    (F.get(ends, i) - F.length(f)).alias("start"), F.get(ends, i).alias("end"), _counts(kind, parts, f, i).alias("ok")
                ),
            )
            return F.transform(F.filter(every, lambda s: s["ok"]), lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

        return F.when(F.size(found) > 0, _once(_once(steps, _running_sums), spans))

    return F.when(text.rlike(f"[{kind.needs}]"), _once(_split(text, kind), place))


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: kind, start and end (exclusive) in code points, by kind as in ``KINDS``, then by start.

    A NULL or empty text has none. Spans of one kind don't overlap; those of
    different kinds may.
    """
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("spans", F.concat(*[F.coalesce(_spans(body, kind), none) for kind in KINDS]))


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace confirmed personal data in ``text`` by its kind in brackets, one kind after the other; NULL stays."""

    def masked(kind: Kind) -> Callable[[Column], Column]:
        def replace(parts: Column) -> Column:
            around = parts["around"]

            def piece(found: Column, at: Column) -> Column:
                return F.concat(F.get(around, at), F.when(_counts(kind, parts, found, at), f"[{kind.name}]").otherwise(found))

            return F.concat(F.array_join(F.transform(parts["found"], piece), ""), F.element_at(around, -1))

        return lambda t: F.when(t.rlike(f"[{kind.needs}]"), _once(_split(t, kind), replace)).otherwise(t)

    body = F.col(text)
    for kind in KINDS:
        body = _once(body, masked(kind))
    return docs.withColumn(text, body)
