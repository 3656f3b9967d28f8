"""Personal data in texts: e-mail and IP addresses, card, account and phone numbers, with their places.

Regular expressions propose spans, check digits and number ranges confirm them, and words around a span raise or
lower its score. Everything is a column expression, so texts never leave the JVM and no rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm.columns import free_name, without

# code points before and after a span that may hold words about it
CONTEXT = 40
SPAN_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
_PART = 64


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the last digit fits the others: from the right, every second digit counts double, by its digit sum."""
    digits = F.split(F.reverse(_digits(number)), "")

    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters as 10 to 35, leaves 1 by 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        letter = char >= "A"
        return F.when(char == "", rest).otherwise(
            (rest * F.when(letter, 100).otherwise(10) + F.ascii(char) - F.when(letter, 55).otherwise(48)) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _bytes_in_range(address: Column) -> Column:
    return address.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how it looks, what confirms it, its score alone, and words that make it likelier.

    Patterns match from the left without overlaps. They have no open repetition of a group that could be given
    back, and start only where a run of their characters starts, so time grows with the text's length alone.
    """

    name: str
    pattern: str
    score: float
    words: str
    confirm: object = None


# the first four are always reported once confirmed, the others from a score of 0.5
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "mail|contact|write|adresse|correo"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, r"\bip\b|host|server|address|login", _bytes_in_range),
    # a whole chain of digits with single spaces or hyphens between them, of 14 to 19 digits
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", 0.7,
         "card|visa|master|carte|karte|tarjeta|pay", passes_luhn),
    # up to the last digit of a run of digits, spaces, dots, brackets and hyphens
    Kind("phone", r"\+[0-9](?:[ ().-]*+[0-9]){9,14}+(?![ ().-]*+[0-9])", 0.8,
         r"phone|\btel|call|mobile|fax|t.l.phone"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.9,
         "iban|account|konto|compte|cuenta", passes_mod97),
    # a card number written beside another number, which makes the chain of digits too long for a card
    Kind("card_in_list", r"(?<![0-9])(?:(?<=[0-9][ -])[0-9]{14,19}+(?![0-9])|[0-9]{14,19}+(?=[ -][0-9]))", 0.6,
         "card|visa|master|carte|karte|tarjeta|pay", passes_luhn),
    Kind("local_phone", r"(?<![0-9+(] ?)(?:\([0-9]{3}\) ?|(?<![0-9+][ .-])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
         0.45, r"phone|\btel|call|mobile|fax|t.l.phone"),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.4,
         "ssn|social security"),
)
ALWAYS = ("email", "ip", "card", "phone")


def _totals(values: Column) -> Column:
    """The sum of a short array's values up to each place. Growing an array copies it, hence short."""
    return F.aggregate(values, F.array().cast("array<int>"), lambda done, v: F.concat(
        done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + v)))


def _steps(found: str, between: str) -> Column:
    """How far each match starts behind the start of the one before it."""
    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), F.slice(
        F.concat(F.array(F.lit("")), found), F.lit(1), F.size(found)).alias("match"))
    return F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["match"]))


def _partial_starts(steps: str) -> Column:
    """Starts counted from the first match of each part of ``_PART`` matches."""
    parts = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _PART).cast("int"))
    return F.transform(parts, lambda k: _totals(F.slice(steps, k * _PART + 1, F.lit(_PART))))


def _spans(kind: Kind, rank: int, found: str, between: str, partial: str) -> Column:
    """The confirmed spans of a kind, from its matches, the texts between them and their starts in parts."""
    before = F.concat(F.array(F.lit(0)), _totals(F.transform(partial, lambda part: F.element_at(part, F.lit(-1)))))
    parts = F.arrays_zip(F.col(partial).alias("part"), F.slice(before, F.lit(1), F.size(partial)).alias("before"))
    starts = F.flatten(F.transform(parts, lambda p: F.transform(p["part"], lambda start: start + p["before"])))
    matches = F.arrays_zip(F.col(found).alias("text"), starts.alias("start"),
                           F.slice(between, F.lit(1), F.size(found)).alias("before"),
                           F.slice(between, F.lit(2), F.size(found)).alias("after"))
    if kind.confirm:
        matches = F.filter(matches, lambda match: kind.confirm(match["text"]))

    def span(match: Column) -> Column:
        near = (F.right(match["before"], F.lit(CONTEXT)).rlike(f"(?i){kind.words}")
                | F.left(match["after"], F.lit(CONTEXT)).rlike(f"(?i){kind.words}"))
        return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"),
                        (match["start"] + F.length(match["text"])).alias("end"), F.lit(kind.name).alias("kind"),
                        F.when(near, F.lit(min(1.0, kind.score + 0.3))).otherwise(F.lit(kind.score)).alias("score"))

    spans = F.transform(matches, span)
    return spans if kind.name in ALWAYS else F.filter(spans, lambda s: s["score"] >= 0.5)


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """Add an array of the personal data in each text: ``start``, ``end``, ``kind`` and ``score`` (0 to 1).

    Places count code points from 0, ends exclusive. Spans are in order of their start, then of ``KINDS``, whose place
    is ``rank``; spans of different kinds may overlap. A null or empty text gives an empty array. Other columns stay;
    one with the new name is replaced. Words up to 40 code points away, and not beyond the next match of the same
    kind, count as a span's surroundings.
    """
    docs = without(docs, name)
    whole = F.col(f"`{text}`")
    columns = [[free_name(docs, f"{part}_{kind.name}") for kind in KINDS] for part in ("found", "between", "steps", "part")]
    # each step is a column of its own: Spark would otherwise compute it anew for every element that uses it
    found, between, steps, partial = columns
    some = [F.size(f) > 0 for f in found]
    docs = docs.withColumns({f: F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(0)) for f, kind in zip(found, KINDS)})
    docs = docs.withColumns({b: F.when(any_, F.split(whole, kind.pattern, -1))
                             for b, any_, kind in zip(between, some, KINDS)})
    docs = docs.withColumns({s: F.when(any_, _steps(f, b)) for s, any_, f, b in zip(steps, some, found, between)})
    docs = docs.withColumns({p: F.when(any_, _partial_starts(s)) for p, any_, s in zip(partial, some, steps)})
    nothing = F.array().cast(SPAN_TYPE)
    spans = [F.coalesce(F.when(any_, _spans(kind, rank, f, b, p)), nothing)
             for rank, (any_, kind, f, b, p) in enumerate(zip(some, KINDS, found, between, partial))]
    return docs.withColumn(name, F.array_sort(F.concat(*spans))).drop(*[c for names in columns for c in names])


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
