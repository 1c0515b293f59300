"""Finding and masking personal data.

Regular expressions propose spans, validators such as the Luhn and mod-97
checksums confirm them, and the words just before a span adjust its score where
the pattern alone doesn't settle it.

Every pattern finds its matches in time proportional to the text: a match starts
where a run of its characters starts, or where the match before it ended, and
takes characters it needn't give back.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import bound, in_groups

ENOUGH = 0.5
CONTEXT = 40  # characters before a span that are searched for context words
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}  # characters without blanks, by country


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _octets(found: Column) -> Column:
    return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _phone(found: Column) -> Column:
    return F.length(_digits(found)).between(10, 15)


def _iban_pattern() -> str:
    """Account numbers in groups of four, each as long as its country's are, so that a word or number after it isn't taken for a part."""
    def body(n: int) -> str:
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")

    each = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{body(n - 4)}" for n, codes in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{each})(?![A-Za-z0-9])"


def _iban(found: Column) -> Column:
    """Mod-97 check: with the first four characters moved to the end and letters read as 10 to 35, the number leaves 1."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    value = F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda rest, c: (F.when(c.between("A", "Z"), rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97).cast("int"),
    )
    return F.length(plain).between(15, 34) & (value == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``score`` is that of a valid span; a context word before it adds ``raised``."""

    name: str
    hint: str  # texts without a match of this can't hold any
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    raised: float = 0.0


BASE = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda found: F.lit(True)),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _phone),
)
ADDED = (
    Kind("iban", "[A-Z]{2}[0-9]{2}", _iban_pattern(), _iban, 0.8),
    Kind("secret", "[0-9A-Fa-f]{32}", r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}+(?![0-9A-Za-z])", lambda found: F.lit(True), 0.3, "token|secret|password|passwd|api.?key|credential", 0.5),
    Kind("local_phone", "[0-9]{3}", r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20/-][0-9]{2,5}(?:[\x20-][0-9]{2,5}){1,3}(?![0-9])", lambda found: F.length(_digits(found)).between(8, 12), 0.2, "phone|mobile|call|telefon|teléfono|téléphone|fax", 0.5),
)
KINDS = tuple(k.name for k in (*BASE, *ADDED))


def spans_of(kind: Kind, text: Column) -> Column:
    """The valid spans of one kind: array of start and end, in code points, end exclusive.

    The pieces between the matches and the matches, in turn, add up to their places.
    """
    turns = F.arrays_zip(F.split(text, kind.pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def end_of(at: Column, turn: Column) -> Column:
        return at + F.length(turn["between"]) + F.coalesce(F.length(turn["found"]), F.lit(0))

    def step(at: Column, turn: Column) -> Column:
        start, end = at["place"] + F.length(turn["between"]), end_of(at["place"], turn)
        score = F.lit(kind.score)
        if kind.context:
            score = score + F.when(F.lower(F.substring(turn["between"], -CONTEXT, CONTEXT)).rlike(kind.context), kind.raised).otherwise(0.0)
        right = turn["found"].isNotNull() & kind.valid(turn["found"]) & (score >= ENOUGH)
        spans = F.when(right, F.array_append(at["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(at["spans"])
        return F.struct(end.alias("place"), spans.alias("spans"))

    def spans(groups: Column) -> Column:
        ends = _running(F.transform(groups, lambda group: F.aggregate(group, F.lit(0), end_of)), lambda at, size: at + size)
        return bound(ends, lambda starts: F.flatten(F.transform(groups, lambda group, i: F.aggregate(
            group, F.struct(F.get(starts, i).alias("place"), none.alias("spans")), step, lambda at: at["spans"]))))

    return F.when(text.rlike(kind.hint), bound(turns, lambda all_: bound(in_groups(all_), spans))).otherwise(none)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What all values before each one come to, from 0, and last what all come to."""
    return F.aggregate(values, F.array(F.lit(0)), lambda done, value: F.array_append(done, join(F.element_at(done, -1), value)))


def find(docs: DataFrame, kinds: tuple[Kind, ...] = (*BASE, *ADDED)) -> DataFrame:
    """Add ``found``, the spans of personal data in each text, to the columns of ``docs``.

    ``found`` is an array of start, kind (its number in ``kinds``) and end,
    in this order of precedence; places count code points from 0 and ends are
    exclusive. Spans of different kinds may overlap. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))

    def numbered(spans: Column, k: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end")))

    return docs.withColumn("found", F.sort_array(F.concat(*(numbered(spans_of(kind, text), k) for k, kind in enumerate(kinds)))))


def mask(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``; of overlapping spans the first names the place.

    n_chars follows the text; null texts and all other columns stay.
    """
    names = F.array(*(F.lit(f"[{name.upper()}]") for name in KINDS))

    def masked(text: Column, groups: Column) -> Column:
        """Each group of spans is cut out of the part of the text that ends with it."""
        def part(start: Column, end: Column, group: Column) -> Column:
            def step(at: Column, span: Column) -> Column:
                before = F.substring(own, at["place"] - start + 1, F.greatest(span["start"] - at["place"], F.lit(0)))
                name = F.when(span["start"] >= at["place"], F.get(names, span["kind"])).otherwise("")
                return F.struct(F.greatest(at["place"], span["end"]).alias("place"), F.concat(at["text"], before, name).alias("text"))

            def cut(text: Column) -> Column:
                nonlocal own
                own = text
                return F.aggregate(group, F.struct(start.alias("place"), F.lit("").alias("text")), step, lambda at: at["text"])

            own = text
            return bound(F.substring(text, start + 1, end - start), cut)

        ends = _running(F.transform(groups, lambda group: F.coalesce(F.array_max(F.transform(group, lambda s: s["end"])), F.lit(0))), F.greatest)
        return bound(ends, lambda at: F.concat(
            F.array_join(F.transform(groups, lambda group, i: part(F.get(at, i), F.get(at, i + 1), group)), ""),
            F.substring(text, F.element_at(at, -1) + 1, F.length(text))))

    rows = find(docs.select(F.struct(*docs.columns).alias("document"), "text"))
    text = F.when(F.size("found") == 0, F.col("text")).otherwise(bound(in_groups(F.col("found")), lambda groups: masked(F.col("text"), groups)))
    rows = rows.select("document", text.alias("text"))
    return rows.select(F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long")).alias("document")).select("document.*")


def report(docs: DataFrame) -> DataFrame:
    """Per document the number of base spans of each kind, a digest of them, and all spans as text (``kind:start:end``, comma-joined)."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")

    base = F.filter("found", lambda s: s["kind"] < len(BASE))
    return find(docs.select("doc_id", "text")).select("doc_id", *map(count, range(len(BASE))), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
