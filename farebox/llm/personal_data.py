"""Personal data in texts, by regular expressions, checksums and context.

Patterns propose spans, checksums confirm them (Luhn for cards, mod 97 for
account numbers) and words nearby adjust a score that the weaker kinds must
reach. Spans are counted in characters of the text, the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.corpus import text_of

# Each pattern is anchored where a run of its characters begins or the last
# match ended. Matches starting later in a run could not succeed either, so
# results are those of the plain pattern, in time linear in the text.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Length of account numbers by country, check digits and country included.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"(?<![A-Za-z0-9])(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])"

# Words that make a random string a credential when they stand before it. It
# may be of any length after a colon or equals sign, else it is a long one.
SECRET_NAMES = r"(?i:token|secret|password|passwd|api[\x20_-]?key)"
SECRET_WORDS = SECRET_NAMES + r"[\"'\x20:=]*$"
SECRET = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?:[A-Za-z0-9_-]{32,}+|(?<="
          + SECRET_NAMES + r"[\"'\x20]{0,4}[:=][\"'\x20:=]{0,8})[A-Za-z0-9_-]++)")
CONTEXT = 24


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap condition that every text
    with a match fulfils; ``valid`` judges a match and the text before it."""

    name: str
    pattern: str
    hint: str
    valid: object


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)))
    return F.aggregate(each, F.lit(0).cast("long"), lambda total, d: total + d) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number without spaces passes the mod-97 check:
    country and check digits go last, letters count from 10."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(
        c.rlike("[0-9]"), (r * 10 + F.try_to_number(c, F.lit("9")).cast("int")) % 97)
        .otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def _valid_ip(value: Column, _: Column) -> Column:
    # Leading zeros do not count; what is left has at most three digits.
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _score(before: Column) -> Column:
    """A random string alone scores 0.4; a credential word before it adds 0.5."""
    return F.lit(0.4) + F.when(before.rlike(SECRET_WORDS), 0.5).otherwise(0.0)


KINDS = (
    Kind("email", EMAIL, "@", lambda v, _: F.lit(True)),
    Kind("ip", IP, ".", _valid_ip),
    Kind("card", CARD, "", lambda v, _: luhn(digits(v))),
    Kind("phone", PHONE, "+", lambda v, _: F.length(digits(v)).between(8, 15)),
    Kind("iban", IBAN, "", lambda v, _: mod97(F.replace(v, F.lit(" ")))),
    Kind("secret", SECRET, "", lambda v, before: (_score(before) >= 0.5)
         & v.rlike("[0-9]") & v.rlike("[A-Za-z]")),
)


def _last(values: Column) -> Column:
    return F.coalesce(F.get(values, F.size(values) - 1), F.lit(0))


def _summed(values: Column) -> Column:
    return F.aggregate(values, F.array().cast("array<int>"),
                       lambda sums, v: F.array_append(sums, _last(sums) + v))


def running_sums(values: Column, block: int = 512) -> Column:
    """Inclusive running sums of a non-empty array of int. Each step copies
    the sums so far, so they are built in blocks and then shifted."""
    blocks = F.transform(F.array(values), lambda whole: F.transform(
        F.sequence(F.lit(0), F.size(whole) - 1, F.lit(block)),
        lambda at: _summed(F.slice(whole, at + 1, block))))[0]
    return F.transform(F.array(blocks), lambda sums: F.flatten(F.zip_with(
        sums, _summed(F.transform(sums, _last)),
        lambda own, total: F.transform(own, lambda v: v + total - _last(own)))))[0]


def spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind: array of ``kind``, ``start``, ``end``."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    placed = F.transform(F.array(F.struct(gaps.alias("gaps"), matches.alias("found"))), lambda x: F.zip_with(
        running_sums(F.zip_with(x["gaps"], x["found"], lambda gap, found: F.length(gap)
                                + F.coalesce(F.length(found), F.lit(0)))),
        F.arrays_zip(x["found"], x["gaps"]), lambda end, pair: F.struct(
            F.lit(kind.name).alias("kind"), (end - F.length(pair["found"])).alias("start"),
            end.alias("end"), pair["found"].alias("found"),
            F.right(pair["gaps"], F.lit(CONTEXT)).alias("before"))))[0]
    confirmed = F.transform(
        F.filter(placed, lambda s: s["found"].isNotNull() & kind.valid(s["found"], s["before"])),
        lambda s: F.struct(s["kind"], s["start"], s["end"]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    possible = text.contains(kind.hint) if kind.hint else F.lit(True)
    return F.when(possible & text.rlike(kind.pattern), confirmed).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and, for each kind of ``KINDS``, its array of spans.

    Every row gives a row; null and empty texts have no spans.
    """
    return text_of(docs).select("doc_id", *[spans(F.col("text"), kind).alias(kind.name)
                                            for kind in KINDS])


def joined(*found: Column) -> Column:
    """Spans as ``kind:start:end`` with commas between."""
    return F.array_join(F.transform(F.concat(*found), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
