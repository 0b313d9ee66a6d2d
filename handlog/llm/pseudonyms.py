"""Replacing personal numbers, dates and addresses in texts by keyed pseudonyms of the same format.

A number or date is split into two halves, and a Feistel network of keyed
hashes permutes all values of that format among themselves. The same value
therefore gets the same pseudonym in every document, different values get
different ones, and who has the key can undo it. Everything is built from
column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What is looked for, by kind. A match never starts or ends within a longer word or number.
PATTERNS = {
    # Without repeated groups, as matching one takes a stack as deep as it is long.
    "email": r"(?<!%)[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)",
    "date": r"(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d",
    "phone": r"\+\d{1,3} ?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}",
    "number": r"\d{3}-\d{2}-\d{4}|\d{13,19}|\d{4}(?:[ -]\d{4}){3}",
    "token": r"[0-9a-fA-F]{32,64}",
}
ANY = r"(?<![\w.+-])(?:" + "|".join(PATTERNS.values()) + r")(?![\w-]|\.\w)"

#: Dates from 1900-01-01 on, a product of two numbers of days: up to 2100-05-02.
FIRST_DAY, DAYS = "1900-01-01", (270, 271)


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows and columns, with pseudonyms in the text, and n_replaced, how many there are.

    Replaced within their format are card and account numbers of 13 to 19
    digits, identity numbers (3-2-4 digits), phone numbers with a country code
    (which stays), IPv4 addresses, and valid dates of the years 1900 to 2099
    (yyyy-mm-dd or dd.mm.yyyy). A number with a right Luhn check digit gets a
    pseudonym with a right one, any other number one without. E-mail addresses
    keep their domain and long hexadecimal tokens their length; both get a keyed
    digest. Invalid dates and all other text stay as they are. A NULL text stays
    NULL with n_replaced 0. A column n_replaced that was there before is replaced.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    between = F.split(F.col(text), ANY, -1)
    # One more, empty, match pairs up with what follows the last one.
    pseudonyms = F.concat(F.transform(found, lambda m: _pseudonym(m, key)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(between, pseudonyms, lambda a, b: F.concat(a, b)), "")
    some = F.col(text).rlike(ANY)
    return docs.withColumns(
        {text: F.when(some, joined).otherwise(F.col(text)), "n_replaced": F.when(some, F.size(found)).otherwise(F.lit(0))}
    )


def _pseudonym(match: Column, key: str) -> Column:
    is_kind = lambda kind: match.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(is_kind("email"), _email(match, key))
        .when(is_kind("ip"), _address(match, key))
        .when(is_kind("date"), F.coalesce(_date(match, key), match))
        .when(is_kind("phone"), _phone(match, key))
        .when(is_kind("number"), _checked_number(match, key))
        .otherwise(_token(match, key))
    )


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A struct (a, b) of the permuted halves, each below its own size.

    Every round adds a keyed hash of one half to the other, which can be undone
    by subtracting it; so different pairs stay different.
    """
    shift = lambda half, size, i: F.pmod(
        F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i, half, *sizes).cast("binary"), 256), 1, 15), 16, 10).cast("long"), size
    )
    pair = lambda a, b: F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    a, b = sizes

    def step(state: Column, i: Column) -> Column:
        even = pair((state.a + shift(state.b, a, i)) % a, state.b)
        odd = pair(state.a, (state.b + shift(state.a, b, i)) % b)
        return F.when(i % 2 == 0, even).otherwise(odd)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), pair(left, right), step)


def _digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 36 digits, permuted among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, F.lit("0")).cast("long")
    sizes = (size(half), size(n - half))
    mixed = permute(F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, n - half).cast("long"), sizes, key, kind)
    pad = lambda x, k: F.lpad(x.cast("string"), k, F.lit("0"))
    return F.concat(pad(mixed.a, half), pad(mixed.b, n - half))


def _filled(template: Column, digits: Column) -> Column:
    """The template with its digits replaced, in order; all else stays."""
    places = F.split(template, "")
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(state: Column, char: Column) -> Column:
        is_digit = char.rlike("^[0-9]$")
        new = F.when(is_digit, F.substring(digits, state.next, F.lit(1))).otherwise(char)
        return F.struct(F.concat(state.out, new).alias("out"), (state.next + is_digit.cast("int")).alias("next"))

    return F.aggregate(places, start, put, lambda state: state.out)


def luhn(digits: Column) -> Column:
    """The check digit that the Luhn rule gives to these digits."""
    places = F.split(F.reverse(digits), "")

    def weighted(char: Column, i: Column) -> Column:
        twice = char.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(places, weighted), F.lit(0), lambda a, x: a + x)
    return F.pmod(10 - total % 10, F.lit(10))


def _checked_number(match: Column, key: str) -> Column:
    """All digits but the last are permuted; the last keeps its distance from the right check digit."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    off = F.pmod(F.substring(digits, -1, 1).cast("int") - luhn(body), F.lit(10))
    new = _digits(body, key, "number")
    return _filled(match, F.concat(new, ((luhn(new) + off) % 10).cast("string")))


def _phone(match: Column, key: str) -> Column:
    country = F.regexp_extract(match, r"^\+\d{1,3}", 0)
    rest = F.substring(match, F.length(country) + 1, F.length(match))
    digits = F.regexp_replace(rest, "[^0-9]", "")
    return F.when(F.length(digits) < 2, match).otherwise(F.concat(country, _filled(rest, _digits(digits, key, "phone"))))


def _address(match: Column, key: str) -> Column:
    part = F.transform(F.split(match, r"\."), lambda x: x.cast("long"))
    half = F.lit(65536)
    mixed = permute(part[0] * 256 + part[1], part[2] * 256 + part[3], (half, half), key, "ip")
    return F.concat_ws(".", *(F.floor(mixed[x] / 256 if high else mixed[x] % 256).cast("string") for x in "ab" for high in (1, 0)))


def _date(match: Column, key: str) -> Column:
    """NULL for what is no date."""
    forms = {"yyyy-MM-dd": match.contains("-"), "dd.MM.yyyy": match.contains(".")}
    out = []
    for form, applies in forms.items():
        day = F.datediff(F.try_to_timestamp(F.when(applies, match), F.lit(form)), F.lit(FIRST_DAY).cast("date"))
        mixed = permute(F.floor(day / DAYS[1]), day % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, "date")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (mixed.a * DAYS[1] + mixed.b).cast("int"))
        out.append(F.when(day.isNotNull(), F.date_format(moved, form)))
    return reduce(lambda a, b: F.coalesce(a, b), out)


def _digest(value: Column, key: str, kind: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), value).cast("binary"), 256)


def _email(match: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(_digest(F.lower(match), key, "email"), 1, 16), F.regexp_extract(match, "@.*$", 0))


def _token(match: Column, key: str) -> Column:
    new = F.substring(_digest(F.lower(match), key, "token"), F.lit(1), F.length(match))
    return F.when(match == F.upper(match), F.upper(new)).otherwise(new)
