"""Format-preserving pseudonyms for numbers, dates and addresses in text.

A value keeps its format: letters stay letters, digits stay digits, and a card
number keeps a valid check digit. A keyed Feistel network permutes the values
of one format. So equal values get equal pseudonyms in every document, and
different values get different ones. Card and phone numbers are permuted as bare digits, which
are then put back between the signs that parted them. So a number keeps its
links however it is spelled.

Whoever knows the key can undo the pseudonyms. It comes from the caller or from
the environment variable PSEUDONYM_KEY. Without either, each run draws its own.
"""

from __future__ import annotations

import math
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load_table

ROUNDS = 4
FIRST_DAY, DAYS = "1900-01-01", 73049  # up to 2099-12-31

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
PHONE = r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
CARD = r"[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
IPV4 = r"(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9]|\.[0-9])"
SOCIAL = r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
ISO_DATE = r"(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
DAY_DATE = r"(?:0[1-9]|[12][0-9]|3[01])/(?:0[1-9]|1[0-2])/(?:19|20)[0-9]{2}(?![0-9/])"
VALUE = r"(?<![A-Za-z0-9+])(?<![0-9][.-])(?:" + "|".join([EMAIL, ISO_DATE, DAY_DATE, SOCIAL, IPV4, PHONE, CARD]) + ")"


def secret_key() -> str:
    """The key in PSEUDONYM_KEY, or a new random one."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def _digest(key: str, step: Column | int, value: Column) -> Column:
    """Keyed digest of a value as 128 hexadecimal digits."""
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(step), value, F.lit(key)), 512)


def _draw(key: str, step: int, value: Column) -> Column:
    """Keyed pseudo-random number from 0 to 2**52 - 1."""
    return F.conv(F.substring(_digest(key, step, value), 1, 13), 16, 10).cast("long")


def permute_number(value: Column, left: int, right: int, key: str) -> Column:
    """Permute numbers below ``left * right`` by adding to each half what the other half draws."""
    high, low = F.floor(value / right).cast("long"), F.pmod(value, F.lit(right)).cast("long")
    for step in range(0, ROUNDS, 2):
        high = F.pmod(high + _draw(key, step, low), F.lit(left))
        low = F.pmod(low + _draw(key, step + 1, high), F.lit(right))
    return high * right + low


def permute_characters(value: Column, key: str) -> Column:
    """Permute strings of one shape: each letter or digit moves within its own class.

    The two halves of the string take turns: one is shifted by what the other
    draws. A digit that opens a group of digits stays within 0 to 1 or within
    2 to 9, so area codes remain plausible.
    """
    half = F.floor(F.length(value) / 2).cast("int")
    shape = F.regexp_replace(F.regexp_replace(value, "(?<![0-9])[2-9]", "g"), "(?<![0-9g])[01]", "b")

    def shifted(part: Column, other: Column, start: Column, step: Column) -> Column:
        def one(char: Column, at: Column, digest: Column) -> Column:
            kind = F.substring(shape, at + start + 1, F.lit(1))
            low = F.when(char.between("a", "z"), 97).when(char.between("A", "Z"), 65).when(kind == "g", 50).otherwise(48)
            size = F.when(char.rlike("[A-Za-z]"), 26).when(kind == "g", 8).when(kind == "b", 2).otherwise(10)
            drawn = F.conv(F.substring(digest, at % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = low + F.pmod(F.ascii(char) - low + drawn, size)
            return F.when(char.rlike("[A-Za-z0-9]"), F.char(code)).otherwise(char)

        # A list of one digest, so that it isn't worked out for every character.
        digests = F.array(_digest(key, step, other))
        return F.transform(digests, lambda digest: F.array_join(F.transform(F.split(part, ""), lambda char, at: one(char, at, digest)), ""))[0]

    def turn(halves: Column, step: Column) -> Column:
        first, second = halves[0], halves[1]
        return F.when(step % 2 == 0, F.array(shifted(first, second, F.lit(0), step), second)).otherwise(
            F.array(first, shifted(second, first, half, step))
        )

    halves = F.array(F.substring(value, F.lit(1), half), F.substring(value, half + 1, F.length(value)))
    steps = F.array(*[F.lit(step) for step in range(ROUNDS)])
    return F.array_join(F.aggregate(steps, halves, turn), "")


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose check digit is still to come."""

    def weigh(digit: Column, at: Column) -> Column:
        doubled = (F.length(digits) - at) % 2 == 1
        twice = digit.cast("int") * 2
        return F.when(doubled, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit.cast("int"))

    return F.aggregate(F.transform(F.split(digits, ""), weigh), F.lit(0), lambda total, x: total + x)


def _check_digit(body: Column) -> Column:
    return F.pmod(-_luhn_sum(body), F.lit(10)).cast("string")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _respelled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, one after the other."""

    def one(char: Column, at: Column) -> Column:
        place = F.length(_digits(F.substring(value, F.lit(1), at + 1)))
        return F.when(char.rlike("[0-9]"), F.substring(digits, place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _card(value: Column, key: str) -> Column:
    """Permute a card number and renew its check digit; leave numbers that fail the check."""
    bare = _digits(value)
    body = F.substring(bare, F.lit(1), F.length(bare) - 1)
    moved = F.transform(F.array(permute_characters(body, key)), lambda new: _respelled(value, F.concat(new, _check_digit(new))))[0]
    return F.when(_check_digit(body) == F.substring(bare, -1, 1), moved).otherwise(value)


def _address(value: Column, key: str) -> Column:
    """Permute an IPv4 address as one 32-bit number."""
    number = F.aggregate(
        F.split(value, "[.]"), F.lit(0).cast("long"), lambda total, part: total * 256 + part.cast("long")
    )
    parts = F.transform(
        F.array(permute_number(number, 65536, 65536, key)),
        lambda n: F.concat_ws(".", *[(F.shiftright(n, bits) % 256).cast("string") for bits in (24, 16, 8, 0)]),
    )
    return parts[0]


def _date(value: Column, layout: str, key: str) -> Column:
    """Permute a date within 1900 to 2099; days that don't exist stay as they are.

    The network works on a slightly larger range of days. A result outside the
    two centuries is permuted again until it falls inside.
    """
    side = math.isqrt(DAYS) + 1
    first = F.to_date(F.lit(FIRST_DAY))
    day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), first).cast("long")
    moved = F.aggregate(
        F.array_repeat(F.lit(0), side * side - DAYS),
        permute_number(day, side, side, key),
        lambda at, _: F.when(at < DAYS, at).otherwise(permute_number(at, side, side, key)),
    )
    return F.coalesce(F.date_format(F.date_add(first, moved.cast("int")), layout), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value, by its format."""
    return (
        F.when(value.contains("@"), _mailbox(value, key))
        .when(value.rlike(f"^{ISO_DATE}$"), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike(f"^{DAY_DATE}$"), _date(value, "dd/MM/yyyy", key))
        .when(value.rlike(f"^{IPV4}$"), _address(value, key))
        .when(value.rlike("^[+]"), _phone(value, key))
        .when(value.rlike(f"^{SOCIAL}$"), permute_characters(value, key))
        .otherwise(_card(value, key))
    )


def _mailbox(value: Column, key: str) -> Column:
    """Permute the mailbox name and keep the domain."""
    return F.concat(permute_characters(F.substring_index(value, "@", 1), key), F.regexp_extract(value, "@.*$", 0))


def _phone(value: Column, key: str) -> Column:
    """Permute a phone number behind the first digit of its country code."""
    bare = _digits(value)
    moved = permute_characters(F.substring(bare, F.lit(2), F.length(bare)), key)
    digits = F.array(F.concat(F.substring(bare, 1, 1), moved))
    return F.transform(digits, lambda new: _respelled(value, new))[0]


def pseudonymous_text(text: str, key: str) -> Column:
    """Column ``text`` with its personal values replaced; null and empty texts stay as they are.

    Covers e-mail addresses, phone numbers behind ``+``, card numbers with a
    valid check digit, IPv4 addresses, US social security numbers and dates.
    """
    source = F.col(text)
    hidden = F.transform(_values(source), lambda value: pseudonym(value, key))
    pieces = F.zip_with(
        F.split(source, VALUE, -1), hidden, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))
    )
    return F.when(source.rlike("[0-9@]"), F.array_join(pieces, "")).otherwise(source)


def _values(source: Column) -> Column:
    return F.regexp_extract_all(source, F.lit(VALUE), F.lit(0))


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with their personal values replaced, and how many values each one held."""
    found = F.when(F.col("text").rlike("[0-9@]"), F.size(_values(F.col("text")))).otherwise(0)
    documents = load_table(spark, data_dir, "documents")
    return documents.select("doc_id", pseudonymous_text("text", key or secret_key()).alias("text"), found.alias("n_values"))
