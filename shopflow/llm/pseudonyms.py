"""Pseudonyms for personal data that keep its format.

Card, phone and bank account numbers, national numbers, IPv4 addresses, dates and
the names in mail addresses are permuted by a keyed Feistel network within the values of their own format: a card number
becomes another one with a right check digit, a date another date. Equal values
get equal pseudonyms in every document, so links between documents survive, and
whoever has no key cannot undo them. Numbers that fail their check (order
numbers, impossible dates) are left alone. The name before the @ of a mail address
keeps its length and its dots. Only names beyond 64 characters or with letters other
than a-z, which have no permutation here, become a keyed digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.scratch import free_name

ROUNDS = 8
DAYS = (189, 773)  # 400 years have 189 * 773 days
FIRST_DAY = "1800-01-01"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z0-9-]"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)"
DATE = r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|(?<!\d\.)\d{2}\.\d{2}\.\d{4}(?!\.\d))(?!\d)"
PHONE = r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
INTERNATIONAL = r"(?<![\d+])\+[1-9](?:[ .-]?\d){7,14}(?!\d)"
NATIONAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"

# The ways in which cards are usually written. Groups of four may follow a year or an expiry date (MMYY).
_GROUPED = (r"(?:\d{13,19}|(?!(?:[01]\d|20)\d\d[ -])\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
            r"|\d{4}[ -]\d{4}[ -]\d{5}|\d{6}[ -]\d{13})(?!\d)")
# Where such a card can start: not at the last digits of a phone number, date or national number, nor in a mail address.
_CARD_START = (r"(?<!\d|\d{3}[ .)-]{1,2}\d{3}[ .-]|\d{2}/\d{2}/|\d{3}-\d{2}-)"
               rf"(?=({_GROUPED})(?![\p{{L}}\p{{N}}._%+-]*@))")
_MARK = "\ufdd0"  # a code point that is never a character
# Groups of four after the country and two check digits. A part of it may look like a card and have its mark.
ACCOUNT = (rf"(?<![A-Za-z0-9])[A-Z]{{2}}{_MARK}?\d{{2}}(?: ?{_MARK}?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])")
MARKED_CARD = _MARK + _GROUPED.replace(r"[ -]\d", rf"[ -]{_MARK}?\d")
PERSONAL = "|".join((ACCOUNT, MARKED_CARD, MAIL, ADDRESS, DATE, NATIONAL, PHONE, INTERNATIONAL, CARD))


def _permute(number: Column, left: int | Column, right: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``."""
    sizes = [s if isinstance(s, Column) else F.lit(s).cast("long") for s in (left, right)]

    def digest(half: Column, step: Column) -> Column:
        told = F.concat_ws("|", F.lit(key), F.lit(kind), step, half)
        return F.conv(F.substring(F.sha2(told, 256), 1, 15), 16, 10).cast("long")

    def step(halves: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, (halves["l"] + digest(halves["r"], i)) % sizes[0]).otherwise(halves["l"]).alias("l"),
                        F.when(even, halves["r"]).otherwise((halves["r"] + digest(halves["l"], i)) % sizes[1]).alias("r"))

    start = F.struct(F.floor(number / sizes[1]).alias("l"), (number % sizes[1]).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda h: h["l"] * sizes[1] + h["r"])


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another number with as many digits, at most 18."""
    right = F.floor(F.length(digits) / 2)
    power = lambda n: F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("long")
    permuted = _permute(digits.cast("long"), power(F.length(digits) - right), power(right), key, kind)
    return F.lpad(permuted.cast("string"), F.length(digits), "0")


def _permute_text(text: Column, signs: str, key: str, kind: Column) -> Column:
    """Another text of as many ``signs``; different texts of one length, up to 64, stay different."""
    def shifted(half: Column, other: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), kind, step, other), 256)
        shift = lambda i: F.conv(F.substr(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
        place = lambda c, i: F.pmod(F.position(c, F.lit(signs)) - 1 + shift(i), F.lit(len(signs))) + 1
        chars = F.filter(F.split(half, ""), lambda c: c != "")
        return F.array_join(F.transform(chars, lambda c, i: F.substr(F.lit(signs), place(c, i), F.lit(1))), "")

    def step(halves: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, shifted(halves["l"], halves["r"], i)).otherwise(halves["l"]).alias("l"),
                        F.when(even, halves["r"]).otherwise(shifted(halves["r"], halves["l"], i)).alias("r"))

    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("l"), F.substr(text, middle + 1).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda h: F.concat(h["l"], h["r"]))


def _refill(value: Column, signs: Column, places: str = "[0-9]") -> Column:
    """``value`` with its digits, or what else ``places`` matches, replaced by ``signs`` in order."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(F.split(value, ""), start, lambda s, c: F.struct(
        F.concat(s["out"], F.when(c.rlike(places), F.substr(signs, s["at"], F.lit(1))).otherwise(c)).alias("out"),
        (s["at"] + c.rlike(places).cast("int")).alias("at")), lambda s: s["out"])


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _mark_cards(text: Column) -> Column:
    """``text`` with a mark before each valid card number in a usual form.

    The check digit tells where a card ends and a security code, date or other number beside it begins.
    """
    led = F.concat(F.lit("\n"), text)  # a split makes no part before a match at the very start
    valid = lambda card: _luhn(F.regexp_replace(card, r"\D", ""))
    parts = F.zip_with(F.split(led, _CARD_START, -1), F.regexp_extract_all(led, F.lit(_CARD_START), F.lit(1)),
                       lambda part, card: F.concat(part, F.when(valid(card), _MARK).otherwise("")))
    return F.substr(F.array_join(parts, ""), F.lit(2))


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), _luhn)
    return F.when(_luhn(digits), _refill(value, checked[0])).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p.cast("long"))
    new = _permute(number, 2**16, 2**16, key, "address")
    return F.concat_ws(".", *(F.floor(new / 256**i) % 256 for i in (3, 2, 1, 0)))


def _date(value: Column, key: str) -> Column:
    result = value
    for pattern in ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_date(value, pattern), F.lit(FIRST_DAY)).cast("long")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), _permute(day, *DAYS, key, "date").cast("int"))
        result = F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(new, pattern)).otherwise(result)
    return result


def _mail(value: Column, key: str) -> Column:
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    letters = F.regexp_replace(F.lower(name), "[^a-z0-9]", "")
    permuted = _permute_text(letters, "abcdefghijklmnopqrstuvwxyz0123456789", key, F.concat(F.lit("mail|"), F.lower(host)))
    digest = F.translate(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256), "0123456789", "ghijklmnop")
    plain = (F.length(name) <= 64) & name.rlike("^[A-Za-z0-9._%+-]+$")
    return F.concat(F.when(plain, _refill(name, permuted, "[A-Za-z0-9]")).otherwise(F.rpad(digest, F.length(name), digest)), F.lit("@"), host)


def _account(value: Column, key: str) -> Column:
    """An international bank account number with other digits and the check digits that fit them."""
    def rest(account: Column) -> Column:
        moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
        number = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
        return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0),
                           lambda r, c: (r * F.when(c.between("0", "9"), 10).otherwise(100) + number(c)) % 97)

    account = F.replace(value, F.lit(" "), F.lit(""))
    country, body = F.substr(account, F.lit(1), F.lit(2)), F.substr(account, F.lit(5))
    digits = _permute_text(F.regexp_replace(body, "[^0-9]", ""), "0123456789", key, F.lit("account"))
    check = F.lpad((98 - rest(F.concat(country, F.lit("00"), _refill(body, digits)))).cast("string"), 2, "0")
    return F.when(rest(account) == 1, _refill(value, F.concat(check, digits))).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one personal value, or the value itself where it fails its check."""
    digits = F.regexp_replace(value, r"\D", "")
    # Country codes have one to three digits; shorter numbers keep two.
    local = F.when(F.length(digits) > 10, 10).otherwise(F.length(digits) - 2)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), _mail(value, key))
            .when(whole(ACCOUNT), _account(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(whole(NATIONAL), _refill(value, _permute_digits(digits, key, "national")))
            # A country code keeps its digits; the ten after it are permuted.
            .when(whole(PHONE), _refill(value, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10),
                                                        _permute_digits(F.right(digits, F.lit(10)), key, "phone"))))
            .when(whole(INTERNATIONAL), _refill(value, F.concat(F.substr(digits, F.lit(1), F.length(digits) - local),
                                                                _permute_digits(F.right(digits, local), key, "phone"))))
            .otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with pseudonyms in ``text_col``, and the name of a new column with how many values changed.

    A null text stays null. All other columns and rows are returned as they are.
    """
    name, found, marked = (free_name(docs, n) for n in ("n_replaced", "personal_values", "marked_text"))
    text, read = F.col(text_col), F.col(marked)
    # Most texts hold neither an @ nor two digits, and need no closer look.
    values = F.when(text.rlike(r"@|\d\D?\d"), F.regexp_extract_all(read, F.lit(PERSONAL), F.lit(0)))
    plain = F.transform(values, lambda v: F.translate(v, _MARK, ""))
    changed = F.transform(plain, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    between = F.split(read, PERSONAL, -1)
    filled = F.array_join(F.zip_with(between, F.col(found), lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
    return (docs.withColumn(marked, F.when(text.rlike(_CARD_START), _mark_cards(text)).otherwise(text))
            .withColumn(found, changed)
            .withColumn(name, F.coalesce(F.size(F.filter(found, lambda v: v["old"] != v["new"])), F.lit(0)))
            .withColumn(text_col, F.when(F.col(name) > 0, filled).otherwise(text))
            .drop(found, marked)), name
