"""Pseudonyms for personal data in texts that keep the data's format.

Card numbers, phone numbers, social security numbers, IP addresses and dates are
found by pattern and checked. Each is then permuted among all values of its own
format by a Feistel network under a secret key: digits stay digits in the same
places, a card number stays a valid card number and a date a real date. Equal
values get equal pseudonyms in every document, different values never collide, and
whoever has the key can undo it. E-mail addresses and credentials have no such
format; they are replaced by keyed hashes, which link equal values too.

Everything here is built-in column functions; a text is one row throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
EARLY_DAYS, LATE_DAYS = (2472, 12), (216, 211)
"""Dates from 1900 to 2105 up to the 12th of a month, and all later ones, as tables of rows and columns."""
_CARD_FOLLOWS = r"[ -](?:\d{4}[ -]\d{4}[ -]\d{4}(?![ -]?\d{4})|\d{6}[ -]\d{5}(?!\d))"
"""The rest of a card number after its first four digits."""

PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[\w-]++(?:\.[\w-]++)++",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "date": r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d)",
    "phone": (rf"(?<![\w+])(?:\+\d{{1,3}}[ -]?\(?\d{{2,4}}\)?(?:(?![ -]\d{{4}}{_CARD_FOLLOWS})[ -]?\d{{2,4}}){{2,3}}|"
              r"\(\d{3}\) ?\d{3}[-. ]\d{4}|"
              rf"\d{{3}}-\d{{3}}-\d{{4}}|\d{{3}}\.\d{{3}}\.\d{{4}}|\d{{3}} \d{{3}} \d{{4}}(?!{_CARD_FOLLOWS}))(?!\d)"),
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "credential": (r"(?<!\w)(?:(?i:password|passwd|pwd|token|secret|api[_-]?key)[\x22']?\s{0,3}[=:]\s{0,3}[\x22']?"
                   r"[\w+/.~-]{6,}+|AKIA[0-9A-Z]{16}(?!\w))"),
}
_GROUP = r"\d++(?!\w|-(?!\d))"
_OTHER = "|".join(PATTERNS[kind] for kind in ("email", "ip", "date", "phone", "ssn"))
# A whole row of digit groups, up to other personal data: a card may have numbers next to it.
PATTERNS["card"] = rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}}){_GROUP}(?:[ -](?!{_OTHER}){_GROUP})*+"
ANY = "|".join(PATTERNS.values())


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _keyed(key: str, *parts: Column | str) -> Column:
    """Hexadecimal keyed hash of the parts."""
    text = F.concat_ws(":", *(F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts))
    inner = F.sha2(F.concat(F.lit(f"{key}/inner/"), text), 256)
    return F.sha2(F.concat(F.lit(f"{key}/outer/"), inner), 256)


def permuted(left: Column, right: Column, rows: Column, columns: Column, key: str, kind: str,
             undo: bool = False) -> Column:
    """Permute the cells of a table: (left < rows, right < columns) to another such pair.

    Every round shifts one coordinate by a keyed hash of the other, which can be
    undone, so no two cells get the same place.
    """
    def turn(cell: Column, i: Column) -> Column:
        shift = lambda of: F.conv(F.substring(_keyed(key, kind, rows, columns, i, of), 1, 15), 16, 10).cast("long")
        by = lambda value, of, size: F.pmod(value - shift(of) % size if undo else value + shift(of) % size, size)
        even = i % 2 == 0
        return F.struct(F.when(even, by(cell.left, cell.right, rows)).otherwise(cell.left).alias("left"),
                        F.when(even, cell.right).otherwise(by(cell.right, cell.left, columns)).alias("right"))
    order = F.array(*(F.lit(i) for i in (reversed(range(ROUNDS)) if undo else range(ROUNDS))))
    return F.aggregate(order, F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")), turn)


def permuted_digits(digits: Column, key: str, kind: str, undo: bool = False) -> Column:
    """Permute a string of 2 to 36 digits among all strings of its length."""
    def run(value: Column) -> Column:
        half = (F.length(value) / 2).cast("int")
        rest = F.length(value) - half
        size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
        cell = permuted(F.substring(value, F.lit(1), half), F.substring(value, half + 1, rest), size(half), size(rest),
                        key, kind, undo)
        return _once(cell, lambda c: F.concat(F.lpad(c.left.cast("string"), half, "0"),
                                              F.lpad(c.right.cast("string"), rest, "0")))
    return _once(digits, run)


def luhn_digit(body: Column) -> Column:
    """The check digit that makes ``body`` a valid card number."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    total = F.aggregate(F.transform(F.split(F.reverse(body), ""), lambda d, i: F.when(
        i % 2 == 0, F.get(doubled, d.cast("int"))).otherwise(d.cast("int"))), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    def put(state: Column, char: Column) -> Column:
        digit = char.rlike(r"\d")
        return F.struct((state.at + digit.cast("int")).alias("at"), F.concat(
            state.text, F.when(digit, F.substring(state.digits, state.at, F.lit(1))).otherwise(char)).alias("text"),
            state.digits.alias("digits"))
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"), digits.alias("digits"))
    return F.aggregate(F.split(value, ""), start, put, lambda state: state.text)


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (
        F.substring(digits, -1, 1) == luhn_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)))


def _card(value: Column, key: str, undo: bool) -> Column:
    def run(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return _in_place(value, _once(permuted_digits(body, key, "card", undo), lambda b: F.concat(b, luhn_digit(b))))
    return _once(_digits(value), run)


def _groups(value: Column) -> Column:
    """Digit groups, each with the separator after it."""
    return F.split(value, "(?<=[ -])")


def _card_places(groups: Column) -> Column:
    """First group and number of groups of every valid card: all groups together or else, from the left, the shortest."""
    joined = lambda at, n: _digits(F.array_join(F.slice(groups, at + 1, n), ""))
    place = lambda at, n: F.struct(at.cast("int").alias("at"), n.cast("int").alias("n"))
    size = F.size(groups)
    none = F.array().cast("array<struct<at:int,n:int>>")

    def scan(lengths: Column) -> Column:
        def take(state: Column, at: Column) -> Column:
            n = F.get(lengths, at)
            return F.when((at >= state.free) & n.isNotNull(), F.struct(
                (at + n).alias("free"), F.concat(state.places, F.array(place(at, n))).alias("places"))).otherwise(state)
        start = F.struct(F.lit(0).alias("free"), none.alias("places"))
        return F.aggregate(F.sequence(F.lit(0), size - 1), start, take, lambda state: state.places)
    lengths = F.transform(F.sequence(F.lit(0), size - 1), lambda at: F.get(F.filter(
        F.sequence(F.lit(1), F.least(F.lit(19), size - at)), lambda n: _once(joined(at, n), _is_card)), F.lit(0)))
    return F.when((size <= 19) & _once(joined(F.lit(0), size), _is_card), F.array(place(F.lit(0), size))).otherwise(
        _once(lengths, scan))


def _cards(value: Column, key: str, undo: bool) -> Column:
    """Permute the valid cards in a row of digit groups.

    Next to other numbers a pseudonym can, by chance, form another valid card.
    It is then set apart by a further space, so that undo finds it.
    """
    def run(groups: Column, places: Column) -> Column:
        def piece(place: Column, i: Column) -> Column:
            before = F.when(i > 0, _once(F.get(places, i - 1), lambda p: p.at + p.n)).otherwise(0)
            return F.struct(F.array_join(F.slice(groups, before + 1, place.at - before), "").alias("before"),
                            _card(F.array_join(F.slice(groups, place.at + 1, place.n), ""), key, undo).alias("card"))

        def put(pieces: Column) -> Column:
            end = _once(F.element_at(places, -1), lambda p: p.at + p.n)
            rest = F.array_join(F.slice(groups, end + 1, F.size(groups)), "")
            close = F.concat(F.array_join(F.transform(pieces, lambda p: F.concat(p.before, p.card)), ""), rest)
            apart = F.concat(F.array_join(F.transform(pieces, lambda p: F.concat(
                p.before, F.when(p.before != "", " ").otherwise(""), F.regexp_replace(p.card, "([ -])$", " $1"))), ""), rest)
            return close if undo else _once(close, lambda text: F.when(
                _once(_groups(text), _card_places) == places, text).otherwise(apart))
        return _once(F.transform(places, piece), put)
    return _once(_groups(value), lambda groups: _once(_card_places(groups), lambda places: F.when(
        F.size(places) > 0, run(groups, places)).otherwise(value)))


def _phone(value: Column, key: str, undo: bool) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ (-])", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _in_place(number, permuted_digits(_digits(number), key, "phone", undo)))


def _ip(value: Column, key: str, undo: bool) -> Column:
    def run(octets: Column) -> Column:
        part = lambda i: F.get(octets, F.lit(i)).cast("int")
        cell = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, "ip", undo)
        return _once(cell, lambda c: F.concat_ws(".", *(x.cast("string") for side in (c.left, c.right)
                                                        for x in (F.floor(side / 256), side % 256))))
    return _once(F.split(value, r"\."), run)


def _moved_day(day: Column, key: str, undo: bool) -> Column:
    """Permute dates up to the 12th of a month among themselves, and later ones too.

    So a date that can only be read month first stays one.
    """
    first = F.lit(FIRST_DAY).cast("date")
    start = lambda month: F.datediff(F.add_months(first, month), first)
    late = F.dayofmonth(day) > 12
    month = (F.year(day) - 1900) * 12 + F.month(day) - 1
    number = F.when(late, F.datediff(day, first) - 12 * (month + 1)).otherwise(month * 12 + F.dayofmonth(day) - 1)
    rows, columns = (F.when(late, a).otherwise(b) for a, b in zip(LATE_DAYS, EARLY_DAYS, strict=True))

    def late_day(number: Column) -> Column:
        # Months have 18.44 late days on average, so the month is the guessed one or next to it.
        guess = F.floor(number / 18.4369).cast("int")
        month = F.array_max(F.filter(F.sequence(guess - 1, guess + 1), lambda m: start(m) - 12 * m <= number))
        return _once(month, lambda m: F.date_add(first, number + 12 * (m + 1)))
    cell = _once(number, lambda n: permuted(F.floor(n / columns), n % columns, rows, columns, key, "date", undo))
    return _once(cell, lambda c: F.when(late, _once((c.left * LATE_DAYS[1] + c.right).cast("int"), late_day)).otherwise(
        F.date_add(F.add_months(first, c.left.cast("int")), c.right.cast("int"))))


def _date(value: Column, key: str, undo: bool) -> Column:
    """Dates with slashes or dots are day first or, where that is no real date, month first."""
    read = lambda day, month: F.concat_ws("-", F.substring(value, 7, 4), F.substring(value, month, 2),
                                          F.substring(value, day, 2)).try_cast("date")
    written = F.when(value.contains("-"), F.struct(value.try_cast("date").alias("day"), F.lit("yyyy-MM-dd").alias("style"))).when(
        read(1, 4).isNotNull(), F.struct(read(1, 4).alias("day"), F.lit("dd-MM-yyyy").alias("style"))).otherwise(
        F.struct(read(4, 1).alias("day"), F.lit("MM-dd-yyyy").alias("style")))

    def run(date: Column) -> Column:
        moved = _once(_moved_day(date.day, key, undo), lambda day: F.when(
            date.style == "yyyy-MM-dd", F.date_format(day, "yyyy-MM-dd")).when(
            date.style == "dd-MM-yyyy", F.date_format(day, "dd-MM-yyyy")).otherwise(F.date_format(day, "MM-dd-yyyy")))
        return F.when(F.year(date.day).between(1900, 2105), F.when(value.contains("-"), moved).otherwise(
            F.regexp_replace(moved, F.lit("-"), F.substring(value, 3, 1)))).otherwise(value)
    return _once(written, run)


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """The pseudonym of one found value; values that fail their check stay as they are.

    With ``undo`` it gives back the original, except for e-mail addresses and
    credentials, whose hashes cannot be reversed.
    """
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    label = F.regexp_extract(value, r"^(?:\w+[-_]?\w*[\x22']?\s*[=:]\s*[\x22']?)?", 0)
    secret = F.substring(value, F.length(label) + 1, F.length(value))
    hashed = F.substring(_keyed(key, "credential", secret), F.lit(1), F.least(F.length(secret), F.lit(64)))
    email = F.concat(F.lit("user-"), F.substring(_keyed(key, "email", F.lower(value)), 1, 20), F.lit("@example.invalid"))
    return (F.when(is_a("email"), value if undo else email)
            .when(is_a("ip"), _ip(value, key, undo))
            .when(is_a("date"), _date(value, key, undo))
            .when(is_a("ssn"), _in_place(value, permuted_digits(_digits(value), key, "ssn", undo)))
            .when(is_a("phone"), _phone(value, key, undo))
            .when(value.rlike(r"^\d[\d -]*$"), _cards(value, key, undo))
            .otherwise(value if undo else F.concat(label, hashed)))


def pseudonymize(documents: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """Replace personal data in ``text``; all other columns and rows stay as they are.

    ``key`` is the secret; the same key gives the same pseudonyms everywhere.
    Null texts stay null, and texts without such data are unchanged. An empty
    table gives an empty result.
    """
    found = F.regexp_extract_all("text", F.lit(f"({ANY})"), 1)
    between = F.split("text", ANY, -1)
    parts = F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key, undo)),
                       lambda plain, name: F.concat(plain, F.coalesce(name, F.lit(""))))
    return documents.withColumn("text", F.when(F.col("text").rlike(ANY), F.array_join(parts, "")).otherwise(F.col("text")))
