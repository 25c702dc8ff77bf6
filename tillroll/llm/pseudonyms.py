"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IPv4 addresses, dates and the names in mail addresses
are replaced by others of the same form. A keyed Feistel network permutes each kind within its own domain:
equal values get equal pseudonyms in every document, different values stay different, and a pseudonym is as
valid as what it replaces. Numbers that fail validation (a 16-digit number without a right check digit, a
30 February) are no such data and stay as they are.

All of it is column expressions. Texts without a digit or an ``@`` are passed through after one short scan.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names the session setting that holds the secret key; who has the key can link and search pseudonyms.
KEY_SETTING = "spark.tillroll.pseudonymKey"
ROUNDS = 8

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CARD = r"\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{13,19}"
PHONE = r"(?:\+?\d{1,2}[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}|(?:\+?\d{1,2}[ .-])?\d{3}[.-]\d{3}[.-]\d{4}"
SOCIAL_SECURITY = r"\d{3}-\d{2}-\d{4}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
#: Stands alone: no word character before it, and neither one nor a further group of digits behind it.
ANY = rf"(?<![\w.%+@-])(?:{EMAIL}|(?:{PHONE}|{CARD}|{SOCIAL_SECURITY}|{ADDRESS}|{DATE})(?![\w@]|[.-]\d))"

#: Dates from 1900 to 2099 are permuted; their number is the product of these two.
_DATE_DOMAIN = (17, 4297)
_FIRST_DATE = "1900-01-01"


def _draw(key: Column, *parts: Column) -> Column:
    """A keyed hash of the parts as an integer of 60 bits."""
    text = F.concat_ws("|", key, *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permute(key: Column, kind: str, high: Column, low: Column, highs, lows) -> Column:
    """A keyed permutation of the pairs below (highs, lows), as a struct with the fields ``a`` and ``b``.

    Each round adds a hash of one half to the other, modulo that half's own size, and swaps them.
    """
    whole = lambda x: (x if isinstance(x, Column) else F.lit(x)).cast("long")
    state = lambda a, b, size_a, size_b: F.struct(a.alias("a"), b.alias("b"), size_a.alias("size_a"), size_b.alias("size_b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), state(whole(high), whole(low), whole(highs), whole(lows)),
        lambda s, r: state(s["b"], F.pmod(s["a"] + _draw(key, F.lit(kind), r, s["b"]), s["size_a"]),
                           s["size_b"], s["size_a"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _padded(number: Column, width) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled and its own digits added up."""
    values = F.transform(F.reverse(F.split(digits, "(?<=.)(?=.)")), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _with_separators(digits: Column, shape: Column) -> Column:
    """Card digits in groups of four where the original had separators."""
    mark = F.regexp_extract(shape, r"^\d+([ -])", 1)
    return F.regexp_replace(digits, F.lit(r"(\d{4})(?=\d)"), F.concat(F.lit("$1"), mark))


def _card(key: Column, match: Column) -> Column:
    digits = _digits(match)
    body, high = F.length(digits) - 1, F.floor((F.length(digits) - 1) / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permute(key, "card", F.left(digits, high), F.substr(digits, high + 1, body - high), power(high), power(body - high))
    new = F.concat(_padded(pair["a"], high), _padded(pair["b"], body - high))
    check = F.pmod(-_luhn_sum(F.concat(new, F.lit("0"))), F.lit(10))
    marked = F.when(match.rlike("[ -]"), _with_separators(F.concat(new, check.cast("string")), match))
    return F.when(_luhn_sum(digits) % 10 == 0, F.coalesce(marked, F.concat(new, check.cast("string"))))


def _code_place(code: Column) -> tuple[Column, Column, Column]:
    """Is a three-digit code one that telephone numbers use, which place has it among those that are, or aren't, and how many are there?

    Area codes and exchanges start with 2 to 9 and don't end in 11.
    """
    first, rest = F.floor(code / 100), code % 100
    used = (first >= 2) & (rest != 11)
    place = F.when(used, (first - 2) * 99 + rest - F.when(rest > 11, 1).otherwise(0)).otherwise(F.when(first < 2, code).otherwise(198 + first))
    return used, place, F.when(used, 792).otherwise(208)


def _code_at(place: Column, used: Column) -> Column:
    rest = place % 99
    return F.when(used, (F.floor(place / 99) + 2) * 100 + rest + F.when(rest >= 11, 1).otherwise(0)).otherwise(
        F.when(place < 200, place).otherwise((place - 198) * 100 + 11))


def _phone(key: Column, match: Column) -> Column:
    """The last ten digits change; country code and punctuation stay. Codes in use stay codes in use."""
    digits = F.right(_digits(match), F.lit(10))
    area_used, area, areas = _code_place(F.substring(digits, 1, 3).cast("long"))
    exchange_used, exchange, exchanges = _code_place(F.substring(digits, 4, 3).cast("long"))
    pair = permute(key, "phone", area, exchange * 10 ** 4 + F.substring(digits, 7, 4).cast("long"), areas, exchanges * 10 ** 4)
    marks = [F.regexp_extract(match, r"^(.*?)\d{3}(\D+)\d{3}(\D+)\d{4}$", k) for k in (1, 2, 3)]
    return F.concat(marks[0], _padded(_code_at(pair["a"], area_used), 3), marks[1],
                    _padded(_code_at(F.floor(pair["b"] / 10 ** 4), exchange_used), 3), marks[2], _padded(pair["b"] % 10 ** 4, 4))


def _social_security(key: Column, match: Column) -> Column:
    """Areas 001-665 and 667-899, groups 01-99 and serials 0001-9999 are in use."""
    area, group, serial = (F.split_part(match, F.lit("-"), F.lit(k)).cast("long") for k in (1, 2, 3))
    pair = permute(key, "ssn", area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, 898, 99 * 9999)
    new_area = pair["a"] + F.when(pair["a"] >= 665, 2).otherwise(1)
    new = F.concat_ws("-", _padded(new_area, 3), _padded(F.floor(pair["b"] / 9999) + 1, 2), _padded(pair["b"] % 9999 + 1, 4))
    return F.when((area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0), new)


def _address(key: Column, match: Column) -> Column:
    parts = [F.split_part(match, F.lit("."), F.lit(k)).cast("long") for k in (1, 2, 3, 4)]
    pair = permute(key, "ip", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 1 << 16, 1 << 16)
    octets = [part for half in ("a", "b") for part in (F.floor(pair[half] / 256), pair[half] % 256)]
    return F.when(F.greatest(*parts) < 256, F.concat_ws(".", *[o.cast("string") for o in octets]))


def _date(key: Column, match: Column, layout: str) -> Column:
    day = F.datediff(F.to_date(F.try_to_timestamp(match, F.lit(layout))), F.lit(_FIRST_DATE).cast("date"))
    highs, lows = _DATE_DOMAIN
    pair = permute(key, "date", F.floor(day / lows), day % lows, highs, lows)
    new = F.date_add(F.lit(_FIRST_DATE).cast("date"), (pair["a"] * lows + pair["b"]).cast("int"))
    return F.when((day >= 0) & (day < highs * lows), F.date_format(new, layout))


def _email(key: Column, match: Column) -> Column:
    """Letters and digits before the ``@`` are shifted within their own class, whatever their case."""
    name = F.substring_index(match, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")
    code = lambda a: (F.conv(a, 16, 10)).cast("int")

    def shift(part: Column, other: Column, r: Column) -> Column:
        noise = F.sha2(F.concat_ws("|", key, F.lit("mail"), r.cast("string"), F.length(part).cast("string"), F.lower(other)), 256)
        turned = lambda c, first, size, i: F.char(F.lit(ord(first)) + F.pmod(
            F.ascii(c) - ord(first) + code(F.substr(noise, F.pmod(i, F.lit(16)) * 4 + 1, F.lit(4))), F.lit(size)))
        return F.array_join(F.transform(F.split(part, "(?<=.)(?=.)"), lambda c, i: F.when(
            c.between("a", "z"), turned(c, "a", 26, i)).when(c.between("A", "Z"), turned(c, "A", 26, i)).when(
            c.between("0", "9"), turned(c, "0", 10, i)).otherwise(c)), "")

    state = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    pair = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)),
                       state(F.left(name, half), F.substr(name, half + 1, F.length(name) - half)),
                       lambda s, r: state(s["b"], shift(s["a"], s["b"], r)))
    return F.concat(pair["a"], pair["b"], F.substr(match, F.length(name) + 1, F.length(match)))


def _pseudonym(key: Column, match: Column) -> Column:
    whole = lambda pattern: match.rlike(f"^(?:{pattern})$")
    kinds = (
        (match.contains("@"), _email(key, match)),
        (whole(ADDRESS), _address(key, match)),
        (whole(r"\d{4}-\d{2}-\d{2}"), _date(key, match, "yyyy-MM-dd")),
        (whole(r"\d{2}\.\d{2}\.\d{4}"), _date(key, match, "dd.MM.yyyy")),
        # The month comes first, unless only the other order makes a date.
        (whole(r"\d{2}/\d{2}/\d{4}"), F.coalesce(_date(key, match, "MM/dd/yyyy"), _date(key, match, "dd/MM/yyyy"))),
        (whole(SOCIAL_SECURITY), _social_security(key, match)),
        (whole(CARD), _card(key, match)),
    )
    chosen = reduce(lambda chain, kind: chain.when(*kind), kinds[1:], F.when(*kinds[0]))
    return F.coalesce(chosen.otherwise(_phone(key, match)), match)


def pseudonymize(text: Column, key: Column) -> Column:
    """``text`` with personal data replaced; null stays null, and text without such data is unchanged."""
    between, found = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    rebuilt = F.array_join(F.zip_with(between, found, lambda plain, match: F.concat(
        plain, F.when(match.isNull(), "").otherwise(_pseudonym(key, match)))), "")
    return F.when(text.rlike("[0-9@]") & text.rlike(ANY), rebuilt).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The secret key from the session.

    A session without one gets a random key of its own: equal values are then linked within this session only, and
    nobody can undo the pseudonyms later.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymize_documents(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with all their columns and rows, personal data in ``text`` replaced.

    ``n_chars``, where it exists, is left alone: lengths change only where an IPv4 address does.
    """
    return documents.withColumn("text", pseudonymize(F.col("text"), F.lit(key)))


def run_pseudonymize_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents``, with a flag that says which texts changed."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    new = pseudonymize(F.col("text"), F.lit(session_key(spark)))
    columns = [new.alias(name) if name == "text" else F.col(name) for name in documents.columns]
    return documents.select(*columns, (~new.eqNullSafe(F.col("text"))).alias("changed"))
