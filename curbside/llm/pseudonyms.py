"""Format-preserving pseudonyms for personal data.

Card, account, phone and social security numbers, network addresses, dates and mail
addresses are found by pattern and validated. Each valid value is then permuted within the
set of values of its own format by a keyed Feistel network: a card number
becomes another card number of the same length with a right check digit, a date
another date, written with the same separators. The permutation depends on the
key and the kind alone, so equal values get equal pseudonyms in all documents
and different values never meet.

Only built-in column functions are used. Documents without a candidate are
passed on after one pattern search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.text import body

ROUNDS = 8
#: Days from 1600-01-01 are permuted in blocks of 250 * 292 (about 200 years).
DAY_HALVES = (250, 292)

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|(?<![\d.-])\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d/-]|\.\d)"
#: Numbers of other countries, with a + and up to 15 digits.
ABROAD = r"(?<![\w+])\+[1-9](?:[ .()/-]{0,3}\d){7,14}(?!\d)"
#: United States social security numbers.
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: International bank account numbers, unbroken or in groups of four.
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
#: Network addresses of eight groups; a double colon stands for groups of zeros.
ADDRESS6 = (r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])")
OTHERS = "|".join((MAIL, ADDRESS6, ADDRESS, DATE, SOCIAL, PHONE, ABROAD))
#: Neighbouring numbers of 13 digits or more in all. Cards among them are unbroken or
#: grouped as usual, or else grouped in any way.
NUMBERS = rf"(?<![\d.-])(?=\d(?:[ -]?\d){{12}})\d(?:\d|[ -](?!{OTHERS})\d)*+-?+"
USUAL_CARD = r"(?<![\d.-])(?=(\d{13,19}(?![\d-])|\d{4}(?:[ -]\d{4}){3}(?![\d-])|\d{4}[ -]\d{6}[ -]\d{4,5}(?![\d-])))"
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
ANY = f"{ACCOUNT}|{OTHERS}|{NUMBERS}"
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _keystream(key: str, tweak: str, turn: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the kind, the round and one half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), turn.cast("string"), half.cast("string")), 256)


def _div(a: Column, b: Column | int) -> Column:
    """Whole-number division of longs, exact beyond 2 ** 53."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def permute_number(n: Column, left: Column | int, right: Column | int, key: str, tweak: str) -> Column:
    """A keyed permutation of 0 .. left * right - 1, by a Feistel network whose
    halves count modulo ``left`` and ``right`` (each at most 10 ** 9)."""
    left, right = (x.cast("long") if isinstance(x, Column) else F.lit(x).cast("long") for x in (left, right))

    def shift(turn, half):
        return F.conv(F.substring(_keystream(key, tweak, turn, half), 1, 15), 16, 10).cast("long")

    def turn(s, i):
        return F.struct(
            F.when(i % 2 == 0, (s["l"] + shift(i, s["r"]) % left) % left).otherwise(s["l"]).alias("l"),
            F.when(i % 2 == 1, (s["r"] + shift(i, s["l"]) % right) % right).otherwise(s["r"]).alias("r"))

    start = F.struct((_div(n, right) % left).alias("l"), (n % right).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * right + s["r"])


def permute_letters(value: Column, key: str, tweak: str, hexadecimal: bool = False) -> Column:
    """A keyed permutation of the texts of one shape: digits stay digits, small
    and capital letters stay such, everything else stays as it is. ``hexadecimal``:
    small hexadecimal digits stay such, instead."""
    def shifted(part, stream):
        def one(c, i):
            by = F.conv(F.substr(stream, (i % 30) * 2 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(c)
            if hexadecimal:
                return F.when(c.rlike("[0-9a-f]"), F.lower(F.conv(((F.conv(c, 16, 10).cast("int") + by) % 16).cast("string"), 10, 16))).otherwise(c)
            return (F.when(c.rlike("[0-9]"), F.char((code - 48 + by) % 10 + 48))
                    .when(c.rlike("[a-z]"), F.char((code - 97 + by) % 26 + 97))
                    .when(c.rlike("[A-Z]"), F.char((code - 65 + by) % 26 + 65)).otherwise(c))
        return F.array_join(F.transform(F.filter(F.split(part, ""), lambda c: c != ""), one), "")

    def turn(s, i):
        return F.struct(
            F.when(i % 2 == 0, shifted(s["l"], _keystream(key, tweak, i, s["r"]))).otherwise(s["l"]).alias("l"),
            F.when(i % 2 == 1, shifted(s["r"], _keystream(key, tweak, i, s["l"]))).otherwise(s["r"]).alias("r"))

    half = F.floor((F.length(value) + 1) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def _check_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; ``doubled``: 0 if the last digit is doubled, 1 if the one before it is."""
    def add(total, x):
        d = x["d"] * F.when((F.length(digits) - 1 - x["i"]) % 2 == doubled, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    each = F.transform(F.filter(F.split(digits, ""), lambda c: c != ""),
                       lambda c, i: F.struct(c.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(each, F.lit(0), add)


def _laid_out(pattern: Column, digits: Column) -> Column:
    """``digits`` put in the places of the digits of ``pattern``."""
    return F.array_join(F.transform(F.filter(F.split(pattern, ""), lambda c: c != ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(digits, F.length(F.regexp_replace(F.substr(pattern, F.lit(1), i + 1), "[^0-9]", "")),
                                   F.lit(1))).otherwise(c)), "")


def _card(m: Column, key: str) -> Column:
    digits = F.regexp_replace(m, "[^0-9]", "")
    free = F.length(digits) - 1
    low = F.floor(free / 2)
    number = permute_number(F.substr(digits, F.lit(1), free).cast("long"), F.pow(F.lit(10), free - low),
                            F.pow(F.lit(10), low), key, "card")
    payload = F.call_function("lpad", number.cast("string"), free, F.lit("0"))
    return _laid_out(m, F.concat(payload, ((10 - _check_sum(payload, 0) % 10) % 10).cast("string")))


def _cards(m: Column, key: str) -> Column:
    """Neighbouring numbers with the valid cards among them replaced, and how many those are."""
    found = F.concat(F.regexp_extract_all(m, F.lit(USUAL_CARD), F.lit(1)), F.regexp_extract_all(m, F.lit(CARD), F.lit(0)))
    valid = F.filter(found, lambda c: _check_sum(F.regexp_replace(c, "[^0-9]", ""), 1) % 10 == 0)

    def replaced(s, c):
        # What overlaps an earlier card is no longer there.
        return F.when(s["text"].contains(c), F.struct(
            F.overlay(s["text"], _card(c, key), F.call_function("locate", c, s["text"])).alias("text"), (s["n"] + 1).alias("n"))
            ).otherwise(s)
    return F.aggregate(valid, F.struct(m.alias("text"), F.lit(0).alias("n")), replaced)


def _phone(m: Column, key: str) -> Column:
    """All digits but the country code are permuted."""
    digits = F.regexp_replace(m, "[^0-9]", "")
    code = F.when(m.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(F.length(digits) - 10)
    free = F.length(digits) - code
    low = F.floor(free / 2)
    new = permute_number(F.substr(digits, code + 1).cast("long"), F.pow(F.lit(10), free - low), F.pow(F.lit(10), low), key, "phone")
    return _laid_out(m, F.concat(F.substr(digits, F.lit(1), code), F.call_function("lpad", new.cast("string"), free, F.lit("0"))))


def _octets(m: Column) -> Column:
    return F.transform(F.split(m, r"\."), lambda x: x.cast("long"))


def _address(m: Column, key: str) -> Column:
    value = F.aggregate(_octets(m), F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    n = permute_number(value, 65_536, 65_536, key, "address")
    return F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)])


def _date(m: Column, key: str) -> Column:
    """NULL if ``m`` is no date. With slashes the month comes first, unless only the day can."""
    first, block = F.lit("1600-01-01").cast("date"), DAY_HALVES[0] * DAY_HALVES[1]

    def moved(form):
        since = F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), first).cast("long")
        within = F.pmod(since, F.lit(block).cast("long"))
        new = permute_number(within, *DAY_HALVES, key, "date")
        return F.date_format(F.date_add(first, (since - within + new).cast("int")), form)

    return (F.when(m.contains("-"), moved("yyyy-MM-dd")).when(m.contains("."), moved("dd.MM.yyyy"))
            .otherwise(F.coalesce(moved("MM/dd/yyyy"), moved("dd/MM/yyyy"))))


def _mail(m: Column, key: str) -> Column:
    """The part before the @ is permuted; the domain stays."""
    return F.concat(permute_letters(F.substring_index(m, "@", 1), key, "mail"), F.lit("@"), F.substring_index(m, "@", -1))


def _social(m: Column, key: str) -> Column:
    """NULL for numbers that are never given out: the first part runs from 001 to 899
    without 666, the others from 1."""
    area, group, serial = (F.substr(m, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    number = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    new = permute_number(number * 9999 + serial - 1, 898 * 99, 9999, key, "social")
    first = _div(new, 9999 * 99) + 1
    text = F.format_string("%03d-%02d-%04d", first + F.when(first > 665, 1).otherwise(0), _div(new, 9999) % 99 + 1, new % 9999 + 1)
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), text)


def _account(m: Column, key: str) -> Column:
    """NULL if the check digits are wrong. The country stays, the rest is permuted."""
    def rest(own, check):
        """What the number leaves when divided by 97."""
        digits = F.transform(F.filter(F.split(F.concat(own, F.substr(m, F.lit(1), F.lit(2)), check), ""), lambda c: c != ""),
                             lambda c: F.conv(c, 36, 10).cast("int"))
        return F.aggregate(digits, F.lit(0), lambda a, d: (a * F.when(d > 9, 100).otherwise(10) + d) % 97)

    own = F.replace(F.substr(m, F.lit(5)), F.lit(" "))
    new = permute_letters(F.substr(m, F.lit(5)), key, "account")
    check = F.call_function("lpad", (98 - rest(F.replace(new, F.lit(" ")), F.lit("00"))).cast("string"), F.lit(2), F.lit("0"))
    return F.when(rest(own, F.substr(m, F.lit(3), F.lit(2))) == 1, F.concat(F.substr(m, F.lit(1), F.lit(2)), check, new))


def pseudonym(value: Column, key: str) -> Column:
    """``text, n``: one candidate with its values replaced, and how many were valid in their format."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    one = (F.when(value.contains("@"), _mail(value, key))
           .when(value.rlike(f"^(?:{ADDRESS})$"),
                 F.when(F.forall(_octets(value), lambda x: x < 256), _address(value, key)))
           .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
           .when(value.rlike(f"^(?:{SOCIAL})$"), _social(value, key))
           .when(value.contains(":"), permute_letters(F.lower(value), key, "address6", hexadecimal=True))
           .when(value.rlike("^[A-Z]"), _account(value, key))
           .otherwise(_phone(value, key)))
    several = (~value.rlike("[@:]") & ~value.startswith("+") & (digits > 12)
               & F.when(value.rlike("^[A-Z]"), _account(value, key).isNull()).otherwise(True))
    return F.when(several, _cards(value, key)).otherwise(F.transform(F.array(one), lambda new: F.struct(
        F.coalesce(new, value).alias("text"), F.when(new.isNull(), 0).otherwise(1).alias("n")))[0])


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by pseudonyms, and
    ``n_pseudonyms``, the number of values replaced (it takes the place of a
    column of that name).

    Every column else and every row stays as it is, repeated rows and NULL ids
    included. NULL texts stay NULL and count 0, like empty ones. Candidates that
    fail validation (a wrong check digit, the 30th of February) stay unchanged.
    Of dates with slashes, those with the day first can get the pseudonym of one
    with the month first; elsewhere different values get different pseudonyms.
    """
    text = body(text_col)
    found = F.when(text.rlike(ANY), F.transform(
        F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: pseudonym(m, key)))
    marked = docs.withColumn("__found", found)
    between = F.zip_with(F.split(text, ANY, -1), F.col("__found"), lambda a, m: F.concat(
        a, F.coalesce(m["text"], F.lit(""))))
    count = F.aggregate("__found", F.lit(0), lambda n, m: n + m["n"])
    return (marked.withColumn("n_pseudonyms", F.when(F.col("__found").isNull(), 0).otherwise(count).cast("long"))
            .withColumn(text_col, F.when(F.col("__found").isNull(), F.col(text_col)).otherwise(F.array_join(between, "")))
            .drop("__found"))
