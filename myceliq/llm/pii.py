"""Format-preserving pseudonyms for personal data in text.

Numbers that pass the checks of their kind, and dates, are permuted within their format by a keyed
Feistel network: a card number becomes another valid card number, a date another date. The
permutation depends on the key only, so equal values stay equal in all documents and, with the
key, can be turned back. Everything runs as built-in functions on columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Looks for the digit first: what stands before it is costly to test at every character of a text.
EDGE = r"(?=\d)(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Starts only where a name can, and never goes back into it, so that long runs without spaces take linear time.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
SECRET = r"(?<=[\"'=: ])[0-9a-fA-F]{32,64}(?=[\"'\s]|$)"
ADDRESS = rf"{EDGE}(?<!\.){OCTET}(?:\.{OCTET}){{3}}{END}(?!\.\d)"
DATE = rf"{EDGE}(?:\d{{4}}-\d{{2}}-\d{{2}}|\d{{2}}[./]\d{{2}}[./]\d{{4}}){END}"
PHONE = r"(?=\+)(?<!\d)\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
SOCIAL = rf"{EDGE}\d{{3}}-\d{{2}}-\d{{4}}{END}"
CARD = rf"{EDGE}\d(?:[ -]?\d){{12,18}}{END}"
#: Days that are permuted among each other, a product of both halves of the network.
DAYS = (250, 292)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, back: bool = False) -> Column:
    """Permute pairs of whole numbers, left below sizes[0] and right below sizes[1]; ``back`` undoes it."""
    sign = -1 if back else 1

    def mix(value: Column, turn: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long")

    def turned(halves: Column, turn: Column) -> Column:
        one = F.struct(F.pmod(halves["l"] + sign * mix(halves["r"], turn), sizes[0]).alias("l"), halves["r"].alias("r"))
        other = F.struct(halves["l"].alias("l"), F.pmod(halves["r"] + sign * mix(halves["l"], turn), sizes[1]).alias("r"))
        return F.when(turn % 2 == 0, one).otherwise(other)

    turns = F.sequence(F.lit(ROUNDS - 1), F.lit(0), F.lit(-1)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(turns, F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), turned)


def permuted_digits(digits: Column, key: str, back: bool = False) -> Column:
    """Another string of as many digits, from 2 to 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest))
    halves = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest), sizes, key, back)
    return _with(halves, lambda h: F.concat(F.lpad(h["l"].cast("string"), half, "0"), F.lpad(h["r"].cast("string"), rest, "0")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def check_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits; a valid number's is a multiple of ten."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int") * (1 + place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one, whatever stands between them."""
    place = lambda i: F.length(_digits(F.substr(value, F.lit(1), i)))
    character = lambda i: F.when(F.substr(value, i, F.lit(1)).rlike(r"\d"), F.substr(digits, place(i), F.lit(1))).otherwise(F.substr(value, i, F.lit(1)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), character), "")


def _card(value: Column, key: str, back: bool) -> Column:
    """Another number that passes the Luhn check; one that fails it is no card and stays."""

    def other(digits: Column) -> Column:
        body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, back)
        return _with(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    digits = _digits(value)
    return F.when(_with(digits, check_sum) % 10 == 0, _refilled(value, _with(digits, other))).otherwise(value)


def _phone(value: Column, key: str, back: bool) -> Column:
    """Another number with the same country code's first digit."""
    digits = _digits(value)
    return _refilled(value, F.concat(F.substr(digits, F.lit(1), F.lit(1)), permuted_digits(F.substr(digits, F.lit(2), F.length(digits)), key, back)))


def _address(value: Column, key: str, back: bool) -> Column:
    parts = F.split(value, r"\.")
    halves = [parts[i].cast("long") * 256 + parts[i + 1].cast("long") for i in (0, 2)]
    size = F.lit(1 << 16)
    octets = lambda h: [F.floor(h[half] / 256 ** (1 - low)) % 256 for half in ("l", "r") for low in (0, 1)]
    return _with(feistel(*halves, (size, size), key, back), lambda h: F.concat_ws(".", *(o.cast("string") for o in octets(h))))


def _date(value: Column, key: str, back: bool) -> Column:
    """Another date in the same notation; what is no date stays. Days are permuted within spans of 200 years."""
    iso = value.substr(5, 1) == "-"
    separator = value.substr(3, 1)
    day = F.when(iso, F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.try_to_date(F.translate(value, "/", "."), "dd.MM.yyyy"))
    days = DAYS[0] * DAYS[1]

    def other(number: Column) -> Column:
        span, within = F.floor(number / days), F.pmod(number, F.lit(days))
        halves = feistel(F.floor(within / DAYS[1]), within % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, back)
        return _with(halves, lambda h: F.date_add(F.lit("1900-01-01").cast("date"), (span * days + h["l"] * DAYS[1] + h["r"]).cast("int")))

    moved = _with(F.datediff(day, F.lit("1900-01-01").cast("date")), other)
    written = F.when(iso, F.date_format(moved, "yyyy-MM-dd")).otherwise(F.regexp_replace(F.date_format(moved, "dd.MM.yyyy"), r"\.", separator))
    return F.when(day.isNull(), value).otherwise(written)


def _hashed(value: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), value), 256)


def _email(value: Column, key: str, back: bool) -> Column:
    """The name before the @ is no number: twelve letters drawn from a keyed hash take its place."""
    letters = F.translate(F.substring(_hashed(F.lower(value), key), 1, 12), "0123456789", "ghijklmnop")
    return value if back else F.concat(letters, F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: str, back: bool) -> Column:
    """Long hexadecimal credentials: a keyed hash of the same length."""
    return value if back else F.substr(_hashed(F.lower(value), key), F.lit(1), F.length(value))


#: Tried in this order at each place of a text.
KINDS = {EMAIL: _email, SECRET: _secret, ADDRESS: _address, DATE: _date, PHONE: _phone, SOCIAL: lambda v, key, back: _refilled(v, permuted_digits(_digits(v), key, back)), CARD: _card}
ANY = "|".join(f"(?:{kind})" for kind in KINDS)
#: Found in every text that holds any of them, and much faster to look for.
HINT = r"(?=[@+\d\"'=: ])(?:@|\+\d|\d[-./]\d|\d(?:[ -]?\d){12}|[\"'=: ][0-9a-fA-F]{32})"


def _whole(kind: str) -> str:
    """The pattern for a value on its own, without what must stand around it."""
    return "^(?:" + kind.replace(r"(?<=[\"'=: ])", "").replace(r"(?=[\"'\s]|$)", "") + ")$"


def pseudonymise(text: Column, key: str, back: bool = False) -> Column:
    """``text`` with every e-mail address, credential, IP address, date, phone, social security and card number replaced.

    With ``back``, numbers and dates are turned back into the originals; hashed names stay. The text
    between the values is left as it is. A null text stays null.
    """

    def other(value: Column) -> Column:
        choice = F.lit(None).cast("string")
        for kind, change in reversed(KINDS.items()):
            choice = F.when(value.rlike(_whole(kind)), change(value, key, back)).otherwise(choice)
        return F.coalesce(choice, value)

    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), other)
    pieces = F.zip_with(F.split(text, ANY, -1), values, lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike(HINT) & text.rlike(ANY), F.array_join(pieces, "")).otherwise(text)


def pseudonymised(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text, n_replaced) of every row. Empty and null texts stay; repeated rows give equal results."""
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("original"), pseudonymise(text, key).alias("text"))
    found = F.when(F.col("text") == F.col("original"), 0).otherwise(F.regexp_count("original", F.lit(ANY)))
    return rows.select("doc_id", "text", F.coalesce(found, F.lit(0)).alias("n_replaced"))
