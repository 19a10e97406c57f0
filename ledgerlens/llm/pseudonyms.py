"""Format-preserving pseudonyms for personal data in texts.

Each value found is validated, read as a number within all values of its
format, and moved to another number by a keyed permutation (a Feistel network
with cycle walking).  The result has the same format and length and passes the
same validation.  Equal values get equal pseudonyms under one key, so records
stay linked across documents; without the key they can't be traced back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@lru_cache(maxsize=100_000)
def permute(value: int, size: int, key: bytes, purpose: str) -> int:
    """A keyed permutation of the numbers 0 to size - 1."""
    half = isqrt(max(size - 1, 0)) + 1  # half * half >= size
    while True:  # numbers outside the range walk on until they are back in it
        left, right = divmod(value, half)
        for turn in range(8):
            mixed = blake2b(f"{purpose}:{size}:{turn}:{right}".encode(), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(mixed)) % half
        value = left * half + right
        if value < size:
            return value


def _permute_characters(text: str, key: bytes, purpose: str) -> str:
    """Move digits to digits and letters to letters of the same kind; other characters stay."""
    alphabets = [next((a for a in _ALPHABETS if c in a), c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, key, purpose), []
    for alphabet in reversed(alphabets):
        value, k = divmod(value, len(alphabet))
        out.append(alphabet[k])
    return "".join(reversed(out))


_ALPHABETS = (
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ",
)


def _refill(form: str, digits: str) -> str:
    """Put digits in the places of a form's digits."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), form)


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _luhn(digits: str) -> int:
    """The sum that a card number's last digit makes a multiple of 10."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))


def _email(found: str, key: bytes) -> str:
    """The name, and each part of the host but its last one; addresses of one host stay together."""
    name, _, host = found.rpartition("@")
    *parts, country = host.split(".")
    return f"{_permute_characters(name, key, 'email')}@{'.'.join([*(_permute_characters(p, key, 'host') for p in parts), country])}"


def _card(found: str, key: bytes) -> str | None:
    digits = _digits(found)
    if _luhn(digits) % 10 or digits[0] == "0":
        return None
    body = digits[0] + _permute_characters(digits[1:-1], key, f"card {digits[0]}")
    return _refill(found, body + str(-_luhn(body + "0") % 10))


def _iban(found: str, key: bytes) -> str | None:
    plain = found.replace(" ", "")
    value = lambda text: int("".join(str(int(c, 36)) for c in text))
    if value(plain[4:] + plain[:4]) % 97 != 1:
        return None
    account = _permute_characters(plain[4:], key, f"iban {plain[:2]}")
    left = iter(f"{plain[:2]}{98 - value(account + plain[:2] + '00') % 97:02d}{account}")
    return "".join(c if c == " " else next(left) for c in found)


def _address(found: str, key: bytes) -> str | None:
    """An IPv4 address; each number keeps its count of digits."""
    parts = found.split(".")
    if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
        return None
    ranges = [((0, 10), (10, 90), (100, 156))[len(p) - 1] for p in parts]
    value, size = 0, 1
    for p, (low, many) in zip(parts, ranges):
        value, size = value * many + int(p) - low, size * many
    value, out = permute(value, size, key, "address " + "".join(str(len(p)) for p in parts)), []
    for low, many in reversed(ranges):
        value, k = divmod(value, many)
        out.append(str(low + k))
    return ".".join(reversed(out))


def _long_address(found: str, key: bytes) -> str | None:
    """An IPv6 address; each group keeps its count of digits."""
    try:
        IPv6Address(found)
    except ValueError:
        return None
    groups = re.findall(r"[0-9A-Fa-f]+", found)
    lows = [16 ** (len(g) - 1) if len(g) > 1 and g[0] != "0" else 0 for g in groups]
    value, size = 0, 1
    for g, low in zip(groups, lows):
        many = 16 ** len(g) - low
        value, size = value * many + int(g, 16) - low, size * many
    value, out = permute(value, size, key, "address " + re.sub(r"\w", "f", found)), []
    for g, low in zip(reversed(groups), reversed(lows)):
        value, k = divmod(value, 16 ** len(g) - low)
        out.append(f"{low + k:0{len(g)}{'X' if found.isupper() else 'x'}}")
    return re.sub(r"[0-9A-Fa-f]+", lambda _: out.pop(), found)


def _social(found: str, key: bytes) -> str | None:
    area, group, serial = map(int, found.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, 898 * 99 * 9999, key, "social"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


#: Country codes of telephone numbers: those of one and two digits; all others have three.
_COUNTRY_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|")


def _phone(found: str, key: bytes) -> str | None:
    """Digits after a country code; the separators and the code stay, so all spellings of a number stay linked."""
    code = _COUNTRY_CODE.match(found)[0]
    digits = _digits(found[len(code) :])
    return code + _refill(found[len(code) :], _permute_characters(digits, key, "phone")) if 7 <= len(digits) <= 14 else None


_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def _date(found: str, key: bytes) -> str | None:
    """Dates of the years 1900 to 2099, written year first, or day or month first."""
    a, sign, b, _, c = re.split(r"([-./])", found)
    year, month, day = (a, b, c) if len(a) == 4 else (c, a, b) if sign == "/" else (c, b, a)
    try:
        at = date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    new = date.fromordinal(_FIRST_DAY + permute(at, _DAYS, key, "date"))
    year, month, day = f"{new.year}", f"{new.month:02d}", f"{new.day:02d}"
    return sign.join((year, month, day) if len(a) == 4 else (month, day, year) if sign == "/" else (day, month, year))


_KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "date": _date, "address": _address, "long_address": _long_address, "social": _social, "card": _card, "phone": _phone, "iban": _iban,
}


def _numbers(before: str, after: str, **kinds: str) -> re.Pattern[str]:
    """Finds numbers of some kinds between what may stand before and after them."""
    return re.compile(f"{before}(?:{'|'.join(f'(?P<{kind}>{pattern})' for kind, pattern in kinds.items())}){after}", re.ASCII)


#: Searches in their order, and whether a number may be a part of what is found.  Numbers with check digits come first, so
#: that no neighbour takes a part of them.  Cards in unusual groups count only as a whole: in a list of numbers, many
#: parts would pass the check by chance.  So would lists of years, which is why a year begins no card with neighbours.
_SEARCHES = (
    (_numbers(
        r"(?:(?<![\w.+-])|(?<=\d-))", r"(?!\w|\.\d)",
        card=r"(?!0|(?:1[89]|20)\d\d[ -])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?(?:\d{4}(?:[ -]?\d{1,3})?|\d{1,3})"
        r"|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}[ -]\d{5}[ -]\d{6}|\d{6}[ -]\d{7,13})",
        iban=r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ), True),
    (_numbers(
        r"(?<![\w.+-])", r"(?!(?!T\d\d:)\w|[.-]\d)",
        date=r"\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}",
        address=r"\d{1,3}(?:\.\d{1,3}){3}",
        social=r"\d{3}-\d\d-\d{4}",
        phone=r"\+\d[\d ().-]{6,18}\d|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[-.]\d{3}[-.]\d{4}",
    ), True),
    (_numbers(r"(?<![\w.+-])", r"(?!\w|[.-]\d)", card=r"\d(?:[ -]?\d){12,18}"), False),
    (_numbers(r"(?<![\w.:+-])", r"(?!\w|:\w)", long_address=r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}|[0-9A-Fa-f]{4}::[0-9A-Fa-f]{1,4}"), False),
)
_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_GROUP_END = re.compile(r"(?<=\w)(?=[ -])")
KINDS = ("email", *_KINDS)


def _beginnings(found: re.Match[str]) -> Iterator[re.Match[str]]:
    """What was found, then its beginnings that end with a group of characters and are numbers too, the longest first."""
    yield found
    for end in reversed([m.start() for m in _GROUP_END.finditer(found.string, *found.span())]):
        if shorter := found.re.fullmatch(found.string, found.start(), end):
            yield shorter


def _fill(text: str, places: list[tuple[int, int, str]]) -> str:
    """The text with other characters at some places, given in their order."""
    out, at = [], 0
    for start, end, new in places:
        out += text[at:start], new
        at = end
    return "".join([*out, text[at:]])


def _replace_numbers(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    found: list[tuple[int, int, str, str]] = []
    rest = text
    for numbers, in_parts in _SEARCHES:
        at, new_places = 0, []
        while m := numbers.search(rest, at):
            at = m.start() + 1 if in_parts else m.end()
            for part in _beginnings(m) if in_parts else (m,):
                if (new := _KINDS[part.lastgroup](part[0], key)) is not None:
                    new_places.append((*part.span(), new, part.lastgroup))
                    at = part.end()
                    break
        rest = _fill(rest, [(a, b, "\0" * (b - a)) for a, b, _, _ in new_places])  # later searches pass over them
        found += new_places
    found.sort()
    return _fill(text, [(a, b, new) for a, b, new, _ in found]), [(kind, a, b) for a, b, _, kind in found]


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, list[tuple[str, int, int]]]:
    """The text with pseudonyms in place of personal data, and their (kind, start, end)."""
    places: list[tuple[str, int, int]] = []

    def email(m: re.Match[str]) -> str:
        places.append(("email", *m.span()))
        return _email(m[0], key)

    if text and _DIGIT.search(text):
        text, places = _replace_numbers(text, key)
    if text and "@" in text:
        text = _EMAIL.sub(email, text)
    return text, sorted(places, key=lambda p: p[1:])


def pseudonymise_documents(documents: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """The documents with pseudonyms in their texts, and a column ``replaced`` of (kind, start, end) in code points.

    Replaced are e-mail addresses, card and account numbers that pass their
    check, IPv4 and IPv6 addresses, telephone and social security numbers, and dates.
    Texts keep their length.  A null text stays null, with nothing replaced;
    other columns and repeated rows stay as they are.  A column that is
    already called ``replaced`` gives way.
    """
    others = [c for c in documents.columns if c not in (text_column, "replaced")]

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            texts, places = [], []
            for text in batch.column(len(others)):
                new, found = pseudonymise(text.as_py(), key)
                texts.append(new)
                places.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(places, pa.list_(span))]
            yield pa.record_batch(columns, names=[*others, text_column, "replaced"])

    rows = documents.select(*(F.col(f"`{c}`") for c in others), F.col(text_column).cast("string").alias(text_column))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(replaced, f"{schema}, replaced array<struct<kind: string, start: bigint, end: bigint>>")
