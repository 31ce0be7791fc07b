"""Format-preserving pseudonyms for personal data in texts.

Each value that passes its kind's checks is replaced by another valid value of
the same form: its digits and letters are read as one number in a mixed radix,
which a keyed Feistel network permutes within its range.  Equal values get
equal pseudonyms in every document, different values different ones, and
whoever holds the key can tell which belongs to which.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import shake_256
from string import ascii_lowercase, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
HEX = digits + "abcdef"
#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size``: a balanced Feistel network, walked until it lands in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            mixed = shake_256(key + bytes([turn]) + right.to_bytes(width, "big")).digest(width)
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_places(places: list[int], sizes: list[int], key: bytes) -> list[int]:
    """Permute a number written in a mixed radix; place ``i`` stays below ``sizes[i]``."""
    value, size = 0, 1
    for place, radix in zip(places, sizes):
        value, size = value * radix + place, size * radix
    if size < 2:
        return places
    value, found = permute(value, size, key + repr(sizes).encode()), []
    for radix in reversed(sizes):
        value, place = divmod(value, radix)
        found.append(place)
    return found[::-1]


def permute_characters(text: str, key: bytes, alphabets: tuple[str, ...] = (digits, ascii_lowercase, ascii_uppercase)) -> str:
    """Permute a text among those with the same kind of character in every place; others stay."""
    kinds = [next((a for a in alphabets if c in a), None) for c in text]
    found = iter(permute_places([a.index(c) for c, a in zip(text, kinds) if a], [len(a) for a in kinds if a], key))
    return "".join(a[next(found)] if a else c for c, a in zip(text, kinds))


def _luhn(number: str) -> int:
    """The Luhn sum of a digit string, modulo ten; 0 for a valid one."""
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10


def _refill(form: str, number: str) -> str:
    """``form`` with its digits replaced in turn."""
    found = iter(number)
    return "".join(next(found) if c in digits else c for c in form)


def _card(m: re.Match, key: bytes) -> str | None:
    number = re.sub(r"\D", "", m[0])
    if _luhn(number) or len(set(number)) == 1:
        return None
    number = number[0] + permute_characters(number[1:-1], key)
    return _refill(m[0], number + str(-_luhn(number + "0") % 10))


def _social(m: re.Match, key: bytes) -> str | None:
    area, group, serial = int(m[1]), int(m[2]), int(m[3])
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [n for n in range(1, 900) if n != 666]
    a, g, s = permute_places([areas.index(area), group - 1, serial - 1], [len(areas), 99, 9999], key)
    return f"{areas[a]:03}-{g + 1:02}-{s + 1:04}"


def _phone(m: re.Match, key: bytes) -> str | None:
    number = re.sub(r"\D", "", m[0])
    if not 7 <= len(number) <= 15:
        return None
    code = re.match(r"\+?\d{1,3}(?=[ .(-])", m[0]) if m[0][0] == "+" else None
    kept = len(re.sub(r"\D", "", code[0])) if code else 0
    return _refill(m[0], number[:kept] + permute_characters(number[kept:], key))


def _address(m: re.Match, key: bytes) -> str | None:
    parts = m[0].split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    # A part keeps its number of digits, so the text keeps its length.
    lows = [(0, 10, 100)[len(p) - 1] for p in parts]
    sizes = [(10, 90, 156)[len(p) - 1] for p in parts]
    found = permute_places([int(p) - low for p, low in zip(parts, lows)], sizes, key)
    return ".".join(str(low + x) for low, x in zip(lows, found))


def _date(m: re.Match, key: bytes) -> str | None:
    text = m[0]
    mark = next(c for c in text if c not in digits)
    parts = text.split(mark)
    for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
        try:
            day = date(*(int(parts[i]) for i in order))
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = FIRST_DAY + timedelta(permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key))
        for i, value in zip(order, (new.year, new.month, new.day)):
            parts[i] = str(value).zfill(len(parts[i]))
        return mark.join(parts)
    return None


def _account_pattern() -> str:
    """IBANs as long as their country's are, so a word or number after one isn't taken in; any group may follow a space."""
    forms = []
    for length, codes in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        tail = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    return rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:{'|'.join(forms)})(?!\w)"


def _account(m: re.Match, key: bytes) -> str | None:
    """An IBAN: its country stays, its check digits are worked out anew."""
    number = m[0].replace(" ", "")
    spelt = lambda s: int("".join(str(int(c, 36)) for c in s))
    if spelt(number[4:] + number[:4]) % 97 != 1:
        return None
    inner = permute_characters(number[4:], key)
    new = iter(f"{number[:2]}{98 - spelt(inner + number[:2] + '00') % 97:02}{inner}")
    return "".join(c if c == " " else next(new) for c in m[0])


def _email(m: re.Match, key: bytes) -> str:
    named, dot, top = m[0].rpartition(".")
    return permute_characters(named, key) + dot + top


def _secret(m: re.Match, key: bytes) -> str | None:
    """A key or password beside its name; hexadecimal values stay hexadecimal."""
    value = m["value"]
    if not (set(value) & set(digits) and re.search("[A-Za-z]", value)):
        return None
    alphabets = next(((a,) for a in (HEX, HEX.upper()) if set(value) <= set(a)), (digits, ascii_lowercase, ascii_uppercase))
    return m[0][:m.start("value") - m.start()] + permute_characters(value, key, alphabets) + m[0][m.end("value") - m.start():]


#: Kind, pattern, and what gives the pseudonym, or None if the value isn't valid.  Earlier kinds go first.
KINDS: list[tuple[str, re.Pattern, Callable[[re.Match, bytes], str | None]]] = [
    ("email", re.compile(r"(?<![\w.%+-])[\w.%+-]+(?<=[\w%+-])@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}"), _email),
    ("secret", re.compile(r"(?i:token|secret|passwo?r?d|api[_-]?key|access[_-]?key)[\"']?\s*[=:]\s*[\"']?(?P<value>[A-Za-z0-9_+/-]{16,})"), _secret),
    ("account", re.compile(_account_pattern()), _account),
    ("card", re.compile(r"(?<![\d.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\d)"), _card),
    ("address", re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"), _address),
    ("date", re.compile(r"(?<![\d./-])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![-/.]?\d)"), _date),
    ("social", re.compile(r"(?<![\d-])(\d{3})-(\d\d)-(\d{4})(?![\d-])"), _social),
    ("phone", re.compile(
        r"(?<![\d.+-])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,5}(?:[ .-]\d{2,8}){1,3}|\+\d{8,15})(?!\d)"), _phone),
]
_DIGIT = re.compile(r"[0-9]")


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with every valid value replaced, and how many there were."""
    if "@" not in text and not _DIGIT.search(text):
        return text, 0
    found, used = [], bytearray(len(text))
    for kind, pattern, change in KINDS:
        for m in pattern.finditer(text):
            if not any(used[m.start():m.end()]) and (new := change(m, key + kind.encode())) is not None:
                used[m.start():m.end()] = b"\x01" * len(m[0])
                found.append((m.start(), m.end(), new))
    pieces, at = [], 0
    for start, end, new in sorted(found):
        pieces += text[at:start], new
        at = end
    return "".join(pieces) + text[at:], len(found)


def pseudonyms(text: Column, key: bytes) -> Column:
    """Struct of ``text`` with pseudonyms and ``n_replaced``; a NULL text stays NULL with 0 replaced."""

    @F.pandas_udf("text string, n_replaced long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else pseudonymise(t, key) for t in texts], columns=["text", "n_replaced"])

    return replaced(text.cast("string"))


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """The rows and columns of ``docs`` with personal data in ``text`` replaced by pseudonyms."""
    return docs.withColumn("text", pseudonyms(docs["text"], key)["text"])
