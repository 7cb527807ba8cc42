"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value found is checked as its kind demands (card and bank check digits,
real dates, octets) and then replaced by another valid value of the same format:
its content becomes a number, and a keyed Feistel network permutes the numbers
of that format. Equal values get equal pseudonyms in every document, different
ones different pseudonyms, and whoever holds the key can restore them. Only a date
written with single digits gets another pseudonym than its other spellings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
PIECE = 64  # letters and digits permuted as one number
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27,
    "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31,
    "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26, "UA": 29,
}
"""Characters of an account number by country, to tell its last group from a word that follows."""
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to the end of 2099

PATTERN = re.compile(
    r"""(?<![\w@])(?:
      (?<![.+-])(?P<email>[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    | (?P<secret>AKIA[A-Z0-9]{16}(?!\w) | (?:password|passwd|token|secret|api_?key)\s?[=:]\s?"?[A-Za-z0-9_-]{8,})
    | (?P<iban>[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30} | (?:[ ][A-Z0-9]{4}){2,7}(?:[ ][A-Z0-9]{1,3})?)(?!\w))
    | (?P<phone>(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4} | (?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w))
    | (?P<iso>\d{4}-\d\d-\d\d(?!(?!T\d\d:)\w))
    | (?P<day>\d{1,2}(?P<mark>[/.])\d{1,2}(?P=mark)\d{4}(?!\w))
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d))
    | (?P<ssn>\d{3}-\d\d-\d{4}(?!\w))
    | (?P<card>\d(?:[ -]?\d){12,18}(?!\w))
    )""",
    re.VERBOSE,
)


class Pseudonyms:
    """Replaces personal values in texts, or restores them with ``restore``."""

    def __init__(self, key: bytes, restore: bool = False):
        self.key, self.restore = key[:64], restore
        self.value = lru_cache(100_000)(self._value)

    def permute(self, x: int, size: int, kind: str, accept: Callable[[int], bool] = lambda y: True) -> int:
        """Another number below ``size`` that ``accept`` holds for, one-to-one.

        ``accept`` must hold for x too; the walk along its cycle then ends.
        """
        half = isqrt(size - 1) + 1
        while True:
            a, b = divmod(x, half)
            for r in reversed(range(ROUNDS)) if self.restore else range(ROUNDS):
                seen = b if r % 2 else a
                mixed = blake2b(f"{kind} {size} {r} {seen}".encode(), key=self.key, digest_size=32).digest()
                shift = int.from_bytes(mixed, "big") * (-1 if self.restore else 1)
                if r % 2:
                    a = (a + shift) % half
                else:
                    b = (b + shift) % half
            x = a * half + b
            if x < size and accept(x):
                return x

    def characters(self, text: str, kind: str) -> str:
        """Letters and digits replaced by others of their class; the rest stays."""
        return "".join(self._piece(text[i : i + PIECE], f"{kind} {i}" if i else kind) for i in range(0, len(text), PIECE))

    def _piece(self, text: str, kind: str) -> str:
        number, size = 0, 1
        classes = [(10, "0") if c in "0123456789" else (26, "a") if "a" <= c <= "z" else (26, "A") if "A" <= c <= "Z" else None for c in text]
        for c, own in zip(text, classes):
            if own:
                number, size = number * own[0] + ord(c) - ord(own[1]), size * own[0]
        number, out = self.permute(number, size, kind), []
        for c, own in zip(reversed(text), reversed(classes)):
            if own:
                number, digit = divmod(number, own[0])
                c = chr(ord(own[1]) + digit)
            out.append(c)
        return "".join(reversed(out))

    def _value(self, kind: str, text: str) -> str:
        """The pseudonym of a found string, or the string if it isn't valid."""
        digits = re.sub(r"\D", "", text)
        if kind == "email":
            name, at, host = text.rpartition("@")
            return self.characters(name, kind) + at + host
        if kind == "secret":
            start = re.match(r"AKIA|\w+\s?[=:]\s?\"?", text)[0]
            return start + self.characters(text[len(start) :], kind)
        if kind == "iban":
            ends = [m.end() for m in re.finditer(r"\S", text)]
            end = ends[min(IBAN_LENGTHS.get(text[:2], len(ends)), len(ends)) - 1]
            text, rest = text[:end], text[end:]
            if rest[:1].strip() or _iban_rest(text[4:] + text[:4]) != 1:
                return text + rest
            account = self.characters(text[4:], kind)
            return f"{text[:2]}{98 - _iban_rest(account + text[:2] + '00'):02d}{account}{rest}"
        if kind in ("iso", "day"):
            return self._date(kind, text)
        if kind == "ip":
            parts = [int(x) for x in text.split(".")]
            if max(parts) > 255 or any(x != str(int(x)) for x in text.split(".")):
                return text
            number = self.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "ssn":
            valid = lambda x: x // 10**6 not in (0, 666) and x // 10**6 < 900 and x // 10**4 % 100 and x % 10**4
            return _refill(text, f"{self.permute(int(digits), 10**9, kind, valid):09d}") if valid(int(digits)) else text
        if kind == "phone":
            country = re.match(r"\+\d{1,3}(?=\D)", text)
            keep = len(country[0]) if country else 2 * text.startswith("+")
            own = re.sub(r"\D", "", text[keep:])
            area = 10 ** (len(own) - 1)
            return text[:keep] + _refill(text[keep:], f"{self.permute(int(own), area * 10, kind, lambda x: (x >= 2 * area) == (int(own) >= 2 * area)):0{len(own)}d}")
        if _luhn(digits):
            return text
        inner = f"{self.permute(int(digits[1:-1]), 10 ** (len(digits) - 2), kind):0{len(digits) - 2}d}"
        return _refill(text, digits[0] + inner + str(-_luhn(digits[0] + inner + "0") % 10))

    def _date(self, kind: str, text: str) -> str:
        a, b, c = map(int, re.split(r"\D", text))
        first = kind == "iso"
        for month_first in (False, True):
            try:
                day = date(a, b, c) if first else date(c, a, b) if month_first else date(c, b, a)
            except ValueError:
                continue
            x = (day - FIRST_DAY).days
            if not 0 <= x < DAYS:
                return text
            mark = "-" if first else text[-5]
            widths = [len(part) for part in text.split(mark)[:2]]

            def fits(n: int) -> bool:
                """Whether a day is written with the same order and number of digits."""
                own = FIRST_DAY + timedelta(n)
                if month_first and own.day <= 12:
                    return False
                fields = (own.month, own.day) if month_first else (own.day, own.month)
                return 1 not in widths or [len(str(f)) for f in fields] == widths

            if not first and not fits(x):
                return text
            day = FIRST_DAY + timedelta(self.permute(x, DAYS, "date", (lambda n: True) if first else fits))
            if first:
                return day.isoformat()
            fields = (day.month, day.day) if month_first else (day.day, day.month)
            return mark.join([*(f"{f:0{w}d}" for f, w in zip(fields, widths)), str(day.year)])
        return text

    def text(self, text: str | None) -> tuple[str | None, int]:
        """The text with its personal values replaced, and how many there were."""
        if not text:
            return text, 0
        found = 0

        def swap(m: re.Match) -> str:
            nonlocal found
            kind = next(k for k, x in m.groupdict().items() if x is not None)
            new = self.value(kind, m[0])
            found += new != m[0]
            return new

        return PATTERN.sub(swap, text), found


def _luhn(digits: str) -> int:
    """The check sum of a card number modulo 10; 0 if it is valid."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text if c != " ")) % 97


def _refill(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


def pseudonymise(documents: DataFrame, key: bytes, text: str = "text", count: str | None = None, restore: bool = False) -> DataFrame:
    """Replace the personal values in every row's whole text.

    All columns stay; null texts stay null. ``count`` names a column for the
    number of values replaced; one of that name is replaced. ``restore`` turns
    pseudonyms made with the same key back into the values.
    """
    kept = documents.drop(count) if count else documents

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonyms(key, restore)
        for batch in batches:
            new = [own.text(x) for x in batch[text].to_pylist()]
            columns = dict(zip(batch.schema.names, batch.columns)) | {text: pa.array([x[0] for x in new], pa.string())}
            yield pa.record_batch(columns | ({count: pa.array([x[1] for x in new], pa.int64())} if count else {}))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(read, schema + (f", `{count}` long" if count else ""))
