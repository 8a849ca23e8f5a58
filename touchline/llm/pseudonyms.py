"""Format-preserving pseudonyms for personal data in texts.

A value is replaced by another of the same format: a card number by a card number that passes the
same checksum, a date by a date. The replacement is a keyed permutation (a Feistel network) of all
values of that format. So equal values get equal pseudonyms in every document, different ones stay
different, no value maps to itself, and the holder of the key can undo it."""

from __future__ import annotations

import re
import secrets
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache, partial
from hashlib import blake2b
from ipaddress import IPv6Address
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
SHORT_YEARS = range(date(1950, 1, 1).toordinal(), date(2050, 1, 1).toordinal())  # the days that years of two digits stand for
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
MONTH = "(?:" + "|".join(f"{m[:3]}(?:{m[3:]})?" for m in MONTHS) + ")"
KINDS = ("email", "phone", "card", "iban", "ssn", "ip", "date", "secret")
PHONE = r"""(?:
    (?<![\w+])\+?\d{1,2}[ -]?\(\d{3}\)[ -]?\d{3}[ -]\d{4}(?!\w) | (?<![\w+])\(\d{3}\)\ ?\d{3}-\d{4}(?!\w) | (?<![\w+])\+\d{1,3}(?:[ -]?\d{2,4}){3,4}(?!\w)
  | (?<![\w+./-])(?:
        (?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}                             # 555-123-4567
      | 0[1-9](?:\d{8}|(?:\ \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})         # 06 12 34 56 78
      | 0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,5}                            # 030 12345678
      | [2-9]\d{9}                                                       # 5551234567
      | [6-9]\d\d(?:(?:\ \d\d){3}|(?:\ \d{3}){2}|(?:-\d{3}){2})          # 612 345 678
    )(?![\w/-]|\.\d))"""
PHONE_PATTERN = re.compile(PHONE, re.VERBOSE | re.ASCII)
DIGIT_PATTERN = re.compile(rf"""
    (?P<phone>{PHONE})
  | (?P<ip>(?<![\w.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\w|\.\d))
  | (?P<date>(?<![\w/.-])(?:\d{{4}}-\d\d?-\d\d?(?=T\d\d)
        | (?:\d{{4}}-\d\d?-\d\d?|\d{{4}}/\d\d?/\d\d?|\d\d?/\d\d?/\d{{4}}|\d\d?-\d\d?-\d{{4}}|\d\d?\.\d\d?\.\d{{4}}|\d\d?/\d\d?/\d\d
            |{MONTH}\ \d\d?,?\ \d{{4}}|\d\d?\ {MONTH}\ \d{{4}})(?![\w/-])))
  | (?P<ssn>(?<![\w-])\d{{3}}-\d\d-\d{{4}}(?![\w-]))
  | (?P<card>(?<![\w-])\d(?:[ -]?\d){{12,18}}(?![\w-]))
""", re.VERBOSE | re.ASCII)
IBAN_PATTERN = re.compile(r"(?P<iban>(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))", re.ASCII)
IPV6_PATTERN = re.compile(r"(?P<ip>(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:.]))", re.ASCII)
EMAIL_PATTERN = re.compile(r"(?<![\w.%+-])(?P<email>[\w.%+-]+)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SECRET_PATTERN = re.compile(r"""(?i)(?<![a-z])(?:token|secret|password|passwd|api_?key|access_?key)["']?\s*[=:]\s*(?:
      ["'](?P<secret>[^"'\s]+)(?=["'])
    | (?P<bare>(?=[^\s"',;]*\d)(?=[^\s"',;]*[a-z])[^\s"',;]{6,}))""", re.VERBOSE)  # without quotes, only what has letters and digits
# Cards as they are usually written; found first, so that a number beside one is not read together with it.
CARD_PATTERN = re.compile(r"(?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-]))", re.ASCII)
FIRST_PART = re.compile(r"\W*\w*")
HEX = re.compile("[0-9a-f]+|[0-9A-F]+")
HEX_ALPHABETS = ("0123456789", "abcdef", "ABCDEF")
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def permute(value: int, size: int, key: bytes, inverse: bool = False) -> int:
    """A keyed permutation of range(size). Values that leave the range walk on until they are back."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        a, b = value >> half, value & mask
        for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                a, b = b ^ _mix(a, i, key, width) & mask, a
            else:
                a, b = b, a ^ _mix(b, i, key, width) & mask
        value = a << half | b
        if value < size:
            return value


def _mix(x: int, i: int, key: bytes, width: int) -> int:
    digest = b""
    while len(digest) < width:
        digest += blake2b(x.to_bytes(width, "big") + bytes([i, len(digest) // 64 % 256]), key=key).digest()
    return int.from_bytes(digest[:width], "big")


def exchange(value: int, size: int, key: bytes, inverse: bool = False) -> int:
    """Like `permute`, but no value stays in place: its rank in the permuted order moves by one."""
    moved = (permute(value, size, key) + (-1 if inverse else 1)) % size
    return permute(moved, size, key, inverse=True)


@lru_cache(maxsize=4096)
def _alphabet(c: str) -> str:
    """The letters or digits among which a character beyond ASCII is exchanged: those of its script, case and
    block of 256 code points. Other characters are alone."""
    def sort(x: str) -> tuple[str, str]:
        return unicodedata.category(x), unicodedata.name(x, "").split(" ")[0]

    if c.isascii() or sort(c)[0] not in ("Ll", "Lu", "Lt", "Lo", "Nd"):
        return c
    block = ord(c) & ~255
    return "".join(x for x in map(chr, range(max(block, 128), block + 256)) if sort(x) == sort(c))


def _characters(text: str, swap: Callable[[int, int], int]) -> str:
    """Exchanges letters and digits within their class; other characters stay.

    In a hexadecimal text letters stay hexadecimal, and no other text becomes one."""
    is_hex = HEX.fullmatch(text) is not None
    alphabets = HEX_ALPHABETS if is_hex else ALPHABETS
    classes = [next((a for a in alphabets if c in a), None) or _alphabet(c) for c in text]
    size = prod(map(len, classes))
    if size < 2:
        return text
    value = 0
    for c, a in zip(text, classes):
        value = value * len(a) + a.index(c)
    while True:
        value, out = swap(value, size), []
        rest = value
        for a in reversed(classes):
            rest, at = divmod(rest, len(a))
            out.append(a[at])
        new = "".join(reversed(out))
        if (HEX.fullmatch(new) is not None) == is_hex:
            return new


def _refill(pattern: str, digits: str) -> str:
    """`pattern` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in pattern)


def _luhn_digit(body: str) -> str:
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(body))))
    return str(-total % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02d}"


def _date_parts(value: str) -> list[str]:
    return re.findall(r"\d+|[A-Za-z]+", value)


def _read_date(value: str) -> tuple[int, str] | None:
    """The day that a date stands for, and the order of its parts. Where the year is last, the month comes first if
    that gives a date, else the day; between dots the day is always first."""
    parts = _date_parts(value)
    named = [p.isalpha() for p in parts]
    orders = ("dmy" if named[1] else "mdy",) if any(named) else ("ymd",) if len(parts[0]) == 4 else ("dmy",) if "." in value else ("mdy", "dmy")
    for order in orders:
        year, month, day = (parts[order.index(x)] for x in "ymd")
        number = [m[:3] for m in MONTHS].index(month[:3]) + 1 if month.isalpha() else int(month)
        try:
            at = date(int(year) if len(year) == 4 else 1950 + (int(year) - 50) % 100, number, int(day)).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= at <= LAST_DAY:
            return at, order
    return None


def _write_date(value: str, order: str, at: int) -> str:
    """Another day in the notation of `value`. Days and months get a zero in front unless `value` has a short one.
    Where the result would be read as yet another day, day and month change places."""
    parts, new = _date_parts(value), date.fromordinal(at)
    short = any(len(p) == 1 for p in parts)
    for by in (order, order.translate(str.maketrans("dm", "md"))):
        texts = {"y": f"{new.year}"[-len(parts[order.index("y")]):], "m": f"{new.month}" if short else f"{new.month:02d}",
                 "d": f"{new.day}" if short else f"{new.day:02d}"}
        name = parts[order.index("m")]
        if name.isalpha():
            texts["m"] = MONTHS[new.month - 1] if name in MONTHS else MONTHS[new.month - 1][:3]
        left = iter([texts[x] for x in by])
        text = re.sub(r"\d+|[A-Za-z]+", lambda _: next(left), value)
        if _read_date(text) == (at, by):
            break
    return text


def _exchange_day(at: int, swap: Callable[[int, int], int]) -> int:
    """Another day from 1900 to 2099. Days that a year of two digits can name stay among themselves."""
    if at in SHORT_YEARS:
        return SHORT_YEARS[swap(at - SHORT_YEARS[0], len(SHORT_YEARS))]
    before = SHORT_YEARS[0] - FIRST_DAY
    place = at - FIRST_DAY if at < SHORT_YEARS[0] else at - FIRST_DAY - len(SHORT_YEARS)
    new = swap(place, LAST_DAY - FIRST_DAY + 1 - len(SHORT_YEARS))
    return FIRST_DAY + new + (len(SHORT_YEARS) if new >= before else 0)


def pseudonym(kind: str, value: str, key: bytes, inverse: bool = False) -> str | None:
    """The pseudonym of one value, or None if it fails the checks of its kind or has nothing to exchange."""
    swap = partial(exchange, key=blake2b(kind.encode(), key=key, digest_size=32).digest(), inverse=inverse)
    digits = "".join(c for c in value if c.isdigit())
    if kind == "card":
        if _luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
            return None
        body = f"{swap(int(digits[:-1]), 10 ** (len(digits) - 1)):0{len(digits) - 1}d}"
        return _refill(value, body + _luhn_digit(body))
    if kind == "phone":
        kept = max(0, len(digits) - 10)
        while True:
            digits = digits[:kept] + f"{swap(int(digits[kept:]), 10 ** (len(digits) - kept)):0{len(digits) - kept}d}"
            if PHONE_PATTERN.fullmatch(new := _refill(value, digits)):
                return new
    if kind == "ssn":
        def valid(s: str) -> bool:
            return s[:3] not in ("000", "666") and s[0] != "9" and s[3:5] != "00" and s[5:] != "0000"
        if not valid(digits):
            return None
        while True:
            digits = f"{swap(int(digits), 10 ** 9):09d}"
            if valid(digits):
                return _refill(value, digits)
    if kind == "ip" and ":" in value:
        try:
            address = IPv6Address(value)
        except ValueError:
            return None
        if sum(map(bool, value.split(":"))) < 3:  # rather a piece of code or a time
            return None
        new = IPv6Address(swap(int(address), 1 << 128))
        return new.exploded if len(value) == 39 else new.compressed
    if kind == "ip":
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, swap(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))
    if kind == "date":
        if (read := _read_date(value)) is None:
            return None
        return _write_date(value, read[1], _exchange_day(read[0], swap))
    if kind == "iban":
        plain = value.replace(" ", "")
        country, account = plain[:2], plain[4:]
        if _iban_check(country, account) != plain[2:4]:
            return None
        new = _characters(account, swap)
        left = iter(country + _iban_check(country, new) + new)
        return "".join(c if c == " " else next(left) for c in value)
    new = _characters(value, swap)
    return None if new == value else new


def _runs(kind: str, value: str, again: bool) -> Iterator[tuple[int, int]]:
    """Spans of a match that may be the value, the likeliest first. Card numbers and IBANs may have other
    numbers or words beside them, so parts without a separator come first, then the whole, then what is shorter.

    Card numbers in groups begin with four digits or more. Other groupings count only as a whole and not
    `again` from a later start, or most long rows of small numbers would hold a run that passes the check."""
    whole = 0, len(value)
    if kind not in ("card", "iban") or value.isalnum():
        yield whole
        return
    parts = [m.span() for m in re.finditer("[^ -]+", value)]
    runs = [(a, b) for i, (a, x) in enumerate(parts) for _, b in parts[i:] if (
        IBAN_PATTERN.fullmatch(value[a:b]) if kind == "iban" else x - a >= 4 and sum(map(str.isdigit, value[a:b])) >= 13)]
    if kind == "card" and not again and whole not in runs:
        runs.append(whole)
    yield from sorted(runs, key=lambda run: (run not in parts, run[0] - run[1]))


def replace_private(text: str, key: bytes, inverse: bool = False) -> tuple[str, list[int]]:
    """The text with pseudonyms, and how many values of each of `KINDS` were replaced."""
    counts = dict.fromkeys(KINDS, 0)
    found: list[tuple[int, int, str]] = []
    left = text  # with blanks for what was replaced, so that no part of it is taken for another value
    for pattern in (SECRET_PATTERN, EMAIL_PATTERN, IBAN_PATTERN, CARD_PATTERN, IPV6_PATTERN, DIGIT_PATTERN):
        if pattern is EMAIL_PATTERN and "@" not in left or pattern is IPV6_PATTERN and left.count(":") < 2:
            continue
        new, at, tried = [], 0, 0
        while match := pattern.search(left, at):
            first, last = match.span(match.lastgroup)
            kind = "secret" if match.lastgroup == "bare" else match.lastgroup
            for start, end in _runs(kind, text[first:last], first < tried):
                value = pseudonym(kind, text[first + start:first + end], key, inverse)
                if value is not None:
                    new.append((first + start, first + end, value))
                    counts[kind] += 1
                    at = first + end
                    break
            else:  # another value may begin within
                at = min(last, FIRST_PART.match(left, first).end())
                tried = max(tried, last)
        if new:
            left = _filled(left, [(start, end, "_" * (end - start)) for start, end, _ in new])
            found += new
    return _filled(text, sorted(found)), list(counts.values())


def _filled(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with other contents in the given spans, which are in order."""
    out, at = [], 0
    for start, end, new in spans:
        out += text[at:start], new
        at = end
    return "".join(out) + text[at:]


def _batches(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [replace_private(t.as_py() or "", key) for t in batch.column(1)]
        texts = [None if old is None else new[0] for old, new in zip(batch.column(1).to_pylist(), done)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), *(pa.array([d[1][i] for d in done], pa.int32()) for i in range(len(KINDS)))],
            ["doc_id", "text", *KINDS])


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """One row per input row: `doc_id`, `text` with pseudonyms, and the number of values replaced by kind.

    Kinds: card numbers (Luhn), IBANs (mod 97), social security numbers, IP addresses, dates from 1900 to 2099 in
    figures or with an English month, phone numbers in international and common national formats, the local part
    of e-mail addresses, and secrets that follow a word such as token or password. Equal dates stay equal in all
    notations; undoing restores the date, though not always its order or zeros in front. Numbers that fail their check are left alone. Null texts stay null;
    empty texts, null doc_ids and repeated rows pass through."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{k} int" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_batches, key=key), f"doc_id {kind}, text string, {columns}")


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with pseudonyms. Pass a secret `key` (up to 64 bytes) to link values across runs;
    without one, a fresh key is drawn and values are linked within this result only."""
    return pseudonymize(spark.read.parquet(f"{tables_dir}/documents.parquet"), key or secrets.token_bytes(32))
