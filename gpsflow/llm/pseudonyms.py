"""Format-preserving pseudonyms for personal numbers, dates and addresses in documents."""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator
from datetime import date
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gpsflow.sources.tracks import table_path

KEY_SETTING = "spark.gpsflow.pseudonyms.key"
ROUNDS = 10
DIGITS = "0123456789"
FIRST_DIGITS = "23456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = (DIGITS, LOWER, LOWER.upper())
#: Code points of Latin letters with marks, Greek and Cyrillic: scripts that part words by spaces, so that a name's start can be told.
OTHER_LETTERS = [(0xC0, 0x2AF), (0x370, 0x3FF), (0x400, 0x52F)]
NAME_ALPHABETS = (*ALPHABETS, *("".join(chr(c) for c in range(a, b + 1) if case(chr(c))) for a, b in OTHER_LETTERS for case in (str.islower, str.isupper)))
NAME_LETTER = "A-Za-z0-9" + "".join(f"{chr(a)}-{chr(b)}" for a, b in OTHER_LETTERS)
OCTETS = [str(n) for n in range(256)]
#: Areas, groups and serials that a social security number can have.
SSN_PARTS = ([f"{n:03d}" for n in range(1, 900) if n != 666], [f"{n:02d}" for n in range(1, 100)], [f"{n:04d}" for n in range(1, 10_000)])
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
#: Phone numbers: with a country code (6 to 12 more digits), and as written within America, France, Britain and Germany (after a 0), and Spain.
PHONES = [
    r"(?<![\w+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    r"(?<![\w+])(?:\+(?:\d{1,3}(?=[ ./(-])|\d\d)|00[1-9]\d{0,2}(?=[ ./(-]))(?:[ .-]?\(0\))?(?:(?: ?/ ?|[ .-])?\(?\d\)?){6,12}(?<!\))(?!\w)",
    r"(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    r"(?<![\w+-])(?<!\d\.)0[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}(?!\w)",
    r"(?<![\w+-])(?<!\d\.)(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?/ ?|[ -]))(?:\d{3,6}-\d{1,4}|\d{3,5} \d{3,5}|\d{3} \d\d \d\d|\d\d(?: \d\d){2,3}|\d{5,8})(?!\w)",
    r"(?<![\w+-])(?<!\d\.)0[1-9]\d{8,10}(?!\w)",
    r"(?<![\w+-])(?<!\d\.)(?:[6-9]\d\d(?P<space>[ -])\d{3}(?P=space)\d{3}|[6-9]\d\d \d\d \d\d \d\d|[89]\d \d{3} \d\d \d\d)(?!\w)",
]
#: Where a value may stand, by kind.  Values of the first kind that fits count.
PATTERNS = {
    "secret": r"(?i:\b(?:password|passwd|token|secret|api[_-]?key)\s*[=:]\s*[\"']?)(?P<secret_value>[A-Za-z0-9_\-]{8,})",
    "email": rf"(?<![{NAME_LETTER}_.+%-])[{NAME_LETTER}][{NAME_LETTER}_.+%-]{{0,63}}" r"@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": "|".join(PHONES),
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?!\w)",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d(?=T\d\d)|(?:\d{4}-\d\d-\d\d|\d{1,2}(?P<sep>[./-])\d{1,2}(?P=sep)\d{4})(?![\w/-]))",
}
VALUES = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()), re.ASCII)
WORTH_A_LOOK = re.compile(r"[0-9@]|password|passwd|token|secret|api", re.IGNORECASE)


def permute(number: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size-1: a Feistel network over the next even number of bits.

    Results beyond ``size`` are permuted again until one is within.
    """
    half = (max(2, (size - 1).bit_length()) + 1) // 2
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = number >> half, number & mask
        for k in range(ROUNDS):
            stir = hashlib.blake2b(right.to_bytes(width, "big"), key=key, digest_size=min(64, width + 8), person=f"{kind[:8]}{size % 97}.{k}".encode()[:16])
            left, right = right, left ^ (int.from_bytes(stir.digest(), "big") & mask)
        number = left << half | right
        if number < size:
            return number


def permute_symbols(symbols: list[str], alphabets: list, key: bytes, kind: str) -> list[str]:
    """Permute a value whose k-th symbol comes from ``alphabets[k]`` among all such values."""
    number = 0
    for symbol, alphabet in zip(symbols, alphabets):
        number = number * len(alphabet) + alphabet.index(symbol)
    number = permute(number, prod(map(len, alphabets)), key, kind)
    out = []
    for alphabet in reversed(alphabets):
        number, k = divmod(number, len(alphabet))
        out.append(alphabet[k])
    return out[::-1]


def permute_text(text: str, key: bytes, kind: str, first: int = 0, classes: tuple = ALPHABETS) -> str:
    """Permute the letters and digits of ``text`` from the ``first`` on, each within its class; the rest stays."""
    found = [(k, next(a for a in classes if c in a)) for k, c in enumerate(text) if any(c in a for a in classes)][first:]
    if not found:
        return text
    chars = list(text)
    for (k, _), c in zip(found, permute_symbols([text[k] for k, _ in found], [a for _, a in found], key, kind)):
        chars[k] = c
    return "".join(chars)


def luhn(digits: str) -> int:
    """The Luhn sum modulo 10: 0 for a valid number."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10


def iban_rest(text: str) -> int:
    """An IBAN's remainder: 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def whole_iban(text: str) -> str:
    """The longest beginning of ``text``, cut between its groups, that is a valid IBAN; ``text`` itself if there is none."""
    beginnings = [text[:m.start()] for m in re.finditer(" |$", text)]
    return next((b for b in reversed(beginnings) if len(b) > 14 and iban_rest(b.replace(" ", "")) == 1), text)


def refill(text: str, digits: str) -> str:
    """``text`` with its letters and digits replaced in order by those of ``digits``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in text)


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The value that stands for ``value`` in the same format, or None where it isn't a valid one of its kind."""
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        if luhn(digits) or len(set(digits)) == 1:
            return None
        body = permute_text(digits[:-1], key, kind, first=1)
        return refill(value, body + str(-luhn(body + "0") % 10))
    if kind == "iban":
        plain = value.replace(" ", "")
        if iban_rest(plain) != 1:
            return None
        body = plain[:2] + "00" + permute_text(plain[4:], key, kind, classes=(DIGITS,))
        return refill(value, f"{plain[:2]}{98 - iban_rest(body):02d}{body[4:]}")
    if kind == "phone":
        # the country code and the 0 before an area stay, so that both ways to write a number get the same digits
        lead = re.match(r"(?:\+|00)(?:\d{1,3}(?=[ ./(-])|\d{2})(?:[ .-]?\(0\))?|\(?0|", value)[0]
        digits = re.sub(r"\D", "", value[len(lead):])
        if not 6 <= len(digits) <= 12:
            return None
        starts = ("0", "12345", "6789") if len(digits) == 9 else ("0", "1", FIRST_DIGITS)
        alphabets = [next(a for a in starts if digits[0] in a), *[DIGITS] * (len(digits) - 1)]
        if len(digits) == 10:
            alphabets[3] = FIRST_DIGITS if digits[3] in FIRST_DIGITS else "01"
        return lead + refill(value[len(lead):], "".join(permute_symbols(list(digits), alphabets, key, kind)))
    if kind == "ip":
        return ".".join(permute_symbols([str(int(n)) for n in value.split(".")], [OCTETS] * 4, key, kind))
    if kind == "ssn":
        return "-".join(permute_symbols(value.split("-"), SSN_PARTS, key, kind))
    if kind == "date":
        parts = [int(x) for x in re.split(r"\D", value)]
        orders = ["ymd"] if parts[0] > 99 else ["dmy", "mdy"]
        for order in orders:
            try:
                day = date(*(parts[order.index(c)] for c in "ymd")).toordinal()
            except ValueError:
                continue
            if not FIRST_DAY <= day <= LAST_DAY:
                return None
            new = None
            while new is None or (order == "mdy" and new.day <= 12):  # month first only where it can't be read as day first
                day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind)
                new = date.fromordinal(day)
            numbers = iter(f"{ {'y': new.year, 'm': new.month, 'd': new.day}[c]:0{4 if c == 'y' else 2}d}" for c in order)
            return re.sub(r"\d+", lambda _: next(numbers), value)
        return None
    if kind == "email":
        name, at, domain = value.partition("@")
        return permute_text(name, key, kind, classes=NAME_ALPHABETS) + at + domain
    return permute_text(value, key, kind)


def replace_values(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """``text`` with pseudonyms, and for each one its kind and where it stands in the new text."""
    if not text or not WORTH_A_LOOK.search(text):
        return text, []
    parts, found, upto, size = [], [], 0, 0
    at = 0
    while m := VALUES.search(text, at):
        kind = next(k for k in PATTERNS if m[k] is not None)
        start, end = m.span("secret_value" if kind == "secret" else kind)
        if kind == "iban":  # a word in capitals may follow it
            end = start + len(whole_iban(text[start:end]))
        new = pseudonym(kind, text[start:end], key)
        at = max(end, m.start() + 1) if new is not None else m.start() + 1
        if new is None:
            while at < end and text[at - 1].isalnum() and text[at].isalnum():
                at += 1
            continue
        parts += [text[upto:start], new]
        size += start - upto
        found.append({"kind": kind, "start": size, "end": size + len(new)})
        size += len(new)
        upto = end
    return "".join([*parts, text[upto:]]), found


def pseudonymize(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and a column ``pseudonyms``: kind, start and end of each.

    Card numbers (Luhn), IBANs (check digits), phone, social security and IP
    numbers, dates from 1900 to 2099, names in mail addresses, and values after
    words such as ``password=`` are replaced by a keyed permutation of the values
    of the same format.  So equal values get equal pseudonyms in every document,
    different ones never share one, and check digits stay valid.  Numbers that
    fail their check stay as they are.  NULL texts stay NULL; an input column
    named pseudonyms is replaced.
    """
    docs = docs.drop("pseudonyms")
    added = T.StructType.fromDDL("pseudonyms array<struct<kind:string,start:int,end:int>>")
    schema = T.StructType([*docs.schema, *added])
    place = docs.columns.index(text)
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [replace_values(t.as_py(), key) for t in batch.column(place)]
            columns = [*batch.columns, pa.array([f for _, f in done], found_type)]
            columns[place] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key in the session's setting KEY_SETTING; without one a new key, which links values within this run only."""
    given = spark.conf.get(KEY_SETTING, None)
    return hashlib.blake2b(given.encode(), digest_size=32).digest() if given else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return pseudonymize(docs.select("doc_id", "text"), pseudonym_key(spark))
