"""Format-preserving pseudonyms of personal data in text."""

from __future__ import annotations

import re
import secrets
import unicodedata
from datetime import date
from functools import cache
from hashlib import blake2b
from math import isqrt
from typing import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sondeo.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# One alternative for each format; the name picks its validation below.
FORMATS = re.compile(r"""
    (?P<email>(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}(?![\w-]))
  | (?P<secret>\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-[\w-]{16,})\b
      |(?i:\b(?:password|passwd|pwd|token|secret|api[_-]?key)\b["']?\s*[=:]\s*["']?)[^\s"',;]{6,})
  | (?P<iban>\b[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?P<date>(?<![\w./-])(?:(?:19|20)[0-9]{2}(?P<s1>[-/.])[0-9]{1,2}(?P=s1)[0-9]{1,2}|[0-9]{1,2}(?P<s2>[-/.])[0-9]{1,2}(?P=s2)(?:19|20)[0-9]{2})(?![\w/-]|[.][0-9]))
  | (?P<address>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|[.][0-9]))
  | (?P<phone>(?<![\w+])(?:\+[0-9]{1,3}[ .-]?\([0-9]{1,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}|\([0-9]{3}\)[ ]?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?!\w))
  | (?P<social>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
  | (?P<card>(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?P<s3>[ -])[0-9]{4}(?P=s3)[0-9]{4}(?P=s3)[0-9]{4}|[0-9]{4}(?P<s4>[ -])[0-9]{6}(?P=s4)[0-9]{5})(?!\w))
""", re.VERBOSE)


def permute(value: int, size: int, key: bytes, tweak: bytes = b"") -> int:
    """A keyed permutation of 0..size-1: a Feistel network that walks on until it is back in range."""
    if size < 2:
        return value
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for number in range(ROUNDS):
            mixed = blake2b(right.to_bytes(32, "big"), key=key, salt=bytes([number]), digest_size=16, person=_short(tweak))
            left, right = right, (left + int.from_bytes(mixed.digest(), "big")) % side
        value = left * side + right
        if value < size:
            return value


def _short(tweak: bytes) -> bytes:
    return blake2b(tweak, digest_size=16).digest()


@cache
def _alphabet(char: str) -> str:
    """Characters that can stand for one: ASCII of its kind, else the letters or digits of its kind among its 64 neighbours."""
    if char.isascii() or not char.isalnum():
        return next((a for a in (DIGITS, LOWER, UPPER) if char in a), char)
    start, kind = ord(char) & ~63, unicodedata.category(char)
    return "".join(c for c in map(chr, range(start, start + 64)) if unicodedata.category(c) == kind)


def permute_text(text: str, key: bytes, tweak: bytes) -> str:
    """Permute letters and digits within their own kind and script; every other character stays.

    Long texts are permuted in runs of 40 characters, each with the text before
    it as its tweak.
    """
    alphabets = [*map(_alphabet, text)]
    result = []
    for start in range(0, len(text), 40):
        value, size = 0, 1
        for char, alphabet in zip(text[start:start + 40], alphabets[start:start + 40]):
            value, size = value * len(alphabet) + alphabet.index(char), size * len(alphabet)
        value = permute(value, size, key, tweak + text[:start].encode("utf-8", "surrogatepass"))
        run = []
        for alphabet in reversed(alphabets[start:start + 40]):
            value, at = divmod(value, len(alphabet))
            run.append(alphabet[at])
        result += reversed(run)
    return "".join(result)


def _luhn(digits: str) -> int:
    """Luhn sum modulo 10; 0 for a valid number."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _refill(shape: str, digits: str) -> str:
    """The digits in the places that the digits of ``shape`` have."""
    left = iter(digits)
    return "".join(next(left) if c in DIGITS else c for c in shape)


def _numbers(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def _card(text: str, key: bytes) -> str | None:
    digits = _numbers(text)
    if _luhn(digits):
        return None
    body = permute_text(digits[:-1], key, b"card")
    return _refill(text, body + str(-_luhn(body + "0") % 10))


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_rest(plain) != 1:
        return None
    body = permute_text(plain[4:], key, b"iban" + plain[:2].encode())
    made = iter(f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + body):02d}{body}")
    return "".join(c if c == " " else next(made) for c in text)


def _date(text: str, key: bytes) -> str | None:
    """Another day between 1900 and 2099, written alike; day first unless only month first is a date."""
    parts = re.split(r"([-/.])", text)
    orders = [(0, 2, 4)] if len(parts[0]) == 4 else [(4, 2, 0), (4, 0, 2)]
    for order in orders:
        try:
            day = date(*(int(parts[k]) for k in order)).toordinal()
        except ValueError:
            continue
        new = date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, b"date"))
        for k, value in zip(order, (new.year, new.month, new.day)):
            parts[k] = f"{value:02d}"
        return "".join(parts)
    return None


def _address(text: str, key: bytes) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    value = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, b"address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str | None:
    """Keeps the country code, so that the number stays one of its country."""
    country = re.match(r"\+[0-9]{1,3}(?=[ .(-])", text)
    rest = text[country.end():] if country else text
    if not 7 <= len(_numbers(text)) <= 15:
        return None
    return text[:len(text) - len(rest)] + _refill(rest, permute_text(_numbers(rest), key, b"phone"))


def _email(text: str, key: bytes) -> str:
    """Local part and domain are permuted apart, so addresses of one domain keep sharing one."""
    name, _, domain = text.rpartition("@")
    host, _, top = domain.lower().rpartition(".")
    return f"{permute_text(name, key, b'name')}@{permute_text(host, key, b'domain')}.{top}"


def _secret(text: str, key: bytes) -> str:
    start = re.match(r"""AKIA|gh._|sk-|.*?[=:]\s*["']?""", text, re.S).end()
    return text[:start] + permute_text(text[start:], key, b"secret")


MAKERS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "secret": _secret, "iban": _iban, "date": _date, "address": _address, "phone": _phone,
    "social": lambda text, key: _refill(text, permute_text(_numbers(text), key, b"social")), "card": _card,
}


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, list[tuple[str, int, int]]]:
    """The text with personal data replaced, and each ``(kind, start, end)`` in the new text.

    Values that fail their format's validation, such as the 31st of February or
    a card number with a wrong check digit, stay as they are, and the search goes
    on inside them.  Equal values get equal pseudonyms everywhere.
    """
    if not text:
        return text, []
    parts, spans, end, size, start = [], [], 0, 0, 0
    while match := FORMATS.search(text, start):
        kind, value = next(k for k in MAKERS if match[k] is not None), match[0]
        made = MAKERS[kind](value, key)
        while made is None and kind == "iban" and " " in value:  # words after the number can look like its groups
            value = value.rpartition(" ")[0]
            made = _iban(value, key)
        start = match.start() + (1 if made is None else len(value))
        if made is None:
            continue
        parts += [text[end:match.start()], made]
        size += match.start() - end
        spans.append((kind, size, size + len(made)))
        size, end = size + len(made), start
    return "".join(parts) + text[end:], spans


def pseudonyms(text: Column, key: bytes) -> Column:
    """Column of ``(text, found)``; ``found`` lists kind, start and end of each pseudonym."""
    @F.arrow_udf("struct<text:string,found:array<struct<kind:string,start:int,end:int>>>")
    def replaced(texts: pa.Array) -> pa.Array:
        done = [pseudonymise(t.as_py(), key) for t in texts]
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for _, spans in done]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array(found, kind)], ["text", "found"])

    return replaced(text)


def secret_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.sondeo.pseudonym.key``.

    Whoever has it can reverse the pseudonyms.  Without the setting, every call
    draws a new key that nobody keeps; values are then linked within one run only.
    """
    given = spark.conf.get("spark.sondeo.pseudonym.key", None)
    return blake2b(given.encode()).digest() if given else secrets.token_bytes(64)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", pseudonyms(F.col("text"), secret_key(spark)).alias("new")).select("doc_id", "new.*")
