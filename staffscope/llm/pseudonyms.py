"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and names of accounts that pass the checks of their format are
replaced by others of the same format through a keyed permutation, so equal
values stay equal in all documents and none can be undone without the key.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import re
import secrets
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from staffscope.llm.storage import read_columns

#: Session setting with the secret key; without it, every run draws a key of its own.
KEY_SETTING = "spark.staffscope.pseudonymKey"

ROUNDS = 8

#: Characters permuted together; a digest covers both halves of their number.
CHUNK = 64

PATTERN = re.compile(r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)
  | (?P<key>\b(?:AKIA|ASIA)[0-9A-Z]{16}\b)
  | (?P<secret>\b(?i:password|passwd|secret|token|api_?key)\b\s{0,3}[=:]\s{0,3}["']?[^\s"']{6,}+)
  | (?P<iban>\b[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?P<date>(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![\w/-]|\.[0-9]))
  | (?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
  | (?P<address>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9]))
  | (?P<card>(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-]))
  | (?P<phone>(?<![\w+(])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{1,4}(?:[ .-]?[0-9]{2,4}){1,4}
        |\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?!\w))
""", re.VERBOSE)

#: Fewest characters of the numbers that other groups may follow or precede.
SHORTEST = {"card": 13, "iban": 15}

#: A text without any of these holds nothing to replace.
HINT = re.compile(r"[0-9@=:]")

FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # up to 2099-12-31


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the integers below ``size``.

    A Feistel network permutes pairs of halves that cover the range; results
    beyond it go through again until they fall inside.
    """
    if size < 2:
        return value
    half = 1 << -(-(size - 1).bit_length() // 2)
    while True:
        left, right = divmod(value, half)
        for turn in range(ROUNDS):
            digest = hashlib.blake2b(b"%d,%d,%d" % (size, turn, right), key=key, digest_size=32)
            left, right = right, (left + int.from_bytes(digest.digest(), "big")) % half
        value = left * half + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes) -> str:
    """Permute the digits, small and capital letters of a text, each among themselves.

    Of a long text, every chunk is permuted under a key that depends on those before it.
    """
    if len(text) > CHUNK:
        out = []
        for start in range(0, len(text), CHUNK):
            chunk = text[start:start + CHUNK]
            out.append(permute_characters(chunk, key))
            key = hashlib.blake2b(chunk.encode("utf-8", "surrogatepass"), key=key, digest_size=32).digest()
        return "".join(out)
    out = list(text)
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        at = [i for i, c in enumerate(text) if c in alphabet]
        value = functools.reduce(lambda n, i: n * len(alphabet) + alphabet.index(text[i]), at, 0)
        value = permute(value, len(alphabet) ** len(at), key)
        for i in reversed(at):
            value, digit = divmod(value, len(alphabet))
            out[i] = alphabet[digit]
    return "".join(out)


def luhn_digit(payload: str) -> str:
    """The digit that completes a card number."""
    total = 0
    for i, digit in enumerate(reversed(payload)):
        n = int(digit) * (2 - i % 2)
        total += n - 9 if n > 9 else n
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _refill(shape: str, characters: str) -> str:
    """Put characters in place of the letters and digits of ``shape``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _date(found: str, key: bytes) -> str | None:
    form = "%Y-%m-%d" if found[4] == "-" else f"%d{found[2]}%m{found[5]}%Y"
    try:
        day = datetime.datetime.strptime(found, form).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    other = datetime.date.fromordinal(FIRST_DAY + permute(day, DAYS, key))
    return other.strftime(form)


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """The replacement for a match, or None if it fails the checks of its kind."""
    key = hashlib.blake2b(key + kind.encode(), digest_size=32).digest()
    plain = "".join(c for c in found if c.isalnum())
    if kind == "email":
        name, _, host = found.partition("@")
        return f"{permute_characters(name, key)}@{host}"
    if kind == "key":
        return found[:4] + permute_characters(found[4:], key)
    if kind == "secret":
        start = re.match(r"""\w+\s*[=:]\s*["']?""", found).end()
        return found[:start] + permute_characters(found[start:], key)
    if kind == "iban":
        if iban_digits(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = permute_characters(plain[4:], key)
        return _refill(found, plain[:2] + iban_digits(plain[:2], account) + account)
    if kind == "date":
        return _date(found, key)
    if kind == "address":
        parts = [int(x) for x in found.split(".")]
        if max(parts) > 255:
            return None
        value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key)
        return ".".join(map(str, value.to_bytes(4, "big")))
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1]:
            return None
        payload = plain[0] + permute_characters(plain[1:-1], key)
        return _refill(found, payload + luhn_digit(payload))
    if kind == "ssn" and (plain[:3] in ("000", "666") or plain[0] == "9"
                          or plain[3:5] == "00" or plain[5:] == "0000"):
        return None
    # A country code says little about a person and keeps the number readable.
    keep = re.match(r"(?:\+[0-9]{1,3}(?=[ .(-]))?", found).end()
    return found[:keep] + permute_characters(found[keep:], key)


def readings(kind: str, found: str) -> Iterator[str]:
    """A match, then what is left of it without its last groups.

    An expiry date, a security code or a currency may follow a number. Groups
    of under four characters are no part of a shorter reading, so lists of
    small numbers are not searched for one that happens to pass.
    """
    yield found
    if kind in SHORTEST:
        groups = re.split("([ -])", found)
        for n in range(len(groups) - 2, 0, -2):
            if sum(map(len, groups[:n:2])) >= SHORTEST[kind] and min(map(len, groups[:n:2])) >= 4:
                yield "".join(groups[:n])


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with personal data replaced, and the kind of each replacement."""
    kinds = []
    if not HINT.search(text):
        return text, kinds

    out, done = [], 0
    match = PATTERN.search(text)
    while match:
        kind, start, after = match.lastgroup, match.start(), match.end()
        for found in readings(kind, match[0]):
            other = pseudonym(kind, found, key)
            if other is not None:
                out += text[done:start], other
                done = after = start + len(found)
                kinds.append(kind)
                break
        else:
            # The number may begin with a later group.
            later = re.search(r"[ -](?=[A-Z0-9]{4})", match[0]) if kind in SHORTEST else None
            after = start + later.end() if later else after
        match = PATTERN.search(text, after)
    return "".join(out) + text[done:], kinds


def pseudonymise_documents(docs: DataFrame, key: str, kinds: str | None = "pii_kinds") -> DataFrame:
    """Replace personal data in ``text``; all other columns and rows stay as they are.

    ``kinds`` names a column that is added for the kind of each replacement,
    in order; None adds none. A NULL text stays NULL. What only looks like a
    number of some kind, but fails its checksum or range, is left alone.
    """
    secret, names = key.encode(), [*docs.columns, *([kinds] if kinds else [])]
    at = names.index("text")
    schema = StructType([*docs.schema, *(
        [StructField(kinds, ArrayType(StringType()))] if kinds else [])])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [pseudonymise(x, secret) if x is not None else (None, [])
                    for x in (x.as_py() for x in batch.column(at))]
            arrays = list(batch.columns)
            arrays[at] = pa.array([text for text, _ in done], pa.string())
            if kinds:
                arrays.append(pa.array([found for _, found in done], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.mapInArrow(rewrite, schema)


def secret_key(spark: SparkSession) -> str:
    """The session's key, or a random one for this run alone if none is set.

    Without a lasting key, pseudonyms of different runs cannot be linked.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def run_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return pseudonymise_documents(docs, secret_key(spark))
