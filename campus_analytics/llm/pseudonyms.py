"""Personal numbers and dates replaced by keyed pseudonyms of the same format.

Card numbers, bank accounts, social security and telephone numbers, network addresses, access
tokens, mail addresses and dates are found by their form and, where the form has
a check, validated. Each value is a number in the range of its format, and a
Feistel network under a secret key permutes that range. So equal values get equal
pseudonyms in all documents, different values different ones, separators and
check digits stay right, and the holder of the key can undo the change (but for
capitals in mail addresses and tokens of mixed case, and missing zeros in dates).

Defined results for odd input: a null text stays null and an empty one empty;
repeated rows are treated alike; an empty table gives an empty result; other
columns are ignored. A pseudonym is again a valid value of its kind, so running
the job twice permutes twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.tables import documents

KEY_SETTING = "spark.campus.pseudonym.key"
ROUNDS = 8

FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
ALPHANUMERIC = "0123456789abcdefghijklmnopqrstuvwxyz"

CARD_LAYOUTS = {(4, 4, 4, 4), (4, 6, 5), (16,), (15,)}  # digits in each group

FOUND = "array<struct<kind: string, start: int, length: int>>"


def permute(value: int, size: int, key: bytes, form: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers from 0 to ``size`` - 1, different for each ``form``.

    The network works on an even number of bits; results beyond the range go
    through it again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    order = range(ROUNDS)[::-1] if undo else range(ROUNDS)
    while True:
        left, right = value >> half, value & mask
        for r in order:
            source = left if undo else right
            seed = f"{form}/{size}/{r}/{source}".encode()
            noise = int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=32).digest(), "big") & mask
            left, right = (right ^ noise, left) if undo else (right, left ^ noise)
        value = left << half | right
        if value < size:
            return value


Change = Callable[[int, int, str], int]  # value, size of its range, form


def _symbols(text: str, alphabet: str, change: Change, form: str) -> str:
    """Permute the characters of ``alphabet`` in ``text`` together; others keep their places."""
    places = [i for i, c in enumerate(text) if c in alphabet]
    if not places:
        return text
    base, value = len(alphabet), 0
    for i in places:
        value = value * base + alphabet.index(text[i])
    value, out = change(value, base ** len(places), form), list(text)
    for i in reversed(places):
        value, digit = divmod(value, base)
        out[i] = alphabet[digit]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that belongs behind ``digits``."""
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _card(text: str, change: Change) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _symbols(text[:-1], ALPHANUMERIC[:10], change, "card")
    return body + luhn_digit(re.sub(r"\D", "", body))


def _cards_in(run: str, free: Callable[[int, int], bool], change: Change, undo: bool) -> list[tuple[int, int, str]]:
    """Start, end and replacement of each card number in a run of digit groups.

    Other numbers may stand beside a card. The whole run is tried first, then
    common layouts, then longer before shorter parts. A replacement never makes a
    part valid that is tried earlier, so the way back finds the same cards.
    """
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    parts = []
    for first in range(len(groups)):
        sizes: list[int] = []
        for start, end in groups[first:]:
            sizes.append(end - start)
            if sum(sizes) > 19:
                break
            if sum(sizes) >= 13 and free(groups[first][0], end):
                whole = len(sizes) == len(groups)
                parts.append((not whole, tuple(sizes) not in CARD_LAYOUTS, -sum(sizes), groups[first][0], end))
    parts.sort()
    cards: list[tuple[int, int, list[tuple[int, int]]]] = []
    failed: list[tuple[int, int]] = []
    for *_, start, end in parts:
        if any(start < e and s < end for s, e, _ in cards):
            continue
        if _card(run[start:end], lambda value, size, form: value) is None:
            failed.append((start, end))
        else:
            cards.append((start, end, [(s, e) for s, e in failed if start < e and s < end]))
    for start, end, earlier in reversed(cards) if undo else cards:
        while True:
            run = run[:start] + _card(run[start:end], change) + run[end:]
            if all(_card(run[s:e], lambda value, size, form: value) is None for s, e in earlier):
                break
    return [(start, end, run[start:end]) for start, end, _ in cards]


def _iban_rest(country: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def _iban(text: str, change: Change) -> str | None:
    country, check, account = text[:2], text[2:4], text[4:]
    plain = account.replace(" ", "")
    if not 11 <= len(plain) <= 30 or int(check) != 98 - _iban_rest(country, plain):
        return None
    account = _symbols(account, ALPHANUMERIC[:10], change, "iban")
    return f"{country}{98 - _iban_rest(country, account.replace(' ', '')):02d}{account}"


def _address(text: str, change: Change) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = change(int.from_bytes(bytes(parts), "big"), 1 << 32, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _day(text: str, change: Change) -> str | None:
    """Dates with the year first or last; of two readings, day before month is tried first."""
    a, sign, b, c = re.fullmatch(r"(\d+)([-/.])(\d+)\2(\d+)", text).groups()
    for order in (("ymd",) if len(a) == 4 else ("dmy", "mdy")):
        part = dict(zip(order, (a, b, c), strict=True))
        try:
            day = date(int(part["y"]), int(part["m"]), int(part["d"])).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new, late = None, date.fromordinal(day).day > 12
        # Dates up to the 12th of a month and later ones stay apart, so that the day and the month of a
        # pseudonym read the same in every layout.
        while new is None or (new.day > 12) != late:
            day = FIRST_DAY + change(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date")
            new = date.fromordinal(day)
        return sign.join({"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}[x] for x in order)
    return None


def _phone(text: str, change: Change) -> str | None:
    """All digits behind the country code; the result never looks like a card number."""
    if not 9 <= len(re.sub(r"\D", "", text)) <= 16:
        return None
    code = re.match(r"\+\d{1,3}(?=\D)|00[1-9](?:\d{0,2}(?=\D))?|", text).end()
    while True:
        text = text[:code] + _symbols(text[code:], ALPHANUMERIC[:10], change, "phone")
        if not _cards_in(text, lambda start, end: True, lambda value, size, form: value, False):
            return text


def _security(text: str, change: Change) -> str | None:
    """US social security numbers; areas 000, 666 and from 900, group 00 and serial 0000 are not in use."""
    in_use = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
    if not in_use.fullmatch(text):
        return None
    new = None
    while new is None or not in_use.fullmatch(new):
        new = _symbols(new or text, ALPHANUMERIC[:10], change, "security")
    return new


def _token(text: str, change: Change) -> str | None:
    """In capitals if the token was; one of mixed case comes back in small letters."""
    small = text.lower()
    if not re.search("[a-f]", small):
        return None
    new = _symbols(small, ALPHANUMERIC[:16], change, "token")
    return new.upper() if text.isupper() else new


def _mail(text: str, change: Change) -> str:
    name, at, host = text.rpartition("@")
    return _symbols(name.lower(), ALPHANUMERIC, change, "mail") + at + host


# Kind, form and the function that validates and replaces; the first that fits wins.
KINDS: tuple[tuple[str, str, Callable[[str, Change], str | None]], ...] = (
    ("mail", r"[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+", _mail),
    ("token", r"\b[0-9a-fA-F]{32,64}\b", _token),
    ("iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b", _iban),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)", _address),
    ("date", r"(?<![\d.])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?!\d)", _day),
    ("security", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", _security),
    ("card", r"(?<!\d)\d(?:[ -]?\d){12,}(?!\d)", _card),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}(?!\d)"
              r"|(?<![\w+.-])00[1-9]\d{0,2}(?:[ .-]?\d){7,12}(?![\w-])"
              r"|(?<![\w+])\(\d{2,4}\)[ .-]?\d(?:[ .-]?\d){5,9}(?!\d)|(?<![\w+.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])", _phone),
)
_FORMS = [(kind, re.compile(form), replace) for kind, form, replace in KINDS]


def pseudonymise(text: str, key: bytes, undo: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and length of each in the new text."""

    def change(value: int, size: int, form: str) -> int:
        return permute(value, size, key, form, undo)

    taken: list[tuple[int, int, str, str]] = []
    for kind, form, replace in _FORMS:
        if kind == "mail" and "@" not in text:
            continue
        for match in form.finditer(text):
            start, end = match.span()
            if kind == "card":
                others = [(s - start, e - start) for s, e, _, _ in taken if start < e and s < end]
                free = lambda a, b, others=others: not any(a < e and s < b for s, e in others)
                taken += [(start + a, start + b, kind, new) for a, b, new in _cards_in(match[0], free, change, undo)]
                continue
            if any(start < e and s < end for s, e, _, _ in taken):
                continue
            new = replace(match[0], change)
            if new is not None:
                taken.append((start, end, kind, new))
    pieces, found, at, length = [], [], 0, 0
    for start, end, kind, new in sorted(taken):
        pieces += [text[at:start], new]
        length += start - at
        found.append((kind, length, len(new)))
        length += len(new)
        at = end
    return "".join([*pieces, text[at:]]), found


def pseudonymise_documents(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """Rows (doc_id, text, found) with personal values replaced; ``found`` says where they are."""

    def replaced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [(None, []) if t is None else pseudonymise(t, key, undo) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text": [t for t, _ in results],
                "found": [[{"kind": k, "start": s, "length": n} for k, s, n in f] for _, f in results]})

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        replaced, f"doc_id string, text string, found {FOUND}").withColumn("doc_id", F.col("doc_id").cast("long"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with pseudonyms, under the secret key in the session's settings."""
    key = spark.conf.get(KEY_SETTING, "")
    if not key:
        raise ValueError(f"set {KEY_SETTING} to a secret key")
    return pseudonymise_documents(documents(spark, data_dir), hashlib.sha256(key.encode()).digest())
