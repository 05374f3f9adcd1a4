"""A plain-Python reading of uploaded CSV files, used as the expected result in tests."""

from __future__ import annotations

import csv
import io

from campus_analytics.functions.expressions import NULL_TOKENS
from campus_analytics.operators.cleaning import HEADER_ALIASES, REQUIRED_COLUMNS


def decode(content: bytes) -> tuple[str, str]:
    try:
        text = content.decode("utf-8")
        enc = "utf-8"
    except UnicodeDecodeError:
        text = content.decode("iso-8859-1")
        enc = "iso-8859-1"
    if text.startswith("\ufeff"):
        text = text[1:]
    return text, enc


def records(text: str):
    """Records as lists of fields; blank lines skipped; None when a quote is left open."""
    try:
        rows = list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except csv.Error:
        return None
    return [r for r in rows if r != []]


def canonical(dataset: str, name: str) -> str:
    n = name.strip().lower()
    return HEADER_ALIASES[dataset].get(n, n)


def status(dataset: str, content: bytes):
    text, enc = decode(content)
    recs = records(text) if content else []
    if not content or recs is not None and len(recs) <= 1:
        return enc, "empty", None, None
    if recs is None:
        return enc, "malformed", None, None
    header = [canonical(dataset, h) for h in recs[0]]
    data = recs[1:]
    if any(len(r) > len(header) for r in data):
        return enc, "malformed", None, None
    if any(c not in header for c in REQUIRED_COLUMNS[dataset]):
        return enc, "missing_columns", len(data), len(header)
    return enc, "ok", len(data), len(header)


def conformed(dataset: str, content: bytes):
    """[(row_no, {name: value})] for a readable file."""
    text, _ = decode(content)
    recs = records(text)
    raw_header = recs[0]
    header = [canonical(dataset, h) for h in raw_header]
    aliases = HEADER_ALIASES[dataset]
    chosen = {}
    for i, (raw, name) in enumerate(zip(raw_header, header)):
        pri = 1 if raw.strip().lower() in aliases else 0
        if name not in chosen or (pri, i) < chosen[name]:
            chosen[name] = (pri, i)
    out = []
    for k, rec in enumerate(recs[1:], start=1):
        fields = {}
        for name, (_, i) in chosen.items():
            v = rec[i] if i < len(rec) else None
            fields[name] = None if v is None or v in NULL_TOKENS else v
        out.append((k, fields))
    return out
