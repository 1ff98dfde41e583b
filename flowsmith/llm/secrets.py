"""Secrets in texts: fixed patterns, and literals assigned to names that tell what they hold.

Beside the patterns for passwords, access keys and long hexadecimal runs, a
small lexer reads source and configuration syntax into pairs of a name and a
literal. A name set to another name takes over that one's literal, so in
``a = "k3y…"`` and ``db_password = a`` the literal of ``a`` is found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.texts import map_texts

# Patterns that are always reported, in the order that breaks ties.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
LEAST_VALUE = 6  # characters of an assigned value

# What a part of a name says about its value, from 0 to 1.
NAME_PARTS = {
    "apikey": 1.0, "auth": 0.6, "bearer": 0.8, "cert": 0.4, "cred": 0.8, "credential": 0.9, "credentials": 0.9,
    "key": 0.5, "passphrase": 1.0, "passwd": 1.0, "password": 1.0, "private": 0.5, "pwd": 1.0, "salt": 0.5,
    "secret": 1.0, "signature": 0.5, "token": 0.9,
}
# Parts that name a secret together with a "key" right after them.
KEY_USES = {"access", "account", "api", "decryption", "encryption", "master", "signing"}
# Parts that make a name one about a secret, not the name of one.
HARMLESS_PARTS = {
    "count", "field", "file", "hint", "label", "length", "limit", "max", "min", "name", "path", "policy", "size", "type",
    "url",
}
PLACEHOLDERS = re.compile(r"(?i)(.)\1*|x+|change_?me|example|placeholder|none|null|true|false|todo|your[_-].*|test")

SIGN = re.compile(r"[:=]")
# A name, also a quoted one or a quoted subscript, or one with a subscript of its own; read backwards from the sign.
NAME_BEFORE = regex.compile(r"""(?r)([A-Za-z_][A-Za-z0-9_.-]*)(?:["'][ \t]*\]?|\[\w*\])?[ \t]*[?:]?""")
# The type between a declared name's colon and the equals sign, such as ``str | None`` or ``&'static str``.
TYPE_NAME = r"(?:&(?:'\w+[ \t]+)?)?[A-Za-z_][\w.]*"
TYPE_NAMES = rf"(?:[ \t]*[|&][ \t]*{TYPE_NAME})*"
TYPE = re.compile(rf"[ \t]*{TYPE_NAME}{TYPE_NAMES}(?:[\[<][^\n:=]*[\]>]{TYPE_NAMES})?\??[ \t]*=(?!=)")
# A value without quotes ends before the next parameter of a query string.
BARE = r"""(?:[^\s"',;(){}\[\]<>&]|&(?!(?:amp;)?[\w.-]+=))+"""
# Literals up to their closing quote, which is neither escaped nor doubled: triple-quoted ones, PEM blocks (both over
# several lines) and those of one line. Each character of a literal can be read in one way only, so that time is linear.
QUOTED = "|".join(
    rf"{q * 3}([^{q}\\]*(?:(?:\\[\s\S]|{q}(?!{q * 2}))[^{q}\\]*)*){q * 3}"
    rf"|{q}(-----BEGIN [^{q}]*){q}"
    rf"|{q}([^{q}\\\n]*(?:(?:\\[\s\S]|{q * 2})[^{q}\\\n]*)*\\?){q}"
    for q in "\"'"
)
QUOTED_AFTER = re.compile(rf"""[=>]*[ \t]*(?:[A-Za-z@]{{1,2}}(?=["']))?(?:{QUOTED})""")
RUN_ON = re.compile(BARE)
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PATH = re.compile(r"/[\w./~@%:{}$*-]*")
RUN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
JUDGED = 256  # characters of a literal from which its score is taken
# What a pattern for assignments takes for values: a word with more prose behind it, and a name that is called or looked into.
HARMLESS = re.compile(r"""[^:=]*(?::\x20+[A-Za-z]+[.,-]*(?=[ \t]+[A-Za-z])|[:=]\x20*[A-Za-z_]+(?:\.[A-Za-z_]+)*(?=[\[(]))""")
LONG_PART = re.compile(r"[A-Za-z0-9]{16,}")


@dataclass(frozen=True)
class Span:
    """A secret at characters ``start`` to ``end`` (exclusive) of its text."""

    kind: str
    start: int
    end: int
    name: str | None = None


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [Span("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def name_score(name: str) -> float:
    parts = [w.lower() for w in WORD.findall(name)]
    if not parts or parts[-1] in HARMLESS_PARTS or parts[0] in HARMLESS_PARTS:
        return 0.0
    if any(b == "key" and a in KEY_USES for a, b in zip(parts, parts[1:])):
        return 1.0
    return min(1.0, sum(NAME_PARTS.get(p, 0.0) for p in parts))


def is_path(value: str) -> bool:
    """Whether a value begins with a slash and goes on in words, not in random characters as encoded keys do."""
    if not PATH.fullmatch(value):
        return False
    if any(re.search("[a-z]", p) and re.search("[A-Z]", p) and re.search("[0-9]", p) for p in LONG_PART.findall(value)):
        return False
    runs = RUN.findall(value)
    return sum(map(len, runs)) >= 2.5 * len(runs)


def value_score(value: str) -> float:
    """How much a literal looks like a credential: its length and the entropy of its characters."""
    if len(value) < LEAST_VALUE or PLACEHOLDERS.fullmatch(value) or value.startswith(("${", "$(", "%(", "{{", "http")):
        return 0.0
    if is_path(value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, entropy / 3)


class _Values:
    """Reads the value after a sign. Where a value without quotes ends is found once for all signs in it."""

    def __init__(self, text: str):
        self.text = text
        self.run = (0, 0)

    def after(self, at: int) -> tuple[int, int, bool] | None:
        """Start and end of the value, and whether it has no quotes."""
        if quoted := QUOTED_AFTER.match(self.text, at):
            return *quoted.span(quoted.lastindex), False
        while at < len(self.text) and self.text[at] in "=>":
            at += 1
        while at < len(self.text) and self.text[at] in " \t":
            at += 1
        if not self.run[0] <= at < self.run[1]:
            if not (found := RUN_ON.match(self.text, at)):
                return None
            self.run = found.span()
        return at, self.run[1], True


def assigned_literals(text: str) -> Iterator[tuple[str, int, int]]:
    """Names with the span of the literal they are set to; names set to a known name get that one's."""
    known: dict[str, tuple[int, int]] = {}
    longest = type_end = line = before = 0
    values = _Values(text)

    def named_by(start: int, end: int) -> tuple[int, int] | None:
        return known.get(text[start:end].rstrip(".")) if end - start <= longest + 3 else None

    for sign in SIGN.finditer(text):
        line = max(line, text.rfind("\n", before, sign.start()) + 1)
        before = sign.start()
        named = NAME_BEFORE.match(text, line, sign.start())
        if not named:
            continue
        value = None
        if sign[0] == ":" and (typed := TYPE.match(text, sign.end())):
            value = values.after(typed.end())
            if value and value[2] and not named_by(*value[:2]):
                value = None  # no declaration, but a value with an equals sign in it
            if value:
                type_end = typed.end()
        if not (value := value or values.after(sign.end())):
            continue
        name, (start, end, bare) = named[1], value
        literal = (bare and named_by(start, end)) or (start, end)
        quote = text[literal[0] - 3 : literal[0]]
        if quote in ('"""', "'''") and text.count(quote, line, sign.start()) % 2:
            continue  # the quotes close a string that holds the name
        if sign.end() != type_end:  # else the name is a type
            known[name], longest = literal, max(longest, len(name))
        yield name, *literal


def find_secrets(text: str, least_score: float = 0.6) -> list[Span]:
    """All secrets of a text. An assigned literal is left out only where a single other secret covers all of it."""
    spans = base_spans(text)
    if "=" not in text and ":" not in text:
        return spans
    low = high = 0  # the last literal that is a secret covers those within it
    for name, start, end in assigned_literals(text):
        if (low <= start and end <= high) or (told := name_score(name)) < least_score:
            continue
        if told * value_score(text[start : min(end, start + JUDGED)]) >= least_score:
            spans.append(Span("literal", start, end, name))
            low, high = start, end
    kept, covered = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end, KINDS.index(s.kind))):
        if s.kind != "literal" or s.end > covered:
            kept.append(s)
        covered = max(covered, s.end)
    return in_order(kept)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the secrets of every text: ``(id_col, secrets array<struct<kind, start, end, name>>)``.

    One row per input row, repeated rows included; null and empty texts have
    no secrets. Spans count code points and are ordered by start, then kind.
    """

    def scan(texts: list[str]) -> list[pa.Array]:
        found = [[dict(zip(("kind", "start", "end", "name"), (s.kind, s.start, s.end, s.name))) for s in find_secrets(t)] for t in texts]
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string())])
        return [pa.array(found, pa.list_(span))]

    return map_texts(docs, scan, {"secrets": "array<struct<kind: string, start: long, end: long, name: string>>"}, id_col, text_col)


def mask_secrets(text: str, mark: str = "[secret]") -> str:
    """The text with ``mark`` in place of every secret; overlapping ones share a mark.

    Prose such as "the token: authentication is needed" and code such as ``secret = read(path)`` hold no secret and stay.
    """
    parts, at = [], 0
    for s in find_secrets(text):
        if s.kind == "assign" and (harmless := HARMLESS.match(text, s.start)) and harmless.end() == s.end:
            continue
        if s.start >= at:
            parts += [text[at : s.start], mark]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


def masked(text: Column) -> Column:
    """Column form of ``mask_secrets``; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_secrets, na_action="ignore")

    return mask(text)
