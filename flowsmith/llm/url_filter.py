"""Page selection by URL: site rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass. A
hit counts only between characters that are no letters or digits, so that
``essex`` holds no ``sex``. One strict term rejects a page; soft terms reject
it when the weights of the different ones found reach a limit.
"""

from __future__ import annotations

import functools
import re
import string
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsmith.llm.texts import map_texts

# Terms that reject a page alone: in an address they hardly ever mean anything else.
STRICT_TERMS = (
    "adult-dating", "camgirls", "escorts", "hentai", "keygen", "malware", "online-casino", "phishing", "porn", "porno",
    "pornography", "putas", "sexcam", "sexshop", "viagra", "warez", "xxx",
)
# Terms that reject a page only together. Those that name a doubtful trade weigh 1, words of
# advertising 0.5, so it takes two trades, or a trade and a promise. English, Spanish, French and German.
TRADES = (
    "adult", "apuestas", "bet", "bets", "betting", "casino", "crack", "dating", "erotic", "erotik", "gambling", "jackpot", "nude",
    "paris-sportifs", "pills", "pillen", "poker", "replica", "sex", "sexe", "sexo", "slots", "spam", "torrent", "wetten",
)
PROMISES = (
    "ads", "barato", "billig", "bonus", "cheap", "discount", "free", "gratis", "gratuit", "kostenlos", "tracker", "win",
)
SOFT_TERMS = dict.fromkeys(TRADES, 1.0) | dict.fromkeys(PROMISES, 0.5)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
HOST_AND_PATH = re.compile(r"([^/?#]*)([^?#]*)")


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks a host with its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[tuple[str, float], ...] = field(default_factory=lambda: tuple(SOFT_TERMS.items()))
    soft_limit: float = 1.5

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in self.soft:
            automaton.add_word(term, (term, weight, False))
        for term in self.strict:
            automaton.add_word(term, (term, 1.0, True))
        automaton.make_automaton()
        return automaton


@functools.lru_cache(maxsize=4)
def matcher_for(vocabulary: UrlVocabulary) -> ahocorasick.Automaton:
    return vocabulary.matcher()


def split_url(url: str) -> tuple[str, str]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    host, path = HOST_AND_PATH.match(url.partition("://")[2]).groups()
    return host.translate(ASCII_LOWER), path


def find_terms(url: str, matcher: ahocorasick.Automaton) -> tuple[int, dict[str, float]]:
    """Strict hits, and the different soft terms with their weights."""
    text, strict, soft = url.translate(ASCII_LOWER), 0, {}
    if len(matcher):
        for end, (term, weight, is_strict) in matcher.iter(text):
            start = end - len(term) + 1
            if (start and text[start - 1].isalnum()) or text[end + 1 : end + 2].isalnum():
                continue
            if is_strict:
                strict += 1
            else:
                soft[term] = weight
    return strict, soft


def longest_rule(host: str, path: str, rules: dict[str, list[SiteRule]]) -> SiteRule | None:
    """The longest rule for the host or a parent domain whose path begins ``path``."""
    fitting, part = [], host
    while part:
        fitting += [r for r in rules.get(part, ()) if path.startswith(r.path)]
        part = part.partition(".")[2]
    return max(fitting, key=lambda r: len(r.name), default=None)


def filter_urls(
    pages: DataFrame,
    rules: list[SiteRule],
    vocabulary: UrlVocabulary = UrlVocabulary(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every page by its URL.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``allow`` or ``block``), ``strict_hits`` and ``soft_terms`` (those found,
    sorted). A null or malformed URL has an empty host and path and fits no
    rule; a null one has no terms either and is allowed. Only the two named
    columns are read, and repeated rows are judged each for itself.
    """
    by_host: dict[str, list[SiteRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def judge(url: str, matcher: ahocorasick.Automaton) -> tuple:
        host, path = split_url(url)
        rule = longest_rule(host, path, by_host)
        strict, soft = find_terms(url, matcher)
        rejected = strict > 0 or sum(soft.values()) >= vocabulary.soft_limit
        verdict = rule.verdict if rule else "block" if rejected else "allow"
        return host, path, rule.name if rule else None, verdict, strict, sorted(soft)

    def judge_all(urls: list[str]) -> list[pa.Array]:
        matcher = matcher_for(vocabulary)
        judged = [judge(u, matcher) for u in urls]
        kinds = [pa.string()] * 4 + [pa.int32(), pa.list_(pa.string())]
        return [pa.array([j[k] for j in judged], kind) for k, kind in enumerate(kinds)]

    fields = dict.fromkeys(("host", "path", "rule", "verdict"), "string") | {"strict_hits": "int", "soft_terms": "array<string>"}
    return map_texts(pages, judge_all, fields, id_col, url_col)
