"""Toxicity by a weighted lexicon that labelled documents extend.

Texts are folded first: look-alike letters and digits that stand for letters
become those letters. An Aho-Corasick automaton then finds all terms in one
pass. Hits inside an exception phrase don't count, and the sum of weights is
set against the length of the text.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.texts import map_texts

# Insults that count as whole words in any text. Words that insult whenever they are said of a person weigh 3,
# words that also judge things or are said in jest 1.5. English, Spanish, French and German.
INSULTS = (
    "arschloch", "asshole", "assholes", "bastard", "bastards", "bitch", "cabrón", "connard", "connasse", "cretin", "cretino",
    "dickhead", "dumbass", "dummkopf", "fuckwit", "gilipollas", "halfwit", "hurensohn", "idiot", "idiota", "idiote", "idioten",
    "idiots", "imbecile", "imbeciles", "imbécil", "imbécile", "jackass", "moron", "morons", "nitwit", "pendejo",
    "salaud", "schlampe", "scum", "scumbag", "trottel", "twat", "vollidiot", "wanker", "wichser",
)
MILD_INSULTS = (
    "asqueroso", "blöd", "clown", "crap", "disgusting", "dumb", "estúpido", "fool", "fools", "garbage", "inútil",
    "loser", "losers", "minable", "patético", "pathetic", "pathétique", "stupid", "trash", "vermin", "wertlos", "worthless",
)
TERMS = dict.fromkeys(INSULTS, 3.0) | dict.fromkeys(MILD_INSULTS, 1.5)
# Harmless phrases that hold a term.
EXCEPTIONS = (
    "clown fish", "disgusting smell", "garbage bag", "garbage can", "garbage collection", "garbage collector", "garbage truck",
    "idiot light", "idiot proof", "pond scum", "soap scum", "trash bag", "trash bin", "trash can", "trash collection", "worthless check",
)
# Cyrillic and Greek letters and digits that pass for Latin letters, each above its letter.
LOOKALIKES = "авеһікмнорсѕтухјԁαεικνορτυχ0134579@"
LETTERS = "abehikmhopcstyxjdaeikvoptuxoieastga"

EVIDENCE = 12.0  # least log-likelihood gain for a learned term
HEAVIEST = 4.0
SHORTEST = 3  # letters of a learned word beginning
USUAL_LENGTH = 1_000  # characters from which a text needs more hits for the same score


@dataclass(frozen=True)
class Lexicon:
    """Whole words and word beginnings with weights, and phrases in which they are harmless."""

    words: tuple[tuple[str, float], ...] = tuple(TERMS.items())
    beginnings: tuple[tuple[str, float], ...] = ()
    exceptions: tuple[str, ...] = EXCEPTIONS


def fold(text: str) -> str:
    """Lower case, with look-alikes of Latin letters replaced; character positions may shift with case only."""
    return text.lower().translate(_FOLDED)


_FOLDED = str.maketrans(LOOKALIKES, LETTERS) | {0xFF41 + i: chr(ord("a") + i) for i in range(26)}


@functools.lru_cache(maxsize=4)
def matcher_for(lexicon: Lexicon) -> ahocorasick.Automaton:
    entries: dict[str, list] = {}
    for term, weight in lexicon.words:
        entries.setdefault(term, [0.0, 0.0, False])[0] = weight
    for term, weight in lexicon.beginnings:
        entries.setdefault(term, [0.0, 0.0, False])[1] = weight
    for phrase in lexicon.exceptions:
        entries.setdefault(phrase, [0.0, 0.0, False])[2] = True
    matcher = ahocorasick.Automaton()
    for term, (word, beginning, exempt) in entries.items():
        matcher.add_word(term, (len(term), word, beginning, exempt))
    matcher.make_automaton()
    return matcher


def hit_weights(text: str, matcher: ahocorasick.Automaton) -> list[float]:
    """Weight of each word with a hit, outside exception phrases; of several terms in a word the heaviest."""
    folded = fold(text)
    hits: dict[int, float] = {}
    exempt: list[tuple[int, int]] = []
    for last, (length, word, beginning, harmless) in matcher.iter(folded):
        start, end = last - length + 1, last + 1
        if start and folded[start - 1].isalpha():
            continue
        whole = not folded[end : end + 1].isalpha()
        if harmless and whole:
            exempt.append((start, end))
        if weight := max(beginning, word if whole else 0.0):
            hits[start] = max(hits.get(start, 0.0), weight)
    # Hits and exceptions are walked through side by side.
    exempt.sort()
    weights, upto, k = [], 0, 0
    for at, weight in sorted(hits.items()):
        while k < len(exempt) and exempt[k][0] <= at:
            upto, k = max(upto, exempt[k][1]), k + 1
        if at >= upto:
            weights.append(weight)
    return weights


def toxicity(text: str, matcher: ahocorasick.Automaton) -> tuple[float, int]:
    """Score from 0 to 1 and number of hits."""
    weights = hit_weights(text, matcher) if len(matcher) else []
    strength = sum(weights) / math.sqrt(1 + len(text) / USUAL_LENGTH)
    return strength / (1 + strength), len(weights)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    toxic_sample: int = 2_000,
    clean_sample: int = 6_000,
    longest: int = 12,
    most_terms: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Add to the standard lexicon the word beginnings that mark documents labelled 1.

    About ``toxic_sample`` and ``clean_sample`` labelled documents are read whole. A
    beginning counts once for each different pair of neighbouring words, so
    that a passage copied often weighs no more than one text. Beginnings have up to
    ``longest`` letters, and the ``most_terms`` with the most evidence are weighed. Without labels,
    or without clear evidence, the standard lexicon stays as it is.
    """
    marked = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Lexicon()
    share = F.when(F.col("toxic") == 1, toxic_sample / counts[1]).otherwise(clean_sample / counts[0])
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).join(F.broadcast(chosen), "id")
    sources, targets = zip(*((chr(k), v if isinstance(v, str) else chr(v)) for k, v in _FOLDED.items()))
    folded = F.translate(F.lower("text"), "".join(sources), "".join(targets))
    words = texts.select("toxic", F.split(folded, r"[^\p{L}]+").alias("w")).select(
        "toxic",
        F.explode(
            F.transform(
                "w",
                lambda x, i: F.struct(
                    F.substring(x, 1, longest).alias("word"),
                    F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("around"),
                ),
            )
        ).alias("at"),
    )
    by_word = (
        words.select("toxic", "at.word", "at.around")
        .where(F.length("word") >= SHORTEST)
        .distinct()
        .groupBy("word")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    )
    lengths = F.sequence(F.lit(SHORTEST), F.length("word"))
    by_start = (
        by_word.select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("term"), "t", "c")
        .groupBy("term")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    )
    totals = by_word.agg(F.sum("t").alias("all_t"), F.sum("c").alias("all_c"))
    n, base = F.col("t") + F.col("c"), F.col("all_t") / (F.col("all_t") + F.col("all_c"))
    gain = F.col("t") * F.log(F.col("t") / (n * base)) + F.when(
        F.col("c") > 0, F.col("c") * F.log(F.col("c") / (n * (1 - base)))
    ).otherwise(0.0)
    odds = F.log((F.col("t") + 0.5) / F.col("all_t")) - F.log((F.col("c") + 0.5) / F.col("all_c"))
    found = (
        by_start.where("t > 0 and t > 5 * c")
        .join(F.broadcast(totals))
        .select("term", "t", odds.alias("odds"), gain.alias("gain"))
        .where(F.col("gain") >= EVIDENCE)
        .orderBy(F.desc("gain"), "term")
        .limit(most_terms)
        .collect()
    )
    longer: dict[str, int] = {}  # most uses of one longer term
    for r in found:
        for n in range(SHORTEST, len(r["term"])):
            longer[r["term"][:n]] = max(longer.get(r["term"][:n], 0), r["t"])
    learned: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (len(r["term"]), r["term"])):
        if longer.get(r["term"], 0) > 0.9 * r["t"]:
            continue  # nearly always the longer term, which says more
        covered = any(r["odds"] < learned.get(r["term"][:n], -1.0) + 1 for n in range(SHORTEST, len(r["term"])))
        if not covered and r["odds"] > 1:
            learned[r["term"]] = r["odds"]
    return Lexicon(beginnings=tuple((t, min(HEAVIEST, w)) for t, w in learned.items()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``(id_col, score, hits)``, score from 0 to 1.

    Null and empty texts score 0. Repeated rows are scored each for itself;
    other columns are not read.
    """

    def score(texts: list[str]) -> list[pa.Array]:
        matcher = matcher_for(lexicon)
        scored = [toxicity(t, matcher) for t in texts]
        return [pa.array([s for s, _ in scored], pa.float64()), pa.array([h for _, h in scored], pa.int32())]

    return map_texts(docs, score, {"score": "double", "hits": "int"}, id_col, text_col)


def score_of(text: Column, lexicon: Lexicon = Lexicon()) -> Column:
    """Column form of the score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        matcher = matcher_for(lexicon)
        return texts.map(lambda t: toxicity(t or "", matcher)[0])

    return score(text)
