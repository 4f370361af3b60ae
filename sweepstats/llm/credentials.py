"""Secrets in texts: fixed patterns, and formats learned by grammar inference.

Labelled credentials form a prefix tree. States whose next symbols and endings
do not differ significantly are merged, which leaves a small probabilistic
automaton for each kind. Every candidate in a text is then scored by how much
likelier the automata make it than a model of the ordinary words and identifiers
that the documents consist of.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.codepoints import codes as code_points
from sweepstats.llm.storage import stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "format")
EXAMPLES = 300
LONGEST_EXAMPLE = 512  # longer values are found like all others, but not learned from
SEGMENT = 1 << 20  # symbols scored at once
LEAST_LENGTH = 16
LEAST_BITS = 1.0  # per character, above ordinary words
UNUSUAL = 0.2  # share of symbols in ordinary identifiers that may be any
HELD_OUT = 4  # one of so many examples is not learned from and sets the threshold
OUTLIERS = 0.02  # share of held-out credentials that the threshold leaves aside
ALPHABET = 66
ALPHA = 0.01


def _table(characters: str) -> np.ndarray:
    found = np.zeros(0x110000, dtype=bool)
    found[[ord(c) for c in characters]] = True
    return found


HEX = "0123456789abcdef"
TOKEN = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _runs(inside: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the longest runs of true values, if they have ``least`` or more."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return zip(starts[long].tolist(), ends[long].tolist(), strict=True)


SYMBOLS = TOKEN + "."
WIDTH = len(SYMBOLS) + 1  # 0 is what stands between words
PLACES = np.zeros(0x110000, dtype=np.int32)
PLACES[[ord(c) for c in SYMBOLS]] = range(1, WIDTH)


def _triples(places: np.ndarray) -> np.ndarray:
    """Each symbol's number together with those of the two before it in its word."""
    before, last, symbol = places[:-2], places[1:-1], places[2:]
    return (np.where(last > 0, before, 0) * WIDTH + last) * WIDTH + symbol


class Words:
    """How likely ordinary text makes a word: each symbol given the two before it."""

    def __init__(self, triples: dict[int, int]) -> None:
        seen = np.zeros(WIDTH ** 3)
        seen[list(triples.keys())] = list(triples.values())
        seen = seen.reshape(WIDTH, WIDTH, WIDTH)
        seen[0, 0, 0] = 0  # no word
        share = np.full(WIDTH, 1 / WIDTH)
        for counts in (seen.sum((0, 1)), seen.sum(0), seen):  # rare contexts lean on shorter ones
            share = (counts + WIDTH * share) / (counts.sum(-1, keepdims=True) + WIDTH)
        self.log = np.log2((1 - UNUSUAL) * share + UNUSUAL / WIDTH).ravel()

    def bits(self, text: str) -> float:
        """log2 likelihood per character."""
        places = np.concatenate(([0, 0], PLACES[code_points(text)], [0]))
        parts = (places[start:start + SEGMENT + 2] for start in range(0, len(places) - 2, SEGMENT))
        return sum(float(self.log[_triples(part)].sum()) for part in parts) / len(text)


class Automaton:
    """A deterministic automaton with counts of symbols and endings per state.

    Without ``words``, all characters count as equally likely in ordinary text.
    """

    def __init__(self, examples: list[str], words: Words | None = None) -> None:
        self.words = words
        self.least = LEAST_BITS
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[Counter] = [Counter()]  # by symbol; '' is an ending
        for text in examples:
            state = 0
            for symbol in text:
                self.seen[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append(Counter())
                state = self.next[state][symbol]
            self.seen[state][""] += 1
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Whether no symbol's share differs by more than chance allows (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a].total(), self.seen[b].total()
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound < 1 and any(abs(self.seen[a][s] / n - self.seen[b][s] / m) > bound
                                 for s in self.seen[a].keys() | self.seen[b].keys()):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts and branches to another state."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.seen[into] += self.seen[state]
            for symbol, child in self.next[state].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_states(self) -> None:
        """Each state next to the settled ones joins the first it is alike, or is settled too."""
        settled, at = [0], 0
        while at < len(settled):
            state = settled[at]
            for symbol in sorted(self.next[state]):
                child = self.next[state][symbol]
                if child in settled:
                    continue
                match = next((s for s in settled if self._alike(s, child)), None)
                if match is None:
                    settled.append(child)
                else:
                    self.next[state][symbol] = match
                    self._fold(match, child)
                    at = -1  # the match may have new branches
                    break
            at += 1
        number = {state: place for place, state in enumerate(settled)}
        self.next = [{s: number[child] for s, child in self.next[state].items()} for state in settled]
        self.seen = [self.seen[state] for state in settled]

    def bits(self, text: str) -> float:
        """log2 likelihood per character, above ordinary words; unseen symbols cost dearly."""
        state, total = 0, 0.0
        totals = [seen.total() + 0.05 * ALPHABET for seen in self.seen]
        for symbol in chain(text, ("",)):
            total += math.log2((self.seen[state][symbol] + 0.05) / totals[state])
            state = self.next[state].get(symbol, state)
        return total / len(text) - (self.words.bits(text) if self.words else -math.log2(ALPHABET))

    def set_threshold(self, held_out: list[str]) -> None:
        """Halfway from ordinary words to where nearly all held-out credentials begin that differ from them."""
        scores = [score for score in map(self.bits, held_out) if score > LEAST_BITS]
        if scores:
            self.least = float(np.quantile(scores, OUTLIERS)) / 2


def _fixed(text: str, codes: np.ndarray, hexadecimal: np.ndarray) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the fixed patterns' matches."""
    found, lower = [], text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(start, 2, end, text[start:end]) for start, end in _runs(hexadecimal[codes], 24)]
    return sorted(found)


def _candidates(text: str, codes: np.ndarray, token: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """(start, end, value) of long runs of token characters with letters and digits."""
    for start, end in _runs(token[codes], LEAST_LENGTH):
        value = text[start:end]
        if not value.isalpha() and not value.isdigit() and re.search(r"\d", value):
            yield start, end, value


def labelled_credentials(docs: DataFrame) -> DataFrame:
    """(kind, credential, triple, times) of all documents, so that rare kinds are learned too.

    Rows with a kind are the credentials that the fixed patterns find, up to
    ``LONGEST_EXAMPLE`` characters, so examples have a bounded size. The
    others count the symbol triples of all text that is no candidate either.
    """
    def values(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hexadecimal, token, triples = _table(HEX), _table(TOKEN), np.zeros(WIDTH ** 3, dtype=np.int64)
        for frame in frames:
            found, waiting, size = [], [], 0
            for text in frame["text"].dropna():
                codes = code_points(text)
                places = np.concatenate(([0, 0], PLACES[codes], [0]))
                for start, kind, end, value in _fixed(text, codes, hexadecimal):
                    if len(value) <= LONGEST_EXAMPLE:
                        found.append((KINDS[kind], value))
                    places[start + 2:end + 2] = 0
                for start, end, _ in _candidates(text, codes, token):
                    places[start + 2:end + 2] = 0
                waiting.append(places)
                size += len(places)
                if size > 1_000_000:
                    triples += np.bincount(_triples(np.concatenate(waiting)), minlength=WIDTH ** 3)
                    waiting, size = [], 0
            if waiting:
                triples += np.bincount(_triples(np.concatenate(waiting)), minlength=WIDTH ** 3)
            yield pd.DataFrame(found, columns=["kind", "credential"]).assign(triple=-1, times=1)
        seen = np.flatnonzero(triples)
        yield pd.DataFrame({"kind": None, "credential": None, "triple": seen, "times": triples[seen]})

    return docs.select("text").mapInPandas(values, "kind string, credential string, triple int, times long")


def learn_formats(credentials: DataFrame, examples: int = EXAMPLES) -> list[Automaton]:
    """An automaton for each kind, from at most ``examples`` credentials chosen by hash."""
    counts = stored(credentials.groupBy("kind", "credential", "triple").agg(F.sum("times").alias("times")))
    # Bounded by the number of triples of token characters.
    words = Words({r["triple"]: r["times"] for r in counts.where("kind IS NULL").select("triple", "times").collect()})
    automata = []
    for kind in KINDS[:3]:
        chosen = [r["credential"] for r in counts.where(F.col("kind") == kind).where("credential <> ''").select("credential")
                  .orderBy(F.xxhash64("credential"), "credential").limit(examples).collect()]
        if chosen:
            held_out = chosen[HELD_OUT - 1::HELD_OUT]
            automata.append(Automaton([c for i, c in enumerate(chosen, 1) if i % HELD_OUT], words))
            automata[-1].set_threshold(held_out)
    return automata


def find_secrets(docs: DataFrame, formats: list[Automaton]) -> DataFrame:
    """doc_id and spans (kind, start, end, score) of every document (doc_id, text).

    Positions count code points; ends are exclusive. A score tells how many bits
    per character a learned format makes the credential likelier than ordinary
    words do. The fixed patterns' spans are all returned. Runs of 16 or more token
    characters that have both letters and digits are candidates; those that fit a
    learned format and touch no other span are added as kind ``format``. Null and
    empty texts have no spans; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)  # automata of a few hundred states

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hexadecimal, token = _table(HEX), _table(TOKEN)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                text = text or ""
                codes = code_points(text)
                found = [(s, k, e, max((a.bits(v) for a in shared.value), default=None))
                         for s, k, e, v in _fixed(text, codes, hexadecimal)]
                fixed = tuple(found)
                for start, end, value in _candidates(text, codes, token):
                    if any(s < end and start < e for s, _, e, _ in fixed):
                        continue
                    scores = [score for a in shared.value if (score := a.bits(value)) >= a.least]
                    if scores:
                        found.append((start, 3, end, max(scores)))
                rows.append([{"kind": KINDS[k], "start": s, "end": e, "score": b} for s, k, e, b in sorted(
                    found, key=lambda span: span[:3])])
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "spans": rows})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>")
