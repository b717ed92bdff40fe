"""Secrets in text: fixed patterns, and formats learned from the credentials that these find.

Three patterns find assignments such as ``token = "..."``, cloud access keys and
long hexadecimal strings.  Their values serve as labelled credentials: for each
pattern a probabilistic automaton is inferred from them, by merging the states
of their prefix tree whose continuations are statistically alike.  Every other token of the
texts that could be a credential is scored by how much likelier its characters are under
an automaton than among ordinary tokens.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.llm.tokens import text_chunks
from geoforge.session import stored

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
PLACEHOLDER = "[secret removed]"
# Documents that training looks at, credentials per automaton, and ordinary tokens, at most.
TRAINING_DOCUMENTS, CREDENTIALS, ORDINARY_TOKENS = 20_000, 1_000, 20_000
# Longer values are learned in pieces of this length.
PIECE = 200
# Confidence of the merge test, and the chance given to a character never seen in a state.
MERGE_ALPHA, UNSEEN = 0.05, 1e-4
# A secret is at least so many times likelier as a credential than as an ordinary token.
LEAST_RATIO = 1_000
# Distances from the usual score that are chance, even if a format's credentials all score nearly alike.
CHANCE = 0.1
KNOWN = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of what the fixed patterns find, by start and kind."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(kind, *m.span(), m[0]) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _candidates(text: str, taken: list[tuple]) -> Iterator[re.Match]:
    """Tokens that could be credentials and touch no span found before; ``taken`` is in order of start."""
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] < m.end():
            reach = max(reach, taken[at][2])
            at += 1
        if reach <= m.start():
            yield m


class Automaton:
    """Probabilistic automaton over characters; state 0 begins.  ``moves[s][c]`` is (next state, count)."""

    def __init__(self, words: Iterable[str]):
        self.moves: list[dict[str, list[int]]] = [{}]
        self.ends = [0]
        for word in words:
            state = 0
            for c in word:
                if c not in self.moves[state]:
                    self.moves.append({})
                    self.ends.append(0)
                    self.moves[state][c] = [len(self.ends) - 1, 0]
                move = self.moves[state][c]
                move[1] += 1
                state = move[0]
            self.ends[state] += 1
        self._generalise()
        self._forget_merged()

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.moves[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Do two states end and go on with frequencies that chance could make so different?"""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = self._total(a), self._total(b)
            if not na or not nb:
                continue
            bound = math.sqrt(0.5 * math.log(2 / MERGE_ALPHA)) * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            if abs(self.ends[a] / na - self.ends[b] / nb) > bound:
                return False
            for c in self.moves[a].keys() | self.moves[b].keys():
                (to_a, ka), (to_b, kb) = self.moves[a].get(c, (-1, 0)), self.moves[b].get(c, (-1, 0))
                if abs(ka / na - kb / nb) > bound:
                    return False
                if to_a != to_b and ka and kb:
                    todo.append((to_a, to_b))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and what follows it."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            self.ends[into] += self.ends[tree]
            for c, (to, n) in self.moves[tree].items():
                if c in self.moves[into]:
                    self.moves[into][c][1] += n
                    todo.append((self.moves[into][c][0], to))
                else:
                    self.moves[into][c] = [to, n]

    def _generalise(self) -> None:
        """Merge each state next to a settled one into a settled state like it, or settle it."""
        settled = [0]
        while True:
            edge = [(s, c) for s in settled for c, (to, _) in sorted(self.moves[s].items()) if to not in settled]
            if not edge:
                return
            s, c = max(edge, key=lambda e: self.moves[e[0]][e[1]][1])
            tree = self.moves[s][c][0]
            same = next((r for r in settled if self._alike(r, tree)), None)
            if same is None:
                settled.append(tree)
            else:
                self.moves[s][c][0] = same
                self._fold(same, tree)

    def _forget_merged(self) -> None:
        """Keep only states that can be reached; nearly all of the tree's are merged."""
        number, todo = {0: 0}, [0]
        for state in todo:
            for to, _ in self.moves[state].values():
                if to not in number:
                    number[to] = len(number)
                    todo.append(to)
        self.moves = [{c: [number[to], n] for c, (to, n) in self.moves[s].items()} for s in todo]
        self.ends = [self.ends[s] for s in todo]

    def log_likelihood(self, word: str) -> float:
        """Mean natural logarithm of the chances of a word's characters."""
        state, total = 0, 0.0
        for c in word:
            to, n = self.moves[state].get(c, (state, 0))
            total += math.log(max(UNSEEN, n / max(1, self._total(state))))
            state = to
        return total / max(1, len(word))


@dataclass
class Format:
    """An automaton of credentials of one kind, their usual score, and how far below it one may lie.

    A score is the mean over a token's characters, so short tokens stray further:
    ``least`` applies to the distance times the root of the length.
    """

    automaton: Automaton
    usual: float = 0.0
    least: float = -math.inf


@dataclass
class SecretModel:
    """Formats of credentials, and the characters of ordinary tokens."""

    formats: list[Format]
    ordinary: dict[str, float]

    def score(self, token: str, automaton: Automaton) -> float:
        """How much likelier a token's characters are, in the mean of logarithms, than in ordinary ones."""
        expected = sum(self.ordinary.get(c, math.log(UNSEEN)) for c in token) / max(1, len(token))
        if token.isdigit():
            # Plain numbers are ordinary, however rare digits are in other tokens.
            expected = max(expected, -math.log(10))
        return automaton.log_likelihood(token) - expected

    def is_secret(self, token: str) -> bool:
        scores = ((self.score(token, f.automaton), f) for f in self.formats)
        return any(s * len(token) >= math.log(LEAST_RATIO) and (s - f.usual) * math.sqrt(len(token)) >= f.least for s, f in scores)


def _characters(tokens: Iterable[str]) -> dict[str, float]:
    """Natural logarithms of the shares of characters in tokens."""
    counts = Counter(c for t in tokens for c in t)
    total = sum(counts.values()) + len(KNOWN)
    return {c: math.log((counts[c] + 1) / total) for c in KNOWN}


def fit_secret_formats(credentials: dict[str, list[str]], ordinary: list[str]) -> SecretModel:
    """Infer an automaton per kind, and set its limit where 98% of credentials pass that it hasn't seen.

    ``ordinary`` tokens may hold secrets, however many: those that look like one
    don't count as ordinary, and no share of them moves the limit.
    """
    kinds = [v for _, v in sorted(credentials.items()) if v]
    model = SecretModel([Format(Automaton(v)) for v in kinds], _characters(ordinary))
    model.ordinary = _characters(t for t in ordinary if not model.is_secret(t))
    for values, found in zip(kinds, model.formats):
        scores = []
        for half in (0, 1):
            # A kind's only credential is scored by its own automaton.
            other = Automaton(values[1 - half :: 2] or values)
            scores += [(model.score(t, other), len(t)) for t in values[half::2]]
        found.usual = sum(s for s, _ in scores) / len(scores)
        found.least = min(-CHANCE, sorted((s - found.usual) * math.sqrt(n) for s, n in scores)[len(scores) // 50])
    return model


def train_secret_formats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> SecretModel:
    """Fit on what the fixed patterns find in a bounded sample of documents, drawn by a hash of their ids.

    Values of more than ``PIECE`` characters are learned in pieces, each like a value of its own.
    Null and empty texts teach nothing, repeated rows no more than one; rows without an id aren't drawn.
    """
    ids = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(training_documents)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(ids), "id").select("text")

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _slices(batches, 0):
            found = set()
            for text in part.column(0).to_pylist():
                spans = pattern_spans(text or "")
                for kind, value in [(s[0], s[3]) for s in spans] + [("ordinary", m[0]) for m in _candidates(text or "", spans)]:
                    found |= {(kind, value[k : k + PIECE]) for k in range(0, len(value), PIECE)}
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["kind", "value"])

    found = stored(texts.mapInArrow(values, "kind string, value string").distinct(), "tokens")
    drawn: dict[str, list[str]] = {}
    for kind, most in (*((k, CREDENTIALS) for k in KINDS[:3]), ("ordinary", ORDINARY_TOKENS)):
        drawn[kind] = [r.value for r in found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(most).collect()]
    return fit_secret_formats({k: drawn[k] for k in KINDS[:3]}, drawn["ordinary"])


def _slices(batches: Iterator[pa.RecordBatch], place: int) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """(batch, part of it) with about a megabyte of text in a part, so that few texts are Python strings at once."""
    for batch in batches:
        for start, end, _, _ in text_chunks(batch.column(place)):
            yield batch, batch.slice(start, end - start)


def _all_spans(text: str, model: SecretModel) -> list[tuple[str, int, int]]:
    spans = pattern_spans(text)
    more = [("learned", *m.span()) for m in _candidates(text, spans) if model.is_secret(m[0])]
    return sorted([s[:3] for s in spans] + more, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``secrets``, a list of (kind, start, end) in code points, end exclusive.

    Spans of one kind don't overlap; those of different fixed patterns may.  Null and
    empty texts have none.  Repeated rows are scanned alike.  Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in _slices(batches, 1):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in _all_spans(t.as_py() or "", model)] for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, spans)], ["id", "secrets"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("id", id_col)


def redact_secrets(documents: DataFrame, model: SecretModel, text_col: str = "text") -> DataFrame:
    """``documents`` with a placeholder in each secret's place; all rows, columns and other text stay.

    Spans that overlap get one placeholder.  Null and empty texts stay as they are, and
    repeated rows are changed alike.
    """
    place = documents.columns.index(text_col)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in _slices(batches, place):
            column, changed = part.column(place), {}
            for row, value in enumerate(column):
                text = value.as_py() or ""
                spans = _all_spans(text, model)
                if spans:
                    changed[row] = _without(text, spans)
            if changed:
                texts = [changed[row] if row in changed else value.as_py() for row, value in enumerate(column)]
                part = part.set_column(place, batch.schema.field(place), pa.array(texts, column.type))
            yield part

    return documents.mapInArrow(redact, documents.schema)


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with a placeholder for each run of overlapping spans."""
    parts, at = [], 0
    for _, start, end in spans:
        if end > at:
            parts += [text[at:start], PLACEHOLDER] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])
