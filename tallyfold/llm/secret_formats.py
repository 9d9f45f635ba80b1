"""Secrets in texts: known patterns, and formats learned from the credentials that these find.

Credentials found by pattern are labelled examples.  They form a prefix tree
whose states are merged where the symbols that follow them, and the chance to
end, don't differ significantly.  The result is a probabilistic automaton that
also accepts credentials it has not seen.  Another one learns ordinary long
tokens.  A token without a telling name beside it is a secret if the first
automaton finds it much likelier than the second, and about as likely as the
labelled credentials.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.session import new_path, save_table, table_path

#: Patterns with the group that holds the credential and the shortest one that counts.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Long enough to be a key; shorter tokens say too little about their format.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Distinct examples of each class that the automata are inferred from, those with the smallest hashes.
MAX_EXAMPLES = 2000
#: Symbols of an example that are learned from; its format shows long before.
MAX_SYMBOLS = 256
#: Chance to take two equal states for different ones.
SIGNIFICANCE = 0.05
#: A secret is this many times (as a logarithm) likelier under the credentials' automaton. Ordinary tokens include the
#: secrets that no pattern finds, so a format may make up an eighth of them and still be told apart.
MIN_LOG_ODDS = 2.0
#: Share of the labelled credentials that may be less likely than a token found by format.
LEAST_LIKELY = 0.02
#: Symbols that can follow a state, the end included; each keeps a small chance where none was seen.
SYMBOLS = 12
#: Letters that stand for digits, hexadecimal and other letters; the remaining symbols stand for themselves.
CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ABCDEF", "A"),
                         **{chr(c): "g" for c in range(ord("g"), ord("z") + 1)}, **{chr(c): "G" for c in range(ord("G"), ord("Z") + 1)}})


class Span(NamedTuple):
    """A secret's place in code points, end exclusive; the credential itself starts at ``inner``."""

    kind: str
    start: int
    end: int
    inner: int


def pattern_spans(text: str) -> list[Span]:
    """Matches of the known patterns, by start and then in the patterns' order."""
    found = [Span(kind, m.start(), m.end(), m.start(group)) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda span: span.start)


def free_tokens(text: str, spans: list[Span]) -> list[re.Match]:
    """Long tokens that touch none of the spans."""
    tokens, at, covered = [], 0, 0
    for token in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at].start < token.end():
            covered = max(covered, spans[at].end)
            at += 1
        if covered <= token.start():
            tokens.append(token)
    return tokens


class Automaton:
    """Automaton with, for each state, the number of examples that passed, ended, and went on with each symbol."""

    def __init__(self, examples: list[str]):
        """Infer the automaton from examples, starting with a state for each of their prefixes."""
        self.passed, self.ended, self.next, self.counts = [0], [0], [{}], [{}]
        for example in examples:
            state = 0
            for symbol in example.translate(CLASSES)[:MAX_SYMBOLS]:
                self.passed[state] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.passed)
                    self.passed.append(0), self.ended.append(0), self.next.append({}), self.counts.append({})
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                state = self.next[state][symbol]
            self.passed[state] += 1
            self.ended[state] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        """Compare every state that follows a kept one with those, and merge it with the first alike or keep it too."""
        kept = {0: None}
        while following := next(((k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s] not in kept), None):
            source, symbol = following
            state = self.next[source][symbol]
            alike = next((other for other in kept if self._alike(other, state)), None)
            if alike is None:
                kept[state] = None
            else:
                self.next[source][symbol] = alike
                self._fold(alike, state)
        numbers = {state: i for i, state in enumerate(kept)}
        self.passed, self.ended = [self.passed[s] for s in kept], [self.ended[s] for s in kept]
        self.counts, self.next = [self.counts[s] for s in kept], [{c: numbers[t] for c, t in self.next[s].items()} for s in kept]

    def _alike(self, first: int, second: int) -> bool:
        """Whether two states, and those that follow both, end and go on with similar frequencies (Hoeffding's bound)."""
        pairs, seen = [(first, second)], set()
        while pairs:
            a, b = pairs.pop()
            if a == b or (a, b) in seen:
                continue
            seen.add((a, b))
            n, m = self.passed[a], self.passed[b]
            bound = math.sqrt(0.5 * math.log(2 / SIGNIFICANCE)) * (n ** -0.5 + m ** -0.5)
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                if abs(self.counts[a].get(symbol, 0) / n - self.counts[b].get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of a state and of the tree below it to another state and those that follow it."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for symbol, follower in self.next[b].items():
                self.counts[a][symbol] = self.counts[a].get(symbol, 0) + self.counts[b][symbol]
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], follower))
                else:
                    self.next[a][symbol] = follower

    def log_likelihood(self, token: str) -> float:
        """Logarithm of the chance that the automaton writes the token; an unseen step leads back to the start."""
        total, state = 0.0, 0
        for symbol in token.translate(CLASSES):
            total += math.log((self.counts[state].get(symbol, 0) + 0.01) / (self.passed[state] + 0.01 * SYMBOLS))
            state = self.next[state].get(symbol, 0)
        return total + math.log((self.ended[state] + 0.01) / (self.passed[state] + 0.01 * SYMBOLS))


class Formats(NamedTuple):
    """What credentials and ordinary tokens look like, and how likely, a symbol, a credential is at least."""

    credentials: Automaton
    ordinary: Automaton
    least: float

    def is_secret(self, token: str) -> bool:
        as_credential = self.credentials.log_likelihood(token)
        return as_credential >= self.least * len(token) and as_credential - self.ordinary.log_likelihood(token) >= MIN_LOG_ODDS


def _examples(text: Column) -> Column:
    """Credentials found by pattern and other long tokens of a text, with their class."""

    @F.arrow_udf("array<struct<credential: boolean, token: string>>")
    def examples(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            text = text.as_py() or ""
            spans = pattern_spans(text)
            secrets = {text[span.inner:span.end] for span in spans}
            found.append([{"credential": True, "token": s[:MAX_SYMBOLS]} for s in secrets if CANDIDATE.fullmatch(s)]
                         + [{"credential": False, "token": t[0][:MAX_SYMBOLS]} for t in free_tokens(text, spans)])
        return pa.array(found, pa.list_(pa.struct([("credential", pa.bool_()), ("token", pa.string())])))

    return examples(text)


def learn_formats(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> Formats | None:
    """Infer both automata from the corpus; None if it holds no credential long enough to show a format.

    All texts are searched, and the ``max_examples`` distinct examples of each
    class with the smallest hashes are learned from, whatever the order of rows.
    """
    examples = docs.select(F.explode(_examples(F.col("text"))).alias("example")).select("example.*").distinct()
    distinct = save_table(examples, new_path(docs.sparkSession, "tokens"))
    classes = []
    for credential in (True, False):
        chosen = distinct.where(F.col("credential") == credential).orderBy(F.xxhash64("token"), "token").limit(max_examples)
        classes.append([row["token"] for row in chosen.collect()])
    if not classes[0]:
        return None
    credentials, ordinary = map(Automaton, classes)
    likelihoods = sorted(credentials.log_likelihood(token) / len(token) for token in classes[0])
    return Formats(credentials, ordinary, likelihoods[int(LEAST_LIKELY * len(likelihoods))])


def find_secrets(docs: DataFrame, formats: Formats | None) -> DataFrame:
    """Add ``secrets`` to the documents: kind, start and end of each, by start; ``format`` is the kind of learned ones.

    All rows and other columns stay; a column named ``secrets`` is replaced.
    Null and empty texts hold none.  Matches of different patterns may overlap;
    tokens found by their format overlap nothing.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def secrets(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            text = text.as_py() or ""
            spans = pattern_spans(text)
            if formats:
                learned = [Span("format", t.start(), t.end(), t.start()) for t in free_tokens(text, spans) if formats.is_secret(t[0])]
                spans = sorted(spans + learned, key=lambda span: span.start)
            found.append([{"kind": s.kind, "start": s.start, "end": s.end} for s in spans])
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return docs.withColumn("secrets", secrets(F.col("text")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document, with a digest of those that the known patterns find."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "format")
    found = find_secrets(docs, learn_formats(docs)).select("doc_id", "secrets")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
