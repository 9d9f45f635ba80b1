"""A byte-pair tokenizer compiled into a deterministic transducer that NumPy runs over whole batches.

A byte-pair tokenization is right exactly when each pair of neighbouring tokens
is what the merges make of the two tokens' own text.  So, reading a word symbol
by symbol, the tokenization of the text read so far follows from a bounded
memory: the token starts that may still grow, each with the token before it.
These memories are the states.  Every transition carries the number of tokens
it adds (which may be negative, when a merge joins earlier tokens) and the last
token of the text read so far.

States are compiled when text first reaches them and kept for later batches.
A stream of symbols is cut into chunks that are walked side by side.  A chunk
maps the state it is entered in to the state it is left in; the end of a word
always leads back to the first state, so nearly every map is constant and the
scan that composes them is one shift.  Chunks entered inside a word are walked
again from their true state until both walks meet.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np

#: Symbols are bytes; the last byte of a word is a symbol of its own, higher by this.
LAST = 256
CHUNK = 256
#: The batch is cut into runs of about this many characters, which bounds working memory.
RUN_CHARS = 1_000_000
#: Compiled transitions kept before compilation starts afresh.
MAX_TRANSITIONS = 1_500_000

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Word endings that the pre-tokenizer splits off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
SPLIT_PATTERN = "|".join(f"'{e}" for e in ENDINGS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)),
                        np.uint8, 0x110000)
    table[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return table


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = count(256)
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Merges:
    """The merge rules of a vocabulary and a trie of the tokens that they can make."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        letters = _byte_letters()
        self.symbol_ids = [vocab[x] for x in letters] + [vocab[x + suffix] for x in letters]
        self.rules = {}
        self.symbols = {token: (symbol,) for symbol, token in enumerate(self.symbol_ids)}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            made = vocab[left + right]
            self.rules[vocab[left], vocab[right]] = rank, made
            self.symbols.setdefault(made, self.symbols[vocab[left]] + self.symbols[vocab[right]])
        self.child: dict[tuple[int, int], int] = {}
        self.token_at = [-1]
        self.grows = [True]
        for token, symbols in self.symbols.items():
            if self.apply([self.symbol_ids[s] for s in symbols]) == [token]:
                self._add(token, symbols)
        self.known_pairs: dict[tuple[int, int], bool] = {}

    def _add(self, token: int, symbols: tuple[int, ...]) -> None:
        node = 0
        for symbol in symbols:
            self.grows[node] = True
            below = self.child.setdefault((node, symbol), len(self.token_at))
            if below == len(self.token_at):
                self.token_at.append(-1)
                self.grows.append(False)
            node = below
        self.token_at[node] = token

    def apply(self, tokens: list[int]) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until no rule applies."""
        while len(tokens) > 1:
            ranked = [(self.rules[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.rules]
            if not ranked:
                break
            (_, made), i = min(ranked)
            tokens = [*tokens[:i], made, *tokens[i + 2:]]
        return tokens

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the text of two tokens is tokenized as just these two."""
        known = self.known_pairs.get((left, right))
        if known is None:
            symbols = self.symbols[left] + self.symbols[right]
            known = self.apply([self.symbol_ids[s] for s in symbols]) == [left, right]
            self.known_pairs[left, right] = known
        return known


class Transducer:
    """Transitions of the compiled states, in a hash table that NumPy looks up in bulk."""

    START = ((0, -1, 0),)

    def __init__(self, merges: Merges):
        self.merges = merges
        self.lengths = np.ones(max(merges.symbols) + 1, np.int32)
        for token, symbols in merges.symbols.items():
            self.lengths[token] = len(symbols)
        self._reset()

    def _reset(self) -> None:
        self.merges.known_pairs.clear()
        self.states = [self.START]
        self.number = {self.START: 0}
        self.n = 0
        self.target = np.zeros(1 << 16, np.int32)
        self.added = np.zeros(1 << 16, np.int16)
        self.last = np.zeros(1 << 16, np.int32)
        self.keys = np.zeros(1 << 16, np.int64)
        self._spread(18)

    def _spread(self, bits: int) -> None:
        """Lay all transitions out anew in a table of 2 ** bits slots."""
        self.bits = bits
        self.slots = np.full(1 << bits, -1, np.int64)
        self.edge_at = np.zeros(1 << bits, np.int32)
        self._place(self.keys[:self.n], np.arange(self.n, dtype=np.int32))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _place(self, keys: np.ndarray, edges: np.ndarray) -> None:
        slot = self._slot(keys)
        while len(keys):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = keys[free]
            placed = self.slots[slot] == keys
            self.edge_at[slot[placed]] = edges[placed]
            keys, edges, slot = keys[~placed], edges[~placed], (slot[~placed] + 1) & (len(self.slots) - 1)

    def edges(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The transition from each state by its symbol; transitions met for the first time are compiled."""
        keys = states.astype(np.int64) * 512 + symbols
        slot = self._slot(keys)
        found = self.edge_at[slot]
        open_ = np.flatnonzero(self.slots[slot] != keys)
        new = []
        slot = slot[open_]
        while len(open_):
            held = self.slots[slot]
            hit = held == keys[open_]
            found[open_[hit]] = self.edge_at[slot[hit]]
            new.append(open_[held < 0])
            rest = ~hit & (held >= 0)
            open_, slot = open_[rest], (slot[rest] + 1) & (len(self.slots) - 1)
        if new and len(new := np.concatenate(new)):
            fresh, position = np.unique(keys[new], return_inverse=True)
            found[new] = self._compile(fresh)[position]
        return found

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        first = self.n
        self.n += len(keys)
        while self.n > len(self.target):
            for name in ("target", "added", "last", "keys"):
                setattr(self, name, np.concatenate([getattr(self, name)] * 2))
        for edge, key in enumerate(keys.tolist(), first):
            self.target[edge], self.added[edge], self.last[edge] = self._follow(key >> 9, key & 511)
        self.keys[first:self.n] = keys
        edges = np.arange(first, self.n, dtype=np.int32)
        if self.n * 4 > len(self.slots):
            self._spread(self.bits + 1)
        else:
            self._place(keys, edges)
        return edges

    def _follow(self, state: int, symbol: int) -> tuple[int, int, int]:
        merges, last, tokens, growing = self.merges, -1, 0, []
        for node, before, so_far in self.states[state]:
            node = merges.child.get((node, symbol), -1)
            if node < 0:
                continue
            token = merges.token_at[node]
            if last < 0 <= token and (before < 0 or merges.stay_apart(before, token)):
                last, tokens = token, so_far + 1
            if merges.grows[node]:
                growing.append((node, before, so_far))
        if symbol >= LAST:
            return 0, tokens, last
        memory = (*((node, before, so_far - tokens) for node, before, so_far in growing), (0, last, 0))
        number = self.number.setdefault(memory, len(self.states))
        if number == len(self.states):
            self.states.append(memory)
        return number, tokens, last

    def walk(self, symbols: np.ndarray) -> np.ndarray:
        """The transition taken at each symbol of a stream that starts with a word."""
        if self.n > MAX_TRANSITIONS:
            self._reset()
        chunks = -(-len(symbols) // CHUNK)
        grid = np.full(chunks * CHUNK, LAST + ord("."), np.uint16)
        grid[:len(symbols)] = symbols
        grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
        taken = np.empty(grid.shape, np.int32)
        state = np.zeros(chunks, np.int32)
        for i in range(CHUNK):
            taken[i] = self.edges(state, grid[i])
            state = self.target[taken[i]]
        entered = np.zeros(chunks, np.int32)
        while len(wrong := 1 + np.flatnonzero(state[:-1] != entered[1:])):
            entered[wrong] = state[wrong - 1]
            now = entered[wrong]
            for i in range(CHUNK):
                edge = self.edges(now, grid[i, wrong])
                now, before = self.target[edge], self.target[taken[i, wrong]]
                taken[i, wrong] = edge
                apart = now != before
                wrong, now = wrong[apart], now[apart]
                if not len(wrong):
                    break
            state[wrong] = now
        return taken.T.reshape(-1)[:len(symbols)]


class WordTokenizer:
    """Token counts and ids of texts, equal to those of the ``tokenizers`` library for the same file.

    Takes vocabularies of the kind that lower-cases, drops white space and marks
    the end of words; other files raise ValueError.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        splits = [x for x in (parts["pre_tokenizer"] or {}).get("pretokenizers", []) if x["type"] == "Split"]
        steps = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]
                or [x["pattern"].get("Regex") for x in splits] != [SPLIT_PATTERN]):
            raise ValueError("the transducer needs a lower-casing word vocabulary with marked word ends")
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.transducer = Transducer(Merges(model["vocab"], model["merges"], model["end_of_word_suffix"]))

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        totals = np.zeros(len(texts), np.int64)
        for owners, specials, symbols, starts in self._runs(texts):
            taken = self.transducer.walk(symbols)
            sums = np.concatenate([[0], np.cumsum(self.transducer.added[taken], dtype=np.int64)])
            np.add.at(totals, owners, np.diff(sums[starts]) + (specials >= 0))
        return totals

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order; null counts as empty."""
        part, at = [], 0
        for owners, specials, symbols, starts in self._runs(texts):
            taken = self.transducer.walk(symbols)
            last = self.transducer.last[taken]
            ends = np.zeros(len(symbols) + 1, bool)
            here = np.flatnonzero(symbols >= LAST)
            while len(here):
                ends[here] = True
                here = here - self.transducer.lengths[last[here]]
                here = here[here >= 0]
                here = here[symbols[here] < LAST]
            ids = last[ends[:-1]].astype(np.uint32)
            bounds = np.concatenate([[0], np.cumsum(ends[:-1])])[starts].tolist()
            for owner, special, a, b in zip(owners.tolist(), specials.tolist(), bounds, bounds[1:]):
                while at < owner:
                    yield np.concatenate(part) if len(part) != 1 else part[0]
                    part, at = [], at + 1
                part.append(ids[a:b])
                if special >= 0:
                    part.append(np.array([special], np.uint32))
        if part:
            yield np.concatenate(part) if len(part) != 1 else part[0]

    def _runs(self, texts: list[str | None]) -> Iterator[tuple]:
        """Runs of whole text parts: their texts' numbers, the special token after each, symbols and part starts."""
        owners, specials, parts, size = [], [], [], 0
        for number, text in enumerate(texts):
            begin = 0
            text = text or ""
            for found in self.special_pattern.finditer(text) if "<" in text else ():
                owners.append(number)
                specials.append(self.special[found[0]])
                parts.append(text[begin:found.start()])
                begin = found.end()
            owners.append(number)
            specials.append(-1)
            parts.append(text[begin:] if begin else text)
            size += len(text)
            if size > RUN_CHARS or number == len(texts) - 1:
                yield np.array(owners), np.array(specials), *_word_symbols(parts)
                owners, specials, parts, size = [], [], [], 0


def _word_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words of the texts, without white space, and where each text starts among them."""
    # The final form of sigma depends on its neighbours in str.lower(), but not in the vocabulary.
    texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = _character_classes()[points]
    starts = np.ones(len(points) + 1, bool)
    starts[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    marks = np.flatnonzero(points[:-1] == ord("'"))
    marks = marks[(marks == 0) | (kind[marks - 1] != OTHER)]
    for ending in ENDINGS:
        here = marks[marks + len(ending) < len(points)]
        for i, letter in enumerate(ending, 1):
            here = here[points[here + i] == ord(letter)]
        starts[here + 1] = False
        starts[here + 1 + len(ending)] = True
    raw = np.frombuffer(joined.encode(), np.uint8)
    width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
    ends = np.cumsum(width, dtype=np.int32)
    symbols = raw.astype(np.uint16)
    symbols[ends[starts[1:]] - 1] += LAST
    in_word = np.repeat(kind != SPACE, width)
    before = np.concatenate([np.zeros(1, np.int32), np.cumsum(in_word, dtype=np.int32)])
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return symbols[in_word], before[np.concatenate([[0], ends])[text_starts]]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The compiled tokenizer of a vocabulary file's text, kept with its states for later batches."""
    return WordTokenizer(definition)
