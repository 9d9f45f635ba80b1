"""Encoding and decoding with SentencePiece vocabularies of the merge type.

The encoder keeps an agenda of adjacent symbol pairs whose joined text is a
piece, and joins the pair with the best score, the leftmost first, until none is
left.  No piece reaches over the start of a word or a line break, so words are
encoded one by one and remembered.  New words of a batch go through their
agendas side by side in NumPy, and the sentencepiece library encodes them once
more as a check.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyfold.llm.files import broadcast_file, tokenizer_file
from tallyfold.session import table_path

SPACE = "▁"
#: A line break with the word right after it, or a word with the spaces before it, or spaces that no word follows.
WORD = re.compile(r"\n[^ \n]*| *[^ \n]+| +")
#: Longer words get an agenda of their own and are not remembered.
LONG_WORD = 48
MAX_REMEMBERED = 500_000
#: The library checks this many words at once; its own agenda is fastest on short texts.
CHECKED_AT_ONCE = 32
#: Texts are encoded in runs of about this many characters, which bounds working memory.
RUN_CHARS = 1_000_000
NO_PIECE = 1 << 30


class PieceCodec:
    """Encodes and decodes texts as the sentencepiece library does, with begin and end ids."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = {p.replace(SPACE, " "): i for i, p in enumerate(pieces)
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, byte_ids)) or any(re.search(r"[^ ] |\n", p) for p in plain):
            raise ValueError("the model needs byte pieces, and pieces that keep within a word")
        self.byte_ids = np.array(byte_ids, np.uint32)
        self.size = size
        self.frame = [np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id())]
        self.surface = [p.replace(SPACE, " ").encode() if plain.get(p.replace(SPACE, " ")) == i else b""
                        for i, p in enumerate(pieces)]
        for b, i in enumerate(byte_ids):
            self.surface[i] = bytes([b])
        # Characters that occur in pieces without being one get ids above all pieces, the rest one id that joins nothing.
        single = {c: plain.get(c, size + 1 + n) for n, c in enumerate(sorted({c for p in plain for c in p}))}
        self.symbol_of = np.full(0x110000, size, np.int32)
        self.symbol_of[[ord(c) for c in single]] = list(single.values())
        symbols = {**plain, **single}
        order = sorted(plain.values(), key=lambda i: (-library.get_score(i), i))
        self.rank = np.full(size, NO_PIECE, np.int64)
        self.rank[order] = np.arange(len(order))
        joins = {(symbols[p[:i]], symbols[p[i:]]): made for p, made in plain.items() for i in range(1, len(p))
                 if p[:i] in symbols and p[i:] in symbols}
        self.joins = joins
        keys = np.array([left << 32 | right for left, right in joins], np.int64)
        by_key = np.argsort(keys)
        self.join_keys = np.append(keys[by_key], np.iinfo(np.int64).max)
        self.joined = np.append(np.array(list(joins.values()), np.int64)[by_key], 0)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        run, size = [], 0
        for text in texts:
            run.append(_words(text))
            size += len(text or "")
            if size > RUN_CHARS:
                yield from self._encode_run(run)
                run, size = [], 0
        yield from self._encode_run(run)

    def _encode_run(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        known = self.known
        new = set().union(*texts).difference(known)
        if new:
            known.update(self._encode_words(sorted(new)))
        begin, end = self.frame
        ids = [b"".join([begin, *map(known.__getitem__, words), end]) for words in texts]
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ids as :meth:`encode` gives them, without the space that encoding puts first."""
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode(errors="replace")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        spelled = [w if w.startswith("\n") else " " + w for w in words]
        points = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32)
        lengths = np.array(list(map(len, spelled)))
        symbols = self.symbol_of[points].astype(np.int64)
        long = np.repeat(lengths > LONG_WORD, lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        at = np.flatnonzero(~long)
        done = [self._agendas(symbols[at], word[at], at)]
        for i in np.flatnonzero(lengths > LONG_WORD):
            first = int(lengths[:i].sum())
            done.append(self._long_agenda(symbols[first:first + lengths[i]].tolist(), i, first))
        symbols, word, at = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(at)
        symbols, word, at = symbols[order], word[order], at[order]
        # Characters that stayed alone without being a piece are written as their bytes.
        alone = symbols >= self.size
        characters = points[at[alone]]
        width = np.ones(len(symbols), np.int64)
        width[alone] += (characters > 0x7F).astype(int) + (characters > 0x7FF) + (characters > 0xFFFF)
        ids = np.repeat(symbols, width).astype("<u4")
        raw = np.frombuffer(characters.tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(alone, width)] = self.byte_ids[raw]
        self._check(spelled, ids)
        bounds = (4 * np.concatenate([[0], np.cumsum(np.bincount(word, width, len(words)).astype(np.int64))])).tolist()
        flat = ids.tobytes()
        return {w: flat[a:b] for w, a, b in zip(words, bounds, bounds[1:])}

    def _agendas(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple:
        """Join the best pair of every word, round by round; words without a pair are done."""
        done = []
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            found = np.searchsorted(self.join_keys, keys)
            joins = (self.join_keys[found] == keys) & (word[:-1] == word[1:])
            made = self.joined[found]
            agenda = np.full(len(symbols), NO_PIECE << 32, np.int64)
            pairs = np.flatnonzero(joins)
            agenda[pairs] = self.rank[made[pairs]] << 32 | pairs
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(agenda, first)
            going = best < NO_PIECE << 32
            joined = best[going] & 0xFFFFFFFF
            symbols = symbols.copy()
            symbols[joined] = made[joined]
            keep = np.ones(len(symbols), bool)
            keep[joined + 1] = False
            goes_on = np.repeat(going, np.diff(np.append(first, len(symbols))))
            done.append((symbols[~goes_on], word[~goes_on], at[~goes_on]))
            keep &= goes_on
            symbols, word, at = symbols[keep], word[keep], at[keep]
        return tuple(np.concatenate(x) for x in zip(*done)) if done else (symbols, word, at)

    def _long_agenda(self, symbols: list[int], word: int, first: int) -> tuple:
        """The same for one long word, whose pairs wait in a heap."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        agenda: list[tuple] = []

        def consider(left: int, right: int) -> None:
            made = self.joins.get((symbols[left], symbols[right])) if left >= 0 <= right else None
            if made is not None:
                heapq.heappush(agenda, (int(self.rank[made]), left, right, symbols[left], symbols[right], made))

        for left in range(len(symbols) - 1):
            consider(left, left + 1)
        while agenda:
            _, left, right, was_left, was_right, made = heapq.heappop(agenda)
            if after[left] != right or (symbols[left], symbols[right]) != (was_left, was_right):
                continue
            symbols[left], symbols[right] = made, -1
            after[left] = after[right]
            after[right] = -1
            if after[left] >= 0:
                before[after[left]] = left
            consider(before[left], left)
            consider(left, after[left])
        kept = np.array([i for i, s in enumerate(symbols) if s >= 0])
        return np.array(symbols)[kept], np.full(len(kept), word), kept + first

    def _check(self, words: list[str], ids: np.ndarray) -> None:
        """Compare with the library, which gets the words in short texts, each word on a line of its own."""
        lines = [w if w.startswith("\n") else "\n" + w for w in words]
        texts = ["".join(lines[i:i + CHECKED_AT_ONCE]) for i in range(0, len(lines), CHECKED_AT_ONCE)]
        # Each text begins with the piece of the space that the library puts first.
        coded = self.library.encode(texts, num_threads=1)
        expected = np.fromiter(chain.from_iterable(islice(t, 1, None) for t in coded), np.uint32)
        line_break = self.byte_ids[ord("\n")]
        if not np.array_equal(expected[expected != line_break], ids[ids != line_break]):
            raise RuntimeError("the agenda and the sentencepiece library disagree; the model is not of the merge type")


def _words(text: str | None) -> list[str]:
    """The text's words; each stands for itself after a space, or starts with the line break before it."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if text[0] != " " and "  " not in text:
        return text.replace("\n", " \n").split(" ")
    return [w.removeprefix(" ") for w in WORD.findall(" " + text)]


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model file's bytes, kept with its remembered words for later batches."""
    return PieceCodec(model)


def encode_and_decode(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Struct of a text's ``ids`` (little-endian unsigned 32-bit integers, begin and end included) and their ``decoded`` text.

    A null text counts as empty and has the begin and end ids alone.
    """
    model = broadcast_file(spark, model_path)

    @F.arrow_udf("ids binary, decoded string")
    def code(texts: pa.Array) -> pa.Array:
        codec = piece_codec(model.value)
        ids = list(codec.encode(texts.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                                          ["ids", "decoded"])

    return code(text)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of each document and digests of the ids and of the text they decode to."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    coded = encode_and_decode(spark, F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return (docs.select("doc_id", coded.alias("coded"))
            .select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("coded.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256")))
