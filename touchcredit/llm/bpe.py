"""Exact byte-pair encoding in linear time, and decoding through an offset table.

The usual encoder merges the best pair again and again.  This one reads left to right: at each
position it takes the longest vocabulary entry, found for all positions by one Aho-Corasick pass,
and keeps it if the pair it forms with the previous token could stand in a merged text.  If not, it
tries shorter entries and then steps back.  Each position is given up at most once.

The vocabulary file is a ``tokenizers`` JSON file of a word-end BPE: NFC, lower case, white space
dropped, words, digits and runs of other signs as separate pieces, bytes written as letters, and
``</w>`` after the last byte of a piece.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from touchcredit.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
ASCII_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")  # the same for ASCII texts
SPACE = regex.compile(r"\s+")
WORD_END = "</w>"
END = "\n"  # stands for the word end inside the automaton; bytes are never written as a line feed


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


LETTERS = byte_letters()


def words(text: str) -> list[str]:
    """The stretches between white space of a text without special tokens, lower-cased.  No piece crosses them."""
    if not text.isascii():
        # Letter by letter, a capital sigma becomes the same small one everywhere.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
    text = text.lower()
    # Python also splits at these four signs; for the vocabulary they are no white space.
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return [word for word in SPACE.split(text) if word]
    return text.split()


def pieces(word: str) -> list[str]:
    return (ASCII_PIECE if word.isascii() else PIECE).findall(word)


class WordEncoder(dict):
    """Encodes texts word by word, from a function that encodes one piece; remembers short words up to a limit.

    Natural text repeats its words, so most of the work is one lookup per word.  A new word is put
    together from its pieces, which are remembered first; the word itself follows if it needed no new
    piece, since rare words seldom return.  The limits only bound memory: a forgotten word is encoded again.

    When the memory is full its words become the ``older`` ones, and those of before are forgotten.  A word that is met
    again moves back, so frequent words stay and twice the limit is never exceeded.
    """

    def __init__(self, encode_piece: Callable[[str], list[int]], special: dict[str, int], limit: int = 500_000,
                 longest: int = 100):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.encode_piece, self.special, self.limit, self.longest = encode_piece, special, limit, longest
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is not None:
            self._remember(word, packed)
            return packed
        parts = [word] if word.isalpha() else pieces(word)
        if len(parts) > 1:
            known = all(part in self or part in self.older for part in parts)
            packed = b"".join(map(self.__getitem__, parts))
        else:
            known = True
            plain = word.isascii() and word.isprintable()  # such letters stand for themselves
            packed = pack_ids(self.encode_piece(word if plain else "".join([LETTERS[b] for b in word.encode()])))
        if known and len(word) <= self.longest:
            self._remember(word, packed)
        return packed

    def _remember(self, word: str, packed: bytes) -> None:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, four little-endian bytes each; nothing for a null text."""
        if not text:
            return b""
        if "<|" in text:
            parts = self.marks.split(text)
            if len(parts) > 1:
                return b"".join([pack_ids([self.special[part]]) if part in self.special else self.encode(part)
                                 for part in parts])
        return b"".join(map(self.__getitem__, words(text)))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class OffsetTable:
    """Strings by id, laid end to end; joins many of them by copying ranges."""

    def __init__(self, strings: list[bytes]):
        self.offsets = np.zeros(len(strings) + 1, np.int64)
        np.cumsum([len(s) for s in strings], out=self.offsets[1:])
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, ids: np.ndarray, step: int = 1 << 20) -> Iterator[bytes]:
        """The strings of ``ids`` in order, in pieces of ``step`` ids."""
        for at in range(0, len(ids), step):
            part = ids[at:at + step].astype(np.int64)
            start = self.offsets[part]
            length = self.offsets[part + 1] - start
            before = np.cumsum(length) - length
            yield self.bytes[np.repeat(start - before, length) + np.arange(length.sum())].tobytes()


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        plain = {t: t.removesuffix(WORD_END) + END if t.endswith(WORD_END) and t != WORD_END else t for t in vocabulary}
        self.ids = {plain[t]: i for t, i in vocabulary.items()}
        self.length = {i: len(t) for t, i in self.ids.items()}
        # Merges in order of preference; a merged token's id grows with its place in that order.
        self.merged, self.parts = {}, {}
        for left, right in data["model"]["merges"]:
            made = vocabulary[left + right]
            pair = vocabulary[left], vocabulary[right]
            self.merged[pair] = made
            self.parts[made] = pair
        self.rank = {made: place for place, made in enumerate(self.parts)}
        # Matches are wanted by where they start, so the automaton reads texts backwards.
        self.matches = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matches.add_word(token[::-1], i)
        self.matches.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.texts = {i: t for t, i in self.ids.items()}
        tokens = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self.special.items()}}
        names = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        self.names = OffsetTable([t.encode() + b" " for t in names])
        self.numbers = OffsetTable([b"%d " % i for i in range(len(names))])

    def _next_shorter(self, token: int) -> int | None:
        """The longest vocabulary entry that is a proper prefix of a token."""
        if token not in self.shorter:
            text = self.texts[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self.shorter[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging would have left these two tokens side by side.

        Undo merges at the border, latest first; at no point may a pair across it have been
        preferred to the merges that built the two tokens.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        a, b, limit, fits = left, right, len(self.rank), True
        while True:
            made = self.merged.get((a, b))
            if made is not None and self.rank[made] < limit:
                fits = False
                break
            rank_a, rank_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if rank_a < 0 and rank_b < 0:
                break
            # Of two equal merges the left one comes first, so the right one is undone first.
            if rank_a > rank_b:
                limit, a = rank_a, self.parts[a][1]
            else:
                limit, b = rank_b + 1, self.parts[b][0]
        if len(self.fits) > 250_000:
            self.fits.clear()
        self.fits[left, right] = fits
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given in byte letters."""
        piece += END
        size = len(piece)
        longest = [-1] * size
        for end, token in self.matches.iter(piece[::-1]):
            start = size - 1 - end
            if longest[start] < 0 or self.length[token] > self.length[longest[start]]:
                longest[start] = token
        open_ends, tokens, at, token = [True] * (size + 1), [], 0, longest[0]
        while at < size:
            while True:
                end = at + self.length[token]
                if open_ends[end] and end != size - 1 and (not tokens or self._compatible(tokens[-1], token)):
                    tokens.append(token)
                    at = end
                    token = longest[at] if at < size else -1
                    break
                shorter = self._next_shorter(token)
                if shorter is None:  # nothing fits here: give the position up and shorten the last token
                    open_ends[at] = False
                    token = tokens.pop()
                    at -= self.length[token]
                else:
                    token = shorter
        return tokens

    def decode(self, ids: np.ndarray) -> str:
        """Token names joined by one space."""
        return b"".join(self.names.join(ids)).decode()[:-1]


@lru_cache(maxsize=2)
def load(path: str) -> tuple[WordBpe, WordEncoder]:
    """The vocabulary and its memory of encoded words, once per process."""
    model = WordBpe(path)
    return model, WordEncoder(model.encode_piece, model.special, limit=200_000)


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(path: str, text: str | None) -> np.ndarray:
    """All token ids of a whole text; none for a null or empty one."""
    return np.frombuffer(load(path)[1].encode(text), "<u4")


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The columns of ``docs`` with ``token_ids`` in place of ``text``; a null text has no ids."""
    path = vocabulary_path(path)
    others = docs.drop("text", "token_ids")

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encode(path, t.as_py()).astype(np.int32) for t in part.column(0)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(ids, pa.list_(pa.int32()))],
                                                 [*part.schema.names[1:], "token_ids"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others.schema)
    return docs.select("text", *others.columns).mapInArrow(run, f"{kinds}token_ids array<int>")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The columns of ``encoded`` with ``text``, the decoded ids, in place of ``token_ids``."""
    path = vocabulary_path(path)
    others = encoded.drop("token_ids", "text")

    def run(batches):
        for batch in batches:
            texts = [load(path)[0].decode(np.array(ids.as_py() or [], np.int64)) for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*batch.schema.names[1:], "text"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others.schema)
    return encoded.select("token_ids", *others.columns).mapInArrow(run, f"{kinds}text string")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document its number of tokens and SHA-256 digests of the ids and of the decoded text.

    A null text counts as empty.  Repeated rows are encoded each for itself.
    """
    path = vocabulary_path(path)

    def digest(table: OffsetTable, ids: np.ndarray) -> str:
        """Of the strings joined by one space, without holding them all."""
        sha, held = hashlib.sha256(), b""
        for part in table.join(ids):
            sha.update(held)
            held = part
        sha.update(held[:-1])
        return sha.hexdigest()

    def run(batches):
        model, _ = load(path)
        for batch in batches:
            ids = (encode(path, t.as_py()) for t in batch.column("text"))
            rows = [(len(i), digest(model.numbers, i), digest(model.names, i)) for i in ids]
            counts, numbers, names = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(numbers, pa.string()),
                 pa.array(names, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(read_table(spark, data_dir, "documents"))
