"""Byte-pair encoding by backtracking over longest token matches, and table-based decoding.

A sequence of tokens is what merging would give exactly when each neighbouring pair is
compatible: no merge across their border comes before the merges that built them. So the
encoder walks a piece from the left, takes the longest token that is compatible with the one
before it, and steps back where none is. Every position is given up at most once, which keeps
the walk linear in the piece's length. Pieces repeat, so finished ones are remembered.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from yearpanel.llm.corpora import per_text

#: How byte-level vocabularies cut a text into pieces before merging.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Remembered pieces; beyond this many the memory starts afresh.
MEMORY = 500_000


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabulary files write for the 256 bytes.

    Visible Latin-1 characters stand for themselves, the others for U+0100 onwards in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level ``tokenizer.json``.

    Plain lists and dicts, so that it travels to the executors; ``Encoder`` adds the rest there.
    """

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        to_byte = printable_bytes()
        ids = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            if token not in self.special:
                self.tokens[i] = bytes(to_byte[c] for c in token)
        #: (left, right) -> the merge's rank, and token -> (left, right, rank).
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left], ids[right]] = rank
            self.parts.setdefault(ids[left + right], (ids[left], ids[right], rank))


class Edges(dict):
    """For a token, the tokens that stood at one of its ends while it was built.

    Each comes with the rank of the merge that used it up. ``side`` is 0 for the left end.
    """

    def __init__(self, vocabulary: Vocabulary, side: int) -> None:
        self.parts, self.side = vocabulary.parts, side

    def __missing__(self, token: int) -> list[tuple[int, int]]:
        edge, part, used = [], token, 1 << 59
        while True:
            edge.append((part, used))
            if part not in self.parts:
                break
            used, part = self.parts[part][2], self.parts[part][self.side]
        self[token] = edge
        return edge


class SpaceRun(Exception):
    """White space follows a space, so that pieces don't start at every space."""


class Encoder:
    """Encodes and decodes whole texts; made once per Python worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(vocabulary.tokens):
            if token:
                self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        #: Each token's length, and the longest token that it starts with (-1: none).
        self.sizes = [len(token) for token in vocabulary.tokens]
        self.widest = max(self.sizes)
        known = {token: i for i, token in enumerate(vocabulary.tokens) if token}
        self.shorter = [
            next((known[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in known), -1)
            for t in vocabulary.tokens
        ]
        self.split = regex.compile(PIECES).findall
        self.specials = (
            regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split
            if vocabulary.special
            else None
        )
        #: For every path in the automaton, the longest token on it.
        self.on_path: dict[str, int] = {}
        for token, i in sorted(known.items()):
            text = token.decode("latin-1")
            for end in range(1, len(text)):
                self.on_path.setdefault(text[:end], self.on_path.get(text[: end - 1], -1))
            self.on_path[text] = i
        self.left_edge, self.right_edge = Edges(vocabulary, 0), Edges(vocabulary, 1)
        encoder = self

        class Pieces(dict):
            def __missing__(self, piece: str) -> bytes:
                found = encoder.encode_piece(piece.encode().decode("latin-1"))
                if len(piece) < 64:
                    self[piece] = found
                return found

        class Chunks(dict):
            """Ids of a space and what follows it up to the next space."""

            def __missing__(self, chunk: str) -> bytes:
                if not chunk or chunk[0].isspace():
                    raise SpaceRun
                found = encoder.encode_pieces(" " + chunk)
                if len(chunk) < 16 and "\n" not in chunk:
                    self[chunk] = found
                return found

        self.pieces, self.chunks = Pieces(), Chunks()
        texts = list(vocabulary.tokens)
        for text, i in vocabulary.special.items():
            texts[i] = text.encode()
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.letters = np.frombuffer(b"".join(texts), np.uint8)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Walks the tokens that ended at the border while each side was built. A merge across the
        border would have happened if it ranks before both its members were used up; of equal
        merges, the leftmost comes first.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        ranks, never = self.vocabulary.ranks, 1 << 60
        fine = True
        for token, used in self.right_edge[left]:
            for other, gone in self.left_edge[right]:
                rank = ranks.get((token, other), never)
                if rank < used and rank <= gone:
                    fine = False
        if len(self.pairs) > 2 * MEMORY:
            self.pairs.clear()
        self.pairs[left, right] = fine
        return fine

    def longest(self, text: str) -> int:
        """The longest token that ``text`` starts with."""
        return self.on_path[text[: self.automaton.longest_prefix(text)]]

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece, given as one character per byte."""
        lengths, shorter, longest = self.sizes, self.shorter, self.longest
        given_up, out, at, end = set(), [], 0, len(piece)
        token = longest(piece)
        while at < end:
            while token >= 0 and (
                at + lengths[token] in given_up or (out and not self.compatible(out[-1], token))
            ):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += lengths[token]
                if at < end:
                    token = longest(piece[at : at + self.widest])
            else:
                given_up.add(at)
                last = out.pop()
                at, token = at - lengths[last], shorter[last]
        return array("I", out).tobytes()

    def encode_pieces(self, text: str) -> bytes:
        """Ids of a text without special tokens, piece by piece."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode_plain(self, text: str) -> bytes:
        """The same, by remembered chunks: a piece always starts at a space before a word."""
        first, *rest = text.split(" ")
        try:
            return self.encode_pieces(first) + b"".join(map(self.chunks.__getitem__, rest))
        except SpaceRun:
            return self.encode_pieces(text)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        for memory in (self.pieces, self.chunks):
            if len(memory) > MEMORY:
                memory.clear()
        if self.specials is None:
            return self.encode_plain(text)
        out = []
        for i, part in enumerate(self.specials(text)):
            out.append(
                self.vocabulary.special[part].to_bytes(4, "little") if i % 2 else self.encode_plain(part)
            )
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, read from one string of all tokens by their offsets."""
        tokens, out = np.frombuffer(ids, "<u4"), []
        for start in range(0, len(tokens), 1 << 18):
            part = tokens[start : start + (1 << 18)]
            lengths = self.lengths[part]
            before = np.cumsum(lengths) - lengths
            places = np.repeat(self.offsets[part] - before, lengths) + np.arange(lengths.sum())
            out.append(self.letters[places].tobytes())
        return b"".join(out).decode("utf-8", "replace")


def with_encoder(vocabulary: Vocabulary, use: Callable[[Encoder, str], tuple]) -> Callable:
    """A function of one text that builds its encoder on first use in each task."""
    made: list[Encoder] = []

    def run(text: str | None) -> tuple:
        if not made:
            made.append(Encoder(vocabulary))
        return use(made[0], text or "")

    return run


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` on the driver; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode_documents(docs: DataFrame, columns: list[str], vocabulary: Vocabulary) -> DataFrame:
    """One row per document: the carried ``columns``, token_ids and intact.

    ``intact`` says whether decoding gives the text back. A null or empty text has no tokens.
    """

    def use(encoder: Encoder, text: str) -> tuple:
        ids = encoder.encode(text)
        return np.frombuffer(ids, "<i4"), encoder.decode(ids) == text

    return per_text(docs, columns, with_encoder(vocabulary, use), "token_ids array<int>, intact boolean")


def digest_round_trip(docs: DataFrame, columns: list[str], vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every text; return sizes and digests instead of the long arrays.

    Adds n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8). A null text counts as empty.
    """

    def use(encoder: Encoder, text: str) -> tuple:
        ids = encoder.encode(text)
        decoded = encoder.decode(ids).encode()
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return per_text(
        docs,
        columns,
        with_encoder(vocabulary, use),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
