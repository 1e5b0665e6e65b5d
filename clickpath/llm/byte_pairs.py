"""Byte-level BPE encoding by a transducer, and streaming decoding.

A text is cut into pieces by a pattern, and each piece is encoded on its own.
Byte-pair merging leaves exactly one sequence of tokens for a piece, and it is
the one whose neighbours could all have been left side by side. So the merges
compile into a machine whose state is the last token. It looks ahead as far as
the longest token that the input goes on with, and moves to the longest start
of it that may follow the state. If the input can't go on from there, it takes
the last move back and tries the next shorter token. Moves are worked out when
the input first needs them.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern's \s has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No piece crosses the border of a word with its space, so words are looked up before they are cut up.
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words and moves that a worker remembers: at most twice as many. Rare ones are forgotten, so its memory
#: doesn't grow with the text it has seen. Frequent words are few; moves are many, and slow to work out again.
WORDS_REMEMBERED = 1 << 17
MOVES_REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 64
GLANCE = 6
DECODED_AT_ONCE = 4096

NEVER = float("inf")


class Recent(dict):
    """A function's results for the keys asked last: when `most` are there, they wait in `older` to be asked again."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class Transducer:
    def __init__(self, rank_file: bytes):
        """rank_file: lines of a base64 token and its rank; all 256 single bytes must be tokens."""
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.begun = {token[:n] for token in self.ranks for n in range(1, len(token) + 1)}
        self.split = regex.compile(PATTERN).findall
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float, float]]] = {}
        self.words = Recent(self.encode_word, WORDS_REMEMBERED)
        self.glances: dict[bytes, bytes] = {}
        self.moves = Recent(self.move, MOVES_REMEMBERED)

    def last_merge(self, token: bytes) -> list[bytes]:
        """The two parts that merging joins last to make a token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float, float]]:
        """What lies at a token's left (0) or right (1) edge while it is merged: (part, from rank, until rank)."""
        if (token, side) not in self.edges:
            parts, until = [], NEVER
            while len(token) > 1:
                parts.append((token, self.ranks[token], until))
                until = self.ranks[token]
                token = self.last_merge(token)[side]
            self.edges[parts[0][0] if parts else token, side] = [*parts, (token, -1, until)]
            return [*parts, (token, -1, until)]
        return self.edges[token, side]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether merging can leave two tokens side by side: no merge across their border comes in time.

        Of equal merges the leftmost comes first.
        """
        for a, a_from, a_until in self.edge(left, 1):
            for b, b_from, b_until in self.edge(right, 0):
                rank = self.ranks.get(a + b)
                if rank is not None:
                    when = max(rank, a_from, b_from)
                    if when < a_until and when <= b_until:
                        return False
        return True

    def look_ahead(self, data: bytes, at: int) -> bytes:
        """The longest token at a position."""
        glance = data[at : at + GLANCE]
        found = self.glances.get(glance)
        if found is None:
            end = at + 1
            while end <= len(data) and data[at:end] in self.begun:
                if data[at:end] in self.ranks:
                    found = self.tokens[self.ranks[data[at:end]]]
                end += 1
            if end - at <= len(glance) or len(glance) < GLANCE:  # more input wouldn't change it
                if len(self.glances) >= 2 * MOVES_REMEMBERED:
                    self.glances.clear()
                self.glances[glance] = found
        return found

    def move(self, key: tuple[bytes, bytes]) -> bytes | None:
        """The longest token that what is seen starts with and that may follow the state (none at the start)."""
        state, seen = key
        fits = (self.tokens[self.ranks[seen[:n]]] for n in range(len(seen), 0, -1) if seen[:n] in self.ranks)
        return next((token for token in fits if not state or self.may_follow(state, token)), None)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "surrogatepass")
        if data in self.ranks:
            return (self.ranks[data],)
        path, state, at, moves = [], b"", 0, self.moves
        while at < len(data):
            seen = self.glances.get(data[at : at + GLANCE]) or self.look_ahead(data, at)
            token = moves[state, seen]
            while token is None:
                shorter = path.pop()
                at -= len(shorter)
                state = path[-1] if path else b""
                token = moves[state, shorter[:-1]] if len(shorter) > 1 else None
            path.append(token)
            state = token
            at += len(token)
        return tuple([self.ranks[token] for token in path])

    def encode_word(self, word: str) -> tuple[int, ...]:
        if word.isalpha() or word[1:].isalpha() and word[0] == " ":  # one piece, without asking the pattern
            return self.encode_piece(word)
        known = self.words.get
        return tuple([token for piece in self.split(word) for token in known(piece) or self.encode_piece(piece)])

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.words.__getitem__, WORDS.findall(text))))

    def decode(self, ids: Sequence[int]) -> Iterator[str]:
        """Text as it becomes certain: a character whose bytes aren't all there waits for the next tokens."""
        machine = codecs.getincrementaldecoder("utf-8")("surrogatepass")
        for at in range(0, len(ids), DECODED_AT_ONCE):
            yield machine.decode(b"".join(map(self.tokens.__getitem__, ids[at : at + DECODED_AT_ONCE])))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=4)
def transducer(rank_file: bytes) -> Transducer:
    """A Python worker keeps its machines, with what they remember, from task to task."""
    return Transducer(rank_file)


def each_once(compute: Callable, values: Iterable) -> list:
    """compute for every value; equal neighbours, such as a document's copies in a mix, share one result."""
    results = []
    for value, copies in groupby(values):
        results += [compute(value)] * sum(1 for _ in copies)
    return results


def encode_column(text: str, rank_file: bytes) -> Column:
    """Token ids (array<int>) of a text column. NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        machine = transducer(rank_file)
        ids = each_once(lambda t: np.array(machine.encode(t), np.int32), (t.as_py() or "" for t in texts))
        return pa.array(ids, pa.list_(pa.int32()))

    return encode(text)


def decode_column(ids: str, rank_file: bytes) -> Column:
    """The text of a column of token ids; NULL for NULL."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        machine = transducer(rank_file)

        def text_of(packed: bytes | None) -> str | None:
            return None if packed is None else "".join(machine.decode(np.frombuffer(packed, np.int32).tolist()))

        packed = (r.values.to_numpy().astype(np.int32).tobytes() if r.is_valid else None for r in rows)
        return pa.array(each_once(text_of, packed), pa.string())

    return decode(ids)
