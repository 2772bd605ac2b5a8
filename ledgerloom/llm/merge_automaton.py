"""Byte-pair encoding by an automaton that accepts exactly the right tokens.

The automaton reads tokens.  It starts with one state, where each base symbol is an
arc back to it, and takes in one merge after the other.  The gadget of a merge
``u v -> uv`` copies the state that ``u`` leads to, without its arc ``v``, and leads
``u`` to the copy: ``u`` can't be followed by ``v`` any more.  Wherever ``u`` could
be read, an arc ``uv`` now leads to where ``v`` led.  Of all token sequences that
spell a word, the finished automaton accepts one, the word's encoding.

Copies of one state differ by the arcs that merges took from them, and a new token is
allowed where its left part is.  So the table of arcs holds only the arcs taken, each
with its merge, and a worker builds the automaton in half a second.

The tokenizer's own rules normalise texts and split them into words.  Strings of added
tokens in a text are these tokens.  Decoding emits the arcs' labels, the tokens'
strings, joined by one space.

A null or empty text has no tokens.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT = "ids array<int>, decoded string"
_RESULT = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


#: The last Latin letter that is never composed of, nor changed by, its neighbours.
LATIN = "\u024f"


class Arcs(dict):
    """Whether a state has an arc, looked up in the merges once while remembered."""

    LIMIT = 1_000_000  # arcs remembered; the memory is then emptied

    def __init__(self, automaton: Automaton) -> None:
        self.automaton = automaton

    def __missing__(self, arc: int) -> bool:
        """``arc``: a state times the number of tokens, plus a token."""
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[arc] = self.automaton.allows(*divmod(arc, self.automaton.tokens))
        return found


class Automaton:
    """States and arcs built from the vocabulary and the merges in their order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = "") -> None:
        self.vocabulary, self.end = vocabulary, end
        self.longest = max(map(len, vocabulary), default=0)
        self.tokens = size = max(vocabulary.values(), default=-1) + 1
        self.steps = len(merges) + 1
        #: Of each token: the state its arcs lead to, its left part, the merge that made it.
        self.after, self.left, self.made = [0] * size, [-1] * size, [0] * size
        #: A state is a line of copies, times ``steps``, plus the last merge that it has
        #: seen.  Of each line: the state first copied, and the arcs taken with their merges.
        self.origin, self.taken = [0], [{}]
        self.line: dict[int, int] = {}
        for step, (u, v) in enumerate(merges, 1):
            self._add_gadget(step, vocabulary[u], vocabulary[v], vocabulary[u + v])
        self.arcs = Arcs(self)

    def _add_gadget(self, step: int, u: int, v: int, merged: int) -> None:
        self.left[merged], self.made[merged] = u, step
        self.after[merged] = self.after[v]
        if u not in self.line:
            self.line[u] = len(self.taken)
            self.origin.append(self.after[u])
            self.taken.append({})
        self.taken[self.line[u]][v] = step
        self.after[u] = self.line[u] * self.steps + step

    def allows(self, state: int, token: int) -> bool:
        """Whether ``state`` has an arc ``token``."""
        while state:
            line, seen = divmod(state, self.steps)
            taken, part, until = self.taken[line], token, seen
            while part >= 0:
                if taken.get(part, until + 1) <= until:
                    return False
                until = min(until, self.made[part])
                part = self.left[part]
            state = self.origin[line]
        return True

    def encode(self, word: str) -> list[int]:
        """The tokens on the one path that spells ``word``.

        Longer arcs are tried first.  No place is reached twice, as the beginning of
        a word has one encoding too, so the search takes linear time.
        """
        find, arcs, tokens, longest, size = self.vocabulary.get, self.arcs, self.tokens, self.longest, len(word)
        path: list[int] = []
        starts: list[int] = []
        at, state, to = 0, 0, min(size, longest)
        while at < size:
            while to > at:
                token = find(word[at:to] if to < size else word[at:] + self.end)
                if token is not None and arcs[state * tokens + token]:
                    break
                to -= 1
            if to > at:
                path.append(token)
                starts.append(at)
                at, state = to, self.after[token]
                to = min(size, at + longest)
            elif path:
                path.pop()
                at, to = starts.pop(), at - 1
                state = self.after[path[-1]] if path else 0
            else:
                raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
        return path


class Encoder:
    """Encodes and decodes whole texts under a ``tokenizers`` JSON file.

    What lies between white space is encoded once and remembered.
    """

    LIMIT = 600_000  # pieces remembered; the memory is then emptied

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], {x["content"]: x["id"] for x in content["added_tokens"]}
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.automaton = Automaton(model["vocab"], [tuple(x) for x in model["merges"]], model["end_of_word_suffix"] or "")
        self.labels = {number: label for label, number in (model["vocab"] | added).items()}
        self.added = added
        #: Letters as the tokenizer writes their bytes.
        self.letters = {ord(x): self.split(x)[0][0] for x in map(chr, range(128, ord(LATIN) + 1)) if x.isalpha()}
        self.cuts = re.compile("|".join(f"({re.escape(x)})" for x in sorted(added, key=len, reverse=True)) or "(?!)")
        self.known: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        small = piece.lower()
        if small.isalpha() and max(small) <= LATIN:  # one word, which no rule changes further
            known = self.known.get(small) if small != piece else None
            return known or self.automaton.encode(small if small.isascii() else small.translate(self.letters))
        if piece[-1:] in (".", ",") and piece[-2:-1].lower().isalpha():  # always a word of its own
            return [*(self.known.get(piece[:-1]) or self._piece(piece[:-1])), *self.automaton.encode(piece[-1])]
        return [x for word, _ in self.split(self.normalize(piece)) for x in self.automaton.encode(word)]

    def _plain(self, text: str) -> list[int]:
        known, pieces = self.known, text.replace("\n", " ").split(" ")
        if len(known) > self.LIMIT:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._piece(piece)
        return list(chain.from_iterable(map(known.__getitem__, pieces)))

    def encode(self, text: str) -> list[int]:
        if not any(x in text for x in self.added):
            return self._plain(text)
        parts = (x for x in self.cuts.split(text) if x)
        return [y for x in parts for y in ([self.added[x]] if x in self.added else self._plain(x))]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.labels.__getitem__, ids))


_encoders: dict[str, Encoder] = {}


def tokenized(text: Column | str, path: str) -> Column:
    """``RESULT`` of each text: its token ids, and what these decode to.

    ``path`` names a ``tokenizers`` JSON file of a byte-pair model that splits texts at
    white space.  Every executor must be able to open it.
    """

    def encode(texts: pa.Array) -> pa.Array:
        if path not in _encoders:
            _encoders[path] = Encoder(path)
        encoder, parts = _encoders[path], []
        for start in range(0, len(texts), 256):
            ids = [encoder.encode(x or "") for x in texts.slice(start, 256).to_pylist()]
            decoded = pa.array(map(encoder.decode, ids), pa.string())
            parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), decoded], fields=list(_RESULT)))
        return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    return F.arrow_udf(encode, RESULT)(text)
