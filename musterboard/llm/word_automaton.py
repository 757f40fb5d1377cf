"""Byte-pair encoding of words with a table of allowed token sequences, and decoding.

A vocabulary file lists merges in order of priority. They are compiled into a
deterministic automaton that reads tokens: it accepts a sequence exactly if
byte-pair encoding gives that sequence for the text that it spells. At first
there is one state, and every single sign leads back to it. Each merge of u and
v then adds a gadget: an arc for the new token from wherever u starts to
wherever v leads, while the way over u and then v is closed.

Any text has one accepted sequence. Encoding a word finds it by table lookups
alone, from one place of the word to the next; no merge is searched for or
carried out. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from musterboard.llm.common import Remembered, with_binary_columns


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies, and that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """The automaton of a list of merges.

    An arc's label is the number of a token: ``symbols`` first, then one for
    each merge. All tokens that may stand in the same places share a class, and
    all that may be followed by the same tokens share a state, so the table of
    arcs is a small matrix of bits. A token that ends a word leads to no state.
    """

    def __init__(self, symbols: list[tuple[bytes, bool]], merges: list[tuple[int, int]]):
        n = len(symbols) + len(merges)
        self.spelled, self.ends = [s for s, _ in symbols], [end for _, end in symbols]
        self.state, self.kind = np.zeros(n, np.int32), np.zeros(n, np.int32)
        self.table = np.zeros((256, 32), np.uint8)  # a row for each class, a bit for each state
        self.table[0, 0] = 1
        in_state, in_class = [1 + len(symbols)], [len(symbols)]  # the start stays in state 0
        for u, v in merges:
            w = len(self.spelled)
            self.spelled.append(self.spelled[u] + self.spelled[v])
            self.ends.append(self.ends[v])
            if self.ends[u] or not self.follows(self.state[u], v):
                self.kind[w] = -1  # u and v never stand side by side any more
                continue
            self.state[w], self.kind[w] = self.state[v], self.kind[u]
            in_state[self.state[w]] += 1
            in_class[self.kind[w]] += 1
            # u alone loses the arc over v; of a run of equal tokens, the first two are merged, so it loses that over w too.
            if in_state[self.state[u]] > 1:
                self.state[u] = self._state_like(int(self.state[u]), in_state)
            closed = [v] if u != v else [v, w]
            if in_class[self.kind[v]] > len(closed):
                self.kind[closed] = self._class_like(int(self.kind[v]), in_class, len(closed))
            self.table[self.kind[v], self.state[u] >> 3] &= ~np.uint8(1 << (self.state[u] & 7))
        self.table = self.table[:len(in_class), :len(in_state) // 8 + 1].copy()

    def follows(self, state: int, token: int) -> bool:
        """Whether there is an arc for ``token`` from ``state``."""
        return self.kind[token] >= 0 and bool(self.table[self.kind[token], state >> 3] >> (state & 7) & 1)

    def _state_like(self, old: int, members: list[int]) -> int:
        new = len(members)
        members[old] -= 1
        members.append(1)
        if new >> 3 == self.table.shape[1]:
            self.table = np.pad(self.table, ((0, 0), (0, new >> 3)))
        rows = self.table[:, old >> 3] >> (old & 7) & 1
        self.table[:, new >> 3] |= rows << (new & 7)
        return new

    def _class_like(self, old: int, members: list[int], n: int) -> int:
        new = len(members)
        members[old] -= n
        members.append(n)
        if new == len(self.table):
            self.table = np.pad(self.table, ((0, new), (0, 0)))
        self.table[new] = self.table[old]
        return new


class WordCodec:
    """Turns texts into ids as little-endian 32-bit integers, and ids into text.

    The vocabulary file's own rules normalise what stands between two blanks
    and cut it into words; the automaton encodes these. Up to ``known`` of
    either are remembered.
    """

    def __init__(self, vocabulary: str, known: int = 300_000):
        from tokenizers import Tokenizer

        self.parts, self.ids = Remembered(self._part, known), Remembered(self._word, known)
        library, content = Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        rules, suffix = content["model"], content["model"].get("end_of_word_suffix")
        if rules["type"] != "BPE" or not suffix or content["decoder"]:
            raise ValueError("the vocabulary file must hold byte pairs with word ends and no decoder of its own")
        self.normalized, self.words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token = {i: name.encode() for name, i in [*rules["vocab"].items(), *self.special.items()]}

        signs = byte_signs()
        self.to_bytes = str.maketrans({sign: chr(b) for sign, b in signs.items()})
        symbols = [(sign + end, bytes([b]), bool(end)) for end in ("", suffix) for sign, b in signs.items()]
        number = {name: i for i, (name, _, _) in enumerate(symbols)}
        merges = []
        for merge in rules["merges"]:
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            merges.append((number[u], number[v]))
            if number.setdefault(u + v, len(number)) != len(number) - 1:
                raise ValueError(f"two merges give the token {u + v}")
        automaton = TokenAutomaton([(spelled, end) for _, spelled, end in symbols], merges)
        # What a token spells -> its arcs (a bit for each state), the state they lead to, its id; tokens that end a word apart.
        rows = [row.tobytes() for row in automaton.table]
        self.inside, self.last = {}, {}
        for name, i in number.items():
            if automaton.kind[i] >= 0:
                (self.last if automaton.ends[i] else self.inside)[automaton.spelled[i]] = rows[automaton.kind[i]], int(automaton.state[i]), rules["vocab"][name]
        self.longest = max(map(len, automaton.spelled))

    def _part(self, text: str) -> bytes:
        return b"".join([self.ids[word] for word, _ in self.words(self.normalized(text))])

    def _word(self, word: str) -> bytes:
        return np.array(self.word_ids(word.translate(self.to_bytes).encode("latin-1")), "<u4").tobytes()

    def word_ids(self, word: bytes) -> list[int]:
        """The labels on the only way through the automaton that spells ``word``."""
        n = len(word)
        state, start, label = [0] * (n + 1), [0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            tokens = self.last if end == n else self.inside
            for i in range(max(0, end - self.longest), end):
                if (arc := tokens.get(word[i:end])) and arc[0][state[i] >> 3] >> (state[i] & 7) & 1:
                    start[end], (_, state[end], label[end]) = i, arc
                    break
        ids = []
        while n:
            ids.append(label[n])
            n = start[n]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """All ids of a text; the names of special tokens stand for these, as in the library."""
        for name, i in self.special.items():
            if name in text:
                return np.array([i], "<u4").tobytes().join(map(self.encode, text.split(name)))
        return b"".join(map(self.parts.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes | None) -> bytes:
        """The labels of the arcs that the ids stand for, with spaces between them."""
        return b" ".join(map(self.token.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(vocabulary: str) -> WordCodec:
    """The codec of this Python worker, kept from task to task."""
    return WordCodec(vocabulary)


def word_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; by default the one with word ends in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_words(docs: DataFrame, vocabulary: str | None = None, column: str = "text", to: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of ``column`` as little-endian 32-bit integers in the binary column ``to``.

    With ``decoded``, a column of that name gets the text that the ids stand
    for, as ``decode_words`` would give it, without a second pass. White space
    only separates words. Null and empty text give no ids. All rows and other
    columns stay as they are; columns already named ``to`` or ``decoded`` are
    replaced. An empty table stays empty.
    """
    content = docs.sparkSession.sparkContext.broadcast(word_vocabulary(vocabulary))

    def ids(texts):
        codec = _codec(content.value)
        coded = [codec.encode(t or "") for t in texts]
        codec.parts.trim()
        codec.ids.trim()
        return [coded, map(codec.decode, coded)] if decoded else [coded]

    return with_binary_columns(docs, column, [to, decoded] if decoded else [to], ids)


def decode_words(docs: DataFrame, vocabulary: str | None = None, column: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``column`` stand for, in UTF-8, in the binary column ``to``; null gives an empty one."""
    content = docs.sparkSession.sparkContext.broadcast(word_vocabulary(vocabulary))
    return with_binary_columns(docs, column, [to], lambda packed: [map(_codec(content.value).decode, packed)])
