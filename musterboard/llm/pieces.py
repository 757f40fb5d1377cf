"""Encode text with a tokenizer file of the tokenizers library, each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

class _Numbering(dict):
    """Numbers words in the order in which they are first asked for; -1 for those with white space at an edge, and the empty one."""

    def __init__(self, words=()):
        super().__init__(zip(words, range(len(words))))
        self.words = list(words)

    def __missing__(self, word):
        if not word or word[0].isspace() or word[-1].isspace():
            return -1
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


class TextEncoder:
    """Ids of texts as the library gives them, with a bounded memory of known words.

    A space between two characters that are no white space begins a new token
    whatever they are. A text in which all spaces are like that is cut before
    each of them, and the words are encoded on their own, each once.
    """

    def __init__(self, tokenizer_json: str, known_words: int = 600_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use all cores already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known_words = known_words
        self.byte_level = (type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel" and self.tokenizer.normalizer is None
                           and not getattr(self.tokenizer.pre_tokenizer, "add_prefix_space", True))
        if self.byte_level:  # one character of a token's name stands for one byte
            size = self.tokenizer.get_vocab_size()
            self.width = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
        self.number, self.uses = _Numbering(), np.zeros(0, np.int64)
        self.start, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        n = self.length[numbers]
        return self.ids[np.repeat(self.start[numbers] - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def _forget(self) -> None:
        """Keep the words used most often, half of what fits at most, and none that was used once."""
        often = np.argsort(-self.uses, kind="stable")[: self.known_words // 2]
        often = often[self.uses[often] > 1]
        ids, self.length = self._ids_of(often), self.length[often]
        self.number = _Numbering([self.number.words[i] for i in often.tolist()])
        self.ids, self.start, self.uses = ids, np.cumsum(self.length) - self.length, np.ones(len(often), np.int64)

    def _learn(self) -> None:
        """Encode the words numbered since the last call, as one text, and cut its ids at the words' ends."""
        new = [" " + w for w in self.number.words[len(self.start):]]
        if not new:
            return
        ids = self._plain(["".join(new)])[0]
        ends = np.cumsum([len(w.encode()) for w in new])
        cuts = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
        starts = np.concatenate([[0], cuts[:-1]])
        self.start = np.concatenate([self.start, starts + len(self.ids)])
        self.length = np.concatenate([self.length, cuts - starts])
        self.ids = np.concatenate([self.ids, ids])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of ids for each text."""
        if not self.byte_level:
            return self._plain(texts)
        if len(self.start) > self.known_words:
            self._forget()
        heads, tails = [], []  # what is encoded as it stands; numbers of the words after it
        for text in texts:
            first, *rest = text.split(" ")
            tail = np.fromiter(map(self.number.__getitem__, rest), np.int64, len(rest))
            if rest and (first[-1:].isspace() or tail.min() < 0):
                first, tail = text, tail[:0]
            heads.append(first)
            tails.append(tail)
        self._learn()
        every = np.concatenate(tails) if tails else np.zeros(0, np.int64)
        self.uses += np.bincount(every, minlength=len(self.uses))
        ids, n = self._ids_of(every), np.concatenate([[0], np.cumsum(self.length[every])])
        ends = n[np.cumsum([len(tail) for tail in tails])].tolist() if tails else []
        return [np.concatenate([head, ids[a:b]]) for head, a, b in zip(self._plain(heads), [0, *ends], ends)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return TextEncoder(tokenizer_json)


def portions(texts: list[str], chars: int = 1_000_000):
    """(start, end) of consecutive runs of texts with about ``chars`` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
