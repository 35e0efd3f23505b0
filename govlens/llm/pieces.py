"""Fast tokenization with public tokenizers.

Web text repeats its words, so each word is tokenized once and looked up after
that. A text is cut where white space follows other characters. Tokenizers that
split words from white space before they merge never join tokens across such a
place, so the ids are those of the whole text.

Most new pieces are words of letters alone, perhaps after a line break or before a
full stop or comma. If the tokenizer keeps such words whole and apart before it
merges, they go to its model directly, which takes less time than a whole text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# White space as Unicode defines it, which tokenizers use; Python's own \s has
# four control characters more.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_AFTER_SPACE = re.compile(f"[{_SPACE}]+[^{_SPACE}]")

#: Pieces remembered in each of two generations.
KNOWN_PIECES = 500_000
#: New pieces tokenized in one call.
_AT_ONCE = 300


class _Letters(dict):
    """What a tokenizer turns each letter into before it merges, by code point. A
    character that it splits from letters becomes two spaces."""

    def __init__(self, splitter):
        self.splitter = splitter
        self[ord(" ")] = " "

    def __missing__(self, code: int) -> str:
        parts = self.splitter.pre_tokenize_str(f"a{chr(code)}")
        self[code] = parts[0][0][1:] if len(parts) == 1 else "  "
        return self[code]


class PieceEncoder:
    """Encodes texts with the tokenizer in ``path``, as little-endian unsigned
    32-bit ids, each text followed by ``end_id``."""

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([end_id], "<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        #: Ids of the marks that the tokenizer splits from words.
        self.marks: dict[str, bytes] = {}
        self.letters = None
        splitter = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        if splitter is None or any(t.content.strip().isalpha() for t in added):
            return

        def split(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(text)]

        if split("ab") == ["ab"] and len(split(" ab")) == 1 and split(" ab")[0].endswith("ab"):
            self.letters = _Letters(splitter)
            self.after_space = split(" ab")[0][:-2]
            apart = [m for m in ".," if split(f"ab{m}") == ["ab", *split(m)]]
            if all(split(f"\n{word}") == [*split("\n"), *split(word)] for word in ("ab", " ab")):
                apart.append("\n")
            self._learn_single(apart)
            self.marks = {mark: self.known[mark] for mark in apart}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            pieces = _PIECE.findall(text)
            missing = set(pieces).difference(self.known)
            if missing:
                self._learn(missing)
            yield b"".join(map(self.known.__getitem__, pieces)) + self.end
            if len(self.known) > KNOWN_PIECES:
                # Pieces still in use come back from the older generation.
                self.known, self.older = {}, self.known

    def _learn(self, missing: set[str]) -> None:
        recalled = {p: self.older[p] for p in missing if p in self.older}
        self.known.update(recalled)
        new = missing.difference(recalled)
        if self.letters is not None:
            new = self._learn_words(new)
        # Pieces that begin with white space can follow each other in one text.
        joined = [p for p in new if _AFTER_SPACE.match(p)]
        for at in range(0, len(joined), _AT_ONCE):
            self._learn_joined(joined[at : at + _AT_ONCE])
        single = list(new.difference(joined))
        if single:
            self._learn_single(single)

    def _learn_single(self, pieces: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(pieces, encoded))

    def _learn_words(self, new: set[str]) -> set[str]:
        """Learn the words of letters among ``new``, with the marks around them, and
        return the other pieces."""
        known, marks = self.known, self.marks
        pieces, words, others = [], [], set()
        for piece in new:
            word = piece[:-1] if piece[-1] in marks else piece
            word = word[1:] if word[:1] == "\n" and "\n" in marks else word
            letters = word[1:] if word[:1] == " " else word
            if letters.isalpha():
                pieces.append((piece, word))
                words.append(letters)
            else:
                others.add(piece)
        text = " ".join(words)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        split = text.translate(self.letters).split(" ")
        if len(split) != len(words):
            return new
        tokenize = self.tokenizer.model.tokenize
        for (piece, word), letters in zip(pieces, split):
            ids = known.get(word)
            if ids is None:
                tokens = [t.id for t in tokenize(self.after_space + letters if word[0] == " " else letters)]
                ids = known[word] = struct.pack(f"<{len(tokens)}I", *tokens)
            if piece is not word:
                before = marks["\n"] if piece[0] == "\n" else b""
                after = marks[piece[-1]] if piece[-1] in marks else b""
                known[piece] = before + ids + after
        return others

    def _learn_joined(self, pieces: list[str]) -> None:
        encoded = self.tokenizer.encode("".join(pieces), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        token_ends = np.array([end for _, end in encoded.offsets])
        cuts = (4 * np.searchsorted(token_ends, np.cumsum([len(p) for p in pieces]), "right")).tolist()
        self.known.update((p, ids[a:b]) for p, a, b in zip(pieces, [0, *cuts], cuts))


@lru_cache(maxsize=2)
def piece_encoder(path: str, end_id: int) -> PieceEncoder:
    """The encoder that all tasks of a Python worker share."""
    return PieceEncoder(path, end_id)
