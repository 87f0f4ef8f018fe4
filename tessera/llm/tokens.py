"""Token ids of whole texts, with the ids of words seen before kept at hand."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

#: Words remembered by each Python worker, at some 200 bytes each; further ones are encoded anew each time.
REMEMBERED = 1_000_000


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a tokenizer file whose tokens never cross white space.

    ``ids`` gives what the tokenizer gives for the whole text, without special tokens.  Plain words go
    straight to the tokenizer's model; anything else goes through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = byte_letters()
        self.ends = {end: self._model_ids(end) for end in ".,|"}
        self.chunks: dict[bytes, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def _model_ids(self, spelled: str) -> bytes:
        return self.packed([token.id for token in self.tokenizer.model.tokenize(spelled)])

    def _remember(self, chunk: bytes, ids: bytes) -> bytes:
        if len(self.chunks) < REMEMBERED:
            self.chunks[chunk] = ids
        return ids

    def _word(self, word: str) -> bytes:
        key = word.encode()
        spelled = word if word.isascii() else key.decode("latin-1").translate(self.letters)
        return self.chunks.get(key) or self._remember(key, self._model_ids(spelled))

    def _chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        end = self.ends.get(text[-1], b"")
        lower = (text[:-1] if end else text).lower()
        if lower.isalpha() and max(lower) < "ɐ":
            return self._remember(chunk, self._word(lower) + end)
        return self._remember(chunk, self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids))

    def ids(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as packed unsigned integers of type ``kind``."""
        get, make = self.chunks.get, self._chunk
        return b"".join([get(chunk) or make(chunk) for chunk in text.split()])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def forget_encoders() -> None:
    """Free the worker's encoders and all words they remember, once no text is left to encode."""
    _ENCODERS.clear()
