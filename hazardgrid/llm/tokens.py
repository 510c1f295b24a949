"""Exact token ids of whole documents, with a cache of chunks between white space.

The tokenizer drops white space and never merges across it, so the ids of a
text are the ids of its chunks in order. Natural text repeats its chunks, and a
cached chunk costs a dictionary lookup instead of a pass through the encoder.
"""

from __future__ import annotations

import os

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CACHED_CHUNKS = 200_000

# Punctuation that the tokenizer separates from a word before it; an apostrophe may start a contraction instead.
_TAIL = b".,;:!?)\"-"


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and number the others from 256."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)}


class _Cache(dict):
    """Computes missing values and starts over when full, so memory stays bounded."""

    def __init__(self, compute, size: int):
        super().__init__()
        self.compute = compute
        self.size = size

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.size:
            self.clear()
        self[key] = value
        return value


class DocumentEncoder:
    """Texts (UTF-8 bytes) to little-endian unsigned 32-bit ids, an end id after each document."""

    def __init__(self, path: str | None = None, end_id: int = END_ID, cached: int = CACHED_CHUNKS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        self.end = end_id.to_bytes(4, "little")
        self.letters = _byte_letters()
        self.words = _Cache(self._word, cached)
        self.chunks = _Cache(self._chunk, cached)

    def _word(self, word: str) -> bytes:
        """A lower-case word of Latin letters, which the tokenizer keeps as one piece."""
        pieces = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        return b"".join(p.id.to_bytes(4, "little") for p in pieces)

    def _chunk(self, chunk: bytes) -> bytes:
        head = chunk.rstrip(_TAIL)
        word = head.decode().lower()
        # Latin letters below U+0250 have no other normal form and no context-dependent lower case.
        if word.isalpha() and max(word) < "ɐ":
            tail = chunk[len(head):]
            return self.words[word] + (self.chunks[tail] if tail else b"")
        ids = self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.chunks.__getitem__, text.split())) + self.end


_encoders: dict[tuple, DocumentEncoder] = {}


def document_encoder(path: str | None = None, end_id: int = END_ID, cached: int = CACHED_CHUNKS) -> DocumentEncoder:
    """One encoder per Python worker and vocabulary; its cache serves all tasks of the worker."""
    key = (path, end_id, cached)
    if key not in _encoders:
        _encoders[key] = DocumentEncoder(path, end_id, cached)
    return _encoders[key]
