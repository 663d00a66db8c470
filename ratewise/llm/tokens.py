"""Fast token ids of whole texts with a public tokenizer file.

The tokenizer splits a text into words before it merges bytes, so a text can be
cut before any run of white space without changing its ids.  Workers keep the
ids of the pieces they have met, and the tokenizer itself runs only on new ones.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterable

import numpy as np

# White space as the tokenizer's word pattern understands it.
_SPACE = r" \t\n\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word also ends before a punctuation mark, which the pattern never joins to it.
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_PIECES = re.compile(f"[{_SPACE}]?[{_LETTER}]++(?=[.,;:!?{_SPACE}])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")
_WORD = re.compile(f"[{_SPACE}].*[^{_SPACE}]", re.DOTALL)
# Counted as white space by some Unicode versions only: such texts are not cut.
_UNSURE = "\u180e"
# Longer pieces are rare and would fill the memory of the cache.
_LONGEST_KEPT = 64

BYTES_PER_ID = 4


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class TokenEncoder:
    """Encodes texts to packed ids (little-endian unsigned 32-bit).

    Pieces are remembered in two generations of at most ``max_pieces``, about
    250 bytes each; those not met again during a generation are forgotten.
    """

    def __init__(self, path: str, max_pieces: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Each character of a token's name stands for one byte.
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.id_bytes = np.zeros(max(names.values()) + 1, dtype=np.int64)
        self.id_bytes[list(names.values())] = [len(name) for name in names]
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    @property
    def id_bits(self) -> int:
        return (self.tokenizer.get_vocab_size() - 1).bit_length()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece.  Pieces that start with white space and end
        without it are encoded many at a time, end to end, and told apart by
        the bytes that each id stands for."""
        ids = {}
        words = [p for p in pieces if _WORD.fullmatch(p)]
        packed = b"".join(self._encode(["".join(words[i : i + 300]) for i in range(0, len(words), 300)]))
        if words:
            id_ends = np.cumsum(self.id_bytes[np.frombuffer(packed, dtype="<u4")])
            ends = np.searchsorted(id_ends, np.cumsum([len(p.encode()) for p in words])) + 1
            ends = (ends * BYTES_PER_ID).tolist()
            ids = {p: packed[a:b] for p, a, b in zip(words, [0, *ends], ends)}
        rest = [p for p in pieces if p not in ids]
        ids.update(zip(rest, self._encode(rest)))
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        out: list[list[bytes | None]] = []
        gaps: list[tuple[int, int, str]] = []
        known = self.known
        for text in texts:
            if not text:
                out.append([])
            elif _UNSURE in text:
                out.append(self._encode([text]))
            else:
                pieces = _PIECES.findall(text)
                parts = list(map(known.get, pieces))
                if None in parts:
                    gaps += [(len(out), i, pieces[i]) for i, part in enumerate(parts) if part is None]
                out.append(parts)
        new = {piece for _, _, piece in gaps}
        ids = {p: self.before[p] for p in new if p in self.before}
        ids |= self._encode_pieces([p for p in new if p not in ids])
        for text, i, piece in gaps:
            out[text][i] = ids[piece]
        if len(known) + len(ids) > self.max_pieces:
            self.before, self.known = known, {}
        self.known.update((p, x) for p, x in ids.items() if len(p) <= _LONGEST_KEPT)
        return [b"".join(parts) for parts in out]


_ENCODERS: dict[str, TokenEncoder] = {}


def worker_encoder(path: str) -> TokenEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]


def forget_encoders() -> None:
    """Free this worker's encoders, which hold over 100 MB, for other work."""
    if _ENCODERS:
        _ENCODERS.clear()
        # The C library keeps about half of it for itself unless told otherwise.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)
