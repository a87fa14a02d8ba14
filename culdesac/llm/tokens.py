"""Token ids of whole texts, with each distinct word encoded once by a worker."""
from __future__ import annotations

import os
import re
from array import array
from functools import cached_property, lru_cache

#: Pieces a worker remembers and their most characters; with more pieces it starts again, which bounds its memory.
REMEMBERED, LONGEST = 1_500_000, 48
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-/:-@\[-`{-~"
_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word, the marks after it, a lone line break, or else white space with all up to the next.
_PIECES = re.compile(
    rf" ?[{_LETTERS}]++(?=[{_SPACES}{_MARKS}]|\Z)|(?<=[{_LETTERS}])[{_MARKS}]++(?=[ \n]|\Z)|(?<=[^{_SPACES}])\n(?=[^{_SPACES}])|[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+"
)


class TokenizerFile:
    """A file of the tokenizers library, read where the job starts and sent to the workers."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            self.content = f.read()

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """The file ``name`` of ``folder``, by default the one that TOKENIZER_DIR names."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))

    def encoder(self) -> Encoder:
        return _encoder(self.content)


@lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    return Encoder(content)


class Encoder:
    """Encodes texts as little-endian 32-bit ids.

    Tokenizers of the kinds used here first split a text between words, marks and white
    space.  No token crosses such a place, so a text's ids are those of its pieces in order.
    """

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.ids = _Pieces(self.tokenizer).__getitem__

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as the bytes of unsigned little-endian 32-bit numbers."""
        return b"".join(map(self.ids, _PIECES.findall(text)))

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of ids."""
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    @cached_property
    def free_id(self) -> int:
        """The first id that the tokenizer doesn't use, nor any after it."""
        return max(self.tokenizer.get_vocab().values()) + 1


class _Pieces(dict):
    """The ids of each piece seen so far; a new one is encoded when it is asked for."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.encode = tokenizer.encode_batch_fast

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode([piece], add_special_tokens=False)[0].ids).tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids
