"""Token ids of many texts, with each distinct word encoded once.

Byte-pair encoders first cut a text into words and then encode each word on its own, so the
ids of a text are the ids of its words in a row.  :class:`Encoder` cuts Latin text with the
tokenizer's own rule, keeps the ids of the words it has met and hands only new words to the
model of the ``tokenizers`` library.  Texts with other characters go to the library whole.  The
result is always what ``Tokenizer.encode(text, add_special_tokens=False)`` returns.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache
from itertools import batched

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Memory (bytes, about) for the words that a worker remembers.
CACHED_BYTES = 80_000_000
#: What a remembered word takes besides its characters and ids.
_ENTRY_BYTES = 230
#: Longer words are encoded each time.
LONGEST_WORD = 100

#: The words of longer texts (characters) are taken part by part and not all listed first.
_CHUNK = 1_000_000

_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_NUMBERS = "0-9²³¹¼½¾"
_BLANKS = "\t-\r \x85\xa0"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Word rules by the type of the tokenizer's (first) pre-tokenizer, with the most frequent words first.
_RULES = {
    "ByteLevel": re.compile(
        f" [{_LETTERS}]+|[{_LETTERS}]+|{_ENDINGS}| ?[{_NUMBERS}]+| ?[^{_BLANKS}{_LETTERS}{_NUMBERS}]+"
        f"|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+"
    ),
    "Split": re.compile(f"[{_LETTERS}]+|{_ENDINGS}|[{_NUMBERS}]|[^{_BLANKS}{_LETTERS}{_NUMBERS}]+"),
}
_SPELLING = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
#: The characters that stand for the bytes of a Latin-1 character in byte-level vocabularies.
_SPELLED = {c: _SPELLING.pre_tokenize_str(chr(c))[0][0] for c in range(256)}


def _is_latin(text: str) -> bool:
    """Whether a text has Latin-1 characters only and cannot hold a special token."""
    if "<|" in text:
        return False
    try:
        return text.isascii() or text.encode("latin-1") is not None
    except UnicodeEncodeError:
        return False


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """The ids of words as little-endian unsigned 32-bit integers; a word that is not here is encoded.

    Words that came back stay: when half of :data:`CACHED_BYTES` is taken the words step back, those
    asked for again return, and the others go the next time.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize
        self.older: dict[str, bytes] = {}
        self.bytes = self.older_bytes = 0

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            # the model takes a single word at once, without the search for words that a text needs
            tokens = [t.id for t in self.tokenize(_spelled(word))]
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
            if len(word) > LONGEST_WORD:
                return ids
        taken = _ENTRY_BYTES + len(word) + len(ids)
        if self.bytes + taken > CACHED_BYTES // 2:
            self.older, self.older_bytes = dict(self), self.bytes
            self.clear()
            self.bytes = 0
        self[word] = ids
        self.bytes += taken
        return ids


def _spelled(word: str) -> str:
    """A Latin-1 word in the characters that stand for its bytes in byte-level vocabularies."""
    if word.isascii() and word.isprintable():
        return word.replace(" ", _SPELLED[32])
    return word.translate(_SPELLED)


class Encoder:
    """Encodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        kind = type(self.tokenizer.pre_tokenizer).__name__
        self.lower = kind == "Sequence"
        self.rule = _RULES["Split" if self.lower else "ByteLevel"]
        self.known = _Words(self.tokenizer)
        #: Bytes that hold any id of the vocabulary.
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    @property
    def held_bytes(self) -> int:
        return self.known.bytes + self.known.older_bytes

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        ids_of = self.known.__getitem__
        for text in texts:
            text = text or ""
            if _is_latin(text):
                text = text.lower() if self.lower else text
                if len(text) < _CHUNK:
                    yield b"".join(map(ids_of, self.rule.findall(text)))
                else:
                    some = batched((m[0] for m in self.rule.finditer(text)), 10_000)
                    yield b"".join(b"".join(map(ids_of, words)) for words in some)
            else:
                whole = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
                yield np.array(whole.ids, dtype="<u4").tobytes()


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for the tokenizer file at ``path``, kept from task to task."""
    return Encoder(path)
