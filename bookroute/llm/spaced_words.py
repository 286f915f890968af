"""Encoding text word by word with a byte-level vocabulary.

No token of a byte-level or piece vocabulary joins the end of a word to the space
after it, so a text's tokens are those of its words, each taken with the space before
it. Most words repeat, and their tokens need to be worked out only once.
"""

from __future__ import annotations

import json
import re

# White space before a space belongs to the same run, which must not be cut.
_RUN = re.compile(r"\s ")
_START = re.compile(r"(?<=\S)(?= )")
# How byte-level vocabularies split a text before they look for tokens.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The faster of the two encoders takes time with the square of a word's length.
_LONG = 300


def spaced_words(text: str) -> list[str]:
    """The text cut before the spaces that follow a word: joined by spaces, the parts
    give the text again. All but the first are to be encoded with that space."""
    if not _RUN.search(text):
        return text.split(" ")
    first, *rest = _START.split(text)
    return [first, *[part[1:] for part in rest]]


class ByteVocabulary:
    """A byte-level vocabulary file of the library tokenizers, with a fast encoder for words."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}  # written as Latin-1 characters
        signs = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        self.token_bytes = {i: bytes(signs[c] for c in token) for token, i in vocabulary.items() if token not in self._special}
        self._words = tiktoken.Encoding("words", pat_str=_SPLIT, special_tokens={},
                                        mergeable_ranks={b: i for i, b in self.token_bytes.items()})

    def encode(self, word: str, special: bool = False) -> list[int]:
        """The word's ids. With ``special``, the special tokens' names in it count as such tokens."""
        if len(word) > _LONG or special and any(name in word for name in self._special):
            self._tokenizer.encode_special_tokens = not special
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        return self._words.encode_ordinary(word)
