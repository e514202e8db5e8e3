"""Whole texts to token ids with a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Characters with Unicode's White_Space property.
_SPACE = "\t-\r \x85\xa0  -     　"
#: A word with the white space before it, or white space at the end.
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LATIN_WORD = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")
#: Letters and the ASCII marks after them, but for apostrophes, which may belong
#: to the letters that follow, and but for İ, whose small form ends in a mark.
_LETTERS_THEN_MARKS = re.compile(r"(\s*[^\W\d_]+)(?<!İ)([!-&(-/:-@\[-`{-~]+)")

#: Words whose ids a worker remembers; about 200 bytes each.
REMEMBERED_WORDS = 800_000
_LONGEST_REMEMBERED = 48


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder TOKENIZER_DIR names.

    Call it inside a task, so that each machine uses its own setting.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    Names of special tokens in a text, such as <|endoftext|>, are encoded as the
    plain text they are there.

    For tokenizers that split at white space before they merge, as byte-level
    and word-level BPE do: no token reaches over the start of a space run, so
    a text's ids are the ids of its words in turn, and a word that comes again
    need not be encoded again. Letters and the punctuation after them are
    split in the same way, and so is a line break before letters if the
    tokenizer parts them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._model = self._tokenizer.model
        self._letters = {c: self._as_model_text(chr(c)) for c in range(0x41, 0x100) if _LATIN_WORD.fullmatch(chr(c))}
        self._parts_lines = self._pieces("\na") == self._pieces("\n") + self._pieces("a")
        self._lead = {"": "", " ": self._as_model_text(" a").removesuffix(self._as_model_text("a"))}

    def _pieces(self, text: str) -> list[str]:
        """The text as the tokenizer hands it to its merging model."""
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _as_model_text(self, text: str) -> str:
        return "".join(self._pieces(text))

    def __missing__(self, word: str) -> bytes:
        if self._parts_lines and word[0] == "\n" and word[1:2].isalpha():
            ids = self["\n"] + self[word[1:]]
        elif parts := _LETTERS_THEN_MARKS.fullmatch(word):
            ids = self[parts[1]] + self[parts[2]]
        elif parts := _LATIN_WORD.fullmatch(word):
            # Plain words skip the tokenizer's costly book-keeping of offsets.
            merged = self._model.tokenize(self._lead[parts[1]] + parts[2].translate(self._letters))
            ids = array("I", [token.id for token in merged]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, _WORD.findall(text))) if text else b""


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process, kept between tasks."""
    return TextEncoder(path)
