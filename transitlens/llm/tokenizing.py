"""Fast token ids for many texts with one byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
from array import array
from threading import Timer

from tokenizers import Tokenizer

from transitlens.llm.memory import give_back_memory

ID_BYTES = 4  # ids travel as little-endian unsigned 32-bit integers
MARKS = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""  # a word's last letter and a run of these are always split


class Spelling(dict):
    """How byte-level vocabularies write a character: printable bytes as themselves,
    the others as the characters from 256 on."""

    def __init__(self):
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [byte for byte in range(256) if byte not in printable]
        self.bytes = {byte: chr(256 + k) for k, byte in enumerate(hidden)}

    def __missing__(self, char: str) -> str:
        spelled = self[char] = char.encode().decode("latin-1").translate(self.bytes)
        return spelled


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordIds(dict):
    """Ids of words met so far, all after the same ``before``; None marks a word
    whose split depends on its neighbours.

    After ``limit`` words it starts anew, but still knows the last ``limit``, so that
    frequent words stay and a process that lives long doesn't grow.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, limit: int):
        self.tokenizer, self.model, self.before, self.limit = tokenizer, tokenizer.model, before, limit
        self.spelling = Spelling()
        self.spelled_before = "".join(map(self.spelling.__getitem__, before))
        self.marks: dict[str, list[int]] = {"": []}
        self.older: dict[str, bytes | None] = {}

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
            self.marks = {"": []}
        if word in self.older:
            coded = self[word] = self.older[word]
            return coded
        stem = word.rstrip(MARKS)
        if stem.isalpha():  # letters after an optional space are one unit of the split
            spelled = stem if stem.isascii() else "".join(map(self.spelling.__getitem__, stem))
            ids = [token.id for token in self.model.tokenize(self.spelled_before + spelled)]
            if (marks := word[len(stem):]) not in self.marks:
                self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
            ids += self.marks[marks]
        elif not word or word[0].isspace() or word[-1].isspace():
            self[word] = None
            return None
        else:  # a line break in front never joins the word and has one id
            ids = self.tokenizer.encode("\n" + self.before + word, add_special_tokens=False).ids[1:]
        coded = self[word] = array("I", ids).tobytes()
        return coded


class TokenEncoder:
    """Encodes texts to id bytes, remembering the ids of words already seen.

    The usual byte-level split never joins a word to the one before it, so a
    text without doubled white space can be encoded word by word and the
    pieces concatenated.  Any other text, one that spells an added token, and
    any other kind of tokenizer is encoded whole.
    """

    def __init__(self, path: str, limit: int = 350_000):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        self.added = [token["content"] for token in spec.get("added_tokens") or []]  # found before any split
        self.newline = self.encode_whole("\n")
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not spec.get("normalizer")
                        and len(self.newline) == ID_BYTES)
        self.limit, self.timer = limit, None
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words."""
        self.first = WordIds(self.tokenizer, "", self.limit // 7)   # at the start of a line
        self.later = WordIds(self.tokenizer, " ", self.limit)       # after one space
        give_back_memory()

    def rest(self, seconds: float = 3) -> None:
        """To be called when a task ends: if no other one needs the words soon, they go."""
        self.timer = Timer(seconds, self.forget)
        self.timer.daemon = True
        self.timer.start()

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Id bytes of a text; null and empty texts have none."""
        if not text:
            return b""
        if not self.by_word or any(token in text for token in self.added):
            return self.encode_whole(text)
        first, later, lines = self.first, self.later.__getitem__, []
        try:
            for line in text.split("\n"):
                start, *words = line.split(" ")
                lines.append(first[start] + b"".join(map(later, words)))
        except TypeError:  # a word that can't be encoded alone
            return self.encode_whole(text)
        return self.newline.join(lines)


_encoders: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of this Python process for one vocabulary file."""
    if path not in _encoders:
        _encoders[path] = TokenEncoder(path)
    if _encoders[path].timer:
        _encoders[path].timer.cancel()
    return _encoders[path]
