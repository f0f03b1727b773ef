"""Token ids of whole texts, by the `tokenizers` library, for use inside Spark tasks."""

from __future__ import annotations

import os
import sys
import types

from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

#: Distinct chunks, and words within them, whose ids a Python worker remembers before it starts anew.
REMEMBERED = 900_000
#: Longer chunks rarely come twice.
LONGEST_REMEMBERED = 14
#: Marks that, in a row behind letters, are one word of their own.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def worker_memory(name: str) -> dict:
    """A dict that lives as long as this Python process, so that later tasks of a worker find it filled."""
    home = sys.modules.setdefault("_peloton_worker_memory", types.ModuleType("_peloton_worker_memory"))
    home.__dict__.setdefault("names", set()).add(name)
    return home.__dict__.setdefault(name, {})


def free_worker_memory() -> None:
    """Let go of all that `worker_memory` holds in this Python process.

    Spark gives a worker process to one job after another, and remembered words
    take hundreds of MB. Tasks that need memory for other work call this first.
    """
    home = sys.modules.get("_peloton_worker_memory")
    for name in home.__dict__.pop("names", ()) if home else ():
        home.__dict__.pop(name).clear()


class _Uncut(Exception):
    """A chunk touches other white space than single spaces, so its text must be encoded whole."""


class _Letters(dict):
    """How the tokenizer writes the bytes of each character, as a table for str.translate."""

    def __init__(self, cut):
        self.cut = cut

    def __missing__(self, code: int) -> str:
        written = self[code] = "".join(part for part, _ in self.cut(chr(code)))
        return written


class _Chunks(dict):
    """Ids of the chunks seen so far; what is missing is encoded when it is asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut, self.merge = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        self.letters = _Letters(self.cut)
        self.words: dict[str, bytes] = {}
        # Some tokenizers join a line break to the marks before it; such texts are cut by the tokenizer.
        self.breaks_alone = [part for part, _ in self.cut("a.\nB")] == ["a", ".", self.letters[10], "B"]

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Uncut
        lines = chunk.split("\n")
        if len(lines) == 1:
            ids = self.piece(" ", chunk)
        elif self.breaks_alone and not any(not line or line[0].isspace() or line[-1].isspace() for line in lines):
            ids = self.word(self.letters[10]).join([self.piece("" if i else " ", line) for i, line in enumerate(lines)])
        else:
            ids = self.encode(" " + chunk)
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids

    def piece(self, before: str, text: str) -> bytes:
        """Ids of a text that has no white space at its ends, and of the space before it, if any."""
        letters = text.rstrip(MARKS)
        if not letters.isalpha():
            return self.encode(before + text)
        ids = self.word((before + letters).translate(self.letters))  # a space and letters are always one word
        return ids + self.word(text[len(letters):]) if len(letters) < len(text) else ids

    def word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = b"".join([t.id.to_bytes(4, "little") for t in self.merge(word)])
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([self.word(word) for word, _ in self.cut(text)])

    def encode_with_added(self, text: str) -> bytes:
        """Only the tokenizer itself finds its added tokens in a text."""
        return b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids])


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE tokenizer file into little-endian unsigned 32-bit ids.

    Byte-level tokenizers cut a text before every space that stands between
    two other characters, so the chunks between such spaces can be encoded
    on their own, and each distinct chunk only once. Texts with other runs
    of white space are encoded whole. An added token of the tokenizer, such as
    <|endoftext|>, keeps its own id where a text contains it; none is put
    around a text.
    """

    def __init__(self, path: str):
        memory = worker_memory(path)
        if "chunks" not in memory:
            memory["chunks"] = _Chunks(path)
        self.chunks = memory["chunks"]
        self.tokenizer = self.chunks.tokenizer

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        chunks = self.chunks
        for memory in (chunks, chunks.words):
            if len(memory) > REMEMBERED:
                memory.clear()
        known, out = chunks.__getitem__, []
        for text in texts:
            if any(token in text for token in chunks.added):
                out.append(chunks.encode_with_added(text))
                continue
            head, *rest = text.split(" ")
            try:
                if head[-1:].isspace():
                    raise _Uncut
                out.append(chunks.encode(head) + b"".join(map(known, rest)))
            except _Uncut:
                out.append(chunks.encode(text))
        return out
