"""SentencePiece BPE models as a weighted transducer: encoding is a shortest path, decoding joins pieces.

The transducer composes three parts. The normaliser applies the model's
replacements, and puts a mark before the text and in place of each space. The pieces form a trie, with byte pieces for
characters that no piece has. The third part allows a piece after another one,
at weight 0, only if merging their joint text by the model's scores gives back
just these two; all other steps have infinite weight. Merging is local in that
sense, so the one path of finite weight is the model's own segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from peloton.llm.tokens import worker_memory
from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

MARK = "▁"
UNIT = re.compile(f"{MARK}*[^{MARK}]*")
REMEMBERED = 900_000
LONGEST_REMEMBERED = 14


def replacements(table: bytes) -> dict[str, str]:
    """The rules of a model's compiled table: the size of a double-array trie, the trie, and the new texts, each ended by a zero."""
    if not table:
        return {}
    size = int.from_bytes(table[:4], "little")
    units, texts = np.frombuffer(table, "<u4", size // 4, 4).astype(np.int64), table[4 + size :]
    rules, todo, labels = {}, [(0, b"")], np.arange(1, 256)
    while todo:
        at, key = todo.pop()
        unit = int(units[at])
        first = at ^ ((unit >> 10) << ((unit & 512) >> 6))
        if unit & 256:  # a rule ends here
            start = int(units[first]) & 0x7FFFFFFF
            rules[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
        todo += [(first ^ c, key + bytes([c])) for c in labels[(units[first ^ labels] & 0x800000FF) == labels].tolist()]
    return rules


class Normaliser:
    """Replaces the longest match at each place, then removes extra spaces and sets marks as the model says."""

    def __init__(self, rules: dict[str, str], leading_mark: bool = True, trim: bool = False):
        self.rules, self.leading_mark, self.trim = rules, leading_mark, trim
        self.plain = not rules and leading_mark and not trim
        self.longest: dict[str, int] = {}
        for key in rules:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))

    def __call__(self, text: str) -> str:
        out, at = [], 0
        while self.rules and at < len(text):
            ends = range(min(len(text), at + self.longest.get(text[at], 0)), at, -1)
            end = next((e for e in ends if text[at:e] in self.rules), at + 1)
            out.append(self.rules.get(text[at:end], text[at:end]))
            at = end
        text = "".join(out) if self.rules else text
        if self.trim:
            text = re.sub(" +", " ", text).lstrip(" ")
        if not text:
            return ""
        text = MARK * self.leading_mark + text.replace(" ", MARK)
        return text.rstrip(MARK) if self.trim else text


class PieceTransducer:
    """A compiled model. `pieces` holds (text, score, kind) by id, with kind one of normal, byte, other."""

    def __init__(self, pieces: list[tuple[str, float, str]], normaliser: Normaliser | None = None):
        self.normaliser = normaliser or Normaliser({})
        self.ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == "normal"}
        self.scores = {text: score for text, score, kind in pieces if kind == "normal"}
        self.bytes = {int(text[1:-1], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == "byte"}
        self.output = np.empty(len(pieces), object)
        self.output[:] = [
            bytes([int(text[1:-1], 16)]) if kind == "byte" else text.replace(MARK, " ").encode() if kind == "normal" else b""
            for text, _, kind in pieces
        ]
        # The trie, as the set of all beginnings of pieces.
        self.beginnings = {text[:n] for text in self.ids for n in range(1, len(text) + 1)}
        # Characters next to each other within some piece; elsewhere a text can be cut.
        self.neighbours = {text[i : i + 2] for text in self.ids for i in range(len(text) - 1)}
        self.allowed: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """Compile a model file, once per Python worker."""
        memory = worker_memory(path)
        if "transducer" not in memory:
            from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

            model = SentencePieceProcessor(model_file=path)
            kinds = ("byte" if model.is_byte(i) else "other" if model.is_control(i) or model.is_unknown(i) else "normal" for i in range(len(model)))
            spec = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
            rules = spec.normalizer_spec
            if spec.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
                raise ValueError(f"{path}: models with marks after words, or without marks, are not supported")
            normaliser = Normaliser(replacements(rules.precompiled_charsmap), rules.add_dummy_prefix, rules.remove_extra_whitespaces)
            memory["transducer"] = cls([(model.id_to_piece(i), model.get_score(i), kind) for i, kind in enumerate(kinds)], normaliser)
        return memory["transducer"]

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            score, at = max(joined)
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _may_follow(self, before: str, piece: str) -> bool:
        pair = (before, piece)
        if pair not in self.allowed:
            self.allowed[pair] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self.allowed[pair]

    def _ends(self, text: str, start: int) -> list[int]:
        """Where pieces from `start` can end, the longest last; any single character counts as one."""
        ends, end, beginnings, ids = [start + 1], start + 2, self.beginnings, self.ids
        while end <= len(text) and (piece := text[start:end]) in beginnings:
            if piece in ids:
                ends.append(end)
            end += 1
        return ends

    def shortest_path(self, text: str) -> list[str]:
        """The pieces (or single characters without one) along the path of finite weight.

        Longer pieces are tried first. Each place is reached by one path of
        finite weight only, so a place that led nowhere is not entered again.
        """
        path, places, seen, allowed = [""], [0], set(), self.allowed
        open_ends = [self._ends(text, 0)]
        while places[-1] < len(text):
            if not open_ends[-1]:
                for stack in (path, places, open_ends):
                    stack.pop()
                continue
            end = open_ends[-1].pop()
            if end in seen:
                continue
            piece = text[places[-1] : end]
            follows = allowed.get((path[-1], piece))
            if follows or (follows is None and self._may_follow(path[-1], piece)):
                seen.add(end)
                path.append(piece)
                places.append(end)
                open_ends.append(self._ends(text, end) if end < len(text) else [])
        return path[1:]

    def _encode_unit(self, unit: str) -> bytes:
        out, start = [], 0
        for end in range(1, len(unit) + 1):
            if end < len(unit) and unit[end - 1 : end + 1] in self.neighbours:
                continue
            word = unit[start:end]
            ids = self.words.get(word)
            if ids is None:
                found: list[int] = []
                for piece in self.shortest_path(word):
                    found.extend([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8", "replace")])
                ids = self.words[word] = np.array(found, "<i4").tobytes()
            out.append(ids)
            start = end
        return b"".join(out)

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = self._encode_unit(MARK + chunk)
        if len(chunk) <= LONGEST_REMEMBERED:
            self.known[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Piece ids of a whole text as little-endian 32-bit integers; an empty text has none."""
        if not text:
            return b""
        for memory in (self.known, self.words, self.allowed):
            if len(memory) > REMEMBERED:
                memory.clear()
        if not self.normaliser.plain:
            return self._encode_unit(self.normaliser(text))
        chunks = text.split(" ")
        if MARK in text or "" in chunks:  # several marks in a row can form one piece
            return b"".join(self._encode_unit(u) for u in UNIT.findall(MARK + text.replace(" ", MARK)) if u)
        known = self.known.get
        return b"".join([known(c) or self._encode_chunk(c) for c in chunks])

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of piece ids, without the space that stands for the leading mark."""
        text = b"".join(self.output[np.asarray(ids, np.int32)].tolist()).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.normaliser.leading_mark or self.normaliser.trim else text


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text with a SentencePiece BPE model file, and decode it again as a check.

    A null text counts as empty and has no pieces. An empty table gives an
    empty result, repeated rows are encoded one by one, and columns other than
    doc_id and text are not read.

    Returns doc_id, n_pieces, ids (array of int), and restored: whether
    decoding the ids gives back the text.
    """

    def encode(batches: Iterable) -> Iterator:
        import pyarrow as pa

        transducer = PieceTransducer.load(model)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = [np.frombuffer(transducer.encode(t), "<i4") for t in texts]
                offsets = np.cumsum([0] + [len(f) for f in found]).astype("i4")
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                restored = pa.array([transducer.decode(f) == t for f, t in zip(found, texts, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets).astype("i8")), lists, restored], ["doc_id", "n_pieces", "ids", "restored"]
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Turn rows of doc_id and ids back into doc_id and text; null ids give an empty text."""

    def decode(batches: Iterable) -> Iterator:
        import pyarrow as pa

        transducer = PieceTransducer.load(model)
        for batch in batches:
            texts = [transducer.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
