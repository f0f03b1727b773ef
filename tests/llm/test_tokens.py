"""Ids of texts equal those of the tokenizer itself."""

import random
import weakref

import numpy as np

from peloton.llm.tokens import ByteLevelEncoder, free_worker_memory, tokenizer_file


def test_marks_and_line_breaks():
    # Made-up texts that mix letters, digits, marks and white space in every way.
    rng, encoder = random.Random(8), ByteLevelEncoder(tokenizer_file())
    parts = ["road", "É", "ß", "7", "42", "'s", "'", ".", ",", "!?", "###", "\"", "(", "_", "\n", "\n", " ", " ", " ", "\t", "\r\n", " ", "中", "😀", "ǅ", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_remembered_words_are_let_go():
    encoder = ByteLevelEncoder(tokenizer_file())
    ids, held = encoder.encode(["a steep road"]), weakref.ref(encoder.chunks)
    free_worker_memory()
    assert encoder.encode(["a steep road"]) == ids
    del encoder
    assert held() is None
    assert ByteLevelEncoder(tokenizer_file()).encode(["a steep road"]) == ids
