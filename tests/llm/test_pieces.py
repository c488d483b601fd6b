"""Texts cut into pieces get the ids of the whole text. All texts are made up."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlens.llm import pieces
from reviewlens.llm.byte_pairs import BytePairTokenizer, default_tokenizer
from reviewlens.llm.token_files import _library_encoder

PARTS = [
    " ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "\x85", ",", ".", "a", "word", "\u00e9", "1", "'s", "\u4e2d",
    "\ue000", "<|endoftext|>", "\u0301", "\u02b0", "!", "don't", "\r\n", "\u200b",
]


@pytest.mark.parametrize("make", [BytePairTokenizer, _library_encoder])
@pytest.mark.parametrize("slice_chars", [50, 1 << 22])
def test_pieces_put_together_are_the_ids_of_the_text(monkeypatch, make, slice_chars):
    monkeypatch.setattr(pieces, "SLICE_CHARS", slice_chars)
    random = np.random.RandomState(5)
    texts = ["".join(random.choice(PARTS, random.randint(0, 14))) for _ in range(3000)]
    texts += ["x" * 5000, "", " ", " a", "a ", "a. b, c.", "word, word. word"]
    path = default_tokenizer()
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    with open(path, encoding="utf-8") as file:
        encoder = make(file.read())
    found = list(encoder.encode([*texts, None]))
    assert [ids.tolist() for ids in found] == [e.ids for e in expected] + [[]]
