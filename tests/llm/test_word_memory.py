"""What the word encoder remembers between texts."""

import os

import numpy as np

from lophoc.llm import token_files


def test_full_memory_keeps_common_words_and_right_ids(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 40)
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["The river, and the house."] + [f"word{i} again{i}. end{i}," for i in range(100)]
    for text in texts:
        found = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
        assert found == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert {"the", "river", "and", "house"} <= set(encoder.words) and len(encoder.words) <= 50
