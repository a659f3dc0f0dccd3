"""Words, marks and special tokens as the tokenizer reads them."""

import os

import numpy as np
import pytest

from lophoc.llm.token_files import WordEncoder


@pytest.mark.parametrize("text", ["", ".", "a.", "A. b,\nC ", "<|ENDOFTEXT|> The end.", "<|endoftext|> <|EndOfText|> THE END. ", "…, É. ré, Σ. ΟΔΟΣ."])
def test_ids_are_those_of_the_tokenizer(text):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
