"""Token ids of whole texts, with every distinct word encoded once per worker.

A text is cut at ASCII white space, which the tokenizer drops and never reads
across, so encoding the words one by one gives the same ids as encoding the
text. Words repeat far more often than texts, which makes this several times
faster than encoding each text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

END_OF_DOCUMENT = 1
#: Words remembered by one Python worker, about 200 bytes each.
WORDS_KEPT = 1_000_000


def default_tokenizer() -> str:
    """The lower-casing word tokenizer of the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Words(dict):
    """Packed ids of the words seen so far; a new word is encoded when first looked up."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self.tokenizer, self.dtype = tokenizer, dtype

    def __missing__(self, word: bytes) -> bytes:
        # A mark after a letter is always a token of its own, so "end." needs no entry beside "end".
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha() and b"<|" not in word:
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            encoded = self.tokenizer.encode_batch_fast([word.decode("utf-8", "replace")], add_special_tokens=False)
            ids = np.array(encoded[0].ids, self.dtype).tobytes()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes UTF-8 texts to packed little-endian ids of ``dtype``."""

    def __init__(self, tokenizer_path: str, dtype: str = "<u4"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.words = _Words(self.tokenizer, np.dtype(dtype))
        self.end = np.array([END_OF_DOCUMENT], dtype).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """Ids of the whole text and the end id; a null text is an empty one."""
        text = text or b""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        # Special tokens such as <|endoftext|> are case-sensitive, all else is lower-cased anyway.
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.words.__getitem__, words)) + self.end


@lru_cache(maxsize=2)
def text_encoder(tokenizer_path: str, dtype: str = "<u4") -> TextEncoder:
    """The encoder of this Python process; Spark reuses workers, so tasks share its words."""
    return TextEncoder(tokenizer_path, dtype)
