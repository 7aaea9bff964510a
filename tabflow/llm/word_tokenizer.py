"""Ids of whole texts from a saved tokenizer whose tokens never span white space.

Such a tokenizer gives a word the same ids wherever it stands, so each task encodes a word
once and joins the ids of a text's words. A store of words of bounded size is kept between
batches; it saves time and changes no result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.llm.common import pack

#: Words remembered by a task before it starts afresh.
REMEMBERED = 500_000
#: How special tokens start.
SPECIAL = "<|"
#: Texts taken out of a batch together.
AT_A_TIME = 256


class WordIds(dict):
    """Packed ids by word, as UTF-8 bytes; unknown words are encoded when first met."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        # A word of letters is one pre-token; the model alone then gives the same ids sooner.
        body, end = (word[:-1], word[-1:]) if word[-1:] in (b".", b",") else (word, b"")
        text = body.decode()
        if not body.isascii() and text.isalpha() and "\u03a3" not in text and is_normalized("NFC", text):
            text = text.lower()
            plain = text.isalpha()
            text = self.as_bytes.pre_tokenize_str(text)[0][0] if plain else text
        else:
            plain = body.isalpha()
        if plain:
            ids = pack([t.id for t in self.tokenizer.model.tokenize(text)]) + (self[end] if end else b"")
        else:
            ids = pack(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def encode_words(text: Column, tokenizer_json: str, end_id: int | None = None) -> Column:
    """Packed ids of each whole text, followed by ``end_id`` where one is given.

    For tokenizers that lower-case and drop white space. Null counts as empty. Special tokens
    are matched before a text is lower-cased, so texts that may hold one are encoded whole.
    """
    end = b"" if end_id is None else pack([end_id])

    def ids(known: WordIds, t: str) -> bytes:
        if SPECIAL in t:
            return pack(known.tokenizer.encode(t, add_special_tokens=False).ids)
        return b"".join(map(known.__getitem__, t.encode().lower().split()))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_ids(tokenizer_json)
        for texts in batches:
            for i in range(0, len(texts), AT_A_TIME):
                if len(known) > REMEMBERED:
                    known.clear()
                some = texts.slice(i, AT_A_TIME).to_pylist()
                yield pa.array([ids(known, t) + end if t else end for t in some], pa.binary())

    return encode(text)
