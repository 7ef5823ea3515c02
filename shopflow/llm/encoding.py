"""Encoding whole texts while tokenizing each distinct chunk of them only once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain
from typing import Any

from tokenizers import Tokenizer

# Unicode white space, as the tokenizers' own patterns read it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ADJACENT = re.compile(f"[{_SPACE}][{_SPACE}]")
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class ChunkEncoder:
    """Looks up chunks (a word with the space before it) and tokenizes new ones in bulk.

    Right for every tokenizer that never joins a word to what stands before its
    leading space, as byte-level BPE and word BPE do. A text that holds one of the
    tokenizer's added tokens goes to the library as a whole, because such a token
    also changes how the text around it is split.
    """

    #: Chunks held at once; beyond that the memory starts afresh.
    MOST_KNOWN = 800_000

    def __init__(self, path: str, value: Callable[[list[int]], Any]):
        # Spark already runs a worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._value = value
        self._known: dict[str, Any] = {}

    def _encode(self, texts: list[str]) -> list[Any]:
        return [self._value(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _chunks(self, text: str) -> list[str]:
        if any(token in text for token in self._added):
            return []
        # White space in a row, of whatever kinds, is one piece to the tokenizer.
        if text.endswith(" ") or _ADJACENT.search(text):
            return _CHUNK.findall(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def values(self, texts: list[str]) -> list[list[Any]]:
        """For each text, the values of the id lists of its chunks in order."""
        split = [self._chunks(t) for t in texts]
        found = [list(map(self._known.get, chunks)) for chunks in split]
        new = list({c for chunks, values in zip(split, found) if None in values
                    for c, v in zip(chunks, values) if v is None})
        if new:
            if len(self._known) + len(new) > self.MOST_KNOWN:
                self._known.clear()
                new = list(set(chain.from_iterable(split)))
            self._known.update(zip(new, self._encode(new)))
            find = self._known.__getitem__
            found = [list(map(find, chunks)) if None in values else values for chunks, values in zip(split, found)]
        return [values if chunks else self._encode([text]) for chunks, values, text in zip(split, found, texts)]
