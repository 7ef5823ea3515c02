"""Token ids of whole texts, for a tokenizer that drops white space.

The words of a block of texts are told apart in one go, and each distinct word is
tokenized once, so the slow part grows with the vocabulary and not with the text.
Memory is bounded by the size of a block.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

BLOCK_BYTES = 2**23
MOST_PARTS = 2**19  # distinct parts of words held at once; beyond that the memory starts afresh

# How the tokenizer cuts a word into letters, digits and signs.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for lower-case Latin text; the space ends a word.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ a-z0-9ß-öø-ÿ]+| ")
_PLAIN = "^[!-~À-ÖØ-öø-ÿ]* $"
_WHITE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _listed(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist()


@dataclass
class WordBlock:
    """The words of some texts: the distinct ones, each with a space behind it, which of them
    stands at each place, and the place where each text ends."""

    distinct: pa.Array
    which: np.ndarray
    ends: np.ndarray


def _told_apart(texts: list[bytes]) -> WordBlock:
    data = b" ".join([*texts, b""]).translate(_WHITE)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    offsets = np.append(0, spaces)
    words = pa.Array.from_buffers(pa.large_string(), len(spaces), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    return WordBlock(words.dictionary, words.indices.to_numpy(), np.searchsorted(spaces, np.cumsum([len(t) + 1 for t in texts])) + 1)


def word_blocks(texts: pa.Array) -> Iterator[WordBlock]:
    """The words of all texts, in blocks of a bounded size; a null text counts as empty."""
    block, held = [], 0
    for text in texts.cast(pa.binary()):
        block.append(text.as_py() or b"")
        held += len(block[-1])
        if held >= BLOCK_BYTES:
            yield _told_apart(block)
            block, held = [], 0
    if block:
        yield _told_apart(block)


class WordEncoder:
    """Ids as the library gives them, without begin and end tokens.

    Distinct words of plain Latin letters and signs skip the tokenizer's normalizer,
    which does nothing to them but lower-case; all others go to the library as they
    are. A tokenizer file that cuts texts in another way is refused.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        settings = json.loads(self._library.to_str())
        if settings["pre_tokenizer"] is None or _SPLIT not in (
                p.get("pattern", {}).get("Regex") for p in settings["pre_tokenizer"].get("pretokenizers", [])):
            raise ValueError(f"{path} does not split texts into words without white space")
        self._added = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._model = Tokenizer(self._library.model)
        self._model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = settings["model"]["end_of_word_suffix"]
        self._ends_word = np.zeros(self._library.get_vocab_size(), bool)
        self._ends_word[[i for t, i in self._library.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # The space is a part without ids.
        self._parts, self._ids, self._lengths = {" ": 0}, np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for own in ids for i in own], np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each word; every word ends with a space."""
        parts = pa.array(_PARTS.findall("".join(_listed(words)).lower()), pa.string()).dictionary_encode()
        distinct = _listed(parts.dictionary)
        if len(self._parts) + len(distinct) > MOST_PARTS:
            self._forget()
        new = [p for p in distinct if p not in self._parts]
        if new:
            self._parts.update(zip(new, range(len(self._parts), len(self._parts) + len(new))))
            ids = np.array(self._model.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, np.uint32)
            self._ids = np.concatenate([self._ids, ids])
            self._lengths = np.concatenate([self._lengths, np.diff(np.flatnonzero(self._ends_word[ids]) + 1, prepend=0)])
        which = np.fromiter(map(self._parts.__getitem__, distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        lengths = self._lengths[which]
        starts = (np.cumsum(self._lengths) - self._lengths)[which]
        return self._ids[_ranges(starts, lengths)], np.diff(np.cumsum(lengths)[which == 0], prepend=0)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, and where those of each word start and how many they are."""
        plain = pc.match_substring_regex(words, _PLAIN)
        for token in self._added:
            plain = pc.and_not(plain, pc.match_substring(words, token))
        first = plain.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), np.int64)
        ids, lengths[first] = self._plain(words.filter(plain))
        others, lengths[~first] = self._whole(_listed(words.filter(pc.invert(plain))))
        starts = np.zeros(len(words), np.int64)
        starts[first] = np.cumsum(lengths[first]) - lengths[first]
        starts[~first] = len(ids) + np.cumsum(lengths[~first]) - lengths[~first]
        return np.concatenate([ids, others]), starts, lengths

    def encode(self, block: WordBlock) -> list[np.ndarray]:
        """The ids of each text of ``block``."""
        ids, starts, lengths = self._words(block.distinct)
        sizes = lengths[block.which]
        ends = np.append(0, np.cumsum(sizes))[block.ends]
        return np.split(ids[_ranges(starts[block.which], sizes)], ends[:-1])

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text; a null text has none."""
        for block in word_blocks(texts):
            yield from self.encode(block)
