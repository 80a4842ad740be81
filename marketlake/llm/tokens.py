"""Token ids of whole texts, by a public tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
PART_BYTES = 3 << 20  # of texts whose words are looked up together
# Latin, Greek and Cyrillic letters whose lower case is one letter; others may end in a mark, which would join what follows.
LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F\u0391-\u03A1\u03A3-\u03C9\u0400-\u045F"
LETTERS_AND_END = rf"^(?P<core>[{LETTERS}]+)(?P<end>[[:punct:]]*)$"


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class WordEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, remembering each distinct word's ids.

    Holds for tokenizers that drop white space, ignore case and never join letters with what surrounds them, such
    as the default one: a text's ids are then its words' ids in order, and punctuation behind letters has its own.
    The memory has two halves of about ``most_bytes`` each: when the newer one is full, words that are not met again
    while the next one fills are forgotten.
    """

    def __init__(self, path: str, most_bytes: int = 32 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Words of plain lower-case letters can skip the steps before the model, unless those change them.
        self.direct = self._model_ids(ascii_lowercase) == self.tokenizer.encode(ascii_lowercase, add_special_tokens=False).ids
        self.most_bytes, self.held_bytes = most_bytes, 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word)]

    def _learn(self, words: list[str]) -> None:
        new = []
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
            elif self.direct and word.isascii() and word.isalpha() and word.islower():
                self.known[word] = array("I", self._model_ids(word)).tobytes()
            else:
                new.append(word)
        for at in range(0, len(new), 10_000):
            few = new[at : at + 10_000]
            for word, found in zip(few, self.tokenizer.encode_batch_fast(few, add_special_tokens=False)):
                self.known[word] = array("I", found.ids).tobytes()
        # What Python itself takes for a word, its ids and their entry comes to about 200 bytes.
        self.held_bytes += sum(200 + 5 * len(word) for word in words)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.known]
        if new and self.held_bytes > self.most_bytes:
            self.older, self.known, self.held_bytes = self.known, {}, 0
            new = distinct
        self._learn(new)
        return pa.array([self.known[word] for word in distinct], pa.large_binary()).take(coded.indices)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word, put together from those of its letters in lower case and of the punctuation behind them."""
        split = pc.extract_regex(words, LETTERS_AND_END)
        # Other words go to the tokenizer as they are. So do special tokens, which only count as such when written exactly.
        parts = pa.concat_arrays([pc.coalesce(pc.utf8_lower(pc.struct_field(split, "core")), words),
                                  pc.fill_null(pc.struct_field(split, "end"), "")])
        ids = self._look_up(parts)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def encode_all(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """The ids of each text, closed by ``end_id``. Nulls are empty texts."""
        texts, end = pc.fill_null(texts, ""), end_id.to_bytes(4, "little")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // PART_BYTES
        for first, last in pairwise([0, *np.flatnonzero(np.diff(part)) + 1, len(texts)] if len(texts) else []):
            words = pc.split_pattern(pc.replace_substring(texts.slice(first, last - first), "\n", " "), " ")
            coded = words.flatten().dictionary_encode()
            ids = self._word_ids(coded.dictionary).take(coded.indices)
            _, places, data = ids.buffers()
            data = memoryview(data or b"")
            for start, stop in pairwise(np.frombuffer(places, "<i8")[words.offsets.to_numpy()].tolist()):
                yield b"".join((data[start:stop], end))

    def encode(self, text: str | None, end_id: int) -> bytes:
        return next(self.encode_all(pa.array([text], pa.string()), end_id))


def id_width(path: str, *others: int) -> int:
    """The bytes an id of this tokenizer, or one of some other ids, may need: 2 or 4."""
    largest = max(*Tokenizer.from_file(path).get_vocab(with_added_tokens=True).values(), *others)
    return 2 if largest < 1 << 16 else 4


def process_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process. Its tasks run one after the other, and each goes on with the words that
    those before it met; functions sent to a worker come without such memory, so it is kept among its modules."""
    encoders = sys.modules.setdefault("_word_encoders", ModuleType("_word_encoders")).__dict__
    if path not in encoders:
        encoders[path] = WordEncoder(path)
    return encoders[path]
