"""Byte-level BPE that encodes a word once and remembers it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hashpulse.llm.words import WHITE_SPACE, text_bytes

#: Parts that a worker remembers; it starts anew when they are more.
REMEMBERED = 1_000_000

#: New parts that are encoded together.
TOGETHER = 20_000


class WordwiseEncoder:
    """The ids that a byte-level BPE tokenizer gives texts, from the ids of their words.

    Such tokenizers split texts before they merge bytes, and the last white space before
    a word always begins a new part.  So texts are parted there, each different part is
    encoded once and remembered, and a text's ids are those of its parts in a row.  Sent as
    a broadcast variable, an encoder serves all tasks of a Python worker with what it
    remembers.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._open()

    @classmethod
    def from_file(cls, path: str) -> WordwiseEncoder:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return type(self), (self.definition,)

    def _open(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        #: The smallest numbers that hold every id.
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        added = {number: token.content for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        # A byte-level token has a character for each of its bytes; an added one is written as it is.
        self.n_bytes = np.zeros(self.size, np.int64)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.n_bytes[number] = len(added[number].encode()) if number in added else len(token)
        self.space = np.zeros(256, bool)
        self.space[list(WHITE_SPACE)] = True
        # Neither white space, also beyond ASCII, nor an added token begins with one of these.
        self.word = ~self.space
        self.word[[*range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3, *(text.encode()[0] for text in added.values())]] = False

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, self.kind)

    def _learn(self, parts: list[bytes]) -> None:
        """Encode parts together if they begin as a new one does anywhere, and the others one by one."""
        joined = []
        for part in parts:
            if len(part) > 1 and self.space[part[0]] and self.word[part[1]]:
                joined.append(part)
            else:
                self.known[part] = self._ids(part).tobytes()
        for i in range(0, len(joined), TOGETHER):
            some = joined[i:i + TOGETHER]
            ids = self._ids(b"".join(some))
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(part) for part in some])) + 1
            packed, start = ids.tobytes(), 0
            for part, end in zip(some, (self.kind.itemsize * ends).tolist()):
                self.known[part] = packed[start:end]
                start = end

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin (one more entry than texts).

        They are those of ``tokenizer.encode(text, add_special_tokens=False)``; null is empty.
        """
        data, offsets = text_bytes(texts)
        begins = np.zeros(len(data), bool)
        begins[:-1] = self.space[data[:-1]] & self.word[data[1:]]
        begins[offsets[offsets > 0] - 1] = False
        begins[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(begins)
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        different = parts.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([part for part in different if part not in self.known])
        own = [self.known[part] for part in different]
        ids = np.frombuffer(b"".join(own), self.kind)
        sizes = np.array([len(x) for x in own], np.int64) // self.kind.itemsize
        nth = parts.indices.to_numpy()
        counts = sizes[nth]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[nth] - ends[:-1], counts)
        places += np.arange(len(places))
        return ids[places], ends[np.searchsorted(starts, offsets)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return self.encode_all(pa.array([text]))[0]
