"""Token ids of whole texts, computed with a public tokenizer file.

Byte-pair tokenizers of the byte-level and the word-end kind cut a text before
each space that a non-space follows, and around a single line feed. So each
distinct word of many texts is encoded once, and the ids of the texts are put
together from those of their words as Arrow columns. Texts in which white space
meets white space are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text whose words are encoded together; a worker's memory follows this, not its input.
TOGETHER = 8 << 20
#: A byte that no text holds marks the start of one: no space precedes the first word.
START_BYTE = b"\xff"
START = START_BYTE.decode("utf-8", "surrogateescape")
#: A word of Latin letters, which no tokenizer of these kinds cuts, with what may stand before and after it.
PLAIN = re.compile(f"([{START}\n]?)([A-Za-zÀ-ÖØ-öø-įĲ-ɏ]+)([!-/:-@\\[-`{{-~]*)")
#: The characters that stand for single bytes in byte-level vocabularies: printable ones for themselves.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(_OTHERS)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str):
    """Send a tokenizer file (a few MB, whatever the data) to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The worker's encoder, built once for all its tasks."""
    return TextEncoder(definition)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens in a text are plain text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        # The vocabulary alone, for words that need no cutting.
        self._model = self._tokenizer.model
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        parts = json.loads(definition)
        self._by_word = _cuts_at_spaces(parts)
        self._lower = parts["normalizer"] is not None

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _word_ids(self, words: list[str]) -> list[bytes | None]:
        """Ids of each word as it stands in a text; None if that depends on white space around it."""
        space = "" if self._lower else BYTE_CHARACTERS[ord(" ")]
        before = {"": b"", START: b"", "\n": self._encode(["\n"])[0]}
        stems, marks, out, rest = {}, {"": b""}, [], []
        for i, word in enumerate(words):
            plain = PLAIN.fullmatch(word)
            if not plain:
                out.append(None)
                if not _meets_space(word):
                    rest.append(i)
                continue
            first, stem, mark = plain.groups()
            stem = _spelled(stem.lower() if self._lower else stem)
            if not first:
                stem = space + stem
            if stem not in stems:
                stems[stem] = b"".join([self._bytes[t.id] for t in self._model.tokenize(stem)])
            if mark not in marks:
                marks[mark] = self._encode([mark])[0]
            out.append(before[first] + stems[stem] + marks[mark])
        for low in range(0, len(rest), 1000):
            part = rest[low : low + 1000]
            whole = [w[1:] if w[:1] == START else w if w[:1] == "\n" else " " + w for w in map(words.__getitem__, part)]
            for i, ids in zip(part, self._encode(whole), strict=True):
                out[i] = ids
        return out

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        binary = pa.large_binary()
        marked = pc.binary_join_element_wise(pa.scalar(START_BYTE, binary), texts.cast(binary), pa.scalar(b"", binary))
        split = pc.split_pattern(pc.replace_substring(marked, b"\n", b" \n"), b" ")
        firsts, words = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        distinct = [w.decode("utf-8", "surrogateescape") for w in words.dictionary.to_pylist()]
        ids = pa.array(self._word_ids(distinct), binary).take(words.indices)
        unknown = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        whole = set((np.searchsorted(firsts, unknown, "right") - 1).tolist())
        ends = np.frombuffer(ids.buffers()[1], np.int64)[firsts].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for i in range(len(texts)):
            yield self._encode([texts[i].as_py()])[0] if i in whole else bytes(data[ends[i] : ends[i + 1]])

    def encode(self, texts: Iterable[str | None] | pa.Array) -> Iterator[bytes]:
        """Ids of each text; none for null and empty texts."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        low = 0
        while low < len(texts):
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + TOGETHER, "right")))
            part = texts[low:high]
            yield from self._encode_together(part) if self._by_word else self._encode(part.to_pylist())
            low = high
        # The worker may do other work next; the words' columns take several times their texts.
        pa.default_memory_pool().release_unused()


def _spelled(word: str) -> str:
    """A word as its bytes' characters in the vocabulary."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def _meets_space(word: str) -> bool:
    """Whether white space at an end of the word may belong to a longer run of it."""
    core = word[1:] if word[:1] in (START, "\n") else word
    return core != core.strip() or (not core and word != START)


def _cuts_at_spaces(definition: dict) -> bool:
    first = definition.get("pre_tokenizer") or {}
    first = first.get("pretokenizers", [first])[0]
    return (first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"]) or (
        first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
    )
