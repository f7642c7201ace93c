"""Token ids of documents, cut into pieces that fit a sequence, with a word-level cache."""

from __future__ import annotations

import os
from collections.abc import Iterator
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailboard.llm.batches import bounded_batches, runs, steps, utf8

#: Id that ends every document.
END = 1
#: A worker remembers distinct words of about so many bytes together.
CACHE_BYTES = 6 << 20
#: Text that is looked up at a time; the more, the fewer words are met again.
STEP_BYTES = 2 << 20
#: What the vocabulary adds to a token at the end of a word.
WORD_END = "</w>"

#: Marks that may end a word; a run of them is merged apart from the letters before it.
MARKS = b".,;:!?#$%&*"

#: Byte-level vocabularies write each byte as a visible character: itself, or one from 256 on in order.
#: The space is left as it is, to part words.
_HIDDEN = [*range(33), *range(127, 161), 173]
_VISIBLE = np.arange(256, dtype="<u4")
_VISIBLE[_HIDDEN] = np.arange(256, 256 + len(_HIDDEN))
_VISIBLE[32] = 32

# Kinds of bytes in a word. Accented are the second bytes of the lower-case letters from U+00DF to U+00FF.
LETTER, MARK, SPACE, OTHER = range(4)
_KINDS = np.full(256, OTHER, np.uint8)
_KINDS[[*b"abcdefghijklmnopqrstuvwxyz"]] = LETTER
_KINDS[32] = SPACE
_KINDS[[*MARKS]] = MARK
_ACCENTED = np.isin(np.arange(256), [byte for byte in range(0x9F, 0xC0) if byte != 0xB7])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class WordIds(dict):
    """Ids (little-endian 32-bit) of strings without spaces; the tokenizer never joins characters across a space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__({b"": b""})
        self.held = 0
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[own for token, own in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _learn_plain(self, words: list[bytes]) -> list[bytes]:
        """Learn the words of lower-case Latin letters with marks at the end at most; returns the others.

        Such words pass all normalisation unchanged, and marks are merged apart from letters, so all of
        them go to the vocabulary's merges together with a space wherever one of the two kinds ends.
        """
        data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
        kind, last = _KINDS[data], np.flatnonzero(data == 32)
        pair = (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
        kind[:-1][pair] = kind[1:][pair] = LETTER
        odd = kind == OTHER
        odd[1:] |= (kind[1:] == LETTER) & (kind[:-1] == MARK)
        plain = np.ones(len(words), bool)
        plain[np.searchsorted(last, np.flatnonzero(odd))] = False
        keep = np.repeat(plain, np.diff(last, prepend=-1))
        data, kind = data[keep], kind[keep]
        marks = np.flatnonzero((kind[1:] == MARK) & (kind[:-1] == LETTER)) + 1
        own = np.flatnonzero(plain)
        parts = np.ones(len(own), np.int64)
        parts[np.searchsorted(np.flatnonzero(data == 32), marks)] = 2
        bounds, content = self._bounds(np.insert(data, marks, 32)[:-1])
        ends = bounds[np.cumsum(parts)].tolist()
        self.update((words[k], content[a:b]) for k, a, b in zip(own.tolist(), [0, *ends], ends, strict=False))
        return [words[k] for k in np.flatnonzero(~plain).tolist()]

    def _bounds(self, data: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Ids of words parted by single spaces, and the bytes among them where each word's begin and end."""
        if not len(data):
            return np.zeros(1, np.int64), b""
        text = _VISIBLE[data].tobytes().decode("utf-32-le")
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        return np.append(0, 4 * np.flatnonzero(self.ends_word[ids]) + 4), ids.tobytes()

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that pass all normalisation unchanged; the last token of each is one that ends words."""
        bounds, content = self._bounds(np.frombuffer(b" ".join(words), np.uint8))
        bounds = bounds.tolist()
        return [content[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def learn(self, words: list[bytes]) -> None:
        """Encode new words.

        Lower-case words of letters, with marks at the end at most, pass all normalisation unchanged
        and go to the vocabulary's merges directly. The rest is encoded as one text with a space
        between the words, and told apart by position.
        """
        words = self._learn_plain(words)
        if not words:
            return
        plain, rest = [], []
        stems = [word.rstrip(MARKS) for word in words]
        for word, stem, text in zip(words, stems, b" ".join(stems).decode().split(" "), strict=True):
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                plain.append((word, stem, word[len(stem) :]))
            else:
                rest.append(word)
        ends = list({end for _, _, end in plain}.difference(self))
        self.update(zip(ends, self._merged(ends), strict=True))
        merged = self._merged([stem for _, stem, _ in plain])
        self.update((word, ids + self[end]) for (word, _, end), ids in zip(plain, merged, strict=True))
        texts = [word.decode() for word in rest]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        first = np.cumsum([0] + [len(text) + 1 for text in texts])
        bounds = (4 * np.searchsorted([start for start, _ in found.offsets], first)).tolist()
        content = np.array(found.ids, "<u4").tobytes()
        self.update((word, content[a:b]) for word, a, b in zip(rest, bounds, bounds[1:], strict=False))

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin.

        The tokenizer ignores case, so A-Z are looked up in lower case. Each distinct word is looked up once.
        """
        if self.held > CACHE_BYTES:
            self.clear()
            self[b""], self.held = b"", 0
        at, words = runs(_LOWER[data], starts, (data != 32) & (data != 10))
        words = words.dictionary_encode()
        distinct, word = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        if new := [x for x in distinct if x not in self]:
            self.held += sum(map(len, new))
            self.learn(new)
        own = list(map(self.__getitem__, distinct))
        size = np.fromiter(map(len, own), np.int64, len(own)) // 4
        first, tokens = (np.cumsum(size) - size)[word], size[word]
        before = np.append(0, np.cumsum(tokens))
        ids = np.frombuffer(b"".join(own), "<u4")[np.repeat(first - before[:-1], tokens) + np.arange(before[-1])]
        return ids, before[np.searchsorted(at, starts)]


_loaded: dict[int, WordIds] = {}


def pieces(docs: DataFrame, path: str, capacity: int, ids: bool = False, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The token ids of each text and an end token, in pieces of at most ``capacity`` tokens.

    Only longer documents are cut; a null text has the end token alone. Returns ``key, piece, start``
    (tokens of the document before the piece), ``length``, ``ids_crc32`` and, if asked for, ``ids``
    (little-endian 16-bit if the vocabulary allows, else 32-bit).
    """
    bounded_batches(docs.sparkSession)
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = np.array([END], "<u4").tobytes(), 4 * capacity
    names = ["piece", "start", "length", "ids_crc32"] + ["ids"] * ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = hash(definition.value)
        if own not in _loaded:
            _loaded[own] = WordIds(definition.value)
        words = _loaded[own]
        short = words.tokenizer.get_vocab_size() <= 1 << 16
        for batch in batches:
            data, starts = utf8(batch[1])
            for first, last in steps(starts, STEP_BYTES):
                part = batch.slice(first, last - first)
                rows: list[tuple] = []
                found, edges = words.encode(data[starts[first] : starts[last]], starts[first : last + 1] - starts[first])
                for at, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    content = found[a:b].tobytes() + end
                    for piece, start in enumerate(range(0, len(content), width)):
                        own_ids = content[start : start + width]
                        row = (at, piece, start // 4, len(own_ids) // 4, crc32(own_ids))
                        rows.append((*row, np.frombuffer(own_ids, "<u4").astype("<u2").tobytes() if short else own_ids) if ids else row)
                at, *columns = zip(*rows, strict=True)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=False)]
                yield pa.RecordBatch.from_arrays([part[0].take(pa.array(at)), *arrays], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids
    return docs.select(key, text).mapInArrow(cut, schema)
