"""Token counts of texts and of all their prefixes, by dynamic programming over byte-level BPE.

The last token of a prefix is the only one that may follow the last token of what stands before it. So
the tokens of every prefix follow from those of shorter ones, and one pass over a text counts them all.
With these counts stored, it takes no more encoding to say how many tokens a text has, where to cut it
for a budget, or how many tokens any beginning of it takes.

No token crosses from other text into white space, so texts fall into stretches of white space and what
follows it. Each distinct stretch is worked out once and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.llm.batches import bounded_batches, documents

#: A worker remembers stretches of about so many characters together.
CACHE_CHARACTERS = 4 << 20
#: A character below which all versions of Unicode agree on what is a letter or a number.
AGREED = 0x530

_WHITE = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANKS = re.compile(f"[{_WHITE}]*")
_STRETCHES = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}


def _units(letter: str, number: str) -> regex.Pattern:
    """White space and the piece after it, which the vocabulary's merges stay within."""
    own, ending = f"[{letter}]+|[{number}]+|[^\\s{letter}{number}]+", "'(?:[stmd]|re|ve|ll)"
    return regex.compile(rf"(?:\s*[^\S ])?{ending}|\s*(?:{own})|\s+", regex.V1)


def character_classes() -> tuple[str, str]:
    """The letters and the numbers as the tokenizer library knows them, as ranges for a pattern."""
    from tokenizers import Regex, pre_tokenizers

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = []
    for name in ("L", "N"):
        rest = pre_tokenizers.Split(Regex(rf"\p{{{name}}}+"), "removed").pre_tokenize_str(every)
        edges = [0, *(edge for _, own in rest for edge in own), len(every)]
        classes.append("".join(rf"\U{ord(every[a]):08x}-\U{ord(every[b - 1]):08x}" for a, b in zip(edges[::2], edges[1::2], strict=True) if a < b))
    return classes[0], classes[1]


class PrefixCounts(dict):
    """For each stretch, how the count of tokens changes with each character of it, as 16-bit integers."""

    def __init__(self, definition: str, classes: tuple[str, str]):
        from tokenizers import Tokenizer

        super().__init__()
        self.held = 0
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        settings = json.loads(definition)
        kind = settings["pre_tokenizer"]
        if settings["normalizer"] or kind["type"] != "ByteLevel" or kind["add_prefix_space"] or not kind["use_regex"]:
            raise ValueError("only byte-level vocabularies without normalisation are supported")
        specials = [token["content"] for token in settings["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.common, self.exact = _units(r"\p{L}", r"\p{N}"), _units(*classes)
        self.unusual = regex.compile(rf"[\U{AGREED:08x}-\U0010ffff]")
        hidden = [*range(33), *range(127, 161), 173]
        self.visible = [chr(byte) for byte in range(256)]
        for k, byte in enumerate(hidden):
            self.visible[byte] = chr(256 + k)
        byte_of = {shown: byte for byte, shown in enumerate(self.visible)}
        self.tokens = {bytes(map(byte_of.__getitem__, token)) for token in tokenizer.get_vocab(with_added_tokens=False) if byte_of.keys() >= set(token)}
        #: All ends of tokens, so that the search for a last token can stop early.
        self.ends = {token[k:] for token in self.tokens for k in range(len(token))}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.piece, self.last, self.counts = b"", [b""], [0]

    def _follows(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merging two tokens together (the first may be empty) leaves them as they are."""
        if len(self.pairs) > 1 << 20:
            self.pairs.clear()
        before, token = ("".join(map(self.visible.__getitem__, x)) for x in pair)
        self.pairs[pair] = [x.value for x in self.model.tokenize(before + token)] == ([before, token] if before else [token])
        return self.pairs[pair]

    def _prefixes(self, piece: bytes) -> list[int]:
        """Tokens of each prefix of a piece, from the empty one on; what it shares with the piece before is kept."""
        same = len(os.path.commonprefix([self.piece, piece]))
        last, counts, tokens, ends, pairs = self.last, self.counts, self.tokens, self.ends, self.pairs
        del last[same + 1 :], counts[same + 1 :]
        self.piece = piece
        for end in range(same + 1, len(piece) + 1):
            start = end - 1
            token = piece[start:end]
            while True:
                if token in tokens:
                    pair = last[start], token
                    if pairs[pair] if pair in pairs else self._follows(pair):
                        break
                start -= 1
                token = piece[start:end]
                if start < 0 or token not in ends:
                    raise ValueError("the vocabulary has no token for some byte")
            last.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _characters(self, piece: str) -> list[int]:
        """Tokens of each prefix that ends with a whole character."""
        data = piece.encode()
        counts = self._prefixes(data)
        return counts[:] if len(data) == len(piece) else [n for n, byte in zip(counts, data + b" ", strict=True) if byte & 0xC0 != 0x80]

    def _changes(self, unit: str) -> bytes:
        """Changes of the count with each character of white space and one piece.

        White space at the end of a prefix is one piece. Before other text its last character is apart:
        a space belongs to what follows, and any other is a piece of its own.
        """
        blanks = _BLANKS.match(unit).end()
        if blanks == 0 or blanks == 1 < len(unit) and unit[0] == " ":
            counts = self._characters(unit)
            if unit in _LONG_CONTRACTIONS:
                counts[2] = counts[1] + self._characters(unit[1])[-1]  # not yet a contraction
        else:
            counts = self._characters(unit[:blanks])
            if text := unit[blanks:]:
                if unit[blanks - 1] == " ":
                    before, own = counts[blanks - 1], self._characters(" " + text)[2:]
                else:
                    before = counts[blanks - 1] + self._characters(unit[blanks - 1])[-1]
                    own = self._characters(text)[1:]
                    if text in _LONG_CONTRACTIONS:
                        own[1] = own[0] + self._characters(text[1])[-1]
                counts += [before + n for n in own]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _learn(self, stretches: set[str]) -> None:
        """Work out new stretches, in order, so that words that begin alike follow each other."""
        split = [(self.exact if self.unusual.search(x) else self.common).findall(x) for x in stretches]
        units = {unit: self._changes(unit) for unit in sorted(set().union(*split))}
        self.held += sum(map(len, stretches))
        self.update((x, b"".join(map(units.__getitem__, own))) for x, own in zip(stretches, split, strict=True))

    def count(self, texts: list[str]) -> list[bytes]:
        """Changes of the count of tokens with each character, for each text."""
        if self.held > CACHE_CHARACTERS:
            self.clear()
            self.held = 0
        # A special token is ordinary text until its last character, which makes it a single token.
        specials = [[x.span() for x in self.specials.finditer(text)] for text in texts]
        split = []
        for text, spans in zip(texts, specials, strict=True):
            edges = [0, *(end for _, end in spans), len(text)]
            split.append([_STRETCHES.findall(text[a:b]) for a, b in zip(edges, edges[1:], strict=False)])
        self._learn(set().union(*(own for parts in split for own in parts)).difference(self))
        found = []
        for parts, spans in zip(split, specials, strict=True):
            changes = [b"".join(map(self.__getitem__, own)) for own in parts]
            for k, (start, end) in enumerate(spans):
                inside = np.frombuffer(changes[k], np.int16)[start - end : -1]
                changes[k] = changes[k][:-2] + np.int16(1 - inside.sum()).tobytes()
            found.append(b"".join(changes))
        return found


_loaded: dict[int, PrefixCounts] = {}


def counted(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", prefixes: bool = True) -> DataFrame:
    """``key, n_bytes, n_tokens`` of each text, and ``prefix_tokens`` for ``tokens_until`` and ``characters_within``.

    ``tokenizer`` is the definition of a byte-level vocabulary (``.json``). A null text counts as empty.
    Names of special tokens inside a text are those tokens, as is the library's default.
    """
    bounded_batches(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast((file.read(), character_classes()))
    names = [key, "n_bytes", "n_tokens"] + ["prefix_tokens"] * prefixes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = hash(definition.value)
        if own not in _loaded:
            _loaded[own] = PrefixCounts(*definition.value)
        counts = _loaded[own]
        for batch in batches:
            changes = counts.count(batch[1].fill_null("").to_pylist())
            tokens = [int(np.frombuffer(x, np.int16).sum()) for x in changes]
            columns = [batch[0], pc.binary_length(batch[1].fill_null("")).cast(pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(changes, pa.binary())] * prefixes, names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long" + ", prefix_tokens binary" * prefixes)


def tokens_until(prefix_tokens: Column, characters: Column) -> Column:
    """Tokens of the first ``characters`` characters of a text (of all, if it has fewer)."""

    @F.arrow_udf("long")
    def tokens(changes: pa.Array, characters: pa.Array) -> pa.Array:
        return pa.array([int(np.frombuffer(x.as_py(), np.int16)[: n.as_py()].sum()) if x.is_valid and n.is_valid else None for x, n in zip(changes, characters, strict=True)], pa.int64())

    return tokens(prefix_tokens, characters)


def characters_within(prefix_tokens: Column, budget: Column) -> Column:
    """Characters of the longest beginning of a text that takes at most ``budget`` tokens."""

    @F.arrow_udf("long")
    def characters(changes: pa.Array, budget: pa.Array) -> pa.Array:
        found = []
        for own, most in zip(changes, budget, strict=True):
            fits = np.flatnonzero(np.cumsum(np.frombuffer(own.as_py(), np.int16), dtype=np.int64) <= most.as_py()) if own.is_valid and most.is_valid else None
            found.append(None if fits is None else int(fits[-1]) + 1 if len(fits) else 0)
        return pa.array(found, pa.int64())

    return characters(prefix_tokens, budget)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizers`` is the folder of vocabulary files, by default that named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = counted(documents(spark, folder), path, prefixes=False)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
