"""Byte-level BPE: encoding texts into token ids and decoding them, exactly as the rank file defines.

Texts are cut into pieces first. Instead of a regular expression, every character becomes one of a
few classes, and a small automaton over those classes says where a piece starts. Its transition
functions compose associatively, so blocks of text are scanned side by side for every state they
could begin in, and joined afterwards. Each distinct piece is merged once and then looked up; new
pieces go through the pair merging of the tokenizer library together.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from trailboard.llm.batches import bounded_batches, documents, steps, utf8

# Classes of characters. The last white space before other text is apart from the rest of its run,
# and an apostrophe that begins an English contraction counts by the letters that belong to it.
LETTER, NUMBER, OTHER, SPACES, LAST_SPACE, LAST_BLANK, SHORT, LONG = range(8)
# What the automaton is in the middle of: nothing, runs of a class, a single space that the next run
# includes, white space, and a contraction with one or two letters to come.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_SPACES, ONE_LEFT, TWO_LEFT = range(8)
WHITE_SPACE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: A worker remembers distinct pieces of about so many bytes together.
CACHE_BYTES = 3 << 19


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this character."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FREE, False
    if symbol in (LETTER, NUMBER, OTHER):
        run = (IN_LETTERS, IN_NUMBERS, IN_OTHER)[symbol]
        return run, state not in (run, AFTER_SPACE)
    if symbol == SPACES:
        return IN_SPACES, state != IN_SPACES
    if symbol in (LAST_SPACE, LAST_BLANK):
        return (AFTER_SPACE if symbol == LAST_SPACE else FREE), True
    if state in (IN_OTHER, AFTER_SPACE):
        return IN_OTHER, False
    return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True


@lru_cache
def _tables() -> tuple[np.ndarray, bytes, bytes]:
    """Classes by code point; next state and piece start by 8 * symbol + state (symbols from 8 on begin a text)."""
    kind = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        major = unicodedata.category(chr(point))[0]
        if major in "LN":
            kind[point] = LETTER if major == "L" else NUMBER
    kind[list(WHITE_SPACE)] = SPACES
    moves = [_step(FREE if symbol >= 8 else state, symbol % 8) for symbol in range(16) for state in range(8)]
    return kind, bytes(m[0] for m in moves).ljust(256, b"\0"), bytes(m[1] for m in moves).ljust(256, b"\0")


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The automaton's symbol for each character; ``first`` are the positions where texts begin."""
    symbol = _tables()[0][points]
    end = np.zeros(len(points) + 2, bool)
    end[first], end[len(points) :] = True, True
    ahead = np.append(symbol, [SPACES, SPACES])
    blank = symbol == SPACES
    last = blank & (ahead[1:-1] != SPACES) & ~end[1:-1]
    symbol[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    quote = np.flatnonzero((points == 39) & ~end[1:-1])
    one = points[quote + 1]
    symbol[quote[np.isin(one, [ord(x) for x in "stmd"])]] = SHORT
    quote = quote[~end[quote + 2]]
    one, two = points[quote + 1], points[quote + 2]
    symbol[quote[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))]] = LONG
    symbol[first] += 8
    return symbol


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions at which pieces start, among the characters of texts that begin at ``first``."""
    _, moves, opens = _tables()
    size = len(points)
    width = max(1, int(size**0.5))
    blocks = -(-size // width)
    symbol = np.zeros(blocks * width, np.uint8)
    symbol[:size] = _symbols(points, first) * 8
    columns = np.ascontiguousarray(symbol.reshape(blocks, width).T)
    # The transition function of each block: the state at its end for every state at its start.
    state = np.repeat(np.arange(8, dtype=np.uint8)[:, None], blocks, 1)
    for column in columns:
        state = np.frombuffer((column + state).tobytes().translate(moves), np.uint8).reshape(8, blocks)
    entry, now = np.zeros(blocks, np.uint8), FREE
    for block, ends in enumerate(state.T.tolist()):
        entry[block], now = now, ends[now]
    for k, column in enumerate(columns):
        columns[k] = column + entry
        entry = np.frombuffer(columns[k].tobytes().translate(moves), np.uint8)
    return np.flatnonzero(np.frombuffer(columns.T.tobytes().translate(opens), np.uint8)[:size])


class Vocabulary(dict):
    """Token ids (as little-endian 32-bit integers) of the pieces seen so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.held, self.ranks = 0, ranks
        size = max(ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.widths = np.array([len(x) for x in tokens], np.int64)
        self.offsets = np.cumsum(self.widths) - self.widths
        self.content = np.frombuffer(b"".join(tokens), np.uint8)

    def _merging(self, pattern: str) -> Encoding:
        return Encoding("pieces", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def parted(self) -> Encoding:
        """Merges pieces with zero bytes between them; they are cut already, so the pattern only keeps these apart."""
        return self._merging("[^\\x00]+|\\x00")

    @cached_property
    def whole(self) -> Encoding:
        """Merges one piece of any content."""
        return self._merging("(?s:.+)")

    def learn(self, pieces: set[bytes]) -> None:
        """Merge new pieces: in one call with a zero byte after each, those that hold one themselves alone."""
        self.held += sum(map(len, pieces))
        plain = [piece for piece in pieces if b"\0" not in piece]
        ids = np.array(self.parted.encode_ordinary(b"".join(piece + b"\0" for piece in plain).decode()), "<i4")
        ends = (4 * np.flatnonzero(ids == self.ranks[b"\0"])).tolist()
        content = ids.tobytes()
        self.update((piece, content[a:b]) for piece, a, b in zip(plain, [0, *(end + 4 for end in ends)], ends, strict=False))
        for piece in pieces.difference(plain):
            self[piece] = np.array(self.whole.encode_ordinary(piece.decode()), "<i4").tobytes()

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids start."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.searchsorted(leads, np.unique(starts[:-1][np.diff(starts) > 0]))
        bounds = np.append(leads[piece_starts(points, first)], len(data))
        edges = bounds.tolist()
        pieces = [raw[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        if new := set(pieces).difference(self):
            self.learn(new)
        merged = list(map(self.__getitem__, pieces))
        before = np.concatenate([[0], np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged)) // 4)])
        return np.frombuffer(b"".join(merged), "<i4"), before[np.searchsorted(bounds, starts)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens one after another, and where each token starts."""
        widths = self.widths[ids]
        starts = np.concatenate([[0], np.cumsum(widths)])
        return self.content[np.repeat(self.offsets[ids] - starts[:-1], widths) + np.arange(starts[-1])], starts


class ByteBpe:
    """Column functions for one rank file (``.tiktoken``: a base64 token and its rank on each line)."""

    def __init__(self, spark: SparkSession, path: str):
        bounded_batches(spark)
        with open(path, "rb") as file:
            self._file = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text as an array; none for a null or empty one. Special tokens are ordinary text."""
        file = self._file

        @F.arrow_udf("array<int>")
        def ids(column: pa.Array) -> pa.Array:
            vocabulary, (data, starts) = _vocabulary(file), utf8(column)
            found, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for row, end in steps(starts):
                own, own_starts = vocabulary.encode(data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])
                found.append(own)
                ends.append(own_starts[1:] + ends[-1][-1])
            return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(found), pa.int32()))

        return ids.asNondeterministic()(text)  # else every expression on the ids would encode anew

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of token ids stands for; a null array gives none."""
        file = self._file

        @F.arrow_udf("binary")
        def content(column: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(file)
            return pa.array([vocabulary.decode(x.values.to_numpy())[0].tobytes() if x.is_valid else b"" for x in column], pa.binary())

        return content(ids)


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(file) -> Vocabulary:
    """The vocabulary of a broadcast rank file, built once in each worker."""
    key = hash(file.value)
    if key not in _loaded:
        _loaded[key] = Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.value.splitlines())})
    return _loaded[key]


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizers`` is the folder of vocabulary files, by default that named by ``TOKENIZER_DIR``.
    """
    bpe = ByteBpe(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = documents(spark, folder).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
