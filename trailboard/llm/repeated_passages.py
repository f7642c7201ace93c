"""Removal of passages that occur more than once, by a depth-limited radix sort of all suffixes.

Two passages of ``depth`` bytes are equal exactly if their suffixes agree through that depth, so
suffixes are sorted no further than that, most significant digit first, and a group that a digit
leaves with one member is dropped. The digits are hashes of byte strings:

1. The first digit of a suffix is the least of the hashed strings inside its first ``depth`` bytes.
   It is the same string, at the same distance, in every equal passage, and neighbouring suffixes
   mostly share it, so a run of suffixes is one row. Strings that occur once end here.
2. Runs that share the digit and agree in all that their suffixes cover are repeated as a whole and
   are settled. Runs that differ are cut into short blocks, whose digit is what the suffixes of a
   block have in common; blocks are dropped or settled in the same way.
3. Where blocks share that digit too but differ as a whole, each single suffix is compared through
   the full depth.

Counts are taken before rows meet, so a passage that a third of all documents share is no burden on
one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailboard.llm.batches import bounded_batches, documents, steps, utf8
from trailboard.llm.rolling import between, mixed, prefixes, sliding_minimum, windows
from trailboard.operators.lineage import written

DEPTH = 200
#: Bytes of the strings that serve as first digits.
DIGIT = 64
#: Suffixes of a block, by their distance from the first digit.
BLOCK = 16
_ROW, _TEXT = "_row", "_text"
_LOW = np.uint64(0xFFFFFFFF)


def _runs(docs: DataFrame, depth: int) -> DataFrame:
    """Runs of suffixes with a common first digit.

    ``place`` holds the position of the first suffix and, in its two lowest bytes, how far from it the
    digit and the last suffix are.
    """
    digit_bytes = min(DIGIT, depth)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch[_TEXT])
            for row, end in steps(starts):
                own, edges = data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
                if len(own) < depth:
                    continue
                digits, sums = windows(own, digit_bytes), prefixes(own)
                order = (digits & ~_LOW) | np.arange(len(digits), dtype=np.uint64)
                least = (sliding_minimum(order, depth - digit_bytes + 1) & _LOW).astype(np.int64)
                text = np.repeat(np.arange(end - row), np.diff(edges))[: len(least)]
                suffix = np.flatnonzero(np.arange(len(least)) + depth <= edges[text + 1])
                if not len(suffix):
                    continue
                least, text = least[suffix], text[suffix]
                new = np.flatnonzero(np.append(True, (np.diff(least) != 0) | (np.diff(text) != 0)))
                first, last = suffix[new], suffix[np.append(new[1:], len(suffix)) - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[_ROW].take(pa.array(row + text[new])),
                        pa.array(((first - edges[text[new]]) << 16) + ((least[new] - first) << 8) + last - first),
                        pa.array(digits[least[new]].view(np.int64)),
                        pa.array(between(sums, first, last + depth).view(np.int64)),
                    ],
                    [_ROW, "place", "digit", "whole"],
                )

    return docs.select(_ROW, _TEXT).mapInArrow(find, f"{_ROW} long, place long, digit long, whole long")


def _blocks(texts: DataFrame, depth: int) -> DataFrame:
    """The runs at ``places`` cut into blocks, as rows like those of ``_runs``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, places in zip(batch[_ROW], batch[_TEXT], batch["places"], strict=True):
                sums, places = prefixes(np.frombuffer(text.as_buffer(), np.uint8)), places.values.to_numpy()
                first, far = places >> 16, (places >> 8) & 255
                digit, near = first + far, far - (places & 255)
                size = far // BLOCK - near // BLOCK + 1
                block = np.repeat(near // BLOCK - np.cumsum(size) + size, size) + np.arange(size.sum())
                digit, near, far = (np.repeat(x, size) for x in (digit, near, far))
                start = digit - np.minimum(far, block * BLOCK + BLOCK - 1)
                last = digit - np.maximum(near, block * BLOCK)
                common = digit - block * BLOCK  # to the end of the block's first possible suffix
                value = mixed(between(sums, common, common - BLOCK + 1 + depth) + block.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(start), row.as_py())),
                        pa.array((start << 16) + last - start),
                        pa.array(value.view(np.int64)),
                        pa.array(between(sums, start, last + depth).view(np.int64)),
                    ],
                    [_ROW, "place", "digit", "whole"],
                )

    return texts.mapInArrow(find, f"{_ROW} long, place long, digit long, whole long")


def _suffixes(texts: DataFrame, depth: int) -> DataFrame:
    """Position and hash through the full depth of every suffix at ``places``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, places in zip(batch[_ROW], batch[_TEXT], batch["places"], strict=True):
                own, places = np.frombuffer(text.as_buffer(), np.uint8), places.values.to_numpy()
                size = (places & 255) + 1
                at = np.repeat((places >> 16) - np.cumsum(size) + size, size) + np.arange(size.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row.as_py())), pa.array(at), pa.array(between(prefixes(own), at, at + depth).view(np.int64))],
                    [_ROW, "at", "suffix"],
                )

    return texts.mapInArrow(find, f"{_ROW} long, at long, suffix long")


def _split(parts: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the parts that are repeated as a whole, and ``places`` by row of those still to be compared.

    Of equal parts one stands for all in later comparisons.
    """
    repeated = parts.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1").select("digit")
    parts, _ = written(parts.join(repeated, "digit"))
    kinds = parts.groupBy("digit", "whole").agg(F.count("*").alias("n"), F.min(F.struct(_ROW, "place")).alias("one"))
    start = F.shiftright("place", 16)
    settled = parts.join(kinds.where("n > 1").select("digit", "whole"), ["digit", "whole"]).select(
        _ROW, start.alias("start"), (start + F.col("place").bitwiseAND(255) + depth).alias("end")
    )
    several = kinds.groupBy("digit").agg(F.count("*").alias("kinds")).where("kinds > 1").select("digit")
    left = kinds.join(several, "digit").select("one.*").groupBy(_ROW).agg(F.collect_list("place").alias("places"))  # of one text
    return settled, left


def _spans(keyed: DataFrame, depth: int) -> DataFrame:
    """For each row with a repeated passage, start and end of its repeated runs of suffixes."""
    whole_runs, runs = _split(_runs(keyed, depth), depth)
    texts, _ = written(keyed.select(_ROW, _TEXT).join(runs, _ROW))
    whole_blocks, blocks = _split(_blocks(texts, depth), depth)
    suffixes, _ = written(_suffixes(texts.drop("places").join(blocks, _ROW), depth))
    equal = suffixes.groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1").select("suffix")
    single = suffixes.join(equal, "suffix").select(_ROW, F.col("at").alias("start"), (F.col("at") + depth).alias("end"))
    spans = whole_runs.union(whole_blocks).union(single)
    return spans.groupBy(_ROW).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))  # of one text


def without_repeats(docs: DataFrame, depth: int = DEPTH, text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the bytes of the text outside repeated passages) and ``removed``.

    A byte is removed if a string of ``depth`` bytes that covers it also starts anywhere else, in the
    same text or another. ``removed`` lists start and length of each removed stretch, in bytes and
    in order. Null and empty texts keep nothing and lose nothing; of repeated rows each one counts.
    """
    bounded_batches(docs.sparkSession)
    columns = docs.columns
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.withColumn(_TEXT, content).withColumn(_ROW, F.xxhash64(*[F.col(c) for c in columns if not _is_nested(docs, c)]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for own, spans in zip(batch[_TEXT], batch["_spans"], strict=True):
                stretches = _joined(spans.values) if spans.is_valid else []
                content, at, rest = own.as_buffer(), 0, []
                for start, size in stretches:
                    rest.append(content[at:start])
                    at = start + size
                kept.append(b"".join([*rest, content[at:]]))
                removed.append([{"start": a, "length": b} for a, b in stretches])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(kept, pa.binary()), pa.array(removed, kind)], [*columns, "kept", "removed"])

    found = keyed.join(_spans(keyed, depth), _ROW, "left").select(*columns, _TEXT, "_spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return found.mapInArrow(cut, f"{schema}, kept binary, removed array<struct<start: long, length: long>>")


def _is_nested(docs: DataFrame, column: str) -> bool:
    return docs.schema[column].dataType.typeName() in ("map", "variant")


def _joined(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Start and length of the stretches that overlapping or touching spans form together."""
    start, end = spans.field("start").to_numpy(), spans.field("end").to_numpy()
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > end[:-1])
    ends = end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]
    return list(zip(start[new].tolist(), (ends - start[new]).tolist(), strict=True))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats, and a digest of what is left of it."""
    return without_repeats(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
