"""Exact removal of long byte strings that occur more than once in a corpus.

A byte goes when any string of ``length`` bytes that covers it also starts somewhere
else, in the same document or another. Matches never cross documents.

One index of a large corpus fits no machine, so the text is first brought together by
content. Each string of ``length`` bytes is represented by an anchor, the place in it where
a hash of ``GRAM`` bytes is smallest. Equal strings have equal anchors, and neighbouring
strings mostly share one; together these form a run.

1. Runs whose anchor occurs once hold no repeat and are dropped. An anchor whose runs are
   all equal needs no search: all their strings are repeats.
2. Of the other anchors, each different run is read once. The runs of an anchor go to
   one task, which builds a run-length index over them and marks the strings whose
   matching statistics reach ``length``.
3. An anchor with more than ``GROUP`` different runs, as at the edge of a passage that very
   many texts share, is not gathered: its strings are compared by 64-bit hashes instead.

Runs are many, so they are found twice rather than saved, and only those with a repeated
anchor are kept. Whole texts are shuffled once: the runs are read from the same shuffle
files as the texts that the repeats are cut from.

Null texts are empty, and texts shorter than ``length`` keep everything. Repeated rows are
repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.run_index import repeated_until
from feedpulse.llm.shingles import mix, text_buffers
from feedpulse.session import checkpoint_root

#: Bytes hashed to choose anchors.
GRAM = 64

#: Bytes of text in work at a time.
PIECE = 1 << 18

#: Bytes of runs in one index, except that the runs of an anchor stay together.
INDEX = 1 << 20

#: Different runs of one anchor that are indexed together at most.
GROUP = 4000

_BASE = 0xD1342543DE82EF95
_BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(0xABCDEF))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Piece:
    """Hashes of the strings in a stretch of bytes: any substring's hash in constant time."""

    _up, _down = _powers(_BASE, PIECE + 4096), _powers(pow(_BASE, -1, 1 << 64), PIECE + 4096)

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * self._up[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[: len(self._sums)][starts]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from prefix and suffix minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def _stretches(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of at most PIECE bytes: whole texts, or parts of a long one that overlap by ``length - 1``."""
    k = 0
    while k < len(offsets) - 1:
        to = max(k + 1, int(np.searchsorted(offsets, offsets[k] + PIECE, side="right")) - 1)
        at, end = int(offsets[k]), int(offsets[to])
        while end - at > PIECE:
            yield at, at + PIECE
            at += PIECE - length + 1
        yield at, end
        k = to


def runs(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each stretch of text: (anchor, context, row, first, last) of its runs.

    ``first`` and ``last`` are where a run's first and last string start in the text of
    that ``row``. ``context`` is the hash of all bytes of the run.
    """
    data, offsets = text_buffers(column)
    for a, b in _stretches(offsets, length):
        if b - a < length:
            continue
        piece, n = Piece(data[a:b]), b - a
        grams = mix(piece.hashes(slice(0, n - GRAM + 1), slice(GRAM, n + 1)))
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)  # the first of equals
        place = (_sliding_least(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.arange(len(place))
        k, to = np.searchsorted(offsets, [a, b], side="right")
        row = np.repeat(np.arange(k - 1, to), np.diff(np.concatenate([[a], offsets[k:to], [b]])))[: len(place)]
        inside = starts + a + length <= offsets[row + 1]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new & inside)
        if not len(first):
            continue
        stop = np.flatnonzero(np.append(new[1:], True) | ~np.append(inside[1:], False))
        last = stop[np.searchsorted(stop, first)]
        context = mix(piece.hashes(first, last + length) + (place[first] - first).astype(np.uint64)) + (last - first).astype(np.uint64)
        shift = a - offsets[row[first]]
        yield grams[place[first]], context, row[first], (first + shift).astype(np.int32), (last + shift).astype(np.int32)


def _all_runs(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, run, key, first, last) of every run in the texts of ``docs`` (key, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for anchor, context, row, first, last in runs(batch.column(1), length):
                columns = anchor.view(np.int64), context.view(np.int64), keys[row], first, last
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "run", "key", "first", "last"])

    return docs.mapInArrow(find, "anchor long, run long, key long, first int, last int")


def _fetch(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of the runs at ``places``, each from one of the texts with its key, with the runs of an anchor together.

    The merge join delivers equal texts one after another, and only the first is read.
    All columns of ``docs`` are kept up to there, so that Spark can reuse its shuffle. The
    runs of large anchors are spread.
    """
    wanted = places.groupBy("key").agg(F.collect_list(F.struct("anchor", "run", "first", "last", "large")).alias("runs"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            for key, text, found in zip(*(batch.column(c) for c in ("key", "text", "runs")), strict=True):
                if key == previous:
                    continue
                previous, data, found = key, memoryview(text.as_buffer()), found.values
                spans = zip(found.field("first").to_pylist(), found.field("last").to_pylist(), strict=True)
                data = pa.array([data[a : b + length].tobytes() for a, b in spans], pa.binary())
                yield pa.RecordBatch.from_arrays([found.field("anchor"), found.field("run"), found.field("large"), data], names=["anchor", "run", "large", "data"])

    data = docs.join(wanted.hint("merge"), "key").mapInArrow(read, "anchor long, run long, large boolean, data binary")
    return data.repartition("anchor", F.when(F.col("large"), F.col("run")))


def _search(rows: pa.Table, length: int) -> pa.RecordBatch:
    """(anchor, run, from, to): the strings of these runs that stand in two of them, by a run-length index over all."""
    _, once = np.unique(rows["run"].to_numpy(), return_index=True)
    rows = rows.take(once)
    data = rows["data"].to_pylist()
    text = np.frombuffer(b"\xff".join([*data, b""]), dtype=np.uint8)  # no UTF-8 text holds this byte
    ends = np.cumsum([len(d) + 1 for d in data]) - 1
    starts = np.append(0, ends[:-1] + 1)
    until = np.minimum(repeated_until(text), np.repeat(ends, ends - starts + 1))  # strings end with their run
    hit = np.append(until >= np.arange(len(text)) + length, False)
    edge = np.flatnonzero(np.diff(np.append(False, hit).astype(np.int8)))
    first, last = edge[::2], edge[1::2] - 1
    run = np.searchsorted(starts, first, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [rows["anchor"].combine_chunks().take(pa.array(run)), rows["run"].combine_chunks().take(pa.array(run)),
         pa.array((first - starts[run]).astype(np.int32)), pa.array((last - starts[run]).astype(np.int32))],
        names=["anchor", "run", "from", "to"])


def _indexed(data: DataFrame, length: int) -> DataFrame:
    """Repeated strings of the runs of anchors that are not large, with one index for about every ``INDEX`` bytes."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            batch = batch.filter(pc.invert(batch.column("large")))
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.nbytes
            if size >= INDEX:
                rows = pa.Table.from_batches(waiting)
                anchors = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may have more runs to come
                if whole:
                    yield _search(rows.slice(0, whole), length)
                waiting = rows.slice(whole).to_batches()
                size = sum(b.nbytes for b in waiting)
        if waiting:
            yield _search(pa.Table.from_batches(waiting), length)

    return data.sortWithinPartitions("anchor").mapInArrow(search, "anchor long, run long, from int, to int")


def _compared(data: DataFrame, length: int) -> DataFrame:
    """Repeated strings of the runs of large anchors, by a hash of every string."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("large"))
            for anchor, run, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "run", "data")), strict=True):
                n = len(text) - length + 1
                hashes = mix(Piece(np.frombuffer(text, dtype=np.uint8)).hashes(slice(0, n), slice(length, len(text) + 1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, anchor)), pa.array(np.full(n, run)), pa.array(np.arange(n, dtype=np.int32)), pa.array(hashes.view(np.int64))],
                    names=["anchor", "run", "from", "string"])

    each = data.mapInArrow(strings, "anchor long, run long, from int, string long")
    again = each.groupBy("string").agg(F.min("run").alias("a"), F.max("run").alias("b")).where("a < b").select("string")
    return each.join(again, "string").select("anchor", "run", "from", F.col("from").alias("to"))


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """(key, first, last): where strings that occur again start in the texts of ``docs``, which has a key and a text."""
    found = _all_runs(docs.select("key", "text"), length)
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = found.join(again, "anchor").checkpoint()
    kinds = shared.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("at"))
    sizes = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor", (F.col("kinds") > GROUP).alias("large"))
    data = _fetch(docs, kinds.join(sizes, "anchor").select("anchor", "run", "large", "at.*"), length)
    marks = (kinds.where("n > 1").selectExpr("anchor", "run", "0 as from", "at.last - at.first as to")
             .unionByName(_indexed(data, length))
             .unionByName(_compared(data, length)))
    return shared.join(marks, ["anchor", "run"]).selectExpr("key", "first + from as first", "first + to as last")


def cut(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[bytes, int]:
    """The text without the strings that start at first to last, and the number of stretches removed."""
    edge = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last + length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id") -> DataFrame:
    """Per document: ``id_col``, n_bytes, n_removed, n_spans (removed stretches) and kept, the remaining bytes."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    found = repeated_strings(docs, length)
    places = found.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("at")).select("key", "at.first", "at.last")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                size, gone, spans, kept = [], [], [], []
                for text, first, last in zip(*part.columns[1:], strict=True):
                    text = text.as_py().encode()
                    rest, n = cut(text, first.values.to_numpy(), last.values.to_numpy(), length) if first.is_valid else (text, 0)
                    size.append(len(text)), gone.append(len(text) - len(rest)), spans.append(n), kept.append(rest)
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, pa.int64()) for x in (size, gone, spans)), pa.array(kept, pa.binary())],
                                                 names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["id"].dataType.simpleString()
    out = docs.join(places, "key", "left").select("id", "text", "first", "last").mapInArrow(
        run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)
