"""Benchmark items that leak into training documents, found by containment search.

A short item inside a long document has a tiny Jaccard similarity with it, so plain
MinHash misses it. Instead each item keeps the shingles that are smallest under
several hash functions, and a document that holds an item's text holds most of
them, whatever its own length. Items are partitioned by their number of shingles:
the smaller a partition's items, the larger the share of shingles in a signature,
up to all of them. Documents with any signature shingle of an item are candidates,
and the exact share of the item's shingles that they hold decides.

A document that contains ``threshold`` of an item's shingles misses all of k
independent minima with a chance of at most ``(1 - threshold) ** k``; k is at
least 24, or the whole item.

Words are runs of letters and digits, so quotation marks and brackets around an item
don't hide it. An item of three or four words, shorter than a shingle, is found wherever
its words stand one after another. One or two words say too little to tell a leak from
ordinary prose: such an item matches only a document made of exactly those words. Items
without words match nothing. Null texts are empty. Repeated items or documents each give
their own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.shingles import mix, text_shingles

#: (largest number of shingles, minima kept) of each size partition.
SIZE_PARTITIONS = ((24, 24), (256, 32), (1 << 62, 48))

#: Fewest words that are looked for inside documents.
FEWEST_WORDS = 3

#: Items held by a task at a time; a larger benchmark takes one pass over the documents for each block.
ITEMS_PER_BLOCK = 50_000


def signature(shingles: np.ndarray) -> np.ndarray:
    """The shingles of one item that are smallest under its size partition's hash functions."""
    minima = next(k for most, k in SIZE_PARTITIONS if len(shingles) <= most)
    if len(shingles) <= minima:
        return shingles
    seeds = mix(np.arange(1, minima + 1, dtype=np.uint64))
    return np.unique([shingles[np.argmin(mix(shingles ^ s))] for s in seeds])


def plain_words(column: pa.Array) -> pa.Array:
    """The texts' letters and digits, with single spaces for all that stands between them."""
    return pc.utf8_trim_whitespace(pc.replace_substring_regex(column.fill_null(""), r"[^\pL\pM\pN]+", " "))


class Signatures:
    """Items that are compared by shingles of one width: signatures to find candidates, shingle sets to verify them."""

    def __init__(self, items: np.ndarray, texts: pa.Array, width: int):
        self.items, self.width = items, width
        self.sets = list(text_shingles(texts, width))
        marks = [signature(s) for s in self.sets]
        keys, owner = np.concatenate(marks), np.repeat(np.arange(len(marks)), [len(m) for m in marks])
        self._owner = owner[np.argsort(keys, kind="stable")]
        self._keys, first = np.unique(np.sort(keys), return_index=True)
        self._bounds = np.append(first, len(keys))

    def matches(self, texts: pa.Array, threshold: float) -> Iterator[tuple[int, int, float]]:
        for row, have in enumerate(text_shingles(texts, self.width)):
            at = np.minimum(np.searchsorted(self._keys, have), len(self._keys) - 1)
            hits = at[self._keys[at] == have]
            if not len(hits):
                continue
            for item in np.unique(np.concatenate([self._owner[self._bounds[k] : self._bounds[k + 1]] for k in hits])):
                want = self.sets[item]
                at = np.minimum(np.searchsorted(have, want), len(have) - 1)
                share = float((have[at] == want).mean())
                if share >= threshold:
                    yield row, int(self.items[item]), share


class ItemIndex:
    """The items of one block, by the width of the shingles that they are compared by."""

    def __init__(self, texts: list[str | None], width: int):
        plain = plain_words(pa.array(texts, type=pa.string()))
        words = np.array([len(t.split()) for t in plain.to_pylist()], dtype=np.int64)
        widths = np.where((words >= FEWEST_WORDS) & (words < width), words, width)
        self._parts = [Signatures(own, plain.take(pa.array(own)), int(w)) for w in np.unique(widths[words > 0])
                       if len(own := np.flatnonzero((widths == w) & (words > 0)))]

    def matches(self, column: pa.Array, threshold: float) -> Iterator[tuple[int, int, float]]:
        """(row, item, containment) of each item that a text of the column contains."""
        texts = plain_words(column)
        for part in self._parts:
            yield from part.matches(texts, threshold)


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items, ITEMS_PER_BLOCK at a time."""
    n = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k) if n > 1 else items
        rows = block.collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Pairs of documents and the items they contain: doc_id, item_id, containment (0 to 1)."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    kinds = [f.dataType.simpleString() for f in (docs.schema["doc_id"], items.schema["item_id"])]
    out = None
    for ids, texts in _blocks(items):
        def run(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, width)
            item_ids = pa.array(ids, type=_arrow_type(kinds[1]))
            for batch in batches:
                found = list(index.matches(batch.column(1), threshold))
                if found:
                    rows, which, share = map(list, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), item_ids.take(pa.array(which)), pa.array(share)],
                        names=["doc_id", "item_id", "containment"])

        pairs = docs.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, containment double")
        out = pairs if out is None else out.unionByName(pairs)
    return out


def _arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def drop_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """The documents, with all their columns, that contain no item."""
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    at = docs.columns.index("text")
    for _, texts in _blocks(items):
        def run(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, width)
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _, _ in index.matches(batch.column(at), threshold)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
