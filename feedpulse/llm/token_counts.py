"""Exact token counts of whole texts under a public tokenizer.

Texts are encoded in Arrow batches on the executors and only lengths come back.
Batches are cut by bytes, not rows, and a text longer than a batch is split at
white space when the tokenizer drops white space, so no token can span a cut.
For such tokenizers a text's count is the sum of its words' counts, and each
distinct word of a batch is encoded once.

Null and empty texts have no tokens. Repeated rows each get their count. Other
columns of the input are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.text_batches import distinct_words, slices, sums_by_text

#: Split pattern of the word-level vocabularies: contractions, letters, single digits, other signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Entries kept in a worker's cache of part lengths.
CACHE = 1_000_000


class WordLengths:
    """Token counts of single words for a tokenizer that splits by WORD_PATTERN and drops white space.

    Words of Latin letters, digits and signs are split here and their parts encoded
    by the tokenizer's own model, with a cache; any other word goes through the
    tokenizer whole, which also finds special strings such as ``<|endoftext|>``.
    """

    _plain = regex.compile(r"[\x21-\x7e\xa1-\xac\xae-ɏ]+")
    _parts = regex.compile(WORD_PATTERN)

    def __init__(self, tokenizer):
        from tokenizers import pre_tokenizers

        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, int] = {}

    def _part(self, part: str) -> int:
        spelled = part if part.isascii() else self._bytes.pre_tokenize_str(part)[0][0]
        n = self._known[part] = len(self._model.tokenize(spelled))
        return n

    def __call__(self, words: list[str]) -> np.ndarray:
        known, part, out = self._known, self._part, np.zeros(len(words), dtype=np.int64)
        if len(known) > CACHE:
            known.clear()
        for k, word in enumerate(words):
            low = word.lower()
            n = known.get(low) if "<|" not in low else None
            if n is None:
                if "<|" not in low and self._plain.fullmatch(low):
                    n = sum(known[p] if p in known else part(p) for p in self._parts.findall(low))
                else:
                    n = len(self._tokenizer.encode(word, add_special_tokens=False))
            out[k] = n
        return out


def _whole_texts(encode: Callable[[list[str]], list[int]]) -> Callable[[pa.Array], np.ndarray]:
    def count(column: pa.Array) -> np.ndarray:
        out, at = np.zeros(len(column), dtype=np.int64), 0
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (4 << 20), side="right")))
            out[at:to] = encode(column.slice(at, to - at).to_pylist())
            at = to
        return out

    return count


def _by_words(lengths: WordLengths) -> Callable[[pa.Array], np.ndarray]:
    def count(column: pa.Array) -> np.ndarray:
        out = np.zeros(len(column), dtype=np.int64)
        for rows, texts in slices(column):
            words, codes, bounds = distinct_words(texts)
            np.add.at(out, rows, sums_by_text(lengths(words.to_pylist()), codes, bounds))
        return out

    return count


def counter(path: str) -> Callable[[pa.Array], np.ndarray]:
    """A function from a string column without nulls to its token counts.

    ``path`` names a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model).
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return _whole_texts(lambda texts: [len(x) for x in model.encode(texts, num_threads=1)])
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import json

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as file:
        steps = (json.load(file).get("pre_tokenizer") or {}).get("pretokenizers", [])
    if any(s.get("behavior") == "Removed" and s.get("pattern") == {"Regex": WORD_PATTERN} for s in steps):
        return _by_words(WordLengths(tokenizer))
    return _whole_texts(lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_file)
        for batch in batches:
            text = batch.column(1).fill_null("")
            n = count(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(text).cast(pa.int64()), pa.array(n), pa.array(n > limit)],
                names=["id", "n_bytes", "n_tokens", "over_limit"])

    out = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
    return out.withColumnRenamed("id", id_col)
