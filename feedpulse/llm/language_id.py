"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum, over all ways to cut it into pieces, of the
product of the pieces' probabilities; a forward pass over the word's bytes computes
it without listing the cuts. A text's score for a language is the product over its
words, and the best language wins. Piece probabilities are learned by expectation
maximisation over the same sums, from word counts of labelled documents.

Every distinct word of an Arrow batch is scored once. Texts are judged whole. Null
texts and texts without a letter get the language ``und`` and score 0. Ties go to
the language that sorts first. Documents without a label take no part in learning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.text_batches import SLICE_BYTES, distinct_words, slices, sums_by_text

UNKNOWN = "und"

#: Bytes of a word scored in one pass; longer words are scored in parts.
WORD_BYTES = 40

#: Longest piece used, in bytes.
PIECE_BYTES = 8

#: Probability of a byte that no piece covers.
BYTE_FLOOR = 1e-6

#: Signs cut off both ends of words before scoring.
EDGES = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalpha()) + "«»„“”‘’–—…¿¡"

_LETTER = regex.compile(r"\p{L}")


@dataclass
class Model:
    """languages, sorted piece keys and each piece's probability per language."""

    languages: list[str]
    keys: np.ndarray
    probs: np.ndarray


def _matrix(words: list[bytes]) -> np.ndarray:
    """One row of bytes for each word, padded with zeros."""
    return np.array(words, dtype=f"S{WORD_BYTES}").view(np.uint8).reshape(len(words), WORD_BYTES)


def _piece_keys(pieces: list[bytes]) -> np.ndarray:
    """A piece's bytes as one number: at most PIECE_BYTES bytes, so no two pieces share a key."""
    return np.array(pieces, dtype=f"S{PIECE_BYTES}").view(">u8").astype(np.uint64).reshape(-1)


def _spans(chars: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(start, end, rows, pieces): the words that hold a vocabulary piece at [start, end), by end."""
    length = (chars != 0).sum(axis=1)
    tail = np.zeros(len(chars), dtype=np.uint64)  # the last PIECE_BYTES bytes before `end`
    for end in range(1, int(length.max(initial=0)) + 1):
        tail = (tail << np.uint64(8)) | chars[:, end - 1]
        live = np.flatnonzero(length >= end)
        last = tail[live]
        for size in range(1, min(end, PIECE_BYTES) + 1):
            key = last << np.uint64(8 * (PIECE_BYTES - size))
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = keys[at] == key
            if hit.any():
                yield end - size, end, live[hit], at[hit]


def _forward(chars: np.ndarray, model: Model) -> np.ndarray:
    """alpha[i, w, l]: probability that language l makes the first i bytes of word w."""
    longest = int((chars != 0).sum(axis=1).max(initial=0))
    alpha = np.zeros((longest + 1, len(chars), len(model.languages)))
    alpha[0] = 1
    done = 0
    for start, end, rows, pieces in _spans(chars, model.keys):
        while done < end:
            done += 1
            alpha[done] += alpha[done - 1] * BYTE_FLOOR
        alpha[end, rows] += alpha[start, rows] * model.probs[pieces]
    for i in range(done + 1, longest + 1):
        alpha[i] = alpha[i - 1] * BYTE_FLOOR
    return alpha


def word_scores(words: list[bytes], model: Model) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), len(model.languages)))
    parts = [(k, w[at : at + WORD_BYTES]) for k, w in enumerate(words) for at in range(0, len(w), WORD_BYTES)]
    parts.sort(key=lambda p: len(p[1]))
    for at in range(0, len(parts), 4_000):  # words of like length, few enough for the processor's cache
        rows, some = zip(*parts[at : at + 4_000], strict=True)
        chars = _matrix(list(some))
        alpha = _forward(chars, model)
        np.add.at(out, list(rows), np.log(alpha[(chars != 0).sum(axis=1), np.arange(len(chars))]))
    return out


def learn_pieces(counts: dict[str, dict[str, int]], pieces: list[str], rounds: int = 4) -> Model:
    """Piece probabilities per language from its word counts, by expectation maximisation."""
    languages = sorted(counts)
    usable = sorted({b for p in pieces if 0 < len(b := p.encode()) <= PIECE_BYTES and b"\0" not in b})
    keys = np.sort(_piece_keys(usable))
    probs = np.full((len(keys), len(languages)), 1 / len(keys))
    for k, language in enumerate(languages):
        words = [w.encode()[:WORD_BYTES] for w in counts[language]]
        weight = np.array(list(counts[language].values()), dtype=float)
        if not words:
            continue
        chars = _matrix(words)
        length, rows_all = (chars != 0).sum(axis=1), np.arange(len(chars))
        spans = list(_spans(chars, keys))
        p = probs[:, k]
        for _ in range(rounds):
            alpha = _forward(chars, Model([language], keys, p[:, None]))[:, :, 0]
            beta = np.zeros_like(alpha)
            beta[length, rows_all] = 1
            at = len(alpha) - 1
            for start, end, rows, found in reversed(spans):
                while at > end:  # all pieces that start at `at` or later are in
                    beta[at - 1] += beta[at] * BYTE_FLOOR * (length >= at)
                    at -= 1
                beta[start, rows] += p[found] * beta[end, rows]
            total = alpha[length, rows_all]
            expected = np.zeros(len(keys))
            for start, end, rows, found in spans:
                np.add.at(expected, found, weight[rows] * alpha[start, rows] * p[found] * beta[end, rows] / total[rows])
            p = (expected + 0.01) / (expected.sum() + 0.01 * len(keys))
        probs[:, k] = p
    seen = probs.max(axis=1) > 2 * probs.min()
    return Model(languages, keys[seen], probs[seen])


def vocabulary(path: str) -> list[str]:
    """The pieces of a ``sentencepiece`` model without their word-start marks, lower-cased."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return sorted({model.id_to_piece(k).replace("▁", "").lower() for k in range(model.get_piece_size())
                   if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k))})


def train(labelled: DataFrame, pieces: list[str], docs_per_language: int = 500, words_per_language: int = 20_000) -> Model:
    """Learn from ``text`` and ``lang`` of a bounded sample of the labelled rows.

    The sample takes about ``docs_per_language`` documents of each language, spread
    by a hash of their text, and their ``words_per_language`` most frequent words.
    """
    docs = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    share = docs.groupBy("lang").agg((F.lit(float(docs_per_language)) / F.count("*")).alias("share"))
    # ``share`` has one row for each language, so texts stay where they are read.
    sample = docs.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[\x09-\x0D\x20]+")).alias("word"))
    counts = words.groupBy("lang", "word").count()
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= words_per_language).collect()
    by_language: dict[str, dict[str, int]] = {}
    for r in rows:
        if word := r["word"].strip(EDGES):
            known = by_language.setdefault(r["lang"], {})
            known[word] = known.get(word, 0) + r["count"]
    if not by_language:
        return Model([], np.zeros(0, dtype=np.uint64), np.zeros((0, 0)))
    return learn_pieces(by_language, pieces)


def classify(column: pa.Array, model: Model) -> tuple[pa.Array, np.ndarray]:
    """(language, score) of each text; the score is the language's share of the posterior."""
    n, k = len(column), len(model.languages)
    if not n or not k:
        return pa.array([UNKNOWN] * n, type=pa.string()), np.zeros(n)
    total, letters = np.zeros((n, k)), np.zeros(n, dtype=bool)
    for rows, texts in slices(column, 2 * SLICE_BYTES):
        words, codes, bounds = distinct_words(texts)
        coded = pc.utf8_trim(pc.utf8_lower(words), characters=EDGES).dictionary_encode()
        plain = coded.dictionary.to_pylist()
        lettered = np.array([bool(_LETTER.search(w)) for w in plain], dtype=float)
        scores = word_scores([w.encode().replace(b"\0", b" ") for w in plain], model)
        values = np.column_stack([scores, lettered])[coded.indices.to_numpy()] if plain else np.zeros((0, k + 1))
        sums = sums_by_text(values, codes, bounds)
        np.add.at(total, rows, sums[:, :k])
        letters[rows] |= sums[:, k] > 0.5
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.array([*model.languages, UNKNOWN], dtype=object)[np.where(letters, best, k)]
    return pa.array(names, type=pa.string()), np.where(letters, score, 0.0)


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id") -> DataFrame:
    """Per document: ``id_col``, ``lang_pred`` and ``score`` (0 to 1). Reads only the id and text columns."""
    docs = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = classify(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), lang, pa.array(score)], names=["id", "lang_pred", "score"])

    out = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return out.withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: Model) -> DataFrame:
    """The documents, with all their columns, that have a language: all but those without a letter."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, _ = classify(batch.column(at), model)
            yield batch.filter(pc.not_equal(lang, UNKNOWN))

    return docs.mapInArrow(run, docs.schema)
