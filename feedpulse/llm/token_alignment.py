"""Which tokens of two tokenizers cover the same text, and how often they do.

Both tokenizers encode every whole text and say which part of it each token covers: one
in characters, the other in bytes. These spans are the coarse cuts. Where several tokens
lie inside one character, the bytes they stand for place the cuts between them.

Bytes at which tokens of both sides end cut a text into groups that cover the same text.
Two tokens are linked where their bytes overlap, and ``with_link_counts`` tells how often
each pair of token ids is linked in the whole corpus.

A text is encoded with a space before it, which the second tokenizer adds by itself. A
null or empty text, and one that either tokenizer doesn't give back byte by byte, has no
tokens. Neither tokenizer has a token across a single space between two words, so words
are encoded apart from their texts, and their links and groups make up the texts' own. A
process keeps those of the words it met most, also from one task to the next. Repeated
rows are texts of their own. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import new_run_dir

#: Characters encoded at a time, bytes of text put together at a time, and words measured at a time.
PART, TOGETHER, WORDS = 1 << 14, 2 << 20, 16_000

#: Words whose results a process keeps; beyond them, the half that it met least is forgotten.
KEPT_WORDS = 320_000

#: Most pairs of ids that are sent to every task; a longer table is joined by shuffling.
SENT_PAIRS = 2_000_000

#: Both tokenizers start a token at a single space between two of these characters.
_SOLID = r"[!-~\p{Lu}\p{Ll}\p{Lt}\p{Lo}]"
_GAP = regex.compile(f"(?<={_SOLID}) (?={_SOLID})")
_WORD = rf"(?s)^{_SOLID}(?:.*{_SOLID})?\z"

Tokens = tuple[np.ndarray, np.ndarray]

#: Of some texts or words: n_a, n_b, n_groups and n_links of each, its groups, and the pairs of all links in order.
Aligned = tuple[np.ndarray, list[str], np.ndarray]


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if it prints, else the next free one from 256."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    ``starts`` and ``ends`` are the bytes of the characters it touches. If it covers none
    of its own or the next token starts before its end, it ends inside a character: its
    end then lies before the next sure one by the bytes of the tokens between.
    """
    sure = ends > starts
    sure[:-1] &= starts[1:] >= ends[:-1]
    sure[-1:] = True
    known, upto = np.flatnonzero(sure), np.cumsum(sizes)
    after = known[np.searchsorted(known, np.arange(len(ends)))]
    return ends[after] - (upto[after] - upto)


class ByteLevelTokens:
    """Tokens of a byte-level vocabulary of the ``tokenizers`` library, placed by character offsets."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # special strings in a text are text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        letters = byte_letters()
        self.bytes = [b""] * self._tokenizer.get_vocab_size()
        for token, k in self._tokenizer.get_vocab().items():
            self.bytes[k] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self._sizes = np.array([len(b) for b in self.bytes])

    def __call__(self, text: str) -> Tokens | None:
        """(ids, ends) of the text, which begins with a space; None if the tokens aren't its bytes."""
        found, data = self._tokenizer.encode(text, add_special_tokens=False), text.encode()
        if b"".join([self.bytes[k] for k in found.ids]) != data:
            return None
        ids, spans = np.array(found.ids), np.fromiter(chain.from_iterable(found.offsets), dtype=np.int64).reshape(-1, 2)
        if len(data) > len(text):  # from characters to bytes
            first = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
            spans = np.append(first, len(data))[spans]
        return ids, byte_ends(spans[:, 0], spans[:, 1], self._sizes[ids])


class PieceTokens:
    """Tokens of a ``sentencepiece`` model with byte fallback, placed by the spans of its pieces."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(self._model.get_piece_size())
        self.bytes = [bytes([int(self._model.id_to_piece(k)[3:5], 16)]) if self._model.is_byte(k)
                      else self._model.id_to_piece(k).replace("▁", " ").encode() for k in pieces]
        self._sizes = np.array([len(b) for b in self.bytes])

    def __call__(self, text: str) -> Tokens | None:
        """As ByteLevelTokens; the model adds the space before the text, so it is left off here."""
        pieces = self._model.encode(text[1:], return_type="proto").pieces
        rows = np.fromiter(chain.from_iterable((p.id, p.begin, p.end) for p in pieces), dtype=np.int64).reshape(-1, 3)
        if b"".join([self.bytes[k] for k in rows[:, 0].tolist()]) != text.encode():
            return None
        starts = np.where(np.arange(len(rows)) > 0, rows[:, 1] + 1, 0)
        return rows[:, 0], byte_ends(starts, rows[:, 2] + 1, self._sizes[rows[:, 0]])


def parts_of(text: str, limit: int = PART) -> Iterator[str]:
    """The text with a space before it, in parts of about ``limit`` characters that start with a space."""
    text, at = f" {text}", 0
    while len(text) - at > limit and (gap := _GAP.search(text, at + limit)):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


class Groups:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: ids of the first side, then those of the second."""

    def __init__(self, n_a: int, n_b: int):
        self._first, self._second = 2 * n_a, 2 * n_b
        self._text = [f"{k}{sign}" for n, signs in ((n_a, ",|"), (n_b, ",;")) for sign in signs for k in range(n)]

    def __call__(self, a: Tokens, b: Tokens, shared: np.ndarray) -> str:
        group_a, group_b = np.searchsorted(shared, a[1]), np.searchsorted(shared, b[1])
        last_a, last_b = shared[group_a] == a[1], shared[group_b] == b[1]
        out = np.empty(len(a[0]) + len(b[0]), dtype=np.int64)
        out[np.arange(len(a[0])) + np.searchsorted(group_b, group_a)] = a[0] + last_a * (self._first // 2)
        out[np.arange(len(b[0])) + np.searchsorted(group_a, group_b, side="right")] = self._first + b[0] + last_b * (self._second // 2)
        text = self._text
        return "".join([text[k] for k in out.tolist()])[:-1]


class KnownWords:
    """What was measured of words: n_a, n_b, n_groups and n_links, their groups, and the pairs of all links in order."""

    def __init__(self) -> None:
        self._places: dict[str, int] = {}
        self._met = np.zeros(0, dtype=np.int64)
        self.counts, self.groups, self.pairs = np.zeros((0, 4), dtype=np.int32), np.zeros(0, dtype=object), np.zeros(0, dtype=np.int32)

    def places(self, words: list[str], measure: Callable[[list[str]], Aligned]) -> np.ndarray:
        """Where each of these distinct words stands; those not known yet are measured. Places hold until the next call."""
        if len(self._places) > KEPT_WORDS:
            self._forget()
        new = [word for word in words if word not in self._places]
        found = [measure(new[k : k + WORDS]) for k in range(0, len(new), WORDS)]
        if found:
            counts, groups, pairs = zip(*found, strict=True)
            self._places.update(zip(new, range(len(self._places), len(self._places) + len(new)), strict=True))
            self._met = np.append(self._met, np.zeros(len(new), dtype=np.int64))
            self.counts = np.concatenate([self.counts, *counts], dtype=np.int32)
            self.groups = np.concatenate([self.groups, *(np.array(some, dtype=object) for some in groups)])
            self.pairs = np.concatenate([self.pairs, *pairs], dtype=np.int32, casting="same_kind")
        places = np.fromiter(map(self._places.__getitem__, words), dtype=np.int64, count=len(words))
        self._met[places] += 1
        return places

    def _forget(self) -> None:
        stay = np.zeros(len(self._met), dtype=bool)
        stay[np.argsort(-self._met, kind="stable")[: KEPT_WORDS // 2]] = True
        self.pairs = self.pairs[np.repeat(stay, self.counts[:, 3])]
        self._met, self.counts, self.groups = self._met[stay], self.counts[stay], self.groups[stay]
        self._places = {word: k for k, word in enumerate(word for word, kept in zip(self._places, stay.tolist(), strict=True) if kept)}


class Aligner:
    """Aligns the tokens of many texts at a time."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.one, self.other = ByteLevelTokens(byte_level_file), PieceTokens(piece_file)
        self._write, self.width = Groups(len(self.one.bytes), len(self.other.bytes)), len(self.other.bytes)
        self._known = KnownWords()

    def _both_sides(self, text: str) -> tuple[Tokens, Tokens] | None:
        """The tokens of both sides over a whole text, or None if it has none."""
        parts = list(parts_of(text)) if text else []
        found = [(self.one(part), self.other(part)) for part in parts]
        if not found or any(side is None for both in found for side in both):
            return None
        starts = list(accumulate((len(part.encode()) for part in parts[:-1]), initial=0))
        a, b = ((np.concatenate([ids for ids, _ in side]), np.concatenate([ends + at for (_, ends), at in zip(side, starts, strict=True)]))
                for side in zip(*found, strict=True))
        return a, b

    def _measure(self, a: Tokens, b: Tokens, ends: np.ndarray) -> Aligned:
        """What lies between neighbouring ``ends``, at which tokens of both sides end."""
        cuts, shared = np.union1d(a[1], b[1]), np.intersect1d(a[1], b[1], assume_unique=True)
        # Between two neighbouring cuts lies exactly one token of each side: these are the links.
        pairs = a[0][np.searchsorted(a[1], cuts)] * self.width + b[0][np.searchsorted(b[1], cuts)]
        upto = np.stack([np.searchsorted(x, ends, side="right") for x in (a[1], b[1], shared, cuts)], axis=1)
        groups = self._write(a, b, shared)
        if len(ends) > 1:
            every = groups.split(";")
            return np.diff(upto, axis=0, prepend=0), [";".join(every[i:j]) for i, j in pairwise([0, *upto[:, 2].tolist()])], pairs
        return upto, [groups], pairs

    def whole(self, text: str) -> Aligned:
        found = self._both_sides(text)
        return self._measure(*found, found[0][1][-1:]) if found else (np.zeros((1, 4), dtype=np.int64), [""], np.zeros(0, dtype=np.int64))

    def words(self, words: list[str]) -> Aligned:
        """All ``words`` encoded as one text. If that fails, its halves are, down to the words without tokens."""
        if len(words) == 1:
            return self.whole(words[0])
        if found := self._both_sides(" ".join(words)):
            return self._measure(*found, np.cumsum([len(word.encode()) + 1 for word in words]))
        one, other = self.words(words[: len(words) // 2]), self.words(words[len(words) // 2 :])
        return np.concatenate([one[0], other[0]]), one[1] + other[1], np.concatenate([one[2], other[2]])

    def texts(self, column: pa.Array) -> Aligned:
        """Texts whose words are all solid at both ends are put together from their words, others encoded whole."""
        parts = pc.split_pattern(column, " ")
        coded, bounds = parts.flatten().dictionary_encode(), np.asarray(parts.offsets, dtype=np.int64)
        codes, bounds, words = coded.indices.to_numpy(), bounds - bounds[0], coded.dictionary.to_pylist()
        loose = ~pc.match_substring_regex(coded.dictionary, _WORD).to_numpy(zero_copy_only=False)
        apart = np.diff(np.append(0, np.cumsum(loose[codes]))[bounds]) == 0
        used = np.unique(codes[np.repeat(apart, np.diff(bounds))])
        places = np.zeros(len(words), dtype=np.int64)
        places[used] = self._known.places([words[k] for k in used.tolist()], self.words)
        counts, groups, pairs = self._known.counts, self._known.groups, self._known.pairs
        first = np.cumsum(counts[:, 3]) - counts[:, 3]
        out = []
        for k, (lo, hi) in enumerate(pairwise(bounds.tolist())):
            if not apart[k]:
                out.append(self.whole(column[k].as_py()))
                continue
            own = places[codes[lo:hi]]
            n = counts[own]
            if not n[:, 0].all():  # a word that has no tokens leaves the text without any
                out.append(self.whole(""))
                continue
            links = n[:, 3]
            at = np.repeat(first[own] - (np.cumsum(links) - links), links) + np.arange(links.sum())
            out.append((n.sum(axis=0, keepdims=True), [";".join(groups[own])], pairs[at]))
        totals, texts, links = zip(*out, strict=True)
        return np.concatenate(totals), [text for own in texts for text in own], np.concatenate(links)


@lru_cache(maxsize=1)
def process_aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The aligner that the tasks of one process share, with the words it knows."""
    return Aligner(byte_level_file, piece_file)


def align(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_a, n_b, n_groups, n_links, groups, and links as (a, b, times) for each pair of ids."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        aligner = process_aligner(byte_level_file, piece_file)
        for batch in batches:
            texts, at = batch.column(1).fill_null(""), 0
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TOGETHER, side="right")))
                counts, groups, pairs = aligner.texts(texts.slice(at, to - at))
                # Equal pairs of a text are one entry: pairs fit into 31 bits, the text's number goes above them.
                keys, times = np.unique(np.repeat(np.arange(to - at) << 31, counts[:, 3]) + pairs, return_counts=True)
                pair, bounds = keys & ((1 << 31) - 1), np.searchsorted(keys, np.arange(to - at + 1) << 31)
                fields = [pa.array(x.astype(np.int32)) for x in (pair // aligner.width, pair % aligner.width, times)]
                links = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(link)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), *map(pa.array, counts.T.copy()), pa.array(groups, pa.string()), links],
                                                 names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                at = to

    out = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
                               "groups string, links array<struct<a: int, b: int, times: int>>")
    return out.withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per pair of ids: a, b, how many links hold it in all texts, and whether no other a has more with this b."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.sum("link.times").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of ``links``.

    ``n_best`` counts the links whose pair is the most frequent one of its second id, ties
    included; ``count_sum`` adds up the pairs' counts over all links. Texts are encoded
    once: their links are written to the shared folder first.
    """
    spark, folder = aligned.sparkSession, new_run_dir(aligned.sparkSession, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    link_counts(texts).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    if pairs.count() <= SENT_PAIRS:
        pairs = F.broadcast(pairs)
    times = F.col("link.times").cast("long")
    scores = (texts.select("row", F.explode("links").alias("link")).select("row", "link", "link.a", "link.b").join(pairs, ["a", "b"])
                   .groupBy("row").agg(F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("count")).alias("count_sum")))
    return texts.join(scores, "row", "left").select(
        *(c for c in aligned.columns if c != "links"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")))
