"""Identify a text's language by piece unigrams, summed over all segmentations.

A language is a distribution over the pieces of a fixed public vocabulary.  The
probability of a word is the sum over every way to cut it into pieces, found by
a forward pass; a text's is the product over its words.  The distributions are
learned from all labelled texts by one expectation step: every segmentation of
a word counts by its weight, where each further piece costs the same factor.

A word is taken with the blank before it, its first ``PART_CHARS - 1`` letters
first; longer words are cut into parts of ``PART_CHARS`` characters.  Characters
outside the vocabulary cost a fixed small probability in every language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabula.llm.holdout import held_out
from tabula.llm.textbytes import MULTIPLIER, KeyIndex, char_values, sums, text_slices, word_keys, words_of
from tabula.llm.vocabulary import BLANK, load_vocabulary

UNDETERMINED = "und"
PART_CHARS = 40
LONGEST_PIECE = 12
#: Probability of one character on its own, whatever it is.
ESCAPE = 1e-6
#: Weight of each piece of a segmentation before anything is learned.
PIECE_COST = 1e-4
#: Added to every piece's expected count.
SMOOTHING = 0.1


def piece_index(pieces: list[str], ordinary: list[bool]) -> tuple[KeyIndex, np.ndarray]:
    """Find pieces by the key of their characters; also the piece id at each place of the index."""
    chosen = [i for i, (p, o) in enumerate(zip(pieces, ordinary, strict=True)) if o and len(p) <= LONGEST_PIECE]
    text = [pieces[i].replace(BLANK, " ") for i in chosen]
    values = char_values(np.frombuffer("".join(text).encode(), dtype=np.uint8))[0] if text else np.zeros(0, np.uint64)
    length = np.array([len(t) for t in text], dtype=np.int64)
    first = np.cumsum(length) - length
    keys = np.zeros(len(text), dtype=np.uint64)
    for n in range(1, LONGEST_PIECE + 1):
        rows = np.flatnonzero(length >= n)
        keys[rows] = keys[rows] * MULTIPLIER + values[(first + length)[rows] - n]
    return KeyIndex(keys), np.array(chosen)


class Lattice:
    """Every piece inside a set of distinct words, each word cut into parts of bounded length."""

    def __init__(self, padded: np.ndarray, starts: np.ndarray, ends: np.ndarray, index: KeyIndex):
        values, begins = char_values(padded)
        first = np.searchsorted(begins, starts) - 1  # with the blank before the word
        length = np.searchsorted(begins, ends) - first
        parts = -(-length // PART_CHARS)
        word = np.repeat(np.arange(len(starts)), parts)
        place = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        first = first[word] + place * PART_CHARS
        length = np.minimum(length[word] - place * PART_CHARS, PART_CHARS)
        blank = char_values(np.array([32], dtype=np.uint8))[0][0]
        order = np.argsort(-length, kind="stable")
        self.word, self.length, first = word[order], length[order], first[order]
        self.n_words = len(starts)
        self.steps = []  # per end position and piece length: rows and pieces
        longest = int(self.length[0]) if len(self.length) else 0
        self.active = [int(np.searchsorted(-self.length, -t, side="right")) for t in range(longest + 1)]
        for t in range(1, longest + 1):
            key = np.zeros(self.active[t], dtype=np.uint64)
            for n in range(1, min(t, LONGEST_PIECE) + 1):
                at = first[: len(key)] + t - n
                value = values[at]
                if n == t:  # any white space before a word counts as a blank
                    value = np.where(place[order][: len(key)] == 0, blank, value)
                key = key * MULTIPLIER + value
                found = index.find(key)
                rows = np.flatnonzero(found >= 0)
                if len(rows):
                    self.steps.append((t, n, rows, found[rows]))

    def forward(self, weights: np.ndarray) -> list[np.ndarray]:
        """Summed weight of the segmentations of every prefix: by position, (part, language)."""
        total = [np.ones((len(self.length), weights.shape[1]))]
        step = 0
        for t in range(1, len(self.active)):
            here = total[t - 1][: self.active[t]] * ESCAPE
            while step < len(self.steps) and self.steps[step][0] == t:
                _, size, rows, found = self.steps[step]
                here[rows] += total[t - size][rows] * weights[found]
                step += 1
            total.append(here)
        return total

    def at_end(self, total: list[np.ndarray]) -> np.ndarray:
        """What ``forward`` found for the whole of each part."""
        # parts stand longest first, so those that end at a position are the last ones active there
        ended = [here[n:] for here, n in zip(total, [*self.active[1:], 0], strict=True)]
        return np.concatenate(ended[::-1])

    def expected(self, weight: float, counts: np.ndarray, n_pieces: int) -> np.ndarray:
        """Expected uses of each piece when all cost ``weight``; ``counts`` is (word, language)."""
        ahead = self.forward(np.full((n_pieces, 1), weight))
        behind = [np.zeros(len(here)) for here in ahead]
        used = np.zeros((counts.shape[1], n_pieces))
        share = counts[self.word] / self.at_end(ahead)
        step = len(self.steps) - 1
        for t in range(len(self.active) - 1, 0, -1):
            behind[t][self.length[: self.active[t]] == t] = 1.0
            while step >= 0 and self.steps[step][0] == t:
                _, size, rows, found = self.steps[step]
                through = behind[t][rows] * weight
                use = through * ahead[t - size][rows, 0]
                for c in range(counts.shape[1]):
                    used[c] += np.bincount(found, use * share[rows, c], n_pieces)
                behind[t - size][rows] += through
                step -= 1
            behind[t - 1][: self.active[t]] += behind[t] * ESCAPE
        return used


def _distinct(part, index: KeyIndex):
    """The slice's words, which distinct word each one is, and the lattice of the distinct ones."""
    words = words_of(part)
    code, distinct = pd.factorize(word_keys(words))
    at = np.zeros(len(distinct), dtype=np.int64)
    at[code[::-1]] = np.arange(len(code))[::-1]
    return words, code, Lattice(words.padded, words.starts[at], words.ends[at], index)


def learn_languages(docs: DataFrame, model_path: str | None = None) -> dict[str, np.ndarray]:
    """Piece probabilities of every language in ``docs(text, lang)``, from all its rows.

    Rows whose ``text`` or ``lang`` is NULL teach nothing.  The result is bounded
    by the vocabulary's size times the number of languages.
    """
    vocabulary = load_vocabulary(model_path)
    index, _ = piece_index(vocabulary.pieces, vocabulary.ordinary)
    n_pieces = len(index.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pandas()
            for part in text_slices(batch.column("text")):
                lang, names = pd.factorize(langs[part.start : part.stop])
                words, code, lattice = _distinct(part, index)
                of_word = np.repeat(lang, np.diff(words.first))
                counts = np.bincount(code * len(names) + of_word, minlength=lattice.n_words * len(names))
                found = lattice.expected(PIECE_COST, counts.reshape(-1, len(names)).astype(float), n_pieces)
                for c, name in enumerate(names):
                    used[name] = used.get(name, 0) + found[c]
        for name, total in used.items():
            piece = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(piece), pa.string()), pa.array(piece.astype(np.int32)), pa.array(total[piece])],
                names=["lang", "piece", "uses"],
            )

    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    uses = labelled.mapInArrow(count, "lang string, piece int, uses double").groupBy("lang", "piece").agg(
        F.sum("uses").alias("uses")
    )
    found = uses.toPandas()
    languages = {}
    for name, rows in sorted(found.groupby("lang")):
        total = np.full(n_pieces, SMOOTHING)
        total[rows["piece"].to_numpy()] += rows["uses"].to_numpy()
        languages[name] = total / total.sum()
    return languages


def _predictor(languages: dict[str, np.ndarray], model_path: str | None) -> Callable[[pa.Array, np.ndarray], list[pa.Array]]:
    """A function from texts, and whether each has a letter, to the predicted languages and their scores."""
    vocabulary = load_vocabulary(model_path)
    index, _ = piece_index(vocabulary.pieces, vocabulary.ordinary)
    names = np.array([*languages, UNDETERMINED])
    weights = np.stack(list(languages.values()), axis=1) if languages else np.zeros((len(index.keys), 0))

    def predict(texts: pa.Array, lettered: np.ndarray) -> list[pa.Array]:
        best = np.full(len(texts), len(names) - 1)
        score = np.zeros(len(texts))
        for part in text_slices(texts) if languages else ():
            words, code, lattice = _distinct(part, index)
            ends = np.log(lattice.at_end(lattice.forward(weights)))
            of_word = np.stack([np.bincount(lattice.word, e, lattice.n_words) for e in ends.T], axis=1)
            total = sums(of_word[code], words.first)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            best[part.start : part.stop] = total.argmax(axis=1)
            score[part.start : part.stop] = 1 / share.sum(axis=1)
        best[~lettered] = len(names) - 1
        score[~lettered] = 0.0
        return [pa.array(names[best], pa.string()), pa.array(score)]

    return predict


def _lettered() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")


def identify_language(docs: DataFrame, languages: dict[str, np.ndarray], model_path: str | None = None) -> DataFrame:
    """Predict the language of every row of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id, lang_pred, score``: the likeliest of ``languages`` and its
    share of the probability.  A text that is NULL or has no letter, and any
    text if no language was learned, gets ``und`` with score 0.
    """
    predict = _predictor(languages, model_path)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            found = predict(batch.column("text"), lettered)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _lettered()).mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def rows_with_language(docs: DataFrame, languages: dict[str, np.ndarray], model_path: str | None = None) -> DataFrame:
    """What :func:`identify_language` predicts, beside the whole rows and without a join.

    Returns ``row`` (a struct of all columns of ``docs``, whatever their names),
    ``lang_pred`` and ``score``.  No id is needed.
    """
    predict = _predictor(languages, model_path)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays([row, *predict(row.field("text"), lettered)], names=["row", "lang_pred", "score"])

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), _lettered())
    schema = T.StructType([packed.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return packed.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = held_out("doc_id", 3, 1)
    languages = learn_languages(docs.filter(~out))
    return identify_language(docs, languages).select("doc_id", out.alias("held_out"), "lang_pred", "score")
