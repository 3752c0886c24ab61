"""Language of documents by cross-parsing with labelled text.

A text is parsed, from left to right, into the longest phrases that occur in a
language's training text.  Text of the same language needs few phrases.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cellframe.llm.samples import held_out, sample_by_label, texts_by_label
from cellframe.llm.tables import table
from cellframe.llm.text_arrays import LOWER, free_name, text_column, with_column_from_text

SAMPLE_ROWS = 60
SAMPLE_CHARACTERS = 2000
TRAINING_BYTES = 20_000
CHUNK = 128
NEW = np.int32(1 << 30)
NO_LANGUAGE = "und"

GAP = 0
LETTERS = LOWER.copy()
LETTERS[:97] = LETTERS[123:128] = GAP
LETTERS[65:91] = LOWER[65:91]


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters as bytes, one gap between words, and each text's place among them."""
    kept = LETTERS[data]
    upper = (kept[1:] >= 0x80) & (kept[1:] <= 0x9E) & (kept[1:] != 0x97) & (kept[:-1] == 0xC3)
    kept[1:][upper] += 32  # capital Latin letters with accents
    keep = kept != GAP
    keep[1:] |= keep[:-1]
    return kept[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


class Phrases(NamedTuple):
    """Suffix automaton of a training text as a table with a row for each state.

    An entry is the place of the next state's row.  NEW is added where no
    phrase of the text goes on with that letter, so that a new one begins.
    """

    steps: np.ndarray
    bits: float  # to name the place of a phrase in the text


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every part of ``text``; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and letter not in steps[state]:
            steps[state][letter] = new
            state = link[state]
        if state >= 0:
            after = steps[state][letter]
            if length[state] + 1 == length[after]:
                link[new] = after
            else:
                copy = len(steps)
                steps.append(dict(steps[after]))
                length.append(length[state] + 1)
                link.append(link[after])
                while state >= 0 and steps[state].get(letter) == after:
                    steps[state][letter] = copy
                    state = link[state]
                link[after] = link[new] = copy
        last = new
    return steps


class LanguageModel(NamedTuple):
    """Training text of each language; small enough to go to every task."""

    texts: tuple[tuple[str, bytes], ...]


@lru_cache(maxsize=2)
def tables_of(model: LanguageModel) -> tuple[np.ndarray, list[Phrases]]:
    """Code of every byte, and the phrases of each language."""
    known = sorted(set(b"".join(text for _, text in model.texts)))
    codes = np.zeros(256, np.uint8)  # 0: in no training text
    codes[known] = np.arange(1, len(known) + 1)
    width = len(known) + 2  # the last code is for what follows a text
    out = []
    for _, text in model.texts:
        states = suffix_automaton(codes[np.frombuffer(text, np.uint8)].tobytes())
        first = np.full(width, NEW, np.int32)
        for letter, state in states[0].items():
            first[letter] = state * width + NEW
        steps = np.tile(first, (len(states), 1))
        for row, moves in zip(steps[1:], states[1:], strict=True):
            row[list(moves)] = [state * width for state in moves.values()]
        steps[:, -1] = np.arange(len(states)) * width
        out.append(Phrases(steps.ravel(), float(np.log2(len(text) + 1))))
    return codes, out


def phrase_bits(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Bits for the phrases of each text (row) in each language (column).

    Texts are parsed in chunks side by side; a chunk begins a new phrase in
    every language.
    """
    codes, phrases = tables_of(model)
    if not len(data):
        return np.zeros((len(offsets) - 1, len(phrases)))
    kept, places = letters(data, offsets)
    sizes = np.diff(places)
    chunks = -(-sizes // CHUNK)
    text = np.repeat(np.arange(len(sizes)), chunks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    start = places[text] + number * CHUNK
    stop = np.minimum(start + CHUNK, places[text + 1])
    coded = np.append(codes[kept], np.zeros(CHUNK, np.uint8))
    after = len(np.unique(codes[codes > 0])) + 1
    out = np.zeros((len(sizes), len(phrases)))
    columns = []
    for step in range(CHUNK):
        column = coded[start + step].astype(np.int32)
        column[start + step >= stop] = after
        columns.append(column)
    for k, (steps, bits) in enumerate(phrases):
        state, count = np.zeros(len(text), np.int32), np.zeros(len(text), np.int32)
        for column in columns:
            state = steps[state + column]
            count += state >> 30
            state &= NEW - 1
        out[:, k] = np.bincount(text, count, len(sizes)) * bits
    return out


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Training text of every language among the rows with text and language.

    Takes about SAMPLE_ROWS rows of each, at most SAMPLE_CHARACTERS of a row,
    and TRAINING_BYTES of letters in all.
    """
    rows = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    texts = texts_by_label(sample_by_label(rows, id_col, lang_col, SAMPLE_ROWS), id_col, lang_col, text_col, SAMPLE_CHARACTERS)
    out = []
    for lang, found in sorted(texts.items()):
        data = np.frombuffer(" ".join(found).encode(), np.uint8)
        kept = letters(data, np.array([0, len(data)]))[0][:TRAINING_BYTES]
        if len(kept):
            out.append((lang, kept.tobytes()))
    return LanguageModel(tuple(out))


def with_language(docs: DataFrame, model: LanguageModel, name: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``name``: ``lang, score``.

    ``lang`` needs the fewest bits of phrases; of equal ones, the first by
    name.  ``score`` is by how much of the runner-up's bits it needs fewer (1
    if there is no other).  A text that is null or has no letter, and every
    text if no language is known, has ``und`` and 0.
    """
    names = [lang for lang, _ in model.texts]

    def find(column: pa.Array) -> pa.Array:
        bits = phrase_bits(*text_column(column), model)
        best = bits.argmin(axis=1)
        least = np.sort(bits, axis=1)
        score = 1 - least[:, 0] / np.maximum(least[:, 1], 1e-9) if len(names) > 1 else np.ones(len(bits))
        return pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(np.clip(score, 0, 1))], names=["lang", "score"])

    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])
    nothing = F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"))
    if not names:
        return docs.withColumn(name, nothing)
    at = free_name(docs, name)
    found = with_column_from_text(docs, text_col, at, kind, find)
    return found.withColumn(at, F.when(F.col(text_col).rlike(r"\p{L}"), F.col(at)).otherwise(nothing)).withColumnRenamed(at, name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    model = learn_languages(docs.filter(~held_out()))
    found = with_language(docs.select("doc_id", "text"), model, "found")
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
