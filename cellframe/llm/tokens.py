"""Token ids of texts, exactly as the tokenizer's own library gives them.

Library: ``tokenizers`` for .json files, ``sentencepiece`` for .model files.
The file is read once, where the job starts, and sent to the tasks.

A tokenizer that drops white space and encodes every word by itself gets each
distinct word of a task once.  The word cache changes the time, not the ids.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellframe.llm.text_arrays import LOWER, text_column

CACHED_WORDS = 1_000_000
LONG_TEXT = 1 << 16

# Steps of a tokenizer that lower-cases, drops white space and splits at word ends.
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenizerFile(NamedTuple):
    """Content of a tokenizer file, to be sent to tasks."""

    kind: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        kind = Path(path).suffix
        if kind not in (".json", ".model"):
            raise ValueError(f"a tokenizer file ends in .json or .model, not {path!r}")
        return cls(kind, Path(path).read_bytes())


class Ids(NamedTuple):
    """Ids of a run of texts: text i has ``ids[first[i] : first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


@lru_cache(maxsize=2)
def encoder(file: TokenizerFile) -> Encoder:
    """One encoder for each worker process, so that its words stay known."""
    return Encoder(file)


class Encoder:
    def __init__(self, file: TokenizerFile):
        self.by_word, self._gap = False, ""
        if file.kind == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=file.content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self._gap = " "  # the library puts a space before every text
            self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
            from tokenizers import Tokenizer

            model = Tokenizer.from_str(file.content.decode())
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            self.pieces = [model.id_to_token(i) or "" for i in range(model.get_vocab_size())]
            self.by_word = encodes_words_alone(json.loads(file.content))
            self._ends_word = np.array([p.endswith("</w>") for p in self.pieces])
        self._known: dict[bytes, int] = {}
        self._clear()

    def _clear(self) -> None:
        self._known.clear()
        self._ids = np.zeros(1 << 20, np.uint32)
        self._end = np.zeros(1 << 18, np.int64)  # of each known word in _ids; entry 0 is none
        self._count = 0

    def encode(self, column: pa.Array) -> Ids:
        """Ids of every text of a string column; null is empty."""
        data, offsets = text_column(column)
        if not self.by_word:
            return self._whole([bytes(data[a:b]).decode() for a, b in zip(offsets, offsets[1:], strict=False)])
        special = needs_whole_text(data, offsets)
        if not special.any():
            return self._by_words(data, offsets)
        parts = self._by_words(*text_column(pc.if_else(pa.array(special), "", column)))
        lists = np.split(parts.ids, parts.first[1:-1])
        for i in np.flatnonzero(special):
            lists[i] = self._whole([column[int(i)].as_py()]).ids
        return Ids(np.concatenate(lists), np.concatenate([[0], np.cumsum([len(x) for x in lists])]))

    def _whole(self, texts: list[str]) -> Ids:
        cut = [[p if k == 0 else p.removeprefix(self._gap) for k, p in enumerate(safe_pieces(t))] for t in texts]
        lists = self._encode([p for pieces in cut for p in pieces])
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter((i for x in lists for i in x), np.uint32, int(sizes.sum()))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return Ids(ids, ends[np.concatenate([[0], np.cumsum([len(p) for p in cut])]).astype(np.int64)])

    def _by_words(self, data: np.ndarray, offsets: np.ndarray) -> Ids:
        if not len(data):
            return Ids(np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64))
        data = LOWER[data]
        keep, start = word_cuts(data, offsets)
        if not len(start):
            return Ids(np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64))
        at = np.concatenate([[0], np.cumsum(keep)])  # place of each byte once white space is gone
        where = np.append(at[start], at[-1]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(where), pa.py_buffer(data[keep])])
        words = words.dictionary_encode()
        places = self._places(words.dictionary.to_pylist())[words.indices.to_numpy()]
        begin, sizes = self._end[places - 1], self._end[places] - self._end[places - 1]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)]
        return Ids(ids, ends[np.searchsorted(start, offsets)])

    def _places(self, words: list[bytes]) -> np.ndarray:
        """Places of the words among the known ones; unknown words are encoded first."""
        if self._count + len(words) > CACHED_WORDS:
            self._clear()
        new = [w for w in words if w not in self._known]
        if new:
            new, ids, sizes = self._new_words(new)
            used, n = self._end[self._count], self._count
            while used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            while n + len(new) + 1 > len(self._end):
                self._end = np.concatenate([self._end, np.zeros_like(self._end)])
            self._ids[used : used + len(ids)] = ids
            self._end[n + 1 : n + 1 + len(new)] = used + np.cumsum(sizes)
            self._known.update(zip(new, range(n + 1, n + 1 + len(new)), strict=True))
            self._count += len(new)
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def _new_words(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The words in the order of their ids, the ids, and the number of ids of each.

        Words of plain letters end with the only id that is a word end, so
        many of them go through the library as one text.
        """
        plain, rest = [], []
        for w in words:
            (plain if PLAIN_WORD.fullmatch(w) else rest).append(w)
        joined = [b" ".join(plain[i : i + 1000]).decode() for i in range(0, len(plain), 1000)]
        ids = np.fromiter((i for x in self._encode(joined) for i in x), np.uint32)
        sizes = np.diff(np.flatnonzero(self._ends_word[ids]) + 1, prepend=0)
        if len(sizes) != len(plain):
            raise ValueError("the tokenizer doesn't end every word with a word-end token")
        lists = self._encode([w.decode() for w in rest])
        return (
            plain + rest,
            np.concatenate([ids, np.fromiter((i for x in lists for i in x), np.uint32)]),
            np.concatenate([sizes, np.fromiter(map(len, lists), np.int64, len(lists))]),
        )


def encodes_words_alone(settings: dict) -> bool:
    """Whether the settings are those of a tokenizer that encodes every word by itself."""
    normalizers = (settings.get("normalizer") or {}).get("normalizers", [])
    splits = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    return (
        [x["type"] for x in normalizers] == WORD_NORMALIZERS
        and splits[0].get("pattern") == {"Regex": WORD_PATTERN}
        and all(x["special"] and "<|" in x["content"] for x in settings["added_tokens"])
        and not settings.get("post_processor")
        and settings["model"].get("end_of_word_suffix") == "</w>"
    )


def needs_whole_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts with special tokens or combining accents, which reach across word cuts."""
    found = np.flatnonzero((data == 0xCC) | (data == 0xCD) | ((data == 0x3C) & (np.append(data[1:], 0) == 0x7C)))
    special = np.zeros(len(offsets) - 1, bool)
    special[np.searchsorted(offsets, found, side="right") - 1] = True
    return special


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes other than spaces and newlines, and where pieces begin.

    A piece begins after white space, at the start of a text, and where an
    ASCII character other than a letter follows a letter: every such place
    ends a match of WORD_PATTERN, whatever stands around it.
    """
    keep = (data != 32) & (data != 10)
    ascii_letter = (data >= 97) & (data <= 122)
    letter = ascii_letter.copy()
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # Latin letters, not the signs × and ÷
    begins = keep.copy()
    begins[1:] &= ~keep[:-1] | (letter[:-1] & ~ascii_letter[1:] & (data[1:] < 128))
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = keep[heads]
    return keep, np.flatnonzero(begins)


def safe_pieces(text: str, limit: int = LONG_TEXT) -> list[str]:
    """Cut a long text before single spaces between two ASCII letters.

    No token reaches across such a place.  A text without one stays whole.
    """
    pieces, begin = [], 0
    while len(text) - begin > limit:
        at = begin + limit
        while at < len(text) - 1 and not (
            text[at] == " " and text[at - 1].isascii() and text[at - 1].isalpha() and text[at + 1].isascii() and text[at + 1].isalpha()
        ):
            at += 1
        if at >= len(text) - 1:
            break
        pieces.append(text[begin:at])
        begin = at
    return [*pieces, text[begin:]]
