"""Token ids of whole texts, from a vocabulary file of the tokenizers library.

Byte-pair encoders split a text into words and marks and encode each on its
own.  So a text is cut into units at places that no token crosses, each distinct
unit is encoded once, and its ids are remembered.  Most units of a text are
known already, and finding them takes a few numpy operations per block.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bedcount.llm.textblocks import IS_WORD_BYTE, find_runs, hash_spans, text_buffer

#: Remembered units; about 40 bytes each.
MEMORY = 2_000_000

#: White space other than space and \t \n \v \f \r; texts that hold any are encoded as a whole.
OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SEPARATOR = "\n\x01\n"
_NOT_SIMPLE = re.compile(r"[\t-\r\x01]|  | $")
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARK = IS_WORD_BYTE & ~_ALNUM & (np.arange(256) < 128) & (np.arange(256) != ord("'"))


def unit_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the units of a block of texts begin; each ends where the next begins.

    A unit begins with a text, with the white space before a word, or between an
    ASCII letter or digit and a mark.  Apostrophes never end a unit, since
    contractions are tokens.
    """
    _, word_end = find_runs(IS_WORD_BYTE[raw], offsets)
    alnum, mark = _ALNUM[raw], _MARK[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = (alnum[:-1] & mark[1:]) | (mark[:-1] & alnum[1:])
    cut[word_end] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """Encodes blocks of texts as the library does without adding special tokens.

    A special token that a text names becomes that token, so such a text is
    encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        named = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.encode_whole = "|".join([OTHER_SPACE, *named])
        self.separator = self._plain(["a" + _SEPARATOR + "a"])[0][1:-1]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_units(self, units: list[str]) -> list[np.ndarray]:
        """Ids of each unit.  Units without inner white space share calls, kept apart by a separator."""
        out: list = [None] * len(units)
        simple = [i for i, u in enumerate(units) if not _NOT_SIMPLE.search(u)]
        marker = len(self.separator)
        for low in range(0, len(simple), 500):
            group = simple[low:low + 500]
            ids = self._plain([_SEPARATOR.join([units[i] for i in group])])[0]
            hit = np.ones(max(0, len(ids) - marker + 1), bool)
            for k, value in enumerate(self.separator):
                hit &= ids[k:k + len(hit)] == value
            ends = np.flatnonzero(hit)
            if len(ends) == len(group) - 1:
                for i, a, b in zip(group, np.concatenate([[0], ends + marker]), np.append(ends, len(ids))):
                    out[i] = ids[a:b]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._plain([units[i] for i in rest])):
            out[i] = ids
        return out

    def _learn(self, hashes: np.ndarray, ids: list[np.ndarray]) -> None:
        size = np.array([len(i) for i in ids])
        flat = np.concatenate(ids)
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(flat)] = flat
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.at = np.insert(self.at, place, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.used += len(flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (one more entry than texts).

        Null texts have no ids.
        """
        texts = texts.fill_null("")
        other = np.flatnonzero(pc.match_substring_regex(texts, self.encode_whole).to_numpy(zero_copy_only=False))
        if len(self.hashes) > MEMORY:
            self._forget()
        raw, offsets = text_buffer(texts)
        start = unit_starts(raw, offsets)
        end = np.append(start[1:], len(raw))[: len(start)]
        hashes, first, unit = np.unique(hash_spans(raw, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        if new.any():
            data = raw.tobytes()
            self._learn(hashes[new], self._encode_units(
                [data[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]))
            place = np.searchsorted(self.hashes, hashes)
        size = self.size[place][unit]
        done = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(self.at[place][unit] - done[:-1], size) + np.arange(done[-1])]
        begin = done[np.searchsorted(start, offsets)]
        if len(other):
            parts = [ids[a:b] for a, b in zip(begin[:-1], begin[1:])]
            for i, whole in zip(other, self._plain(texts.take(pa.array(other)).to_pylist())):
                parts[i] = whole
            ids, begin = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, begin


_encoders: dict[str, TextEncoder] = {}


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept for later tasks of the same Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
