"""Shared text handling: tokenizing a corpus one distinct piece at a time.

Public tokenizers never merge across the gap between a word and the space or
line end that follows it. A text can therefore be cut at such gaps, and each
distinct piece needs encoding only once for a whole stretch of the corpus. This is exact for
byte-level and word-end vocabularies alike.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Where a text may be cut: before a space that follows a non-space.
_GAP = re.compile(r"(?<=\S)(?= )")
#: White space before a space or line end, where a plain split would be wrong.
_WIDE = re.compile(r"\s[ \n]")
_SECTION = 1 << 22
_LEADS = frozenset(" abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def sections(text: str, size: int = _SECTION) -> Iterator[str]:
    """Cut ``text`` at gaps into parts of about ``size`` characters, so that
    very long texts are worked on in bounded memory."""
    start = 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        if not gap:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def as_list(column: pa.Array) -> list:
    """The values of ``column``, much faster than ``to_pylist`` gives them."""
    return column.to_numpy(zero_copy_only=False).tolist()


def binary_rows(data: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Rows of the bytes in ``data`` that end at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def token_array(ids: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Rows of little-endian unsigned 32-bit ids that end at ``ends``."""
    return binary_rows(ids.astype("<u4", copy=False), 4 * ends)


def token_ids(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in rows as :func:`token_array` makes them, and how many each has."""
    sizes = _byte_lengths(column) // 4
    return np.frombuffer(b"".join(as_list(column)), "<u4"), sizes


class PieceCache:
    """Encodes texts by way of their distinct pieces and the words in these.

    Arrow finds the distinct pieces of a batch, so Python handles each of them
    once per batch and the tokenizer once per ``limit`` entries.
    ``split_words`` cuts a piece where the tokenizer never merges, and
    ``encode_words`` maps words to little-endian unsigned 32-bit ids.
    """

    def __init__(
        self,
        split_words: Callable[[str], Sequence[str]],
        encode_words: Callable[[list[str]], list[bytes]],
        limit: int = 200_000,
    ):
        self._split_words = split_words
        self._encode_words = encode_words
        self._limit = limit
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Ids of every whole text; a null text is empty."""
        rows, heads, lists = [], [], []
        for at, text in enumerate(as_list(texts)):
            for section in sections(text or ""):
                rows.append(at)
                if _WIDE.search(section):
                    head, *rest = _GAP.split(section)
                    lists.append([f"\n{piece}" if piece.startswith(" \n") else piece[1:] for piece in rest])
                else:
                    head, gap, rest = section.replace("\n", " \n").partition(" ")
                    lists.append(rest if gap else [])
                heads.append(head)
        plain = np.array([isinstance(x, str) for x in lists], bool)
        split = pc.split_pattern(pa.array([x for x in lists if isinstance(x, str)], pa.string()), " ")
        others = pa.array([x for x in lists if not isinstance(x, str)], pa.list_(pa.string()))
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        together = pa.concat_arrays([split, others]).take(pa.array(np.argsort(order)))
        flat = together.flatten().dictionary_encode()
        counts = together.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)

        known = self._known(flat.dictionary) + self._encode(heads)
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        tokens = np.frombuffer(b"".join(known), "<u4")
        starts = np.cumsum(lengths) - lengths
        # Each section is its head, then its pieces.
        which = np.empty(len(flat) + len(heads), np.int64)
        at_head = np.cumsum(counts + 1) - counts - 1
        is_head = np.zeros(len(which), bool)
        is_head[at_head] = True
        which[is_head] = len(flat.dictionary) + np.arange(len(heads))
        which[~is_head] = flat.indices.to_numpy()
        sizes = lengths[which]
        before = np.cumsum(sizes) - sizes
        shift = (starts[which] - before).astype(np.int32)
        ids = tokens[np.repeat(shift, sizes) + np.arange(int(sizes.sum()), dtype=np.int32)]
        per_section = np.add.reduceat(sizes, at_head) if len(heads) else np.zeros(0, np.int64)
        per_text = np.bincount(rows, per_section, len(texts)).astype(np.int64)
        return token_array(ids, np.cumsum(per_text))

    def _known(self, distinct: pa.StringArray) -> list[bytes]:
        """Ids of distinct pieces, which come without the space before them."""
        if len(self._pieces) > self._limit:
            self._pieces = _newer_half(self._pieces)
        pieces = as_list(distinct)
        out = [*map(self._pieces.get, pieces)]
        fresh = [at for at, ids in enumerate(out) if ids is None]
        for at, ids in zip(fresh, self._encode([_with_gap(pieces[at]) for at in fresh])):
            out[at] = self._pieces[pieces[at]] = ids
        return out

    def _encode(self, pieces: list[str]) -> list[bytes]:
        if len(self._words) > self._limit:
            self._words = _newer_half(self._words)
        known, split = self._words, self._split_words
        # A piece of letters alone is one word to every tokenizer.
        words = [(p,) if p[1:].isalpha() and p[0] in _LEADS else split(p) for p in pieces]
        fresh = list({w for found in words for w in found if w not in known})
        known.update(zip(fresh, self._encode_words(fresh)))
        return [known[found[0]] if len(found) == 1 else b"".join([known[w] for w in found]) for found in words]


def _newer_half(entries: dict[str, bytes]) -> dict[str, bytes]:
    """The entries that came last, to make room without losing all."""
    return dict(itertools.islice(entries.items(), len(entries) // 2, None))


def _with_gap(piece: str) -> str:
    """A piece with the space or line end that it was cut at."""
    if piece.startswith("\n"):
        return piece[1:] if piece.startswith("\n ") else piece
    return f" {piece}"


#: Where every tokenizer file in use here ends a word inside a piece: before
#: a full stop, comma or line end after a letter, and after a lone line end. One
#: letter is no such place: its lower case ends in a dot that joins the sign.
_WORD_END = regex.compile(r"(?<=\p{L})(?<!\u0130)(?=[.,\n])|(?<=[^\s]\n)(?=\p{L})")


def closed_word(piece: str) -> bool:
    """Whether ``piece`` is letters and then one full stop or comma, the most
    frequent form after letters alone. Byte-level and word-end vocabularies
    keep the two apart."""
    return piece[-1:] in (".", ",") and piece[:1] in _LEADS and piece[1:-1].isalpha()


#: Letters whose lower case is one letter too, after a line end or nothing.
_PLAIN = "^\n?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F\u0400-\u0481\u048A-\u052F]+$"
#: Signs that vocabularies keep apart from the letters before them. The
#: apostrophe is not among them, as it joins some endings.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> np.ndarray:
    """What byte-level vocabularies write for each byte: itself if it is
    printable, else the characters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = np.arange(256, dtype="<u2")
    others = [b for b in range(256) if b not in printable]
    letters[others] = 256 + np.arange(len(others))
    return letters


class LibraryEncoder(PieceCache):
    """Encodes texts with a tokenizer file as the tokenizers library reads it.

    The library's whole chain spends most of its time on offsets that nobody
    needs here. So words of plain letters go to its merge model directly, and
    only the other pieces through the chain.
    """

    def __init__(self, path: str, limit: int = 150_000):
        super().__init__(_WORD_END.split, self._encode_words, limit)
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        # Some vocabularies drop white space and case, others keep both.
        self._folds = self._one("A") == self._one(" a")
        self._line_end = self._one("\n")
        self._signs: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in encoded]

    def _one(self, word: str) -> bytes:
        return self._encode_words([word])[0]

    def _known(self, distinct: pa.StringArray) -> list[bytes]:
        """Ids of distinct pieces: those of plain letters, then those of the
        signs after them. Arrow tells the two apart, and finds the distinct
        words, so that Python meets each of these once per batch."""
        words = pc.utf8_rtrim(distinct, _SIGNS)
        plain = pc.match_substring_regex(words, _PLAIN)
        coded = words.filter(plain).dictionary_encode()
        plain = plain.to_numpy(zero_copy_only=False)
        out = np.empty(len(distinct), object)
        out[plain] = np.array(self._merged(as_list(coded.dictionary)), object)[coded.indices.to_numpy()]
        signs = pc.subtract(pc.binary_length(distinct), pc.binary_length(words)).to_numpy()
        signed = np.flatnonzero(plain & (signs > 0))
        ends = zip(as_list(distinct.take(pa.array(signed))), signs[signed].tolist())
        out[signed] += np.array([self._sign_ids(piece[-n:]) for piece, n in ends], object)
        others = as_list(distinct.filter(pa.array(~plain)))
        out[~plain] = np.array(self._encode([*map(_with_gap, others)]), object)
        return out.tolist()

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of distinct plain words, without the space before them."""
        if len(self._pieces) > 2 * self._limit:
            self._pieces = _newer_half(self._pieces)
        known = self._pieces
        out = [*map(known.get, words)]
        fresh = [at for at, ids in enumerate(out) if ids is None]
        for at, ids in zip(fresh, self._merge_words([words[at] for at in fresh])):
            out[at] = known[words[at]] = ids
        return out

    def _merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of plain words from the merge model, which gets all of them
        spelled in the vocabulary's letters for bytes at once."""
        if not words:
            return []
        after_line = [word[0] == "\n" for word in words]
        gap = "" if self._folds else " "
        text = "\n".join([word[1:] if after else gap + word for word, after in zip(words, after_line)])
        data = np.frombuffer((text.lower() if self._folds else text).encode(), np.uint8)
        spelled = self._letters[data].tobytes().decode("utf-16-le").split(chr(self._letters[ord("\n")]))
        merge, line_end = self._merge, self._line_end
        ids = [array("I", [token.id for token in merge(word)]).tobytes() for word in spelled]
        return [line_end + x if after else x for x, after in zip(ids, after_line)]

    def _sign_ids(self, signs: str) -> bytes:
        if signs not in self._signs:
            if len(self._signs) > 10_000:
                self._signs.clear()
            self._signs[signs] = self._one(signs)
        return self._signs[signs]


@functools.lru_cache(maxsize=2)
def library_cache(path: str, limit: int = 150_000) -> LibraryEncoder:
    """This process's encoder for a tokenizer file, which remembers up to twice
    ``limit`` words."""
    return LibraryEncoder(path, limit)


def small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches so that a text column holds about ``size`` bytes in
    each, or a single row."""
    for batch in batches:
        ends = np.cumsum(_byte_lengths(batch.column(column)))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
