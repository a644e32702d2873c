"""SentencePiece byte-pair encoding with seeded merge dropout.

An agenda holds the possible merges of neighbouring pieces, best score first. With
dropout, each is skipped by chance, anew for every occurrence of a word. A hash of the
seed, the text and the word's place in it stands for chance, so a seed always gives the
same segmentations and another seed others. All segmentations decode to the same text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from strideline.llm.columns import with_batch_columns
from strideline.llm.words import groups, mix, utf8

SPACE = "▁"  # stands for a space in the pieces
# Segmented words that each Python worker remembers.
REMEMBERED = 600_000
# New words are segmented together for texts of about this many bytes. Longer words than
# LONG_WORD characters are segmented one by one.
GROUP_BYTES = 2 << 20
LONG_WORD = 64

_MASK = 2**64 - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NO_MERGE = np.iinfo(np.int32).max


@dataclass
class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback, and how they merge."""

    texts: list[bytes]  # what each id stands for
    ids: dict[str, int]
    ranks: dict[str, int]  # order of merging: lower first
    bytes_: list[int]  # ids of single bytes
    words: str  # pattern of the parts of a text that no piece crosses
    remembered: dict[str, int] = field(default_factory=dict)  # number of each word's plain segmentation
    # Of each segmentation: its word, the merges skipped for it, its ids, and how many merges came up after the last skip.
    variants: list[tuple[str, tuple[int, ...]]] = field(default_factory=list)
    written: list[tuple[int, ...]] = field(default_factory=list)
    merges: list[int] = field(default_factory=list)
    skipping: dict[tuple[int, int], int] = field(default_factory=dict)  # segmentation and next skip to segmentation

    def __post_init__(self) -> None:
        """Tables of the same merges for many words at once: pairs of ids, their rank and result."""
        self.characters = -np.arange(1, 0x110001, dtype=np.int32)  # those without a piece stay negative
        pairs = []
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, self.ranks[piece], i))
        self.pairs, self.pair_ranks, self.pair_ids = np.array(sorted(pairs), np.int64).reshape(-1, 3).T.copy()

    @classmethod
    def load(cls, path: str) -> PieceModel:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts, ids, scores, bytes_ = [], {}, {}, [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                texts.append(piece.replace(SPACE, " ").encode())
        if not any(bytes_):
            raise ValueError("the model has no byte pieces, so texts could not be decoded without loss")
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("the model has pieces that span words")
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        alone = "".join(c for c in "\n\t\r" if not any(c in piece for piece in ids))
        words = f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else "")
        return cls(texts, ids, {piece: order[score] for piece, score in scores.items()}, bytes_, words)

    def segment(self, word: str, skipped: tuple[int, ...] = ()) -> tuple[tuple[int, ...], int]:
        """The ids of one word if the merges that come up at the places ``skipped`` are not made, and how many come up."""
        size = len(word)
        end = list(range(1, size + 1))  # of the piece that starts here; 0 inside a piece
        before = list(range(-1, size))  # start of the piece that ends here
        ranks = self.ranks
        agenda = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
        heapify(agenda)
        seen = 0
        while agenda:
            _, start, middle, stop = heappop(agenda)
            if end[start] != middle or end[middle] != stop:
                continue
            seen += 1
            if seen - 1 in skipped:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            if start:
                first = before[start]
                rank = ranks.get(word[first:stop])
                if rank is not None:
                    heappush(agenda, (rank, first, start, stop))
            if stop < size:
                rank = ranks.get(word[start : end[stop]])
                if rank is not None:
                    heappush(agenda, (rank, start, stop, end[stop]))
        found, start = [], 0
        while start < size:
            piece = word[start : end[start]]
            found.append(self.ids.get(piece, -ord(piece[0]) - 1))
            start = end[start]
        return self._with_bytes(found), seen

    def _with_bytes(self, ids: list[int]) -> tuple[int, ...]:
        """Write characters without a piece (negative) as bytes."""
        if min(ids) >= 0:
            return tuple(ids)
        return tuple(b for i in ids for b in ([i] if i >= 0 else [self.bytes_[x] for x in chr(-i - 1).encode()]))

    def _merges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging neighbours, the two columns of ``symbols``."""
        left, right = symbols[..., 0].astype(np.int64), symbols[..., 1].astype(np.int64)
        pair = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NO_MERGE), self.pair_ids[at]

    def segment_all(self, words: Iterable[str]) -> dict[str, tuple[tuple[int, ...], int]]:
        """The ids and merges of many words, as ``segment`` gives them without skips.

        Words of one length advance together by one merge each, so they keep equal numbers of pieces.
        """
        found, by_size = {}, defaultdict(list)
        for word in words:
            by_size[len(word)].append(word)
        for size, own in by_size.items():
            if size == 1 or size > LONG_WORD:
                found.update((word, self.segment(word)) for word in own)
                continue
            codes = np.array(own, f"<U{size}").view(np.uint32).reshape(-1, size)
            symbols, own = self.characters[codes], np.array(own, object)
            ranks, results = self._merges(np.lib.stride_tricks.sliding_window_view(symbols, 2, 1))
            word = np.arange(len(own))
            while len(word):
                best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(word), np.int64)
                goes_on = ranks.min(axis=1, initial=_NO_MERGE) < _NO_MERGE
                done = symbols[~goes_on]
                written = map(tuple if done.min(initial=0) >= 0 else self._with_bytes, done.tolist())
                merged = size - symbols.shape[1]
                found.update((own_word, (ids, merged)) for own_word, ids in zip(own[word[~goes_on]].tolist(), written))
                word, symbols = word[goes_on], symbols[goes_on]
                ranks, results, best = ranks[goes_on], results[goes_on], best[goes_on]
                row, merged = np.arange(len(word)), results[np.arange(len(word)), best]
                symbols = _without(symbols, best + 1)
                symbols[row, best] = merged
                ranks, results = _without(ranks, best), _without(results, best)
                for place in (best - 1, best):  # the merged piece has new neighbours
                    fits = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                    at = place[fits]
                    pair = np.stack([symbols[fits, at + k] for k in range(2)], -1)
                    ranks[fits, at], results[fits, at] = self._merges(pair)
        return found

    def encode_all(self, texts: list[str], dropout: float = 0.0, seed: int = 0) -> list[list[int]]:
        """The ids of each text; with dropout 0 those that SentencePiece gives."""
        if not self.written or len(self.written) > REMEMBERED:
            self.remembered, self.variants, self.written, self.merges, self.skipping = {}, [], [], [], {}
            self._remember("", (), tuple(self.bytes_[b] for b in SPACE.encode()), 0)
        known = self.remembered
        split = [self._words(text) for text in texts]
        new = {word for words in split for word in words if word not in known}
        for word, (ids, merges) in self.segment_all(new).items():
            self._remember(word, (), ids, merges)
        found = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = [len(words) for words in split]
        if dropout:
            hashes = [int.from_bytes(blake2b(text.encode(), digest_size=8).digest()) for text in texts]
            place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keys = np.repeat(np.array(hashes, np.uint64), sizes) ^ mix(np.array([seed & _MASK], np.uint64) + _STEP)
            self._skip(found, mix(keys + place.astype(np.uint64) * _STEP), dropout)
        written = map(self.written.__getitem__, found.tolist())
        return [list(chain.from_iterable(islice(written, size))) for size in sizes]

    def _remember(self, word: str, skipped: tuple[int, ...], ids: tuple[int, ...], merges: int) -> int:
        if not skipped:
            self.remembered[word] = len(self.written)
        self.variants.append((word, skipped))
        self.written.append(ids)
        self.merges.append(merges)
        return len(self.written) - 1

    def _skip(self, found: np.ndarray, keys: np.ndarray, dropout: float) -> None:
        """Replace plain segmentations by those with merges skipped, each with probability ``dropout``.

        The number of merges made before the next skip is drawn at once, so occurrences
        with the same skips share one remembered segmentation.
        """
        at = np.arange(len(found))
        while len(at):
            keys = mix(keys + _STEP)
            chance = ((keys >> np.uint64(11)).astype(float) + 0.5) / 2**53
            made = np.log(chance) / np.log1p(-dropout) if dropout < 1 else np.zeros(len(at))
            skips = made < np.array(self.merges)[found[at]]
            at, keys, made = at[skips], keys[skips], made[skips].astype(np.int64)
            cases, case = np.unique(found[at] << 32 | made, return_inverse=True)
            numbers = [self._skipping(number >> 32, number & 0xFFFFFFFF) for number in cases.tolist()]
            found[at] = np.array(numbers, np.int64)[case]

    def _skipping(self, number: int, made: int) -> int:
        """The segmentation like ``number`` that makes so many more merges and then skips one."""
        found = self.skipping.get((number, made))
        if found is None:
            word, skipped = self.variants[number]
            skipped += ((skipped[-1] + 1 if skipped else 0) + made,)
            ids, seen = self.segment(word, skipped)
            found = self.skipping[number, made] = self._remember(word, skipped, ids, seen - skipped[-1] - 1)
        return found

    def _words(self, text: str) -> list[str]:
        """The parts of a text that are segmented apart, with a space before the first.

        Where the text itself has the sign for a space there is an empty word, which is written in bytes.
        """
        if not text:
            return []
        first, *others = (part.replace(" ", SPACE) for part in text.split(SPACE))
        words = re.findall(self.words, SPACE + first)
        for part in others:
            words += ["", *re.findall(self.words, part)]
        return words

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        texts = self.texts
        return b"".join([texts[i] for i in ids])[1:].decode()


def _without(rows: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The rows, each without the cell in its own column."""
    kept = np.arange(rows.shape[1] - 1)
    return np.take_along_axis(rows, kept + (kept >= column[:, None]), axis=1)


def encode_pieces(docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Add pieces (the ids of ``text``), n_pieces and lossless (whether they decode to the text).

    Each merge of each occurrence of a word is skipped with probability ``dropout``; change ``seed`` between epochs for
    other segmentations. An empty text has no pieces. A NULL text has NULL pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        model, column = shared.value, batch.column("text")
        sizes, lossless, pieces = [], [], []
        _, offsets = utf8(column)
        for first, last in groups(offsets, GROUP_BYTES):
            texts = column.slice(first, last - first).to_pylist()
            found = model.encode_all([text or "" for text in texts], dropout, seed)
            lossless += [text is None or model.decode(ids) == text for text, ids in zip(texts, found)]
            sizes += [len(ids) for ids in found]
            found = [None if text is None else ids for text, ids in zip(texts, found)]
            pieces.append(pa.array(found, pa.list_(pa.int32())))
        pieces = pa.concat_arrays(pieces) if pieces else pa.array([], pa.list_(pa.int32()))
        return [pieces, pa.array(sizes, pa.int64()), pa.array(lossless, pa.bool_())]

    return with_batch_columns(docs, encode, "pieces array<int>, n_pieces long, lossless boolean")

