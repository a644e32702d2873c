"""Group spelling variants: words one edit away from a much more frequent word.

Two words that differ by one inserted, deleted or replaced character agree in their first
or their second half. An index over all words, read from the left and from the right,
matches one half exactly and then extends the match across the other half, where it
allows one error. Each index is an FM-index of delimited words: a match is a range of
rows in the sorted list of all suffixes, and one more character narrows the range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.llm.storage import saved
from strideline.llm.words import groups, utf8

MIN_LENGTH = 5
MIN_COUNT = 3
# Characters of words that one task indexes, and as many that it looks up.
CELL = 1_000_000
# Words looked up at a time.
TOGETHER = 4_096
# Rows of a range that are followed one by one; longer ranges are followed letter by letter.
FEW = 32

# Bytes of A-Z, a-z and À-ÿ. In UTF-8 the latter have this first byte, and no others do.
_LATIN_LEAD = 0xC3
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), _LATIN_LEAD]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _code_points(words: list[str]) -> np.ndarray:
    """All letters as numbers above 0, with a 0 after each word."""
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
    text[np.cumsum([len(word) + 1 for word in words]) - 1] = 0
    return text


class WordIndex:
    """FM-index of distinct words that finds those one edit away, given that they start alike.

    Words are stored back to front, so that a match grows from a word's first letter to its
    last. A match is a range of rows, ``low`` to ``high``, in the sorted list of suffixes.
    """

    def __init__(self, words: list[str]) -> None:
        backward = [word[::-1] for word in words]
        self.order = np.array(sorted(range(len(words)), key=backward.__getitem__), np.int64)
        text = np.append(0, _code_points([backward[i] for i in self.order]))
        self.letters, text = np.unique(text, return_inverse=True)
        self.rows, self.words = len(text), len(words)
        self.before = np.roll(text, 1)[_sorted_suffixes(text)]
        by_letter = np.argsort(self.before, kind="stable")
        # Where each row moves when the match grows by the letter before it.
        self.moved = np.empty(self.rows, np.int64)
        self.moved[by_letter] = np.arange(self.rows)
        self.keys = self.before[by_letter] * self.rows + by_letter

    def borders(self, letter: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the border of a range moves when the match grows by ``letter``."""
        return np.searchsorted(self.keys, letter * self.rows + row)

    def grow(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of matches that are one letter longer; without any rows if there is no such match."""
        new_low = self.moved[low]
        new_high = new_low + (self.before[low] == letter)
        many = np.flatnonzero(high - low > 1)
        new_low[many] = self.borders(letter[many], low[many])
        new_high[many] = self.borders(letter[many], high[many])
        return new_low, new_high

    def _other_letters(self, letter, low, high) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches that grow by another letter than ``letter``: number of the match, low and high."""
        size = high - low
        few, many = np.flatnonzero(size <= FEW), np.flatnonzero(size > FEW)
        # Of a short range, each row goes on by itself.
        match = np.repeat(few, size[few])
        row = np.arange(len(match)) + np.repeat(low[few] - np.cumsum(size[few]) + size[few], size[few])
        other = (self.before[row] != letter[match]) & (self.before[row] > 0)
        match, row = match[other], self.moved[row[other]]
        letters = np.arange(1, len(self.letters))
        new_low, new_high = (self.borders(letters, border[many, None]) for border in (low, high))
        at, place = np.nonzero((new_high > new_low) & (letters != letter[many, None]))
        return (
            np.append(match, many[at]),
            np.append(row, new_low[at, place]),
            np.append(row + 1, new_high[at, place]),
        )

    def one_edit_away(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of the word looked up, number of the indexed word), some more than once.

        The first ``exact`` letters of each word looked up must match.
        """
        text = _code_points(words)
        known = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        text = np.where(self.letters[known] == text, known, len(self.letters))  # one number for all unknown letters
        at = np.append(0, np.flatnonzero(text == 0)[:-1] + 1)
        word, left = np.arange(len(words)), exact.astype(np.int64)
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.words + 1)
        # Matches that had their error go on exactly, all at once: word, place, low and high.
        after = [np.zeros(0, np.int64)] * 4
        words, rows = [], []
        while len(word) or len(after[0]):
            letter = text[at]
            on = left <= 0  # an error is allowed here
            inside = on & (letter > 0)
            match, new_low, new_high = self._other_letters(letter[on], low[on], high[on])
            match = np.flatnonzero(on)[match]
            replaced = letter[match] > 0
            inserted = word[match], at[match], new_low, new_high
            instead = word[match][replaced], at[match][replaced] + 1, new_low[replaced], new_high[replaced]
            deleted = word[inside], at[inside] + 1, low[inside], high[inside]
            after = [np.concatenate(parts) for parts in zip(after, inserted, instead, deleted)]

            last = text[after[1]]
            after[2:] = self.grow(last, *after[2:])
            alive = after[3] > after[2]
            ends = alive & (last == 0)
            words.append(after[0][ends])
            rows.append(after[2][ends] - 1)  # the first row is the end of the text
            after = [part[alive & (last > 0)] for part in after]
            after[1] = after[1] + 1

            low, high = self.grow(letter, low, high)
            alive = (high > low) & (letter > 0)
            word, at, left, low, high = word[alive], at[alive] + 1, left[alive] - 1, low[alive], high[alive]
        return np.concatenate(words), self.order[np.concatenate(rows)]


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` begin, in sorted order, by ranks of runs that double in length."""
    rank, size = text + 1, 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-size] = rank[size:]
        keys = rank * (rank.max() + 1) + after
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.append(1, 1 + np.cumsum(keys[1:] != keys[:-1]))
        if ranks[-1] == len(text):
            return order
        rank = np.empty_like(ranks)
        rank[order] = ranks
        size *= 2


def _near_words(table: pa.Table) -> pa.Table:
    """The pairs of near words of one group, whose members are indexed or looked up."""
    texts = table.column("text").to_pylist()
    exact = table.column("exact").to_numpy()
    indexed, asked = (np.flatnonzero(table.column(name).to_numpy()) for name in ("indexed", "asked"))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(indexed) and len(asked):
        index = WordIndex([texts[i] for i in indexed])
        for first in range(0, len(asked), TOGETHER):
            part = asked[first : first + TOGETHER]
            a, b = index.one_edit_away([texts[i] for i in part], exact[part])
            left.append(part[a])
            right.append(indexed[b])
    pairs = np.unique(np.concatenate(left) * len(texts) + np.concatenate(right))
    word, n = table.column("word"), table.column("n")
    a, b = np.divmod(pairs, max(1, len(texts)))
    return pa.table({"word": word.take(a), "near": word.take(b), "near_n": n.take(b)})


def near_pairs(counts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """All pairs of words one edit apart, in both directions: word, near and near_n.

    ``counts`` has distinct words of ``min_length`` (at least 4) code points or more and
    their count ``n``. Words are compared where they share their first or last letters;
    large groups are cut into cells that hold a bounded number of letters.
    """
    start = min_length // 2
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.explode(
        F.array(
            F.struct(F.lit(False).alias("backward"), F.col("word").alias("text"), half.alias("exact")),
            F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("text"), (F.length("word") - half).alias("exact")),
        )
    )
    read = counts.select("word", "n", ways.alias("way")).select("word", "n", "way.*", F.left("way.text", F.lit(start)).alias("start"))
    sizes = read.groupBy("backward", "start").agg(F.ceil(F.sum(F.length("text")) / CELL).cast("int").alias("parts"))
    dealt = read.join(sizes, ["backward", "start"]).withColumn("own", F.pmod(F.hash("word"), "parts"))
    # Each part is indexed once for every part that is looked up in it.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    same = F.col("own") == F.col("other")
    yes, no = F.lit(True), F.lit(False)
    cells = F.array(
        F.struct(F.col("own").alias("index"), F.col("other").alias("lookup"), yes.alias("indexed"), same.alias("asked")),
        F.when(~same, F.struct(F.col("other").alias("index"), F.col("own").alias("lookup"), no.alias("indexed"), yes.alias("asked"))),
    )
    dealt = dealt.withColumn("cell", F.explode(F.array_compact(cells))).select("*", "cell.*").drop("cell")
    groups = dealt.groupBy("backward", "start", "index", "lookup")
    return groups.applyInArrow(_near_words, "word string, near string, near_n long").distinct()


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for first, last in groups(offsets):
            own = offsets[first : last + 1] - offsets[first]
            text = data[offsets[first] : offsets[last]]
            letter = _LETTER[text]
            letter[1:] |= text[:-1] == _LATIN_LEAD
            begins = letter.copy()
            begins[1:] &= ~letter[:-1]
            starts = own[:-1][own[:-1] < own[1:]]
            begins[starts] = letter[starts]
            word = np.flatnonzero(begins)
            length = np.append(0, np.cumsum(letter))
            ends = pa.array(np.append(length[word], length[-1]).astype(np.int32))
            letters = pa.py_buffer(_LOWER[text[letter]])
            words = pa.StringArray.from_buffers(len(word), ends.buffers()[1], letters)
            ids = batch.column("doc_id").take(pa.array(np.searchsorted(own, word, "right") - 1 + first))
            yield pa.RecordBatch.from_arrays([ids, words], ["doc_id", "word"])


def text_words(docs: DataFrame) -> DataFrame:
    """Every word of every whole ``text``, with ``doc_id``: runs of Latin letters, A-Z in lower case."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_split, "doc_id long, word string")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to; every step skips twice as many forms."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Find each word's more usual spelling.

    ``words`` has one row per occurrence, in the column ``word``. Words of at least
    ``min_length`` code points that occur ``min_count`` times are compared. Returns per
    word: word; form, the most frequent word one edit away (ties: the first in code-point
    order) if it occurs at least twice as often, else NULL; root, where the forms lead in
    the end; n, the word's count; n_near, the number of words one edit away; and form_n.
    NULL and shorter words are left out.
    """
    usable = words.select("word").where(F.length("word") >= min_length)
    counts = saved(usable.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_pairs(counts, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counts.join(near, "word", "left")
    usual = -F.col("best.minus_n") >= 2 * F.col("n")
    found = saved(
        joined.select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
