"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts up to three bytes long holds how often
each byte followed. A text's code length in a language is the number of bits that
its statistics, frozen after learning, need for the text: a byte not yet seen in a
context costs an escape and is then predicted from the next shorter context. The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.columns import with_batch_columns
from strideline.llm.words import GROUP_BYTES, groups, utf8

ORDER = 3
UNDETERMINED = "und"


@dataclass
class ContextTrees:
    """Bits per byte under the frozen statistics, for every language at once.

    ``keys[k]`` lists the sorted runs of k + 1 bytes seen in any language and
    ``bits[k]`` the cost of each run's last byte after the others. ``contexts[k]``
    and ``escapes[k]`` hold the cost of an escape from a context of k bytes.
    """

    languages: list[str]
    keys: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def from_counts(cls, languages: list[str], language: np.ndarray, run: np.ndarray, count: np.ndarray) -> ContextTrees:
        """Build the trees from counts of four-byte runs per language."""
        trees = cls(languages, [], [], [], [])
        lower = np.full((1, len(languages)), 8.0)  # without any context, all bytes are alike
        lower_keys = np.zeros(1, np.uint32)
        for k in range(ORDER + 1):
            runs = run.astype(np.uint32) & np.uint32(2 ** (8 * (k + 1)) - 1)
            keys, at = np.unique(runs, return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (at, language), count)
            contexts, context = np.unique(keys >> np.uint32(8), return_inverse=True)
            total = np.zeros((len(contexts), len(languages)))
            distinct = np.zeros_like(total)
            np.add.at(total, context, seen)
            np.add.at(distinct, context, seen > 0)
            whole = np.maximum(total + distinct, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / whole), 0.0)
            suffix = np.searchsorted(lower_keys, keys & np.uint32(2 ** (8 * k) - 1))
            known = -np.log2(np.maximum(seen, 1) / whole[context])
            lower = np.where(seen > 0, known, escape[context] + lower[suffix])
            lower_keys = keys
            trees.keys.append(keys)
            trees.bits.append(lower.astype(np.float32))
            trees.contexts.append(contexts)
            trees.escapes.append(escape.astype(np.float32))
        return trees

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language."""
        found = np.zeros((len(offsets) - 1, len(self.languages)))
        for first, last in groups(offsets, max(1, 4 * GROUP_BYTES // (len(self.languages) + 4))):
            own = offsets[first : last + 1]
            runs = byte_runs(data[own[0] : own[-1]], own - own[0])
            if len(runs):
                filled = np.flatnonzero(np.diff(own))
                found[first + filled] = np.add.reduceat(self._bits(runs), (own - own[0])[filled], axis=0)
        return found

    def _bits(self, runs: np.ndarray, k: int = ORDER) -> np.ndarray:
        if k < 0:
            return np.full((len(runs), len(self.languages)), 8.0, np.float32)
        at = np.minimum(np.searchsorted(self.keys[k], runs), len(self.keys[k]) - 1)
        bits = self.bits[k][at]
        missing = np.flatnonzero(self.keys[k][at] != runs)
        if len(missing):
            runs = runs[missing]
            context = runs >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
            escape = np.where((self.contexts[k][at] == context)[:, None], self.escapes[k][at], np.float32(0))
            bits[missing] = escape + self._bits(runs & np.uint32(2 ** (8 * k) - 1), k - 1)
        return bits


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in the same text (zeros before the text's start)."""
    wide = data.astype(np.uint32)
    runs = wide.copy()
    for back in range(1, ORDER + 1):
        runs[back:] |= wide[:-back] << np.uint32(8 * back)
    for place in range(ORDER):  # cut what belongs to the text before
        at = offsets[:-1] + place
        at = at[at < offsets[1:]]
        runs[at] &= np.uint32(2 ** (8 * (place + 1)) - 1)
    return runs


def _count_runs(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            language = np.array([numbers[x] for x in batch.column("lang").to_pylist()], np.uint64)
            for first, last in groups(offsets):
                own = offsets[first : last + 1]
                runs = byte_runs(data[own[0] : own[-1]], own - own[0]).astype(np.uint64)
                runs |= np.repeat(language[first:last], np.diff(own)) << np.uint64(32)
                keys, counts = np.unique(runs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["run", "n"])

    return count


def learn_languages(docs: DataFrame, texts_per_language: int = 1000) -> ContextTrees:
    """Learn context trees from ``docs`` (``text``, ``lang``; rows with a NULL in either or without text are ignored).

    About ``texts_per_language`` different whole texts of each language are used, chosen by
    a hash of the text, which bounds the trees' size. Copies count once.
    """
    key = F.xxhash64("text").alias("key")
    docs = docs.select("text", F.col("lang").cast("string").alias("lang"), key).dropna().where("text <> ''")
    sizes = {row["lang"]: row["count"] for row in docs.select("lang", "key").distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], [], [], [], [])
    shares = F.create_map(*(F.lit(x) for name in languages for x in (name, texts_per_language / sizes[name])))
    chosen = docs.where(F.pmod("key", F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).dropDuplicates(["lang", "key"])
    counts = chosen.mapInArrow(_count_runs(languages), "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    run = counts["run"].to_numpy().astype(np.uint64)
    language = (run >> np.uint64(32)).astype(np.int64)
    return ContextTrees.from_counts(languages, language, run & np.uint64(2**32 - 1), counts["n"].to_numpy())


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add the language of each whole text.

    Adds lang_pred (``und`` if the text is NULL or has no letter, or if no language was
    learned) and score, the winner's share of probability if all languages are equally
    likely beforehand (0 for ``und``). Ties go to the first language in sorted order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def identify(batch: pa.RecordBatch) -> list[pa.Array]:
        trees = shared.value
        lettered = batch.column("_lettered").to_numpy(zero_copy_only=False)
        if not trees.languages or not len(lettered):
            return [pa.array([UNDETERMINED] * len(lettered), pa.string()), pa.array(np.zeros(len(lettered)))]
        bits = trees.code_lengths(*utf8(batch.column("text")))
        best = bits.argmin(axis=1)
        longer = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
        names = np.where(lettered, np.array(trees.languages, object)[best], UNDETERMINED)
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, 1 / np.exp2(-longer).sum(axis=1), 0.0))]

    marked = docs.withColumn("_lettered", has_letter("text"))
    return with_batch_columns(marked, identify, "lang_pred string, score double").drop("_lettered")
