"""Toxicity scores from the nearest labelled examples.

Examples and texts are TF-IDF vectors over all their words, in which words that set
toxic examples apart weigh more. An index of the examples finds the exact nearest ones
by cosine. Their votes, which grow with similarity so that a copy outvotes texts that
are merely alike, are calibrated to the share of toxic examples.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import InitVar, dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.llm.columns import with_batch_columns
from strideline.llm.storage import saved
from strideline.llm.words import groups, utf8, word_hashes

EXAMPLES = 24_000
# How many times likelier than in clean examples a distinctive word is in toxic ones, and
# how much more than other words it weighs at most.
LIFT = 10
EXTRA_WEIGHT = 10
NEIGHBOURS = 15
# Votes grow with this power of the cosine.
VOTE_POWER = 3
# Words in more than one in COMMON examples are frequent.
COMMON = 10
# Neighbouring examples whose largest weights decide together whether they are looked at.
BLOCK = 64
# Examples are put in order by this many directions in which they differ most.
DIRECTIONS = 8
# Texts compared at once.
TOGETHER = 128
# Cosines closer than this are equal but for rounding.
TIE = 1e-6
# The stored index travels in parts of this size.
PART_BYTES = 1 << 24

_COLUMNS = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"
_VECTOR_NAMES = ["doc_id", "toxic", "places", "weights"]
_VECTOR_SCHEMA = pa.schema(
    list(zip(_VECTOR_NAMES, [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32())]))
)
_VECTORS = "doc_id long, toxic int, places array<int>, weights array<float>"
_OTHER_SIGNS = r"[^\x00-\x7F\pL\pM\pN]"
# ASCII characters between words become spaces.
_SPACED = np.array([i if i > 127 or chr(i).isalnum() else 32 for i in range(256)], np.uint8)
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of texts: the first one's row, the hashes of their words and where each text begins.

    Words are runs of letters and digits in lower case. Characters of scripts without
    spaces are words of their own.
    """
    try:
        text = pc.utf8_lower(column.cast(pa.large_string()))
    except pa.ArrowInvalid:  # some bytes are no UTF-8
        texts = [x and x.decode(errors="replace") for x in column.cast(pa.large_binary()).to_pylist()]
        text = pc.utf8_lower(pa.array(texts, pa.large_string()))
    text = pc.replace_substring_regex(text, _OTHER_SIGNS, " ")
    data, offsets = utf8(pc.replace_substring_regex(text, _UNSPACED, r" \1 "))
    for first, last in groups(offsets):
        own = offsets[first : last + 1]
        yield first, *word_hashes(_SPACED[data[own[0] : own[-1]]], own - own[0])


def _vector_counts(column: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For texts with words: row, places of the distinct words in ``terms`` (sorted) and counts.

    Words that are not in ``terms`` have places after its end.
    """
    for first, words, begins in _hashes(column):
        different, word = np.unique(words, return_inverse=True)
        place = np.searchsorted(terms, different)
        other = place == len(terms)
        other[~other] = terms[place[~other]] != different[~other]
        place[other] = len(terms) + np.flatnonzero(other)
        place = place[word]
        row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        keys, counts = np.unique(row * (len(terms) + len(words)) + place, return_counts=True)
        row, place = np.divmod(keys, max(1, len(terms) + len(words)))
        cuts = np.flatnonzero(np.diff(row)) + 1
        for rows, places, n in zip(np.split(row, cuts), np.split(place, cuts), np.split(counts, cuts)):
            if len(rows):
                yield first + int(rows[0]), places, n


def _alike(rows: np.ndarray) -> np.ndarray:
    """An order in which rows with the same signs along the main directions of all rows are neighbours."""
    centred = rows - rows.mean(axis=0) if len(rows) else rows
    _, directions = np.linalg.eigh((centred.T @ centred).astype(float))
    signs = centred @ directions[:, -DIRECTIONS:].astype(rows.dtype) > 0
    return np.lexsort(signs.T) if signs.size else np.arange(len(rows))


@dataclass
class ExampleIndex:
    """Labelled examples and, for each word, those that have it, in blocks with their largest weight.

    ``vectors`` holds the number of words of each example and, one example after the
    other, the places of its words in ``terms`` and their weights.
    """

    terms: np.ndarray
    idf: np.ndarray  # weight of each word
    ids: np.ndarray
    toxic: np.ndarray
    vectors: InitVar[tuple[np.ndarray, np.ndarray, np.ndarray]] = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    unseen: float = 1.0  # weight of a word that no example has

    def __post_init__(self, vectors: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        words, term, weight = vectors
        example = np.repeat(np.arange(len(words)), words)
        often = np.bincount(term, minlength=len(self.terms)) > len(words) / COMMON
        self.column = np.where(often, np.cumsum(often) - 1, -1).astype(np.int32)
        inside = often[term]
        frequent = np.zeros((len(words), int(often.sum())), weight.dtype)
        frequent[example[inside], self.column[term[inside]]] = weight[inside]
        # Blocks hold examples that are alike, so that their largest weights say much.
        self.order = _alike(frequent)
        self.place = np.argsort(self.order)
        blocks = -(-len(words) // BLOCK)
        filled = np.zeros((blocks * BLOCK, frequent.shape[1]), weight.dtype)
        filled[: len(words)] = frequent[self.order]
        # Weights of frequent words by block, word and place in the block.
        self.frequent = np.ascontiguousarray(filled.reshape(blocks, BLOCK, frequent.shape[1]).transpose(0, 2, 1))
        self.most = self.frequent.max(axis=2, initial=0).T
        # Other words have lists of their examples.
        example, term, weight = self.place[example[~inside]], term[~inside], weight[~inside]
        order = np.argsort(term, kind="stable")
        self.example, self.weight = example[order].astype(np.int32), weight[order]
        self.begin = np.searchsorted(term[order], np.arange(len(self.terms) + 1)).astype(np.int32)

    def vector(self, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weights of a text's words in the index, for a vector of length 1 over all its words."""
        known = places < len(self.terms)
        weights = (1 + np.log(counts)) * self.unseen
        weights[known] *= self.idf[places[known]] / self.unseen
        return places[known], weights[known] / np.sqrt((weights**2).sum())

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int, without=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text's vector, the k examples of the largest cosine and their cosines.

        Ties go to the earlier example. ``without`` names an example to leave out for each text.

        Rare words give each example's share of the cosine at once. Frequent words, which
        most examples have, are only compared in blocks whose largest weights could lift an
        example to the k-th best so far.
        """
        for first in range(0, len(texts), TOGETHER):
            own = texts[first : first + TOGETHER]
            left_out = None if without is None else self.place[without[first : first + TOGETHER]]
            yield from self._nearest(own, k, left_out)

    def _nearest(self, texts, k: int, left_out) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        blocks = len(self.frequent)
        cosine = np.zeros((len(texts), blocks * BLOCK), self.frequent.dtype)
        frequent = np.zeros((len(texts), len(self.most)), self.frequent.dtype)
        for row, (places, weights) in enumerate(texts):
            column = self.column[places]
            often = column >= 0
            frequent[row, column[often]] = weights[often]
            lists = [slice(*ends) for ends in zip(self.begin[places].tolist(), self.begin[places + 1].tolist())]
            if lists:
                shares = np.concatenate([self.weight[own] for own in lists])
                shares *= np.repeat(weights.astype(shares.dtype), [own.stop - own.start for own in lists])
                cosine[row] = np.bincount(np.concatenate([self.example[own] for own in lists]), shares, cosine.shape[1])
        every = np.arange(len(texts))
        if left_out is not None:
            cosine[every, left_out] = -np.inf
        cosine = cosine.reshape(len(texts), blocks, BLOCK)
        best = cosine.max(axis=2, initial=-np.inf)
        reach = best + frequent @ self.most
        # The most promising blocks come first; they show which others can be passed over.
        open_ = np.zeros(reach.shape, bool)
        if blocks:
            np.put_along_axis(open_, np.argpartition(-reach, min(k, blocks - 1), axis=1)[:, : k + 1], True, axis=1)
        done = np.zeros_like(open_)
        while open_.any():
            for block in np.flatnonzero(open_.any(axis=0)):
                rows = np.flatnonzero(open_[:, block])
                cosine[rows, block] += frequent[rows] @ self.frequent[block]
                best[rows, block] = cosine[rows, block].max(axis=1)
            done |= open_
            # At least k examples reach the k-th largest of the blocks' best.
            least = np.partition(best, -k, axis=1)[:, -k, None] - TIE if k < blocks else np.full((len(texts), 1), -np.inf)
            open_ = (reach >= least) & ~done
        for row in every:
            at = np.flatnonzero(cosine[row].ravel() >= max(least[row, 0], np.finfo(cosine.dtype).tiny)) if blocks else every[:0]
            found, at = cosine[row].ravel()[at], self.order[at]
            order = np.lexsort((at, -np.round(found, 9)))[:k]
            yield at[order], found[order]

    def vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        power = cosines**VOTE_POWER
        return float((self.toxic[best] * power).sum() / power.sum()) if power.any() else 0.0


@dataclass
class ToxicityModel:
    """A stored example index, and the chance of being toxic for each vote."""

    index: bytes
    unlike: float = 0.5  # score of a text that shares no word with the examples
    votes: np.ndarray = field(default_factory=lambda: np.zeros(1))
    scores: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    @cached_property
    def examples(self) -> ExampleIndex:
        """The index, unpacked where it is first used; nobody needs the stored form there."""
        index, self.index = pickle.loads(self.index), b""
        return index

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray, weight_of_toxic: float) -> None:
        """Learn the share of toxic examples for each vote, from examples judged by the others.

        Shares never fall as votes rise (pooling neighbours that would).
        """
        weigh = np.array([1.0, weight_of_toxic])
        clean, bad = np.bincount(toxic, minlength=2) * weigh
        self.unlike = bad / (clean + bad) if clean + bad else 0.5
        pools: list[list[float]] = []
        for vote in np.unique(votes):
            labels = toxic[votes == vote]
            pools.append([vote, (labels * weigh[1]).sum(), (labels * weigh[1] + 1 - labels).sum()])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                _, a, b = pools.pop()
                pools[-1][1] += a
                pools[-1][2] += b
        if pools:
            first, part, all_ = np.array(pools).T
            self.votes, self.scores = first, (part + 0.5) / (all_ + 1)

    def score(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.scores))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        found: list[list[np.ndarray]] = [[], []]
        for first, words, begins in _hashes(batch.column("text")):
            for row, (begin, end) in enumerate(zip(begins[:-1], begins[1:]), first):
                found[toxic[row]].append(np.unique(words[begin:end]))
        for label, own in enumerate(found):
            if own:
                terms, n = np.unique(np.concatenate(own), return_counts=True)
                columns = [terms.view(np.int64), n * (not label), n * label]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["term", "clean", "toxic"])


def _terms(examples: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """All words of the examples (sorted hashes) and how much more than its rarity each weighs.

    The factor is above 1 for words that are ``LIFT`` times likelier in toxic examples. It
    is largest where chance doesn't explain that among so many words.
    """
    found = examples.mapInArrow(_count_terms, "term long, clean long, toxic long").groupBy("term")
    found = found.agg(F.sum("clean").cast("int").alias("clean"), F.sum("toxic").cast("int").alias("toxic")).toArrow()
    terms = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    in_clean, in_toxic = (found[name].to_numpy()[order].astype(float) for name in ("clean", "toxic"))
    share, n = toxic / max(1, clean + toxic), in_clean + in_toxic
    # The log-likelihood ratio of the word's split against that of all examples.
    ratio = np.zeros(len(terms))
    for part, expected in ((in_toxic, n * share), (in_clean, n * (1 - share))):
        some = part > 0
        ratio[some] += part[some] * np.log(part[some] / expected[some])
    lifted = in_toxic * clean >= in_clean * LIFT * toxic
    sure = np.minimum(1, ratio / np.log(max(2, (in_toxic > 1).sum())))
    return terms[order], 1 + EXTRA_WEIGHT * np.where(lifted & (in_toxic > 0), sure, 0) ** 3


def learn_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Build the example index from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Of the labels, ``examples`` at most are used (chosen by a hash, a third of them
    toxic if there are as many), so the index is small enough to broadcast. Inverse
    document frequencies cover all rows of ``docs``. Rows with a NULL label are ignored.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.dropna().where("toxic in (0, 1)")
    known = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    by_hash = labels.withColumn("h", F.xxhash64("doc_id")).orderBy("h", "doc_id")
    chosen = by_hash.where("toxic = 1").limit(examples // 3).union(by_hash.where("toxic = 0").limit(examples - examples // 3))
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(saved(chosen.drop("h"))), "doc_id"))
    used = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    clean, toxic = used.get(0, 0), used.get(1, 0)
    terms, factor = _terms(texts, clean, toxic)
    known_terms = docs.sparkSession.sparkContext.broadcast(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known_terms.value
        found, rows = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, places, _ in _vector_counts(batch.column("text"), terms):
                found[places[places < len(terms)]] += 1
        places = np.append(np.flatnonzero(found), len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.append(found, rows)[places])], ["place", "n"])

    counted = docs.select("text").mapInArrow(frequencies, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counted = counted.select(F.col("place").cast("int").alias("place"), "n").toArrow()
    n = np.zeros(len(terms) + 1)
    n[counted["place"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((n[-1] + 1) / (n[:-1] + 1)) + 1
    unseen = float(np.log(n[-1] + 1)) + 1

    empty = np.zeros(0, np.int64)
    weigh = docs.sparkSession.sparkContext.broadcast(ExampleIndex(terms, (idf * factor).astype(np.float32), empty, empty, unseen=unseen))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = weigh.value
        for batch in batches:
            for row, places, counts in _vector_counts(batch.column("text"), index.terms):
                places, weights = index.vector(places, counts)
                own = batch.slice(row, 1)
                vector = [pa.array([places.astype(np.int32)]), pa.array([weights.astype(np.float32)])]
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("toxic"), *vector], _VECTOR_NAMES)

    saved_vectors = saved(texts.mapInArrow(vectors, _VECTORS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, _VECTOR_SCHEMA).sort_by("doc_id").combine_chunks()
        ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(np.int64)
        words = pc.list_value_length(rows["places"]).to_numpy()
        flat = (pc.list_flatten(rows[name]).to_numpy() for name in ("places", "weights"))
        known = weigh.value
        data = pickle.dumps(ExampleIndex(known.terms, known.idf, ids, toxic, (words, *flat), known.unseen))
        for first in range(0, len(data), PART_BYTES):
            part = [pa.array([first]), pa.array([data[first : first + PART_BYTES]])]
            yield pa.RecordBatch.from_arrays(part, ["first", "data"])

    # The examples are bounded in number, so one task can hold them all.
    parts = saved_vectors.coalesce(1).mapInArrow(build, "first long, data binary").toArrow().sort_by("first")
    model = ToxicityModel(b"".join(parts["data"].to_pylist()))
    del parts
    # All that was computed with these is stored by now.
    known_terms.destroy()
    weigh.destroy()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged_by_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value.examples
        for batch in batches:
            place = np.searchsorted(index.ids, batch.column("doc_id"))
            vectors = zip(batch.column("places"), batch.column("weights"))
            vectors = [(places.values.to_numpy(), weights.values.to_numpy()) for places, weights in vectors]
            votes = pa.array([index.vote(*found) for found in index.nearest(vectors, NEIGHBOURS, place)], pa.float64())
            yield pa.RecordBatch.from_arrays([votes, batch.column("toxic")], ["vote", "toxic"])

    votes = saved_vectors.mapInArrow(judged_by_others, "vote double, toxic int").toArrow()
    shared.destroy()
    shares = [known.get(k, 0) / max(1, used.get(k, 0)) for k in (0, 1)]
    model.calibrate(votes["vote"].to_numpy(), votes["toxic"].to_numpy(), shares[1] / shares[0] if shares[0] else 1.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1, the calibrated chance that the text is toxic) and evidence.

    ``evidence`` lists the nearest examples with their cosine and label. It is empty
    for texts that share no word with the examples, NULL and empty texts included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        index = model.examples
        scores, evidence = np.full(len(batch), model.unlike), [[] for _ in range(len(batch))]
        vectors = {row: index.vector(*found) for row, *found in _vector_counts(batch.column("text"), index.terms)}
        for row, (best, cosines) in zip(vectors, index.nearest(list(vectors.values()), NEIGHBOURS)):
            if len(best):
                scores[row] = model.score(index.vote(best, cosines))
                evidence[row] = [
                    {"doc_id": int(index.ids[i]), "similarity": float(c), "toxic": int(index.toxic[i])}
                    for i, c in zip(best, cosines)
                ]
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        return [pa.array(scores), pa.array(evidence, kind)]

    return with_batch_columns(docs, score, _COLUMNS)
