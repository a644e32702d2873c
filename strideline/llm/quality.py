"""Quality rules for texts, and verdicts on the hosts that they come from.

Each text is measured by counts of words, symbols and repetitions, and checked against
rules. A host whose texts mostly break a rule is rejected as a whole: its remaining texts
are likely to be bad in ways that the rules don't see. Shares of hosts with few texts are
drawn towards the share among all texts, by a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.storage import saved

WINDOW = 5
MAX_BAD_SHARE = 0.5
# The prior weighs at least as much as two texts, so that no single text condemns its host.
MOST_ALIKE = 1 / 3
# Verdicts on hosts with more than one in this many texts are broadcast: there are fewer of them.
FREQUENT = 1_000

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOL = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(in_order: Column) -> Column:
    """The sorted places of windows that occur more than once; ``in_order`` lists equal ones side by side."""

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["window"] == b["window"], F.lit(False))

    repeated = F.filter(
        in_order, lambda w, i: same(w, F.get(in_order, i - 1)) | same(w, F.get(in_order, i + 1))
    )
    return F.sort_array(F.transform(repeated, lambda w: w["at"]))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add counts over each whole ``text``; all are 0 for NULL and empty texts.

    - n_words: runs of characters other than white space
    - word_chars: characters in words
    - n_symbols: characters out of ``#*$%&|<>``
    - n_dup_lines: lines that hold a word and equal an earlier line
    - n_repeat_words: words in runs of five that occur more than once in the text, the
      first occurrence included

    Everything is computed row by row, without a shuffle. Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in COUNTS]
    split = docs.select(
        F.struct(*kept).alias("row"),
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        (F.size(F.split(text, _SYMBOL)) - 1).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(_SPACES)) != "").alias("lines"),
    )
    word_chars = F.length(F.array_join("words", "")).cast("long").alias("word_chars")
    n_dup_lines = (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")
    hashes = F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")
    n_words = F.size("words").cast("long").alias("n_words")
    hashed = split.select("row", n_words, word_chars, "n_symbols", n_dup_lines, hashes)
    # Each window as the hashes of its words, side by side.
    n_windows = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    beside = F.arrays_zip(*[F.slice("hashes", k + 1, n_windows).alias(f"word{k}") for k in range(WINDOW)])
    windows = F.transform(beside, lambda window: F.xxhash64(window)).alias("windows")
    hashed = hashed.select("row", *COUNTS[:-1], windows)
    # Most texts repeat nothing, which is seen without sorting.
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))
    counts = ["row", *COUNTS[:-1]]
    ordered = hashed.select(*counts, F.when(some, F.sort_array(placed)).alias("in_order"))
    starts = ordered.select(*counts, _repeated(F.col("in_order")).alias("starts"))
    # A window adds the words up to the next repeated one, at most all of its own.
    own = F.transform(
        "starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))
    )
    n_repeat_words = F.coalesce(F.aggregate(own, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")
    return starts.select("row.*", *COUNTS[:-1], n_repeat_words.alias("n_repeat_words"))


def broken_rules() -> dict[str, Column]:
    """Each rule's name and whether a text with these counts breaks it."""
    return {
        "few_words": F.col("n_words") < 10,
        "repeated_words": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("word_chars"),
        "repeated_lines": 10 * F.col("n_dup_lines") > F.col("n_words"),
    }


def _host_shares(counted: DataFrame) -> DataFrame:
    """Per host: ``texts`` and, for each rule, the share of texts that break it, drawn towards that of all.

    The share among a host's texts is taken as a draw from a beta distribution over
    hosts. Its mean is the share among all texts, and ``alike``, the correlation of texts
    of one host, follows from how much hosts differ beyond chance. At 0 only the mean counts.
    """
    rules = list(broken_rules())
    hosts = counted.groupBy("host").agg(
        F.count("*").alias("texts"), *[F.count_if(f"broken.{r}").alias(r) for r in rules]
    )
    hosts = saved(hosts)
    named = hosts.where("host IS NOT NULL")
    sums = named.agg(
        F.count("*").alias("hosts"),
        F.sum("texts").alias("texts"),
        F.sum(F.col("texts").cast("double") * F.col("texts")).alias("squares"),
        *[F.sum(r).alias(r) for r in rules],
        *[F.sum(F.col(r).cast("double") * F.col(r) / F.col("texts")).alias(f"{r}_squares") for r in rules],
    ).first()
    shares = []
    for r in rules:
        texts = sums["texts"] or 1
        mean = (sums[r] or 0) / texts
        chance = mean * (1 - mean)
        between = (sums[f"{r}_squares"] or 0) - texts * mean**2 - chance * (sums["hosts"] - 1)
        possible = chance * (texts - (sums["squares"] or 0) / texts - (sums["hosts"] - 1))
        alike = min(MOST_ALIKE, max(0.0, between / possible)) if possible > 0 else 0.0
        weight = F.col("texts") * alike / (F.col("texts") * alike + (1 - alike))
        share = weight * F.col(r) / F.col("texts") + (1 - weight) * F.lit(mean)
        shares.append(F.when(F.col("host").isNotNull(), share).alias(r))
    return hosts.select("host", "texts", *shares)


def judge_texts(docs: DataFrame, host: str, max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Judge whole texts by their own counts and by the host that they come from.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``host``. Returns one row per
    row: doc_id, host, the counts of ``with_text_counts``, base_failed (fewer than ten words,
    or more than 20% of them in repeated runs), bad_share (the largest share of the host's
    texts that break one rule, after shrinking) and kept, which is false if base_failed, or
    if bad_share exceeds ``max_bad_share``. Rows without a host have no bad_share and are
    judged by themselves. Repeated rows count as often as they occur.
    """
    counted = with_text_counts(docs.select(F.col("doc_id"), F.col(host).cast("string").alias("host"), "text"))
    broken = F.struct(*[broke.alias(name) for name, broke in broken_rules().items()])
    counted = saved(counted.select("doc_id", "host", *COUNTS, broken.alias("broken")))

    hosts = _host_shares(counted)
    total = hosts.agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    verdicts = hosts.select(
        F.col("host").alias("of_host"), "texts", F.greatest(*broken_rules()).alias("bad_share")
    )
    is_frequent = F.col("texts") * FREQUENT > total
    frequent = F.broadcast(verdicts.where(is_frequent))
    same = F.expr("host <=> of_host")
    often = counted.join(frequent, same)
    seldom = counted.join(frequent, same, "left_anti").join(verdicts.where(~is_frequent), same)

    base_failed = F.col("broken.few_words") | F.col("broken.repeated_words")
    good_host = F.coalesce(F.col("bad_share") <= max_bad_share, F.lit(True))
    return often.unionByName(seldom).select(
        "doc_id", "host", *COUNTS, base_failed.alias("base_failed"), "bad_share", (~base_failed & good_host).alias("kept")
    )
