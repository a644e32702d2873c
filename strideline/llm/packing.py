"""Length buckets that minimise padding, and batches of a fixed token budget within them.

All sequences of a bucket are padded to its boundary. Dynamic programming over the
histogram of all lengths finds the boundaries with the least padding in total.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.llm.storage import saved

# Rows whose places in a bucket one task counts out together.
GROUP_ROWS = 2_000


# Characters of scripts without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_OTHER = rf"[^\x20\x09-\x0D{_UNSPACED}]"
# A character of those scripts, a whole word of up to 16 characters, or four characters of a longer run.
_TOKEN = rf"[{_UNSPACED}]|(?<!{_OTHER}){_OTHER}{{1,16}}+(?!{_OTHER})|{_OTHER}{{1,4}}"


def token_count(text: str) -> Column:
    """About how many tokens a text has; NULL has none.

    Words between white space count as one each. Runs of more than 16 characters, such as
    encoded data, count as one for every four, and scripts without spaces by character.
    """
    return F.coalesce(F.regexp_count(text, F.lit(_TOKEN)), F.lit(0))


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The boundaries of at most ``buckets`` buckets with the least padding.

    ``lengths`` are sorted and distinct. Of equally good choices the one with the
    smaller boundaries is taken.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate(([0], np.cumsum(counts, dtype=np.float64)))
    tokens = np.concatenate(([0], np.cumsum(counts * lengths.astype(np.float64))))
    least = np.full(n + 1, np.inf)  # padding of the first i lengths in the buckets so far
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        cut, now = np.zeros(n + 1, np.int64), np.full(n + 1, np.inf)
        now[0] = 0
        for last in range(1, n + 1):
            own = lengths[last - 1] * (rows[last] - rows[:last]) - (tokens[last] - tokens[:last])
            total = least[:last] + own
            cut[last] = total.argmin()
            now[last] = total[cut[last]]
        cuts.append(cut)
        least = now
    found, last = [], n
    for cut in reversed(cuts):
        if last == 0:
            break
        found.append(int(lengths[last - 1]))
        last = cut[last]
    return found[::-1]


def pack(
    docs: DataFrame,
    length: Column | None = None,
    max_tokens: int = 2_048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Deal all texts out to padded batches for training.

    ``length`` is the number of tokens of a row (by default the ``token_count`` of ``text``).
    Rows longer than ``max_tokens`` are cut into sequences of that length and a rest, so
    lengths, and with them the histogram, are bounded. Returns one row per sequence:
    doc_id, part (from 0), first_token, n_tokens, padded_tokens (the bucket's boundary)
    and batch (from 0 in each bucket). ``padded_tokens`` times the rows of a batch never
    exceeds the larger of ``batch_tokens`` and ``padded_tokens``, and only the last batch
    of a bucket can be part-filled. A row without tokens (NULL or empty text) gives one
    row with n_tokens 0 and no bucket or batch.
    """
    length = token_count("text") if length is None else F.coalesce(length, F.lit(0))
    parts = docs.select("doc_id", length.cast("long").alias("tokens")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("tokens") / max_tokens) - 1, F.lit(0)).cast("int")))
    )
    first = F.col("part").cast("long") * max_tokens
    rows = saved(
        parts.select(
            "doc_id",
            "part",
            first.alias("first_token"),
            F.least(F.col("tokens") - first, F.lit(max_tokens)).alias("n_tokens"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    histogram = rows.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").toArrow()
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    boundaries = best_boundaries(lengths, counts, buckets)
    boundary = F.lit(None).cast("long")
    share = F.lit(1)
    for last in reversed(boundaries):
        inside = F.col("n_tokens") <= last
        before = max((b for b in boundaries if b < last), default=0)
        held = int(counts[(lengths > before) & (lengths <= last)].sum())
        boundary = F.when(inside, F.lit(last).cast("long")).otherwise(boundary)
        share = F.when(inside, F.lit(held // GROUP_ROWS + 1)).otherwise(share)
    rows = rows.withColumn("padded_tokens", F.when(F.col("n_tokens") > 0, boundary))
    # A bucket can hold any share of all rows. Groups of it are counted out apart,
    # and each group starts where those before it end.
    rows = rows.withColumn("group", F.pmod(F.xxhash64("row"), share))
    key = ["padded_tokens", "group"]
    filled = rows.where("n_tokens > 0")
    sizes = filled.groupBy(key).count()
    before = Window.partitionBy("padded_tokens").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(key).orderBy("row")) - 1
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_tokens")), F.lit(1))
    batch = F.floor((F.col("start") + F.col("place")) / per_batch).cast("long")
    columns = ["doc_id", "part", "first_token", "n_tokens", "padded_tokens"]
    batched = filled.withColumn("place", place).join(starts, key).select(*columns, batch.alias("batch"))
    empty = rows.where("n_tokens = 0").select(*columns, F.lit(None).cast("long").alias("batch"))
    return batched.unionByName(empty)
