"""Exact duplicate texts by Grace hash partitioning.

Every task first merges the copies it reads. The merged texts are then dealt out
by content, and each receiving task keeps them in a hash table that compares
whole texts. A table that outgrows its memory is split by hash into scratch
files, and each file is processed in the same way with the next bits of the hash.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.storage import saved

# Memory for one hash table, what each entry takes besides its text, and the number of files
# that a full one is split into.
TABLE_BYTES = 64 << 20
ENTRY_BYTES = 256
FAN_OUT = 16

_GROUP = "text binary, keep_id long, keep_rows long, group_size long"
# (smallest doc_id or None, rows that have it, rows)
Tally = tuple[int | None, int, int]


def normalized(text: str | Column) -> Column:
    """The text with each run of white space replaced by one space; NULL is empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _merged(a: Tally, b: Tally) -> Tally:
    if a[0] == b[0]:
        return a[0], a[1] + b[1], a[2] + b[2]
    first = b if a[0] is None or (b[0] is not None and b[0] < a[0]) else a
    return first[0], first[1], a[2] + b[2]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, Tally]]:
    for batch in batches:
        columns = [batch.column(name) for name in ("text", "keep_id", "keep_rows", "group_size")]
        for text, *tally in zip(*(column.to_pylist() for column in columns)):
            yield text, tuple(tally)


def _batches(groups: Iterable[tuple], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for row in groups:
        rows.append(row)
        held += len(row[0])
        if held > size or len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


_TALLIES = [("keep_id", pa.int64()), ("keep_rows", pa.int64()), ("group_size", pa.int64())]


def _merge_copies(table_bytes: int):
    """Merge the copies within a task; a full table is passed on and begun anew."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple]:
            table: dict[bytes, Tally] = {}
            held = 0
            for text, tally in _rows(batches):
                if text in table:
                    table[text] = _merged(table[text], tally)
                    continue
                table[text] = tally
                held += len(text) + ENTRY_BYTES
                if held > table_bytes:
                    yield from ((text, *tally) for text, tally in table.items())
                    table, held = {}, 0
            yield from ((text, *tally) for text, tally in table.items())

        yield from _batches(groups(), pa.schema([("text", pa.binary()), *_TALLIES]))

    return merge


def grace_groups(
    rows: Iterable[tuple[bytes, Tally]], table_bytes: int = TABLE_BYTES, level: int = 0
) -> Iterator[tuple[bytes, Tally]]:
    """One (text, tally) per distinct text, holding about ``table_bytes`` in memory.

    The scratch files are private to the calling task and are gone when it ends.
    """
    table: dict[bytes, Tally] = {}
    held, rows = 0, iter(rows)
    for text, tally in rows:
        if text in table:
            table[text] = _merged(table[text], tally)
            continue
        table[text] = tally
        held += len(text) + ENTRY_BYTES
        if held > table_bytes and len(table) > 1 and level < 15:
            break
    else:
        yield from table.items()
        return
    with tempfile.TemporaryDirectory() as folder:
        names = [f"{folder}/{i}" for i in range(FAN_OUT)]
        files = [open(name, "wb") for name in names]
        for part in (table.items(), rows):
            for row in part:
                pickle.dump(row, files[(hash(row[0]) >> (4 * level)) % FAN_OUT])
            table = {}
        for file in files:
            file.close()
        for name in names:
            yield from grace_groups(_spilled(name), table_bytes, level + 1)


def _spilled(name: str) -> Iterator[tuple[bytes, Tally]]:
    with open(name, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _group_texts(table_bytes: int):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = grace_groups(_rows(batches), table_bytes)
        digests = ((hashlib.sha256(text).digest(), *tally) for text, tally in groups)
        yield from _batches(digests, pa.schema([("digest", pa.binary()), *_TALLIES]))

    return group


def text_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct normalized text.

    Returns digest (SHA-256 of the text), keep_id (its smallest doc_id, NULL only if
    no row has one), keep_rows (rows with that doc_id) and group_size (all its rows).
    """
    rows = docs.select(
        normalized("text").cast("binary").alias("text"),
        F.col("doc_id").cast("long").alias("keep_id"),
        F.lit(1).cast("long").alias("keep_rows"),
        F.lit(1).cast("long").alias("group_size"),
    )
    merged = rows.mapInArrow(_merge_copies(table_bytes), _GROUP)
    return merged.repartition("text").mapInArrow(_group_texts(table_bytes), _GROUP.replace("text", "digest"))


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Mark all but the first of equal texts.

    Texts are equal if they are identical after each run of white space is replaced
    by one space; NULL counts as empty. Of equal texts the row with the smallest
    doc_id stays (a NULL doc_id comes last, and of rows that tie one stays). Returns
    one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored) with
    doc_id, keep_id (the doc_id of the row that stays), group_size, kept and
    text_sha256 (of the normalized text, in hexadecimal).
    """
    groups = text_groups(docs, table_bytes)
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(normalized("text"), 256)).alias("digest")
    )
    rows = saved(digests.join(groups, "digest").withColumn("row", F.monotonically_increasing_id()))
    # Whole rows may repeat: of several with the smallest doc_id, one stays.
    first = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    ties = rows.where(first & (F.col("keep_rows") > 1)).groupBy("digest").agg(F.min("row").alias("kept_row"))
    return rows.join(ties, "digest", "left").select(
        "doc_id",
        "keep_id",
        "group_size",
        (first & F.coalesce(F.col("row") == F.col("kept_row"), F.lit(True))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``exact_duplicates`` keeps."""
    no_id = F.lit(-(2**63)).cast("long")
    groups = text_groups(docs, table_bytes).select(
        F.col("digest").alias("_digest"), F.coalesce("keep_id", no_id).alias("_id")
    )
    keyed = docs.withColumns(
        {
            "_digest": F.unhex(F.sha2(normalized("text"), 256)),
            "_id": F.coalesce(F.col("doc_id").cast("long"), no_id),
        }
    )
    keys = ["_digest", "_id"]
    return keyed.dropDuplicates(keys).join(groups, keys, "left_semi").drop(*keys)
