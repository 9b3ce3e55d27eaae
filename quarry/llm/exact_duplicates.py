"""Exact duplicates by a sort of the documents on their content.

Splitters sampled from the texts deal the documents out by ranges, an external
sort puts equal texts side by side, and each text is compared in full with the
one before it.  The document id is part of the splitters, so a text that fills
several ranges is shared by several tasks; what they found of it is added up
from one row for each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import in_parts
from quarry.sources.storage import stage_table

#: Characters of a text that splitters hold; texts that start alike are told apart by a hash.
SPLITTER_CHARS = 64


def _compare_neighbours(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in sorted texts; ``edge`` marks the first and last group, which may go on in another range."""
    choose = np.maximum if largest else np.minimum
    last, digest, waiting, first = None, "", [], True

    def rows(ids: np.ndarray, starts: np.ndarray, digests: list[str], edge: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(ids)))
        spread = lambda values: pa.array(np.repeat(values, sizes))
        head = np.zeros(len(ids), bool)
        head[starts] = True
        columns = [pa.array(ids), pa.array(digests, pa.string()).take(spread(np.arange(len(starts)))), spread(choose.reduceat(ids, starts)), spread(sizes), spread(edge), pa.array(head)]
        return pa.RecordBatch.from_arrays(columns, names=["id", "digest", "keep", "size", "edge", "head"])

    for batch in in_parts(batches):
        ids, texts = batch.column(0).to_numpy(), batch.column(1)
        new = np.ones(len(ids), bool)
        new[0] = last is None or texts[0].as_py() != last
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        before = starts[0] if len(starts) else len(ids)
        waiting.append(ids[:before])
        if len(starts):
            if last is not None:
                yield rows(np.concatenate(waiting), np.zeros(1, int), [digest], np.array([first]))
                first = False
            digests = [hashlib.sha256(texts[int(k)].as_buffer()).hexdigest() for k in starts]
            if len(starts) > 1:
                edge = np.zeros(len(starts) - 1, bool)
                edge[0] = first
                yield rows(ids[before : starts[-1]], starts[:-1] - before, digests[:-1], edge)
                first = False
            waiting, digest = [ids[starts[-1] :]], digests[-1]
            last = texts[len(ids) - 1].as_py()
    if last is not None:
        yield rows(np.concatenate(waiting), np.zeros(1, int), [digest], np.ones(1, bool))


def exact_duplicates(docs: DataFrame, keep_largest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents with equal texts form a group, of which the one with the smallest
    id stays, or the largest with ``keep_largest``.  Texts are compared as given:
    normalise them before.  A null text counts as empty, and empty texts are
    equal to each other.  Ids are whole numbers; rows without one are left out,
    and rows that share one are counted singly but stay or go together.  No
    documents give no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id IS NOT NULL")
    rows = rows.withColumns({"start": F.left("text", F.lit(SPLITTER_CHARS)), "hash": F.xxhash64("text")})
    ordered = rows.repartitionByRange("start", "hash", "id").sortWithinPartitions("start", "hash", "text").select("id", "text")
    schema = "id long, digest string, keep long, size long, edge boolean, head boolean"
    found = stage_table(ordered.mapInArrow(lambda b: _compare_neighbours(b, keep_largest), schema), "exact-duplicates")

    # At most two rows for each range, so this is small enough to send to every task.
    choose = F.max if keep_largest else F.min
    split = found.where("edge AND head").groupBy("digest").agg(choose("keep").alias("all_keep"), F.sum("size").alias("all_size"), F.count("*").alias("ranges"))
    found = found.join(F.broadcast(split.where("ranges > 1")), "digest", "left")
    keep = F.coalesce("all_keep", "keep")
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("all_size", "size").alias("group_size"), (F.col("id") == keep).alias("kept"), F.col("digest").alias("text_sha256")
    )
