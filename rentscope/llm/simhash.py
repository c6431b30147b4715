"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import raw, stored, text_hash, texts_of
from rentscope.llm.graph import connected_components

SEED = 42
#: A fingerprint's 64 bits are counted in four segments of 16.
SEGMENTS, WIDTH = 4, 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    Each shingle is hashed with XXH64; a bit is set if it is set in more than
    half of the hashes, repeated shingles counted each time.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = xxhash.xxh64_digest(joined, SEED)
    else:
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
        starts = [0, *(g + 1 for g in gaps[: len(words) - shingle_words])]
        ends = [*gaps[shingle_words - 1 :], len(joined)]
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[i:j], SEED) for i, j in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)``, one row per document row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in raw(batch.column(1))]
            columns = [batch.column(0), batch.column(2), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    frame = texts_of(docs, text_hash().alias("text_hash"))
    return frame.mapInArrow(work, "doc_id long, text_hash long, fingerprint long")


def _steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of segment counts that two linked fingerprints can have, each up to its sign."""
    near = [d for d in product(range(-radius, radius + 1), repeat=SEGMENTS) if sum(map(abs, d)) <= radius]
    return [d for d in near if d >= (0,) * SEGMENTS]


def close_pairs(prints: DataFrame, radius: int = 2, tile_rows: int = 4096) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints that differ in at most ``radius`` bits.

    Every pair within the radius is found.  The fingerprints are dealt into
    tiles by the bit counts of their four segments.  Two fingerprints differ
    in at least as many bits as their counts do, summed over the segments, so
    only tiles whose counts differ by no more than the radius are compared.
    A tile holds about ``tile_rows`` fingerprints; fuller ones are split by
    hash, and each task compares two tiles with exclusive-or and bit counts.
    """
    base = WIDTH + 1 + 2 * radius
    cell = sum(
        (F.bit_count(F.shiftrightunsigned("fingerprint", WIDTH * i).bitwiseAND(2**WIDTH - 1)) + radius) * base**i
        for i in range(SEGMENTS)
    )
    cells = prints.where("fingerprint is not null").select("fingerprint").distinct().withColumn("cell", cell)
    # At most 17^4 cells, whatever the number of fingerprints.
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tiles = stored(
        cells.join(F.broadcast(parts), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part"))
        .agg(F.collect_list("fingerprint").alias("prints")),
        "tiles",
    )
    steps = [sum(d * base**i for i, d in enumerate(step)) for step in _steps(radius)]
    left = tiles.select(
        "cell", "part", F.col("prints").alias("left"), F.explode(F.array(*map(F.lit, steps))).alias("step")
    ).select("part", "left", "step", (F.col("cell") + F.col("step")).alias("cell"))
    right = tiles.select("cell", F.col("part").alias("other"), F.col("prints").alias("right"))
    pairs = left.join(right, "cell").where("step <> 0 or part <= other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            sides = [batch.column(i) for i in (0, 1)]
            values = [s.values.to_numpy().view(np.uint64) for s in sides]
            bounds = [s.offsets.to_numpy() for s in sides]
            for i in range(batch.num_rows):
                a, b = (v[o[i] : o[i + 1]] for v, o in zip(values, bounds))
                for at in range(0, len(a), 512):
                    x, y = np.nonzero(np.bitwise_count(a[at : at + 512, None] ^ b) <= radius)
                    if len(x):
                        found_a.append(a[at + x])
                        found_b.append(b[y])
            if found_a:
                a, b = (np.concatenate(f).view(np.int64) for f in (found_a, found_b))
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return pairs.select("left", "right").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component, component_id)``, one row per document row.

    Documents whose fingerprints differ in at most ``radius`` bits are
    linked.  ``component`` is the smallest fingerprint and ``component_id``
    the smallest ``doc_id`` that links lead to.
    Copies share a fingerprint, which is compared once.  A component without
    any ``doc_id`` has a null ``component_id``.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    components = connected_components(close_pairs(prints, radius))
    labelled = groups.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = labelled.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def representatives(found: DataFrame) -> DataFrame:
    """``(doc_id, text_hash)`` of one document of each component: that with the smallest id."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    return found.groupBy("component").agg(F.min(order).alias("r")).select("r.doc_id", "r.text_hash")
