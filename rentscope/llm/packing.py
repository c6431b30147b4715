"""Packing tokenised documents into training sequences with a grouping genetic algorithm."""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm.common import chunks, stored, texts_of

#: How byte-level tokenizers cut a text before they merge bytes.
_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def _merged_by_rank(path: str) -> tiktoken.Encoding | None:
    """The vocabulary of a tokenizer file for ``tiktoken``, which is several times faster.

    Both give the same ids if the file cuts texts by ``_PARTS`` and merges in
    the order of ids; None for other files.
    """
    with open(path, encoding="utf-8") as file:
        parsed = json.load(file)
    model, cut = parsed["model"], parsed["pre_tokenizer"] or {}
    if model["type"] != "BPE" or parsed["normalizer"] or cut.get("type") != "ByteLevel":
        return None
    if cut["add_prefix_space"] or not cut.get("use_regex", True) or model.get("ignore_merges") or model.get("dropout"):
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    letters = _byte_of_letter()
    if merged != sorted(merged) or not letters.keys() <= vocabulary.keys():
        return None
    special = {t["content"] for t in parsed["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): n for t, n in vocabulary.items() if t not in special}
    return tiktoken.Encoding(path, pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})


class IdEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers, equal to those of the ``tokenizers`` library."""

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end = np.array([end_id], "<u4").tobytes()
        self.quick = _merged_by_rank(path)

    def encode(self, text: str) -> bytes:
        """All ids of a text and the end id."""
        ids = None
        if self.quick and not any(s in text for s in self.special):
            try:
                ids = self.quick.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # white space of a million characters or so overflows its pattern
                pass
        if ids is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes() + self.end


_encoders: dict[tuple[str, int], IdEncoder] = {}


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents as pieces of at most ``capacity`` ids.

    Only longer documents are cut, into full pieces; the first one takes the
    rest.  ``tokenizer`` is a file of the ``tokenizers`` library with a
    byte-level model, readable on every executor.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = (tokenizer, end_id)
        encoder = _encoders.get(key) or _encoders.setdefault(key, IdEncoder(*key))
        for batch in chunks(batches, 16 << 20):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text)
                size = len(ids) // 4
                at, piece = 0, 0
                while at < size:
                    length = (size - at) % capacity or capacity
                    rows.append((doc_id, piece, at, length, zlib.crc32(memoryview(ids)[4 * at : 4 * (at + length)])))
                    at, piece = at + length, piece + 1
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return texts_of(docs).mapInArrow(work, "doc_id long, piece int, start long, length long, ids_crc32 long")


Bin = list[int]


def best_fit(items: list[int], lengths: list[int], bins: list[Bin], capacity: int) -> list[Bin]:
    """Put items, longest first, each into the fullest bin that has room for it."""
    room = sorted((capacity - sum(lengths[i] for i in b), n) for n, b in enumerate(bins))
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[i], -1))
        if at == len(room):
            bins.append([i])
            insort(room, (capacity - lengths[i], len(bins) - 1))
        else:
            free, n = room.pop(at)
            bins[n].append(i)
            if free > lengths[i]:
                insort(room, (free - lengths[i], n))
    return bins


def fitness(bins: list[Bin], lengths: list[int], capacity: int) -> float:
    """Mean squared fill: of two packings with as many bins, the one with fuller bins is better."""
    return sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins) / max(1, len(bins))


def cross(keep: list[Bin], inject: list[Bin], lengths: list[int], capacity: int) -> list[Bin]:
    """Inject whole bins into a packing.

    Bins of ``keep`` that share a document with the injected ones are taken
    apart, and their other documents go where they fit best.
    """
    taken = {i for b in inject for i in b}
    whole, displaced = [list(b) for b in inject], []
    for b in keep:
        if taken.isdisjoint(b):
            whole.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(displaced, lengths, whole, capacity)


def evolve(
    lengths: list[int], patterns: list[tuple[int, ...]], capacity: int, population: int, generations: int, seed: int
) -> list[Bin]:
    """The best packing that an island of a few packings finds.

    ``patterns`` are the lengths in full bins of another island.  Where this
    island has documents of the same lengths, they enter as whole bins.
    """
    random = Random(seed)
    everything = range(len(lengths))
    packings = [best_fit(list(everything), lengths, [], capacity)]
    if patterns:
        of_length = defaultdict(list)
        for i in everything:
            of_length[lengths[i]].append(i)
        migrants = []
        for pattern in patterns:
            if all(len(of_length[n]) >= pattern.count(n) for n in pattern):
                migrants.append([of_length[n].pop() for n in pattern])
        packings.append(cross(packings[0], migrants, lengths, capacity))
    least = -(-sum(lengths) // capacity)
    while len(packings) < population:
        # A random half of the documents is packed first, so that the packings differ.
        half = [i for i in everything if random.random() < 0.5]
        rest = set(everything).difference(half)
        packings.append(best_fit(list(rest), lengths, best_fit(half, lengths, [], capacity), capacity))
    scored = sorted(((fitness(p, lengths, capacity), n, p) for n, p in enumerate(packings)), reverse=True)
    for turn in range(generations):
        if len(scored[0][2]) <= least:
            break
        (_, _, keep), (_, _, give) = random.sample(scored, 2)
        full = [b for b in give if sum(lengths[i] for i in b) == capacity]
        child = cross(keep, random.sample(full, len(full) // 2), lengths, capacity)
        scored.append((fitness(child, lengths, capacity), population + turn, child))
        scored = sorted(scored, reverse=True)[:population]
    return min((p for _, _, p in scored), key=len)


def _island(
    names: list[str], capacity: int, population: int, generations: int, turn: int, last: bool
) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """One island's turn: its pieces with their places, given the elites that migrate to it."""

    def work(key: tuple, items: pd.DataFrame, elites: pd.DataFrame) -> pd.DataFrame:
        items = items[names].sort_values(names, ignore_index=True)
        lengths = items["length"].tolist()
        patterns = [tuple(p) for p in elites["pattern"]]
        number, offset = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
        full = np.zeros(len(items), bool)
        for n, b in enumerate(evolve(lengths, patterns, capacity, population, generations, turn)):
            at = 0
            for i in b:
                number[i], offset[i] = n, at
                at += lengths[i]
            full[b] = last or at == capacity
        # Unique: the turn, the island and the bin each have bits of their own.
        return items.assign(sequence_id=(turn << 56) + (int(key[0]) << 20) + number, offset=offset, full=full)

    return work


def pack(
    found: DataFrame, capacity: int = 1024, island_rows: int = 2000, population: int = 4, generations: int = 8
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Full pieces are sequences of their own.  The others are dealt to islands
    of about ``island_rows`` pieces, which evolve packings independently.
    Full bins are kept; the pieces in other bins and the elites, the length
    patterns of full bins, migrate to the islands of the next turn, which are
    fewer.  The last turn keeps all bins: it has one island, or follows a turn
    that filled hardly any.
    """
    found = stored(found, "pieces")
    names, schema = found.columns, found.schema.simpleString()[7:-1].replace(":", " ")
    packed = [
        found.where(F.col("length") == capacity)
        .withColumn("sequence_id", -1 - F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    ]
    rest = found.where(F.col("length") < capacity)
    elites = None
    turn, count, last = 0, rest.count(), False
    while count:
        islands = -(-count // island_rows)
        last = last or islands == 1

        evolved = _island(names, capacity, population, generations, turn, last)
        dealt = rest.withColumn("island", F.pmod(F.xxhash64(F.lit(turn), *names), F.lit(islands)))
        if elites is None:
            elites = found.sparkSession.createDataFrame([], "island long, pattern array<long>")
        done = stored(
            dealt.groupBy("island")
            .cogroup(elites.where(F.col("island") < islands).groupBy("island"))
            .applyInPandas(evolved, f"{schema}, sequence_id long, offset long, full boolean"),
            "packed",
        )
        packed.append(done.where("full").drop("full"))
        rest = done.where("not full").select(*names)
        # The elites of each island go to one of the next turn: at most as many patterns as it has bins.
        elites = (
            done.where("full")
            .groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list("length"), asc=False).alias("pattern"))
            .select(F.shiftright(F.col("sequence_id").bitwiseAND((1 << 56) - 1), 20).alias("island"), "pattern")
        )
        turn, before, count = turn + 1, count, 0 if last else rest.count()
        last = count > 0.9 * before  # hardly a bin can be filled: mixing the islands again would not help
    out = packed[0]
    for part in packed[1:]:
        out = out.unionAll(part)
    return out
