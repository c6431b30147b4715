"""Benchmark passages in documents, found by latent semantic retrieval."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import chunks, raw, text_hash, texts_of

#: ASCII punctuation separates words.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Passages are windows of two steps.
STEP = 16


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_WORDS).split()


def _answer(text: str) -> str:
    """What follows an item's last question mark, or else its last sentence."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+", text.strip()) if p]
    after = text.rpartition("?")[2]
    return after if "?" in text and words_of(after.encode()) else parts[-1] if parts else ""


@dataclass(frozen=True)
class Items:
    """Benchmark items as numbers of their words.

    ``stop`` marks words that occur in so many items that they tell none apart.
    """

    ids: list[int]
    number: dict[bytes, int]
    words: list[list[int]]
    answers: list[list[int]]
    stop: np.ndarray


def read_items(rows: list[tuple[int, str]], stop_share: float) -> Items:
    number: dict[bytes, int] = {}
    ids, words, answers = [], [], []
    for item_id, text in rows:
        found = words_of(text.encode())
        if found:
            ids.append(item_id)
            words.append([number.setdefault(w, len(number)) for w in found])
            answers.append([number[w] for w in words_of(_answer(text).encode()) if w in number])
    seen = Counter(w for item in words for w in set(item))
    stop = np.array([seen[n] > max(3, stop_share * len(ids)) for n in range(len(number))], bool)
    for item in words:
        if stop[item].mean() > 0.8:  # such an item can only be found by its common words
            stop[item] = False
    return Items(ids, number, words, answers, stop)


def _numbers(text: bytes, number: dict[bytes, int]) -> np.ndarray:
    """The number of each word of a text, -1 for words that no item has."""
    found = words_of(text)
    return np.fromiter(map(number.get, found, repeat(-1)), np.int32, len(found))


def _telling_words(texts: list[np.ndarray], stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of items that are no stop words, in order, and the step that holds each.

    Steps are numbered through all texts, of which each has at least one; the
    last array tells where each text's steps begin and, at its end, their number.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    steps = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // STEP)))])
    words = np.concatenate(texts)
    at = np.flatnonzero(words >= 0)
    at = at[~stop[words[at]]]
    starts = np.cumsum(sizes) - sizes
    text = np.searchsorted(starts + sizes, at, side="right")
    return words[at], steps[text] + (at - starts[text]) // STEP, steps


def _sum_runs(values: np.ndarray, keys: np.ndarray, width: int = 32) -> np.ndarray:
    """Sums of rows over runs of equal keys, in order.

    Adds up to ``width`` neighbours at a time, for all runs at once.
    """
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        starts = np.flatnonzero(new)
        if len(starts) == len(keys):
            return values
        place = np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))
        firsts = np.flatnonzero(place % width == 0)
        sizes = np.diff(firsts, append=len(keys))
        sums = values[firsts]
        for n in range(1, int(sizes.max())):
            longer = np.flatnonzero(sizes > n)
            sums[longer] += values[firsts[longer] + n]
        values, keys = sums, keys[firsts]


def fit(docs: DataFrame, items: Items, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Latent directions of the corpus's TF-IDF passages, and the weight of each word.

    A randomised singular value decomposition: with T the counts of words by
    passage and G a random matrix, each task adds up its part of T'TG, and
    the directions are the singular vectors of that sum once its rows are
    weighted.  One pass over all documents gives this and the weights, which
    are squared: short passages share many half-common words by chance.
    """
    size = len(items.number)
    test = np.random.default_rng(17).standard_normal((size, rank)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((items.number, items.stop, test))  # bounded by the items of a block

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, stop, test = shared.value
        total, passages, seen = np.zeros((size, rank)), 0, np.zeros(size, np.int64)
        for batch in chunks(batches, 4 << 20):
            term, step, steps = _telling_words([_numbers(t, number) for t in raw(batch.column(1))], stop)
            # Half-overlapping passages are for the search; here each word counts in one.
            passages += -(-int(steps[-1]) // 2)
            if not len(term):
                continue
            sums = _sum_runs(test[term], step // 2)
            row = np.cumsum(np.diff(step // 2, prepend=step[0] // 2) > 0)
            order = np.argsort(term, kind="stable")
            total[np.unique(term)] += _sum_runs(sums[row[order]], term[order])
            seen += np.bincount(np.unique(row * size + term) % size, minlength=size)
        used = np.flatnonzero(seen)
        columns = [pa.array(np.append(used, -1)), pa.array(np.append(seen[used], passages))]
        columns += [pa.array(np.append(total[used, i], 0.0)) for i in range(rank)]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n", *(f"z{i}" for i in range(rank))])

    schema = "term long, n long, " + ", ".join(f"z{i} double" for i in range(rank))
    sums = docs.mapInArrow(add_up, schema).groupBy("term").agg(F.sum("n").alias("n"), *(F.sum(f"z{i}").alias(f"z{i}") for i in range(rank)))
    got = sums.toArrow().to_pandas().set_index("term")
    weight, sketch = np.ones(size), np.zeros((size, rank))
    if len(got):
        passages = got["n"].get(-1, 0)
        known = got.drop(index=-1, errors="ignore")
        weight[known.index] = np.log(1 + passages / known["n"]) ** 2
        sketch[known.index] = known.drop(columns="n").to_numpy()
    weight[items.stop] = 0.0
    basis, strength, _ = np.linalg.svd(sketch * weight[:, None], full_matrices=False)
    basis = basis[:, strength > 1e-9 * max(strength.max(initial=0.0), 1e-300)]
    return basis.astype(np.float32), weight.astype(np.float32)


def places_of(item: list[int]) -> dict[int, int]:
    """For each word of an item, the places where it stands as bits of one number."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    return places


def common_share(places: dict[int, int], size: int, passage: list[int], least: float) -> float:
    """The share of an item's ``size`` words in its longest common subsequence with a passage.

    0 if the passage has too few of the item's words to reach ``least``.
    """
    matches = [places[w] for w in passage if w in places]
    if len(matches) < least * size:
        return 0.0
    full = (1 << size) - 1
    row = full
    for match in matches:
        both = row & match
        row = (row + both | row - both) & full
    return (size - row.bit_count()) / size


def _doubled(words: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all runs of 1, 2, 4 ... up to ``most`` words, by their first word."""
    size, hashes = 1, (words.astype(np.int64) + 2).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    while size <= most and len(hashes):
        yield size, hashes
        hashes = (hashes[:-size] ^ hashes[:-size] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[size:]
        size *= 2


def whole_keys(items: list[list[int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run length, the items whose first and last run of it cover them: first hash, last hash, size and item.

    Sorted by the first hash.
    """
    keys: dict[int, list[tuple[int, int, int, int]]] = {}
    for n, item in enumerate(items):
        for size, hashes in _doubled(np.array(item, np.int32), len(item)):
            own = (size, int(hashes[0]), int(hashes[-1]), len(item), n)
        keys.setdefault(own[0], []).append(own[1:])
    kinds = (np.uint64, np.uint64, np.int64, np.int64)
    return {size: tuple(np.array(c, k) for c, k in zip(zip(*sorted(rows)), kinds)) for size, rows in keys.items()}


def whole_items(texts: list[np.ndarray], keys: dict[int, tuple[np.ndarray, ...]]) -> Iterator[tuple[int, int, int]]:
    """Text, first word and item wherever a text holds an item word for word."""
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    for size, hashes in _doubled(np.concatenate(texts), max(keys, default=0)):
        if size not in keys:
            continue
        first, last, length, item = keys[size]
        # Few runs share their highest bits with an item's; only those are searched for.
        some = np.zeros(1 << 16, bool)
        some[first >> np.uint64(48)] = True
        at = np.flatnonzero(some[hashes >> np.uint64(48)])
        low, high = np.searchsorted(first, hashes[at]), np.searchsorted(first, hashes[at], side="right")
        at, low, times = at[high > low], low[high > low], (high - low)[high > low]
        key = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        row = np.searchsorted(ends, at, side="right")
        inside = at + length[key] <= ends[row]
        at, key, row = at[inside], key[inside], row[inside]
        same = hashes[at + length[key] - size] == last[key]
        starts = at - ends[row] + np.fromiter((len(texts[n]) for n in row.tolist()), np.int64, len(row))
        yield from zip(row[same].tolist(), starts[same].tolist(), item[key[same]].tolist())


def _passages(texts: list[np.ndarray], stop: np.ndarray, projected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The latent vector of each passage, one for each step, and where each text's steps begin."""
    term, step, steps = _telling_words(texts, stop)
    sums = np.zeros((int(steps[-1]) + 1, projected.shape[1]), np.float32)
    if len(term):
        sums[np.unique(step)] = _sum_runs(projected[term], step)
    after = sums[1:].copy()
    after[steps[1:] - 1] = 0  # a text's last passage has one step
    return sums[:-1] + after, steps


def find(
    docs: DataFrame,
    benchmark: DataFrame,
    least_cosine: float = 0.4,
    least_common: float = 0.6,
    rank: int = 160,
    stop_share: float = 0.01,
    block_items: int = 5000,
) -> DataFrame:
    """``(doc_id, text_hash, item_id, first_word, cosine, common, answer)``: items that documents contain.

    Overlapping passages of every document and of every item are compared in
    the latent space.  Where the cosine reaches ``least_cosine``, the words
    around the passage are aligned with the item: the longest common
    subsequence must hold ``least_common`` of the item's words (``common``)
    and of its answer's (``answer``), which also finds paraphrases that keep
    most words in order.  Items that stand in a document word for word are
    found whatever their cosine: other words around a short one can hide it.
    The best place of each item in a document row is returned.  Items without words and empty texts have no matches.

    The benchmark is read in blocks of about ``block_items`` items, each with
    a pass of its own, so what is broadcast doesn't grow with it.
    """
    frame = texts_of(docs).select("doc_id", "text", text_hash().alias("text_hash"))
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-rows.count() // block_items))
    found = None
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text")
        items = read_items([tuple(r) for r in own.toLocalIterator()], stop_share)
        part = _search(frame, items, *fit(frame, items, rank), least_cosine, least_common)
        found = part if found is None else found.unionAll(part)
    return found


def _search(
    frame: DataFrame, items: Items, basis: np.ndarray, weight: np.ndarray, least_cosine: float, least_common: float
) -> DataFrame:
    projected = basis * weight[:, None]
    index, steps = _passages([np.array(i, np.int32) for i in items.words] or [np.empty(0, np.int32)], items.stop, projected)
    owner = np.repeat(np.arange(len(steps) - 1), np.diff(steps))
    whole = np.ones(len(owner), bool)
    whole[steps[1:][np.diff(steps) > 1] - 1] = False  # half a passage, and held by the one before
    index, owner = index[whole], owner[whole]
    index /= np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1e-9)
    shared = frame.sparkSession.sparkContext.broadcast((items, projected, index, owner, whole_keys(items.words)))
    names = ["doc_id", "text_hash", "item_id", "first_word", "cosine", "common", "answer"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, projected, index, owner, keys = shared.value
        places = [places_of(item) for item in items.words]
        for batch in chunks(batches, 4 << 20):
            texts = [_numbers(t, items.number) for t in raw(batch.column(1))]
            passages, steps = _passages(texts, items.stop, projected)
            norms = np.linalg.norm(passages, axis=1)
            some = np.flatnonzero(norms > 1e-6)
            best: dict[tuple[int, int], tuple] = {}
            for at in range(0, len(some), 4096):
                here = some[at : at + 4096]
                cosines = passages[here] @ index.T / norms[here, None]
                p, i = np.nonzero(cosines >= least_cosine)
                close = cosines[p, i]
                # One alignment for each passage and item, though several passages of the item may be close.
                order = np.lexsort((-close, owner[i], p))
                first = np.flatnonzero(np.diff(p[order] * len(items.ids) + owner[i[order]], prepend=-1))
                order = order[first]
                rows = np.searchsorted(steps, here[p[order]], side="right") - 1
                starts = (here[p[order]] - steps[rows]) * STEP
                for row, start, n, cosine in zip(rows.tolist(), starts.tolist(), owner[i[order]].tolist(), close[order].tolist()):
                    size, answer = len(items.words[n]), items.answers[n]
                    around = texts[row][max(0, start - size) : start + 2 * STEP + size].tolist()
                    common = common_share(places[n], size, around, least_common)
                    if common < least_common or (row, n) in best and best[row, n][2] >= common:
                        continue
                    kept = common_share(places_of(answer), len(answer), around, least_common) if answer else 1.0
                    if kept >= least_common:
                        best[row, n] = (start, cosine, common, kept)
            for row, start, n in whole_items(texts, keys):
                if (row, n) not in best or best[row, n][2] < 1:
                    step = steps[row] + start // STEP
                    cosine = (index[owner == n] @ passages[step]).max() / max(norms[step], 1e-9)
                    best[row, n] = (start // STEP * STEP, float(cosine), 1.0, 1.0)
            out = [(row, items.ids[n], *found) for (row, n), found in best.items()]
            if out:
                rows, *columns = zip(*out)
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                both = [batch.column(i).take(pa.array(rows)) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays(both + [pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return frame.mapInArrow(
        search, "doc_id long, text_hash long, item_id long, first_word long, cosine double, common double, answer double"
    )
