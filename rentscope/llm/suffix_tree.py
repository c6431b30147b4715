"""Language-model scores from a probabilistic suffix tree over the bytes of texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import chunks, raw, stored, texts_of

#: A context of up to seven bytes and the byte after it fill one 64-bit number.
DEPTH = 7
END = b"\n"
#: Counted where the end of a text counts as a token; no word is empty.
END_TOKEN = b""
_CHUNK = 4 << 20


def tokens_of(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased."""
    return text.lower().split()


def spelled(words: list[bytes]) -> bytes:
    return b" ".join([*words, b""])


def _stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after the other, and where the symbols of each begin.

    A text is its words, a space after each, and ``END``.  It follows a margin
    of ``DEPTH`` ends, which stand for its beginning and aren't scored.
    """
    margin = END * DEPTH
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + DEPTH + 1
    data = np.frombuffer(b"".join([margin + t + END for t in texts]), np.uint8)
    return data, np.cumsum(sizes) - sizes + DEPTH


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The different (context, symbol) pairs, sorted, with their counts.

    The nearest byte of a context is its highest, so contexts that end alike
    lie together, whatever their length.
    """
    data, starts = _stream(texts)
    wide = data.astype(np.uint64)
    packed = wide[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        packed |= wide[DEPTH - back : len(wide) - back] << np.uint64(8 * (DEPTH + 1 - back))
    scored = np.ones(len(packed), bool)
    # The margin of each text but the first lies among the packed positions.
    scored[(starts[1:, None] - DEPTH - np.arange(1, DEPTH + 1)).ravel()] = False
    return np.unique(packed[scored], return_counts=True)


def _runs(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def frequent_contexts(docs: DataFrame, least_share: float) -> pd.DataFrame:
    """``(depth, context)``: contexts that make up ``least_share`` of the corpus.

    Each part of the corpus names the contexts that are so frequent in it,
    which every context frequent in the whole must be somewhere.  Those stay
    whose counts there add up to half the share of the whole, so there are at
    most ``2 / least_share`` for each depth, whatever the corpus.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, _CHUNK):
            grams, n = _grams([spelled(tokens_of(t)) for t in raw(batch.column(0))])
            total = int(n.sum())
            for depth in range(DEPTH + 1):
                keys = grams >> np.uint64(8 * (DEPTH + 1 - depth)) if depth else np.zeros(len(grams), np.uint64)
                first = _runs(keys)
                sums = np.add.reduceat(n, first)
                often = sums >= least_share * total
                columns = [np.full(int(often.sum()), depth), keys[first][often].astype(np.int64), sums[often]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["depth", "context", "n"])

    found = docs.select("text").mapInArrow(work, "depth long, context long, n long")
    sums = stored(found.groupBy("depth", "context").agg(F.sum("n").alias("n")), "contexts")
    total = sums.where("depth = 0").agg(F.sum("n")).first()[0] or 0
    return sums.where(F.col("n") >= least_share / 2 * total).select("depth", "context").toPandas()


def next_symbols(docs: DataFrame, contexts: list[np.ndarray]) -> DataFrame:
    """``(depth, place, symbol, n)``: how often each byte follows each of the contexts."""
    shared = docs.sparkSession.sparkContext.broadcast(contexts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(len(c) * 256, np.int64) for c in shared.value]
        for batch in chunks(batches, _CHUNK):
            grams, n = _grams([spelled(tokens_of(t)) for t in raw(batch.column(0))])
            symbol = (grams & np.uint64(255)).astype(np.int64)
            for depth, (known, table) in enumerate(zip(shared.value, tables)):
                if not len(known):
                    continue
                keys = grams >> np.uint64(8 * (DEPTH + 1 - depth)) if depth else np.zeros(len(grams), np.uint64)
                first = _runs(keys)
                place = np.minimum(np.searchsorted(known, keys[first]), len(known) - 1)
                place[known[place] != keys[first]] = -1
                place = np.repeat(place, np.diff(first, append=len(keys)))
                inside = place >= 0
                table += np.bincount(place[inside] * 256 + symbol[inside], weights=n[inside], minlength=len(table)).astype(np.int64)
        for depth, table in enumerate(tables):
            at = np.flatnonzero(table)
            columns = [np.full(len(at), depth), at // 256, at % 256, table[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["depth", "place", "symbol", "n"])

    found = docs.select("text").mapInArrow(work, "depth long, place long, symbol long, n long")
    return found.groupBy("depth", "place", "symbol").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class SuffixTree:
    """The tree as an automaton: for each state and byte, the next state and the byte's log10 probability."""

    step: np.ndarray
    log_probability: np.ndarray

    def score(self, texts: list[bytes], length: int = 1024) -> np.ndarray:
        """The log10 probability of each word with its space and of each end, in order.

        The last ``DEPTH`` bytes determine the state, so the texts are cut
        into lines of equal ``length`` that run side by side, each from a few
        bytes before its own.
        """
        data, starts = _stream(texts)
        lines = -(-len(data) // length)
        padded = np.full(DEPTH + lines * length, END[0], np.int32)
        padded[DEPTH : DEPTH + len(data)] = data
        scores = np.empty((length, lines), np.float32)
        state = np.zeros(lines, np.int32)
        begins = np.arange(lines) * length
        for at in range(DEPTH + length):
            place = state * 256 + padded[begins + at]
            if at >= DEPTH:
                scores[at - DEPTH] = self.log_probability[place]
            state = self.step[place]
        flat = scores.T.ravel()[: len(data)]
        flat[(starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = 0
        first = np.append(False, data[:-1] == ord(" "))
        first[starts] = True
        return np.add.reduceat(flat, np.flatnonzero(first), dtype=np.float64)


def build_tree(contexts: list[np.ndarray], counts: list[np.ndarray], least_gain: float) -> SuffixTree:
    """Keep the contexts that tell something, and smooth their distributions.

    A context stays if the bytes after it diverge from those after the
    context one byte shorter: the gain in log-likelihood must be
    ``least_gain``.  Contexts that lead to one that stays, stay as well.  A
    distribution is mixed with the shorter context's, which weighs as much as
    the number of different bytes seen (Witten and Bell).
    """
    smoothed = [np.full((1, 256), 1 / 256)]
    keep, shorter = [np.ones(1, bool)], [np.zeros(1, np.int64)]
    for depth in range(DEPTH + 1):
        n = counts[depth].astype(np.float64)
        parent = np.searchsorted(contexts[depth - 1], contexts[depth] >> np.uint64(8)) if depth > 1 else np.zeros(len(n), np.int64)
        above = smoothed[-1][parent]
        kinds = np.maximum((n > 0).sum(axis=1, keepdims=True), 1)
        total = n.sum(axis=1, keepdims=True)
        own = (n + kinds * above) / (total + kinds)
        if depth:
            gain = (n * np.log(own / above)).sum(axis=1)
            keep.append(gain >= least_gain)
            shorter.append(parent)
            smoothed.append(own)
        else:
            smoothed = [own]
    for depth in range(DEPTH, 1, -1):
        own = contexts[depth][keep[depth]]
        keep[depth - 1][np.searchsorted(contexts[depth - 1], own >> np.uint64(8))] = True
        recent = own & np.uint64((1 << 8 * (depth - 1)) - 1)
        keep[depth - 1][np.searchsorted(contexts[depth - 1], recent)] = True
    number, total = [], 0
    for k in keep:
        number.append(np.where(k, np.cumsum(k) - 1 + total, -1))
        total += int(k.sum())
    step = np.zeros((total, 256), np.int32)
    for depth in range(DEPTH + 1):
        own = number[depth][keep[depth]]
        if depth:
            step[own] = step[number[depth - 1][shorter[depth][keep[depth]]]]
        if depth < DEPTH:
            longer = contexts[depth + 1][keep[depth + 1]]
            newest = (longer >> np.uint64(8 * depth)).astype(np.int64)
            before = longer & np.uint64((1 << 8 * depth) - 1)
            source = number[depth][np.searchsorted(contexts[depth], before)] if depth else np.zeros(len(longer), np.int64)
            step[source, newest] = number[depth + 1][keep[depth + 1]]
    chances = np.concatenate([s[k] for s, k in zip(smoothed, keep)])
    return SuffixTree(step.ravel(), np.log10(chances).astype(np.float32).ravel())


def train(docs: DataFrame, least_share: float = 1e-4, least_gain: float = 20.0) -> SuffixTree:
    """A suffix tree of all texts of ``docs``.

    ``least_share`` bounds its size: a context must make up so much of the corpus.
    """
    frequent = frequent_contexts(docs, least_share)
    contexts = [np.sort(frequent["context"][frequent["depth"] == d].to_numpy().astype(np.uint64)) for d in range(DEPTH + 1)]
    contexts[0] = np.zeros(1, np.uint64)
    counts = [np.zeros((len(c), 256), np.int64) for c in contexts]
    found = next_symbols(docs, contexts).toPandas().astype(np.int64)
    for depth, part in found.groupby("depth"):
        counts[depth][part["place"], part["symbol"]] = part["n"]
    return build_tree(contexts, counts, least_gain)


def token_counts(docs: DataFrame, most_held: int = 300_000) -> DataFrame:
    """``(token, n)``: words and ends of all texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter: Counter = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(counter), pa.binary()), pa.array(list(counter.values()), pa.int64())]
            counter.clear()
            return pa.RecordBatch.from_arrays(columns, ["token", "n"])

        for batch in chunks(batches, _CHUNK):
            for text in raw(batch.column(0)):
                counter.update(tokens_of(text))
            counter[END_TOKEN] += batch.num_rows
            if len(counter) > most_held:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(work, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def spelled_share(counts: DataFrame, tree: SuffixTree) -> float:
    """The probability that the first symbols of a text spell one of the counted tokens."""
    shared = counts.sparkSession.sparkContext.broadcast(tree)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in chunks(batches, _CHUNK):
            words = batch.column(0).to_pylist()
            scores = shared.value.score([spelled([w]) if w else b"" for w in words])
            # After a word comes the end of its text, which doesn't belong to it.
            first = np.cumsum([2 if w else 1 for w in words]) - [2 if w else 1 for w in words]
            total += float((10 ** scores[first]).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["share"])

    return counts.select("token").mapInArrow(work, "share double").agg(F.sum("share")).first()[0] or 0.0


def score(docs: DataFrame, held_out_col: str, common_share: float = 1e-6) -> DataFrame:
    """Score every text with models of those that are not held out.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``, one row per document row.  ``base_score`` is the log10
    probability of the text's words and end by their counts, half a count
    added to each.  ``score`` mixes a word's count with its spelling: the
    suffix tree's probability of its letters after the text before it, which
    weighs as much as the number of different words (Witten and Bell).  As in
    the base score, all words never seen are one symbol; it gets what the
    tree leaves to spellings other than those of known words.  A null or
    empty text is an end alone.

    The counts of words that make up ``common_share`` of all are sent to
    every task: at most one divided by that.  All others are looked up in a join.
    """
    frame = texts_of(docs, F.coalesce(F.col(held_out_col), F.lit(False)).alias("held_out"))
    known = frame.where("not held_out")
    tree = train(known)
    counts = stored(token_counts(known), "token-counts")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, different = sums["n"], max(1, sums["v"])
    below = total + 0.5 * (sums["v"] + 1)
    unseen = max(1e-6, 1 - spelled_share(counts, tree))
    common = counts.where(F.col("n") >= max(1.0, common_share * total)).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((tree, dict(zip(map(bytes, common["token"]), common["n"].tolist()))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in chunks(batches, _CHUNK):
            texts = [tokens_of(t) for t in raw(batch.column(1))]
            spelling = tree.score([spelled(t) for t in texts])
            words = [w for t in texts for w in (*t, END_TOKEN)]
            n = np.fromiter(map(known.get, words, repeat(0)), np.float64, len(words))
            ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
            starts = np.append(0, ends[:-1])
            seen = n > 0
            base = np.where(seen, np.log10((n + 0.5) / below), 0.0)
            mixed = np.where(seen, np.log10((n + different * 10**spelling) / (total + different)), 0.0)
            rare = np.flatnonzero(~seen)
            offsets = pa.array(np.append(0, np.searchsorted(rare, ends)), pa.int32())
            columns = [
                pa.array(np.arange(row, row + len(texts))),
                batch.column(0),
                batch.column(2),
                pa.array(ends - starts),
                pa.array(np.add.reduceat(base, starts)),
                pa.array(np.add.reduceat(mixed, starts)),
                pa.ListArray.from_arrays(offsets, pa.array([words[i] for i in rare.tolist()], pa.binary())),
                pa.ListArray.from_arrays(offsets, pa.array(spelling[rare].astype(np.float32))),
            ]
            row += len(texts)
            names = ["row", "doc_id", "held_out", "n_tokens", "common_base", "common_score", "rare", "spelling"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = """row long, doc_id long, held_out boolean, n_tokens long, common_base double, common_score double,
        rare array<binary>, spelling array<float>"""
    scored = stored(frame.mapInArrow(work, schema), "scores")
    rare = scored.select("row", F.inline(F.arrays_zip("rare", "spelling"))).join(
        counts.withColumnRenamed("token", "rare"), "rare", "left"
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    by_tree = F.when(F.col("n").isNull(), F.lit(unseen)).otherwise(F.pow(F.lit(10.0), F.col("spelling")))
    looked_up = rare.groupBy("row").agg(
        F.sum(F.log10((n + 0.5) / F.lit(below))).alias("rare_base"),
        F.sum(F.log10((n + different * by_tree) / F.lit(total + different))).alias("rare_score"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("unknown"),
    )
    return scored.drop("rare", "spelling").join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
