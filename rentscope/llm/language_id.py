"""Language identification with bit-sliced Bloom filters of n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import chunks, texts_of

UNDETERMINED = "und"
#: ASCII bytes that are not letters separate words; other scripts' bytes stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: Odd multipliers that spread an n-gram over the filter, one for each probe.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def grams_of(text: str) -> np.ndarray:
    """All 4-byte n-grams of the lower-cased words, packed into 32 bits.

    Words are separated by one space, with one before the first and after the
    last.  A text without letters has none.
    """
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    if not words:
        return np.empty(0, np.uint32)
    b = np.frombuffer(b" " + b" ".join(words) + b"  ", np.uint8).astype(np.uint32)
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24


def _places(grams: np.ndarray, slots: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = (grams.astype(np.uint64) + np.uint64(1))[:, None] * _MIX
    return (mixed >> np.uint64(64 - (slots - 1).bit_length())).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``slices[slot]`` has one bit for each language: is the slot set in its filter?"""

    languages: list[str]
    slices: np.ndarray
    false_rate: np.ndarray
    common: int

    def predict(self, text: str) -> tuple[str, float]:
        """The language and the corrected share of the text's n-grams that it contains.

        Ties go to the first language in alphabetical order.  ``und`` and 0
        for a text without letters or a model without languages.  A text
        whose n-grams no language contains gets the most common language.
        """
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams = grams_of(text)
        if not len(grams):
            return self.languages[self.common], 0.0
        places = _places(grams, len(self.slices))
        masks = self.slices[places[:, 0]]
        for i in range(1, places.shape[1]):
            masks = masks & self.slices[places[:, i]]
        hits = np.unpackbits(masks, axis=1, bitorder="little")[:, : len(self.languages)].sum(axis=0, dtype=np.int64)
        share = np.clip((hits / len(grams) - self.false_rate) / (1 - self.false_rate), 0.0, 1.0)
        best = int(share.argmax()) if share.any() else self.common
        return self.languages[best], float(share[best])


def gram_counts(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over all rows of ``docs(text, lang)``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 8 << 20):
            by_language: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(grams_of(text))
            for lang, parts in by_language.items():
                grams, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )

    partial = docs.select("text", "lang").mapInArrow(work, "lang string, gram long, n long")
    return partial.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(
    docs: DataFrame, slots: int = 1 << 20, least_share: float = 1e-6, least_ratio: float = 0.2
) -> LanguageModel:
    """Build the filters from ``docs(text, lang)``; rows without a language are left out.

    A language contains an n-gram that makes up at least ``least_share`` of
    its n-grams and whose share is at least ``least_ratio`` of the highest
    share any language gives it, so that loan words and mislabelled texts do
    not fill the filters.  ``slots`` (a power of two) fixes the model's size:
    what reaches the driver is one row for each slot at most.
    """
    docs = docs.where("lang is not null").select(F.coalesce("text", F.lit("")).alias("text"), "lang")
    counts = gram_counts(docs).cache()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    width = max(1, -(-len(languages) // 8))
    slices = np.zeros((slots, width), np.uint8)
    if languages:
        number = F.create_map(*(F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)))
        total = F.create_map(*(F.lit(x) for lang in languages for x in (lang, float(totals[lang]))))
        shares = counts.select("gram", number[F.col("lang")].alias("language"), (F.col("n") / total[F.col("lang")]).alias("share"))
        members = (
            shares.where(F.col("share") >= least_share)
            .groupBy("gram")
            .agg(F.max("share").alias("top"), F.collect_list(F.struct("language", "share")).alias("all"))
            .select("gram", F.expr(f"transform(filter(all, x -> x.share >= {least_ratio} * top), x -> x.language)").alias("languages"))
        )

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = _places(batch.column(0).to_numpy(), slots)
                inside = batch.column(1)
                rows = np.repeat(np.arange(batch.num_rows), np.diff(inside.offsets.to_numpy()))
                each = np.repeat(inside.flatten().to_numpy(), places.shape[1])
                pair = np.unique(places[rows].ravel() * len(languages) + each)
                yield pa.RecordBatch.from_arrays([pa.array(pair // len(languages)), pa.array(pair % len(languages))], ["slot", "language"])

        found = members.mapInArrow(probe, "slot long, language long").groupBy("slot").agg(F.collect_set("language").alias("languages"))
        got = found.toArrow().combine_chunks()
        slot = got.column("slot").to_numpy()
        inside = got.column("languages").combine_chunks()
        if len(slot):
            rows = np.repeat(slot, np.diff(inside.offsets.to_numpy()))
            bits = inside.flatten().to_numpy()
            np.bitwise_or.at(slices, (rows, bits // 8), (1 << (bits % 8)).astype(np.uint8))
    counts.unpersist()
    filled = np.unpackbits(slices, axis=1, bitorder="little")[:, : len(languages)].mean(axis=0)
    common = max(range(len(languages)), key=lambda i: totals[languages[i]], default=0)
    return LanguageModel(languages, slices, np.minimum(filled ** len(_MIX), 0.999), common)


def identify(docs: DataFrame, model: LanguageModel, *more: Column) -> DataFrame:
    """``(doc_id, lang_pred, score)`` and the columns ``more``, one row per document row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the number of slots
    frame = texts_of(docs, *more)
    rest = [f for f in frame.schema if f.name != "text"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
            kept = [batch.column(f.name) for f in rest]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(kept + new, [f.name for f in rest] + ["lang_pred", "score"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest)
    return frame.mapInArrow(work, f"{schema}, lang_pred string, score double")
