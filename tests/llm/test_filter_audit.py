"""The filter audit against applying the filters one after the other."""

import re
from collections import Counter
from itertools import permutations

from rentscope.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, n int"
LABELS = "doc_id long, quality int, toxic int"

LONG = " ".join(f"word{n}" for n in range(120))
TEXTS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "de"), (3, LONG, "de"), (4, None, "en"), (5, "", None), (6, " \t\n", ""),
    (7, "same " * 150, "en"), (8, LONG.upper(), "en"), (9, LONG + " 5%", "de"), (10, "SHORT | TEXT", "de"),
    (11, " ".join(f"w{n}" for n in range(300_000)), "en"), (12, "é ü " * 99 + LONG, "en"), (None, LONG, "en"),
]
MARKS = [(1, 1, 0), (2, 1, None), (7, None, 1), (8, 0, 1), (8, 1, 0), (10, 1, 1), (99, 1, 1)]


def failing(text: str, copied: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A"} if len(words) < 100 else set()
    found |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
    return found | ({"D"} if re.search(r"[#$%&*|]", text) else set()) | ({"E"} if copied else set())


def by_hand() -> set[tuple]:
    docs = [(i if i is not None else 10**9, text or "", lang or "") for i, text, lang in TEXTS]
    good, toxic = {i for i, q, _ in MARKS if q == 1}, {i for i, _, t in MARKS if t == 1}
    total, shapley = {}, Counter()
    for i, text, part in docs:
        fails = failing(text, any(other == text and j < i for j, other, _ in docs))
        for order in map("".join, permutations("ABCDE")):
            removed = False
            for step, letter in enumerate(order, 1):
                counts = total.setdefault((part, order, step), Counter())
                counts["unique_fails"] += fails == {letter}
                if letter in fails and not removed:
                    removed = True
                    counts["removed"] += 1
                    counts["good_lost"] += i in good
                    counts["toxic_lost"] += i in toxic
                    shapley[part, letter] += 1
                elif letter in fails:
                    counts["redundant"] += 1
                counts["kept"] += not removed
    return {(*key, *(c[m] for m in filter_audit.MEASURES), shapley[key[0], key[1][key[2] - 1]]) for key, c in total.items()}


def test_every_order_equals_filtering_by_hand(spark):
    docs = spark.createDataFrame([(*d, "x", 1) for d in TEXTS], DOCS)
    found = filter_audit.audit(docs, spark.createDataFrame(MARKS, LABELS)).collect()
    assert len(found) == 3 * 600
    assert {tuple(r) for r in found} == by_hand()


def test_no_documents_or_labels(spark):
    docs, labels = spark.createDataFrame([(*TEXTS[0], "x", 1)], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.audit(docs.where("false"), labels).collect() == []
    assert {r["good_lost"] for r in filter_audit.audit(docs, labels).collect()} == {0}
