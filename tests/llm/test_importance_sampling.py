"""Importance resampling against plain Python, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

from strata.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STEMS = ["alpha", "Beta", "gamma", "Äther", "x1", "delta", "naïve", "omega"]


def buckets(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(x.encode()) % sampling.BUCKETS for x in words + pairs]


def test_weights_scores_and_ranks(spark):
    rng = random.Random(4)

    def text(n: int) -> str:
        return "".join(rng.choice(STEMS) + rng.choice([" ", ", ", "\n", "\x00", "--"]) for _ in range(n))

    texts = {i: text(rng.randint(0, 60)) for i in range(120)} | {120: None, 121: "", 122: " .\n", 123: text(30_000)}
    targets = [text(50), None, "alpha beta alpha beta"]
    rows = [(i, t, "a", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, weight int").repartition(4)
    got = sampling.resample(docs, spark.createDataFrame([(t,) for t in targets], "text string"), percent=30).collect()

    found = {i: buckets(t) for i, t in texts.items()}
    source, target = [0] * sampling.BUCKETS, [0] * sampling.BUCKETS
    for counts, all_texts in ((source, [b for _, b in found.values()]), (target, [buckets(t)[1] for t in targets])):
        for b in (b for text_buckets in all_texts for b in text_buckets):
            counts[b] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(source) + 10_000) / ((s + 1) * (sum(target) + 10_000))))
             for s, t in zip(source, target)]
    want = {}
    for i, (n, b) in found.items():
        weight = sum(gains[x] for x in b) // len(b) if b else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [n, len(b), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    drawn = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(drawn[:len(drawn) * 30 // 100], 1):
        want[i][4] = rank
    assert {r["doc_id"]: [r[c] for c in ("n_words", "n_features", "weight", "score", "rank")] for r in got} == want
    assert {r["row"] for r in got} == {"a"}


def test_long_texts_are_split_between_words(monkeypatch):
    rng = random.Random(1)
    text = " ".join(rng.choice(STEMS) for _ in range(500))
    whole = sampling.text_buckets(text.encode())
    monkeypatch.setattr(sampling, "_SLICE", 7)
    n, parts = sampling.text_buckets(text.encode())
    assert (n, parts.tolist()) == (whole[0], whole[1].tolist()) and n == 500


def test_repeated_rows_null_ids_and_empty_tables(spark):
    long_text = "alpha beta " * 15
    docs = spark.createDataFrame([(1, long_text)] * 3 + [(None, long_text), (2, None)], "doc_id long, text string")
    target = spark.createDataFrame([("gamma",)], "text string")
    rows = sampling.resample(docs, target, percent=100).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4]
    assert len({r["score"] for r in rows if r["doc_id"] == 1}) == 1
    assert sampling.resample(docs.limit(0), target).count() == 0
    assert all(r["weight"] is not None for r in sampling.resample(docs, target.limit(0)).collect())
