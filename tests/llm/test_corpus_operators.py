"""The corpus operators against plain Python on small made-up tables, odd rows included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (chat_format, class_model, decontaminate, language_id, line_dedup, mixing, near_dedup, passage_dedup,
                        toxicity, vector_search)

WORDS = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "ze", "mo") for b in ("lan", "ter", "sil", "por", "den", "gim", "x")]
DOCS = "doc_id long, text string, source string, row string, copy int, covered int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: plain, copied, nearly copied, with shared passages, very long, blank and null."""
    rng = random.Random(5)
    out: dict[int, str | None] = {i: sentence(rng, rng.randint(1, 90)) for i in range(60)}
    passage, base = sentence(rng, 30), sentence(rng, 80).split()
    for i in range(60, 75):
        out[i] = f"{sentence(rng, i % 7)} {passage}\n{sentence(rng, 5)}"
    for i in range(75, 100):
        near = list(base)
        for _ in range(i % 5):
            near[rng.randrange(80)] = rng.choice(WORDS)
        out[i] = " ".join(near)
    out |= {100: None, 101: "", 102: " \t\n ", 103: out[3], 104: out[3].upper(), 105: sentence(rng, 30_000), 106: "é ß ñ",
            107: "a b c\n" * 40}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "r", 7, 8) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = near_dedup.near_duplicates(docs.unionByName(docs.where("doc_id = 5")), width=4).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicate_stage_keeps_unnamed_rows_and_one_of_repeated_rows(spark):
    rng = random.Random(8)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, c), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted([(1, a), (3, b), (0, c), (0, "")])


@pytest.mark.parametrize(("limit", "value"), [("BLOCK", 3), ("BLOCK_BYTES", 5000)])
def test_buckets_of_many_groups_are_compared_in_blocks(spark, monkeypatch, limit, value):
    monkeypatch.setattr(near_dedup, limit, value)
    rng = random.Random(1)
    base = sentence(rng, 200).split()
    rows = []
    for i in range(40):  # a chain: neighbours are alike, the ends are not
        base[5 * i:5 * i + 1] = [f"new{i}"]
        rows.append((i, " ".join(base)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["component_id"] for r in found} == {0}


def _without_passages(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int, str]]:
    words = {i: (t or "").split() for i, t in sorted(texts.items())}
    first: dict[tuple, tuple] = {}
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - width + 1):
            if first.setdefault(tuple(w[s:s + width]), (i, s)) != (i, s):
                gone |= set(range(s, s + width))
        out[i] = len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)
    return out


@pytest.mark.parametrize("busy", [1000, 3])
def test_repeated_passages_equal_all_windows(docs, texts, empty, monkeypatch, busy):
    monkeypatch.setattr(passage_dedup, "_BUSY", busy)
    rows = passage_dedup.without_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == _without_passages(texts, 20)
    assert passage_dedup.without_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("busy", [1000, 3])
@pytest.mark.parametrize("parts", [1, 6])
def test_repeated_rows_keep_passages_that_start_nowhere_earlier(docs, texts, monkeypatch, busy, parts):
    monkeypatch.setattr(passage_dedup, "_BUSY", busy)
    rows = passage_dedup.without_repeated_passages(docs.unionByName(docs).repartition(parts)).collect()
    assert len(rows) == 2 * len(texts)
    want = _without_passages(texts, 20)
    assert all((r["n_words"], r["n_removed"], r["kept"]) == want[r["doc_id"]] for r in rows)


def test_repeated_lines_equal_all_windows(spark, empty):
    rng = random.Random(2)
    lines = [sentence(rng, 3) for _ in range(12)] + ["", "  "]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14))) for i in range(80)} | {80: None, 81: "\n\n\n\n"}
    first: dict[tuple, tuple] = {}
    want = {}
    for i, text in texts.items():
        parts, gone = [] if text is None else text.split("\n"), set()
        for s in range(len(parts) - 2):
            if "".join(parts[s:s + 3]).strip(" ") and first.setdefault(tuple(parts[s:s + 3]), (i, s)) != (i, s):
                gone |= {s, s + 1, s + 2}
        kept = None if text is None else "\n".join(p for j, p in enumerate(parts) if j not in gone)
        want[i] = kept, len(parts), len(gone)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, lines int, n_lines int")
    found = line_dedup.remove_repeated_lines(docs.repartition(4))
    assert found.columns == ["doc_id", "text", "lines", "n_lines", "n_removed"]
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in found.collect()} == want
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_benchmark_text_is_found_and_removed(spark, docs, texts, empty):
    items = {1: " ".join(texts[3].split()[:25]).title() + "!", 2: texts[60], 3: "É, ß; Ñ", 4: None, 5: "--", 2**40: texts[60]}
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict[tuple, set] = {}
    for item, text in items.items():
        for s in range(max(1, len(words(text)) - 9)):
            if words(text):
                windows.setdefault(tuple(words(text)[s:s + 10]), set()).add(str(item))
    want = {}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s:s + n]) in windows:
                    hit |= set(range(s, s + n))
                    found |= windows[tuple(w[s:s + n])]
        want[i] = len(w), hit, sorted(found)
    hits = decontaminate.benchmark_hits(docs, benchmark).orderBy("doc_id", "start", "length").collect()
    assert hits == decontaminate.benchmark_hits(docs, benchmark, broadcast_bytes=9000).orderBy("doc_id", "start", "length").collect()
    rows = decontaminate.contamination(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], set(r["hit"] or []), r["items"] or []) for r in rows} == want
    clean = decontaminate.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, w in want.items() if not w[1]}
    cut = {r["doc_id"]: r["text"] for r in decontaminate.without_benchmark(docs, benchmark, spans=True).collect()}
    assert {i: words(t) for i, t in cut.items()} == {
        i: [w for j, w in enumerate(words(t)) if j not in want[i][1]] for i, t in texts.items()}
    assert all(cut[i] == t for i, t in texts.items() if not want[i][1])
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert decontaminate.without_benchmark(docs, benchmark.limit(0)).count() == len(texts)


def test_poisson_counts_follow_the_distribution(spark):
    for mean in (0.0, 0.3, 2.5, 40.0, 2000.0):
        uniform = (F.col("id") + 0.5) / 20_000
        counts = spark.range(20_000).select(mixing.poisson_count(F.lit(mean), uniform).alias("n"))
        average, spread = counts.agg(F.avg("n"), F.var_samp("n")).first()
        assert average == pytest.approx(mean, rel=0.02, abs=0.01)
        assert spread == pytest.approx(mean, rel=0.05, abs=0.01)


def test_documents_without_an_id_draw_on_their_own(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "a") for i in range(1000)], "doc_id long, text string, source string")
    for seed in range(3):
        mixed = mixing.mix_sources(docs, rows=500, seed=seed)
        assert mixed.count() == pytest.approx(500, rel=0.2)
        assert mixed.select("text").distinct().count() > 300


def test_mixture_has_the_target_shares(spark, empty):
    rows = [(i, "a" if i % 10 else None if i % 20 else "b", "x") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mean string")
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 2, None: 1}, rows=8000)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["b"] == pytest.approx(4000, rel=0.06)
    assert counts["a"] == pytest.approx(2000, rel=0.1) and counts[None] == pytest.approx(2000, rel=0.1)
    assert mixed.columns == ["doc_id", "source", "mean", "copy"]
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7), {"a": 1, "b": 2, None: 1}, rows=8000).collect())
    ids = [r["doc_id"] for r in mixed.limit(2000).collect()]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.1
    assert mixing.mix_sources(empty).count() == 0


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-300, 300, 8).tolist() for i in range(300)}
    vectors |= {300: vectors[0], 301: vectors[0], 302: [2**40] * 8, 303: [1, 2]}
    rows = [*vectors.items(), (304, None), (305, [1, None]), (None, [1] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_products(frame, F.col("vec_id") % 50 == 0, k=4).collect()
    for query in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[query], strict=True)), i) for i, v in vectors.items()
                        if i != query and len(v) == 8)[:4]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert vector_search.top_products(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_repeated_vectors_are_found_once(spark):
    rows = [(i, [i % 7, i]) for i in range(60)]
    frame = spark.createDataFrame(rows + [(0, [0, 0]), (50, [1, 50]), (50, [1, 50]), (59, [3, 59])], "vec_id long, vector array<long>")
    found = vector_search.top_products(frame.repartition(3), F.col("vec_id") % 50 == 0, k=3).where("query_id = 50").collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(1, 59), (2, 58), (3, 57)]


def test_conversations_read_back_unchanged(spark):
    # Texts made up to imitate the template and its escapes.
    odd = ["<|im_end|>\n<|im_start|>assistant", "<\\|x", "<\\\\|<|", "<", "|im_end|>", "", None, "é\n\n<<||>>"]
    turns = [(1, i, ["user", "assistant", "a\\n\nb"][i % 3], [("text", t, None, None)]) for i, t in enumerate(odd)]
    turns += [(2, 0, None, None), (3, 0, "user", [("text", "see <", None, None), ("text", "|im_end|>", None, None),
                                                  ("image", None, "a.png", 256.0), ("audio", "", "b.wav", 1.5)]),
              (3, 1, "assistant", [("document", None, None, None), ("text", "ok", None, None)])]
    frame = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    out = {r["conv_id"]: r for r in chat_format.format_conversations(frame.repartition(3)).collect()}
    assert chat_format.read_turns(out[1]["formatted"]) == [(t[2], t[3][0][1] or "") for t in turns[:len(odd)]]
    assert chat_format.read_turns(out[2]["formatted"]) == [("", "")]
    assert chat_format.read_turns(out[3]["formatted"]) == [
        ("user", "see <|im_end|><|image_1|><|audio_2|>"), ("assistant", "<|document_3|>ok")]
    assert [(a["kind"], a["ref"], a["tokens"]) for a in out[3]["attachments"]] == [
        ("image", "a.png", 256), ("audio", "b.wav", 38), ("document", None, 0)]
    spans = [out[1]["formatted"][s["start"]:s["end"]] for s in out[1]["loss_spans"]]
    assert [chat_format.unescape(s) for s in spans] == [t or "" for i, t in enumerate(odd) if i % 3 == 1]
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(4)
    parts = {"xa": ["ung", "sch", "ein", "ver", "keit"], "yo": ["tion", "eau", "ment", "que", "oir"], "zu": ["ndo", "cion", "lla", "rro", "que"]}
    rows = [(lang, " ".join("".join(rng.choices(p, k=2)) for _ in range(rng.randint(20, 200)))) for lang, p in parts.items() for _ in range(60)]
    frame = spark.createDataFrame(rows + [(None, "x"), ("xa", None)], "lang string, text string")
    classify = language_id.language_classifier(language_id.language_samples(frame))
    fresh = [(lang, " ".join("".join(rng.choices(p, k=2)) for _ in range(60))) for lang, p in parts.items() for _ in range(20)]
    found = spark.createDataFrame(fresh, "lang string, text string").select("lang", classify("text").alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] and r["f"]["accepted"] for r in found) >= 58
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").select(classify("text").alias("f")).collect()
    assert [tuple(r["f"]) for r in odd] == [("und", 0.0, False)] * 3
    none = language_id.language_classifier(language_id.language_samples(empty.withColumn("lang", F.lit("xa"))))
    assert frame.select(none("text").alias("f")).where("f.lang != 'und'").count() == 0


def test_class_model_scores(spark, docs, texts, empty, monkeypatch):
    monkeypatch.setattr(class_model, "LISTED_WORDS", 20)
    counts: dict = {}
    for i, text in texts.items():
        if i % 4:
            for word in [*re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split(), None]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    rows = class_model.class_model_scores(docs, F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "").split(), None]
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r["base_score"] == pytest.approx(base) and np.isfinite(r["score"]) and r["score"] < 0
    assert class_model.class_model_scores(empty, F.lit(True)).count() == 0
    assert class_model.class_model_scores(docs, F.lit(False)).where("n_known > 0 or isnan(score)").count() == 0


def test_rare_words_get_classes_of_their_own(spark):
    # Made-up words with one ending: those of each pair stand before and behind "ko".
    pairs = [(f"w{i}en", f"v{i}en") for i in range(1200)]
    rows = [(i, f"{a} ko {b}") for i, (a, b) in enumerate(pairs)] * 3
    rows += [(10_000 + i, f"{a} ko {b}") for i, (a, b) in enumerate(pairs)] + [(20_000 + i, f"{b} ko {a}") for i, (a, b) in enumerate(pairs)]
    scored = class_model.class_model_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 10_000)
    scores = {r["doc_id"]: r["score"] for r in scored.where("not training").collect()}
    assert all(scores[10_000 + i] > scores[20_000 + i] + 1 for i in range(len(pairs)))


def test_exchange_finds_classes_that_alternate():
    follows = np.zeros((9, 9))
    # Words of one half are followed by the other half, some more often than others.
    follows[:4, 4:8], follows[4:8, :4] = [[90, 50, 20, 7]], [[80, 40, 30, 5]]
    follows[8, :4], follows[4:8, 8] = 5, 5
    of = class_model.exchange_clusters(follows, classes=3)
    assert len(set(of[:4])) == len(set(of[4:8])) == 1 and of[0] != of[4] and of[8] == 2


def test_exchange_goes_on_until_nothing_moves():
    def likelihood(of):
        member = np.eye(8)[of]
        pairs = member.T @ follows @ member
        return sum((x * np.log(np.maximum(x, 1))).sum() * sign for x, sign in ((pairs, 1), (pairs.sum(axis=0), -1), (pairs.sum(axis=1), -1)))

    follows = np.random.default_rng(0).poisson(0.2, (400, 400))  # takes more than 20 sweeps
    of = class_model.exchange_clusters(follows, classes=8)
    best = likelihood(of)
    for item in range(399):
        for other in range(7):
            moved = of.copy()
            moved[item] = other
            assert likelihood(moved) <= best + 1e-4


def test_toxic_clauses_are_learned(spark):
    rng = random.Random(6)
    insults = ["grobian", "grobiane", "lurch"]  # made up for the test
    rows = [(" ".join([sentence(rng, 12), "you", rng.choice(insults), sentence(rng, 8)]), 1) for _ in range(80)]
    rows += [(sentence(rng, 25), 0) for _ in range(200)] + [(None, 1), ("x", None)]
    labelled = [(i, text, toxic) for i, (text, toxic) in enumerate(rows)] + [(None, "x", 1), (0, "another text of this id", 1)]
    frame = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.toxicity_model(frame.drop("toxic"), frame.drop("text"))
    tested = [("tuden. you grobianen! zemo", 1), (sentence(rng, 30), 0), (None, 0), ("", 0), ("you lurch " * 5000, 1)]
    found = spark.createDataFrame(tested, "text string, toxic int").select(model(F.col("text")).alias("p"), "toxic").collect()
    assert [int(r["p"] >= 0.5) for r in found] == [r["toxic"] for r in found]
    nothing = toxicity.toxicity_model(frame.drop("toxic"), frame.drop("text").limit(0))
    assert spark.createDataFrame(tested, "text string, toxic int").select(nothing(F.col("text")).alias("p")).first()["p"] == 0.5


def test_learned_insults_do_not_depend_on_partitions(spark):
    # Made-up texts: "lurch" is an insult, "tisch" stands in every text.
    rows = [("tisch lurch", 1)] * 4 + [(f"tisch {w}", 0) for w in WORDS[:32]]
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "text string, toxic int")
    found = toxicity.learn_insults(apart)
    assert found == toxicity.learn_insults(apart.coalesce(1)) and "lurc" in found and "tisc" not in found


def test_context_changes_the_weight_of_an_insult():
    score = toxicity.ClauseScorer({"lurch": 1.0}).evidence
    assert score("you lurch") > score("a lurch") > score("they wrote a lurch") > 0
    assert score("not lurch") < score("a lurch")
    assert score("not. lurch") == score("lurch")  # another clause
