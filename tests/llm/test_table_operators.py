"""Mixing, sharding, url rules and top scores against plain versions on small tables."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from voltframe.llm import mixing, shards, top_scores, urls


def shared_targets(sizes):
    """Targets by sharing again and again until none is above three times its source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        rest = sum(w for s, w in weight.items() if s not in capped)
        target = {s: 3.0 * sizes[s] if s in capped else left * weight[s] / rest for s in names}
        above = {s for s in names if s not in capped and target[s] > 3 * sizes[s]}
        if not above:
            return target
        capped |= above


def test_mix_reaches_targets(corpus, corpus_rows):
    pieces, documents = mixing.mix(corpus, block_words=64)
    rows = documents.collect()
    sizes = collections.Counter()
    for r in corpus_rows:
        sizes[r[3]] += len((r[1] or "").split())
    want, taken = shared_targets(sizes), collections.Counter()
    assert len(rows) == len(corpus_rows)
    for r in rows:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(rows) == sorted(mixing.mix(corpus, block_words=64)[1].collect())
    assert pieces.groupBy("slot").agg(F.sum("words").alias("n")).where("n > 64").count() == 0


def test_any_stretch_of_the_mix_holds_the_weights(spark):
    sources = spark.createDataFrame([(1, 50_000), (2, 20_000), (3, 10_000)], "source_no int, take long")
    slots = [r["source_no"] for r in mixing.schedule(sources, 10).orderBy("slot").collect()]
    assert collections.Counter(slots) == {1: 5000, 2: 2000, 3: 1000}
    for a in range(0, 7600, 400):
        part = collections.Counter(slots[a:a + 400])
        assert abs(part[1] - 250) <= 5 and abs(part[2] - 100) <= 5


def test_mixed_documents_keep_their_columns(corpus, nothing):
    mixed = mixing.mixed_documents(corpus)
    assert mixed.columns == corpus.columns
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 3
    assert mixing.mixed_documents(nothing).count() == 0


def test_shards_hold_whole_groups_of_equal_bytes(corpus, corpus_rows, nothing):
    rows = shards.shard(corpus, shards=4).toPandas()
    assert sorted(rows.doc_id) == [r[0] for r in corpus_rows]
    for _, part in rows.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    text = {r[0]: r[1] or "" for r in corpus_rows}
    small = rows[rows.doc_id.map(lambda i: len(text[i]) < 5000)]
    assert small.groupby(small.doc_id.map(text)).shard.nunique().max() == 1
    assert all(r.size_ == len(text[r.doc_id].encode()) + 16 for r in rows.rename(columns={"size": "size_"}).itertuples())
    assert shards.shard(nothing).count() == 0


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 60) for _ in range(300)), reverse=True)
    rooms, want = [], []
    for size in sizes:
        fit = [(room, i) for i, room in enumerate(rooms) if room >= size]
        at = min(fit)[1] if fit else len(rooms)
        rooms += [] if fit else [100]
        rooms[at] -= size
        want.append(at)
    assert shards.best_fit_decreasing(sizes, 100) == want
    placed = collections.Counter()
    for size, shard in zip(sizes, shards.balanced(sizes, 7)):
        placed[shard] += size
    assert len(placed) == 7 and max(placed.values()) - min(placed.values()) <= 10


def test_url_rules(spark):
    cases = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/27#a": ("example.org", "/en/27", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://shop.com/de/x": ("shop.com", "/de/x", "com/de/", "block"),
        "http://shop.com/fr/": ("shop.com", "/fr/", "com/fr/", "allow"),
        "http://shop.net": ("shop.net", "", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://x.org?q=://b.com/de/": ("x.org", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in urls.filter_urls(pages).collect()}
    assert got == {i: v[:3] for i, v in enumerate(cases.values())}
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_mined_rules_judge_other_urls(spark):
    known = [f"http://h{i}.com/{lang}/story" for i in range(30) for lang in ("de", "fr")]
    pages = spark.createDataFrame(list(enumerate(known + ["http://h.net/de/story", "http://h.net/fr/story"])), "page_id long, url string")
    got = {r["page_id"]: r for r in urls.filter_urls(pages).where("rule is null").collect()}
    assert [got[60]["verdict"], got[61]["verdict"]] == ["block", "allow"] and got[60]["mined_rule"] == "path de"


def test_mined_verdicts_equal_all_combinations(spark):
    """Every combination of up to three tokens is counted for made-up urls; the surest one that fits decides."""
    rng = random.Random(8)
    pages = [(i, f"http://{rng.choice('xyz')}.{end}/{start}" + "/".join(rng.sample(["ab", "cd", "ef", "gh", "both/ways"], 3)))
             for i, (end, start) in enumerate([("com", "de/"), ("com", "fr/"), ("net", "")] * 60)]
    df = spark.createDataFrame(pages, "page_id long, url string")
    got = {r["page_id"]: r for r in urls.filter_urls(df).collect()}
    found = {r[0]: set(r[1]) for r in df.select(
        "page_id", urls.tokens(F.col("url"), urls.host_of(F.col("url")), urls.path_of(F.col("url")))).collect()}
    counts, judged = collections.Counter(), [i for i in got if got[i]["rule"]]
    for i in judged:
        for size in (1, 2, 3):
            for part in itertools.combinations(sorted(found[i]), size):
                counts[part, got[i]["verdict"]] += 1
                counts[part, None] += 1
    for i in set(got) - set(judged):
        fits = [(counts[part, v] / counts[part, None], counts[part, v], v) for size in (1, 2, 3)
                for part in itertools.combinations(sorted(found[i]), size) for v in ("allow", "block")
                if counts[part, v] >= max(1, urls.SUPPORT * len(judged)) and counts[part, v] >= urls.CONFIDENCE * counts[part, None]]
        assert got[i]["verdict"] == (max(fits)[2] if fits else urls.OTHERWISE)


def test_many_shared_words_are_mined_at_once(spark):
    """Thirty words in every url make a billion combinations, but all of them say the same."""
    shared = "/".join(f"word{chr(97 + i // 6)}{chr(97 + i % 6)}" for i in range(30))
    pages = [(i, f"http://h{i}.com/{('de', 'fr')[i % 2]}/{shared}") for i in range(400)] + [(400, "http://h.net/de/wordaa")]
    got = {r["page_id"]: r for r in urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert got[400]["verdict"] == "block" and got[400]["mined_rule"] == "path de"


def test_top_scores_equal_all_products(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.5, 1.0]) for _ in range(6)]) for i in range(400)]
    rows += [(400, None), (401, [float("nan")] * 6), (402, [None] * 6), (403, [float("inf")] * 6), (None, [1.0] * 6)]
    rows += [(i, [1.0] * 6) for i in range(404, 440)]
    vectors = top_scores.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    usable = {i: [int(1024 * x) for x in v] for i, v in rows if i is not None and not 400 <= i <= 403}
    want = []
    for q in [i for i in usable if i % 20 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    got = top_scores.top_scores(vectors, vectors.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, got.collect())) == want
    assert top_scores.top_scores(vectors.limit(0), vectors.limit(0)).count() == 0
    assert top_scores.top_scores(vectors.where("vec_id < 4"), vectors.where("vec_id = 0")).count() == 3


def test_vectors_are_written_once_however_many_groups_ask(spark, monkeypatch):
    written, staged = {}, top_scores.staged

    def counted(df, name):
        out = staged(df, name)
        written[name] = out.count()
        return out

    monkeypatch.setattr(top_scores, "staged", counted)
    rng = random.Random(5)
    vectors = spark.createDataFrame([(i, [float(rng.randint(-99, 99)) for _ in range(8)]) for i in range(2000)],
                                    "vec_id long, v array<double>").coalesce(2)
    assert top_scores.top_scores(vectors, vectors.where("vec_id % 5 = 0")).count() == 4000
    assert max(written.values()) == 2000
