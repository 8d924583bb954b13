"""Corpus operators against plain versions that look at all pairs, windows or ids at once."""

import collections
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from voltframe.llm import domain_scores, language, near_copies, packing, quality, token_counts
from voltframe.llm.common import staged
from voltframe.llm.recurrent import Network, padded

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_copies_equal_all_pairs(corpus, corpus_rows):
    sets = {r[0]: shingles(r[1]) for r in corpus_rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies.near_copy_groups(corpus).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    kept = near_copies.without_near_copies(corpus)
    assert kept.columns == corpus.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in sets if group[i] == i)


def test_sketches_never_differ_in_more_bits_than_sets():
    rng = np.random.default_rng(4)
    for size in (1, 20, 300, 4000):
        shared = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        for extra in (0, 1, 7, size):
            a, b = (np.unique(np.append(shared, rng.integers(0, 2 ** 63, extra, dtype=np.uint64))) for _ in range(2))
            differing = sum(int(x).bit_count() for x in (near_copies.sketch(a) ^ near_copies.sketch(b)).view(np.uint64))
            assert differing <= len(np.setxor1d(a, b)) and (extra == 0) <= (differing == 0)


def test_versions_about_the_limit_equal_all_pairs(spark):
    """Made-up versions of one text, most pairs of which are just above or just below the limit."""
    rng = np.random.default_rng(9)
    base, rows = [f"w{i}" for i in range(200)], []
    for doc_id in range(150):
        words = list(base)
        for at in rng.choice(200, rng.integers(2, 9), replace=False):
            words[at] = f"v{doc_id}x{at}"
        rows.append((doc_id, " ".join(words)))
    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert 1 < len(set(group)) < len(group)
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_rows_without_id_are_no_copies(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["kept"] for r in near_copies.near_copy_groups(docs).collect()) == [True] * 4
    assert near_copies.without_near_copies(docs).count() == 3


def test_packing_is_an_exact_round_trip(corpus, corpus_rows, tokenizers_dir):
    path = str(tokenizers_dir / "word_bpe_49k.json")
    packed = packing.pack(staged(packing.token_pieces(corpus, path, with_ids=True), "test-pieces"))
    tokenizer, held = Tokenizer.from_file(path), packed.toPandas()
    for doc_id, text, *_ in corpus_rows:
        want = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        pieces = held[held.doc_id == doc_id].sort_values("piece")
        assert b"".join(pieces.ids) == want
        assert pieces.start.tolist() == list(range(0, len(want) // 4, 2048))
        assert [zlib.crc32(x) for x in pieces.ids] == pieces.ids_crc32.tolist()
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    assert len(whole) == -(-held.length.sum() // 2048)
    for r in held.itertuples():
        assert whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
    assert sum(map(len, whole.values())) == 4 * held.length.sum() and max(map(len, whole.values())) <= 8192


def test_plan_fills_every_length_once():
    rng = np.random.default_rng(1)
    for most in (5, 40, 100):
        counts = dict(collections.Counter(rng.integers(1, most + 1, 500).tolist()))
        filled, placed = collections.Counter(), collections.Counter()
        for length, first, last, each, sequence, offset in packing.plan_sequences(counts, 100):
            placed[length] += last - first
            for i in range(last - first):
                at = offset + i % each * length
                assert at + length <= 100
                filled[sequence + i // each] += length
        assert placed == counts and max(filled.values()) <= 100
        assert len(filled) <= 1.1 * sum(k * v for k, v in counts.items()) / 100 + 1


def test_token_counts_and_their_cache(corpus, corpus_rows, tokenizers_dir, scratch):
    path, cache = str(tokenizers_dir / "byte_bpe_50k.json"), str(scratch / "counts")
    tokenizer = Tokenizer.from_file(path)
    want = {r[0]: len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in corpus_rows}
    for _ in range(2):
        got = token_counts.count_tokens(corpus, path, cache).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in got} == want and len(got) == len(want)
        assert all(r["over_limit"] == (r["n_tokens"] > 512) for r in got)
    texts = {r[1] or "" for r in corpus_rows}
    assert corpus.sparkSession.read.parquet(cache).count() == len(texts)


def test_plain_counts_equal_a_window_scan(corpus, corpus_rows):
    got = {r["doc_id"]: r for r in quality.judge(corpus).collect()}
    for doc_id, text, *_ in corpus_rows:
        words, places = WORD.findall(text or ""), collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        covered = {i + j for v in places.values() if len(v) > 1 for i in v for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_quality_keeps_prose_and_drops_noise(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge_documents(spark, folder).join(labels, "doc_id").where("not base_failed").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.99
    assert judged[judged.quality == 0].kept.mean() < 0.2


def test_language_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.identify_documents(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97


def test_language_of_odd_texts(corpus):
    got = {r["doc_id"]: r for r in language.identify(corpus).join(corpus.select("doc_id", "text"), "doc_id").collect()}
    for r in got.values():
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))


def test_gradients_equal_differences():
    net = Network.start(2, 3, 1)
    net.embed, net.turn, net.out = (x.astype(float) for x in (net.embed, net.turn, net.out))
    codes, wanted, weight = padded([b"river", b"haus", b"a"]), np.array([0, 1, 1]), np.ones(3)

    def loss():
        p = net.labels(net.states(codes))
        return -(np.log(p[:, np.arange(3), wanted]) * (codes != 0).T).sum() / 3 / codes.shape[1]

    for w, g in zip((net.embed, net.turn, net.out), net.gradients(codes, wanted, weight)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, sides = w[at], []
        for step in (0.01, -0.01):
            w[at] = old + step
            sides.append(loss())
        w[at] = old
        assert abs(g[at] - (sides[0] - sides[1]) / 0.02) < 1e-3 * abs(g[at]) + 1e-5


def test_rare_languages_are_learned(spark):
    # made-up texts: two of 2,000, neither held out, are in the rare language
    rows = [(i, "zin ar bedh" if i in (501, 503) else "the river", "kw" if i in (501, 503) else "en") for i in range(2000)]
    assert language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)[1] == ["en", "kw"]


def test_domain_scores_tell_the_target(corpus, corpus_rows):
    german = corpus.where("lang = 'de'").select("doc_id")
    got = {r["doc_id"]: r for r in domain_scores.score(corpus, german.union(german)).collect()}
    long = [r for r in corpus_rows if r[2] and r[1] and len(r[1]) > 200]
    assert max(got[r[0]]["score"] for r in long if r[2] == "de") < min(got[r[0]]["score"] for r in long if r[2] == "en")
    assert all((got[r[0]]["score"] is None) == (not r[1]) for r in corpus_rows)


def test_domain_scores_equal_a_plain_word_pair_model(corpus, corpus_rows):
    german = {r[0] for r in corpus_rows if r[2] == "de"}
    split = {r[0]: re.findall(r"[^\W\d_]+|\d+|[^\s]", (r[1] or "").lower()) for r in corpus_rows}
    met = collections.Counter(w for words in split.values() for w in words)
    texts = {i: [w if met[w] > 1 else "rare symbol" for w in split[i]] + ["edge"] for i, t, *_ in corpus_rows if t}

    def mean_losses(chosen):
        runs = [list(zip(["edge"] + t, t)) for i, t in texts.items() if i in chosen]
        both, before, alone = (collections.Counter(f(p) for r in runs for p in r) for f in (tuple, lambda p: p[0], lambda p: p[1]))
        n = sum(alone.values())
        loss = lambda h, w: -np.log((both[h, w] + 5 * (alone[w] + 5 / 2 ** 18) / (n + 5)) / (before[h] + 5))
        return {i: np.mean([loss(h, w) for h, w in zip(["edge"] + t, t)]) for i, t in texts.items()}

    wanted, everywhere = mean_losses(german), mean_losses(texts.keys())
    for r in domain_scores.score(corpus, corpus.where("lang = 'de'"), frequent=8).collect():
        if r["doc_id"] in texts:
            assert r["n_symbols"] == len(texts[r["doc_id"]])
            assert np.allclose([r["target_loss"], r["background_loss"]], [wanted[r["doc_id"]], everywhere[r["doc_id"]]], atol=1e-5)


def test_domain_scores_see_wording(spark):
    # made-up texts with the same words in another order
    rows = [(i, "red fox and old dog " * 5 if i % 2 else "old fox and red dog " * 5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in domain_scores.score(docs, docs.where("doc_id % 2 = 1 and doc_id < 20")).collect()}
    assert max(got[i] for i in got if i % 2) < min(got[i] for i in got if i % 2 == 0) - 0.5


def test_empty_tables(nothing, tokenizers_dir, scratch):
    assert near_copies.near_copy_groups(nothing).count() == 0
    assert packing.pack_texts(nothing, str(tokenizers_dir / "word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(nothing, str(tokenizers_dir / "byte_bpe_50k.json"), str(scratch / "c")).count() == 0
    assert quality.judge(nothing).count() == 0
    assert quality.of_good_quality(nothing).count() == 0
    assert language.identify(nothing).count() == 0
    assert domain_scores.score(nothing, nothing).count() == 0
