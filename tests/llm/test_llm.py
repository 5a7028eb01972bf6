"""Each operator against a brute-force version or a round trip, on small rows made up here."""

import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seqintake.llm import (
    bitsliced, byte_bpe, cross_polytope, importance, link_trust, mixing, personal_data, toxicity, warc)
from seqintake.llm.frames import checkpointed

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(120)]
    rows += [(200 + i, rows[3][1]) for i in range(4)]  # ties
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [0.0] * 6), (None, [1.0] * 6)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), dict(rows)


def test_bit_sliced_products_are_exact(vectors):
    frame, known = vectors
    known = known | {303: [0.0] * 6}
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in known.items()}
    used = bitsliced.quantised(frame)
    found = bitsliced.top_products(used, used.filter("vec_id % 40 = 0"), 7).collect()
    for query in (0, 40, 80, 200):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == best
    assert bitsliced.top_products(used.limit(0), used, 3).count() == 0


def test_cross_polytope_finds_nearly_all_neighbours(vectors):
    frame, known = vectors
    used = cross_polytope.usable(frame)
    found = cross_polytope.nearest(used, used, 5).collect()
    hits = 0
    for query, q in known.items():
        nearest = sorted((float(np.sqrt(((np.array(v) - q) ** 2).sum())), i) for i, v in known.items() if i != query)[:5]
        hits += len({i for _, i in nearest} & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 5 * len(known)


def test_short_lists_hold_all_other_vectors(spark, monkeypatch):
    monkeypatch.setattr(cross_polytope, "BLOCK_ROWS", 2)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=64)]) for i in range(5)]
    used = cross_polytope.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    for k in (3, 10):
        found = cross_polytope.nearest(used, used, k, tables=1, probes=1).collect()
        for query, q in rows:
            nearest = sorted((float(np.linalg.norm(np.subtract(v, q))), i) for i, v in rows if i != query)[:k]
            assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [i for _, i in nearest]


def test_frequent_words_are_encoded_by_tasks(spark):
    pytest.importorskip("tiktoken")
    ranks = b"\n".join(byte_bpe.base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))
    byte_bpe._encoder.cache_clear()
    for texts, words in (["a bc a", "a bc"], {"a": [97], " bc": [32, 98, 99], " a": [32, 97]}), ([], {}):
        found, ids, offsets = byte_bpe.frequent_words(spark.createDataFrame([(t,) for t in texts], "text string"), ranks)
        assert {w: ids[a:b].tolist() for w, a, b in zip(found.to_pylist(), offsets, offsets[1:])} == words
    assert byte_bpe._encoder.cache_info().currsize == 0  # none is left in the calling process


def test_encoding_agrees_with_one_encoder_over_whole_texts(spark, monkeypatch):
    tiktoken = pytest.importorskip("tiktoken")
    monkeypatch.setattr(byte_bpe, "FREQUENT_WORDS", 5)  # so that most words take the way of rare ones
    ranks = b"\n".join(byte_bpe.base64.b64encode(t) + b" %d" % i for i, t in enumerate(
        [bytes([i]) for i in range(256)] + [b"th", b"the", b" the", b"in", b"ing"]))
    whole = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN.removeprefix("(?U)"), special_tokens={},
                              mergeable_ranks=byte_bpe._token_bytes(ranks))
    texts = ["the thing, the  thing\n\n is 42x", "", None, "éñ it's  \U0001f600 ", "the thing", "<|endoftext|>" * 3]
    rows = [*enumerate(texts), (0, texts[0]), (0, "another text"), (None, "the end")]
    encoded = byte_bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"), ranks)
    key = lambda pair: (pair[0] is None, pair)
    assert sorted(((r.doc_id, list(r.ids)) for r in encoded.collect()), key=key) == \
        sorted(((i, whole.encode_ordinary(t or "")) for i, t in rows), key=key)
    assert sorted(bytes(r.decoded).decode() for r in byte_bpe.decode(encoded, ranks).collect()) == sorted(t or "" for _, t in rows)


def test_archives_give_back_pages_and_refer_to_copies(spark, tmp_path):
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://c/\n", ""), (4, "http://d/", None), (5, "http://e/", "é\r\n" * 9)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/w")
    found = {r.page_id: r for r in warc.read_archives(spark, f"file://{tmp_path}/w", archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert bytes(found[5].payload).decode() == "é\r\n" * 9 and found[1].payload_bytes == 4


def test_personal_data_is_located_and_blanked(spark):
    # All addresses and numbers are made up for the test.
    text = "é mail a.b@mail.example.org, 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 tel +1 (555) 010-0199. password=abc123def456"
    docs = spark.createDataFrame([(1, text, "kept"), (2, None, None), (3, "1" * 30000, None)], "doc_id long, text string, kind string")
    found = {r.doc_id: r for r in personal_data.candidates(docs).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1].base] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")]
    assert not found[2].base and not found[3].base
    clean = {r.doc_id: r for r in personal_data.redacted(docs, personal_data.fit(personal_data.candidates(docs))).collect()}
    assert clean[1].text.startswith("é mail [EMAIL], 10.0.0.256 or [IP]; card [CARD] tel [PHONE].")
    assert clean[1].kind == "kept" and clean[2].text is None and clean[3].text == "1" * 30000


def test_blanking_leaves_columns_of_any_name_alone(spark):
    # The address is made up for the test.
    docs = spark.createDataFrame([("mine", "a.b@mail.example.org", "x", 7, None)], "base string, text string, loose string, body int, row string")
    clean = personal_data.redacted(docs, personal_data.fit(personal_data.candidates(docs.select("text"))))
    assert clean.columns == docs.columns and [tuple(r) for r in clean.collect()] == [("mine", "[EMAIL]", "x", 7, None)]


def test_spans_that_labelers_doubt_are_turned_down(spark):
    # The passwords and numbers are made up for the test.
    rows = [f"login password=ab{i}cd{i}ef9 now" for i in range(30)] + [f"so the secret: nothing{'abc'[i % 3]} here" for i in range(20)] \
        + [f"call me on 415-555-{1000 + i} today" for i in range(30)] + [f"see order 015-555-{1000 + i} today" for i in range(20)]
    found = personal_data.candidates(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string"))
    assert all(len(r.loose) == 1 for r in found.collect())
    kept = {r.doc_id for r in personal_data.accepted(found, personal_data.fit(found)).collect() if r.loose}
    assert kept == {*range(30), *range(50, 80)}


def test_long_secrets_are_blanked_whole(spark):
    # The keys and the address in them are made up for the test.
    long = "k3Y-" * 150
    rows = [(1, f"login token={long} end"), (2, f"login password={long}a.b@mail.example.org/{long} end"), (3, "login token=" + "a" * 200000 + "= end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.candidates(docs)
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.loose] for r in found.collect()} == {
        i: [("secret", 6, len(text) - 4)] for i, text in rows}
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs, personal_data.fit(found)).collect()}
    assert clean[1] == clean[2] == "login [SECRET] end"


def test_longest_rule_wins_and_distrust_flows_against_links(spark):
    rows = [(1, "HTTP://Sub.Good.org/x?q", ""), (2, "http://bad.org/ads/1", ""), (3, None, None), (4, "no url", None),
            (5, "http://fan.net/", '<a href="http://bad.org/ads/1">'), (6, "http://calm.net/", "")]
    rules = [("allow", "org/"), ("block", "bad.org/ads/")]
    found = {r.page_id: r for r in link_trust.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("sub.good.org", "/x", "org/", "allow")
    assert {i: r.verdict for i, r in found.items()} == {1: "allow", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "allow"}


def test_plans_of_scores_grow_with_the_rounds_only(spark, monkeypatch):
    joins, checkpointed = [], link_trust.checkpointed

    def counted(frame):
        joins.append(frame._jdf.queryExecution().analyzed().toString().count("Join "))
        return checkpointed(frame)
    monkeypatch.setattr(link_trust, "checkpointed", counted)
    link_trust.spread(spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "host string, linked string, links long"),
                      spark.createDataFrame([("a", 1.0, 0.0)], "host string, trust double, distrust double"))
    assert max(joins) <= link_trust.ROUNDS_AT_ONCE


def test_texts_are_counted_in_small_portions(spark):
    from seqintake.llm.words import summed
    texts = spark.range(64).selectExpr("repeat('abc ', 50000) AS text").coalesce(1)
    assert summed(texts, lambda batch: np.array([len(batch), batch.nbytes > 2_000_000]), 2, size=1 << 20).tolist() == [64, 0]


def test_scores_of_hosts_converge(spark):
    draw = random.Random(7)
    links = {(f"h{i}", f"h{i + 1}"): 1 for i in range(20)}
    for _ in range(40):
        a, b = draw.sample(range(30, 50), 2)
        links[f"h{a}", f"h{b}"] = draw.randrange(1, 4)
    seeds = {"h0": (1.0, 0.0), "h20": (0.0, 0.5), "h31": (0.3, 0.7), "h40": (0.0, 1.0)}
    names = sorted({h for pair in links for h in pair} | set(seeds))
    weight = np.zeros((len(names), len(names)))
    for (a, b), n in links.items():
        weight[names.index(a), names.index(b)] = n
    start = np.array([seeds.get(h, (0, 0)) for h in names], float)
    expected = []
    for side, flow in enumerate((weight, weight.T)):
        share = flow / np.maximum(1, flow.sum(axis=1, keepdims=True))
        expected.append(np.linalg.solve(np.eye(len(names)) - link_trust.DAMPING * share.T, (1 - link_trust.DAMPING) * start[:, side]))
    found = {r.host: (r.trust, r.distrust) for r in link_trust.spread(
        spark.createDataFrame([(*pair, n) for pair, n in links.items()], "host string, linked string, links long"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")).collect()}
    assert np.allclose([found.get(h, (0, 0)) for h in names], np.array(expected).T, atol=4 * link_trust.SETTLED)
    assert found["h20"][0] > 0.004


def test_mix_meets_targets_within_a_document(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randrange(40), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(901, None, "b")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs, (5, 2, 1), 1.2, most=2).collect()
    assert len(found) == len(rows) and all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40 and own[0].target <= 2 * own[0].source_size + 1e-6
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.2 * sum(r.size for r in found))
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(7), (5, 2, 1), 1.2, most=2).collect()))


def test_resampling_keeps_good_text(spark):
    draw = random.Random(5)
    good = lambda: " ".join(draw.choice("the cat sat on a mat and saw one dog run".split()) for _ in range(60))
    bad = lambda: " ".join(draw.choice("buy now win cash".split()).upper() + "!!" for _ in range(60))
    rows = [(i, bad() if i % 5 == 0 else good(), "s") for i in range(400)] + [(400, None, "s"), (401, " ", "s")]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in importance.resampler(docs, labels)[1](docs).collect()}
    assert not any(i % 5 == 0 for i in kept) and len(kept) >= 0.97 * 320


def test_draws_are_a_gumbel_top_k(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choice("abcdefgh") * 3 for _ in range(30)), i, "mine") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, log_ratio long, drawn_at string")
    labels = spark.createDataFrame([(i, int("aaa" in rows[i][1][:40])) for i in range(300)], "doc_id long, quality int")
    everyone = {r.doc_id: r for r in importance.resampler(docs, labels, share=1.0, sharpness=2.0)[0].collect()}
    assert len(everyone) == 300
    noise = np.array([r.drawn_at - 2.0 * r.log_ratio for r in everyone.values()])
    assert abs(noise.mean() - np.euler_gamma) < 0.25 and abs(noise.var() - np.pi ** 2 / 6) < 0.6
    scores, drawn = importance.resampler(docs, labels, share=0.2, sharpness=2.0)
    best = sorted(everyone, key=lambda i: -everyone[i].drawn_at)[:60]
    assert {r.doc_id for r in scores.collect()} == set(best)
    assert sorted(tuple(r) for r in drawn(docs).collect()) == sorted(rows[i] for i in best)  # columns of the same names stay


def test_texts_score_alike_alone_and_together(monkeypatch):
    monkeypatch.setattr(toxicity, "PIECE_WORDS", 7)
    rng = np.random.default_rng(2)
    network = toxicity.Network.fresh(rng, np.ones(1 << toxicity.ROW_BITS, bool))
    network.bias[:] = rng.normal(0, 0.1, len(network.bias))
    texts = [" ".join(f"w{rng.integers(50)}" for _ in range(n)) for n in [1, 2, 0, 3, 1, 40, 2, 0, 9]]
    expected = []
    for text in texts:
        words = network.rows[toxicity._words(pa.array([text]))[1]].mean(axis=1) if text else []
        best, column, at = np.zeros(len(network.bias)), 0, 0
        for span in toxicity.SPANS:
            for f in range(toxicity.FILTERS):
                for p in range(len(words)):
                    value = sum(words[p + j] @ network.filters[:, at + j * toxicity.FILTERS + f] for j in range(span) if p + j < len(words))
                    best[column + f] = max(best[column + f], value + network.bias[column + f])
            column, at = column + toxicity.FILTERS, at + span * toxicity.FILTERS
        expected.append(best @ network.weights)
    assert np.allclose(network.logits(*toxicity._words(pa.array(texts))), expected, atol=1e-4)


def test_toxic_words_are_learnt_for_unseen_texts(monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 150)
    draw = random.Random(6)

    def texts(n):
        words = [[f"word{draw.randrange(300)}" for _ in range(draw.randrange(1, 60))] for _ in range(n)]
        for w in words[::2]:
            w[draw.randrange(len(w))] = draw.choice(["vileish", "vileness", "grubby"])  # stand-ins for insults
        return pa.array([" ".join(w) for w in words]), np.arange(n) % 2 == 0

    network = toxicity.trained(*texts(400))
    unseen, toxic = texts(200)
    assert ((network.scores(unseen) >= 0.5) == toxic).mean() > 0.9
    assert (network.scores(pa.array([None, "", " "], pa.string())) < 0.5).all()


def test_a_stored_step_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(d) for d in disk.localDirsString()]
    files = lambda: {p for d in folders for p in d.rglob("shuffle_*.data")}
    before = files()
    counts = checkpointed(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count())
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert counts.agg(F.sum("count")).first()[0] == 1000
