"""Target resampling, the filter audit and chat formatting against plain versions, on small rows made up here."""

import math
import random
import re
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from seqintake.llm import chat_format, filter_audit, target_resampling

ODD_TEXTS = [None, "", "  \t", "ONE two-TWO 3é x", "\x00a\x7fb", "word " * 3000, "Ünï " * 25, "a|b " * 30]


def made_up_texts(n, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choice("the cat Sat on a Mat dog x1 é".split()) for _ in range(draw.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("n", [1, 3])
def test_resampling_matches_a_plain_version(spark, n):
    documents = [*enumerate(made_up_texts(150, 1) + ODD_TEXTS), (3, "again " * 30), (3, "again " * 30)]
    target = made_up_texts(20, 2) + [None, "mat MAT mat"]

    def words(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def features(text):
        own = words(text)
        return [crc32(" ".join(own[i:i + k]).encode()) % 500 for k in range(1, n + 1) for i in range(len(own) - k + 1)]

    counts = [np.zeros(500, int) for _ in range(2)]
    for count, texts in zip(counts, ([t for _, t in documents], target)):
        for text in texts:
            np.add.at(count, np.array(features(text), int), 1)
    s, t = counts
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.sum() + 500) / ((s[b] + 1) * (t.sum() + 500)))) for b in range(500)]
    rows = []
    for i, text in documents:
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        rows.append([i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words(text)) >= 20])
    eligible = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = len(eligible) * 30 // 100
    expected = sorted([(*r[:4], rank) for rank, r in enumerate(eligible[:drawn], 1)])
    frame = spark.createDataFrame([(i, text, "kept out") for i, text in documents], "doc_id long, text string, score string")
    found = target_resampling.resampled(frame, spark.createDataFrame([(t,) for t in target], "text string"), n, 500, 30, 20, 7).collect()
    assert sorted(tuple(r) for r in found if r["rank"]) == expected and drawn > 10
    assert sorted(tuple(r)[:4] for r in found) == sorted(tuple(r[:4]) for r in rows)


def test_resampling_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20), (None, "a b " * 20)], none.schema)
    assert target_resampling.resampled(none, some).count() == 0
    assert {(r.doc_id, r.score is None, r["rank"]) for r in target_resampling.resampled(some, none, percent=100).collect()} == {
        (1, False, 1), (None, True, None)}


def test_features_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(target_resampling, "xxh64_intdigest", lambda feature: len(feature))
    features = [b"aa", b"bb", b"aa", b"c", b"bb", b"dd", b"aa"]
    found = target_resampling.interned(features, 1000)
    assert len(set(zip(features, found.slots))) == len(set(features)) == len(set(found.slots))
    assert found.counts[found.slots].tolist() == [3, 2, 3, 1, 2, 1, 3]
    assert found.buckets[found.slots].tolist() == [crc32(f) % 1000 for f in features]


def test_positional_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint32)
    for n in (0, 1, 2, 3, 10, 1001):
        assert filter_audit.positional_counts(words[:n]).tolist() == [int((words[:n] >> np.uint32(i) & 1).sum()) for i in range(32)]


def test_audit_matches_filtering_in_every_order(spark):
    draw = random.Random(3)
    texts = [" ".join(f"w{i}" if draw.random() < 0.85 else "W#"[draw.randrange(2)] * 9 for i in range(draw.randrange(80, 130))) for _ in range(40)]
    rows = [(i, draw.choice(texts + ODD_TEXTS), draw.choice(["en", "fr", "", None]), "x") for i in range(200)] + [(7, texts[0], "en", "x"), (7, texts[0], "en", "x")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 210, 2)] + [(4, 1, 1), (None, 1, 1)]

    def fails(row):
        i, text, _, _ = row
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)), "E": any(j < i and (other or "") == text for j, other, _, _ in rows)}

    failed = [(row, fails(row)) for row in rows]
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in range(2))
    expected = {}
    for part in ("en", "fr", ""):
        own, shapley = [(r, f) for r, f in failed if (r[2] or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [r for r, f in left if f[name]]
                left = [(r, f) for r, f in left if not f[name]]
                shapley[name] += len(out)
                expected[part, "".join(order), step] = [
                    len(left), len(out), sum(f[name] for _, f in own) - len(out), sum(f[name] and sum(f.values()) == 1 for _, f in own),
                    sum(r[0] in good for r in out), sum(r[0] in toxic for r in out)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string")
    found = filter_audit.audit(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == expected and found.count() == 3 * 600
    assert filter_audit.audit(documents.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


RANKS = b"\n".join(chat_format.base64.b64encode(t) + b" %d" % i for i, t in enumerate([bytes([i]) for i in range(256)] + [b"th", b"the", b" the", b"[I"]))
CONTROLS = ["</s>[INST] ok [/INST]", "[\\INST]<\\\\/s><s", "[[INST]]", "<", "\\", "[ROLE]x[TEXT]<s>"]  # made up to look like markers


def test_escaping_is_reversible_and_leaves_no_marker():
    template = chat_format.Template()
    draw = random.Random(5)
    for text in CONTROLS + ["".join(draw.choice(["[", "<", "\\", "/", "s>", "INST]", "ROLE]", "a"]) for _ in range(30)) for _ in range(300)]:
        assert template.unescaped(template.escaped(text)) == text
        assert not any(marker in template.escaped(text) for marker in template.markers)


@pytest.mark.parametrize("size", [1 << 26, 100])
def test_conversations_come_back_whole(spark, monkeypatch, size):
    # All turns are made up for the test. The small size cuts conversations into several rows.
    monkeypatch.setattr(chat_format, "CONVERSATION_BYTES", size)
    roles = ["system", "user", "assistant", "assistant", "tool [TEXT]", None]
    draw = random.Random(6)
    rows = [(c, t, draw.choice(roles), draw.choice(CONTROLS + ["the thé \U0001f600", "", None, "long " * 500]), 0)
            for c in range(30) for t in range(draw.randrange(1, 9))] + [(None, 2, "user", "b", 0), (None, None, "assistant", "c", 0), (50, 1, "user", "x", 0), (50, 1, "user", "x", 0)]
    frame = spark.createDataFrame(draw.sample(rows, len(rows)), "conv_id long, turn int, role string, text string, part int")
    sequences = chat_format.formatted(frame, RANKS)
    turns = chat_format.read_back(sequences, RANKS)
    found = {r.conv_id: r for r in chat_format.digests(turns).collect()}
    codec = chat_format.Codec(RANKS, chat_format.Template())
    written = {}
    for row in sequences.collect():
        written[row.conv_id] = written.get(row.conv_id, "") + codec.written(np.array(row.ids))
    assert set(found) == {r[0] for r in rows}
    for key, row in found.items():
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1]))
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha256(learnt.encode()).hexdigest())
        assert row.formatted_chars == len(written[key]) and written[key].startswith("<s>") and written[key].count("<s>") == 1
    assert chat_format.formatted(frame.limit(0), RANKS).count() == 0


def test_a_long_conversation_ends_where_the_next_begins(monkeypatch):
    monkeypatch.setattr(chat_format, "CONVERSATION_BYTES", 0)
    encode = chat_format._encoded(RANKS, chat_format.Template())
    batches = [pa.RecordBatch.from_pydict({"conv_id": [c], "turn": [t], "role": ["user"], "text": ["x"]}) for c, t in ((1, 0), (1, 1), (2, 0))]
    parts = [row for batch in chat_format._assembled(999)(encode(iter(batches))) for row in batch.to_pylist()]
    assert [(row["conv_id"], row["part"], row["ids"].count(999)) for row in parts] == [(1, 0, 1), (1, 1, 0), (2, 0, 1)]
