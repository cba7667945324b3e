"""Operators on fingerprints, target resampling and infilling against plain versions of the same definitions.

All texts below are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from vitrine.llm import infilling, queries, resampling, simhash

ODD = [None, "", " ", "\n\t \n", "word", "Two Words", "a b c " * 40, "é" * 3000, "x<P>y", "ß漢字 😀 かな" * 50, "A-b_c.D\x00e\x7ff"]


def docs_of(spark, rows):
    """Documents with extra columns that clash with names the operators use."""
    return spark.createDataFrame([(k, t, "en", 1.5) for k, t in rows], "doc_id bigint, text string, score string, code double")


def grouped(codes, bits):
    """Smallest position that links lead to, by comparing all pairs."""
    group = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= bits and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def plain_fingerprint(text):
    words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_majority_bits(monkeypatch):
    monkeypatch.setattr(simhash, "_TEXT_AT_ONCE", 50)
    rng = random.Random(1)
    texts = ODD[1:] + [rng.choice([" ", "\n\x0b"]).join(rng.choices(["Ab", "cde", "f", "É", "longer-word"], k=n)) for n in range(2, 90)]
    assert [simhash.fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("bits,pairs_at_once", [(0, 1 << 20), (1, 8), (4, 64), (4, 1 << 20), (9, 1 << 20)])
def test_trie_join_equals_all_pairs(monkeypatch, bits, pairs_at_once):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", pairs_at_once)
    rng = random.Random(bits)
    buckets = []
    for size in (1, 2, 40, 90):
        bases = [rng.getrandbits(64) for _ in range(4)]
        near = {rng.choice(bases) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(size)}
        buckets.append(sorted(near))
    starts = np.cumsum([0] + [len(b) for b in buckets])
    want = np.concatenate([np.array(grouped(b, bits)) + s for b, s in zip(buckets, starts)])
    codes = np.array([c for b in buckets for c in b], dtype=np.uint64)
    assert simhash.trie_groups(codes, starts[:-1], bits).tolist() == want.tolist()


@pytest.mark.parametrize("block", [simhash.BLOCK, 16, 2])
def test_links_connect_what_all_pairs_connect(spark, block):
    rng = random.Random(block)
    bases = [rng.getrandbits(64) for _ in range(12)]
    codes = sorted({rng.choice(bases) ^ sum(1 << b for b in rng.sample(range(12 if k % 2 else 64), rng.randint(0, 6)))
                    for k in range(260)} | {0, 1, (1 << 64) - 1})
    rows = [(k, int(np.uint64(c).astype(np.int64))) for k, c in enumerate(codes)]
    found = simhash.links(spark.createDataFrame(rows, "rep bigint, code bigint"), 4, block).collect()
    group = np.arange(len(codes))
    group = simhash._merged(group, np.array([r.a for r in found]), np.array([r.b for r in found]))
    assert group.tolist() == grouped(codes, 4)


def test_simhash_groups_of_documents(spark):
    rng = random.Random(4)
    base = [rng.choices([f"w{k}" for k in range(500)], k=300) for _ in range(4)]
    texts = ODD + [" ".join(w if rng.random() > 0.01 else "new" for w in rng.choice(base)) for _ in range(60)]
    rows = [(k + 5, t) for k, t in enumerate(texts)] + [(None, texts[-1]), (8, texts[3]), (5, texts[-2])]
    found = simhash.with_groups(docs_of(spark, rows)).collect()
    codes = [plain_fingerprint(t) for _, t in rows]
    known = [k for k, (i, _) in enumerate(rows) if i is not None]
    group = grouped([codes[k] for k in known], 4)
    least = {g: min(rows[known[k]][0] for k in range(len(known)) if group[k] == g) for g in set(group)}
    want = [(rows[k][0], f"{codes[k]:016x}", least[g]) for k, g in zip(known, group)]
    want.append((None, f"{codes[-3]:016x}", None))
    order = lambda r: tuple(str(x) for x in r)
    assert sorted((tuple(r) for r in found), key=order) == sorted(want, key=order)
    assert simhash.with_groups(docs_of(spark, [])).count() == 0


def plain_resampling(docs, target, percent, min_words, longest, buckets):
    def runs(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % buckets for f in found]
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [x for _, x in docs]), (t, target)):
        for text in texts:
            for b in runs(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    out, able = [], []
    for i, text in docs:
        n, found = runs(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, score, None])
        if n >= min_words and i is not None:
            able.append(out[-1])
    for k, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[:percent * len(able) // 100]):
        row[4] = k + 1
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 35), (2, 100)])
def test_resampling_equals_the_plain_version(spark, longest, percent):
    rng = random.Random(longest)
    vocabulary = ["the", "Of", "x1", "naïve", "漢字", "end."]
    texts = ODD + [rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(None, texts[-1]), (20, texts[20])]
    target = ["the of the x1", None, "the end of it"]
    found = resampling.resample(docs_of(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"),
                                percent=percent, words=longest, buckets=500)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_resampling(rows, target, percent, 20, longest, 500)
    empty = docs_of(spark, [])
    assert resampling.resample(empty, empty).count() == 0


def test_positions_convert_both_ways():
    text = "aé漢😀b" * 7 + "plain" + "ß"
    places = infilling.Positions(np.frombuffer(text.encode(), np.uint8))
    at = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert places.bytes(np.arange(len(at))).tolist() == at.tolist()
    assert places.chars(at).tolist() == list(range(len(at)))


def test_infilling_equals_the_plain_version_and_is_undone(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("ab é漢😀<S>PM\n", k=rng.randint(1, 80))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(None, "no id"), (5, texts[5])]
    done = infilling.with_infilling(docs_of(spark, rows))
    found = done.select("doc_id", "text", "score", "infilling.*",
                        infilling.restored(done.infilling.form, done.infilling.output).alias("again")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r.text or ""
        h = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
        one, two = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        p, m, s = text[:one], text[one:two], text[two:]
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            want = ("plain", None, None, text)
        elif h4 % 100 < 20:
            want = ("spm", one, two - one, f"<S>{s}<P>{p}<M>{m}")
        else:
            want = ("psm", one, two - one, f"<P>{p}<S>{s}<M>{m}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.again) == (len(text), *want, text)
    assert infilling.with_infilling(docs_of(spark, [])).count() == 0


def test_queries_return_digests_of_whole_tables(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in queries.read(spark, sf0001, "documents").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    cut = queries.infilling_digests(spark, sf0001)
    assert cut.schema.simpleString() == ("struct<doc_id:bigint,n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,"
                                         "output_sha256:string,restored_sha256:string>")
    assert {r.doc_id: (r.n, r.restored_sha256) for r in cut.collect()} == {k: (len(t), sha(t)) for k, t in docs.items()}
    drawn = queries.benchmark_like_documents(spark, sf0001)
    assert drawn.schema.simpleString() == "struct<doc_id:bigint,n_features:bigint,weight:bigint,score:bigint,rank:bigint>"
    target = [r.text for r in queries.read(spark, sf0001, "benchmark").collect()]
    assert sorted((tuple(r) for r in drawn.collect()), key=str) == plain_resampling(list(docs.items()), target, 10, 20, 1, 10_000)
    near = queries.similar_fingerprints(spark, sf0001)
    assert near.schema.simpleString() == "struct<doc_id:bigint,fingerprint:string,component_id:bigint>"
    ids = sorted(docs)
    codes = [plain_fingerprint(docs[i]) for i in ids]
    want = {i: (f"{c:016x}", ids[g]) for i, c, g in zip(ids, codes, grouped(codes, 4))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near.collect()} == want
