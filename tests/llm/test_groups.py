"""Operators that relate rows to each other: near-duplicates, benchmark leaks, quotations, archive replicas.

All texts below are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import components, decontamination, fixity, near_duplicates, quotations


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def changed(rng, base, share):
    return [rng.choice(words(rng, 1)) if rng.random() < share else w for w in base]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # small blocks make every bucket one that is shared out
    monkeypatch.setattr(near_duplicates, "SHARE", 2)
    rng, texts = random.Random(5), [None, "", "one two", "One  two", "solo"]
    for _ in range(6):
        base = words(rng, 120)
        texts += [" ".join(changed(rng, base, rng.choice([0, 0.01, 0.03, 0.08]))) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[7]), (7, texts[7])]
    found = near_duplicates.with_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), words=4).collect()
    sets = []
    for t in texts:
        w = re.findall(r"\S+", (t or "").lower())
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for _ in group:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_fine_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for size in (1, 40, 900, 30_000):
        for share in (0.0, 0.1, 0.5):
            base = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2)
            moved = int(size * share)
            one, two = np.unique(base[:size]), np.unique(base[moved:size + moved])
            a, b = (np.frombuffer(near_duplicates.fine_signature(x), np.uint64).reshape(1, 2, -1) for x in (one, two))
            real = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
            assert abs(near_duplicates.fine_estimate(a, b)[0] - real) < 0.1


def test_components_of_a_chain_a_star_and_nothing(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 140)}}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_edited_benchmark_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(6)
    items = [(k, " ".join(words(rng, rng.randint(12, 60)))) for k in range(60)] + [(60, None), (61, "too short")]
    docs = [(k, " ".join(words(rng, 50) + changed(rng, t.split(), 0.06) + words(rng, 50))) for k, t in items[:60]]
    docs += [(1000 + k, " ".join(words(rng, 200))) for k in range(20)]
    docs += [(2000, " ".join(words(rng, 60) + items[0][1].split()[:4] + words(rng, 60))), (2001, None), (2002, ""), docs[0]]
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 58


def test_items_with_as_many_edits_as_allowed_are_all_found(spark):
    rng = random.Random(8)
    items = [(k, " ".join(words(rng, rng.randint(12, 60)))) for k in range(200)]
    docs = []
    for k, text in items:
        item = text.split()
        for at in rng.sample(range(len(item)), len(item) // 4):
            item[at] = rng.choice(["", "other", f"{item[at]} more"])
        docs.append((k, " ".join(words(rng, 50) + item + words(rng, 50))))
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r.doc_id for r in found if r.doc_id == r.item_id} == set(range(200))


def test_walk_samples_alone_find_nine_of_ten_items_at_the_allowed_edits(monkeypatch):
    monkeypatch.setattr(decontamination.Index, "_pieces", lambda self: ())
    rng = random.Random(10)
    items = [(k, " ".join(words(rng, rng.randint(12, 60)))) for k in range(300)]
    index, found = decontamination.Index(items), 0
    for k, text in items:
        item = text.split()
        for at in rng.sample(range(len(item)), len(item) // 4):
            item[at] = rng.choice(["", "other", f"{item[at]} more"])
        doc = decontamination.words_of(" ".join(words(rng, 50) + item + words(rng, 50)))
        found += any((part[:, 0] == k).any() for part in index.candidates(doc))
    assert found >= 270


def test_found_items_equal_brute_force(spark):
    rng = random.Random(11)
    items = [(k, " ".join(words(rng, rng.randint(6, 40)))) for k in range(25)]
    docs = [(k, " ".join(words(rng, 20) + changed(rng, rng.choice(items)[1].split(), rng.choice([0, 0.1, 0.3]))
                         + words(rng, 20))) for k in range(80)]

    def least_edits(item, doc):
        row = [0] * (len(doc) + 1)
        for i, word in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(doc, 1):
                new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    expected = {(d, i, e) for d, doc in docs for i, item in items
                if (e := least_edits(item.split(), doc.split())) <= len(item.split()) // 4}
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_edits) for r in found} == expected


def test_thousands_of_questions_that_open_alike_come_in_bounded_portions(monkeypatch):
    monkeypatch.setattr(decontamination, "PORTION", 10_000)
    questions = [(k, f"what is the name of the capital of land{k} in year{k} by law{k}") for k in range(20_000)]
    index = decontamination.Index(questions)
    doc = decontamination.words_of(" ".join(f"what is the name of the capital of place{k} near a river{k} today"
                                            for k in range(20)) + f" {questions[77][1]}")
    parts = list(index.candidates(doc))
    assert all(len(part) < 60_000 for part in parts) and any((part[:, 0] == 77).any() for part in parts)


def test_short_and_repetitive_items_are_found(spark):
    rng = random.Random(9)
    items = ["Paris", "two words", "one two three four five six", "no no no yes no no no no", "a b " * 20,
             "\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3044\u3044\u3067\u3059"]
    docs = [" ".join(words(rng, 30)) + f" {t} " + " ".join(words(rng, 30)) for t in items]
    docs[-1] = "\u3042\u3042" + items[-1] + "\u306d\u3048"
    docs += ["one two three 4 five six", "two of the words"]
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_edits) for r in found} == {(k, k, 0) for k in range(6)} | {(6, 2, 1)}


def test_quotes_lead_to_the_messages_they_come_from(spark):
    mail = [(1, 0, "Shall we meet?\nAt noon."), (1, 1, "Yes.\n> Shall we meet?\n> At noon."),
            (1, 2, "On Monday Ann wrote:\n> Yes.\n> > Shall we  MEET?\n> > At noon.\nFine, see you."),
            (1, 3, "Also this.\n> never written"), (2, 0, None), (2, 0, None), (None, 1, "> x\nlost")]
    rows = quotations.reply_ordered(spark.createDataFrame(mail, "conv_id bigint, turn bigint, text string")).collect()
    got = {(r.conv_id, r.turn): (r.reply_to, r.root, r.depth, r.n_quotes, r.n_linked, r.body) for r in rows}
    assert got == {(1, 0): (None, 0, 0, 0, 0, "Shall we meet?\nAt noon."), (1, 1): (0, 0, 1, 1, 1, "Yes."),
                   (1, 2): (1, 0, 2, 2, 2, "Fine, see you."), (1, 3): (None, 3, 0, 1, 0, "Also this."),
                   (2, 0): (None, 0, 0, 0, 0, ""), (None, 1): (None, 1, 0, 1, 0, "lost")}
    order = [(r.conv_id or 0, r.root, r.depth, r.turn) for r in rows]
    assert order == sorted(order)


def test_quotes_of_parts_lead_to_their_messages(spark):
    # Made-up mail: a quoted line, a reply between quoted paragraphs, new line breaks, and a quote that shares only a greeting.
    mail = [(0, "Hello Bob,\nthe first draft is ready.\nPlease read it.\n\nShall we meet\non Monday?"),
            (1, "Hello Bob,\nI was away last week."), (2, "> the first draft is ready.\nGood."),
            (3, "> Please read it.\nDone.\n> Shall we meet on\n> Monday?\nYes."), (4, "> Hello Bob,\n> I was away last week.\nOh."),
            (5, "> Hello Bob,\n> this was written somewhere else entirely.\nWhat?")]
    rows = quotations.reply_ordered(spark.createDataFrame([(1, *m) for m in mail], "conv_id bigint, turn bigint, text string"))
    assert {r.turn: (r.reply_to, r.n_quotes, r.n_linked) for r in rows.collect()} == {
        0: (None, 0, 0), 1: (None, 0, 0), 2: (0, 1, 1), 3: (0, 2, 2), 4: (1, 1, 1), 5: (None, 1, 0)}


def test_replica_audit_names_exactly_the_damaged_records(spark):
    rows = [(f"a{k % 3}", 40_000 * (k // 3), f"record {k}" if k % 7 else None) for k in range(600)]
    master = spark.createDataFrame(rows, "archive string, offset bigint, record string")
    bad = [r if k != 77 else (r[0], r[1], "damaged") for k, r in enumerate(rows) if k != 300] + [("a9", 5, "new")]
    replica = spark.createDataFrame(bad, master.schema)
    found = {(r.archive, r.offset): r.problem for r in fixity.audit(master, replica).collect()}
    assert found == {rows[77][:2]: "changed", rows[300][:2]: "missing", ("a9", 5): "extra"}
    assert fixity.audit(master, master).count() == 0
    assert fixity.audit(master.where(F.lit(False)), master.where(F.lit(False))).count() == 0


def test_replica_audit_compares_all_records_of_an_offset(spark):
    # Made-up archives: two records share offset 0; damage elsewhere in the same range must not touch them.
    rows = [("a", 0, "one"), ("a", 0, "two"), ("a", 50, "three"), ("a", 60, "x"), ("a", 60, "y")]
    master = spark.createDataFrame(rows, "archive string, offset bigint, record string")
    replica = spark.createDataFrame(rows[:2] + [("a", 50, "damaged"), ("a", 60, "x")], master.schema)
    assert {(r.offset, r.problem) for r in fixity.audit(master, replica).collect()} == {(50, "changed"), (60, "missing")}


def test_thousands_of_quote_marks_in_a_line(spark):
    mail = spark.createDataFrame([(1, 0, "hello there"), (1, 1, ">" * 20_000 + " hello there\nyes")], "conv_id bigint, turn bigint, text string")
    assert [(r.turn, r.reply_to, r.body) for r in quotations.reply_ordered(mail).collect()] == [(0, None, "hello there"), (1, None, "yes")]
