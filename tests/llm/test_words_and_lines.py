"""Spelling variants, fill-in-the-middle examples and passage scores, over made-up rows with nulls, odd texts and copies."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardledger.llm import infilling, passage_quality, spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LINE = re.compile(r"[^\n]*\n|[^\n]+")
SCHEMA = "doc_id long, text string, n long, prefix string, word string, id long, score double"


def table(spark, texts):
    """The texts with ids from 0, one row with a null id, and columns named like those that the operators add."""
    rows = [(None if i == 3 else i, t, -1, "p", "w", 5, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spelled(words):
    """What the operator should return for a count of words."""
    out, forms = {}, {}
    for w, n in words.items():
        around = sorted((x for x in words if near(w, x)), key=lambda x: (-words[x], x))
        forms[w] = around[0] if around and words[around[0]] >= 10 * n else None
        out[w] = (forms[w], n, len(around), words.get(forms[w]))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


def test_spelling_variants(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choices("abcdéÿ×", k=rng.randint(7, 11))) for _ in range(12)] + ["aaaaaaaa", "aaaaaaa", "q" * 70, "x" * 47, "x" * 48, "x" * 49]
    changed = lambda w, i: rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abc") + w[i:], w[:i] + rng.choice("abc") + w[i + 1:]])
    pool = [x for b in bases for x in (b, changed(b, rng.randrange(len(b))), changed(b, rng.randrange(len(b))))]
    texts = [" ".join(rng.choices(pool, weights=[60, 3, 1] * len(bases), k=150)) for _ in range(60)]
    texts += [None, "", "ÀÉ short", "ABCDEFGH’abcdefgh-ABCDEFGÉ abcdefgé", "ab1cdefghijĀklmnopq klmnopq", texts[0], texts[0]]
    words = collections.Counter()
    for r in table(spark, texts).collect():
        for run in RUN.findall(r.text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            if len(run) >= 7:
                words[run] += 1
    want = spelled({w: n for w, n in words.items() if n >= 2})
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table(spark, texts)).collect()}
    assert found == want
    assert sum(x[0] is not None for x in want.values()) > 10 and max(x[2] for x in want.values()) > 3


def test_forms_lead_to_one_root(spark):
    counts = {"bbbbbbbb": 5000, "bbbbbbbc": 300, "bbbbbbcc": 20, "bbbbbccc": 2, "bbbbcccc": 2, "ccccbbbb": 2}
    texts = [" ".join([w] * n) for w, n in counts.items()]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")).collect()}
    assert {w: found[w].root for w in counts} == dict.fromkeys(list(counts)[:4], "bbbbbbbb") | {"bbbbcccc": "bbbbcccc", "ccccbbbb": "ccccbbbb"}


def examples():
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "é", "文", "😀", "\n", "\n\n", " word ", "\r", "\x0b", "\x00", "\x8a"], k=rng.randint(0, 60))) for _ in range(150)]
    # Made up for the test: texts that hold control marks, whole or in part.
    return texts + [None, "", "\n", "a", "no end", "end\n", "has <P> inside\n\n", "<S", "<\n<S\n>\nP>\n<", "line\n" * 30_000 + "last", "same\ntext", "same\ntext"]


@pytest.mark.parametrize("cut, first", [(100, 50), (60, 10)])
def test_infilling_examples(spark, cut, first):
    docs = table(spark, examples())
    made = infilling.fill_in_middle(docs, cut_percent=cut, suffix_first_percent=first)
    found = sorted(made.withColumn("back", infilling.restored(made.text, made.form)).collect(), key=repr)
    want = []
    for r in docs.collect():
        text, key = r.text or "", "" if r.doc_id is None else r.doc_id
        digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        lines = LINE.findall(text)
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= cut:
            want.append((r.doc_id, len(lines), "plain", None, None, text, text))
        elif h[3] % 100 < first:
            want.append((r.doc_id, len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text))
        else:
            want.append((r.doc_id, len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert {x[2] for x in want} == {"plain", "spm", "psm"}


def labelled(n, seed):
    """Made-up texts of one to six passages; those labelled 0 hold one passage of junk somewhere."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(200)]
    rows = []
    for _ in range(n):
        parts = [" ".join(rng.choices(words, k=64)) for _ in range(rng.randint(1, 6))]
        good = rng.random() < 0.7
        if not good:
            parts[rng.randrange(len(parts))] = rng.choice([" ".join(x + "$$" for x in rng.choices(words, k=64)), " ".join([rng.choice(words)] * 64)])
        rows.append((" ".join(parts), int(good)))
    return rows


def test_passage_scores_find_junk_in_unseen_texts(spark):
    rows = [(i, t, q) for i, (t, q) in enumerate(labelled(700, 1))]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (None, ""), (900, " \n"), (1, "again")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(None, 1), (900, None)], "doc_id long, quality int")
    scores = passage_quality.quality_scores(docs, passage_quality.fitted(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    by_id = {r.doc_id: r.score for r in scores if r.doc_id != 1}
    right = [(by_id[i] >= passage_quality.ACCEPTED) == bool(q) for i, _, q in rows if i % 3 == 0]
    assert sum(right) / len(right) > 0.93


def test_gradient_follows_the_loss():
    model, rng = passage_quality.Model(), np.random.default_rng(3)
    model.weights = {k: rng.normal(0, 0.5, v.shape) for k, v in model.weights.items()}
    measures, bounds, labels = rng.normal(0, 0.3, (9, passage_quality.PAIRS + 1)), np.array([0, 1, 5, 9]), np.array([1.0, 0.0, 1.0])

    def loss():
        encoded = model.encoded(measures)
        share = model.attention(encoded, bounds)[0]
        p = passage_quality.sigmoid(np.add.reduceat(encoded * share[:, None], bounds[:-1]) @ model.weights["judge"] + model.weights["bias"])
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in model.gradient(measures, bounds, labels).items():
        flat = model.weights[name].reshape(-1)
        for i in rng.integers(0, len(flat), 3):
            kept = flat[i]
            flat[i] = kept + 1e-5
            above = loss()
            flat[i] = kept - 1e-5
            below = loss()
            flat[i] = kept
            assert slope.reshape(-1)[i] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_score_does_not_depend_on_neighbouring_texts():
    texts = [t for t, _ in labelled(20, 5)] + ["", None, "One"]
    model = passage_quality.Model()
    model.weights["judge"][:] = 1
    alone = [model.scores(passage_quality.Passages(pa.array([t], pa.string())))[0] for t in texts]
    assert model.scores(passage_quality.Passages(pa.array(texts))) == pytest.approx(alone, abs=1e-5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert spelling.spelling_variants(docs).collect() == [] and infilling.fill_in_middle(docs).collect() == []
    assert passage_quality.quality_scores(docs, passage_quality.fitted(docs, labels)).collect() == []
