"""Each corpus operator against a plain Python version, over made-up rows with nulls, empty and long texts and copies."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cardledger.llm import (chat, decontamination, exchange, language_model, mixing, passages, quality, sharding, simhash,
                            suffixes, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard int, chunk string, label string, held_out boolean"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeñou", k=rng.randint(2, 9))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, copy = text(90), text(150)
    texts = [text(rng.randint(1, 200)) for _ in range(40)]
    texts += [copy, copy, copy + " end", f"{text(30)} {shared} {text(40)}", f"{text(12)}\n{shared}\n\n{text(5)}", "aaaa " * 400, "x" * 900, "x" * 900]
    texts += [None, None, "", " \n\t ", "One", "Two words", "a  b   c", text(6000), f"{copy}\n{copy}", "line of words\n" * 12]
    return [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", None, i % 3, "c", None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return {r[0]: r[1] for r in made_up_rows()}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).persist()


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    monkeypatch.setattr(exchange, "CHUNK_BYTES", 20_000)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repetition_measures(docs, rows):
    found = by_id(quality.repetition_coverage(docs))
    assert found.keys() == rows.keys()
    for k, text in rows.items():
        words, places = WORD.findall(text or ""), collections.defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        inside = {i + d for at in places.values() if len(at) > 1 for i in at for d in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    kept = quality.keep_clean(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if r.kept}


def test_near_duplicates(docs, rows):
    found = by_id(simhash.near_duplicates(docs))
    prints = {}
    for k, text in rows.items():
        words, counts = WORD.findall(lower(text)), [0] * 64
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        for s in shingles:
            h = xxhash.xxh64_intdigest(s.encode(), 42)
            counts = [c + (h >> b & 1) for b, c in enumerate(counts)]
        prints[k] = sum(1 << b for b, c in enumerate(counts) if 2 * c > len(shingles))
        assert found[k].fingerprint == f"{prints[k]:016x}"
    for k in rows:
        reached, new = set(), {k}
        while new:
            reached |= new
            new = {j for i in new for j in rows if (prints[i] ^ prints[j]).bit_count() <= 2} - reached
        assert found[k].component_id == min(reached)


def test_one_row_stays_of_each_group(spark):
    a, b, c, d = ("one two three four five", "six seven eight nine ten", "red green blue black white", "north east south west up")
    rows = [(None, a), (None, a), (3, b), (3, b), (3, c), (2, c), (None, c), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (3, b), (2, c), (3, d)} and kept.count() == 4


def test_links_find_every_close_pair(spark):
    rng = random.Random(1)
    values = {0, *(rng.getrandbits(64) for _ in range(40))}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in list(values) for _ in range(6)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = {(r.a, r.b) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_links_are_found_without_sending_copies_to_every_task(spark):
    found = simhash.links(spark.range(50).select(F.xxhash64("id").alias("fingerprint")).distinct())
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_are_dropped_without_sending_tables_to_every_task(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "something else altogether here")], "doc_id long, text string")
    kept = simhash.one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("size", [7, 35])
def test_repeated_passages(docs, rows, size):
    found = by_id(passages.without_repeats(docs, size))
    words = {k: WORD.findall(t or "") for k, t in rows.items()}
    counts = collections.Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    for k, w in words.items():
        gone = {i + d for i in range(len(w) - size + 1) if counts[tuple(w[i:i + size])] > 1 for d in range(size)}
        assert (found[k].n_words, found[k].n_removed, found[k].text) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))


def test_repeated_strings(docs, rows):
    found, size = by_id(suffixes.without_repeats(docs, 400)), 400
    data = {k: (t or "").encode() for k, t in rows.items()}
    counts = collections.Counter(x[i:i + size] for x in data.values() for i in range(len(x) - size + 1))
    for k, x in data.items():
        gone = bytearray(len(x))
        for i in range(len(x) - size + 1):
            if counts[x[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans, bytes(found[k].kept)) == (len(x), sum(gone), runs, bytes(b for b, g in zip(x, gone) if not g))


def test_benchmark_matches(spark, docs, rows):
    items = [(1, " ".join(rows[3].split()[:14])), (2, "TWO, words!"), (3, None), (None, "..."), (4, " ".join(rows[55].split()[500:530]))]
    found = by_id(decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")))
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for k, text in rows.items():
        words, hit, ids = terms(text), set(), set()
        for i, item in items:
            own = terms(item)
            for window in {tuple(own[a:a + 10]) for a in range(max(1, len(own) - 9))} if own else ():
                for a in range(len(words) - len(window) + 1):
                    if tuple(words[a:a + len(window)]) == window:
                        ids.add(str(i))
                        hit.update(range(a, a + len(window)))
        assert (found[k].n_words, found[k].n_hit, found[k].items) == (len(words), len(hit), sorted(ids))
        assert set(found[k].items) <= set(found[k].near_items)
    assert sum(r.n_hit > 0 for r in found.values()) >= 3


def test_leaks_are_dropped_by_row(spark):
    rows = [(None, "one two three"), (None, "four"), (7, "x one two three"), (7, "five six"), (7, "five six")]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, "One, two three")], "item_id long, text string")
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["five six", "five six", "four"]


def test_text_scores(docs, rows):
    found = by_id(language_model.score_texts(docs, F.col("doc_id") % 5 == 2))
    words = {k: [*WORD.findall(lower(t)), "\n"] for k, t in rows.items()}
    counts = collections.Counter(w for k, own in words.items() if k % 5 != 2 for w in own)
    total = sum(counts.values())
    for k, own in words.items():
        assert (found[k].held_out, found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (k % 5 == 2, len(own), sum(counts[w] > 0 for w in own), total)
        assert found[k].score < 0
    long = [r for r in found.values() if r.held_out and r.n_tokens > 50]
    assert long and all(r.bits_per_byte < 3.2 for r in long)  # eight letters and a blank, evenly drawn, would take 3.17


@pytest.mark.parametrize("bits", [5, 16, 18])
def test_scores_do_not_depend_on_the_number_of_buckets(docs, monkeypatch, bits):
    scores = lambda: {r.doc_id: (round(r.score, 6), r.base_score, r.n_known) for r in language_model.score_texts(docs.where("doc_id < 12"), F.col("doc_id") % 5 == 2).collect()}
    chunked, want = exchange.chunked, scores()
    monkeypatch.setattr(exchange, "chunked", lambda *args: (chunked(*args)[0], bits))
    assert scores() == want


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    # Made up for the test: texts that hold the mark of an added token.
    marked = {-2: "a <|endoftext|> b", -1: "<|endoftext|><|endoftext|>\n  end", 1000: f"{rows[0]}<|endoftext|>"}
    rows = rows | marked
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(marked.items()), "doc_id long, text string"))
    tokens.write_tokens(docs, f"{tmp_path}/tokens", file)
    found = by_id(tokens.read_tokens(spark, f"{tmp_path}/tokens"))
    for k in sorted(rows):
        ids = [*tokenizer.encode(rows[k] or "", add_special_tokens=False).ids, tokens.END_ID]
        assert (found[k].start, found[k].n_tokens, bytes(found[k].ids)) == (start, len(ids), b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert [bytes(r.ids) for r in tokens.read_document(spark, f"{tmp_path}/tokens", 3).collect()] == [bytes(found[3].ids)]
    tokens.write_tokens(docs.where("doc_id = 3").unionByName(docs.limit(1).withColumn("doc_id", F.lit(None))), f"{tmp_path}/unnamed", file)
    assert [bytes(r.ids) for r in tokens.read_document(spark, f"{tmp_path}/unnamed", 3).collect()] == [bytes(found[3].ids)]


def test_source_mix(docs, rows):
    taken = mixing.copies_taken(docs).collect()
    assert sorted(r.doc_id for r in taken) == sorted(rows) and all(0 <= r.copies <= 2 for r in taken)
    by_source = collections.defaultdict(list)
    for r in taken:
        assert r["size"] == len(WORD.findall(rows[r.doc_id] or ""))
        by_source[r.source].append(r)
    targets = {s: own[0].target for s, own in by_source.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in taken))
    for s, own in by_source.items():
        assert targets[s] <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r["size"] for r in own) - targets[s]) <= 0.1 * targets[s] + 20
    assert {(r.doc_id, r.copies) for r in mixing.copies_taken(docs).collect()} == {(r.doc_id, r.copies) for r in taken}
    assert mixing.mixed(docs).count() == sum(r.copies for r in taken)


def test_rates_are_tilted_by_size_and_meet_the_targets(spark):
    rng = random.Random(4)
    docs = [(i, " ".join("w" * rng.choice([1, 5, 30, 200])), s) for i, s in enumerate(["a"] * 80 + ["b"] * 200 + [None] * 90)]
    classes = spark.createDataFrame(docs, "doc_id long, text string, source string").groupBy("source", mixing.word_count().alias("size")).agg(F.count("*").alias("n"))
    targets = mixing.source_targets(classes, mixing.WEIGHTS, mixing.SHARE).withColumnRenamed("source", "_s")
    solved = mixing.solve(classes.join(targets, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")).collect()
    for source in ("a", "b", None):
        own = sorted((r["size"], r.rate, r.n, r.target, r.source_size) for r in solved if r.source == source)
        assert sum(size * rate * n for size, rate, n, *_ in own) == pytest.approx(own[0][3], rel=1e-4)
        # log(rate / (2 - rate)) is the tilt times the size.
        tilts = [math.log(rate / (2 - rate)) / size for size, rate, *_ in own if rate < 2]
        assert tilts == pytest.approx([tilts[0]] * len(tilts), abs=1e-9) if tilts else own[0][3] == 2 * own[0][4]
    assert len({round(r.rate, 6) for r in solved}) > 4


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mix_takes_rows_that_share_a_doc_id(spark, doc_id):
    rows = [(doc_id, " ".join([f"w{i}"] * (i % 5 + 1)), f"s{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = lambda found: sum(len(r.text.split()) for r in found)
    mix = mixing.mixed(docs).collect()
    assert abs(words(mix) - 1.5 * sum(len(t.split()) for _, t, _ in rows)) <= 3
    assert max(collections.Counter(r.text for r in mix).values()) <= 2


def test_balanced_shards(docs, rows):
    found = sharding.shards_by_bytes(docs.where("doc_id <> 55"), 4).collect()  # 55 alone outweighs a fair shard
    slots, homes, sizes = collections.defaultdict(set), collections.defaultdict(set), collections.Counter()
    for r in found:
        text = (rows[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[r.shard].add(r.slot)
        homes[text].add(r.shard)
        sizes[r.shard] += r["size"]
    assert all(own == set(range(len(own))) for own in slots.values()) and sum(map(len, slots.values())) == len(found)
    assert all(len(h) == 1 for h in homes.values())
    assert len(sizes) == 4 and max(sizes.values()) < 1.15 * min(sizes.values())


@pytest.mark.parametrize("kind", ["long", "string"])
def test_pipeline_keeps_whole_rows(spark, tmp_path, kind):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(30)]
    texts += [texts[0], texts[1], "short", None, texts[2] + " " + "leaked words of one benchmark item that nobody should ever train on"]
    rows = [(None if i % 7 == 0 else str(i // 2), t, f"s{i % 2}", i, f"r{i}", -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string, _row int, row string, shard int").withColumn("doc_id", F.col("doc_id").cast(kind))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "leaked words of one benchmark item that nobody should ever train on")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = {r.row: r for r in docs.collect()}
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "source", "_row", "row", "shard", "slot"]
    found = found.collect()
    assert all(tuple(r)[:5] == tuple(given[r.row])[:5] for r in found) and {r.shard for r in found} <= set(range(8))
    kept = {r.row for r in found}
    assert not kept & {"r32", "r33", "r34"} and len(kept & {"r0", "r30"}) <= 1 and len(kept & {"r1", "r31"}) <= 1 and len(kept) > 20


def test_sharded_rows_are_the_same_from_files_and_from_memory(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    stored, given = spark.read.parquet(f"{tmp_path}/docs"), collections.Counter(docs.select("doc_id", "text", "source", "chunk").collect())
    for table in (docs, stored, stored.unionByName(stored), stored.groupBy(*docs.columns).agg(F.count("*").alias("n"))):
        found = sharding.sharded(table, 4)
        rows = found.collect()
        times = 2 if len(rows) > len(given) else 1
        assert collections.Counter(tuple(r[c] for c in ("doc_id", "text", "source", "chunk")) for r in rows) == {tuple(k): times for k in given}
        slots = collections.defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_chat_windows_read_back(spark):
    # Made-up turns; some imitate the marks of the template.
    turns = [(1, 0, "system", "Be brief & kind."), *((1, i, ("assistant", "user")[i % 2], f"<turn user>{i}</turn>\n" * i) for i in range(1, 30)),
             (2, None, None, None), (2, 3, "assistant", "&lt; \\ </turn>"), (2, 3, "assistant", "&lt; \\ </turn>")]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget=200, history=2)
    assert windows.where("conv_id = 1").count() > 5
    assert all(r.text.startswith("<turn system>") for r in windows.where("conv_id = 1").collect())
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for k in (1, 2):
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in turns if c == k)
        loss = "".join(text for _, role, text in own if role == "assistant")
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (found[k].n_turns, found[k].turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for _, r, t in own)))
        assert (found[k].loss_chars, found[k].loss_sha256) == (len(loss), digest(loss))


@pytest.mark.parametrize("history", [0, 3])
def test_chat_windows_keep_to_the_budget(spark, history):
    rng, budget = random.Random(6), 100
    # Made-up turns of very different length; conversation 2 opens with a system turn, and one turn of each is too long for any window.
    turns = [(c, i, "system" if c == 2 and i == 0 else rng.choice(["user", "assistant"]), "x" * (500 if i == 30 else rng.choice([0, 8, 60, 150, 340])))
             for c in (1, 2) for i in range(60)]
    turns = [(c, i, role, text[:40] if i == 0 else text) for c, i, role, text in turns]
    size = lambda text: -(-len(text) // 4) + 1
    seen = {1: 0, 2: 0}
    for w in chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget, history).orderBy("conv_id", "window").collect():
        own, shown = [t for t in turns if t[0] == w.conv_id], re.findall("<turn ([a-z]*)>(x*)</turn>\n", w.text)
        new, start = shown[w.repeated:], seen[w.conv_id]
        system = [own[0][2:]] if w.conv_id == 2 and start else []
        kept = w.repeated - len(system)
        assert shown == [*system, *(t[2:] for t in own[start - kept:start + len(new)])] and kept <= history
        assert sum(size(text) for _, text in shown) <= budget or len(new) == 1 and kept == 0
        seen[w.conv_id] += len(new)
        if start + len(new) < 60:  # the next turn did not fit
            assert sum(size(text) for _, text in shown) + size(own[start + len(new)][3]) > budget
    assert seen == {1: 60, 2: 60}


@pytest.mark.parametrize("job", [quality.repetition_coverage, quality.keep_clean, simhash.near_duplicates, simhash.one_of_each, passages.without_repeats,
                                 suffixes.without_repeats, mixing.copies_taken, mixing.mixed, sharding.shards_by_bytes,
                                 lambda d: language_model.score_texts(d, F.lit(False))])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_empty_documents_quote_and_say_nothing(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "One item")], "item_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert decontamination.benchmark_matches(docs, items).collect() == decontamination.without_leaks(docs, items).collect() == []
    assert chat.conversation_digests(chat.chat_windows(turns)).collect() == []


def test_empty_table_has_no_tokens(spark, tmp_path):
    tokens.write_tokens(spark.createDataFrame([], SCHEMA), f"{tmp_path}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert tokens.read_tokens(spark, f"{tmp_path}/tokens").collect() == []
