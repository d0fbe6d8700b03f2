"""The corpus operators against brute force, library results and round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import ann, archives, bpe, contamination, katz, language, lines, token_files, toxicity

WORDS = "the of and river stone light quick house under seven glass über año 日本 don't".split()
SCHEMA = "doc_id long, text string, key string, word string, score string"


def tokenizer(name: str):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    """Random texts with odd ones: null, empty, blank, unusual spaces, special tokens, repeats and a very long one."""
    rng = random.Random(3)
    made = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    return [*made, made[0], None, "", " \n ", "a  b   c,d́", "<|endoftext|> x<|startoftext|>", "aaaa" * 50, "Long Text, " * 20_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", None) for i, t in enumerate(texts)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_hold_the_library_ids_in_order(spark, docs, no_docs, texts):
    path, reference = tokenizer("byte_bpe_50k.json")
    found = {r.doc_id: r for r in token_files.read_token_files(spark, token_files.write_token_files(docs, path, 0, length=64)).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_token_files(spark, token_files.write_token_files(no_docs, path, 0)).count() == 0


def test_sequences_are_views_with_masks():
    sink = pa.BufferOutputStream()
    writer = token_files.SequenceWriter(sink, np.uint16, length=4, batch_sequences=2)
    writer.append([7, 8], np.arange(11, dtype=np.uint16), np.array([0, 5, 11]))
    writer.close()
    file = token_files.SequenceFile(sink.getvalue())
    assert len(file) == 3
    assert file.sequence(1).tolist() == [4, 5, 6, 7] and not file.sequence(1).flags.owndata
    assert file.mask(2).tolist() == [True, True, True, False]
    assert [(k, v.tolist()) for k, v in file.documents()] == [(7, [0, 1, 2, 3, 4]), (8, [5, 6, 7, 8, 9, 10])]


def test_bpe_equals_the_library_both_ways(docs, no_docs, texts):
    path, reference = tokenizer("word_bpe_49k.json")
    digest = lambda b: hashlib.sha256(b).hexdigest()
    for r in bpe.round_trip_digests(docs, path).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == digest(np.array(ids, "<u4").tobytes())
        assert r.decoded_sha256 == digest(reference.decode(ids, skip_special_tokens=False).encode())
    encoded = bpe.encode_texts(docs, path)
    assert encoded.columns == [*docs.columns, "token_ids"]
    assert encoded.filter("doc_id = 0").first().token_ids == reference.encode(texts[0], add_special_tokens=False).ids
    assert bpe.round_trip_digests(no_docs, path).count() == 0


def test_language_on_unseen_texts(spark, no_docs):
    rng = random.Random(5)
    parts = {"xx": ["kado", "mire", "tolu", "bena"], "yy": ["schra", "wunft", "gelb", "zorp"]}
    rows = [(i, " ".join(rng.choice(parts[c]) for _ in range(30)), c) for i in range(120) for c in [("xx", "yy")[i % 2]]]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(data.filter("doc_id < 80"), "doc_id", "text", "lang")
    found = language.predict_language(data.filter("doc_id >= 80"), network)
    assert found.filter("lang = lang_pred").count() == 40
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34!")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.predict_language(odd, network).collect()} == {("und", 0.0)}
    assert language.train_network(no_docs.withColumn("lang", F.lit("x")), "doc_id", "text", "lang") is None
    assert language.predict_language(odd, None).count() == 3


def test_toxicity_finds_unseen_misspellings(spark):
    """The insult is a made-up word; the held-out texts hold it in spellings that training has not seen."""
    rng = random.Random(6)
    clean = lambda: [rng.choice(WORDS) for _ in range(rng.randint(20, 60))]
    rows = [(i, " ".join([*clean(), f"grumpfuzz{rng.choice('abcdefg')}", *clean()] if i % 2 else clean()), i % 2) for i in range(300)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), "doc_id", "text", "toxic")
    tests = [(1, " ".join([*clean() * 20, "grumpfuzzo", *clean()])), (2, " ".join(clean() * 20)), (3, None), (4, ""), (5, "?!")]
    found = toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model)
    assert {r.doc_id: r.predicted for r in found.collect()} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}


def brute_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_neighbours_and_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[100:110] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [1.0, None] * 8)]
    found = ann.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[0] == [100, 101, 102, 103, 104]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q, near in got.items():
        cosine = unit @ unit[q]
        cosine[q] = -2
        hits += len(set(near) & set(np.lexsort((np.arange(600), -cosine.round(12)))[:5].tolist()))
    assert set(got) == set(range(0, 600, 50)) and hits >= 0.9 * 5 * len(got)


@pytest.mark.parametrize("count", [1, 2, 3, 5])
def test_few_vectors_are_all_neighbours(spark, count):
    vectors = np.random.default_rng(9).normal(size=(5, 16))
    vectors[1] = -vectors[0]
    unit = vectors[:count] / np.linalg.norm(vectors[:count], axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[:count])], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in ann.nearest(rows, F.lit(True)).collect()}
    expected = {}
    for q in range(count):
        others = sorted((-(unit[i] @ unit[q]), i) for i in range(count) if i != q)
        expected |= {(q, n): (i, pytest.approx(-c)) for n, (c, i) in enumerate(others, 1)}
    assert found == expected


def test_boilerplate_lines_go_and_others_stay(spark, no_docs):
    rows = [(i, "a" if i < 40 else "b", f"own {i}\n\nMenu \nshared by two {i // 2}" if i != 7 else None) for i in range(44)] + [(99, None, "Menu")]
    found = {r.doc_id: r for r in lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert found[3].text == "own 3\n\nshared by two 1" and found[3].lines_removed == 1
    assert found[41].text == "own 41\n\nshared by two 20" and found[7].text is None and found[99].text == "Menu"
    assert lines.remove_boilerplate(no_docs.withColumn("source", F.lit("a"))).count() == 0


def test_notices_on_some_pages_go_and_phrases_of_a_few_stay(spark):
    notices = {"a": 16, "b": 20}  # of 200 pages each
    rows = [(i, site, "\n".join([f"own {i}", *["Notice"] * (i < n), f"phrase {i % 25}"])) for site, n in notices.items() for i in range(200)]
    found = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {(r.source, r.doc_id): r.text for r in found} == {(site, i): f"own {i}\nphrase {i % 25}" for i, site, _ in rows}


def test_small_sites_lose_their_menu(spark):
    sizes = {"two": 2, "three": 3, "six": 6, "nine": 9}
    rows = [(i, site, f"own {i}" + "\nMenu" * (i < 4) + "\nshared" * (i < 2)) for site, n in sizes.items() for i in range(n)]
    found = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    menus = {r.source: r.n for r in found.filter("text like '%Menu%'").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert menus == {"two": 2, "nine": 4}
    assert found.filter("text like '%shared%'").count() == 2 * len(sizes)


def test_contamination_marks_words_of_windows(spark, no_docs):
    item = " ".join(f"q{i}" for i in range(20))
    bench = spark.createDataFrame([(1, item), (12, "short item"), (3, None), (4, "!!"), (12, "short item")], "item_id long, text string")
    rows = [(1, f"x {item.upper()} y"), (2, " ".join(item.split()[:12])), (3, "a short, item! b"), (4, None), (5, "z " * 500 + "short item")]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert found == {1: (22, 20, ["1"], True), 2: (12, 0, [], False), 3: (4, 2, ["12"], True), 4: (0, 0, [], False), 5: (502, 2, ["12"], False)}
    assert contamination.find_contamination(no_docs, bench).count() == 0
    assert contamination.find_contamination(docs=spark.createDataFrame(rows, "doc_id long, text string"), benchmark=bench.limit(0)).filter("n_hit > 0").count() == 0


def katz_by_definition(train, texts):
    """Scores from plain dictionaries; checks that the shares after every word sum to one."""
    split = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + ["</s>"]
    pairs = Counter(p for t in train for p in zip(["<s>", *split(t)], split(t)))
    words = Counter(w for t in train for w in split(t))

    def shares(counts, factors):
        total = sum(counts.values())
        part = {w: n * (factors[n] if n <= katz.DISCOUNTED else 1) for w, n in counts.items()}
        scale = min(1, (total - 0.5) / sum(part.values())) / total
        return {w: p * scale for w, p in part.items()}

    def factors(counts):
        return katz.good_turing(np.bincount([n for n in counts.values() if n < 7], minlength=7))

    single = shares(words, factors(words))
    unknown = 1 - sum(single.values())
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, Counter())[b] = n
    seen = {a: shares(counts, factors(pairs)) for a, counts in after.items()}
    weight = {a: (1 - sum(s.values())) / (1 - sum(single[w] for w in s)) for a, s in seen.items()}
    share = lambda a, w: seen.get(a, {}).get(w) or weight.get(a, 1) * single.get(w, unknown)
    for a in [*after, "never seen"]:
        assert sum(share(a, w) for w in [*words, "another"]) == pytest.approx(1)
    return [sum(math.log10(share(a, w)) for a, w in zip(["<s>", *split(t)], split(t))) for t in texts]


@pytest.mark.parametrize("held", [1 << 19, 6, 0])
def test_katz_scores_follow_the_definition(spark, docs, no_docs, texts, monkeypatch, held):
    monkeypatch.setattr(katz, "FREQUENT", held)
    monkeypatch.setattr(katz, "BUCKET_TOKENS", 10_000)
    train = [t for i, t in enumerate(texts) if i % 3]
    expected = katz_by_definition(train, texts)
    words = Counter(w for t in train for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None])
    total = sum(words.values())
    rows = katz.score_texts(docs, katz.train_katz(docs.filter("doc_id % 3 <> 0"))).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        found = [words[w] for w in [*re.findall(r"[^\x20\x09-\x0D]+", (texts[r.doc_id] or "").lower()), None]]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(c > 0 for c in found), total)
        assert r.base_score == pytest.approx(sum(math.log10((c + 0.1) / (total + 0.1 * (len(words) + 1))) for c in found))
        assert r.score == pytest.approx(expected[r.doc_id])


def test_katz_pairs_are_counted_and_dealt_out_in_order():
    column = pa.array(["b a b a", None, "a b", "zz b a"])
    numbers = katz.Numbers(np.concatenate([[katz.START], np.unique(katz.named_words(pa.array(["a b"]))[0])]))
    words, pairs, bounds = numbers.pairs(column)
    context, word = katz._split(pairs, words)
    assert bounds.tolist() == [0, 5, 6, 9, 13] and context[bounds[:-1]].tolist() == [0] * 4 and (context[1:5] == word[:4]).all()
    assert sorted(zip(context.tolist(), word.tolist())) == list(zip(*[x.tolist() for x in katz._split(np.sort(pairs), words)]))
    buckets, sizes, *columns = katz._bucket_rows(300, *katz._split(np.sort(pairs), words), np.arange(len(pairs)))
    assert buckets == sorted(set(buckets)) and sum(sizes) == len(pairs)
    dealt = [list(zip(*[katz._unpack(c[i], size).tolist() for c in columns[:2]])) for i, size in enumerate(sizes)]
    assert all(x == sorted(x) for x in dealt) and sorted(sum(dealt, [])) == sorted(zip(context.tolist(), word.tolist()))
    assert [len(x[0]) for x in katz._joined(iter([(np.zeros(n),) for n in (3, 4, 9, 1, 2)]), most=7)] == [7, 9, 3]


def test_katz_names_rare_words_once_for_each_place(spark, monkeypatch):
    monkeypatch.setattr(katz, "FREQUENT", 0)  # no word has a number
    written = {}
    monkeypatch.setattr(katz, "stored", lambda df, label: written.setdefault(label, df.localCheckpoint()))
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, None)], "doc_id long, text string")
    assert katz.score_texts(docs, katz.train_katz(docs)).count() == 3
    assert written["text-scores"].filter("word is not null").count() == 11  # 8 words and 3 ends


def test_katz_without_training_texts(spark, docs, no_docs, texts):
    assert katz.score_texts(docs, katz.train_katz(no_docs)).count() == len(texts)
    assert katz.score_texts(no_docs, katz.train_katz(docs)).count() == 0


def test_archives_round_trip_both_versions(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    first = lambda url, body: f"{url} 192.0.2.1 20240102 text/html {len(head + body)}\n".encode() + head + body + b"\n"
    second = b"filedesc://a.arc 0.0.0.0 2024 text/plain 200 - - 0 a.arc 10\n2 0 origin\n"
    rows = [(1, first("http://a/ b", b"same")), (2, second + f"http://b 192.0.2.1 2024 text/html 200 - - 0 a.arc {len(head) + 4}\n".encode() + head + b"same\n"),
            (3, first("http://c", b"")), (4, None), (None, first("http://d", b"same"))]
    found = archives.read_archives(spark, archives.convert_archives(spark.createDataFrame(rows, "key long, arc binary"))).collect()
    got = {r.key: (r.record_type, r.payload_bytes, r.refers_to, r.payload) for r in found}
    assert got == {1: ("revisit", 4, 2, None), 2: ("response", 4, None, b"same"), 3: ("response", 0, None, b""), None: ("response", 4, None, b"same")}
    assert archives.warc_date("20240102") == "2024-01-02T00:00:00Z"
    with pytest.raises(ValueError):
        list(archives.parse_arc(b"http://a 192.0.2.1 2024 text/html 99\nshort"))


def test_only_keys_are_shuffled_to_draw_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "again"), (2, ""), (3, None), (4, "four")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 0), (4, 0), (5, 1), (4, None)], "doc_id long, toxic int")
    drawn = toxicity.sampled_labels(docs, labels, "doc_id", "text", "toxic")
    assert sorted(map(tuple, drawn.collect())) == [(1, 1), (1, 1), (4, 0)] and drawn.schema == labels.schema
