"""Document jobs on small made-up texts, against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripmart.llm import embedding_dedup, exact_dedup, language_model, mixing, near_dedup, packing, personal_data, repeats, substring_dedup, toxicity, url_filter

# The last columns have names that the jobs use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, copies int, kept boolean"


def made_up_texts() -> list[tuple]:
    """Random words, with exact copies, near copies, a shared passage and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", "  \n", "one", "one", "two words", "Two Words"]
    texts += [" ".join(base[:i] + [word()] + base[i + 1 :]) for i in range(0, 120, 5)]
    texts += [" ".join(word() for _ in range(rng.randint(1, 200))) + f" {passage} " + word() for _ in range(12)]
    texts += [texts[10]] * 3 + [" ".join(word() for _ in range(5000))]
    return [(i, t, None, None if i % 7 == 0 else f"s{i % 4}", None, 1, 2, False) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def texts() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in made_up_texts()}


def test_exact_duplicates(docs, empty):
    groups: dict[str, list[int]] = {}
    for i, text in texts().items():
        groups.setdefault(text, []).append(i)
    got = by_id(exact_dedup.exact_duplicates(docs))
    for i, text in texts().items():
        same = groups[text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.distinct_documents(docs.unionByName(docs)).count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_perfect_hash_finds_members_only():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 1 << 62, (3000, 4), dtype=np.uint64)
    shard = exact_dedup.build_shard(digests[:2000], np.arange(2000))
    found, winners = exact_dedup.look_up(shard, digests)
    assert found.tolist() == [True] * 2000 + [False] * 1000
    assert winners[:2000].tolist() == list(range(2000))


@pytest.mark.parametrize("crowd", [100, 3])
def test_near_duplicates(docs, empty, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    monkeypatch.setattr(near_dedup, "MEETINGS", 1)
    monkeypatch.setattr(near_dedup, "COMPARED_TOGETHER", 5 if crowd == 3 else 500)
    sets = {}
    for i, text in texts().items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = by_id(near_dedup.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_repeated_substrings(docs, empty):
    data = {i: t.encode() for i, t in texts().items()}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    got = by_id(substring_dedup.remove_repeats(docs))
    for i, b in data.items():
        gone = set()
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        kept = bytes(c for k, c in enumerate(b) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept_text)) == (len(b), len(gone), kept)
        assert got[i].n_spans == sum(k - 1 not in gone for k in gone)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_single_shingles_are_left_out_of_any_number(spark, monkeypatch):
    """More keys than the map has bytes for still leave only those that occur again."""
    monkeypatch.setattr(repeats, "MAP_BYTES", 20_000)
    keys = np.random.default_rng(4).integers(0, 1 << 63, 60_000, dtype=np.uint64)
    packed = [np.append(part, keys[:500]).tobytes() for part in np.split(keys[500:59_500], 10)]
    rows = [(i, 1, 5900, x) for i, x in enumerate(packed)]
    sets = spark.createDataFrame(rows, "doc_id long, matches int, n_shingles long, prefix binary").repartition(3)
    found = Counter(r.shingle for r in near_dedup.shared_shingles(sets).collect())
    assert all(found[int(k)] == 10 for k in keys[:500])
    assert len(found) < 2000


def test_a_passage_of_many_documents_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 50_000)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, edge = letters(320), letters(40)
    data = {i: letters(200) + (edge if i % 500 == 0 else "") + passage + letters(200) for i in range(1500)}
    docs = spark.createDataFrame(list(data.items()), "doc_id long, text string").repartition(6)
    buckets = substring_dedup.suffix_buckets(docs).groupBy("kind", "bucket").agg(F.sum(F.length("piece")).alias("size"))
    assert buckets.agg(F.max("size")).first()[0] < 2 * 50_000
    seen = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    for i, row in by_id(substring_dedup.remove_repeats(docs)).items():
        gone = {k + j for k in range(len(data[i]) - 199) if seen[data[i][k : k + 200]] > 1 for j in range(200)}
        assert bytes(row.kept_text).decode() == "".join(c for k, c in enumerate(data[i]) if k not in gone)


def test_mix_reaches_targets(docs, empty):
    rows = by_id(mixing.mix(docs))
    sizes = {i: len(t.split()) for i, t in texts().items()}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    source = {r[0]: r[3] for r in made_up_texts()}
    total = 0.0
    for name in set(source.values()):
        mine = [r for i, r in rows.items() if source[i] == name]
        total += mine[0].target
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.05 * mine[0].target
        assert all(r.taken <= 2 * r["size"] for r in mine)
    assert math.isclose(total, 1.5 * sum(sizes.values()))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows.values())
    assert mixing.mix(empty).count() == 0


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in texts().items()}
    pieces = packing.pack(docs, path, 512).orderBy("sequence_id", "offset").collect()
    end: dict[int, int] = {}
    for p in pieces:
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    assert max(end.values()) <= 512 and max(end.values()) - min(end.values()) <= 1
    assert packing.pack(empty, path).count() == 0


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer, words = Tokenizer.from_file(path), packing.WordIds(path)
    for text in ["Hello, World!! it's 'sun' don't a.b,c ÄÖ", "x y\x1cz ΑΣ. ΑΣ", "a<|endoftext|>b", "...a...b's-x 12ab3 c_d", "a ́b ≠", "École élève, ÀB ×é÷ naïve's ÿß.ß ñ́ é!!é"]:
        assert words.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_language_model(docs, empty):
    training = docs.where("doc_id % 3 > 0")
    got = by_id(language_model.score(docs, training))
    tokens = {i: [*t.encode().lower().split(), b" "] for i, t in texts().items()}
    counts = Counter(w for i, ts in tokens.items() if i % 3 for w in ts)
    mass = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, ts in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ts), sum(w in counts for w in ts), sum(counts.values()))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.5) / mass) for w in ts), rel_tol=1e-9)
    held_out = [r for i, r in got.items() if i % 3 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score(empty, empty).count() == 0 and language_model.score(docs, empty).count() == len(tokens)


def test_language_model_in_several_rounds(docs, monkeypatch):
    """Repeated rows keep a score each, however many rounds add up. Filters of other sizes err elsewhere."""
    twice = docs.unionByName(docs.where("doc_id % 5 = 0")).select("doc_id", "text")
    whole = sorted(map(tuple, language_model.score(twice, docs).collect()))
    monkeypatch.setattr(language_model, "PART_CHARS", 5_000)
    monkeypatch.setattr(language_model, "ROUND_BYTES", 15_000)
    assert len(list(language_model.train(docs))) > 2
    parts = sorted(map(tuple, language_model.score(twice, docs).collect()))
    assert len(parts) == len(whole) == twice.count()
    for a, b in zip(whole, parts):
        assert a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9) and math.isclose(a[5], b[5], rel_tol=0.03, abs_tol=0.2)


def test_chances_of_all_words_add_up_to_one(spark):
    """Made-up texts: a few words are very frequent, most occur once."""
    rng = np.random.default_rng(3)
    rows = [(" ".join(f"w{min(x, 10**6)}" for x in rng.zipf(1.3, 400)),) for _ in range(800)]
    (model,) = language_model.train(spark.createDataFrame(rows, "text string"))
    assert len(model.known) > 15_000
    unseen = np.array([12345], np.uint64)
    tokens = np.concatenate([model.known, unseen])
    by_count = np.argsort(-model.counts)
    contexts = model.known[by_count[[*range(20), *range(20, len(by_count), len(by_count) // 40)]]]
    sums = [model.chances(np.full(len(tokens), u), tokens)[1].sum() for u in [*contexts, *unseen]]
    assert max(abs(x - 1) for x in sums) < 0.05


def test_personal_data_matches_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, item: str) -> bool:
        digits = re.sub("[^0-9]", "", item)
        if kind == "ip":
            return all(int(part) < 256 for part in item.split("."))
        return kind == "email" or (14 <= len(digits) <= 19 and personal_data.luhn(digits) if kind == "card" else 10 <= len(digits) <= 15)

    rng = random.Random(2)
    # Made-up pieces; the card number is a public test number.
    pieces = ["@", "a", "b.c", "1.2.3.4", ".", " ", "-", "+1 (22", "4111 1111 1111 1111", "+", "9", "256", "x@y.z", "://", "é", ")", "0"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        plain = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if valid(kind, m[0]))
        assert [s for s in personal_data.find_spans(text) if s[1] < 4] == plain


def test_personal_data_of_a_table(docs, empty):
    rows = by_id(personal_data.personal_data(docs.withColumn("text", F.when(F.col("doc_id") == 3, "password=ab12 at http://x.org/a.")).where("doc_id < 9")))
    assert rows[3].spans == "account:9:13,url:17:31" and rows[0].spans == ""
    assert personal_data.personal_data(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(900):  # made-up texts; the marked words stand for insults
        words = rng.choices(plain, k=60)
        if i % 5 == 0:
            words[:3] = rng.choices(["badone", "badtwo", "badthree"], k=rng.randint(1, 3))
        rows.append((i, " ".join(words), None, "s", None, 1, 2, False))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "int(doc_id % 5 = 0) toxic")
    got = by_id(toxicity.score(docs, toxicity.train(docs, labels)))
    assert all(got[i].toxic == (i % 5 == 0) for i in range(600, 900))
    kept = toxicity.clean_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 720
    assert toxicity.clean_documents(empty, labels.limit(0)).count() == 0


def test_embedding_links_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    # Groups of four whose cosines lie on both sides of the similarity.
    vectors = np.repeat(rng.standard_normal((500, 32)), 4, axis=0) + 0.3 * rng.standard_normal((2000, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= embedding_dedup.SIMILARITY).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = np.zeros(len(links), np.int64)
    for r in embedding_dedup.near_duplicates(rows).collect():
        found[r.vec_id] = r.n_links
    print(f"recall {found.sum() / links.sum():.4f} of {links.sum() // 2} links")
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()


def test_urls_against_plain_rule_matching(spark):
    rng = random.Random(4)
    # Made-up addresses.
    hosts = [f"{a}{b}.{c}" for a in ("", "www.", "x.www.") for b in ("example", "myexample", "other") for c in ("com", "net", "org")]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en', '/en/', '/en/a?b', '/es/c#d', '/fr/'])}" for _ in range(300)] + [None, "no address"]
    rules = {key: verdict for verdict, key in url_filter.RULES}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, spark.createDataFrame(list(rules.items()), "key string, verdict string")).collect():
        address = re.match(r"http://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = address.groups() if address else ("", "")
        covering = [k for k in rules if f".{host}".endswith("." + k.split("/")[0]) and path.startswith(k[k.index("/") :])]
        rule = max(covering, key=len, default=None)
        assert (r.rule, r.verdict) == (rule, rules.get(rule, "allow"))


def test_hosts_of_very_many_labels(spark):
    """Made-up addresses of half a megabyte; each would have 250,000 endings."""
    rules = spark.createDataFrame([("net/es/", "block"), ("www.example.com/", "allow")], "key string, verdict string")
    pages = spark.createDataFrame([(1, "http://" + "a." * 250_000 + "net/es/x"), (2, "http://" + "." * 500_000)], "page_id long, url string")
    judged = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert judged == {1: ("net/es/", "block"), 2: (None, "allow")}
    assert url_filter.judge_urls(pages.where("page_id > 2"), rules).count() == 0


def test_texts_that_share_an_id_are_separate_documents(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, a), (5, b), (9, a), (9, c), (9, c), (None, a)]
    docs = spark.createDataFrame([(i, t, None, "s", None, 1, 2, False) for i, t in rows], SCHEMA)
    left = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    assert left(exact_dedup.distinct_documents(docs)) == sorted([(5, b), (9, a), (9, c), (0, a)])
    close = docs.withColumn("text", F.when(F.col("doc_id") == 9, F.concat("text", F.lit(" end"))).otherwise(F.col("text")))
    assert left(near_dedup.distinct_documents(close)) == sorted([(5, a), (5, b), (9, c + " end"), (0, a)])


def test_pipeline_keeps_the_columns_of_documents(spark, docs):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact copies", "near copies", "source mixing", "packing"]
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert stage(spark, docs, "").columns == docs.columns


def test_frequent_shingles_that_few_documents_at_a_time_hold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "HELD_SHINGLES", 1000)
    texts = [" ".join(f"w{n}x{i}" for i in range(104)) + (" a passage of five words" if n % 5 == 0 else "") for n in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    shingles, counts = near_dedup.frequent_shingles(docs)
    assert len(shingles) == 1 and counts[0] >= 20


def test_work_on_near_copies_grows_with_their_number(spark, monkeypatch):
    """Four times as many near copies of one text bring about four times the documents to compare."""
    monkeypatch.setattr(near_dedup, "CROWD", 20)
    monkeypatch.setattr(near_dedup, "COMPARED_TOGETHER", 50)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(90)]
    sent = []
    compare = near_dedup._compare_blocks

    def counting(docs, places):
        sent[-1] += places.count()
        links = compare(docs, places)
        assert links.count() <= places.select("block", "component").distinct().count()
        return links

    monkeypatch.setattr(near_dedup, "_compare_blocks", counting)
    for size in (150, 600):
        sent.append(0)
        texts = [" ".join(words[:i] + [f"x{n}"] + words[i + 1 :]) for n, i in enumerate(rng.choices(range(90), k=size))]
        groups = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.component_id for r in groups.collect()} == {0}
    assert 0 < sent[1] < 5.5 * sent[0]
