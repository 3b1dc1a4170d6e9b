"""Operators against brute force, round trips and held-out accuracy."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import decontamination, langid, near_copies, near_vectors, personal_data, queries, repeats, sharding, warc
from paddock.llm.tables import Work, read
from tests.llm.conftest import WORDS, prose


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def smallest_reachable(ids, linked):
    root = np.array(ids)
    while True:
        lower = np.minimum(root, np.where(linked, root, max(ids)).min(1))
        if (lower == root).all():
            return root.tolist()
        root = lower


def test_near_copies_equal_brute_force(spark):
    """Copies with more and more changed words, so similarities lie on both sides of 0.8."""
    rnd, texts = random.Random(5), []
    for group in range(12):
        base = prose(100 + group, rnd.choice([3, 12, 60, 400])).split()
        for copy in range(20 if group else 150):
            texts.append(" ".join(w if rnd.random() > copy % 20 / 150 else f"new{rnd.random()}" for w in base))
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)})
    linked = np.array([[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    want = smallest_reachable(range(len(texts)), linked)
    found = {r.doc_id: r for r in near_copies.find_near_copies(documents(spark, texts)).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [found[i].component_id for i in range(len(texts))] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_repeats_equal_brute_force(spark):
    rnd = random.Random(9)
    shared = [prose(s, 150) for s in range(4)]
    texts = [None, "", "é" * 400]
    for i in range(40):
        parts = [prose(1000 + i, rnd.randint(1, 60))]
        for _ in range(rnd.randint(0, 3)):
            passage = rnd.choice(shared)
            start = rnd.randint(0, 300)
            parts += [passage[start:start + rnd.randint(380, 700)], prose(rnd.randint(0, 10**6), 20)]
        texts.append(" ".join(parts))
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i:i + 400]] = seen.get(d[i:i + 400], 0) + 1
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for n, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        r = found[n]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, r.shortened) == \
            (len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), bool(gone.any()))


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    x = np.concatenate([c + rng.normal(size=(n, 24)) * s for c, n, s in zip(centres, [300] + [12] * 29, rng.uniform(0.1, 0.35, 30))])
    rows = [(i, [float(v) for v in row], int(i % 7 == 0)) for i, row in enumerate(x)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in near_vectors.find_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links = np.array([found[i].n_links for i in range(len(x))])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.99 * linked.sum()


def test_more_axes_name_a_bucket_of_larger_labels():
    assert [near_vectors.n_axes(n, 64) for n in (1, 20_000, 100_000, 10**7)] == [2, 2, 3, 4]


# Made-up personal data for the test, valid and not.
PERSONAL = ["a.b@c.example.com_x@y.example.org", "1.2.3.4.5.6.7.8 and 999.1.1.1", "card 4111 1111 1111 1111, 4111111111111112",
            "+1 (555) 123-4567 190.1.2.3", "😀 +49 30 1234567890", "x" * 3000 + "@a.b", "a@b", "0004.1.1.1", "+1--", None]


def test_base_spans_equal_plain_patterns(spark):
    def luhn(n):
        d = [int(c) for c in n[::-1]]
        return (sum(d[::2]) + sum(sum(divmod(2 * c, 10)) for c in d[1::2])) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    for r in personal_data.find_personal_data(documents(spark, PERSONAL)).collect():
        spans = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(rules)
                       for m in re.finditer(p, PERSONAL[r.doc_id] or "") if ok(m[0]))
        text = ",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest(), (r, text)
        assert set(filter(None, text.split(","))) <= set(r.spans.split(","))


def test_many_matches_in_one_text(spark):
    text = " ".join(f"10.0.{i % 256}.7 é" for i in range(60_000))
    found = personal_data.find_personal_data(documents(spark, [text])).first()
    at = [m.span() for m in re.finditer(r"[0-9.]+", text)]
    assert found.n_ip == len(at) == 60_000
    assert found.base_sha256 == hashlib.sha256(",".join(f"ip:{a}:{b}" for a, b in at).encode()).hexdigest()


def test_trees_choose_phone_numbers_without_a_country_code(spark):
    """Made-up numbers for the test: phones with and without a country code, and dates, versions and amounts."""
    rnd, texts, want = random.Random(4), [], {}
    number = lambda n: "".join(rnd.choice("123456789") for _ in range(n))
    for i in range(900):
        phone = rnd.choice([f"{number(2)} {number(7)}", f"({number(3)}) {number(3)}-{number(4)}", f"{number(2)} {number(2)} {number(2)} {number(2)} {number(2)}"])
        other = rnd.choice([f"20{number(2)}-{rnd.randint(10, 12)}-{rnd.randint(10, 28)}", f"{number(2)}.{number(2)}.{number(2)}", f"{number(2)} 000 000"])
        value, lead = [(f"+49 {phone}", "call me: "), (phone, "call me: "), (other, "noted on ")][i % 3]
        texts.append(f"{prose(i, 8)} {lead}{value} {prose(i + 1, 8)}")
        want[i] = i % 3 < 2
    texts += [f"mail {rnd.choice(WORDS)}{i if i % 2 else ''}@{rnd.choice(['mail.example', 'example'])}.com today" for i in range(40)] + ["mail jane.doe4 at mail dot example dot com", "mail ann [at] example.com"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    right = [bool(found[i].spans) == want[i] for i in range(900)]
    assert all(found[i].n_phone == (i % 3 == 0) for i in range(900))
    assert np.mean(right[1::3]) > 0.9 and np.mean(right[2::3]) > 0.95
    assert [found[i].spans for i in (940, 941)] == ["email:5:42", "email:5:25"]


def test_trees_learn_from_every_candidate(spark):
    """Made-up candidates for the test: five known phone numbers among very many other numbers."""
    rows = spark.range(100_000).select(
        F.when(F.col("id") < 5, F.concat(F.lit("30 12345"), F.col("id") + 10)).otherwise(F.concat(F.lit("20 000 "), F.col("id"))).alias("value"),
        F.lit("on ").alias("before"), F.lit(" ").alias("after"), F.lit(3).alias("kind"), (F.col("id") < 5).alias("known"))
    work = Work(spark, "candidates")
    assert personal_data.train(rows, work).trees is not None
    assert spark.read.parquet(f"{work.path}/examples").agg(F.sum("weight")).first()[0] == 100_000


def test_archive_round_trip_and_lookup(spark):
    # Made-up pages for the test; one is longer than a gzip member may be.
    pages = [(1, "http://www.example.com/a?b=1", "<p>é</p>"), (2, "https://example.org:8080/", "x" * 9_000_000),
             (3, "http://www.example.com/b", "<p>é</p>")]
    work = Work(spark, "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{work.path}/w")
    blocks, directory = warc.build_index(warc.read_archives(spark, f"{work.path}/w"), work)
    for page_id, url, html in pages:
        r, = warc.lookup(blocks, directory, url).collect()
        assert (r.page_id, r.payload_bytes, r.refers_to) == (page_id, len(html.encode()), 3 if page_id == 1 else None)
        assert warc.read_payload(spark, r.file, r.offset, r.length).decode() == ("" if page_id == 1 else html)
    assert warc.lookup(blocks, directory, "http://example.net/").count() == 0
    assert warc.url_key("https://M.example.com:1/x?y#z") == "com,example,m)/x?y"


def test_templates_catch_changed_numbers_and_check_slots(spark):
    # Made-up benchmark item for the test: 12 stands for one quantity in two places.
    item = "On Monday morning Sarah buys 12 apples and then Sarah gives all 12 apples away to 3 friends nearby"
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    texts = [f"{prose(1, 30)}. {item}. {prose(2, 30)}", item.replace("12", "40").replace("Sarah", "Peter"),
             item.replace("12", "40", 1).replace("12", "55"), prose(3, 300), item[:40]]
    found = {r.doc_id: r.slots_changed for r in decontamination.find_matches(documents(spark, texts), items).collect()}
    assert found == {0: False, 1: True}


def test_templates_read_first_words_as_names_too(spark):
    # Made-up benchmark item for the test.
    item = "Sarah has 12 apples. Sarah gives 5 apples to Tom. How many apples does Sarah have left?"
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    texts = [item.replace("Sarah", "Peter"), f"{prose(1, 30)} {item.lower()} {prose(2, 30)}", item, prose(3, 300)]
    found = {r.doc_id: r.slots_changed for r in decontamination.find_matches(documents(spark, texts), items).collect()}
    assert found == {0: True, 1: False, 2: False}


def test_short_items_are_found_inside_long_texts(spark):
    # Made-up benchmark items for the test.
    items = spark.createDataFrame([(1, "Who wrote Don Quixote?"), (2, "Name Spain")], "item_id long, text string")
    texts = [f"{prose(1, 30)}. Who wrote Don Quixote? {prose(2, 30)}", prose(3, 300), "Please name Spain or another country here",
             "Please name France or another country here"]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_matches(documents(spark, texts), items).collect()}
    assert found == {(0, 1), (2, 2)}


def test_unlabelled_corpus_is_kept(spark):
    docs = documents(spark, [prose(i, 20) for i in range(8)] + ["12 34", None]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in langid.keep_identified(docs).collect()) == list(range(8))


def test_texts_in_no_learned_language_go(spark, sf_dir):
    # Made-up noise for the test, and a sentence in a language that no document has.
    rnd = random.Random(8)
    noise = " ".join("".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rnd.randint(2, 9))) for _ in range(60))
    foreign = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    more = spark.createDataFrame([(-1, noise, None), (-2, foreign, None), (-3, "ab", None), (-4, "12", None)], docs.schema)
    kept = {r.doc_id for r in langid.keep_identified(docs.unionByName(more)).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.select("doc_id").collect()} | {-3}


def test_learned_operators_on_held_out_documents(spark, sf_dir):
    docs, labels = read(spark, sf_dir, "documents").select("doc_id", "lang"), read(spark, sf_dir, "labels")
    rows = queries.identify_languages(spark, sf_dir).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    rows = queries.score_toxicity(spark, sf_dir).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.score for r in rows if r.toxic]
    clean = [r.score for r in rows if r.toxic == 0]
    assert np.mean([a > b for a in toxic for b in clean]) > 0.85


def test_mix_reaches_targets(spark, sf_dir):
    rows = queries.mix_sources(spark, sf_dir).collect()
    assert rows == queries.mix_sources(spark, sf_dir).collect()
    assert all(r.taken <= 2 * r.size for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert abs(sum(t for _, t in targets) - 1.5 * sum(s for s, _ in targets)) < 1
    assert abs(sum(r.taken for r in rows) / sum(t for _, t in targets) - 1) < 0.05


def test_shards_are_gapless_and_grow_in_place(spark):
    rows = sharding.shard_documents(documents(spark, [str(i) for i in range(5000)]), queries.SHARDS).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    heavier = [sharding.Shard(s.region, s.rack, s.number, 2.0 if s.number == 3 else 1.0) for s in queries.SHARDS]
    ids = spark.range(5000)
    moved = ids.select(sharding.shard_of(ids.id, queries.SHARDS).alias("a"), sharding.shard_of(ids.id, heavier).alias("b")) \
        .where("a != b").collect()
    assert moved and all(r.b in range(4) for r in moved)  # only into the region whose weight grew
