"""Operators against plain Python versions of their rules, on small made-up rows."""

import base64
import hashlib
import math
import random
import struct

import numpy as np
import xxhash

from paddock.llm import decontamination, mixing, near_vectors, queries, sharding, toxicity, warc
from tests.llm.conftest import WORDS, prose


def test_benchmark_matches(spark):
    """Items with a number every seven words, in texts where words and numbers were changed."""
    rnd = random.Random(11)

    def numbered(seed):
        return [str(rnd.randint(100, 10**6)) if i % 7 == 3 else w for i, w in enumerate(prose(seed, rnd.randint(12, 40)).split())]

    def windows(words):
        plain = ["#" if w.isdigit() else w for w in words]
        return {tuple(plain[i:i + 5]) for i in range(len(plain) - 4)}

    items = [numbered(500 + i) for i in range(15)]
    texts = []
    for i in range(120):
        rate = rnd.choice([0, 0.02, 0.05, 0.3])
        copy = [str(rnd.randint(100, 10**6)) if w.isdigit() else rnd.choice(WORDS) if rnd.random() < rate else w for w in items[i % 15]]
        texts.append(prose(i, 20).split() + copy + prose(i + 1, 20).split())
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
            if len(windows(t) & windows(item)) >= 0.8 * len(windows(item))}
    found = decontamination.find_matches(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and 30 < len(want) < 120


def test_archived_pages(spark):
    rnd = random.Random(3)
    pages = [(i * 7 % 400, f"http://h{i % 5}.example.com/{i % 40}", rnd.choice([None, "", "é", "<p>short</p>", prose(i % 30, 9), prose(i, 9)]))
             for i in range(400)]
    for least in (0, 10):
        copies: dict[str, list[int]] = {}
        for page_id, _, html in pages:
            copies.setdefault(html or "", []).append(page_id)
        want = {}
        for page_id, _, html in pages:
            data, first = (html or "").encode(), max(copies[html or ""])
            revisit = len(data) >= least and page_id != first
            want[page_id] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                             "revisit" if revisit else "response", first if revisit else None)
        found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), least).collect()
        assert len(found) == len(want)
        assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want


def test_vector_groups(spark):
    """Chains of vectors, each near to the next only."""
    turns = [0.0, 0.2, 0.4, 0.6, 2.0, 2.3, 4.0, 4.9]
    rows = [(10 * i + k, [math.cos(a), math.sin(a)], k) for i, a in enumerate(turns) for k in range(2)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.find_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links, first = [1, 2, 2, 1, 1, 1, 0, 0], [0, 0, 0, 0, 4, 4, 6, 7]
    assert found == {10 * i + k: (links[i], 10 * first[i] + k, first[i] == i) for i in range(8) for k in range(2)}


def test_mix_targets(spark):
    """Targets are weight times one level, but at most twice the source's size."""
    words = {"a": 10, "b": 900, "c": 300, "d": 40, None: 500}
    rows = [(100 * i + k, s, "w " * (n // 10)) for i, (s, n) in enumerate(words.items()) for k in range(10)]
    weights = dict(zip(words, (5, 2, 1, 5, 2)))
    low, high = 0.0, 1e6
    for _ in range(100):
        level = (low + high) / 2
        if sum(min(2 * n, weights[s] * level) for s, n in words.items()) < 1.5 * sum(words.values()):
            low = level
        else:
            high = level
    for r in mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect():
        assert r.source_size == words[r.source] and math.isclose(r.target, min(2 * words[r.source], weights[r.source] * level), rel_tol=1e-9)
        assert r.copies - r.target / r.source_size < 1 and r.target / r.source_size - r.copies < 1 and r.taken == r.copies * r.size


def test_shards_are_the_winners_of_weighted_draws(spark):
    tree = [sharding.Shard(f"r{i % 3}", f"k{i % 2}", i, 1.0 + i % 4) for i in range(14)]

    def draw(key, path, weight):
        seed = xxhash.xxh64(struct.pack("<q", key), seed=42).intdigest()
        u = ((xxhash.xxh64(path.encode(), seed=seed).intdigest() >> 11) + 0.5) / 2**53
        return -math.log(u) / weight

    def place(key):
        leaves, path = tree, ""
        for level in (lambda s: s.region, lambda s: s.rack, lambda s: f"shard-{s.number}"):
            weights: dict[str, float] = {}
            for s in leaves:
                weights[level(s)] = weights.get(level(s), 0.0) + s.weight
            best = min(weights, key=lambda name: draw(key, f"{path}/{name}", weights[name]))
            leaves, path = [s for s in leaves if level(s) == best], f"{path}/{best}"
        return leaves[0].number

    ids = spark.range(-200, 2000)
    found = ids.select("id", sharding.shard_of(ids.id, tree).alias("shard")).collect()
    assert [r.shard for r in found] == [place(r.id) for r in found]


def test_clause_matches():
    """Every insult and threat judged by its distance to each other word of its clause."""
    rnd = random.Random(2)
    for _ in range(3000):
        tags = [(rnd.choice(["", "", "", "insult", "threat", "target", "negation", "report"]), float(i)) for i in range(rnd.randint(0, 14))]
        want = []
        for i, (tag, weight) in enumerate(tags):
            before = lambda t, reach: any(tags[j][0] == t for j in range(max(0, i - reach), i))
            aimed = before("target", 4) or any(t == "target" for t, _ in tags[i + 1:i + 5])
            if tag == "insult" or tag == "threat" and aimed:
                want.append(("negated" if before("negation", 4) else "reported" if before("report", 99) else "aimed" if aimed else "plain", weight))
        assert list(toxicity.clause_matches(tags)) == want


def test_kinds_of_clauses():
    # Made-up insults for the test.
    texts = ["What an idiot.", "You idiot.", "Idiots like you!", "You are not an idiot.", "She said he is an idiot.", "I will kill you", "I kill time.",
             "Not now. You idiot"]
    found = [toxicity.match_features(t, toxicity.Lexicon()) for t in texts]
    kinds = [[k for k, x in zip(toxicity.KINDS, f) if x] for f in found]
    assert kinds == [["plain"], ["aimed"], ["aimed"], ["negated"], ["reported"], ["aimed"], [], ["aimed"]]
    model = toxicity.ToxicityModel(toxicity.Lexicon(), np.array(toxicity.DEFAULT_FACTORS), -3.0)
    scores = model.score(np.array(found))
    assert scores[1] > scores[0] > scores[4] > scores[3] > scores[6]
