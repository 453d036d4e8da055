import random
from collections import Counter
from itertools import pairwise
from math import log

from marketlens.llm import decontamination as d
from tests.llm.tables import write


def test_planted_items_are_found_and_nothing_else(spark, tmp_path):
    rng = random.Random(8)
    common = ["the", "of", "and", "to", "in"]

    def words(n):
        return [rng.choice(common) if rng.random() < 0.5 else f"term{rng.randrange(3000)}" for _ in range(n)]

    items = [(i, " ".join(words(rng.randint(12, 90)))) for i in range(60)] + [(60, None), (61, ""), (62, "!?")]
    documents, planted = [(500, None), (501, ""), (502, "of the")], set()
    for i in range(200):
        text = words(rng.randint(0, 700))
        if i % 5 == 0:
            item = rng.randrange(60)
            leak = items[item][1].upper().split()
            if i % 10 == 0:  # a near copy
                leak[len(leak) // 3] = "swapped"
            at = rng.randint(0, len(text))
            text[at:at] = leak
            planted.add((i, item))
        if i % 5 == 1:  # the question alone, without its answer, is no leak
            text += items[rng.randrange(60)][1].split()[:5]
        documents.append((i, "  ".join(text)))
    found = d.benchmark_leaks(spark, write(spark, tmp_path, documents=documents, benchmark=items)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(0.6 <= r.score <= 1 for r in found)


def slow_bm25(items, passage, k1=1.2, b=0.75):
    """BM25 of each item's neighbouring words against a passage, as a share of the item's score against itself."""
    texts = [Counter(pairwise(f"{q} {a}".split())) for _, q, a in items]
    mean = sum(map(Counter.total, texts)) / len(texts)
    rarity = {t: log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for t, n in Counter(t for text in texts for t in text).items()}

    def score(text, query):
        return sum(rarity[t] * n * (k1 + 1) / (n + k1 * (1 - b + b * text.total() / mean)) for t, n in text.items() if t in query)

    there = set(pairwise(passage))
    return [score(text, there) / score(text, text) for text in texts]


def test_retrieval_equals_bm25_summed_item_by_item():
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(12)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(4, 20))), " ".join(rng.choices(vocabulary, k=4))) for i in range(50)]
    indexes = d.item_indexes(items, 0.5, d.Statistics.over([d.terms_in(q, a) for _, q, a in items]))
    assert [index.stride for index in indexes] == [16, 32]
    for _ in range(100):
        words = rng.choices(vocabulary, k=70)
        pairs = d.word_pairs(d.word_hashes(" ".join(words)))
        for index in indexes:
            found = {(passage, index.ids[item]): score for passage, item, score in index.retrieve(pairs)}
            for passage in range(-(-69 // index.stride)):
                start = passage * index.stride
                scores = slow_bm25(items, words[start:start + 2 * index.stride + 1])
                for item in index.ids:
                    score = found.get((passage, item))
                    assert abs(scores[item] - score) < 1e-9 if score else scores[item] < 0.5 + 1e-9


def test_scattered_pairs_are_no_leak_beside_a_long_item(spark):
    rng = random.Random(2)
    short = [f"short{k}" for k in range(12)]
    scattered = [word for k in range(11) for word in (short[k], short[k + 1], *[f"x{rng.randrange(9999)}" for _ in range(250)])]
    texts = spark.createDataFrame([(" ".join(scattered),), (" ".join(["before", *short, "after"]),)], "text string")
    long = " ".join(f"long{rng.randrange(9999)}" for _ in range(4000))
    for others in ([], [(2, long, long)]):
        items = spark.createDataFrame([(1, " ".join(short[:6]), " ".join(short[6:])), *others], "item_id long, question string, answer string")
        leaks = texts.select(d.leaked_items(texts.text, items).alias("leaks")).collect()
        assert [[leak.item_id for leak in r.leaks] for r in leaks] == [[], [1]]


def test_large_benchmarks_are_searched_in_parts(spark):
    items = spark.createDataFrame([(i, f"q{i} what is it", f"a{i} it is so") for i in range(30)],
                                  "item_id long, question string, answer string")
    texts = spark.createDataFrame([(f"x q{i} what is it a{i} it is so y",) for i in range(30)], "text string")
    found = texts.select(d.leaked_items(texts.text, items, max_items=7).alias("leaks")).collect()
    assert [[leak.item_id for leak in r.leaks] for r in found] == [[i] for i in range(30)]
    assert texts.select(d.leaked_items(texts.text, items.limit(0)).alias("x")).where("size(x) > 0").count() == 0


def test_scores_do_not_depend_on_the_parts(spark):
    rng = random.Random(3)
    items = [(i, " ".join(f"w{rng.randrange(40)}" for _ in range(rng.randint(8, 90))), f"so it is {i % 4}") for i in range(40)]
    texts = []
    for _, question, answer in items:  # copies altered so much that some are near the threshold
        words = f"{question} {answer}".split()
        texts.append((" ".join("x" if rng.random() < 0.15 else w for w in words),))
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    documents = spark.createDataFrame(texts, "text string")

    def found(max_items):
        leaks = d.leaked_items(documents.text, benchmark, overlap=0.5, max_items=max_items)
        return [sorted(map(tuple, r.leaks)) for r in documents.select(leaks.alias("leaks")).collect()]

    whole = found(100)
    assert 0 < sum(map(bool, whole)) < len(items) and found(9) == whole
