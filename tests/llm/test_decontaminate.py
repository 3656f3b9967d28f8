"""Contained items against exact containment of shingle sets."""

import random

from roadcast.llm.decontaminate import contained_items, drop_contaminated, minhashes_needed
from tests.llm.test_near_dups import _shingles


def test_matches_exact_containment(spark):
    rng = random.Random(9)
    items = [(k, " ".join(f"i{k}w{rng.randrange(900)}" for _ in range(n))) for k, n in enumerate((5, 6, 12, 40, 90, 300))]
    items += [(10, ""), (11, None), (12, "two words"), (None, "a b c d e f g")]
    docs = []
    for d in range(80):
        words = [f"d{rng.randrange(9000)}" for _ in range(rng.choice((0, 30, 3000)))]
        for _, text in rng.sample(items[:6], 2):
            part = [w if rng.random() > 0.02 else "changed" for w in text.split()]
            words[len(words) // 2:len(words) // 2] = part
        docs.append((d, " ".join(words)))
    docs += [(100, None), (101, ""), (102, "Two Words"), (103, "just two words here")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for d, text in docs:
        have = _shingles(text)
        for i, item in items:
            need = _shingles(item)
            if i is not None and need and 100 * len(have & need) >= 80 * len(need):
                want.add((d, i, len(have & need), len(need)))
    assert {tuple(r) for r in contained_items(table, bench).collect()} == want
    clean = {r.doc_id for r in drop_contaminated(table, bench).collect()}
    assert clean == {d for d, _ in docs} - {w[0] for w in want}
    assert contained_items(table, bench.limit(0)).count() == 0 and drop_contaminated(table.limit(0), bench).count() == 0


def test_minhashes_follow_size_and_threshold():
    assert [minhashes_needed(n, 80) for n in (1, 4, 5, 9, 10)] == [1, 1, 2, 2, 3]  # one more than may be lacking
    assert minhashes_needed(10_000, 80) == 9 and minhashes_needed(10_000, 100) == 1
