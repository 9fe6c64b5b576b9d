"""HyperMinHash near copies against a comparison of all pairs; all texts are made up for the test."""

import random

import numpy as np
import pytest
import xxhash

from alertlake.llm import hyperminhash

SCHEMA = "doc_id long, text string, component_id string, registers int"


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
    return words


def made_up_texts(rng):
    texts = []
    for size in (6, 7, 9, 30, 200, 900):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(size)]
        for _ in range(25):
            # A chain: every text is an edited copy of an earlier one.
            base = edited(rng, base, rng.choice([0, 1, 1, 2 + size // 100]))
            texts.append(" ".join(base))
    texts += ["Four Words Stand here", "four  words\tstand HERE", "a b c d e", "a b c d e f", "a b c d e f g h", "\xa0 \x1c x"]
    return texts + [None, "", " \n\x0b", " ".join(f"long{i}" for i in range(30000))]


@pytest.mark.parametrize("part", [2048, 4])
def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(hyperminhash, "BAND_PART", part)
    rng = random.Random(part)
    rows = [(i, t, "own", 1) for i, t in enumerate(made_up_texts(rng))]
    rng.shuffle(rows)
    rows += [rows[0], rows[1], (None, rows[2][1], None, None), (None, "nobody has this text but the row without an id", None, None)]
    sets = [hyperminhash.shingles((t or "").encode(), 5) for _, t, *_ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(k)
    smallest = {}
    for i, row in enumerate(rows):
        smallest.setdefault(find(i), []).extend([row[0]] if row[0] is not None else [])
    want = [(r[0], len(s), min(smallest[find(i)], default=None)) for i, (r, s) in enumerate(zip(rows, sets))]
    got = hyperminhash.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    order = lambda rows: sorted(rows, key=lambda r: tuple((x is None, x or 0) for x in r))
    assert order((r.doc_id, r.n_shingles, r.component_id) for r in got) == order(want)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len({w[2] for w in want}) < len(rows) - 50  # the texts hold many links


def test_no_documents(spark):
    assert hyperminhash.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [8, 60, 700, 20000])
@pytest.mark.parametrize("share", [0.3, 0.85])
def test_estimates_follow_the_similarity(size, share):
    order, off = hyperminhash.preferences(), []
    common = round(share * size)
    for k in range(40):
        hashes = [xxhash.xxh64_intdigest(f"{k} {i}") for i in range(2 * size - common)]
        sets = [np.unique(np.array(h, np.uint64)) for h in (hashes[:size], hashes[size - common:])]
        left, right = (hyperminhash.sketch(s, order) for s in sets)
        got = hyperminhash.estimate(np.array([(left == right).sum()]), np.array([size]), np.array([size]))[0]
        off.append(got - common / (2 * size - common))
    assert abs(np.mean(off)) < 0.02 and np.abs(off).max() < 0.15
