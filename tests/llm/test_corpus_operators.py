"""Corpus operators against plain readings of small made-up tables with odd rows."""

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from alertlake.llm import (
    compression_classifier,
    compression_rules,
    exact_dedup,
    language_model,
    license_scan,
    line_runs,
    mixing,
    packing,
    repeated_passages,
    simhash,
)

SCHEMA = "doc_id long, text string, source string, score string, kept int"
RANDOM = random.Random(7)
SYLLABLES = ["the", "an", "re", "in", "er", "on", "ti", "es", "st", "en", "at", "ed", "nd", "to", "or", "ea", "is", "of", "ing", "ly"]
WORDS = ["alpha", "beta", "gamma", "delta", "Ünder", "zwölf", "日本", "x", "The", "the", "of", "and", "run", "sea"]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) + str(RANDOM.randint(0, 30)) for _ in range(n))


PASSAGE = prose(90)
# Nulls, empty texts, ties, repeated rows and columns named like results; all texts are made up for the test.
ROWS = [(i, prose(RANDOM.randint(1, 120)) + ("\nShared Line \n" if i % 3 else " ") + (PASSAGE if i % 7 == 0 else ""), f"s{i % 4}", "own", 5)
        for i in range(60)]
ROWS += [(100 + i, ROWS[i][1].replace(" ", " \t", 3), None, None, None) for i in range(10)]
ROWS += [(200, None, "s1", None, 1), (201, "", "s1", "", 1), (202, " \n\x0b", None, "", 1), (203, "\x1c a\xa0b", "s2", "", 1)]
ROWS += [ROWS[0], ROWS[0], (None, "no id", "s3", "", 1), (None, None, None, None, None), (300, prose(9000), "s0", "long", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def words(text):
    return (text or "").encode().split()


def test_exact_copies(docs, empty):
    plain = {r: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in ROWS}
    groups = defaultdict(list)
    for r in ROWS:
        groups[plain[r]].append(r[0])
    want = []
    for r in ROWS:
        ids = groups[plain[r]]
        keep = min((i for i in ids if i is not None), default=None)
        want.append((r[0], keep, len(ids), r[0] == keep, hashlib.sha256(plain[r].encode()).hexdigest()))
    got = exact_dedup.find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert order(map(tuple, got.collect())) == order(want)
    unique = exact_dedup.unique_documents(docs)
    assert unique.columns == docs.columns and unique.count() == len(groups)
    assert exact_dedup.unique_documents(empty).count() == 0


def reference_print(text):
    w = [x.lower() if x.isascii() else re.sub(rb"[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, empty):
    prints = [(r[0], reference_print(r[1])) for r in ROWS]
    values = sorted({p for _, p in prints})
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 4 and root[a] != root[b]:
                old, new = root[b], root[a]
                root = {v: new if r == old else r for v, r in root.items()}
    smallest = defaultdict(list)
    for i, p in prints:
        smallest[root[p]] += [i] if i is not None else []
    want = [(i, p - (1 << 64) if p >> 63 else p, min(smallest[root[p]], default=None)) for i, p in prints]
    got = simhash.near_copies(docs).select("doc_id", "fingerprint", "component_id")
    assert order(map(tuple, got.collect())) == order(want)
    assert simhash.distinct_documents(docs).count() == len(set(root.values()))
    assert simhash.near_copies(empty).count() == 0


def test_close_fingerprints_are_linked_in_small_and_large_buckets(spark):
    seeds = [RANDOM.getrandbits(64) for _ in range(5)]
    values = {s ^ sum(1 << b for b in RANDOM.sample(range(64), k)) for s in seeds for k in (0, 1, 2, 3, 4) for _ in range(12)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = [tuple(r) for r in simhash.links(spark.createDataFrame(signed, "fingerprint long")).collect()]
    root = {v: v for (v,) in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
        root[find(a)] = find(b)
    for (a,) in signed:
        for (b,) in signed:
            assert find(a) == find(b) or ((a ^ b) & (1 << 64) - 1).bit_count() > 4


def test_shared_lines(docs, empty):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    seen = Counter(k for r in ROWS for k in {key(x) for x in (r[1] or "").split("\n")})
    want = []
    for r in ROWS:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 10]
        want.append((r[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_runs.drop_common_lines(docs).select("document.doc_id", "n_lines", "n_dropped", "kept_text")
    assert order(map(tuple, got.collect())) == order(want)
    assert line_runs.drop_common_lines(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix(docs, mixing.weights_in_turn((5, 2, 1)), carry=["doc_id", "source"]).select("document.*", "*").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size and abs(r.copies * r.size - r.taken) <= r.size
    assert sum(sizes.values()) == sum(len(words(r[1])) for r in ROWS) and len(rows) == len(ROWS)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    weights = dict(zip(["s0", "s1", "s2", "s3", None], (5, 2, 1, 5, 2)))
    free = {targets[s] / weights[s] for s in sizes if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(free) == pytest.approx(min(free))
    assert all(abs(taken[s] - targets[s]) <= 1 and targets[s] <= 2 * sizes[s] for s in sizes)
    assert mixing.mix(empty, mixing.weights_in_turn((1,))).count() == 0


def test_repeated_bytes(spark, docs, empty):
    texts = [(r[1] or "").encode() for r in ROWS]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = []
    for r, t in zip(ROWS, texts):
        gone = bytearray(len(t) + 400)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        gone = bytes(gone[:len(t)])
        want.append((r[0], len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(t, gone) if not g)))
    got = repeated_passages.remove_repeats(docs).select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert order((*r[:4], bytes(r[4])) for r in got.collect()) == order(want)
    assert sum(w[2] for w in want) > 0
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_compression_rules(docs, empty):
    for r in compression_rules.judge(docs, carry=["doc_id", "text"]).select("document.*", "*").collect():
        w = words(r.text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        again = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(w) < 500 else None
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert r.n_words == len(w) and r.word_chars == sum(len(x.decode()) for x in w)
        assert again is None or r.n_repeat_words == len(again)
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.base_failed == (len(w) < 50 or 100 * r.n_repeat_words > 50 * len(w)) and not (r.kept and r.base_failed)
    assert compression_rules.kept_documents(docs).columns == docs.columns
    assert compression_rules.kept_documents(empty).count() == 0


def test_text_that_is_half_noise_is_dropped_at_any_length(spark):
    # Made up for the test: texts whose second half is random base64 or one repeated pattern.
    rows = []
    for i, size in enumerate([8191, 8192, 12287] * 4):
        text = " ".join("".join(RANDOM.choice(SYLLABLES) for _ in range(RANDOM.randint(1, 3))) for _ in range(size // 3))
        noise = base64.b64encode(RANDOM.randbytes(size)).decode()
        rows += [(i, text[:size], True), (i, text[:size // 2] + " " + noise[:size // 2 - 1], False),
                 (i, text[:size // 2] + " " + ("0123456789abcdef" * size)[:size // 2 - 1], False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    got = compression_rules.judge(df, carry=["good"]).select("document.good", "kept", "bad_chunk_share").collect()
    assert all(r.kept == r.good and (r.bad_chunk_share > 0.3) != r.good for r in got)


def test_limits_follow_the_corpus_and_not_its_copies(spark):
    # Made up for the test: prose, prose strewn with symbols, prose that is half noise, and one text in many copies.
    def text(size):
        return " ".join("".join(RANDOM.choice(SYLLABLES) for _ in range(RANDOM.randint(1, 3))) for _ in range(size // 3))[:size]

    rows = [(text(RANDOM.randint(1000, 6000)), "good") for _ in range(1200)] + [(text(3000), "good")] * 1500
    rows += [("".join(w + RANDOM.choice(["### ", "%%% ", "&&& "]) for w in text(3000).split()), "strewn") for _ in range(60)]
    rows += [(text(n // 2) + base64.b64encode(RANDOM.randbytes(n)).decode()[:n // 2], "half") for n in [1200, 2000, 3000, 5000] * 15]
    got = compression_rules.judge(spark.createDataFrame(rows, "text string, kind string"), carry=["kind"])
    kept = {r.kind: r.share for r in got.groupBy("document.kind").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept["good"] > 0.99 and kept["strewn"] < 0.05 and kept["half"] == 0


def test_verdicts_do_not_depend_on_the_size_of_the_corpus(spark):
    # Made up for the test: junk of three kinds, about 3,400 bytes each, beside more and more prose of that length.
    def text(size):
        return " ".join("".join(RANDOM.choice(SYLLABLES) for _ in range(RANDOM.randint(1, 3))) for _ in range(size // 3))[:size]

    junk = ["".join(w + RANDOM.choice(["### ", "%%% ", "&&& "]) for w in text(3000).split())[:3400],
            text(1700) + base64.b64encode(RANDOM.randbytes(1700)).decode()[:1700],
            text(1700) + " " + " ".join(RANDOM.choice(["one", "two", "three"]) for _ in range(500))[:1700]]
    prose_texts = [text(RANDOM.randint(2900, 3900)) for _ in range(1000)]
    for beside in (50, 98, 99, 100, 1000):
        rows = [(t, "junk") for t in junk] + [(t, "prose") for t in prose_texts[:beside]]
        got = compression_rules.judge(spark.createDataFrame(rows, "text string, kind string"), carry=["kind"])
        kept = Counter(r.kind for r in got.where("kept").select("document.kind").collect())
        assert kept["junk"] == 0 and kept["prose"] > 0.98 * beside


def test_classifier_tells_held_out_texts_apart(spark, docs, empty):
    good = [(prose(80), True) for _ in range(150)]
    bad = [("".join(RANDOM.choice("#$%!?*") + w.upper() for w in prose(60).split()), False) for _ in range(150)]
    rows = [(i, *r) for i, r in enumerate(good[:120] + bad[:120] + [(None, True), ("x", None)])]
    known = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = compression_classifier.fit(known.drop("good"), known.drop("text"))
    held = spark.createDataFrame(good[120:] + bad[120:], "text string, good boolean")
    rows = compression_classifier.score(held, model, carry=["good"]).select("document.good", "score").collect()
    assert sum((r.score >= 0.5) == r.good for r in rows) >= 57
    assert all(0 <= r.score <= 1 for r in compression_classifier.score(docs, model).collect())
    assert compression_classifier.score(docs, compression_classifier.fit(empty, empty.select("doc_id", F.lit(True).alias("good")))).count() == len(ROWS)


def test_language_model(spark, empty):
    rows = [(i, t) for i, t in enumerate([None, "", "THE the \x1c a\xa0b", *[prose(k) for k in (3, 20, 40, 60, 5)]])]
    followers = defaultdict(Counter)
    order_, start, end = language_model.ORDER, bytes([language_model.START]), bytes([language_model.END])
    padded = {i: start * order_ + (t or "").encode() + end for i, t in rows}
    for i in padded:
        for p in range(order_, len(padded[i])) if i % 3 != 2 else []:
            for k in range(order_ + 1):
                followers[padded[i][p - k:p]][padded[i][p]] += 1

    def log_odds(context, byte):
        odds, out = 1.0, set()
        for k in range(order_ + 1):
            left = {b: n for b, n in followers.get(context[k:], {}).items() if b not in out}
            total = sum(left.values()) + len(left)
            if byte in left:
                return math.log10(odds * left[byte] / total)
            if left:
                odds, out = odds * len(left) / total, out | set(left)
        return math.log10(odds / (255 - len(out)))

    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score(df, F.col("doc_id") % 3 != 2, block_bytes=300).select("document.doc_id", "score").collect()
    assert len(got) == len(rows)
    for r in got:
        text = padded[r.doc_id]
        assert r.score == pytest.approx(sum(log_odds(text[p - order_:p], text[p]) for p in range(order_, len(text))))
    assert language_model.score(empty, F.lit(True)).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, end_id=1, length=256, group_rows=20).collect()
    tokenizer, texts = Tokenizer.from_file(path), {r[0]: r[1] for r in ROWS if r[0] is not None}
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id])
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for parts in sequences.values():
        ends = [0, *[a + n for a, n in sorted(parts)]]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack(empty, path, end_id=1).count() == 0


def test_words_with_accents_and_signs_skip_the_text_rules_and_keep_their_ids(monkeypatch):
    import os
    from pathlib import Path

    import numpy as np
    from tokenizers import Tokenizer

    rules = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(rules)
    assert {ord(c) for c in "aÉß,&#"} <= packing._plain_spelling(tokenizer).keys()
    words = [start + c + end for c in packing.LETTERS for start in ("", "Th") for end in ("", ".", ",&&&", "###", "'s", "'", "7", "\u0301")]
    monkeypatch.setattr(packing, "_ENCODERS", {})  # encoders belong to workers and would travel with later tasks
    words += [*packing.SIGNS, "a.b", "don't", "<|endoftext|>", "\xb5m", "\u4e2d."]
    got = [np.frombuffer(ids, np.uint32).tolist() for ids in packing._word_encoder(rules)(words)]
    assert got == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_licence_notices(spark):
    lines = {"Released under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Her fishing license expired.": "unknown"}
    df = spark.createDataFrame([(i, "A line.\n" + t) for i, t in enumerate(lines)] + [(8, None), (9, "")], "doc_id long, text string")
    model = license_scan.train(spark)
    got = license_scan.scan(df, model).orderBy("doc_id").collect()
    assert [(r.paragraph, r.family) for r in got] == [(1, f) for f in lines.values()]
    assert license_scan.scan(df.limit(0), model).count() == 0


@pytest.fixture(scope="module")
def licence_families(spark):
    """The families found in each of some texts, by line."""
    model = license_scan.train(spark)

    def families(texts):
        found = defaultdict(dict)
        for r in license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect():
            found[r.doc_id][r.paragraph] = r.family
        return [found[i] for i in range(len(texts))]

    return families


def test_wrapped_licence_notices(licence_families):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at http://mozilla.org/MPL/2.0/."""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    texts = [f"Some title\n\n{t}\n\nThe end" for t in (mit, bsd, mpl, gpl)]
    got = licence_families([*texts, "first part\nReleased under the MIT License\nReleased under the BSD License\nlast part"])
    assert [g.get(2) for g in got[:4]] == ["mit", "bsd", "mpl", "gpl"]
    assert got[4] == {1: "mit", 2: "bsd"}


def test_licence_notices_inside_long_lines(licence_families):
    notices = {"Released under the MIT License": "mit", "Licensed under the Apache License, Version 2.0": "apache",
               "Released under the GPL version 3": "gpl", "Licensed under CC BY-NC 4.0": "cc-by-nc"}
    texts = [f"{prose(n)} {notice} {prose(40)}" for notice in notices for n in (300, 1000) for _ in range(5)]
    assert licence_families(texts) == [{0: family} for family in notices.values() for _ in range(10)]


def test_short_forms_of_licence_names(licence_families):
    texts = {"Released under GPLv3.": "gpl", "Available under CC BY-SA 4.0.": "cc-by-sa", "Distributed under the MPL 2.0.": "mpl"}
    assert licence_families([*texts, "Sie kam mit dem Zug."]) == [*({0: f} for f in texts.values()), {}]
