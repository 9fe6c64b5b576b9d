"""Licence families of notices whose wording the classifier was not trained on."""

from collections import Counter

import pytest

from alertlake.llm import license_notices, license_scan

# Made-up notices: phrases and spellings that the training data do not hold.
NAMES = {
    "mit": ["MIT licence", "MIT/Expat License"],
    "apache": ["Apache License v2.0", "Apache-2.0 licence"],
    "gpl": ["GNU GPL v3", "GPL-3.0-or-later"],
    "lgpl": ["GNU LGPL v2", "LGPL-2.1"],
    "agpl": ["GNU AGPL v3", "AGPL-3.0"],
    "bsd": ["3-clause BSD licence", "BSD-3-Clause"],
    "mpl": ["Mozilla Public Licence 2.0", "MPL-2.0"],
    "epl": ["Eclipse Public Licence", "EPL v1.0"],
    "isc": ["ISC licence", "ISC-style license"],
    "boost": ["Boost Software Licence", "Boost Software License 1.0"],
    "cc-by": ["CC BY 3.0", "Creative Commons Attribution 3.0 licence"],
    "cc-by-sa": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0 licence"],
    "cc-by-nc": ["CC BY-NC 3.0", "Creative Commons Attribution-NonCommercial 3.0 licence"],
    "cc-by-nd": ["CC BY-ND 3.0", "Creative Commons Attribution-NoDerivatives 3.0 licence"],
    "public-domain": ["CC0 1.0 Universal", "CC0-1.0"],
}
GRANTS = [
    "Everything in this directory is shared under the {}.",
    "Contributions are accepted under the {}.",
    "This software is provided under {}",
    "# Licence: {}",
    "Our data set may be reused under the {}.",
    "(c) 2019 J. Doe. Made available under the {}.",
    "The plugin is free software, released under {}.",
]
DENIALS = [
    "Sadly the engine is not available under the {}.",
    "The firm never released its tools under the {}.",
    "The code isn't distributed under the {}.",
    "A short history of the {} was printed in the paper.",
]


@pytest.fixture(scope="module")
def found(spark):
    """(expected, found) family of every held-out sentence."""
    sentences = [(family, p.format(n)) for family, names in NAMES.items() for n in names for p in GRANTS]
    sentences += [("unknown", p.format(n)) for names in NAMES.values() for n in names for p in DENIALS]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(sentences)], "doc_id long, text string")
    named = {r.doc_id: r.family for r in license_scan.scan(docs, license_scan.train(spark)).collect()}
    return [(family, named.get(i, "unknown")) for i, (family, _) in enumerate(sentences)]


def test_precision_and_recall_of_each_family(found):
    expected, named, right = Counter(e for e, _ in found), Counter(f for _, f in found), Counter(e for e, f in found if e == f)
    figures = {family: (round(right[family] / max(named[family], 1), 2), round(right[family] / expected[family], 2)) for family in expected}
    assert sum(expected[f] for f in NAMES) >= 200
    weak = {family: f for family, f in figures.items() if min(f) < 0.7}
    assert not weak, (weak, figures)


def test_every_training_notice_is_looked_at(spark):
    texts = [t for notices in license_notices.NOTICES.values() for t in notices]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert rows.where(~rows.text.rlike(license_scan.CUES)).collect() == []


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "Released under the MIT License.", "x", 1.0)] * 2 + [(2, None, "y", 2.0), (3, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string, probability double")
    got = license_scan.scan(docs, license_scan.train(spark)).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in got] == [(1, 0, "mit")] * 2
