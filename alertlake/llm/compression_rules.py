"""Quality rules from how well a text compresses, beside basic word and line counts.

Prose of a given length compresses to a narrow band of ratios. Text far below its band repeats itself, text far
above it is noise such as encoded data. The ratio falls with length, so each length has its own limits, taken from
the ratios that most documents of that length have. The whole text is judged first and then each of its chunks, which
finds a document that is only partly prose.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.text import Bytes, column, map_texts, text_hash

FIELDS = [
    ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
    ("n_repeat_words", "long"), ("base_failed", "boolean"), ("ratio", "double"), ("bad_chunk_share", "double"),
    ("kept", "boolean"),
]

# Length classes to a doubling of the length, and steps to a ratio of 1, in which usual ratios are counted.
CLASSES = 2
BINS = 1000


@dataclass(frozen=True)
class Limits:
    """Compressed size over size that texts below ``below_bytes`` bytes may have."""

    below_bytes: int
    lowest: float
    highest: float


# Wide limits around the ratios of natural prose at zstandard level 3; lists and tables of words pass. They hold for
# every corpus. The more texts of a length it has, the closer the limits move to what is usual for them.
BANDS = (
    Limits(500, 0.35, 1.00),
    Limits(1_000, 0.32, 0.88),
    Limits(2_000, 0.29, 0.80),
    Limits(4_000, 0.26, 0.74),
    Limits(8_000, 0.23, 0.70),
    Limits(16_000, 0.21, 0.68),
    Limits(64_000, 0.19, 0.68),
    Limits(1 << 62, 0.17, 0.68),
)


@dataclass(frozen=True)
class Usual:
    """Ratios between which the densest half of a corpus lies, by the binary logarithm of the length, and how much each
    counts against the wide limits: nearly 1 for a length with many texts, 0 for one without."""

    log_bytes: tuple[float, ...] = ()
    lowest: tuple[float, ...] = ()
    highest: tuple[float, ...] = ()
    weight: tuple[float, ...] = ()


@dataclass(frozen=True)
class Rules:
    bands: Sequence[Limits] = BANDS
    chunk_bytes: int = 4096  # longest chunk; shorter texts are cut in four, but not below least_chunk_bytes
    least_chunk_bytes: int = 512
    max_bad_chunk_share: float = 0.3
    # How many widths of the densest half a ratio may lie below and above it. Texts of several languages or subjects
    # lie a little above, noise far above.
    margin_below: float = 2.0
    margin_above: float = 5.0
    least_width: float = 0.01
    wide_texts: int = 10  # the wide limits count as much as so many different texts of a length
    min_words: int = 50
    max_repeat_percent: int = 50
    level: int = 3


def usual_ratios(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> Usual:
    """The usual compression ratios of a corpus by length. Copies count once, so that a large group of them has no weight."""
    hashed = docs.select(column(text).alias("text"), text_hash(text).alias("hash"))
    measured = map_texts(hashed, "text", ["hash"], [("size", "long"), ("ratio", "double")], lambda texts: _ratios(texts, rules))
    distinct = measured.where("size > 0").select("document.hash", "size", "ratio").distinct()
    counts = distinct.groupBy(
        F.floor(F.log2("size") * CLASSES).alias("class"), F.floor(F.col("ratio") * BINS).alias("bin")
    ).count().orderBy("class", "bin").toPandas()
    halves = {number: (*_densest_half(rows["bin"].to_numpy(), rows["count"].to_numpy()), rows["count"].sum())
              for number, rows in counts.groupby("class")}
    if not halves:
        return Usual()
    classes = np.arange(min(halves) - 1, max(halves) + 2)
    low, high, texts = (np.array([halves[c][i] for c in sorted(halves)]) for i in range(3))
    weight = np.zeros(len(classes))
    weight[np.isin(classes, sorted(halves))] = texts / (texts + rules.wide_texts)
    columns = ((classes + 0.5) / CLASSES, np.interp(classes, sorted(halves), low), np.interp(classes, sorted(halves), high), weight)
    return Usual(*(tuple(c.tolist()) for c in columns))


def judge(
    docs: DataFrame, text: str = "text", carry: Sequence[str] = ("doc_id",), rules: Rules = Rules(), usual: Usual | None = None
) -> DataFrame:
    """Every document with its counts, its compression ratios and whether the rules keep it.

    ``usual`` are the ratios to compare with, by default those of ``docs``, which are measured first.
    Result: ``document`` (the carried columns) and the columns of ``FIELDS``. A null text counts as empty: no
    words, ratio 0, not kept. Repeated rows are judged one by one, and an empty table gives an empty result.
    """

    known = usual_ratios(docs, text, rules) if usual is None else usual

    def compute(texts: pa.Array) -> list:
        words, chars, symbols = _word_counts(texts)
        repeats = _repeated_words(texts)
        failed = (words < rules.min_words) | (100 * repeats > rules.max_repeat_percent * words)
        lengths, ratio = _ratios(texts, rules)
        bad = _bad_chunk_share(texts, rules, known)
        fits = _within(lengths, ratio, rules, known) & (bad <= rules.max_bad_chunk_share)
        return [words, chars, symbols, _duplicate_lines(texts), repeats, failed, ratio, bad, fits & ~failed]

    return map_texts(docs, text, carry, FIELDS, compute)


def kept_documents(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    return judge(docs, text, docs.columns, rules).where("kept").select("document.*")


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, their code points, and symbol characters of each text."""
    flat = Bytes(texts)
    space = (flat.data == 32) | ((flat.data >= 9) & (flat.data <= 13))
    starts = ~space
    firsts = flat.offsets[:-1][flat.offsets[:-1] < len(flat.data)]
    begins = starts.copy()
    begins[1:] &= space[:-1]
    begins[firsts] = starts[firsts]
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    return flat.count(begins), flat.count(starts & ((flat.data & 0xC0) != 0x80)), flat.count(symbol[flat.data])


def _repeated_words(texts: pa.Array) -> np.ndarray:
    """Words of each text that lie in a window of three words found more than once in it."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words, parents = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(words), 0)
    words, parents = words.filter(filled), parents[filled.to_numpy(zero_copy_only=False)]
    if len(words) < 3:
        return np.zeros(len(texts), np.int64)
    coded = words.dictionary_encode()
    codes, distinct = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    pairs = codes[:-2] * distinct + codes[1:-1]
    if distinct >= 1 << 21:  # three codes no longer fit 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * distinct + codes[2:]
    inside = np.flatnonzero(parents[:-2] == parents[2:])
    again = inside[_repeated(windows[inside], parents[inside])]
    marked = np.zeros(len(words), bool)
    for k in range(3):
        marked[again + k] = True
    return np.bincount(parents[marked], minlength=len(texts)).astype(np.int64)


def _repeated(keys: np.ndarray, parents: np.ndarray, first: bool = True) -> np.ndarray:
    """Positions whose key occurs more than once in its text; without ``first``, only those after the first one."""
    order = np.argsort(keys, kind="stable")  # parents ascend, so equal keys of one text end up side by side
    same = (keys[order][1:] == keys[order][:-1]) & (parents[order][1:] == parents[order][:-1])
    hit = np.zeros(len(keys), bool)
    hit[order[1:]] = same
    if first:
        hit[order[:-1][same]] = True
    return np.flatnonzero(hit)


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    split = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    lines, parents = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(pc.ascii_trim(lines, " \t\n\x0b\x0c\r")), 0)
    codes = lines.filter(filled).dictionary_encode().indices.to_numpy()
    parents = parents[filled.to_numpy(zero_copy_only=False)]
    return np.bincount(parents[_repeated(codes, parents, first=False)], minlength=len(texts)).astype(np.int64)


def _densest_half(bins: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """The narrowest range of ratios with at least half of the texts. Junk of any kind does not move it while it is rarer."""
    ends = np.cumsum(counts)
    last = np.searchsorted(ends, ends - counts + ends[-1] / 2)
    first = np.flatnonzero(last < len(bins))
    best = first[np.argmin(bins[last[first]] - bins[first])]
    return float(bins[best]) / BINS, float(bins[last[best]] + 1) / BINS


def _within(lengths: np.ndarray, ratios: np.ndarray, rules: Rules, usual: Usual) -> np.ndarray:
    """Whether each ratio is one that prose of that many bytes has."""
    band = np.searchsorted([b.below_bytes for b in rules.bands], lengths, "right")
    lowest = np.array([b.lowest for b in rules.bands])[band]
    highest = np.array([b.highest for b in rules.bands])[band]
    if usual.log_bytes:
        logs = np.log2(np.maximum(lengths, 1))
        low, high = np.interp(logs, usual.log_bytes, usual.lowest), np.interp(logs, usual.log_bytes, usual.highest)
        width = np.maximum(high - low, rules.least_width)
        weight = np.interp(logs, usual.log_bytes, usual.weight)
        lowest = lowest + weight * np.maximum(low - rules.margin_below * width - lowest, 0)
        highest = highest - weight * np.maximum(highest - high - rules.margin_above * width, 0)
    return (ratios >= lowest) & (ratios <= highest)


def _compressor(rules: Rules) -> Callable:
    return zstandard.ZstdCompressor(level=rules.level, write_content_size=False).compress


def _ratios(texts: pa.Array, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each text and its compression ratio, 0 for an empty one."""
    compress = _compressor(rules)
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    packed = [len(compress(value.as_buffer())) if n else 0 for value, n in zip(texts, lengths)]
    return lengths, np.array(packed, float) / np.maximum(lengths, 1)


def _bad_chunk_share(texts: pa.Array, rules: Rules, usual: Usual) -> np.ndarray:
    """Share of each text's bytes that lie in chunks outside the limits of their length.

    A text is cut into equal chunks without a remainder. One too short to be cut is its own chunk.
    """
    compress = _compressor(rules)
    parents, lengths, packed = [], [], []
    for i, value in enumerate(texts):
        view = memoryview(value.as_buffer())
        parts = max(-(-len(view) // rules.chunk_bytes), min(4, len(view) // rules.least_chunk_bytes), 1)
        cuts = [len(view) * k // parts for k in range(parts + 1)]
        for start, end in zip(cuts, cuts[1:]):
            parents.append(i)
            lengths.append(end - start)
            packed.append(len(compress(view[start:end])))
    sizes = np.array(lengths, np.int64)
    outside = ~_within(sizes, np.array(packed, float) / np.maximum(sizes, 1), rules, usual)
    total = np.bincount(parents, sizes, len(texts))
    return np.bincount(parents, sizes * outside, len(texts)) / np.maximum(total, 1)
