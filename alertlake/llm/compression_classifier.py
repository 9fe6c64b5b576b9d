"""Text quality from how much better a dictionary of good text compresses a document than one of bad text.

Two zstandard dictionaries are built from labelled examples. A document is compressed with each; the difference of
the two sizes, over the document's length, says which examples it resembles. A logistic curve, fitted on examples
that neither dictionary has seen, turns the difference into a probability. Text that compresses to almost nothing
leaves no room for a difference, so the curve also depends on the compressed size itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import stored
from alertlake.llm.text import column, map_texts

# Training takes at most this many examples of each class, chosen by the hash of their text, of at most this size.
EXAMPLES = 3000
EXAMPLE_BYTES = 50_000
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", good: str = "good",
        examples: int = EXAMPLES) -> Model:
    """Build both dictionaries and the score curve from ``docs`` and the boolean column ``good`` that ``labels`` gives ids.

    At most ``examples`` texts of each class are brought to the driver. Rows without a text or a label are left out.
    With no examples of a class its dictionary is empty; with no examples at all every score is one half.
    """
    # Labels meet hashes of the texts; only the chosen texts themselves ever move.
    texts = docs.select(column(doc_id).alias("id"), F.xxhash64(column(text)).alias("hash"), column(text).alias("text"))
    texts = texts.where(F.octet_length("text").between(1, EXAMPLE_BYTES))
    marks = labels.select(column(doc_id).alias("id"), column(good).cast("boolean").alias("good")).where("good is not null")
    known = stored(texts.select("id", "hash").join(marks, "id").select("hash", "good"), "labelled_texts")
    taken = _examples(texts, known, examples)
    # Every third example is kept back to fit the curve.
    good_dictionary, bad_dictionary = (_dictionary([t for i, t in enumerate(taken[c]) if i % 3]) for c in (True, False))
    held = [(t, c) for c in (True, False) for t in taken[c][::3]]
    if not held:
        return Model(good_dictionary, bad_dictionary, (0.0,) * 7)
    seen = _features(pa.array([t for t, _ in held], pa.large_binary()), good_dictionary, bad_dictionary)
    answers = np.array([c for _, c in held], float)
    return Model(good_dictionary, bad_dictionary, tuple(_logistic(seen, answers, _class_weights(known, answers))))


def score(docs: DataFrame, model: Model, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``document`` (the carried columns) and ``score``, the probability from 0 to 1 that the text is good.

    Whole texts are compressed. A null or empty text scores like a text that both dictionaries compress equally.
    """

    def compute(texts: pa.Array) -> list:
        return [_probability(_features(texts, model.good, model.bad), np.array(model.weights))]

    return map_texts(docs, text, carry, [("score", "double")], compute)


def _examples(texts: DataFrame, known: DataFrame, most: int) -> dict[bool, list[bytes]]:
    """Of each class the distinct texts with the smallest hashes, in the order of their hashes."""
    chosen = {
        c: [r["hash"] for r in known.where(F.col("good") == c).select("hash").distinct().orderBy("hash").limit(most).collect()]
        for c in (True, False)
    }
    wanted = texts.sparkSession.createDataFrame([(h,) for h in sorted({*chosen[True], *chosen[False]})], "hash long")
    found = texts.join(F.broadcast(wanted), "hash").dropDuplicates(["hash"]).select("hash", "text").collect()
    by_hash = {r["hash"]: r["text"].encode() for r in found}
    return {c: [by_hash[h] for h in hashes] for c, hashes in chosen.items()}


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: the text itself serves
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _features(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    lengths = np.maximum(pc.binary_length(texts).to_numpy(zero_copy_only=False), 1)
    buffers = [t.as_buffer() for t in texts]
    sizes = []
    for data in (good, bad):
        known = zstandard.ZstdCompressionDict(data) if data else None
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False).compress
        sizes.append(np.array([len(compress(b)) for b in buffers], float))
    better = np.clip((sizes[1] - sizes[0]) / lengths, -0.5, 0.5) * 10
    packed = np.clip((sizes[0] + sizes[1]) / 2 / lengths, 0, 1.5)
    size = np.log(lengths) / 5
    return np.stack([np.ones(len(lengths)), better, packed, packed ** 2, size, packed * size, better * size], axis=1)


def _class_weights(rows: DataFrame, answers: np.ndarray) -> np.ndarray:
    """Weights that restore the classes' true shares, of which the examples hold equal numbers at most."""
    counts = dict(rows.groupBy("good").count().collect())
    total = sum(counts.values())
    return np.array([counts[bool(a)] / total / np.mean(answers == a) for a in answers])


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _logistic(features: np.ndarray, answers: np.ndarray, importance: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty, which keeps separable classes finite."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = _probability(features, weights)
        slope = features.T @ (importance * (p - answers)) + penalty * weights
        curve = (features * (importance * p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
