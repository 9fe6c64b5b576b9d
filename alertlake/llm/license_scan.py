"""Find licence notices in text and name their family.

A logistic regression over word unigrams and bigrams is trained on customary notices and on sentences that only speak
of licences, denials among them. Its probabilities are calibrated on notices it was not fitted on. A prediction is then
confirmed by comparison with the family's templates, its names and customary texts: the passage must hold most of the
word pairs of one. Everything else is ``unknown``. Scoring is a join of n-grams with the model's few thousand weights,
and equal passages are scored once.

Passages are sentences, and overlapping windows of long ones, so that the prose around a notice does not drown it. A
sentence may go on over the next lines, as notices wrapped at a fixed width do, but not over a blank line.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.license_notices import NOTICES, OTHER, TEMPLATES
from alertlake.llm.storage import stored
from alertlake.llm.text import column

UNKNOWN = "unknown"

# Every notice speaks of at least one of these; other passages are not scored. MIT in lower case is a common German word.
CUES = (
    r"(?i)licen[cs]|copyright|permission|redistribut|warrant|creative\s+commons|\b[al]?gpl(?:\b|[-v]?\d)|\bcc[ -]by\b"
    r"|\b[me]pl(?:\b|[-v]?\d)|\b(?:mozilla|eclipse)\s+public\b|\bapache(?:\b|[-v]?\d)|\bbsd\b|(?-i:\b(?:MIT|ISC)\b)"
    r"|\bcc0\b|\bpublic\s+domain\b"
)

# Where a sentence ends: at white space after its mark, but not inside "v. 2.0".
SENTENCE_END = r"(?<=[.!?;])\s++(?!\d)"

# Words of a window, and from one window's start to the next. Each notice lies in some window whole or nearly so.
WINDOWS = ((16, 4), (60, 12))

# A notice wrapped at a fixed width is looked for in a line and this many after it.
LINES_AHEAD = 11

# Candidates for the number by which scores are divided before they become probabilities.
TEMPERATURES = (0.25, 0.5, 1.0, 1.5, 2.5)


@dataclass(frozen=True)
class Model:
    families: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: dict[int, tuple[float, ...]]  # by the n-gram's hash; n-grams without weight are left out
    temperature: float


def train(spark: SparkSession, notices: dict[str, list[str]] = NOTICES, other: list[str] = OTHER) -> Model:
    """Fit the classifier on labelled paragraphs; about every third one only serves to calibrate it first."""
    families = (UNKNOWN, *sorted(notices))
    labelled = [(k, t) for k, f in enumerate(families) for t in ([*other] if f == UNKNOWN else notices[f])]
    rows = _table(spark, [{"label": k, "paragraph": t, "held": zlib.crc32(t.encode()) % 3 == 2} for k, t in labelled],
                  "label double, paragraph string, held boolean")
    temperature = 1.0
    if len(labelled) >= 3 * len(families):
        draft = _fitted(rows.where("not held"), families, 1.0)
        tested = rows.where("held").select("label", "paragraph")
        losses = {t: _loss(tested, _with_temperature(draft, t)) for t in TEMPERATURES}
        temperature = min(losses, key=losses.get)
    return _fitted(rows, families, temperature)


def scan(
    docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text",
    min_probability: float = 0.5, min_overlap: float = 0.6, templates: dict[str, list[str]] = TEMPLATES,
) -> DataFrame:
    """One row per line that speaks of a licence: doc_id, paragraph (the line, from 0), family, probability, overlap.

    A notice that goes on over several lines is reported at the last line from which it is whole; its other lines have
    rows of their own if they speak of a licence. ``family`` is ``unknown`` if the most likely class of every passage
    is, if its probability is below ``min_probability``, or if no template of the family has ``min_overlap`` of its
    word pairs in the passage. Null and empty texts have no row; repeated rows give repeated results.
    """
    raw = column(text).cast("string")
    lines = docs.where(raw.rlike(CUES)).select(
        column(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.posexplode(_with_next(F.split(raw, "\n"))).alias("paragraph", "line")
    ).select("doc_id", "row", "paragraph", "line.*").where(
        F.col("content").rlike(CUES) | F.coalesce(F.col("wrapped").rlike(CUES), F.lit(False)))
    passages = lines.select("doc_id", "row", "paragraph", F.explode(F.concat(
        F.transform(F.flatten(F.transform(F.split("content", SENTENCE_END), _windows)), lambda p: F.struct(
            F.lit(True).alias("own"), p.alias("passage"), F.lit(None).cast("string").alias("rest"))),
        F.transform(_windows(F.col("wrapped")), lambda p, i: F.struct(
            F.lit(False).alias("own"), p.alias("passage"), F.when(i == 0, F.col("rest")).alias("rest"))),
    )).alias("part")).select("doc_id", "row", "paragraph", "part.*")
    found = stored(passages, "license_scan")
    distinct = stored(found.select("passage").distinct(), "license_scan")
    best = probabilities(distinct.withColumnRenamed("passage", "paragraph"), model).groupBy("paragraph").agg(
        F.max_by(F.struct("family", "probability"), F.struct("probability", "family")).alias("best")
    ).select(F.col("paragraph").alias("passage"), "best.*")

    known = _table(docs.sparkSession, [{"family": f, "notice": t} for f in templates for t in templates[f]], "family string, notice string")
    pairs = known.select("family", "notice", _ngrams("notice", 2).alias("pairs"))
    shared = F.coalesce(F.size(F.array_intersect("pairs", "held")) / F.size("pairs"), F.lit(0.0))
    compared = best.withColumn("held", F.array_union(_ngrams("passage", 1), _ngrams("passage", 2))).join(F.broadcast(pairs), "family", "left").groupBy("passage").agg(
        F.first("family").alias("family"), F.first("probability").alias("probability"), F.max(F.struct(shared.alias("overlap"), "notice")).alias("nearest")
    ).select("passage", "family", "probability", "nearest.*")
    sure = (F.col("family") != UNKNOWN) & (F.col("probability") >= min_probability) & (F.col("overlap") >= min_overlap)
    verdicts = stored(compared.select("passage", F.struct(
        sure.alias("named"), "overlap", "probability", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "notice"
    ).alias("verdict")), "license_scan")
    judged = found.join(verdicts, "passage").groupBy("row", "paragraph").agg(
        F.first("doc_id").alias("doc_id"), F.max(F.when(F.col("own"), F.col("verdict"))).alias("own"), F.max("verdict").alias("best"),
        F.max("rest").alias("rest"),
    ).withColumn("notice", F.col("best.notice"))
    # Whether the next lines alone hold as much of the notice.
    pairs, held = _ngrams("notice", 2), F.array_union(_ngrams("rest", 1), _ngrams("rest", 2))
    further = F.col("rest").isNotNull() & (F.size(F.array_intersect(pairs, held)) / F.size(pairs) >= F.col("best.overlap"))
    chosen = F.when(F.col("own.named"), F.col("own")).when(F.col("best.named") & ~further, F.col("best")).otherwise(F.col("own"))
    return judged.select("doc_id", "paragraph", chosen.alias("verdict")).where("verdict is not null").select(
        "doc_id", "paragraph", "verdict.family", "verdict.probability", "verdict.overlap"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _with_next(lines: Column) -> Column:
    """Each line as ``content``, and its last sentence as ``wrapped`` if that goes on in the next lines, else null.

    ``rest`` is the part of that sentence in the next lines.
    """

    def wrapped(line: Column, after: Column) -> Column:
        # A line without letters or digits parts paragraphs, also inside a comment block.
        block = F.get(F.split(F.concat(F.lit("\n"), after), r"\n[^\p{L}\p{N}\n]*\n"), F.lit(0))
        start = F.element_at(F.split(line, SENTENCE_END), -1)
        words = F.slice(F.split(F.trim(F.regexp_replace(block, r"\s+", " ")), " "), 1, WINDOWS[-1][0])
        rest = F.get(F.split(F.array_join(words, " "), SENTENCE_END), F.lit(0))
        goes_on = ~line.rlike(r"(?:[.!?;]|^)\s*$") & (F.trim(block) != "")
        return F.struct(line.alias("content"), F.when(goes_on, F.concat_ws(" ", start, rest)).alias("wrapped"), F.when(goes_on, rest).alias("rest"))

    return _let(lines, lambda all_: F.transform(all_, lambda line, i: wrapped(line, F.array_join(F.slice(all_, i + 2, LINES_AHEAD), "\n"))))


def _windows(sentence: Column) -> Column:
    """The passages of a sentence that hold a cue: all of it if it is short, and its overlapping windows."""

    def cut(words: Column, size: int, step: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + step, F.lit(1)), F.lit(step))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " "))

    def passages(words: Column) -> Column:
        return F.array_distinct(F.filter(F.concat(*[cut(words, *w) for w in WINDOWS]), lambda p: p.rlike(CUES)))

    return F.when(sentence.rlike(CUES), _let(F.split(F.trim(sentence), r"\s+"), passages)).otherwise(F.array().cast("array<string>"))


def probabilities(paragraphs: DataFrame, model: Model) -> DataFrame:
    """Each row of ``paragraphs`` (``paragraph`` and any others, distinct) once per family, with its probability."""
    spark = paragraphs.sparkSession
    weights = _table(spark, [{"gram": g, "weights": w} for g, w in model.weights.items()], "gram long, weights array<double>")
    names = paragraphs.columns
    grams = paragraphs.select("*", F.explode_outer(_hashes("paragraph")).alias("gram")).join(F.broadcast(weights), "gram", "left")
    size = range(len(model.families))
    summed = grams.groupBy(*names).agg(*[F.coalesce(F.sum(F.get("weights", F.lit(k))), F.lit(0.0)).alias(f"w{k}") for k in size])
    powers = F.array(*[F.exp((F.col(f"w{k}") + model.intercepts[k]) / model.temperature) for k in size])
    total = F.aggregate("powers", F.lit(0.0), lambda a, b: a + b)
    shares = summed.select(*names, powers.alias("powers")).select(*names, total.alias("total"), F.posexplode("powers").alias("class", "power"))
    return shares.select(*names, "class", F.get(F.array(*[F.lit(f) for f in model.families]), "class").alias("family"),
                         (F.col("power") / F.col("total")).alias("probability"))


def _fitted(rows: DataFrame, families: tuple[str, ...], temperature: float) -> Model:
    labelled = stored(rows.select("label", _hashes("paragraph").cast("array<string>").alias("grams")).coalesce(1), "license_scan")
    # The n-grams of the few notices to learn from, in a fixed order.
    grams = [r.gram for r in labelled.select(F.explode("grams").alias("gram")).distinct().orderBy("gram").collect()]
    vectors = CountVectorizerModel.from_vocabulary(grams, inputCol="grams", outputCol="features").transform(labelled)
    fitted = LogisticRegression(family="multinomial", regParam=0.003, elasticNetParam=0.2, standardization=False, maxIter=100).fit(vectors)
    matrix = fitted.coefficientMatrix.toArray()
    used = matrix.any(axis=0).nonzero()[0]
    return Model(families, tuple(fitted.interceptVector.toArray().tolist()), {int(grams[i]): tuple(matrix[:, i].tolist()) for i in used}, temperature)


def _with_temperature(model: Model, temperature: float) -> Model:
    return Model(model.families, model.intercepts, model.weights, temperature)


def _loss(tested: DataFrame, model: Model) -> float:
    right = probabilities(tested, model).where(F.col("class") == F.col("label"))
    return right.agg(F.avg(-F.log(F.greatest("probability", F.lit(1e-12))))).first()[0]


def _words(text: str) -> Column:
    """Words and numbers, apart also in names such as GPLv3 or BSD-2-Clause; "licence" is read as "license"."""
    plain = F.replace(F.lower(F.col(text)), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(plain, F.lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)*"), F.lit(0))


def _ngrams(text: str, size: int) -> Column:
    """The distinct runs of ``size`` words."""
    return _let(_words(text), lambda words: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))), lambda i: F.array_join(F.slice(words, i, size), " ")
    )))


def _hashes(text: str) -> Column:
    """Hashes of the distinct words and word pairs."""
    return F.transform(F.array_union(_ngrams(text, 1), _ngrams(text, 2)), lambda g: F.xxhash64(g))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values of the program, made without Python on the executors."""
    packed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{', '.join(p.strip().replace(' ', ': ', 1) for p in schema.split(','))}>>")
    return spark.range(1).select(F.explode(packed).alias("row")).select("row.*")
