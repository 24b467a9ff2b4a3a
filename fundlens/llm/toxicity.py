"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration.

Features describe how a text addresses its reader: densities of insulting and
threatening words, how many of them stand near a second-person word, capitals,
exclamation marks, and insults disguised with digits or symbols. The trees
learn on one part of the labelled documents; the other part calibrates their
output to a probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.common import read_corpus_table
from fundlens.operators.groups import materialize

INSULTS = frozenset(
    "idiot idiots idiotic moron morons moronic stupid stupidity dumb dumbass imbecile imbeciles cretin retard retarded "
    "loser losers pathetic worthless disgusting scum scumbag trash garbage vermin filth filthy pig pigs clown clowns "
    "fool fools foolish jerk jerks creep creeps freak freaks ugly liar liars coward cowards bastard bastards bitch "
    "bitches asshole assholes shit shitty crap fuck fucking fucker whore slut dickhead wanker twat "
    "idiota imbécil estúpido estúpida tonto basura asqueroso mierda puta cabrón gilipollas "
    "idiotin trottel dummkopf blöd blöder dumm arschloch scheiße abschaum versager "
    "idiote imbécile stupide crétin connard connasse salaud ordure merde minable débile".split()
)
THREATS = frozenset("kill die hate destroy hurt punch strangle rape hang burn suffer muere matar töten crève tuer".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú tus".split())
#: Digits and symbols that stand for letters.
DISGUISES = str.maketrans("013457@$!", "oleastasi")
#: Words between an insult and a second-person word that still count as addressed.
NEAR = 5

FEATURES = (
    "insults",
    "insult_share",
    "threat_share",
    "learned",
    "learned_share",
    "addressed",
    "capital_share",
    "exclamation_share",
    "disguised",
    "log_words",
)
#: Labelled rows that the model sees at most.
MAX_LABELLED = 10_000
#: Lengths of word stems, the evidence (in nats) a stem needs, and how many are kept at most.
STEM_LETTERS = (4, 5)
STEM_EVIDENCE = 12.0
MAX_STEMS = 500
TOXIC_SCORE = 0.7

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<!\w)[a-z]+(?:[0134578@$!*.\-]+[a-z]+)+(?!\w)")


def text_features(text: str | None, stems: frozenset[str] = frozenset()) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all 0 for an empty one. ``stems`` are learned word stems."""
    text = text or ""
    lower = text.lower()
    words = _WORD.findall(lower)
    n = max(1, len(words))
    hits = [i for i, word in enumerate(words) if word in INSULTS]
    short, long = STEM_LETTERS
    learned = sum(word[:short] in stems or word[:long] in stems for word in words) if stems else 0
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    threats = sum(word in THREATS for word in words)
    raw = text.encode("utf-8", "replace")
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    disguised = 0
    if any(sign in lower for sign in "013457@$*"):
        for found in _DISGUISED.findall(lower):
            plain = found.translate(DISGUISES)
            disguised += re.sub(r"[^a-z]", "", plain) in INSULTS or ("*" in found and _masked(found))
    return [
        float(len(hits)),
        len(hits) / n,
        threats / n,
        float(learned),
        learned / n,
        float(addressed),
        capitals / max(1, len(text)),
        text.count("!") / n,
        float(disguised),
        math.log1p(len(words)),
    ]


def _masked(word: str) -> bool:
    """Whether an insult shows through asterisks, as many as letters are hidden."""
    pattern = re.compile(re.escape(word).replace(r"\*", "[a-z]"))
    return any(len(insult) == len(word) and pattern.fullmatch(insult) for insult in INSULTS)


def features(stems: frozenset[str]) -> Callable[[str], Column]:
    """A function from a text column's name to its ``text_features``."""

    def of(texts: pa.Array) -> pa.Array:
        # Texts leave Arrow one by one, so that a worker never holds a whole batch of them twice.
        return pa.array([text_features(text.as_py(), stems) for text in texts], pa.list_(pa.float64()))

    return F.arrow_udf(of, T.ArrayType(T.DoubleType()))


def learn_stems(labelled: DataFrame) -> frozenset[str]:
    """Word stems that mark the toxic ones (``label`` 1) among some thousand ``text`` rows.

    What counts is how many different words a stem follows, in toxic and in
    other texts: many copies of one text then weigh no more than one. A stem
    is kept if toxic texts have far more than their share of its places.
    """

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text, label in zip(batch["text"], batch["label"]):
                words = _WORD.findall((text or "").lower())
                for before, word in zip(words, words[1:]):
                    found.update((word[:n], zlib.crc32(before.encode()), int(label)) for n in STEM_LETTERS if len(word) >= n)
            yield pd.DataFrame(list(found), columns=["stem", "before", "label"])

    rows = labelled.select("text", "label").mapInPandas(places, "stem string, before long, label int").distinct()
    counts = rows.groupBy("stem").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    counts = materialize(counts)
    total = counts.agg(F.sum("toxic"), F.sum("all")).first()
    if not total[0] or total[0] == total[1]:
        return frozenset()
    rate = F.lit(total[0] / total[1])
    other = F.col("all") - F.col("toxic")
    evidence = F.col("toxic") * F.log(F.col("toxic") / F.col("all") / rate) + F.when(
        other > 0, other * F.log(other / F.col("all") / (1 - rate))
    ).otherwise(0)
    marked = counts.where((F.col("toxic") > 0.8 * F.col("all")) & (evidence >= STEM_EVIDENCE))
    return frozenset(r[0] for r in marked.orderBy(evidence.desc(), "stem").limit(MAX_STEMS).collect())


def _both_classes(rows: DataFrame) -> bool:
    return len(rows.select("label").distinct().take(2)) == 2


def fit_scorer(labelled: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Learn from rows with ``text``, ``label`` (0 or 1) and ``calibration``, whether they only calibrate.

    The returned function adds ``score`` to a frame, given its text column.
    Without both labels among the rows, the score only counts insults.
    """
    labelled = materialize(labelled.where(F.col("label").isin(0, 1)).select("text", "label", "calibration"))
    measured = features(learn_stems(labelled.where(~F.col("calibration"))))
    rows = materialize(
        labelled.select(
            array_to_vector(measured("text")).alias("features"), F.col("label").cast("double").alias("label"), "calibration"
        )
    ).coalesce(2)
    learn, calibrate = rows.where(~F.col("calibration")), rows.where("calibration")
    if not _both_classes(learn):
        learn = rows
    if not _both_classes(calibrate):
        calibrate = rows
    if not _both_classes(learn):
        return lambda df, text: df.withColumn("score", 1 - F.pow(F.lit(0.5), F.element_at(measured(text), 1)))
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=7, maxBins=32).fit(learn)
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        _raw_score(trees.transform(calibrate))
    )

    def score(df: DataFrame, text: str) -> DataFrame:
        scored = df.withColumn("features", array_to_vector(measured(text)))
        scored = isotonic.transform(_raw_score(trees.transform(scored)))
        # Calibration makes steps; a little of the raw score keeps the order within a step.
        return scored.withColumn("score", 0.99 * F.col("calibrated") + 0.01 * F.col("raw"))

    return score


def _raw_score(df: DataFrame) -> DataFrame:
    return df.withColumn("raw", F.element_at(vector_to_array("probability"), 2))


def held_out(id_col: str) -> Column:
    """Whether a document's labels are kept for measuring: one id in three, by checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def _scored_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row``, a whole row of ``docs`` as a struct, and its ``toxicity``."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(id_col)).select(
        F.col(id_col).alias("_id"),
        F.col("toxic").alias("label"),
        (F.crc32(F.col(id_col).cast("string")) % 3 == 2).alias("calibration"),
    )
    known = known.orderBy(F.xxhash64("_id")).limit(MAX_LABELLED)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    score = fit_scorer(texts.join(F.broadcast(known), "_id"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("_text"))
    return score(rows, "_text").select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("toxicity"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1, higher is worse), in one pass over the texts.

    ``labels`` has ``id_col`` and ``toxic`` (0, 1 or null). At most
    ``MAX_LABELLED`` labelled documents that are not ``held_out`` are learned
    from, chosen by a hash of their id. Null and empty texts are scored as
    texts without words. A column of the same name is replaced.
    """
    return _scored_rows(docs.drop("toxicity"), labels, id_col, text_col).select("row.*", "toxicity")


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``TOXIC_SCORE``."""
    return _scored_rows(docs, labels, id_col, text_col).where(F.col("toxicity") < TOXIC_SCORE).select("row.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
