"""A toxicity score from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for it. The product
of two terms' vectors scores the pair, such as an insult next to the mention of a
group, which no sum of single weights can tell from the two words apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from libretto.session import shared_dir

#: At most so many labelled rows are learned from.
SAMPLE = 50_000
BUCKETS = 1 << 20
#: The machine sees the hashed terms whose number of toxic texts differs from chance by so
#: many standard deviations.
DEVIATIONS = 5
#: Beginnings of words, in letters. They tie inflected forms together.
STEMS = (4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed terms that matter and the machine that weighs them and their pairs.

    Without a machine every text gets the same score, ``share``.
    """

    terms: list[int]
    machine: FMClassificationModel | None
    share: float


def _terms(text: Column) -> Column:
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"))

    def hashed(word: Column) -> Column:
        return F.pmod(F.hash(word), F.lit(BUCKETS))

    # One pass over the words: Spark would split the text again for each further mention of them.
    return F.array_distinct(F.flatten(F.transform(
        words, lambda w: F.array(hashed(w), *[hashed(F.left(w, F.lit(n))) for n in STEMS]))))


def _features(rows: DataFrame, terms: list[int]) -> DataFrame:
    index = CountVectorizerModel.from_vocabulary([str(t) for t in terms], "terms", "features")
    known = F.array_intersect("terms", F.lit(terms))
    return index.setBinary(True).transform(rows.withColumn("terms", known.cast("array<string>")))


def _telling_terms(rows: DataFrame) -> list[Row]:
    """Terms that tell the classes of ``rows`` apart: ``term, n, toxic``, with numbers of texts."""
    n, toxic = rows.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == n:
        return []
    expected = F.col("n") * (toxic / n)
    # The deviance of a Poisson count. Unlike a plain difference it also holds for rare terms.
    surplus = F.sqrt(2 * (F.when(F.col("toxic") > 0, F.col("toxic") * F.log(F.col("toxic") / expected))
                          .otherwise(0) - F.col("toxic") + expected))
    return (rows.select("label", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
            .where(surplus > DEVIATIONS).collect())


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) which texts of ``documents`` are toxic.

    The machine learns from terms that stand out in toxic or in clean texts. Words that are
    toxic only together hardly do, as long as insults make other texts toxic. So terms are
    also searched for in the texts without any that is mostly toxic.

    If there are more than ``sample`` labelled rows, those whose hashed ``doc_id`` is
    least are used, which is a random choice that stays the same. Rows with a null
    label or id are ignored. If the labels tell no term of one class from the other,
    the model gives each text the share of toxic rows.
    """
    shared_dir(documents.sparkSession)
    chosen = (labels.select("doc_id", F.col("toxic").cast("double").alias("label"))
              .where("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    # Small enough to send along: it has at most `sample` rows of two numbers. Copies
    # count once, or their own words would look like signs of their class.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", _terms(F.col("text")).alias("terms")).distinct().checkpoint())
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    telling = _telling_terms(rows)
    insults = [r.term for r in telling if r.toxic > r.n / 2]
    if insults:
        telling += _telling_terms(rows.where(~F.arrays_overlap("terms", F.lit(insults))))
    terms = sorted({r.term for r in telling})
    if not terms:
        return ToxicityModel([], None, share)
    machine = FMClassifier(factorSize=4, maxIter=100, stepSize=0.1, regParam=1e-5, seed=1)
    return ToxicityModel(terms, machine.fit(_features(rows, terms).select("label", "features").coalesce(8)), share)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The chance that each whole text is toxic: ``document, score``, one row per input row.

    ``document`` holds all columns of the input. A null text is scored like an empty one.
    """
    rows = documents.select(F.struct("*").alias("document"), _terms(F.col("text")).alias("terms"))
    if model.machine is None:
        return rows.select("document", F.lit(model.share).alias("score"))
    return model.machine.transform(_features(rows, model.terms)).select(
        "document", vector_to_array("probability")[1].alias("score"))
