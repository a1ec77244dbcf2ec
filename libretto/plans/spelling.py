"""Names that probably differ only in spelling."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from libretto.session import shared_dir

#: The columns that reports group by.
FIELDS = ("program_name", "degree_type", "activity_name", "nationality")
#: Shorter words are too often different words that look alike.
SHORTEST = 5
PAIR = ["field", "value_a", "value_b", "kind", "n_a", "n_b"]


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFD", text))


def folded(text: Column) -> Column:
    """A text without accents, case, punctuation and superfluous blanks."""
    plain = F.lower(F.regexp_replace(_decomposed(text), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))


def _one_letter_off(a: str, b: str) -> Column:
    """One letter inserted, missing or replaced, or two neighbours swapped."""
    swapped = F.expr(f"length({a}) = length({b}) and exists(sequence(1, length({a}) - 1), i -> {b} = concat("
                     f"left({a}, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2)))")
    return (F.col(a) != F.col(b)) & ((F.levenshtein(a, b) == 1) | swapped)


def _pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of different values that agree in ``keys``, the lesser value first."""
    others = [c for c in rows.columns if c not in keys]
    a, b = (rows.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in others]) for side in "ab")
    return a.join(b, keys).where("value_a < value_b")


def spelling_variants(tables: list[DataFrame]) -> DataFrame:
    """Pairs of names in ``tables`` that people may want to merge, with their numbers of rows.

    ``kind`` is "form" for names that differ in case, accents, blanks or punctuation, and
    "typo" for those with one letter wrong in one longer word. Two such words become equal
    once one letter at most is left out of each. So names are joined by what is left, and
    only those pairs are compared letter by letter.
    """
    shared_dir(tables[0].sparkSession)
    counts = [table.groupBy(F.lit(field).alias("field"), F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("n"))
              for table in tables for field in FIELDS if field in table.columns]
    values = (reduce(DataFrame.unionByName, counts).where("value is not null")
              .groupBy("field", "value").agg(F.sum("n").alias("n"))
              .withColumn("folded", folded(F.col("value"))).where("folded <> ''").checkpoint())
    forms = _pairs(values, ["field", "folded"]).withColumn("kind", F.lit("form"))
    words = (values.withColumn("words", F.split("folded", " "))
             .select("field", "value", "n", "words", F.posexplode("words").alias("at", "word"))
             .where((F.length("word") >= SHORTEST) & F.col("word").rlike(r"^\p{L}+\z"))
             .withColumn("others", F.expr("concat_ws(' ', transform(words, (w, i) -> if(i = at, '', w)))"))
             .withColumn("rest", F.explode(F.expr(
                 "array_distinct(transform(sequence(0, length(word)), i -> if(i = 0, word, "
                 "concat(left(word, i - 1), substr(word, i + 1)))))"))).drop("words"))
    typos = (_pairs(words, ["field", "at", "others", "rest"]).where(_one_letter_off("word_a", "word_b"))
             .withColumn("kind", F.lit("typo")))
    return forms.select(PAIR).unionByName(typos.select(PAIR).distinct())
