"""Toxicity: an ordinal model grades how severely toxic a text is, from 0 (not at all) to 3.

The model is a cumulative link: one weight per term, shared by all grades, and an ordered
threshold for each grade. It is fitted as a logistic regression over every labelled
document repeated once per threshold, where the label says whether its grade reaches it. Terms
are the words of a text and their first four letters, which also catch inflected and compounded
forms, each counted once per text.

Labels say only toxic or not, so a toxic document's training grade comes from how many distinct
telling terms it holds. Training uses a random part of the labelled documents of a size that
is a parameter; every document is scored, over its whole text. Null or empty texts have no terms
and get the score of a text without evidence. Without labels, or with labels of one class
only, there is nothing to tell texts apart by: every document then has severity 0 and none is toxic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.storage import stored

STEM_LETTERS = 4

#: Distinct telling terms from which on a toxic document has grade 2, and grade 3.
GRADE_TERMS = (4, 8)
GRADES = (1, 2, 3)


def terms(text: Column) -> Column:
    """Distinct words in lower case, and distinct stems marked by a star."""
    found = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    found = F.array_remove(found, "")
    return F.concat(found, F.array_distinct(F.transform(found, lambda x: F.concat(F.substring(x, 1, STEM_LETTERS), F.lit("*")))))


def mark(grade: int) -> str:
    """A term that no text can hold, which stands for a grade's threshold."""
    return f"#{grade}"


@dataclass
class SeverityModel:
    vectorizer: CountVectorizerModel
    regression: LogisticRegressionModel

    def thresholds(self) -> list[float]:
        """What each grade's threshold adds to a text's margin, in falling order: no grade is likelier than a lower one."""
        weight = dict(zip(self.vectorizer.vocabulary, self.regression.coefficients.toArray()))
        return sorted((float(weight[mark(g)]) for g in GRADES), reverse=True)

    def score(self, docs: DataFrame, cut: float = 0.5) -> DataFrame:
        """Rows (row, severity, toxic): the expected grade, and whether grade 1 or more is likely."""
        packed = docs.select(F.struct("*").alias("row"), terms(F.col("text")).alias("terms"))
        scored = self.regression.transform(self.vectorizer.transform(packed))
        margin = vector_to_array("rawPrediction")[1]
        reached = [1 / (1 + F.exp(-(F.col("margin") + t))) for t in self.thresholds()]
        return scored.select("row", margin.alias("margin")).select("row", sum(reached).alias("severity"), (reached[0] >= cut).alias("toxic"))


class NoEvidence:
    """Stands for a model where no labels tell toxic texts from others."""

    def score(self, docs: DataFrame) -> DataFrame:
        return docs.select(F.struct("*").alias("row"), F.lit(0.0).alias("severity"), F.lit(False).alias("toxic"))


def telling_terms(labelled: DataFrame, min_gain: float = 8.0) -> list[str]:
    """Terms much more frequent in toxic than in other documents, by log-likelihood gain.

    ``labelled`` is a sample of bounded size, and so is the list.
    """
    share = labelled.agg(F.avg("toxic")).first()[0]
    counts = labelled.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    gain = F.col("t") * F.ln(F.col("t") / F.col("n") / share)
    told = counts.where((F.col("t") > 4 * share * F.col("n")) | (F.col("t") > 0.8 * F.col("n"))).withColumn("gain", gain).where(F.col("gain") >= min_gain)
    return [r.term for r in told.orderBy(F.desc("gain"), "term").collect()]


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> SeverityModel | NoEvidence:
    """Fit on about ``max_rows`` labelled documents, chosen by a hash of their id."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    known = stored(known, "toxicity-labels")
    part = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < math.ceil(part * 1_000_000))
    # max_rows bounds the broadcast side.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", terms(F.col("text")).alias("terms"))
    labelled = stored(labelled, "toxicity-training")
    if labelled.select("toxic").distinct().count() < 2:
        return NoEvidence()
    telling = telling_terms(labelled)
    vectorizer = CountVectorizerModel.from_vocabulary([*map(mark, GRADES), *telling], inputCol="terms", outputCol="features")
    vectorizer.setBinary(True)
    held = F.size(F.filter(F.array_intersect("terms", F.array(*map(F.lit, telling)).cast("array<string>")), lambda x: ~x.endswith("*")))
    grade = F.when(F.col("toxic") > 0, 1 + sum((held >= n).cast("int") for n in GRADE_TERMS)).otherwise(0)
    rows = labelled.withColumn("grade", grade).withColumn("reached", F.explode(F.array(*map(F.lit, GRADES))))
    rows = rows.select(
        F.concat("terms", F.array(F.concat(F.lit("#"), F.col("reached").cast("string")))).alias("terms"), (F.col("grade") >= F.col("reached")).cast("double").alias("label")
    )
    rows = stored(vectorizer.transform(rows).select("features", "label"), "toxicity-rows")
    regression = LogisticRegression(regParam=2e-5, elasticNetParam=0.9, standardization=False, maxIter=100, family="binomial")
    return SeverityModel(vectorizer, regression.fit(rows))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs).select("row.doc_id", "severity", "toxic")
