"""Toxicity scores from weak supervision.

Many weak voters look at a text: words (a lexicon) and beginnings of words (patterns) that the labelled texts
suggest. Each says "toxic" when it occurs. A generative label model estimates how often each voter speaks up
in toxic and in clean texts, and how voters correlate beyond that, from their votes alone. Correlated voters,
such as a word and its own beginning, then share one voice. A linear classifier learns the model's posterior
labels, and its score is a sum over the voters that a text sets off.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

#: Labelled texts that voters and weights are learned from; the fit runs on the driver, scoring does not.
TRAINING_ROWS = 12_000
VOTERS = 256
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
LEAST_TOXIC_USES = 3
LEAST_ODDS = 8.0
LABEL_TRUST = 0.95
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


@dataclass(frozen=True)
class Voters:
    """Word beginnings, and whole words marked by a trailing blank."""

    forms: tuple[str, ...]

    def find(self) -> Callable[[str], list[int]]:
        """A function that lists the voters a text sets off."""
        number = {form: i for i, form in enumerate(self.forms)}
        stems, by_letter = {form.rstrip() for form in self.forms}, defaultdict(list)
        for stem in stems:
            if not any(stem != other and stem.startswith(other) for other in stems):
                by_letter[stem[0]].append(re.escape(stem[1:]))
        if not stems:
            return lambda text: []
        branches = "|".join(f"{re.escape(letter)}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())
        words = re.compile(rf"(?<![^\W_])(?:{branches})[^\W_]*").findall

        def votes(text: str) -> list[int]:
            found = set()
            for word in set(words(text.lower())):
                found.update(number.get(word[:n], -1) for n in PREFIX_LENGTHS if n <= len(word))
                found.add(number.get(word + " ", -1))
            return sorted(found - {-1})

        return votes


def choose_voters(sample: DataFrame, toxic_texts: int, clean_texts: int) -> Voters:
    """The words and word beginnings that speak most for toxic texts (``text``, ``toxic``)."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    uses = (sample.select("toxic", F.explode(words).alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    forms = F.array_distinct(F.concat(
        F.array(F.concat("word", F.lit(" "))),
        F.array(*[F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in PREFIX_LENGTHS])))
    odds = ((F.col("toxic") + 0.5) / (toxic_texts + 1)) / ((F.col("clean") + 0.5) / (clean_texts + 1))
    best = (uses.where(F.length("word") >= min(PREFIX_LENGTHS)).select("toxic", "clean", F.explode(forms).alias("form"))
            .where("form is not null").groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") >= LEAST_TOXIC_USES) & (odds >= LEAST_ODDS))
            .sort((F.col("toxic") * F.log(odds)).desc(), "form").limit(VOTERS))
    return Voters(tuple(row.form for row in best.collect()))


def label_posterior(votes: np.ndarray, prior: float, labels: np.ndarray | None = None, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from the votes (texts x voters, 0 or 1).

    Expectation maximisation over P(vote | label). A voter that stays silent abstains: there are many, and each
    knows but a few texts. Given the label, voters should be independent; what correlation is left divides a
    voter's weight by the number of voters it duplicates. The share of toxic texts is held at ``prior``.
    ``labels`` (0 or 1), where given, are one more voter, which is right with probability ``LABEL_TRUST``.
    """
    given = 0.0 if labels is None else (2 * labels - 1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    toxic = np.where(votes.any(axis=1) if labels is None else labels > 0, 0.9, 0.01)
    for _ in range(rounds):
        rate, residual, total = [], 0.0, len(votes)
        for weight in (toxic, 1 - toxic):
            p = np.clip((weight @ votes + 0.1) / (weight.sum() + 1), 1e-4, 1 - 1e-4)
            centred = (votes - p) * np.sqrt(weight)[:, None]
            residual = residual + centred.T @ centred / total
            rate.append(p)
        spread = np.sqrt(np.diag(residual)) + 1e-9
        duplicates = ((residual / np.outer(spread, spread)) ** 2).sum(axis=1)
        voice = 1 / np.maximum(1, duplicates)
        evidence = votes @ (voice * np.log(rate[0] / rate[1])) + given
        low, high = -60.0, 60.0
        for _ in range(50):
            middle = (low + high) / 2
            toxic = 1 / (1 + np.exp(-np.clip(evidence + middle, -30, 30)))
            low, high = (middle, high) if toxic.mean() < prior else (low, middle)
    return toxic


def fit_linear(votes: np.ndarray, posterior: np.ndarray, rounds: int = 30, ridge: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the constant last, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (posterior - p) - penalty * weights)
        weights += np.clip(step, -3, 3)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """0 to 1; the higher, the likelier toxic. Null and empty texts get the score of a text without votes."""
        voters, weights = self.voters, np.array(self.weights)

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            votes = voters.find()
            for texts in batches:
                sums = np.array([weights[votes(t or "")].sum() for t in texts], float) + weights[-1]
                yield pd.Series(1 / (1 + np.exp(-sums)))

        return scored(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the ``labels`` given (``doc_id``, ``toxic``) and the texts of their documents.

    Of more than ``training_rows`` labelled documents, those with the smallest hash of their id are used. A
    document labelled both ways counts as toxic; null labels, ids and texts are left out. Without toxic
    examples there are no voters, and every text gets the same low score.
    """
    spark = documents.sparkSession
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
              .sort(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    path = new_work_dir(spark, "toxicity-sample")
    (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
     .select("text", "toxic").write.parquet(path))
    sample = spark.read.parquet(path)
    counts = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    voters = choose_voters(sample, toxic, clean)
    prior = (toxic + 0.01) / (toxic + clean + 1)
    if not voters.forms:
        return ToxicityModel(voters, (float(np.log(prior / (1 - prior))),))

    @F.pandas_udf("array<int>")
    def votes_of(texts: pd.Series) -> pd.Series:
        return texts.map(voters.find())

    rows = sample.select("toxic", votes_of("text").alias("votes")).collect()
    votes = np.zeros((len(rows), len(voters.forms)))
    for i, row in enumerate(rows):
        votes[i, row.votes] = 1
    posterior = label_posterior(votes, prior, np.array([row.toxic for row in rows]))
    return ToxicityModel(voters, tuple(map(float, fit_linear(votes, posterior))))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents``, with all their columns, without those that score at or above the threshold."""
    return documents.where(model.score(F.col("text")) < threshold)


def fit_on_labels(spark: SparkSession, documents: DataFrame, root: str) -> ToxicityModel:
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents``: doc_id, held_out, score, predicted (1 from the threshold on)."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_on_labels(spark, documents, root)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
