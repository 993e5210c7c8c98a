"""Training and applying churn classifiers with ``pyspark.ml``.

A trained model is a ``PipelineModel`` of two stages: a ``VectorAssembler`` over
the model's named input columns (missing values become NaN, which every tree
sends to the right child) and the fitted classifier. Saving the pipeline keeps
the input columns with the model, so any table with those columns can be scored
by name.
"""

from __future__ import annotations

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR = "_features_vec"
MOST_TASKS = 48


@dataclass
class LearnerSpec:
    """A learner kind and its settings."""

    kind: str
    params: dict = field(default_factory=dict)

    def estimator(self):
        common = {"featuresCol": VECTOR, "labelCol": "label"}
        p = dict(self.params)
        if self.kind == "random_forest":
            # Rows keep their place in each tree instead of walking down from its root at every level.
            return RandomForestClassifier(cacheNodeIds=True, **common, **p)
        if self.kind == "gradient_boosted_trees":
            return GBTClassifier(**common, **p)
        if self.kind == "logistic_regression":
            return LogisticRegression(**common, **p)
        raise ValueError(f"unknown learner {self.kind}")

    def as_params(self) -> dict[str, str]:
        out = {"learner": self.kind}
        out.update({k: str(v) for k, v in sorted(self.params.items())})
        return out

    def key(self) -> str:
        return json.dumps(self.as_params(), sort_keys=True)


# The three fixed learners of the churn workflow.
FOREST_SHALLOW = LearnerSpec("random_forest", {"numTrees": 100, "maxDepth": 4, "featureSubsetStrategy": "4", "seed": 1})
FOREST_DEEP = LearnerSpec("random_forest", {"numTrees": 100, "maxDepth": 10, "featureSubsetStrategy": "8", "seed": 1})
# Level-wise trees of depth 5 hold up to 32 leaves, close to a leaf-wise
# learner's default of 31; depth 10 would allow 1,024 leaves per round.
BOOSTED_TREES = LearnerSpec(
    "gradient_boosted_trees",
    {"maxIter": 100, "stepSize": 0.08, "maxDepth": 5, "minInstancesPerNode": 20, "seed": 123},
)


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    """Add the ML vector column from an array<double> feature column."""
    return df.withColumn(VECTOR, array_to_vector(F.col(features)))


def training_partitions(training: DataFrame, rows_per_task: int = 20_000) -> int:
    """Tasks for a fit: a fixed number of rows each, up to ``MOST_TASKS``.

    Each task sends the statistics of all open tree nodes, however few its rows are.
    """
    return min(MOST_TASKS, 1 + training.count() // rows_per_task)


def fit(training: DataFrame, spec: LearnerSpec, input_columns: list[str]) -> PipelineModel:
    """Fit ``spec`` on rows of (features array, label) and wrap it for named-column scoring.

    Rows are hash-partitioned by their features first so that a seeded fit sees
    the same partitioning on every run.
    """
    rows = training.select("features", F.col("label").cast("double").alias("label"))
    rows = rows.repartition(training_partitions(training), F.xxhash64("features", "label"))
    rows = with_vector(rows.sortWithinPartitions("features", "label")).select("label", VECTOR).persist()
    model = spec.estimator().fit(rows)
    rows.unpersist()
    assembler = VectorAssembler(inputCols=list(input_columns), outputCol=VECTOR, handleInvalid="keep")
    return PipelineModel(stages=[assembler, model])


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score`` (probability of class 1) and ``prediction`` (score > 0.5)."""
    out = model.transform(df)
    s = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, s.alias("score")).withColumn(
        "prediction", (F.col("score") > 0.5).cast("bigint")
    )


def search_space(seed: int) -> list[LearnerSpec]:
    """Candidate learners and settings for model search, in a seeded order."""
    space = []
    for reg in (0.0, 0.01, 0.1):
        for en in (0.0, 0.5):
            space.append(LearnerSpec("logistic_regression", {"regParam": reg, "elasticNetParam": en, "maxIter": 50}))
    for depth in (4, 6, 8, 10):
        for trees in (50, 100):
            for subset in ("sqrt", "0.5"):
                space.append(LearnerSpec("random_forest", {"numTrees": trees, "maxDepth": depth, "featureSubsetStrategy": subset, "seed": seed}))
    for depth in (3, 5):
        for step in (0.05, 0.1):
            for iters in (30, 60):
                space.append(LearnerSpec("gradient_boosted_trees", {"maxIter": iters, "maxDepth": depth, "stepSize": step, "seed": seed}))
    rng = random.Random(seed)
    rng.shuffle(space)
    return space


@dataclass
class Trial:
    """A candidate of model search and how it has done so far."""

    number: int
    spec: LearnerSpec
    share: float = 0.0  # of the training rows and of trees or rounds, in its last round
    auc: float | None = None

    def as_row(self) -> tuple:
        return self.number, self.spec.kind, {**self.spec.as_params(), "training_share": f"{self.share:.3g}"}, self.auc


def with_share(spec: LearnerSpec, share: float) -> LearnerSpec:
    """The learner with a share of its trees or boosting rounds, at least five."""
    counts = {"random_forest": "numTrees", "gradient_boosted_trees": "maxIter"}
    name = counts.get(spec.kind)
    if name is None:
        return spec
    return LearnerSpec(spec.kind, {**spec.params, name: max(5, round(spec.params[name] * share))})


def fold_auc(points: DataFrame, spec: LearnerSpec, fold: int, share: float, rows: float) -> float:
    """ROC AUC on one fold of a learner fitted on a share of the other folds' rows."""
    drawn = F.pmod(F.xxhash64(F.lit(7), "features", "label"), F.lit(1 << 20)) < int(rows * (1 << 20))
    train = points.filter((F.col("fold") != fold) & drawn)
    model = with_share(spec, share).estimator().fit(with_vector(train.select("features", F.col("label").cast("double").alias("label"))))
    held = points.filter(F.col("fold") == fold).select("features", F.col("label").cast("double").alias("label"))
    # Without bins, the area is exact.
    return BinaryClassificationEvaluator(numBins=0).evaluate(model.transform(with_vector(held)))


def model_search(
    points: DataFrame,
    seed: int = 2,
    folds: int = 3,
    max_trials: int = 20,
    time_budget_s: float = 60.0,
    fits_at_once: int = 8,
    least_rows: int = 2_000,
) -> tuple[list[tuple], LearnerSpec]:
    """Search by successive halving: many candidates on little training, the best third on more.

    ``points`` carries ``features``, ``label`` and an integer ``fold``. All candidates are
    first fitted with a ninth of the rows (but at least ``least_rows``) and of the trees or
    rounds, the best third of them with a third, and again the best third with all; each
    is judged on whole folds. Fits of one round run at the same time. The first round may
    take half of the time budget, the next half of what is left, and so on; candidates
    without a result by then are left out, but the first is always judged. If one that was
    dropped early still has the best score, it is judged in full before it can win.

    Returns the trial rows (trial, learner, params, cv_auc) and the winning spec (greatest
    cv_auc, ties to the earliest trial).
    """
    started = time.monotonic()
    points = points.persist()
    classes = {(r["fold"], r["label"]): r["count"] for r in points.groupBy("fold", "label").count().collect()}
    size = sum(classes.values())
    usable = [f for f in range(folds) if all(classes.get((f, label)) for label in (0, 1))]
    trials = [Trial(i, spec) for i, spec in enumerate(search_space(seed)[:max_trials], start=1)]

    def judge(some: list[Trial], share: float, deadline: float) -> None:
        rows = min(1.0, max(share, least_rows / max(size, 1)))

        def one(trial: Trial, fold: int) -> float | None:
            if time.monotonic() > deadline and trial is not trials[0]:
                return None
            return fold_auc(points, trial.spec, fold, share, rows)

        jobs = {t.number: [pool.submit(inheritable_thread_target(spark)(one), t, f) for f in usable] for t in some}
        for t in some:
            aucs = [job.result() for job in jobs[t.number]]
            if None not in aucs:
                t.auc, t.share = sum(aucs) / len(aucs) if aucs else 0.5, share

    spark = points.sparkSession
    best = lambda some: sorted((t for t in some if t.auc is not None), key=lambda t: (-t.auc, t.number))
    with ThreadPoolExecutor(fits_at_once) as pool:
        left, some = time_budget_s, trials
        for share in (1 / 9, 1 / 3, 1.0):
            left /= 2
            judge(some, share, started + time_budget_s - left)
            some = best(some)[: max(1, len(some) // 3)]
        while (first := best(trials)[0]).share < 1.0 and time.monotonic() < started + time_budget_s:
            judge([first], 1.0, started + time_budget_s)
    points.unpersist()
    return [t.as_row() for t in trials if t.auc is not None], best(trials)[0].spec
