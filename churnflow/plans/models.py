"""The churn modelling workflow: train, select, register, score and check models.

Training rows are the 'train' split of the feature table, oversampled with
SMOTE; validation rows pick and evaluate models; test rows are scored. Steps
whose output is fixed by the source data (splits, the balanced training set,
fitted models) are cached under the workspace's cache folder, keyed by what
they were built from. Jobs that score reuse them; jobs whose purpose is to split or to
train do that anew on every run. Each cache entry is written to a temporary folder and renamed into place when
complete, so a failed run never leaves a partial entry behind.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions import predict as pred
from churnflow.operators import metrics as mx
from churnflow.operators import training as tr
from churnflow.plans import sampling as sp
from churnflow.plans.evaluation import append_runs, current_registry, model_registry
from churnflow.plans.features import build_features
from churnflow.schema import FEATURE_COLUMNS, KEY, LABEL
from churnflow.session import checkpointed, materialize
from churnflow.sources.tables import Workspace

FIXED_MODELS = {
    "churn_forest_small": tr.FOREST_SHALLOW,
    "churn_forest_large": tr.FOREST_DEEP,
    "churn_boosted": tr.BOOSTED_TREES,
}
SEARCH_MODEL = "churn_search_best"
SEARCH_SEED = 2
SEARCH_FOLDS = 3
REGISTRY_COLUMNS = ["model_name", "model_version", "run_id", "stage", "registered_at", "input_columns", "params"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _publish(spark: SparkSession, tmp: str, final: str) -> None:
    """Move a completed temporary folder into place; if another run won, keep theirs."""
    src, fs = _fs(spark, tmp)
    dst, _ = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.exists(dst):
        fs.rename(src, dst)


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def cached_table(ws: Workspace, name: str, build) -> DataFrame:
    """Read cache entry ``name``, building and publishing it first if it is missing."""
    final = ws.cache_path("tables", name)
    if not _exists(ws.spark, final):
        tmp = ws.cache_path("tmp", f"{name}-{uuid.uuid4().hex[:8]}")
        build().write.mode("overwrite").parquet(tmp)
        _publish(ws.spark, tmp, final)
    return ws.spark.read.parquet(final)


def cached_model(ws: Workspace, name: str, build) -> tuple[PipelineModel, str]:
    """Load cached pipeline ``name`` (and its path); if missing, fit it, publish it and
    return it as fitted."""
    final = ws.cache_path("models", name)
    if _exists(ws.spark, final):
        return PipelineModel.load(final), final
    tmp = ws.cache_path("tmp", f"{name}-{uuid.uuid4().hex[:8]}")
    model = build()
    model.write().overwrite().save(tmp)
    _publish(ws.spark, tmp, final)
    return model, final


def all_at_once(spark: SparkSession, fit: Callable, names: Iterable[str]) -> dict:
    """``fit(name)`` for every name, all at the same time.

    A tree fit is a long row of short jobs, so that one alone leaves most cores waiting.
    """
    names = list(names)
    with ThreadPoolExecutor(max(1, len(names))) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(fit), name) for name in names}
        return {name: fitted.result() for name, fitted in started.items()}


def _digest(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:12]


class ChurnWorkflow:
    """One run of the modelling workflow over the tables in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        ws: Workspace | None = None,
        seed: int = sp.DEFAULT_SEED,
        clean: DataFrame | None = None,
        tag: str = "landed",
        reuse: bool = True,
    ):
        """``clean`` overrides the clean customers (with record order) the features are
        built from; ``tag`` then names that input in cache keys. Without ``reuse``, splits
        and models saved by earlier runs are left aside."""
        self.spark = spark
        self.data_dir = data_dir
        self.ws = ws or Workspace.for_sources(spark, data_dir)
        if not reuse:
            self.ws = Workspace(spark, self.ws.root, f"{self.ws.root}/cache/{uuid.uuid4().hex[:12]}")
        self.test_rows: DataFrame | None = None
        self.seed = seed
        self.clean = clean
        self.tag = tag

    # Data -----------------------------------------------------------------
    def splits(self) -> DataFrame:
        """Feature rows with their 60/20/20 ``split`` (cached)."""

        def build():
            rows, _ = build_features(self.spark, self.data_dir, self.clean)
            return sp.add_three_way_split(checkpointed(rows), self.seed)

        return cached_table(self.ws, f"splits-{self.tag}-{self.seed}", build)

    def test_table(self) -> DataFrame:
        """The stored test table: feature columns and identifiers, no label."""
        if self.test_rows is None:
            self.test_rows = sp.stored_test_rows(sp.store_splits(self.ws, self.splits()))
        return self.test_rows

    def rows(self, split: str) -> DataFrame:
        return self.splits().filter(F.col("split") == split)

    def balanced(self) -> DataFrame:
        """Training rows plus SMOTE rows, classes equal (cached)."""

        def build():
            points = checkpointed(sp.labelled_points(self.rows("train")))
            return sp.balanced(points, sp.oversample(points, self.seed))

        return cached_table(self.ws, f"balanced-{self.tag}-{self.seed}", build)

    # Models ---------------------------------------------------------------
    def fit_fixed(self, name: str) -> tuple[PipelineModel, str]:
        spec = FIXED_MODELS[name]
        key = f"{name}-{self.tag}-{_digest(spec.key(), self.seed, FEATURE_COLUMNS)}"
        return cached_model(self.ws, key, lambda: tr.fit(self.balanced(), spec, FEATURE_COLUMNS))

    def trials(self, max_trials: int = 20, time_budget_s: float = 60.0) -> tuple[DataFrame, tr.LearnerSpec, str]:
        """Model search on folds of the (not oversampled) training rows (cached): its trials,
        the winning learner and the search's cache key."""
        key = f"search-v2-{self.tag}-{_digest(max_trials, time_budget_s, SEARCH_SEED, self.seed)}"
        trials_path = self.ws.cache_path("tables", f"{key}-trials")
        if not _exists(self.spark, trials_path):
            points = sp.labelled_points(self.rows("train")).withColumn(
                "fold", F.pmod(F.xxhash64(F.lit(SEARCH_SEED), *[F.col(k) for k in KEY]), F.lit(SEARCH_FOLDS)).cast("int")
            )
            points = materialize(points.repartition(tr.training_partitions(points), *KEY).sortWithinPartitions(*KEY))
            trials, best = tr.model_search(points, SEARCH_SEED, SEARCH_FOLDS, max_trials, time_budget_s)
            best_trial = max(trials, key=lambda t: (t[3], -t[0]))[0]
            winner = json.dumps({"kind": best.kind, "params": best.params})
            rows = [(t[0], t[1], t[2], float(t[3]), t[0] == best_trial, winner) for t in trials]
            df = self.spark.createDataFrame(
                rows, "trial int, learner string, params map<string,string>, cv_auc double, selected boolean, spec string"
            )
            tmp = self.ws.cache_path("tmp", f"{key}-{uuid.uuid4().hex[:8]}")
            df.coalesce(1).write.parquet(tmp)
            _publish(self.spark, tmp, trials_path)
        trials = self.spark.read.parquet(trials_path)
        winner = json.loads(trials.filter("selected").first()["spec"])
        return trials.drop("spec"), tr.LearnerSpec(winner["kind"], winner["params"]), key

    def search(self, max_trials: int = 20, time_budget_s: float = 60.0) -> tuple[DataFrame, PipelineModel, str]:
        """The trials of model search, and the winner fitted on all training rows."""
        trials, spec, key = self.trials(max_trials, time_budget_s)
        train = sp.labelled_points(self.rows("train"))
        model, path = cached_model(self.ws, f"{key}-winner", lambda: tr.fit(train, spec, FEATURE_COLUMNS))
        return trials, model, path

    def model(self, name: str) -> tuple[PipelineModel, str]:
        if name == SEARCH_MODEL:
            _, m, p = self.search()
            return m, p
        return self.fit_fixed(name)

    def validation_scores(self, model: PipelineModel) -> DataFrame:
        return tr.score(model, self.rows("validation"), [*KEY, LABEL])

    # Registry -------------------------------------------------------------
    def registry(self) -> DataFrame:
        """Registered models: the source registry plus versions registered in this workspace."""
        return current_registry(self.spark, self.data_dir, self.ws).select(*REGISTRY_COLUMNS)

    def register(self, name: str, model: PipelineModel, params: dict[str, str], metrics: dict[str, float]) -> int:
        """Save ``model`` as the next version of ``name`` with its signature; log and register it."""
        row = self.registry().filter(F.col("model_name") == name).agg(F.max("model_version")).first()
        version = int(row[0] or 0) + 1
        path = self.ws.model_path(name, version)
        model.write().overwrite().save(path)
        types = dict(self.splits().dtypes)
        signature = {
            "inputs": [{"name": c, "type": types[c]} for c in FEATURE_COLUMNS],
            "outputs": [{"name": "predictions", "type": "long"}],
        }
        self.spark.createDataFrame([(json.dumps(signature),)], "signature string").coalesce(1).write.mode(
            "overwrite"
        ).json(f"{path}_signature")
        run_id = uuid.uuid4().hex
        now = datetime.now(timezone.utc)
        self.ws.append(
            "model_registry",
            self.spark.createDataFrame(
                [(name, version, run_id, "Staging", now, list(FEATURE_COLUMNS), params)],
                "model_name string, model_version int, run_id string, stage string, registered_at timestamp, "
                "input_columns array<string>, params map<string,string>",
            ),
        )
        per_version = self.spark.createDataFrame(
            [(name, version, params, *[float(metrics[m]) for m in sorted(metrics)])],
            "model_name string, model_version int, params map<string,string>, " + ", ".join(f"{m} double" for m in sorted(metrics)),
        )
        append_runs(self.ws, per_version, sorted(metrics), now)
        return version

    def saved_versions(self, name: str) -> list[int]:
        path = f"{self.ws.root}/models/{name}"
        if not _exists(self.spark, path):
            return []
        p, fs = _fs(self.spark, path)
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if n.isdigit():
                out.append(int(n))
        return sorted(out)

    def registered_here(self) -> dict[str, int]:
        """Latest version of each model registered and saved in this workspace."""
        if not self.ws.has_table("model_registry"):
            return {}
        done: dict[str, int] = {}
        for name in [*FIXED_MODELS, SEARCH_MODEL]:
            if saved := self.saved_versions(name):
                known = self.registry().filter((F.col("model_name") == name) & F.col("model_version").isin(saved))
                if (latest := known.agg(F.max("model_version")).first()[0]) is not None:
                    done[name] = int(latest)
        return done

    def ensure_registered(self, names: list[str] | None = None) -> dict[str, int]:
        """Train, evaluate and register the named models (default: all four) unless this
        workspace has registered them already; returns their versions."""
        wanted = names or [*FIXED_MODELS, SEARCH_MODEL]
        done = self.registered_here()
        for name in wanted:
            if name not in done:
                done[name] = register_model(self, name)
        return {n: done[n] for n in wanted}

    def resolve(self, name: str, version: int | None) -> tuple[PipelineModel, str, list[str]]:
        """A registered and saved model by name and version (default: latest saved)."""
        if name in FIXED_MODELS or name == SEARCH_MODEL:
            self.ensure_registered([name])
        saved = self.saved_versions(name)
        if version is None:
            if not saved:
                raise ValueError(f"no saved model named {name}")
            version = saved[-1]
        reg = self.registry().filter((F.col("model_name") == name) & (F.col("model_version") == version)).first()
        if reg is None or version not in saved:
            raise ValueError(f"model {name}/{version} is not both registered and saved")
        path = self.ws.model_path(name, version)
        return PipelineModel.load(path), path, list(reg["input_columns"])


def _metrics(scored: DataFrame) -> dict[str, float]:
    pairs = scored.select(F.col(LABEL).alias("label"), "score", F.col("prediction").alias("predicted"))
    pairs = checkpointed(pairs)
    auc = mx.roc_auc(pairs, []).first()["auc"]
    acc = mx.accuracy(mx.outcome_counts(pairs, []), []).first()["accuracy"]
    ll = mx.log_loss(pairs, []).first()["log_loss"]
    return {"auc": float(auc), "accuracy": float(acc), "log_loss": float(ll)}


def register_model(wf: ChurnWorkflow, name: str) -> int:
    """Fit (or reuse) model ``name``, evaluate it on validation rows, and register it."""
    model, _ = wf.model(name)
    m = _metrics(wf.validation_scores(model))
    params = FIXED_MODELS[name].as_params() if name in FIXED_MODELS else _search_params(wf)
    return wf.register(name, model, params, m)


def train_and_register(wf: ChurnWorkflow) -> DataFrame:
    # What the fits share comes first; the search has a time budget and so runs alone.
    wf.balanced()
    wf.trials()
    all_at_once(wf.spark, wf.model, [*FIXED_MODELS, SEARCH_MODEL])
    rows = []
    for name in [*FIXED_MODELS, SEARCH_MODEL]:
        version = register_model(wf, name)
        reg = wf.ws.read("runs").filter((F.col("model_name") == name) & (F.col("model_version") == version))
        m = {r["metric"]: r["value"] for r in reg.collect()}
        rows.append((name, version, m["auc"], m["accuracy"], m["log_loss"]))
    return wf.spark.createDataFrame(
        rows, "model_name string, model_version int, auc double, accuracy double, log_loss double"
    )


def _search_params(wf: ChurnWorkflow) -> dict[str, str]:
    trials, _, _ = wf.search()
    return dict(trials.filter("selected").first()["params"])


# Jobs -----------------------------------------------------------------------
def _validation_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wf = ChurnWorkflow(spark, data_dir, reuse=False)
    model, _ = wf.model(name)
    model.write().overwrite().save(wf.ws.model_path(name, "latest"))
    return wf.validation_scores(model).select(*KEY, "score", "prediction")


def forest_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shallow random forest on the balanced training rows; churn score per validation row."""
    return _validation_job(spark, data_dir, "churn_forest_small")


def forest_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep random forest on the balanced training rows; churn score per validation row."""
    return _validation_job(spark, data_dir, "churn_forest_large")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 5) on the balanced rows; score per validation row."""
    return _validation_job(spark, data_dir, "churn_boosted")


def model_search(spark: SparkSession, data_dir: str, max_trials: int = 20, time_budget_s: float = 60.0) -> DataFrame:
    """Search learners and settings by cross-validated ROC AUC; the trials with the winner marked."""
    wf = ChurnWorkflow(spark, data_dir, reuse=False)
    trials, model, _ = wf.search(max_trials, time_budget_s)
    model.write().overwrite().save(wf.ws.model_path(SEARCH_MODEL, "latest"))
    return trials.select("trial", "learner", "params", "cv_auc", "selected")


def train_and_register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three fixed learners and the search winner, evaluate, log and register them."""
    return train_and_register(ChurnWorkflow(spark, data_dir, reuse=False))


def predict_probability(spark: SparkSession, data_dir: str, name: str = "churn_forest_small") -> DataFrame:
    """Churn probability of each test row from a trained model."""
    wf = ChurnWorkflow(spark, data_dir)
    model, _ = wf.model(name)
    return tr.score(model, wf.test_table(), KEY).select(*KEY, "score")


def predict_label(spark: SparkSession, data_dir: str, name: str = "churn_forest_small") -> DataFrame:
    """Most probable class of each test row (1 when the churn probability exceeds 0.5)."""
    wf = ChurnWorkflow(spark, data_dir)
    model, _ = wf.model(name)
    return tr.score(model, wf.test_table(), KEY).select(*KEY, F.col("prediction").alias("predictions"))


def transform_with(model: PipelineModel, table: DataFrame, input_columns: list[str]) -> DataFrame:
    """All columns of ``table`` plus ``predictions`` from a model reading ``input_columns`` by name."""
    missing = [c for c in input_columns if c not in table.columns]
    if missing:
        raise ValueError(f"table lacks model input columns {missing}")
    assembler = VectorAssembler(inputCols=list(input_columns), outputCol=tr.VECTOR, handleInvalid="keep")
    scored = tr.score(PipelineModel([assembler, *model.stages[1:]]), table, table.columns)
    return scored.select(*table.columns, F.col("prediction").alias("predictions"))


def score_transformer(spark: SparkSession, data_dir: str, name: str = SEARCH_MODEL, version: int | None = None) -> DataFrame:
    """The stored test table with predictions from a registered model chosen by name and version."""
    wf = ChurnWorkflow(spark, data_dir)
    model, _, cols = wf.resolve(name, version)
    return transform_with(model, wf.test_table(), cols)


def score_sql(spark: SparkSession, data_dir: str, name: str = SEARCH_MODEL, version: int | None = None) -> DataFrame:
    """Score the test table with ``SELECT ..., PREDICT('name/version', ...) FROM test table``."""
    wf = ChurnWorkflow(spark, data_dir)
    model, path, cols = wf.resolve(name, version)
    version = int(path.rstrip("/").split("/")[-1])
    model_id = f"{name}/{version}"
    pred.register_predict(spark, {model_id: pred.export_model(spark, model, path)})
    view = f"churn_test_{uuid.uuid4().hex[:8]}"
    wf.test_table().createOrReplaceTempView(view)
    args = ", ".join(f"CAST({c} AS DOUBLE)" for c in cols)
    return spark.sql(f"SELECT RowNumber, CustomerId, PREDICT('{model_id}', {args}) AS predictions FROM {view}")


def score_udf(spark: SparkSession, data_dir: str, name: str = SEARCH_MODEL, version: int | None = None) -> DataFrame:
    """Score the test table through the model wrapped as a column function of its inputs."""
    wf = ChurnWorkflow(spark, data_dir)
    model, path, cols = wf.resolve(name, version)
    fn = pred.model_udf(spark, pred.export_model(spark, model, path))
    return wf.test_table().select(*KEY, pred.apply_udf(fn, cols).alias("predictions"))


def predictions_table(spark: SparkSession, data_dir: str, name: str = SEARCH_MODEL, version: int | None = None) -> DataFrame:
    """Score the stored test table with a registered model and store the report's input table."""
    wf = ChurnWorkflow(spark, data_dir)
    model, _, cols = wf.resolve(name, version)
    return wf.ws.replace("predictions", transform_with(model, wf.test_table(), cols))


def score_differences(model: PipelineModel, other: PipelineModel, rows: DataFrame) -> tuple[int, int, float]:
    """Rows scored by both models, rows they label differently, and their largest score difference."""
    a = tr.score(model, rows, KEY).withColumnsRenamed({"score": "a", "prediction": "pa"})
    b = tr.score(other, rows, KEY).withColumnsRenamed({"score": "b", "prediction": "pb"})
    r = a.join(b, KEY).agg(
        F.count("*"), F.count_if(F.col("pa") != F.col("pb")), F.max(F.abs(F.col("a") - F.col("b")))
    ).first()
    return int(r[0]), int(r[1]), float(r[2] or 0.0)


def reload_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation rows with each model as it was just fitted and with its saved copy;
    count disagreements. Every model is fitted anew."""
    wf = ChurnWorkflow(spark, data_dir)
    fits = {name: (wf.balanced(), spec) for name, spec in FIXED_MODELS.items()}
    fits[SEARCH_MODEL] = (sp.labelled_points(wf.rows("train")), wf.trials()[1])
    rows = []
    for name, fitted in all_at_once(spark, lambda name: tr.fit(*fits[name], FEATURE_COLUMNS), fits).items():
        path = wf.ws.model_path(name, "parity")
        fitted.write().overwrite().save(path)
        rows.append((name, *score_differences(fitted, PipelineModel.load(path), wf.rows("validation"))))
    return spark.createDataFrame(rows, "model_name string, rows bigint, label_mismatches bigint, max_score_diff double")


def signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model and input column: is the column in the feature table, and how
    many feature rows could the model not score (NULL or NaN, or all rows if absent).

    One aggregate counts unusable values of every feature-table column; the
    result (one number per column) is joined to the registry's input columns.
    """
    rows, _ = build_features(spark, data_dir)
    types = dict(rows.dtypes)
    aggs = [F.count("*").alias("_n")]
    for c in rows.columns:
        bad = F.col(c).isNull()
        if types[c] in ("double", "float"):
            bad = bad | F.isnan(c)
        aggs.append(F.count_if(bad).alias(c))
    counts = rows.agg(*aggs).first()
    per_column = spark.createDataFrame(
        [(c, int(counts[c])) for c in rows.columns], "column string, _bad bigint"
    )
    reg = model_registry(spark, data_dir).select(
        "model_name", "model_version", F.explode("input_columns").alias("column")
    ).dropDuplicates(["model_name", "model_version", "column"])
    out = reg.join(F.broadcast(per_column), "column", "left")
    return out.select(
        "model_name",
        "model_version",
        "column",
        F.col("_bad").isNotNull().alias("present"),
        F.coalesce(F.col("_bad"), F.lit(int(counts["_n"]))).cast("bigint").alias("violations"),
    )
