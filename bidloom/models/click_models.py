"""Train click models from a recipe, score requests, and save and load the models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from bidloom.functions.hashing import is_in_hash_sample
from bidloom.models.boosting import Boosting, Round
from bidloom.models.encoding import Encoder, TrainingSet
from bidloom.models.histograms import Tree
from bidloom.models.prediction import click_probability, read_trees
from bidloom.models.recipes import Recipe, recipe_of
from bidloom.operators.features import LABEL, REQUEST_INPUT_COLUMNS, FeatureState
from bidloom.operators.splits import (
    TRAIN,
    VALIDATION,
    StratifiedSplit,
    split_stratified,
)
from bidloom.session import materialize, run_concurrently
from bidloom.sources import files
from bidloom.sources.schemas import require_columns
from bidloom.sources.store import Store

Classifier = LogisticRegressionModel | GBTClassificationModel

_FIT_SALT = "fit_42"
_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (LogisticRegressionModel, GBTClassificationModel)
}


@dataclass(frozen=True)
class ClickModels:
    """Named classifiers and their shared encoder, versioned together to keep them in sync.

    Boosted models loaded from storage also include their ``trees``, which are used for inference.
    """

    encoder: Encoder
    classifiers: Mapping[str, Classifier]
    trees: Mapping[str, Sequence[Tree]] = field(default_factory=dict, repr=False)

    def predict(self, requests_df: DataFrame) -> DataFrame:
        """Add a click probability column named after each classifier. Label and outcome columns are not read."""
        scored_df = self.encoder.encode(requests_df)
        for name, classifier in self.classifiers.items():
            if name in self.trees:
                scored_df = scored_df.select(
                    "*", click_probability(self.trees[name]).alias(name)
                )
            else:
                probability = vector_to_array("probability")[1].alias(name)
                scored_df = classifier.transform(scored_df).select(
                    *scored_df.columns, probability
                )
        return scored_df.drop("features")

    def save(self, store: Store, name: str) -> int:
        """Save the models as a new version and return its number. Readers see the previous version until the commit."""
        location = store.models(name)
        version_dir = location.fresh_folder()
        artifacts = {"state": self.encoder.state, **self.classifiers}
        run_concurrently(
            store.spark,
            *(
                partial(artifact.save, f"{location.path}/{version_dir}/{key}")
                for key, artifact in artifacts.items()
            ),
        )
        model_types = {
            key: type(classifier).__name__
            for key, classifier in self.classifiers.items()
        }
        return location.commit(
            {
                "folder": version_dir,
                "fills": dict(self.encoder.fills),
                "classifiers": model_types,
            }
        )

    @classmethod
    def load(
        cls,
        store: Store,
        name: str,
        only: Sequence[str] = (),
        version: int | None = None,
        budget_share: float = 1.0,
    ) -> ClickModels:
        """Load the models saved under ``name`` at ``version`` (default: latest), optionally filtered by ``only``.

        Lookup tables may use ``budget_share`` of the broadcast budget. Missing artifacts raise ``FileNotFoundError``.
        """
        location = store.models(name)
        manifest = location.manifest(version)
        version_dir = f"{location.path}/{manifest['folder']}"
        model_types = manifest["classifiers"]
        state = replace(
            FeatureState.load(store.spark, f"{version_dir}/state"),
            budget_share=budget_share,
        )
        encoder = Encoder(state, manifest["fills"])
        classifiers, trees = {}, {}
        for key in only or model_types:
            if key not in model_types or not files.exists(
                store.spark, f"{version_dir}/{key}"
            ):
                raise FileNotFoundError(
                    f"The models at {version_dir} lack {key}; train it first."
                )
            classifiers[key] = _MODEL_CLASSES[model_types[key]].load(
                f"{version_dir}/{key}"
            )
            if isinstance(classifiers[key], GBTClassificationModel):
                trees[key] = read_trees(
                    store.spark, f"{version_dir}/{key}", classifiers[key].treeWeights
                )
        return cls(encoder, classifiers, trees)


def make_training_split(processed_df: DataFrame) -> StratifiedSplit:
    """Build the stratified split used by all recipes, dropping non-click outcomes to prevent target leakage."""
    columns = ["request_id", *REQUEST_INPUT_COLUMNS, LABEL]
    require_columns(processed_df, columns, "Training")
    return split_stratified(processed_df.select(columns))


def sample_training_requests(split: StratifiedSplit, max_rows: int | None) -> DataFrame:
    """Return the training requests, deterministically downsampled to about ``max_rows`` if there are more."""
    if max_rows is None:
        return split.only(TRAIN)
    return split.only(TRAIN).where(
        is_in_hash_sample("request_id", _FIT_SALT, max_rows / max(split.size(TRAIN), 1))
    )


def fit_click_models(
    recipe: Recipe, split: StratifiedSplit
) -> tuple[ClickModels, dict[str, list[Round]]]:
    """Fit the encoder on the training split, then fit all learners concurrently.

    Also returns the boosting rounds of each model that uses early stopping, the only use of the validation split.
    """
    encoder = Encoder.fit(split.only(TRAIN), recipe.features)
    early_stopping_names = [
        name
        for name, learner in recipe.learners.items()
        if isinstance(learner, Boosting) and learner.patience
    ]
    training_set, validation_df = run_concurrently(
        split.rows.sparkSession,
        lambda: TrainingSet.of(
            sample_training_requests(split, recipe.max_fit_rows), encoder
        ),
        lambda: (
            materialize(
                encoder.encode(split.only(VALIDATION)).select(LABEL, "features")
            )
            if early_stopping_names
            else None
        ),
    )
    rounds = {}

    def fit_classifier(name: str) -> Classifier:
        learner = recipe.learners[name]
        if name in early_stopping_names:
            classifier, rounds[name] = learner.fit_with_early_stop(
                training_set, validation_df
            )
            return classifier
        return learner.fit(training_set)

    classifiers = run_concurrently(
        split.rows.sparkSession,
        *(partial(fit_classifier, name) for name in recipe.learners),
    )
    return ClickModels(encoder, dict(zip(recipe.learners, classifiers))), rounds


def load_model(store: Store, model_ref: str) -> ClickModels:
    """Load a single model at its latest version (``xgb_v2``) or a pinned version (``xgb_v2@3``)."""
    name, _, version = model_ref.partition("@")
    return ClickModels.load(
        store,
        recipe_of(name).name,
        only=[name],
        version=int(version) if version else None,
    )


def predict_ctr(requests_df: DataFrame, model: ClickModels) -> DataFrame:
    """Score requests with a single model and add the result as ``predicted_ctr``."""
    (name,) = model.classifiers
    return model.predict(requests_df.drop("predicted_ctr")).withColumnRenamed(
        name, "predicted_ctr"
    )


def stack_predictions(
    scored_df: DataFrame, model_names: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the per-model prediction columns into (``model``, ``predicted_ctr``) rows."""
    prediction_structs = (
        struct(lit(name).alias("model"), col(name).alias("predicted_ctr"))
        for name in model_names
    )
    return scored_df.select(*id_columns, inline(array(*prediction_structs)))
