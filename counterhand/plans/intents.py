"""Jobs that train, apply and evaluate the intent classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from counterhand.artifacts import PROJECTED_WIDTH, Artifacts
from counterhand.functions.vectors import EMBEDDING_SIZE
from counterhand.models.svc import LinearClassifier
from counterhand.operators import classification, examples
from counterhand.operators.neighbours import IndexFactory, ProbeSettings, exact_index
from counterhand.operators.vector_store import ExactStore, ProbedStore
from counterhand.plans.serving import load_or_build_artifacts
from counterhand.session import run_concurrently
from counterhand.sources import storage
from counterhand.sources.tables import read_table

# Maps each model name to its prediction column.
_PREDICTION_COLUMNS = {"knn": "knn_prediction", "svc": "svc_prediction"}


def _read_valid_examples(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return examples.filter_usable(read_table(spark, data_dir, "intent_examples"), split)


def _predict_knn(
    spark: SparkSession, data_dir: str, make_index: IndexFactory = exact_index
) -> DataFrame:
    train = _read_valid_examples(spark, data_dir, "train")
    test = _read_valid_examples(spark, data_dir, "test")
    return classification.vote_of_neighbours(
        train, test, EMBEDDING_SIZE, make_index=make_index
    )


def _fit_svc(spark: SparkSession, data_dir: str) -> LinearClassifier:
    return LinearClassifier.fit(
        _read_valid_examples(spark, data_dir, "train"), EMBEDDING_SIZE
    )


def knn_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each test example by a k-NN vote over its five nearest training examples.

    If ``output_dir`` is set, the index is saved there and later runs update only changed examples.
    """
    make_index = exact_index
    if output_dir:
        make_index = ExactStore(
            spark, f"{output_dir}/exact_index", EMBEDDING_SIZE
        ).up_to_date
    return _predict_knn(spark, data_dir, make_index).select(
        "example_id", "intent", "prediction", "votes"
    )


def knn_classify_approx(
    spark: SparkSession,
    data_dir: str,
    probing: ProbeSettings = ProbeSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Classify test examples by approximate k-NN, for training sets too large for exact search."""
    folder = output_dir or storage.new_work_folder(spark, "neighbours")
    store = ProbedStore(spark, f"{folder}/probed_index", EMBEDDING_SIZE, probing)
    predictions = _predict_knn(spark, data_dir, store.up_to_date)
    return predictions.select("example_id", "intent", "prediction", "neighbour_ids")


def svc_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear classifier on the training examples and apply it to the test examples."""
    prediction = _fit_svc(spark, data_dir).predict("vector").alias("prediction")
    return _read_valid_examples(spark, data_dir, "test").select(
        "example_id", "intent", prediction
    )


def score_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the linear classifier, score all embeddings and write the predictions."""
    folder = output_dir or storage.new_work_folder(spark, "classifier")
    fitted = _fit_svc(spark, data_dir)
    fitted.save(spark, f"{folder}/model")
    loaded = LinearClassifier.load(spark, f"{folder}/model")
    predictions = (
        examples.with_vectors(read_table(spark, data_dir, "intent_examples"))
        .withColumns(
            {"prediction": loaded.predict("vector"), "before": fitted.predict("vector")}
        )
        .selectExpr("* EXCEPT (vector, before)", "prediction <=> before AS unchanged")
    )
    return storage.store(predictions, f"{folder}/predictions")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy for the k-NN and linear classifiers."""
    knn_predictions, svc = run_concurrently(
        spark, lambda: _predict_knn(spark, data_dir), lambda: _fit_svc(spark, data_dir)
    )
    predictions = knn_predictions.withColumnRenamed("prediction", "knn_prediction")
    return classification.accuracy(
        predictions.withColumn("svc_prediction", svc.predict("vector")),
        _PREDICTION_COLUMNS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report k-NN precision, recall, F1 and support per intent, with their averages."""
    return classification.report(_predict_knn(spark, data_dir))


def text_classifier_report(
    spark: SparkSession, data_dir: str, artifacts: Artifacts | None = None
) -> DataFrame:
    """Report the raw-text classifier's precision, recall and F1 per intent on the test set."""
    artifact_store = load_or_build_artifacts(
        spark, data_dir, artifacts, ["text_classifier"]
    )
    test = examples.encode_examples(
        read_table(spark, data_dir, "intent_examples"), "test", artifact_store.encoder
    )
    prediction = artifact_store.classifier("text_classifier").predict("vector")
    return classification.report(test.withColumn("prediction", prediction))


def intent_model_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the projection, train both classifiers on its output, save them and score the test set.

    Reports on invalid examples, accuracy and per-class metrics are written alongside the models.
    """
    folder = output_dir or storage.new_work_folder(spark, "intent-models")
    artifacts = Artifacts(spark, folder).build(data_dir, ["projection", "knn", "svc"])
    projected = artifacts.projection().project("vector")
    test = _read_valid_examples(spark, data_dir, "test").withColumn("vector", projected)
    predictions = storage.store(
        classification.vote_of_neighbours(
            artifacts.table("knn").dropna(), test, PROJECTED_WIDTH
        )
        .withColumn("svc_prediction", artifacts.classifier("svc").predict("vector"))
        .selectExpr(
            "example_id", "intent", "prediction AS knn_prediction", "svc_prediction"
        ),
        f"{folder}/predictions",
    )
    reports = {
        "unusable": lambda: examples.count_unusable(
            read_table(spark, data_dir, "intent_examples")
        ),
        "accuracy": lambda: classification.accuracy(predictions, _PREDICTION_COLUMNS),
        "classes": lambda: classification.report(
            predictions, _PREDICTION_COLUMNS["knn"]
        ),
    }

    def write_report(name: str) -> None:
        storage.write_table(reports[name](), f"{folder}/reports/{name}")

    run_concurrently(spark, *(partial(write_report, name) for name in reports))
    return predictions
