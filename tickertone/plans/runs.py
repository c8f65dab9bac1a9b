"""Jobs that process training run artifacts: model checkpoints, epoch logs and predictions."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import checkpoints, evaluation, history, quality
from tickertone.plans.datasets import prepare_from_features
from tickertone.plans.merged import merged_rows
from tickertone.schemas import EXPERIMENT_KEY, RUN_KEY, VARIANTS
from tickertone.sources.keyed_table import KeyedTable
from tickertone.sources.tables import read_table
from tickertone.sources.workspace import Workspace

__all__ = [
    "best_model_store",
    "predict_from_checkpoints",
    "training_history_flags",
    "early_stopping",
    "classification_metrics",
    "confusion_matrix",
    "classification_report",
    "prediction_diagnostics",
    "assemble_run_results",
]


def upsert_best_models(workspace: Workspace, checkpoints_df: DataFrame) -> DataFrame:
    """Upsert the best checkpoints into the model table and return the updated table.

    Invalid checkpoints are quarantined with their failure reason. A stored model is replaced only
    by a better one, so upserts are idempotent and order-independent.
    """
    table = KeyedTable(
        workspace, "best_models", checkpoints.MODEL_SCHEMA, checkpoints.MODEL_KEY
    )
    revision = table.next_revision()
    validated_df = checkpoints.validate_checkpoints(checkpoints_df)
    workspace.write(
        f"unsound_models/offer={revision}", validated_df.filter("defect IS NOT NULL")
    )
    candidates_df = checkpoints.best_models(validated_df.filter("defect IS NULL"))
    table.upsert(
        checkpoints.select_improved_models(candidates_df, table.read()), revision
    )
    return table.read()


def best_model_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the highest-accuracy and lowest-loss checkpoints for each symbol and variant."""
    return upsert_best_models(
        Workspace(spark, output_dir), read_table(spark, data_dir, "checkpoints")
    )


def predict_from_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each test sample with its symbol's highest-accuracy checkpoint for each variant.

    Also report the symbol and variant pairs that have test samples but no valid model.
    """
    workspace = Workspace(spark, output_dir)
    best_models_df = upsert_best_models(
        workspace, read_table(spark, data_dir, "checkpoints")
    )
    models_df = best_models_df.filter("criterion = 'accuracy'")
    dataset = prepare_from_features(merged_rows(spark, data_dir))
    predictions_df = checkpoints.predict_held_out(dataset.scaled, models_df)
    stored_df = workspace.store("checkpoint_predictions", predictions_df)
    test_symbols_df = dataset.rows.filter("split = 'test'").select("symbol").distinct()
    required_models_df = test_symbols_df.selectExpr(
        "symbol", f"explode(array{VARIANTS}) AS variant"
    )
    missing_models_df = required_models_df.join(
        models_df, ["symbol", "variant"], "left_anti"
    )
    workspace.write("symbols_without_model", missing_models_df, "csv")
    return stored_df


def _read_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_history(read_table(spark, data_dir, "epoch_history"))


def training_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag epochs with a new best validation loss or accuracy, or a reduced learning rate."""
    flag_columns = (
        "new_best_loss",
        "new_best_acc",
        "lr_dropped",
        "best_val_loss",
        "best_val_acc",
    )
    return history.history_flags(_read_epoch_history(spark, data_dir)).select(
        *RUN_KEY, "epoch", *flag_columns
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each logged run to find its stop epoch and best epoch."""
    return history.early_stopping(_read_epoch_history(spark, data_dir))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_predictions(
        read_table(spark, data_dir, "predictions")
    )


def classification_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and loss per run, and write skipped row counts."""
    predictions_df = read_table(spark, data_dir, "predictions")
    skipped_counts_df = evaluation.skipped_predictions(predictions_df)
    Workspace(spark, output_dir).write("skipped_predictions", skipped_counts_df, "csv")
    return evaluation.classification_metrics(
        evaluation.filter_valid_predictions(predictions_df)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's 2x2 confusion matrix of actual versus predicted direction."""
    return evaluation.confusion_matrix(_read_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1, with macro and weighted averages."""
    return evaluation.classification_report(_read_predictions(spark, data_dir))


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's prediction distribution to detect single-class or low-variance output."""
    return evaluation.prediction_diagnostics(_read_predictions(spark, data_dir))


def assemble_run_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one result per run from its prediction and epoch logs, plus run counts by status."""
    workspace = Workspace(spark, output_dir)
    early_stopping_df = early_stopping(spark, data_dir).filter("criterion = 'accuracy'")
    results_df = evaluation.build_run_results(
        read_table(spark, data_dir, "predictions"), early_stopping_df
    )
    stored_df = workspace.store("run_results", results_df, "csv", folders=["variant"])
    workspace.write(
        "runs_per_status",
        quality.status_counts(stored_df, EXPERIMENT_KEY, "runs"),
        "csv",
    )
    return stored_df
