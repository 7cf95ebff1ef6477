"""Model promotion: serve a retrained model only if it beats the live one on the latest ratings."""

from pyspark.sql import DataFrame

from halfstar.functions.metrics import rmse
from halfstar.functions.sql import double, aliased_columns
from halfstar.functions.times import MICROS_PER_HOUR, epoch_micros
from halfstar.jobs.models import load_model, model_tables, publish_model, save_model
from halfstar.operators.bias import BiasModel
from halfstar.operators.ratings import deduplicate_events, filter_usable
from halfstar.sources.scratch import releasing_staged_tables, stage
from halfstar.sources.store import TableStore

TRIAL_HOURS = 168

_TRAINING_COLUMNS = ("user_id", "item_id", "rating")

# Smaller RMSE improvements are treated as floating-point error.
_MIN_IMPROVEMENT = 1e-9


@releasing_staged_tables()
def promote_model(
    folder: str, ratings: DataFrame, feed: DataFrame, trial_hours: float = TRIAL_HOURS
) -> DataFrame:
    """Evaluate two models on the feed's last ``trial_hours`` and return the stored decision.

    ``<folder>/live`` is trained on ``ratings``. ``<folder>/candidate`` is also trained on events
    that arrived before the evaluation window. The better model and the ``decision`` table are
    written to ``<folder>/model`` in one atomic commit, so scoring never loads a mix of versions.
    The commit includes a fingerprint of the input, which makes a rerun on the same input a no-op.
    """
    spark = ratings.sparkSession
    serving_store = TableStore(spark, f"{folder}/model")
    arrival_cols = aliased_columns(arrived=epoch_micros("arrived_at"))
    events = stage(
        deduplicate_events(
            filter_usable(feed).select("event_id", *_TRAINING_COLUMNS, *arrival_cols)
        )
    )
    history = filter_usable(ratings).select("rating_id", *_TRAINING_COLUMNS)
    fingerprint = f"{float(trial_hours)} {_compute_fingerprint(history)} {_compute_fingerprint(events)}"
    if (
        serving_store.has("input")
        and serving_store.read("input").first().fingerprint == fingerprint
    ):
        return serving_store.read("decision")

    latest_arrival = events.selectExpr("coalesce(max(arrived), 0)").first()[0]
    in_eval_window = (
        f"{latest_arrival}L - arrived < {round(trial_hours * MICROS_PER_HOUR)}L"
    )
    publish_model(ratings, f"{folder}/live")
    live_model = load_model(spark, f"{folder}/live")
    train_df = history.select(*_TRAINING_COLUMNS).union(
        events.where(f"NOT {in_eval_window}").select(*_TRAINING_COLUMNS)
    )
    models = {"live": live_model, "candidate": BiasModel.fit(train_df, live_model.lam)}
    save_model(models["candidate"], f"{folder}/candidate")

    eval_df = events.where(in_eval_window)
    metric_exprs = ("count(*)", rmse("rating - fallback_prediction"))
    scores = {}
    for name, model in models.items():
        n_eval_rows, scores[name] = (
            model.predict(eval_df).selectExpr(*metric_exprs).first()
        )
    winner = (
        "candidate" if _is_better_score(scores["candidate"], scores["live"]) else "live"
    )
    decision_queries = (
        f"""SELECT '{name}' AS model, {double(model.lam)} AS lam, {model.n_ratings}L AS n_fit,
            {n_eval_rows}L AS n_trial, {double(scores[name])} AS rmse, {name == winner} AS serving"""
        for name, model in models.items()
    )
    metadata_tables = {
        "decision": spark.sql(" UNION ALL ".join(decision_queries)),
        "input": spark.sql(f"SELECT '{fingerprint}' AS fingerprint"),
    }
    serving_store.commit(model_tables(models[winner]) | metadata_tables)
    return serving_store.read("decision")


def _is_better_score(score: float | None, baseline: float | None) -> bool:
    return score is not None and (
        baseline is None or baseline - score > _MIN_IMPROVEMENT
    )


def _compute_fingerprint(df: DataFrame) -> str:
    n_rows, hash_sum = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(28, 0)))"
    ).first()
    return f"{n_rows}:{hash_sum}"
