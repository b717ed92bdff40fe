"""The no-result model: held-out quality and output range."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from geoforge.operators.models import geocode_failure_model
from geoforge.sources import tables as t


def test_failure_model_held_out_auc(spark, data_root):
    log = t.provider_log(spark, f"{data_root}/sf0.01")
    scores, held = geocode_failure_model(log)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_no_result", labelCol="label").evaluate(held)
    assert auc >= 0.6
    assert scores.count() == log.select("location").distinct().count()
    assert scores.filter("p_no_result < 0 OR p_no_result > 1 OR p_no_result IS NULL").count() == 0


def test_training_steps_do_not_load_feature_names(spark, monkeypatch, capsys):
    # A made-up log in which one street never gets a result.
    rows = [(i, f"{i} {'Lost' if i % 4 == 0 else 'Main'} Street, Town MA 01234 USA", "ZERO_RESULTS" if i % 4 == 0 else "OK") for i in range(200)]
    seen, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, df, *args: seen.append(df) or fit(self, df, *args))
    scores, _ = geocode_failure_model(spark.createDataFrame(rows, "call_id bigint, location string, status string"))
    assert all((r.p_no_result > 0.5) == ("Lost" in r.location) for r in scores.collect())
    (train,) = seen
    assert train.schema["features"].metadata == {}
    capsys.readouterr()
    train.explain()
    assert "UDF" not in capsys.readouterr().out
