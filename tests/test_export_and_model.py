"""JSON export round-trips the report exactly; the rating model reports held-out error."""

from __future__ import annotations

import json
import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.plans import model


def test_json_export_round_trip(spark, sf001):
    report = {r["genreName"]: r.asDict() for r in jobs.genre_engagement(spark, sf001).collect()}
    exported = [json.loads(r["json"]) for r in jobs.json_export(spark, sf001).collect()]
    assert len(exported) == len(report)
    for obj in exported:
        row = report[obj["genreName"]]
        assert set(obj) == set(row)
        for k, v in row.items():
            if isinstance(v, float):
                assert math.isclose(obj[k], v, rel_tol=1e-6)
            else:
                assert obj[k] == v


def test_rating_model(spark, sf001, scratch):
    wh = jobs.warehouse(spark, sf001)
    data = model.examples(wh)
    fitted = model.train(data)
    path = os.path.join(scratch, "model")
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    report, predictions = model.evaluate(reloaded, data)
    by_split = {r["split"]: r for r in report.collect()}
    assert set(by_split) == {"train", "test"}
    held_out = data.filter(F.col("split") == "test").count()
    assert by_split["test"]["examples"] == held_out == predictions.count()
    assert by_split["train"]["examples"] + held_out == wh.fact_title_performance.filter(
        F.col("averageRating").isNotNull()).count()
    # Held-out titles are exactly those whose key digits are divisible by 5.
    keys = [r["tconst"] for r in predictions.select("tconst").collect()]
    assert all(int("".join(ch for ch in k if ch.isdigit())) % 5 == 0 for k in keys)
    for r in by_split.values():
        assert r["rmse"] > 0 and r["baseline_rmse"] > 0
    # Shrinking toward the training mean keeps the held-out error near the baseline.
    assert by_split["test"]["rmse"] < by_split["test"]["baseline_rmse"] * 1.05
