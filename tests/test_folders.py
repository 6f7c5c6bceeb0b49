"""Output folders are written once and kept."""

import os

from tickerpulse.operators.sequences import SequenceModel
from tickerpulse.sources.folders import write_once


def test_finished_output_stays(spark, tmp_path):
    path = f"{tmp_path}/table/part=1"
    write_once(spark.range(3), path)
    write_once(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    assert os.listdir(f"{tmp_path}/table") == ["part=1"]


def test_last_saved_model_is_loaded(spark, tmp_path):
    for label in ("first", "second"):
        SequenceModel([label], [0.0], [1.0]).save(f"{tmp_path}/model")
    assert SequenceModel.load(spark, f"{tmp_path}/model").labels == ["second"]
    assert len(os.listdir(f"{tmp_path}/model")) == 2
