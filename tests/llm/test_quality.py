import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablescope.llm import quality
from tablescope.llm.calibration import Isotonic


def test_isotonic_pools_violators():
    fitted = Isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([0.0, 3.0, 1.0, 4.0]), np.full(4, 4.0))
    assert np.allclose(fitted(np.array([-1.0, 0.0, 1.5, 3.0, 9.0])), [0, 0, 0.5, 1, 1])


def test_statistics_of_odd_texts_are_finite(odd_texts):
    found = quality.statistics(pa.array(odd_texts, pa.string()))
    assert found.shape == (len(odd_texts), quality.N_STATISTICS) and np.isfinite(found).all()
    assert (found[3] == found[4]).all() and (found[0] == found[1]).all()


def test_no_labels_score_zero(spark):
    rows = spark.createDataFrame([([0.0] * quality.N_STATISTICS, None)], "statistics array<double>, label int")
    assert rows.select(quality.train(rows)(F.col("statistics"))).first()[0] == 0.0


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.score_quality(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9
