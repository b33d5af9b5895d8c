"""Searches that tune whole chains of preparation and model together."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import hash_bucket
from ..operators.chains import logistic_chain, search_chains
from ..operators.ranking import positions
from ..session import shared_dir
from ..sources.tables import TUMOR_MEASURES, read_table

COMPONENTS = [2, 6, 8, 30]
STRENGTHS = [0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]
FOLDS = 8
TIE = 1e-9


def chain_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number of components with every penalty strength for tumour diagnosis, by eight-fold accuracy.

    The best chain is refitted on all training rows, saved, and scored on the test rows.
    """
    samples = read_table(spark, data_dir, "tumor_samples").withColumn("label", F.col("diagnosis"))
    is_train = hash_bucket("sample_id") < 80
    train = positions(samples.where(is_train), ["diagnosis"], ["sample_id"]).withColumn("fold", (F.col("_pos") - 1) % FOLDS)
    folds = search_chains(train, TUMOR_MEASURES, COMPONENTS, STRENGTHS)
    table = folds.groupby(["k", "c"]).agg(
        mean_accuracy=("accuracy", "mean"), std_accuracy=("accuracy", lambda a: a.std(ddof=0)), mean_log_loss=("log_loss", "mean")
    ).reset_index()
    table = table.iloc[sorted(range(len(table)), key=lambda n: (-round(table.mean_accuracy[n] / TIE), table.k[n], table.c[n]))]

    features = F.array(*(F.col(m).cast("double") for m in TUMOR_MEASURES)).alias("features")
    fitted = logistic_chain(int(table.k.iloc[0]), float(table.c.iloc[0])).fit(samples.where(is_train).select("label", features))
    path = shared_dir(spark, "best-chain")
    fitted.save(path)
    test = PipelineModel.load(path).transform(samples.where(~is_train).select("label", features))
    accuracy = test.agg(F.avg(((F.col("p") > 0.5) == (F.col("label") == 1)).cast("double"))).first()[0]
    rows = [(int(r.k), float(r.c), *map(float, r[3:6]), rank, accuracy if rank == 1 else None) for rank, r in enumerate(table.itertuples(), 1)]
    return spark.createDataFrame(rows, "k int, c double, mean_accuracy double, std_accuracy double, mean_log_loss double, rank int, test_accuracy double")
