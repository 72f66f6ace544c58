"""Jobs for ``spark-submit``: fill or refresh the feature tables, train the classifier, score customers.

    spark-submit --py-files chronofeat.zip chronofeat/jobs.py backfill --data /tables --store /shared/store
    spark-submit --py-files chronofeat.zip chronofeat/jobs.py backfill --data ... --store ... --start 2022-01-01 --end 2022-06-30
    spark-submit --py-files chronofeat.zip chronofeat/jobs.py train --data /tables --store /shared/store
    spark-submit --py-files chronofeat.zip chronofeat/jobs.py score --data /tables --store /shared/store

The cluster's configuration applies as it is; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from chronofeat.plans import storage, training


def parse(args: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Feature, training and scoring jobs over a folder of tables.")
    parser.add_argument("job", choices=("backfill", "train", "score"))
    parser.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--store", required=True, help="folder of the feature tables, the model and the predictions")
    parser.add_argument("--start", help="backfill: first date to recompute, in a store that is already filled")
    parser.add_argument("--end", help="backfill: last date to recompute")
    parser.add_argument("--origin", help="backfill: fixed origin of the cutoff grid (default: the log's first line)")
    parser.add_argument("--at", help="score: cutoff whose customers are scored (default: the latest stored)")
    options = parser.parse_args(args)
    if (options.start is None) != (options.end is None):
        parser.error("--start and --end go together")
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job and return what it stored or, for training, the test predictions."""
    if options.job == "train":
        return training.train_and_evaluate(spark, options.data, options.store)
    if options.job == "score":
        return training.batch_score(spark, options.data, options.store, at=options.at)
    if options.start:
        return storage.materialize_range(spark, options.data, options.start, options.end, options.store, origin=options.origin)
    return storage.feature_backfill(spark, options.data, options.store, origin=options.origin)


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    run(SparkSession.builder.appName("chronofeat").getOrCreate(), parse())
