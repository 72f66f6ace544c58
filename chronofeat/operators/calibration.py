"""Confidence intervals of the ROC AUC, and calibration of scores to observed purchase rates.

Both first reduce scored rows to counts by score in Spark; numpy then works on those counts, one group at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chronofeat.functions.ranking import unit_buckets
from chronofeat.operators.metrics import LABEL, SCORE, roc_auc

# Scores are told apart to a hundredth of their log-odds for resampling: a few thousand steps at most.
STEPS_PER_UNIT = 100
RANGES = 1024


def usable(scored: DataFrame) -> DataFrame:
    """Rows with a score."""
    return scored.where(F.col(SCORE).isNotNull() & ~F.isnan(SCORE))


def resampled_auc(buyers: np.ndarray, others: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """The AUC of random resamples, from the numbers of buyers and others at each score in ascending order.

    How often a row is drawn follows a Poisson distribution of mean 1, so the rows of one score are drawn together.
    Resamples that lack a class are left out.
    """
    random, out = np.random.default_rng(seed), []
    for _ in range(0, resamples, 100):
        b, o = (random.poisson(x, (100, len(x))).astype(float) for x in (buyers, others))
        both = (b.sum(1) > 0) & (o.sum(1) > 0)
        b, o = b[both], o[both]
        out.append((b * (np.cumsum(o, 1) - o / 2)).sum(1) / (b.sum(1) * o.sum(1)))
    return np.concatenate(out)


def auc_intervals(scored: DataFrame, group: str, level: float = 0.95, resamples: int = 2000, seed: int = 11) -> DataFrame:
    """Rows, exact ROC AUC and its confidence interval for each value of ``group`` with both classes."""
    rows, tiny = usable(scored), 1e-12
    score = F.least(F.greatest(F.col(SCORE), F.lit(tiny)), F.lit(1 - tiny))
    counts = rows.groupBy(group, F.floor(F.log(score / (1 - score)) * STEPS_PER_UNIT).alias("step")).agg(
        F.count_if(F.col(LABEL) == 1).alias("buyers"), F.count_if(F.col(LABEL) == 0).alias("others"))

    def interval(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("step")
        auc = resampled_auc(table["buyers"].to_numpy(), table["others"].to_numpy(), resamples, seed)
        low, high = np.quantile(auc, [(1 - level) / 2, (1 + level) / 2]) if len(auc) else (None, None)
        return pd.DataFrame({group: table[group].iloc[:1], "auc_low": [low], "auc_high": [high]})

    exact = roc_auc(rows, [group]).where("roc_auc is not null")
    found = counts.groupBy(group).applyInPandas(interval, f"{group} string, auc_low double, auc_high double")
    return exact.join(found, group).select(group, (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "roc_auc", "auc_low", "auc_high")


def pooled(low: np.ndarray, high: np.ndarray, n: np.ndarray, buyers: np.ndarray) -> list[tuple[float, float, int, int]]:
    """Pool neighbours whose purchase rates fall until all rates rise (Ayer and others, 1955).

    Takes and returns steps in ascending order: lowest and highest score, rows and buyers. Steps that were
    pooled before may be pooled on with others; the result is the same as from single scores.
    """
    steps: list[tuple[float, float, int, int]] = []
    for step in zip(low.tolist(), high.tolist(), n.tolist(), buyers.tolist(), strict=True):
        while steps and steps[-1][3] * step[2] >= step[3] * steps[-1][2]:
            first = steps.pop()
            step = (first[0], step[1], first[2] + step[2], first[3] + step[3])
        steps.append(step)
    return steps


def _pool(table: pd.DataFrame) -> pd.DataFrame:
    table = table.sort_values("low")
    steps = pooled(*(table[c].to_numpy() for c in ("low", "high", "n", "buyers")))
    out = pd.DataFrame(steps, columns=["low", "high", "n", "buyers"])
    out.insert(0, "version", table["version"].iloc[0] if len(table) else None)
    return out


class Curve(NamedTuple):
    """Fitted scores in ascending order, the purchase rate at each, and the number of rows behind them."""

    scores: np.ndarray
    rates: np.ndarray
    n: int

    def at(self, scores: np.ndarray) -> np.ndarray:
        """The rate at any scores, on straight lines between fitted ones and never certain."""
        return np.clip(np.interp(scores, self.scores, self.rates), 1 / (self.n + 2), (self.n + 1) / (self.n + 2))


def fit_calibration(scored: DataFrame, group: str) -> dict[str | None, Curve]:
    """The curve of each value of ``group``.

    Rates never fall and have the least squared distance from the outcomes. Scores are pooled within ranges first, then
    over all. Purchase rates of n rows take at most about n ** (2/3) different values, so a curve is small.
    """
    scores = usable(scored).groupBy(F.col(group).alias("version"), F.col(SCORE).alias("low")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("buyers")).withColumn("high", F.col("low"))
    schema = "version string, low double, high double, n long, buyers long"
    parts = scores.groupBy("version", unit_buckets(RANGES)(F.col("low")).alias("range")).applyInPandas(_pool, schema)
    steps = parts.groupBy("version").applyInPandas(_pool, schema).toPandas()
    curves = {}
    for version, own in steps.groupby("version", dropna=False):
        own = own.sort_values("low")
        rates = (own["buyers"] / own["n"]).to_numpy()
        curves[version if isinstance(version, str) else None] = Curve(
            own[["low", "high"]].to_numpy().ravel(), np.repeat(rates, 2), int(own["n"].sum()))
    return curves


def calibrated(scored: DataFrame, curves: dict[str | None, Curve], group: str) -> DataFrame:
    """Add ``calibrated_probability``, the curve's rate at each row's score.

    Null for rows without a score and for values of ``group`` without a curve.
    """
    sent = scored.sparkSession.sparkContext.broadcast(curves)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions, scores = batch[group].to_pandas(), batch[SCORE].to_pandas().astype(float)
            out = pd.Series(np.nan, index=scores.index)
            for version, own in scores.groupby(versions, dropna=False):
                curve = sent.value.get(version if isinstance(version, str) else None)
                if curve is not None:
                    out[own.index] = curve.at(own.to_numpy())
            yield batch.append_column("calibrated_probability", pa.array(out, pa.float64(), from_pandas=True))

    return scored.mapInArrow(apply, StructType([*scored.schema, StructField("calibrated_probability", DoubleType())]))
