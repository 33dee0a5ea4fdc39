"""Every threshold of a classifier at once, from one histogram of its scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def threshold_counts(scored: DataFrame, thresholds: Sequence[float], probability: str = "probability", label: str = "label", bins: int = 2000) -> tuple[np.ndarray, float | None]:
    """(rows of label 1 and of label 0 with a score above each of the ascending ``thresholds``, area under the curve).

    Bins end at the thresholds, so these counts are exact, and at quantiles of
    the scores of each class, so about one in ``bins`` rows of a class share a bin.
    Only pairs within a bin are uncertain; they count half, which puts the area
    off by 1 / ``bins`` at most.  Scores equal to a bin's end have a bin of their
    own, so ties are exact however many there are.  The histogram is a sum per
    bin: two scans, and a few thousand numbers on the driver.
    """
    rows = scored.select(F.col(probability).alias("p"), (F.col(label) == 1).alias("positive")).where("p IS NOT NULL AND positive IS NOT NULL")
    cuts = [i / bins for i in range(1, bins)]
    ends = {float(t) for t in thresholds}
    for found in rows.groupBy("positive").agg(F.percentile_approx("p", cuts, 10 * bins).alias("ends")).collect():
        ends.update(found["ends"])
    ends = sorted(ends)
    binned = Bucketizer(splits=[-np.inf, *ends, np.inf], inputCol="p", outputCol="bin").transform(rows)
    # Bin i holds scores from ends[i - 1] on: first those equal to it, then the others.
    at = F.element_at(F.lit(ends).cast("array<double>"), F.greatest(F.col("bin").cast("int"), F.lit(1)))
    place = 2 * F.col("bin").cast("int") + F.when((F.col("bin") > 0) & (F.col("p") == at), 0).otherwise(1)
    counts = np.zeros((2 * len(ends) + 2, 2))
    for r in binned.groupBy(place.alias("place")).agg(F.count_if("positive").alias("yes"), F.count_if(~F.col("positive")).alias("no")).collect():
        counts[r["place"]] = r["yes"], r["no"]
    from_here = np.concatenate([np.cumsum(counts[::-1], axis=0)[::-1], np.zeros((1, 2))])
    above = np.array([from_here[2 * (ends.index(float(t)) + 1) + 1] for t in thresholds])
    yes, no = counts.T
    pairs = yes.sum() * no.sum()
    below = np.cumsum(no) - no
    return above.astype(np.int64), float((yes * (below + no / 2)).sum() / pairs) if pairs else None
