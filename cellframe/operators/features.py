"""Per-feature statistics over all rows, counting absent values as zero.

Entries are exploded and aggregated by feature; the aggregation is partial
per partition, so the shuffle carries at most one row per feature and
partition whatever the row count.  Results cover every feature 0..n-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.schema import width_of

# Stands for the rows themselves among the features they store.
ROW_COUNT = -1


def all_features(spark: SparkSession, n: int) -> DataFrame:
    """``feature int`` for 0..n-1."""
    return spark.range(0, int(n), 1).select(F.col("id").cast("int").alias("feature"))


def stored_stats(valid: DataFrame) -> DataFrame:
    """Per stored feature: count, true zeros, sum and the population variance
    of its stored values (Spark's merge of central moments, numerically
    stable)."""
    e = valid.select(F.inline(F.arrays_zip(F.col("idx").alias("feature"), F.col("quant").alias("value"))))
    return (e.groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n_measured"),
                 F.sum((F.col("value") == 0.0).cast("long")).alias("n_true_zeros"),
                 F.sum("value").alias("total"),
                 F.var_pop("value").alias("stored_var")))


def feature_detection(valid: DataFrame, n_features: int | None = None) -> DataFrame:
    """Every feature: ``n_measured``, ``n_true_zeros`` and ``total``."""
    n = width_of(valid, n_features)
    stats = stored_stats(valid).select("feature", "n_measured", "n_true_zeros", "total")
    return (all_features(valid.sparkSession, n).join(stats, "feature", "left")
            .select("feature",
                    F.coalesce("n_measured", F.lit(0).cast("long")).alias("n_measured"),
                    F.coalesce("n_true_zeros", F.lit(0).cast("long")).alias("n_true_zeros"),
                    F.coalesce("total", F.lit(0.0)).alias("total")))


def feature_moments(usable: DataFrame, n_features: int | None = None,
                    m: int | None = None) -> DataFrame:
    """Every feature's ``mean`` and sample ``variance`` over all rows.

    Absent values are zeros that still count.  The variance joins the stored
    values' moments with the ``m - c`` zeros by the parallel-variance rule,
    avoiding the cancellation of ``E[x^2] - E[x]^2``.  The row count ``m`` is
    counted in the same pass, as a feature of its own, unless it is given.
    """
    n = width_of(usable, n_features)
    if m is None:
        row = F.array(F.lit(ROW_COUNT).cast("int")), F.array(F.lit(0.0))
        counted = usable.select(F.concat("idx", row[0]).alias("idx"), F.concat("quant", row[1]).alias("quant"))
        every = Window.partitionBy(F.lit(0))  # one row per feature, so bounded by the width
        stats = stored_stats(counted).withColumn(
            "m", F.max(F.when(F.col("feature") == ROW_COUNT, F.col("n_measured"))).over(every))
        features = all_features(usable.sparkSession, n).unionByName(
            usable.sparkSession.createDataFrame([(ROW_COUNT,)], "feature int"))
        out = features.join(stats, "feature", "left").withColumn("m", F.max("m").over(every).cast("double"))
        out = out.filter(F.col("feature") != ROW_COUNT)
    else:
        out = (all_features(usable.sparkSession, n).join(stored_stats(usable), "feature", "left")
               .withColumn("m", F.when(F.lit(m) > 0, F.lit(float(m)))))
    rows = F.col("m")
    c = F.coalesce(F.col("n_measured"), F.lit(0)).cast("double")
    s = F.coalesce(F.col("total"), F.lit(0.0))
    stored_mean = F.when(c > 0, s / c).otherwise(F.lit(0.0))
    m2 = F.coalesce(F.col("stored_var"), F.lit(0.0)) * c + stored_mean * stored_mean * c * (rows - c) / rows
    return out.select("feature", (s / rows).alias("mean"), F.when(rows >= 2, m2 / (rows - 1)).alias("variance"))


def feature_means(usable: DataFrame, n_features: int | None = None,
                  m: int | None = None) -> DataFrame:
    """Every feature's mean over all rows, absent values counting as 0.

    Not the mean of stored values: a row without the feature still counts.
    Null for every feature when there are no rows.
    """
    return feature_moments(usable, n_features, m).select("feature", "mean")


def detection_counts(valid: DataFrame) -> DataFrame:
    """``(feature, n_measured)`` for stored features (stored zeros count)."""
    return (valid.select(F.explode("idx").alias("feature"))
            .groupBy("feature").agg(F.count(F.lit(1)).alias("n_measured")))


def top_detected(valid: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` features stored in most rows, ties to the lower index."""
    return (detection_counts(valid)
            .orderBy(F.col("n_measured").desc(), F.col("feature").asc())
            .limit(int(top)))


def feature_covariance(usable: DataFrame, top: int = 20) -> DataFrame:
    """Covariance (divisor m - 1) between the ``top`` most often stored
    features, absent values as 0, for every pair ``feature_a <= feature_b``.

    The selected features (a list of at most ``top``) are found first; then
    each row is reduced to its ``top`` values and one global aggregation of
    ``covar_samp`` per pair runs over all rows, partial per partition.
    """
    chosen = [int(r.feature) for r in top_detected(usable, top).collect()]
    chosen.sort()
    if not chosen:
        schema = "feature_a int, feature_b int, covariance double"
        return usable.sparkSession.createDataFrame([], schema)
    from cellframe.functions.cells import feature_value
    vals = usable.select(*[feature_value(f).alias(f"v{k}") for k, f in enumerate(chosen)])
    pairs = [(a, b) for a in range(len(chosen)) for b in range(a, len(chosen))]
    agg = vals.agg(*[F.covar_samp(f"v{a}", f"v{b}").alias(f"c{a}_{b}") for a, b in pairs])
    entries = F.array(*[F.struct(F.lit(chosen[a]).alias("feature_a"),
                                 F.lit(chosen[b]).alias("feature_b"),
                                 F.col(f"c{a}_{b}").alias("covariance"))
                        for a, b in pairs])
    return agg.select(F.inline(entries))
