"""Jobs that profile the stored matrix: counts, density, per-row and
per-feature figures, library summaries and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions.cells import feature_value
from cellframe.operators import features as feat
from cellframe.operators import profile as prof
from cellframe.operators import sketches
from cellframe.operators.subset import filter_min_measurements, sample_rows, usable_rows, valid_rows
from cellframe.plans import tables

SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 0


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rows(tables.cells(spark, data_dir))


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_rows(tables.cells(spark, data_dir))


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, stored entries, density and true zeros of the valid rows."""
    return prof.matrix_profile(_valid(spark, data_dir)).drop("n_rich")


def count_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid rows (repeats and empty rows count)."""
    return prof.matrix_profile(_valid(spark, data_dir)).select("n_samples")


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of matrix positions holding a stored value."""
    return prof.matrix_profile(_valid(spark, data_dir)).select("density")


def total_true_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values equal to zero over all valid rows."""
    return prof.matrix_profile(_valid(spark, data_dir)).select("n_true_zeros")


def count_rich_cells(spark: SparkSession, data_dir: str, minimum: int = prof.RICH_MINIMUM) -> DataFrame:
    """Rows with at least ``minimum`` measurements."""
    return (prof.matrix_profile(_valid(spark, data_dir), minimum=minimum)
            .select(F.lit(int(minimum)).alias("minimum"), "n_rich"))


def measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entries per valid row, stored zeros included."""
    return prof.per_row_counts(_valid(spark, data_dir)).select("id", "measurements")


def true_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored zeros per valid row."""
    return prof.per_row_counts(_valid(spark, data_dir)).select("id", "true_zeros")


def min4_true_zeros(spark: SparkSession, data_dir: str, minimum: int = 4) -> DataFrame:
    """Rows with at least four measurements and their stored zeros."""
    return prof.per_row_counts(filter_min_measurements(_valid(spark, data_dir), minimum))


def preview_measurements(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five valid rows by id, with their measurement counts."""
    return prof.preview(_valid(spark, data_dir), n)


def cell_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, stored zeros, total and largest value per valid row."""
    return prof.qc_metrics(_valid(spark, data_dir))


def feature_values(spark: SparkSession, data_dir: str, feature: int = 2) -> DataFrame:
    """The value of one feature in every valid row, 0.0 when absent."""
    return _valid(spark, data_dir).select("id", feature_value(feature).alias("value"))


def library_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, entries, mean measurements and true zeros per library."""
    return prof.library_profile(_valid(spark, data_dir))


def feature_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: rows storing it, stored zeros and total value."""
    return feat.feature_detection(_valid(spark, data_dir))


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature mean over all usable rows, absent as zero."""
    return feat.feature_means(_usable(spark, data_dir))


def feature_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature mean and sample variance, absent as zero."""
    return feat.feature_moments(_usable(spark, data_dir))


def feature_covariance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Covariance between the twenty most often stored features."""
    return feat.feature_covariance(_usable(spark, data_dir), top)


def sampled_feature_means(spark: SparkSession, data_dir: str,
                          fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Feature means over the repeatable id sample of usable rows."""
    return feat.feature_means(sample_rows(_usable(spark, data_dir), fraction, seed))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct ids over all stored rows."""
    return sketches.approx_distinct_ids(tables.cells(spark, data_dir))


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of measurements per valid row."""
    return sketches.approx_measurement_quantiles(_valid(spark, data_dir))


def approx_top_detected_features(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The twenty features stored in the most valid rows."""
    return sketches.approx_top_detected(_valid(spark, data_dir), top)


# DuckDB SQL stating what the jobs above return.
_V = f"WITH valid AS ({tables.VALID_CELLS_SQL})"
_ZEROS = "len(list_filter(quant, lambda x: x = 0))"

MATRIX_PROFILE_SQL = f"""{_V}
SELECT count(*)::BIGINT AS n_samples,
       coalesce(sum(len(idx)), 0)::BIGINT AS n_entries,
       CASE WHEN count(*) > 0
            THEN sum(len(idx))::DOUBLE / (count(*) * {tables.WIDTH_SQL}) END AS density,
       coalesce(sum({_ZEROS}), 0)::BIGINT AS n_true_zeros
FROM valid"""

COUNT_SAMPLES_SQL = f"{_V} SELECT count(*)::BIGINT AS n_samples FROM valid"

MATRIX_DENSITY_SQL = f"""{_V}
SELECT CASE WHEN count(*) > 0
            THEN sum(len(idx))::DOUBLE / (count(*) * {tables.WIDTH_SQL}) END AS density
FROM valid"""

TOTAL_TRUE_ZEROS_SQL = f"{_V} SELECT coalesce(sum({_ZEROS}), 0)::BIGINT AS n_true_zeros FROM valid"

COUNT_RICH_CELLS_SQL = f"""{_V}
SELECT 2000::INT AS minimum, count(*) FILTER (WHERE len(idx) >= 2000)::BIGINT AS n_rich
FROM valid"""

MEASUREMENT_COUNTS_SQL = f"{_V} SELECT id, len(idx)::INT AS measurements FROM valid"

TRUE_ZERO_COUNTS_SQL = f"{_V} SELECT id, {_ZEROS}::INT AS true_zeros FROM valid"

MIN4_TRUE_ZEROS_SQL = f"""{_V}
SELECT id, len(idx)::INT AS measurements, {_ZEROS}::INT AS true_zeros
FROM valid WHERE len(idx) >= 4"""

PREVIEW_MEASUREMENTS_SQL = f"""{_V}
SELECT id, len(idx)::INT AS measurements FROM valid
ORDER BY id, measurements LIMIT 5"""

CELL_QC_METRICS_SQL = f"""{_V}
SELECT id, len(idx)::INT AS measurements, {_ZEROS}::INT AS true_zeros,
       coalesce(list_sum(quant), 0.0)::DOUBLE AS total, list_max(quant)::DOUBLE AS max_value
FROM valid"""

FEATURE_VALUES_SQL = f"""{_V}
SELECT id, coalesce(quant[list_position(idx, 2)], 0.0)::DOUBLE AS value FROM valid"""

LIBRARY_PROFILE_SQL = f"""{_V}
SELECT TRY_CAST(nullif(regexp_extract(replace(id, '-', ''), '([0-9]+)$', 1), '') AS BIGINT)
           AS library,
       count(*)::BIGINT AS n_cells,
       sum(len(idx))::BIGINT AS n_entries,
       sum(len(idx))::DOUBLE / count(*) AS mean_measurements,
       sum({_ZEROS})::BIGINT AS n_true_zeros
FROM valid GROUP BY 1"""

_ENTRIES = "SELECT id, unnest(idx) AS feature, unnest(quant) AS value FROM valid"

FEATURE_DETECTION_SQL = f"""{_V}, e AS ({_ENTRIES}),
s AS (SELECT feature, count(*) AS c, count(*) FILTER (WHERE value = 0) AS z, sum(value) AS t
      FROM e GROUP BY feature)
SELECT g.feature, coalesce(c, 0)::BIGINT AS n_measured, coalesce(z, 0)::BIGINT AS n_true_zeros,
       coalesce(t, 0.0)::DOUBLE AS total
FROM genes g LEFT JOIN s USING (feature)"""

_U = f"WITH valid AS ({tables.USABLE_CELLS_SQL})"

FEATURE_MEANS_SQL = f"""{_U}, e AS ({_ENTRIES}),
s AS (SELECT feature, sum(value) AS t FROM e GROUP BY feature),
m AS (SELECT count(*) AS m FROM valid)
SELECT g.feature, CASE WHEN m.m > 0 THEN coalesce(t, 0.0) / m.m END::DOUBLE AS mean
FROM genes g CROSS JOIN m LEFT JOIN s USING (feature)"""

FEATURE_VARIANCE_SQL = f"""{_U}, e AS ({_ENTRIES}),
m AS (SELECT count(*) AS m FROM valid),
mu AS (SELECT g.feature, CASE WHEN m.m > 0 THEN coalesce(t, 0.0) / m.m END AS mean, m.m
       FROM genes g CROSS JOIN m
       LEFT JOIN (SELECT feature, sum(value) AS t FROM e GROUP BY feature) USING (feature)),
dev AS (SELECT e.feature, sum((value - mean) * (value - mean)) AS ss, count(*) AS c
        FROM e JOIN mu USING (feature) GROUP BY e.feature)
SELECT mu.feature, mean::DOUBLE AS mean,
       CASE WHEN mu.m >= 2
            THEN (coalesce(ss, 0.0) + (mu.m - coalesce(c, 0)) * mean * mean) / (mu.m - 1)
       END::DOUBLE AS variance
FROM mu LEFT JOIN dev USING (feature)"""

FEATURE_COVARIANCE_SQL = f"""{_U},
e AS (SELECT rid, id, unnest(idx) AS feature, unnest(quant) AS value
      FROM (SELECT row_number() OVER () AS rid, * FROM valid)),
top AS (SELECT feature FROM e GROUP BY feature
        ORDER BY count(*) DESC, feature LIMIT 20),
m AS (SELECT count(*) AS m FROM valid),
te AS (SELECT e.* FROM e JOIN top USING (feature)),
sums AS (SELECT feature, sum(value) AS t FROM te GROUP BY feature),
prod AS (SELECT a.feature AS fa, b.feature AS fb, sum(a.value * b.value) AS p
         FROM te a JOIN te b ON a.id = b.id AND a.rid = b.rid AND a.feature <= b.feature
         GROUP BY 1, 2)
SELECT a.feature::INT AS feature_a, b.feature::INT AS feature_b,
       CASE WHEN m.m >= 2
            THEN (coalesce(p, 0.0) - sa.t * sb.t / m.m) / (m.m - 1) END::DOUBLE AS covariance
FROM top a JOIN top b ON a.feature <= b.feature CROSS JOIN m
JOIN sums sa ON sa.feature = a.feature JOIN sums sb ON sb.feature = b.feature
LEFT JOIN prod ON prod.fa = a.feature AND prod.fb = b.feature"""

SAMPLED_FEATURE_MEANS_SQL = f"""WITH valid AS ({tables.SAMPLED_USABLE_CELLS_SQL}),
e AS ({_ENTRIES}),
s AS (SELECT feature, sum(value) AS t FROM e GROUP BY feature),
m AS (SELECT count(*) AS m FROM valid)
SELECT g.feature, CASE WHEN m.m > 0 THEN coalesce(t, 0.0) / m.m END::DOUBLE AS mean
FROM genes g CROSS JOIN m LEFT JOIN s USING (feature)"""

APPROX_TOP_DETECTED_FEATURES_SQL = f"""{_V}, e AS ({_ENTRIES})
SELECT feature, count(*)::BIGINT AS n_measured FROM e GROUP BY feature
ORDER BY n_measured DESC, feature LIMIT 20"""
