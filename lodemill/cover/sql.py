"""DuckDB reference queries for independently verifying the Spark forest cover results."""

from lodemill.cover.plots import FEATURES, NUMERIC_FEATURES

_VECTORS = f"SELECT *, [{', '.join(FEATURES)}]::double[] AS features FROM cover_plots"

SPLIT = """
SELECT plot_id, CASE WHEN ('0x' || md5(plot_id::varchar)[1:8])::bigint % 10 = 0 THEN 'test' ELSE 'train' END AS split
FROM cover_plots
"""

USABLE_PLOTS = f"""
SELECT * FROM ({_VECTORS}) JOIN ({SPLIT}) USING (plot_id) WHERE list_count(features) = 54 AND cover_type BETWEEN 1 AND 7
"""

FEATURE_VECTORS = f"""
SELECT plot_id, features, cover_type::double AS label FROM ({_VECTORS}) WHERE list_count(features) = 54
"""

VIOLATIONS = f"""
WITH plots AS ({_VECTORS})
SELECT plot_id, 'missing_feature' AS rule FROM plots WHERE list_count(features) < 54
UNION ALL SELECT plot_id, 'missing_class' FROM plots WHERE cover_type IS NULL
UNION ALL SELECT plot_id, 'bad_class' FROM plots WHERE cover_type < 1 OR cover_type > 7
UNION ALL SELECT plot_id, 'bad_indicator' FROM plots WHERE list_min(features[11:]) < 0 OR list_max(features[11:]) > 1
UNION ALL SELECT plot_id, 'wilderness_not_one' FROM plots WHERE len([x FOR x IN features[11:14] IF x = 1]) <> 1
UNION ALL SELECT plot_id, 'soil_not_one' FROM plots WHERE len([x FOR x IN features[15:] IF x = 1]) <> 1
"""

CLASS_PROFILE = " UNION ALL ".join(f"""
    SELECT cover_type, '{name}' AS field, count({name}) AS value_count, avg({name}) AS mean,
           stddev_samp({name}) AS stddev, min({name}) AS min_value, max({name}) AS max_value
    FROM cover_plots GROUP BY cover_type
    """ for name in NUMERIC_FEATURES)

_BASELINE_PREDICTIONS = f"""
WITH banded AS (SELECT floor(elevation / 100) AS band, cover_type FROM ({USABLE_PLOTS})),
commonest AS (
    SELECT band, cover_type AS prediction FROM banded GROUP BY band, cover_type
    QUALIFY row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, cover_type) = 1
)
SELECT cover_type, prediction FROM banded JOIN commonest USING (band)
"""

BASELINE_CONFUSION = f"""
WITH predictions AS ({_BASELINE_PREDICTIONS}),
classes AS (SELECT DISTINCT cover_type FROM predictions),
cells AS (SELECT cover_type, unnest((SELECT list(cover_type) FROM classes)) AS prediction FROM classes)
SELECT cover_type, prediction, count(predictions.cover_type) AS plots
FROM cells LEFT JOIN predictions USING (cover_type, prediction) GROUP BY ALL
"""

BASELINE_METRICS = f"""
WITH predictions AS ({_BASELINE_PREDICTIONS}),
counts AS (
    SELECT cover_type, count(*) AS plots,
           (SELECT count(*) FROM predictions other WHERE other.prediction = own.cover_type) AS predicted,
           count(*) FILTER (prediction = cover_type) AS correct
    FROM predictions own GROUP BY cover_type
)
SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS precision, correct / plots AS recall,
       2 * correct / (plots + predicted) AS f1,
       (SELECT avg((prediction = cover_type)::int) FROM predictions) AS accuracy,
       sum(plots * 2 * correct / (plots + predicted)) OVER () / sum(plots) OVER () AS weighted_f1
FROM counts
"""
