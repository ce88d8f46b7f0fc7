"""DuckDB SQL queries for labelled examples and class counts."""

from spindrift.measures import FEATURES, MEASURES
from spindrift.sources.tables_sql import (
    EXAMPLES,
    READINGS,
    STORMS,
    complete_rows_cte,
    has,
)

_EXAMPLE_CTES = (
    f"{READINGS}, {STORMS}, {complete_rows_cte('erased', MEASURES)}, {EXAMPLES}"
)

STORM_LABEL_SET = f"""
WITH {_EXAMPLE_CTES}
SELECT reading_id, [wdir, wspd, gst, pres, atmp] AS features, label,
    (label = 'yes')::DOUBLE AS label_index
FROM examples"""

LABEL_BALANCE = f"""
WITH {_EXAMPLE_CTES}
SELECT label, count(reading_id) AS example_count, count(DISTINCT reading_id) AS reading_count,
    example_count / nullif(sum(example_count) OVER (), 0) AS example_share,
    row_number() OVER (ORDER BY example_count, label DESC) = 1 AS minority
FROM (VALUES ('no'), ('yes')) AS labels(label) LEFT JOIN examples USING (label) GROUP BY label"""

# Training and evaluation data for the model studies.
LABELLED_READINGS = f"""
WITH {READINGS}, {STORMS}
SELECT reading_id, obs_year, wdir, wspd, gst, pres, atmp,
    if(observed_at IN (SELECT storm_hour FROM typed), 'yes', 'no') AS label
FROM timed WHERE {has(FEATURES)}"""
