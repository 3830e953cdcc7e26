"""DuckDB statements for the queries in ``preparation``."""

from wardline.plans.common_sql import unpivot_categorical, unpivot_numeric
from wardline.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS

_KNOWN_CATEGORIES = f"""(
    SELECT feature, category, count(*) AS seen FROM {unpivot_categorical("training_cohort")}
    WHERE category IS NOT NULL GROUP BY ALL)"""
_MODES = f"""(SELECT feature, first(category ORDER BY seen DESC, category) AS most_frequent
    FROM {_KNOWN_CATEGORIES} GROUP BY feature)"""
_CATEGORY_INDICES = f"""(
    SELECT feature, category, (row_number() OVER (
               ORDER BY list_position({list(CATEGORICAL_INPUTS)}, feature), category
           ) - 1)::INT AS slot
    FROM {_KNOWN_CATEGORIES})"""
_IMPUTED_NUMERICS = f"""(
    SELECT row_no, feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS value
    FROM {unpivot_numeric("training_cohort")})"""
_SCALED_NUMERICS = f"""(
    SELECT row_no, feature,
           if(min(value) OVER same = max(value) OVER same, 0,
              (value - avg(value) OVER same) / stddev_pop(value) OVER same) AS value
    FROM {_IMPUTED_NUMERICS} WINDOW same AS (PARTITION BY feature))"""


def _impute_categories(table: str) -> str:
    return f"""(SELECT row_no, feature, coalesce(category, most_frequent) AS category
        FROM {unpivot_categorical(table)} LEFT JOIN {_MODES} USING (feature))"""


def _pivot_features(source: str, value_col: str, features: tuple[str, ...]) -> str:
    columns = ", ".join(
        f"max({value_col}) FILTER (feature = '{name}') AS {name}" for name in features
    )
    return f"SELECT row_no, {columns} FROM {source} GROUP BY row_no"


MEDIAN_IMPUTED = _pivot_features(_IMPUTED_NUMERICS, "value", NUMERIC_INPUTS)

STANDARDIZED = _pivot_features(_SCALED_NUMERICS, "value", NUMERIC_INPUTS)

MODE_IMPUTED = _pivot_features(
    _impute_categories("training_cohort"), "category", CATEGORICAL_INPUTS
)

ONE_HOT_INDICES = f"""
SELECT row_no, (SELECT count(*) FROM {_KNOWN_CATEGORIES})::INT AS slot_count,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM {_impute_categories("patients")} LEFT JOIN {_CATEGORY_INDICES} USING (feature, category)
GROUP BY row_no"""

DESIGN_MATRIX = f"""
WITH numbers AS (FROM {_SCALED_NUMERICS} WHERE value IS NOT NULL)
SELECT row_no,
       (dense_rank() OVER (ORDER BY list_position({list(NUMERIC_INPUTS)}, feature)) - 1)::INT
           AS slot,
       feature AS term, value AS term_value
FROM numbers
UNION ALL
SELECT row_no, (slot + (SELECT count(DISTINCT feature) FROM numbers))::INT,
       feature || '=' || category, 1
FROM {_impute_categories("training_cohort")} JOIN {_CATEGORY_INDICES} USING (feature, category)"""

BALANCED_WEIGHTS = """
SELECT readmit_30d, count(*) AS row_count,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM training_cohort GROUP BY readmit_30d"""
