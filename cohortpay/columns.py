"""Column names shared by the jobs."""

# Salary extract columns.
ROW_ID = "row_id"
YEAR = "year"
TARGET = "average_salary_norm_med"
WORK_STUDY = "percent_combine_work_and_study"
IDENTIFIER_COLUMNS = ("oktmo", "okato")
SERIES_COLUMNS = ("object_name", "university", "specialty")
CATEGORICAL_COLUMNS = (
    "object_level",
    "object_name",
    "gender",
    "education_level",
    "university",
    "specialty_section",
    "specialty",
)
SALARY_COLUMNS = (
    "average_salary_fact_avg",
    "average_salary_fact_med",
    "average_salary_norm_avg",
    TARGET,
)
MEASURE_COLUMNS = (WORK_STUDY, *SALARY_COLUMNS)
TEXT_COLUMNS = (*CATEGORICAL_COLUMNS[:2], *IDENTIFIER_COLUMNS, *CATEGORICAL_COLUMNS[2:])
DATA_COLUMNS = (*TEXT_COLUMNS, YEAR, *MEASURE_COLUMNS)

# Reports alias ``object_name`` as ``region``.
PROGRAMME_KEY = ("university", "specialty")
SERIES_KEY = ("region", *PROGRAMME_KEY)

# Input features for the classifiers.
FEATURE_COLUMNS = ("f0", "f1", "f2", "f3")
