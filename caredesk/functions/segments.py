"""Customer age and tenure segments for reporting."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Each band is a label and an exclusive upper bound. The trailing default label applies to all
# other values, including those from a null date.
AGE_BANDS = (("Youth", 25), ("Adult", 45), ("Middle-Aged", 65)), "Senior"
TENURE_BANDS = (("New", 180), ("Regular", 1096)), "Loyal"


def segment_columns(
    date_of_birth: str, signup_date: str, as_of: str
) -> dict[str, Column]:
    """Return columns for age, days since signup, their segments and the combined segment.

    Age is the difference in calendar years; month and day are ignored.
    """
    age = f"CAST(year({as_of}) - year({date_of_birth}) AS BIGINT)"
    days = f"CAST(datediff({as_of}, {signup_date}) AS BIGINT)"
    age_segment = _band_case_sql(age, *AGE_BANDS)
    tenure_segment = _band_case_sql(days, *TENURE_BANDS)
    return {
        "age": expr(age),
        "days_since_signup": expr(days),
        "age_segment": expr(age_segment),
        "tenure_segment": expr(tenure_segment),
        "customer_segment": expr(f"concat({age_segment}, '_', {tenure_segment})"),
    }


def _band_case_sql(
    value: str, bands: tuple[tuple[str, int], ...], default_label: str
) -> str:
    cases = " ".join(
        f"WHEN {value} < {upper_bound} THEN '{label}'" for label, upper_bound in bands
    )
    return f"CASE {cases} ELSE '{default_label}' END"
