from datetime import date

from relval.operators import forecasts
from tests.builders import frame
from tests.support import collect_sorted_rows


def test_monthly_features_are_shuffled_once_and_joined_to_same_year_flags(
    spark, monkeypatch, plan_of
):
    months = [date(2020, 12, 1), date(2021, 1, 1), date(2021, 2, 1)]
    feature_rows = [
        (month, "A", leg, float(i), 1.0)
        for i, month in enumerate(months, 1)
        for leg in "BC"
    ]
    monthly_features = frame(
        spark,
        "startofmonth date, stock1 string, stock2 string, lsr double, ed double",
        feature_rows,
    )
    schema = "universeyear bigint, stock1 string, stock2 string, issamesector bigint, issameindustry bigint"
    pairs = frame(
        spark,
        schema,
        [(2020, "A", "B", 0, 0), (2021, "A", "B", 1, 1), (2020, "A", "C", 0, 0)],
    )
    plans = []
    monkeypatch.setattr(
        forecasts, "scratch_table", lambda df: plans.append(plan_of(df)) or df
    )
    forecast = forecasts.forecast_next_month_lsr(monthly_features, pairs, 2021)
    assert collect_sorted_rows(forecast) == [
        (months[1], "A", "B", 1.0, 1.0, 2.0),
        (months[2], "A", "B", 1.5, 1.5, 3.0),
    ]
    # One shuffle for the monthly features and one for the pair flags.
    assert [plan.count("Exchange") for plan in plans] == [2]
