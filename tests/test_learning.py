import numpy as np
import pytest

from starloom.learning import queries
from starloom.learning.forecast import forecast_adoption
from starloom.learning.utility_model import impute_utility
from starloom.learning.vehicle_models import (
    IDENTITY_COLUMNS,
    impute_eligibility,
    impute_range,
)
from tests.support import make_extract_df, collect_sorted_rows, vehicle

HYBRID = {
    "vehicle_type": "PHEV",
    "electric_range": 20,
    "cafv_eligibility": "Not eligible, short range",
}
UNKNOWN = {"electric_range": 0, "cafv_eligibility": "Unknown"}


def test_range_model_weighted_error_is_below_20_percent_on_held_out_years(
    spark, sample_dir
):
    predictions_pdf = queries.range_imputation_model(spark, sample_dir).toPandas()
    assert predictions_pdf.predicted_range.between(1, 700).all()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    abs_errors = (test_pdf.predicted_range - test_pdf.known_range).abs()
    assert abs_errors @ test_pdf.rated_vehicles < 0.2 * (
        test_pdf.known_range @ test_pdf.rated_vehicles
    )


def test_eligibility_model_meets_auc_threshold_on_held_out_years(spark, sample_dir):
    predictions_pdf = queries.eligibility_model(spark, sample_dir).toPandas()
    assert predictions_pdf.eligible_probability.between(0, 1).all()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    scores = test_pdf.eligible_probability.values
    is_eligible = test_pdf.known_eligible.astype(bool)
    roc_auc = (np.sign(scores[is_eligible, None] - scores[~is_eligible]).mean() + 1) / 2
    assert roc_auc >= 0.9


def test_utility_model_meets_accuracy_threshold_on_held_out_tracts(spark, sample_dir):
    predictions_df = queries.utility_imputation_model(spark, sample_dir).where(
        "held_out"
    )
    address_columns = predictions_df.columns[:5]
    prediction_by_address = {
        row[:5]: row.predicted_utility for row in predictions_df.collect()
    }
    extract_df = spark.read.parquet(f"{sample_dir}/registrations.parquet")
    labelled_df = extract_df.where(
        "census_tract_2020 % 5 = 0 AND electric_utility IS NOT NULL"
    )
    is_correct = [
        prediction_by_address[row[:5]] == row[5]
        for row in collect_sorted_rows(
            labelled_df, *address_columns, "electric_utility"
        )
    ]
    assert np.mean(is_correct) >= 0.8


@pytest.mark.parametrize("impute", [impute_range, impute_eligibility])
def test_held_out_labels_do_not_leak_into_predictions(spark, impute):
    def predict(**held_out_label):
        vehicles = [
            vehicle(),
            vehicle(**HYBRID),
            vehicle(model_year=2020, **held_out_label),
            vehicle(make="UNSEEN", model_year=-(2**31), **UNKNOWN),
        ]
        predictions_df = impute(make_extract_df(spark, vehicles))
        return [
            row[-1]
            for row in collect_sorted_rows(
                predictions_df, *IDENTITY_COLUMNS, predictions_df.columns[-1]
            )
        ]

    perturbed_predictions = predict(
        electric_range=5, cafv_eligibility=HYBRID["cafv_eligibility"]
    )
    assert predict() == pytest.approx(perturbed_predictions)
    assert np.isfinite(perturbed_predictions).all()


@pytest.mark.parametrize("impute", [impute_range, impute_eligibility])
@pytest.mark.parametrize("labelled", [[], [vehicle()]])
def test_imputation_handles_zero_or_one_label(spark, impute, labelled):
    predictions_df = impute(
        make_extract_df(spark, [*labelled, vehicle(model="TWO", **UNKNOWN)])
    )
    assert all(0 < row[-1] <= 700 for row in predictions_df.collect())


def test_utility_is_imputed_from_most_granular_area_excluding_held_out_tracts(spark):
    vehicles = [
        vehicle(census_tract_2020=1, electric_utility="TOWN"),
        *[
            vehicle(
                census_tract_2020=2,
                city="Far",
                postal_code=2,
                electric_utility="COUNTY",
            )
        ]
        * 2,
        *[vehicle(census_tract_2020=5, electric_utility="HELD OUT")] * 9,
        vehicle(
            census_tract_2020=None, city=None, postal_code=None, electric_utility=None
        ),
    ]
    predictions_df = impute_utility(make_extract_df(spark, vehicles))
    assert collect_sorted_rows(
        predictions_df, "census_tract_2020", "held_out", "predicted_utility"
    ) == [
        (None, False, "COUNTY"),
        (1, False, "TOWN"),
        (2, False, "COUNTY"),
        (5, True, "TOWN"),
    ]


def test_forecast_extrapolates_exponential_trend_and_zero_fills_missing_years(spark):
    counts = {2022: 1, 2023: 3, 2024: 7, 2025: 99}
    vehicles = [
        vehicle(model_year=year) for year, count in counts.items() for _ in range(count)
    ]
    forecast_df = forecast_adoption(
        make_extract_df(spark, vehicles), ["state"], 2021, 2024, years_ahead=2
    )
    assert collect_sorted_rows(forecast_df.drop("state")) == [
        pytest.approx((11, 2, 15, 31))
    ]
