"""Tests that every scoring path returns the saved model's prediction for the same six features."""

from datetime import datetime

import numpy as np
import pytest

from citytrips.ml.scoring import predict_trip_price
from citytrips.plans import quoting, quoting_sql, route_facts_sql, stages, training_sql
from citytrips.schemas import FEATURES, ROUTE_KEY
from citytrips.sources.lake import Lake
from tests import tables
from tests.compare import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(spark, sample_dir, trained_lake):
    return stages.load_model(spark, sample_dir, trained_lake)


def predict_prices(model, features):
    tree_predictions = list(model.voter()(features[list(FEATURES)].to_numpy(float)))
    return list(np.round(sum(tree_predictions) / len(tree_predictions), 2))


def to_sorted_pandas(df, *keys):
    return df.orderBy(*keys).toArrow().to_pandas()


def test_requests_get_predicted_price_or_zero_with_error(
    spark, data_dir, trained_lake, model
):
    inputs = run_sql(
        data_dir, f"FROM ({quoting_sql.REQUEST_FEATURES}) ORDER BY 1"
    ).to_pandas()
    inputs["distance"] = inputs.trip_distance

    scored = to_sorted_pandas(
        quoting.score_price_requests(spark, data_dir, trained_lake), "request_id"
    )

    passthrough_cols = scored.columns.drop("price")
    scorable = inputs.error.isna()
    assert scored[passthrough_cols].equals(inputs[passthrough_cols])
    assert list(scored.price[scorable]) == predict_prices(model, inputs[scorable])
    assert scored.price[scorable].between(2.5, 200).all()
    assert (scored.price[~scorable] == 0).all()


def test_predicted_prices_approximate_linear_fit_on_distance(
    spark, sample_dir, trained_lake
):
    trips = run_sql(sample_dir, training_sql.TRAINING_ROWS).to_pandas()
    coefficients = np.polyfit(trips.trip_distance, trips.total_amount, 1)

    scored = quoting.score_price_requests(spark, sample_dir, trained_lake)

    typical = (
        scored.where("error IS NULL AND distance BETWEEN 0.5 AND 20")
        .toArrow()
        .to_pandas()
    )
    assert (typical.price / np.polyval(coefficients, typical.distance)).between(
        0.7, 1.3
    ).mean() > 0.9


def test_only_valid_forms_are_quoted(spark, data_dir, trained_lake, model):
    statement = f"""
        SELECT *, distance AS trip_distance, pu_id AS pu_location_id, do_id AS do_location_id,
               passengers AS passenger_count, hour(pickup_at) AS pickup_hour,
               isodow(pickup_at) - 1 AS pickup_day_of_week,
               distance NOT BETWEEN min_distance AND max_distance AS atypical
        FROM ({quoting_sql.RESOLVED_FORMS}) ORDER BY form_id
    """
    forms = run_sql(data_dir, statement).to_pandas()

    quotes = to_sorted_pandas(
        quoting.quote_trip_forms(spark, data_dir, trained_lake), "form_id"
    )

    assert list(quotes.status) == list(forms.status)
    is_valid = forms.status == "ok"
    prices = predict_prices(model, forms[is_valid])
    assert list(quotes.price[is_valid]) == prices
    assert list(quotes.price_text[is_valid]) == [f"{price:.2f} $" for price in prices]
    assert list(quotes.atypical[is_valid]) == list(forms.atypical[is_valid])
    assert (
        quotes.loc[~is_valid, ["price", "price_text", "atypical"]].isna().all(axis=None)
    )


def test_quoting_forms_fails_on_empty_zone_table(spark, tmp_path, trained_lake):
    with pytest.raises(ValueError, match="zone list is empty"):
        quoting.quote_trip_forms(
            spark, tables.write(tmp_path, taxi_zones=[]), trained_lake
        )


def test_price_table_covers_every_route_and_hour(spark, data_dir, trained_lake, model):
    statement = f"""
        SELECT *, avg_distance AS trip_distance, 1 AS passenger_count, 5 AS pickup_day_of_week,
               unnest(range(24))::INTEGER AS pickup_hour
        FROM ({route_facts_sql.ROUTE_DISTANCES}) ORDER BY 1, 2, pickup_hour
    """
    inputs = run_sql(data_dir, statement).to_pandas()
    keys = [*ROUTE_KEY, "pickup_hour"]

    table = to_sorted_pandas(
        quoting.route_price_table(spark, data_dir, trained_lake, weekday=5), *keys
    )

    assert table[keys].equals(inputs[keys])
    assert list(table.distance) == list(inputs.trip_distance)
    assert list(table.price) == predict_prices(model, inputs)


def test_trips_are_flagged_when_error_exceeds_3x_rmse(
    spark, data_dir, trained_lake, model
):
    statement = """
        SELECT *, hour(pickup_datetime) AS pickup_hour,
               isodow(pickup_datetime) - 1 AS pickup_day_of_week
        FROM trip_history ORDER BY trip_id
    """
    trips = run_sql(data_dir, statement).to_pandas()
    threshold = 3 * Lake(spark, trained_lake).models().serving().metrics().first().rmse

    scored = to_sorted_pandas(
        quoting.score_trip_history(spark, data_dir, trained_lake), "trip_id"
    )

    scorable = trips[list(FEATURES)].notna().all(axis=1)
    prices = predict_prices(model, trips[scorable])
    assert (
        list(scored.scorable) == list(scorable)
        and (scored.threshold == threshold).all()
    )
    assert list(scored.price[scorable]) == prices
    abs_errors = abs(trips.total_amount[scorable].astype(float) - prices)
    assert list(scored.unusual[scorable]) == list(abs_errors > threshold)
    assert scored.loc[~scorable, ["price", "unusual"]].isna().all(axis=None)


def test_single_trip_is_scored_like_a_request(spark, model):
    price_from_str = predict_trip_price(
        spark, model, 5.0, 161, 237, 1, "2026-01-26 18:00"
    )
    price_from_datetime = predict_trip_price(
        spark, model, 5, 161, 237, pickup_time=datetime(2026, 1, 26, 18)
    )

    assert price_from_datetime == price_from_str
    assert predict_trip_price(spark, model, 1, 161, 237) < price_from_str
    with pytest.raises(ValueError, match="bad_time"):
        predict_trip_price(spark, model, 5.0, 161, 237, pickup_time="tonight")
