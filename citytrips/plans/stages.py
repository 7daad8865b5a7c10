"""Write stages shared by the standalone jobs and the full refresh."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citytrips.ml.checks import check_model
from citytrips.ml.evaluation import fit_and_evaluate
from citytrips.ml.features import training_rows
from citytrips.ml.forest import DEFAULT_FOREST, PackedTrainingData, ForestSettings
from citytrips.ml.model import PriceModel
from citytrips.ml.splits import TrainTestSplit, split_train_test
from citytrips.operators import charts
from citytrips.operators.cleaning import clean
from citytrips.operators.copies import count_copies
from citytrips.operators.dimensions import check_dimensions, loaded_rows
from citytrips.operators.validation import ValidatedTrips
from citytrips.runtime import application_folder, run_concurrently, materialize
from citytrips.schemas import Dimensions
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.sources.model_store import ModelStore, SavedModel
from citytrips.sources.trip_store import TripStore

CHARTS = ("borough", "hour", "price_bins", "price_curve")


def write_dimensions(lake: Lake, dimensions: Dimensions) -> DataFrame:
    """Truncate the fact and quarantine tables and write the valid dimension rows.

    Return the validation status of every dimension row.
    """
    status_df = materialize(check_dimensions(dimensions))
    store = lake.trips()
    with store.transaction():
        store.clear()
    writes = [
        partial(lake.dimension(dim).replace, df)
        for dim, df in loaded_rows(status_df).items()
    ]
    run_concurrently(lake.spark, writes)
    return status_df


def write_fact(lake: Lake, dimensions: Dimensions, files: DataFrame) -> DataFrame:
    """Overwrite the fact and quarantine tables from the silver layer and return the fact rows.

    ``files`` identifies the silver layer's source files, which are recorded as ingested.
    """
    trips = ValidatedTrips(lake.silver().read(), dimensions)
    store = lake.trips()
    with store.transaction():
        store.clear()
        return append_validated_trips(store, trips, files)


def append_validated_trips(
    store: TripStore, trips: ValidatedTrips, files: DataFrame
) -> DataFrame:
    """Append valid trips to the fact table, quarantine the rest, and return the new fact rows.

    Must be called within a transaction.
    """
    writes = [
        partial(store.fact.append, trips.valid()),
        partial(store.quarantine.append, trips.refused()),
        partial(store.deliveries.note_files, files),
    ]
    return run_concurrently(store.spark, writes)[0]


def stocked_trips(inputs: Inputs, lake: Lake) -> TripStore:
    """Return the lake's trip store, seeding a missing fact table from ``trip_history``."""
    store = lake.trips()
    if not store.fact.exists:
        store.fact.adopt(inputs.table("trip_history"))
    return store


def write_charts(
    lake: Lake, trips_df: DataFrame, geography: Dimensions
) -> dict[str, DataFrame]:
    """Overwrite and return the datasets in ``CHARTS``. Each reads a single trip column."""

    def publish(datasets: dict[str, DataFrame]) -> dict[str, DataFrame]:
        writes = [
            partial(lake.publish, f"dashboard/{name}", df)
            for name, df in datasets.items()
        ]
        return dict(zip(datasets, run_concurrently(lake.spark, writes), strict=True))

    def write_demand_charts() -> dict[str, DataFrame]:
        boroughs_df = charts.trips_per_borough(trips_df, geography)
        return publish(
            {"borough": boroughs_df, "hour": charts.trips_per_hour(trips_df)}
        )

    def write_price_charts() -> dict[str, DataFrame]:
        counts_df = materialize(charts.price_counts(trips_df))
        bins_df = charts.histogram(counts_df)
        curve_df = charts.density_curve(counts_df)
        return publish({"price_bins": bins_df, "price_curve": curve_df})

    demand_charts, price_charts = run_concurrently(
        lake.spark, [write_demand_charts, write_price_charts]
    )
    return demand_charts | price_charts


def counted_training_rows(trips_df: DataFrame) -> DataFrame:
    """Return the distinct training rows with their occurrence counts, materialized for reuse."""
    return materialize(count_copies(training_rows(trips_df)))


def train_draft_model(
    store: ModelStore,
    split: TrainTestSplit,
    settings: ForestSettings,
    packed_data: PackedTrainingData | None = None,
) -> SavedModel:
    """Train and evaluate a model, then save it with its metrics as an unpublished draft."""
    draft = store.draft()
    draft.write_metrics(
        fit_and_evaluate(split, draft.forest_path, settings, packed_data)
    )
    return draft


def train_and_publish_model(
    store: ModelStore, silver_df: DataFrame, settings: ForestSettings
) -> None:
    """Train, evaluate and publish a model using an 80/20 train/test split of the usable trips."""
    store.publish(
        train_draft_model(
            store, split_train_test(counted_training_rows(silver_df)), settings
        )
    )


def write_model_checks(lake: Lake) -> None:
    """Run the behavioural checks on the lake's serving model and write the results."""
    model = PriceModel(lake.spark, lake.models().serving().forest_path)
    lake.publish("model_checks", check_model(lake.spark, model))


def get_application_model_store(inputs: Inputs, settings: ForestSettings) -> ModelStore:
    """Return the application-scoped model store for a delivery, used when no lake is given."""
    name = "-".join([inputs.delivery_name(), *map(str, astuple(settings))])
    return ModelStore(inputs.spark, f"{application_folder(inputs.spark)}/models/{name}")


def resolve_model_store(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> ModelStore:
    """Return the model store a job should use.

    If ``lake_dir`` is set, use the lake's store, which may be empty. Otherwise use the
    application-scoped store for the same input files, training a model first if it has none.
    """
    if lake_dir:
        return Lake(spark, lake_dir).models()
    inputs = Inputs(spark, data_dir)
    store = get_application_model_store(inputs, DEFAULT_FOREST)
    if not store.exists:
        train_and_publish_model(store, clean(inputs.raw_trips()), DEFAULT_FOREST)
    return store


def get_serving_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> SavedModel:
    """Return the serving model from ``resolve_model_store``, or raise ``FileNotFoundError``."""
    return resolve_model_store(spark, data_dir, lake_dir).serving()


def load_model(spark: SparkSession, data_dir: str, lake_dir: str | None) -> PriceModel:
    """Load the serving model's random forest for scoring."""
    return PriceModel(spark, get_serving_model(spark, data_dir, lake_dir).forest_path)
