"""Every analysis as a job over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds ``legs``,
``passengers``, ``feed_lines`` and ``passenger_updates``, and returns the
result DataFrame without running it.  Parameters are those of the batch
reports (top 100, avoid ``uk``, more than 3, more than 5 within 2017) unless
a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import activity, approx, calendar, companions, itineraries, models, quality, records, routes
from wayfare.plans import erasure, export, ingest, merging, reports
from wayfare.session import materialize, new_output_dir
from wayfare.sources import csv_io, feeds
from wayfare.sources.tables import read_feed_lines, read_legs, read_passenger_updates, read_passengers


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_legs(spark, tables_dir)


# Reports of the batch job.


def flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_month(_legs(spark, tables_dir))


def most_frequent_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.most_frequent_flyers(_legs(spark, tables_dir), read_passengers(spark, tables_dir), n=100)


def longest_run_avoiding_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run_avoiding_country(_legs(spark, tables_dir), "uk")


def flights_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flights_together(_legs(spark, tables_dir), more_than=3)


def flights_together_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flights_together_between(_legs(spark, tables_dir), 5, "2017-01-01", "2017-12-31")


# Activity.


def flights_per_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_year_month(_legs(spark, tables_dir))


def flights_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flights_per_passenger(_legs(spark, tables_dir))


def flight_counts_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.flight_counts_with_names(_legs(spark, tables_dir), read_passengers(spark, tables_dir))


def top_flyers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_flyers_per_year(_legs(spark, tables_dir), n=10)


# Companions.


def co_passenger_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.co_passenger_pairs(_legs(spark, tables_dir))


def pair_date_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.pair_date_spans(_legs(spark, tables_dir))


def flights_together_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flights_together_by_year(_legs(spark, tables_dir), more_than=5)


def flights_together_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.flights_together_distinct(_legs(spark, tables_dir), more_than=3)


def top_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.top_companions(_legs(spark, tables_dir), k=3)


def companion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.companion_counts(_legs(spark, tables_dir), more_than=3)


def companion_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.companion_groups(_legs(spark, tables_dir), more_than=3)


def companion_group_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.companion_group_trips(_legs(spark, tables_dir), more_than=3, max_gap_days=3)


def frequent_trios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.frequent_trios(_legs(spark, tables_dir), more_than=3)


# Itineraries.


def passenger_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.passenger_visits(_legs(spark, tables_dir))


def country_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.country_visit_counts(_legs(spark, tables_dir))


def next_destination_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.next_destination_model(_legs(spark, tables_dir))


def journey_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.journey_demand(_legs(spark, tables_dir))


def itinerary_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.itinerary_breaks(_legs(spark, tables_dir))


def longest_run_distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run_distinct_countries(_legs(spark, tables_dir), "uk")


def distinct_countries_visited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.distinct_countries_visited(_legs(spark, tables_dir))


def frequent_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.frequent_itineraries(_legs(spark, tables_dir))


def longest_run_avoiding_each_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run_avoiding_each_country(_legs(spark, tables_dir))


# Calendar.


def passenger_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.passenger_tenure(_legs(spark, tables_dir))


def new_passengers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.new_passengers_per_month(_legs(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.cohort_retention(_legs(spark, tables_dir))


def month_over_month_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.month_over_month_flights(_legs(spark, tables_dir))


def rolling_90_day_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.rolling_legs(_legs(spark, tables_dir), days=90)


def passenger_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.passenger_trips(_legs(spark, tables_dir), max_gap_days=3)


def longest_monthly_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.longest_monthly_streak(_legs(spark, tables_dir))


def monthly_active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_active_passengers(_legs(spark, tables_dir))


# Flights and routes.


def flight_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.flight_loads(_legs(spark, tables_dir))


def largest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.largest_flights(_legs(spark, tables_dir), n=100)


def flight_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.flight_variants(_legs(spark, tables_dir))


def route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_traffic(_legs(spark, tables_dir))


def country_arrivals_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.country_arrivals_per_month(_legs(spark, tables_dir))


def top_routes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.top_routes_per_month(_legs(spark, tables_dir), k=5)


def earliest_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.earliest_arrival(_legs(spark, tables_dir), "uk")


def country_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.country_presence(_legs(spark, tables_dir))


def route_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_seasonality(_legs(spark, tables_dir))


def passenger_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.passenger_home_country(_legs(spark, tables_dir))


def country_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.country_reachability(_legs(spark, tables_dir), start="uk")


# Data quality and cleaning.


def validate_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_legs(_legs(spark, tables_dir), read_passengers(spark, tables_dir))


def orphan_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_legs(_legs(spark, tables_dir), read_passengers(spark, tables_dir))


def passengers_without_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.passengers_without_legs(_legs(spark, tables_dir), read_passengers(spark, tables_dir))


def duplicate_leg_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_leg_rows(_legs(spark, tables_dir))


def standardize_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.standardize_legs(_legs(spark, tables_dir))


def legs_in_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.legs_in_date_range(_legs(spark, tables_dir), "2017-01-01", "2017-12-31")


# Passenger records.


def apply_passenger_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the passenger table with the change feed merged into it, and return it as written."""
    merged = records.apply_passenger_updates(read_passengers(spark, tables_dir), read_passenger_updates(spark, tables_dir))
    return materialize(merged, "passengers")


def passengers_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.passengers_as_of(
        read_passengers(spark, tables_dir), read_passenger_updates(spark, tables_dir), "2018-01-01 00:00:00"
    )


def passenger_record_at_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.passenger_record_at_flight(
        _legs(spark, tables_dir), read_passengers(spark, tables_dir), read_passenger_updates(spark, tables_dir)
    )


def passenger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.passenger_history(read_passenger_updates(spark, tables_dir))


def duplicate_passenger_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.duplicate_passenger_ids(read_passengers(spark, tables_dir))


def same_name_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.same_name_passengers(read_passengers(spark, tables_dir))


def passenger_duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.passenger_duplicate_candidates(_legs(spark, tables_dir), read_passengers(spark, tables_dir))


def age_gender_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.age_gender_profile(_legs(spark, tables_dir), read_passengers(spark, tables_dir))


# Landed feed files.


def load_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.load_flight_files(read_feed_lines(spark, tables_dir))


def load_passenger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.load_passenger_files(read_feed_lines(spark, tables_dir))


def quarantine_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.quarantine_feed_lines(read_feed_lines(spark, tables_dir))


def feed_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_delivery_audit(read_feed_lines(spark, tables_dir))


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.late_feed_rows(read_feed_lines(spark, tables_dir), max_days=62)


# Jobs that write tables; each run writes under a fresh folder of the shared
# checkpoint location and returns what it wrote, read back.


def ingest_flight_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "flight-feed")
    ingest.ingest_flight_feed(spark, read_feed_lines(spark, tables_dir), out)
    return ingest.ingested_rows(spark, out, ingest.LEGS_COLUMNS)


def feed_line_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "flight-feed")
    ingest.ingest_flight_feed(spark, read_feed_lines(spark, tables_dir), out)
    return ingest.loaded_line_lineage(spark, out)


def monthly_count_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.monthly_count_restatements(read_feed_lines(spark, tables_dir))


def ingest_passenger_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "passenger-feed")
    ingest.ingest_passenger_feed(spark, read_feed_lines(spark, tables_dir), out)
    return ingest.ingested_rows(spark, out, ingest.PASSENGER_FEED_COLUMNS)


def merge_passenger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "merge-passengers")
    return ingest.merge_passenger_files(spark, read_passengers(spark, tables_dir), read_feed_lines(spark, tables_dir), out)


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "reports")
    return reports.run_reports(spark, _legs(spark, tables_dir), read_passengers(spark, tables_dir), out)


def partitioned_legs_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "legs-by-month")
    export.export_legs_by_month(_legs(spark, tables_dir), out)
    return export.read_exported_legs(spark, out)


def flight_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(routes.flight_master(_legs(spark, tables_dir)), "flights")


def erase_deleted_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erasure.erase_deleted_passengers(
        spark,
        _legs(spark, tables_dir),
        read_passengers(spark, tables_dir),
        read_passenger_updates(spark, tables_dir),
        read_feed_lines(spark, tables_dir),
        new_output_dir(spark, "erased"),
    )


def merge_duplicate_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merging.merge_duplicate_passengers(
        spark, _legs(spark, tables_dir), read_passengers(spark, tables_dir), new_output_dir(spark, "merged-passengers")
    )


# Approximate answers.


def approx_distinct_flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_flights_per_month(_legs(spark, tables_dir))


def approx_monthly_active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_passengers(_legs(spark, tables_dir))


def approx_frequent_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_frequent_flyers(_legs(spark, tables_dir), share=0.001)


def approx_legs_per_passenger_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_legs_per_passenger_percentiles(_legs(spark, tables_dir))


def approx_similar_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_similar_passengers(_legs(spark, tables_dir), threshold=0.8, min_flights=5)


# Models.


def passenger_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.passenger_segments(_legs(spark, tables_dir), read_passengers(spark, tables_dir), k=5)


def monthly_flight_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_flight_forecast(_legs(spark, tables_dir), horizon=12)


def companion_link_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.companion_link_prediction(_legs(spark, tables_dir), window_days=365)


def passenger_return_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.passenger_return_scores(_legs(spark, tables_dir), as_of="2019-01-01")


# Steps of the batch reports, each run over the whole tables.


def read_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "flights-csv")
    csv_io.write_csv(csv_io.with_header(_legs(spark, tables_dir), csv_io.FLIGHT_CSV_HEADER), out)
    return csv_io.read_csv(spark, out, csv_io.FLIGHT_CSV_SCHEMA)


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "flights-csv")
    csv_io.write_csv(csv_io.with_header(_legs(spark, tables_dir), csv_io.FLIGHT_CSV_HEADER), out)
    return csv_io.read_flights(spark, out)


def read_passengers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "passengers-csv")
    csv_io.write_csv(csv_io.with_header(read_passengers(spark, tables_dir), csv_io.PASSENGER_CSV_HEADER), out)
    return csv_io.read_passengers(spark, out)


def write_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "report-csv")
    months = activity.flights_per_month(_legs(spark, tables_dir), with_year=True)
    csv_io.write_csv_report(months, csv_io.FLIGHTS_PER_MONTH_LAYOUT, out, reports.REPORT_ORDERS[reports.REPORT_FOLDERS[0]])
    return csv_io.read_csv(spark, out, csv_io.REPORT_SCHEMAS["flights_per_month"])


def apply_report_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_io.apply_report_layout(
        itineraries.longest_run_avoiding_country(_legs(spark, tables_dir), "uk"), csv_io.LONGEST_RUN_LAYOUT
    )


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companions.filter_date_range(_legs(spark, tables_dir), "2017-01-01", "2017-12-31")


def above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.above_threshold(companions.pair_counts(_legs(spark, tables_dir)), "flights_together", 3)


def itinerary_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.itinerary_stops(_legs(spark, tables_dir))


def collapse_repeated_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.collapse_repeated_stops(_legs(spark, tables_dir))


def longest_run_avoiding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run_avoiding(_legs(spark, tables_dir), "uk")


def sort_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sort_by_metric(activity.flights_per_passenger(_legs(spark, tables_dir)), "flight_count", ["passenger_id"])


def top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_n(activity.flights_per_passenger(_legs(spark, tables_dir)), "flight_count", ["passenger_id"], 100)


def add_month_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.month_keys(_legs(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalize_dates(_legs(spark, tables_dir))


def attach_passenger_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.attach_passenger_names(
        activity.flights_per_passenger(_legs(spark, tables_dir)), read_passengers(spark, tables_dir)
    )
