"""Build small stored-table folders for tests."""

from __future__ import annotations

import tempfile

SCHEMAS = {
    "load_readings": "series_id string, ts timestamp_ntz, load_mw double, source string, file_path string, row_num int, received_at timestamp_ntz",
    "weather_readings": "station_id string, ts timestamp_ntz, temp_c double, windspeed_kmh double, precip_mm double, humidity_pct double, source string, received_at timestamp_ntz",
    "landed_files": "file_id long, feed string, path string, landed_at timestamp_ntz, body binary",
    "forecasts": "prediction_id long, series_id string, ts timestamp_ntz, target_ts timestamp_ntz, forecast_horizon string, predicted_load_mw double, run_rmse double, run_si_pct double, model_version string, model_run_at timestamp_ntz, model_algorithm string, use_weather boolean, use_rolling boolean, is_backtest boolean, is_test boolean, residual_mw double",
    "load_series": "series_id string, series_name string, zone_id string, station_id string, kind string, nominal_mw double",
    "zones": "feature_index int, zone_id string, zone_name string, population long, commercial_area_pct double, industrial_area_pct double, geometry struct<type:string,coordinates:array<array<array<double>>>>",
    "holidays": "holiday_date date, holiday_name string, kind string",
    "feed_watermarks": "source_name string, last_extracted timestamp_ntz, rows_inserted long, status string, updated_at timestamp_ntz",
}


def make_root(spark, **tables) -> str:
    """A folder with one Parquet table per name; tables not given are empty."""
    root = tempfile.mkdtemp(prefix="gridcast-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def reading(series, ts, mw, source="grid_csv", path="f", row=1, received=None):
    return (series, ts, mw, source, path, row, received or ts)
