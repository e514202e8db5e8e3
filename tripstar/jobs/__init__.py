"""Named jobs over a folder of raw tables, each taking (spark, data_dir).

A data folder holds the raw inputs as ``<name>.parquet``: trip_records,
legacy_trip_text, file_arrivals and trip_fixes. Jobs that need the stored
layers build them once per session in the shared working folder.
"""
