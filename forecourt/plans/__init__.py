"""Business logic: functions that build DataFrames from source tables or other plans' results."""
