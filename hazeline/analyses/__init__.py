"""Air-quality and text analyses, implemented as DataFrame transformations.

`readings` always has the schema (county, aqi, epoch_ms). Unless documented otherwise, rows containing
nulls are dropped, duplicate rows are all counted, county codes are compared bytewise and dates are UTC.
"""
