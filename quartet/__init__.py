"""quartet: Spark-native analytics for four data domains.

* energy    - hourly grid-market series: landed chunks -> raw tables -> staging ->
              hourly join -> daily / hour-of-day / negative-price marts -> data tests.
* catalog   - aggregate reports over a media catalog exported as text.
* telemetry - cleaning, scoring, outlier capping, anomaly flags and reports over
              network measurements.
* voting    - ranked ballots -> Kemeny-Young and Borda consensus -> MLlib models that
              predict the winner and the full order of an election.

Every job is a function from DataFrames to DataFrames; nothing row-level is collected
to the Spark driver.
"""

__all__ = ["session"]
