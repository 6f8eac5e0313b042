"""pricelake: daily retail fuel-price analytics on Apache Spark.

The package keeps a bronze -> silver -> gold layering of provider price feeds
(nested JSON documents), computes regional statistics, trends and data-quality
reports, and trains tree models with Spark ML to forecast prices.

Sub-packages:

* ``sources``   - readers for the stored tables, the location list, the landed
                  provider responses and the parallel fetcher.
* ``functions`` - column expressions shared by the operators (JSON access,
                  exact decimal rounding, calendar parts, distributed ranking).
* ``operators`` - DataFrame -> DataFrame transformations for every layer.
* ``modeling``  - features, splits, tree models, tuning and forecasting.
* ``plans``     - jobs that chain operators and write tables (the refresh,
                  the exploration report, the modelling job).
* ``streaming`` - Structured Streaming forms of the refresh.
"""

__version__ = "0.1.0"
