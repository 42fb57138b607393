"""panelcast: feature engineering, forecasting, ensembling and evaluation over many time series on Spark.

Every public function takes and returns DataFrames, so jobs compose with ``df.transform`` and run
as ordinary Spark plans: shuffles by series key, window functions for lags and rolling statistics,
MLlib for pooled models, and Arrow-batched grouped maps only for per-series fits.
"""

__version__ = "0.1.0"
