"""DataFrame -> DataFrame steps of the forecasting engine."""
