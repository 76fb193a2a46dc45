"""Outputs: the model store, the prediction CSV and the JSON report."""
