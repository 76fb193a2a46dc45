"""Reading platform exports and working out what their columns mean."""
