"""Rule tables and column expressions shared by the operators."""
