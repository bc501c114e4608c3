"""Data quality: acceptance rules, integrity checks and profiles."""
