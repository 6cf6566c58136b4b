"""Statistical models fitted across all securities or per security."""
