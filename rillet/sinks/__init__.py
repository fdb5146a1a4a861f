"""Writers for text, CSV and Parquet outputs."""

__all__ = []
