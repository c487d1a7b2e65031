"""Find short-term rentals that are priced below their market value, with PySpark."""

__version__ = "0.1.0"
