"""Models for estimating used-vehicle prices and imputing missing CO2 values and fuel types."""
