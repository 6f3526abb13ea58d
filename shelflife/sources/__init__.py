"""Reading, conforming, publishing and exporting the five retail tables."""
